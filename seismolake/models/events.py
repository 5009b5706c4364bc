"""Models that predict a property of individual events.

Each has a ``fit_`` function that trains on historical events and a scoring function for new ones.
The scoring functions also accept a model that was saved and reloaded.
"""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from seismolake.functions.geo import epicentre_columns
from seismolake.functions.significance import sig_class_left
from seismolake.functions.times import DAY_MS
from seismolake.models.linear import LinearModel, clamp, is_missing, with_prediction
from seismolake.operators.radius import join_within_radius
from seismolake.operators.revisions import first_and_latest_reports
from seismolake.storage import materialize

_CLAMPED_MAG = clamp("mag", -2, 10)
_LOG_DEPTH = f"ln({clamp('depth_km', 1, 800)})"

_IS_BLAST = "event_type IN ('quarry blast', 'explosion')"
_WAS_FELT = "nvl(felt > 0, false)"

# Blasts are shallow, small and occur in working hours, approximated here by local solar time.
_SUN_ANGLE = f"radians(pmod(time_ms, {DAY_MS}) / {DAY_MS} * 360 + longitude)"
_BLAST_MODEL = LinearModel(
    "binomial",
    [
        clamp("depth_km", -2, 2),
        clamp("depth_km", 2, 15),
        is_missing("depth_km"),
        f"cos({_SUN_ANGLE})",
        f"sin({_SUN_ANGLE})",
        clamp("mag", 0, 1.75),
        clamp("mag", 1.75, 4),
        is_missing("mag"),
    ],
)

# The score grows with the square of the magnitude, and with felt reports until it saturates.
_SIG_MODEL = LinearModel(
    "gaussian",
    [
        f"pow({clamp('mag', 0, 10)}, 2)",
        _CLAMPED_MAG,
        is_missing("mag"),
        clamp("felt", 0, 100),
        clamp("felt", 0, 1000),
    ],
)

# Each network and magnitude type has its own bias, and poorly constrained solutions get larger
# corrections.
_MAG_CORRECTION_MODEL = LinearModel(
    "gaussian",
    [
        _CLAMPED_MAG,
        _LOG_DEPTH,
        f"ln({clamp('nst', 1, 1000)})",
        is_missing("nst"),
        f"{clamp('gap', 0, 360)} / 360",
        clamp("rms", 0, 3),
    ],
    categories=["net", "lower(trim(mag_type))"],
    ridge=1e-3,
)

_FELT_RADIUS_KM = 150
_FELT_MODEL = LinearModel(
    "binomial",
    [
        _CLAMPED_MAG,
        clamp("mag", 4, 10),
        is_missing("mag"),
        _LOG_DEPTH,
        f"ln(hypot(town_km, nvl({clamp('depth_km', 1, 800)}, 10)))",
        "ln(1 + people_in_earshot)",
        f"int(town_km > {_FELT_RADIUS_KM})",
    ],
)


def fit_blast_model(events: DataFrame) -> PipelineModel:
    """Fit a classifier that separates quarry blasts and explosions from natural events."""
    label = f"double({_IS_BLAST}) AS label"
    return _BLAST_MODEL.fit(
        events.selectExpr("depth_km", "time_ms", "longitude", "mag", label)
    )


def blast_probabilities(model: PipelineModel, events: DataFrame) -> DataFrame:
    """Return each event's blast probability and the label derived from its event type."""
    return with_prediction(model, events).selectExpr(
        "event_id", f"{_IS_BLAST} AS is_blast", "prediction AS blast_probability"
    )


def fit_sig_model(events: DataFrame) -> PipelineModel:
    """Fit a regression for the significance score on events with a non-null ``sig``."""
    return _SIG_MODEL.fit(events.selectExpr("mag", "felt", "double(sig) AS label"))


def predict_significance(model: PipelineModel, events: DataFrame) -> DataFrame:
    """Return each event's predicted significance score and class, along with its actual score."""
    scored = with_prediction(model, events).selectExpr(
        "event_id", "sig", "greatest(prediction, 0) AS predicted_sig"
    )
    return scored.withColumn("predicted_class", sig_class_left(col("predicted_sig")))


def reviewed_first_reports(reports: DataFrame) -> DataFrame:
    """Return the automatic first report and ``final_mag`` of each event that was later reviewed."""
    columns = (
        "time_ms",
        "status",
        "mag",
        "mag_type",
        "depth_km",
        "net",
        "nst",
        "gap",
        "rms",
    )
    return (
        first_and_latest_reports(reports, *columns)
        .filter(
            "lower(first.status) = 'automatic' AND lower(latest.status) = 'reviewed'"
        )
        .selectExpr("event_id", "first.*", "latest.mag AS final_mag")
        .filter("mag IS NOT NULL AND final_mag IS NOT NULL")
    )


def fit_magnitude_model(first_reports: DataFrame) -> PipelineModel:
    """Fit the magnitude correction made in review, using ``reviewed_first_reports`` output."""
    correction = clamp("final_mag - mag", -2, 2)
    return _MAG_CORRECTION_MODEL.fit(
        first_reports.selectExpr("*", f"{correction} AS label")
    )


def with_predicted_mag(model: PipelineModel, first_reports: DataFrame) -> DataFrame:
    """Add ``predicted_mag``, the expected magnitude of an automatic report after review."""
    scored = with_prediction(model, first_reports)
    return scored.selectExpr(
        *first_reports.columns, "mag + prediction AS predicted_mag"
    )


def with_town_features(events: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Select felt model inputs, adding nearest-town distance and distance-weighted population."""
    events = events.select(
        "event_id", "time_ms", "mag", "depth_km", "felt", *epicentre_columns()
    )
    towns = materialize(
        gazetteer.groupBy("plat", "plon").agg(F.sum("population").alias("people"))
    )
    weighted_population = "greatest(people, 0) / (1 + pow(distance_km / 10, 2))"
    return (
        join_within_radius(events, towns, _FELT_RADIUS_KM, "left")
        .groupBy(*events.columns)
        .agg(
            expr(f"nvl(min(distance_km), {2 * _FELT_RADIUS_KM}) AS town_km"),
            expr(f"nvl(sum({weighted_population}), 0) AS people_in_earshot"),
        )
    )


def fit_felt_model(features: DataFrame) -> PipelineModel:
    """Fit a classifier for whether an event is reported felt, on ``with_town_features`` output."""
    return _FELT_MODEL.fit(features.selectExpr("*", f"double({_WAS_FELT}) AS label"))


def felt_probabilities(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Return each event's felt probability and whether it was actually reported felt."""
    return with_prediction(model, features).selectExpr(
        "event_id", f"{_WAS_FELT} AS was_felt", "prediction AS felt_probability"
    )
