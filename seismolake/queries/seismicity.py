"""Queries for seismicity statistics and the models fitted to the catalogue."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from seismolake.analytics import aftershocks, density, magnitudes, sequences, smoothing
from seismolake.functions.times import midnight_ms
from seismolake.models import events as event_models
from seismolake.models import suspects, triggering, zones
from seismolake.models.forecast import forecast_daily_counts
from seismolake.operators.filters import DateWindow
from seismolake.queries import inputs
from seismolake.sources.layers import read_layer
from seismolake.storage import materialize, scratch_folder

# Train/test split: models are trained on events before this date and evaluated on the rest.
_HOLD_OUT_FROM = date(2024, 3, 1)


def _is_before(day: date) -> Column:
    return col("time_ms") < midnight_ms(day)


def cumulative_energy_release(spark: SparkSession, tables: str) -> DataFrame:
    """Return each country's cumulative energy release after each event."""
    return magnitudes.energy_release(inputs.enriched_events(spark, tables))


def magnitude_frequency_fit(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate each network's magnitude of completeness and b-value."""
    return magnitudes.frequency_fit(inputs.events(spark, tables))


def magnitude_scale_conversion(spark: SparkSession, tables: str) -> DataFrame:
    """Fit linear conversions between magnitude scales."""
    return magnitudes.scale_conversions(inputs.reports(spark, tables))


def interevent_times(spark: SparkSession, tables: str) -> DataFrame:
    """Compute inter-event times for each one-degree grid cell."""
    return sequences.waiting_times(inputs.events(spark, tables))


def declustered_catalog(spark: SparkSession, tables: str) -> DataFrame:
    """Return the independent events that remain after removing aftershocks."""
    return sequences.decluster(inputs.events(spark, tables))


def trigger_trees(spark: SparkSession, tables: str) -> DataFrame:
    """Return each event's likely parent, and the root and size of its sequence."""
    return sequences.trigger_forest(inputs.events(spark, tables))


def aftershock_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count nearby events in the weeks before and after each strong event."""
    return aftershocks.neighbour_counts(inputs.events(spark, tables))


def aftershock_decay_fit(spark: SparkSession, tables: str) -> DataFrame:
    """Fit the aftershock decay exponent for each strong event."""
    return aftershocks.decay_exponents(inputs.events(spark, tables))


def epicentre_density_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Return each event's density-based epicentre cluster, if any."""
    return density.density_clusters(inputs.events(spark, tables))


def smoothed_rate_map(spark: SparkSession, tables: str) -> DataFrame:
    """Return event counts per half-degree grid cell, both raw and smoothed over 50 km."""
    return smoothing.smoothed_counts(inputs.events(spark, tables))


def blast_classifier(
    spark: SparkSession, tables: str, split: date = _HOLD_OUT_FROM
) -> DataFrame:
    """Predict the probability that each held-out event was a blast."""
    events = inputs.events(spark, tables)
    model = event_models.fit_blast_model(events.filter(_is_before(split)))
    model.save(scratch_folder(spark, "blast-model"))
    return event_models.blast_probabilities(model, events.filter(~_is_before(split)))


def sig_imputation(
    spark: SparkSession, tables: str, split: date = _HOLD_OUT_FROM
) -> DataFrame:
    """Predict the significance score and class for held-out events and those missing a score."""
    events = inputs.events(spark, tables)
    is_training = _is_before(split) & isnotnull("sig")
    model = event_models.fit_sig_model(events.filter(is_training))
    model.save(scratch_folder(spark, "sig-model"))
    return event_models.predict_significance(model, events.filter(~is_training))


def final_magnitude_model(
    spark: SparkSession, tables: str, split: date = _HOLD_OUT_FROM
) -> DataFrame:
    """Predict each held-out event's reviewed magnitude from its first report."""
    examples = materialize(
        event_models.reviewed_first_reports(inputs.reports(spark, tables))
    )
    model = event_models.fit_magnitude_model(examples.filter(_is_before(split)))
    model.save(scratch_folder(spark, "magnitude-model"))
    return event_models.with_predicted_mag(
        model, examples.filter(~_is_before(split))
    ).selectExpr("event_id", "mag AS first_mag", "final_mag", "predicted_mag")


def felt_report_model(
    spark: SparkSession, tables: str, split: date = _HOLD_OUT_FROM
) -> DataFrame:
    """Predict the probability that each held-out event is reported as felt."""
    events = inputs.events(spark, tables)
    gazetteer = inputs.gazetteer(spark, tables)
    examples = materialize(event_models.with_town_features(events, gazetteer))
    model = event_models.fit_felt_model(examples.filter(_is_before(split)))
    model.save(scratch_folder(spark, "felt-model"))
    return event_models.felt_probabilities(model, examples.filter(~_is_before(split)))


def daily_count_forecast(
    spark: SparkSession,
    tables: str,
    start: date = _HOLD_OUT_FROM,
    end: date = date(2024, 4, 1),
) -> DataFrame:
    """Return one-day-ahead forecasts of each country's daily event count over a date window."""
    return forecast_daily_counts(
        inputs.enriched_events(spark, tables), DateWindow(start, end)
    )


def source_zone_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster the epicentres into 32 source zones and return each event's zone."""
    events = materialize(
        inputs.events(spark, tables).select("event_id", "longitude", "latitude")
    )
    centroids = zones.fit_zones(events, scratch_folder(spark, "zones"))
    return zones.assign_zones(events, read_layer(spark, centroids))


def suspect_report_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Rank all events by how anomalous they are for their region, and include the reason."""
    events = inputs.events(spark, tables)
    return suspects.rank_suspects(events, suspects.regional_norms(events))


def triggering_model_fit(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the probability that each event is background rather than triggered."""
    excitations = triggering.measure_excitations(inputs.events(spark, tables))
    model = triggering.fit_triggering(excitations)
    model.save(spark, scratch_folder(spark, "triggering-model"))
    return triggering.background_probabilities(model, excitations)
