"""Tests for the models, including evaluation on held-out events."""

import random

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import lit

from seismolake import schemas
from seismolake.functions.times import DAY_MS
from seismolake.functions.vectors import unit_vectors
from seismolake.models import events as event_models
from seismolake.models import excitation, triggering, zones
from seismolake.models.forecast import forecast_daily_counts
from seismolake.operators.filters import DateWindow
from seismolake.queries import inputs, seismicity
from seismolake.sources.layers import read_layer
from seismolake.storage import materialize
from tests import awkward
from tests.builders import (
    DAY_1,
    DAY_2,
    NOON_MS,
    make_arrow_table,
    make_catalogue,
    make_feature,
    make_record,
)
from tests.compare import run_sql, rows


def area_under_roc(labels, scores):
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def rmse(errors):
    return np.sqrt(np.square(errors).mean())


def count_events(tables_dir, condition="true"):
    return len(run_sql(tables_dir, f"SELECT 1 FROM catalogue WHERE {condition}"))


def test_blast_classifier_separates_blasts_from_natural_events(spark, supplied_tables):
    scored_pdf = seismicity.blast_classifier(spark, supplied_tables).toPandas()
    assert len(scored_pdf) == count_events(
        supplied_tables, "event_date >= '2024-03-01'"
    )
    assert scored_pdf.blast_probability.between(0, 1).all()
    labelled_pdf = scored_pdf.dropna()
    assert (
        area_under_roc(
            labelled_pdf.is_blast.astype(bool), labelled_pdf.blast_probability
        )
        >= 0.93
    )


def test_felt_probabilities_meet_auc_threshold_and_are_calibrated(
    spark, supplied_tables
):
    scored_pdf = seismicity.felt_report_model(spark, supplied_tables).toPandas()
    assert len(scored_pdf) == count_events(
        supplied_tables, "event_date >= '2024-03-01'"
    )
    assert area_under_roc(scored_pdf.was_felt, scored_pdf.felt_probability) >= 0.88
    assert scored_pdf.felt_probability.mean() == pytest.approx(
        scored_pdf.was_felt.mean(), abs=0.05
    )


def test_sig_imputation_outperforms_mean_baseline(spark, supplied_tables):
    scored_pdf = seismicity.sig_imputation(spark, supplied_tables).toPandas()
    assert len(scored_pdf) == count_events(
        supplied_tables, "event_date >= '2024-03-01' OR sig IS NULL"
    )
    assert (scored_pdf.predicted_sig >= 0).all()
    labels = ["Low", "Moderate", "High"]
    expected_classes = pd.cut(
        scored_pdf.predicted_sig, [0, 100, 500, np.inf], right=False, labels=labels
    )
    assert list(scored_pdf.predicted_class) == list(expected_classes)
    train_mean = run_sql(
        supplied_tables,
        "SELECT avg(sig) FROM catalogue WHERE event_date < '2024-03-01'",
    )
    baseline_mae = (scored_pdf.sig - train_mean[0][0].as_py()).abs().mean()
    assert (scored_pdf.sig - scored_pdf.predicted_sig).abs().mean() <= baseline_mae / 4


def test_magnitude_model_outperforms_first_report_baseline(spark, supplied_tables):
    scored_pdf = seismicity.final_magnitude_model(spark, supplied_tables).toPandas()
    assert len(scored_pdf) >= 200 and np.isfinite(scored_pdf.predicted_mag).all()
    baseline_rmse = rmse(scored_pdf.first_mag - scored_pdf.final_mag)
    assert rmse(scored_pdf.predicted_mag - scored_pdf.final_mag) <= 0.8 * baseline_rmse
    expected_sql = """
        SELECT event_id, first.mag AS first_mag, catalogue.mag AS final_mag
        FROM (SELECT DISTINCT ON (event_id) * FROM reports WHERE valid ORDER BY run_date, record_id)
            AS first
        JOIN catalogue USING (event_id)
        WHERE lower(first.status) = 'automatic' AND lower(catalogue.status) = 'reviewed'
            AND first.mag + catalogue.mag IS NOT NULL AND first.event_date >= '2024-03-01'"""
    expected_pdf = run_sql(supplied_tables, expected_sql).to_pandas()
    assert sorted(scored_pdf[expected_pdf.columns].values.tolist()) == sorted(
        expected_pdf.values.tolist()
    )


def test_magnitude_model_handles_high_cardinality_mag_type(spark):
    reports_df = spark.range(6000).selectExpr(
        "3D AS mag",
        "if(id < 1000, 'ml', 'scale ' || id) AS mag_type",
        "if(id < 1000, 3.5D, 3D) AS final_mag",
        "string(NULL) AS net",
        *(f"double(NULL) AS {name}" for name in ("depth_km", "nst", "gap", "rms")),
    )
    scored_df = event_models.with_predicted_mag(
        event_models.fit_magnitude_model(reports_df), reports_df
    )
    assert scored_df.where("abs(predicted_mag - final_mag) < 0.1").count() > 5900


@pytest.mark.parametrize(
    ("query", "prediction", "label", "other_value"),
    [
        (seismicity.blast_classifier, "blast_probability", "type", "explosion"),
        (seismicity.sig_imputation, "predicted_sig", "sig", 2000),
        (seismicity.felt_report_model, "felt_probability", "felt", 50),
        (seismicity.final_magnitude_model, "predicted_mag", "mag", 9.0),
    ],
)
def test_held_out_labels_do_not_leak_into_predictions(
    spark, tmp_path, query, prediction, label, other_value
):
    tables_dir = awkward.write_tables(tmp_path, empty=True)

    def fit_and_predict(held_out_overrides):
        rng, record_rows = random.Random(3), []
        for n in range(200):
            time = NOON_MS + n % 2 * 30 * DAY_MS
            first_report = {
                "time": time,
                "mag": rng.uniform(0, 5),
                "status": "automatic",
            }
            labels = {
                "type": rng.choice(["tectonic", "explosion"]),
                "felt": rng.choice([None, 4]),
            }
            final_report = (
                first_report
                | labels
                | {"status": "reviewed", "sig": n, "mag": rng.uniform(0, 5)}
            )
            record_rows.append(make_record(2 * n, DAY_1, f"e{n}", **first_report))
            record_rows.append(
                make_record(
                    2 * n + 1,
                    DAY_2,
                    f"e{n}",
                    **final_report | (held_out_overrides if n % 2 else {}),
                )
            )
        pq.write_table(
            make_arrow_table(record_rows, schemas.RECORDS),
            tmp_path / "quake_features.parquet",
        )
        return dict(rows(query(spark, tables_dir), "event_id", prediction))

    original = fit_and_predict({})
    assert len(original) == 100 and fit_and_predict(
        {label: other_value}
    ) == pytest.approx(original)


def test_saved_model_scores_edge_case_events_independently_of_label(
    spark, awkward_tables, root
):
    events_df = inputs.events(spark, awkward_tables)
    model = event_models.fit_blast_model(events_df)
    model.save(root)
    relabelled_df = events_df.withColumn("event_type", lit("explosion"))
    original_scores, reloaded_scores = (
        rows(event_models.blast_probabilities(*args), "event_id", "blast_probability")
        for args in ((model, events_df), (PipelineModel.load(root), relabelled_df))
    )
    assert original_scores == reloaded_scores
    assert all(0 <= probability <= 1 for _, probability in original_scores)


@pytest.mark.parametrize(
    ("event_type", "expected"), [(None, 0.5), ("tectonic", 0), ("explosion", 1)]
)
def test_blast_model_fits_unlabelled_or_single_class_data(spark, event_type, expected):
    events_df = make_catalogue(
        spark, [make_feature(event_id, type=event_type) for event_id in "ab"]
    )
    scored_df = event_models.blast_probabilities(
        event_models.fit_blast_model(events_df), events_df
    )
    assert scored_df.first().blast_probability == pytest.approx(expected, abs=0.01)


def test_forecast_outperforms_previous_day_baseline(spark, supplied_tables):
    forecast_pdf = seismicity.daily_count_forecast(spark, supplied_tables).toPandas()
    daily_counts_sql = """
        SELECT country_code, event_date, count(*) AS n
        FROM catalogue JOIN countries USING (latitude, longitude) GROUP BY ALL"""
    counts = (
        run_sql(supplied_tables, daily_counts_sql)
        .to_pandas()
        .set_index(["country_code", "event_date"])
        .n
    )
    actual_counts, lagged_counts = (
        counts.reindex(zip(forecast_pdf.country_code, days), fill_value=0).to_numpy()
        for days in (
            forecast_pdf.forecast_date,
            forecast_pdf.forecast_date - pd.Timedelta(days=1),
        )
    )
    assert len(forecast_pdf) == 31 * forecast_pdf.country_code.nunique()
    np.testing.assert_array_equal(forecast_pdf.actual_count, actual_counts)
    baseline_rmsle = rmse(np.log1p(lagged_counts) - np.log1p(actual_counts))
    assert (
        rmse(np.log1p(forecast_pdf.predicted_count) - np.log1p(actual_counts))
        <= 0.9 * baseline_rmsle
    )


def test_forecast_ignores_events_on_or_after_forecast_date(spark):
    def run_forecast(event_count):
        time_expr = f"{NOON_MS} + (if(id < 900, pmod(hash(id), 60) - 60, id % 3)) * {DAY_MS}L AS time_ms"
        events_df = spark.range(event_count).selectExpr(
            "'AA' AS country_code", time_expr
        )
        return forecast_daily_counts(events_df, DateWindow(DAY_1, DAY_2)).first()

    history_only = run_forecast(900)
    with_future_events = run_forecast(1200)
    assert (history_only.actual_count, with_future_events.actual_count) == (0, 100)
    assert with_future_events.predicted_count == pytest.approx(
        history_only.predicted_count
    )


def test_forecast_trains_on_oldest_days_of_long_history(spark):
    def run_forecast(first_id):
        """Return the predicted count. IDs below 1000 add early spikes; ID 1000 is a date outlier."""
        case_prefix = (
            "CASE WHEN id < 1000 THEN 2 * (id % 9) - 300 WHEN id = 1000 THEN -700000 "
        )
        time_expr = f"{NOON_MS} + ({case_prefix} ELSE pmod(hash(id), 300) - 300 END) * {DAY_MS}L AS time_ms"
        events_df = spark.range(first_id, 4000).selectExpr(
            "'AA' AS country_code", time_expr
        )
        return (
            forecast_daily_counts(events_df, DateWindow(DAY_1, DAY_2))
            .first()
            .predicted_count
        )

    assert run_forecast(0) != pytest.approx(run_forecast(1000), rel=1e-3)


def test_zones_are_compact_and_events_are_assigned_to_nearest_centroid(
    spark, supplied_tables, root
):
    clustered_pdf = seismicity.source_zone_clusters(spark, supplied_tables).toPandas()
    centroids_pdf = (
        clustered_pdf.groupby(["zone_id", "centre_lat", "centre_lon"])
        .size()
        .index.to_frame()
    )
    assert len(clustered_pdf) == count_events(supplied_tables)
    assert list(centroids_pdf.zone_id) == list(range(32))
    event_vectors = unit_vectors(clustered_pdf.latitude, clustered_pdf.longitude)
    squared_distances = 2 - 2 * event_vectors.T @ unit_vectors(
        centroids_pdf.centre_lat, centroids_pdf.centre_lon
    )
    np.testing.assert_array_equal(
        squared_distances.argmin(axis=1), clustered_pdf.zone_id
    )
    assert (
        squared_distances.min(axis=1).mean() <= 0.03 * event_vectors.var(axis=1).sum()
    )

    refitted_layer = zones.fit_zones(
        inputs.events(spark, supplied_tables).repartition(3), root
    )
    assert rows(read_layer(spark, refitted_layer)) == list(
        centroids_pdf.itertuples(index=False)
    )


def test_triggering_model_identifies_background_events_in_simulated_catalog(
    spark, root
):
    rng, features = np.random.default_rng(2), []
    for n in range(1500):
        (lon, lat), time = rng.uniform(0, 4, 2), NOON_MS + rng.integers(365 * DAY_MS)
        mag = 2 + rng.exponential(0.45)
        features.append(make_feature(f"background-{n}", lon, lat, time=time, mag=mag))
        for k in range(rng.poisson(0.2 * np.exp(1.6 * (mag - 2)))):
            delay = min(0.02 * rng.pareto(0.5), 20) * DAY_MS
            position = rng.normal((lon, lat), 0.02)
            event_id = f"triggered-{n}-{k}"
            features.append(
                make_feature(event_id, *position, time=time + int(delay), mag=2.2)
            )
    # Add large mainshocks and aftershocks near the antimeridian, a regular tile edge and the pole.
    for lon, lat, step in (
        (179.995, -17.0, 0.01),
        (-0.005, -0.005, 0.01),
        (40.0, 89.995, 170.0),
    ):
        features.append(make_feature(f"background-{lat}", lon, lat, mag=7.5))
        for lon_offset, delay in ((step, 600_000), (-step, 600_000), (0, 1000)):
            coords = (lon + lon_offset + 180) % 360 - 180, lat
            features.append(
                make_feature(f"planted-{coords}", *coords, time=NOON_MS + delay)
            )
    features.append(make_feature("background-ancient", time=-5 * 10**12))
    excitations = triggering.measure_excitations(make_catalogue(spark, features))
    assert not triggering.fit_triggering(excitations, max_passes=3).converged
    triggering.fit_triggering(excitations).save(spark, root)
    model = triggering.TriggeringModel.load(spark, root)

    scored_pdf = (
        triggering.background_probabilities(model, excitations)
        .drop("event_ts")
        .toPandas()
    )
    is_background = scored_pdf.event_id.str.startswith("background")
    assert area_under_roc(is_background, scored_pdf.background_probability) >= 0.9
    assert scored_pdf.background_probability.mean() == pytest.approx(
        is_background.mean(), abs=0.1
    )
    aftershocks_pdf = scored_pdf[scored_pdf.event_id.str.startswith("planted")]
    assert (
        len(aftershocks_pdf) == 9
        and aftershocks_pdf.background_probability.max() < 0.01
    )
    assert model.converged and model.periods.index.min() < 0


def test_distant_aftershocks_of_large_mainshock_are_classified_as_triggered(spark):
    # Simulate a year of background events, one large mainshock and aftershocks 200 to 1,500 km away.
    rng = np.random.default_rng(3)
    features = [
        make_feature(f"background-{n}", *rng.uniform(-2, 2, 2), time=time, mag=2.5)
        for n, time in enumerate(
            NOON_MS + rng.integers(-180 * DAY_MS, 180 * DAY_MS, 300)
        )
    ]
    features.append(make_feature("great", 0.0, 0.0, mag=8.0))
    for n, coords in enumerate([(1.8, 0.0), (-1.8, 0.0), (0.0, 3.6), (0.0, -13.5)], 1):
        features.append(
            make_feature(f"follower-{n}", *coords, time=NOON_MS + n * 20_000, mag=2.5)
        )
    excitations = triggering.measure_excitations(make_catalogue(spark, features))
    model = triggering.fit_triggering(excitations)
    scored_df = triggering.background_probabilities(model, excitations)
    probabilities = pd.Series(
        dict(rows(scored_df, "event_id", "background_probability"))
    )
    assert probabilities.filter(like="follower").max() < 0.01
    assert probabilities.filter(like="background").mean() > 0.9


def test_excitation_has_global_coverage_and_wide_kernels_integrate_to_one(spark):
    count = 4000
    lats = np.degrees(np.arcsin((2 * np.arange(count) + 1) / count - 1))
    lons = np.arange(count) * 137.50776 % 360 - 180
    lattice_features = [
        make_feature(f"{n}", lons[n], lats[n], time=NOON_MS + 1) for n in range(count)
    ]
    events_df = make_catalogue(
        spark, [make_feature("source", 170.0, 60.0, mag=3.0), *lattice_features]
    )
    excitation_df = excitation.with_excitation(events_df).where("event_id != 'source'")
    actual = np.array(
        [levels for _, levels in rows(excitation_df, "event_id", "excitation")]
    )
    assert len(actual) == count and actual.any(axis=1).all()

    region_count = 510.1e6 / excitation.REGION_TILING.side_km**2
    for levels, (radius_km, decay_ms, _) in zip(actual.T, excitation.TERMS):
        if radius_km > 1000:
            assert levels.mean() * region_count * decay_ms / DAY_MS == pytest.approx(
                1, rel=0.05
            )


@pytest.mark.usefixtures("as_if_large")
def test_excitation_sums_all_strictly_earlier_events_across_slices(spark):
    rng = np.random.default_rng(4)
    times = NOON_MS + (10 ** rng.integers(0, 22, 300) ** 0.75).astype(int)
    mags = rng.uniform(0, 7, 300)
    features = [make_feature(f"{n:03}", time=times[n], mag=mags[n]) for n in range(300)]
    excitation_df = excitation.with_excitation(make_catalogue(spark, features))
    actual = np.array(
        [levels for _, levels in rows(excitation_df, "event_id", "excitation")]
    )

    delays = times[:, None] - times
    for levels, (_, decay_ms, slope) in zip(actual.T, excitation.TERMS):
        expected = (
            (delays > 0) * np.exp(slope * mags - np.abs(delays) / decay_ms)
        ).sum(axis=1)
        np.testing.assert_allclose(
            levels / levels.max(), expected / expected.max(), atol=1e-6
        )


def generate_swarms(spark, count):
    """Generate swarms near the poles, antimeridian and (0, 0). A third of events share a timestamp."""
    rng = np.random.default_rng(5)
    centres = rng.choice(
        [(0.0, 0.0), (180.0, -17.0), (40.0, 89.9), (-100.0, -90.0)], count
    )
    coords = rng.normal(centres, 10 ** rng.uniform(-2, 1.5, (count, 1))).clip(
        (-180, -90), (180, 90)
    )
    delays = (rng.integers(-1, 2, count) * 10 ** rng.uniform(0, 11, count)).astype(int)
    features = [
        make_feature(
            f"{n:04}", *coords[n], time=NOON_MS + delays[n], mag=rng.uniform(0, 7)
        )
        for n in range(count)
    ]
    return make_catalogue(spark, features)


def test_triggering_model_materializes_bounded_rows_per_event(spark, monkeypatch):
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    for module in (excitation, triggering):
        monkeypatch.setattr(module, "materialize", materialize_spy)
    triggering.measure_excitations(generate_swarms(spark, 5000))
    *intermediate_counts, rows_read_per_pass = (df.count() for df in materialized_dfs)
    assert sum(intermediate_counts) <= 3 * 5000
    assert rows_read_per_pass <= 5000 / 20


@pytest.mark.parametrize(
    ("query", "is_sound"),
    [
        (seismicity.triggering_model_fit, "background_probability BETWEEN 0 AND 1"),
        (seismicity.suspect_report_scores, "suspect_score BETWEEN 0 AND 1e6"),
        (seismicity.source_zone_clusters, "zone_id BETWEEN 0 AND 31"),
    ],
)
def test_model_output_is_in_range_for_all_edge_case_events(
    spark, awkward_tables, query, is_sound
):
    assert query(spark, awkward_tables).where(is_sound).count() == count_events(
        awkward_tables
    )
