"""Test that streams match batch results regardless of batching, arrival order and restarts."""

from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, timestamp_seconds

from seismolake.analytics.aftershocks import neighbour_counts
from seismolake.functions.times import DAY_MS, HOUR_MS
from seismolake.layout import CuratedLake
from seismolake.operators.flatten import flatten
from seismolake.operators.place_index import GREAT_CIRCLE, build_place_index
from seismolake.operators.revisions import current_events
from seismolake.plans.bronze import land_bronze
from seismolake.plans.replay import replay
from seismolake.queries import inputs, plain_sql
from seismolake.sources.layers import read_layer
from seismolake.streaming.activity import (
    DeduplicatedRollup,
    SlidingActivity,
    SwarmSessionizer,
)
from seismolake.streaming.responses import PayloadIngest
from seismolake.streaming.revisions import HighSignificanceAlerts, RevisedKpis
from seismolake.streaming.runs import IncrementalRuns, LateArrivals
from tests.builders import (
    DAY_1,
    DAY_2,
    NOON_MS,
    list_data_files,
    make_feature,
    gazetteer,
    make_payload,
    make_record,
    records,
    make_response,
    responses,
)
from tests.compare import run_sql, assert_same_table, rows

ARRIVAL_ORDER_QUERIES = {
    "shuffled": "FROM quake_features ORDER BY hash(row_number() OVER ())",
    "by_run": "FROM quake_features ORDER BY run_date, record_id",
    "responses": "FROM feed_responses ORDER BY response_id",
}


def place_index(spark, tables):
    places_df = inputs.gazetteer(spark, tables).select(
        "place_id", "plat", "plon", "country_code"
    )
    return build_place_index(places_df, GREAT_CIRCLE)


def deliver_in_batches(tables, arrival_order, input_dir):
    """Write a table to the input directory as three Parquet files, yielding after each."""
    table = run_sql(tables, ARRIVAL_ORDER_QUERIES[arrival_order])
    input_dir.mkdir()
    batch_size = len(table) // 3 + 1
    for part in range(3):
        pq.write_table(
            table.slice(part * batch_size, batch_size), input_dir / f"{part}.parquet"
        )
        yield part


def deliver_and_process(spark, job, input_dir, *new_records):
    records(spark, *new_records).write.parquet(str(input_dir), "append")
    job.catch_up(str(input_dir))


def test_ingests_each_response_once_with_one_file_per_trigger(
    spark, awkward_tables, tmp_path, root
):
    input_dir = tmp_path / "inbox"
    job = PayloadIngest(spark, root)
    for part in deliver_in_batches(awkward_tables, "responses", input_dir):
        if part > 0:
            job.catch_up(str(input_dir), maxFilesPerTrigger="1")
    expected = run_sql(
        awkward_tables, plain_sql.read_raw_statement("stream_payload_ingest")
    )
    assert_same_table(job.result().toArrow(), expected)
    expected_rejected = run_sql(
        awkward_tables, "SELECT response_id, body FROM payloads WHERE NOT usable"
    )
    assert_same_table(
        job.rejected().select("response_id", "body").toArrow(), expected_rejected
    )


def test_running_stream_deduplicates_redelivered_records(spark, tmp_path, root):
    job = DeduplicatedRollup(spark, root)
    initial_df = records(spark, make_record(1, DAY_1, "a"))
    input_dir = str(tmp_path / "inbox")
    initial_df.write.parquet(input_dir)
    (query,) = job.start(input_dir, every="1 second")
    try:
        query.processAllAvailable()
        initial_df.union(records(spark, make_record(2, DAY_1, "a"))).write.parquet(
            input_dir, "append"
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows(job.result(), "event_date", "quake_count") == [(DAY_1, 2)]


def test_revision_retracts_event_from_previous_group(spark, tmp_path, root, countries):
    job = RevisedKpis(spark, root, countries)
    input_dir = tmp_path / "inbox"
    first_batch = [
        make_record(1, DAY_1, "a", mag=7.0),
        make_record(2, DAY_1, "b"),
        make_record(3, DAY_1, "c", sig=600),
    ]
    deliver_and_process(spark, job, input_dir, *first_batch)
    deliver_and_process(
        spark,
        job,
        input_dir,
        make_record(4, DAY_2, "a", lon=-9.0),
        make_record(5, DAY_2, "c", mag=None),
    )
    assert rows(job.result()) == [
        (DAY_1, "EE", "Low", 2, 2.0, 2.0),
        (DAY_1, "WW", "Low", 1, 2.0, 2.0),
    ]


def test_late_report_merges_two_sessions(spark, tmp_path, root):
    job = SwarmSessionizer(spark, root, min_events=1)
    input_dir = tmp_path / "inbox"
    times = [NOON_MS, NOON_MS + 12 * HOUR_MS, NOON_MS + 18 * HOUR_MS + 1]
    deliver_and_process(
        spark,
        job,
        input_dir,
        *(make_record(n, DAY_1, "a", time=time) for n, time in enumerate(times)),
    )
    assert rows(job.result(), "event_count") == [(1,)] * 3
    deliver_and_process(
        spark, job, input_dir, make_record(9, DAY_2, "b", time=NOON_MS + 6 * HOUR_MS)
    )
    assert rows(
        job.result(), "unix_millis(first_ts)", "unix_millis(last_ts)", "event_count"
    ) == [
        (times[0], times[1], 2),
        (times[2], times[2], 1),
    ]


def test_incremental_runs_do_not_rewrite_unaffected_partitions(
    spark, tmp_path, root, countries
):
    job = IncrementalRuns(spark, root, countries)
    input_dir = tmp_path / "inbox"
    deliver_and_process(
        spark, job, input_dir, make_record(1, DAY_1, "a"), make_record(2, DAY_2, "b")
    )
    day_1_files = [path for path in list_data_files(root) if str(DAY_1) in str(path)]
    deliver_and_process(spark, job, input_dir, make_record(3, DAY_2, "c"))
    assert rows(job.result(), "run_date", "event_count") == [(DAY_1, 1), (DAY_2, 2)]
    assert len(day_1_files) == 4 and all(path.exists() for path in day_1_files)


def corrupt_parquet_data(path):
    """Zero out a Parquet file's data pages so that row reads fail, leaving the footer intact."""
    data = path.read_bytes()
    footer_size = 8 + int.from_bytes(data[-8:-4], "little")
    path.write_bytes(
        data[:4] + bytes(len(data) - footer_size - 4) + data[-footer_size:]
    )
    path.with_name(f".{path.name}.crc").unlink()


@pytest.mark.parametrize(
    "job_class",
    [RevisedKpis, LateArrivals, SlidingActivity, SwarmSessionizer, DeduplicatedRollup],
)
def test_micro_batch_does_not_read_stored_rows_for_unaffected_dates(
    spark, tmp_path, root, countries, job_class
):
    job = job_class(spark, root, *([countries] if job_class is RevisedKpis else []))

    def make_record_for_day(day, record_id):
        return make_record(
            record_id,
            DAY_2 + timedelta(days=record_id),
            f"e{day}",
            time=NOON_MS + day * DAY_MS,
        )

    deliver_and_process(
        spark,
        job,
        tmp_path / "inbox",
        *(make_record_for_day(day, day) for day in range(0, 30, 10)),
    )
    for path in list_data_files(root):
        corrupt_parquet_data(path)
    deliver_and_process(
        spark,
        job,
        tmp_path / "inbox",
        make_record_for_day(5, 40),
        make_record_for_day(40, 41),
    )
    deliver_and_process(
        spark,
        job,
        tmp_path / "inbox",
        make_record_for_day(5, 42),
        make_record_for_day(40, 43),
    )


def test_alert_is_emitted_once_when_clock_moves_backwards(
    spark, tmp_path, root, monkeypatch
):
    index = build_place_index(gazetteer(spark, (1, "AA", 0.0, 0.0)), GREAT_CIRCLE)
    for record_id, sig in enumerate([60, 600, 700]):
        monkeypatch.setattr(
            F, "current_timestamp", lambda: timestamp_seconds(lit(-sig // 500))
        )
        job = HighSignificanceAlerts(spark, root, index)
        deliver_and_process(
            spark, job, tmp_path / "inbox", make_record(record_id, DAY_1, "a", sig=sig)
        )
    assert rows(job.result(), "record_id", "upgraded") == [(1, True)]


def test_bronze_records_are_valid_input_for_streaming_and_analytics(
    spark, tmp_path, root, countries
):
    body = make_payload(
        make_feature("main", mag=" 6.5 ", net="aa"),
        make_feature("after", time=NOON_MS + 5),
    )
    responses_df = responses(
        spark, make_response(7, DAY_1, body), make_response(-3, DAY_2, body)
    )
    bronze_result = land_bronze(
        responses_df, CuratedLake(f"{root}/landed"), [DAY_1, DAY_2], typed=True
    )
    bronze_df = read_layer(spark, bronze_result.features.layer)
    assert bronze_df.schema == records(spark).schema

    job = IncrementalRuns(spark, f"{root}/runs", countries)
    deliver_and_process(
        spark, job, tmp_path / "inbox", *bronze_df.toArrow().to_pylist()
    )
    assert rows(job.result(), "run_date", "event_count") == [(DAY_1, 2), (DAY_2, 2)]
    replay(spark, job.root, "curated", DAY_2, DAY_2, countries, floor=6)
    assert rows(job.result(), "run_date", "event_count") == [(DAY_1, 2), (DAY_2, 1)]
    counts_df = neighbour_counts(current_events(flatten(bronze_df)))
    assert rows(counts_df, "event_id", "after_1d") == [("main", 1)]
