"""Test run partitions, exports and batch tables: reruns, empty runs, failures and round trips."""

import csv
import json
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from seismolake import storage
from seismolake.layout import Layer, LegacyLake
from seismolake.operators.flatten import with_run_date
from seismolake.operators.payloads import parse_payloads
from seismolake.sinks.batches import BatchLog, KeyedTable, BatchRange
from seismolake.sinks.files import append_layer, export_report, write_feature_arrays
from seismolake.sinks.runs import FileLayout, write_runs
from seismolake.sources.layers import read_layer, read_runs, list_runs
from tests.awkward import TEXTS
from tests.builders import (
    DAY_1,
    DAY_2,
    DAY_3,
    list_data_files,
    make_df,
    make_payload,
    make_response,
    responses,
)
from tests.compare import rows

NOTE_SCHEMA = "note string, n int, run_date date"
KEY_VALUE_SCHEMA = "key string, value int"


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
@pytest.mark.parametrize("files", list(FileLayout))
def test_rerun_overwrites_only_target_partitions_even_with_empty_input(
    spark, root, file_format, files
):
    layer = Layer(root, NOTE_SCHEMA, file_format)
    days = [DAY_1, DAY_2, DAY_3]
    write_runs(
        make_df(spark, [("old", 0, day) for day in days], NOTE_SCHEMA),
        layer,
        days,
        files,
    )
    day_1_files = list_data_files(layer.run_path(DAY_1))

    rerun_df = make_df(
        spark, [("stray", 1, DAY_1), ("new", 1, DAY_2), ("new", 2, DAY_2)], NOTE_SCHEMA
    )
    assert write_runs(rerun_df, layer, [DAY_2, DAY_3], files).row_counts == {
        DAY_2: 2,
        DAY_3: 0,
    }
    expected = [("new", 1, DAY_2), ("new", 2, DAY_2), ("old", 0, DAY_1)]
    assert rows(read_layer(spark, layer)) == expected

    assert (
        write_runs(rerun_df.filter("n > 5"), layer, [DAY_2, DAY_3], files).filled_runs
        == []
    )
    assert rows(read_layer(spark, layer)) == [("old", 0, DAY_1)]
    assert list_data_files(layer.run_path(DAY_1)) == day_1_files


def test_empty_run_preserves_schema_unless_keep_empty_is_false(spark, root):
    layer = Layer(root, NOTE_SCHEMA)
    empty_df = make_df(spark, [], NOTE_SCHEMA)
    write_runs(empty_df, layer, [DAY_1])
    write_runs(empty_df, layer, [DAY_2], keep_empty=False)
    assert list_runs(spark, layer) == [DAY_1]
    assert spark.read.parquet(root).columns == ["note", "n", "run_date"]
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_runs(spark, layer, [DAY_2])


@pytest.mark.parametrize("run_dates", [None, [None], ["2024-02-12"], "../x"])
def test_rejects_invalid_run_dates(spark, root, run_dates):
    with pytest.raises(ValueError, match="run date is required"):
        write_runs(make_df(spark, [], NOTE_SCHEMA), Layer(root, NOTE_SCHEMA), run_dates)


def test_csv_text_round_trips_with_spark_and_python_readers(spark, root):
    texts = [
        *TEXTS,
        "\\",
        '"',
        '\\"',
        "\r",
        "ends\r\n",
        " ",
        "\t",
        "note",
        "null",
        "x" * 100_000,
    ]
    layer = Layer(root, NOTE_SCHEMA, "csv")
    df = make_df(spark, [(text, n, DAY_1) for n, text in enumerate(texts)], NOTE_SCHEMA)
    write_runs(df, layer, [DAY_1], FileLayout.SINGLE, ["n"])
    assert rows(read_layer(spark, layer), "n", "note") == list(
        enumerate(t or None for t in texts)
    )
    (path,) = list_data_files(root)
    with path.open(newline="", encoding="utf-8") as file:
        assert [row["note"] for row in csv.DictReader(file)] == [
            text or "" for text in texts
        ]


def test_export_overwrites_previous_report_with_single_sorted_file(spark, root):
    layer = Layer(root, "id bigint", "csv")
    export_report(spark.range(100), layer, ["id"])
    assert export_report(spark.range(2, -1, -1, 3), layer, ["id"]) == 3
    assert [path.read_text() for path in list_data_files(root)] == ["id\n0\n1\n2\n"]


def test_append_preserves_existing_files(spark, root):
    layer = Layer(root, "id bigint")
    append_layer(spark.range(2), layer)
    existing_files = list_data_files(root)
    assert [append_layer(spark.range(n), layer) for n in (2, 0)] == [2, 0]
    assert set(existing_files) < set(list_data_files(root))
    assert rows(read_layer(spark, layer)) == [(0,), (0,), (1,), (1,)]


def test_large_run_is_split_across_json_array_files(spark, root):
    response = make_response(1, DAY_1, make_payload(*({"id": n} for n in range(500))))
    payloads_df = with_run_date(parse_payloads(responses(spark, response)), DAY_1)
    layer = LegacyLake(root).arrays
    write_feature_arrays(payloads_df, layer, [DAY_1, DAY_2], file_bytes=1000)
    arrays = [json.loads(path.read_text()) for path in list_data_files(root)]
    assert list_runs(spark, layer) == [DAY_1]
    assert max(map(len, arrays)) < 150
    assert sorted(feature["id"] for array in arrays for feature in array) == list(
        range(500)
    )


def test_batch_log_ignores_uncommitted_and_duplicate_batches(spark, root):
    log = BatchLog(spark, root, KEY_VALUE_SCHEMA)
    make_df(spark, [("half-written", 0)], KEY_VALUE_SCHEMA).write.parquet(
        log.folder(BatchRange(0, 0))
    )
    assert rows(log.read()) == []
    log.append(make_df(spark, [("a", 1)], KEY_VALUE_SCHEMA), 0)
    log.append(make_df(spark, [("offered again", 2)], KEY_VALUE_SCHEMA), 0)
    assert rows(log.read()) == [("a", 1, 0)]


def test_batch_log_compaction_preserves_all_batches(spark, root):
    log = BatchLog(spark, root, "n bigint, day date", day="day", merge_after=3)
    days = [DAY_1, DAY_2] * 5
    for batch_id, day in enumerate(days):
        log.append(make_df(spark, [(batch_id, day)], "n bigint, day date"), batch_id)
    assert (
        log.spans() == [BatchRange(0, 8), BatchRange(9, 9)]
        and len(log.superseded_folders()) == 12
    )
    assert rows(log.read()) == [(n, day, n) for n, day in enumerate(days)]
    assert rows(log.read(first=2, before=4), "n") == [(2,), (3,)]


def test_keyed_table_aggregates_each_batch_once_across_compactions(spark, root):
    def sum_counts(grouped):
        return grouped.agg({"n": "sum"}).toDF("key", "n")

    table = KeyedTable(
        spark, root, "key string, n bigint", ["key"], None, sum_counts, compact_after=2
    )
    for batch_id in (0, 1, 1, 2, 2):
        batch_rows = [(None, 1), (None, 1), (f"k{batch_id}", 1)]
        table.upsert(make_df(spark, batch_rows, "key string, n bigint"), batch_id)
    assert rows(table.read()) == [("k0", 1), ("k1", 1), ("k2", 1), (None, 6)]


def test_keyed_table_applies_upserts_and_deletes_across_compactions(spark, root):
    table = KeyedTable(spark, root, KEY_VALUE_SCHEMA, ["key"], compact_after=2)
    expected = {}
    for batch_id in range(6):
        previous_snapshot = dict(expected)
        changes = [
            (None, batch_id, False),
            (f"k{batch_id}", batch_id, None),
            (f"k{batch_id - 2}", None, True),
        ]
        table.upsert(
            make_df(spark, changes, f"{KEY_VALUE_SCHEMA}, removed boolean"),
            table.next_batch(),
        )
        expected |= {None: batch_id, f"k{batch_id}": batch_id}
        expected.pop(f"k{batch_id - 2}", None)
        assert dict(rows(table.read())) == expected
        assert dict(rows(table.read(before=batch_id))) == previous_snapshot

    active_files = table.read().inputFiles() + table.read(before=5).inputFiles()
    assert table.superseded_folders()
    for folder in table.superseded_folders():
        assert not any(
            "/".join(Path(folder).parts[-2:]) + "/" in file for file in active_files
        )


def test_marker_cannot_be_overwritten(spark, root):
    assert storage.read_marker(spark, f"{root}/done") is None
    storage.write_marker(spark, f"{root}/done", "første")
    with pytest.raises(FileExistsError):
        storage.write_marker(spark, f"{root}/done", "second")
    assert storage.read_marker(spark, f"{root}/done") == "første"


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    first = storage.scratch_folder(spark, "x")
    second = storage.scratch_folder(spark, "x")
    assert first != second
    assert first.startswith(spark.sparkContext.getCheckpointDir())
