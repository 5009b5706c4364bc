"""Tests for batch job outputs and the handling of reruns, interruptions and invalid input."""

import json
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, PySparkException

from seismolake import schemas
from seismolake.analytics.quality import audit_payloads
from seismolake.functions.times import DAY_MS
from seismolake.layout import BasicLake, CuratedLake, LegacyLake
from seismolake.operators.flatten import flatten
from seismolake.operators.payloads import payloads_to_records
from seismolake.plans import archive, bronze, curated, legacy, reprocess
from seismolake.plans.basic import run_basic
from seismolake.plans.catalog import merge_reports, open_catalog, save_merged_catalog
from seismolake.plans.conversion import convert_lines
from seismolake.plans.lookups import load_country_lookup, refresh_country_lookup
from seismolake.plans.quarantine import reconcile_row_counts, quarantine_records
from seismolake.plans.replay import PROFILES, replay, restate_gold
from seismolake.plans.serving import GoldTables
from seismolake.queries import jobs
from seismolake.sinks.runs import WrittenRuns, write_runs
from seismolake.sources.external import register_layer
from seismolake.sources.layers import read_features, read_layer
from tests.builders import (
    DAY_1,
    DAY_2,
    DAY_3,
    NOON_MS,
    list_data_files,
    make_feature,
    make_df,
    gazetteer,
    make_payload,
    make_record,
    records,
    make_response,
    responses,
)
from tests.compare import run_sql, rows

DAYS = [DAY_1, DAY_2, DAY_3]


@pytest.fixture
def three_runs(spark):
    return records(
        spark,
        make_record(1, DAY_1, "a"),
        make_record(2, DAY_2, "b", mag=6.0, updated=1),
        make_record(3, DAY_2, "b", mag=5.0, updated=2),
        make_record(4, DAY_3, "c", lon=-5.0),
    )


def test_bronze_preserves_raw_payloads_and_both_layouts_match(spark, root):
    body = make_payload(make_feature("a", note="地震\n"), make_feature("a"))
    lake = CuratedLake(root)
    responses_df = responses(
        spark,
        make_response(1, DAY_1, body),
        make_response(2, DAY_1, body[:-1]),
        make_response(3, DAY_2, "", 503),
    )
    landing = bronze.land_bronze(responses_df, lake, [DAY_1, DAY_2])
    bronze.copy_to_dated_paths(spark, landing.features, lake.dated_features)

    assert rows(read_layer(spark, lake.payloads), "body") == [(body,)]
    assert rows(read_layer(spark, lake.rejected), "rejection") == [
        ("http_503",),
        ("invalid_body",),
    ]
    for path_kwargs in (
        {"path": lake.features.path},
        {"dated_pattern": lake.dated_features},
    ):
        features_df = read_features(spark, [DAY_1, DAY_2], **path_kwargs)
        assert rows(features_df, "run_date", "id") == [(DAY_1, "a")] * 2
    with pytest.raises(ValueError, match="path is required"):
        read_features(spark, [DAY_1])


def test_dated_copy_uses_one_job_for_new_runs_and_rerun_overwrites_only_its_date(
    spark, root
):
    lake, sc = CuratedLake(root), spark.sparkContext

    def land_features(event_id, days):
        response_rows = (
            make_response(n, day, make_payload(make_feature(event_id)))
            for n, day in enumerate(days)
        )
        return bronze.land_bronze(responses(spark, *response_rows), lake, days).features

    backfill = land_features("first", DAYS)
    sc.setLocalProperty("spark.jobGroup.id", root)
    try:
        bronze.copy_to_dated_paths(spark, backfill, lake.dated_features)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    bronze.copy_to_dated_paths(
        spark, land_features("again", [DAY_2]), lake.dated_features
    )

    assert len(sc.statusTracker().getJobIdsForGroup(root)) == 1
    copied_df = read_features(spark, DAYS, dated_pattern=lake.dated_features)
    assert rows(copied_df, "run_date", "id") == [
        (DAY_1, "first"),
        (DAY_2, "again"),
        (DAY_3, "first"),
    ]


def test_basic_job_writes_sorted_rollup_and_reports_row_counts(spark, root):
    body = make_payload(
        make_feature("a", time=None),
        make_feature("", time=NOON_MS + DAY_MS),
        make_feature(None),
        make_feature("b"),
    )
    result = run_basic(
        responses(spark, make_response(1, DAY_1, body)), root, [DAY_2, DAY_3]
    )
    assert rows(result.summary(spark)) == [(DAY_2, 4, 4, 3), (DAY_3, 0, 0, 0)]
    (gold_file,) = list_data_files(BasicLake(root).gold.run_path(DAY_2))
    assert gold_file.read_text().splitlines() == [
        "event_date,quake_count,max_magnitude,avg_magnitude,min_magnitude",
        "2024-02-11,1,2.0,2.0,2.0",
        "2024-02-12,1,2.0,2.0,2.0",
        ",1,2.0,2.0,2.0",
    ]


def test_empty_curated_rerun_clears_its_partition_in_every_layer(
    spark, root, countries
):
    body = make_payload(make_feature("a"), make_feature("weak", mag=0.5))
    lake = CuratedLake(root)
    response_rows = [
        make_response(1, DAY_1, body),
        make_response(2, DAY_2, body),
        make_response(3, DAY_2, None, None),
    ]
    result = curated.run_curated(
        responses(spark, *response_rows), countries, root, [DAY_1, DAY_2], floor=1
    )
    assert result.bronze.features.row_counts == {DAY_1: 2, DAY_2: 2}
    assert (
        result.silver.row_counts
        == result.gold.events.row_counts
        == {DAY_1: 1, DAY_2: 1}
    )

    curated.run_curated(responses(spark), countries, root, [DAY_2])
    for layer in (lake.payloads, lake.features, lake.silver, lake.gold, lake.kpis):
        assert set(rows(read_layer(spark, layer), "run_date")) == {(DAY_1,)}
    assert rows(read_layer(spark, lake.rejected)) == []
    assert [
        len(list_data_files(lake.kpis.run_path(day))) for day in (DAY_1, DAY_2)
    ] == [1, 1]

    replayed = replay(spark, root, "curated", DAY_1, DAY_3, countries)
    assert replayed.events.row_counts == {DAY_1: 2, DAY_2: 0}


def test_stages_reject_missing_arguments(spark, root, three_runs):
    with pytest.raises(ValueError, match="output root"):
        CuratedLake("")
    silver = curated.build_silver(three_runs, CuratedLake(root), [DAY_1])
    with pytest.raises(ValueError, match="gazetteer"):
        curated.build_gold(spark, silver, None, CuratedLake(root))


def test_standalone_gold_build_reads_only_requested_runs(
    spark, root, countries, three_runs
):
    lake = CuratedLake(root)
    curated.build_silver(three_runs, lake, [DAY_1, DAY_3])
    silver = WrittenRuns.from_storage(spark, lake.silver, [DAY_3])
    curated.build_gold(spark, silver, countries, lake)
    assert rows(read_layer(spark, lake.gold), "event_id", "country_code") == [
        ("c", "WW")
    ]
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        WrittenRuns.from_storage(spark, lake.silver, [DAY_2])


def test_replay_rewrites_only_its_date_range(spark, root, countries, three_runs):
    lake = CuratedLake(root)
    reprocess.ResumableJob(three_runs, countries, root, DAYS, "all").run()
    # Corrupt this run's bronze file so that any attempt to read it fails.
    list_data_files(lake.records.run_path(DAY_1))[0].write_text("not Parquet")
    day_1_gold_files = list_data_files(lake.gold.run_path(DAY_1))
    for _ in range(2):
        replay(spark, root, "curated", DAY_2, DAY_3, countries, floor=5.5)
        kpis_df = read_layer(spark, lake.kpis)
        assert rows(kpis_df, "run_date", "max_mag") == [(DAY_1, 2.0), (DAY_2, 6.0)]
    assert list_data_files(lake.gold.run_path(DAY_1)) == day_1_gold_files
    with pytest.raises(ValueError, match="before its start"):
        replay(spark, root, "curated", DAY_2, DAY_1, countries)


def test_basic_replay_matches_original_run(spark, root):
    body = make_payload(make_feature("weak"), make_feature("strong", mag=5.0))
    lake = BasicLake(root)
    responses_df = responses(
        spark,
        make_response(1, DAY_1, body),
        make_response(2, DAY_2, make_payload(make_feature("a"))),
    )
    run_basic(responses_df, root, [DAY_2, DAY_3])
    bronze_files = list_data_files(lake.payloads.path)
    original_rows = [
        rows(read_layer(spark, layer)) for layer in (lake.silver, lake.gold)
    ]

    filtered_result = replay(spark, root, "basic", DAY_1, DAY_3, floor=4.5)
    assert rows(filtered_result.summary(spark)) == [(DAY_2, 2, 1, 1), (DAY_3, 1, 0, 0)]
    assert rows(read_layer(spark, lake.gold), "run_date", "min_magnitude") == [
        (DAY_2, 5.0)
    ]
    replay(spark, root, "basic")
    assert [
        rows(read_layer(spark, layer)) for layer in (lake.silver, lake.gold)
    ] == original_rows
    assert list_data_files(lake.payloads.path) == bronze_files


def test_legacy_replay_removes_duplicates_from_reruns(spark, root, countries):
    responses_df = responses(
        spark,
        make_response(
            1, DAY_1, make_payload(make_feature("a"), make_feature("b", time=2**62))
        ),
    )
    for _ in range(2):
        legacy.run_legacy(responses_df, countries, root, [DAY_1])
    assert read_layer(spark, LegacyLake(root).gold).count() == 3
    for _ in range(2):
        replay(spark, root, "legacy", countries=countries)
    assert rows(read_layer(spark, LegacyLake(root).gold), "id") == [("a",)]
    with pytest.raises(ValueError, match="rebuilt whole"):
        replay(spark, root, "legacy", DAY_1, DAY_2, countries)


@pytest.mark.parametrize("profile", PROFILES)
def test_daily_job_scans_input_once_and_replay_rejects_other_profiles(
    spark, root, countries, profile
):
    scanned_rows = spark.sparkContext.accumulator(0)

    def count_scanned_rows(batches):
        for batch in batches:
            scanned_rows.add(len(batch))
            yield batch

    responses_df = responses(
        spark,
        make_response(1, DAY_1, make_payload(make_feature("a"))),
        make_response(2, DAY_1, ""),
    )
    job = {
        "basic": run_basic,
        "curated": curated.run_curated,
        "legacy": legacy.run_legacy,
    }[profile]
    lookup_args = [] if profile == "basic" else [countries]
    job(
        responses_df.mapInArrow(count_scanned_rows, responses_df.schema),
        *lookup_args,
        root,
        DAYS,
    )
    assert scanned_rows.value == 2

    paths_before = sorted(Path(root).rglob("*"))
    for other_profile in set(PROFILES) - {profile}:
        with pytest.raises(ValueError, match=f"of the {profile} job"):
            replay(spark, root, other_profile, countries=countries)
    assert sorted(Path(root).rglob("*")) == paths_before


def test_gold_is_restated_only_when_gazetteer_changes(spark, root, three_runs):
    lake = CuratedLake(root)
    lookup_path = f"{root}/lookup"
    curated.build_silver(three_runs, lake, DAYS)
    silver_files = list_data_files(lake.silver.path)
    places = [(1, "EE", 0.0, 90.0), (2, "WW", 0.0, -90.0)]
    for gazetteer_rows, expected in (([], [None] * 3), (places, ["EE", "EE", "WW"])):
        assert restate_gold(
            spark,
            root,
            refresh_country_lookup(gazetteer(spark, *gazetteer_rows), lookup_path),
        )
        for layer in (lake.gold, lake.kpis):
            assert [
                code for (code,) in rows(read_layer(spark, layer), "country_code")
            ] == expected

    files_before = list_data_files(root)
    refresh_country_lookup(gazetteer(spark, *reversed(places)), lookup_path)
    assert restate_gold(spark, root, load_country_lookup(spark, lookup_path)) is None
    assert (
        list_data_files(root) == files_before
        and list_data_files(lake.silver.path) == silver_files
    )


def test_large_valid_payload_lands_all_features(spark, root):
    feature_text = json.dumps(make_feature("a", note="x" * 8000))
    count = 160 * 2**20 // len(feature_text)
    body_expr = f"""'{{"metadata": {{"count": {count + 1}}}, "features": [' || repeat('{feature_text},', {count})
        || '{feature_text}]}}' || repeat(' ', int(id)) AS body"""
    response_df = (
        responses(spark, make_response(1, DAY_1, None))
        .drop("body")
        .join(spark.range(0, 1, 1, 1))
    )
    response_df = response_df.selectExpr("*", body_expr).drop("id")
    landing = bronze.land_bronze(response_df, CuratedLake(root), [DAY_1])
    assert landing.features.row_counts == {DAY_1: count + 1}
    assert rows(audit_payloads(response_df), "shape", "count_matches") == [
        ("object", True)
    ]


def test_payloads_to_records_fails_on_record_id_overflow(spark):
    payloads_df = make_df(
        spark, [(2**62, make_payload(make_feature("a")), DAY_1)], schemas.PAYLOADS
    )
    with pytest.raises(PySparkException, match="cannot number"):
        payloads_to_records(payloads_df).collect()


def test_resumed_job_skips_completed_stages_and_overwrites_partial_output(
    spark, root, countries, three_runs
):
    lake = CuratedLake(root)
    reprocess.ResumableJob(three_runs, countries, root, DAYS, "all").silver()
    completed_files = list_data_files(root)
    partial_df = make_df(
        spark, [{"event_id": "leftover", "run_date": DAY_2}], schemas.CURATED_GOLD
    )
    write_runs(partial_df, lake.gold, [DAY_2])

    summary_df = reprocess.ResumableJob(three_runs, countries, root, DAYS, "all").run()
    assert rows(summary_df) == [
        (DAY_1, 1, 1, 1, 1),
        (DAY_2, 2, 1, 1, 1),
        (DAY_3, 1, 1, 1, 1),
    ]
    assert set(completed_files) < set(list_data_files(root))
    assert rows(read_layer(spark, lake.gold), "event_id") == [("a",), ("b",), ("c",)]
    with pytest.raises(ValueError, match="other runs"):
        reprocess.ResumableJob(three_runs, countries, root, [DAY_1], "all").run()


def test_batched_legacy_runs_match_sequential_runs(spark, root, countries):
    responses_df = responses(
        spark,
        make_response(
            1,
            DAY_1,
            make_payload(
                make_feature("first"), make_feature("ahead", time=NOON_MS + 5 * DAY_MS)
            ),
        ),
        make_response(2, DAY_2, make_payload()),
        make_response(
            3,
            DAY_3,
            make_payload(
                make_feature("late"), make_feature("third", time=NOON_MS + 2 * DAY_MS)
            ),
        ),
    )
    result = legacy.run_legacy(responses_df, countries, f"{root}/together", DAYS)
    assert (result.silver_rows, result.gold_rows, result.arrays.filled_runs) == (
        4,
        4,
        [DAY_1, DAY_3],
    )
    for day in DAYS:
        legacy.run_legacy(responses_df, countries, f"{root}/apart", [day])
    for name in ("together", "apart"):
        gold_df = read_layer(spark, LegacyLake(f"{root}/{name}").gold)
        assert rows(gold_df, "id") == [("ahead",), ("ahead",), ("first",), ("third",)]


def test_unreadable_array_file_is_reported_and_skipped(spark, root):
    lake = LegacyLake(root)
    text = json.dumps([make_feature("a"), make_feature("b")], indent=2)
    files_df = make_df(
        spark, [(text, DAY_1), (text[:-5], DAY_1), ("[]", DAY_1)], schemas.ARRAY_FILES
    )
    write_runs(files_df, lake.arrays, [DAY_1])
    assert legacy.append_silver(spark, lake, [DAY_1]).row_count == 2
    assert legacy.append_silver(spark, lake, [DAY_2]).row_count == 0
    assert rows(read_layer(spark, lake.unreadable), "run_date", "shape") == [
        (DAY_1, "invalid")
    ]


def test_conversion_stores_or_quarantines_every_line(spark, root):
    texts = [
        json.dumps(make_feature("a", mag="n/a", extra=[1])),
        '{"id": "cut',
        " ",
        None,
    ]
    line_rows = [(n, DAY_1, text) for n, text in enumerate(texts)]
    lines_df = make_df(
        spark, line_rows, "line_id bigint, run_date date, line_text string"
    )
    result = convert_lines(lines_df, root, DAYS)
    stored, quarantined = (
        rows(read_layer(spark, output.layer), "line_id", "line_text")
        for output in (result.stored, result.quarantined)
    )
    assert (len(stored), stored + quarantined) == (1, list(enumerate(texts)))


def test_quarantine_preserves_full_records_and_reconciles_row_counts(
    spark, root, three_runs
):
    rejected_df = read_layer(spark, quarantine_records(three_runs, root, DAYS).layer)
    superseded_df = three_runs.filter("record_id = 2")
    assert (
        rejected_df.select(*superseded_df.columns).collect() == superseded_df.collect()
    )
    with pytest.raises(RuntimeError, match="2024-02-13"):
        reconcile_row_counts(
            three_runs, three_runs.filter("record_id IN (1, 3)"), rejected_df
        )


def test_catalog_tolerates_out_of_order_batches_duplicates_and_failed_merges(
    spark, root
):
    older_df = flatten(records(spark, make_record(1, DAY_3, "a", updated=1)))
    newer_df = flatten(
        records(spark, make_record(2, DAY_1, "a", updated=2, time=NOON_MS + DAY_MS))
    )
    catalog = open_catalog(spark, root)
    merge_reports(catalog, older_df)
    with pytest.raises(PySparkException):
        merge_reports(
            catalog, newer_df.repartition(2).filter("assert_true(rand() > 2) IS NULL")
        )
    assert rows(catalog.read(), "event_date") == [(DAY_1,)]
    for batch_df in (newer_df, older_df):
        merge_reports(open_catalog(spark, root), batch_df)
    actual = rows(
        catalog.read(), "event_date", "record_id", "first_run_date", "last_run_date"
    )
    assert actual == [(DAY_2, 2, DAY_1, DAY_3)]


def test_merge_does_not_read_existing_data_files(spark, root):
    catalog = open_catalog(spark, root)
    merge_reports(
        catalog, flatten(records(spark, make_record(1, DAY_1, "a", updated=2)))
    )
    original_contents = {path: path.read_bytes() for path in list_data_files(root)}
    for path in original_contents:
        path.write_text("made-up damage")
    merge_reports(
        catalog, flatten(records(spark, make_record(2, DAY_2, "a", updated=1)))
    )
    for path, content in original_contents.items():
        path.write_bytes(content)
    assert rows(catalog.read(), "record_id", "last_run_date") == [(1, DAY_2)]


def test_every_reported_id_maps_to_its_merged_event(spark, root):
    reports_df = records(
        spark,
        make_record(1, DAY_1, "a", ids=",a,x,", net="aa"),
        make_record(2, DAY_1, None, ids="x, B"),
        make_record(3, DAY_1, " b", net="bb"),
        make_record(4, DAY_1, "a,b"),
        make_record(5, DAY_1, ""),
        make_record(6, DAY_1, " "),
    )
    layers = save_merged_catalog(flatten(reports_df), root)
    merged_df, id_mapping_df = (read_layer(spark, layer) for layer in layers)
    assert rows(id_mapping_df) == [
        ("", ""),
        (" ", " "),
        (" b", " b"),
        ("a", " b"),
        ("a,b", "a,b"),
    ]
    assert rows(merged_df.filter("merged_count > 1"), "event_id", "net_count") == [
        (" b", 2)
    ]


def test_reregistering_and_dropping_tables_preserves_data_files(
    spark, root, countries, three_runs
):
    lake = CuratedLake(root)
    gold_tables = GoldTables(spark, "some")
    curated.build_gold(
        spark, curated.build_silver(three_runs, lake, DAYS), countries, lake
    )
    files_before = list_data_files(root)
    for _ in range(2):
        gold_tables.register(lake)
        assert (
            rows(spark.table("some_agreement"), "event_rows", "kpi_events")
            == [(1, 1)] * 3
        )
    with pytest.raises(ValueError, match="not an external table"):
        register_layer(spark, "some_agreement", lake.gold)
    spark.sql("DROP TABLE some_events")
    spark.sql("DROP TABLE some_kpis")
    assert list_data_files(root) == files_before


def test_append_only_layer_can_be_registered_as_sql_table(spark, root, countries):
    responses_df = responses(
        spark, make_response(1, DAY_1, make_payload(make_feature("a")))
    )
    legacy.run_legacy(responses_df, countries, root, [DAY_1])
    register_layer(spark, "appended_gold", LegacyLake(root).gold)
    assert rows(spark.sql("SELECT id, country_code FROM appended_gold")) == [
        ("a", "EE")
    ]


def test_run_with_missing_kpis_is_reported_as_mismatch(
    spark, root, countries, three_runs
):
    lake = CuratedLake(root)
    gold_tables = GoldTables(spark, "halfway")
    curated.build_gold(
        spark, curated.build_silver(three_runs, lake, [DAY_1]), countries, lake
    )
    gold_tables.register(lake)
    assert rows(gold_tables.disagreements()) == []
    new_silver = curated.build_silver(three_runs, lake, [DAY_3])
    curated.build_gold_events(spark, new_silver, countries, lake)
    gold_tables.refresh()
    assert rows(gold_tables.disagreements()) == [(DAY_3, "WW", 1, 0, None)]


def test_archive_directory_layout_is_written_and_unchanged_by_migration(
    spark, root, awkward_tables
):
    source_df = spark.read.parquet(f"{awkward_tables}/report_archive.parquet")
    archive_layer = archive.append_to_folders(source_df, f"{root}/old")
    files_before = list_data_files(archive_layer.path)
    directories = {
        str(path.parent.relative_to(archive_layer.path)) for path in files_before
    }
    assert directories == {".", "2023", "2023/06", "2023/06/rerun/2", "a/b"}

    archive_df = read_layer(spark, archive_layer, recursive=True)
    migrated_rows = rows(
        read_layer(spark, archive.migrate_archive(archive_df, f"{root}/new"))
    )
    assert (
        rows(read_layer(spark, archive.migrate_archive(archive_df, f"{root}/new")))
        == migrated_rows
    )
    with pytest.raises(ValueError, match="holds the archive"):
        archive.migrate_archive(archive_df, root)
    assert list_data_files(archive_layer.path) == files_before


def test_appending_to_existing_and_new_archive_folders_preserves_all_rows(spark, root):
    for batch in (
        [("a", "x/y"), ("b", "x/y/")],
        [("c", "x"), ("d", "x/y"), ("e", "x/y/z")],
    ):
        archive_layer = archive.append_to_folders(
            make_df(spark, batch, "id string, folder string"), root
        )
    assert rows(read_layer(spark, archive_layer, recursive=True), "id") == [
        (name,) for name in "abcde"
    ]
    directories = {str(path.parent.relative_to(root)) for path in list_data_files(root)}
    assert directories == {"x", "x/y", "x/y/z"}


def test_archive_rejects_path_traversal(spark, root):
    with pytest.raises(PySparkException, match="not a plain relative path"):
        archive.append_to_folders(
            make_df(spark, [("a", "../x")], "id string, folder string"), root
        )
    assert list_data_files(Path(root).parent) == []


def test_geojson_export_contains_exactly_the_filtered_events(spark, awkward_tables):
    expected_sql = "FROM catalogue WHERE mag >= 2.5 AND event_date BETWEEN '2024-02-12' AND '2024-02-29'"
    expected = {
        event["event_id"]: event
        for event in run_sql(awkward_tables, expected_sql).to_pylist()
    }
    exported = jobs.window_geojson_export(spark, awkward_tables).toArrow().to_pylist()
    assert sorted(row["event_id"] for row in exported) == sorted(expected) != []
    for row in exported:
        event = expected[row["event_id"]]
        property_columns = {
            "time": "time_ms",
            "updated": "updated_ms",
            "magType": "mag_type",
        }
        position = [event["longitude"], event["latitude"], event["depth_km"]]
        assert json.loads(row.pop("feature_json")) == {
            "type": "Feature",
            "id": event["event_id"],
            "geometry": {"type": "Point", "coordinates": position},
            "properties": {
                name: event[property_columns.get(name, name)]
                for name in schemas.READ_PROPERTIES
            },
        }
        assert row.items() <= event.items()
