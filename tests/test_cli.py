"""Tests for the CLI, using stored API responses."""

import json

import pytest

from seismolake.cli import main
from tests.builders import (
    DAY_1,
    list_data_files,
    make_feature,
    gazetteer,
    make_payload,
    make_record,
    records,
    make_response,
    responses,
)


@pytest.fixture
def run(spark, tmp_path, root, capsys):
    body = make_payload(
        make_feature("a"), make_feature("a"), make_feature("b", mag=5.0)
    )
    responses(spark, make_response(1, DAY_1, body)).write.parquet(
        f"{tmp_path}/responses"
    )
    records(spark, make_record(1, DAY_1, "a")).write.parquet(f"{tmp_path}/inbox")
    gazetteer(spark, (1, "AA", 0.0, 0.0)).write.parquet(f"{tmp_path}/gazetteer")

    def run_command(command, *inputs):
        main(
            [
                *command.split(),
                f"--root={root}",
                *(f"--{name}={tmp_path}/{name}" for name in inputs),
            ]
        )
        return json.loads(capsys.readouterr().out)

    return run_command


def test_curated_restate_and_replay_commands(run, root):
    summary = run(
        "curated --start 2024-02-11 --end 2024-02-12 --dated-copy",
        "responses",
        "gazetteer",
    )
    assert list_data_files(f"{root}/bronze/2024-02-11_quake_data.json")
    assert [summary[layer][0]["row_count"] for layer in summary] == [3, 2, 2, 1]
    assert summary["silver"][0]["path"] == f"{root}/silver/events/run_date=2024-02-11"
    assert run("restate", "gazetteer", "lookup")["gold"][0]["row_count"] == 2
    replay_summary = run(
        "replay --first 2024-02-01 --last 2024-02-29 --min-magnitude 4", "lookup"
    )
    assert replay_summary["gold"][0]["row_count"] == 1


def test_legacy_basic_and_incremental_commands(run):
    window = "--start 2024-02-11 --end 2024-02-12"
    assert run(f"legacy {window}", "responses", "gazetteer") == {
        "silver_rows": 3,
        "gold_rows": 3,
    }
    assert run(f"basic {window}", "responses")["features"] == 3
    assert run("incremental", "inbox", "gazetteer")["kpis"].endswith("gold/kpis")


def test_rejects_end_date_before_start_date(run):
    with pytest.raises(ValueError, match="before its start"):
        run("basic --start 2024-02-12 --end 2024-02-11", "responses")
