"""Reprocessing of stored runs: replay from bronze, and gold restatement for a new gazetteer."""

from datetime import date

from pyspark.sql import SparkSession

from seismolake import storage
from seismolake.layout import BasicLake, CuratedLake, Layer, LegacyLake
from seismolake.operators.place_index import PlaceIndex
from seismolake.plans.basic import BasicRuns, build_basic_layers
from seismolake.plans.curated import GoldRuns, build_gold, build_silver
from seismolake.plans.legacy import LegacyRebuildResult, rebuild_legacy
from seismolake.plans.lookups import CountryLookup
from seismolake.sinks.runs import WrittenRuns
from seismolake.sources.layers import read_features, read_runs, list_runs

PROFILES = ("basic", "curated", "legacy")


def detect_profiles(spark: SparkSession, root: str) -> set[str]:
    """Infer which job profiles wrote to ``root`` from its bronze and silver directory layout."""
    bronze, silver = (
        storage.list_names(spark, f"{root}/{name}") for name in ("bronze", "silver")
    )
    partitions = [name for name in bronze if name.startswith("run_date=")]
    partition_files = (
        storage.list_names(spark, f"{root}/bronze/{partitions[0]}")
        if partitions
        else []
    )
    layout_matches = {
        "basic": [n.endswith(".parquet") for n in partition_files]
        + ["run_date=" in n for n in silver],
        "curated": [
            n in ("payloads", "features", "records", "events") for n in bronze + silver
        ],
        "legacy": [n.endswith(".txt") for n in partition_files]
        + [n.endswith(".parquet") for n in silver],
    }
    return {profile for profile, matches in layout_matches.items() if any(matches)}


def _require_profile(spark: SparkSession, root: str, profile: str) -> None:
    if profile not in PROFILES:
        raise ValueError(
            f"the profile must be one of {', '.join(PROFILES)}, not {profile!r}"
        )
    if other_profiles := detect_profiles(spark, root) - {profile}:
        raise ValueError(
            f"{root} holds layers of the {min(other_profiles)} job, not the {profile} one"
        )


def replay(
    spark: SparkSession,
    root: str,
    profile: str,
    start_date: date = date.min,
    end_date: date = date.max,
    countries: PlaceIndex | None = None,
    floor: float | None = None,
) -> BasicRuns | GoldRuns | LegacyRebuildResult:
    """Rebuild silver and gold from bronze for runs from ``start_date`` to ``end_date`` inclusive.

    ``profile`` must match the job that wrote ``root``; a mismatch raises before any write. Runs
    outside the range are not read or modified. A run is cleared if the minimum magnitude ``floor``
    filters out all its rows. Legacy layers are not partitioned by run, so they are fully rebuilt.
    """
    if end_date < start_date:
        raise ValueError(
            f"the range ends on {end_date}, before its start on {start_date}"
        )
    _require_profile(spark, root, profile)
    if profile == "basic":
        lake = BasicLake(root)
        runs = _list_runs_between(spark, lake.payloads, start_date, end_date)
        return build_basic_layers(
            read_runs(spark, lake.payloads, runs), lake, runs, floor
        )
    if countries is None:
        raise ValueError(f"the {profile} job needs a country index of the gazetteer")
    if profile == "curated":
        lake = CuratedLake(root)
        return build_gold(
            spark,
            _replay_silver(spark, lake, start_date, end_date, floor),
            countries,
            lake,
        )
    if (start_date, end_date, floor) != (date.min, date.max, None):
        raise ValueError(
            "the append-only layers are rebuilt whole, without a range or a floor"
        )
    return rebuild_legacy(spark, LegacyLake(root), countries)


def _list_runs_between(
    spark: SparkSession, layer: Layer, start_date: date, end_date: date
) -> set[date]:
    return {run for run in list_runs(spark, layer) if start_date <= run <= end_date}


def _replay_silver(
    spark: SparkSession,
    lake: CuratedLake,
    start_date: date,
    end_date: date,
    floor: float | None,
) -> WrittenRuns:
    """Rebuild each curated silver run from typed bronze records, falling back to JSON Lines."""
    typed_runs = _list_runs_between(spark, lake.records, start_date, end_date)
    json_runs = (
        _list_runs_between(spark, lake.features, start_date, end_date) - typed_runs
    )
    row_counts = {}
    if typed_runs:
        features = read_runs(spark, lake.records, typed_runs)
        row_counts |= build_silver(features, lake, typed_runs, floor).row_counts
    if json_runs:
        features = read_features(spark, json_runs, lake.features.path)
        row_counts |= build_silver(features, lake, json_runs, floor).row_counts
    return WrittenRuns(lake.silver, row_counts)


def restate_gold(
    spark: SparkSession, root: str, lookup: CountryLookup
) -> GoldRuns | None:
    """Recompute gold events and KPIs for all silver runs using the given country lookup.

    Silver is not modified. No-op if the last restatement completed with this gazetteer version.
    """
    _require_profile(spark, root, "curated")
    lake = CuratedLake(root)
    marker_path = f"{root}/gold/_edition"
    if storage.read_latest_marker(spark, marker_path) == lookup.edition:
        return None
    storage.write_versioned_marker(
        spark, marker_path, f"on the way to {lookup.edition}"
    )
    silver = WrittenRuns.from_storage(spark, lake.silver, list_runs(spark, lake.silver))
    gold = build_gold(spark, silver, lookup.countries, lake)
    storage.write_versioned_marker(spark, marker_path, lookup.edition)
    return gold
