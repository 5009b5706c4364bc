"""The command line for scheduled work: the three daily jobs, replays and incremental runs."""

import argparse
import json
import logging
from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from seismolake import schemas
from seismolake.layout import CuratedLake
from seismolake.operators.filters import DateWindow
from seismolake.operators.place_index import PlaceIndex, build_country_index
from seismolake.plans.basic import run_basic
from seismolake.plans.bronze import copy_to_dated_paths
from seismolake.plans.curated import run_curated
from seismolake.plans.fetch import land_responses, require_usable_responses
from seismolake.plans.legacy import run_legacy
from seismolake.plans.lookups import load_country_lookup, refresh_country_lookup
from seismolake.plans.replay import PROFILES, replay, restate_gold
from seismolake.session import get_session
from seismolake.sinks.runs import WrittenRuns
from seismolake.sources.feed import DEFAULT_POLICY, HttpFeed, RetryPolicy, read_feed
from seismolake.storage import scratch_folder
from seismolake.streaming.runs import FeedToCatalog, IncrementalRuns

Arguments = argparse.Namespace


def _resolve_window(args: Arguments) -> DateWindow:
    return DateWindow.resolve(
        datetime.now(UTC).date(), args.start, args.end, args.lookback_days
    )


def _countries(spark: SparkSession, args: Arguments) -> PlaceIndex:
    """Load or build the country index, refreshing the saved lookup if both paths are given."""
    if args.gazetteer and args.lookup:
        return refresh_country_lookup(
            spark.read.parquet(args.gazetteer), args.lookup
        ).countries
    if args.lookup:
        return load_country_lookup(spark, args.lookup).countries
    if args.gazetteer:
        return build_country_index(spark.read.parquet(args.gazetteer))
    raise ValueError("this job needs --gazetteer, --lookup or both")


def _load_responses(
    spark: SparkSession,
    args: Arguments,
    window: DateWindow,
    min_mag: float | None = None,
) -> DataFrame:
    """Read stored responses if a path is given; otherwise fetch the window from the live feed."""
    if args.responses:
        return spark.read.schema(schemas.RESPONSES).parquet(args.responses)
    policy = RetryPolicy(args.retries, args.backoff_factor, args.timeout)
    responses = read_feed(spark, HttpFeed(args.feed_url), window, min_mag, policy)
    landed = land_responses(responses, scratch_folder(spark, "responses"))
    if not args.allow_gaps:
        require_usable_responses(landed)
    return landed


def _basic(spark: SparkSession, args: Arguments) -> dict:
    """Write every feature of a window as CSV, with a daily rollup."""
    window = _resolve_window(args)
    result = run_basic(_load_responses(spark, args, window), args.root, [window.end])
    return {"features": sum(result.bronze.row_counts.values()), **_report(result)}


def _curated(spark: SparkSession, args: Arguments) -> dict:
    """Clean, deduplicate and enrich a window, and publish its events and KPIs."""
    window = _resolve_window(args)
    countries = _countries(spark, args)
    responses = _load_responses(spark, args, window, args.min_magnitude)
    result = run_curated(
        responses, countries, args.root, [window.start], args.min_magnitude
    )
    if args.dated_copy:
        copy_to_dated_paths(
            spark, result.bronze.features, CuratedLake(args.root).dated_features
        )
    return {
        "bronze": result.bronze.features.report(),
        "silver": result.silver.report(),
        "gold": result.gold.events.report(),
        "kpis": result.gold.kpis.report(),
    }


def _legacy(spark: SparkSession, args: Arguments) -> dict:
    """Append a window to the append-only silver and gold folders."""
    window = _resolve_window(args)
    countries = _countries(spark, args)
    result = run_legacy(
        _load_responses(spark, args, window), countries, args.root, [window.start]
    )
    return {"silver_rows": result.silver_rows, "gold_rows": result.gold_rows}


def _replay(spark: SparkSession, args: Arguments) -> dict:
    """Rebuild the silver and gold of a range of runs from their bronze."""
    countries = None if args.profile == "basic" else _countries(spark, args)
    date_range = args.first, args.last
    return _report(
        replay(
            spark, args.root, args.profile, *date_range, countries, args.min_magnitude
        )
    )


def _restate(spark: SparkSession, args: Arguments) -> dict:
    """Publish all curated gold again if the gazetteer's edition has changed."""
    lookup = refresh_country_lookup(spark.read.parquet(args.gazetteer), args.lookup)
    gold = restate_gold(spark, args.root, lookup)
    return {"edition": lookup.edition, **(_report(gold) if gold else {})}


def _incremental(spark: SparkSession, args: Arguments) -> dict:
    """Take the files that are new in an inbox through all three layers."""
    job_class = FeedToCatalog if args.of == "responses" else IncrementalRuns
    job = job_class(spark, args.root, _countries(spark, args))
    job.catch_up(args.inbox)
    return {"gold": job.lake.gold.path, "kpis": job.lake.kpis.path}


def _report(result: object) -> dict:
    """Convert a job result to a summary dict, reporting its ``events`` field as ``gold``."""
    aliases = {"events": "gold"}
    return {
        aliases.get(name, name): (
            value.report() if isinstance(value, WrittenRuns) else value
        )
        for name, value in vars(result).items()
    }


def _add_pull_options(parser: argparse.ArgumentParser) -> None:
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--feed-url", help="query address of an FDSN event service")
    source.add_argument(
        "--responses", help="Parquet path of responses that were fetched before"
    )
    parser.add_argument(
        "--start", type=date.fromisoformat, help="default: today less the look-back"
    )
    parser.add_argument(
        "--end", type=date.fromisoformat, help="excluded; default: today in UTC"
    )
    parser.add_argument("--lookback-days", type=int, default=1)
    parser.add_argument("--retries", type=int, default=DEFAULT_POLICY.retries)
    parser.add_argument(
        "--backoff-factor", type=float, default=DEFAULT_POLICY.backoff_factor
    )
    parser.add_argument("--timeout", type=float, default=DEFAULT_POLICY.timeout_seconds)
    parser.add_argument(
        "--allow-gaps", action="store_true", help="go on if some day was not fetched"
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="seismolake", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    job_parsers = {}
    for handler in (_basic, _curated, _legacy, _replay, _restate, _incremental):
        job_parsers[handler] = job_parser = subparsers.add_parser(
            handler.__name__.lstrip("_"), help=handler.__doc__
        )
        job_parser.set_defaults(run=handler)
        job_parser.add_argument(
            "--root", required=True, help="folder beneath which the layers lie"
        )
        if handler is not _basic:
            job_parser.add_argument(
                "--gazetteer",
                required=handler is _restate,
                help="Parquet path of places",
            )
            job_parser.add_argument(
                "--lookup", required=handler is _restate, help="saved country index"
            )
    for handler in (_basic, _curated, _legacy):
        _add_pull_options(job_parsers[handler])
    for handler in (_curated, _replay):
        job_parsers[handler].add_argument("--min-magnitude", type=float)
    job_parsers[_curated].add_argument(
        "--dated-copy",
        action="store_true",
        help="also write the features at the older bronze path",
    )
    job_parsers[_replay].add_argument("--profile", choices=PROFILES, default="curated")
    job_parsers[_replay].add_argument(
        "--first", type=date.fromisoformat, default=date.min
    )
    job_parsers[_replay].add_argument(
        "--last", type=date.fromisoformat, default=date.max, help="included"
    )
    job_parsers[_incremental].add_argument(
        "--inbox", required=True, help="folder of Parquet files"
    )
    job_parsers[_incremental].add_argument(
        "--of", choices=("records", "responses"), default="records"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and print a summary of its output as a single line of JSON."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("seismolake").setLevel(logging.INFO)
    print(json.dumps(args.run(SparkSession.getActiveSession() or get_session(), args)))
