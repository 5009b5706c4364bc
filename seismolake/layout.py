"""Storage paths and file formats for each lake layer under an output root."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from seismolake import schemas

# Follow RFC 4180. By default, Spark escapes with backslashes and trims surrounding whitespace.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "emptyValue": "",
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


@dataclass(frozen=True)
class Layer:
    """A directory of data files that share a declared schema."""

    path: str
    schema: str
    format: str = "parquet"
    file_per_row: bool = False

    def __post_init__(self) -> None:
        if not self.path:
            raise ValueError("a layer needs a path")

    @property
    def options(self) -> dict[str, str]:
        """Spark reader and writer options for this layer."""
        if self.file_per_row:
            return {"maxRecordsPerFile": "1", "wholetext": "true"}
        return CSV_OPTIONS if self.format == "csv" else {}

    def run_path(self, run_date: date) -> str:
        """Return the partition directory for a run date."""
        return f"{self.path}/run_date={run_date.isoformat()}"


@dataclass(frozen=True)
class _BaseLake:
    root: str

    def __post_init__(self) -> None:
        if not self.root:
            raise ValueError("an output root is required")

    @property
    def rejected(self) -> Layer:
        """Responses that failed or were not a JSON object, with the rejection reason."""
        return Layer(f"{self.root}/rejected", schemas.REJECTED_RESPONSES)


class BasicLake(_BaseLake):
    """Layers for the basic job. The run date is the end of the run's time window."""

    @property
    def payloads(self) -> Layer:
        return Layer(f"{self.root}/bronze", schemas.PAYLOADS)

    @property
    def silver(self) -> Layer:
        return Layer(f"{self.root}/silver", schemas.BASIC_SILVER, "csv")

    @property
    def gold(self) -> Layer:
        return Layer(f"{self.root}/gold", schemas.BASIC_GOLD, "csv")


class CuratedLake(_BaseLake):
    """Layers for the curated job. The run date is the start of the run's time window."""

    @property
    def payloads(self) -> Layer:
        return Layer(f"{self.root}/bronze/payloads", schemas.PAYLOADS)

    @property
    def features(self) -> Layer:
        """Bronze features as JSON Lines."""
        return Layer(f"{self.root}/bronze/features", schemas.FEATURE_LINES, "text")

    @property
    def dated_features(self) -> str:
        """Path template for the per-run feature files that legacy consumers expect."""
        return f"{self.root}/bronze/{{run_date}}_quake_data.json"

    @property
    def records(self) -> Layer:
        """Bronze features as typed records."""
        return Layer(f"{self.root}/bronze/records", schemas.RECORDS)

    @property
    def silver(self) -> Layer:
        return Layer(f"{self.root}/silver/events", schemas.CURATED_SILVER)

    @property
    def gold(self) -> Layer:
        return Layer(f"{self.root}/gold/events", schemas.CURATED_GOLD)

    @property
    def kpis(self) -> Layer:
        return Layer(f"{self.root}/gold/kpis", schemas.RUN_KPIS, "csv")


class LegacyLake(_BaseLake):
    """Layers for the append-only job. Only bronze is partitioned by run date."""

    @property
    def arrays(self) -> Layer:
        """Bronze features stored as one JSON array per file."""
        return Layer(
            f"{self.root}/bronze", schemas.ARRAY_FILES, "text", file_per_row=True
        )

    @property
    def unreadable(self) -> Layer:
        """Unreadable bronze files that were skipped during a load."""
        return Layer(
            f"{self.root}/unreadable", "run_date date, file_path string, shape string"
        )

    @property
    def silver(self) -> Layer:
        return Layer(f"{self.root}/silver", schemas.LEGACY_SILVER)

    @property
    def gold(self) -> Layer:
        return Layer(f"{self.root}/gold", schemas.LEGACY_GOLD)


def validate_run_dates(run_dates: Iterable[date] | None) -> list[date]:
    """Return sorted, deduplicated run dates. Raise ValueError on a missing or non-date value."""
    dates = [None] if run_dates is None else list(run_dates)
    for run_date in dates:
        if type(run_date) is not date:
            raise ValueError(f"a run date is required, not {run_date!r}")
    return sorted(set(dates))


def in_runs(run_dates: Iterable[date], column: str = "run_date") -> Column:
    """Build a predicate that matches rows with any of the given run dates."""
    literals = ", ".join(
        f"DATE'{run.isoformat()}'" for run in validate_run_dates(run_dates)
    )
    return expr(f"{column} IN ({literals})") if literals else lit(False)


def collect_run_dates(df: DataFrame, column: str = "run_date") -> list[date]:
    """Collect the distinct run dates to the driver. The result is small: at most one per day."""
    return validate_run_dates(
        run_date for (run_date,) in df.select(column).distinct().collect()
    )
