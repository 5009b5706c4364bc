"""Row filters on reports: validity, date windows and minimum magnitude."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, timestamp_millis

from seismolake.functions.geo import epicentre_columns, is_valid_coordinate
from seismolake.functions.times import is_valid_epoch_ms, midnight_ms


@dataclass(frozen=True)
class DateWindow:
    """A half-open range of UTC days, ``[start, end)``, so adjacent windows do not overlap."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(
                f"the window ends on {self.end}, before its start on {self.start}"
            )

    @classmethod
    def resolve(
        cls,
        today: date,
        start: date | None = None,
        end: date | None = None,
        lookback_days: int = 1,
    ) -> "DateWindow":
        """Fill in missing bounds. The lookback is relative to ``today``, even if ``end`` is set."""
        return cls(start or today - timedelta(days=lookback_days), end or today)

    def days(self) -> list[date]:
        """List the window's days."""
        return [
            self.start + timedelta(days=n) for n in range((self.end - self.start).days)
        ]


def filter_valid_keys(reports: DataFrame) -> DataFrame:
    """Keep reports with a non-null id (empty is allowed) and a time in years 1-9999."""
    return reports.filter(
        col("event_id").isNotNull() & is_valid_epoch_ms(col("time_ms"))
    )


def filter_valid_coordinates(reports: DataFrame) -> DataFrame:
    """Keep reports whose epicentre coordinates are non-null and in range."""
    return reports.filter(is_valid_coordinate(*epicentre_columns()))


def filter_valid_reports(reports: DataFrame) -> DataFrame:
    """Keep reports with valid keys and coordinates, as required by the curated layers."""
    return filter_valid_coordinates(filter_valid_keys(reports))


def filter_in_window(reports: DataFrame, window: DateWindow) -> DataFrame:
    """Keep reports whose origin time lies in a window."""
    time = col("time_ms")
    return reports.filter(
        (time >= midnight_ms(window.start)) & (time < midnight_ms(window.end))
    )


def min_magnitude(reports: DataFrame, threshold: float | None) -> DataFrame:
    """Keep reports with a magnitude of at least ``threshold``, or all if it is ``None``."""
    return reports if threshold is None else reports.filter(col("mag") >= threshold)


def filter_since(df: DataFrame, start: date, column: str = "time") -> DataFrame:
    """Keep rows whose timestamp is strictly after 00:00 UTC on ``start``."""
    return df.filter(col(column) > timestamp_millis(lit(midnight_ms(start))))
