"""Conversions from epoch milliseconds. All use UTC and return null outside years 1-9999."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    lit,
    lpad,
    pmod,
    timestamp_add,
    timestamp_millis,
    translate,
    trunc,
    when,
)

HOUR_MS = 3_600_000
DAY_MS = 24 * HOUR_MS

# The first millisecond of year 1 and the last of year 9999.
MIN_MS = -62_135_596_800_000
MAX_MS = 253_402_300_799_999


def midnight_ms(day: date) -> int:
    """Return the start of a UTC day in epoch milliseconds."""
    return (day - date(1970, 1, 1)).days * DAY_MS


def is_valid_epoch_ms(millis: Column) -> Column:
    """Check whether epoch milliseconds fall within years 1-9999."""
    return millis.between(MIN_MS, MAX_MS)


def truncate_to_second(millis: Column) -> Column:
    """Truncate toward zero to a whole second, returning epoch milliseconds."""
    return when(is_valid_epoch_ms(millis), millis - millis % 1000)


def millis_to_ts(millis: Column) -> Column:
    """Convert to a timestamp with millisecond precision."""
    return timestamp_millis(when(is_valid_epoch_ms(millis), millis))


def millis_to_second_ts(millis: Column) -> Column:
    """Convert to a timestamp with second precision, truncating toward zero."""
    return timestamp_millis(truncate_to_second(millis))


def event_date(millis: Column) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    epoch_day = when(is_valid_epoch_ms(millis), floor(millis / DAY_MS))
    return date_from_unix_date(epoch_day.try_cast("int"))


def event_month(millis: Column) -> Column:
    """Convert epoch milliseconds to the first day of the UTC month."""
    return trunc(event_date(millis), "month")


def millis_to_iso(millis: Column) -> Column:
    """Format as ISO 8601 (``2024-02-12T03:04:05+00:00``), with microseconds if non-zero."""
    millis = when(is_valid_epoch_ms(millis), millis)
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    ts_text = timestamp_add("SECOND", floor(millis / 1000), epoch).cast("string")
    micros = pmod(millis, 1000) * 1000
    fraction = concat(lit("."), lpad(micros.cast("string"), 6, "0"))
    return concat(
        translate(ts_text, " ", "T"),
        when(micros > 0, fraction).otherwise(""),
        lit("+00:00"),
    )
