"""Significance score classification.

Two threshold rules are in use. They differ only for null scores and scores equal to a threshold.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lower, when

from seismolake.functions.numbers import to_number

# Score thresholds that separate Low from Moderate, and Moderate from High.
LOW_SIG = 100
HIGH_SIG = 500


def sig_class_left(
    sig: Column,
    low: float = LOW_SIG,
    high: float = HIGH_SIG,
    null_label: str | None = "High",
) -> Column:
    """Classify scores using the gold layer's left-closed bins (lower bound inclusive).

    Published tables label null scores as High; pass ``null_label=None`` to leave them null.
    """
    return (
        when(sig < low, "Low")
        .when(sig < high, "Moderate")
        .when(sig.isNotNull(), "High")
        .otherwise(null_label)
    )


def sig_class_right(
    sig: Column, low: float = LOW_SIG, high: float = HIGH_SIG
) -> Column:
    """Classify scores using right-closed bins; null or malformed scores return null."""
    score = to_number(sig)
    return (
        when(score <= low, "Low")
        .when(score <= high, "Moderate")
        .when(score > high, "High")
    )


def normalize_class(label: Column) -> Column:
    """Map legacy labels to Low, Moderate or High, ignoring case; unknown labels become null."""
    lowered = lower(label)
    return (
        when(lowered == "low", "Low")
        .when(lowered.isin("medium", "moderate"), "Moderate")
        .when(lowered == "high", "High")
    )
