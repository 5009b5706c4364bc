"""Seismic activity around strong events and aftershock decay rates."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, expr, lit, signum, tanh, when

from seismolake.functions.times import DAY_MS
from seismolake.functions.vectors import decayed_sums, range_maxima
from seismolake.operators.filters import min_magnitude
from seismolake.operators.sizing import materialize_lookup
from seismolake.operators.spacetime import (
    Patch,
    as_probes,
    iter_patches,
    reduce_matches,
)
from seismolake.storage import materialize

# Omori-Utsu law: over DECAY_DAYS the rate decays as (days + offset)^-p, with p in DECAY_BOUNDS.
DECAY_DAYS = 30
DECAY_OFFSET_DAYS = 0.05
DECAY_BOUNDS = (0.2, 3.0)

# A constant plus exponentials with these per-day rates approximates the logarithm to nine digits
# over the full delay range.
_EXPONENTIAL_RATES = np.geomspace(0.01, 330, 26)
# Below this probe count, summing the logarithms directly is cheaper.
_MIN_PROBES_FOR_APPROXIMATION = 100

_ORIGIN_COLUMNS = ["time_ms", "latitude", "longitude"]
_ORIGIN_SCHEMA = "time_ms bigint, latitude double, longitude double"


def _materialize_event_locations(events: DataFrame) -> DataFrame:
    return materialize(events.select("event_id", *_ORIGIN_COLUMNS, "mag"))


def _deduplicate_origins(strong_events: DataFrame) -> DataFrame:
    """Keep one event per origin time and location, since duplicates have the same neighbours."""
    return materialize(
        strong_events.groupBy(*_ORIGIN_COLUMNS).agg(F.min("event_id").alias("event_id"))
    )


def neighbour_counts(
    events: DataFrame, min_mag: float = 5.5, radius_km: float = 100
) -> DataFrame:
    """Count events near each strong event in the 7 days before and the 1 and 7 days after."""
    events = _materialize_event_locations(events)
    strong_events = min_magnitude(events, min_mag)
    periods = _deduplicate_origins(strong_events).selectExpr(
        "*",
        f"""stack(3,
            'before', {-7 * DAY_MS}, -1,
            'first_day', 1, {DAY_MS},
            'later', {DAY_MS + 1}, {7 * DAY_MS}
        ) AS (period, opens, closes)""",
    )
    probes = as_probes(
        periods, radius_km, expr("time_ms + opens"), expr("time_ms + closes")
    )
    schema = f"{_ORIGIN_SCHEMA}, period string, events bigint, max_mag double"
    counts = (
        reduce_matches(
            probes, events, _compute_count_and_max_mag, schema, by_place=True
        )
        .groupBy(*_ORIGIN_COLUMNS)
        .agg(
            expr("sum(if(period = 'before', events, 0)) AS before_7d"),
            expr("sum(if(period = 'first_day', events, 0)) AS after_1d"),
            expr("sum(if(period != 'before', events, 0)) AS after_7d"),
            expr("max(if(period != 'before', max_mag, NULL)) AS max_after_mag"),
        )
    )
    return strong_events.join(materialize_lookup(counts), _ORIGIN_COLUMNS).drop(
        *_ORIGIN_COLUMNS
    )


def _compute_count_and_max_mag(probes: pa.Table, events: pa.Table) -> pa.Table:
    mags = events["mag"].fill_null(-np.inf).to_numpy()
    counts = np.zeros(len(probes), np.int64)
    max_mags = np.full(len(probes), -np.inf)
    for patch in iter_patches(probes, events):
        if patch.near is None:
            counts[patch.rows] += patch.stop - patch.first
            patch_max_mags = range_maxima(mags[patch.columns], patch.first, patch.stop)
        else:
            match_mask = patch.matches()
            counts[patch.rows] += np.count_nonzero(match_mask, axis=1)
            patch_max_mags = np.where(match_mask, mags[patch.columns], -np.inf).max(
                axis=1
            )
        max_mags[patch.rows] = np.maximum(max_mags[patch.rows], patch_max_mags)
    return (
        probes.select([*_ORIGIN_COLUMNS, "period"])
        .append_column("events", pa.array(counts))
        .append_column("max_mag", pa.array(max_mags, mask=np.isneginf(max_mags)))
    )


def decay_exponents(
    events: DataFrame,
    min_mag: float = 5.5,
    radius_km: float = 100,
    min_aftershocks: int = 10,
) -> DataFrame:
    """Fit the Omori-Utsu exponent to the aftershocks of each strong event.

    The aftershock count and mean log delay are sufficient statistics for the likelihood.
    """
    events = _materialize_event_locations(events)
    time_ms = col("time_ms")
    strong_events = min_magnitude(events, min_mag)
    probes = as_probes(
        _deduplicate_origins(strong_events),
        radius_km,
        time_ms + 1,
        time_ms + DECAY_DAYS * DAY_MS,
    )
    schema = f"{_ORIGIN_SCHEMA}, followers bigint, log_delays double"
    fits = (
        reduce_matches(probes, events, _sum_log_delays, schema, by_place=True)
        .groupBy(*_ORIGIN_COLUMNS)
        .agg(
            expr("sum(followers) AS follower_count"),
            expr("sum(log_delays) AS log_delays"),
        )
        .filter(col("follower_count") >= min_aftershocks)
        .withColumn(
            "decay_exponent",
            _max_likelihood_exponent(expr("log_delays / follower_count")),
        )
    )
    fitted_events = strong_events.join(materialize_lookup(fits), _ORIGIN_COLUMNS)
    return fitted_events.select("event_id", "follower_count", "decay_exponent")


def _sum_log_delays(probes: pa.Table, events: pa.Table) -> pa.Table:
    origin_times = probes["time_ms"].to_numpy() - round(DECAY_OFFSET_DAYS * DAY_MS)
    event_times = events["time_ms"].to_numpy()
    coefficients = _fit_log_coefficients()
    counts = np.zeros(len(probes), np.int64)
    sums = np.zeros(len(probes))
    for patch in iter_patches(probes, events):
        rows = patch.rows
        patch_times = event_times[patch.columns]
        if patch.near is None and len(rows) >= _MIN_PROBES_FOR_APPROXIMATION:
            counts[rows] += patch.stop - patch.first
            sums[rows] += _approximate_log_delay_sums(
                patch, origin_times[rows], patch_times, coefficients
            )
        else:
            match_mask = patch.matches()
            delay_days = (patch_times - origin_times[rows, None]) / DAY_MS
            counts[rows] += np.count_nonzero(match_mask, axis=1)
            sums[rows] += np.log(np.where(match_mask, delay_days, 1)).sum(axis=1)
    return (
        probes.select(_ORIGIN_COLUMNS)
        .append_column("followers", pa.array(counts))
        .append_column("log_delays", pa.array(sums))
    )


def _fit_log_coefficients() -> np.ndarray:
    """Return the least-squares intercept, then one weight per rate in ``_EXPONENTIAL_RATES``."""
    days = np.geomspace(0.95 * DECAY_OFFSET_DAYS, 1.05 * DECAY_DAYS, 400)
    return np.linalg.lstsq(
        np.exp(-np.outer(days, [0, *_EXPONENTIAL_RATES])), np.log(days), rcond=1e-12
    )[0]


def _approximate_log_delay_sums(
    patch: Patch,
    origin_times: np.ndarray,
    event_times: np.ndarray,
    coefficients: np.ndarray,
) -> np.ndarray:
    """Approximate each probe's sum of log delays, in days, without iterating over its events.

    Unlike a logarithm, an exponential of the delay factors into a probe term and an event term,
    so all probes can share one running sum per rate.
    """
    rates = _EXPONENTIAL_RATES / DAY_MS
    decay_factors = np.exp(
        -np.outer(np.diff(event_times, append=event_times[-1]), rates)
    )
    suffix_sums = decayed_sums(np.ones_like(decay_factors), decay_factors[::-1])[::-1]

    def decay_suffix_sums(index: np.ndarray, excluded_count: int) -> np.ndarray:
        return np.exp(-np.outer(event_times[index] - origin_times, rates)) * (
            suffix_sums[index] - excluded_count
        )

    range_sums = decay_suffix_sums(patch.first, 0) - decay_suffix_sums(
        patch.stop - 1, 1
    )
    return coefficients[0] * (patch.stop - patch.first) + range_sums @ coefficients[1:]


def _max_likelihood_exponent(mean_log_delay: Column) -> Column:
    """Use bisection to find the exponent whose expected log delay equals the observed mean.

    The log delay follows an exponentially tilted uniform distribution. Its normalised mean is
    offset from the interval midpoint by the Langevin function coth(x) - 1/x of the tilt, and
    decreases as the exponent increases.
    """
    min_log_delay = math.log(DECAY_OFFSET_DAYS)
    max_log_delay = math.log(DECAY_DAYS + DECAY_OFFSET_DAYS)
    half_range = (max_log_delay - min_log_delay) / 2
    observed = (mean_log_delay - min_log_delay) / half_range - 1
    low, high = DECAY_BOUNDS

    def apply_bisection_step(exponent: Column, step: Column) -> Column:
        tilt = (1 - exponent) * half_range
        expected = when(F.abs(tilt) < 1e-3, tilt / 3).otherwise(
            1 / tanh(tilt) - 1 / tilt
        )
        return exponent + signum(expected - observed) * (high - low) / F.pow(2, step)

    estimate = aggregate(
        expr("sequence(2, 48)"), lit((low + high) / 2), apply_bisection_step
    )
    return F.round(estimate, 12)
