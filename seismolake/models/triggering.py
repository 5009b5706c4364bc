"""A spatio-temporal self-exciting (Hawkes) point process, fitted by expectation-maximisation (EM).

The event rate is a background rate plus the rate triggered by earlier events. As in Marsan and
Lengliné (2008), the triggering kernel is non-parametric; ``excitation`` defines its terms. The
background rate is the product of a regional share and a global rate per 30-day period. The fit can
therefore use every event: sparse early history or an outlier date just yields a low-rate period.
"""

import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import explode, expr

from seismolake.functions.times import DAY_MS
from seismolake.functions.vectors import to_list_array, decayed_sums
from seismolake.models.excitation import (
    EXCESS_MAG_SQL,
    DECAY_TIMES_MS,
    MAGNITUDE_SLOPES,
    RADII_KM,
    REGION_TILING,
    TERM_COLUMNS,
    TERMS,
    with_excitation,
)
from seismolake.storage import materialize

_PERIOD_DAYS = 30
_MIN_RATE = 1e-30

# Triggering that decays over months is indistinguishable from background. This prior favours the
# background by penalising the offspring of terms slower than a few days by up to 30%.
_TERM_PENALTIES = np.array(
    [1 + 0.3 * decay_ms / (decay_ms + 3 * DAY_MS) for _, decay_ms, _ in TERMS]
)

# Every EM pass reads all events, and a few wide rows are much cheaper than many narrow ones.
_BLOCK_EVENTS = 512
_BLOCK_SCHEMA = (
    "event_id array<string>, time_ms array<bigint>, mag array<double>, "
    "region array<bigint>, period array<bigint>, excitation binary"
)

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class TriggeringModel:
    """The fitted parameters, and whether the fit ``converged``.

    ``offspring`` is the expected number of events triggered by a magnitude 3 event, per kernel
    term. ``periods`` holds the global background rate in events per day, and ``regions`` each
    region's share of it. The tiling and the valid date range limit both to about 100,000 values.
    """

    offspring: np.ndarray
    regions: pd.Series
    periods: pd.Series
    converged: bool = False

    def rates(self, blocks: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return each event's background rate and triggered rate."""
        share, per_day = (
            values.reindex(blocks[name].flatten().to_numpy(), fill_value=0).to_numpy()
            for values, name in ((self.regions, "region"), (self.periods, "period"))
        )
        triggered = [
            _unpack_excitation(packed.as_py()) @ self.offspring
            for packed in blocks["excitation"]
        ]
        return share * per_day + _MIN_RATE, np.concatenate(triggered)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the kernel and the two background rate factors as three Parquet tables."""
        kernel = pd.DataFrame(TERMS, columns=TERM_COLUMNS)
        tables = {
            "kernel": pa.table(
                kernel.assign(offspring=self.offspring, converged=self.converged)
            ),
            "regions": pa.table({"region": self.regions.index, "share": self.regions}),
            "periods": pa.table(
                {"period": self.periods.index, "per_day": self.periods}
            ),
        }
        for name, table in tables.items():
            spark.createDataFrame(table).coalesce(1).write.parquet(f"{path}/{name}")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TriggeringModel":
        """Load a model written by ``save``."""
        kernel = spark.read.parquet(f"{path}/kernel").orderBy(TERM_COLUMNS).toPandas()
        regions = (
            spark.read.parquet(f"{path}/regions")
            .toPandas()
            .set_index("region")["share"]
        )
        periods = (
            spark.read.parquet(f"{path}/periods")
            .toPandas()
            .set_index("period")["per_day"]
        )
        return cls(
            kernel["offspring"].to_numpy(), regions, periods, kernel["converged"].all()
        )


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        starts = range(0, len(batch), _BLOCK_EVENTS)
        counts = np.diff([*starts, len(batch)])
        matrix = batch["excitation"].flatten().to_numpy().reshape(-1, len(TERMS))
        packed = [matrix[start : start + _BLOCK_EVENTS].tobytes() for start in starts]
        names = batch.drop_columns("excitation").column_names
        list_columns = {name: to_list_array(batch[name], counts) for name in names}
        yield pa.record_batch(
            {**list_columns, "excitation": pa.array(packed, pa.binary())}
        )


def _unpack_excitation(packed: bytes) -> np.ndarray:
    """Unpack a block's excitation matrix, with a row per event and a column per term."""
    return np.frombuffer(packed, np.float32).reshape(-1, len(TERMS)).astype(float)


@dataclass(frozen=True)
class Excitations:
    """The precomputed model inputs for a catalogue.

    Each row of ``blocks`` holds several hundred events: arrays of their ids, times, magnitudes,
    regions and periods, and their per-term ``excitation`` as a serialised matrix. A day counts as
    observed if it has at least one event, and ``days`` is the number of observed days per period.
    ``exposure`` is the total productivity of all events integrated over those days, per term.
    """

    blocks: DataFrame
    exposure: np.ndarray
    days: pd.Series


def measure_excitations(events: DataFrame) -> Excitations:
    """Precompute all inputs that the fit needs from a catalogue."""
    events = materialize(
        events.select("event_id", "time_ms", "latitude", "longitude", "mag")
    )
    period = expr(f"floor(time_ms / {_PERIOD_DAYS * DAY_MS})")
    features = with_excitation(events).withColumns(
        {"region": REGION_TILING.tile(), "period": period}
    )
    columns = ("string(event_id)", "bigint(time_ms)", "double(mag)", "region", "period")
    blocks = features.selectExpr(*columns, "excitation").mapInArrow(
        _pack_blocks, _BLOCK_SCHEMA
    )
    days, exposure = _compute_exposure(events)
    days_per_period = pd.Series(days // _PERIOD_DAYS).value_counts().sort_index()
    return Excitations(materialize(blocks), exposure, days_per_period)


def _compute_exposure(events: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the observed days and each term's exposure over them.

    One row per day is collected to the driver, so the size is bounded by the valid date range.
    """
    ms_to_midnight = f"({DAY_MS} - pmod(time_ms, {DAY_MS}))"
    sums = (
        f"sum(exp({slope}D * ({EXCESS_MAG_SQL}) - {ms_to_midnight} / double('{decay_ms}')))"
        for decay_ms in ("inf", *DECAY_TIMES_MS)
        for slope in MAGNITUDE_SLOPES
    )
    by_day = events.groupBy(expr(f"floor(time_ms / {DAY_MS}) AS day"))
    table = (
        by_day.agg(expr(f"array({', '.join(sums)}) AS sums")).toArrow().sort_by("day")
    )
    days = table["day"].to_numpy()
    sums = table["sums"].combine_chunks().flatten().to_numpy()
    sums = sums.reshape(len(days), 1 + len(DECAY_TIMES_MS), len(MAGNITUDE_SLOPES))

    def compute_decay(elapsed_days: np.ndarray) -> np.ndarray:
        return np.exp(-np.divide.outer(elapsed_days * DAY_MS, DECAY_TIMES_MS))[
            ..., None
        ]

    end_of_day_levels = decayed_sums(
        sums[:, 1:], compute_decay(np.diff(days, prepend=-np.inf))
    )
    unobserved = end_of_day_levels * (
        1 - compute_decay(np.diff(days, append=np.inf) - 1)
    )
    exposure = sums[:, :1].sum(axis=0) - unobserved.sum(axis=0)
    return days, np.tile(exposure.ravel(), len(RADII_KM))


def fit_triggering(
    excitations: Excitations, tolerance: float = 1e-6, max_passes: int = 300
) -> TriggeringModel:
    """Run EM on all events until the log-likelihood per event improves by less than ``tolerance``.

    If ``max_passes`` is reached first, log a warning and return a model with ``converged=False``.
    """
    blocks = excitations.blocks
    days = excitations.days
    regions = _count_events_by(blocks, "region")
    periods = _count_events_by(blocks, "period")
    block_rdd = _to_array_rdd(blocks, regions.index, periods.index)
    exposure = np.maximum(excitations.exposure, 1e-9) * _TERM_PENALTIES
    num_events = regions.sum()

    def run_m_step(counts: np.ndarray) -> TriggeringModel:
        """Estimate the parameters from the expected event counts per term, region and period."""
        by_term, by_region, by_period = np.split(
            counts, [len(TERMS), len(TERMS) + len(regions)]
        )
        region_shares = pd.Series(by_region / by_region.sum(), regions.index)
        return TriggeringModel(by_term / exposure, region_shares, by_period / days)

    def run_em_step(counts: np.ndarray) -> tuple[np.ndarray, float]:
        updated_counts, log_rate_sum = _compute_responsibilities(
            block_rdd, run_m_step(counts)
        )
        expected_events = counts[: len(TERMS)].sum() + counts[-len(periods) :].sum()
        return updated_counts, (log_rate_sum - expected_events) / num_events

    # Initialise with half of the events as background and the rest split evenly across terms.
    counts = (
        np.concatenate([np.full(len(TERMS), num_events / len(TERMS)), regions, periods])
        / 2
    )
    converged = True
    if num_events:
        block_rdd.persist(StorageLevel.DISK_ONLY)
        try:
            counts, converged = _solve_fixed_point(
                run_em_step, counts, tolerance, max_passes
            )
        finally:
            block_rdd.unpersist()
    if not converged:
        logger.warning(
            "the triggering model has not converged after %d passes", max_passes
        )
    return replace(run_m_step(counts), converged=converged)


def _count_events_by(blocks: DataFrame, column: str) -> pd.Series:
    counts = blocks.select(explode(column).alias(column)).groupBy(column).count()
    return counts.toArrow().to_pandas().set_index(column)["count"].sort_index()


def _to_array_rdd(blocks: DataFrame, regions: pd.Index, periods: pd.Index) -> RDD:
    """Return an RDD of each block's region indices, period indices and packed excitation.

    Unlike a cached DataFrame, a cached RDD needs no conversion to Python on every pass.
    """

    def to_arrays(block: Row) -> tuple[np.ndarray, np.ndarray, bytes]:
        region, period, packed = block
        return regions.searchsorted(region), periods.searchsorted(period), packed

    return blocks.select("region", "period", "excitation").rdd.map(to_arrays)


def _solve_fixed_point(
    update: Callable[[np.ndarray], tuple[np.ndarray, float]],
    start: np.ndarray,
    tolerance: float,
    max_passes: int,
) -> tuple[np.ndarray, bool]:
    """Iterate ``update`` to a fixed point. Return the values and whether they converged.

    ``update`` returns the next values and the log-likelihood of its input. Every two updates are
    followed by a SQUAREM extrapolation (Varadhan and Roland, 2008), done in square-root space to
    keep all values positive. An extrapolation that lowers the likelihood is rejected.
    """
    max_step = 4.0
    for _ in range(max_passes // 3):
        first, start_loglik = update(start)
        second, first_loglik = update(first)
        if first_loglik - start_loglik < tolerance:
            return second, True
        roots = np.sqrt([start, first, second])
        delta = roots[1] - roots[0]
        curvature = roots[2] - 2 * roots[1] + roots[0]
        step = np.clip(
            np.linalg.norm(delta) / (np.linalg.norm(curvature) + 1e-300), 1, max_step
        )
        start, extrapolated_loglik = update(
            (roots[0] + 2 * step * delta + step**2 * curvature) ** 2
        )
        if extrapolated_loglik < first_loglik:
            start, max_step = second, max(step / 2, 2)
        elif step == max_step:
            max_step *= 2
    return start, False


def _compute_responsibilities(
    block_rdd: RDD, model: TriggeringModel
) -> tuple[np.ndarray, float]:
    """Run the E-step, attributing each event to the kernel terms and the background.

    Return the expected triggered counts per term followed by the background counts per region and
    per period, and the sum of the events' log rates.
    """
    offspring = model.offspring
    share = model.regions.to_numpy()
    per_day = model.periods.to_numpy()

    def aggregate_partition(blocks: Iterator[tuple]) -> Iterator[np.ndarray]:
        by_term, by_region, by_period = map(np.zeros_like, (offspring, share, per_day))
        log_rate_sum = 0.0
        for region, period, packed in blocks:
            background = share[region] * per_day[period] + _MIN_RATE
            excitation = _unpack_excitation(packed)
            rate = background + excitation @ offspring
            by_term += (1 / rate) @ excitation
            np.add.at(by_region, region, background / rate)
            np.add.at(by_period, period, background / rate)
            log_rate_sum += np.log(rate).sum()
        yield np.concatenate(
            [by_term * offspring, by_region, by_period, [log_rate_sum]]
        )

    # Each task returns a sum per region, so the task count must not grow with the event count.
    cores = block_rdd.context.defaultParallelism
    partial_sums = block_rdd.coalesce(cores).mapPartitions(aggregate_partition)
    totals = partial_sums.treeReduce(np.add, depth=1 if cores <= 64 else 2)
    return totals[:-1], totals[-1]


def background_probabilities(
    model: TriggeringModel, excitations: Excitations
) -> DataFrame:
    """Return each event's background rate, triggered rate and probability of being background."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            background, triggered = model.rates(batch)
            events = {
                name: batch[name].flatten() for name in ("event_id", "time_ms", "mag")
            }
            yield pa.record_batch(
                events | {"background_rate": background, "triggered_rate": triggered}
            )

    schema = "event_id string, time_ms bigint, mag double, background_rate double, triggered_rate double"
    return excitations.blocks.mapInArrow(score, schema).selectExpr(
        "event_id",
        "timestamp_millis(time_ms) AS event_ts",
        "mag",
        "background_rate",
        "triggered_rate",
        "background_rate / (background_rate + triggered_rate) AS background_probability",
    )
