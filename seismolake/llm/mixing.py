"""Mix sources to target weights by upsampling and downsampling their documents.

``source_sizes`` aggregates sizes per source, ``plan_mix`` converts weights to sampling rates,
``choose_seeds`` picks the seeds that best match the targets, and ``resample_documents`` applies
the plan. No per-source data is collected to the driver, so this scales to millions of sources.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_repeat,
    coalesce,
    col,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    regexp_count,
    struct,
    when,
)

from seismolake.llm.sampling import uniform
from seismolake.operators.ordered import with_range_slice, with_running_aggregates
from seismolake.operators.sizing import materialize_lookup
from seismolake.storage import materialize_with_metrics


def word_count(text: Column | str) -> Column:
    """Count words delimited by ASCII whitespace. Null text counts as 0."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast("long")


def source_sizes(
    documents: DataFrame, size: Column, source_col: str = "source"
) -> DataFrame:
    """Return ``source_size`` per ``source``. Null sources form one group; null sizes count as 0."""
    total_size = coalesce(F.sum(size), lit(0)).alias("source_size")
    return documents.groupBy(col(source_col).alias("source")).agg(total_size)


def with_round_robin_weights(
    sources: DataFrame, weights: tuple[float, ...]
) -> DataFrame:
    """Assign each source a ``weight`` round-robin, in code point order with nulls last."""
    order_cols = ["unnamed", "source"]
    keyed = sources.selectExpr("*", "0 AS all_sources", "source IS NULL AS unnamed")
    sliced = with_range_slice(keyed, ["all_sources"], order_cols)
    ranked = with_running_aggregates(
        sliced, ["all_sources"], order_cols, totals={"rank": lit(1)}
    )
    weight_index = ((col("rank") - 1) % len(weights)).cast("int")
    return ranked.select(
        *sources.columns, lit(list(weights))[weight_index].alias("weight")
    )


def plan_mix(
    sources: DataFrame, total_share: float = 1.0, max_rate: float = 4.0
) -> DataFrame:
    """Add ``target`` and ``rate`` to sources that have a ``source_size`` and a ``weight``.

    A budget of ``total_share`` times the total size is allocated by weight. Each target is capped
    at ``max_rate`` times its source's size, and the excess is redistributed while any source is
    below its cap. Sources with zero size or a non-positive weight get a target and rate of 0.
    """
    sources, metrics = materialize_with_metrics(sources, size=F.sum("source_size"))
    weight = greatest("weight", lit(0.0))
    cap = col("source_size") * float(max_rate)
    scale = 0.0
    while True:
        is_capped = cap <= weight * scale
        capped_size, uncapped_weight = sources.agg(
            F.sum(when(is_capped, cap).otherwise(0)), F.sum(when(~is_capped, weight))
        ).first()
        next_scale = (
            (total_share * metrics["size"] - capped_size) / uncapped_weight
            if uncapped_weight
            else 0.0
        )
        if next_scale <= scale:
            break
        scale = next_scale
    plan = sources.withColumn("target", least(cap, weight * scale))
    return plan.withColumn("rate", expr("nvl(try_divide(target, source_size), 0D)"))


def _sample_copy_count(
    rate: Column, seed: Column, source: Column, doc_id: Column
) -> Column:
    has_extra_copy = uniform(seed, source, doc_id) < rate - floor(rate)
    return floor(rate).cast("int") + has_extra_copy.cast("int")


def choose_seeds(
    documents: DataFrame,
    plan: DataFrame,
    size: Column,
    seeds: Sequence[int] = range(32),
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Add to the plan the ``seed`` that brings each source's sampled size closest to its target.

    With a single fixed seed, a few long documents can put a small source far off target. All seeds
    are evaluated in one aggregation, and ties go to the smallest seed. Null sizes count as 0, and
    sources without documents get the smallest seed.
    """
    rows = documents.select(col(source_col), col(id_col), size).toDF(
        "source", "id", "size"
    )
    rates = materialize_lookup(plan.selectExpr("source AS planned", "rate"))

    def evaluate_seed(seed: int) -> Column:
        copies = _sample_copy_count(col("rate"), lit(seed), col("source"), col("id"))
        abs_error = F.abs(F.sum(copies * col("size")) - F.max("rate") * F.sum("size"))
        return struct(abs_error.alias("miss"), lit(seed).alias("seed"))

    best_seed = array_min(array(*map(evaluate_seed, seeds)))["seed"].alias("best")
    source_seeds = (
        rows.join(rates, expr("source <=> planned")).groupBy("planned").agg(best_seed)
    )
    seeded = plan.join(source_seeds, expr("source <=> planned"), "left")
    return seeded.withColumn("seed", coalesce("best", lit(min(seeds)))).drop(
        "planned", "best"
    )


def resample_documents(
    documents: DataFrame,
    plan: DataFrame,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Emit each row ``floor(rate)`` times, plus once with probability ``rate - floor(rate)``.

    Input columns are preserved regardless of their names. Sampling hashes the seed, source and id,
    so it is deterministic, and rows that share those values (including nulls) get the same copy
    count. ``seed`` is used only if the plan has no ``seed`` column. Sources missing from the plan
    are dropped. Empty input returns an empty result.
    """
    plan = plan if "seed" in plan.columns else plan.withColumn("seed", lit(seed))
    rates = materialize_lookup(
        plan.selectExpr("source AS planned", "rate + 0 AS rate", "seed + 0 AS seed")
    )
    source = documents[source_col]
    copies = _sample_copy_count(rates["rate"], rates["seed"], source, documents[id_col])
    joined = documents.join(rates, source.eqNullSafe(rates["planned"]))
    projection = struct(documents["*"]).alias("row"), explode(
        array_repeat(lit(0), copies)
    )
    return joined.select(*projection).select("row.*")
