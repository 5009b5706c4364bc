"""Configuration for the standard training corpus, shared by the queries and the pipeline."""

from pyspark.sql import DataFrame

from seismolake.llm import mixing
from seismolake.storage import materialize

MIN_QUALITY = 0.3
SHARDS = 24

# Weights are assigned round-robin. The mix targets 150% of the corpus, capped at 2x per source.
SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE, MAX_REPEATS = 1.5, 2.0


def trusted_ids(labels: DataFrame) -> DataFrame:
    """Return the ``doc_id`` of each document labelled as high quality."""
    return labels.filter("quality = 1").select("doc_id")


def document_sizes(documents: DataFrame) -> DataFrame:
    """Materialize ``doc_id``, ``source`` and ``size`` in words, so words are counted only once."""
    size = mixing.word_count("text").alias("size")
    return materialize(documents.select("doc_id", "source", size))


def mix_plan(doc_sizes: DataFrame) -> DataFrame:
    """Compute per-source size, weight, target, sampling rate and seed from ``document_sizes``."""
    sources = mixing.with_round_robin_weights(
        mixing.source_sizes(doc_sizes, doc_sizes["size"]), SOURCE_WEIGHTS
    )
    plan = mixing.plan_mix(sources, MIX_SHARE, MAX_REPEATS)
    return materialize(mixing.choose_seeds(doc_sizes, plan, doc_sizes["size"]))
