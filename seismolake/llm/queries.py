"""Predefined queries: each takes ``(spark, tables)`` and runs one operator on a full table."""

import os
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, expr, lit

from seismolake.llm import mixing, recipe, sharding
from seismolake.llm.chat_template import load_tokenizer
from seismolake.llm.chat_windows import audit_windows, format_conversations
from seismolake.llm.decontamination import find_contamination
from seismolake.llm.embedding_dedup import dedup_embeddings
from seismolake.llm.language_id import LanguageModel
from seismolake.llm.quality import QualityModel
from seismolake.llm.sentence_dedup import remove_repeated_spans
from seismolake.llm.surrogates import replace_personal_data
from seismolake.llm.tables import read_table
from seismolake.llm.weighted_minhash import cluster_near_duplicates
from seismolake.operators.sizing import materialize_lookup
from seismolake.storage import scratch_folder

SURROGATE_SECRET_SETTING = "spark.seismolake.surrogateSecret"
_DEFAULT_SECRET = "not a secret"

# Brute-force DuckDB reference implementations of the queries with the same names.
EMBEDDING_DUPLICATES_SQL = (
    files(__package__) / "sql/embedding_duplicates.sql"
).read_text()
BENCHMARK_OVERLAP_SQL = (files(__package__) / "sql/benchmark_overlap.sql").read_text()


def _in_fold(num_folds: int, fold: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def embedding_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Return each vector's neighbour count (cosine similarity >= 0.9), component and keep flag."""
    return dedup_embeddings(read_table(spark, tables, "embeddings"))


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's near-duplicate cluster and keep flag."""
    return cluster_near_duplicates(read_table(spark, tables, "documents"))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each document's language, excluding the 25% ``held_out`` split from training.

    ``lang_accepted`` is the predicted language, or "und" if ``margin`` is too small to be reliable.
    """
    documents = read_table(spark, tables, "documents")
    held_out = _in_fold(4, 2)
    model = LanguageModel.fit(documents.filter(~held_out))
    return model.identify(documents).select(
        "doc_id",
        held_out.alias("held_out"),
        col("language.best").alias("lang_pred"),
        "language.score",
        "language.margin",
        col("language.accepted").alias("lang_accepted"),
    )


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """Remove spans that already occurred in an earlier document or earlier in the same one."""
    return remove_repeated_spans(read_table(spark, tables, "documents"))


def formatting_audit(
    conversations: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Format conversations as training windows and return digests of the decoded content.

    ``tokenizer_dir`` must contain ``byte_bpe_50k.tiktoken`` and defaults to ``$TOKENIZER_DIR``.
    """
    resolved_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    tokenizer = load_tokenizer(os.path.join(resolved_dir, "byte_bpe_50k.tiktoken"))
    return audit_windows(format_conversations(conversations, tokenizer))


def pseudonymised_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Replace the personal data in each document with surrogates.

    Set ``spark.seismolake.surrogateSecret`` for real data: the default secret is public, which
    allows dictionary attacks on the replaced values.
    """
    secret = spark.conf.get(SURROGATE_SECRET_SETTING, _DEFAULT_SECRET)
    return replace_personal_data(read_table(spark, tables, "documents"), secret)


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's ``size``, source size and ``target``, and sampled words ``taken``."""
    doc_sizes = recipe.document_sizes(read_table(spark, tables, "documents"))
    plan = recipe.mix_plan(doc_sizes)
    resampled = mixing.resample_documents(doc_sizes, plan).withColumn(
        "taken", col("size")
    )
    # Add a zero-count row per document so that unsampled documents still appear in the output.
    zero_filled = resampled.unionByName(doc_sizes.withColumn("taken", lit(0)))
    sampled_sizes = zero_filled.groupBy(*doc_sizes.columns).agg(
        F.sum("taken").alias("taken")
    )
    targets = materialize_lookup(
        plan.selectExpr("source AS planned", "source_size", "target")
    )
    return sampled_sizes.join(targets, expr("source <=> planned")).select(
        "doc_id", "size", "source_size", "target", "taken"
    )


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score each document's quality, excluding the 20% ``held_out`` split from training."""
    documents = read_table(spark, tables, "documents")
    held_out = _in_fold(5, 0)
    trusted_ids = recipe.trusted_ids(read_table(spark, tables, "labels"))
    model = QualityModel.fit(documents.filter(~held_out), trusted_ids)
    score = model.score("text").alias("score")
    scored = documents.select("doc_id", held_out.alias("held_out"), score)
    return scored.withColumn(
        "predicted", (col("score") >= recipe.MIN_QUALITY).cast("int")
    )


def shard_manifest(documents: DataFrame) -> DataFrame:
    """Write documents to shards of near-equal byte size and return a manifest of their records.

    ``slot`` is a record's position in its shard. ``grown_shard`` is null because, with this
    sharding strategy (``law``), a record's assignment after adding a shard is data-dependent.
    """
    output_dir = scratch_folder(documents.sparkSession, "shards")
    return sharding.publish_shards(documents, output_dir, recipe.SHARDS).select(
        "record.doc_id",
        sharding.record_bytes("record.text").alias("size"),
        crc32("record.text").alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Write documents to shards and read back each document's size, checksum and location."""
    return shard_manifest(read_table(spark, tables, "documents"))


def benchmark_overlap(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's contaminated word count and a hash of its matched benchmark items."""
    overlap = find_contamination(
        *(read_table(spark, tables, t) for t in ("documents", "benchmark"))
    )
    item_ids_sql = "array_join(sort_array(cast(item_ids AS array<string>)), ',')"
    return overlap.selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(hit_words)) AS n_hit",
        "bigint(size(item_ids)) AS n_items",
        f"sha2({item_ids_sql}, 256) AS items_sha256",
        "size(hit_words) > 0 AS contaminated",
    )
