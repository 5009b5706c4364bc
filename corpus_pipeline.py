"""Five-stage pipeline that turns raw documents into training shards.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus table directory, and
processes the full output of the previous stage. All stages except the last preserve the input
columns, regardless of their names. Text is never truncated, and empty input yields empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from seismolake.llm import mixing, recipe
from seismolake.llm.decontamination import drop_contaminated
from seismolake.llm.quality import QualityModel
from seismolake.llm.queries import shard_manifest
from seismolake.llm.tables import read_table
from seismolake.llm.weighted_minhash import drop_near_duplicates
from seismolake.storage import scratch_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the documents labelled as good.

    Rows are scored on text only, with null treated as empty. If there are no positive labels, all
    rows are kept.
    """
    model = QualityModel.fit(
        docs, recipe.trusted_ids(read_table(spark, sf_dir, "labels"))
    )
    return docs.filter(model.score("text") >= recipe.MIN_QUALITY)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per group.

    Rows with a missing id or text are never treated as duplicates.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that share a word 10-gram with the benchmark or contain a shorter item in full.

    Rows with null or empty text are kept.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including null, to its target share of words.

    Repeated rows keep their ``doc_id``. Sources with no words are excluded.
    """
    return mixing.resample_documents(docs, recipe.mix_plan(recipe.document_sizes(docs)))


def write_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write byte-balanced shards and return a row manifest, including repeated and null rows."""
    return shard_manifest(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", write_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the shard manifest.

    Each result is written as Parquet under ``spark.checkpoint.dir`` and read by the next stage.
    """
    staging_dir = scratch_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{staging_dir}/{name}")
        docs = spark.read.parquet(f"{staging_dir}/{name}")
    return docs
