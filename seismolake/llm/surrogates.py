"""Pseudonymize personal data (PII) with realistic surrogates, using only DataFrame functions.

All spellings of an entity map to the same surrogate across documents, preserving coreference.
Distinct entities never share a surrogate, and no surrogate matches a real value in the corpus.
The exception is common given names, which are permuted within the same script and gender.

Detection uses patterns and a short list of names (``personal_data``), so it misses unlisted names
without a title. Surrogates preserve the length and format of the original value.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    expr,
    inline,
    isnull,
    lit,
    posexplode,
    regexp_extract_all,
    sha2,
    sort_array,
    split,
    struct,
    when,
    zip_with,
)

from seismolake.llm import personal_data
from seismolake.llm.rows import keyed_texts
from seismolake.storage import materialize, materialize_with_metrics

_ATTEMPTS_PER_LENGTH, _MAX_ATTEMPTS = 4, 40


def replace_personal_data(
    documents: DataFrame, secret: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return each row's id and pseudonymized text, with ``n_replaced`` and the PII ``kinds`` found.

    Output is deterministic for a given ``secret`` and corpus. Anyone with the secret can test guesses
    at the real values, and it appears in query plans, so treat Spark logs as equally sensitive.

    Texts without mentions, including null and empty ones, are unchanged, and long texts are not
    truncated. Duplicate rows and rows with null ids are preserved. Other columns are ignored, and
    empty input returns an empty result.
    """
    texts = keyed_texts(documents, id_col, text_col)
    mentions = materialize(find_mentions(texts))
    surrogates = assign_surrogates(
        mentions.select("kind", "value").filter("value != ''"), secret
    )

    replacement = personal_data.apply_original_format(
        col("kind"), col("body"), col("surrogate")
    )
    edit = struct("position", "kind", concat("lead", replacement, "tail").alias("text"))
    edits = (
        mentions.join(surrogates, ["kind", "value"], "left")
        .groupBy("key")
        .agg(sort_array(collect_set(edit)).alias("edits"))
    )
    text = col("text")
    segments = split(text, personal_data.mention_pattern(text))
    interleaved = zip_with(
        segments, "edits.text", lambda segment, edit: concat_ws("", segment, edit)
    )
    return texts.join(edits, "key", "left").select(
        col("key.id").alias(id_col),
        when(isnull("edits"), text)
        .otherwise(array_join(interleaved, ""))
        .alias(text_col),
        expr("nvl(array_size(edits), 0) AS n_replaced"),
        expr("nvl(sort_array(array_distinct(edits.kind)), array()) AS kinds"),
    )


def find_mentions(texts: DataFrame) -> DataFrame:
    """Return one row per PII mention in keyed texts: ``position``, ``kind``, parts and ``value``."""
    matches = regexp_extract_all("text", personal_data.mention_pattern(col("text")), 0)
    return (
        texts.select("key", posexplode(matches).alias("position", "mention"))
        .select(
            "key",
            "position",
            inline(array(personal_data.parse_mention(col("mention")))),
        )
        .withColumn("value", personal_data.normalize_entity(col("kind"), col("body")))
    )


def assign_surrogates(entities: DataFrame, secret: str) -> DataFrame:
    """Assign a collision-free ``surrogate`` to each distinct (``kind``, ``value``) pair.

    Candidates matching a real value or an assigned surrogate are rejected, and ties go to the
    smallest value. Unassigned entities are retried, with longer surrogates after a few attempts.
    """
    if not secret:
        raise ValueError("surrogates need a secret")
    pending = materialize(entities.distinct())
    reserved = pending.filter("kind != 'given_name'").toDF("kind", "surrogate")
    is_given_name = col("surrogate").isin(
        [name.lower() for name in personal_data.ALL_GIVEN_NAMES]
    )
    assignments = []
    for attempt in range(_MAX_ATTEMPTS):
        inner_hash = sha2(
            concat_ws(":", lit(secret), lit(attempt), "kind", "value"), 256
        )
        seeded = pending.withColumn("seed", sha2(concat(lit(secret), inner_hash), 256))
        rng = personal_data.KeyedRandom(
            secret, col("seed"), attempt // _ATTEMPTS_PER_LENGTH
        )
        surrogate = personal_data.generate_surrogate(col("kind"), col("value"), rng)
        candidates = materialize(
            seeded.select("kind", "value", surrogate.alias("surrogate"))
        )
        accepted = materialize(
            candidates.filter(~is_given_name | (col("kind") != "family_name"))
            .join(reserved, ["kind", "surrogate"], "left_anti")
            .groupBy("kind", "surrogate")
            .agg(F.min("value").alias("value"))
        )
        assignments.append(accepted)
        unassigned = pending.join(accepted, ["kind", "value"], "left_anti")
        pending, metrics = materialize_with_metrics(unassigned, entities=count("*"))
        if not metrics["entities"]:
            return reduce(DataFrame.union, assignments)
        reserved = reserved.union(accepted.select("kind", "surrogate"))
    raise RuntimeError(f"{metrics['entities']} entities found no free surrogate")
