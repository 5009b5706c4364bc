"""Builders for small test corpora. All words and sentences are synthetic."""

import random

from pyspark.sql.functions import lit

from tests.builders import make_df

DOCUMENT_SCHEMA = "doc_id bigint, text string"

SYLLABLES = {
    "aa": "ka lo mi ne su ta ri po",
    "bb": "schw ung ber keit zig orf ach ül",
    "cc": "ба ве го ду жи зо кря мя",
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "id key tag rate row record shard position run virtual_slot planned special repeated leaked "
    "chosen count size score kept copies good vector segment col"
).split()


def random_words(rng: random.Random, count: int, lang: str = "aa") -> list[str]:
    syllables = SYLLABLES[lang].split()
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def random_sentence(
    rng: random.Random, num_words: int | None = None, lang: str = "aa"
) -> str:
    return (
        " ".join(random_words(rng, num_words or rng.randint(4, 14), lang)).capitalize()
        + "."
    )


def random_text(rng: random.Random, num_sentences: int, lang: str = "aa") -> str:
    return " ".join(random_sentence(rng, lang=lang) for _ in range(num_sentences))


def replace_random_words(rng: random.Random, text: str, num_replacements: int) -> str:
    """Replace randomly chosen words in a text with unique tokens."""
    words = text.split(" ")
    for position in rng.sample(range(len(words)), num_replacements):
        words[position] = f"x{rng.getrandbits(40)}"
    return " ".join(words)


def with_conflicting_columns(df):
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def make_documents_df(spark, rows, schema=DOCUMENT_SCHEMA):
    """Build a multi-partition DataFrame with extra columns to expose column name collisions."""
    return with_conflicting_columns(make_df(spark, list(rows), schema)).repartition(3)
