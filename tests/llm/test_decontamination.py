"""Tests that winnowing finds exactly the same n-gram matches as a brute-force search."""

import random
import re

import pytest

from seismolake.llm.decontamination import (
    WinnowSettings,
    drop_contaminated,
    find_contamination,
)
from tests.compare import rows
from tests.llm.corpus import make_documents_df, random_text

BENCHMARK_SCHEMA = "item_id bigint, text string"


def split(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force_contamination(doc_id, text, items):
    words = split(text)
    matched_positions = set()
    item_ids = set()
    for item_id, item in items:
        item, width = split(item), min(len(split(item)), 10)
        ngrams = {
            item[start : start + width]
            for start in range(len(item) - width + 1)
            if width
        }
        for start in range(len(words)):
            if words[start : start + width] in ngrams:
                matched_positions.update(range(start, start + width))
                item_ids.add(item_id)
    return doc_id, len(words), sorted(matched_positions), sorted(item_ids - {None})


@pytest.mark.parametrize("gram_words", [2, 5])
def test_find_contamination_matches_brute_force(spark, gram_words):
    rng = random.Random(15)

    def make_low_entropy_text(num_words):
        """Generate text from a tiny vocabulary to cause chance matches, overlaps and hash ties."""
        separators = rng.choices([" ", ", ", "\n"], k=num_words)
        return "".join(rng.choice("aBé") + separator for separator in separators)

    items = [
        (n, make_low_entropy_text(length))
        for n, length in enumerate([4, 7, 9, 10, 11, 40, 200, 200])
    ]
    items += [
        (5, make_low_entropy_text(30)),
        (None, make_low_entropy_text(30)),
        (20, "É"),
        (21, None),
        (22, "?"),
        items[6],
    ]
    texts = [make_low_entropy_text(rng.randint(0, 300)) for _ in range(80)] + [
        None,
        "",
        "É",
        "a " * 50,
    ]
    excerpts = ((item or "")[: rng.randint(10, 90)] for _, item in items)
    texts += [
        f"{make_low_entropy_text(5)}{excerpt} {make_low_entropy_text(5)}"
        for excerpt in excerpts
    ]
    documents = [*enumerate(texts), (None, items[3][1]), (None, items[3][1])]
    contamination_df = find_contamination(
        make_documents_df(spark, documents),
        make_documents_df(spark, items, BENCHMARK_SCHEMA),
        WinnowSettings(10, gram_words),
    )
    assert rows(contamination_df) == [
        brute_force_contamination(*row, items) for row in documents
    ]


def test_drops_only_rows_with_a_full_ngram_match(spark):
    item = " ".join(f"w{n}" for n in range(30))
    long_text = random_text(random.Random(16), 20_000)
    clean_rows = [
        (1, long_text),
        (2, "w1 w2 w3 w4 w5 w6 w7 w8 w9"),
        (3, None),
        (None, ""),
    ]
    contaminated_rows = [
        (2, "W1 w2 w3 w4 w5; w6 w7 w8 w9 w10"),
        (4, f"{long_text} {item}"),
        (None, item),
    ]
    df = make_documents_df(spark, clean_rows + contaminated_rows)
    clean_df = drop_contaminated(
        df, make_documents_df(spark, [(1, item)], BENCHMARK_SCHEMA)
    )
    assert (
        clean_df.columns == df.columns
        and rows(clean_df, "doc_id", "text") == clean_rows
    )
    assert (
        drop_contaminated(df, make_documents_df(spark, [], BENCHMARK_SCHEMA)).count()
        == 7
    )
