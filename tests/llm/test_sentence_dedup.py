"""Tests for span deduplication against a brute-force search of all sentence spans."""

import random
import re

from seismolake.llm.sentence_dedup import SpanSettings, remove_repeated_spans
from tests.compare import rows
from tests.llm.corpus import (
    make_documents_df,
    random_text,
    random_sentence,
    random_words,
)


def brute_force_dedup(documents):
    seen, cleaned = set(), []
    for sentences in documents:
        tokenized, removed = [
            tuple(re.findall(r"\w+", sentence.lower())) for sentence in sentences
        ], set()
        for start in range(len(tokenized)):
            for end in range(start + 1, len(tokenized) + 1):
                span = tuple(tokenized[start:end])
                num_bytes = sum(len(word.encode()) for words in span for word in words)
                if (
                    len(span) >= 3 and num_bytes >= 64 or num_bytes >= 96
                ) and span in seen:
                    removed.update(range(start, end))
                seen.add(span)
        cleaned.append(
            "".join(
                sentence for n, sentence in enumerate(sentences) if n not in removed
            )
        )
    return cleaned


def test_removes_only_later_occurrences_of_repeated_spans(spark):
    rng = random.Random(8)
    lengths = rng.choices([1, 2, 5, 12, 30], k=80)
    pool = [
        random_sentence(rng, length, rng.choice(["aa", "cc"])) for length in lengths
    ]
    documents = []
    for _ in range(120):
        sentences = []
        for start in rng.choices(range(80), k=3):
            sentences += [
                random_sentence(rng),
                *pool[start : start + rng.randint(0, 5)],
            ]
        documents.append(
            [
                sentence + rng.choice(" \n")
                for sentence in sentences * rng.choice([1, 1, 1, 2])
            ]
        )
    docs_df = make_documents_df(spark, enumerate(map("".join, documents)))
    assert rows(remove_repeated_spans(docs_df, SpanSettings(part_words=None))) == [
        (n, text, len("".join(documents[n])) - len(text), text != "".join(documents[n]))
        for n, text in enumerate(brute_force_dedup(documents))
    ]


def test_detects_passages_over_fifty_words_mid_sentence_and_without_punctuation(spark):
    rng = random.Random(19)
    passages = [random_words(rng, 51, "bb") for _ in range(100)]
    passages += [random_text(rng, 20, "bb").split()[:51] for _ in range(100)]
    doc_parts = [
        (random_words(rng, 30), passage, random_words(rng, 30))
        for passage in passages * 2
    ]
    texts = [
        " ".join(prefix + passage + suffix) for prefix, passage, suffix in doc_parts
    ]
    cleaned = rows(
        remove_repeated_spans(make_documents_df(spark, enumerate(texts))),
        "doc_id",
        "text",
    )
    changed = [text != texts[n] for n, text in cleaned]
    assert not any(changed[:200]) and sum(changed[200:]) >= 196
    for (prefix, _, suffix), (_, text) in zip(doc_parts, cleaned):
        assert text.startswith(" ".join(prefix)) and text.endswith(" ".join(suffix))


def test_handles_edge_case_rows(spark):
    rng = random.Random(9)
    passage = random_text(rng, 6)
    other_passage = random_text(rng, 6)
    long_text = random_text(rng, 20_000)
    cjk_text = "".join(f"第{n}句话写在这里没有空格。" for n in "一二三")
    cases = [
        (1, None, None),
        (2, "", ""),
        (3, " ... ", " ... "),
        (4, passage, passage),
        (4, passage, passage),
        (5, f"{long_text} {passage.upper()}", f"{long_text} "),
        (6, other_passage, ""),
        (7, cjk_text, cjk_text),
        (8, f"开头。{cjk_text}结尾", "开头。结尾"),
        (9, "No. No. No. " * 2, "No. No. No. " * 2),
        (None, other_passage, other_passage),
    ]
    cleaned_df = remove_repeated_spans(
        make_documents_df(spark, [case[:2] for case in cases])
    )
    assert rows(cleaned_df, "doc_id", "text") == [
        (doc_id, text) for doc_id, _, text in cases
    ]
