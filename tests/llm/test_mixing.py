"""Tests that source targets follow their weights up to a cap, and that resampling meets them."""

from collections import Counter

import pytest
from pyspark.sql.functions import length

from seismolake.llm import mixing
from tests.builders import make_df
from tests.compare import rows
from tests.llm.corpus import make_documents_df

SOURCE_SCHEMA = "source string, source_size bigint, weight double"
SOURCE_DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"


def test_computes_source_sizes_and_round_robin_weights(spark):
    documents = [
        (1, "a b\tc\r\nd\x0be\xa0f", "é"),
        (1, "a b\tc\r\nd\x0be\xa0f", "é"),
        (2, None, "b"),
        (3, " ", "B"),
        (4, "w " * 100_000, None),
        (None, "w", ""),
    ]
    sizes = mixing.source_sizes(
        make_documents_df(spark, documents, SOURCE_DOCUMENT_SCHEMA),
        mixing.word_count("text"),
    )
    assert rows(mixing.with_round_robin_weights(sizes, (3, 1, 2))) == [
        ("", 1, 3),
        ("B", 0, 1),
        ("b", 0, 2),
        ("é", 10, 3),
        (None, 100_000, 1),
    ]


@pytest.mark.parametrize(
    ("share", "targets"),
    [
        (1.5, [20, 800, (4800 - 820) / 3, (4800 - 820) * 2 / 3, 0, 0]),
        (0.005, [3.2, 3.2, 3.2, 6.4, 0, 0]),
        (9, [20, 800, 2000, 3000, 0, 0]),
    ],
)
def test_redistributes_excess_from_capped_sources(spark, share, targets):
    source_rows = list(
        zip("abcdef", [10, 400, 1000, 1500, 0, 290], [1, 1, 1, 2, 5, None])
    )
    plan = rows(
        mixing.plan_mix(make_df(spark, source_rows, SOURCE_SCHEMA), share, 2),
        "source",
        "target",
    )
    assert [target for _, target in plan] == pytest.approx(targets)


def test_resampling_matches_source_rates_and_is_deterministic(spark):
    rates = {"often": 2.25, "seldom": 0.3, "twice": 2.0, None: 1.0}
    sources = [*rates, "unplanned"]
    df = make_documents_df(
        spark,
        ((n or None, "w", sources[n % 5]) for n in range(10_000)),
        SOURCE_DOCUMENT_SCHEMA,
    )
    plan = make_df(spark, list(rates.items()), "source string, rate double")
    resampled_df = mixing.resample_documents(df, plan)
    assert resampled_df.columns == df.columns

    sampled_rows = rows(resampled_df, "source", "doc_id")
    assert sampled_rows == rows(
        mixing.resample_documents(df.repartition(5), plan), "source", "doc_id"
    )
    source_counts = Counter(source for source, _ in sampled_rows)
    assert source_counts == pytest.approx(
        {source: 2000 * rate for source, rate in rates.items()}, abs=60
    )
    assert all(
        abs(copies - rates[source]) < 1
        for (source, _), copies in Counter(sampled_rows).items()
    )


def test_seed_selection_meets_targets_for_small_sources_with_skewed_document_sizes(
    spark,
):
    sources = [*"abcdefghi", None]
    skewed_documents = [(n, "w " * (n // 10) ** 2, sources[n % 10]) for n in range(200)]
    df = make_documents_df(
        spark,
        [*skewed_documents, (None, None, "a"), (None, None, "wordless")],
        SOURCE_DOCUMENT_SCHEMA,
    )
    rates = [(source, 0.5) for source in (*sources, "wordless", "absent")]
    plan = make_df(spark, rates, "source string, rate double")
    size_col = length("text")
    target = sum(n**2 for n in range(20))

    def compute_max_relative_error(plan):
        sampled_sizes = dict(
            rows(mixing.source_sizes(mixing.resample_documents(df, plan), size_col))
        )
        return max(abs(sampled_sizes[source] / target - 1) for source in sources)

    seeded_plan = mixing.choose_seeds(df, plan, size_col)
    assert (
        compute_max_relative_error(seeded_plan)
        < 0.05
        < 0.25
        < compute_max_relative_error(plan)
    )
    assert rows(seeded_plan) == rows(
        mixing.choose_seeds(df.repartition(7), plan, size_col)
    )
    assert {("absent", 0.5, 0), ("wordless", 0.5, 0)} < set(rows(seeded_plan))
