"""Tests for the built-in queries and the corpus pipeline, on supplied and synthetic tables."""

import random
import zlib
from concurrent.futures import ThreadPoolExecutor

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from seismolake.llm import queries
from seismolake.llm.tables import TABLE_SCHEMAS, read_table
from tests.builders import make_arrow_table
from tests.compare import assert_same_table, rows
from tests.llm.corpus import (
    replace_random_words,
    random_text,
    with_conflicting_columns,
    random_words,
)


def formatted_conversations(spark, tables):
    return queries.formatting_audit(read_table(spark, tables, "conversations"))


QUERIES = [
    corpus_pipeline.run,
    queries.near_duplicate_documents,
    queries.embedding_duplicates,
    queries.document_languages,
    queries.documents_without_repeats,
    formatted_conversations,
    queries.pseudonymised_documents,
    queries.source_mix,
    queries.quality_scores,
    queries.document_shards,
    queries.benchmark_overlap,
]


def write_tables(output_dir, **tables):
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def run_sql(tables, sql, result=None):
    conn = duckdb.connect()
    for name in TABLE_SCHEMAS:
        conn.read_parquet(f"{tables}/{name}.parquet").create_view(name)
    if result is not None:
        conn.register("result", result)
    return conn.sql(sql).to_arrow_table()


def run_queries_concurrently(spark, tables, query_fns):
    with ThreadPoolExecutor(4) as pool:
        return dict(
            zip(
                query_fns,
                pool.map(lambda query: query(spark, tables).toArrow(), query_fns),
            )
        )


@pytest.fixture(scope="module")
def results(spark, supplied_tables):
    return run_queries_concurrently(spark, supplied_tables, QUERIES[1:])


@pytest.fixture(scope="module")
def joined(results, supplied_tables):
    """Return a function that joins a query's result to the documents and labels.

    The function asserts that the join has exactly one row per document.
    """

    def join_result(query):
        sql = """SELECT * FROM (SELECT doc_id, text AS original, lang, source FROM documents)
                 JOIN result USING (doc_id) LEFT JOIN labels USING (doc_id)"""
        df = run_sql(supplied_tables, sql, results[query]).to_pandas()
        assert df.doc_id.is_unique and len(df) == len(
            run_sql(supplied_tables, "FROM documents")
        )
        return df

    return join_result


def test_empty_tables_return_no_rows(spark, tmp_path):
    assert not any(
        map(
            len,
            run_queries_concurrently(spark, write_tables(tmp_path), QUERIES).values(),
        )
    )


def test_benchmark_overlap_matches_reference_sql(results, supplied_tables):
    expected = run_sql(supplied_tables, queries.BENCHMARK_OVERLAP_SQL)
    assert any(expected["contaminated"].to_pylist())
    assert_same_table(results[queries.benchmark_overlap], expected)


def test_embedding_duplicates_match_reference_sql(
    spark, results, supplied_tables, tmp_path
):
    reference_sql = queries.EMBEDDING_DUPLICATES_SQL
    assert_same_table(
        results[queries.embedding_duplicates], run_sql(supplied_tables, reference_sql)
    )
    rng = np.random.default_rng(17)
    vectors = rng.normal(size=(60, 64))[rng.integers(60, size=200)] + rng.normal(
        0, 0.1, (200, 64)
    )
    embeddings = [
        (n, vector, n % 3) for n, vector in enumerate([*vectors.tolist(), None, [0.0]])
    ]
    tables = write_tables(tmp_path, embeddings=embeddings)
    assert_same_table(
        queries.embedding_duplicates(spark, tables).toArrow(),
        run_sql(tables, reference_sql),
    )


def test_duplicates_share_cluster_and_repeated_text_is_removed(joined):
    clusters_df = joined(queries.near_duplicate_documents)
    assert clusters_df.groupby("original").class_id.nunique().max() == 1
    assert (
        0.8 * len(clusters_df) < clusters_df.kept.sum() < clusters_df.original.nunique()
    )
    cleaned_df = joined(queries.documents_without_repeats).sort_values("doc_id")
    duplicates_df = cleaned_df[
        cleaned_df.original.duplicated() & (cleaned_df.original.str.len() > 500)
    ]
    assert len(duplicates_df) and (duplicates_df.text.str.strip() == "").all()


def test_language_accuracy_on_held_out_split(joined):
    df = joined(queries.document_languages)
    assert list(df.held_out) == [zlib.crc32(b"%d" % n) % 4 == 2 for n in df.doc_id]
    assert (df.lang == df.lang_pred)[df.held_out].mean() >= 0.98


def test_quality_accuracy_on_held_out_split(joined):
    df = joined(queries.quality_scores)
    assert list(df.held_out) == [zlib.crc32(b"%d" % n) % 5 == 0 for n in df.doc_id]
    acceptance_rates = df[df.held_out].groupby("quality").predicted.mean()
    assert acceptance_rates[0] <= 0.1 and acceptance_rates[1] >= 0.98


def test_pseudonymisation_replaces_emails_cards_ips_and_phones(joined):
    df = joined(queries.pseudonymised_documents)
    pii_matches = df.original.str.findall(
        r"\S+@\S+\.com|\d{16}|\d+\.\d+\.\d+\.\d+|555-\d{4}"
    )
    assert pii_matches.map(len).sum() > 0
    assert not any(
        value in text for values, text in zip(pii_matches, df.text) for value in values
    )
    assert ((df.text == df.original) == (df.n_replaced == 0)).all()


def test_source_mix_meets_target_sizes(joined):
    df = joined(queries.source_mix)
    sources_df = df.groupby("source").agg(
        {"size": "sum", "taken": "sum", "target": "first"}
    )
    assert list(df["size"]) == [len(text.split()) for text in df.original]
    assert sources_df.target.sum() == pytest.approx(1.5 * sources_df["size"].sum())
    assert list(sources_df.taken) == pytest.approx(list(sources_df.target), rel=0.05)
    assert (df.taken <= 2 * df["size"]).all()


def test_shards_are_balanced_and_preserve_text(joined):
    df = joined(queries.document_shards)
    assert list(df.text_crc32) == [zlib.crc32(text.encode()) for text in df.original]
    sizes = df.groupby("shard")["size"].sum()
    assert list(sizes.index) == list(range(24)) and sizes.max() <= 1.01 * sizes.min()


def test_each_pipeline_stage_outputs_expected_documents(spark, tmp_path):
    rng = random.Random(18)
    good = [random_text(rng, rng.randint(20, 40)) for _ in range(120)]
    benchmark_text = random_text(rng, 4)
    duplicates = [good[0], replace_random_words(rng, good[1], 1)]
    low_quality = [
        None,
        "",
        *("!! ".join(random_words(rng, 90)).upper() for _ in range(30)),
    ]
    texts = [
        *good,
        *duplicates,
        f"{random_text(rng, 25)} {benchmark_text}",
        *low_quality,
    ]
    doc_rows = [
        (n, text, None, ["a", "b", None][n % 3], None) for n, text in enumerate(texts)
    ]
    labels = [(n, 1, None) for n in range(0, 120, 2)]
    doc_rows += doc_rows[:3]
    tables = write_tables(
        tmp_path, documents=doc_rows, labels=labels, benchmark=[(1, benchmark_text)]
    )

    docs_df, ids_by_stage = (
        with_conflicting_columns(read_table(spark, tables, "documents")),
        {},
    )
    columns = docs_df.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        stage(spark, docs_df, tables).write.parquet(f"{tables}/{name}")
        docs_df = spark.read.parquet(f"{tables}/{name}")
        ids_by_stage[name] = [
            doc_id for (doc_id,) in rows(docs_df, "doc_id") if texts[doc_id]
        ]

    assert set(ids_by_stage["quality"]) == set(range(123))
    assert ids_by_stage["near_duplicates"] == [*range(120), 122]
    assert ids_by_stage["decontamination"] == list(range(120))
    assert [ids_by_stage["mixing"].count(n) for n in range(0, 120, 3)] == [2] * 40
    assert ids_by_stage["sharding"] == ids_by_stage["mixing"] and len(
        ids_by_stage["mixing"]
    ) == pytest.approx(180, abs=12)
