"""Tests for the predefined corpus queries, run against the sample corpus."""

import hashlib
import re
import zlib

import duckdb
import pyarrow.parquet as pq
import pytest

from kinreach.llm import queries, reference_sql
from tests.llm import brute_force
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def docs(sample_archive) -> dict[int, dict]:
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{sample_archive}/documents.parquet").to_pylist()
    }


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.jaccard_components, reference_sql.JACCARD_COMPONENTS_SQL),
        (queries.repeated_passages, reference_sql.REPEATED_PASSAGES_SQL),
    ],
    ids=["components", "passages"],
)
def test_query_matches_reference_sql(spark, sample_archive, query, statement):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_archive}/documents.parquet").create_view(
        "documents"
    )
    result_df = query(spark, sample_archive)
    expected = connection.sql(statement)
    assert result_df.columns == expected.columns
    assert_same_rows(result_df, expected.fetchall())


def test_predicts_language_of_held_out_documents(spark, sample_archive, docs):
    predictions = queries.languages(spark, sample_archive).collect()
    assert {row.doc_id: row.held_out for row in predictions} == {
        i: zlib.crc32(str(i).encode()) % 3 == 1 for i in docs
    }
    is_correct = [
        row.lang_pred == docs[row.doc_id]["lang"] for row in predictions if row.held_out
    ]
    assert sum(is_correct) > 0.98 * len(is_correct) and all(
        0 <= row.score <= 1 for row in predictions
    )


def test_benchmark_contamination(spark, sample_archive, docs):
    items = [
        tuple(row.values())
        for row in pq.read_table(f"{sample_archive}/benchmark.parquet").to_pylist()
    ]
    expected = brute_force.compute_contamination(
        [(doc_id, doc["text"]) for doc_id, doc in docs.items()], items
    )
    expected = [
        (*counts, len(ids), sha256(",".join(ids)), flag)
        for *counts, ids, flag in expected
    ]
    assert any(row[-1] for row in expected)
    assert_same_rows(
        queries.benchmark_contamination(spark, sample_archive).drop("longest_match"),
        expected,
    )


def test_redacts_only_documents_with_credentials(spark, sample_archive, docs):
    credential_pattern = re.compile(
        r'AKIA\w{16}|(?i:password=|token = ")[0-9a-fA-F]{16}'
    )
    for row in queries.redacted_secrets(spark, sample_archive).collect():
        text = docs[row.doc_id]["text"]
        assert row.n_secrets == len(credential_pattern.findall(text))
        assert (row.redacted_sha256 == sha256(text)) == (row.n_secrets == 0)


def test_compression_quality(spark, sample_archive, docs):
    result_df = queries.compression_quality(spark, sample_archive).drop(
        "kept", "ratio", "flaw"
    )
    assert_same_rows(
        result_df,
        [
            (doc_id, *brute_force.compute_base_metrics(doc["text"]))
            for doc_id, doc in docs.items()
        ],
    )


def test_hash_tree_shards(spark, sample_archive, docs):
    actual = queries.hash_tree_shards(spark, sample_archive).collect()
    texts = {doc_id: doc["text"].encode() for doc_id, doc in docs.items()}
    assert_same_rows(
        [row[:3] for row in actual],
        [(i, len(text) + 8, zlib.crc32(text)) for i, text in texts.items()],
    )
    assert {row.shard for row in actual} == set(range(24)) and all(
        row.grown_shard in (row.shard, 24) for row in actual
    )
