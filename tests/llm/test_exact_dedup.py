"""Tests for exact deduplication against a reference SQL query."""

import duckdb
import pyarrow.parquet as pq
import pytest

from slowspot.llm import exact_dedup, queries, queries_sql
from tests.builders import collect_rows
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    with_clashing_columns,
)

LONG_TEXT = "x" * 300
TEXTS = ["a b", "a \t\r\n b", "a\x0bb", " a b", "a b ", "a b", "A b", "b a", "\t"]
ROWS = [
    *EDGE_CASE_ROWS,
    *enumerate([*TEXTS, f"{LONG_TEXT}1", f"{LONG_TEXT}2", f"{LONG_TEXT}1"], 100),
    (100, "other"),
]


def run_reference_sql(docs_table):
    with duckdb.connect() as connection:
        connection.register("documents", docs_table)
        return sort_rows(connection.sql(queries_sql.EXACT_DUPLICATES).fetchall())


def test_query_matches_reference_sql(spark, data_root):
    result = queries.exact_duplicates(spark, data_root / "sf0.01")
    assert result.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert collect_rows(result) == run_reference_sql(
        pq.read_table(data_root / "sf0.01" / "documents.parquet")
    )


@pytest.mark.parametrize("rows", [ROWS, []], ids=["odd", "empty"])
def test_edge_cases_match_reference_sql(spark, rows):
    docs = documents(spark, rows)
    groups = exact_dedup.group_exact_duplicates(with_clashing_columns(docs)).drop(
        "text_key"
    )
    assert collect_rows(groups) == sort_rows(
        row[:4] for row in run_reference_sql(docs.toArrow())
    )


def test_hashes_full_text_only_when_length_and_prefix_match(spark, monkeypatch):
    materialized_ids = {}
    original_materialize = exact_dedup.materialize

    def spy_materialize(df, label):
        materialized_df = original_materialize(df, label)
        materialized_ids[label] = [
            doc_id for (doc_id,) in collect_rows(materialized_df, "doc_id")
        ]
        return materialized_df

    monkeypatch.setattr(exact_dedup, "materialize", spy_materialize)
    texts = ["a lonely length", "zzzz", "abcx", "abcd", "abcd"]
    groups = exact_dedup.group_exact_duplicates(
        documents(spark, enumerate(texts)), prefix_chars=3
    )
    assert materialized_ids["same-length"] == [1, 2, 3, 4] and materialized_ids[
        "digests"
    ] == [2, 3, 4]
    assert collect_rows(groups.filter("NOT kept"), "doc_id", "keep_id") == [(4, 3)]
