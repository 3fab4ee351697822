"""Tests for benchmark leak detection against a brute-force edit distance reference."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from slowspot.llm import decontamination, queries
from slowspot.llm.decontamination import ItemIndex, MatchConfig
from slowspot.llm.edit_distance import cgk_signatures, find_closest_passage
from tests.builders import read_rows, collect_rows
from tests.llm import support
from tests.llm.support import documents, edited, sort_rows, random_words, words_of


def fewest_edits(pattern, text):
    row = [0] * (len(text) + 1)
    for i, pattern_word in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_word in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_word != text_word),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def benchmark(spark, rows):
    return documents(spark, rows).toDF("item_id", "text")


@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=12), st.lists(st.integers(0, 3))
)
def test_closest_passage_matches_dynamic_programming(pattern, text):
    edits, start, end = find_closest_passage(pattern, text)
    assert (
        edits == fewest_edits(pattern, text) == fewest_edits(pattern, text[start:end])
    )


def test_signatures_of_unrelated_windows_rarely_collide():
    windows = np.random.default_rng(0).integers(1, 2**63, (500, 30), np.uint64)
    assert len(np.unique(cgk_signatures(windows, range(40)))) >= 500 * 40 - 2


@pytest.mark.parametrize("edit_rate", [0.15, 0.25])
def test_recall_meets_target_at_max_edit_rate(edit_rate):
    rng = random.Random(0)
    items = [
        random_words(rng, length, size=3) for length in [*range(5, 64, 3), 150, 400]
    ]
    texts = [
        " ".join(
            random_words(rng, n % 3 * 9)
            + edited(rng, item, int(len(item) * edit_rate))
            + ["z"] * n
        )
        for item in items
        for n in range(20)
    ]
    items_table = pa.table(
        {"item_id": range(len(items)), "text": list(map(" ".join, items))}
    )
    batch = pa.record_batch(
        {"doc_id": range(440), "text_key": range(440), "text": texts}
    )
    leaks = ItemIndex(items_table, MatchConfig(edit_rate)).leaks(batch).to_pylist()
    assert all(leak["item_id"] == leak["doc_id"] // 20 for leak in leaks)
    assert len(leaks) >= 0.98 * len(texts)


def test_detects_long_partial_matches():
    rng = random.Random(2)
    items = short_item, long_item = random_words(rng, 59), random_words(rng, 400)
    reworded = [
        "other" if n % 25 == 12 else word for n, word in enumerate(long_item[:300])
    ]
    parts = [
        short_item[5:55],
        long_item[40:340],
        long_item[30:80],
        reworded,
        short_item[:20],
        long_item[100:120],
    ]
    texts = [
        " ".join(random_words(rng, 30, "xyz") + part + random_words(rng, 30, "xyz"))
        for part in parts
    ]
    items_table = pa.table({"item_id": range(2), "text": list(map(" ".join, items))})
    batch = pa.record_batch({"doc_id": range(6), "text_key": range(6), "text": texts})
    leaks = ItemIndex(items_table, MatchConfig()).leaks(batch).to_pylist()
    actual = [(leak["doc_id"], leak["item_id"], leak["edits"]) for leak in leaks]
    assert actual == [(0, 0, 9), (1, 1, 100), (2, 1, 350), (3, 1, 112)]
    assert [
        text[leak["start"] : leak["end"]].split() for text, leak in zip(texts, leaks)
    ] == parts[:4]


def test_leaks_match_brute_force_across_shards(spark):
    rng = random.Random(1)
    items = [random_words(rng, rng.randrange(8, 40), size=2) for _ in range(10)]
    texts = [
        random_words(rng, 10, size=2)
        + edited(rng, rng.choice(items), n % 8)
        + rng.choice([[], items[0]])
        for n in range(80)
    ]
    expected = {
        (doc_id, item_id, edits)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (edits := fewest_edits(item, text)) <= len(item) * 0.15
    }
    docs = documents(spark, enumerate(map(" ".join, texts)))
    benchmark_df = benchmark(spark, enumerate(map(" ".join, items)))
    leaks = decontamination.find_leaks(docs, benchmark_df, shard_bytes=400)
    actual = set(collect_rows(leaks, "doc_id", "item_id", "edits"))
    assert actual <= expected and len(actual) >= 0.98 * len(expected) > 50


def test_query_flags_benchmark_items_in_generated_documents(spark, data_root):
    data_dir = data_root / "sf0.01"
    items = [
        " ".join(words_of(row["text"])) for row in read_rows(data_dir, "benchmark")
    ]
    expected = [
        (row["doc_id"], any(item in text for item in items))
        for row in read_rows(data_dir, "documents")
        for text in [" ".join(words_of(row["text"]))]
    ]
    flagged = queries.benchmark_contamination(spark, data_dir)
    assert collect_rows(flagged, "doc_id", "contaminated") == sort_rows(expected)
    assert any(flag for _, flag in expected)


def test_reports_leak_offsets_and_preserves_edge_case_rows(spark):
    item = "What is the capital of the moon?"
    benchmark_df = benchmark(
        spark, [(1, item), (1, item), (None, item), (2, None), (3, ""), (4, "one")]
    )
    text = "é " * 50_000 + "WHAT is the\ncapital of our moon"
    docs = support.with_clashing_columns(
        documents(spark, [*support.EDGE_CASE_ROWS, *[(77, text)] * 2])
    )
    flagged = decontamination.flag_contaminated(docs, benchmark_df).filter(
        "contaminated"
    )
    expected_leaks = [
        {"item_id": n, "edits": 1, "start": 100_000, "end": len(text)}
        for n in (None, 1)
    ]
    assert collect_rows(flagged, "doc_id", "leaks") == [(77, expected_leaks)] * 2
    clean_rows = support.assert_passed_through(
        decontamination.drop_contaminated(docs, benchmark_df), docs
    )
    assert clean_rows == sort_rows(support.NON_NULL_ID_ROWS)


@pytest.mark.parametrize(("texts", "items"), [([], ["a b c d e"]), (["a b c d e"], [])])
def test_empty_corpus_or_benchmark_returns_no_leaks(spark, texts, items):
    docs = documents(spark, enumerate(texts))
    benchmark_df = benchmark(spark, enumerate(items))
    assert decontamination.find_leaks(docs, benchmark_df).isEmpty()
