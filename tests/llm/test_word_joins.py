"""Tests that word table joins match their equivalent operators. All texts are synthetic."""

import random

from slowspot.llm import similarity_join
from slowspot.llm.decontamination import MatchConfig, find_leaks
from slowspot.llm.leak_join import leaking_rows
from slowspot.llm.near_dedup import near_duplicate_classes
from slowspot.llm.word_columns import word_table
from slowspot.scratch import materialize
from tests.builders import collect_rows
from tests.llm.support import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    documents,
    edited,
    random_words,
)


def test_similarity_join_matches_near_dedup_across_multiple_waves(spark, monkeypatch):
    rng = random.Random(0)
    texts = [EDGE_CASE_TEXTS[8].replace("école", "ÉCOLE"), f"{EDGE_CASE_TEXTS[9]}!"]
    for _ in range(3):
        variants = [random_words(rng, 200) + random_words(rng, 10) * 3]
        for _ in range(40):
            variants.append(edited(rng, rng.choice(variants), rng.randrange(6)))
        texts += map(" ".join, variants)
    docs = documents(
        spark, [*EDGE_CASE_ROWS, *enumerate(texts, 100), (110, "zz"), (111, "a")]
    )
    monkeypatch.setattr(similarity_join, "_FIRST_WAVE", 2)
    monkeypatch.setattr(similarity_join, "_SLICE_TEXTS", 4)
    actual = collect_rows(
        similarity_join.near_copy_classes(materialize(word_table(docs), "words"))
    )
    assert actual == collect_rows(near_duplicate_classes(docs), "doc_id", "class_id")
    assert (
        5 < len({class_id for doc_id, class_id in actual if 102 <= doc_id < 225}) < 100
    )


def test_detects_leaks_within_edit_rate_and_as_excerpts(spark):
    rng = random.Random(0)
    rows = []
    expected_leak_ids = set()
    items = [random_words(rng, size) for size in (4, 5, 7, 14, 30, 64, 65, 200)]

    def add_document(words, is_leak):
        text = [
            *random_words(rng, rng.choice([0, 1, 90])),
            *words,
            *random_words(rng, rng.choice([0, 90])),
        ]
        rows.append((100 + len(rows), ", ".join(text).upper()))
        expected_leak_ids.update([rows[-1][0]] * is_leak)

    for item in items:
        max_edits = int(MatchConfig().edits(len(item)))
        for _ in range(6):
            add_document(edited(rng, item, max_edits), len(item) >= 5)
        add_document(
            ["x" if n % 4 == 1 else word for n, word in enumerate(item)], False
        )
    add_document(items[-1][25:75], True)
    add_document(items[-1][25:74], False)
    docs = documents(spark, EDGE_CASE_ROWS + rows)
    benchmark = documents(
        spark, enumerate([*map(" ".join, items), None, "", "漢字とかな"])
    )
    benchmark = benchmark.toDF("item_id", "text")
    actual = collect_rows(
        leaking_rows(materialize(word_table(docs), "words"), benchmark)
    )
    assert {doc_id for doc_id, _ in actual} == expected_leak_ids | {9}
    assert set(collect_rows(find_leaks(docs, benchmark), "doc_id", "text_key")) <= set(
        actual
    )
