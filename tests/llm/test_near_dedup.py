"""Tests for near-duplicate detection against a brute-force all-pairs comparison."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from slowspot.llm import bucket_links
from slowspot.llm.arrays import mix_keys
from slowspot.llm.near_dedup import (
    PartitionSizes,
    drop_near_duplicates,
    near_duplicate_classes,
)
from slowspot.llm.weighted_sampling import weighted_samples
from tests.builders import collect_rows
from tests.llm import support
from tests.llm.support import documents, edited, sort_rows, random_words, words_of


def reference_classes(texts):
    shingle_counts = [
        Counter(tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1)))
        for words in map(words_of, texts)
    ]
    doc_frequencies = Counter(
        shingle for shingles in shingle_counts for shingle in shingles
    )
    idf = {
        shingle: math.log1p(1 / (n / len(texts) + 0.01))
        for shingle, n in doc_frequencies.items()
    }
    weights = [
        Counter({s: n * idf[s] for s, n in shingles.items()})
        for shingles in shingle_counts
    ]
    classes = list(range(len(texts)))
    for (i, a), (j, b) in combinations(enumerate(weights), 2):
        if not a.keys().isdisjoint(b) and (a & b).total() / (a | b).total() >= 0.8:
            min_id, max_id = sorted((classes[i], classes[j]))
            classes = [
                min_id if class_id == max_id else class_id for class_id in classes
            ]
    return sort_rows((n, class_id, n == class_id) for n, class_id in enumerate(classes))


def make_mixed_corpus():
    """Build a corpus of near-threshold pairs, star and chain clusters, a shared passage and repeated words."""
    rng, texts = random.Random(0), []
    for i in range(30):
        texts += [base := random_words(rng, 150), edited(rng, base, i % 6)]
    centre = random_words(rng, 120)
    chain = [random_words(rng, 100)]
    passage = random_words(rng, 60)
    texts += [edited(rng, centre, rng.randrange(5)) for _ in range(70)]
    for _ in range(15):
        chain.append(edited(rng, chain[-1], 1))
    texts += chain + [
        passage + random_words(rng, rng.randrange(1, 20)) for _ in range(20)
    ]
    texts += [["spam"] * count for count in (3, 20, 100, 110)]
    return [" ".join(words) for words in rng.sample(texts, len(texts))]


@pytest.mark.parametrize(
    "sizes",
    [
        PartitionSizes(),
        PartitionSizes(block_bytes=20_000, tile_shingles=700, first_wave=2),
    ],
    ids=["whole", "in small parts"],
)
def test_classes_match_all_pairs_reference(spark, sizes):
    texts = make_mixed_corpus()
    expected = reference_classes(texts)
    result = near_duplicate_classes(documents(spark, enumerate(texts)), sizes=sizes)
    assert collect_rows(result) == expected
    assert len(set(texts)) - 20 > sum(is_kept for _, _, is_kept in expected) > 50


def test_large_cluster_requires_linear_work(spark, monkeypatch):
    rng = random.Random(1)
    row_counts = []
    build_tiles = bucket_links._pivot_tiles
    base = random_words(rng, 400)
    texts = [base] * 300 + [base + random_words(rng, 1, size=9) for _ in range(600)]
    monkeypatch.setattr(
        bucket_links,
        "_pivot_tiles",
        lambda df: row_counts.append(build_tiles(df).count()) or build_tiles(df),
    )
    monkeypatch.delattr(bucket_links, "_outsider_tiles")
    result = near_duplicate_classes(documents(spark, enumerate(map(" ".join, texts))))
    assert Counter(collect_rows(result, "class_id")) == {(0,): 900}
    assert sum(row_counts) <= 2 * 600


def test_idf_weighting_requires_closer_matches_for_frequent_content(spark):
    rng = random.Random(3)
    base = random_words(rng, 400)
    # The unweighted Jaccard similarities to the base text are about 0.975 and 0.90. These
    # variants make up a third of the corpus, so IDF downweights the shingles they share.
    close = [edited(rng, base, 1) for _ in range(20)]
    distant = [base + random_words(rng, 44) for _ in range(19)]
    texts = list(
        map(
            " ".join,
            [base, *close, *distant, *(random_words(rng, 9) for _ in range(80))],
        )
    )
    actual = collect_rows(near_duplicate_classes(documents(spark, enumerate(texts))))
    assert actual == reference_classes(texts)
    assert {doc_id for doc_id, _, is_kept in actual if not is_kept} == set(range(1, 21))


def test_avoids_all_pairs_comparison_for_similar_texts_below_threshold(
    spark, monkeypatch
):
    rng = random.Random(2)
    boilerplate = random_words(rng, 400)
    pages = [random_words(rng, 25) for _ in range(150)]
    near_duplicates = [
        boilerplate + page + random_words(rng, 1) for page in pages for _ in range(2)
    ]
    unrelated = [random_words(rng, 5) for _ in range(300)]
    outsider_counts = []
    build_tiles = bucket_links._outsider_tiles

    def spy_outsider_tiles(unresolved_df, *sizes):
        outsider_counts.append(unresolved_df.agg({"outsiders": "max"}).first()[0])
        return build_tiles(unresolved_df, *sizes)

    monkeypatch.setattr(bucket_links, "_outsider_tiles", spy_outsider_tiles)
    docs = documents(spark, enumerate(map(" ".join, near_duplicates + unrelated)))
    result = near_duplicate_classes(docs, sizes=PartitionSizes(first_wave=4)).filter(
        "NOT kept"
    )
    assert collect_rows(result, "doc_id", "class_id") == sort_rows(
        (n, n - 1) for n in range(1, 300, 2)
    )
    assert max(outsider_counts, default=0) <= 4


def test_keeps_one_row_per_class(spark):
    rows = [
        (100, "ONE, two; three four five!"),
        (101, "?  !"),
        (102, "!?"),
        (102, "a second text"),
    ]
    docs = support.with_clashing_columns(
        documents(spark, support.EDGE_CASE_ROWS + rows)
    )
    blank_duplicates = [(1, ""), (2, " "), (3, "\n\n")]
    expected = {*support.NON_NULL_ID_ROWS, rows[-1]} - set(blank_duplicates)
    assert support.assert_passed_through(drop_near_duplicates(docs), docs) == sort_rows(
        expected
    )


def test_empty_input_returns_no_classes(spark):
    assert near_duplicate_classes(documents(spark, [])).collect() == []


@pytest.mark.parametrize("spread", [0.1, 0.5, 2.0])
def test_sample_collision_rate_approximates_weighted_jaccard(spread):
    rng = np.random.default_rng(0)
    keys = mix_keys(np.arange(300, dtype=np.uint64))
    weights_a = rng.lognormal(0, 1, 300)
    weights_b = weights_a * rng.lognormal(0, spread, 300)
    collision_rate = np.mean(
        weighted_samples(keys, weights_a, 4000)
        == weighted_samples(keys, weights_b, 4000)
    )
    similarity = (
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum()
    )
    assert collision_rate == pytest.approx(similarity, abs=0.025)
