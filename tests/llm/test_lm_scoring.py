"""Tests for cross-entropy difference scoring against leave-one-out models refit per document."""

import math
import random
import statistics
from collections import Counter

import pytest

from slowspot.llm import counting
from slowspot.llm.lm_scoring import cross_entropy_difference
from tests.llm import support
from tests.llm.support import documents, random_words, words_of

PRIOR_TOKENS = 5.0


def reference_losses(texts, target_ids, order):
    target_counts = Counter(
        word for doc_id in target_ids for word in words_of(texts.get(doc_id))
    )
    vocabulary = {word for word, count in target_counts.items() if count >= 2}

    def count_ngrams(text):
        tokens = [word if word in vocabulary else "?" for word in words_of(text)] + [
            "|"
        ]
        padded = ["|"] * (order - 1) + tokens
        return Counter(tuple(padded[n : n + order]) for n in range(len(tokens)))

    def compute_loss(doc_id, corpus_ids):
        ngram_counts = Counter()
        context_counts = Counter()
        for other_id in set(corpus_ids) & set(texts) - {doc_id}:
            for ngram, count in ngrams_by_doc[other_id].items():
                for n in range(order):
                    ngram_counts[ngram[n:]] += count
                    context_counts[ngram[n:-1]] += count
        bits = 0
        for ngram, count in ngrams_by_doc[doc_id].items():
            probability = (ngram_counts[ngram[-1:]] + 1) / (
                context_counts[()] + len(vocabulary) + 2
            )
            for n in reversed(range(order - 1)):
                probability = ngram_counts[ngram[n:]] + PRIOR_TOKENS * probability
                probability /= context_counts[ngram[n:-1]] + PRIOR_TOKENS
            bits -= count * math.log2(probability)
        return bits / ngrams_by_doc[doc_id].total()

    ngrams_by_doc = {doc_id: count_ngrams(text) for doc_id, text in texts.items()}
    return {
        n: (
            ngrams_by_doc[n].total(),
            compute_loss(n, target_ids),
            compute_loss(n, texts),
        )
        for n in texts
    }


def ids(spark, doc_ids):
    return documents(spark, ((doc_id, None) for doc_id in doc_ids))


@pytest.mark.parametrize(
    ("order", "targets", "relayed"),
    [
        (1, [5, 6], False),
        (2, [], False),
        (3, range(100, 120), False),
        (2, range(10, 120), True),
    ],
)
def test_losses_match_python_reference(spark, monkeypatch, order, targets, relayed):
    if relayed:
        monkeypatch.setattr(counting, "MOST_DIRECT_BLOCKS", 1)
    rng = random.Random(order)
    rows = [
        (100 + n, " ".join(random_words(rng, rng.randrange(60), "abc", 2)))
        for n in range(40)
    ]
    docs = support.with_clashing_columns(
        documents(spark, support.EDGE_CASE_ROWS + rows)
    )
    scores = cross_entropy_difference(
        docs,
        ids(spark, [*targets, *targets, None, 999]),
        order,
        2,
        PRIOR_TOKENS,
        20_000,
    ).collect()
    expected = reference_losses(dict(support.NON_NULL_ID_ROWS + rows), targets, order)
    assert sorted(row.doc_id for row in scores) == sorted(expected)
    for row in scores:
        actual = row.n_tokens, row.target_loss, row.background_loss
        assert actual == pytest.approx(expected[row.doc_id], rel=1e-5)
        assert row.score == row.target_loss - row.background_loss
        assert row.in_target == (row.doc_id in targets)


def test_unlabelled_in_domain_documents_score_lower(spark):
    rng = random.Random(0)
    texts = [
        " ".join(random_words(rng, 80, "abcd" if n % 2 else "cdef", 2))
        for n in range(200)
    ]
    targets = ids(spark, range(1, 60, 2))
    scores = cross_entropy_difference(documents(spark, enumerate(texts)), targets)
    unlabelled = [row for row in scores.collect() if not row.in_target]
    out_of_domain, in_domain = (
        [row.score for row in unlabelled if row.doc_id % 2 == parity]
        for parity in (0, 1)
    )
    assert max(in_domain) < min(out_of_domain) and statistics.fmean(in_domain) < 0


def test_empty_input_returns_no_scores(spark):
    assert (
        cross_entropy_difference(documents(spark, []), ids(spark, [1])).collect() == []
    )
