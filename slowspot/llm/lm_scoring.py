"""Data selection by cross-entropy difference (Moore and Lewis, 2010).

A target n-gram model is trained on in-domain documents, and a background model on all documents.
Both use the same order, smoothing and vocabulary, so their per-token losses differ only because of
their training data. Both models stay distributed regardless of size.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slowspot.llm.arrays import GOLDEN_RATIO_64, mix_keys, offsets_to_row_indices
from slowspot.llm.corpus import drop_null_ids, texts
from slowspot.llm.counting import (
    BLOCK_BYTES,
    DocumentBlocks,
    count_keys,
    deduplicate_by_id,
)
from slowspot.llm.words import Words, hash_words, pad_words
from slowspot.scratch import materialize

# Reserved keys for the text boundary, out-of-vocabulary words, and the empty n-gram, whose count
# is the total number of tokens.
_BOUNDARY, _UNKNOWN, _EVERY_TOKEN = np.arange(3, dtype=np.uint64)

_SCORES_SCHEMA = "doc_id long, n_tokens long, in_target boolean, target_loss double, background_loss double"


class _Ngrams(NamedTuple):
    """A block's distinct n-grams. ``places[n - 1, i]`` indexes the n-gram ending at token ``i``."""

    keys: np.ndarray
    places: np.ndarray
    empty_place: int
    bounds: np.ndarray


def cross_entropy_difference(
    docs: DataFrame,
    target_ids: DataFrame,
    order: int = 2,
    min_count: int = 2,
    prior_tokens: float = 1000.0,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``(doc_id, n_tokens, in_target, target_loss, background_loss, score)`` per document.

    ``target_ids`` holds the ``doc_id`` of each target document. Losses are in bits per token, and
    ``score`` is ``target_loss - background_loss``, so lower means closer to the target. The
    vocabulary consists of words that occur at least ``min_count`` times in the target. Each order
    is smoothed with ``prior_tokens`` pseudo-counts from the next lower order; unigrams use add-one
    smoothing. Scoring is leave-one-out: a document's own counts are excluded, so being in the
    training data gives it no advantage.

    The end of a text counts as a token, and is the only token of a null or empty text. Rows are
    deduplicated by id, keeping the maximum text. With no target documents, all words are out of
    vocabulary and the target model is uniform.

    Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    if order < 1 or min_count < 1 or prior_tokens <= 0:
        raise ValueError("order, min_count and prior_tokens must be positive.")
    # A null-text row marks its id as a target. It lands in its document's block, avoiding a join.
    target_markers = (
        drop_null_ids(target_ids).select(F.col("doc_id").cast("long")).distinct()
    )
    docs_with_markers = (
        texts(docs)
        .drop("text_key")
        .unionByName(target_markers, allowMissingColumns=True)
    )
    blocks = DocumentBlocks(docs_with_markers, block_bytes)

    vocabulary = materialize(
        blocks.totals(_count_target_words, at_least=min_count), "vocabulary"
    )
    counts = blocks.totals(partial(_count_ngrams, order), vocabulary)
    vocabulary_size = count_keys(vocabulary) + len((_BOUNDARY, _UNKNOWN))
    losses = blocks.map(
        partial(_compute_losses, order, vocabulary_size, prior_tokens),
        _SCORES_SCHEMA,
        vocabulary,
        counts,
    )
    return losses.withColumn("score", F.col("target_loss") - F.col("background_loss"))


def _parse_block(block: pa.Table) -> tuple[np.ndarray, np.ndarray, Words]:
    """Return a block's document ids, target mask and hashed words."""
    docs = deduplicate_by_id(block)
    doc_ids = docs["doc_id"].to_numpy()
    target_ids = block["doc_id"].filter(block["text"].is_null()).to_numpy()
    return doc_ids, np.isin(doc_ids, target_ids), hash_words(docs["text"])


def _count_target_words(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    _, in_target, words = _parse_block(block)
    keys, inverse = np.unique(words.keys, return_inverse=True)
    return keys, np.bincount(
        inverse[in_target[offsets_to_row_indices(words.bounds)]], minlength=len(keys)
    )


def _extract_ngrams(order: int, words: Words, target_counts: np.ndarray) -> _Ngrams:
    unique_words, inverse = np.unique(words.keys, return_inverse=True)
    word_keys = np.where(target_counts > 0, unique_words, _UNKNOWN)[inverse]
    tokens, offsets = pad_words(Words(word_keys, words.bounds), 1)
    ngrams = [mix_keys(tokens)]
    boundary_key = mix_keys(np.array([_BOUNDARY]))
    for _ in range(1, order):
        context = np.roll(ngrams[-1], 1)
        context[offsets[:-1]] = boundary_key
        ngrams.append(mix_keys(context * GOLDEN_RATIO_64 + tokens))
        boundary_key = mix_keys(boundary_key * GOLDEN_RATIO_64 + _BOUNDARY)
    empty_key = mix_keys(np.array([_EVERY_TOKEN]))
    keys, inverse = np.unique(np.concatenate([*ngrams, empty_key]), return_inverse=True)
    return _Ngrams(keys, inverse[:-1].reshape(order, -1), inverse[-1], offsets)


def _count_ngrams(
    order: int, block: pa.Table, target_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    _, in_target, words = _parse_block(block)
    ngrams = _extract_ngrams(order, words, target_counts)
    counts = np.empty((len(ngrams.keys), 2))
    for model, indices in enumerate(
        (
            ngrams.places[:, in_target[offsets_to_row_indices(ngrams.bounds)]],
            ngrams.places,
        )
    ):
        counts[:, model] = np.bincount(indices.ravel(), minlength=len(ngrams.keys))
        counts[ngrams.empty_place, model] = indices.shape[1]
    return ngrams.keys, counts


def _compute_losses(
    order: int,
    vocabulary_size: int,
    prior_tokens: float,
    block: pa.Table,
    target_counts: np.ndarray,
    totals: np.ndarray,
) -> pa.Table:
    doc_ids, in_target, words = _parse_block(block)
    ngrams = _extract_ngrams(order, words, target_counts)
    row_indices = offsets_to_row_indices(ngrams.bounds)
    lengths = np.diff(ngrams.bounds)
    first_positions = ngrams.bounds[:-1]
    last_positions = ngrams.bounds[1:] - 1
    per_doc_counts = [
        _count_occurrences(indices * len(doc_ids) + row_indices)
        for indices in ngrams.places
    ]

    def compute_loss(counts: np.ndarray, in_training: np.ndarray) -> np.ndarray:
        leave_one_out_counts = [
            np.maximum(counts[indices] - doc_counts * in_training[row_indices], 0)
            for indices, doc_counts in zip(ngrams.places, per_doc_counts)
        ]
        total_tokens = np.maximum(counts[ngrams.empty_place] - lengths * in_training, 0)
        probs = (leave_one_out_counts[0] + 1) / (total_tokens + vocabulary_size)[
            row_indices
        ]
        for lower_order, higher_order in zip(
            leave_one_out_counts, leave_one_out_counts[1:]
        ):
            context_counts = np.roll(lower_order, 1)
            # The start-of-text context count equals the end-of-text token count.
            context_counts[first_positions] = leave_one_out_counts[0][last_positions]
            probs = (higher_order + prior_tokens * probs) / (
                context_counts + prior_tokens
            )
        return np.bincount(row_indices, -np.log2(probs), len(doc_ids)) / lengths

    target_totals, background_totals = totals.reshape(-1, 2).T
    return pa.table(
        {
            "doc_id": doc_ids,
            "n_tokens": lengths,
            "in_target": in_target,
            "target_loss": compute_loss(target_totals, in_target),
            "background_loss": compute_loss(
                background_totals, np.ones(len(doc_ids), bool)
            ),
        }
    )


def _count_occurrences(values: np.ndarray) -> np.ndarray:
    """Return the number of occurrences of each element, aligned with ``values``."""
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts.astype(np.int32)[inverse]
