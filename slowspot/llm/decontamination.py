"""Detect benchmark items in a corpus, allowing a few word substitutions, insertions or deletions.

Item-sized windows of each text are embedded with CGK random walks and hashed by bit sampling. A
window that collides with an item in any walk is verified by exact edit distance. Windows that share
too few n-grams with the benchmark to match any item are pruned, with no loss of recall. Long
verbatim excerpts of an item are found by exact lookup.

The item index is shipped to the executors, so the corpus is scanned and never shuffled. A large
benchmark is split into shards of bounded size, with one corpus scan per shard.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slowspot.llm.arrays import KeyTable, iter_with_memory_release, spans
from slowspot.llm.corpus import ROW_KEY, texts, exclude_docs
from slowspot.llm.edit_distance import (
    cgk_signatures,
    find_closest_passage,
    walks_for_recall,
)
from slowspot.llm.words import WORD, Words, hash_words, pad_words, ngram_keys
from slowspot.scratch import materialize
from slowspot.session import small_batches
from slowspot.sources.datasets import spread

# Walks rarely realign after many edits, so longer items are indexed in pieces. If an item is within
# the edit rate, at least one of its pieces is too.
PIECE_WORDS = 64

_SIGNATURE_BATCH_SIZE = 2**16
_LEAK_COLUMNS = ["doc_id", "text_key", "item_id", "edits", "start", "end"]


@dataclass(frozen=True)
class MatchConfig:
    """Match thresholds and target recall for leak detection.

    A passage matches an item if it is within ``edit_rate`` edits per word of the item. Case,
    punctuation and whitespace are ignored. Verbatim leaks are always found, and ``recall`` is the
    minimum detection rate for leaks with the maximum allowed edits. Items with fewer than
    ``min_words`` words are never matched, because they can occur by chance.

    Partial matches also count as leaks: any ``excerpt_words`` consecutive words of an item, or a
    match of one of the evenly sized pieces (up to 64 words) that a long item is indexed in.
    """

    edit_rate: float = 0.15
    recall: float = 0.99
    min_words: int = 5
    excerpt_words: int = 50

    def __post_init__(self):
        min_length = min(self.min_words, self.excerpt_words)
        if not (0 <= self.edit_rate < 0.5 and 0 < self.recall <= 1 and min_length > 0):
            raise ValueError(f"Out of range: {self}")

    def edits(self, word_counts: np.ndarray) -> np.ndarray:
        """Return the maximum number of edits allowed for items with the given word counts."""
        return np.floor(word_counts * self.edit_rate + 1e-9).astype(np.int64)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    matching: MatchConfig = MatchConfig(),
    shard_bytes: int = 4 * 2**20,
) -> DataFrame:
    """Return ``(doc_id, text_key, item_id, edits, start, end)``, the best match per text and item.

    ``benchmark`` holds ``(item_id, text)``. The matched passage is ``text[start:end]``, in
    characters. Null and empty texts never match on either side. A null ``item_id`` is reported as
    null. ``edits`` is the distance to the whole item, so it includes the words missing from a
    partial leak.

    Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    Duplicate input rows produce duplicate results.
    """
    text = F.make_valid_utf8("text").alias("text")
    items = benchmark.filter(F.isnotnull("text")).select(
        F.col("item_id").cast("long"), text
    )
    total_bytes = items.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 1
    num_shards = math.ceil(total_bytes / shard_bytes)

    def search_shard(shard: int) -> DataFrame:
        shard_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards)) == shard
        )
        index = ItemIndex(shard_items.distinct().toArrow(), matching)
        schema = ", ".join(f"{name} long" for name in _LEAK_COLUMNS)
        leaks = texts(spread(docs)).mapInArrow(
            lambda batches: map(index.leaks, iter_with_memory_release(batches)), schema
        )
        with small_batches(docs.sparkSession):
            return materialize(leaks, "leaks")

    return reduce(DataFrame.union, map(search_shard, range(num_shards)))


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return ``(doc_id, contaminated, leaks)`` for every row, with leaks sorted by ``item_id``."""
    leak = F.struct("item_id", "edits", "start", "end")
    leaks_by_row = (
        find_leaks(docs, benchmark, matching)
        .groupBy(*ROW_KEY)
        .agg(F.sort_array(F.collect_set(leak)).alias("leaks"))
    )
    return (
        texts(docs)
        .join(leaks_by_row, ROW_KEY, "left")
        .select(
            "doc_id",
            F.isnotnull("leaks").alias("contaminated"),
            F.coalesce("leaks", F.array()).alias("leaks"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the documents in which :func:`find_leaks` finds a leak."""
    return exclude_docs(docs, find_leaks(docs, benchmark, matching))


class ItemIndex:
    """Hash index over the n-grams, CGK signatures and excerpts of one benchmark shard."""

    def __init__(self, items: pa.Table, matching: MatchConfig):
        self._matching = matching
        self._item_ids = items["item_id"].to_pylist()
        self._items = hash_words(items["text"])
        item_lengths = np.diff(self._items.bounds)
        piece_counts = np.where(
            item_lengths >= matching.min_words, -(-item_lengths // PIECE_WORDS), 0
        )
        self._piece_items = item_idx = np.repeat(
            np.arange(len(item_lengths)), piece_counts
        )
        piece_idx = spans(np.zeros_like(piece_counts), piece_counts)
        self._piece_offsets = (
            piece_idx * item_lengths[item_idx] // piece_counts[item_idx]
        )
        lengths = (piece_idx + 1) * item_lengths[item_idx] // piece_counts[
            item_idx
        ] - self._piece_offsets
        starts = self._items.bounds[item_idx] + self._piece_offsets

        self._run = next(
            n for n in (3, 2, 1) if (self._runs_left(lengths, n) > 0).all()
        )
        ngrams = ngram_keys(self._items.keys, self._run)[
            spans(starts, lengths - self._run + 1)
        ]
        ngram_piece_lengths = np.repeat(lengths, lengths - self._run + 1)
        _, unique_idx = np.unique(
            ngrams + ngram_piece_lengths.astype(np.uint64), return_index=True
        )
        self._runs = KeyTable(ngrams[unique_idx])
        self._run_lengths = ngram_piece_lengths[unique_idx]

        self._walks = _walks_by_length(np.unique(lengths), matching)
        batches = list(self._signatures(self._items.keys, starts, lengths))
        self._signed_pieces = _concat_arrays(
            [pieces for pieces, _ in batches], np.int64
        )
        self._signed = KeyTable(
            _concat_arrays([signatures for _, signatures in batches], np.uint64)
        )

        counts = np.where(
            piece_counts > 0,
            np.maximum(item_lengths - matching.excerpt_words + 1, 0),
            0,
        )
        item_idx = np.repeat(np.arange(len(item_lengths)), counts)
        offsets = spans(0 * counts, counts)
        excerpts = ngram_keys(self._items.keys, matching.excerpt_words)
        excerpts = excerpts[self._items.bounds[item_idx] + offsets]
        _, unique_idx = np.unique(
            excerpts + item_idx.astype(np.uint64), return_index=True
        )
        self._excerpts = KeyTable(excerpts[unique_idx])
        self._excerpt_items = item_idx[unique_idx]
        self._excerpt_offsets = offsets[unique_idx]

    def leaks(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Return the :func:`find_leaks` rows for a batch of texts."""
        words = pad_words(hash_words(batch["text"]), 2 * PIECE_WORDS)
        best_matches: dict[int, dict[int, tuple[int, int, int]]] = {}
        for row, item, region_start, region_end in self._candidates(words):
            pattern = self._items.keys[
                self._items.bounds[item] : self._items.bounds[item + 1]
            ]
            region = words.keys[
                words.bounds[row] + region_start : words.bounds[row] + region_end
            ]
            edits, start, end = find_closest_passage(pattern.tolist(), region.tolist())
            if edits <= self._matching.edits(len(pattern)) or self._has_part(
                item, pattern, region
            ):
                match = (edits, region_start + start, region_start + end)
                row_matches = best_matches.setdefault(row, {})
                row_matches[item] = min(match, row_matches.get(item, match))

        leaks = []
        for row, row_matches in best_matches.items():
            word_spans = [
                word.span() for word in WORD.finditer(batch["text"][row].as_py())
            ]
            key = [batch[name][row].as_py() for name in ROW_KEY]
            for item, (edits, start, end) in row_matches.items():
                leak = (
                    *key,
                    self._item_ids[item],
                    edits,
                    word_spans[start][0],
                    word_spans[end - 1][1],
                )
                leaks.append(dict(zip(_LEAK_COLUMNS, leak)))
        schema = pa.schema(dict.fromkeys(_LEAK_COLUMNS, pa.int64()))
        return pa.RecordBatch.from_pylist(leaks, schema)

    def _has_part(self, item: int, pattern: np.ndarray, region: np.ndarray) -> bool:
        """Return whether ``region`` contains an excerpt of the item or matches one of its pieces."""
        width = self._matching.excerpt_words
        if np.isin(ngram_keys(pattern, width), ngram_keys(region, width)).any():
            return True
        start, end = np.searchsorted(self._piece_items, [item, item + 1])
        return end - start > 1 and any(
            find_closest_passage(piece.tolist(), region.tolist())[0]
            <= self._matching.edits(len(piece))
            for piece in np.split(pattern, self._piece_offsets[start + 1 : end])
        )

    def _candidates(self, words: Words) -> list[list[int]]:
        """Return ``[row, item, start, end]`` for each merged word range colliding with an item."""
        starts, lengths = self._windows(words.keys)
        collisions = set()
        for window_idx, signatures in self._signatures(words.keys, starts, lengths):
            query_idx, table_idx = self._signed.matches(signatures)
            pairs = (
                starts[window_idx[query_idx]].tolist(),
                self._signed_pieces[table_idx].tolist(),
            )
            collisions.update(zip(*pairs))
        positions, pieces = np.array(list(collisions), np.int64).reshape(-1, 2).T
        excerpt_positions, table_idx = self._excerpts.matches(
            ngram_keys(words.keys, self._matching.excerpt_words)
        )
        positions = np.concatenate([positions, excerpt_positions])
        items = np.concatenate(
            [self._piece_items[pieces], self._excerpt_items[table_idx]]
        )
        offsets = np.concatenate(
            [self._piece_offsets[pieces], self._excerpt_offsets[table_idx]]
        )
        rows = np.searchsorted(words.bounds, positions, "right") - 1
        item_lengths = np.diff(self._items.bounds)[items]
        margin = self._matching.edits(item_lengths) + PIECE_WORDS // 2
        item_starts = positions - words.bounds[rows] - offsets
        text_ends = np.diff(words.bounds)[rows] - 2 * PIECE_WORDS
        region_bounds = np.maximum(item_starts - margin, 0), np.minimum(
            item_starts + item_lengths + margin, text_ends
        )

        merged: list[list[int]] = []
        for region in sorted(np.stack([rows, items, *region_bounds], axis=1).tolist()):
            if merged and merged[-1][:2] == region[:2] and region[2] <= merged[-1][3]:
                merged[-1][3] = max(merged[-1][3], region[3])
            else:
                merged.append(region)
        return merged

    def _windows(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return starts and lengths of windows sharing enough n-grams with same-length pieces."""
        positions, table_idx = self._runs.matches(ngram_keys(keys, self._run))
        order = np.argsort(self._run_lengths[table_idx].astype(np.uint8), kind="stable")
        positions = positions[order]
        lengths = self._run_lengths[table_idx][order]
        starts, window_lengths = [], []
        for length, first, count in zip(
            *np.unique(lengths, return_index=True, return_counts=True)
        ):
            hits = positions[first : first + count]
            min_hits = self._runs_left(length, self._run)
            max_span = length + self._matching.edits(length)
            min_starts = np.maximum(hits[min_hits - 1 :] + self._run - max_span, 0)
            widths = np.maximum(hits[: len(min_starts)] - min_starts + 1, 0)
            starts.append(np.unique(spans(min_starts, widths)))
            window_lengths.append(np.full(len(starts[-1]), length))
        return _concat_arrays(starts, np.int64), _concat_arrays(
            window_lengths, np.int64
        )

    def _signatures(
        self, keys: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of window indices and signatures, with one entry per window and walk."""
        for length, num_walks in self._walks.items():
            window_idx = np.flatnonzero(lengths == length)
            batch_size = _SIGNATURE_BATCH_SIZE // num_walks
            for offset in range(0, len(window_idx), batch_size):
                batch_idx = window_idx[offset : offset + batch_size]
                windows = keys[starts[batch_idx, None] + np.arange(length)]
                yield np.repeat(batch_idx, num_walks), cgk_signatures(
                    windows, range(num_walks)
                ).ravel()

    def _runs_left(self, length: np.ndarray, ngram_size: int) -> np.ndarray:
        """Return a lower bound on the n-grams a piece retains after the allowed edits."""
        return length - ngram_size + 1 - ngram_size * self._matching.edits(length)


def _walks_by_length(lengths: np.ndarray, matching: MatchConfig) -> dict[int, int]:
    """Map each of the ascending ``lengths`` to the number of walks it needs.

    Lengths with the same edit limit reuse the walk count of the shortest, which is the worst case.
    """
    walks_by_edits, walk_counts = {}, {}
    for length, edits in zip(lengths.tolist(), matching.edits(lengths).tolist()):
        if edits not in walks_by_edits:
            walks_by_edits[edits] = walks_for_recall(length, edits, matching.recall)
        walk_counts[length] = walks_by_edits[edits]
    return walk_counts


def _concat_arrays(arrays: list[np.ndarray], dtype: type) -> np.ndarray:
    return np.concatenate([np.zeros(0, dtype), *arrays])
