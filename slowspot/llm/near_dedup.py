"""Near-duplicate detection: weighted MinHash LSH over TF-IDF shingles, with exact verification.

1. Weight each shingle by its term frequency and inverse document frequency.
2. Deduplicate documents with identical shingles. Shingles unique to one text are summed into a
   single private weight, which does not affect similarities. A text is pruned if its private
   weight alone keeps it below the threshold.
3. Compute MinHash signatures for the remaining texts. Texts that match in a band share a bucket.
4. Verify buckets and merge them into clusters with :mod:`slowspot.llm.bucket_links`.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slowspot.llm.arrays import (
    lengths_to_offsets,
    distinct_per_row,
    from_list_array,
    split_into_slices,
    iter_with_memory_release,
    offsets_to_row_indices,
    spans,
    to_list_array,
)
from slowspot.llm.bucket_links import link_buckets, with_class_id
from slowspot.llm.corpus import drop_null_ids, split_affected_docs, texts
from slowspot.llm.counting import BLOCK_BYTES, DocumentBlocks, deduplicate_by_id
from slowspot.llm.weighted_sampling import weighted_samples
from slowspot.llm.words import hash_words, pad_words, ngram_keys
from slowspot.operators.grouping import salted_join
from slowspot.scratch import materialize, release
from slowspot.session import small_batches

_VECTOR_SCHEMA = (
    "doc_id long, digest binary, unique_count double, keys array<long>, counts array<int>,"
    " frequencies array<long>"
)
_SIGNATURE_SCHEMA = (
    "node long, total double, private double, keys array<long>, weights array<double>,"
    " n_keys long, buckets array<long>"
)

# Prevents floating-point error from rejecting a pair that is exactly at the threshold.
TOLERANCE = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity and LSH settings for near-duplicate detection.

    A shingle's weight is its count in the text times ``log(1 + 1 / (p + idf_smoothing))``, where
    ``p`` is the fraction of documents containing it. Smoothing gives rare shingles similar weights,
    while frequent ones are down-weighted as boilerplate. This also affects content shared by a
    group of duplicates: to reach the default threshold, a pair that differs in rare shingles needs
    an unweighted Jaccard similarity of 0.82 if the group is 1% of the corpus, and 0.93 if it is a
    third.

    A pair with similarity ``s`` shares a bucket with probability ``1 - (1 - s ** rows) ** bands``,
    which is 0.9999 at the threshold with the default settings.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    idf_smoothing: float = 0.01
    bands: int = 24
    rows: int = 5

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.rows) < 1
        ):
            raise ValueError(f"Out of range: {self}")

    def idf(self, frequencies: np.ndarray, documents: int) -> np.ndarray:
        """Return the smoothed IDF given document frequencies and the total document count."""
        return np.log1p(1 / (frequencies / documents + self.idf_smoothing))


@dataclass(frozen=True)
class PartitionSizes:
    """Sizes used to partition the work. No setting causes links within a bucket to be missed."""

    block_bytes: int = BLOCK_BYTES
    tile_shingles: int = 250_000
    first_wave: int = 512


def near_duplicate_classes(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    sizes: PartitionSizes = PartitionSizes(),
) -> DataFrame:
    """Cluster near duplicates and return ``(doc_id, class_id, kept)`` for every document.

    A cluster is a connected component of documents, with an edge wherever their weighted Jaccard
    similarity reaches the threshold. ``class_id`` is the cluster's lowest ``doc_id``, and that
    document is kept. A text shorter than a shingle counts as one shingle. Texts without words,
    including null and empty ones, match only if they are equal ignoring whitespace. Rows are
    deduplicated by id, keeping the maximum text.

    Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    blocks = DocumentBlocks(texts(docs).drop("text_key"), sizes.block_bytes)
    width = similarity.shingle_words
    frequencies = blocks.totals(partial(_count_document_frequencies, width))
    vectors = blocks.map(partial(_vectorize_block, width), _VECTOR_SCHEMA, frequencies)
    with small_batches(docs.sparkSession):
        vectors = materialize(vectors, "vectors")

    node_id = F.min("doc_id").alias("node")
    vector_aggs = [F.first(name).alias(name) for name in vectors.columns[2:]]
    distinct_vectors = (
        vectors.filter(F.size("keys") > 0)
        .groupBy("digest")
        .agg(node_id, F.count("*").alias("copies"), *vector_aggs)
    )
    signature_fn = partial(_compute_signatures, similarity, blocks.documents)
    threshold = similarity.threshold - TOLERANCE
    with small_batches(docs.sparkSession):
        signatures = materialize(
            distinct_vectors.mapInArrow(signature_fn, _SIGNATURE_SCHEMA), "signed"
        )
        clusters = link_buckets(
            signatures, threshold, sizes.tile_shingles, sizes.first_wave
        )
    release(signatures)

    digests = vectors.select("doc_id", "digest")
    nodes = salted_join(
        digests, digests.groupBy("digest").agg(node_id), "digest", "doc_id"
    )
    return with_class_id(nodes, clusters).select(
        "doc_id", "class_id", (F.col("class_id") == F.col("doc_id")).alias("kept")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per :func:`near_duplicate_classes` cluster: its representative document."""
    clusters = near_duplicate_classes(docs, similarity)
    duplicate_ids = drop_null_ids(docs).groupBy("doc_id").count().filter("count > 1")
    duplicates = materialize(
        clusters.filter("NOT kept")
        .drop("class_id")
        .union(duplicate_ids.select("doc_id", F.lit(True))),
        "surplus",
    )
    affected, unaffected = split_affected_docs(docs, duplicates)
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.desc("row.text"))
    )
    return (
        affected.select("doc_id", F.struct("*").alias("row"))
        .join(duplicates.filter("NOT kept"), "doc_id", "left_anti")
        .withColumn("place", row_number)
        .filter("place = 1")
        .select("row.*")
        .union(unaffected)
    )


def _extract_shingles(
    width: int, column: pa.ChunkedArray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct shingles, their counts, and the row offsets."""
    words = hash_words(column)
    lengths = np.diff(words.bounds)
    keys, starts = pad_words(words, width)
    counts = np.maximum(lengths - width + 1, 1)
    shingles = ngram_keys(keys, width)[spans(starts[:-1], counts)]
    offsets = lengths_to_offsets(counts)
    for row in np.flatnonzero(lengths == 0):
        symbols = "".join(column[row].as_py().split())
        shingles[offsets[row]] = xxhash.xxh3_64_intdigest(symbols.encode())
    return distinct_per_row(shingles, offsets)


def _distinct_shingles(width: int, docs: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingles of ``docs`` in ascending order, and their document frequencies."""
    keys = np.concatenate(
        [
            _extract_shingles(width, chunk["text"])[0]
            for chunk in split_into_slices(docs)
        ]
    )
    keys.sort()
    is_boundary = np.ones(len(keys) + 1, bool)
    is_boundary[1:-1] = keys[1:] != keys[:-1]
    keys = keys[is_boundary[:-1]]
    return keys, np.diff(np.flatnonzero(is_boundary))


def _count_document_frequencies(
    width: int, block: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    return _distinct_shingles(width, deduplicate_by_id(block))


def _vectorize_block(width: int, block: pa.Table, totals: np.ndarray) -> pa.Table:
    """Return each document's digest and the shingles it shares with other documents."""
    docs = deduplicate_by_id(block)
    block_keys = _distinct_shingles(width, docs)[0]
    return pa.concat_tables(
        [
            _vectorize_docs(width, chunk, block_keys, totals)
            for chunk in split_into_slices(docs)
        ]
    )


def _vectorize_docs(
    width: int, docs: pa.Table, block_keys: np.ndarray, totals: np.ndarray
) -> pa.Table:
    keys, counts, offsets = _extract_shingles(width, docs["text"])
    distinct_keys, inverse = np.unique(keys, return_inverse=True)
    frequencies = totals[np.searchsorted(block_keys, distinct_keys)][inverse]
    shared_indices = np.flatnonzero(frequencies > 1)
    shared_offsets = np.searchsorted(shared_indices, offsets)
    digests = [
        xxhash.xxh3_128_digest(keys[start:end].tobytes() + counts[start:end].tobytes())
        for start, end in zip(offsets, offsets[1:])
    ]
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "digest": pa.array(digests, pa.binary()),
            "unique_count": np.bincount(
                offsets_to_row_indices(offsets), counts * (frequencies <= 1)
            ),
            "keys": to_list_array(keys[shared_indices], shared_offsets),
            "counts": to_list_array(
                counts[shared_indices].astype(np.int32), shared_offsets
            ),
            "frequencies": to_list_array(frequencies[shared_indices], shared_offsets),
        }
    )


def _compute_signatures(
    similarity: SimilarityConfig, documents: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute TF-IDF weights and LSH buckets for distinct texts that could reach the threshold."""
    for batch in iter_with_memory_release(batches):
        keys, offsets = from_list_array(batch["keys"])
        counts = from_list_array(batch["counts"])[0]
        frequencies = from_list_array(batch["frequencies"])[0]
        row_indices = offsets_to_row_indices(offsets)
        copies = batch["copies"].to_numpy()
        weights = counts * similarity.idf(frequencies, documents)
        is_shared = frequencies > copies[row_indices]
        unique_weight = batch["unique_count"].to_numpy() * similarity.idf(
            np.ones(1), documents
        )
        total_weight = unique_weight + np.bincount(row_indices, weights, len(batch))
        private_weight = unique_weight + np.bincount(
            row_indices, weights * ~is_shared, len(batch)
        )

        is_candidate = (
            1 - private_weight / total_weight >= similarity.threshold - TOLERANCE
        )
        candidate_rows = np.flatnonzero(is_candidate)
        keep_mask = is_shared & is_candidate[row_indices]
        keys = keys[keep_mask].view(np.uint64)
        weights = weights[keep_mask]
        lengths = np.bincount(row_indices[keep_mask], minlength=len(batch))[
            candidate_rows
        ]
        offsets = lengths_to_offsets(lengths)
        buckets = np.empty((len(candidate_rows), similarity.bands), np.uint64)
        for i, row in enumerate(candidate_rows):
            row_slice = slice(offsets[i], offsets[i + 1])
            private_key = np.frombuffer(batch["digest"][row].as_py(), np.uint64, 1)
            buckets[i] = _compute_lsh_buckets(
                similarity,
                np.append(keys[row_slice], private_key),
                np.append(weights[row_slice], private_weight[row]),
            )
        yield pa.record_batch(
            {
                "node": batch["node"].take(candidate_rows),
                "total": total_weight[candidate_rows],
                "private": private_weight[candidate_rows],
                "keys": to_list_array(keys, offsets),
                "weights": to_list_array(weights, offsets),
                "n_keys": lengths,
                "buckets": to_list_array(
                    buckets.ravel(), np.arange(len(offsets)) * similarity.bands
                ),
            }
        )


def _compute_lsh_buckets(
    similarity: SimilarityConfig, keys: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    n_samples = similarity.bands * similarity.rows
    samples = weighted_samples(keys[weights > 0], weights[weights > 0], n_samples)
    salted_samples = samples + np.arange(n_samples, dtype=np.uint64)
    return ngram_keys(salted_samples, similarity.rows)[:: similarity.rows]
