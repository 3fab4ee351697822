"""Compute corpus-wide n-gram counts and join them back to the documents that contain them.

The counts grow with the corpus, so they can be neither collected nor broadcast, and one row per
n-gram would shuffle many times the size of the text. Instead, documents are hash-partitioned into
blocks of a few megabytes. Each block pre-aggregates its n-grams and sends them as packed requests
to one reducer per key range. The reducer sums the counts and responds to each block with only the
totals, in request order. An n-gram is shuffled once per block, regardless of its frequency.

With a very large number of blocks, each request would hold very few keys. Requests are then routed
through relays, an intermediate aggregation stage that merges the requests of many blocks for one
coarse key range.
"""

import math
from collections.abc import Callable
from functools import reduce
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slowspot.llm.arrays import (
    lengths_to_offsets,
    from_binary,
    split_into_slices,
    release_memory,
    to_binary,
)

BLOCK_BYTES = 6 * 2**20
_SMALLEST_BLOCK_BYTES = 2**18
_BYTES_PER_ROW = 64

# Up to this many blocks, requests skip the relays and still hold about 50 or more keys per row.
MOST_DIRECT_BLOCKS = 2**14

# The range encodes a key's high bits, so only the low 48 are shuffled. In a corpus of ten trillion
# distinct n-grams, about one in a hundred thousand then collides with another.
_KEY_BYTES = 6

# Most counts are encoded as one byte. This value marks a count that is stored in `large_counts`.
_LARGE_COUNT_SENTINEL = 255
_COUNTS_SCHEMA = "small_counts binary, large_counts binary"
_REQUEST_SCHEMA = f"range long, block long, keys binary, {_COUNTS_SCHEMA}"
_RESPONSE_SCHEMA = f"range long, block long, counted_keys long, {_COUNTS_SCHEMA}"

KeyCounter = Callable[..., tuple[np.ndarray, np.ndarray]]


class DocumentBlocks:
    """Documents ``(doc_id, text, ...)``, hash-partitioned by id into evenly sized blocks."""

    def __init__(self, docs: DataFrame, block_bytes: int = BLOCK_BYTES):
        row_bytes = F.coalesce(F.octet_length("text"), F.lit(0)) + _BYTES_PER_ROW
        self.documents, total_bytes = docs.agg(
            F.count_distinct("doc_id"), F.sum(row_bytes)
        ).first()
        total_bytes = total_bytes or 1
        cores = docs.sparkSession.sparkContext.defaultParallelism
        target_blocks = max(
            total_bytes / block_bytes, min(cores, total_bytes / _SMALLEST_BLOCK_BYTES)
        )
        self._count = math.ceil(target_blocks)
        self._docs = docs.withColumn(
            "block", F.pmod(F.xxhash64("doc_id"), F.lit(self._count))
        )

    def totals(
        self, counter: KeyCounter, *prior_totals: DataFrame, at_least: int = 0
    ) -> DataFrame:
        """Sum the per-block counts from ``counter``, for use in :meth:`map` or a later counter.

        ``counter`` is called like the function passed to :meth:`map`. It returns uniformly
        distributed 64-bit keys in ascending order and a row of counts for each. Totals below
        ``at_least`` are reported as 0.
        """
        is_direct = self._count <= MOST_DIRECT_BLOCKS
        num_ranges = self._count if is_direct else math.ceil(math.sqrt(self._count))

        def build_block_requests(
            block: pa.Table, *block_totals: np.ndarray
        ) -> pa.Table:
            keys, counts = counter(block, *block_totals)
            return _build_requests(
                block["block"][0], _assign_key_ranges(keys, num_ranges), keys, counts
            )

        def aggregate_requests(requests: DataFrame) -> DataFrame:
            by_range = requests.groupBy("range")
            return by_range.applyInArrow(
                lambda asked: _call_and_rechunk(_aggregate_counts, asked, at_least),
                _RESPONSE_SCHEMA,
            )

        requests = self.map(build_block_requests, _REQUEST_SCHEMA, *prior_totals)
        if is_direct:
            return aggregate_requests(requests)
        relay_id = F.col("block") - F.col("block") % num_ranges + F.col("range")
        by_relay = requests.withColumn("relay", relay_id).groupBy("relay")
        merged = by_relay.applyInArrow(
            lambda asked: _relay_requests(asked, num_ranges), _REQUEST_SCHEMA
        )
        return by_relay.cogroup(
            aggregate_requests(merged).groupBy("block")
        ).applyInArrow(_relay_responses, _RESPONSE_SCHEMA)

    def map(
        self, func: Callable[..., pa.Table], schema: str, *totals: DataFrame
    ) -> DataFrame:
        """Call ``func`` with each block, followed by that block's values from each of ``totals``.

        The values are passed as a flat array, aligned row by row with the counter's output.
        """
        blocks = self._docs.groupBy("block")
        if not totals:
            return blocks.applyInArrow(
                lambda block: _call_and_rechunk(func, block), schema
            )
        counter_ids = range(len(totals))
        tagged_responses = (
            responses.drop("counted_keys").withColumn("tally", F.lit(counter_id))
            for counter_id, responses in enumerate(totals)
        )

        def apply_with_totals(block: pa.Table, answers: pa.Table) -> pa.Table:
            per_counter = (
                answers.filter(answers["tally"].to_numpy() == i) for i in counter_ids
            )
            return _call_and_rechunk(
                func, block, *map(_unpack_in_request_order, per_counter)
            )

        responses_by_block = reduce(DataFrame.unionByName, tagged_responses).groupBy(
            "block"
        )
        return blocks.cogroup(responses_by_block).applyInArrow(
            apply_with_totals, schema
        )


def count_keys(totals: DataFrame) -> int:
    """Return the number of distinct keys with a total above 0."""
    return totals.agg(F.sum("counted_keys")).first()[0] or 0


def deduplicate_by_id(block: pa.Table) -> pa.Table:
    """Drop rows with nulls and keep the lexicographically greatest text per id, sorted by id."""
    ordered = block.drop_null().sort_by(
        [("doc_id", "ascending"), ("text", "descending")]
    )
    return ordered.take(np.unique(ordered["doc_id"].to_numpy(), return_index=True)[1])


def _call_and_rechunk(func: Callable[..., pa.Table], *args: Any) -> pa.Table:
    """Call ``func`` and split the result into small chunks so the JVM need not buffer all of it."""
    release_memory()
    result = func(*args)
    release_memory()
    return pa.concat_tables(split_into_slices(result))


def _assign_key_ranges(keys: np.ndarray, num_ranges: int) -> np.ndarray:
    return ((keys >> 32) * np.uint64(num_ranges) >> 32).astype(np.int64)


def _build_requests(
    sender_id: pa.Scalar, range_ids: np.ndarray, keys: np.ndarray, counts: np.ndarray
) -> pa.Table:
    offsets = np.append(np.flatnonzero(np.diff(range_ids, prepend=-1)), len(keys))
    low_bytes = (
        keys.astype("<u8", copy=False).view(np.uint8).reshape(-1, 8)[:, :_KEY_BYTES]
    )
    return pa.table(
        {
            "range": range_ids[offsets[:-1]],
            "block": pa.repeat(sender_id, len(offsets) - 1),
            "keys": to_binary(low_bytes, offsets),
            **_pack_counts(counts, offsets),
        }
    )


def _merge_requests(asked: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct requested keys, their summed counts, and the inverse indices."""
    low_bytes = from_binary(asked["keys"])[0].reshape(-1, _KEY_BYTES)
    keys = np.pad(low_bytes, [(0, 0), (0, 8 - _KEY_BYTES)]).view("<u8").ravel()
    distinct_keys, inverse = np.unique(keys, return_inverse=True)
    sums = [
        np.bincount(inverse, counts)
        for counts in _unpack_counts(asked).reshape(len(keys), -1).T
    ]
    return distinct_keys, np.stack(sums, axis=1).astype(np.int64), inverse


def _build_responses(
    asked: pa.Table, totals: np.ndarray, counted_keys: int
) -> pa.Table:
    """Build one row per request. Only the first carries ``counted_keys``, so it can be summed."""
    offsets = lengths_to_offsets(
        pc.binary_length(asked["keys"]).to_numpy() // _KEY_BYTES
    )
    return pa.table(
        {
            "range": asked["range"],
            "block": asked["block"],
            "counted_keys": np.pad([counted_keys], (0, len(asked) - 1)),
            **_pack_counts(totals, offsets),
        }
    )


def _aggregate_counts(asked: pa.Table, at_least: int) -> pa.Table:
    _, totals, inverse = _merge_requests(asked)
    totals[totals < at_least] = 0
    return _build_responses(
        asked, totals.take(inverse, axis=0), totals.any(axis=1).sum()
    )


def _relay_requests(asked: pa.Table, num_ranges: int) -> pa.Table:
    keys, sums, _ = _merge_requests(asked)
    range_ids = asked["range"][0].as_py() * num_ranges + _assign_key_ranges(
        keys << 64 - 8 * _KEY_BYTES, num_ranges
    )
    return _build_requests(asked["relay"][0], range_ids, keys, sums)


def _relay_responses(asked: pa.Table, answers: pa.Table) -> pa.Table:
    _, sums, inverse = _merge_requests(asked)
    totals = _unpack_in_request_order(answers).reshape(sums.shape)
    return _build_responses(
        asked, totals.take(inverse, axis=0), answers["counted_keys"].to_numpy().sum()
    )


def _unpack_in_request_order(answers: pa.Table) -> np.ndarray:
    return (
        _unpack_counts(answers.sort_by("range"))
        if len(answers)
        else np.zeros(0, np.int64)
    )


def _pack_counts(counts: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array]:
    flat = counts.ravel()
    flat_offsets = offsets * math.prod(counts.shape[1:])
    large_idx = np.flatnonzero(flat >= _LARGE_COUNT_SENTINEL)
    return {
        "small_counts": to_binary(
            np.minimum(flat, _LARGE_COUNT_SENTINEL).astype(np.uint8), flat_offsets
        ),
        "large_counts": to_binary(
            flat[large_idx].astype("<i8"), np.searchsorted(large_idx, flat_offsets)
        ),
    }


def _unpack_counts(table: pa.Table) -> np.ndarray:
    counts = from_binary(table["small_counts"])[0].astype(np.int64)
    counts[counts == _LARGE_COUNT_SENTINEL] = from_binary(table["large_counts"])[
        0
    ].view("<i8")
    return counts
