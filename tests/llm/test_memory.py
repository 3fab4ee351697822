"""Tests for per-task memory usage, using synthetic texts."""

import random
import tracemalloc

import pyarrow as pa
import pytest

from slowspot import session
from slowspot.llm import near_dedup
from slowspot.llm.arrays import split_into_slices
from slowspot.llm.counting import BLOCK_BYTES
from tests.builders import collect_rows
from tests.llm.support import documents

MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
NUM_COPIES = 20


@pytest.fixture(scope="module")
def texts():
    """Return one block of unrelated texts, followed by duplicates of the first ``NUM_COPIES``."""
    rng = random.Random(0)
    unrelated = [rng.randbytes(1000).hex(" ", 2) for _ in range(BLOCK_BYTES // 2500)]
    return unrelated + unrelated[:NUM_COPIES]


def test_vectorize_block_peak_memory_is_bounded(texts):
    block = pa.table({"doc_id": range(len(texts)), "text": texts})
    doc_frequencies = near_dedup._count_document_frequencies(5, block)[1]
    tracemalloc.start()
    try:
        vectors = near_dedup._vectorize_block(5, block, doc_frequencies)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    shared_freqs = [[2] * 496] * NUM_COPIES
    assert (
        vectors["frequencies"].to_pylist()
        == shared_freqs + [[]] * (len(texts) - 2 * NUM_COPIES) + shared_freqs
    )
    assert peak_bytes < 8 * BLOCK_BYTES


def test_finds_duplicates_across_batches_within_a_block(spark, texts, monkeypatch):
    monkeypatch.setattr("slowspot.llm.counting._SMALLEST_BLOCK_BYTES", BLOCK_BYTES)
    classes = near_dedup.near_duplicate_classes(documents(spark, enumerate(texts)))
    duplicates = dict(collect_rows(classes.filter("NOT kept"), "doc_id", "class_id"))
    assert duplicates == {len(texts) - NUM_COPIES + n: n for n in range(NUM_COPIES)}


@pytest.mark.parametrize("lengths", [[], [0, 0], [3_000_000], [1000] * 3000])
def test_slices_preserve_rows_and_have_bounded_size(lengths):
    table = pa.table(
        {"text": pa.array(["x" * length for length in lengths], pa.string())}
    )
    slices = split_into_slices(table)
    assert pa.concat_tables(slices) == table
    assert all(
        len(table_slice) == 1 or table_slice.nbytes < 1.1 * 2**20
        for table_slice in slices
    )


def test_small_batches_limits_arrow_batch_size_and_restores_config(spark):
    def get_max_batch_bytes(group):
        return pa.table({"size": [max(chunk.nbytes for chunk in group["text"].chunks)]})

    original_limit = spark.conf.get(MAX_BATCH_BYTES_CONF)
    df = spark.range(4000).selectExpr(
        "id DIV 4000 AS block", "repeat('x', 1000) AS text"
    )
    with session.small_batches(spark):
        assert (
            df.groupBy("block")
            .applyInArrow(get_max_batch_bytes, "size long")
            .first()[0]
            < 2**21
        )
    assert spark.conf.get(MAX_BATCH_BYTES_CONF) == original_limit


def test_small_batches_preserves_user_configured_batch_size(spark):
    user_session = spark.newSession()
    user_session.conf.set(MAX_BATCH_BYTES_CONF, "64k")
    with session.small_batches(user_session):
        assert user_session.conf.get(MAX_BATCH_BYTES_CONF) == "64k"
