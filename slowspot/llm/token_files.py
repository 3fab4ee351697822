"""Store a corpus as a single token id stream, in binary shards written and read in parallel.

Each task attempt writes a uniquely named file. Only files listed in the manifest, which Spark
commits, are read, so failed or retried tasks cannot introduce partial or duplicate shards.
"""

import uuid
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slowspot.llm.arrays import from_list_array, to_binary, to_list_array
from slowspot.llm.corpus import ROW_KEY, texts
from slowspot.llm.planes import PLANE_COUNTS, PlaneReader, PlaneWriter
from slowspot.llm.tokenizing import (
    TokenizerFile,
    library_encoder_factory,
    cache_per_worker,
)
from slowspot.sources.hadoop_fs import as_uri

_MANIFEST_SCHEMA = "shard int, file string, documents long, tokens long"
_IDS_PER_BATCH = 2**21


def write_token_files(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    folder: str,
    end_id: int,
    planes: str = "byte",
    chunk_ids: int = 2**16,
) -> None:
    """Tokenize each document, append ``end_id``, and write the tokens in ``doc_id`` order.

    ``planes`` is "byte" or "bit". A null or empty text produces only ``end_id``. Rows with the same
    ``doc_id`` are written in a deterministic order. Fails if ``folder`` already has a manifest.

    Long texts are not truncated, extra columns are ignored, and empty input produces no shards.
    """
    if planes not in PLANE_COUNTS or chunk_ids < 1 or not 0 <= end_id < 2**31:
        raise ValueError(f"Out of range: {planes=}, {chunk_ids=}, {end_id=}")
    location = as_uri(docs.sparkSession, folder)
    get_encoder = cache_per_worker(
        docs.sparkSession, library_encoder_factory(tokenizer)
    )

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        shard_id = TaskContext.get().partitionId()
        encoder = get_encoder()
        filename = f"shard-{shard_id:06d}-{uuid.uuid4().hex}.ids"
        fs, path = _open_folder(location)
        fs.create_dir(path)
        with fs.open_output_stream(f"{path}/{filename}") as stream:
            writer = PlaneWriter(stream, chunk_ids, planes)
            for batch in chain([first_batch], batches):
                ids, offsets = from_list_array(encoder.encode(batch["text"]))
                ids_with_eos = np.insert(ids, offsets[1:], end_id)
                writer.add(
                    batch["doc_id"].to_numpy().copy(),
                    ids_with_eos,
                    np.diff(offsets) + 1,
                )
            num_docs, num_tokens = writer.finish()
        row = {
            "shard": np.int32(shard_id),
            "file": filename,
            "documents": num_docs,
            "tokens": num_tokens,
        }
        yield pa.RecordBatch.from_pylist([row])

    sorted_docs = (
        texts(docs).repartitionByRange(*ROW_KEY).sortWithinPartitions(*ROW_KEY)
    )
    sorted_docs.mapInArrow(write_shard, _MANIFEST_SCHEMA).write.parquet(
        f"{folder}/manifest"
    )


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``(shard, file, documents, tokens, start)``; ``start`` is the global token offset."""
    shards = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    preceding_window = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return shards.withColumn(
        "start", F.coalesce(F.sum("tokens").over(preceding_window), F.lit(0))
    )


def read_token_files(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Return ``(doc_id, start, n_tokens, ids)``; ``start`` is the global token offset.

    ``ids`` is an array or, if ``packed``, a binary value of little-endian unsigned 32-bit integers.
    """
    location = as_uri(spark, folder)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = _open_folder(location)
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            with fs.open_input_file(f"{path}/{shard['file']}") as file:
                yield from _iter_document_batches(
                    PlaneReader(file), shard["start"], packed
                )

    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}"
    return (
        read_manifest(spark, folder)
        .repartition(num_partitions)
        .mapInArrow(read_shards, schema)
    )


def _iter_document_batches(
    reader: PlaneReader, start: int, packed: bool
) -> Iterator[pa.RecordBatch]:
    batch_indices = reader.bounds[:-1] // _IDS_PER_BATCH
    split_points = [
        0,
        *(np.flatnonzero(np.diff(batch_indices)) + 1),
        len(batch_indices),
    ]
    for doc_start, doc_end in pairwise(split_points):
        offsets = reader.bounds[doc_start : doc_end + 1]
        ids = reader.read(offsets[0], offsets[-1])
        local_offsets = offsets - offsets[0]
        yield pa.record_batch(
            {
                "doc_id": reader.doc_ids[doc_start:doc_end],
                "start": start + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": (
                    to_binary(ids, local_offsets)
                    if packed
                    else to_list_array(ids.view("<i4"), local_offsets)
                ),
            }
        )


def _open_folder(location: str) -> tuple[FileSystem, str]:
    # Hadoop uses the s3a:// scheme for S3, while Arrow expects s3://.
    return FileSystem.from_uri(location.replace("s3a://", "s3://", 1))
