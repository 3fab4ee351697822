"""Token counts cached by content digest, to avoid re-encoding content within or across runs."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slowspot.llm.corpus import ROW_KEY, collapse_whitespace, texts
from slowspot.llm.tokenizing import (
    TokenizerFile,
    library_encoder_factory,
    cache_per_worker,
)
from slowspot.operators.grouping import salted_join
from slowspot.scratch import materialize, release
from slowspot.sources.datasets import spread
from slowspot.sources.hadoop_fs import make_folder

_COUNTS_SCHEMA = "content_digest binary, n_tokens long"
CACHE_SCHEMA = f"{_COUNTS_SCHEMA}, tokenizer_digest string"


def count_tokens(
    docs: DataFrame, tokenizer: TokenizerFile, cache_folder: str
) -> DataFrame:
    """Return ``(doc_id, n_bytes, n_tokens)`` for each row. Null and empty texts have zero tokens.

    ``cache_folder`` holds Parquet files with :data:`CACHE_SCHEMA`, partitioned by tokenizer
    version. Cache misses are deduplicated, encoded and appended. Content is normalised only in ways
    that preserve its token count: null becomes empty, and whitespace is collapsed if the tokenizer
    ignores it. Duplicate cache entries from concurrent runs are harmless.

    Long texts are not truncated, extra columns are ignored, and empty input returns no rows.
    Duplicate input rows produce duplicate output rows.
    """
    spark = docs.sparkSession
    version = tokenizer.version_digest()
    content = (
        F.trim(collapse_whitespace(F.col("text")))
        if tokenizer.ignores_spacing()
        else F.col("text")
    )
    digest = F.unhex(F.sha2(content, 256)).alias("content_digest")

    def read_cache() -> DataFrame:
        cache = spark.read.schema(CACHE_SCHEMA).parquet(cache_folder)
        return cache.filter(F.col("tokenizer_digest") == version)

    make_folder(spark, cache_folder)
    n_bytes = F.octet_length("text").cast("long").alias("n_bytes")
    digests = materialize(
        texts(spread(docs)).select(*ROW_KEY, n_bytes, digest), "digests"
    )
    cache_misses = materialize(
        digests.groupBy("content_digest")
        .agg(F.min(F.struct(*ROW_KEY)).alias("row"))
        .join(read_cache(), "content_digest", "left_anti")
        .select("row.*"),
        "misses",
    )
    if not cache_misses.isEmpty():
        uncached_docs = texts(spread(docs)).join(cache_misses, ROW_KEY)
        token_counts = _encode_distinct(
            uncached_docs.select(digest, content.alias("content")), tokenizer
        )
        token_counts.withColumn("tokenizer_digest", F.lit(version)).write.parquet(
            cache_folder, mode="append", partitionBy="tokenizer_digest"
        )
    release(cache_misses)

    cached_counts = (
        read_cache().groupBy("content_digest").agg(F.max("n_tokens").alias("n_tokens"))
    )
    token_counts = salted_join(digests, cached_counts, "content_digest", "doc_id")
    return token_counts.select("doc_id", "n_bytes", "n_tokens")


def _encode_distinct(contents: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    get_encoder = cache_per_worker(
        contents.sparkSession, library_encoder_factory(tokenizer)
    )

    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = get_encoder()
        for batch in batches:
            lengths = encoder.encode(batch["content"]).value_lengths().cast(pa.int64())
            yield batch.select(["content_digest"]).append_column("n_tokens", lengths)

    return contents.mapInArrow(count_batch_tokens, _COUNTS_SCHEMA).distinct()
