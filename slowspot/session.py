"""Create and configure a SparkSession tuned for the audit jobs."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

# Settings the jobs need at scale. These are also applied to caller-provided sessions.
_JOB_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Rows have large text columns, and a Python task needs several times its batch size in memory.
    _BATCH_BYTES: str(8 * 2**20),
    # Large text columns can also make the default reader batch of 4,096 rows very large.
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    # Use concurrent writers for a few output partitions to avoid sorting large rows by partition.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
}

_SETTINGS = {
    **_JOB_SETTINGS,
    # Text compresses well and is expensive to search, so even a small partition justifies a task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Loops and micro-batches reuse plans, which overflow the default codegen cache of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
    # Streaming state holds every call ID, so keep it off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Capturing the Python call site of each column operation makes large plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, use the one set at submit time."""
    builder = SparkSession.builder.appName("slowspot").config(
        map={**_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the job settings to an existing session without overriding explicitly set values."""
    _set_missing_configs(spark, _JOB_SETTINGS)
    return spark


def text_codec(spark: SparkSession) -> str:
    """Return the Parquet codec for text-heavy tables: the session's if set, else Zstandard."""
    return spark.conf.get("spark.sql.parquet.compression.codec", None) or "zstd"


@contextmanager
def defaults(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    added_keys = _set_missing_configs(spark, settings)
    try:
        yield
    finally:
        for key in added_keys:
            spark.conf.unset(key)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit Arrow batches to 1 MiB, unless the caller has set a custom size.

    The JVM holds two copies of each batch in off-heap memory, which its threads tend to retain.
    """
    original_size = prepare(spark).conf.get(_BATCH_BYTES)
    if original_size != _JOB_SETTINGS[_BATCH_BYTES]:
        yield
        return
    spark.conf.set(_BATCH_BYTES, str(2**20))
    try:
        yield
    finally:
        spark.conf.set(_BATCH_BYTES, original_size)


def _set_missing_configs(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    return missing_keys
