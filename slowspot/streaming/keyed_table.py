"""An upsert sink for ``foreachBatch``, backed by plain Parquet."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from slowspot.operators.grouping import latest_per_key
from slowspot.schemas import LONG
from slowspot.scratch import materialize
from slowspot.sources import hadoop_fs

# Part of the on-disk layout: a table must be read with the bucket count it was written with.
BUCKETS = 32

_SNAPSHOT, _CHANGES = "snapshot", "changes"
_MAX_CHANGE_FOLDERS = 200
_MARK_SUCCESS_CONF = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


class _Part(NamedTuple):
    batch_id: int
    kind: str
    folder: str


class KeyedTable:
    """Merge-on-read table that keeps the latest row per ``key``, by ``order_by`` then batch ID.

    Each micro-batch writes only its own rows to a new folder, and reads deduplicate across folders.
    A folder is visible only once committed, and a committed batch is never rewritten, so a crash
    cannot lose or duplicate rows. When the changes outgrow the last snapshot, the next batch
    compacts the table into a new one, keeping a batch's amortized cost proportional to its size.

    If ``bucket_by`` is set, each folder is partitioned by a hash of that column, and lookups scan
    only the buckets for the requested values. The column must be immutable for a given key.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        key: str,
        order_by: Sequence[str] = (),
        bucket_by: str | None = None,
    ):
        self._spark = spark
        self._folder = folder
        self._schema = StructType([*schema.fields, StructField("batch_id", LONG)])
        self._key = key
        self._order = (*order_by, "batch_id")
        self._bucket_by = bucket_by

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch, unless a previous attempt already committed it."""
        existing_parts = self._parts(before=batch_id + 1)
        if existing_parts and existing_parts[-1].batch_id == batch_id:
            # Force evaluation: a stateful query only commits state when its output is computed.
            df.write.format("noop").mode("append").save()
            return
        kind = _SNAPSHOT if self._snapshot_is_due(existing_parts) else _CHANGES
        df = df.withColumn("batch_id", F.lit(batch_id).cast(LONG)).select(
            *self._schema.names
        )
        if kind == _SNAPSHOT and existing_parts:
            df = df.union(self._scan(existing_parts))
        folder = hadoop_fs.OwnFolder(self._spark, self._folder, f"{kind}-{batch_id}")
        df, partition_col = self._resolve(df), None
        if self._bucket_by:
            partition_col = "bucket"
            df = df.withColumn(partition_col, self._bucket()).hint(
                "rebalance", partition_col
            )
        df.write.option(_MARK_SUCCESS_CONF, True).parquet(
            folder.uri, partitionBy=partition_col
        )
        folder.remember()
        if kind == _SNAPSHOT and existing_parts:
            for obsolete_folder in self.superseded():
                hadoop_fs.remove_if_owned(obsolete_folder.rpartition("/")[2])

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to batch ID ``before``."""
        parts = self._parts(before)
        return self._current(self._scan(parts), parts)

    def lookup(
        self,
        lookup_keys: DataFrame,
        before: int,
        filter_fn: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Return rows stored prior to batch ``before`` that match ``lookup_keys`` on its columns.

        If given, ``filter_fn(stored, keys)`` replaces the default semi join. It runs before
        deduplication, so it must only filter on columns that are immutable for a given key.
        """
        parts, buckets = self._parts(before), None
        if not parts:
            return self.read(before)
        # Materialize for accurate size statistics, so a small batch does not shuffle the table.
        keys = materialize(lookup_keys.distinct(), "keys")
        if self._bucket_by:
            buckets = [
                bucket for (bucket,) in keys.select(self._bucket()).distinct().collect()
            ]
        stored = self._scan(parts, buckets)
        matched = (
            filter_fn(stored, keys)
            if filter_fn
            else stored.join(keys, keys.columns, "left_semi")
        )
        return self._current(matched, parts)

    def superseded(self) -> list[str]:
        """List folders older than the second-latest snapshot. Newer ones may still have readers.

        A Spark application deletes only the folders it wrote. The caller must delete the rest.
        """
        parts = self._committed()
        snapshot_ids = [part.batch_id for part in parts if part.kind == _SNAPSHOT]
        return [
            part.folder
            for part in parts
            if part.batch_id < min(snapshot_ids[-2:], default=0)
        ]

    def _committed(self) -> list[_Part]:
        parts = []
        for name in hadoop_fs.list_committed_folders(self._spark, self._folder):
            kind, batch_id, _ = name.split("-")
            parts.append(_Part(int(batch_id), kind, f"{self._folder}/{name}"))
        return sorted(parts)

    def _parts(self, before: int | None) -> list[_Part]:
        """Return the latest snapshot and subsequent changes, prior to batch ``before`` if given."""
        parts = [
            part
            for part in self._committed()
            if before is None or part.batch_id < before
        ]
        snapshot_id = max(
            (part.batch_id for part in parts if part.kind == _SNAPSHOT), default=0
        )
        return [part for part in parts if part.batch_id >= snapshot_id]

    def _snapshot_is_due(self, parts: list[_Part]) -> bool:
        sizes = [hadoop_fs.get_folder_size(self._spark, part.folder) for part in parts]
        return len(parts) > _MAX_CHANGE_FOLDERS or sum(sizes[1:]) >= sum(sizes[:1])

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self._bucket_by), F.lit(BUCKETS))

    def _scan(self, parts: list[_Part], buckets: list[int] | None = None) -> DataFrame:
        if not parts:
            return self._spark.createDataFrame([], self._schema).limit(0)
        paths = [part.folder for part in parts]
        if buckets is not None:
            # The success marker has no rows, but lets the glob match if no requested bucket exists.
            patterns = [
                hadoop_fs.SUCCESS_MARKER,
                "part-*",
                *(f"bucket={n}" for n in buckets),
            ]
            paths = [f"{path}/{{{','.join(patterns)}}}" for path in paths]
        return self._spark.read.schema(self._schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def _resolve(self, df: DataFrame) -> DataFrame:
        return latest_per_key(df, self._key, self._order)

    def _current(self, df: DataFrame, parts: list[_Part]) -> DataFrame:
        deduplicated = self._resolve(df) if len(parts) > 1 else df
        return deduplicated.select(*self._schema.names).drop("batch_id")
