"""A workspace backed by a file store, such as an exported workspace or a repository checkout.

Spark's built-in ``binaryFile`` source is unsuitable: it skips names that start with ``_`` or ``.``,
fails if a name contains a colon or any root is missing, and holds the full listing on the driver.
"""

import itertools
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from slowspot.operators.discovery import MISSING, UNREADABLE, Scan
from slowspot.operators.extraction import decode_files, with_content_digest
from slowspot.schemas import BINARY, INT, LONG, STRING, schema
from slowspot.scratch import materialize
from slowspot.sources.file_stores import FileStore
from slowspot.vocabulary import DIRECTORY

# Each crawl row is an object (null reason), a warning, or a directory deferred to the next pass.
_LISTING_SCHEMA = schema(
    root_id=LONG,
    path=STRING,
    object_type=STRING,
    language=STRING,
    depth=INT,
    reason=STRING,
    error=STRING,
)
_DEFERRED = "deferred"
_FILE_CONTENT_SCHEMA = schema(content=BINARY, error=STRING)

_BATCH_ROWS = 10_000
_BATCH_BYTES = 32 * 2**20


@dataclass(frozen=True)
class FileWorkspace:
    """Lists and reads a file store using ``tasks`` parallel tasks (one per core by default).

    Each task lists its assigned directories and up to ``extra_listings`` subdirectories that it
    discovers. The rest are repartitioned for the next pass, so a small tree takes a single pass
    and a large one is distributed across all tasks.
    """

    store: FileStore
    tasks: int | None = None
    extra_listings: int = 500

    def scan(self, roots_df: DataFrame) -> Scan:
        """Crawl the store, materializing each pass so that no directory is listed twice."""
        crawl = partial(_crawl, self.store, self.extra_listings)
        reason = F.col("reason")
        frontier_df = roots_df.select("root_id", "root_path", F.lit(0)).toDF(
            "root_id", "path", "depth"
        )
        pass_dfs = []
        while True:
            listing_df = self._share_out(frontier_df, "path").mapInArrow(
                crawl, _LISTING_SCHEMA
            )
            pass_dfs.append(materialize(listing_df, "crawl"))
            frontier_df = (
                pass_dfs[-1].where(reason == _DEFERRED).select(*frontier_df.columns)
            )
            if frontier_df.isEmpty():
                break
        df = reduce(DataFrame.union, pass_dfs)
        return Scan(
            objects=df.where(reason.isNull()).drop("reason", "error"),
            warnings=df.where(reason != _DEFERRED).select(
                "root_id", "path", "reason", "error"
            ),
        )

    def fetch(self, listing_df: DataFrame, digests_only: bool = False) -> DataFrame:
        """Read and decode each listed file. Every action on the result reads the files again."""
        files_df = self._share_out(listing_df, "notebook_path").mapInArrow(
            partial(_read_files, self.store),
            StructType(listing_df.schema.fields + _FILE_CONTENT_SCHEMA.fields),
        )
        return (
            with_content_digest(decode_files(files_df))
            if digests_only
            else decode_files(files_df)
        )

    def _share_out(self, df: DataFrame, path_col: str) -> DataFrame:
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        return df.repartition(self.tasks or parallelism, path_col)


def _crawl(
    store: FileStore, extra_listings: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_rows() -> Iterator[dict[str, Any]]:
        remaining_listings = extra_listings
        for batch in batches:
            pending_dirs = deque(batch.to_pylist())
            while pending_dirs:
                for row in _list_folder(store, pending_dirs.popleft()):
                    yield row
                    if row.get("object_type") != DIRECTORY:
                        continue
                    if remaining_listings:
                        remaining_listings -= 1
                        pending_dirs.append(row)
                    else:
                        yield {**row, "reason": _DEFERRED}

    for chunk in itertools.batched(iter_rows(), _BATCH_ROWS):
        yield pa.RecordBatch.from_pylist(chunk, to_arrow_schema(_LISTING_SCHEMA))


def _list_folder(
    store: FileStore, directory: dict[str, Any]
) -> Iterator[dict[str, Any]]:
    base_row = {"root_id": directory["root_id"]}
    try:
        for entry in store.list(directory["path"]) or ():
            yield base_row | {
                "path": f"{directory['path'].rstrip('/')}/{entry.name}",
                "object_type": entry.object_type,
                "language": entry.language,
                "depth": directory["depth"] + 1,
            }
    except FileNotFoundError:
        yield base_row | {"path": directory["path"], "reason": MISSING}
    except Exception as exc:
        yield base_row | {
            "path": directory["path"],
            "reason": UNREADABLE,
            "error": _describe(exc),
        }


def _read_files(
    store: FileStore, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        buffer, buffered_bytes = [], 0
        for num_processed, path in enumerate(
            batch["notebook_path"].to_pylist(), start=1
        ):
            try:
                buffer.append({"content": store.read(path)})
                buffered_bytes += len(buffer[-1]["content"] or b"")
            except Exception as exc:
                buffer.append({"error": _describe(exc)})
            if buffered_bytes >= _BATCH_BYTES or num_processed == len(batch):
                listing = batch.slice(num_processed - len(buffer), len(buffer))
                contents = pa.RecordBatch.from_pylist(
                    buffer, to_arrow_schema(_FILE_CONTENT_SCHEMA)
                )
                yield pa.record_batch(
                    listing.columns + contents.columns,
                    listing.schema.names + contents.schema.names,
                )
                buffer, buffered_bytes = [], 0


def _describe(exc: Exception) -> str:
    return getattr(exc, "strerror", None) or str(exc) or type(exc).__name__
