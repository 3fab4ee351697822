"""Base class for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from slowspot import scratch
from slowspot.session import prepare
from slowspot.streaming.keyed_table import KeyedTable


class StreamJob(ABC):
    """Writes a stream to keyed tables using ``foreachBatch``.

    The checkpoint and tables are stored in ``folder``, which must be accessible to all executors.
    A job recreated with the same folder resumes from the checkpoint.
    """

    output_mode = "append"

    def __init__(self, stream_df: DataFrame, folder: str):
        self._stream = stream_df
        self._folder = str(folder).rstrip("/")
        self._tables: list[KeyedTable] = []
        self.spark = prepare(stream_df.sparkSession)

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Implementations must be idempotent."""

    @abstractmethod
    def table(self) -> DataFrame:
        """Return the job's currently stored output."""

    def start(self, **trigger: Any) -> StreamingQuery:
        """Start the query in the background, e.g. with trigger ``processingTime="1 minute"``."""
        writer = (
            self._stream.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self._folder}/checkpoint")
            .foreachBatch(self._process_and_tidy)
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> DataFrame:
        """Process all available data, then stop and return the output table."""
        self.start(availableNow=True).awaitTermination()
        return self.table()

    def superseded(self) -> list[str]:
        """List obsolete folders written by previous Spark applications."""
        return [folder for table in self._tables for folder in table.superseded()]

    def _keyed_table(
        self,
        name: str,
        schema: StructType,
        key: str,
        order_by: Sequence[str] = (),
        bucket_by: str | None = None,
    ) -> KeyedTable:
        table = KeyedTable(
            self.spark, f"{self._folder}/{name}", schema, key, order_by, bucket_by
        )
        self._tables.append(table)
        return table

    def _process_and_tidy(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch.scope():
            self.process(batch_df, batch_id)
