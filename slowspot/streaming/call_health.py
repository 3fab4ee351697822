"""Stream hourly health metrics for the model endpoint while an analysis runs."""

from pyspark.sql import DataFrame

from slowspot.operators.call_reports import hourly_health
from slowspot.schemas import DOUBLE, INT, LONG, TIMESTAMP, schema
from slowspot.streaming.job import StreamJob

HOURLY_METRICS_SCHEMA = schema(
    hour_start=TIMESTAMP,
    calls=LONG,
    failed_calls=LONG,
    cut_off_calls=LONG,
    total_tokens=LONG,
    avg_latency_ms=DOUBLE,
    max_latency_ms=INT,
)


class CallHealthStream(StreamJob):
    """Deduplicates calls and upserts the hourly aggregates updated by each micro-batch.

    Late calls are always counted, so the state store retains every call ID seen.
    """

    output_mode = "update"

    def __init__(self, replies_df: DataFrame, folder: str):
        calls_df = replies_df.drop("reply", "notebook_id", "notebook_path")
        super().__init__(
            hourly_health(calls_df.dropDuplicates(["call_id", "replied_at"])), folder
        )
        self._hours = self._keyed_table("hours", HOURLY_METRICS_SCHEMA, "hour_start")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._hours.upsert(batch_df, batch_id)

    def table(self) -> DataFrame:
        return self._hours.read()
