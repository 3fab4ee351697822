"""Streaming job that tracks notebooks with no successful model reply within the deadline."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slowspot.operators.grouping import salted_join
from slowspot.plans.runs import run_concurrently
from slowspot.schemas import BOOLEAN, LONG, STRING, TIMESTAMP, schema
from slowspot.streaming.job import StreamJob

CALLS_SCHEMA = schema(
    call_id=LONG, notebook_id=STRING, replied_at=TIMESTAMP, failed=BOOLEAN
)
NOTEBOOKS_SCHEMA = schema(
    notebook_id=STRING,
    notebook_path=STRING,
    extracted_at=TIMESTAMP,
    failed_calls=LONG,
    answered=BOOLEAN,
)
_NOTEBOOK_COLUMNS = ("notebook_id", "notebook_path", "extracted_at")


class OverdueStream(StreamJob):
    """Joins a stream of notebooks with a stream of model calls, regardless of arrival order.

    A stream-stream outer join requires a watermark and would drop late rows. Instead, both sides
    are stored without their text payloads, and each call is counted once, as soon as its notebook
    has arrived.
    """

    def __init__(
        self,
        inventory: DataFrame,
        replies: DataFrame,
        folder: str,
        deadline: timedelta = timedelta(hours=1),
    ):
        calls = replies.withColumn("failed", F.col("error").isNotNull()).select(
            *CALLS_SCHEMA.names
        )
        super().__init__(
            inventory.select(*_NOTEBOOK_COLUMNS).unionByName(
                calls, allowMissingColumns=True
            ),
            folder,
        )
        self._due_at = F.col("extracted_at") + F.make_dt_interval(
            secs=F.lit(deadline.total_seconds())
        )
        self._calls = self._keyed_table(
            "calls", CALLS_SCHEMA, "call_id", bucket_by="notebook_id"
        )
        self._notebooks = self._keyed_table(
            "notebooks", NOTEBOOKS_SCHEMA, "notebook_id", bucket_by="notebook_id"
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        is_call = F.col("call_id").isNotNull()
        calls = batch_df.filter(is_call).select(*CALLS_SCHEMA.names).distinct()
        existing_calls = self._calls.lookup(
            calls.select("notebook_id", "call_id"), batch_id
        )
        new_calls = calls.join(existing_calls, "call_id", "left_anti")

        existing_notebooks = self._notebooks.lookup(
            batch_df.select("notebook_id"), batch_id
        )
        new_notebooks = (
            batch_df.filter(~is_call)
            .select(*_NOTEBOOK_COLUMNS)
            .join(existing_notebooks, "notebook_id", "left_anti")
        )
        pending_calls = self._calls.lookup(
            new_notebooks.select("notebook_id"), batch_id
        )

        notebooks = existing_notebooks.unionByName(
            new_notebooks.distinct(), allowMissingColumns=True
        )
        updated_notebooks = self._add_calls(
            notebooks, new_calls.unionByName(pending_calls)
        )
        run_concurrently(
            self.spark,
            lambda: self._notebooks.upsert(updated_notebooks, batch_id),
            lambda: self._calls.upsert(calls, batch_id),
        )

    def table(self, as_of: datetime | None = None) -> DataFrame:
        """Return unanswered notebooks. While streaming, use ``as_of`` to omit those not yet due."""
        unanswered = self._notebooks.read().filter(~F.col("answered")).drop("answered")
        return unanswered if as_of is None else unanswered.filter(self._due_at < as_of)

    def _add_calls(self, notebooks: DataFrame, calls: DataFrame) -> DataFrame:
        """Update each notebook's failure count and answered flag from calls not yet counted."""
        extraction_times = notebooks.select("notebook_id", "extracted_at")
        on_time_stats = (
            salted_join(calls, extraction_times, "notebook_id", spread_by="call_id")
            .filter(F.col("replied_at").between(F.col("extracted_at"), self._due_at))
            .groupBy("notebook_id")
            .agg(
                F.count_if("failed").alias("failures"),
                F.bool_or(~F.col("failed")).alias("succeeded"),
            )
        )
        return (
            notebooks.join(on_time_stats, "notebook_id", "left")
            .fillna(0)
            .fillna(False)
            .withColumn("failed_calls", F.col("failed_calls") + F.col("failures"))
            .withColumn("answered", F.col("answered") | F.col("succeeded"))
        )
