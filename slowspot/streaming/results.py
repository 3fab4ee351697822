"""Streaming job that exposes partial results while a long analysis is still running."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slowspot.operators.grouping import salted_join
from slowspot.operators.replies import latest_calls, with_verdicts
from slowspot.plans.runs import run_concurrently
from slowspot.schemas import (
    INT,
    LONG,
    REPLIES,
    REPLIES_ORDER,
    STRING,
    STRINGS,
    TIMESTAMP,
    schema,
)
from slowspot.streaming.job import StreamJob

RESULTS_SCHEMA = schema(
    notebook_id=STRING,
    notebook_path=STRING,
    severity_score=INT,
    estimated_impact=STRING,
    issue_categories=STRINGS,
    reasoning=STRING,
    optimized_code=STRING,
    call_id=LONG,
    replied_at=TIMESTAMP,
)


class ResultsStream(StreamJob):
    """Upserts the verdict from each notebook's latest model call, even if that call failed.

    Calls whose notebook ID is not in the inventory are quarantined with all their columns.
    """

    def __init__(self, replies: DataFrame, inventory: DataFrame, folder: str):
        super().__init__(replies, folder)
        self._notebooks = inventory.select("notebook_id", "notebook_path")
        self._results = self._keyed_table(
            "results", RESULTS_SCHEMA, "notebook_id", REPLIES_ORDER
        )
        self.quarantine = self._keyed_table("quarantine", REPLIES, "call_id")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        latest_replies = latest_calls(batch_df, "reply", "error").join(
            self._notebooks, "notebook_id"
        )
        known_ids = self._notebooks.select("notebook_id", F.lit(True).alias("is_known"))
        unmatched_calls = salted_join(
            batch_df, known_ids, "notebook_id", "call_id"
        ).filter(F.isnull("is_known"))
        run_concurrently(
            self.spark,
            lambda: self._results.upsert(with_verdicts(latest_replies), batch_id),
            lambda: self.quarantine.upsert(unmatched_calls, batch_id),
        )

    def table(self) -> DataFrame:
        return self._results.read()
