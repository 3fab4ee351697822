"""Streaming job that incrementally updates pattern counts and priorities from analysis results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slowspot.operators.grouping import current_results
from slowspot.operators.patterns import pattern_totals, priority_matrix, with_guidance
from slowspot.plans.runs import run_concurrently
from slowspot.schemas import (
    DOUBLE,
    INT,
    LONG,
    RESULTS_ORDER,
    STRING,
    STRINGS,
    TIMESTAMP,
    schema,
)
from slowspot.streaming.job import StreamJob

COUNTED_RESULTS_SCHEMA = schema(
    notebook_path=STRING,
    analyzed_at=TIMESTAMP,
    notebook_id=STRING,
    severity_score=INT,
    issue_categories=STRINGS,
)
PATTERNS_SCHEMA = schema(
    pattern_name=STRING,
    occurrences=LONG,
    severity_total=LONG,
    occurrence_count=INT,
    avg_severity=DOUBLE,
    fix_guidance=STRING,
)
_TOTAL_COLUMNS = ("occurrences", "severity_total")


class PatternStream(StreamJob):
    """Aggregates pattern counts over the latest result for each notebook path.

    Each batch retracts the previous contributions of its paths and adds their current ones.
    Results for other paths are never re-aggregated.
    """

    def __init__(self, results: DataFrame, guidance: DataFrame, folder: str):
        super().__init__(results.select(*COUNTED_RESULTS_SCHEMA.names), folder)
        self._guidance = guidance
        self._counted = self._keyed_table(
            "counted",
            COUNTED_RESULTS_SCHEMA,
            "notebook_path",
            RESULTS_ORDER,
            bucket_by="notebook_path",
        )
        self._patterns = self._keyed_table("patterns", PATTERNS_SCHEMA, "pattern_name")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        previous = self._counted.lookup(batch_df.select("notebook_path"), batch_id)
        latest = current_results(
            batch_df.unionByName(previous), "severity_score", "issue_categories"
        )
        retractions = pattern_totals(previous).withColumns(
            {name: -F.col(name) for name in _TOTAL_COLUMNS}
        )
        totals = (
            pattern_totals(latest)
            .unionByName(retractions)
            .unionByName(
                self._patterns.read(batch_id).select("pattern_name", *_TOTAL_COLUMNS)
            )
            .groupBy("pattern_name")
            .agg(*(F.sum(name).alias(name) for name in _TOTAL_COLUMNS))
        )
        run_concurrently(
            self.spark,
            lambda: self._patterns.upsert(
                with_guidance(totals, self._guidance), batch_id
            ),
            lambda: self._counted.upsert(batch_df, batch_id),
        )

    def table(self) -> DataFrame:
        return priority_matrix(self._patterns.read().filter(F.col("occurrences") > 0))
