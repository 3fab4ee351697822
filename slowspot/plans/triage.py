"""Split raw call logs into valid records and records that need review.

Each job reads its log once and writes a single table partitioned by outcome.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slowspot.operators import extraction
from slowspot.operators.replies import deduplicate_calls, with_violations
from slowspot.plans.runs import JobRun, log_run
from slowspot.sources.catalog import AuditTables

DECODED_EXPORTS_TABLE = "decoded_exports"
CHECKED_REPLIES_TABLE = "checked_replies"


def triage_exports(tables: AuditTables, exports: DataFrame) -> JobRun:
    """Decode exports and split them into ``sources`` and ``failures``. Both omit empty exports."""
    # Decode before deduplicating: decoded text has half the shuffle size of its Base64 form.
    decoded = extraction.decode_exports(exports).dropDuplicates(["export_id"])
    conditions = {
        "sources": F.col("status") == extraction.OK,
        "failures": F.col("error").isNotNull(),
    }
    return _store_and_split(tables, DECODED_EXPORTS_TABLE, decoded, conditions)


def triage_replies(
    tables: AuditTables, replies: DataFrame, guidance: DataFrame
) -> JobRun:
    """Validate successful calls and store each full record as ``conforming`` or ``quarantined``."""
    successful_calls = deduplicate_calls(replies.filter(F.col("error").isNull()))
    validated = with_violations(successful_calls, guidance)
    is_valid = F.size("violations") == 0
    conditions = {"conforming": is_valid, "quarantined": ~is_valid}
    return _store_and_split(tables, CHECKED_REPLIES_TABLE, validated, conditions)


def _store_and_split(
    tables: AuditTables, table_name: str, df: DataFrame, conditions: dict[str, Column]
) -> JobRun:
    labels = (F.when(condition, label) for label, condition in conditions.items())
    outcome = F.coalesce(*labels, F.lit("neither"))
    stored = tables.overwrite(
        table_name, df.withColumn("outcome", outcome), partition_by=["outcome"]
    )
    reports = {
        label: stored.filter(F.col("outcome") == label).drop("outcome")
        for label in conditions
    }
    return log_run(table_name, JobRun(stored, reports=reports))
