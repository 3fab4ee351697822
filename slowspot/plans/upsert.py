"""Upsert the output of a new run into an existing table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slowspot import scratch, session
from slowspot.operators import merges
from slowspot.plans.runs import JobRun, count_values, store_reports
from slowspot.sources.catalog import INVENTORY, RESULTS, AuditTables


def upsert_inventory(
    tables: AuditTables, updates: DataFrame, listing: DataFrame
) -> JobRun:
    """Insert new notebooks, update modified ones and delete those missing from ``listing``.

    The returned run's table contains the stored rows, each with its merge action.
    """
    merged = merges.merge_inventory(tables.read(INVENTORY), updates, listing)
    return _apply_merge(tables, "upsert_inventory", INVENTORY, merged)


def upsert_results(tables: AuditTables, updates: DataFrame) -> JobRun:
    """Upsert results by path, keeping the existing result if the new analysis failed."""
    staged = scratch.materialize(
        updates, "results", compression=session.text_codec(tables.spark)
    )
    try:
        merged = merges.merge_results(tables.read(RESULTS), staged)
        return _apply_merge(tables, "upsert_results", RESULTS, merged)
    finally:
        scratch.release(staged)


def _apply_merge(
    tables: AuditTables, job_name: str, table_name: str, merged: DataFrame
) -> JobRun:
    is_retained = F.col("action") != merges.DELETED
    with tables.draft(table_name, merged, is_retained) as staged:
        counts = count_values(staged.rows, "action", merges.ACTIONS)
        staged.publish()
    return store_reports(
        tables, job_name, JobRun(staged.rows.filter(is_retained), counts=counts)
    )
