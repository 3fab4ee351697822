"""Shared job utilities: run results, reporting and concurrent Spark actions."""

import logging
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slowspot.sources.catalog import AuditTables

log = logging.getLogger("slowspot")

_PREVIEW_ROWS = 20
_PREVIEW_WIDTH = 80


@dataclass(frozen=True)
class JobRun:
    """The result of a job run.

    ``table`` is the job's main table as currently stored; ``written`` is false if the job skipped
    the write. ``reports`` are complete and sorted, and valid until the job's tables are replaced.
    """

    table: DataFrame
    written: bool = True
    counts: dict[str, int] = field(default_factory=dict)
    reports: dict[str, DataFrame] = field(default_factory=dict)


def report_table_name(report_name: str) -> str:
    """Return the table name for a report."""
    return f"report_{report_name}"


def store_reports(tables: AuditTables, job_name: str, run: JobRun) -> JobRun:
    """Write each report to a table, including the run's counts as ``<job_name>_counts``."""
    reports = dict(run.reports)
    if run.counts:
        reports[f"{job_name}_counts"] = create_metrics_df(
            tables.spark, run.counts, "long"
        )
    writes = [
        partial(tables.overwrite, report_table_name(name), df)
        for name, df in reports.items()
    ]
    run_concurrently(tables.spark, *writes)
    return log_run(job_name, run)


def create_metrics_df(
    spark: SparkSession, metrics: dict[str, Any], data_type: str
) -> DataFrame:
    """Create a single-row DataFrame with one column per metric."""
    columns = (
        F.lit(value).cast(data_type).alias(name) for name, value in metrics.items()
    )
    return spark.range(1, numPartitions=1).select(*columns)


def count_values(df: DataFrame, column: str, values: Sequence[str]) -> dict[str, int]:
    """Return the row count for each of the given values in ``column``."""
    counts = (F.count_if(F.col(column) == value).alias(value) for value in values)
    return df.agg(*counts).first().asDict()


def log_run(job_name: str, run: JobRun) -> JobRun:
    """Log a run's counts and a preview of each report if INFO logging is enabled."""
    if log.isEnabledFor(logging.INFO):
        counts = "".join(f", {name} {count}" for name, count in run.counts.items())
        log.info(
            "%s: %s%s", job_name, "stored" if run.written else "nothing stored", counts
        )
        for name, report in run.reports.items():
            log.info("%s\n%s", name, format_preview(report))
    return run


def format_preview(report: DataFrame) -> str:
    """Format a report's first rows as a text table, truncating long values before collecting."""
    truncated_cols = [
        F.col(name).cast("string").substr(1, _PREVIEW_WIDTH) for name in report.columns
    ]
    rows = report.limit(_PREVIEW_ROWS).select(*truncated_cols).collect()
    lines = [
        report.columns,
        *([" ".join(str(cell).split()) for cell in row] for row in rows),
    ]
    widths = [max(map(len, column)) for column in zip(*lines)]
    return "\n".join("  ".join(map(str.ljust, line, widths)).rstrip() for line in lines)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so they share cluster resources."""
    with ThreadPoolExecutor(len(actions) or 1) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
