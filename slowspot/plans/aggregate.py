"""Aggregation job: roll up analysis results into the patterns table."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slowspot import schemas
from slowspot.operators import patterns
from slowspot.plans.runs import JobRun, log_run, report_table_name, store_reports
from slowspot.sources.catalog import PATTERNS, AuditTables
from slowspot.vocabulary import DEFAULT_GUIDANCE

PATTERN_NOTEBOOKS = "pattern_notebooks"


def aggregate(
    tables: AuditTables,
    results: DataFrame,
    guidance: DataFrame | None = None,
    even_if_empty: bool = False,
) -> JobRun:
    """Overwrite the patterns table if the results contain findings or ``even_if_empty`` is set.

    Each pattern's notebooks are first written one per row to ``pattern_notebooks``, which has no
    size limit. The patterns table then collects them into an array. If an array exceeds Spark's
    row size limit, the job fails and the existing patterns table is preserved.
    """
    if not even_if_empty and results.filter(F.size("issue_categories") > 0).isEmpty():
        return log_run(
            "aggregate", JobRun(tables.read_or_create(PATTERNS), written=False)
        )
    if guidance is None:
        guidance = default_guidance(tables.spark)

    pattern_notebooks = tables.overwrite(
        PATTERN_NOTEBOOKS, patterns.pattern_notebooks(results)
    )
    rollup = patterns.pattern_rollup(pattern_notebooks)
    enriched = patterns.build_patterns(rollup, guidance, datetime.now(UTC))
    stored_patterns = tables.overwrite(PATTERNS, enriched)
    reports = {
        "pattern_summary": patterns.pattern_summary(rollup),
        "priority_matrix": patterns.priority_matrix(stored_patterns),
    }
    return store_reports(tables, "aggregate", JobRun(stored_patterns, reports=reports))


def prioritize(
    tables: AuditTables, results: DataFrame, guidance: DataFrame | None = None
) -> JobRun:
    """Build the priority matrix without collecting each pattern's paths into a single row.

    This scales to any number of paths. All paths are written to ``pattern_notebooks``, and the
    patterns table is not modified.
    """
    if guidance is None:
        guidance = default_guidance(tables.spark)
    pattern_notebooks = tables.overwrite(
        PATTERN_NOTEBOOKS, patterns.pattern_notebooks(results)
    )
    sum_exprs = (F.sum(name).alias(name) for name in ("occurrences", "severity_total"))
    enriched = patterns.with_guidance(
        pattern_notebooks.groupBy("pattern_name").agg(*sum_exprs), guidance
    )
    stored_matrix = tables.overwrite(
        report_table_name("priority_matrix"), patterns.priority_matrix(enriched)
    )
    reports = {"priority_matrix": patterns.priority_matrix(stored_matrix)}
    return log_run("prioritize", JobRun(stored_matrix, reports=reports))


def default_guidance(spark: SparkSession) -> DataFrame:
    """Return the built-in guidance as a DataFrame."""
    return spark.createDataFrame(list(DEFAULT_GUIDANCE.items()), schemas.GUIDANCE)
