"""Exploration job: write the full set of audit reports as tables."""

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slowspot.operators import patterns, result_reports, rewrites
from slowspot.plans.runs import JobRun, report_table_name, store_reports
from slowspot.sources.catalog import AuditTables


def explore(
    tables: AuditTables,
    inventory: DataFrame,
    results: DataFrame,
    patterns_with_guidance: DataFrame,
) -> JobRun:
    """Write each report to ``report_<name>``. The returned table holds each report's row count."""
    reports = {
        "severity_summary": result_reports.severity_summary(results),
        "category_counts": patterns.category_counts(patterns.pattern_totals(results)),
        "high_priority_notebooks": result_reports.filter_high_priority(results),
        "ranked_results": result_reports.ranked_results(results),
        "analyzed_paths": result_reports.analyzed_paths(results),
        "compare_code": rewrites.compare_code(results, inventory),
        "guidance_report": patterns.guidance_report(patterns_with_guidance),
    }
    run = store_reports(tables, "explore", JobRun(results, reports=reports))
    row_counts = (
        tables.read(report_table_name(name))
        .agg(F.lit(name), F.count("*"))
        .toDF("report", "row_count")
        for name in reports
    )
    return replace(run, table=reduce(DataFrame.union, row_counts))
