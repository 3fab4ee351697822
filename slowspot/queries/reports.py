"""Queries that report on stored results."""

from pyspark.sql import DataFrame, SparkSession

from slowspot.operators import patterns, result_reports
from slowspot.plans.aggregate import aggregate
from slowspot.plans.explore import explore
from slowspot.sources.catalog import AuditTables
from slowspot.sources.datasets import Datasets


def aggregate_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate findings by category, join fix guidance and return the stored patterns."""
    data = Datasets(spark, data_dir)
    return aggregate(AuditTables.fresh(spark), data.results, data.guidance).table


def explore_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the seven standard reports and return the row count of each."""
    data = Datasets(spark, data_dir)
    return explore(
        AuditTables.fresh(spark),
        data.inventory,
        data.results,
        _pattern_totals_with_guidance(data),
    ).table


def severity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the notebook count per severity band and the overall mean score."""
    return result_reports.severity_summary(Datasets(spark, data_dir).results)


def folder_severity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the severity summary to every folder level, for per-team reporting."""
    return result_reports.folder_rollup(Datasets(spark, data_dir).results)


def impact_by_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count notebooks by severity band and impact, separating failed analyses from clean ones."""
    return result_reports.impact_by_severity(Datasets(spark, data_dir).results)


def analyzed_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct notebook paths that have an analysis result."""
    return result_reports.analyzed_paths(Datasets(spark, data_dir).results)


def ranked_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all results in descending order of severity."""
    return result_reports.ranked_results(Datasets(spark, data_dir).results)


def high_priority_notebooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the notebooks with a high severity score."""
    return result_reports.filter_high_priority(Datasets(spark, data_dir).results)


def review_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Randomly sample 50 rewrites per severity band for manual review."""
    return result_reports.review_sample(Datasets(spark, data_dir).results, seed=seed)


def category_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode stored results into one row per finding, for dashboards and tickets."""
    return patterns.category_occurrences(Datasets(spark, data_dir).results)


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count issues per category, most frequent first."""
    return patterns.category_counts(
        patterns.pattern_totals(Datasets(spark, data_dir).results)
    )


def category_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of anti-patterns that co-occur in notebooks and can be fixed together."""
    return patterns.category_pairs(Datasets(spark, data_dir).results)


def pattern_notebooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per pattern and affected notebook, with no limit per pattern."""
    return patterns.pattern_notebooks(Datasets(spark, data_dir).results)


def pattern_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each category, including the full list of affected notebooks."""
    return patterns.pattern_summary(
        patterns.pattern_rollup(pattern_notebooks(spark, data_dir))
    )


def worst_notebooks_per_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 notebooks by severity for each pattern."""
    return patterns.top_notebooks_per_pattern(Datasets(spark, data_dir).results)


def approx_affected_notebooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct notebook and folder counts per pattern without collecting their paths."""
    return patterns.estimate_affected_counts(Datasets(spark, data_dir).results)


def priority_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pattern's priority (HIGH, MEDIUM or LOW) and fix guidance."""
    return patterns.priority_matrix(
        _pattern_totals_with_guidance(Datasets(spark, data_dir))
    )


def guidance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fix guidance for each pattern, most frequent first."""
    return patterns.guidance_report(
        _pattern_totals_with_guidance(Datasets(spark, data_dir))
    )


def _pattern_totals_with_guidance(data: Datasets) -> DataFrame:
    return patterns.with_guidance(patterns.pattern_totals(data.results), data.guidance)
