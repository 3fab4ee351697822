"""Queries on the suggested rewrites."""

from pyspark.sql import DataFrame, SparkSession

from slowspot.operators import rewrites
from slowspot.plans import release
from slowspot.plans.analyze import all_rules
from slowspot.sources.catalog import AuditTables
from slowspot.sources.datasets import Datasets, spread


def compare_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each notebook's original source with its rewrite and findings."""
    data = Datasets(spark, data_dir)
    return rewrites.compare_code(data.results, data.inventory)


def lookup_notebook(
    spark: SparkSession,
    data_dir: str,
    path: str = "/Repos/production/common/month's close",
) -> DataFrame:
    """Return one notebook's findings, source and rewrite. Any path is safe, even with quotes."""
    data = Datasets(spark, data_dir)
    return rewrites.compare_code(data.results, data.inventory, path)


def validate_rewrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each rewrite is valid Python with no Markdown fences or added comments."""
    data = Datasets(spark, data_dir)
    return rewrites.validate_rewrites(spread(data.results), data.inventory)


def rewrite_residual_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare anti-pattern counts before and after each rewrite."""
    data = Datasets(spark, data_dir)
    rules = all_rules(data.custom_rules)
    return rewrites.residual_findings(
        data.results, data.inventory, rules, data.table_meta
    )


def rewrite_line_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute line diff statistics to detect rewrites that drop most of the original code."""
    data = Datasets(spark, data_dir)
    return rewrites.line_diff(data.results, data.inventory)


def rewrite_dependency_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table, file and include dependencies that each rewrite adds or drops."""
    data = Datasets(spark, data_dir)
    return rewrites.dependency_changes(data.results, data.inventory)


def release_rewrites(
    spark: SparkSession, data_dir: str, header_line: str = release.HEADER_LINE
) -> DataFrame:
    """Return each rewrite as an importable notebook, or the reason it was rejected."""
    data = Datasets(spark, data_dir)
    tables = AuditTables.fresh(spark)
    return release.release_rewrites(
        tables,
        data.results,
        data.inventory,
        data.table_meta,
        data.custom_rules,
        header_line,
    ).table
