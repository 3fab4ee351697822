"""Queries that train models on audit data. Each model's holdout metrics are stored as a report."""

from pyspark.sql import DataFrame, SparkSession

from slowspot.learning import call_tokens, issue_categories, severity_risk, themes
from slowspot.learning.features import TrainingResult
from slowspot.operators.replies import reply_issues
from slowspot.plans.runs import JobRun, create_metrics_df, store_reports
from slowspot.sources.catalog import AuditTables
from slowspot.sources.datasets import Datasets, spread


def learn_high_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each notebook's probability of high severity, to prioritise LLM analysis."""
    data = Datasets(spark, data_dir)
    result = severity_risk.learn_severity_risk(spread(data.inventory), data.results)
    return _store_training_reports(spark, "severity_risk", result)


def learn_call_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the token usage of each notebook's analysis, to budget an audit."""
    data = Datasets(spark, data_dir)
    result = call_tokens.learn_call_tokens(spread(data.inventory), data.replies)
    return _store_training_reports(spark, "call_tokens", result)


def learn_issue_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each finding into a known category based on its description."""
    data = Datasets(spark, data_dir)
    issues = reply_issues(spread(data.replies))
    result = issue_categories.learn_issue_categories(issues, data.guidance)
    return _store_training_reports(spark, "issue_category", result)


def discover_new_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster uncategorised findings into themes and flag candidates for new categories."""
    data = Datasets(spark, data_dir)
    issues = reply_issues(spread(data.replies))
    return themes.discover_themes(issues, data.guidance)


def _store_training_reports(
    spark: SparkSession, name: str, result: TrainingResult
) -> DataFrame:
    reports = {f"{name}_quality": create_metrics_df(spark, result.quality, "double")}
    run = JobRun(result.predictions, reports=reports)
    return store_reports(AuditTables.fresh(spark), name, run).table
