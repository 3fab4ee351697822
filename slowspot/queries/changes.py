"""Queries that compare the stored results, the logged analysis and the rule-based analysis."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from slowspot.operators import comparisons, merges, rules
from slowspot.operators.extraction import split_sources
from slowspot.operators.grouping import current_notebooks
from slowspot.operators.replies import (
    build_results,
    join_latest_scores,
    join_latest_verdicts,
)
from slowspot.plans import upsert
from slowspot.plans.analyze import all_rules
from slowspot.plans.extract import fetch_sources
from slowspot.queries.analysis import LOGGED_MODEL
from slowspot.sources.catalog import RESULTS, AuditTables
from slowspot.sources.datasets import Datasets, spread


def severity_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return notebooks that improved or regressed between the stored and logged analyses."""
    data = Datasets(spark, data_dir)
    return comparisons.severity_changes(data.results, _current_scores(data))


def pattern_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count notebooks where each pattern is resolved, persisting or introduced between analyses."""
    data = Datasets(spark, data_dir)
    return comparisons.pattern_trend(data.results, _current_scores(data))


def upsert_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the logged analysis into a copy of the results. Failures never overwrite a result."""
    data = Datasets(spark, data_dir)
    tables = AuditTables.fresh(spark)
    tables.overwrite(RESULTS, data.results)
    verdicts = join_latest_verdicts(current_notebooks(data.inventory), data.replies)
    updates = build_results(verdicts, LOGGED_MODEL, datetime.now(UTC))
    return upsert.upsert_results(tables, updates).table


def reanalysis_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the notebooks that need a new model call after a rescan, with the reason."""
    data = Datasets(spark, data_dir)
    scan = data.workspace.scan(data.roots)
    sources = fetch_sources(
        data.workspace, scan, distinct_paths=True, digests_only=True
    )
    return merges.reanalysis_worklist(
        split_sources(sources)[0], data.inventory, data.replies
    )


def rules_vs_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure rule-model agreement per category to show where rules can replace billed calls."""
    data = Datasets(spark, data_dir)
    rule_results = rules.audit(
        spread(data.inventory), all_rules(data.custom_rules), data.table_meta
    )
    model_results = join_latest_scores(
        data.inventory.select("notebook_id"), data.replies
    )
    return comparisons.agreement(rule_results, model_results, data.guidance)


def _current_scores(data: Datasets) -> DataFrame:
    return join_latest_scores(current_notebooks(data.inventory), data.replies)
