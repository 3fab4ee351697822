"""Rule-based audit queries that do not call a model."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from slowspot.operators import code_search, patterns, rules
from slowspot.operators.discovery import NameFilter
from slowspot.plans.analyze import (
    all_rules,
    analyze_with_rules,
    load_valid_custom_rules,
)
from slowspot.plans.audit import audit
from slowspot.sources.catalog import AuditTables
from slowspot.sources.datasets import Datasets, spread


def detect_collect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find notebooks that call ``collect()`` without an immediately preceding ``limit()``."""
    return _detect(Datasets(spark, data_dir), rules.COLLECT)


def detect_topandas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find notebooks that call ``toPandas()`` without an immediately preceding ``limit()``."""
    return _detect(Datasets(spark, data_dir), rules.TO_PANDAS)


def detect_python_udf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find notebooks that define row-at-a-time Python UDFs."""
    return _detect(Datasets(spark, data_dir), rules.PYTHON_UDF)


def detect_missing_broadcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find notebooks that join a small table without a broadcast hint."""
    data = Datasets(spark, data_dir)
    return _detect(data, rules.MISSING_BROADCAST, data.table_meta)


def detect_select_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find notebooks that select all columns with ``*``."""
    return _detect(Datasets(spark, data_dir), rules.SELECT_STAR)


def detect_no_partition_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find notebooks that read a partitioned table without filtering on its partition column."""
    data = Datasets(spark, data_dir)
    return _detect(data, rules.NO_PARTITION_FILTER, data.table_meta)


def detect_missing_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find notebooks that run multiple actions on a variable without caching it."""
    return _detect(Datasets(spark, data_dir), rules.MISSING_CACHE)


def detect_cross_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find notebooks with explicit cross joins."""
    return _detect(Datasets(spark, data_dir), rules.CROSS_JOIN)


def detect_other(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return custom rule findings per notebook and rule. Invalid rules are logged and skipped."""
    data = Datasets(spark, data_dir)
    return rules.detect(
        spread(data.inventory), load_valid_custom_rules(data.custom_rules)
    )


def custom_rule_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report match counts per custom rule, including rules that never match or are invalid."""
    data = Datasets(spark, data_dir)
    return rules.custom_rule_usage(spread(data.inventory), data.custom_rules)


def rule_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all rules in one scan, keeping the per-finding severity that stored results omit."""
    data = Datasets(spark, data_dir)
    return rules.detect(
        spread(data.inventory), all_rules(data.custom_rules), data.table_meta
    )


def rewrite_small_table_joins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each Python notebook's full source with broadcast hints added to small-table joins."""
    data = Datasets(spark, data_dir)
    return rules.rewrite_small_table_joins(spread(data.inventory), data.table_meta)


def audit_with_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analyse the inventory with all rules and return the stored results."""
    data = Datasets(spark, data_dir)
    tables = AuditTables.fresh(spark)
    inventory = spread(data.inventory)
    return analyze_with_rules(
        tables, inventory, data.table_meta, data.custom_rules
    ).table


def audit_workspace_with_rules(
    spark: SparkSession,
    data_dir: str,
    include: str | None = None,
    exclude: str | None = "_test",
) -> DataFrame:
    """Run a rule-based workspace audit, deduplicated by path, and return the priority matrix."""
    data = Datasets(spark, data_dir)
    audit_run = audit(
        AuditTables.fresh(spark),
        data.workspace,
        data.roots,
        partial(
            analyze_with_rules,
            table_meta=data.table_meta,
            custom_rules=data.custom_rules,
        ),
        NameFilter(include, exclude),
        distinct_paths=True,
        guidance=data.guidance,
        priorities_only=True,
    )
    stored_patterns = audit_run.aggregation.table
    results = audit_run.analysis.table
    patterns_with_counts = patterns.with_notebook_counts(
        stored_patterns, results, "notebook_count"
    )
    return patterns.priority_matrix(patterns_with_counts, "notebook_count")


def notebook_code_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each executable line with its cell number, for code search."""
    return code_search.code_lines(spread(Datasets(spark, data_dir).inventory))


def finding_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cell and line number of each finding from the text-matching rules."""
    return code_search.finding_locations(spread(Datasets(spark, data_dir).inventory))


def frequent_flagged_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent flagged lines, where a shared fix has the most impact."""
    return code_search.frequent_flagged_lines(
        spread(Datasets(spark, data_dir).inventory)
    )


def table_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each table's reads, missing partition filters and missing broadcast hints."""
    data = Datasets(spark, data_dir)
    return code_search.table_hotspots(spread(data.inventory), data.table_meta)


def _detect(
    data: Datasets, rule: rules.Rule, table_meta: DataFrame | None = None
) -> DataFrame:
    return rules.detect(spread(data.inventory), [rule], table_meta).drop("rule_name")
