"""Tests for physical plan properties that determine how jobs scale on large, skewed data."""

import re

import pytest
from pyspark.sql import functions as F

from slowspot import schemas
from slowspot.operators import code_search, extraction, grouping, replies, rules
from slowspot.queries import analysis, changes, reports, rewrites
from slowspot.queries.extraction import (
    audit_coverage,
    extraction_funnel,
    inventory_summary,
    largest_notebooks,
)
from slowspot.scratch import materialize
from slowspot.sources.datasets import Datasets, spread
from tests.builders import collect_rows

NUM_ROWS = 30_000


@pytest.fixture
def data(spark, data_root):
    return Datasets(spark, data_root / "sf0.001")


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame with key 0 in half its rows, with AQE and auto-broadcast disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return materialize(
        session.range(NUM_ROWS).selectExpr("id", "id % 2 * id AS key"), "skewed"
    )


def max_partition_fraction(df):
    return (
        df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        / NUM_ROWS
    )


@pytest.mark.parametrize(
    "build",
    [
        lambda data: rules.audit(data.inventory, rules.BUILT_IN_RULES, data.table_meta),
        lambda data: rules.rewrite_small_table_joins(data.inventory, data.table_meta),
        lambda data: code_search.finding_locations(data.inventory),
        lambda data: extraction.decode_exports(data.exports),
        lambda data: replies.with_verdicts(data.replies),
    ],
    ids=["audit", "rewrite", "locations", "decoding", "verdicts"],
)
def test_text_processing_uses_single_scan_without_shuffle_or_python_udf(
    data, plan_of, build
):
    plan = plan_of(build(data))
    assert plan.count("ReadSchema") == 1
    assert not re.search("Exchange|EvalPython|MapInArrow", plan)


def test_filters_do_not_duplicate_expensive_expressions(data, plan_of):
    valid_df, _ = extraction.split_sources(extraction.decode_exports(data.exports))
    high_severity_df = replies.with_verdicts(data.replies).filter("severity_score > 6")
    assert plan_of(valid_df).count("unbase64") == 1
    for parsed_df in (high_severity_df, replies.reply_issues(data.replies)):
        assert plan_of(parsed_df).count('{"end":1}') == 1


@pytest.mark.parametrize(
    "query",
    [
        inventory_summary,
        largest_notebooks,
        audit_coverage,
        reports.priority_matrix,
        reports.category_occurrences,
        reports.ranked_results,
        analysis.model_usage_by_folder,
        analysis.call_failures_by_source_size,
    ],
)
def test_reports_prune_large_text_columns(spark, data, plan_of, query):
    read_schemas = "".join(
        re.findall("ReadSchema.*", plan_of(query(spark, data.folder)))
    )
    assert read_schemas and not re.search(
        "code_content|optimized_code|reply:", read_schemas
    )


@pytest.mark.parametrize(
    "query", [extraction_funnel, changes.reanalysis_worklist, changes.severity_changes]
)
def test_large_text_columns_are_not_shuffled(spark, data, plan_of, query):
    plan_nodes = plan_of(query(spark, data.folder)).split("\n\n")
    shuffle_nodes = [
        node
        for node in plan_nodes
        if re.match(r"\s*\(\d+\) \w*(Exchange|Aggregate)", node)
    ]
    assert shuffle_nodes and not re.search(
        r"(content_b64|code_content|reply)#", "".join(shuffle_nodes)
    )


def test_bitmap_semi_join_has_few_false_positives(spark, plan_of):
    filtered_df = grouping.bitmap_semi_join(
        spark.range(NUM_ROWS), spark.range(0, NUM_ROWS, 100), "id"
    )
    assert (
        filtered_df.filter("id % 100 = 0").count() == 300 and filtered_df.count() < 305
    )
    assert "BroadcastHashJoin LeftSemi" in plan_of(filtered_df)


def test_running_total_is_distributed_and_exact(skewed):
    totals_df = grouping.with_running_total(skewed, [F.col("id")], "id", "total")
    assert totals_df.filter("total = id * (id + 1) / 2").count() == NUM_ROWS
    assert max_partition_fraction(totals_df.filter("total >= 0")) < 0.5


def test_lookup_predicate_is_pushed_down_to_both_scans(spark, data, plan_of):
    plan = plan_of(rewrites.lookup_notebook(spark, data.folder, "/n"))
    assert plan.count("EqualTo(notebook_path,/n)") == 2


def test_largest_notebooks_avoids_global_sort(spark, data, plan_of):
    plan = plan_of(largest_notebooks(spark, data.folder))
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan


def test_latest_per_key_uses_partial_aggregation(data, plan_of):
    latest_df = grouping.latest_per_key(
        data.exports, "notebook_path", schemas.EXPORTS_ORDER
    )
    assert "partial_max_by" in plan_of(latest_df)


def test_spread_skips_repartition_when_parallelism_is_sufficient(spark):
    df = spark.range(100, numPartitions=spark.sparkContext.defaultParallelism)
    assert spread(df) is df


def test_salted_join_distributes_hot_key(skewed):
    lookup_df = skewed.filter("key % 3 = 0").groupBy("key").count()
    unsalted_df = skewed.join(lookup_df, "key", "left")
    salted_df = grouping.salted_join(skewed, lookup_df, "key", spread_by="id")
    assert collect_rows(salted_df) == collect_rows(unsalted_df)
    assert (
        max_partition_fraction(salted_df.filter("count > 0"))
        < 0.25
        < max_partition_fraction(unsalted_df.filter("count > 0"))
    )


def test_lag_over_hot_key_is_distributed_and_exact(skewed):
    lagged_df = grouping.with_previous_value(skewed, "key", ["id"], "id", "previous")
    expected = {n: n - 2 if n and n % 2 == 0 else None for n in range(NUM_ROWS)}
    assert dict(collect_rows(lagged_df, "id", "previous")) == expected
    assert max_partition_fraction(lagged_df.filter("previous >= 0")) < 0.3


def test_top_per_group_is_exact_for_hot_key(skewed):
    top_df = grouping.top_per_group(skewed, "key", [F.desc("id")], 2, spread_by="id")
    assert collect_rows(top_df.filter("key = 0"), "place", "id") == [
        (1, NUM_ROWS - 2),
        (2, NUM_ROWS - 4),
    ]
