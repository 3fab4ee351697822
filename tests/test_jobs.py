"""Tests for how batch jobs create and update stored tables."""

from datetime import UTC, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest

from slowspot import schemas, scratch
from slowspot.operators.discovery import NameFilter
from slowspot.plans.aggregate import PATTERN_NOTEBOOKS, aggregate, default_guidance
from slowspot.plans.analyze import analyze_with_rules
from slowspot.plans.audit import audit
from slowspot.plans.explore import explore
from slowspot.plans.triage import triage_replies
from slowspot.plans.upsert import upsert_inventory, upsert_results
from slowspot.sources.catalog import (
    CORE_TABLES,
    INVENTORY,
    PATTERNS,
    RESULTS,
    AuditTables,
)
from slowspot.sources.datasets import Datasets
from tests.builders import (
    timestamp_at,
    call,
    make_df,
    notebook,
    make_reply,
    result,
    collect_rows,
)

FAILED_RESULT_FIELDS = {"estimated_impact": "unknown", "reasoning": "Analysis failed"}


@pytest.mark.parametrize("table_format", ["parquet", "orc"])
def test_setup_is_idempotent_for_managed_tables(spark, table_format):
    tables = AuditTables(spark, f"managed_{table_format}", table_format=table_format)
    tables.set_up()
    tables.overwrite(RESULTS, make_df(spark, schemas.RESULTS, [result("/a")]))
    tables.set_up()
    assert {name: tables.read(name).schema for name in CORE_TABLES} == CORE_TABLES
    assert tables.read(RESULTS).count() == 1


def test_setup_registers_existing_tables_at_location(spark, tmp_path):
    location = str(tmp_path / "team's audit")
    first, second = (
        AuditTables(spark, name, location=location) for name in ("first", "second")
    )
    first.set_up()
    first.overwrite(RESULTS, make_df(spark, schemas.RESULTS, [result("/a")]))
    second.set_up()
    assert collect_rows(second.read(RESULTS), "notebook_path") == [("/a",)]


def test_patterns_are_overwritten_only_when_findings_exist(spark, tables):
    def run_aggregate(*rows):
        return aggregate(tables, make_df(spark, schemas.RESULTS, rows))

    start_time = datetime.now(UTC)
    run_aggregate(result("/a", 9, ["CROSS_JOIN"]))
    assert run_aggregate(result("/b", 2, ["OTHER"])).written
    assert not run_aggregate(result("/clean")).written
    ((name, updated_at),) = collect_rows(
        tables.read(PATTERNS), "pattern_name", "updated_at"
    )
    assert name == "OTHER" and start_time <= updated_at <= datetime.now(UTC)


def test_all_paths_appear_in_affected_notebooks_and_mapping_table(spark, tables):
    paths = [f"/n{n}" for n in range(5000)]
    results = make_df(
        spark, schemas.RESULTS, (result(path, 5, ["A", "A"]) for path in paths)
    )
    run = aggregate(tables, results)
    assert collect_rows(run.table, "occurrence_count", "affected_notebooks") == [
        (10_000, sorted(paths))
    ]
    assert tables.read(PATTERN_NOTEBOOKS).count() == 5000


def test_inventory_upsert_preserves_ids_and_is_idempotent(spark, tables):
    existing_rows = [
        notebook(path) for path in ("/same", "/edited", "/recast", "/locked", "/gone")
    ]
    existing_rows.append(
        notebook("/same", "older", notebook_id="older", extracted_at=timestamp_at(-1))
    )
    tables.append(INVENTORY, make_df(spark, schemas.INVENTORY, existing_rows))
    changes = {
        "/same": {},
        "/edited": {"code": "x = 1\n"},
        "/recast": {"language": "r"},
        "/new": {},
    }
    incoming_df = make_df(
        spark,
        schemas.INVENTORY,
        (
            notebook(p, notebook_id=f"new:{p}", extracted_at=timestamp_at(9), **c)
            for p, c in changes.items()
        ),
    )
    discovered_df = make_df(
        spark, schemas.INVENTORY, map(notebook, [*changes, "/locked"])
    )

    run = upsert_inventory(tables, incoming_df, discovered_df)
    assert run.counts == {
        "inserted": 1,
        "updated": 2,
        "unchanged": 1,
        "kept": 1,
        "deleted": 1,
    }
    assert collect_rows(
        run.table, "notebook_id", "size_bytes", "extracted_at", "action"
    ) == [
        ("id:/edited", 6, timestamp_at(9), "updated"),
        ("id:/locked", 5, timestamp_at(0), "kept"),
        ("id:/recast", 5, timestamp_at(9), "updated"),
        ("id:/same", 5, timestamp_at(0), "unchanged"),
        ("new:/new", 5, timestamp_at(9), "inserted"),
    ]
    assert upsert_inventory(tables, incoming_df, discovered_df).counts["unchanged"] == 4
    assert collect_rows(tables.read(INVENTORY)) == collect_rows(
        run.table.drop("action")
    )


def test_failed_analysis_does_not_overwrite_existing_result(spark, tables):
    existing_rows = [result(path, 5) for path in ("/a", "/b", "/c")]
    tables.append(RESULTS, make_df(spark, schemas.RESULTS, existing_rows))
    incoming_rows = [
        result("/a", 8),
        result("/b", **FAILED_RESULT_FIELDS),
        result("/d", **FAILED_RESULT_FIELDS),
    ]
    incoming_df = make_df(
        spark,
        schemas.RESULTS,
        (row | {"analyzed_at": timestamp_at(9)} for row in incoming_rows),
    )

    run = upsert_results(tables, incoming_df)
    assert collect_rows(
        run.table, "notebook_path", "severity_score", "analyzed_at", "action"
    ) == [
        ("/a", 8, timestamp_at(9), "updated"),
        ("/b", 5, timestamp_at(0), "kept"),
        ("/c", 5, timestamp_at(0), "kept"),
        ("/d", 0, timestamp_at(9), "inserted"),
    ]
    upsert_results(tables, incoming_df)
    assert collect_rows(tables.read(RESULTS)) == collect_rows(run.table.drop("action"))


def test_invalid_replies_are_quarantined_intact(spark, tables):
    # The replies are synthetic test data.
    valid_reply = make_reply(
        ("OTHER", 1), reasoning="", optimized_code="", estimated_impact="low"
    )
    calls = [
        call(1, "/a", valid_reply),
        call(2, "/b", "Sorry."),
        call(3, "/c", None, error="busy"),
    ]
    run = triage_replies(
        tables, make_df(spark, schemas.REPLIES, calls), default_guidance(spark)
    )
    assert collect_rows(run.reports["conforming"], "call_id", "reply") == [
        (1, valid_reply)
    ]
    assert collect_rows(run.reports["quarantined"], "reply", "violations") == [
        ("Sorry.", [{"violation": "unparsable", "occurrences": 1}])
    ]


def test_audit_is_idempotent_and_explore_only_writes_reports(spark, tables, data_root):
    data = Datasets(spark, data_root / "sf0.001")
    job_args = (
        tables,
        data.workspace,
        data.roots,
        analyze_with_rules,
        NameFilter(exclude="_test"),
    )
    first_priorities = audit(*job_args).priorities.collect()
    assert (
        first_priorities and audit(*job_args).priorities.collect() == first_priorities
    )

    snapshot = [collect_rows(tables.read(name)) for name in CORE_TABLES]
    run = explore(tables, *map(tables.read, CORE_TABLES))
    assert [collect_rows(tables.read(name)) for name in CORE_TABLES] == snapshot
    for report, row_count in run.table.collect():
        written_rows = collect_rows(tables.read(f"report_{report}"))
        assert (
            written_rows == collect_rows(run.reports[report])
            and len(written_rows) == row_count > 0
        )


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    with scratch.scope():
        table = scratch.materialize(spark.range(3), "test")
        files = table.inputFiles()
        assert table.count() == 3
    assert all(spark.conf.get("spark.checkpoint.dir") in file for file in files)
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        spark.read.parquet(*files)


def test_materialize_step_leaves_no_files_after_release(spark):
    files = []

    def step():
        intermediate_df = scratch.materialize(spark.range(3), "test")
        files.extend(intermediate_df.inputFiles())
        return intermediate_df

    table = scratch.materialize_step("test", step)
    assert table.count() == 3
    files += table.inputFiles()
    scratch.release(table)
    assert files and not any(Path.from_uri(file).exists() for file in files)


def test_skew_join_optimization_is_forced_unless_explicitly_disabled():
    class FakeConf(dict):
        set = dict.__setitem__

    config_key = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    for overrides, expected in (({}, "true"), ({config_key: "false"}, "false")):
        assert (
            Datasets(SimpleNamespace(conf=FakeConf(overrides)), "/").spark.conf[
                config_key
            ]
            == expected
        )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(SimpleNamespace(conf={}, sparkContext=context))
