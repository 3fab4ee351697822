"""Tests for the refresh, budget and release jobs. Replies and rewrites are synthetic."""

import base64
from collections import Counter

import pytest

from slowspot import schemas
from slowspot.plans import refresh as refreshing
from slowspot.plans.ask import RESPONSES_TABLE
from slowspot.plans.budget import audit_within_budget
from slowspot.plans.release import REJECTED_REWRITES_TABLE, release_rewrites
from slowspot.queries import rewrites, rewrites_sql
from slowspot.sources.catalog import INVENTORY, PATTERNS, RESULTS
from slowspot.sources.recorded_model import latest_reply_model
from slowspot.sources.workspace import SnapshotWorkspace, build_roots_df
from tests import builders
from tests.builders import (
    call,
    make_export,
    make_df,
    notebook,
    make_reply,
    result,
    collect_rows,
)
from tests.sql_support import run_sql


def test_refresh_calls_model_once_per_change_and_retries_failures(
    spark, tables, monkeypatch
):
    existing_paths = ["/same", "/edited", "/unlucky", "/gone"]
    current_sources = {"/same": "x = 1", "/edited": "y", "/unlucky": "y", "/new": "y"}
    tables.overwrite(
        INVENTORY, make_df(spark, schemas.INVENTORY, map(notebook, existing_paths))
    )
    tables.overwrite(
        RESULTS,
        make_df(spark, schemas.RESULTS, (result(p, 5, [p]) for p in existing_paths)),
    )
    workspace = SnapshotWorkspace(
        make_df(
            spark,
            schemas.WORKSPACE_OBJECTS,
            map(builders.workspace_object, current_sources),
        ),
        make_df(
            spark,
            schemas.EXPORTS,
            (make_export(n, *item) for n, item in enumerate(current_sources.items())),
        ),
    )
    calls = [call(1, "/edited", make_reply(("SKEW", 8))), call(2, "/unlucky", "Sorry.")]
    model = latest_reply_model(
        "m", make_df(spark, schemas.REPLIES, calls), "notebook_path"
    )

    def refresh():
        return refreshing.refresh(
            tables, workspace, build_roots_df(spark, ["/"]), model
        )

    with monkeypatch.context() as patch, pytest.raises(NameError):
        patch.delattr(refreshing, "_refreshed")
        refresh()
    assert collect_rows(
        refresh().table, "notebook_path", "severity_score", "status"
    ) == [
        ("/edited", 8, "analyzed"),
        ("/new", 0, "failed"),
        ("/same", 5, "reused"),
        ("/unlucky", 5, "stale"),
    ]
    assert collect_rows(tables.read(PATTERNS), "pattern_name") == [
        ("/same",),
        ("/unlucky",),
        ("SKEW",),
    ]
    assert refresh().counts == {"reused": 2, "analyzed": 0, "stale": 1, "failed": 1}
    call_counts = Counter(
        path for (path,) in collect_rows(tables.read(RESPONSES_TABLE), "notebook_path")
    )
    assert call_counts == {"/edited": 1, "/new": 2, "/unlucky": 2}


def test_budget_prioritizes_high_severity_and_low_cost(spark, tables):
    notebook_specs = {"/cross": ("a.crossJoin(b)", 6), "/small": ("a.collect()", -3)}
    notebook_specs |= {"/large": ("a.collect()", 5), "/clean": ("x", 1)}
    rows = (
        notebook(path, code, size_bytes=size)
        for path, (code, size) in notebook_specs.items()
    )
    replies = make_df(
        spark, schemas.REPLIES, [call(1, "/cross", make_reply(("SKEW", 2)))]
    )
    model = latest_reply_model("m", replies)
    empty_table_meta = make_df(spark, schemas.TABLE_META)
    run = audit_within_budget(
        tables, make_df(spark, schemas.INVENTORY, rows), model, 10, empty_table_meta
    )
    assert collect_rows(
        run.table, "notebook_path", "running_cost", "asked", "model_used"
    ) == [
        ("/clean", 12, False, "rules"),
        ("/cross", 6, True, "m"),
        ("/large", 11, False, "rules"),
        ("/small", 6, True, "rules"),
    ]
    assert run.counts == {"budget": 10, "spent": 6, "asked": 2, "failed": 1}
    assert tables.read(RESPONSES_TABLE).count() == 2


def test_rewrite_is_released_only_if_all_checks_pass(spark, tables):
    original = "rows = spark.table('t').collect()"
    valid_rewrite = "rows = spark.table('T')\r\n" + "é" * 80
    code_by_decision = {
        "unchanged": original,
        "invalid": "# Faster now\nrows = 1",
        "dependencies_changed": "rows = spark.table('other').crossJoin(b)",
        "worse": "rows = spark.table('t').toPandas()",
        "released": f"\ufeff# Team NOTEBOOK source\r\n{valid_rewrite}",
    }
    results = (
        result(f"/{name}", optimized_code=code)
        for name, code in code_by_decision.items()
    )
    run = release_rewrites(
        tables,
        make_df(spark, schemas.RESULTS, [*results, result("/none")]),
        make_df(
            spark,
            schemas.INVENTORY,
            (notebook(f"/{n}", original) for n in [*code_by_decision, "none"]),
        ),
        make_df(spark, schemas.TABLE_META),
        header_line="# Ours",
    )
    expected_content = {
        "released": base64.b64encode(f"# Ours\n{valid_rewrite}".encode()).decode()
    }
    assert collect_rows(run.table) == sorted(
        (f"/{name}", name, expected_content.get(name)) for name in code_by_decision
    )
    rejected = dict(
        collect_rows(tables.read(REJECTED_REWRITES_TABLE), "decision", "optimized_code")
    )
    assert rejected | {"released": code_by_decision["released"]} == code_by_decision
    assert run.counts == dict.fromkeys(code_by_decision, 1)


def test_release_decisions_match_individual_checks_on_generated_data(spark, data_root):
    data_dir = data_root / "sf0.01"

    def fetch_rows(sql):
        return run_sql(data_dir, sql).to_pylist()

    dependency_change_paths = {
        row["notebook_path"]
        for row in fetch_rows(rewrites_sql.REWRITE_DEPENDENCY_CHANGES)
    }
    residual_findings = fetch_rows(rewrites_sql.REWRITE_RESIDUAL_FINDINGS)
    regressed_paths = {
        row["notebook_path"] for row in residual_findings if row["outcome"] == "worse"
    }
    validation_df = rewrites.validate_rewrites(spark, str(data_dir))
    valid_df = validation_df.where(
        "valid_python AND NOT has_fence AND added_comments = 0"
    )
    valid_ids = {
        notebook_id for (notebook_id,) in collect_rows(valid_df, "notebook_id")
    }
    expected = {}
    for rewrite in fetch_rows(rewrites_sql.CURRENT_REWRITES):
        path = rewrite["notebook_path"]
        rejection_flags = {
            "unchanged": rewrite["code_content"] == rewrite["optimized_code"],
            "invalid": rewrite["notebook_id"] not in valid_ids,
            "dependencies_changed": path in dependency_change_paths,
            "worse": path in regressed_paths,
        }
        expected[path] = next(filter(rejection_flags.get, rejection_flags), "released")
    decisions_df = rewrites.release_rewrites(spark, str(data_dir))
    assert dict(collect_rows(decisions_df, "notebook_path", "decision")) == expected
    assert len(set(expected.values())) >= 4
