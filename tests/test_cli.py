"""Tests for the command-line interface."""

import logging

import pytest

from slowspot.cli import main
from slowspot.plans.runs import log
from slowspot.sources.catalog import PATTERNS, RESULTS
from tests.builders import (
    call,
    make_export,
    make_reply,
    collect_rows,
    workspace_object,
    write_tables,
)


@pytest.fixture
def run(tables):
    schema_args = ["--schema", tables.schema, "--location", tables.location]
    yield lambda *args: main([*map(str, args), *schema_args])
    log.setLevel(logging.NOTSET)


def test_audits_directory_with_rules(run, tables, tmp_path, caplog, capsys):
    (tmp_path / "job.py").write_text("rows = df.coalesce(1).collect()\n")
    (tmp_path / "job_test.py").write_text("a.crossJoin(b)\n")
    run("audit", "--files", tmp_path, "--exclude", "_test")
    assert collect_rows(tables.read(PATTERNS), "pattern_name") == [
        ("COLLECT_ANTIPATTERN",),
        ("OTHER",),
    ]
    assert (
        "found 2, after_filter 1, extracted 1" in caplog.text and "HIGH" in caplog.text
    )

    run("show", "/job.py")
    assert "rows = df.coalesce(1).collect()" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="no source"):
        run("show", "/other.py")


def test_stages_run_individually_on_snapshot(run, tables, tmp_path):
    inputs = {
        "workspace_objects": [workspace_object("/r/n")],
        "notebook_exports": [make_export(1, "/r/n")],
        "model_replies": [call(1, "/r/n", make_reply(("SKEW", 5)))],
    }
    write_tables(tmp_path, inputs)
    run("refresh", "--quiet", "--snapshot", tmp_path, "--root", "/r")
    run(
        "analyze",
        "--quiet",
        "--model",
        "m",
        "--replay",
        tmp_path / "model_replies.parquet",
    )
    run("aggregate", "--quiet")
    run("explore", "--quiet")
    assert collect_rows(tables.read(RESULTS), "severity_score", "model_used") == [
        (5, "m")
    ]
    assert collect_rows(tables.read("report_category_counts")) == [("SKEW", 1, 5.0)]


def test_setup_restores_dropped_table_from_warehouse_files(spark, tmp_path):
    (tmp_path / "job.py").write_text("x = 1")
    main(["extract", "--quiet", "--schema", "forgetful", "--files", str(tmp_path)])
    spark.sql("DROP TABLE forgetful.notebooks_inventory")
    main(["setup", "--quiet", "--schema", "forgetful"])
    assert spark.table("forgetful.notebooks_inventory").count() == 1


def test_model_option_requires_reply_source():
    with pytest.raises(SystemExit):
        main(["analyze", "--model", "m"])


def test_refresh_budget_and_release(run, tables, tmp_path, capsys):
    # The model reply is synthetic.
    inputs = {
        "workspace_objects": [workspace_object("/n")],
        "notebook_exports": [make_export(1, "/n")],
        "model_replies": [
            call(1, "/n", make_reply(("SKEW", 5), optimized_code="x = 2"))
        ],
    }
    model_args = [
        "--quiet",
        "--model",
        "m",
        "--replay",
        tmp_path / "model_replies.parquet",
    ]
    run("refresh", "--snapshot", write_tables(tmp_path, inputs), *model_args)
    run("release", "--quiet")
    assert collect_rows(tables.read("released_notebooks"), "notebook_path") == [("/n",)]
    run("analyze", "--budget", 0, *model_args)
    assert collect_rows(tables.read(RESULTS), "model_used") == [("rules",)]
    run("superseded")
    assert capsys.readouterr().out == ""
