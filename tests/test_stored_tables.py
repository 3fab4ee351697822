"""Tests for table write atomicity and the reports that queries persist."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from slowspot import schemas
from slowspot.plans.aggregate import aggregate
from slowspot.plans.analyze import analyze_with_rules
from slowspot.plans.extract import extract
from slowspot.plans.runs import report_table_name
from slowspot.plans.upsert import upsert_inventory, upsert_results
from slowspot.queries import analysis, changes, extraction, learning, reports
from slowspot.sources import hadoop_fs
from slowspot.sources.catalog import (
    CORE_TABLES,
    INVENTORY,
    PATTERNS,
    RESULTS,
    AuditTables,
)
from slowspot.sources.datasets import Datasets
from tests.builders import make_df, notebook, result, collect_rows

OLD_ROWS = {
    INVENTORY: notebook("/old"),
    RESULTS: result("/old"),
    PATTERNS: {"pattern_name": "OLD"},
}
JOBS = {
    "extract": (
        INVENTORY,
        lambda tables, data: extract(tables, data.workspace, data.roots),
    ),
    "analyze": (
        RESULTS,
        lambda tables, data: analyze_with_rules(tables, data.inventory),
    ),
    "aggregate": (PATTERNS, lambda tables, data: aggregate(tables, data.results)),
    "upsert results": (
        RESULTS,
        lambda tables, data: upsert_results(tables, data.results),
    ),
    "upsert inventory": (
        INVENTORY,
        lambda tables, data: upsert_inventory(tables, data.inventory, data.inventory),
    ),
}


@pytest.mark.parametrize("job", JOBS)
def test_failed_write_preserves_existing_rows(
    spark, tables, awkward_folder, monkeypatch, job
):
    (target_table, run_job), original_write = JOBS[job], AuditTables.write_files

    def write_with_failing_task(self, name, df, *layout):
        error_col = F.raise_error("disk full").cast("string")
        failing_df = spark.range(1).select(error_col.alias(df.columns[0]))
        original_write(
            self,
            name,
            df.unionByName(failing_df, True) if name == target_table else df,
            *layout,
        )

    original_rows = collect_rows(
        tables.overwrite(
            target_table,
            make_df(spark, CORE_TABLES[target_table], [OLD_ROWS[target_table]]),
        )
    )
    monkeypatch.setattr(AuditTables, "write_files", write_with_failing_task)
    with pytest.raises(PySparkException, match="disk full"):
        run_job(tables, Datasets(spark, awkward_folder))

    reopened_tables = AuditTables(
        spark, f"{tables.schema}_later", location=tables.location
    )
    reopened_tables.set_up()
    assert (
        collect_rows(tables.read(target_table))
        == collect_rows(reopened_tables.read(target_table))
        == original_rows
    )


def test_extraction_writes_source_code_once(spark, tables, awkward_folder, monkeypatch):
    written_tables = []
    original_write = AuditTables.write_files

    def record_write(self, name, df, *layout):
        written_tables.extend([name] * df.columns.count("code_content"))
        original_write(self, name, df, *layout)

    monkeypatch.setattr(AuditTables, "write_files", record_write)
    JOBS["extract"][1](tables, Datasets(spark, awkward_folder))
    assert (
        written_tables == [INVENTORY]
        and tables.read(INVENTORY).schema == schemas.INVENTORY
    )


def test_cleanup_only_removes_versions_from_current_application(
    spark, tables, monkeypatch
):
    def overwrite_twice_and_count_versions():
        for _ in range(2):
            tables.overwrite(
                "numbers", tables.read("numbers").selectExpr("id + 1 AS id")
            )
        return len(
            list(Path(tables.location.removeprefix("file:")).glob("numbers.versions/*"))
        )

    tables.overwrite("numbers", spark.range(1))
    assert overwrite_twice_and_count_versions() == 2 and tables.superseded() == []
    monkeypatch.setattr(hadoop_fs, "_lasting", {})
    assert overwrite_twice_and_count_versions() == 4 and len(tables.superseded()) == 2
    assert collect_rows(tables.read("numbers")) == [(4,)]


@pytest.mark.parametrize(
    ("query", "names"),
    [
        (extraction.extract_notebooks, ["inventory_summary", "largest_notebooks"]),
        (
            analysis.analyze_notebooks,
            ["severity_summary", "ranked_results", "analyze_counts"],
        ),
        (reports.aggregate_patterns, ["pattern_summary", "priority_matrix"]),
        (extraction.upsert_inventory, ["upsert_inventory_counts"]),
        (changes.upsert_results, ["upsert_results_counts"]),
        (learning.learn_call_tokens, ["call_tokens_quality"]),
    ],
)
def test_queries_persist_reports(
    spark, tables, awkward_folder, monkeypatch, query, names
):
    monkeypatch.setattr(AuditTables, "fresh", lambda session: tables)
    query(spark, str(awkward_folder))
    assert all(tables.read(report_table_name(name)).count() > 0 for name in names)
