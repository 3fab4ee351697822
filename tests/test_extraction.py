"""Tests for export decoding, name filters, and the extraction job on snapshots and files."""

import os
import random
from dataclasses import dataclass
from itertools import product

import pytest

from slowspot import schemas
from slowspot.operators.discovery import NameFilter, filter_by_name, list_notebooks
from slowspot.operators.extraction import decode_exports
from slowspot.plans.extract import ERRORS_TABLE, extract
from slowspot.plans.triage import triage_exports
from slowspot.queries import extraction_sql
from slowspot.sources.catalog import INVENTORY
from slowspot.sources.datasets import Datasets
from slowspot.sources.file_stores import MountedStore, open_store
from slowspot.sources.file_workspace import FileWorkspace
from slowspot.sources.workspace import SnapshotWorkspace, build_roots_df
from tests import awkward, brute_force
from tests.builders import (
    make_export,
    make_df,
    notebook,
    collect_rows,
    workspace_object,
    write_tables,
)
from tests.sql_support import assert_matches_sql


def snapshot(spark, objects, exports):
    return SnapshotWorkspace(
        make_df(spark, schemas.WORKSPACE_OBJECTS, objects),
        make_df(spark, schemas.EXPORTS, exports),
    )


def write_files(root_dir, files):
    for path, content in files.items():
        file = root_dir / path.lstrip("/")
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes(content if isinstance(content, bytes) else content.encode())


def test_decoding_matches_brute_force(spark):
    # Synthetic cases: overlong, surrogate and out-of-range UTF-8, and misplaced Base64 padding.
    contents = "wIA= 7aCA 9JCAgA== w6nwn5iA Y!Q== IA== ==== YQ=A Y=== AA== !".split()
    contents += [
        awkward.random_export_content(random.Random(seed)) for seed in range(3000)
    ]
    exports = (
        make_export(n, "/n", content_b64=content) for n, content in enumerate(contents)
    )
    decoded_df = decode_exports(make_df(spark, schemas.EXPORTS, exports))
    rows = collect_rows(decoded_df, "export_id", "status", "code_content", "size_bytes")
    assert len(rows) == len(contents)
    for export_id, status, text, size in rows:
        assert (status, text) == brute_force.decode(contents[export_id]), contents[
            export_id
        ]
        assert size == len(text or "")


def test_triage_separates_sources_from_failures(spark, tables):
    exports = [make_export(1, "/ok")] * 2 + [
        make_export(2, "/empty", ""),
        make_export(3, "/no", error="e"),
    ]
    run = triage_exports(tables, make_df(spark, schemas.EXPORTS, exports))
    assert collect_rows(run.reports["sources"], "notebook_path", "code_content") == [
        ("/ok", "x = 1")
    ]
    assert collect_rows(run.reports["failures"], "notebook_path", "error") == [
        ("/no", "e")
    ]


@pytest.mark.parametrize(
    ("names", "kept"),
    [
        (NameFilter("_etl", "_test"), {"a_etl"}),
        (NameFilter(exclude="_etl"), {"a_ETL", "aXetl", "b"}),
        (NameFilter("", ""), {"a_etl", "a_etl_test", "a_ETL", "aXetl", "b"}),
    ],
)
def test_name_filters_are_literal_and_ignore_folders(spark, names, kept):
    paths = ["/a_etl", "/a_etl_test", "/a_ETL", "/aXetl", "/x_etl/b"]
    listing = list_notebooks(
        make_df(spark, schemas.WORKSPACE_OBJECTS, map(workspace_object, paths))
    )
    assert {
        row.notebook_name for row in filter_by_name(listing, names).collect()
    } == kept


@pytest.mark.parametrize(("distinct_paths", "copies"), [(False, 2), (True, 1)])
def test_overlapping_roots(spark, tables, distinct_paths, copies):
    objects = [workspace_object("/r/sub", "DIRECTORY"), workspace_object("/r/sub/n")]
    workspace = snapshot(spark, objects, [make_export(1, "/r/sub/n", "é😀")])
    roots = build_roots_df(spark, ["/r", "/r/sub"])
    run = extract(tables, workspace, roots, distinct_paths=distinct_paths)
    inventory_df = tables.read(INVENTORY)
    assert inventory_df.schema == schemas.INVENTORY
    metadata_rows = collect_rows(
        inventory_df, "notebook_name", "language", "size_bytes"
    )
    assert metadata_rows == [("n", "python", 2)] * copies
    assert (
        len(set(collect_rows(inventory_df, "notebook_id")))
        == run.counts["extracted"]
        == copies
    )


def test_failures_are_reported_and_existing_inventory_is_preserved(
    spark, tables, caplog
):
    tables.append(INVENTORY, make_df(spark, schemas.INVENTORY, [notebook("/old")]))
    objects = [workspace_object(f"/r/n{n:02}") for n in range(13)]
    exports = [
        make_export(1, "/r/n00"),
        make_export(2, "/r/n00", error="denied"),
        make_export(3, "/r/n12", ""),
    ]
    run = extract(
        tables,
        snapshot(spark, objects, exports),
        build_roots_df(spark, ["/r", "/missing"]),
    )

    assert not run.written and collect_rows(run.table, "notebook_path") == [("/old",)]
    assert run.counts == {
        "found": 13,
        "after_filter": 13,
        "extracted": 0,
        "failed": 12,
        "empty": 1,
    }
    assert tables.read(ERRORS_TABLE).count() == 12
    sample = run.reports["extraction_error_sample"].collect()
    assert len(sample) == 10
    assert sample[:2] == [(1, "/r/n00", "denied", 2), (1, "/r/n01", "no_export", 2)]
    assert "/missing" in caplog.text


@pytest.mark.parametrize(
    "name_of", [lambda n: "/d" * n or "/", str], ids=["by path", "by parent"]
)
def test_snapshot_scan_handles_deep_nesting(spark, name_of):
    depths = range(1, 70)
    folders = [
        workspace_object(name_of(n), "DIRECTORY", parent_path=name_of(n - 1))
        for n in depths
    ]
    scan = snapshot(spark, folders, []).scan(build_roots_df(spark, [name_of(0)]))
    assert dict(collect_rows(scan.objects, "path", "depth")) == {
        name_of(n): n for n in depths
    }


@pytest.mark.parametrize(
    "extra", [[], [workspace_object("/", "DIRECTORY")]], ids=["tree", "cycle"]
)
def test_scan_with_missing_nodes_matches_sql_from_any_root(spark, tmp_path, extra):
    rng = random.Random(0)
    paths = [
        "/" + "/".join(segments)
        for n in range(1, 6)
        for segments in product("abc", repeat=n)
    ]
    objects = [
        workspace_object(
            path,
            rng.choice(["DIRECTORY"] * 6 + ["REPO"]),
            list_error=rng.choice([None] * 6 + [""]),
        )
        for path in paths
        if rng.random() < 0.9
    ]
    roots = [
        {"root_id": n, "root_path": path}
        for n, path in enumerate(["/", "", "/a/", *paths])
    ]
    write_tables(tmp_path, {"workspace_objects": objects + extra, "scan_roots": roots})
    datasets = Datasets(spark, tmp_path)
    scan = datasets.workspace.scan(datasets.roots)
    assert_matches_sql(scan.objects, tmp_path, extraction_sql.DISCOVER_OBJECTS)
    assert_matches_sql(scan.warnings, tmp_path, extraction_sql.SCAN_WARNINGS)


@pytest.mark.parametrize("extra_listings", [0, 500])
@pytest.mark.parametrize("scheme", ["", "file://"], ids=["mounted", "arrow"])
def test_discovers_hidden_files_and_paths_with_special_characters(
    spark, tables, tmp_path, scheme, extra_listings
):
    sources = {
        "/_setup.py": "\ufeffx = 1\r\n",
        "/.hidden/a:b [1]/100% é.sql": "SELECT '😀'",
        "/lib.py/deep/er/{x}*.scala": " ",
        "/.r": "x <- 1",
    }
    # The undecodable file is synthetic.
    skipped_files = {"/notes.txt": "x", "/py": "x", "/empty.py": "", "/bad.py": b"\xff"}
    write_files(tmp_path, sources | skipped_files)
    workspace = FileWorkspace(open_store(f"{scheme}{tmp_path}"), 2, extra_listings)
    run = extract(tables, workspace, build_roots_df(spark, ["/", "/nowhere"]))

    assert dict(collect_rows(run.table, "notebook_path", "code_content")) == sources
    sizes = dict(collect_rows(run.table, "language", "size_bytes"))
    assert sizes == {"python": 8, "sql": 10, "scala": 1, "r": 6}
    assert collect_rows(tables.read(ERRORS_TABLE)) == [(1, "/bad.py", "invalid_utf8")]
    assert collect_rows(run.reports["scan_warnings"]) == [
        (2, "/nowhere", "missing", None)
    ]


def test_store_errors_are_non_fatal_and_excluded_files_are_not_read(
    spark, tables, tmp_path
):
    @dataclass(frozen=True)
    class FailingStore(MountedStore):
        def list(self, folder):
            if folder == "/locked":
                raise PermissionError("no entry")
            return super().list(folder)

        def read(self, path):
            if path != "/good.py":
                raise TimeoutError
            return super().read(path)

    files = ["/good.py", "/slow.py", "/a_test.py", "/locked/x.py"]
    write_files(tmp_path, dict.fromkeys(files, "x"))
    os.symlink(tmp_path, tmp_path / "loop")
    os.symlink("self.py", tmp_path / "self.py")
    workspace = FileWorkspace(FailingStore(str(tmp_path)))
    run = extract(
        tables, workspace, build_roots_df(spark, ["/"]), NameFilter(exclude="_test")
    )

    assert run.counts == {
        "found": 3,
        "after_filter": 2,
        "extracted": 1,
        "failed": 1,
        "empty": 0,
    }
    assert collect_rows(tables.read(ERRORS_TABLE)) == [(1, "/slow.py", "TimeoutError")]
    assert collect_rows(run.reports["scan_warnings"]) == [
        (1, "/locked", "unreadable", "no entry")
    ]
