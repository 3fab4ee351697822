"""Helpers for comparing query results against reference SQL."""

import importlib
import inspect
import pkgutil
from collections import Counter
from collections.abc import Callable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

import slowspot.queries


def get_queries_with_reference_sql() -> dict[str, tuple[Callable, str]]:
    """Return ``{name: (query, sql)}`` for queries with a constant in the sibling ``_sql`` module."""
    queries_by_name = {}
    for module in pkgutil.iter_modules(slowspot.queries.__path__, "slowspot.queries."):
        if not module.name.endswith("_sql") or module.name.endswith(".shared_sql"):
            continue
        statements = vars(importlib.import_module(module.name))
        query_module = importlib.import_module(module.name.removesuffix("_sql"))
        for name, query in vars(query_module).items():
            if inspect.getmodule(query) is query_module and name.upper() in statements:
                queries_by_name[name] = (query, statements[name.upper()])
    return queries_by_name


def run_sql(data_dir: Path, sql: str) -> pa.Table:
    """Run SQL in in-process DuckDB, with the Parquet tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for table_path in data_dir.glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.read_parquet(str(files)).create_view(table_path.stem)
        return pa.table(connection.sql(sql).arrow())


def assert_matches_sql(df: DataFrame, data_dir: Path, sql: str) -> None:
    """Assert that the columns the SQL returns have the same order, types and rows in ``df``."""
    expected = run_sql(data_dir, sql)
    projected_df = df.select(
        *(name for name in df.columns if name in expected.column_names)
    )
    assert (
        projected_df.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    actual_rows = _to_multiset(projected_df.toArrow())
    expected_rows = _to_multiset(expected)
    surplus = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert (
        not surplus + missing
    ), f"surplus {surplus[:3]!r:.900}\nmissing {missing[:3]!r:.900}"


def _to_multiset(table: pa.Table) -> Counter:
    return Counter(map(_to_hashable, table.to_pylist()))


def _to_hashable(value):
    if isinstance(value, dict):
        return tuple(map(_to_hashable, value.values()))
    if isinstance(value, list):
        return tuple(map(_to_hashable, value))
    return float(f"{value:.12g}") if isinstance(value, float) else value
