"""Test helpers for building input rows and DataFrames."""

import base64
import json
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from slowspot import schemas
from slowspot.sources.datasets import SCHEMAS


def timestamp_at(seconds: float) -> datetime:
    return datetime(2025, 3, 1, tzinfo=UTC) + timedelta(seconds=seconds)


def encode_base64(text: str) -> str:
    return base64.b64encode(text.encode()).decode()


def workspace_object(path: str, object_type: str = "NOTEBOOK", **changes) -> dict:
    parent = path.rpartition("/")[0] or "/"
    return {"path": path, "parent_path": parent, "object_type": object_type} | changes


def make_export(export_id: int, path: str, text: str = "x = 1", **changes) -> dict:
    row = {
        "export_id": export_id,
        "notebook_path": path,
        "exported_at": timestamp_at(export_id),
    }
    return row | {"content_b64": encode_base64(text)} | changes


def notebook(path: str, code: str = "x = 1", **changes) -> dict:
    return {
        "notebook_id": f"id:{path}",
        "notebook_path": path,
        "notebook_name": path.rpartition("/")[2],
        "language": "python",
        "code_content": code,
        "size_bytes": len(code),
        "extracted_at": timestamp_at(0),
    } | changes


def result(
    path: str, score: int = 0, categories: Iterable[str | None] = (), **changes
) -> dict:
    return {
        "notebook_id": f"old:{path}",
        "notebook_path": path,
        "severity_score": score,
        "estimated_impact": "low",
        "issue_categories": list(categories),
        "reasoning": "",
        "optimized_code": "",
        "model_used": "earlier",
        "analyzed_at": timestamp_at(0),
    } | changes


def call(call_id: int, path: str, reply: str | None = "{}", **changes) -> dict:
    return {
        "call_id": call_id,
        "notebook_id": f"id:{path}",
        "notebook_path": path,
        "reply": reply,
        "replied_at": timestamp_at(call_id),
    } | changes


def make_reply(*issues: tuple[str | None, object], **fields) -> str:
    issue_dicts = [
        {"category": category, "severity": severity} for category, severity in issues
    ]
    return json.dumps({"issues": issue_dicts} | fields)


def make_arrow_table(schema: StructType, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType, rows: Iterable[dict] = ()
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_tables(folder: Path, tables: Mapping[str, Iterable[dict]]) -> Path:
    """Write every input table to ``folder`` as Parquet. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, ())), folder / f"{name}.parquet"
        )
    return folder


def read_rows(folder: Path, name: str) -> list[dict]:
    return pq.read_table(folder / f"{name}.parquet").to_pylist()


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples in a deterministic order."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sorted((tuple(row.values()) for row in table.to_pylist()), key=repr)


def evaluate(
    spark: SparkSession, expression: Column, texts: Iterable[str | None]
) -> list:
    """Evaluate ``expression`` for each input string, exposed as the ``text`` column."""
    df = make_df(
        spark, schemas.schema(text=schemas.STRING), ({"text": text} for text in texts)
    )
    return df.select(expression).toArrow()[0].to_pylist()
