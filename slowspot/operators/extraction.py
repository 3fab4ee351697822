"""Decode fetched content into inventory rows and track the notebooks dropped at each stage.

A *source* row has a ``status``, an ``error`` (null unless it failed), the ``code_content`` (null
unless the status is ``ok``) and its ``size_bytes``, which counts characters despite its name.
"""

import uuid
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slowspot import schemas
from slowspot.functions.columns import bind_once, expand_struct_once
from slowspot.functions.encoding import decode_base64, decode_utf8

OK = "ok"
EMPTY = "empty"
FILTERED = "filtered"
NO_EXPORT = "no_export"
EXPORT_ERROR = "export_error"


def decode_exports(exports: DataFrame) -> DataFrame:
    """Convert ``content_b64`` and ``error`` into source columns."""
    return _decode_content(exports, "content_b64", decode_base64(F.col("content_b64")))


def decode_files(files: DataFrame) -> DataFrame:
    """Convert binary ``content`` and ``error`` into source columns."""
    return _decode_content(files, "content", F.col("content"))


def content_digest() -> Column:
    """Return the SHA-256 digest of ``code_content``."""
    return F.unhex(F.sha2("code_content", 256))


def with_content_digest(sources: DataFrame) -> DataFrame:
    """Replace ``code_content`` with a ``content_digest`` column."""
    return sources.withColumn("content_digest", content_digest()).drop("code_content")


def split_sources(sources: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split sources into valid and failed rows, dropping empty and filtered notebooks."""
    failures = sources.filter(F.col("error").isNotNull()).drop(
        "code_content", "size_bytes"
    )
    return sources.filter(F.col("status") == OK).drop("status", "error"), failures


def with_extraction_metadata(sources: DataFrame, run_time: datetime) -> DataFrame:
    """Add ``extracted_at`` and a ``notebook_id`` that is regenerated on every extraction.

    The ID hashes the row key with one random token per extraction, so it is stable across task
    retries.
    """
    hash_input = F.concat_ws(":", F.lit(uuid.uuid4().hex), "root_id", "notebook_path")
    return sources.withColumns(
        {
            "notebook_id": F.sha2(hash_input, 256).substr(1, 32),
            "extracted_at": F.lit(run_time),
        }
    )


def build_inventory(valid_sources: DataFrame, run_time: datetime) -> DataFrame:
    """Build inventory rows from valid sources."""
    return with_extraction_metadata(valid_sources, run_time).select(
        *schemas.INVENTORY.names
    )


def funnel_counts() -> dict[str, Column]:
    """Return aggregates over ``status`` that count the notebooks at each extraction stage."""
    status = F.col("status")
    return {
        "found": F.count(status),
        "after_filter": F.count_if(status != FILTERED),
        "extracted": F.count_if(status == OK),
        "failed": F.count_if(~status.isin(FILTERED, OK, EMPTY)),
        "empty": F.count_if(status == EMPTY),
    }


def extraction_funnel(sources: DataFrame, roots: DataFrame) -> DataFrame:
    """Return funnel counts per root, including zeros, plus a grand total row with a null root."""
    aggs = funnel_counts()
    root_counts = sources.groupBy("root_id").agg(
        *(expr.alias(name) for name, expr in aggs.items())
    )
    # Each root counts toward its own row and the grand total, which is emitted even with no roots.
    rollup_keys = F.inline(F.array(F.struct("root_id", "root_path"), F.lit(None)))
    return (
        roots.join(root_counts, "root_id", "left")
        .select(rollup_keys, *aggs)
        .unionByName(
            roots.sparkSession.range(1, numPartitions=1), allowMissingColumns=True
        )
        .groupBy("root_id", "root_path")
        .agg(*(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in aggs))
    )


def extraction_errors(sources: DataFrame) -> DataFrame:
    """Return ``root_id, path, error`` for every notebook that failed extraction."""
    _, failures = split_sources(sources)
    return failures.select("root_id", F.col("notebook_path").alias("path"), "error")


def error_sample(errors: DataFrame, limit: int = 10) -> DataFrame:
    """Return the first ``limit`` errors by path, each with the number of errors omitted."""
    remaining = errors.agg(F.greatest(F.count("*") - limit, F.lit(0))).scalar()
    return (
        errors.orderBy("path", "root_id")
        .limit(limit)
        .withColumn("remaining", remaining)
    )


def _decode_content(df: DataFrame, input_col: str, data: Column) -> DataFrame:
    fetch_error = F.when(F.isnotnull("error"), EXPORT_ERROR).when(
        F.isnull(input_col), "no_content"
    )

    def build_result(raw: Column, text: Column) -> Column:
        status = F.coalesce(
            fetch_error,
            F.when(raw.isNull(), "invalid_base64")
            .when(text.isNull(), "invalid_utf8")
            .when(text == "", EMPTY)
            .otherwise(OK),
        )
        return F.struct(
            status.alias("status"), F.when(text != "", text).alias("code_content")
        )

    decoded = bind_once(
        F.when(fetch_error.isNull(), data),
        lambda raw: bind_once(decode_utf8(raw), lambda text: build_result(raw, text)),
    )
    status = F.col("status")
    return (
        df.select("*", expand_struct_once(decoded))
        .drop(input_col)
        .withColumns(
            {
                "error": F.when(~status.isin(OK, EMPTY), F.coalesce("error", status)),
                "size_bytes": F.coalesce(F.length("code_content"), F.lit(0)).cast(
                    "long"
                ),
            }
        )
    )
