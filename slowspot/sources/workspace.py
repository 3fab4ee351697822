"""Workspace sources for listing and fetching notebooks."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slowspot import schemas
from slowspot.operators.discovery import Scan, walk
from slowspot.operators.extraction import NO_EXPORT, decode_exports, with_content_digest
from slowspot.operators.grouping import (
    join_prepartitioned,
    latest_per_key,
    bitmap_semi_join,
)


class Workspace(Protocol):
    """Interface that a notebook source must implement to support extraction."""

    def scan(self, roots_df: DataFrame) -> Scan:
        """Traverse each ``(root_id, root_path)``, reporting failed listings as warnings."""

    def fetch(self, listing_df: DataFrame, digests_only: bool = False) -> DataFrame:
        """Add ``status, error, code_content, size_bytes`` to each row with a ``notebook_path``.

        With ``digests_only``, ``content_digest`` replaces the content to avoid shuffling it.
        """


@dataclass(frozen=True)
class SnapshotWorkspace:
    """A workspace backed by two tables: its objects and their export log."""

    objects: DataFrame
    exports: DataFrame

    def scan(self, roots_df: DataFrame) -> Scan:
        """Traverse the objects table from the given roots."""
        return walk(self.objects, roots_df)

    def fetch(self, listing_df: DataFrame, digests_only: bool = False) -> DataFrame:
        """Decode each listed path's latest export, with no fallback to an older one if it failed.

        The latest exports are selected using only the key and ordering columns, so very few other
        exports are decoded or shuffled.
        """
        key = "notebook_path"
        order_cols = schemas.EXPORTS_ORDER
        latest_df = latest_per_key(
            self.exports.select(key, *order_cols), key, order_cols
        )
        matched_df = latest_df.join(listing_df, key, "left_semi")
        decoded_df = decode_exports(
            bitmap_semi_join(self.exports, matched_df, "export_id")
        )
        current_df = latest_per_key(
            with_content_digest(decoded_df) if digests_only else decoded_df,
            key,
            order_cols,
        )
        error_col = F.when(F.isnull("status"), NO_EXPORT).otherwise(F.col("error"))
        return (
            join_prepartitioned(listing_df, current_df.drop(*order_cols), key)
            .withColumn("error", error_col)
            .fillna({"status": NO_EXPORT, "size_bytes": 0})
        )


def build_roots_df(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Build a DataFrame of scan roots from ``paths``, with IDs starting at 1."""
    return spark.createDataFrame(list(enumerate(paths, start=1)), schemas.SCAN_ROOTS)
