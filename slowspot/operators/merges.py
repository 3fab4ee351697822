"""Incremental audits: merge a new run into the stored tables and find notebooks to reanalyze."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slowspot import schemas
from slowspot.functions.severity import analysis_failed
from slowspot.operators.extraction import content_digest
from slowspot.operators.grouping import (
    current_notebooks,
    latest_per_key,
    bitmap_semi_join,
    bitmap_anti_join,
)
from slowspot.operators.replies import join_latest_scores

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"
KEPT = "kept"
DELETED = "deleted"
ACTIONS = (INSERTED, UPDATED, UNCHANGED, KEPT, DELETED)


def merge_inventory(
    stored: DataFrame, incoming: DataFrame, workspace_paths: DataFrame
) -> DataFrame:
    """Return one inventory row per path with its merge ``action``, including deletes.

    ``incoming`` must have one row per path. ``workspace_paths`` lists the notebooks that still
    exist: a stored notebook is deleted only if it is missing from that list, never because its
    export failed. Existing notebook IDs are preserved.
    """
    old, new = F.col("old"), F.col("new")
    is_changed = (old["code_content"] != new["code_content"]) | (
        old["language"] != new["language"]
    )
    action = (
        F.when(old.isNull(), INSERTED)
        .when(new.isNull() & F.col("present"), KEPT)
        .when(new.isNull(), DELETED)
        .when(is_changed, UPDATED)
        .otherwise(UNCHANGED)
    )
    row = (
        F.when(F.col("action") == INSERTED, new)
        .when(
            F.col("action") == UPDATED, new.withField("notebook_id", old["notebook_id"])
        )
        .otherwise(old)
    )
    presence_flags = workspace_paths.select(
        "notebook_path", F.lit(True).alias("present")
    )
    # A full outer join does not preserve partitioning. Run it last to shuffle source code only once.
    current = latest_per_key(stored, "notebook_path", schemas.INVENTORY_ORDER).join(
        presence_flags, "notebook_path", "left"
    )
    return _merge_by_path(current, incoming, schemas.INVENTORY.names, action, row)


def merge_results(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert results by path and add ``action``. A failed analysis never replaces a stored result.

    Updates use the incoming row unchanged, so text columns are only shuffled for the remaining
    paths. Both inputs are read more than once, so pass table scans.
    """
    path = "notebook_path"
    old = F.col("old")
    new = F.col("new")
    action = (
        F.when(old.isNull(), INSERTED)
        .when(new.isNull() | F.col("failed"), KEPT)
        .otherwise(UPDATED)
    )
    row = F.when(F.col("action") == KEPT, old).otherwise(new)
    flagged = incoming.withColumn("failed", analysis_failed())
    non_updates = (
        stored.select(path, F.lit(True).alias("old"))
        .distinct()
        .join(flagged.select(path, F.lit(True).alias("new"), "failed"), path, "full")
        .filter(action != UPDATED)
    )
    current = latest_per_key(
        bitmap_semi_join(stored, non_updates, path), path, schemas.RESULTS_ORDER
    )
    columns = schemas.RESULTS.names
    merged = _merge_by_path(
        current, bitmap_semi_join(flagged, non_updates, path), columns, action, row
    )
    updates = bitmap_anti_join(incoming, non_updates, path).select(
        *columns, F.lit(UPDATED).alias("action")
    )
    return merged.unionByName(updates)


def reanalysis_worklist(
    incoming: DataFrame, stored: DataFrame, replies: DataFrame
) -> DataFrame:
    """Return incoming paths that need a model call: ``new``, ``edited``, or ``failed`` last time.

    ``incoming`` must contain valid notebook sources with a ``content_digest`` column.
    """
    stored_version = F.struct(
        "language", content_digest().alias("content_digest")
    ).alias("known")
    analyzed = join_latest_scores(current_notebooks(stored, stored_version), replies)
    reason = (
        F.when(F.col("known").isNull(), "new")
        .when(F.col("known") != F.struct("language", "content_digest"), "edited")
        .when(F.col("failed"), "failed")
    )
    return (
        incoming.join(
            analyzed.select("notebook_path", "known", "failed"), "notebook_path", "left"
        )
        .select("notebook_path", reason.alias("reason"), "language", "size_bytes")
        .filter(F.col("reason").isNotNull())
    )


def _merge_by_path(
    current: DataFrame,
    incoming: DataFrame,
    columns: Sequence[str],
    action: Column,
    row: Column,
) -> DataFrame:
    """Full outer join two tables on path and return each path's ``action`` and selected ``row``.

    Both expressions can reference each side's ``columns`` through the ``old`` and ``new`` structs,
    which are null if the path is missing on that side. Other columns are referenced directly.
    """
    value_columns = [name for name in columns if name != "notebook_path"]
    old = current.withColumn("old", F.struct(*value_columns)).drop(*value_columns)
    new = incoming.withColumn("new", F.struct(*value_columns)).drop(*value_columns)
    return (
        old.join(new, "notebook_path", "full")
        .withColumn("action", action)
        .withColumn("row", row)
        .select("notebook_path", "row.*", "action")
        .select(*columns, "action")
    )
