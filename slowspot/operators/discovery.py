"""Notebook discovery: traversal from the scan roots, scan warnings and name filters."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slowspot.functions.columns import text_or_default
from slowspot.functions.paths import base_name, enclosing_folders, folder_of
from slowspot.operators.graph import shortest_distances
from slowspot.scratch import materialize
from slowspot.vocabulary import DEFAULT_LANGUAGE, DIRECTORY, NOTEBOOK

# Reason codes for scan warnings.
MISSING = "missing"
UNREADABLE = "unreadable"
NOT_ENTERED = "not_entered"


@dataclass(frozen=True)
class Scan:
    """The result of a traversal from the scan roots. Overlapping roots each have their own rows.

    ``objects``: ``root_id, path, object_type, language, depth``.
    ``warnings``: ``root_id, path, reason, error``, one row wherever the traversal stopped early.
    """

    objects: DataFrame
    warnings: DataFrame


@dataclass(frozen=True)
class NameFilter:
    """Case-sensitive substring filters on notebook names. ``None`` or '' disables a filter."""

    include: str | None = None
    exclude: str | None = None

    def accepts(self, name: Column) -> Column:
        """Check that ``name`` contains the include substring and not the exclude substring."""
        included = name.contains(self.include) if self.include else F.lit(True)
        excluded = name.contains(self.exclude) if self.exclude else F.lit(False)
        return included & ~excluded


def walk(objects: DataFrame, roots: DataFrame) -> Scan:
    """Traverse a workspace snapshot via ``parent_path``, entering only listable directories.

    The search covers directories only. Leaf objects, which are far more numerous, are joined once
    to the resulting folders.
    """
    starts = roots.select("root_id", F.col("root_path").alias("path"))
    search = _search_by_path if _paths_match_parents(objects) else _search_by_parent
    listed_folders = search(objects, starts).select(
        "root_id",
        F.col("path").alias("parent_path"),
        (F.col("distance") + 1).alias("depth"),
    )
    visited = objects.join(listed_folders, "parent_path")
    return Scan(
        objects=visited.select("root_id", "path", "object_type", "language", "depth"),
        warnings=_root_warnings(objects, starts).unionByName(
            _find_scan_warnings(objects, visited)
        ),
    )


def list_notebooks(objects: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``extra_cols``, path, name and lowercase language for each notebook in ``objects``."""
    return objects.filter(F.col("object_type") == NOTEBOOK).select(
        *extra_cols,
        F.col("path").alias("notebook_path"),
        base_name(F.col("path")).alias("notebook_name"),
        text_or_default(F.lower("language"), DEFAULT_LANGUAGE).alias("language"),
    )


def filter_by_name(listing: DataFrame, name_filter: NameFilter) -> DataFrame:
    """Return the notebooks whose name passes the filter. Folder names are ignored."""
    return listing.filter(name_filter.accepts(F.col("notebook_name")))


def union_roots(listing: DataFrame, roots: DataFrame) -> DataFrame:
    """Deduplicate a per-root listing to one row per notebook, keeping the minimum root path."""
    return (
        listing.join(roots, "root_id")
        .groupBy("notebook_path", "notebook_name", "language")
        .agg(F.min("root_path").alias("root_path"), F.count("*").alias("times_listed"))
    )


def _is_listable_folder() -> Column:
    return (F.col("object_type") == DIRECTORY) & F.col("list_error").isNull()


def _paths_match_parents(objects: DataFrame) -> bool:
    """Check that each listable folder's path is its parent's plus one segment (the usual case)."""
    path = F.col("path")
    is_well_formed = path.rlike(r"\A(?:/[^/]++)++\z")
    is_consistent = is_well_formed & (
        text_or_default(folder_of(path), "/") == F.col("parent_path")
    )
    return objects.filter(_is_listable_folder() & ~is_consistent).isEmpty()


def _search_by_path(objects: DataFrame, starts: DataFrame) -> DataFrame:
    """Return ``root_id, path, distance`` for each listed folder, including roots, in one pass.

    Ancestors are derived from the path. A folder is listed under a readable ancestor root if the
    folder itself and every path in between are listable folders.
    """
    nodes = (
        objects.filter(_is_listable_folder() | F.col("list_error").isNotNull())
        .select("path", _is_listable_folder().alias("is_open"))
        .unionByName(starts, allowMissingColumns=True)
    )
    ancestors = F.concat(
        F.array("path"), F.reverse(enclosing_folders(F.col("path"))), F.lit(["/"])
    )
    distance = F.col("distance")
    root = F.when(F.col("root_id").isNotNull(), F.struct("root_id", distance))
    return (
        nodes.select("path", F.posexplode(ancestors).alias("distance", "ancestor"))
        .join(nodes.withColumnRenamed("path", "ancestor"), "ancestor")
        .groupBy("path")
        .agg(
            F.collect_set(F.when(F.col("is_open"), distance)).alias("open_at"),
            F.collect_set(F.when(~F.col("is_open"), distance)).alias("unreadable_at"),
            F.collect_set(root).alias("roots"),
        )
        .select("*", F.inline("roots"))
        .filter(F.size(F.filter("open_at", lambda hops: hops < distance)) == distance)
        .filter(~F.array_contains("unreadable_at", distance))
        .select("root_id", "path", "distance")
        .transform(materialize, "folders")
    )


def _search_by_parent(objects: DataFrame, starts: DataFrame) -> DataFrame:
    """Like :func:`_search_by_path`, but supports arbitrary parent links, including cycles."""
    edges = (
        objects.filter(_is_listable_folder())
        .select("parent_path", "path")
        .toDF("source", "target")
    )
    readable = starts.join(
        objects.filter(F.col("list_error").isNotNull()), "path", "left_anti"
    )
    seeds = readable.select("root_id", "path").toDF("origin", "node")
    return shortest_distances(edges, seeds).toDF("root_id", "path", "distance")


def _root_warnings(objects: DataFrame, starts: DataFrame) -> DataFrame:
    """Return warnings for roots that are unreadable or missing (neither an object nor a parent)."""
    path_refs = F.array(
        F.struct("path", "list_error"),
        F.struct(F.col("parent_path").alias("path"), F.lit(None).alias("list_error")),
    )
    existing_roots = (
        objects.select(F.inline(path_refs))
        .join(starts, "path", "left_semi")
        .groupBy("path")
        .agg(F.max("list_error").alias("error"), F.count("*").alias("mentions"))
    )
    is_missing = F.col("mentions").isNull()
    is_unreadable = F.col("error").isNotNull()
    reason = F.when(is_missing, MISSING).when(is_unreadable, UNREADABLE)
    return (
        starts.join(existing_roots, "path", "left")
        .select("root_id", "path", reason.alias("reason"), "error")
        .filter(F.col("reason").isNotNull())
    )


def _find_scan_warnings(objects: DataFrame, visited: DataFrame) -> DataFrame:
    """Flag visited objects that are unreadable directories or non-directories with children."""
    is_directory = F.col("object_type") == DIRECTORY
    parents = objects.select(F.col("parent_path").alias("path")).distinct()
    unreadable = visited.filter(is_directory & F.col("list_error").isNotNull()).select(
        "root_id",
        "path",
        F.lit(UNREADABLE).alias("reason"),
        F.col("list_error").alias("error"),
    )
    not_entered = (
        visited.filter(~is_directory)
        .join(parents, "path", "left_semi")
        .select("root_id", "path", F.lit(NOT_ENTERED).alias("reason"))
    )
    return unreadable.unionByName(not_entered, allowMissingColumns=True)
