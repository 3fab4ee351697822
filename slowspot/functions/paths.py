"""Workspace path helpers. Paths are case-sensitive, and only ``/`` has a special meaning."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from slowspot.functions.columns import bind_once, empty_string_array


def base_name(path: Column) -> Column:
    """Return the path segment after the last slash."""
    return F.substring_index(path, "/", -1)


def folder_of(path: Column) -> Column:
    """Return the path before the last slash, or '' if there is none."""
    return F.left(path, F.length(path) - F.length(base_name(path)) - 1)


def enclosing_folders(path: Column) -> Column:
    """Return all ancestor folders, outermost first: ``/a/b/c`` yields ``/a`` and ``/a/b``."""

    def build_prefixes(segments: Column) -> Column:
        return F.transform(
            segments, lambda _, i: F.array_join(F.slice(segments, 1, i), "/")
        )

    return F.array_remove(bind_once(F.split(path, "/"), build_prefixes), "")


def resolve(folder: Column, target: Column) -> Column:
    """Resolve ``target`` against ``folder`` to an absolute path without ``.``, ``..`` or ``//``."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            F.when(segment.isin("", "."), acc)
            .when(
                segment == "..", F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0)))
            )
            .otherwise(F.concat(acc, F.array(segment)))
        )

    full_path = F.when(target.startswith("/"), target).otherwise(
        F.concat_ws("/", folder, target)
    )
    segments = F.aggregate(F.split(full_path, "/"), empty_string_array(), apply_segment)
    return F.concat(F.lit("/"), F.array_join(segments, "/"))
