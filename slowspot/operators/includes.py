"""Notebook include graph, with severity propagation and dependent counts.

Source code is scanned once into a narrow table of each notebook's include targets. Joins on the
target path read from these materialized tables, so adaptive query execution can handle the skew
from widely included notebooks. Most notebooks are never included by another; they are excluded
from the graph traversals and added back with a single join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slowspot.functions.notebook_text import include_targets
from slowspot.functions.paths import folder_of, resolve
from slowspot.operators.graph import shortest_distances, min_reachable_labels
from slowspot.operators.grouping import current_notebooks, current_results
from slowspot.scratch import materialize


def include_links(inventory: DataFrame) -> DataFrame:
    """Return ``notebook_path, target_path, found`` per distinct include of each current notebook."""
    notebooks = materialize(_get_include_targets(inventory), "targets")
    known_paths = notebooks.select("notebook_path", F.lit(True)).toDF(
        "target_path", "found"
    )
    return (
        notebooks.select("notebook_path", F.explode("targets").alias("target_path"))
        .join(known_paths, "target_path", "left")
        .select(
            "notebook_path", "target_path", F.col("found").isNotNull().alias("found")
        )
    )


def inherited_severity(inventory: DataFrame, results: DataFrame) -> DataFrame:
    """Return each notebook's own score, its effective score and the path that score comes from.

    The effective score is the maximum over the notebook and its transitive includes.
    """
    own_score = F.col("own_score")
    path = F.col("notebook_path")
    # Negate the score so the minimum label has the highest score, with ties broken by smallest path.
    label = F.struct(
        (-own_score.cast("long")).alias("rank"),
        path.alias("path"),
        own_score.alias("score"),
    )
    notebooks = materialize(
        _get_include_targets(inventory)
        .join(_get_current_scores(results), "notebook_path", "left")
        .select(
            path, "targets", F.coalesce("severity_score", F.lit(0)).alias("own_score")
        ),
        "targets",
    )
    included = materialize(_filter_included_notebooks(notebooks), "shared")
    reachable = min_reachable_labels(
        _build_edges(included), included.select(path, label).toDF("node", "label")
    )

    most_severe = F.min("label")
    is_inherited = most_severe["score"] > own_score
    return (
        notebooks.withColumn("node", F.explode(F.array_append("targets", path)))
        .join(reachable, "node", "left")
        .groupBy(path, own_score)
        .agg(
            F.when(is_inherited, most_severe["score"])
            .otherwise(own_score)
            .alias("effective_score"),
            F.when(is_inherited, most_severe["path"])
            .otherwise(path)
            .alias("source_path"),
        )
    )


def include_reach(inventory: DataFrame, results: DataFrame) -> DataFrame:
    """Count the direct and transitive dependents of each included notebook.

    Notebooks with the same set of includes (a ``family``) reach the same notebooks. The graph is
    traversed once per family and weighted by family size, so high fan-in does not multiply the work.
    """
    family_key = F.when(
        F.size("targets") > 0, F.sha2(F.to_json(F.sort_array("targets")), 256)
    )
    notebooks = materialize(
        _get_include_targets(inventory).withColumn("family", family_key), "targets"
    )
    seeds = (
        notebooks.groupBy("family", F.sort_array("targets").alias("targets"))
        .count()
        .select(
            F.struct("family", "count").alias("origin"),
            F.explode("targets").alias("node"),
        )
    )
    distances = shortest_distances(
        _build_edges(_filter_included_notebooks(notebooks)), seeds
    )

    # A notebook in a cycle is reachable from its own family, but is not its own dependent.
    self_matches = notebooks.select("family", "notebook_path", F.lit(1).alias("itself"))
    dependent_count = F.col("count") - F.coalesce("itself", F.lit(0))
    return (
        distances.select("origin.*", F.col("node").alias("notebook_path"), "distance")
        .join(self_matches, ["family", "notebook_path"], "left")
        .filter(dependent_count > 0)
        .groupBy("notebook_path")
        .agg(
            F.sum(F.when(F.col("distance") == 0, dependent_count)).alias(
                "direct_dependents"
            ),
            F.sum(dependent_count).alias("all_dependents"),
            (F.max("distance") + 1).alias("max_distance"),
        )
        .join(notebooks, "notebook_path", "left_semi")
        .join(_get_current_scores(results), "notebook_path", "left")
    )


def _get_include_targets(inventory: DataFrame) -> DataFrame:
    """Return each current notebook's distinct include targets without shuffling source code."""
    folder = folder_of(F.col("notebook_path"))
    targets = F.transform(
        include_targets(F.col("code_content")), lambda target: resolve(folder, target)
    )
    current = current_notebooks(inventory, F.array_distinct(targets).alias("targets"))
    return current.select("notebook_path", "targets")


def _filter_included_notebooks(notebooks: DataFrame) -> DataFrame:
    targets = notebooks.select(F.explode("targets").alias("notebook_path")).distinct()
    return notebooks.join(targets, "notebook_path", "left_semi")


def _build_edges(notebooks: DataFrame) -> DataFrame:
    return notebooks.select("notebook_path", F.explode("targets")).toDF(
        "source", "target"
    )


def _get_current_scores(results: DataFrame) -> DataFrame:
    return current_results(results, "severity_score").select(
        "notebook_path", "severity_score"
    )
