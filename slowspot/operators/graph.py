"""Graph reachability over ``(source, target)`` edges, supporting arbitrary depth and cycles.

The searches cover more hops with each iteration, so the number of Spark jobs is logarithmic in the
path length. Each iteration is materialized to shared storage, which truncates the lineage and
leaves plain scans on both sides of the next join, so adaptive execution can split skewed keys.
"""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slowspot.operators.grouping import salted_join
from slowspot.scratch import materialize, release


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)``, identifying each undirected component by its minimum node.

    The minimum node has no row of its own. Iterations alternate between the small-star and
    large-star steps of Kiveris et al. (2014), neither of which increases the edge count.
    """
    canonical_edges = edges.select(
        F.greatest("source", "target").alias("high"),
        F.least("source", "target").alias("low"),
    )
    links = materialize(canonical_edges.filter("high != low").distinct(), "links")
    for step in cycle((_small_star, _large_star)):
        if _is_star_forest(links):
            return links.toDF("node", "component")
        previous = links
        links = materialize(step(links).toDF("high", "low").distinct(), "links")
        release(previous)


def shortest_distances(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return ``(origin, node, distance)`` with the minimum hop count to each reachable node.

    ``seeds`` holds ``(origin, node)`` pairs, which are at distance 0.
    """
    # `visited` holds the pairs closer than `stride`, and `jumps` the walks of exactly `stride`
    # edges. Extending both by one jump doubles the stride. Each pair is materialized once.
    visited = seeds.select("origin", "node").distinct().withColumn("distance", F.lit(0))
    jumps = edges.select("source", "target")
    materialized_jumps = []
    stride = 1
    while True:
        next_jumps = jumps.toDF("node", "to")
        candidates = (
            visited.join(next_jumps, "node")
            .select("origin", F.col("to").alias("node"), F.col("distance") + stride)
            .toDF(*visited.columns)
        )
        new_pairs = materialize(
            candidates.union(visited)
            .groupBy("origin", "node")
            .agg(F.min("distance").alias("distance"))
            .filter(F.col("distance") >= stride),
            "pairs",
        )
        visited = visited.union(new_pairs)
        stride = stride * 2
        # Distances are contiguous: if the frontier is empty, no node lies beyond it.
        if new_pairs.filter(F.col("distance") == stride - 1).isEmpty():
            release(*materialized_jumps)
            return visited
        doubled = (
            jumps.toDF("source", "node").join(next_jumps, "node").select("source", "to")
        )
        jumps = materialize(doubled.distinct(), "jumps")
        release(*materialized_jumps)
        materialized_jumps = [jumps]


def min_reachable_labels(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``(node, label)`` with the minimum label reachable from each node, including its own.

    ``labels`` has one ``(node, label)`` row per node; edges to unknown nodes are ignored. State is
    limited to one row per node, however many nodes are mutually reachable. Nodes linked in both
    directions have the same reachable set, so they are contracted into one before the search.
    """
    edges = edges.select("source", "target")
    components = connected_components(edges.intersect(edges.select("target", "source")))

    def with_group(df: DataFrame, node_col: str, output_col: str) -> DataFrame:
        joined = df.join(components.toDF(node_col, "component"), node_col, "left")
        return joined.withColumn(output_col, F.coalesce("component", node_col)).drop(
            "component"
        )

    group_edges = with_group(with_group(edges, "source", "source"), "target", "target")
    group_edges = materialize(
        group_edges.filter("source != target").distinct(), "edges"
    )
    members = with_group(labels, "node", "group")
    group_labels = members.groupBy("group").agg(F.min("label")).toDF("node", "label")
    min_labels = _propagate_labels(group_edges, group_labels)
    release(group_edges)
    return (
        members.drop("label")
        .join(min_labels.toDF("group", "label"), "group")
        .select("node", "label")
    )


def _propagate_labels(edges: DataFrame, labels: DataFrame) -> DataFrame:
    # Each node tracks its minimum label and the endpoint of its longest known walk, which serves as
    # a shortcut edge. Lengths are stored as doubles because they grow exponentially in a cycle.
    links = edges.select("source", "target", F.lit(1.0).alias("step"))
    state = labels.select(
        "node", "label", F.col("node").alias("far"), F.lit(0.0).alias("length")
    )
    previous = []
    while True:
        shortcuts = state.filter(F.col("length") > 1).select(
            F.col("node").alias("source"),
            F.col("far").alias("target"),
            F.col("length").alias("step"),
        )
        messages = (
            links.unionByName(shortcuts)
            .join(state.withColumnRenamed("node", "target"), "target")
            .select(
                F.col("source").alias("node"),
                "label",
                "far",
                (F.col("length") + F.col("step")).alias("length"),
            )
        )
        merged = (
            state.withColumn("before", F.col("label"))
            .unionByName(messages, allowMissingColumns=True)
            .groupBy("node")
            .agg(
                F.min("label").alias("label"),
                (F.min("label") < F.min("before")).alias("improved"),
                F.max(F.struct("length", "far")).alias("walk"),
            )
        )
        materialized = materialize(merged, "labels")
        release(*previous)
        previous = [materialized]
        state = materialized.select("node", "label", "walk.far", "walk.length")
        if materialized.filter("improved").isEmpty():
            return state.select("node", "label")


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to their minimum."""
    min_neighbours = links.groupBy("high").agg(F.min("low").alias("least"))
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return salted_join(links, min_neighbours, "high", "low").select(new_high, "least")


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = links.groupBy("high").agg(F.min("low")).toDF("low", "least")
    return salted_join(links, min_neighbours, "low", "high").select(
        "high", F.coalesce("least", "low")
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Check that every node with a smaller neighbour has degree 1."""
    nodes = links.select(F.posexplode(F.array("low", "high")).alias("is_high", "node"))
    degrees = nodes.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("n")
    )
    return degrees.filter("is_high = 1 AND n > 1").count() == 0
