"""Cluster candidate buckets into classes of verified near-duplicates without an all-pairs join.

1. Compare each text in a bucket with the bucket's most central text, its pivot. This resolves a
   group of near-duplicates of any size with one comparison per member.
2. If a bucket still has many outsiders (texts outside its largest class), as with pages from one
   site, re-bucket its texts by their rarest shingles. Similar texts must share one of these.
3. Compare the remaining outsiders with the rest of their bucket, in growing batches (waves).

No link within a bucket is lost. Comparisons run in tiles of bounded size, which emit graph edges.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slowspot.llm.arrays import from_list_array
from slowspot.operators.graph import connected_components
from slowspot.operators.grouping import salted_join
from slowspot.scratch import materialize, materialize_with_metrics, release

_SIZE_COLUMNS = ("node", "total", "private", "n_keys")


def link_buckets(
    signatures: DataFrame, threshold: float, tile_shingles: int, first_wave: int
) -> DataFrame:
    """Return ``(node, component)`` for texts linked, directly or transitively, to a smaller node.

    ``signatures`` has one row per text: its ``node``, its ``total`` weight, the ``private`` weight
    unique to it, the ``keys``, ``weights`` and ``n_keys`` of its shared shingles, and its ``buckets``.
    """

    def verify_candidates(tiles: DataFrame) -> DataFrame:
        tiles_with_shingles = tiles.join(
            signatures.select("node", "total", "keys", "weights"), "node"
        )
        return tiles_with_shingles.groupBy("group", "slice", "wave_part").applyInArrow(
            lambda tile: _compare_tile(threshold, tile), "source long, target long"
        )

    def find_unresolved(members: DataFrame) -> tuple[DataFrame, int]:
        df = _filter_unresolved_buckets(
            members.select("bucket", "node", "n_keys", "slices", "slice"), classes
        )
        df, metrics = materialize_with_metrics(df, "unsettled", most=F.max("outsiders"))
        return df, metrics["most"] or 0

    bucketed_df = signatures.select(
        *_SIZE_COLUMNS, F.explode("buckets").alias("bucket")
    )
    members = _bucket_members(bucketed_df, threshold, tile_shingles).filter(
        "node != pivot"
    )
    members = materialize(members, "members")
    classes = connected_components(verify_candidates(_pivot_tiles(members)))
    unresolved, max_outsiders = find_unresolved(members)
    release(members)

    if max_outsiders > first_wave:
        is_oversized = F.col("outsiders") > first_wave
        oversized_df = signatures.join(
            unresolved.filter(is_oversized), "node", "left_semi"
        )
        rebucketed_df = _bucket_members(
            _bucket_by_rarest_shingles(oversized_df, threshold),
            threshold,
            tile_shingles,
        )
        members = unresolved.filter(~is_oversized).unionByName(
            rebucketed_df, allowMissingColumns=True
        )
        unresolved, max_outsiders = find_unresolved(materialize(members, "members"))

    wave_size = first_wave
    while max_outsiders:
        edges = verify_candidates(_outsider_tiles(unresolved, wave_size, tile_shingles))
        classes = connected_components(edges.union(classes))
        if max_outsiders <= wave_size:
            break
        (unresolved, max_outsiders), wave_size = (
            find_unresolved(unresolved),
            wave_size * 16,
        )
    return classes


def with_class_id(nodes: DataFrame, classes: DataFrame) -> DataFrame:
    """Add ``class_id``, the smallest node id in each row's connected component."""
    joined_df = nodes.join(classes, "node", "left")
    return joined_df.withColumn("class_id", F.coalesce("component", "node")).drop(
        "component"
    )


def _bucket_by_rarest_shingles(signatures: DataFrame, threshold: float) -> DataFrame:
    """Create a bucket for each shingle that could be the rarest one shared by two similar texts.

    This is prefix filtering (Xiao et al., 2008): for such a pair, all rarer shingles in either text
    count as private weight.
    """
    shingles = F.inline(F.arrays_zip("keys", "weights")).alias("bucket", "weight")
    shingles_df = materialize(signatures.select(*_SIZE_COLUMNS, shingles), "shingles")
    frequency_df = salted_join(
        shingles_df, shingles_df.groupBy("bucket").count(), "bucket", "node"
    )
    cumulative_weight = F.sum("weight").over(
        Window.partitionBy("node").orderBy("count", "bucket")
    )
    prefix_df = materialize(
        frequency_df.withColumn(
            "private", F.col("private") + cumulative_weight - F.col("weight")
        )
        .filter(
            (F.col("count") > 1) & (1 - F.col("private") / F.col("total") >= threshold)
        )
        .drop("count", "weight"),
        "rarest-shingles",
    )
    release(shingles_df)
    return prefix_df


def _bucket_members(
    bucketed_df: DataFrame, threshold: float, tile_shingles: int
) -> DataFrame:
    """Keep texts whose weights allow them to reach ``threshold`` with another text in their bucket.

    A bucket's pivot is the text with the lowest fraction of private weight. Large buckets are split
    into slices.
    """
    bucket_stats = (
        bucketed_df.groupBy("bucket")
        .agg(
            F.count("*").alias("size"),
            F.min_by("node", F.struct(F.col("private") / F.col("total"), "node")).alias(
                "pivot"
            ),
            F.min("total").alias("least_total"),
            F.min("private").alias("least_private"),
            F.sum("n_keys").alias("all_keys"),
        )
        .filter("size > 1")
    )
    shared_weight = F.col("total") - F.col("private")
    min_union = F.col("total") + F.greatest(
        "least_private", F.col("least_total") - shared_weight
    )
    # With a power-of-two slice count, a text gets the same slice in most bands and is compared once.
    num_slices = F.pow(
        2, F.ceil(F.log2(F.ceil(F.col("all_keys") / tile_shingles)))
    ).cast("long")
    return (
        salted_join(bucketed_df, bucket_stats, "bucket", "node", "inner")
        .filter(shared_weight / min_union >= threshold)
        .withColumn("slices", num_slices)
        .select(
            "bucket",
            "node",
            "pivot",
            "n_keys",
            "slices",
            _node_partition_column("slice", F.col("slices")),
        )
    )


def _pivot_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that each pair a pivot with one slice of the members of all its buckets."""
    endpoints = F.posexplode(F.array("node", "pivot")).alias("is_probe", "node")
    return (
        members.select(F.col("pivot").alias("group"), "slice", endpoints)
        .distinct()
        .withColumns(
            {
                "wave_part": F.lit(0),
                "class_id": F.col("node"),
                "is_probe": F.col("is_probe") == 1,
            }
        )
    )


def _filter_unresolved_buckets(members: DataFrame, classes: DataFrame) -> DataFrame:
    """Return the members of buckets that still contain more than one class."""
    labeled_df = with_class_id(members, classes)
    unresolved_buckets = (
        labeled_df.groupBy("bucket", "class_id")
        .agg(F.count("*").alias("texts"))
        .groupBy("bucket")
        .agg(
            F.max_by("class_id", F.struct("texts", "class_id")).alias("largest"),
            (F.sum("texts") - F.max("texts")).alias("outsiders"),
        )
        .filter("outsiders > 0")
    )
    return salted_join(labeled_df, unresolved_buckets, "bucket", "node", "inner")


def _outsider_tiles(unsettled: DataFrame, wave: int, tile_shingles: int) -> DataFrame:
    """Build tiles that pair about ``wave`` sampled outsiders with each slice of their bucket.

    If a bucket has at most ``wave`` outsiders, all of them are used.
    """
    is_outsider = F.col("class_id") != F.col("largest")
    sampled_df = unsettled.filter(
        is_outsider & (_node_partition_column("turn", F.col("outsiders")) < wave)
    )
    partition_counts = sampled_df.groupBy("bucket").agg(
        F.ceil(F.sum("n_keys") / tile_shingles).alias("parts")
    )

    def explode_range(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

    def assign_tiles(df: DataFrame, is_probe: bool, *tile_columns: Column) -> DataFrame:
        return salted_join(df, partition_counts, "bucket", "node", "inner").select(
            F.col("bucket").alias("group"),
            "node",
            "class_id",
            F.lit(is_probe).alias("is_probe"),
            *tile_columns,
        )

    probes = assign_tiles(
        sampled_df,
        True,
        explode_range("slices").alias("slice"),
        _node_partition_column("wave_part", F.col("parts")),
    )
    candidates = assign_tiles(
        unsettled, False, F.col("slice"), explode_range("parts").alias("wave_part")
    )
    return probes.unionByName(candidates)


def _node_partition_column(name: str, count: Column) -> Column:
    """Return a column that hash-partitions nodes evenly over ``[0, count)``."""
    return F.pmod(F.xxhash64("node", F.lit(name)), count).alias(name)


def _compare_tile(threshold: float, tile: pa.Table) -> pa.Table:
    """Link classes where a probe and a candidate reach the weighted Jaccard ``threshold``."""
    keys, offsets = from_list_array(tile["keys"])
    weights = from_list_array(tile["weights"])[0]
    totals = tile["total"].to_numpy()
    _, key_indices = np.unique(keys, return_inverse=True)
    is_probe = tile["is_probe"].to_numpy()
    class_ids = tile["class_id"].to_numpy()
    merged_ids = class_ids.copy()
    probe_weights = np.zeros(len(keys))
    for probe in np.flatnonzero(is_probe):
        is_candidate = ~is_probe & (merged_ids != merged_ids[probe])
        if not is_candidate.any():
            continue
        probe_slice = slice(offsets[probe], offsets[probe + 1])
        probe_weights[key_indices[probe_slice]] = weights[probe_slice]
        overlap = np.add.reduceat(
            np.minimum(probe_weights[key_indices], weights), offsets[:-1]
        )
        probe_weights[key_indices[probe_slice]] = 0
        is_similar = overlap / (totals + totals[probe] - overlap) >= threshold
        ids_to_merge = np.append(
            merged_ids[is_candidate & is_similar], merged_ids[probe]
        )
        merged_ids[np.isin(merged_ids, ids_to_merge)] = ids_to_merge.min()
    is_relabeled = merged_ids != class_ids
    return pa.table(
        {"source": class_ids[is_relabeled], "target": merged_ids[is_relabeled]}
    )
