"""Near-duplicate clustering with an exact similarity join, using only DataFrame functions.

Uses the same similarity metric as :mod:`slowspot.llm.near_dedup`. Two similar texts must share one
of their rarest shingles (prefix filtering; Xiao et al., 2008), so each of those defines a bucket.
Texts in a bucket are first compared with its most central text, the pivot, which resolves a group
of duplicates with one comparison per member. Texts left outside the bucket's largest class are then
compared with all other members, in batches of increasing size.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slowspot.functions.columns import bind_once
from slowspot.llm.bucket_links import with_class_id
from slowspot.llm.near_dedup import TOLERANCE, SimilarityConfig
from slowspot.llm.word_columns import ngram_key
from slowspot.operators.graph import connected_components
from slowspot.operators.grouping import bitmap_semi_join, salted_join
from slowspot.scratch import (
    materialize,
    materialize_with_metrics,
    materialize_step,
    release,
)

# Exploded shingles are larger than the source text, so shuffle them in several passes.
_COUNTING_PASSES = 4

_FIRST_WAVE = 64
_SLICE_TEXTS = 256
_BLOCK_TEXTS = 64


def near_copy_classes(
    worded: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``(doc_id, class_id)`` for a ``word_table``, as defined by ``near_duplicate_classes``.

    There are no false negatives, regardless of the ``bands`` and ``rows`` set in ``similarity``.
    """
    threshold = similarity.threshold - TOLERANCE
    docs = worded.filter("is_greatest")
    num_shingles = _shingle_count(similarity.shingle_words)
    digest = F.xxhash64("words")
    digests = materialize(
        docs.select("doc_id", num_shingles.alias("size"), digest.alias("digest")),
        "digests",
    )
    distinct = digests.groupBy("digest").agg(
        F.min("doc_id").alias("node"),
        F.count("*").alias("copies"),
        F.max("size").alias("size"),
    )
    vectors = materialize_step(
        "vectors", _build_vectors, docs, distinct, similarity, threshold
    )
    classes = materialize_step("components", _find_components, vectors, threshold)
    release(vectors)
    nodes = salted_join(digests, distinct.select("digest", "node"), "digest", "doc_id")
    return with_class_id(nodes, classes).select("doc_id", "class_id")


def _shingle_count(shingle_size: int) -> Column:
    return F.greatest(F.size("words") - shingle_size + 1, F.lit(1))


def _extract_shingles(shingle_size: int, pass_index: int | None = None) -> Column:
    """Return a text's shingles, optionally only those whose first word maps to ``pass_index``."""
    words = F.col("words")
    starts = F.sequence(F.lit(0), _shingle_count(shingle_size) - 1)
    if pass_index is not None:
        starts = F.filter(
            starts, lambda i: F.pmod(words[i], F.lit(_COUNTING_PASSES)) == pass_index
        )
    return F.transform(starts, lambda start: ngram_key(words, start, shingle_size))


def _counts(docs: DataFrame, shingle_size: int) -> tuple[DataFrame, DataFrame]:
    """Return ``(key, frequency)`` for shingles in multiple documents, and ``(node, unique)``.

    ``unique`` is the number of shingles that occur only in that document.
    """
    is_shared = F.col("count") > 1
    shared_key = F.when(is_shared, F.col("key"))
    owner_node = F.when(~is_shared, F.col("node"))

    def count_shingles(pass_index: int) -> DataFrame:
        return materialize(
            docs.select(
                "doc_id",
                F.explode(
                    F.array_distinct(_extract_shingles(shingle_size, pass_index))
                ).alias("key"),
            )
            .groupBy("key")
            .agg(F.min("doc_id").alias("node"), F.count("*").alias("count"))
            .groupBy(shared_key.alias("key"), owner_node.alias("node"))
            .agg(F.sum("count").alias("frequency")),
            "counts",
        )

    counts = reduce(DataFrame.union, map(count_shingles, range(_COUNTING_PASSES)))
    unique_counts = (
        counts.filter(F.isnull("key"))
        .groupBy("node")
        .agg(F.sum("frequency").alias("unique"))
    )
    return counts.filter(F.isnotnull("key")).drop("node"), unique_counts


def _build_vectors(
    docs: DataFrame, distinct: DataFrame, similarity: SimilarityConfig, threshold: float
) -> DataFrame:
    """Build a TF-IDF vector for each distinct text with enough shared shingles to have a match.

    ``entries`` holds the shingles that also occur in other texts. ``shared`` is the sum of their
    weights, ``lightest`` is their minimum weight, and ``total`` is the weight of all shingles.
    Each element of ``buckets`` has a ``reach``: an upper bound on the total weight of a similar
    text that shares no rarer shingle with this one.
    """
    frequencies, unique_counts = _counts(docs, similarity.shingle_words)
    # Unique shingles have the highest weight, so their count alone is enough to prune a text.
    candidates = materialize(
        distinct.join(unique_counts, "node", "left")
        .filter(1 - F.coalesce("unique", F.lit(0)) / F.col("size") >= threshold)
        .select("node", "copies"),
        "hopeful",
    )
    doc_fraction = F.col("frequency") / docs.count()
    weight = F.col("weight")
    total = F.col("total")
    node_window = Window.partitionBy("node")
    suffix_weight = (
        total - F.sum(weight).over(node_window.orderBy("frequency", "key")) + weight
    )
    max_match_weight = F.col("rest") * (1 + 1 / threshold) - total
    bucket = F.struct(F.col("key").alias("bucket"), max_match_weight.alias("reach"))
    return (
        bitmap_semi_join(docs.withColumnRenamed("doc_id", "node"), candidates, "node")
        .join(candidates, "node")
        .select(
            "node",
            "copies",
            F.explode(_extract_shingles(similarity.shingle_words)).alias("key"),
        )
        .join(frequencies, "key", "left")
        .fillna({"frequency": 1})
        .repartition("node")
        .groupBy("node", "copies", "key", "frequency")
        .agg(
            (
                F.count("*") * F.log1p(1 / (doc_fraction + similarity.idf_smoothing))
            ).alias("weight")
        )
        .withColumn("total", F.sum(weight).over(node_window))
        .withColumn("rest", suffix_weight)
        .filter("frequency > copies")
        .groupBy("node", "total")
        .agg(
            F.sum(weight).alias("shared"),
            F.min(weight).alias("lightest"),
            F.sort_array(F.collect_list(F.struct("key", "weight"))).alias("entries"),
            F.collect_list(F.when(F.col("rest") >= threshold * total, bucket)).alias(
                "buckets"
            ),
        )
        .filter(F.size("buckets") > 0)
    )


def _find_components(vectors: DataFrame, threshold: float) -> DataFrame:
    """Return ``(node, component)`` for texts transitively connected to one with a smaller id."""
    members = materialize(_bucket_members(vectors), "members")
    classes = connected_components(_find_similar_pairs(members, vectors, threshold))
    batch_size = _FIRST_WAVE
    while True:
        unresolved, metrics = materialize_with_metrics(
            _filter_unresolved_buckets(
                members.filter("NOT is_due"), classes, batch_size
            ),
            "members",
            most=F.max("outsiders"),
        )
        release(members)
        if metrics["most"]:
            classes = connected_components(
                _find_similar_pairs(unresolved, vectors, threshold).union(classes)
            )
        if (metrics["most"] or 0) <= batch_size:
            return classes
        members, batch_size = unresolved, batch_size * 16


def _bucket_members(vectors: DataFrame) -> DataFrame:
    """Return bucket members whose weight bounds allow a match. ``is_due`` flags each pivot."""
    members = vectors.select("node", "total", F.inline("buckets"))
    bucket_stats = (
        members.groupBy("bucket")
        .agg(
            F.count("*").alias("texts"),
            F.min("total").alias("least_total"),
            F.max("reach").alias("most_reach"),
            F.max(F.struct(F.col("reach") / F.col("total"), "node"))["node"].alias(
                "pivot"
            ),
        )
        .filter("texts > 1")
    )
    return (
        salted_join(members, bucket_stats, "bucket", "node", "inner")
        .filter("least_total <= reach AND total <= most_reach")
        .selectExpr(
            "bucket", "texts", "node", "total", "reach", "node = pivot AS is_due"
        )
        .withColumn("class_id", F.col("node"))
    )


def _filter_unresolved_buckets(
    members: DataFrame, classes: DataFrame, batch_size: int
) -> DataFrame:
    """Return the members of buckets that still contain multiple classes.

    In each bucket, ``is_due`` flags about ``batch_size`` members outside the largest class.
    """
    labelled = with_class_id(members.drop("outsiders"), classes)
    bucket_stats = (
        labelled.groupBy("bucket", "class_id")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(F.struct("count", "class_id"))["class_id"].alias("largest"),
            (F.sum("count") - F.max("count")).alias("outsiders"),
        )
        .filter("outsiders > 0")
    )
    sample_rank = (F.xxhash64("node", F.lit(batch_size)) / 2.0**64 + 0.5) * F.col(
        "outsiders"
    )
    return (
        salted_join(labelled, bucket_stats, "bucket", "node", "inner")
        .withColumn(
            "is_due",
            (F.col("class_id") != F.col("largest")) & (sample_rank <= batch_size),
        )
        .drop("largest")
    )


def _find_similar_pairs(
    members: DataFrame, vectors: DataFrame, threshold: float
) -> DataFrame:
    """Return ``(source, target)`` edges from ``is_due`` members to similar texts in other classes.

    Only texts that share a bucket are compared. Targets are hashed into blocks so that a source's
    shingles are shuffled once per block instead of once per pair.
    """
    num_slices = F.ceil(F.col("texts") / _SLICE_TEXTS)
    probes = members.filter("is_due").withColumn(
        "slice", F.explode(F.sequence(F.lit(0), num_slices - 1))
    )
    salted_members = members.withColumn("slice", F.pmod(F.xxhash64("node"), num_slices))
    pairs, metrics = materialize_with_metrics(
        probes.alias("a")
        .join(salted_members.alias("b"), ["bucket", "slice"])
        .filter(
            "a.class_id != b.class_id AND a.total <= b.reach AND b.total <= a.reach"
        )
        .filter("NOT b.is_due OR a.node < b.node")
        .selectExpr("a.node AS source", "b.node AS target")
        .distinct(),
        "pairs",
        targets=F.count_distinct("target"),
    )
    num_blocks = math.ceil(metrics["targets"] / _BLOCK_TEXTS) or 1
    pairs = pairs.withColumn("block", F.pmod(F.xxhash64("target"), F.lit(num_blocks)))
    sources = pairs.groupBy("block", F.col("source").alias("node")).agg(
        F.collect_list("target").alias("targets")
    )
    targets = pairs.select("block", F.col("target").alias("node")).distinct()

    # Force a sort-merge join: duplicates compress so well that Spark would broadcast the shingles.
    pair_vectors = bitmap_semi_join(
        vectors, sources.drop("targets").union(targets), "node"
    ).hint("merge")
    is_candidate_pair = F.array_contains("a.targets", F.col("b.node"))
    return (
        sources.join(pair_vectors, "node")
        .alias("a")
        .join(targets.join(pair_vectors, "node").hint("merge").alias("b"), "block")
        .filter(F.when(is_candidate_pair, _is_similar(threshold)).otherwise(False))
        .selectExpr("a.node AS source", "b.node AS target")
    )


def _is_similar(threshold: float) -> Column:
    """Check whether vectors ``a`` and ``b`` meet the threshold, using a cheap upper bound first."""
    required_overlap = (
        (F.col("a.total") + F.col("b.total")) * threshold / (1 + threshold)
    )
    num_missing = F.size(F.array_except("a.entries.key", "b.entries.key"))
    upper_bound = F.col("a.shared") - num_missing * F.col("a.lightest")

    def compute_overlap(merged: Column) -> Column:
        # After sorting, a shared shingle has two adjacent entries, with the smaller weight first.
        def get_overlap_weight(entry: Column, index: Column) -> Column:
            is_shared = F.get(merged, index + 1)["key"] == entry["key"]
            return F.when(is_shared, entry["weight"]).otherwise(0.0)

        return F.aggregate(
            F.transform(merged, get_overlap_weight), F.lit(0.0), lambda acc, x: acc + x
        )

    overlap = bind_once(
        F.sort_array(F.concat("a.entries", "b.entries")), compute_overlap
    )
    return F.when(
        upper_bound >= required_overlap, overlap >= required_overlap
    ).otherwise(False)
