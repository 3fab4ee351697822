"""Find exact duplicates by progressive refinement: length, then prefix hash, then full hash.

Each stage processes only the documents that are still duplicate candidates. The first two use a
small fingerprint per document, and only the remaining candidates are re-read for a full hash.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slowspot.llm.corpus import ROW_KEY, collapse_whitespace, texts
from slowspot.operators.grouping import bitmap_semi_join, salted_join
from slowspot.scratch import materialize, release


def group_exact_duplicates(docs: DataFrame, prefix_chars: int = 256) -> DataFrame:
    """Return ``(doc_id, text_key, keep_id, group_size, kept)`` for every row.

    Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to one
    space. Null and empty texts are equal. The lowest ``doc_id`` in each group is kept. Every copy
    of a repeated row counts towards ``group_size`` and gets the same result.

    Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    normalized = texts(docs).withColumn("text", collapse_whitespace(F.col("text")))
    length = F.octet_length("text")
    fingerprints = materialize(
        normalized.select(
            *ROW_KEY,
            length.alias("length"),
            F.xxhash64(length, F.substring("text", 1, prefix_chars)).alias("prefix"),
        ),
        "outlines",
    )
    same_length = materialize(
        _filter_duplicate_keys(fingerprints, "length"), "same-length"
    )
    same_prefix = materialize(
        _filter_duplicate_keys(same_length, "prefix").select("doc_id"), "same-prefix"
    )

    # The bitmap filter avoids shuffling text. A false positive just forms a group of its own.
    candidates = bitmap_semi_join(texts(docs), same_prefix, "doc_id")
    digest = F.unhex(content_digest(F.col("text"))).alias("digest")
    digests = materialize(candidates.select(*ROW_KEY, digest), "digests")
    release(same_length, same_prefix)

    groups = digests.groupBy("digest").agg(
        F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    members = salted_join(digests, groups, "digest", "doc_id").drop("digest").distinct()
    keep_id = F.coalesce("keep_id", "doc_id")
    return fingerprints.join(members, ROW_KEY, "left").select(
        *ROW_KEY,
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (keep_id == F.col("doc_id")).alias("kept"),
    )


def content_digest(text: Column) -> Column:
    """Return the SHA-256 hex digest of the whitespace-normalized text."""
    return F.sha2(collapse_whitespace(text), 256)


def _filter_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose ``key`` value occurs more than once."""
    duplicate_keys = df.groupBy(key).count().filter("count > 1").select(key)
    return salted_join(df, duplicate_keys, key, "doc_id", "inner")
