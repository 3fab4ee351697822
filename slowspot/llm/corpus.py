"""Corpus table schemas and document helpers shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slowspot.operators.grouping import bitmap_semi_join, bitmap_anti_join
from slowspot.scratch import materialize
from slowspot.session import prepare

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
}

# Join key for matching results to input rows. It includes a hash of the text to distinguish rows
# that share an id.
ROW_KEY = ["doc_id", "text_key"]

# Matches runs of ASCII whitespace, except for a single space.
_IRREGULAR_WHITESPACE = r"[\x09-\x0D\x20](?:[\x09-\x0D\x20]+|(?<!\x20))"


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from a directory using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        f"{str(directory).rstrip('/')}/{name}.parquet"
    )


def drop_null_ids(docs: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id``."""
    prepare(docs.sparkSession)
    return docs.filter(F.col("doc_id").isNotNull())


def texts(docs: DataFrame, *others: Column) -> DataFrame:
    """Select ``(doc_id, text_key, text)`` and ``others``. The text is valid UTF-8 and never null."""
    return drop_null_ids(docs).select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_key"),
        F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text"),
        *others,
    )


def split_affected_docs(
    docs: DataFrame, affected_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the documents whose id may be in ``affected_df``, and the rest, which can skip a join."""
    valid_docs = drop_null_ids(docs)
    doc_id = F.col("doc_id").cast("long")
    return bitmap_semi_join(valid_docs, affected_df, doc_id), bitmap_anti_join(
        valid_docs, affected_df, doc_id
    )


def exclude_docs(docs: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Return the documents whose row key is not in ``rejected_df``, preserving all columns."""
    rejected_keys = materialize(rejected_df.select(*ROW_KEY), "rejected")
    candidate_docs, unaffected_docs = split_affected_docs(docs, rejected_keys)
    keyed_docs = texts(candidate_docs, F.struct("*").alias("row"))
    return (
        keyed_docs.join(rejected_keys, ROW_KEY, "left_anti")
        .select("row.*")
        .union(unaffected_docs)
    )


def hash_sample(df: DataFrame, size: int, *columns: str) -> DataFrame:
    """Sample the ``size`` rows with the smallest hash of ``columns``, which must form a unique key.

    A plain top-k would send ``size`` rows from every partition to one task. Hashes are uniformly
    distributed, so the input is first filtered down to about twice ``size`` rows.
    """
    row_hash = F.xxhash64(*columns)
    fraction = (2 * size + 100) / max(df.count(), 1)
    return df.filter(row_hash / 2.0**64 + 0.5 <= fraction).orderBy(row_hash).limit(size)


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of ASCII whitespace with a single space."""
    return F.regexp_replace(text, _IRREGULAR_WHITESPACE, " ")
