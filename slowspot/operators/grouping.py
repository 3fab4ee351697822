"""Aggregations, joins and window operations that stay parallel under key skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slowspot import schemas
from slowspot.scratch import materialize

_MIN_SALTS = 64

# A bitmap of 2^27 bits, stored as at most two million rows of one 64-bit word each.
_BITMAP_WORDS = 2**21


def latest_per_key(
    df: DataFrame, key: str | Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order_by`` values for each key.

    Partial aggregation reduces each key to one row per input split before the shuffle.
    """
    keys = [key] if isinstance(key, str) else key
    value_cols = [name for name in df.columns if name not in keys]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("latest")
    return df.groupBy(*keys).agg(latest).select(*keys, "latest.*").select(*df.columns)


def join_prepartitioned(
    df: DataFrame, texts: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``texts``, an aggregate on ``key`` that holds full sources or replies.

    The aggregation leaves ``texts`` partitioned and sorted by the join key, so a sort-merge join
    shuffles only ``df``. Without the hint, Spark might broadcast ``texts`` based on its compressed
    size.
    """
    return df.join(texts.hint("merge"), key, how)


def bitmap_semi_join(df: DataFrame, keys_df: DataFrame, key: str | Column) -> DataFrame:
    """Return rows whose ``key`` is in ``keys_df``, plus false positives, without shuffling ``df``.

    The keys are hashed into a fixed-size bitmap, which is broadcast. The false positive rate rises
    as the bitmap fills up, to about 1% with a million keys.
    """
    return _bitmap_join(df, keys_df, key, "left_semi")


def bitmap_anti_join(df: DataFrame, keys_df: DataFrame, key: str | Column) -> DataFrame:
    """Return the rows that :func:`bitmap_semi_join` filters out."""
    return _bitmap_join(df, keys_df, key, "left_anti")


def current_notebooks(inventory: DataFrame, *columns: str | Column) -> DataFrame:
    """Return the path, ID, timestamp and ``columns`` of the latest inventory row per path."""
    projected = inventory.select("notebook_path", *schemas.INVENTORY_ORDER, *columns)
    return latest_per_key(projected, "notebook_path", schemas.INVENTORY_ORDER)


def current_results(results: DataFrame, *columns: str | Column) -> DataFrame:
    """Return the path, ID, timestamp and ``columns`` of the latest result per path."""
    projected = results.select("notebook_path", *schemas.RESULTS_ORDER, *columns)
    return latest_per_key(projected, "notebook_path", schemas.RESULTS_ORDER)


def top_per_group(
    df: DataFrame, key: str, order_by: Sequence[Column], limit: int, spread_by: str
) -> DataFrame:
    """Return the top ``limit`` rows per group, ranked from 1 in a ``place`` column.

    Groups are first salted by ``spread_by``, so only each bucket's top rows are ranked together.
    """

    def take_top(candidates: DataFrame, *keys: str) -> DataFrame:
        row_num = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return candidates.withColumn("place", row_num).filter(F.col("place") <= limit)

    return take_top(take_top(_with_salt(df, spread_by), key, "salt").drop("salt"), key)


def salted_join(
    df: DataFrame, facts: DataFrame, key: str, spread_by: str, how: str = "left"
) -> DataFrame:
    """Join ``facts``, which has one row per key, to ``df``, which may have hot keys.

    Adaptive execution cannot split a skewed join whose other side is an aggregate on the same key.
    Instead, ``df`` is salted by ``spread_by``, and each row of ``facts`` is replicated only to the
    salt buckets that need it. The key columns of ``df`` are read twice, so pass a plain scan.
    """
    salted = _with_salt(df, spread_by)
    salted_facts = salted.select(key, "salt").distinct().join(facts, key)
    return salted.join(salted_facts, [key, "salt"], how).drop("salt")


def with_previous_value(
    df: DataFrame, key: str, order_by: Sequence[str], value: str, output_col: str
) -> DataFrame:
    """Add ``output_col``: the lag of the non-null ``value`` per key, or null for a key's first row.

    Rows are range-partitioned to split long histories evenly. The lag is computed within each
    partition, and a partition's first row takes the key's last value from the previous partition.
    """
    partitioned = materialize(
        df.repartitionByRange(key, *order_by).withColumn(
            "range_no", F.spark_partition_id()
        ),
        "ranges",
    )
    boundary_values = (
        partitioned.groupBy(key, "range_no")
        .agg(F.max_by(value, F.struct(*order_by)).alias(output_col))
        .withColumn(
            output_col,
            F.lag(output_col).over(Window.partitionBy(key).orderBy("range_no")),
        )
        .filter(F.col(output_col).isNotNull())
    )
    local_lag = F.lag(value).over(
        Window.partitionBy(key, "range_no").orderBy(*order_by)
    )
    return (
        partitioned.join(boundary_values, [key, "range_no"], "left")
        .withColumn(output_col, F.coalesce(local_lag, F.col(output_col)))
        .drop("range_no")
    )


def with_running_total(
    df: DataFrame, order_by: Sequence[Column], value: str, output_col: str
) -> DataFrame:
    """Add ``output_col``: the inclusive cumulative sum of ``value`` over a total ordering.

    Rows are summed within evenly sized range partitions, so only the partition totals go through
    a single task.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("range_no", F.spark_partition_id()),
        "ranges",
    )
    cumulative_total = F.sum("total").over(Window.orderBy("range_no"))
    offsets = (
        partitioned.groupBy("range_no")
        .agg(F.sum(value).alias("total"))
        .select("range_no", (cumulative_total - F.col("total")).alias(output_col))
    )
    local_sum = F.sum(value).over(Window.partitionBy("range_no").orderBy(*order_by))
    summed = partitioned.join(offsets, "range_no").withColumn(
        output_col, F.col(output_col) + local_sum
    )
    return summed.drop("range_no")


def _bitmap_join(
    df: DataFrame, keys_df: DataFrame, key: str | Column, how: str
) -> DataFrame:
    hashed = F.xxhash64(key)
    word = F.pmod(F.shiftright(hashed, 6), F.lit(_BITMAP_WORDS))
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(hashed, F.lit(64)).cast("int")
    )
    bitmap = keys_df.groupBy(word.alias("bitmap_word")).agg(
        F.bit_or(bit).alias("bitmap_bits")
    )
    is_set = (bitmap["bitmap_word"] == word) & (
        bitmap["bitmap_bits"].bitwiseAND(bit) != 0
    )
    return df.join(F.broadcast(bitmap), is_set, how)


def _with_salt(df: DataFrame, spread_by: str) -> DataFrame:
    """Add a deterministic ``salt`` column, so that a retried task computes the same values."""
    num_salts = max(_MIN_SALTS, df.sparkSession.sparkContext.defaultParallelism)
    return df.withColumn("salt", F.pmod(F.xxhash64(spread_by), F.lit(num_salts)))
