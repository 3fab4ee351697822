"""Usage and failure reports built from the model call log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slowspot.functions.clock import utc_day, utc_hour
from slowspot.functions.paths import folder_of
from slowspot.operators.replies import deduplicate_calls, latest_calls

# The finish reason of a reply that hit the token limit.
TRUNCATED_FINISH_REASON = "length"


def usage_by_folder(replies: DataFrame) -> DataFrame:
    """Aggregate calls and tokens per folder and UTC day, including retries and failures."""
    is_metered = (
        F.col("prompt_tokens").isNotNull() & F.col("completion_tokens").isNotNull()
    )
    return (
        deduplicate_calls(replies)
        .groupBy(
            folder_of(F.col("notebook_path")).alias("folder"),
            utc_day(F.col("replied_at")).alias("call_day"),
        )
        .agg(
            F.count("*").alias("calls"),
            F.count("error").alias("failed_calls"),
            F.count_distinct("notebook_path").alias("notebooks"),
            _sum_or_zero("prompt_tokens").alias("prompt_tokens"),
            _sum_or_zero("completion_tokens").alias("completion_tokens"),
            F.count_if(F.col("error").isNull() & ~is_metered).alias("unmetered_calls"),
        )
    )


def hourly_health(calls: DataFrame) -> DataFrame:
    """Aggregate errors, truncated replies, tokens and latency per UTC hour. Supports streaming."""
    return calls.groupBy(utc_hour(F.col("replied_at")).alias("hour_start")).agg(
        F.count("*").alias("calls"),
        F.count("error").alias("failed_calls"),
        F.count_if(F.col("finish_reason") == TRUNCATED_FINISH_REASON).alias(
            "cut_off_calls"
        ),
        (_sum_or_zero("prompt_tokens") + _sum_or_zero("completion_tokens")).alias(
            "total_tokens"
        ),
        F.avg("latency_ms").alias("avg_latency_ms"),
        F.max("latency_ms").alias("max_latency_ms"),
    )


def failures_by_size(inventory: DataFrame, replies: DataFrame) -> DataFrame:
    """Count notebooks by the outcome of their latest call, in power-of-two size buckets."""
    outcome = (
        F.when(F.col("error").isNotNull(), "errored")
        .when(F.col("finish_reason") == TRUNCATED_FINISH_REASON, "cut_off")
        .otherwise("answered")
    )
    size = F.col("size_bytes")
    # Use the bit length to avoid the rounding errors of a floating-point logarithm.
    bucket = (
        F.when(size >= 1, F.pow(2.0, F.length(F.bin(size)) - 1))
        .otherwise(0)
        .cast("long")
    )
    return (
        inventory.join(
            latest_calls(replies, outcome.alias("ending")), "notebook_id", "left"
        )
        .fillna("not_called", ["ending"])
        .groupBy(bucket.alias("size_from"))
        .agg(
            F.count("*").alias("notebooks"),
            *(
                F.count_if(F.col("ending") == name).alias(name)
                for name in ("not_called", "errored", "cut_off", "answered")
            ),
        )
    )


def _sum_or_zero(column: str) -> Column:
    return F.coalesce(F.sum(column), F.lit(0))
