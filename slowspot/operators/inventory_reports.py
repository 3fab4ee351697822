"""Reports on the notebook inventory. None of them read notebook source code."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slowspot import schemas
from slowspot.functions.severity import analysis_failed
from slowspot.operators.discovery import list_notebooks

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def inventory_summary(inventory: DataFrame) -> DataFrame:
    """Return the notebook count, total size and mean size."""
    return inventory.agg(
        F.count("*").alias("total_notebooks"),
        F.sum("size_bytes").alias("total_bytes"),
        F.round(F.sum("size_bytes") / 2**20, 2).alias("total_mb"),
        F.round(F.avg("size_bytes") / 2**10, 2).alias("avg_kb"),
    )


def largest_notebooks(inventory: DataFrame, limit: int = 20) -> DataFrame:
    """Return the largest notebooks, breaking ties by ascending path."""
    return (
        inventory.orderBy(F.desc("size_bytes"), "notebook_path", "notebook_id")
        .limit(limit)
        .select("notebook_path", "language", "size_bytes")
    )


def size_quantiles(inventory: DataFrame) -> DataFrame:
    """Return approximate size quantiles per language, plus an overall row with a null language."""
    quantiles = F.percentile_approx(
        "size_bytes", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return inventory.rollup("language").agg(
        F.count("*").alias("notebooks"),
        F.max("size_bytes").alias("max_size"),
        *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
    )


def audit_coverage(
    objects: DataFrame, inventory: DataFrame, results: DataFrame
) -> DataFrame:
    """Return the audit status of every notebook path in the workspace, inventory or results.

    The three tables are unioned and aggregated once to avoid two joins.
    """
    outcome = F.struct(*schemas.RESULTS_ORDER, analysis_failed().alias("failed"))
    present = list_notebooks(objects).select(
        "notebook_path", F.lit(True).alias("present")
    )
    extracted = inventory.select("notebook_path", F.lit(True).alias("extracted"))
    analyzed = results.select("notebook_path", outcome.alias("outcome"))
    inventory_rows = F.count("extracted")
    result_rows = F.count("outcome")
    status = (
        F.when(F.count("present") == 0, "removed")
        .when(inventory_rows == 0, "not_extracted")
        .when(result_rows == 0, "not_analyzed")
        .when(F.max("outcome")["failed"], "failed")
        .otherwise("analyzed")
    )
    return (
        present.unionByName(extracted, allowMissingColumns=True)
        .unionByName(analyzed, allowMissingColumns=True)
        .groupBy("notebook_path")
        .agg(
            status.alias("status"),
            inventory_rows.alias("inventory_rows"),
            result_rows.alias("result_rows"),
        )
    )
