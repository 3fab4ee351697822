"""Aggregate findings by issue category.

Each element of a result's ``issue_categories`` counts as one occurrence. Categories are matched
exactly, and null is treated as a separate category. Stored results have no per-issue severity, so a
category's mean severity is the mean of its *notebook* scores, weighted by occurrence count.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slowspot import schemas
from slowspot.functions.paths import folder_of
from slowspot.functions.severity import band
from slowspot.operators.grouping import top_per_group
from slowspot.vocabulary import OTHER

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_BITS = 14


def category_occurrences(results: DataFrame) -> DataFrame:
    """Return one row per stored finding. Clean notebooks and failed analyses produce no rows."""
    return results.select(
        "*", F.posexplode("issue_categories").alias("index", "issue_category")
    ).select(
        "notebook_id",
        (F.col("index") + 1).alias("issue_no"),
        "notebook_path",
        "issue_category",
        "severity_score",
    )


def pattern_totals(results: DataFrame) -> DataFrame:
    """Return ``pattern_name, occurrences, severity_total``, additive across disjoint inputs."""
    return (
        _explode_categories(results).groupBy("pattern_name").agg(*_total_aggregates())
    )


def pattern_notebooks(results: DataFrame) -> DataFrame:
    """Return the totals and maximum ``severity_score`` per pattern and notebook path."""
    return (
        _explode_categories(results)
        .groupBy("pattern_name", "notebook_path")
        .agg(*_total_aggregates(), F.max("severity_score").alias("severity_score"))
    )


def pattern_rollup(notebook_totals: DataFrame) -> DataFrame:
    """Sum :func:`pattern_notebooks` per pattern and collect all ``affected_notebooks``, sorted."""
    return notebook_totals.groupBy("pattern_name").agg(
        F.sum("occurrences").alias("occurrences"),
        F.sum("severity_total").alias("severity_total"),
        F.sort_array(F.collect_list("notebook_path")).alias("affected_notebooks"),
    )


def with_guidance(totals: DataFrame, guidance: DataFrame) -> DataFrame:
    """Add ``occurrence_count``, ``avg_severity`` and ``fix_guidance`` (falling back to OTHER's)."""
    fallback = (
        guidance.filter(F.col("pattern_name") == OTHER).select("fix_guidance").scalar()
    )
    return totals.join(guidance, "pattern_name", "left").withColumns(
        {
            "occurrence_count": F.col("occurrences").cast("int"),
            "avg_severity": _mean_severity(2),
            "fix_guidance": F.coalesce("fix_guidance", fallback),
        }
    )


def build_patterns(
    rollup: DataFrame, guidance: DataFrame, run_time: datetime
) -> DataFrame:
    """Build rows for the patterns table."""
    enriched = with_guidance(rollup, guidance).withColumn("updated_at", F.lit(run_time))
    return enriched.select(*schemas.PATTERNS.names)


def category_counts(totals: DataFrame) -> DataFrame:
    """Return the issue count and mean severity per category, most frequent first."""
    return totals.select(
        F.col("pattern_name").alias("issue_category"),
        F.col("occurrences").alias("count"),
        _mean_severity(1).alias("avg_severity"),
    ).orderBy(F.desc("count"), "issue_category")


def pattern_summary(rollup: DataFrame) -> DataFrame:
    """Return each category with its affected notebooks, most frequent first."""
    return rollup.select(
        F.col("pattern_name").alias("issue_category"),
        "occurrences",
        _mean_severity(1).alias("avg_severity"),
        "affected_notebooks",
    ).orderBy(F.desc("occurrences"), "issue_category")


def priority_matrix(patterns: DataFrame, *extra_columns: str) -> DataFrame:
    """Rate each pattern HIGH, MEDIUM or LOW by its rounded mean severity, most severe first."""
    return patterns.select(
        "pattern_name",
        "occurrence_count",
        *extra_columns,
        "avg_severity",
        F.upper(band(F.col("avg_severity"))).alias("priority"),
        "fix_guidance",
    ).orderBy(F.desc("avg_severity"), "pattern_name")


def guidance_report(patterns: DataFrame) -> DataFrame:
    """Return the fix guidance for each pattern, most frequent first."""
    return patterns.select(
        "pattern_name", "occurrence_count", "avg_severity", "fix_guidance"
    ).orderBy(F.desc("occurrence_count"), "pattern_name")


def with_notebook_counts(
    patterns: DataFrame, results: DataFrame, output_column: str
) -> DataFrame:
    """Add the exact count of distinct notebook paths per pattern as ``output_column``."""
    counts = (
        _explode_categories(results)
        .groupBy(F.col("pattern_name").alias("counted"))
        .agg(F.count_distinct("notebook_path").alias(output_column))
    )
    return patterns.join(
        counts, F.col("pattern_name").eqNullSafe(F.col("counted"))
    ).drop("counted")


def top_notebooks_per_pattern(results: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top ``limit`` notebooks per pattern, ranked by severity, then by occurrences."""
    order = [F.desc("severity_score"), F.desc("occurrences"), F.asc("notebook_path")]
    top_notebooks = top_per_group(
        pattern_notebooks(results),
        "pattern_name",
        order,
        limit,
        spread_by="notebook_path",
    ).select("pattern_name", "place", "notebook_path", "severity_score", "occurrences")
    return with_notebook_counts(top_notebooks, results, "affected_count")


def estimate_affected_counts(results: DataFrame) -> DataFrame:
    """Estimate distinct notebooks and folders per pattern with fixed-size HyperLogLog sketches."""

    def estimate_distinct(column: Column) -> Column:
        # Hash the value first because the sketch ignores empty strings.
        return F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64(column), _SKETCH_BITS))

    path = F.col("notebook_path")
    return (
        _explode_categories(results)
        .groupBy("pattern_name")
        .agg(
            F.count("*").alias("occurrences"),
            estimate_distinct(path).alias("approx_notebooks"),
            estimate_distinct(folder_of(path)).alias("approx_folders"),
        )
    )


def category_pairs(results: DataFrame) -> DataFrame:
    """Return the co-occurrence count and lift for each pair of categories that share a result.

    Results are pre-aggregated by distinct category set. Pairs are generated within those few
    sets, which avoids a self-join of the results.
    """
    categories = F.sort_array(F.array_distinct(F.array_compact("issue_categories")))
    exploded = (
        results.groupBy(categories.alias("categories"))
        .agg(F.count("*").alias("results"))
        .select("*", F.posexplode("categories").alias("index", "category_a"))
    )
    remaining_categories = F.slice(
        "categories", F.col("index") + 2, F.size("categories")
    )
    category_totals = exploded.groupBy("category_a").agg(
        F.sum("results").alias("with_a")
    )
    total_results = results.agg(F.count("*").cast("double")).scalar()
    lift = (
        F.col("together")
        * total_results
        / (F.col("with_a").cast("double") * F.col("with_b"))
    )
    return (
        exploded.select(
            "category_a", F.explode(remaining_categories).alias("category_b"), "results"
        )
        .groupBy("category_a", "category_b")
        .agg(F.sum("results").alias("together"))
        .join(category_totals, "category_a")
        .join(category_totals.toDF("category_b", "with_b"), "category_b")
        .select(
            "category_a",
            "category_b",
            "together",
            "with_a",
            "with_b",
            lift.alias("lift"),
        )
    )


def _explode_categories(results: DataFrame) -> DataFrame:
    return results.withColumn("pattern_name", F.explode("issue_categories"))


def _total_aggregates() -> list[Column]:
    return [
        F.count("*").alias("occurrences"),
        F.sum("severity_score").alias("severity_total"),
    ]


def _mean_severity(decimals: int) -> Column:
    return F.round(F.try_divide("severity_total", "occurrences"), decimals)
