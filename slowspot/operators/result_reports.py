"""Reports on analysis results. Unless noted, failed analyses are included with a score of 0."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slowspot.functions.columns import has_text
from slowspot.functions.paths import enclosing_folders
from slowspot.functions.severity import analysis_failed, band, band_counts
from slowspot.operators.grouping import top_per_group
from slowspot.vocabulary import HIGH_SEVERITY_THRESHOLD

_FINDING_COLUMNS = (
    "notebook_path",
    "severity_score",
    "estimated_impact",
    "issue_categories",
    "reasoning",
)


def severity_summary(results: DataFrame) -> DataFrame:
    """Return a single row with notebook counts per severity band and the mean score."""
    score = F.col("severity_score")
    return results.agg(
        F.count("*").alias("total_notebooks"),
        *band_counts(score),
        F.round(F.avg(score), 1).alias("avg_severity"),
    )


def folder_rollup(results: DataFrame) -> DataFrame:
    """Return the severity summary and issue count for each folder, including its subfolders."""
    score = F.col("severity_score")
    return (
        results.select(
            "notebook_path", score, F.size("issue_categories").alias("issues")
        )
        .withColumn("folder", F.explode(enclosing_folders(F.col("notebook_path"))))
        .groupBy("folder")
        .agg(
            F.count("*").alias("total_notebooks"),
            *band_counts(score),
            F.sum("issues").alias("issue_count"),
            F.round(F.avg(score), 1).alias("avg_severity"),
        )
    )


def analyzed_paths(results: DataFrame) -> DataFrame:
    """Return the distinct notebook paths that have a result."""
    return results.select("notebook_path").distinct()


def ranked_results(results: DataFrame) -> DataFrame:
    """Return all results with their model and analysis timestamp, most severe first."""
    return _sort_by_severity(
        results.select(*_FINDING_COLUMNS, "model_used", "analyzed_at")
    )


def filter_high_priority(
    results: DataFrame, threshold: int = HIGH_SEVERITY_THRESHOLD
) -> DataFrame:
    """Return results with a score of at least ``threshold``, most severe first."""
    return _sort_by_severity(
        results.filter(F.col("severity_score") >= threshold).select(*_FINDING_COLUMNS)
    )


def impact_by_severity(results: DataFrame) -> DataFrame:
    """Return the impact distribution per severity band, with separate failed and clean bands."""
    severity_band = (
        F.when(analysis_failed(), "failed")
        .when(F.size("issue_categories") == 0, "clean")
        .otherwise(band(F.col("severity_score")))
    )
    impact_counts = results.groupBy(
        severity_band.alias("severity_band"), "estimated_impact"
    ).agg(F.count("*").alias("notebooks"))
    # Impacts are free text, so a band may have too many distinct values for one window partition.
    band_sizes = impact_counts.groupBy("severity_band").agg(
        F.sum("notebooks").alias("band_size")
    )
    return (
        impact_counts.join(band_sizes, "severity_band")
        .withColumn("band_share", F.col("notebooks") / F.col("band_size"))
        .drop("band_size")
    )


def review_sample(
    results: DataFrame, samples_per_band: int = 50, seed: int = 0
) -> DataFrame:
    """Sample results that have optimized code, uniformly within each severity band.

    Rows are ranked by a seeded hash of their ID, so the sample is deterministic regardless of
    input order or task retries.
    """
    candidates = results.filter(has_text(F.col("optimized_code"))).select(
        band(F.col("severity_score")).alias("severity_band"),
        "notebook_id",
        "notebook_path",
        "severity_score",
    )
    order = [F.xxhash64(F.lit(seed), "notebook_id"), F.col("notebook_id")]
    band_sizes = candidates.groupBy("severity_band").agg(
        F.count("*").alias("band_size")
    )
    return (
        top_per_group(
            candidates,
            "severity_band",
            order,
            samples_per_band,
            spread_by="notebook_id",
        )
        .join(band_sizes, "severity_band")
        .select(
            "severity_band",
            F.col("place").alias("draw_no"),
            "band_size",
            "notebook_id",
            "notebook_path",
            "severity_score",
        )
    )


def _sort_by_severity(results: DataFrame) -> DataFrame:
    # Scores have low cardinality. Adding the path to the sort key avoids skewed range partitions.
    return results.orderBy(F.desc("severity_score"), "notebook_path")
