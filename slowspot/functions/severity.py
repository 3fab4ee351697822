"""Severity bands and related aggregate expressions for reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from slowspot.vocabulary import (
    FAILED_IMPACT,
    FAILED_REASONING,
    HIGH_SEVERITY_THRESHOLD,
    MEDIUM_SEVERITY_THRESHOLD,
)


def notebook_score(severities: Column) -> Column:
    """Score a notebook by its highest issue severity, with a minimum of 0 and no upper bound."""
    return F.greatest(F.array_max(severities), F.lit(0))


def band(score: Column) -> Column:
    """Classify a score as ``high``, ``medium`` or ``low``."""
    return (
        F.when(score >= HIGH_SEVERITY_THRESHOLD, "high")
        .when(score >= MEDIUM_SEVERITY_THRESHOLD, "medium")
        .otherwise("low")
    )


def band_counts(score: Column) -> list[Column]:
    """Return aggregates that count rows per band. Like any sum, they are null for empty input."""
    severity_band = band(score)
    return [
        F.sum((severity_band == name).cast("long")).alias(f"{name}_severity")
        for name in ("high", "medium", "low")
    ]


def analysis_failed() -> Column:
    """Check whether a result row represents a failed analysis. Never returns null."""
    return F.col("estimated_impact").eqNullSafe(FAILED_IMPACT) & F.col(
        "reasoning"
    ).eqNullSafe(FAILED_REASONING)
