"""Compare analysis results between two runs, or between the rules and a model.

Inputs for the later run and the model contain scores, categories and a ``failed`` column.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slowspot.functions.severity import analysis_failed
from slowspot.operators.grouping import current_results
from slowspot.scratch import materialize_with_metrics


def severity_changes(old_results: DataFrame, new_results: DataFrame) -> DataFrame:
    """Return paths whose score or category set changed. ``new_results`` has one row per path."""
    return (
        _join_runs(old_results, new_results)
        .filter(
            (F.col("old_score") != F.col("new_score")) | (F.col("old") != F.col("new"))
        )
        .select(
            "notebook_path",
            "old_score",
            "new_score",
            F.array_except("new", "old").alias("introduced"),
            F.array_except("old", "new").alias("resolved"),
        )
    )


def pattern_trend(old_results: DataFrame, new_results: DataFrame) -> DataFrame:
    """Count the paths where each category was resolved, persisted or was introduced."""
    in_old, in_new = (
        F.array_contains(side, F.col("pattern_name")) for side in ("old", "new")
    )
    return (
        _join_runs(old_results, new_results)
        .withColumn("pattern_name", F.explode(F.array_union("old", "new")))
        .groupBy("pattern_name")
        .agg(
            F.count_if(~in_new).alias("resolved"),
            F.count_if(in_old & in_new).alias("persisting"),
            F.count_if(~in_old).alias("introduced"),
        )
        .withColumn("net_change", F.col("introduced") - F.col("resolved"))
    )


def agreement(
    rule_results: DataFrame, model_results: DataFrame, guidance: DataFrame
) -> DataFrame:
    """Count notebooks flagged by the rules, the model, both or neither, per known category.

    Notebooks whose model analysis failed are excluded.
    """
    rule_categories = rule_results.select("notebook_id", _category_set().alias("rules"))
    model_categories = model_results.filter(~F.col("failed")).select(
        "notebook_id", _category_set().alias("model")
    )
    combinations, metrics = materialize_with_metrics(
        rule_categories.join(model_categories, "notebook_id")
        .groupBy("rules", "model")
        .count(),
        "agreement",
        notebooks=F.sum("count"),
    )
    in_rules, in_model = (
        F.array_contains(c, F.col("pattern_name")) for c in ("rules", "model")
    )
    cases = {
        "both_found": in_rules & in_model,
        "rules_only": ~in_model,
        "model_only": ~in_rules,
    }
    counts = (
        combinations.withColumn(
            "pattern_name", F.explode(F.array_union("rules", "model"))
        )
        .groupBy("pattern_name")
        .agg(
            *(
                F.sum(F.when(cond, F.col("count"))).alias(name)
                for name, cond in cases.items()
            )
        )
    )
    union_count = F.col("both_found") + F.col("rules_only") + F.col("model_only")
    return (
        guidance.select("pattern_name")
        .join(counts, "pattern_name", "left")
        .fillna(0)
        .withColumn("neither", (metrics["notebooks"] or 0) - union_count)
        .withColumn("agreement", F.try_divide("both_found", union_count))
    )


def _category_set() -> Column:
    return F.sort_array(F.array_distinct(F.array_compact("issue_categories")))


def _join_runs(old_results: DataFrame, new_results: DataFrame) -> DataFrame:
    """Join the scores and category sets of paths that both runs analysed successfully."""
    old = current_results(
        old_results,
        F.col("severity_score").alias("old_score"),
        _category_set().alias("old"),
        analysis_failed().alias("failed"),
    )
    new = new_results.filter(~F.col("failed")).select(
        "notebook_path",
        F.col("severity_score").alias("new_score"),
        _category_set().alias("new"),
    )
    return old.filter(~F.col("failed")).join(new, "notebook_path")
