"""Compare suggested rewrites with their original source and validate them without running them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slowspot import schemas
from slowspot.functions.code_checks import count_common_lines, is_python
from slowspot.functions.columns import expand_struct_once, has_text, text_or_default
from slowspot.functions.dependencies import dependencies
from slowspot.functions.notebook_text import non_blank_lines, hash_comments
from slowspot.operators import rules
from slowspot.operators.grouping import (
    current_notebooks,
    current_results,
    join_prepartitioned,
    salted_join,
)
from slowspot.operators.table_facts import attach_table_facts
from slowspot.scratch import materialize
from slowspot.vocabulary import NO_REWRITE

RELEASED = "released"
DECISIONS = ("unchanged", "invalid", "dependencies_changed", "worse", RELEASED)


def compare_code(
    results: DataFrame, inventory: DataFrame, path: str | None = None
) -> DataFrame:
    """Return the findings, original code and rewrite for each path present in both tables.

    If ``path`` is given, only that notebook is returned.
    """
    joined = _join_latest_results_and_sources(
        results, inventory, *schemas.VERDICT_COLUMNS
    )
    if path is not None:
        joined = joined.filter(F.col("notebook_path") == path)
    return joined.select(
        "notebook_path",
        "severity_score",
        "estimated_impact",
        "issue_categories",
        "reasoning",
        F.col("code_content").alias("original_code"),
        text_or_default(F.col("optimized_code"), NO_REWRITE).alias("optimized_code"),
    )


def validate_rewrites(results: DataFrame, inventory: DataFrame) -> DataFrame:
    """Check each rewrite for valid Python syntax, Markdown code fences and added comments.

    The original and the rewrite are both reduced to their comment lines before the join.
    """
    rewrite = F.col("optimized_code")
    validated = results.filter(has_text(rewrite)).select(
        "notebook_id",
        "notebook_path",
        is_python(rewrite).alias("valid_python"),
        _has_code_fence(rewrite).alias("has_fence"),
        hash_comments(rewrite).alias("comments"),
    )
    originals = current_notebooks(
        inventory, F.array_distinct(hash_comments(F.col("code_content"))).alias("known")
    ).select("notebook_path", "known")
    added_count = _count_matching_lines(
        F.col("comments"), F.array_except("comments", "known")
    )
    return salted_join(
        validated, originals, "notebook_path", spread_by="notebook_id"
    ).select(
        "notebook_id",
        "notebook_path",
        "valid_python",
        "has_fence",
        F.when(F.col("known").isNotNull(), added_count)
        .cast("long")
        .alias("added_comments"),
    )


def residual_findings(
    results: DataFrame,
    inventory: DataFrame,
    rule_set: Sequence[rules.Rule],
    table_meta: DataFrame,
) -> DataFrame:
    """Count rule findings before and after the rewrite, per path and category."""
    return _residual_findings(
        _get_current_rewrites(results, inventory), rule_set, table_meta
    )


def line_diff(results: DataFrame, inventory: DataFrame) -> DataFrame:
    """Count the non-blank lines that each rewrite keeps, removes and adds."""
    kept_lines = F.col("kept_lines")
    return (
        _get_current_rewrites(results, inventory)
        .select(
            "notebook_path",
            non_blank_lines(F.col("code_content")).alias("old"),
            non_blank_lines(F.col("optimized_code")).alias("new"),
        )
        .withColumn("kept_lines", count_common_lines(F.col("old"), F.col("new")))
        .select(
            "notebook_path",
            kept_lines,
            (F.size("old") - kept_lines).alias("removed_lines"),
            (F.size("new") - kept_lines).alias("added_lines"),
        )
    )


def dependency_changes(results: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return the tables, files and includes that each rewrite has ``dropped`` or ``added``."""
    return _dependency_changes(_get_current_rewrites(results, inventory))


def release_decisions(
    results: DataFrame,
    inventory: DataFrame,
    rule_set: Sequence[rules.Rule],
    table_meta: DataFrame,
) -> DataFrame:
    """Label each rewrite with the first applicable decision in :data:`DECISIONS`."""
    code_pairs = materialize(_get_current_rewrites(results, inventory), "rewrites")
    original = F.col("code_content")
    rewrite = F.col("optimized_code")
    adds_comments = (
        F.size(F.array_except(hash_comments(rewrite), hash_comments(original))) > 0
    )
    regressions = _residual_findings(code_pairs, rule_set, table_meta).filter(
        "outcome = 'worse'"
    )
    rejection_reasons = (
        _dependency_changes(code_pairs)
        .select("notebook_path", F.lit("dependencies_changed").alias("objection"))
        .union(regressions.select("notebook_path", "outcome"))
        .groupBy("notebook_path")
        .agg(F.min("objection").alias("objection"))
    )
    decision = (
        F.when(rewrite == original, "unchanged")
        .when(~is_python(rewrite) | _has_code_fence(rewrite) | adds_comments, "invalid")
        .otherwise(F.coalesce("objection", F.lit(RELEASED)))
    )
    joined = code_pairs.join(rejection_reasons, "notebook_path", "left")
    return joined.select("notebook_path", "optimized_code", decision.alias("decision"))


def encode_notebook_export(rewrite: Column, header_line: str) -> Column:
    """Base64-encode a rewrite as a notebook, with ``header_line`` replacing any existing header."""
    header_pattern = r"\A\uFEFF?(?:#[^\n]*(?i:notebook source)(?:\r?\n|\z))?"
    text = F.concat(
        F.lit(f"{header_line}\n"), F.regexp_replace(rewrite, header_pattern, "")
    )
    return F.replace(F.base64(text.cast("binary")), F.lit("\r\n"))


def _dependency_changes(code_pairs: DataFrame) -> DataFrame:
    old_deps, new_deps = (
        dependencies(F.col(column_name), F.col("notebook_path")).alias(column_name)
        for column_name in ("code_content", "optimized_code")
    )
    changes = F.create_map(
        F.lit("dropped"),
        F.array_except("code_content", "optimized_code"),
        F.lit("added"),
        F.array_except("optimized_code", "code_content"),
    )
    return (
        code_pairs.select(
            "notebook_path", expand_struct_once(F.struct(old_deps, new_deps))
        )
        .select("notebook_path", F.explode(changes).alias("change", "dependencies"))
        .select("notebook_path", F.inline("dependencies"), "change")
    )


def _has_code_fence(rewrite: Column) -> Column:
    return rewrite.contains("```") & rewrite.rlike(r"(?dm)^[ \t]*+```")


def _residual_findings(
    code_pairs: DataFrame, rule_set: Sequence[rules.Rule], table_meta: DataFrame
) -> DataFrame:
    code_versions = code_pairs.select(
        "notebook_path",
        F.posexplode(F.array("code_content", "optimized_code")).alias(
            "side", "code_content"
        ),
    )
    code_versions, facts = attach_table_facts(
        code_versions, table_meta, key=("notebook_path", "side")
    )
    count_before, count_after = (
        F.sum(F.when(F.col("side") == side, F.col("finding_count")).otherwise(0))
        for side in (0, 1)
    )
    outcome = (
        F.when(count_after == 0, "fixed")
        .when(count_after < count_before, "reduced")
        .when(count_after == count_before, "same")
        .otherwise("worse")
    )
    return (
        code_versions.select(
            "notebook_path",
            "side",
            F.inline(rules.findings(F.col("code_content"), rule_set, facts)),
        )
        .groupBy("notebook_path", "category")
        .agg(
            count_before.alias("findings_before"),
            count_after.alias("findings_after"),
            outcome.alias("outcome"),
        )
    )


def _join_latest_results_and_sources(
    results: DataFrame, inventory: DataFrame, *result_columns: str
) -> DataFrame:
    """Join the latest result to the latest source on path, since IDs change between runs."""
    sources = current_notebooks(inventory, "code_content").select(
        "notebook_path", "code_content"
    )
    latest_results = current_results(results, *result_columns)
    return join_prepartitioned(latest_results, sources, "notebook_path", "inner")


def _get_current_rewrites(results: DataFrame, inventory: DataFrame) -> DataFrame:
    code_pairs = _join_latest_results_and_sources(results, inventory, "optimized_code")
    return code_pairs.filter(has_text(F.col("optimized_code")))


def _count_matching_lines(lines: Column, targets: Column) -> Column:
    """Count the ``lines`` found in ``targets``, including duplicates, without a nested loop."""

    def tag_entries(texts: Column, is_line: bool) -> Column:
        return F.transform(
            texts,
            lambda text: F.struct(text.alias("text"), F.lit(is_line).alias("is_line")),
        )

    def make_state(last_target: Column, count: Column) -> Column:
        return F.struct(last_target.alias("last_wanted"), count.alias("count"))

    def update_state(acc: Column, entry: Column) -> Column:
        is_match = entry["is_line"] & entry["text"].eqNullSafe(acc["last_wanted"])
        last_target = F.when(entry["is_line"], acc["last_wanted"]).otherwise(
            entry["text"]
        )
        return make_state(last_target, acc["count"] + is_match.cast("int"))

    # Each target sorts immediately before its matching lines, so a single pass can count them.
    sorted_entries = F.sort_array(
        F.concat(tag_entries(targets, False), tag_entries(lines, True))
    )
    return F.aggregate(
        sorted_entries, make_state(F.lit(None).cast("string"), F.lit(0)), update_state
    )["count"]
