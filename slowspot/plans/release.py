"""Release rewrites that pass validation as importable notebooks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slowspot.operators import rewrites
from slowspot.plans.analyze import all_rules
from slowspot.plans.runs import JobRun, count_values, store_reports, run_concurrently
from slowspot.scratch import materialize, scope
from slowspot.sources.catalog import AuditTables

RELEASED_NOTEBOOKS_TABLE = "released_notebooks"
REJECTED_REWRITES_TABLE = "rejected_rewrites"

HEADER_LINE = "# Exported notebook source"


def release_rewrites(
    tables: AuditTables,
    results: DataFrame,
    inventory: DataFrame,
    table_meta: DataFrame,
    custom_rules: DataFrame | None = None,
    header_line: str = HEADER_LINE,
) -> JobRun:
    """Write the released notebooks and quarantine rejected rewrites with their code and reason.

    A rewrite is rejected if it is a no-op, is not plain Python, changes the table, file or notebook
    dependencies, or has more findings than the original in any category. Rewrites are never run.
    """
    is_released = F.col("decision") == rewrites.RELEASED
    content = rewrites.encode_notebook_export(
        F.col("optimized_code"), header_line
    ).alias("content_b64")
    rules = all_rules(custom_rules)
    with scope():
        decisions = materialize(
            rewrites.release_decisions(results, inventory, rules, table_meta),
            "decisions",
        )
        notebooks = decisions.filter(is_released).select("notebook_path", content)
        released, rejected, counts = run_concurrently(
            tables.spark,
            lambda: tables.overwrite(RELEASED_NOTEBOOKS_TABLE, notebooks),
            lambda: tables.overwrite(
                REJECTED_REWRITES_TABLE, decisions.filter(~is_released)
            ),
            lambda: count_values(decisions, "decision", rewrites.DECISIONS),
        )
    outcomes = released.select(
        "notebook_path", F.lit(rewrites.RELEASED).alias("decision"), "content_b64"
    ).unionByName(rejected.drop("optimized_code"), allowMissingColumns=True)
    return store_reports(tables, "release", JobRun(outcomes, counts=counts))
