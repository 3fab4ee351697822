"""Analysis job: analyze the inventory with a model or with rules and write the results table."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slowspot import schemas
from slowspot.functions.notebook_text import HEADER
from slowspot.functions.severity import analysis_failed
from slowspot.operators import result_reports, rules
from slowspot.operators.grouping import salted_join
from slowspot.operators.inference import CallPolicy, Model
from slowspot.operators.prompts import (
    DEFAULT_TEMPLATE,
    PromptTemplate,
    plan_deduplicated_calls,
)
from slowspot.operators.replies import build_results, with_verdicts
from slowspot.plans.ask import run_inference
from slowspot.plans.runs import JobRun, log, store_reports
from slowspot.scratch import materialize
from slowspot.sources.catalog import RESULTS, AuditTables


def analyze_with_model(
    tables: AuditTables,
    inventory: DataFrame,
    model: Model,
    template: PromptTemplate = DEFAULT_TEMPLATE,
    policy: CallPolicy = CallPolicy(),
    max_waves: int | None = None,
    retry_failed: bool = False,
    share_calls: bool = False,
) -> JobRun:
    """Run inference once per notebook and overwrite the results table, even if the output is empty.

    A failed call or invalid response affects only its own row. A run that is interrupted, or stops
    early after ``max_waves`` batches, leaves the results unchanged; rerunning processes only the
    remaining notebooks. With ``share_calls``, calls are deduplicated so that notebooks with the
    same language and source share one response.
    """
    notebooks_to_analyze = inventory
    if share_calls:
        call_plan = materialize(plan_deduplicated_calls(inventory), "calls")
        notebooks_to_analyze = inventory.join(
            call_plan.filter("needs_call"), "notebook_id", "left_semi"
        )
    responses = run_inference(
        tables, notebooks_to_analyze, model, template, policy, max_waves, retry_failed
    )
    if not responses.complete:
        log.warning(
            "The analysis stopped after %d wave(s). Run it again to go on.", max_waves
        )
        return JobRun(tables.read_or_create(RESULTS), written=False)

    verdicts = with_verdicts(responses.saved)
    if share_calls:
        shared_verdicts = verdicts.select(
            F.col("notebook_id").alias("asked_id"), *schemas.VERDICT_COLUMNS
        )
        verdicts = salted_join(
            call_plan, shared_verdicts, "asked_id", spread_by="notebook_id"
        )
    return store_results(tables, verdicts, model.name)


def analyze_with_rules(
    tables: AuditTables,
    inventory: DataFrame,
    table_meta: DataFrame | None = None,
    custom_rules: DataFrame | None = None,
    header: str = HEADER,
) -> JobRun:
    """Apply the built-in and custom rules in a single scan and overwrite the results table.

    The table is overwritten even if the output is empty. Without ``table_meta``, no table is
    treated as small or partitioned. A first line ending in ``header`` stays first in the rewrite.
    """
    if table_meta is None:
        table_meta = tables.spark.createDataFrame([], schemas.TABLE_META)
    verdicts = rules.audit(inventory, all_rules(custom_rules), table_meta, header)
    return store_results(tables, verdicts, rules.MODEL_NAME)


def all_rules(custom_rules: DataFrame | None) -> list[rules.Rule]:
    """Return the built-in rules followed by the valid custom rules."""
    return [*rules.BUILT_IN_RULES, *load_valid_custom_rules(custom_rules)]


def load_valid_custom_rules(custom_rules: DataFrame | None) -> Sequence[rules.Rule]:
    """Return the valid custom rules, or the defaults if None. Warn about each skipped rule."""
    if custom_rules is None:
        return rules.DEFAULT_CUSTOM_RULES
    validated = rules.validate_custom_rules(custom_rules)
    for name, reason in validated.skipped.items():
        log.warning("The custom rule %s is skipped: %s.", name, reason)
    return validated.usable


def store_results(
    tables: AuditTables, verdicts: DataFrame, model_name: str | Column
) -> JobRun:
    """Overwrite the results table with the given verdicts and write the result reports."""
    results = tables.overwrite(
        RESULTS, build_results(verdicts, model_name, datetime.now(UTC))
    )
    reports = {
        "severity_summary": result_reports.severity_summary(results),
        "ranked_results": result_reports.ranked_results(results),
    }
    analyzed, failed = results.agg(F.count("*"), F.count_if(analysis_failed())).first()
    if failed:
        log.warning(
            "%d of %d analyses failed and are stored with a score of 0.",
            failed,
            analyzed,
        )
    counts = {"analyzed": analyzed, "failed": failed}
    return store_reports(
        tables, "analyze", JobRun(results, counts=counts, reports=reports)
    )
