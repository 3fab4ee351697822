"""Rule-based audit that spends a limited model budget on the highest-severity notebooks first."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slowspot import schemas
from slowspot.functions.severity import analysis_failed
from slowspot.operators import rules
from slowspot.operators.grouping import with_running_total
from slowspot.operators.inference import CallPolicy, Model
from slowspot.operators.prompts import DEFAULT_TEMPLATE, PromptTemplate
from slowspot.operators.replies import with_verdicts
from slowspot.plans.analyze import all_rules, store_results
from slowspot.plans.ask import run_inference
from slowspot.plans.runs import JobRun, store_reports
from slowspot.scratch import materialize, materialize_with_metrics
from slowspot.sources.catalog import AuditTables


def total_cost(inventory: DataFrame) -> int:
    """Return the budget needed to send every notebook to the model."""
    return inventory.agg(F.sum(_notebook_cost())).first()[0] or 0


def audit_within_budget(
    tables: AuditTables,
    inventory: DataFrame,
    model: Model,
    budget: int,
    table_meta: DataFrame,
    custom_rules: DataFrame | None = None,
    template: PromptTemplate = DEFAULT_TEMPLATE,
    policy: CallPolicy = CallPolicy(),
) -> JobRun:
    """Overwrite the results with model verdicts within ``budget`` and rule verdicts for the rest.

    A notebook's cost is its size in bytes. Notebooks are selected by descending rule score, then
    ascending cost, and fall back to the rule verdict if the model fails. The returned table also
    includes each result's ``rule_score``, its ``running_cost`` in that order and whether it was
    sent to the model (``asked``).
    """
    rule_verdicts = materialize(
        rules.audit(inventory, all_rules(custom_rules), table_meta), "verdicts"
    )
    scores = rule_verdicts.select(
        "notebook_id", F.col("severity_score").alias("rule_score")
    )
    costs = scores.join(
        inventory.select("notebook_id", _notebook_cost().alias("cost")), "notebook_id"
    )
    priority_order = [F.desc("rule_score"), F.asc("cost"), F.asc("notebook_id")]
    within_budget = F.col("asked")
    queue, budget_metrics = materialize_with_metrics(
        with_running_total(costs, priority_order, "cost", "running_cost").withColumn(
            "asked", F.col("running_cost") <= budget
        ),
        "queue",
        spent=F.coalesce(F.sum(F.when(within_budget, F.col("cost"))), F.lit(0)),
        asked=F.count_if(within_budget),
    )

    selected_notebooks = inventory.join(
        queue.filter(within_budget), "notebook_id", "left_semi"
    )
    responses = run_inference(
        tables, materialize(selected_notebooks, "chosen"), model, template, policy
    ).saved
    model_verdicts, verdict_metrics = materialize_with_metrics(
        with_verdicts(responses)
        .filter(~analysis_failed())
        .select(*rule_verdicts.columns),
        "answers",
        answers=F.count("*"),
    )
    verdicts = (
        rule_verdicts.join(model_verdicts, "notebook_id", "left_anti")
        .withColumn("judge", F.lit(rules.MODEL_NAME))
        .unionByName(model_verdicts.withColumn("judge", F.lit(model.name)))
    )
    analysis_run = store_results(tables, verdicts, F.col("judge"))
    counts = {
        "budget": budget,
        **budget_metrics,
        "failed": budget_metrics["asked"] - verdict_metrics["answers"],
    }
    results_with_costs = analysis_run.table.join(queue, "notebook_id").select(
        *schemas.RESULTS.names, "rule_score", "running_cost", "asked"
    )
    run = store_reports(tables, "budget", JobRun(results_with_costs, counts=counts))
    return replace(run, reports=analysis_run.reports)


def _notebook_cost() -> Column:
    return F.greatest("size_bytes", F.lit(0))
