"""Queries that run model inference on the inventory and parse the replies.

All except :func:`analyze_notebooks_live` use the dataset's reply log instead of a live endpoint.
"""

import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slowspot import schemas
from slowspot.operators import call_reports, prompts, replies
from slowspot.operators.inference import CallPolicy
from slowspot.plans import ask, budget, triage
from slowspot.plans.analyze import analyze_with_model
from slowspot.plans.audit import audit
from slowspot.plans.refresh import refresh
from slowspot.sources.catalog import INVENTORY, RESULTS, AuditTables
from slowspot.sources.datasets import AUDIT_TEMPLATE, Datasets, spread
from slowspot.sources.hosted_model import HOSTED_POLICY, hosted_model
from slowspot.sources.recorded_model import call_by_call_model, latest_reply_model

# The model that produced the logged replies.
LOGGED_MODEL = "reviewer-2"

ENDPOINT_SETTING = "spark.slowspot.endpoint"
MODEL_SETTING = "spark.slowspot.model"


def render_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the chat request for each notebook, or no rows if the audit template is missing."""
    data = Datasets(spark, data_dir)
    template = prompts.find_template(data.templates, AUDIT_TEMPLATE)
    notebooks = data.inventory.filter(F.lit(template is not None))
    return prompts.render_prompts(notebooks, template or prompts.DEFAULT_TEMPLATE)


def plan_model_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group notebooks with identical requests so each group needs only one billed call."""
    return prompts.plan_deduplicated_calls(Datasets(spark, data_dir).inventory)


def call_model_with_retries(
    spark: SparkSession, data_dir: str, max_attempts: int = 3
) -> DataFrame:
    """Return the saved raw response for each notebook after up to ``max_attempts`` attempts."""
    data = Datasets(spark, data_dir)
    tables = AuditTables.fresh(spark)
    model = call_by_call_model(LOGGED_MODEL, data.replies, max_attempts)
    parallelism = spark.sparkContext.defaultParallelism
    policy = CallPolicy(max_attempts, backoff_seconds=0, max_tasks=parallelism)
    responses = ask.run_inference(
        tables, data.inventory, model, data.audit_template, policy
    )
    return responses.saved.select(
        "notebook_id", "notebook_path", "attempts", "reply", "error"
    )


def analyze_notebooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run inference on every notebook, score the responses and return the stored results."""
    data = Datasets(spark, data_dir)
    tables = AuditTables.fresh(spark)
    model = latest_reply_model(LOGGED_MODEL, data.replies)
    return analyze_with_model(tables, data.inventory, model, data.audit_template).table


def analyze_with_shared_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like :func:`analyze_notebooks`, but deduplicate model calls for identical notebooks."""
    data = Datasets(spark, data_dir)
    tables = AuditTables.fresh(spark)
    model = latest_reply_model(LOGGED_MODEL, data.replies)
    template = data.audit_template
    return analyze_with_model(
        tables, data.inventory, model, template, share_calls=True
    ).table


def analyze_notebooks_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like :func:`analyze_notebooks`, but use the hosted model set in the Spark session config."""
    data = Datasets(spark, data_dir)
    tables = AuditTables.fresh(spark)
    model = hosted_model(
        spark.conf.get(MODEL_SETTING), spark.conf.get(ENDPOINT_SETTING)
    )
    run = analyze_with_model(
        tables, data.inventory, model, data.audit_template, HOSTED_POLICY
    )
    return run.table


def resume_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop an analysis halfway, resume it and report which run requested each response."""
    data = Datasets(spark, data_dir)
    tables = AuditTables.fresh(spark)
    model = latest_reply_model(LOGGED_MODEL, data.replies)
    two_batch_policy = CallPolicy(
        wave_size=math.ceil(data.inventory.count() / 2) or None
    )
    analyze = partial(
        analyze_with_model, tables, data.inventory, model, data.audit_template
    )
    analyze(policy=two_batch_policy, max_waves=1)
    results = analyze().table
    response_stats = (
        tables.read(ask.RESPONSES_TABLE)
        .groupBy("notebook_id")
        .agg(F.count("*").alias("saved_answers"), F.min("run_no").alias("run_no"))
    )
    return results.select(
        "notebook_id", "notebook_path", *schemas.VERDICT_COLUMNS
    ).join(response_stats, "notebook_id")


def audit_workspace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an end-to-end, model-based audit of the workspace and return the fix priorities.

    Extraction generates new IDs, so logged replies are joined on notebook path.
    """
    data = Datasets(spark, data_dir)
    tables = AuditTables.fresh(spark)
    model = latest_reply_model(LOGGED_MODEL, data.replies, key="notebook_path")
    analyzer = partial(analyze_with_model, model=model, template=data.audit_template)
    options = {"guidance": data.guidance, "priorities_only": True}
    return audit(tables, data.workspace, data.roots, analyzer, **options).priorities


def refresh_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh a copy of the stored audit, calling the model only where needed."""
    data = Datasets(spark, data_dir)
    tables = AuditTables.fresh(spark)
    tables.overwrite(INVENTORY, data.inventory)
    tables.overwrite(RESULTS, data.results)
    model = latest_reply_model(LOGGED_MODEL, data.replies, key="notebook_path")
    options = {"template": data.audit_template, "guidance": data.guidance}
    return refresh(tables, data.workspace, data.roots, model, **options).table


def audit_within_budget(
    spark: SparkSession, data_dir: str, limit: int | None = None
) -> DataFrame:
    """Run the rules on all notebooks and the model on the most severe ones that fit the budget.

    ``limit`` defaults to a quarter of the cost of analyzing every notebook.
    """
    data = Datasets(spark, data_dir)
    tables = AuditTables.fresh(spark)
    return budget.audit_within_budget(
        tables,
        spread(data.inventory),
        latest_reply_model(LOGGED_MODEL, data.replies),
        budget.total_cost(data.inventory) // 4 if limit is None else limit,
        data.table_meta,
        data.custom_rules,
        data.audit_template,
    ).table


def retry_failed_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an analysis, then retry only the failed calls in a second run."""
    data = Datasets(spark, data_dir)
    tables = AuditTables.fresh(spark)
    analyze = partial(
        analyze_with_model, tables, data.inventory, template=data.audit_template
    )
    analyze(call_by_call_model(LOGGED_MODEL, data.replies, 1))
    retry_model = call_by_call_model(LOGGED_MODEL, data.replies, 1, earlier_calls=1)
    results = analyze(retry_model, retry_failed=True).table
    return results.select(
        "notebook_id", "notebook_path", *schemas.VERDICT_COLUMNS
    ).join(ask.retry_outcomes(tables), "notebook_id")


def extract_reply_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the JSON payload from each reply, along with its parse status."""
    calls = replies.deduplicate_calls(Datasets(spark, data_dir).replies)
    return replies.extract_json(calls).select(
        "call_id", "notebook_id", "status", "payload"
    )


def reply_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per model finding, with the description and severity omitted from results."""
    return replies.reply_issues(spread(Datasets(spark, data_dir).replies))


def validate_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each quarantined reply's violations of the schema and ranges the prompt specifies."""
    data = Datasets(spark, data_dir)
    run = triage.triage_replies(AuditTables.fresh(spark), data.replies, data.guidance)
    violations = run.reports["quarantined"].select(
        "call_id", "notebook_id", F.inline("violations")
    )
    return violations.select("call_id", "violation", "notebook_id", "occurrences")


def call_failures_by_source_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed and truncated model responses by notebook size bucket."""
    data = Datasets(spark, data_dir)
    return call_reports.failures_by_size(data.inventory, data.replies)


def model_usage_by_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate model calls and tokens by folder and day for cost attribution."""
    return call_reports.usage_by_folder(Datasets(spark, data_dir).replies)
