"""Incrementally refresh a stored audit, calling the model only where needed."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slowspot import schemas
from slowspot.functions.severity import analysis_failed
from slowspot.operators import extraction, merges
from slowspot.operators.discovery import NameFilter, list_notebooks
from slowspot.operators.grouping import current_results, latest_per_key
from slowspot.operators.inference import CallPolicy, Model
from slowspot.operators.prompts import DEFAULT_TEMPLATE, PromptTemplate
from slowspot.operators.replies import build_results, with_verdicts
from slowspot.plans.aggregate import aggregate
from slowspot.plans.ask import run_inference
from slowspot.plans.extract import ERRORS_TABLE, fetch_sources, store_warnings
from slowspot.plans.runs import JobRun, count_values, store_reports
from slowspot.scratch import materialize, scope
from slowspot.sources.catalog import INVENTORY, RESULTS, AuditTables
from slowspot.sources.workspace import SnapshotWorkspace

# Paths awaiting analysis. An in-progress path has a `requested_at` that keys its saved response,
# so a run resuming after a crash does not pay for the same model call again.
PENDING_TABLE = "pending_paths"
_PENDING_SCHEMA = schemas.schema(
    notebook_path=schemas.STRING, requested_at=schemas.TIMESTAMP
)

REUSED, ANALYZED, STALE, FAILED = STATUSES = ("reused", "analyzed", "stale", "failed")


def refresh(
    tables: AuditTables,
    workspace: SnapshotWorkspace,
    roots: DataFrame,
    model: Model,
    names: NameFilter = NameFilter(),
    template: PromptTemplate = DEFAULT_TEMPLATE,
    policy: CallPolicy = CallPolicy(),
    guidance: DataFrame | None = None,
) -> JobRun:
    """Rescan, analyze notebooks that are new, modified or missing a result, and aggregate.

    The returned run's table contains the results with a ``status`` column. If analysis of a
    modified notebook fails, its previous result is kept as ``stale`` and the next run retries it.
    """
    tables.set_up()
    tables.create_table(PENDING_TABLE, _PENDING_SCHEMA)
    with scope():
        _refresh_inventory(tables, workspace, roots, names)
        inventory = tables.read(INVENTORY)
        pending = inventory.join(tables.read(PENDING_TABLE), "notebook_path")
        requests = materialize(
            pending.withColumn("extracted_at", F.col("requested_at")), "requests"
        )
        responses = run_inference(tables, requests, model, template, policy).saved
        new_results = build_results(
            with_verdicts(responses), model.name, datetime.now(UTC)
        )
        merged = _refreshed(inventory, tables.read(RESULTS), new_results)
        with tables.draft(RESULTS, merged, F.lit(True)) as staged:
            results = staged.publish()

    stale = staged.rows.filter(F.col("status") == STALE).select("notebook_path")
    tables.overwrite(
        PENDING_TABLE, stale.withColumn("requested_at", F.lit(None).cast("timestamp"))
    )
    aggregate(tables, results, guidance, even_if_empty=True)
    counts = count_values(staged.rows, "status", STATUSES)
    return store_reports(tables, "refresh", JobRun(staged.rows, counts=counts))


def _refresh_inventory(
    tables: AuditTables,
    workspace: SnapshotWorkspace,
    roots: DataFrame,
    names: NameFilter,
) -> None:
    """Merge a new scan into the inventory, writing pending paths before publishing the merge."""
    scan = workspace.scan(roots)
    now = datetime.now(UTC)
    sources = materialize(
        fetch_sources(workspace, scan, names, distinct_paths=True), "sources"
    )
    store_warnings(tables, scan)
    tables.overwrite(ERRORS_TABLE, extraction.extraction_errors(sources))
    new_inventory = extraction.build_inventory(
        extraction.split_sources(sources)[0], now
    )
    workspace_notebooks = list_notebooks(workspace.objects)
    merged = merges.merge_inventory(
        tables.read(INVENTORY), new_inventory, workspace_notebooks
    )

    is_retained = F.col("action") != merges.DELETED
    is_changed = F.col("action").isin(merges.INSERTED, merges.UPDATED)
    results = current_results(tables.read(RESULTS), analysis_failed().alias("failed"))
    requested_at = F.coalesce(F.when(~is_changed, F.col("requested_at")), F.lit(now))
    with tables.draft(INVENTORY, merged, is_retained) as staged:
        pending = (
            staged.rows.filter(is_retained)
            .join(results.select("notebook_path", "failed"), "notebook_path", "left")
            .join(
                tables.read(PENDING_TABLE).withColumn("owed", F.lit(True)),
                "notebook_path",
                "left",
            )
            .filter(is_changed | F.col("owed") | F.coalesce("failed", F.lit(True)))
            .select("notebook_path", requested_at.alias("requested_at"))
        )
        tables.overwrite(PENDING_TABLE, pending)
        staged.publish()


def _refreshed(
    inventory: DataFrame, existing: DataFrame, updates: DataFrame
) -> DataFrame:
    """Return one result per inventory notebook, with its refresh ``status``."""
    values = F.struct(*schemas.VERDICT_COLUMNS, "model_used", "analyzed_at")
    latest = latest_per_key(existing, "notebook_path", schemas.RESULTS_ORDER)
    valid = latest.filter(~analysis_failed())
    incoming = updates.select(
        "notebook_path", values.alias("new"), analysis_failed().alias("failed")
    )
    status = (
        F.when(F.isnull("new"), REUSED)
        .when(~F.col("failed"), ANALYZED)
        .when(F.isnotnull("old"), STALE)
        .otherwise(FAILED)
    )
    selected_result = F.when(status.isin(REUSED, STALE), F.col("old")).otherwise(
        F.col("new")
    )
    return (
        inventory.join(
            valid.select("notebook_path", values.alias("old")), "notebook_path", "left"
        )
        .join(incoming, "notebook_path", "left")
        .withColumns({"chosen": selected_result, "status": status})
        .select("notebook_id", "notebook_path", "chosen.*", "status")
    )
