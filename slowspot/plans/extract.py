"""Extraction job: export the notebooks under the scan roots and write the inventory table."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slowspot.operators import extraction, inventory_reports
from slowspot.operators.discovery import (
    NameFilter,
    Scan,
    filter_by_name,
    list_notebooks,
)
from slowspot.plans.runs import JobRun, log, store_reports, run_concurrently
from slowspot.scratch import materialize
from slowspot.sources.catalog import INVENTORY, AuditTables
from slowspot.sources.workspace import Workspace

ERRORS_TABLE = "extraction_errors"
WARNINGS_TABLE = "scan_warnings"


def extract(
    tables: AuditTables,
    workspace: Workspace,
    roots: DataFrame,
    name_filter: NameFilter = NameFilter(),
    distinct_paths: bool = False,
) -> JobRun:
    """Overwrite the inventory with the notebooks under ``roots`` that pass the name filter.

    A notebook is stored once per root that contains it, unless ``distinct_paths`` deduplicates by
    path. Scan warnings and failed exports go to separate tables and do not fail the job. Source
    code is written only once. If no notebook is extracted, or the fetch is interrupted, the
    existing inventory is preserved.
    """
    scan = workspace.scan(roots)
    sources = fetch_sources(workspace, scan, name_filter, distinct_paths)
    enriched = extraction.with_extraction_metadata(sources, datetime.now(UTC))
    with tables.draft(INVENTORY, enriched, F.col("status") == extraction.OK) as staged:
        count_exprs = (
            count.alias(name) for name, count in extraction.funnel_counts().items()
        )
        counts, errors, warnings, funnel = run_concurrently(
            tables.spark,
            lambda: staged.rows.agg(*count_exprs).first().asDict(),
            lambda: tables.overwrite(
                ERRORS_TABLE, extraction.extraction_errors(staged.rows)
            ),
            lambda: store_warnings(tables, scan),
            lambda: materialize(
                extraction.extraction_funnel(staged.rows, roots), "funnel"
            ),
        )
        inventory = (
            staged.publish()
            if counts["extracted"]
            else tables.read_or_create(INVENTORY)
        )
    if not counts["extracted"]:
        log.warning("No notebook was extracted, so the stored inventory is kept.")
    if counts["failed"]:
        log.warning(
            "%d export(s) failed; see %s.",
            counts["failed"],
            tables.qualified(ERRORS_TABLE),
        )
    reports = {
        "scan_warnings": warnings,
        "extraction_funnel": funnel.orderBy(F.asc_nulls_last("root_id")),
        "extraction_error_sample": extraction.error_sample(errors),
        "inventory_summary": inventory_reports.inventory_summary(inventory),
        "largest_notebooks": inventory_reports.largest_notebooks(inventory),
    }
    return store_reports(
        tables, "extract", JobRun(inventory, counts["extracted"] > 0, counts, reports)
    )


def fetch_sources(
    workspace: Workspace,
    scan: Scan,
    name_filter: NameFilter = NameFilter(),
    distinct_paths: bool = False,
    digests_only: bool = False,
) -> DataFrame:
    """Return all scanned notebooks with a ``status``, fetching only those that pass the filter."""
    listing = list_notebooks(scan.objects, "root_id")
    if distinct_paths:
        listing = listing.groupBy("notebook_path").agg(
            *(
                F.min(name).alias(name)
                for name in ("root_id", "notebook_name", "language")
            )
        )
    excluded = listing.filter(~name_filter.accepts(F.col("notebook_name")))
    return workspace.fetch(
        filter_by_name(listing, name_filter), digests_only
    ).unionByName(
        excluded.withColumn("status", F.lit(extraction.FILTERED)),
        allowMissingColumns=True,
    )


def extract_inventory_snapshot(
    workspace: Workspace, roots: DataFrame, name_filter: NameFilter = NameFilter()
) -> DataFrame:
    """Extract a current inventory snapshot, one row per path, without persisting it."""
    sources = fetch_sources(
        workspace, workspace.scan(roots), name_filter, distinct_paths=True
    )
    return extraction.build_inventory(
        extraction.split_sources(sources)[0], datetime.now(UTC)
    )


def store_warnings(tables: AuditTables, scan: Scan) -> DataFrame:
    """Overwrite the warnings table with the paths that could not be scanned."""
    warnings = tables.overwrite(WARNINGS_TABLE, scan.warnings)
    if first_warning := warnings.first():
        log.warning(
            "The scan has blind spots, such as %s (%s); see %s.",
            first_warning["path"],
            first_warning["reason"],
            tables.qualified(WARNINGS_TABLE),
        )
    return warnings
