"""Queries that discover, extract and store notebooks."""

from pyspark.sql import DataFrame, SparkSession

from slowspot.operators import discovery, extraction, inventory_reports
from slowspot.operators.discovery import NameFilter
from slowspot.plans import extract, triage, upsert
from slowspot.sources.catalog import INVENTORY, RESULTS, AuditTables
from slowspot.sources.datasets import Datasets, spread


def setup_audit_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load an existing inventory and its results into a new namespace and describe its tables.

    Setup runs again after the load, as it does before every audit, and must preserve existing rows.
    """
    data = Datasets(spark, data_dir)
    tables = AuditTables.fresh(spark)
    tables.set_up()
    tables.append(INVENTORY, data.inventory)
    tables.append(RESULTS, data.results)
    tables.set_up()
    return tables.describe()


def discover_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every object reachable from a scan root, with its depth."""
    data = Datasets(spark, data_dir)
    return data.workspace.scan(data.roots).objects


def scan_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List gaps in scan coverage: missing roots, unreadable folders and skipped containers."""
    data = Datasets(spark, data_dir)
    return data.workspace.scan(data.roots).warnings


def union_root_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate notebooks across scan roots and count the roots that list each one."""
    listing = discovery.list_notebooks(discover_objects(spark, data_dir), "root_id")
    return discovery.union_roots(listing, Datasets(spark, data_dir).roots)


def filter_notebooks_by_name(
    spark: SparkSession,
    data_dir: str,
    include: str | None = "_etl",
    exclude: str | None = "_test",
) -> DataFrame:
    """Return the workspace notebooks whose name contains ``include`` but not ``exclude``."""
    listing = discovery.list_notebooks(Datasets(spark, data_dir).objects)
    return discovery.filter_by_name(listing, NameFilter(include, exclude))


def decode_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode and return all exports, storing sources and failures in separate partitions."""
    exports = spread(Datasets(spark, data_dir).exports)
    run = triage.triage_exports(AuditTables.fresh(spark), exports)
    return run.table.select(
        "export_id", "notebook_path", "status", "code_content", "size_bytes"
    )


def extract_notebooks(
    spark: SparkSession,
    data_dir: str,
    include: str | None = None,
    exclude: str | None = None,
) -> DataFrame:
    """Scan the roots, decode every notebook found and return the stored inventory."""
    data = Datasets(spark, data_dir)
    name_filter = NameFilter(include, exclude)
    return extract.extract(
        AuditTables.fresh(spark), data.workspace, data.roots, name_filter
    ).table


def extraction_funnel(
    spark: SparkSession,
    data_dir: str,
    include: str | None = None,
    exclude: str | None = "_test",
) -> DataFrame:
    """Count notebooks found, filtered, extracted and failed, per scan root and in total."""
    data = Datasets(spark, data_dir)
    return extraction.extraction_funnel(
        _sources(data, NameFilter(include, exclude)), data.roots
    )


def extraction_error_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten extraction errors and the number of remaining errors."""
    errors = extraction.extraction_errors(
        _sources(Datasets(spark, data_dir), NameFilter())
    )
    return extraction.error_sample(
        AuditTables.fresh(spark).overwrite(extract.ERRORS_TABLE, errors)
    )


def upsert_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a new extraction into a copy of the inventory, preserving existing IDs."""
    data = Datasets(spark, data_dir)
    tables = AuditTables.fresh(spark)
    tables.overwrite(INVENTORY, data.inventory)
    updates = extract.extract_inventory_snapshot(data.workspace, data.roots)
    return upsert.upsert_inventory(
        tables, updates, discovery.list_notebooks(data.objects)
    ).table


def inventory_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inventory's notebook count and size statistics."""
    return inventory_reports.inventory_summary(Datasets(spark, data_dir).inventory)


def largest_notebooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty largest notebooks."""
    return inventory_reports.largest_notebooks(Datasets(spark, data_dir).inventory)


def approx_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate notebook size quantiles per language to help choose token limits."""
    return inventory_reports.size_quantiles(Datasets(spark, data_dir).inventory)


def audit_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each notebook's audit status and flag orphaned inventory and result rows."""
    data = Datasets(spark, data_dir)
    return inventory_reports.audit_coverage(data.objects, data.inventory, data.results)


def _sources(data: Datasets, name_filter: NameFilter) -> DataFrame:
    workspace = data.workspace
    return extract.fetch_sources(
        workspace, workspace.scan(data.roots), name_filter, digests_only=True
    )
