"""Input tables under one directory, each stored as a ``<name>.parquet`` file or directory."""

import logging

from pyspark.sql import DataFrame, SparkSession

from slowspot import schemas, session
from slowspot.operators.prompts import DEFAULT_TEMPLATE, PromptTemplate, find_template
from slowspot.sources.workspace import SnapshotWorkspace

log = logging.getLogger(__name__)

AUDIT_TEMPLATE = "audit"

SCHEMAS = {
    "workspace_objects": schemas.WORKSPACE_OBJECTS,
    "notebook_exports": schemas.EXPORTS,
    "notebooks_inventory": schemas.INVENTORY,
    "model_replies": schemas.REPLIES,
    "analysis_results": schemas.RESULTS,
    "scan_roots": schemas.SCAN_ROOTS,
    "pattern_guidance": schemas.GUIDANCE,
    "prompt_templates": schemas.TEMPLATES,
    "custom_rules": schemas.CUSTOM_RULES,
    "table_meta": schemas.TABLE_META,
}


def _table_property(name: str) -> property:
    return property(lambda self: self.read(name), doc=f"The ``{name}`` table.")


class Datasets:
    """Reads input tables from a directory, using explicit schemas instead of schema inference."""

    objects = _table_property("workspace_objects")
    exports = _table_property("notebook_exports")
    inventory = _table_property("notebooks_inventory")
    replies = _table_property("model_replies")
    results = _table_property("analysis_results")
    roots = _table_property("scan_roots")
    guidance = _table_property("pattern_guidance")
    templates = _table_property("prompt_templates")
    custom_rules = _table_property("custom_rules")
    table_meta = _table_property("table_meta")

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = session.prepare(spark)
        self.folder = str(folder).rstrip("/")

    @property
    def workspace(self) -> SnapshotWorkspace:
        """The workspace to extract from, backed by the objects and exports tables."""
        return SnapshotWorkspace(self.objects, self.exports)

    @property
    def audit_template(self) -> PromptTemplate:
        """The prompt template for the full audit request, or the built-in default if missing."""
        template = find_template(self.templates, AUDIT_TEMPLATE)
        if template is None:
            log.warning(
                "There is no template named %s; the built-in one is used.",
                AUDIT_TEMPLATE,
            )
        return template or DEFAULT_TEMPLATE

    def read(self, name: str) -> DataFrame:
        """Read a table as a batch DataFrame."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def stream(self, name: str, max_bytes_per_batch: int = 2**38) -> DataFrame:
        """Read a table as a file stream that includes both existing and newly arriving files."""
        return (
            self.spark.readStream.schema(SCHEMAS[name]).option(
                "maxBytesPerTrigger", max_bytes_per_batch
            )
            # The file stream source only accepts a single file if its path is a glob pattern.
            .parquet(f"{self.folder}/{{{name}}}.parquet")
        )


def spread(df: DataFrame) -> DataFrame:
    """Repartition a small table across all cores before expensive text processing.

    Spark splits files by compressed size, so a few megabytes of source code end up in one task.
    If the partition count already exceeds half the core count, return ``df`` without a shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if 2 * df.rdd.getNumPartitions() > parallelism
        else df.repartition(parallelism)
    )
