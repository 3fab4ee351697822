"""Manage the audit tables in a Spark catalog schema.

File-based tables are never overwritten in place. New data is written to a new version directory,
and the table location is updated once the write succeeds. Until then, readers see the old version.
"""

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from slowspot import schemas, scratch, session
from slowspot.sources import hadoop_fs

SESSION_CATALOG = "spark_catalog"

INVENTORY = "notebooks_inventory"
RESULTS = "analysis_results"
PATTERNS = "optimization_patterns"

CORE_TABLES = {
    INVENTORY: schemas.INVENTORY,
    RESULTS: schemas.RESULTS,
    PATTERNS: schemas.PATTERNS,
}

# Any other format is assumed to be transactional and uses its native overwrite.
_FILE_FORMATS = ("parquet", "orc", "avro", "json")

_VERSIONS = ".versions"
_PUBLISHED_MARKER = "_PUBLISHED"
_IN_TABLE = "in_table"
_TABLE_PARTITION = f"{_IN_TABLE}=true"


class StagedWrite(NamedTuple):
    """Staged rows, and a callback that publishes them and returns the updated table."""

    rows: DataFrame
    publish: Callable[[], DataFrame]


@dataclass(frozen=True)
class AuditTables:
    """Creates, reads and writes the tables of one namespace.

    If an absolute ``location`` is given, all tables are stored under it. A session without a
    persistent metastore can then re-register tables from earlier sessions with :meth:`set_up`.
    """

    spark: SparkSession
    schema: str
    catalog: str = SESSION_CATALOG
    location: str | None = None
    table_format: str = "parquet"

    @classmethod
    def fresh(cls, spark: SparkSession) -> "AuditTables":
        """Create an empty namespace in the shared directory, isolated from production tables."""
        name = f"audit_{uuid.uuid4().hex}"
        tables = cls(spark, name, location=scratch.new_scratch_path(spark, "tables"))
        tables.create_schema()
        return tables

    def set_up(self) -> None:
        """Create the schema and the three core tables if missing. Existing data is preserved."""
        self.create_schema()
        for name, table_schema in CORE_TABLES.items():
            self.create_table(name, table_schema)

    def create_schema(self) -> None:
        """Create the schema if it does not exist."""
        self._create(
            f"SCHEMA IF NOT EXISTS {_quote_identifier(self.catalog, self.schema)}",
            self.location,
        )

    def create_table(self, name: str, table_schema: StructType) -> None:
        """Create a table if it does not exist."""
        if self.spark.catalog.tableExists(self.qualified(name)):
            return
        path = self._folder(name)
        if self.table_format in _FILE_FORMATS and (versions := self._versions(name)):
            path = f"{self._versions_folder(name)}/{versions[-1]}/{_TABLE_PARTITION}"
        self._define(name, table_schema, path)

    def qualified(self, name: str) -> str:
        """Return the fully qualified table name, quoted for use in SQL."""
        return _quote_identifier(self.catalog, self.schema, name)

    def read(self, name: str) -> DataFrame:
        """Read a table from the catalog."""
        return self.spark.table(self.qualified(name))

    def read_or_create(self, name: str) -> DataFrame:
        """Read a core table, creating an empty one if it has never been written."""
        self.create_table(name, CORE_TABLES[name])
        return self.read(name)

    def overwrite(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a table's data and schema, and return it. Core tables use their fixed schema.

        A failed write leaves the table unchanged. ``df`` may read from the target table.
        """
        if name in CORE_TABLES:
            df = _cast_to_schema(df, CORE_TABLES[name])
        if self.table_format not in _FILE_FORMATS:
            path_option = {"path": self._folder(name)} if self.location else {}
            df.write.options(overwriteSchema=True, **path_option).saveAsTable(
                self.qualified(name),
                self.table_format,
                "overwrite",
                list(partition_by) or None,
            )
            return self.read(name)
        with self._new_version(name) as version:
            self.write_files(
                name, df, f"{version.uri}/{_TABLE_PARTITION}", partition_by
            )
            return self._publish(name, version, df.schema, partition_by)

    @contextmanager
    def draft(
        self, name: str, df: DataFrame, predicate: Column
    ) -> Iterator[StagedWrite]:
        """Stage ``df`` in one write, so rows matching ``predicate`` can overwrite a core table.

        The staged data keeps all rows and columns for counts and reports. If it is not published
        inside the block, it is discarded and the table is left unchanged.
        """
        if self.table_format not in _FILE_FORMATS:
            staged_df = scratch.materialize(df, name)
            yield StagedWrite(
                staged_df, lambda: self.overwrite(name, staged_df.filter(predicate))
            )
            return
        table_schema = CORE_TABLES[name]
        typed_df = df.withColumns(
            {f.name: F.col(f.name).cast(f.dataType) for f in table_schema}
        )
        with self._new_version(name) as version:
            self.write_files(
                name,
                typed_df.withColumn(_IN_TABLE, predicate),
                version.uri,
                [_IN_TABLE],
            )
            version_df = self.spark.read.load(
                version.uri, self.table_format, typed_df.schema
            )
            yield StagedWrite(
                version_df.drop(_IN_TABLE),
                lambda: self._publish(name, version, table_schema),
            )

    def write_files(
        self, name: str, df: DataFrame, path: str, partition_by: Sequence[str]
    ) -> None:
        """Write the data files for a new table version. Subclasses may add writer options."""
        session.prepare(self.spark)
        writer = df.write.options(**self._file_options())
        writer.save(path, self.table_format, partitionBy=list(partition_by) or None)

    def superseded(self) -> list[str]:
        """List the directories of superseded table versions.

        Each table's most recently superseded version is excluded because it may still have readers.
        An application only deletes versions it wrote; the caller must clean up the rest.
        """
        parent_dirs = hadoop_fs.glob_names(self.spark, self._versions_folder("*"))
        return [
            f"{self._versions_folder(name)}/{version}"
            for name in (
                parent_dir.removesuffix(_VERSIONS) for parent_dir in parent_dirs
            )
            for version in self._versions(name)[:-2]
        ]

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to an existing table, matching columns by name."""
        _cast_to_schema(df, self.read(name).schema).write.insertInto(
            self.qualified(name)
        )

    def describe(self) -> DataFrame:
        """Return the stored column metadata and row count of each core table."""
        return reduce(DataFrame.unionByName, map(self._describe, CORE_TABLES))

    def _describe(self, name: str) -> DataFrame:
        df = self.read(name)
        column_structs = [
            F.struct(
                F.lit(column).alias("column_name"),
                F.lit(position).alias("position"),
                F.lit(data_type).alias("data_type"),
            )
            for position, (column, data_type) in enumerate(df.dtypes, start=1)
        ]
        return df.agg(F.count("*").alias("row_count")).select(
            F.lit(name).alias("table_name"),
            F.inline(F.array(*column_structs)),
            "row_count",
        )

    @contextmanager
    def _new_version(self, name: str) -> Iterator[hadoop_fs.OwnFolder]:
        previous_versions = self._versions(name)
        number = (
            int(previous_versions[-1].partition("-")[0]) + 1 if previous_versions else 1
        )
        version = hadoop_fs.OwnFolder(
            self.spark, self._versions_folder(name), f"{number:08d}"
        )
        version.remember()
        try:
            yield version
        finally:
            is_published = version.is_marked(_PUBLISHED_MARKER)
            for obsolete_version in (
                previous_versions[:-1] if is_published else [version.name]
            ):
                hadoop_fs.remove_if_owned(obsolete_version)

    def _publish(
        self,
        name: str,
        version: hadoop_fs.OwnFolder,
        table_schema: StructType,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        table = self.qualified(name)
        path = f"{version.uri}/{_TABLE_PARTITION}"
        hadoop_fs.make_folder(self.spark, path)
        version.mark(_PUBLISHED_MARKER)
        if self.spark.catalog.tableExists(table):
            if not partition_by and self.read(name).schema == table_schema.toNullable():
                self.spark.sql(
                    f"ALTER TABLE {table} SET LOCATION :folder", args={"folder": path}
                )
                return self.read(name)
            self.spark.sql(f"DROP TABLE {table}")
        self._define(name, table_schema.toNullable(), path, partition_by)
        return self.read(name)

    def _define(
        self,
        name: str,
        table_schema: StructType,
        path: str | None,
        partition_by: Sequence[str] = (),
    ) -> None:
        definition = (
            f"({table_schema.toDDL()}) USING {_quote_identifier(self.table_format)}"
        )
        if options := [
            f"{key} '{value}'" for key, value in self._file_options().items()
        ]:
            definition += f" OPTIONS ({', '.join(options)})"
        if partition_by:
            definition += (
                f" PARTITIONED BY ({', '.join(map(_quote_identifier, partition_by))})"
            )
        self._create(f"TABLE IF NOT EXISTS {self.qualified(name)} {definition}", path)
        if partition_by:
            self.spark.catalog.recoverPartitions(self.qualified(name))

    def _file_options(self) -> dict[str, str]:
        is_parquet = self.table_format == "parquet"
        return {"compression": session.text_codec(self.spark)} if is_parquet else {}

    def _versions(self, name: str) -> list[str]:
        """List the names of a table's published versions, oldest first."""
        parent_dir = self._versions_folder(name)
        return sorted(
            hadoop_fs.list_committed_folders(self.spark, parent_dir, _PUBLISHED_MARKER)
        )

    def _versions_folder(self, name: str) -> str:
        namespace = _quote_identifier(self.catalog, self.schema)
        parent_dir = (
            self.location or self.spark.catalog.getDatabase(namespace).locationUri
        )
        return f"{parent_dir.rstrip('/')}/{name}{_VERSIONS}"

    def _create(self, definition: str, location: str | None) -> None:
        if location:
            hadoop_fs.make_folder(self.spark, location)
            self.spark.sql(
                f"CREATE {definition} LOCATION :location", args={"location": location}
            )
        else:
            self.spark.sql(f"CREATE {definition}")

    def _folder(self, name: str) -> str | None:
        return self.location and f"{self.location.rstrip('/')}/{name}"


def _quote_identifier(*parts: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def _cast_to_schema(df: DataFrame, table_schema: StructType) -> DataFrame:
    return df.select(
        *(F.col(field.name).cast(field.dataType) for field in table_schema)
    )
