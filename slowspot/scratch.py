"""Materialize intermediate tables in the cluster's shared directory.

The output of a step that is expensive, has side effects or feeds a loop is written as Parquet under
``spark.checkpoint.dir`` and read back. The table survives executor loss, downstream steps benefit
from column pruning, and Spark chooses join strategies based on its actual size.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession

from slowspot import session
from slowspot.sources.hadoop_fs import OwnFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list[OwnFolder] | None] = ContextVar(
    "in_scope", default=None
)
_folders: WeakKeyDictionary[DataFrame, OwnFolder] = WeakKeyDictionary()

# Upstream shuffle files are no longer needed once a table is materialized.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="slowspot-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a new, unique path in the shared directory."""
    return _create_scratch_folder(spark, label).uri


def materialize(rows: DataFrame, label: str, **options: str | int) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back to avoid recomputation.

    The table is deleted when the enclosing :func:`scope` exits, or at application exit if there
    is no scope. ``options`` are passed to the Parquet writer.
    """
    spark = session.prepare(rows.sparkSession)
    folder = _create_scratch_folder(spark, label)
    with session.defaults(spark, _SHUFFLE_CLEANUP_SETTINGS):
        rows.write.options(**options).parquet(folder.uri)
    _schedule_cleanup(folder)
    materialized_df = spark.read.schema(rows.schema).parquet(folder.uri)
    _folders[materialized_df] = folder
    return materialized_df


def materialize_step(
    label: str, step: Callable[..., DataFrame], *args: Any
) -> DataFrame:
    """Materialize the result of ``step`` and delete the intermediate tables it wrote."""
    with scope():
        materialized_df = materialize(step(*args), label)
        _scoped_folders.get().remove(_folders[materialized_df])
    _schedule_cleanup(_folders[materialized_df])
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete tables returned by :func:`materialize`. They must not be read afterwards."""
    for df in dfs:
        _folders.pop(df).remove()


def materialize_with_metrics(
    rows: DataFrame, label: str, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Call :func:`materialize` and also return aggregate metrics for the written table."""
    # An Observation would avoid this column-pruned scan, but in Spark 4.1 it makes the session
    # unserializable, along with every fitted ML model that holds a training summary.
    df = materialize(rows, label)
    return (
        df,
        df.agg(*(expr.alias(name) for name, expr in metrics.items())).first().asDict(),
    )


@contextmanager
def scope() -> Iterator[None]:
    """On exit, delete the tables that this thread materialized inside the block."""
    folders: list[OwnFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()


def _schedule_cleanup(folder: OwnFolder) -> None:
    if (folders := _scoped_folders.get()) is None:
        folder.remove_at_exit()
    else:
        folders.append(folder)


def _create_scratch_folder(spark: SparkSession, label: str) -> OwnFolder:
    return OwnFolder(spark, shared_folder(spark), f"slowspot-{label}")
