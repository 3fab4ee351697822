"""A test workspace that needs three waves of model calls. Sources and replies are synthetic."""

from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from slowspot import schemas
from slowspot.operators.inference import CallPolicy
from slowspot.sources.datasets import Datasets
from tests.builders import (
    call,
    make_export,
    notebook,
    make_reply,
    workspace_object,
    write_tables,
)

PATHS = [f"/n{n}" for n in range(24)]
NOTEBOOKS = [notebook(path, f"x = '{path}'") for path in PATHS]
CALLS = [
    *(call(n, path, None, error="busy") for n, path in enumerate(PATHS)),
    *(call(100 + n, path, make_reply(("SKEW", n))) for n, path in enumerate(PATHS)),
]
WAVE_SIZE = 8


def count_log_scans(
    spark: SparkSession, data_dir: Path, query: Callable[[SparkSession, str], DataFrame]
) -> float:
    """Return the number of times a query scans the reply log."""
    tables = {
        "scan_roots": [{"root_id": 1, "root_path": "/"}],
        "workspace_objects": map(workspace_object, PATHS),
        "notebook_exports": [make_export(n, path) for n, path in enumerate(PATHS)],
        "notebooks_inventory": NOTEBOOKS,
        "model_replies": CALLS,
    }
    replies_df = Datasets(spark, write_tables(data_dir, tables)).replies
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            Datasets, "replies", replies_df.mapInArrow(count_rows, schemas.REPLIES)
        )
        patch.setattr(CallPolicy, "notebooks_per_wave", lambda self, cores: WAVE_SIZE)
        assert query(spark, str(data_dir)).collect()
    return rows_read.value / len(CALLS)
