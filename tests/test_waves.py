"""Tests that analysis cost does not grow with the number of inference waves (batches)."""

import pytest
from pyspark import TaskContext

from slowspot import schemas
from slowspot.operators.inference import CallPolicy, Model
from slowspot.plans.ask import run_inference
from slowspot.queries import analysis
from slowspot.sources.recorded_model import latest_reply_model
from tests.builders import make_df, make_reply, collect_rows
from tests.reply_log import CALLS, NOTEBOOKS, PATHS, WAVE_SIZE, count_log_scans

RUNS = {
    "retry_failed_calls": 2,
    "call_model_with_retries": 1,
    "analyze_notebooks": 1,
    "analyze_with_shared_calls": 1,
    "audit_workspace": 1,
    "resume_analysis": 2,
    "refresh_audit": 1,
}


@pytest.mark.parametrize("query", RUNS)
def test_reply_log_is_scanned_once_per_run(spark, tmp_path, query):
    assert count_log_scans(spark, tmp_path, getattr(analysis, query)) == RUNS[query]


def test_staged_waves_preserve_replies_across_restart(spark, tables):
    model = latest_reply_model("m", make_df(spark, schemas.REPLIES, CALLS[:-1]))
    inference_args = (tables, make_df(spark, schemas.INVENTORY, NOTEBOOKS), model)
    partial_run = run_inference(
        *inference_args, policy=CallPolicy(wave_size=WAVE_SIZE), max_waves=2
    )
    assert not partial_run.complete and 0 < partial_run.saved.count() < len(PATHS)

    resumed_run = run_inference(*inference_args)
    expected = [
        (path, make_reply(("SKEW", n)), None) for n, path in enumerate(PATHS[:-1])
    ]
    saved_rows = collect_rows(resumed_run.saved, "notebook_path", "reply", "error")
    assert resumed_run.complete and saved_rows == sorted(
        [*expected, (PATHS[-1], None, "busy")], key=repr
    )


def test_staged_wave_is_distributed_across_tasks(spark, tables):
    model = Model("m", lambda: lambda request: str(TaskContext.get().partitionId()))
    inventory_df = make_df(spark, schemas.INVENTORY, NOTEBOOKS)
    saved_df = run_inference(
        tables, inventory_df, model, policy=CallPolicy(wave_size=5)
    ).saved
    assert len(set(collect_rows(saved_df, "reply"))) >= min(
        2, spark.sparkContext.defaultParallelism
    )
