"""Models that replay responses from a call log, to rerun an analysis without API costs.

The log is joined to the requests, so it can be as large as the inventory.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slowspot import schemas
from slowspot.operators.grouping import join_prepartitioned
from slowspot.operators.inference import CallError, ChatRequest, Model
from slowspot.operators.replies import deduplicate_calls, latest_calls

NO_REPLY = "no reply"


def latest_reply_model(
    name: str, replies_df: DataFrame, key: str = "notebook_id"
) -> Model:
    """Create a model that replays each notebook's latest logged call, joined on ``key``."""
    context_col = F.array(F.struct("reply", "error")).alias("context")
    return _build_replay_model(
        name, latest_calls(replies_df, context_col, key=key).select(key, "context"), key
    )


def call_by_call_model(
    name: str, replies_df: DataFrame, max_attempts: int, earlier_calls: int = 0
) -> Model:
    """Create a model that replays each notebook's logged calls in order, one per attempt.

    The first ``earlier_calls`` calls of each notebook are skipped.
    """
    call_window = Window.partitionBy("notebook_id").orderBy(*schemas.REPLIES_ORDER)
    outcomes_df = (
        deduplicate_calls(replies_df)
        .withColumn("attempt", F.row_number().over(call_window) - earlier_calls)
        .filter(F.col("attempt").between(1, max_attempts))
        .groupBy("notebook_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("attempt", "reply", "error"))).alias(
                "context"
            )
        )
    )
    return _build_replay_model(name, outcomes_df, "notebook_id")


def _build_replay_model(name: str, outcomes_df: DataFrame, key: str) -> Model:
    return Model(
        name,
        lambda: _replay,
        lambda requests_df: join_prepartitioned(requests_df, outcomes_df, key),
    )


def _replay(request: ChatRequest) -> str | None:
    outcomes = request.context or []
    if request.attempt > len(outcomes):
        raise CallError(NO_REPLY)
    outcome = outcomes[request.attempt - 1]
    if outcome["error"] is not None:
        raise CallError(outcome["error"])
    return outcome["reply"]
