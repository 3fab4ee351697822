"""Batch inference over an inventory, persisting every raw response before it is consumed.

Persisted responses make an analysis resumable. They are keyed by notebook ID, extraction time and
request fingerprint, so a new source, model or prompt never reuses a stale response. A task lost
before its batch (wave) is committed repeats its calls, but each response is written only once.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slowspot import schemas, scratch, session
from slowspot.operators.grouping import (
    latest_per_key,
    bitmap_semi_join,
    bitmap_anti_join,
)
from slowspot.operators.inference import CallPolicy, Model, call_model, with_context
from slowspot.operators.prompts import DEFAULT_TEMPLATE, PromptTemplate, render_prompts
from slowspot.sources.catalog import AuditTables

RESPONSES_TABLE = "model_answers"

_NOTEBOOK_KEY = ["notebook_id", "extracted_at"]
# Up to this many batches, each batch rescans the inventory. Beyond that, requests are staged once
# and each batch reads only its own files.
_MAX_SCANS = 4


@dataclass(frozen=True)
class ModelResponses:
    """The ``saved`` responses for an inventory, and whether every notebook has a response."""

    saved: DataFrame
    complete: bool


def run_inference(
    tables: AuditTables,
    inventory: DataFrame,
    model: Model,
    template: PromptTemplate = DEFAULT_TEMPLATE,
    policy: CallPolicy = CallPolicy(),
    max_waves: int | None = None,
    retry_failed: bool = False,
) -> ModelResponses:
    """Call the model for each notebook that has no saved response yet.

    A saved failure counts as a response unless ``retry_failed`` is set, e.g. after an outage.
    ``max_waves`` caps the number of batches per run; the next run resumes from there.
    """
    tables.create_table(RESPONSES_TABLE, schemas.RESPONSES)
    fingerprint = _fingerprint(model, template)
    last_run = _read_responses(tables, fingerprint).agg(F.max("run_no")).first()[0] or 0
    pending = inventory
    if last_run:
        completed = _read_responses_since_extraction(tables, fingerprint, inventory)
        if retry_failed:
            completed = completed.filter(F.col("error").isNull())
        pending = inventory.join(completed, _NOTEBOOK_KEY, "left_anti")

    cores = tables.spark.sparkContext.defaultParallelism
    batch_size = policy.notebooks_per_wave(cores)
    num_batches, batch_id = _assign_batches(pending, batch_size)
    batches_to_run = num_batches if max_waves is None else min(num_batches, max_waves)
    if batches_to_run < num_batches:
        pending = pending.filter(batch_id <= batches_to_run)
    requests = render_prompts(
        pending, template, model.max_tokens, model.temperature, keep=("extracted_at",)
    )
    run_metadata = {"request_setup": F.lit(fingerprint), "run_no": F.lit(last_run + 1)}
    with scratch.scope():
        # Context comes from a table as large as the inventory, so join it once, not per batch.
        if batches_to_run > (1 if model.add_context else _MAX_SCANS):
            batches = _stage_request_batches(
                with_context(requests, model), batch_size, policy.max_tasks or cores
            )
        else:
            batches = (
                requests.filter(batch_id == number)
                for number in range(1, batches_to_run + 1)
            )
        for batch in batches:
            tables.append(
                RESPONSES_TABLE,
                call_model(batch, model, policy).withColumns(run_metadata),
            )

    responses = _read_responses(tables, fingerprint)
    if last_run:
        responses = _get_latest_responses(
            _read_responses_since_extraction(tables, fingerprint, inventory), inventory
        )
    return ModelResponses(responses, complete=batches_to_run == num_batches)


def read_call_log(tables: AuditTables) -> DataFrame:
    """Return one row per model call across all runs, including retries, for the call reports."""
    calls = tables.read(RESPONSES_TABLE).select(
        "*", F.posexplode("calls").alias("index", "call")
    )
    return calls.select(
        F.xxhash64(*_NOTEBOOK_KEY, "request_setup", "run_no", "index").alias("call_id"),
        "notebook_id",
        "notebook_path",
        F.when(F.isnull("call.error"), F.col("reply")).alias("reply"),
        "call.*",
    )


def retry_outcomes(tables: AuditTables) -> DataFrame:
    """Return the number of ``calls``, last ``error`` and retry ``outcome`` per notebook ID."""
    last_error = F.max_by("error", "run_no")
    outcome = (
        F.when(F.count("*") == 1, "kept")
        .when(last_error.isNull(), "recovered")
        .otherwise("still_failing")
    )
    return (
        tables.read(RESPONSES_TABLE)
        .groupBy("notebook_id")
        .agg(F.sum("attempts").cast("int"), last_error, outcome)
        .toDF("notebook_id", "calls", "error", "outcome")
    )


def _read_responses(tables: AuditTables, fingerprint: str) -> DataFrame:
    return tables.read(RESPONSES_TABLE).filter(F.col("request_setup") == fingerprint)


def _read_responses_since_extraction(
    tables: AuditTables, fingerprint: str, inventory: DataFrame
) -> DataFrame:
    """Read saved responses, excluding those for older inventories, which accumulate over time."""
    min_extracted_at = inventory.agg(F.min("extracted_at")).scalar()
    return _read_responses(tables, fingerprint).filter(
        F.col("extracted_at") >= min_extracted_at
    )


def _get_latest_responses(responses: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return the latest response for each notebook in the inventory.

    Keys are checked first, so responses that need no deduplication or filtering are not shuffled.
    """
    inventory_keys = inventory.select(*_NOTEBOOK_KEY, F.lit(True).alias("listed"))
    key_counts = (
        responses.groupBy(*_NOTEBOOK_KEY)
        .count()
        .join(inventory_keys, _NOTEBOOK_KEY, "left")
    )
    keys_to_resolve = key_counts.filter((F.col("count") > 1) | F.isnull("listed"))
    latest = latest_per_key(
        bitmap_semi_join(responses, keys_to_resolve, "notebook_id"),
        _NOTEBOOK_KEY,
        ["run_no"],
    )
    return latest.join(inventory, _NOTEBOOK_KEY, "semi").unionByName(
        bitmap_anti_join(responses, keys_to_resolve, "notebook_id")
    )


def _assign_batches(pending: DataFrame, batch_size: int) -> tuple[int, Column]:
    """Return the number of batches and a column with each notebook's 1-based batch ID.

    Batches are equal-width buckets of the notebook ID hash, with about ``batch_size`` rows each.
    """
    id_hash = F.xxhash64("notebook_id").cast("double")
    row_count, min_hash, max_hash = pending.agg(
        F.count("*"), F.min(id_hash), F.max(id_hash)
    ).first()
    num_batches = math.ceil(row_count / batch_size)
    if num_batches <= 1:
        return num_batches, F.lit(1)
    batch_id = F.width_bucket(id_hash, F.lit(min_hash), F.lit(max_hash), num_batches)
    return num_batches, F.least(batch_id, F.lit(num_batches))


def _stage_request_batches(
    requests: DataFrame, batch_size: int, num_tasks: int
) -> Iterator[DataFrame]:
    """Stage requests once, without a shuffle, and read them in batches of up to ``batch_size``.

    Each file holds at most one task's share of a batch. Files with similar row counts are batched
    together.
    """
    codec = session.text_codec(requests.sparkSession)
    rows_per_file = max(1, batch_size // num_tasks)
    staged = scratch.materialize(
        requests, "waves", compression=codec, maxRecordsPerFile=rows_per_file
    )
    file_name_col = F.col("_metadata.file_name")
    file_batches: list[list[str]] = []
    remaining_capacity = 0
    for file_name, row_count in (
        staged.groupBy(file_name_col).count().orderBy(F.desc("count")).collect()
    ):
        if row_count > remaining_capacity:
            file_batches.append([])
            remaining_capacity = batch_size
        file_batches[-1].append(file_name)
        remaining_capacity -= row_count
    return (
        staged.filter(file_name_col.isin(file_names)) for file_names in file_batches
    )


def _fingerprint(model: Model, template: PromptTemplate) -> str:
    request_config = (model.name, model.max_tokens, model.temperature, template)
    return hashlib.sha256(repr(request_config).encode()).hexdigest()[:16]
