"""Batch inference: sending a table of chat requests to a model that the caller supplies."""

import random
import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructType

from slowspot.operators.prompts import MAX_TOKENS, TEMPERATURE
from slowspot.schemas import CALL_RECORD, INT, STRING, schema

_REQUEST_COLUMNS = ("messages", "max_tokens", "temperature", "context")
_RESPONSE_SCHEMA = schema(
    attempts=INT, reply=STRING, error=STRING, calls=ArrayType(CALL_RECORD)
)

# Unless a policy says otherwise, a crash loses no more than about this many answers per task.
_BATCH_SIZE_PER_TASK = 2_000


class ChatRequest(NamedTuple):
    """One attempt to get an answer about one notebook."""

    model: str
    attempt: int
    notebook_id: str
    messages: list[dict[str, str]]
    max_tokens: int
    temperature: float
    context: Any = None


class Completion(NamedTuple):
    """A reply, with what the endpoint has reported about the call."""

    reply: str | None
    finish_reason: str | None = None
    prompt_tokens: int | None = None
    completion_tokens: int | None = None


class CallError(Exception):
    """A failed call whose message holds no secret and is stored as it is.

    Of any other exception only the type is stored, since its text may quote a credential.
    """

    def __init__(self, message: str, retryable: bool = True):
        super().__init__(message)
        self.safe_message = message
        self.retryable = retryable


Client = Callable[[ChatRequest], Completion | str | None]


@dataclass(frozen=True)
class Model:
    """A model and the way to reach it.

    ``connect`` runs once in each task and returns the client, so credentials are looked up on the
    executors and never enter a plan or a table. ``add_context`` may join a ``context`` column to
    the requests, which the client receives with each of them.
    """

    name: str
    connect: Callable[[], Client]
    add_context: Callable[[DataFrame], DataFrame] | None = None
    max_tokens: int = MAX_TOKENS
    temperature: float = TEMPERATURE


@dataclass(frozen=True)
class CallPolicy:
    """How hard the endpoint is driven.

    At most ``max_tasks * calls_per_task`` calls run at once; without ``max_tasks`` every core
    calls. The pause before a retry starts near ``backoff_seconds`` and doubles. Answers are saved
    after every ``wave_size`` notebooks or so, by default two thousand for each calling task.
    """

    max_attempts: int = 1
    backoff_seconds: float = 1.0
    max_tasks: int | None = None
    calls_per_task: int = 1
    wave_size: int | None = None

    def __post_init__(self):
        for name in ("max_attempts", "max_tasks", "calls_per_task", "wave_size"):
            value = getattr(self, name)
            if value is not None and value < 1:
                raise ValueError(f"{name} must be at least 1, not {value}.")

    def notebooks_per_wave(self, cores: int) -> int:
        """The size of a wave on a cluster with so many cores."""
        return self.wave_size or _BATCH_SIZE_PER_TASK * (self.max_tasks or cores)


def with_context(requests: DataFrame, model: Model) -> DataFrame:
    """The requests with the ``context`` that the model adds, unless they have it already."""
    if model.add_context and "context" not in requests.columns:
        return model.add_context(requests)
    return requests


def call_model(requests: DataFrame, model: Model, policy: CallPolicy) -> DataFrame:
    """Turn each request into ``attempts``, ``reply``, ``error`` and a record of its ``calls``.

    A failed call affects its own row only. Every action on the result calls the model again, so
    write it once and read what was written.
    """
    requests = with_context(requests, model)
    if policy.max_tasks:
        requests = requests.repartition(policy.max_tasks, "notebook_id")
    kept = [field for field in requests.schema if field.name not in _REQUEST_COLUMNS]
    return requests.mapInArrow(
        partial(_process_request_batches, model.name, model.connect, policy),
        StructType(kept + _RESPONSE_SCHEMA.fields),
    )


def _process_request_batches(
    model_name: str,
    connect: Callable[[], Client],
    policy: CallPolicy,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    ask = partial(_call_with_retries, connect(), model_name, policy)
    answer_type = to_arrow_type(_RESPONSE_SCHEMA)
    with ThreadPoolExecutor(policy.calls_per_task) as pool:
        ask_all = pool.map if policy.calls_per_task > 1 else map
        for batch in batches:
            sent = [name for name in _REQUEST_COLUMNS if name in batch.schema.names]
            rows = _as_dicts(batch.select(["notebook_id", *sent]))
            answers = pa.array(list(ask_all(ask, rows)), answer_type)
            kept = batch.drop_columns(sent)
            yield pa.record_batch(
                kept.columns + answers.flatten(), kept.schema.names + answer_type.names
            )


def _as_dicts(batch: pa.RecordBatch) -> Iterator[dict[str, Any]]:
    """The rows of a batch. With nested columns this is five times faster than ``to_pylist``."""
    for row in batch.to_struct_array().to_pandas(integer_object_nulls=True):
        yield {
            name: list(v) if isinstance(v, np.ndarray) else v for name, v in row.items()
        }


def _call_with_retries(
    client: Client, model_name: str, policy: CallPolicy, row: dict[str, Any]
) -> tuple[int, bytes | None, str | None, list[tuple]]:
    calls = []
    for attempt in range(1, policy.max_attempts + 1):
        if attempt > 1 and policy.backoff_seconds:
            time.sleep(
                policy.backoff_seconds * 2 ** (attempt - 2) * random.uniform(0.5, 1.5)
            )
        began = time.monotonic()
        error = None
        is_final = True
        try:
            answer = client(ChatRequest(model_name, attempt, **row))
            reply, *usage = answer if isinstance(answer, tuple) else Completion(answer)
            # A reply cut inside a surrogate pair is no valid Unicode, and Arrow would reject it.
            reply = None if reply is None else reply.encode(errors="replace")
        except Exception as failure:
            reply, *usage = Completion(None)
            error = getattr(failure, "safe_message", type(failure).__name__)
            is_final = not getattr(failure, "retryable", True)
        calls.append(
            (error, *usage, round(1000 * (time.monotonic() - began)), datetime.now(UTC))
        )
        if is_final:
            break
    return attempt, reply, error, calls
