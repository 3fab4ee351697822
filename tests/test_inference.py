"""Tests for model inference and resuming an analysis. Replies and tokens are synthetic."""

import io
import json
import os
import time
import urllib.error
import uuid
from collections import Counter
from dataclasses import replace
from itertools import accumulate

import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException

from slowspot import schemas
from slowspot.operators.call_reports import usage_by_folder
from slowspot.operators.inference import CallError, CallPolicy, ChatRequest, Model
from slowspot.operators.prompts import PromptTemplate
from slowspot.plans.analyze import analyze_with_model
from slowspot.plans.ask import RESPONSES_TABLE, run_inference, read_call_log
from slowspot.queries import analysis
from slowspot.sources.catalog import RESULTS
from slowspot.sources.hosted_model import TOKEN_VARIABLE, hosted_model
from tests.builders import (
    timestamp_at,
    make_df,
    notebook,
    make_reply,
    result,
    collect_rows,
    write_tables,
)

REQUEST = ChatRequest("m", 1, "id", [{"role": "user", "content": "é"}], 8192, 0.1)


def make_inventory_df(spark, size):
    return make_df(spark, schemas.INVENTORY, (notebook(f"/n{n}") for n in range(size)))


def make_logging_model(log_dir, respond=lambda request: "{}"):
    """Return a model that logs each call's request, start time and end time to a separate file."""

    def client(request):
        start_time = time.time()
        try:
            return respond(request)
        finally:
            entry = request._asdict() | {"began": start_time, "ended": time.time()}
            (log_dir / uuid.uuid4().hex).write_text(json.dumps(entry))

    return Model("test-model", lambda: client)


def read_logged_calls(log_dir):
    return [json.loads(file.read_text()) for file in log_dir.iterdir()]


def test_calls_model_once_per_notebook_with_full_source(spark, tables, tmp_path):
    source = "{language} $1 \\1 {code}" * 10_000
    inventory = make_df(
        spark, schemas.INVENTORY, [notebook("/n", source, language="sql")]
    )
    model = make_logging_model(tmp_path, lambda request: make_reply(("SELECT_STAR", 3)))
    template = PromptTemplate("sys", "{language}: {code} {x}")
    run = analyze_with_model(tables, inventory, model, template)
    for report in run.reports.values():
        report.collect()

    assert collect_rows(run.table, "severity_score", "model_used") == [
        (3, "test-model")
    ]
    (logged_call,) = read_logged_calls(tmp_path)
    assert (
        logged_call["model"],
        logged_call["max_tokens"],
        logged_call["temperature"],
    ) == ("test-model", 8192, 0.1)
    assert logged_call["messages"] == [
        {"role": "system", "content": "sys"},
        {"role": "user", "content": f"sql: {source} {{x}}"},
    ]


def test_failures_are_retried_and_isolated_per_row_without_leaking_secrets(
    spark, tables
):
    def client(request):
        match request.notebook_id:
            case "id:/n0" if request.attempt < 2:
                raise CallError("busy")
            case "id:/n1":
                raise CallError(f"busy {request.attempt}")
            case "id:/n2":
                raise CallError("too long", retryable=False)
            case "id:/n3":
                raise ConnectionError("refused with token made-up-secret")
            case "id:/n4":
                return None
        return "half an emoji \ud83d"

    policy = CallPolicy(max_attempts=3, backoff_seconds=0.01)
    responses = run_inference(
        tables, make_inventory_df(spark, 5), Model("m", lambda: client), policy=policy
    )
    assert collect_rows(
        responses.saved, "notebook_path", "attempts", "reply", "error"
    ) == [
        ("/n0", 2, "half an emoji ?", None),
        ("/n1", 3, None, "busy 3"),
        ("/n2", 1, None, "too long"),
        ("/n3", 3, None, "ConnectionError"),
        ("/n4", 1, None, None),
    ]


def test_calls_run_concurrently_within_limit(spark, tables, tmp_path):
    model = make_logging_model(tmp_path, lambda request: time.sleep(0.03))
    policy = CallPolicy(max_tasks=2, calls_per_task=2)
    run_inference(tables, make_inventory_df(spark, 40), model, policy=policy)
    calls = read_logged_calls(tmp_path)
    events = sorted(
        [(c["began"], 1) for c in calls] + [(c["ended"], -1) for c in calls]
    )
    assert len(calls) == 40
    assert 2 <= max(accumulate(delta for _, delta in events)) <= 4


@pytest.mark.parametrize("wave_size", [15, 6], ids=["scanned", "staged"])
def test_interrupted_analysis_resumes_without_duplicate_calls(
    spark, tables, tmp_path, wave_size
):
    tables.append(RESULTS, make_df(spark, schemas.RESULTS, [result("/old")]))
    job_args = (tables, make_inventory_df(spark, 30), make_logging_model(tmp_path))
    policy = CallPolicy(wave_size=wave_size)

    partial_run = analyze_with_model(*job_args, policy=policy, max_waves=1)
    assert not partial_run.written and collect_rows(
        partial_run.table, "notebook_path"
    ) == [("/old",)]
    assert 0 < len(read_logged_calls(tmp_path)) < 30

    for _ in range(2):
        assert analyze_with_model(*job_args, policy=policy).table.count() == 30
        assert (
            len(read_logged_calls(tmp_path))
            == tables.read(RESPONSES_TABLE).count()
            == 30
        )


def test_saved_batches_survive_crash(spark, tables, tmp_path):
    healthy_model = make_logging_model(tmp_path)

    def connect_only_once():
        if os.listdir(tmp_path):
            raise RuntimeError("endpoint gone")
        return healthy_model.connect()

    inventory = make_inventory_df(spark, 20)
    policy = CallPolicy(max_tasks=1, wave_size=10)
    with pytest.raises(PythonException, match="endpoint gone"):
        run_inference(
            tables,
            inventory,
            replace(healthy_model, connect=connect_only_once),
            policy=policy,
        )
    assert 0 < tables.read(RESPONSES_TABLE).count() < 20

    assert (
        analyze_with_model(
            tables, inventory, healthy_model, policy=policy
        ).table.count()
        == 20
    )
    assert len(read_logged_calls(tmp_path)) == 20


def test_inference_reruns_only_when_source_or_config_changes(spark, tables, tmp_path):
    model = make_logging_model(tmp_path)
    analyze_with_model(tables, make_inventory_df(spark, 3), model)
    updated_inventory = make_df(
        spark,
        schemas.INVENTORY,
        [notebook("/n0"), notebook("/n1", extracted_at=timestamp_at(9))],
    )
    assert analyze_with_model(tables, updated_inventory, model).table.count() == 2
    assert (
        analyze_with_model(
            tables, updated_inventory, replace(model, temperature=0.5)
        ).table.count()
        == 2
    )
    call_counts = Counter(entry["notebook_id"] for entry in read_logged_calls(tmp_path))
    assert call_counts == {"id:/n0": 2, "id:/n1": 3, "id:/n2": 1}


def test_task_retry_saves_each_response_once(spark, tables):
    def client(request):
        if request.notebook_id == "id:/n7" and TaskContext.get().attemptNumber() == 0:
            os._exit(1)
        return str(TaskContext.get().attemptNumber())

    model = Model("m", lambda: client)
    policy = CallPolicy(max_tasks=2)
    saved_df = run_inference(
        tables, make_inventory_df(spark, 20), model, policy=policy
    ).saved
    replies = dict(collect_rows(saved_df, "notebook_path", "reply"))
    assert saved_df.count() == len(replies) == 20 and replies["/n7"] == "1"


def test_failed_calls_rerun_only_with_retry_failed(spark, tables, tmp_path):
    def simulate_outage(request):
        if request.notebook_id == "id:/n0":
            raise CallError("down")
        return make_reply(("OTHER", 1))

    recovered_model = make_logging_model(
        tmp_path, lambda request: make_reply(("OTHER", 2))
    )

    def compute_scores(model, **options):
        run = analyze_with_model(tables, make_inventory_df(spark, 2), model, **options)
        return [
            score
            for _, score in collect_rows(run.table, "notebook_path", "severity_score")
        ]

    assert (
        compute_scores(make_logging_model(tmp_path, simulate_outage))
        == compute_scores(recovered_model)
        == [0, 1]
    )
    assert compute_scores(recovered_model, retry_failed=True) == [2, 1]


def test_share_calls_deduplicates_requests_for_identical_notebooks(
    spark, tables, tmp_path
):
    rows = [
        *(notebook(f"/copy{n}") for n in range(9)),
        notebook("/other", language="r"),
    ]
    model = make_logging_model(
        tmp_path, lambda request: make_reply(reasoning=request.notebook_id)
    )
    run = analyze_with_model(
        tables, make_df(spark, schemas.INVENTORY, rows), model, share_calls=True
    )
    assert Counter(collect_rows(run.table, "reasoning")) == {
        ("id:/copy0",): 9,
        ("id:/other",): 1,
    }
    assert len(read_logged_calls(tmp_path)) == 2


def test_empty_inventory_clears_results(spark, tables, tmp_path):
    tables.append(RESULTS, make_df(spark, schemas.RESULTS, [result("/old")]))
    analyze_with_model(
        tables, make_inventory_df(spark, 0), make_logging_model(tmp_path)
    )
    assert (
        tables.read(RESULTS).isEmpty()
        and tables.read(RESULTS).schema == schemas.RESULTS
    )


def test_resume_analysis_splits_two_notebooks_across_two_runs(spark, tmp_path):
    write_tables(tmp_path, {"notebooks_inventory": [notebook("/a"), notebook("/b")]})
    resumed_df = analysis.resume_analysis(spark, str(tmp_path))
    assert collect_rows(resumed_df, "saved_answers", "run_no") == [(1, 1), (1, 2)]


def test_call_policy_rejects_zero_max_attempts():
    with pytest.raises(ValueError, match="max_attempts"):
        CallPolicy(max_attempts=0)


def test_hosted_model_uses_chat_completions_api(spark, tables):
    def send(request, timeout):
        assert request.full_url == "https://models.example/v1/chat/completions"
        body = json.loads(request.data)
        assert list(body) == ["model", "messages", "max_tokens", "temperature"]
        reply = json.dumps({"optimized_code": body["messages"][1]["content"]})
        return io.StringIO(json.dumps({"choices": [{"message": {"content": reply}}]}))

    model = hosted_model(
        "hosted", "https://models.example/v1/", token_variable=None, send=send
    )
    run = analyze_with_model(
        tables, make_inventory_df(spark, 2), model, PromptTemplate("", "{code}")
    )
    assert (
        collect_rows(run.table, "optimized_code", "model_used")
        == [("x = 1", "hosted")] * 2
    )


def test_usage_report_aggregates_saved_calls(spark, tables):
    attempts = Counter()

    def send(request, timeout):
        attempts["made"] += 1
        if attempts["made"] == 1:
            raise urllib.error.HTTPError(request.full_url, 429, "", {}, None)
        choice = {"message": {"content": "{}"}, "finish_reason": "length"}
        usage = {"prompt_tokens": 100, "completion_tokens": 7}
        return io.StringIO(json.dumps({"choices": [choice], "usage": usage}))

    model = hosted_model(
        "hosted", "https://models.example", token_variable=None, send=send
    )
    policy = CallPolicy(max_attempts=2, backoff_seconds=0, max_tasks=1)
    run_inference(tables, make_inventory_df(spark, 2), model, policy=policy)
    calls = read_call_log(tables)
    assert calls.schema.simpleString() == schemas.REPLIES.simpleString()
    assert calls.filter("finish_reason = 'length' AND latency_ms >= 0").count() == 2
    assert collect_rows(usage_by_folder(calls).drop("folder", "call_day")) == [
        (3, 1, 2, 200, 14, 0)
    ]


def test_responses_are_saved_in_batches_by_default(spark, tables):
    model = Model("m", lambda: lambda request: "{}")
    policy = CallPolicy(max_tasks=1)
    responses = run_inference(
        tables, make_inventory_df(spark, 3000), model, policy=policy, max_waves=1
    )
    assert not responses.complete and 1000 < responses.saved.count() <= 2000


def test_live_query_uses_endpoint_from_session_config(spark, tmp_path, monkeypatch):
    # A file URL returns the file's content for every request, so no server is needed.
    response = {"choices": [{"message": {"content": make_reply(("SKEW", 7))}}]}
    (tmp_path / "chat").mkdir()
    (tmp_path / "chat" / "completions").write_text(json.dumps(response))
    write_tables(tmp_path, {"notebooks_inventory": [notebook("/n")]})
    monkeypatch.setitem(spark.sparkContext.environment, TOKEN_VARIABLE, "made-up-token")
    session = spark.newSession()
    session.conf.set(analysis.ENDPOINT_SETTING, tmp_path.as_uri())
    session.conf.set(analysis.MODEL_SETTING, "hosted")

    results = analysis.analyze_notebooks_live(session, str(tmp_path))
    assert collect_rows(results, "issue_categories", "model_used") == [
        (["SKEW"], "hosted")
    ]


@pytest.mark.parametrize(
    ("status", "retryable"), [(429, True), (503, True), (401, False)]
)
def test_http_error_exposes_only_status_code(monkeypatch, status, retryable):
    def send(request, timeout):
        authorization = request.get_header("Authorization")
        assert authorization == "Bearer made-up-token"
        raise urllib.error.HTTPError(request.full_url, status, authorization, {}, None)

    monkeypatch.setenv(TOKEN_VARIABLE, "made-up-token")
    with pytest.raises(CallError) as exc_info:
        hosted_model("m", "https://models.example", send=send).connect()(REQUEST)
    assert (str(exc_info.value), exc_info.value.retryable) == (
        f"HTTP {status}",
        retryable,
    )


def test_missing_token_fails_before_any_call(monkeypatch):
    monkeypatch.delenv(TOKEN_VARIABLE, raising=False)
    with pytest.raises(RuntimeError, match=TOKEN_VARIABLE):
        hosted_model("m", "https://models.example").connect()
