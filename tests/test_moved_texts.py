"""Tests that jobs minimize shuffle and write volume for text columns. All text is synthetic."""

import random

import pyarrow.parquet as pq
import pytest

from slowspot import schemas, scratch
from slowspot.operators import grouping, merges
from slowspot.operators.inference import CallPolicy, Model
from slowspot.plans.ask import RESPONSES_TABLE, run_inference
from slowspot.sources.catalog import RESULTS, AuditTables
from slowspot.vocabulary import FAILED_IMPACT, FAILED_REASONING
from tests.builders import timestamp_at, make_df, notebook, result, collect_rows

TEXTS = {f"/n{n}": random.Random(n).randbytes(5_000).hex() for n in range(40)}
TEXT_BYTES = sum(map(len, TEXTS.values()))
FAILED_RESULT_FIELDS = {
    "estimated_impact": FAILED_IMPACT,
    "reasoning": FAILED_REASONING,
}
ECHO_MODEL = Model("m", lambda: lambda request: request.messages[-1]["content"])


@pytest.fixture
def plain(spark):
    """Return a session with adaptive query execution and automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


def make_inventory_df(spark):
    return make_df(spark, schemas.INVENTORY, map(notebook, TEXTS, TEXTS.values()))


def get_shuffle_bytes(df):
    def sum_shuffle_bytes(node):
        metric = node.metrics().get("shuffleBytesWritten")
        children = node.children()
        child_bytes = sum(
            sum_shuffle_bytes(children.apply(n)) for n in range(children.size())
        )
        return child_bytes + (metric.get().value() if metric.isDefined() else 0)

    df.collect()
    return sum_shuffle_bytes(df._jdf.queryExecution().executedPlan())


def test_updated_results_are_not_shuffled(plain):
    rows = [result(path, optimized_code=text) for path, text in TEXTS.items()]
    existing_df, incoming_df = (
        make_df(plain, schemas.RESULTS, subset) for subset in (rows[1:], rows[:-1])
    )
    merged_df = merges.merge_results(existing_df, incoming_df)
    assert dict(collect_rows(merged_df, "notebook_path", "optimized_code")) == TEXTS
    assert 0 < get_shuffle_bytes(merged_df) < TEXT_BYTES / 4


def test_merge_results_is_correct_with_bitmap_hash_collisions(spark, monkeypatch):
    monkeypatch.setattr(grouping, "_BITMAP_WORDS", 1)
    existing_rows = [
        result(f"/{n}", version, analyzed_at=timestamp_at(version))
        for n in range(90)
        for version in (1, 2)
    ]
    incoming_rows = [
        result(f"/{n}", 9, **({} if n % 5 else FAILED_RESULT_FIELDS))
        for n in range(10, 100)
    ]
    merge_inputs = (
        [*existing_rows, result(None, 2)],
        [*incoming_rows, result(None, 9)],
    )
    merged_df = merges.merge_results(
        *(make_df(spark, schemas.RESULTS, rows) for rows in merge_inputs)
    )

    expected = [
        (None, 2, "kept"),
        (None, 9, "inserted"),
        *((f"/{n}", 2, "kept") for n in range(90) if n < 10 or n % 5 == 0),
        *((f"/{n}", 9, "updated") for n in range(10, 90) if n % 5),
        *((f"/{n}", 9, "inserted") for n in range(90, 100)),
    ]
    actual = collect_rows(merged_df, "notebook_path", "severity_score", "action")
    assert actual == sorted(expected, key=repr)


def test_restart_does_not_shuffle_saved_replies(plain):
    tables = AuditTables.fresh(plain)
    inventory = make_inventory_df(plain)
    first_run_rows = collect_rows(
        run_inference(tables, inventory, ECHO_MODEL).saved, "notebook_path", "reply"
    )
    saved_df = run_inference(
        tables, inventory.filter("notebook_path != '/n0'"), ECHO_MODEL
    ).saved
    assert collect_rows(saved_df, "notebook_path", "reply") == first_run_rows[1:]
    assert 0 < get_shuffle_bytes(saved_df) < TEXT_BYTES / 4


def test_batches_are_staged_at_configured_size_without_shuffle(
    spark, tables, monkeypatch, capsys
):
    materialize = scratch.materialize
    append = AuditTables.append
    row_counts = []

    def explain_and_materialize(df, *args, **kwargs):
        df.explain()
        return materialize(df, *args, **kwargs)

    def append_and_count(self, name, df):
        append(self, name, df)
        row_counts.append(self.read(name).count())

    monkeypatch.setattr(scratch, "materialize", explain_and_materialize)
    monkeypatch.setattr(AuditTables, "append", append_and_count)
    inventory = materialize(make_inventory_df(spark).coalesce(1), "inventory")
    run_inference(
        tables, inventory, ECHO_MODEL, policy=CallPolicy(max_tasks=2, wave_size=8)
    )

    plan = capsys.readouterr().out
    assert "Scan" in plan and "Exchange" not in plan
    assert row_counts == [8, 16, 24, 32, 40]
    assert {
        path for (path,) in collect_rows(tables.read(RESPONSES_TABLE), "notebook_path")
    } == set(TEXTS)


@pytest.mark.parametrize(("chosen", "codec"), [(None, "ZSTD"), ("gzip", "GZIP")])
def test_compression_defaults_to_zstd_unless_session_sets_codec(plain, chosen, codec):
    if chosen:
        plain.conf.set("spark.sql.parquet.compression.codec", chosen)
    tables = AuditTables.fresh(plain)
    df = make_df(plain, schemas.RESULTS, [result("/a")])
    tables.overwrite(RESULTS, df)
    tables.append(RESULTS, df)
    footers = map(pq.read_metadata, tables.read(RESULTS).inputFiles())
    actual = [
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    ]
    assert actual == [codec, codec]
