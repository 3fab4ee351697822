"""Tests that streams match their batch SQL regardless of arrival order, batching or crashes."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from slowspot import schemas
from slowspot.queries import streams_sql
from slowspot.sources import hadoop_fs
from slowspot.sources.datasets import SCHEMAS, Datasets
from slowspot.streaming.call_health import CallHealthStream
from slowspot.streaming.inventory import InventoryStream
from slowspot.streaming.keyed_table import BUCKETS, KeyedTable
from slowspot.streaming.new_findings import NewFindingsStream
from slowspot.streaming.overdue import OverdueStream
from slowspot.streaming.patterns import PatternStream
from slowspot.streaming.results import ResultsStream
from tests import awkward
from tests.builders import (
    make_arrow_table,
    timestamp_at,
    call,
    make_export,
    make_df,
    notebook,
    result,
    collect_rows,
)
from tests.sql_support import assert_matches_sql

# (job class, streaming input tables, static lookup tables, name of the equivalent batch SQL)
JOBS = [
    (
        InventoryStream,
        ["notebook_exports"],
        ["workspace_objects"],
        "STREAM_EXPORTS_TO_INVENTORY",
    ),
    (NewFindingsStream, ["notebook_exports"], [], "STREAM_NEW_FINDINGS"),
    (
        ResultsStream,
        ["model_replies"],
        ["notebooks_inventory"],
        "STREAM_REPLIES_TO_RESULTS",
    ),
    (CallHealthStream, ["model_replies"], [], "STREAM_MODEL_CALL_HEALTH"),
    (
        OverdueStream,
        ["notebooks_inventory", "model_replies"],
        [],
        "STREAM_OVERDUE_ANALYSES",
    ),
    (
        PatternStream,
        ["analysis_results"],
        ["pattern_guidance"],
        "STREAM_PATTERN_TOTALS",
    ),
]


class LandingFolder:
    """A landing directory that simulates Parquet files arriving for streaming source tables."""

    def __init__(self, spark, folder):
        self.data = Datasets(spark, folder)
        self.folder = folder
        self.job_folder = folder / "job"

    def deliver(self, table_name, rows):
        table_dir = self.folder / f"{table_name}.parquet"
        table_dir.mkdir(exist_ok=True)
        file_path = table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
        pq.write_table(make_arrow_table(SCHEMAS[table_name], rows), file_path)
        return self.data.stream(table_name)


@pytest.fixture
def inbox(spark, tmp_path):
    return LandingFolder(spark, tmp_path)


@pytest.mark.parametrize(("job", "streamed", "static", "statement"), JOBS)
def test_stream_matches_batch_sql_with_out_of_order_data_restarts_and_replay(
    spark, inbox, awkward_folder, job, streamed, static, statement
):
    class CrashingJob(job):
        def process(self, batch_df, batch_id):
            super().process(batch_df, batch_id)
            raise RuntimeError("lost before the commit")

    rows_by_table = awkward.tables()
    for name in streamed:
        random.Random(1).shuffle(rows_by_table[name])
    lookup_dfs = [Datasets(spark, awkward_folder).read(name) for name in static]
    for batch_index in range(3):
        stream_dfs = [
            inbox.deliver(name, rows_by_table[name][batch_index::3])
            for name in streamed
        ]
        if batch_index == 1:
            with pytest.raises(StreamingQueryException, match="lost before the commit"):
                CrashingJob(*stream_dfs, *lookup_dfs, inbox.job_folder).catch_up()
        output_df = job(*stream_dfs, *lookup_dfs, inbox.job_folder).catch_up()
    assert_matches_sql(output_df, awkward_folder, getattr(streams_sql, statement))


def test_late_export_corrects_alert_for_next_export(inbox):
    def process_exports(*exports):
        job = NewFindingsStream(
            inbox.deliver("notebook_exports", exports), inbox.job_folder
        )
        return collect_rows(
            job.catch_up(), "export_id", "previous_count", "finding_count"
        )

    assert process_exports(
        make_export(1, "/n"), make_export(3, "/n", "a.collect()")
    ) == [(3, 0, 1)]
    assert process_exports(make_export(2, "/n", "a.collect(); b.collect()")) == [
        (2, 0, 2)
    ]


def test_pattern_is_removed_when_no_occurrences_remain(spark, inbox):
    def process_results(*results):
        stream_df = inbox.deliver("analysis_results", results)
        guidance_df = make_df(spark, schemas.GUIDANCE)
        return collect_rows(
            PatternStream(stream_df, guidance_df, inbox.job_folder).catch_up(),
            "pattern_name",
        )

    assert process_results(result("/n", 9, ["A"])) == [("A",)]
    assert process_results(result("/n", 2, ["B"], analyzed_at=timestamp_at(1))) == [
        ("B",)
    ]


def test_invalid_exports_are_quarantined_once(spark, inbox):
    exports = [
        make_export(1, "/n", error="denied"),
        make_export(2, "/n", content_b64="A"),
        make_export(3, "/n", ""),
    ]
    objects_df = make_df(spark, schemas.WORKSPACE_OBJECTS)
    job = InventoryStream(
        inbox.deliver("notebook_exports", exports * 2), objects_df, inbox.job_folder
    )
    job.catch_up()
    quarantined = collect_rows(job.quarantine.read(), "export_id", "error")
    assert quarantined == [(1, "denied"), (2, "invalid_base64")]


def test_running_stream_ingests_new_files_and_quarantines_unmatched_replies(
    spark, inbox
):
    inventory_df = make_df(spark, schemas.INVENTORY, [notebook("/n")])
    replies_df = inbox.deliver("model_replies", [call(1, "/stray")])
    job = ResultsStream(replies_df, inventory_df, inbox.job_folder)
    query = job.start()
    try:
        query.processAllAvailable()
        inbox.deliver("model_replies", [call(2, "/n")])
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_rows(job.table(), "call_id") == [(2,)]
    assert collect_rows(job.quarantine.read(), "call_id", "reply") == [(1, "{}")]


def test_notebook_is_overdue_only_after_deadline(inbox):
    job = OverdueStream(
        inbox.deliver("notebooks_inventory", [notebook("/n")]),
        inbox.deliver("model_replies", [call(1, "/n", error="busy")]),
        inbox.job_folder,
    )
    job.catch_up()
    assert job.table(as_of=timestamp_at(3600)).isEmpty()
    assert collect_rows(job.table(as_of=timestamp_at(3601)), "failed_calls") == [(1,)]


def test_late_and_duplicate_calls_are_counted_exactly_once(inbox):
    next_year_call = call(3, "/n", replied_at=timestamp_at(365 * 86_400))
    for calls in (
        [call(1, "/n"), next_year_call],
        [next_year_call],
        [call(1, "/n"), call(2, "/n")],
    ):
        hourly_df = CallHealthStream(
            inbox.deliver("model_replies", calls), inbox.job_folder
        ).catch_up()
    assert collect_rows(hourly_df, "hour_start", "calls") == [
        (timestamp_at(0), 2),
        (timestamp_at(365 * 86_400), 1),
    ]


def test_restarts_retain_two_snapshots_and_list_prior_application_files_as_superseded(
    spark, tmp_path, monkeypatch
):
    def restart(batch_id):
        table = KeyedTable(spark, str(tmp_path), schemas.schema(id=schemas.LONG), "id")
        table.upsert(spark.range(5), batch_id)
        return table

    for batch_id in range(10):
        assert restart(batch_id).superseded() == []
    assert len(list(tmp_path.glob("snapshot-*"))) == 2

    prior_app_paths = {str(folder) for folder in tmp_path.iterdir()}
    monkeypatch.setattr(hadoop_fs, "_lasting", {})
    assert (
        set([restart(batch_id) for batch_id in range(10, 14)][-1].superseded())
        == prior_app_paths
    )


def test_lookup_reads_only_matching_bucket(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), schemas.schema(id=schemas.LONG), "id", bucket_by="id"
    )
    table.upsert(spark.range(1000), 0)
    table.upsert(spark.range(8, 9), 1)
    keys_df = spark.range(7, 8)
    assert collect_rows(table.lookup(keys_df, before=2)) == [(7,)]
    assert (
        len(table.lookup(keys_df, 2, lambda stored_df, _: stored_df).inputFiles()) == 1
    )
    assert len(table.read().inputFiles()) == BUCKETS + 1


def test_keyed_table_compacts_and_ignores_uncommitted_writes(spark, tmp_path):
    schema = schemas.schema(key=schemas.LONG, value=schemas.LONG)
    uncommitted_dir = tmp_path / "changes-3-lost"
    uncommitted_dir.mkdir()
    table = KeyedTable(spark, str(tmp_path), schema, "key")
    expected = {}
    for batch_id in range(12):
        table.upsert(
            make_df(spark, schema, [{"key": batch_id % 5, "value": batch_id}]), batch_id
        )
        expected[batch_id % 5] = batch_id

    assert dict(collect_rows(table.read())) == expected
    assert dict(collect_rows(table.read(before=11))) == expected | {1: 6}
    assert not list(tmp_path.glob("snapshot-0-*")) and uncommitted_dir.exists()
