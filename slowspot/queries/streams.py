"""Streaming queries that process all available input and return the final table."""

from pyspark.sql import DataFrame, SparkSession

from slowspot.scratch import new_scratch_path
from slowspot.sources.datasets import Datasets
from slowspot.streaming.call_health import CallHealthStream
from slowspot.streaming.inventory import InventoryStream
from slowspot.streaming.new_findings import NewFindingsStream
from slowspot.streaming.overdue import OverdueStream
from slowspot.streaming.patterns import PatternStream
from slowspot.streaming.results import ResultsStream


def stream_exports_to_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid source of each notebook in the workspace."""
    data = Datasets(spark, data_dir)
    scratch_dir = new_scratch_path(spark, "stream")
    return InventoryStream(
        data.stream("notebook_exports"), data.objects, scratch_dir
    ).catch_up()


def stream_new_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert when an anti-pattern's count rises between consecutive notebook versions."""
    data = Datasets(spark, data_dir)
    scratch_dir = new_scratch_path(spark, "stream")
    return NewFindingsStream(data.stream("notebook_exports"), scratch_dir).catch_up()


def stream_replies_to_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result of the latest model call for each notebook with at least one call."""
    data = Datasets(spark, data_dir)
    scratch_dir = new_scratch_path(spark, "stream")
    return ResultsStream(
        data.stream("model_replies"), data.inventory, scratch_dir
    ).catch_up()


def stream_model_call_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly endpoint metrics: calls, errors, truncated replies, tokens and latency."""
    data = Datasets(spark, data_dir)
    scratch_dir = new_scratch_path(spark, "stream")
    return CallHealthStream(data.stream("model_replies"), scratch_dir).catch_up()


def stream_overdue_analyses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the notebooks with no model reply within an hour of extraction."""
    data = Datasets(spark, data_dir)
    scratch_dir = new_scratch_path(spark, "stream")
    inventory = data.stream("notebooks_inventory")
    replies = data.stream("model_replies")
    return OverdueStream(inventory, replies, scratch_dir).catch_up()


def stream_pattern_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pattern counts and priorities from the latest result for each path."""
    data = Datasets(spark, data_dir)
    scratch_dir = new_scratch_path(spark, "stream")
    return PatternStream(
        data.stream("analysis_results"), data.guidance, scratch_dir
    ).catch_up()
