"""Queries on ``%run`` dependencies between notebooks."""

from pyspark.sql import DataFrame, SparkSession

from slowspot.operators import includes
from slowspot.sources.datasets import Datasets


def include_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges of the include graph, flagging targets missing from the inventory."""
    return includes.include_links(Datasets(spark, data_dir).inventory)


def inherited_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum severity across each notebook and its transitive includes."""
    data = Datasets(spark, data_dir)
    return includes.inherited_severity(data.inventory, data.results)


def include_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the direct and transitive dependents of each included notebook."""
    data = Datasets(spark, data_dir)
    return includes.include_reach(data.inventory, data.results)
