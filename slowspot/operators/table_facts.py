"""Size and partition metadata that the rules need for the tables a notebook reads."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slowspot.functions.code_patterns import tables_read

# A table below this size should be broadcast in a join.
SMALL_TABLE_BYTES = 10 * 1024 * 1024
# Spark looks up keys in a map literal by linear scan. Beyond this many tables, a join is cheaper.
INLINE_TABLES = 2_000

_FACTS_TYPE = "map<string, struct<small: boolean, partition_column: string>>"


def attach_table_facts(
    notebooks: DataFrame,
    table_meta: DataFrame,
    key: Sequence[str] = ("notebook_id",),
    inline_limit: int = INLINE_TABLES,
) -> tuple[DataFrame, Column]:
    """Return the notebooks and a map column from table name to ``(small, partition_column)``.

    Metadata for up to ``inline_limit`` tables is inlined as a literal, which avoids shuffling the
    source code. Above that, it is joined to the table names each notebook references, with ``key``
    identifying the notebook.
    """
    is_small = F.coalesce(F.col("size_bytes") < SMALL_TABLE_BYTES, F.lit(False))
    facts = table_meta.filter(is_small | F.col("partition_column").isNotNull()).select(
        "table_name",
        F.struct(is_small.alias("small"), "partition_column").alias("facts"),
    )
    rows = facts.take(inline_limit + 1)
    if len(rows) <= inline_limit:
        facts_json = json.dumps({name: metadata.asDict() for name, metadata in rows})
        return notebooks, F.from_json(F.lit(facts_json), _FACTS_TYPE)

    referenced_table = F.explode(F.array_distinct(tables_read(F.col("code_content"))))
    facts_map = F.map_from_entries(F.collect_list(F.struct("table_name", "facts")))
    facts_by_notebook = (
        notebooks.select(*key, referenced_table.alias("table_name"))
        .join(facts, "table_name")
        .groupBy(*key)
        .agg(facts_map.alias("table_facts"))
    )
    return notebooks.join(facts_by_notebook, list(key), "left"), F.col("table_facts")
