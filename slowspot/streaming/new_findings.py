"""Streaming job that flags notebook edits that introduce an anti-pattern."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slowspot.functions.columns import bind_once
from slowspot.functions.notebook_text import live_code
from slowspot.operators.extraction import decode_exports, split_sources
from slowspot.operators.grouping import latest_per_key, with_previous_value
from slowspot.operators.rules import TEXT_RULES
from slowspot.schemas import EXPORTS_ORDER, LONG, LONGS, STRING, TIMESTAMP, schema
from slowspot.scratch import materialize
from slowspot.streaming.job import StreamJob

# Both arrays hold one finding count per rule in TEXT_RULES.
VERSIONS_SCHEMA = schema(
    export_id=LONG,
    notebook_path=STRING,
    exported_at=TIMESTAMP,
    counts=LONGS,
    previous=LONGS,
)
_VERSION_COLUMNS = ("export_id", "notebook_path", "exported_at", "counts")


class NewFindingsStream(StreamJob):
    """Audits each valid export once and compares it with the previous export of the same path.

    Only finding counts are stored, never source code. A late-arriving export is inserted into its
    path's history in event-time order, and the next export's previous counts are updated.
    """

    def __init__(self, exports: DataFrame, folder: str):
        super().__init__(exports, folder)
        self._versions = self._keyed_table(
            "versions", VERSIONS_SCHEMA, "export_id", bucket_by="notebook_path"
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        valid_exports, _ = split_sources(decode_exports(batch_df))
        with_counts = valid_exports.withColumn("counts", _counts(F.col("code_content")))
        incoming = materialize(with_counts.select(*_VERSION_COLUMNS), "versions")
        histories = (
            incoming.unionByName(
                self._neighbours(incoming, batch_id), allowMissingColumns=True
            )
            .groupBy(*_VERSION_COLUMNS)
            .agg(
                F.max("previous").alias("stored"),
                F.max("is_settled").alias("is_settled"),
            )
        )
        zero_counts = F.array_repeat(F.lit(0).cast(LONG), len(TEXT_RULES))
        updates = (
            with_previous_value(
                histories, "notebook_path", EXPORTS_ORDER, "counts", "previous"
            )
            .withColumn("previous", F.coalesce("previous", zero_counts))
            .filter(
                F.col("is_settled").isNull()
                & ~F.col("previous").eqNullSafe(F.col("stored"))
            )
        )
        self._versions.upsert(updates, batch_id)

    def table(self) -> DataFrame:
        category_counts = F.arrays_zip(
            F.lit([rule.category for rule in TEXT_RULES]).alias("category"),
            F.col("previous").alias("previous_count"),
            F.col("counts").alias("finding_count"),
        )
        return (
            self._versions.read()
            .select("*", F.inline(category_counts))
            .filter(F.col("finding_count") > F.col("previous_count"))
            .select(
                "export_id",
                "category",
                "notebook_path",
                "exported_at",
                "previous_count",
                "finding_count",
            )
        )

    def _neighbours(self, incoming: DataFrame, batch_id: int) -> DataFrame:
        """Return the stored versions a batch affects, plus the preceding version of each path.

        The preceding version is flagged ``is_settled``. When exports arrive in order, this returns
        one row per path, regardless of history length.
        """
        earliest = incoming.groupBy("notebook_path").agg(
            F.min("exported_at").alias("first_arrival")
        )
        is_earlier = F.col("exported_at") < F.col("first_arrival")

        def select_versions(versions: DataFrame, paths: DataFrame) -> DataFrame:
            matched = versions.join(paths, "notebook_path")
            predecessors = latest_per_key(
                matched.filter(is_earlier), "notebook_path", EXPORTS_ORDER
            )
            # Stored versions always have previous counts, so null is a sentinel for predecessors.
            flagged = predecessors.drop("previous")
            return matched.filter(~is_earlier).unionByName(
                flagged, allowMissingColumns=True
            )

        stored = self._versions.lookup(earliest, batch_id, select_versions)
        return stored.withColumn("is_settled", F.when(F.col("previous").isNull(), True))


def _counts(source: Column) -> Column:
    def count_per_rule(code: Column) -> Column:
        return F.array(*(rule.text.count(code) for rule in TEXT_RULES))

    return bind_once(live_code(source), count_per_rule).cast(LONGS)
