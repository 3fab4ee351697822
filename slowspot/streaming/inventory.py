"""Streaming job that maintains the latest source of each notebook from incoming exports."""

from pyspark.sql import DataFrame

from slowspot.operators.discovery import list_notebooks
from slowspot.operators.extraction import decode_exports, split_sources
from slowspot.operators.grouping import latest_per_key
from slowspot.schemas import EXPORTS_ORDER, LONG, STRING, TIMESTAMP, schema
from slowspot.streaming.job import StreamJob

SOURCES_SCHEMA = schema(
    notebook_path=STRING,
    notebook_name=STRING,
    language=STRING,
    code_content=STRING,
    size_bytes=LONG,
    export_id=LONG,
    exported_at=TIMESTAMP,
)
QUARANTINE_SCHEMA = schema(
    export_id=LONG,
    notebook_path=STRING,
    exported_at=TIMESTAMP,
    status=STRING,
    error=STRING,
)


class InventoryStream(StreamJob):
    """Upserts each notebook's latest valid export and quarantines failed or undecodable ones."""

    def __init__(self, exports: DataFrame, objects: DataFrame, folder: str):
        super().__init__(exports, folder)
        self._notebooks = list_notebooks(objects)
        self._sources = self._keyed_table(
            "sources", SOURCES_SCHEMA, "notebook_path", EXPORTS_ORDER
        )
        self.quarantine = self._keyed_table(
            "quarantine", QUARANTINE_SCHEMA, "export_id"
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        decoded = decode_exports(batch_df).persist()
        try:
            valid_exports, failed_exports = split_sources(decoded)
            self.quarantine.upsert(failed_exports, batch_id)
            # Deduplicate first so that frequently exported paths do not skew the join.
            latest_exports = latest_per_key(
                valid_exports, "notebook_path", EXPORTS_ORDER
            )
            self._sources.upsert(
                latest_exports.join(self._notebooks, "notebook_path"), batch_id
            )
        finally:
            decoded.unpersist()

    def table(self) -> DataFrame:
        return self._sources.read()
