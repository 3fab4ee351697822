"""Explicit schemas for every table the audit reads or writes. All columns are nullable."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
BINARY = BinaryType()
TIMESTAMP = TimestampType()
STRINGS = ArrayType(STRING)
LONGS = ArrayType(LONG)


def schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Output tables written by the audit.

INVENTORY = schema(
    notebook_id=STRING,
    notebook_path=STRING,
    notebook_name=STRING,
    language=STRING,
    code_content=STRING,
    size_bytes=LONG,
    extracted_at=TIMESTAMP,
)
RESULTS = schema(
    notebook_id=STRING,
    notebook_path=STRING,
    severity_score=INT,
    estimated_impact=STRING,
    issue_categories=STRINGS,
    reasoning=STRING,
    optimized_code=STRING,
    model_used=STRING,
    analyzed_at=TIMESTAMP,
)
PATTERNS = schema(
    pattern_name=STRING,
    occurrence_count=INT,
    avg_severity=DOUBLE,
    affected_notebooks=STRINGS,
    fix_guidance=STRING,
    updated_at=TIMESTAMP,
)
CALL_RECORD = schema(
    error=STRING,
    finish_reason=STRING,
    prompt_tokens=INT,
    completion_tokens=INT,
    latency_ms=INT,
    replied_at=TIMESTAMP,
)
RESPONSES = schema(
    notebook_id=STRING,
    notebook_path=STRING,
    extracted_at=TIMESTAMP,
    attempts=INT,
    reply=STRING,
    error=STRING,
    request_setup=STRING,
    run_no=INT,
    calls=ArrayType(CALL_RECORD),
)

# Input tables supplied by the user: a workspace snapshot, call logs and configuration.

WORKSPACE_OBJECTS = schema(
    path=STRING,
    parent_path=STRING,
    object_type=STRING,
    language=STRING,
    list_error=STRING,
)
EXPORTS = schema(
    export_id=LONG,
    notebook_path=STRING,
    content_b64=STRING,
    error=STRING,
    exported_at=TIMESTAMP,
)
REPLIES = schema(
    call_id=LONG,
    notebook_id=STRING,
    notebook_path=STRING,
    reply=STRING,
    error=STRING,
    finish_reason=STRING,
    prompt_tokens=INT,
    completion_tokens=INT,
    latency_ms=INT,
    replied_at=TIMESTAMP,
)
SCAN_ROOTS = schema(root_id=LONG, root_path=STRING)
GUIDANCE = schema(pattern_name=STRING, fix_guidance=STRING)
TEMPLATES = schema(template_name=STRING, system_text=STRING, user_template=STRING)
CUSTOM_RULES = schema(rule_name=STRING, rule_pattern=STRING, severity=INT)
TABLE_META = schema(table_name=STRING, size_bytes=LONG, partition_column=STRING)

# Ordering columns for deduplication: the row that sorts highest is the latest for its key.

INVENTORY_ORDER = ("extracted_at", "notebook_id")
RESULTS_ORDER = ("analyzed_at", "notebook_id")
EXPORTS_ORDER = ("exported_at", "export_id")
REPLIES_ORDER = ("replied_at", "call_id")

# Result columns populated by the analysis.
VERDICT_COLUMNS = (
    "severity_score",
    "estimated_impact",
    "issue_categories",
    "reasoning",
    "optimized_code",
)
