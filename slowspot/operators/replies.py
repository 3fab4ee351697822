"""Parse free-text model replies into typed findings, scores and results.

Parsing for stored results is lenient: missing keys get defaults and values are not range-checked.
Use :func:`with_violations` for strict validation.
"""

from datetime import datetime
from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slowspot import schemas, vocabulary
from slowspot.functions.columns import (
    bind_once,
    evaluate_once,
    expand_struct_once,
    empty_string_array,
)
from slowspot.functions.json_text import (
    EMPTY_OBJECT,
    EMPTY_STRING,
    as_number,
    as_objects,
    as_string,
    as_text,
    get_member,
    extract_object_span,
    parse_object,
)
from slowspot.functions.severity import analysis_failed, notebook_score
from slowspot.operators.grouping import join_prepartitioned, latest_per_key

_INT_LIMIT = 2**31


def deduplicate_calls(replies: DataFrame) -> DataFrame:
    """Deduplicate the call log by ``call_id`` to remove redelivered rows."""
    return replies.dropDuplicates(["call_id"])


def latest_calls(
    replies: DataFrame, *columns: str | Column, key: str = "notebook_id"
) -> DataFrame:
    """Return the given columns, call ID and timestamp of the latest call for each ``key``."""
    projected = replies.select(key, *schemas.REPLIES_ORDER, *columns)
    return latest_per_key(projected, key, schemas.REPLIES_ORDER)


def extract_json(calls: DataFrame) -> DataFrame:
    """Add a parse ``status`` and a ``payload`` column with the reply's JSON object, if valid."""

    def build_parse_result(span: Column) -> Column:
        status = (
            F.when(F.col("error").isNotNull(), "call_error")
            .when(span.isNull() | (span == ""), "no_json")
            .when(parse_object(span).isNull(), "invalid_json")
            .otherwise("ok")
        )
        return F.struct(status.alias("status"), span.alias("payload"))

    parsed = calls.select(
        "*",
        expand_struct_once(
            bind_once(extract_object_span(F.col("reply")), build_parse_result)
        ),
    )
    return parsed.withColumn(
        "payload", F.when(F.col("status") == "ok", F.col("payload"))
    )


def reply_issues(replies: DataFrame) -> DataFrame:
    """Return one row per issue in each parsable reply. Replies are parsed before any shuffle."""
    parsed = replies.filter(F.col("error").isNull()).select(
        "call_id",
        "notebook_id",
        "notebook_path",
        bind_once(_parse_payload(), _parse_issues).alias("issues"),
    )
    return (
        deduplicate_calls(parsed)
        .select("*", F.posexplode("issues").alias("index", "issue"))
        .select(
            "call_id",
            (F.col("index") + 1).alias("issue_no"),
            "notebook_id",
            "notebook_path",
            "issue.*",
        )
    )


def with_verdicts(responses: DataFrame) -> DataFrame:
    """Replace ``reply`` and ``error`` with the parsed verdict columns.

    Failed calls and unparsable replies get the default verdict for a failed analysis.
    """
    verdict = _build_verdict_column(responses.sparkSession.sparkContext)
    return responses.select("*", expand_struct_once(verdict)).drop("reply", "error")


def join_latest_verdicts(notebooks: DataFrame, replies: DataFrame) -> DataFrame:
    """Add the verdict of each notebook's latest call. Notebooks with no call are marked failed."""
    responses = latest_calls(replies, "reply", "error").drop(*schemas.REPLIES_ORDER)
    return with_verdicts(join_prepartitioned(notebooks, responses, "notebook_id"))


def join_latest_scores(notebooks: DataFrame, replies: DataFrame) -> DataFrame:
    """Add ``failed`` and, on success, the score and categories of each notebook's latest call.

    Replies are parsed map-side to avoid shuffling their text.
    """
    score_columns = (
        "severity_score",
        "issue_categories",
        analysis_failed().alias("failed"),
    )
    scores = latest_calls(with_verdicts(replies), *score_columns).drop(
        *schemas.REPLIES_ORDER
    )
    return notebooks.join(scores, "notebook_id", "left").fillna({"failed": True})


def build_results(
    verdicts: DataFrame, model_name: str | Column, run_time: datetime
) -> DataFrame:
    """Build rows for the results table."""
    run_metadata = {"model_used": F.lit(model_name), "analyzed_at": F.lit(run_time)}
    return verdicts.withColumns(run_metadata).select(*schemas.RESULTS.names)


def with_violations(calls: DataFrame, guidance: DataFrame) -> DataFrame:
    """Validate replies against the prompt's schema and add ``violations`` with counts by type.

    ``calls`` must have one row per ``call_id``. A category is known if it appears in ``guidance``.
    """

    def is_one_of(token: Column, allowed: list[str]) -> Column:
        return F.coalesce(as_string(token).isin(allowed), F.lit(False))

    def has_invalid_severity(issue: Column) -> Column:
        valid_severities = list(
            range(vocabulary.MIN_SEVERITY, vocabulary.MAX_SEVERITY + 1)
        )
        return ~F.coalesce(
            as_number(get_member(issue, "severity")).isin(valid_severities),
            F.lit(False),
        )

    def count_violations(payload: Column, issues: Column) -> Column:
        impact = get_member(payload, "estimated_impact")
        return _build_violations_array(
            bad_issues=issues.isNull(),
            unknown_category=F.col("unknown_categories"),
            bad_severity=F.array_size(F.filter(issues, has_invalid_severity)),
            bad_impact=~is_one_of(impact, list(vocabulary.IMPACTS)),
            bad_reasoning=as_string(get_member(payload, "reasoning")).isNull(),
            bad_code=as_string(get_member(payload, "optimized_code")).isNull(),
        )

    def validate_payload(payload: Column) -> Column:
        issues = as_objects(get_member(payload, "issues"))
        return F.when(
            payload.isNull(), _build_violations_array(unparsable=F.lit(1))
        ).otherwise(bind_once(issues, lambda parsed: count_violations(payload, parsed)))

    categories = F.transform(
        as_objects(get_member(_parse_payload(), "issues")),
        lambda issue: as_string(get_member(issue, "category")),
    )
    unknown_counts = (
        calls.select("call_id", F.explode(categories).alias("pattern_name"))
        .join(guidance, "pattern_name", "left_anti")
        .groupBy("call_id")
        .agg(F.count("*").alias("unknown_categories"))
    )
    joined = calls.join(unknown_counts.hint("merge"), "call_id", "left")
    return joined.select(
        *calls.columns,
        evaluate_once(bind_once(_parse_payload(), validate_payload), "violations")
    )


@lru_cache(maxsize=1)
def _build_verdict_column(application: SparkContext) -> Column:
    """Build the verdict struct, cached per application to avoid rebuilding it every micro-batch."""
    failed_verdict = _build_verdict_struct(
        F.lit(0),
        F.lit(vocabulary.FAILED_IMPACT),
        empty_string_array(),
        F.lit(vocabulary.FAILED_REASONING),
        F.lit(""),
    )

    def build_verdict(payload: Column, issues: Column) -> Column:
        verdict = _build_verdict_struct(
            notebook_score(issues["severity"]),
            as_text(get_member(payload, "estimated_impact"), vocabulary.DEFAULT_IMPACT),
            issues["category"],
            as_text(get_member(payload, "reasoning"), ""),
            as_text(get_member(payload, "optimized_code"), ""),
        )
        return F.when(issues.isNotNull(), verdict).otherwise(failed_verdict)

    return bind_once(
        _parse_payload(),
        lambda payload: bind_once(
            _parse_issues(payload), lambda issues: build_verdict(payload, issues)
        ),
    )


def _parse_payload() -> Column:
    """Parse the reply's JSON object. Return null if the call failed or there is no valid object."""
    return parse_object(
        extract_object_span(F.when(F.col("error").isNull(), F.col("reply")))
    )


def _parse_issues(payload: Column) -> Column:
    """Return ``array<struct<category, description, severity>>``, or null if any issue is invalid."""

    def parse_issue(issue: Column) -> Column:
        return F.struct(
            as_text(get_member(issue, "category"), vocabulary.OTHER).alias("category"),
            as_text(get_member(issue, "description"), None).alias("description"),
            bind_once(get_member(issue, "severity"), _severity).alias("severity"),
        )

    def normalize_empty_issues(token: Column) -> Column:
        is_empty = token.isNull() | token.isin(EMPTY_OBJECT, EMPTY_STRING)
        return F.when(payload.isNotNull() & is_empty, "[]").otherwise(token)

    issue_objects = bind_once(
        bind_once(get_member(payload, "issues"), normalize_empty_issues), as_objects
    )
    return bind_once(
        F.transform(issue_objects, parse_issue),
        lambda issues: F.when(F.forall(issues["severity"], F.isnotnull), issues),
    )


def _severity(token: Column) -> Column:
    """Convert a number (truncated) or integer string to int. Return 0 if missing, null if invalid."""
    digits = F.regexp_extract(as_string(token), r"\A *+([+-]?\d++) *+\z", 1)
    number = F.when(token.isNull(), 0.0).otherwise(as_number(F.coalesce(digits, token)))
    return bind_once(
        number,
        lambda value: F.when(
            (value > -_INT_LIMIT - 1) & (value < _INT_LIMIT), value.cast("int")
        ),
    )


def _build_verdict_struct(*values: Column) -> Column:
    return F.struct(*map(Column.alias, values, schemas.VERDICT_COLUMNS))


def _build_violations_array(**counts: Column) -> Column:
    entries = [
        F.struct(
            F.lit(name).alias("violation"), count.cast("long").alias("occurrences")
        )
        for name, count in counts.items()
    ]
    return F.filter(F.array(*entries), lambda entry: entry["occurrences"] > 0)
