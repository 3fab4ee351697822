"""Rule-based detection of anti-patterns, without a model.

Every rule is a column expression over a single notebook, so all rules share one scan of the
inventory and need no shuffle. Audited code is treated as text and is never executed.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slowspot.functions import code_patterns as patterns
from slowspot.functions.broadcast_fix import with_broadcast_hints
from slowspot.functions.code_checks import match_counts
from slowspot.functions.columns import bind_once, evaluate_once
from slowspot.functions.notebook_text import HEADER, live_code
from slowspot.functions.regex_dialect import (
    to_jvm_pattern,
    pattern_error,
    python_pattern,
    has_repeated_group,
)
from slowspot.functions.severity import band, notebook_score
from slowspot.operators.table_facts import attach_table_facts
from slowspot.vocabulary import OTHER

MODEL_NAME = "rules"

# Each JVM rule grows the query plan. Custom rules beyond this limit share one Python UDF.
_MAX_INLINE_RULES = 200

_FINDING_SCHEMA = "rule_name: string, category: string, severity: int, summary: string"


@dataclass(frozen=True)
class Rule:
    """A check for a single anti-pattern.

    ``count`` takes the executable code and the table metadata and returns the number of findings.
    ``trigger`` is a prefilter regex: source that does not match it has no findings. ``text`` is
    set for rules whose findings have a source location. Rules that cannot run on the JVM set
    ``python_pattern`` instead of ``count``.
    """

    name: str
    category: str
    severity: int
    summary: str
    count: Callable[[Column, Column], Column] | None = None
    trigger: str = ""
    text: patterns.TextPattern | None = None
    python_pattern: regex.Pattern | None = None


def _text_rule(
    name: str, category: str, severity: int, summary: str, pattern: patterns.TextPattern
) -> Rule:
    return Rule(
        name,
        category,
        severity,
        summary,
        lambda code, _: pattern.count(code),
        pattern.trigger,
        pattern,
    )


COLLECT = _text_rule(
    "collect",
    "COLLECT_ANTIPATTERN",
    8,
    "all rows are pulled to one machine",
    patterns.COLLECT,
)
TO_PANDAS = _text_rule(
    "to_pandas",
    "TOPANDAS_ANTIPATTERN",
    7,
    "all rows become one pandas frame",
    patterns.TO_PANDAS,
)
PYTHON_UDF = _text_rule(
    "python_udf",
    "PYTHON_UDF",
    6,
    "a Python function runs row by row",
    patterns.PYTHON_UDF,
)
MISSING_BROADCAST = Rule(
    "missing_broadcast",
    "MISSING_BROADCAST",
    5,
    "a small table is joined without a broadcast hint",
    lambda code, facts: F.size(patterns.unhinted_joins(code, facts)),
    patterns.JOIN_CALL,
)
SELECT_STAR = _text_rule(
    "select_star", "SELECT_STAR", 3, "every column is selected", patterns.SELECT_STAR
)
NO_PARTITION_FILTER = Rule(
    "no_partition_filter",
    "NO_PARTITION_FILTER",
    6,
    "a partitioned table is read without a filter on its partition column",
    lambda code, facts: F.size(patterns.unfiltered_reads(code, facts)),
    patterns.TABLE_CALL,
)
MISSING_CACHE = Rule(
    "missing_cache",
    "MISSING_CACHE",
    4,
    "a variable feeds several actions without being cached",
    lambda code, _: F.size(patterns.uncached_names(code)),
    patterns.ACTION_CALL,
)
CROSS_JOIN = _text_rule(
    "cross_join",
    "CROSS_JOIN",
    9,
    "every row is paired with every other",
    patterns.CROSS_JOIN,
)

BUILT_IN_RULES = (
    COLLECT,
    TO_PANDAS,
    PYTHON_UDF,
    MISSING_BROADCAST,
    SELECT_STAR,
    NO_PARTITION_FILTER,
    MISSING_CACHE,
    CROSS_JOIN,
)
TEXT_RULES = tuple(rule for rule in BUILT_IN_RULES if rule.text)


def custom_rule(name: str, pattern: str, severity: int, use_jvm: bool = True) -> Rule:
    """Build a custom rule that reports each non-empty match of a Perl-style regex as OTHER."""
    summary = f"the custom rule {name} matches"
    if not use_jvm or has_repeated_group(pattern):
        return Rule(
            name, OTHER, severity, summary, python_pattern=python_pattern(pattern)
        )
    jvm_pattern = to_jvm_pattern(pattern)
    return Rule(
        name,
        OTHER,
        severity,
        summary,
        lambda code, _: patterns.match_count(code, jvm_pattern),
    )


DEFAULT_CUSTOM_RULES = (
    custom_rule("single_partition", r"\.(?:coalesce|repartition)\(1\)", 2),
)


@dataclass(frozen=True)
class CustomRules:
    """Validation result for a rules table: the valid rules and the reason for each skipped rule."""

    usable: list[Rule] = field(default_factory=list)
    skipped: dict[str, str] = field(default_factory=dict)


def validate_custom_rules(rules_df: DataFrame) -> CustomRules:
    """Validate ``rule_name, rule_pattern, severity`` rows so invalid rules cannot fail an audit."""
    validated = CustomRules()
    rows = rules_df.select("rule_name", "rule_pattern", "severity").collect()
    for name, pattern, severity in sorted(rows, key=lambda row: row["rule_name"]):
        if pattern is None:
            validated.skipped[name] = "no pattern"
        elif severity is None:
            validated.skipped[name] = "no severity"
        else:
            jvm_error = pattern_error(rules_df.sparkSession, to_jvm_pattern(pattern))
            use_jvm = not jvm_error and len(validated.usable) < _MAX_INLINE_RULES
            try:
                validated.usable.append(custom_rule(name, pattern, severity, use_jvm))
            except regex.error as exc:
                error_type = "malformed" if jvm_error else "unsupported"
                validated.skipped[name] = (
                    f"{error_type} pattern: {jvm_error or exc.msg}"
                )
    return validated


def findings(
    source: Column, rules: Sequence[Rule], table_facts: Column | None = None
) -> Column:
    """Return an array with one element per matching rule.

    Each element is a ``struct<rule_name, category, severity, summary, finding_count>``.
    """

    def count_on_jvm(code: Column) -> Column:
        return F.array(*(rule.count(code, table_facts) for rule in jvm_rules)).cast(
            "array<long>"
        )

    jvm_rules = [rule for rule in rules if rule.count]
    python_rules = [rule for rule in rules if not rule.count]
    counts = bind_once(live_code(source), count_on_jvm)
    if python_rules:
        python_patterns = [rule.python_pattern for rule in python_rules]
        counts = F.concat(counts, match_counts(live_code(source), python_patterns))
    rule_metadata = [
        {
            "rule_name": r.name,
            "category": r.category,
            "severity": r.severity,
            "summary": r.summary,
        }
        for r in jvm_rules + python_rules
    ]
    rule_counts = F.zip_with(
        F.from_json(
            F.lit(json.dumps(rule_metadata)), f"array<struct<{_FINDING_SCHEMA}>>"
        ),
        counts,
        lambda rule, count: rule.withField("finding_count", count),
    )
    return F.filter(rule_counts, lambda finding: finding["finding_count"] > 0)


def detect(
    inventory: DataFrame, rules: Sequence[Rule], table_meta: DataFrame | None = None
) -> DataFrame:
    """Return one row per notebook and matching rule.

    ``MISSING_BROADCAST`` and ``NO_PARTITION_FILTER`` require ``table_meta``.
    """
    source, facts = F.col("code_content"), None
    if len(rules) == 1:
        inventory = inventory.where(source.rlike(rules[0].trigger))
    if table_meta is not None:
        inventory, facts = attach_table_facts(inventory, table_meta)
    elif {MISSING_BROADCAST, NO_PARTITION_FILTER} & set(rules):
        raise ValueError("The rules about joins and partitions need table_meta.")
    return inventory.select(
        "notebook_id", "notebook_path", F.inline(findings(source, rules, facts))
    ).select(
        "notebook_id",
        "rule_name",
        "notebook_path",
        "category",
        "severity",
        "finding_count",
    )


def custom_rule_usage(inventory: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Return notebook and finding counts for each custom rule, or the reason it was ``skipped``."""
    validated = validate_custom_rules(rules_df)
    skipped_rules = rules_df.sparkSession.createDataFrame(
        list(validated.skipped.items()), "rule_name string, skipped string"
    )
    rule_counts = (
        detect(inventory, validated.usable)
        .groupBy("rule_name")
        .agg(F.count("*").alias("notebooks"), F.sum("finding_count").alias("findings"))
    )
    return (
        rules_df.select("rule_name")
        .join(rule_counts, "rule_name", "left")
        .join(skipped_rules, "rule_name", "left")
        .fillna(0)
    )


def audit(
    inventory: DataFrame,
    rules: Sequence[Rule],
    table_meta: DataFrame,
    header: str = HEADER,
) -> DataFrame:
    """Return a rule-based verdict for every notebook, with the same schema as model verdicts."""
    inventory, facts = attach_table_facts(inventory, table_meta)
    source = F.col("code_content")
    findings_col = F.col("findings")
    score = notebook_score(findings_col["severity"])
    categories = F.transform(
        findings_col,
        lambda finding: F.array_repeat(
            finding["category"], finding["finding_count"].cast("int")
        ),
    )
    messages = F.transform(
        findings_col,
        lambda finding: F.concat(
            finding["category"],
            F.lit(" ("),
            finding["finding_count"],
            F.lit("): "),
            finding["summary"],
        ),
    )
    reasoning = F.when(
        F.size(findings_col) > 0, F.array_join(messages, "; ")
    ).otherwise("No rule fired.")
    rewrite = F.when(
        _is_repairable()
        & F.array_contains(findings_col["category"], MISSING_BROADCAST.category),
        with_broadcast_hints(
            source, patterns.unhinted_joins(live_code(source), facts), header
        ),
    ).otherwise("")
    audited = inventory.select(
        "*", evaluate_once(findings(source, rules, facts), "findings")
    )
    return audited.select(
        "notebook_id",
        "notebook_path",
        score.alias("severity_score"),
        band(score).alias("estimated_impact"),
        F.flatten(categories).alias("issue_categories"),
        reasoning.alias("reasoning"),
        rewrite.alias("optimized_code"),
    )


def rewrite_small_table_joins(
    inventory: DataFrame, table_meta: DataFrame, header: str = HEADER
) -> DataFrame:
    """Add broadcast hints to every Python notebook that joins a small table without one."""
    source = F.col("code_content")
    small_tables = F.col("small_tables")
    candidates = inventory.where(
        _is_repairable() & source.rlike(MISSING_BROADCAST.trigger)
    )
    candidates, facts = attach_table_facts(candidates, table_meta)
    unhinted_joins = patterns.unhinted_joins(live_code(source), facts)
    return (
        candidates.select("*", evaluate_once(unhinted_joins, "small_tables"))
        .where(F.size(small_tables) > 0)
        .select(
            "notebook_id",
            "notebook_path",
            F.size(small_tables).cast("long").alias("hints_added"),
            with_broadcast_hints(source, small_tables, header).alias("optimized_code"),
        )
    )


def _is_repairable() -> Column:
    """Match Python notebooks only, since the inserted hint and its import are Python code."""
    return F.col("language") == "python"
