"""Locate findings in notebook code by line, by recurring line text and by table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slowspot.functions import code_patterns as patterns
from slowspot.functions.columns import bind_once
from slowspot.functions.notebook_text import live_code, source_lines, trim_blanks
from slowspot.operators.rules import TEXT_RULES, Rule
from slowspot.operators.table_facts import attach_table_facts
from slowspot.scratch import materialize_with_metrics


def code_lines(inventory: DataFrame) -> DataFrame:
    """Return one row per non-blank line of live code, with its original line number."""
    return (
        inventory.select(
            "notebook_id",
            F.posexplode(source_lines(F.col("code_content"))).alias("index", "line"),
        )
        .select("notebook_id", (F.col("index") + 1).alias("line_no"), "line.*")
        .filter(F.col("code_line").rlike(r"[^ \t]"))
    )


def finding_locations(inventory: DataFrame) -> DataFrame:
    """Return text rule findings, with one row per notebook, line and category."""
    return (
        _flagged_lines(inventory)
        .select("*", F.inline("found"))
        .filter(F.col("finding_count") > 0)
        .select(
            "notebook_id",
            "line_no",
            "category",
            "notebook_path",
            "cell_no",
            "code_line",
            F.col("finding_count").cast("long"),
        )
    )


def frequent_flagged_lines(inventory: DataFrame, min_percent: float = 1) -> DataFrame:
    """Return the distinct lines that each make up at least ``min_percent`` of all flagged lines.

    Counts are exact, since partial aggregation already combines hot keys before the shuffle.
    """
    counts, metrics = materialize_with_metrics(
        _flagged_lines(inventory)
        .groupBy(trim_blanks(F.col("code_line")).alias("code_line"))
        .agg(F.count("*").alias("approx_count")),
        "line-counts",
        total=F.sum("approx_count"),
    )
    total = F.lit(metrics["total"]).cast("long")
    return counts.filter(F.col("approx_count") * 100 >= total * min_percent).withColumn(
        "flagged_lines", total
    )


def table_hotspots(inventory: DataFrame, table_meta: DataFrame) -> DataFrame:
    """Count reads, distinct notebooks, unfiltered reads and unhinted joins per table."""
    inventory, facts = attach_table_facts(inventory, table_meta)

    def extract_tables(code: Column) -> Column:
        return F.array(
            patterns.tables_read(code),
            patterns.unfiltered_reads(code, facts),
            patterns.unhinted_joins(code, facts),
        )

    kind = F.col("kind")
    return (
        inventory.select(
            "notebook_path",
            F.posexplode(
                bind_once(live_code(F.col("code_content")), extract_tables)
            ).alias("kind", "names"),
        )
        .select("notebook_path", kind, F.explode("names").alias("table_name"))
        .groupBy("table_name")
        .agg(
            F.count_if(kind == 0).alias("read_count"),
            F.count_distinct("notebook_path").alias("notebooks"),
            F.count_if(kind == 1).alias("unfiltered_reads"),
            F.count_if(kind == 2).alias("unhinted_joins"),
        )
        .join(table_meta.withColumn("listed", F.lit(True)), "table_name", "left")
        .select(
            "table_name",
            "read_count",
            "notebooks",
            F.col("listed").isNotNull().alias("listed"),
            "size_bytes",
            "unfiltered_reads",
            "unhinted_joins",
        )
    )


def _flagged_lines(inventory: DataFrame) -> DataFrame:
    """Return one row per line where a finding starts, with counts per text rule in ``found``."""

    def count_rule_matches(code: Column) -> Column:
        matchers = [rule.text for rule in TEXT_RULES]
        return F.array(
            *(F.when(code.rlike(m.pattern), m.count_per_line(code)) for m in matchers)
        )

    def to_struct(rule: Rule, count: Column) -> Column:
        return F.struct(
            F.lit(rule.category).alias("category"), count.alias("finding_count")
        )

    def flag_line(line: Column, index: Column, counts: Column) -> Column:
        findings = [
            to_struct(rule, F.get(counts[i], index))
            for i, rule in enumerate(TEXT_RULES)
        ]
        return F.when(
            F.exists(counts, lambda line_counts: F.get(line_counts, index) > 0),
            line.withField("line_no", index + 1).withField("found", F.array(*findings)),
        )

    def flag_lines(lines: Column) -> Column:
        # These rules only span lines through whitespace, so non-code lines can remain as blanks.
        code = F.array_join(lines["code_line"], "\n")
        return bind_once(
            bind_once(code, count_rule_matches),
            lambda counts: F.transform(
                lines, lambda line, index: flag_line(line, index, counts)
            ),
        )

    flagged = F.array_compact(
        bind_once(source_lines(F.col("code_content")), flag_lines)
    )
    return inventory.select("notebook_id", "notebook_path", F.inline(flagged))
