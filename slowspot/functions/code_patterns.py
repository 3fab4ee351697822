"""Patterns that the built-in rules match against live code.

Each pattern starts with a literal and then checks its context with lookarounds, which the JVM runs
several times faster than a leading alternation or word boundary. Word characters are ASCII.
Matches inside strings and trailing comments count, and values are not tracked through variables.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from slowspot.functions.columns import bind_once, empty_string_array
from slowspot.functions.regex_dialect import quote_pattern


@dataclass(frozen=True)
class TextPattern:
    """An anti-pattern detected by a regular expression.

    ``trigger`` is a subpattern that cannot span lines, so it can be used to prefilter raw source.
    ``excused`` matches harmless occurrences to exclude; it must end with the excluded match.
    """

    pattern: str
    trigger: str
    excused: str | None = None

    def count(self, code: Column) -> Column:
        """Count the findings in ``code``."""
        total_matches = F.regexp_count(code, F.lit(self.pattern))
        if self.excused:
            return total_matches - F.regexp_count(code, F.lit(self.excused))
        return total_matches

    def count_per_line(self, code: Column) -> Column:
        """Count the findings that start on each line of ``code``.

        A match may span lines, so the full text is searched. One character is inserted at each
        match, and the increase in a line's length gives its finding count.
        """
        marked = F.regexp_replace(code, self.pattern, "x$0")
        baseline = F.regexp_replace(code, self.excused, "$0x") if self.excused else code
        return F.zip_with(
            F.split(marked, "\n"),
            F.split(baseline, "\n"),
            lambda marked_line, baseline_line: F.octet_length(marked_line)
            - F.octet_length(baseline_line),
        )


def _call_without_limit(method: str) -> TextPattern:
    call_pattern = rf"\.{method}\(\)"
    return TextPattern(
        call_pattern,
        trigger=call_pattern,
        excused=rf"\.limit\(\d++\)\s*+{call_pattern}",
    )


COLLECT = _call_without_limit("collect")
TO_PANDAS = _call_without_limit("toPandas")
# @udf, udf( or .udf.register(
PYTHON_UDF = TextPattern(
    r"udf(?:(?<=@udf)(?!\w)|(?<!\wudf)\(|(?<=\.udf)\.register\()", trigger="udf"
)
# SELECT * or .select("*")
SELECT_STAR = TextPattern(
    r"""(?i)select(?:(?<!\wselect)\s++\*|(?<=\.select)\(["']\*["']\))""", trigger=r"\*"
)
# CROSS JOIN or .crossJoin(
CROSS_JOIN = TextPattern(
    r"(?i)cross(?:(?<!\wcross)\s++join(?!\w)|(?<=\.cross)Join\()", trigger="(?i)cross"
)

ACTION_CALL = r"\.(?:count\(\)|show\(|collect\(|toPandas\()"
CACHE_CALL = r"\.(?:cache|persist)\("
TABLE_CALL = r"\.table\("
JOIN_CALL = r"\.join\("


def match_count(code: Column, pattern: str) -> Column:
    """Count the non-empty matches of a JVM pattern."""
    return F.size(F.array_remove(F.regexp_extract_all(code, F.lit(pattern), 0), ""))


def uncached_names(code: Column) -> Column:
    """Return the variables that are used in two or more actions but never cached or persisted."""

    def extract_receivers(call_pattern: str) -> Column:
        # Finding each call and then its preceding identifier is far cheaper than testing every word.
        segments = F.split(F.concat(code, F.lit(" ")), call_pattern)
        last_word_pattern = r"(?s)\A.*(?<!\w)(\w*+)\z"
        names = F.transform(
            segments, lambda segment: F.regexp_extract(segment, last_word_pattern, 1)
        )
        return F.array_remove(names, "")

    def find_duplicates(sorted_names: Column) -> Column:
        return F.filter(
            sorted_names, lambda name, i: name == F.get(sorted_names, i - 1)
        )

    def exclude_cached(names: Column) -> Column:
        return F.when(
            F.size(names) > 0, F.array_except(names, extract_receivers(CACHE_CALL))
        )

    reused_names = bind_once(
        F.sort_array(extract_receivers(ACTION_CALL)), find_duplicates
    )
    return F.coalesce(bind_once(reused_names, exclude_cached), empty_string_array())


def tables_read(code: Column) -> Column:
    """Extract the lower-cased table name from each ``.table("name"`` call."""
    return _lower_captures(code, rf"""{TABLE_CALL}["']([\w.]++)""")


def unhinted_joins(code: Column, table_meta: Column) -> Column:
    """Return the table name for each join whose right side is a small table with no hint."""
    joined_tables = _lower_captures(
        code, rf"""{JOIN_CALL}\s*+spark{TABLE_CALL}["']([\w.]++)["']\)"""
    )
    return F.filter(
        joined_tables, lambda name: F.try_element_at(table_meta, name)["small"]
    )


def unfiltered_reads(code: Column, table_meta: Column) -> Column:
    """Return the table name for each read whose partition column appears in no filter line."""
    # Capture the rest of the line after a filter or where keyword.
    condition_pattern = F.lit(
        r"(?i)[fw](?<!\w.)(?:(?<=f)ilter|(?<=w)here)(?!\w)([^\n]*)"
    )

    def attach_partition_column(name: Column) -> Column:
        column = F.try_element_at(table_meta, name)["partition_column"]
        return F.struct(name.alias("table"), column.alias("column"))

    def references_column(conditions: Column, column: Column) -> Column:
        column_pattern = F.concat(
            F.lit(r"(?i)(?<!\w)"), quote_pattern(column), F.lit(r"(?!\w)")
        )
        return (conditions != "") & F.regexp_like(conditions, column_pattern)

    def find_unfiltered_columns(columns: Column) -> Column:
        return bind_once(
            F.array_join(F.regexp_extract_all(code, condition_pattern, 1), "\n"),
            lambda conditions: F.filter(
                columns, lambda column: ~references_column(conditions, column)
            ),
        )

    def find_unfiltered_tables(reads: Column) -> Column:
        # Search for each partition column once, even if several reads share it.
        full_scans = bind_once(
            find_unfiltered_columns(F.array_distinct(reads["column"])),
            lambda columns: F.filter(
                reads, lambda read: F.array_contains(columns, read["column"])
            ),
        )
        return F.when(F.size(reads) > 0, full_scans["table"]).otherwise(
            empty_string_array()
        )

    all_reads = F.transform(tables_read(code), attach_partition_column)
    return bind_once(
        F.filter(all_reads, lambda read: read["column"].isNotNull()),
        find_unfiltered_tables,
    )


def _lower_captures(code: Column, pattern: str) -> Column:
    return F.transform(F.regexp_extract_all(code, F.lit(pattern), 1), F.lower)
