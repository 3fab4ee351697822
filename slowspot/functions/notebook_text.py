"""Parse notebook source into lines, cells, live code and includes.

A source is plain text that encodes the notebook's structure in the language's comments::

    # Notebook source
    # MAGIC %md
    # MAGIC Markdown text, not code.
    # COMMAND ----------
    # MAGIC %sql
    # MAGIC SELECT 1

*Live code* is the source with Markdown cells, ``MAGIC`` prefixes and full-line comments removed.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from slowspot.functions.columns import bind_once

# Source format: the comment markers for Python/R, SQL and Scala, and the text that follows a marker
# in the header line, a cell separator, a magic cell line, a Markdown cell and an include.
COMMENT_MARKERS = ("#", "--", "//")
HEADER = "Notebook source"
SEPARATOR = " COMMAND ----------"
MAGIC = " MAGIC "
MARKDOWN_MAGIC = " MAGIC %md"
RUN_MAGIC = " MAGIC %run"

_COMMENT_MARKER = f"(?:{'|'.join(COMMENT_MARKERS)})"
_PREFIX = _COMMENT_MARKER + MAGIC
# Matches the LF before a possible comment or MAGIC prefix. This cheap check rules out most lines.
_MARKED_LINE = r"\n(?=[ \t#/-])"
_COMMENT = rf"(?:{_PREFIX})?+[ \t]*+{_COMMENT_MARKER}[^\n]*"


def non_blank_lines(text: Column) -> Column:
    """Return the non-blank lines, stripped of trailing spaces and tabs."""
    return F.regexp_extract_all(
        _prefix_lines_with_lf(text), F.lit(r"(?d)\n(.+)(?<![ \t])"), 1
    )


def hash_comments(text: Column) -> Column:
    """Return the full-line Python comments, stripped of surrounding spaces and tabs."""
    comment_pattern = F.lit(r"(?d)\n[ \t]*+(#.*)(?<![ \t])")
    return F.regexp_extract_all(_prefix_lines_with_lf(text), comment_pattern, 1)


def trim_blanks(line: Column) -> Column:
    """Strip leading and trailing spaces and tabs from a line."""
    return F.btrim(line, F.lit(" \t"))


def magic_prefix(line: Column) -> Column:
    """Return the line's ``MAGIC`` prefix, or '' if it has none."""
    return F.regexp_extract(line, rf"\A{_PREFIX}", 0)


def live_code(source: Column) -> Column:
    """Return the source's live code lines, joined by LF."""
    code_cells = F.array_join(
        F.filter(_split_cells(source), lambda cell: ~_is_markdown_cell(cell)), ""
    )
    # Comments are removed with their LF. The LF is captured and restored only before a MAGIC prefix.
    non_code_pattern = rf"{_MARKED_LINE}(?:{_COMMENT}|(?={_PREFIX})(?<=(\n)){_PREFIX})"
    return F.substr(F.regexp_replace(code_cells, non_code_pattern, "$1"), F.lit(2))


def source_lines(source: Column) -> Column:
    """Return one ``struct<cell_no, code_line>`` per source line, in order.

    Lines that :func:`live_code` drops are left empty to preserve line numbers.
    """

    def parse_cell(cell: Column, index: Column) -> Column:
        cell_code = F.when(
            _is_markdown_cell(cell), F.regexp_replace(cell, r"[^\n]+", "")
        ).otherwise(
            F.regexp_replace(cell, f"{_MARKED_LINE}(?:{_COMMENT}|{_PREFIX})", "\n")
        )
        return bind_once(
            F.split(cell_code, "\n"),
            lambda lines: F.arrays_zip(
                F.array_repeat(index + 1, F.size(lines) - 1).alias("cell_no"),
                F.slice(lines, 2, F.size(lines)).alias("code_line"),
            ),
        )

    return F.flatten(F.transform(_split_cells(source), parse_cell))


def include_targets(source: Column) -> Column:
    """Return the source's non-empty ``%run`` targets, unquoted but otherwise unchanged."""
    include_pattern = _after_marker_pattern(RUN_MAGIC) + r' ++("[^"\n]*+"|[^ \n]++)'
    raw_targets = F.regexp_extract_all(
        _prefix_lines_with_lf(source), F.lit(include_pattern), 1
    )
    unquoted = F.transform(
        raw_targets, lambda target: F.regexp_replace(target, r'\A"([^"]*)"\z', "$1")
    )
    return F.array_remove(unquoted, "")


def _split_cells(source: Column) -> Column:
    """Split a source into cells of LF-prefixed lines. A separator's marker remains as a comment."""
    return F.split(
        _prefix_lines_with_lf(source), _after_marker_pattern(SEPARATOR) + r"(?![^\n])"
    )


def _is_markdown_cell(cell: Column) -> Column:
    return cell.rlike(_after_marker_pattern(MARKDOWN_MAGIC))


def _after_marker_pattern(text: str) -> str:
    """Build a pattern that matches ``text`` after a comment marker at the start of a line.

    The literal comes first because the JVM can skip ahead when searching for a literal prefix.
    """
    return rf"{text}(?<=\n{_COMMENT_MARKER}{text})"


def _prefix_lines_with_lf(text: Column) -> Column:
    """Normalize CRLF to LF and prepend an LF, so patterns can match and remove whole lines."""
    normalized = F.when(
        text.contains("\r"), F.replace(text, F.lit("\r\n"), F.lit("\n"))
    )
    return F.concat(F.lit("\n"), F.coalesce(normalized, text))
