"""Add broadcast hints to small-table joins, the only fix that does not require a model."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from slowspot.functions.code_patterns import JOIN_CALL, TABLE_CALL
from slowspot.functions.columns import bind_once
from slowspot.functions.notebook_text import (
    HEADER,
    SEPARATOR,
    magic_prefix,
    source_lines,
)
from slowspot.functions.regex_dialect import quote_pattern

IMPORT_LINE = "from pyspark.sql.functions import broadcast"


def with_broadcast_hints(
    source: Column, small_tables: Column, header: str = HEADER
) -> Column:
    """Return the source with broadcast hints on live-code joins to ``small_tables``, plus the import.

    All other text is preserved, including comments, Markdown and line endings. The import is
    inserted at the top, or after the first line if that line ends in ``header``.
    """
    return bind_once(
        _add_join_hints(source, small_tables),
        lambda hinted: _add_broadcast_import(hinted, header),
    )


def _add_join_hints(source: Column, small_tables: Column) -> Column:
    table_pattern = F.array_join(
        F.transform(F.array_distinct(small_tables), quote_pattern), "|"
    )
    join_pattern = F.concat(
        F.lit(rf"""({JOIN_CALL}\s*+)(spark{TABLE_CALL}["'](?i:"""),
        table_pattern,
        F.lit(r""")["']\))"""),
    )
    code = F.array_join(source_lines(source)["code_line"], "\n")
    hinted_code = F.regexp_replace(code, join_pattern, F.lit("$1broadcast($2)"))

    def restore_line(original: Column, code_line: Column) -> Column:
        rebuilt = F.concat(
            magic_prefix(original), code_line, F.regexp_extract(original, r"\r?\n\z", 0)
        )
        return F.when(code_line.contains("broadcast("), rebuilt).otherwise(original)

    lines_with_endings = F.regexp_extract_all(source, F.lit(r"[^\n]*+\n|[^\n]++"), 0)
    return F.array_join(
        F.zip_with(lines_with_endings, F.split(hinted_code, "\n"), restore_line), ""
    )


def _add_broadcast_import(source: Column, header: str) -> Column:
    header_pattern = rf"[^\n]*{re.escape(header)}"
    import_cell = f"{IMPORT_LINE}\n#{SEPARATOR}\n"
    has_import = source.rlike(rf"(?<![^\n]){re.escape(IMPORT_LINE)}(?:\r?\n|\z)")
    is_header_only = source.rlike(rf"\A{header_pattern}\z")
    return (
        F.when(has_import, source)
        .when(is_header_only, F.concat(source, F.lit("\n" + import_cell)))
        .otherwise(
            F.regexp_replace(
                source, rf"\A(?:{header_pattern}\r?\n)?", f"$0{import_cell}"
            )
        )
    )
