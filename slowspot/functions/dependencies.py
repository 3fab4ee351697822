"""Extract notebook dependencies: table reads and writes, file paths and ``%run`` includes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from slowspot.functions.columns import bind_once
from slowspot.functions.notebook_text import include_targets, live_code
from slowspot.functions.paths import folder_of, resolve

READ = "read"
WRITE = "write"
FILE = "file"
INCLUDE = "include"

# (kind, pattern) pairs. Each pattern captures a dependency name from live code, case-insensitively.
_PATTERNS = [
    (READ, r"""\.table\(["']([\w.]+)"""),
    (READ, r"(?<!\w)(?:from|join)\s++(\w++\.[\w.]++)(?!\x20+import(?!\w))"),
    (WRITE, r"""\.(?:saveAsTable|insertInto)\(["']([\w.]+)"""),
    (WRITE, r"(?<!\w)insert\s+(?:into|overwrite)\s+(?:table\s+)?([\w.]+)"),
    (FILE, r"""\.(?:parquet|csv|json|orc|load|save)\(["']([^"'\n]+)"""),
]


def dependencies(source: Column, path: Column) -> Column:
    """Return distinct ``struct<kind, name>`` for a source at ``path``, lower-casing table names."""

    def tag_with_kind(kind: str, names: Column) -> Column:
        normalized = F.transform(names, F.lower) if kind in (READ, WRITE) else names
        return F.transform(
            normalized,
            lambda name: F.struct(F.lit(kind).alias("kind"), name.alias("name")),
        )

    def extract_from_code(code: Column) -> Column:
        return F.concat(
            *(
                tag_with_kind(
                    kind, F.regexp_extract_all(code, F.lit(f"(?i){pattern}"), 1)
                )
                for kind, pattern in _PATTERNS
            )
        )

    include_paths = F.transform(
        include_targets(source), lambda target: resolve(folder_of(path), target)
    )
    return F.array_union(
        bind_once(live_code(source), extract_from_code),
        tag_with_kind(INCLUDE, include_paths),
    )
