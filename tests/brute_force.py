"""Naive pure-Python reference implementations of the library's Spark expressions."""

import base64
import json
import math
import posixpath
import re
from collections import Counter, deque
from typing import NamedTuple

COMMENT_PREFIXES = ("#", "--", "//")
FAILED_VERDICT = (0, "unknown", [], "Analysis failed", "")

_TEXT_PATTERNS = {
    "COLLECT_ANTIPATTERN": r"\.collect\(\)",
    "TOPANDAS_ANTIPATTERN": r"\.toPandas\(\)",
    "PYTHON_UDF": r"@udf\b|\budf\(|\.udf\.register\(",
    "SELECT_STAR": r"""(?i)\bselect\s+\*|\.select\(["']\*["']\)""",
    "CROSS_JOIN": r"(?i)\.crossJoin\(|\bcross\s+join\b",
}
_JOIN_PATTERN = re.compile(
    r"""\.join\(\s*(spark\.table\(["']([\w.]+)["']\))""", re.ASCII
)


class Line(NamedTuple):
    line_no: int
    cell_no: int
    text: str
    offset: int


def live_lines(source: str) -> list[Line]:
    cells, offset = [[]], 0
    parts = re.split(r"(\r?\n)", source)
    for line_no, (text, newline) in enumerate(
        zip(parts[::2], [*parts[1::2], ""]), start=1
    ):
        if text in [f"{prefix} COMMAND ----------" for prefix in COMMENT_PREFIXES]:
            cells.append([])
        else:
            cells[-1].append(Line(line_no, len(cells), text, offset))
        offset += len(text + newline)
    code_lines = []
    for cell in cells:
        if any(
            line.text.startswith(f"{prefix} MAGIC %md")
            for line in cell
            for prefix in COMMENT_PREFIXES
        ):
            continue
        for line in cell:
            magic_prefixes = [f"{prefix} MAGIC " for prefix in COMMENT_PREFIXES] + [""]
            prefix_len = len(
                next(
                    prefix for prefix in magic_prefixes if line.text.startswith(prefix)
                )
            )
            if not line.text[prefix_len:].lstrip(" \t").startswith(COMMENT_PREFIXES):
                code_lines.append(
                    line._replace(
                        text=line.text[prefix_len:], offset=line.offset + prefix_len
                    )
                )
    return code_lines


def live_code(source: str) -> str:
    return "\n".join(line.text for line in live_lines(source))


def locate_findings(source: str) -> list[tuple[str, Line]]:
    lines = live_lines(source)
    code = live_code(source)
    findings = []
    for category, pattern in _TEXT_PATTERNS.items():
        for match in re.finditer(pattern, code, re.ASCII):
            preceding_code = code[: match.start()]
            limit_match = re.search(r"\.limit\(\d+\)\s*\Z", preceding_code, re.ASCII)
            if not (limit_match and category.endswith("_ANTIPATTERN")):
                findings.append((category, lines[preceding_code.count("\n")]))
    return findings


def count_findings(
    source: str, small_tables: set[str], partition_cols: dict[str, str]
) -> Counter:
    code = live_code(source)
    counts = Counter(category for category, _ in locate_findings(source))
    counts["MISSING_BROADCAST"] = sum(
        join[2].lower() in small_tables for join in _JOIN_PATTERN.finditer(code)
    )
    for table_name in re.findall(r"""\.table\(["']([\w.]+)""", code, re.ASCII):
        if column := partition_cols.get(table_name.lower()):
            filter_pattern = rf"\b(?:filter|where)\b.*\b{re.escape(column)}\b"
            counts["NO_PARTITION_FILTER"] += not re.search(
                filter_pattern, code, re.ASCII | re.IGNORECASE
            )
    action_vars = re.findall(
        r"\b(\w+)\.(?:count\(\)|show\(|collect\(|toPandas\()", code, re.ASCII
    )
    cached_vars = re.findall(r"\b(\w+)\.(?:cache|persist)\(", code, re.ASCII)
    counts["MISSING_CACHE"] = len(
        {name for name in action_vars if action_vars.count(name) > 1} - set(cached_vars)
    )
    return +counts


def add_broadcast_hints(source: str, small_tables: set[str]) -> str | None:
    """Add broadcast hints to joins with small tables, or return None if there are no such joins."""
    offsets = [
        line.offset + n
        for line in live_lines(source)
        for n in range(len(line.text) + 1)
    ]
    joins = [
        join
        for join in _JOIN_PATTERN.finditer(live_code(source))
        if join[2].lower() in small_tables
    ]
    if not joins:
        return None
    for join in reversed(joins):
        start = offsets[join.start(1)]
        source = f"{source[:start]}broadcast({join[1]}){source[start + len(join[1]):]}"
    import_line = "from pyspark.sql.functions import broadcast"
    lines = re.split(r"\r?\n", source)
    if import_line in lines:
        return source
    import_cell = f"{import_line}\n# COMMAND ----------\n"
    if not lines[0].endswith("Notebook source"):
        return import_cell + source
    header, _, body = source.partition("\n")
    return f"{header}\n{import_cell}{body}"


def find_include_targets(path: str, source: str) -> set[str]:
    targets = set()
    for line in re.split(r"\r?\n", source):
        if match := re.match(r'(?:#|--|//) MAGIC %run +(?:"([^"]*)"|([^ ]*))', line):
            if target := match[1] or match[2]:
                full_path = posixpath.join(path.rpartition("/")[0], target)
                targets.add(posixpath.normpath("/" + full_path.lstrip("/")))
    return targets


def decode(content: str | None) -> tuple[str, str | None]:
    if content is None:
        return "no_content", None
    base64_chars = re.sub(r"[^A-Za-z0-9+/=]", "", content)
    if len(base64_chars) % 4 or not re.fullmatch(r"[^=]*={0,2}", base64_chars):
        return "invalid_base64", None
    try:
        text = base64.b64decode(base64_chars).decode()
    except UnicodeDecodeError:
        return "invalid_utf8", None
    return ("ok", text) if text else ("empty", None)


def payload(reply: str | None) -> dict | None:
    if reply is None or "{" not in reply:
        return None
    try:
        return json.loads(
            reply[reply.find("{") : reply.rfind("}") + 1], parse_constant=int
        )
    except ValueError:
        return None


def verdict(reply: str | None) -> tuple:
    fields = payload(reply)
    if fields is None:
        return FAILED_VERDICT
    issues = fields.get("issues", [])
    if issues in ({}, ""):
        issues = []
    if not _is_list_of_objects(issues):
        return FAILED_VERDICT
    severities = [_severity(issue.get("severity", 0)) for issue in issues]
    if None in severities:
        return FAILED_VERDICT
    return (
        max([0, *severities]),
        _to_text(fields.get("estimated_impact", "medium")),
        [_to_text(issue.get("category", "OTHER")) for issue in issues],
        _to_text(fields.get("reasoning", "")),
        _to_text(fields.get("optimized_code", "")),
    )


def violations(reply: str | None, categories: list[str]) -> Counter:
    fields = payload(reply)
    if fields is None:
        return Counter(unparsable=1)
    counts = Counter(
        bad_issues=not _is_list_of_objects(fields.get("issues")),
        bad_impact=fields.get("estimated_impact") not in ["low", "medium", "high"],
        bad_reasoning=not isinstance(fields.get("reasoning"), str),
        bad_code=not isinstance(fields.get("optimized_code"), str),
    )
    for issue in [] if counts["bad_issues"] else fields["issues"]:
        severity = issue.get("severity")
        counts["unknown_category"] += issue.get("category") not in categories
        counts["bad_severity"] += severity is True or severity not in list(range(1, 11))
    return +counts


def lcs_length(old_lines: list[str], new_lines: list[str]) -> int:
    lengths = [0] * (len(new_lines) + 1)
    for old_line in old_lines:
        prev_row = lengths[:]
        for n, new_line in enumerate(new_lines):
            lengths[n + 1] = (
                prev_row[n] + 1
                if old_line == new_line
                else max(prev_row[n + 1], lengths[n])
            )
    return lengths[-1]


def distances_from(start: str, edges: list[tuple[str, str]]) -> dict[str, int]:
    distances, queue = {start: 0}, deque([start])
    while queue:
        node = queue.popleft()
        for target in (target for source, target in edges if source == node):
            if target not in distances:
                distances[target] = distances[node] + 1
                queue.append(target)
    return distances


def _is_list_of_objects(value) -> bool:
    return isinstance(value, list) and all(isinstance(item, dict) for item in value)


def _severity(value) -> int | None:
    if isinstance(value, str) and re.fullmatch(r" *[+-]?[0-9]+ *", value):
        value = int(value)
    if type(value) not in (int, float) or math.isinf(value):
        return None
    return int(value) if -(2**31) <= int(value) < 2**31 else None


def _to_text(value) -> str | None:
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)
