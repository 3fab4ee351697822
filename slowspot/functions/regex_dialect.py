r"""Translate Perl-style regular expressions with ASCII character classes to JVM syntax.

Rules use the syntax that most tools accept. Spark's engine differs in a few ways that would
silently change what a rule matches: up to Java 18 its ``\b`` treats any Unicode letter as a word
character, its ``.`` and ``$`` recognise line terminators besides LF, and it has no POSIX classes.

It also lacks some constructs, and recurses for each repetition of a group, which overflows the
stack on a long source. Such patterns are translated for the ``regex`` module instead.
"""

import re

import regex
from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# JVM equivalents of constructs outside a character class.
_JVM_REPLACEMENTS = {
    r"\b": r"(?:(?<=\w)(?!\w)|(?<!\w)(?=\w))",
    r"\B": r"(?:(?<=\w)(?=\w)|(?<!\w)(?!\w))",
    "{": r"\{",
}
# POSIX classes whose JVM name is not simply the capitalised POSIX name.
_POSIX_CLASSES = {"word": r"\w", "ascii": r"\p{ASCII}", "xdigit": r"\p{XDigit}"}

_CONSTRUCT = re.compile(
    r"""
      \\Q.*?(?:\\E|\Z) | \\[pPxN]\{[^}]*\} | \{\d+(?:,\d*)?\}
    | \\b(?P<word>[A-Za-z0-9_]+)(?!\s*[?*+{])
    | \{,(?P<at_most>\d+)\}
    | \(\?P?<(?P<group>\w+)>
    | \(\?P=(?P<again>\w+)\) | \\k<(?P<repeat>\w+)>
    | (?P<remark>\(\?\#[^)]*\))
    | \[(?P<members>\^?\]?(?:\[:\^?\w+:\]|\\.|[^\]\\])*)\]
    | (?P<repeated_group>\))(?=(?:\s|\(\?\#[^)]*\)|\#[^\n]*\n)*[*+{])
    | \\. | \{
    """,
    re.VERBOSE | re.DOTALL,
)
_CLASS_MEMBER = re.compile(r"\[:(?P<negated>\^)?(?P<posix>\w+):\]|\\.|[\[&]", re.DOTALL)
_ESCAPE = re.compile(
    r"""
      \\Q(?P<quoted>.*?)(?:\\E|\Z) | \\x\{(?P<code>[0-9A-Fa-f]{1,8})\}
    | \\g(?P<number>\d+) | \\[gk][{<'](?P<name>\w+)[}>']
    | \\.
    """,
    re.VERBOSE | re.DOTALL,
)
# Escapes whose syntax differs in the ``regex`` module.
_PYTHON_ESCAPES = {r"\z": r"\Z", r"\Z": r"(?=\n?\Z)", r"\e": r"\x1b"}


def to_jvm_pattern(pattern: str) -> str:
    """Translate a Perl-style pattern to JVM syntax."""
    group_aliases: dict[str, str] = {}

    def translate_construct(found: re.Match) -> str:
        kind = found.lastgroup
        if kind == "members":
            return f"[{_CLASS_MEMBER.sub(_translate_class_member, found[kind])}]"
        if kind == "word":
            # Matching the literal before checking the word boundary is ten times faster.
            return rf"{found[kind]}(?<!\w{found[kind]})"
        if kind == "at_most":
            return f"{{0,{found[kind]}}}"
        if kind == "remark":
            return ""
        if kind in ("group", "again", "repeat"):
            # The JVM does not allow underscores in group names.
            alias = group_aliases.setdefault(found[kind], f"g{len(group_aliases)}")
            return f"(?<{alias}>" if kind == "group" else rf"\k<{alias}>"
        return _JVM_REPLACEMENTS.get(found[0], found[0])

    return "(?d)" + _CONSTRUCT.sub(translate_construct, pattern)


def has_repeated_group(pattern: str) -> bool:
    """Check for a repeated group, which may use JVM stack proportional to the match length."""
    return any(found["repeated_group"] for found in _CONSTRUCT.finditer(pattern))


def python_pattern(pattern: str) -> regex.Pattern:
    """Compile a Perl-style pattern with ``regex``, which backtracks on the heap.

    May raise ``regex.error``.
    """

    def translate_escape(found: re.Match) -> str:
        kind = found.lastgroup
        if kind == "quoted":
            return regex.escape(found[kind])
        if kind == "code":
            return rf"\U{found[kind]:0>8}"
        return (
            rf"\g<{found[kind]}>" if kind else _PYTHON_ESCAPES.get(found[0], found[0])
        )

    return regex.compile(
        _ESCAPE.sub(translate_escape, pattern), regex.ASCII | regex.VERSION0
    )


def pattern_error(spark: SparkSession, pattern: str) -> str | None:
    """Return the JVM's compilation error for a pattern, or None if it compiles."""
    try:
        spark._jvm.java.util.regex.Pattern.compile(pattern)
    except IllegalArgumentException as error:
        return re.split(r" near index |\n", str(error))[0]
    return None


def quote_pattern(text: Column) -> Column:
    """Escape ``text`` so that it matches literally in a pattern."""
    return F.regexp_replace(text, r"\p{Punct}", r"\\$0")


def _translate_class_member(found: re.Match) -> str:
    if found["posix"]:
        jvm_class = _POSIX_CLASSES.get(
            found["posix"], rf"\p{{{found['posix'].capitalize()}}}"
        )
        return jvm_class[:2].upper() + jvm_class[2:] if found["negated"] else jvm_class
    return {"[": r"\[", "&": r"\&", r"\b": r"\x08"}.get(found[0], found[0])
