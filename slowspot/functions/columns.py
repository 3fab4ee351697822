"""Small helpers for composing column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass the result to ``func``.

    Spark re-evaluates an expression at every use inside a conditional or an array lambda. With
    whole notebooks as values, that turns linear work into quadratic work.
    """
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def expand_struct_once(struct: Column) -> Column:
    """Expand an expensive struct expression into columns, evaluating it once per row.

    Catalyst copies a projected expression into every filter that it pushes down. It does not
    push filters through a generator, so downstream steps reuse the computed values.
    """
    return F.inline(F.array(struct))


def evaluate_once(value: Column, name: str) -> Column:
    """Evaluate a single expensive expression once per row. See :func:`expand_struct_once`."""
    return expand_struct_once(F.struct(value.alias(name)))


def has_text(text: Column) -> Column:
    """Check whether a string is neither null nor empty. Whitespace counts as non-empty."""
    return text.isNotNull() & (text != "")


def text_or_default(text: Column, default: str) -> Column:
    """Return ``text``, or ``default`` if it is null or empty."""
    return F.when(text != "", text).otherwise(default)


def empty_string_array() -> Column:
    """Return an empty ``array<string>``."""
    return F.array().cast("array<string>")
