"""Strict, dynamically typed JSON parsing that runs entirely in the JVM.

Validating a model's reply requires details that no single Spark parser preserves. ``from_json``
treats ``"7.5"`` and ``7.5`` the same and ignores text after the first value; ``parse_json`` rejects
duplicate keys and reorders the rest. Every string is therefore tagged with an apostrophe before
``from_json`` parses the object as a map, and members are returned as *tokens*:

=====================  =============================================
member                 token
=====================  =============================================
missing                SQL null
``null``               ``null``
a string               an apostrophe, then the unescaped text
anything else          compact JSON, with nested strings tagged
=====================  =============================================
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from slowspot.functions.columns import bind_once

EMPTY_STRING = "'"
EMPTY_OBJECT = "{}"

_TAG = "'"
_NULL = "null"
# Matches the rest of a string after its opening quote. The closing quote is optional so that a
# truncated string is consumed once instead of being retried from every quote inside it.
_STRING_REST = r'((?:[^"\\]+|\\.)*+"?)'
# The parser emits a number that overflows a double as an untagged string.
_TAGGED_OR_INFINITE = f'(?s)("){_TAG}{_STRING_REST}|"(-?Infinity)"'
_OBJECT_ARRAY_SCHEMA = "array<map<string,string>>"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
}


def extract_object_span(text: Column) -> Column:
    """Return the text from the first ``{`` to the last ``}`` after it, or '' if there is none."""
    is_bare_object = text.startswith("{") & text.endswith("}")
    return F.when(is_bare_object, text).otherwise(
        F.regexp_extract(text, r"(?s)\A[^{]*+(\{.*\})", 1)
    )


def parse_object(span: Column) -> Column:
    """Parse ``span`` into its members. Return null unless it is exactly one strict JSON object."""
    tagged = F.regexp_replace(span, f'(?s)"{_STRING_REST}', f'"{_TAG}$1')
    # The sentinel is parsed as the second element only if nothing follows the object. Its key is
    # untagged, so it cannot collide with a key in the input.
    parsed = F.from_json(
        F.concat(F.lit("["), tagged, F.lit(',{"end":1}]')),
        _OBJECT_ARRAY_SCHEMA,
        _STRICT_JSON_OPTIONS,
    )
    return bind_once(
        parsed,
        lambda objects: F.when(
            F.map_contains_key(F.get(objects, 1), "end"),
            F.map_entries(F.get(objects, 0)),
        ),
    )


def get_member(members: Column, name: str) -> Column:
    """Return the token for member ``name``, using the last value if the key is duplicated."""
    matching_entries = F.filter(members, lambda entry: entry["key"] == _TAG + name)
    tokens = F.transform(
        matching_entries, lambda entry: F.coalesce(entry["value"], F.lit(_NULL))
    )
    return F.try_element_at(tokens, F.lit(-1))


def as_objects(token: Column) -> Column:
    """Return the members of each element, or null if the token is not an array of objects."""
    return bind_once(
        F.from_json(
            F.when(token.startswith("["), token),
            _OBJECT_ARRAY_SCHEMA,
            _STRICT_JSON_OPTIONS,
        ),
        lambda objects: F.when(
            F.forall(objects, F.isnotnull), F.transform(objects, F.map_entries)
        ),
    )


def as_string(token: Column) -> Column:
    """Return the value of a string token, or null for any other type."""
    return bind_once(
        token, lambda value: F.when(value.startswith(_TAG), F.substr(value, F.lit(2)))
    )


def as_number(token: Column) -> Column:
    """Return the value of a number token, or null for any other type."""
    return token.try_cast("double")


def as_text(token: Column, default: str | None) -> Column:
    """Convert a token to text, using ``default`` if the member is missing.

    JSON null becomes SQL null, strings are unchanged and other values become compact JSON.
    """
    return bind_once(
        token,
        lambda value: F.when(value.isNull(), F.lit(default))
        .when(value.startswith(_TAG), F.substr(value, F.lit(2)))
        .when(value != _NULL, F.regexp_replace(value, _TAGGED_OR_INFINITE, "$1$2$3")),
    )
