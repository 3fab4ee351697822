"""Arrow UDFs for per-row computations that have no Spark built-in."""

import ast
import warnings
from collections.abc import Sequence

import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from slowspot.schemas import BOOLEAN, LONG, LONGS

# Lines compared per block. Bounds bitmask memory without limiting the input length.
_BLOCK_LINES = 16_384


def is_python(code: Column) -> Column:
    """Check whether the code is a syntactically valid Python module, without executing it."""

    def check_syntax(batch: pa.Array) -> pa.Array:
        with warnings.catch_warnings(action="ignore"):
            return pa.array(
                [_is_parseable(text) for text in batch.to_pylist()], pa.bool_()
            )

    return F.arrow_udf(check_syntax, BOOLEAN)(code)


def match_counts(code: Column, patterns: Sequence[regex.Pattern]) -> Column:
    """Count the non-empty matches of each pattern."""

    def count_matches(batch: pa.Array) -> pa.Array:
        counts = [
            [
                sum(match.end() > match.start() for match in pattern.finditer(text))
                for pattern in patterns
            ]
            for text in batch.fill_null("").to_pylist()
        ]
        return pa.array(counts, pa.list_(pa.int64()))

    return F.arrow_udf(count_matches, LONGS)(code)


def count_common_lines(old: Column, new: Column) -> Column:
    """Return the longest common subsequence (LCS) length of two arrays of lines."""

    def compute_lcs_lengths(old_batch: pa.Array, new_batch: pa.Array) -> pa.Array:
        return pa.array(
            map(lcs_length, old_batch.to_pandas(), new_batch.to_pandas()), pa.int64()
        )

    return F.arrow_udf(compute_lcs_lengths, LONG)(old, new)


def lcs_length(
    old: Sequence[str], new: Sequence[str], block_lines: int = _BLOCK_LINES
) -> int:
    """Compute bit-parallel LCS length (Crochemore et al., 2001), one block of ``old`` at a time."""
    length = 0
    carries = [0] * len(new)
    for start in range(0, len(old), block_lines):
        block = old[start : start + block_lines]
        match_masks: dict[str, int] = {}
        for position, line in enumerate(block):
            match_masks[line] = match_masks.get(line, 0) | 1 << position
        all_ones = unmatched = (1 << len(block)) - 1
        for row, line in enumerate(new):
            matched = unmatched & match_masks.get(line, 0)
            if not matched and not carries[row]:
                continue
            total = unmatched + matched + carries[row]
            carries[row] = total >> len(block)
            unmatched = (total | unmatched - matched) & all_ones
        length += len(block) - unmatched.bit_count()
    return length


def _is_parseable(text: str) -> bool:
    try:
        ast.parse(text.removeprefix("\ufeff"))
    except RecursionError:
        # Parsing succeeded; the AST is just too deep to convert to Python objects.
        return True
    except (SyntaxError, ValueError, MemoryError):
        return False
    return True
