"""Tests for validating and diffing suggested rewrites."""

import re

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from slowspot import schemas
from slowspot.functions.code_checks import is_python, lcs_length
from slowspot.operators import rewrites
from slowspot.queries.rewrites import compare_code, rewrite_line_diff
from slowspot.vocabulary import NO_REWRITE
from tests import brute_force
from tests.builders import evaluate, make_df, notebook, result, collect_rows

LINES = st.lists(st.sampled_from("abcd"), max_size=40)


@given(LINES, LINES, st.integers(1, 50))
def test_lcs_matches_brute_force_for_any_block_size(old_lines, new_lines, block_size):
    assert lcs_length(old_lines, new_lines, block_size) == brute_force.lcs_length(
        old_lines, new_lines
    )


@pytest.mark.parametrize("inputs", ["generated", "awkward"])
def test_line_diff_matches_brute_force(spark, data_root, awkward_folder, inputs):
    def get_nonblank_lines(text):
        return [
            stripped
            for line in re.split(r"\r?\n", text)
            if (stripped := line.rstrip(" \t"))
        ]

    folder = str(awkward_folder if inputs == "awkward" else data_root / "sf0.01")
    expected = []
    for row in compare_code(spark, folder).collect():
        if row.optimized_code != NO_REWRITE:
            old_lines = get_nonblank_lines(row.original_code)
            new_lines = get_nonblank_lines(row.optimized_code)
            unchanged = brute_force.lcs_length(old_lines, new_lines)
            expected.append(
                (
                    row.notebook_path,
                    unchanged,
                    len(old_lines) - unchanged,
                    len(new_lines) - unchanged,
                )
            )
    assert expected and collect_rows(rewrite_line_diff(spark, folder)) == sorted(
        expected, key=repr
    )


def test_very_long_expression_is_valid_python(spark):
    long_sum = "x = " + " + ".join(["1"] * 12_000)
    assert evaluate(spark, is_python(F.col("text")), [long_sum, f"{long_sum} +"]) == [
        True,
        False,
    ]


def test_rewrites_are_parsed_but_not_executed(spark, tmp_path):
    # The invalid snippets are synthetic test cases.
    expected_validity = {
        f"open({str(tmp_path / 'ran')!r}, 'w')": True,
        "\ufeffx = '\\d'\r\n": True,
        "type Pair[T = int] = tuple[T, T]": True,
        "return 1": True,
        " ": True,
        " x = 1": False,
        "\ufeff\ufeffx = 1": False,
        "```python\nx = 1\n```": False,
        "SELECT * FROM t": False,
        "x = 1\0": False,
        "(" * 10_000: False,
    }
    rows = [
        result(code, optimized_code=code) for code in [*expected_validity, "", None]
    ]
    validated_df = rewrites.validate_rewrites(
        make_df(spark, schemas.RESULTS, rows), make_df(spark, schemas.INVENTORY)
    )
    assert (
        dict(collect_rows(validated_df, "notebook_path", "valid_python"))
        == expected_validity
    )
    assert not (tmp_path / "ran").exists()


def test_large_sources_are_compared_without_truncation(spark):
    original = "".join(f"# note {n}\n" for n in range(60_000))
    rewrite = "".join(f"# note {n}\n" * 2 for n in range(30_000, 90_000))
    results_df = make_df(spark, schemas.RESULTS, [result("/n", optimized_code=rewrite)])
    inventory_df = make_df(spark, schemas.INVENTORY, [notebook("/n", original)])
    assert collect_rows(
        rewrites.validate_rewrites(results_df, inventory_df), "added_comments"
    ) == [(60_000,)]
    assert collect_rows(rewrites.line_diff(results_df, inventory_df)) == [
        ("/n", 30_000, 30_000, 90_000)
    ]


@pytest.mark.parametrize(("path", "found"), [("/o'g", 1), ("' OR '1'='1", 0), ("", 0)])
def test_compare_code_treats_path_as_literal(spark, path, found):
    results_df = make_df(spark, schemas.RESULTS, [result("/o'g")])
    inventory_df = make_df(spark, schemas.INVENTORY, [notebook("/o'g")])
    comparison_df = rewrites.compare_code(results_df, inventory_df, path)
    assert (
        collect_rows(comparison_df, "original_code", "optimized_code")
        == [("x = 1", NO_REWRITE)] * found
    )
