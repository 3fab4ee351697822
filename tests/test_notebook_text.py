"""Tests for parsing notebook cells, executable code, includes and paths."""

import random

import pytest
from pyspark.sql import functions as F

from slowspot.functions import notebook_text, paths
from tests import awkward, brute_force
from tests.builders import evaluate

SOURCES = [
    *(
        "",
        "\n",
        "# COMMAND ----------",
        "\n# COMMAND ----------\n",
        "# MAGIC %md",
        "a\r\r\nb\r",
    ),
    *(awkward.source(random.Random(seed)) for seed in range(1500)),
]


def test_live_code_strips_markdown_magic_prefixes_and_comment_lines(spark):
    source = (
        "# Notebook source\nfirst = 1\n# MAGIC %md\n# MAGIC df.collect()\n"
        "-- COMMAND ----------\r\n// MAGIC SELECT 1\r\n"
        "  # gone\n# MAGIC -- gone too\n  kept  # kept"
    )
    code = evaluate(spark, notebook_text.live_code(F.col("text")), [source])
    assert code == ["SELECT 1\n  kept  # kept"]


def test_live_code_matches_brute_force(spark):
    code = evaluate(spark, notebook_text.live_code(F.col("text")), SOURCES)
    assert code == [brute_force.live_code(source) for source in SOURCES]


def test_source_lines_preserve_line_and_cell_numbers(spark):
    for source, lines in zip(
        SOURCES, evaluate(spark, notebook_text.source_lines(F.col("text")), SOURCES)
    ):
        code_lines = [
            (line_no, line["cell_no"], line["code_line"])
            for line_no, line in enumerate(lines, start=1)
            if line["code_line"]
        ]
        assert len(lines) == source.count("\n") + 1
        assert code_lines == [
            line[:3] for line in brute_force.live_lines(source) if line.text
        ]


def test_include_targets_match_brute_force(spark):
    targets = F.transform(
        notebook_text.include_targets(F.col("text")),
        lambda target: paths.resolve(F.lit("/w/a"), target),
    )
    actual = [set(resolved) for resolved in evaluate(spark, targets, SOURCES)]
    assert actual == [
        brute_force.find_include_targets("/w/a/n", source) for source in SOURCES
    ]


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (paths.base_name, ["c", "a", "plain", "", "😀"]),
        (paths.folder_of, ["/a/b", "", "", "//a", "é"]),
        (paths.enclosing_folders, [["/a", "/a/b"], [], [], ["/", "//a"], ["é"]]),
    ],
)
def test_path_parts(spark, function, expected):
    texts = ["/a/b/c", "/a", "plain", "//a/", "é/😀"]
    assert evaluate(spark, function(F.col("text")), texts) == expected
