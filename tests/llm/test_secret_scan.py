"""Tests for secret scanning. All keys and passwords in this file are fake."""

import random
import re
import statistics
import string

import pytest
import regex
from pyspark.sql import functions as F

from slowspot.llm import secret_scan
from slowspot.llm.secret_scan import (
    find_candidates,
    fit_forest,
    classify_candidates,
    redact_secrets,
)
from tests.builders import collect_rows
from tests.llm import support
from tests.llm.support import documents, sort_rows

FINDINGS_SCHEMA = (
    "value string, before string, after string, path string, is_secret boolean"
)
FAKE_SECRET = "q7Zp2Lx9Vb4Nc8Rt1Ks6Wd3F"


def findings(seed, count):
    """Yield labelled secrets and false positives that each differ from a secret in one feature type."""
    rng = random.Random(seed)
    for i in range(count):
        key = "".join(
            rng.choices(string.ascii_letters + string.digits, k=rng.randrange(20, 40))
        )
        identifier = "".join(map(str.title, rng.sample(secret_scan.DICTIONARY, 5)))
        prefix = rng.choice(["token = ", "password=", "api_key: "])
        path = rng.choice(["a.env", ""])
        false_positives = [
            (identifier, prefix, "", path),
            (key, rng.choice(["commit ", "checksum = "]), "", path),
            (key, prefix, "", "tests/fixtures.json"),
            (key * 9, prefix, "", path),
            ("".join(sorted(key)), prefix, "", path),
        ]
        yield (
            (key, prefix, "", path, True)
            if i % 2
            else (*rng.choice(false_positives), False)
        )


@pytest.fixture(scope="module")
def forest(spark):
    invalid_rows = [(None, "", "", "", True), (FAKE_SECRET, None, None, None, None)]
    return fit_forest(
        spark.createDataFrame([*findings(0, 800), *invalid_rows], FINDINGS_SCHEMA)
    )


def test_separates_secrets_from_false_positives_on_held_out_data(spark, forest):
    test_df = spark.createDataFrame(
        findings(1, 400), FINDINGS_SCHEMA.replace("is_secret", "truth")
    )
    predictions = collect_rows(
        classify_candidates(test_df, forest), "truth", "is_secret"
    )
    assert (
        statistics.fmean(prediction for label, prediction in predictions if label)
        >= 0.97
    )
    assert (
        statistics.fmean(prediction for label, prediction in predictions if not label)
        <= 0.03
    )
    assert len(set(forest.trees)) > 1


def test_candidates_match_python_regex_search(spark):
    pem_block = (
        "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----"
    )
    texts = [
        FAKE_SECRET,
        f"😀 pwd: 'hunter2!x' and {FAKE_SECRET}==, a=short",
        f"x\n{pem_block}",
        f"{FAKE_SECRET} " * 3000,
    ]
    rows = [*enumerate(texts, 100), (100, FAKE_SECRET)]
    docs = support.with_clashing_columns(
        documents(spark, support.EDGE_CASE_ROWS + rows)
    )
    expected = {
        (doc_id, match.start(), match[0])
        for doc_id, text in support.NON_NULL_ID_ROWS + rows
        for match in regex.finditer(secret_scan.CANDIDATE, text or "", regex.ASCII)
    }
    candidates = find_candidates(docs.withColumn("source", F.lit(None)), "source")
    assert collect_rows(candidates, "doc_id", "start", "value") == sort_rows(expected)
    assert {(101, 8, "hunter2!x"), (102, 2, pem_block)} < expected


def test_only_secrets_are_redacted(spark, forest):
    text = f"token = {FAKE_SECRET}\n{'. ' * 40}\ncommit {FAKE_SECRET}"
    docs = support.with_clashing_columns(
        documents(spark, [*support.EDGE_CASE_ROWS, (100, text)])
    )
    redacted = support.assert_passed_through(redact_secrets(docs, forest), docs)
    assert redacted == sort_rows(
        [*support.NON_NULL_ID_ROWS, (100, text.replace(FAKE_SECRET, "[SECRET]", 1))]
    )


def test_scan_uses_no_python_udfs(spark, forest, capsys):
    predictions = classify_candidates(
        find_candidates(documents(spark, [(1, FAKE_SECRET)])), forest
    )
    predictions.explain()
    assert not re.search("Python|Arrow|Pandas|UDF", capsys.readouterr().out)
    assert classify_candidates(find_candidates(documents(spark, [])), forest).isEmpty()


@pytest.mark.parametrize(
    ("rows", "verdict"), [([], True), ([(FAKE_SECRET, "", "", "", False)], False)]
)
def test_handles_empty_or_single_row_training_set(spark, rows, verdict):
    forest = fit_forest(spark.createDataFrame(rows, FINDINGS_SCHEMA))
    predictions = classify_candidates(
        find_candidates(documents(spark, [(1, FAKE_SECRET)])), forest
    )
    assert collect_rows(predictions, "is_secret") == [(verdict,)]
