"""Tests for ML model quality on the test split and behavior with minimal training data."""

import math
import statistics

import pytest
from pyspark.sql import functions as F

from slowspot import schemas
from slowspot.learning.call_tokens import learn_call_tokens
from slowspot.learning.issue_categories import learn_issue_categories
from slowspot.learning.severity_risk import learn_severity_risk
from slowspot.learning.themes import discover_themes
from slowspot.operators.replies import reply_issues
from slowspot.plans.aggregate import default_guidance
from slowspot.queries import learning
from slowspot.schemas import INT, LONG, STRING
from slowspot.sources.datasets import Datasets
from slowspot.vocabulary import CATEGORIES
from tests.builders import call, make_df, notebook, result, collect_rows

ISSUES_SCHEMA = schemas.schema(
    call_id=LONG,
    issue_no=INT,
    notebook_id=STRING,
    notebook_path=STRING,
    category=STRING,
    description=STRING,
    severity=INT,
)


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1"])
def data(request, spark, data_root):
    return Datasets(spark, data_root / request.param)


def make_issues_df(spark, findings):
    rows = (
        dict(
            zip(
                ISSUES_SCHEMA.names, (n, 1, f"{n}f", f"/n{n}", category, description, 5)
            )
        )
        for n, (category, description) in enumerate(findings)
    )
    return make_df(spark, ISSUES_SCHEMA, rows)


def collect_test_predictions(fit_result, prediction_col):
    return collect_rows(
        fit_result.predictions.filter("split = 'test'"), "label", prediction_col
    )


def test_severity_risk_auc_on_test_split(data):
    fit_result = learn_severity_risk(data.inventory, data.results)
    rows = collect_test_predictions(fit_result, "risk")
    positive_scores, negative_scores = (
        [risk for label, risk in rows if label is target] for target in (True, False)
    )
    auc = statistics.fmean(
        (a > b) + (a == b) / 2 for a in positive_scores for b in negative_scores
    )
    assert auc >= 0.8
    assert fit_result.quality["area_under_roc"] == pytest.approx(auc, abs=0.005)


def test_token_prediction_error_on_test_split(data):
    fit_result = learn_call_tokens(data.inventory, data.replies)
    rows = collect_test_predictions(fit_result, "predicted_tokens")
    error = statistics.median(abs(estimate - label) / label for label, estimate in rows)
    assert error <= 0.22
    assert fit_result.quality["median_relative_error"] == pytest.approx(
        error, abs=0.005
    )


def test_issue_category_accuracy_on_test_split(data):
    fit_result = learn_issue_categories(reply_issues(data.replies), data.guidance)
    accuracy = statistics.fmean(
        a == b for a, b in collect_test_predictions(fit_result, "predicted_category")
    )
    assert accuracy >= 0.85
    assert fit_result.quality["accuracy"] == pytest.approx(accuracy)


def test_held_out_labels_do_not_leak_into_training(spark, data_root):
    data = Datasets(spark, data_root / "sf0.01")
    is_held_out = F.col("notebook_id").rlike("[0-3]$")
    corrupted_df = data.replies.withColumn(
        "prompt_tokens", F.when(is_held_out, 10**6).otherwise(F.col("prompt_tokens"))
    )
    expected, actual = (
        dict(
            collect_rows(
                learn_call_tokens(data.inventory, call_log).predictions.drop(
                    "split", "label"
                )
            )
        )
        for call_log in (data.replies, corrupted_df)
    )
    assert actual == pytest.approx(expected)


@pytest.mark.parametrize(
    ("query", "column", "is_valid"),
    [
        (learning.learn_high_severity, "risk", lambda risk: 0 <= risk <= 1),
        (
            learning.learn_call_tokens,
            "predicted_tokens",
            lambda tokens: 0 <= tokens < math.inf,
        ),
        (
            learning.learn_issue_category,
            "predicted_category",
            lambda name: name in CATEGORIES,
        ),
    ],
)
def test_edge_case_rows_get_valid_predictions(
    spark, awkward_folder, query, column, is_valid
):
    predictions = collect_rows(query(spark, str(awkward_folder)), column)
    assert predictions and all(is_valid(value) for (value,) in predictions)


@pytest.mark.parametrize(
    ("labels", "risk", "tokens"), [([], 0.5, None), ([9], 1.0, 9.0), ([9, 4], 0.5, 6.0)]
)
def test_predictions_for_identical_sources_with_minimal_training_data(
    spark, labels, risk, tokens
):
    paths = ["/a", "/b", "/c"]
    inventory = make_df(spark, schemas.INVENTORY, map(notebook, paths))
    results = make_df(spark, schemas.RESULTS, map(result, paths, labels))
    calls = (
        call(n, path, prompt_tokens=n, completion_tokens=0)
        for path, n in zip(paths, labels)
    )
    risks = learn_severity_risk(inventory, results).predictions
    estimates = learn_call_tokens(
        inventory, make_df(spark, schemas.REPLIES, calls)
    ).predictions
    assert [row.risk for row in risks.collect()] == pytest.approx([risk] * 3)
    assert [row.predicted_tokens for row in estimates.collect()] == pytest.approx(
        [tokens] * 3
    )


def test_token_predictions_stay_finite_under_extreme_extrapolation(spark):
    sizes = {"/a": 1, "/b": 2, "/huge": 10**15}
    inventory = make_df(
        spark, schemas.INVENTORY, (notebook(p, size_bytes=sizes[p]) for p in sizes)
    )
    tokens = {"/a": 1, "/b": 10**9}
    calls = (
        call(n, path, prompt_tokens=n, completion_tokens=0)
        for path, n in tokens.items()
    )
    fit_result = learn_call_tokens(inventory, make_df(spark, schemas.REPLIES, calls))
    assert all(
        math.isfinite(row.predicted_tokens) for row in fit_result.predictions.collect()
    )


@pytest.mark.parametrize("known", [None, "OTHER"])
def test_category_classifier_handles_zero_or_one_class(spark, known):
    issues = make_issues_df(spark, [(known, "?"), ("MADE_UP", "Something else.")])
    fit_result = learn_issue_categories(issues, default_guidance(spark))
    assert collect_rows(fit_result.predictions, "predicted_category") == [(known,)] * 2


def test_discovers_seeded_themes_covering_all_uncategorized_findings(spark):
    # The findings are synthetic test data.
    findings = [
        *(
            ("OTHER", f"frame_{n} writes many tiny files, so listing is slow.")
            for n in range(5)
        ),
        *[("Small files", "out_1 writes many tiny files; reads suffer.")],
        *[("SMALL_FILES", "The output of lake.t is fragmented.")] * 2,
        *((None, f"job_{n} sleeps between retries") for n in range(4)),
        *[
            ("SELECT_STAR", "Every column is read."),
            ("select star", "Every column is read."),
        ]
        * 2,
        *[("COLUMN_PRUNING", "Every column is read.")] * 3,
        *[("OTHER", "A lonely remark."), ("OTHER", None)],
    ]
    themes = discover_themes(make_issues_df(spark, findings), default_guidance(spark))
    assert [row[:3] for row in themes.collect()] == [
        ("SMALL_FILES", True, 8),
        ("SLEEPS_RETRIES", True, 4),
        ("SELECT_STAR", False, 3),
        ("LONELY_REMARK", False, 1),
        ("UNDESCRIBED", False, 1),
    ]


def test_discovers_themes_regardless_of_description_prefix(spark):
    # The findings are synthetic test data.
    prefixes = ["In cell 3, ", "Warning: ", "This is slow because "]
    problems = {
        "SELECT_STAR": "every column is read",
        "ONE_FILE": "the output is written as one file",
        "BUSY_WAIT": "the job polls in a tight loop",
    }
    findings = [
        ("SELECT_STAR", prefix + problems["SELECT_STAR"]) for prefix in prefixes
    ] * 3
    findings += [(name, prefixes[0] + problem) for name, problem in problems.items()]
    findings += [
        ("OTHER", prefix + problem)
        for prefix in prefixes
        for problem in problems.values()
    ]
    themes = discover_themes(make_issues_df(spark, findings), default_guidance(spark))
    assert [row[:3] for row in themes.collect()] == [
        ("BUSY_WAIT", True, 4),
        ("ONE_FILE", True, 4),
        ("SELECT_STAR", False, 3),
    ]


def test_paraphrases_in_generated_findings_share_a_theme(data):
    themes = learning.discover_new_patterns(data.spark, data.folder).filter(
        "deserves_category"
    )
    assert [theme for (theme,) in collect_rows(themes, "theme")] == [
        "CODE_STYLE",
        "DATA_SKEW",
        "GLOBAL_SORT",
        "NEEDLESS_COUNT",
        "PLAN_BLOAT",
        "RDD_USAGE",
        "SCHEMA_INFERENCE",
        "SINGLE_PARTITION",
    ]


def test_themes_cover_all_uncategorized_findings_in_edge_case_replies(
    spark, awkward_folder
):
    findings = collect_rows(
        reply_issues(Datasets(spark, awkward_folder).replies), "category"
    )
    uncategorized_count = sum(
        category not in ("SELECT_STAR", "CROSS_JOIN") for (category,) in findings
    )
    themes = learning.discover_new_patterns(spark, str(awkward_folder)).collect()
    assert sum(theme.findings for theme in themes) == uncategorized_count > 0


def test_empty_findings_produce_no_themes(spark, empty_folder):
    assert learning.discover_new_patterns(spark, str(empty_folder)).isEmpty()
