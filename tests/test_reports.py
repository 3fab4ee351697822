"""Tests for report values, sort order, approximation error bounds and sampling."""

from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from slowspot import schemas
from slowspot.operators import call_reports, inventory_reports, patterns, result_reports
from slowspot.plans.aggregate import default_guidance
from slowspot.queries import reports
from slowspot.queries.extraction import approx_size_quantiles, largest_notebooks
from slowspot.sources.datasets import Datasets
from slowspot.vocabulary import DEFAULT_GUIDANCE
from tests.builders import (
    timestamp_at,
    call,
    make_df,
    notebook,
    read_rows,
    result,
    collect_rows,
)

FINDINGS = st.tuples(
    st.integers(-1, 12), st.lists(st.sampled_from(["A", "a", "", None]))
)
RESULTS = [
    result("/a", 9, ["CROSS_JOIN", "SELECT_STAR"]),
    result("/b", 7, ["COLLECT_ANTIPATTERN", "COLLECT_ANTIPATTERN"]),
    result("/c", 6, ["COLLECT_ANTIPATTERN", "PYTHON_UDF"]),
    result("/d", 4, ["SELECT_STAR", "SKEW"]),
    result("/e", 3, ["SELECT_STAR", "OTHER"]),
    result("/f"),
    result("/o'g", estimated_impact="unknown", reasoning="Analysis failed"),
]


def priorities(spark, rows):
    totals_df = patterns.pattern_totals(make_df(spark, schemas.RESULTS, rows))
    with_guidance_df = patterns.with_guidance(totals_df, default_guidance(spark))
    return patterns.priority_matrix(with_guidance_df).collect()


def test_failures_count_as_low_severity(spark):
    summary_df = result_reports.severity_summary(
        make_df(spark, schemas.RESULTS, RESULTS)
    )
    assert collect_rows(summary_df) == [(7, 2, 2, 3, 4.1)]


def test_priority_matrix_weights_severity_by_occurrence(spark):
    matrix = priorities(spark, RESULTS)
    assert [row[:4] for row in matrix] == [
        ("CROSS_JOIN", 1, 9.0, "HIGH"),
        ("COLLECT_ANTIPATTERN", 3, 6.67, "MEDIUM"),
        ("PYTHON_UDF", 1, 6.0, "MEDIUM"),
        ("SELECT_STAR", 3, 5.33, "MEDIUM"),
        ("SKEW", 1, 4.0, "MEDIUM"),
        ("OTHER", 1, 3.0, "LOW"),
    ]
    assert matrix[4].fix_guidance == DEFAULT_GUIDANCE["OTHER"]


def test_priority_uses_rounded_mean_severity(spark):
    rows = [result(f"/n{n}", 7 if n else 6, ["A"]) for n in range(200)]
    assert priorities(spark, rows)[0][2:4] == (7.0, "HIGH")


@settings(max_examples=8, deadline=None, derandomize=True)
@given(st.lists(FINDINGS, min_size=1), st.integers(1, 5))
def test_severity_and_pattern_counts_are_independent_of_partitioning(
    spark, findings, num_partitions
):
    rows = [result("/n", score, categories) for score, categories in findings]
    results_df = make_df(spark, schemas.RESULTS, rows).repartition(num_partitions)
    total, *band_counts, _ = result_reports.severity_summary(results_df).first()
    counts = collect_rows(
        patterns.pattern_totals(results_df), "pattern_name", "occurrences"
    )
    assert total == sum(band_counts) == len(rows)
    assert dict(counts) == Counter(
        name for _, categories in findings for name in categories
    )


@pytest.mark.parametrize(
    ("query", "column"),
    [
        (reports.ranked_results, "severity_score"),
        (reports.high_priority_notebooks, "severity_score"),
        (reports.category_counts, "count"),
        (reports.pattern_summary, "occurrences"),
        (reports.priority_matrix, "avg_severity"),
        (reports.guidance_report, "occurrence_count"),
        (largest_notebooks, "size_bytes"),
    ],
)
def test_reports_are_sorted_descending(spark, data_root, query, column):
    values = [row[column] for row in query(spark, str(data_root / "sf0.01")).collect()]
    assert len(set(values)) > 1 and values == sorted(values, reverse=True)


def test_largest_notebooks_breaks_ties_by_path(spark):
    rows = [notebook(f"/n{n:02}") for n in reversed(range(21))]
    largest_df = inventory_reports.largest_notebooks(
        make_df(spark, schemas.INVENTORY, rows)
    )
    assert [row.notebook_path for row in largest_df.collect()] == [
        f"/n{n:02}" for n in range(20)
    ]


def test_time_buckets_use_utc_regardless_of_session_timezone(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    calls_df = make_df(
        session, schemas.REPLIES, [call(1, "/f/n", replied_at=timestamp_at(86_399))]
    )
    assert collect_rows(call_reports.usage_by_folder(calls_df), "call_day") == [
        (timestamp_at(0).date(),)
    ]
    assert collect_rows(call_reports.hourly_health(calls_df), "hour_start") == [
        (timestamp_at(82_800),)
    ]


@pytest.fixture(params=["generated", "awkward", "empty"])
def folder(request, data_root):
    if request.param == "generated":
        return data_root / "sf0.1"
    return request.getfixturevalue(f"{request.param}_folder")


def test_approx_distinct_counts_are_within_five_percent(spark, folder):
    paths_by_category = defaultdict(list)
    for row in read_rows(folder, "analysis_results"):
        for category in row["issue_categories"]:
            paths_by_category[category].append(row["notebook_path"])
    estimates = collect_rows(reports.approx_affected_notebooks(spark, str(folder)))
    assert len(estimates) == len(paths_by_category)
    for category, occurrences, notebook_count, folder_count in estimates:
        expected_folders = {
            path.rpartition("/")[0] for path in paths_by_category[category]
        }
        assert occurrences == len(paths_by_category[category])
        assert notebook_count == pytest.approx(
            len(set(paths_by_category[category])), rel=0.05, abs=2
        )
        assert folder_count == pytest.approx(len(expected_folders), rel=0.05, abs=2)


def test_approx_distinct_counts_stay_accurate_beyond_sketch_size(spark):
    high_cardinality_df = spark.range(500_000).select(
        F.concat(F.lit("/"), F.col("id") % 50_000, F.lit("/"), "id").alias(
            "notebook_path"
        ),
        F.array(F.lit("A")).alias("issue_categories"),
    )
    assert patterns.estimate_affected_counts(high_cardinality_df).first()[
        2:
    ] == pytest.approx((500_000, 50_000), rel=0.05)


def test_approx_quantiles_are_within_rank_error_bound(spark, folder):
    sizes_by_language = defaultdict(list)
    for row in sorted(
        read_rows(folder, "notebooks_inventory"), key=lambda row: row["size_bytes"]
    ):
        sizes_by_language[row["language"]].append(row["size_bytes"])
        sizes_by_language[None].append(row["size_bytes"])
    estimates = collect_rows(approx_size_quantiles(spark, str(folder)))
    assert len(estimates) == len(sizes_by_language)
    for language, count, max_size, *quantiles in estimates:
        sizes = sizes_by_language[language]
        assert (count, max_size) == (len(sizes), sizes[-1])
        for probability, quantile in zip([0.5, 0.9, 0.99], quantiles, strict=True):
            ranks = [
                rank for rank, size in enumerate(sizes, start=1) if size == quantile
            ]
            assert any(
                abs(rank - probability * count) <= 0.005 * count + 1 for rank in ranks
            )


def test_review_sample_is_stratified_by_severity_band(spark, folder):
    candidates_by_band = defaultdict(set)
    for row in read_rows(folder, "analysis_results"):
        if row["optimized_code"]:
            score = row["severity_score"]
            band = "high" if score >= 7 else "medium" if score >= 4 else "low"
            candidates_by_band[band].add(
                (row["notebook_id"], row["notebook_path"], score)
            )
    sample = collect_rows(reports.review_sample(spark, str(folder)))
    assert {row[0] for row in sample} == set(candidates_by_band)
    for band, candidates in candidates_by_band.items():
        band_sample = sorted(row[1:] for row in sample if row[0] == band)
        band_size = len(candidates)
        assert [row[:2] for row in band_sample] == [
            (n + 1, band_size) for n in range(min(50, band_size))
        ]
        assert len({row[2:] for row in band_sample} & candidates) == len(band_sample)


def test_review_sample_is_uniform_and_deterministic_per_seed(spark, data_root):
    results_df = Datasets(spark, data_root / "sf0.1").results
    sample = collect_rows(result_reports.review_sample(results_df))
    assert (
        collect_rows(result_reports.review_sample(results_df.repartition(5))) == sample
    )
    assert collect_rows(result_reports.review_sample(results_df, seed=1)) != sample

    high_severity_df = results_df.filter("severity_score >= 7 AND optimized_code <> ''")
    paths = sorted(path for (path,) in collect_rows(high_severity_df, "notebook_path"))
    relative_ranks = [
        paths.index(row[4]) / len(paths) for row in sample if row[0] == "high"
    ]
    assert sum(relative_ranks) / len(relative_ranks) == pytest.approx(0.5, abs=0.2)
