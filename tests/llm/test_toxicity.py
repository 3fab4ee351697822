"""Tests for the ordinal severity model's held-out accuracy. The toxic vocabulary is synthetic."""

import random
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from slowspot.llm.corpus import hash_sample, read_table
from slowspot.llm.toxicity import drop_toxic, fit_severity, score_severity
from tests.builders import collect_rows
from tests.llm import support
from tests.llm.support import documents, sort_rows, random_words

MARKER_WORDS_BY_GRADE = {
    0: [],
    1: ["grumble", "sulk"],
    2: ["snarl", "sneer"],
    5: ["smite", "wreck"],
}
GRADES_SCHEMA = "doc_id long, grade int"


def generate_graded_texts(seed, count):
    rng = random.Random(seed)
    for grade in rng.choices(list(MARKER_WORDS_BY_GRADE), [4, 2, 1, 1], k=count):
        words = (
            random_words(rng, rng.randrange(20, 80), size=3)
            + MARKER_WORDS_BY_GRADE[grade]
        )
        yield grade, " ".join(rng.sample(words, len(words)))


@pytest.fixture(scope="module")
def model(spark):
    grades, texts = zip(*generate_graded_texts(0, 600))
    labels = [*enumerate(grades), (0, None), (None, 5), (1, grades[1]), (10**6, 9)]
    return fit_severity(
        documents(spark, enumerate(texts)), spark.createDataFrame(labels, GRADES_SCHEMA)
    )


def test_ordinal_model_predicts_four_grades(spark, model):
    assert model.grades.tolist() == [0, 1, 2, 5]
    assert len(model.thresholds) == 3 and (np.diff(model.thresholds) > 0).all()

    grades, texts = zip(*generate_graded_texts(1, 300))
    scored = sorted(score_severity(documents(spark, enumerate(texts)), model).collect())
    assert (
        statistics.fmean(row.grade == grade for row, grade in zip(scored, grades))
        >= 0.97
    )
    errors = [abs(row.expected_severity - grade) for row, grade in zip(scored, grades)]
    assert statistics.fmean(errors) < 0.1
    for row in scored:
        assert min(row.probabilities) >= 0 and sum(row.probabilities) == pytest.approx(
            1
        )
        assert row.expected_severity == pytest.approx(
            np.dot(row.probabilities, model.grades)
        )


def test_held_out_recall_and_false_positive_rate(spark, data_root):
    docs, labels = (
        read_table(spark, data_root / "sf0.1", n) for n in ("documents", "labels")
    )
    train_labels = labels.filter("doc_id % 4 > 0").withColumnRenamed("toxic", "grade")
    scored = score_severity(
        docs.filter("doc_id % 4 = 0"), fit_severity(docs, train_labels)
    )
    predictions = collect_rows(scored.join(labels, "doc_id"), "toxic", "is_toxic")
    assert (
        statistics.fmean(predicted for toxic, predicted in predictions if toxic) >= 0.93
    )
    assert (
        statistics.fmean(predicted for toxic, predicted in predictions if not toxic)
        <= 0.005
    )


def test_drops_toxic_rows_and_keeps_edge_case_rows(spark, model):
    toxic_rows = [
        (100, "smite, WRECK!"),
        *[(77, "smite wreck")] * 2,
        (101, "x " * 2000 + "smite wreck"),
    ]
    docs = support.with_clashing_columns(
        documents(spark, support.EDGE_CASE_ROWS + toxic_rows)
    )
    retained_rows = support.assert_passed_through(drop_toxic(docs, model), docs)
    assert retained_rows == sort_rows(support.NON_NULL_ID_ROWS)
    assert drop_toxic(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize(("labels", "severity"), [([], 0), ([(0, 3), (5, 3)], 3)])
def test_flags_nothing_with_fewer_than_two_grades(spark, labels, severity):
    docs = documents(spark, support.EDGE_CASE_ROWS[:6])
    scored = score_severity(
        docs, fit_severity(docs, spark.createDataFrame(labels, GRADES_SCHEMA))
    )
    assert set(collect_rows(scored, "expected_severity", "is_toxic")) == {
        (severity, False)
    }


def test_predicts_base_rate_without_informative_words(spark):
    docs = documents(spark, enumerate([None, "a", "b", "c"]))
    labels = spark.createDataFrame(list(enumerate([0, 0, 0, 1])), GRADES_SCHEMA)
    scored = collect_rows(
        score_severity(docs, fit_severity(docs, labels)), "expected_severity"
    )
    assert [severity for (severity,) in scored] == pytest.approx([0.25] * 4, abs=1e-3)


def test_hash_sample_returns_rows_with_smallest_hashes(spark):
    df = spark.range(50_000)
    assert hash_sample(df, 300, "id").collect() == df.orderBy(F.xxhash64("id")).take(
        300
    )
