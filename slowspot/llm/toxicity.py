"""Toxicity scoring using ordinal regression with a cumulative logit link (McCullagh, 1980).

A single weight vector scores each text, and ordered thresholds map the score to severity grades:
``P(grade <= k) = sigmoid(threshold[k] - score)``. Features are the text's words and their stems,
which cover inflections. Weights are sparse and non-negative, so benign words cannot offset abusive
ones.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slowspot.llm.arrays import (
    KeyTable,
    distinct_per_row,
    mix_keys,
    iter_with_memory_release,
    offsets_to_row_indices,
    to_list_array,
)
from slowspot.llm.corpus import ROW_KEY, hash_sample, texts, exclude_docs
from slowspot.llm.minimizing import minimize
from slowspot.llm.words import Words, hash_words
from slowspot.scratch import materialize, scope
from slowspot.session import small_batches
from slowspot.sources.datasets import spread

_STEM_LETTERS = 5

# Pseudocount for additive smoothing of each feature's log-count ratio.
_PRIOR_EXAMPLES = 10


@dataclass(frozen=True)
class SeverityModel:
    """Ordinal model with ascending grades, the thresholds between them, and sparse weights."""

    grades: np.ndarray
    thresholds: np.ndarray
    features: np.ndarray
    weights: np.ndarray

    def probabilities(self, column: pa.Array) -> np.ndarray:
        """Return the probability of each grade for each text in ``column``."""
        keys, offsets = _words_and_stems(column)
        positions, feature_indices = KeyTable(self.features).matches(keys)
        feature_indices, counts, match_offsets = distinct_per_row(
            feature_indices, np.searchsorted(positions, offsets)
        )
        rows = offsets_to_row_indices(match_offsets)
        terms = self.weights[feature_indices] * _feature_values(
            counts, np.diff(offsets)[rows]
        )
        scores = np.bincount(rows, terms, len(column))
        return np.diff(
            _sigmoid(self.thresholds - scores[:, None]), prepend=0.0, append=1.0
        )


def fit_severity(
    docs: DataFrame,
    grades: DataFrame,
    max_examples: int = 20_000,
    max_features: int = 5_000,
    penalty: float = 0.3,
) -> SeverityModel:
    """Fit a model to ``grades``, a table of ``(doc_id, grade)`` with any number of ordinal levels.

    Training uses a sample of at most ``max_examples`` labelled documents, selected by id hash, and
    the ``max_features`` features most associated with grades above the lowest. ``penalty`` scales
    both the L1 and L2 terms of the elastic net. Null grades are ignored, and texts with multiple
    labels are deduplicated, keeping the highest grade. With no examples the model always predicts
    grade 0; if all examples have the same grade, it always predicts that grade.
    """
    labels = (
        grades.select("doc_id", F.col("grade").cast("double"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("grade").alias("grade"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    sample = hash_sample(labels, max_examples, "doc_id")
    with scope(), small_batches(docs.sparkSession):
        examples = materialize(
            texts(docs)
            .join(F.broadcast(sample), "doc_id")
            .groupBy("text_key")
            .agg(F.max("grade").alias("grade"), F.first("text").alias("text"))
            .mapInArrow(
                _extract_features,
                "text_key long, grade double, word array<long>, value array<float>",
            ),
            "examples",
        )
        label_table = examples.select("text_key", "grade").toArrow().sort_by("text_key")
        levels, ranks = np.unique(label_table["grade"].to_numpy(), return_inverse=True)
        if len(levels) < 2:
            constant_grade = levels if len(levels) else np.zeros(1)
            return SeverityModel(
                constant_grade, np.zeros(0), np.zeros(0, np.uint64), np.zeros(0)
            )
        entries = _select_top_features(
            examples, float(levels[0]), float(np.mean(ranks > 0)), max_features
        )

    words, columns = np.unique(
        entries["word"].to_numpy().view(np.uint64), return_inverse=True
    )
    rows = np.searchsorted(
        label_table["text_key"].to_numpy(), entries["text_key"].to_numpy()
    )
    scales = _log_count_ratios(ranks > 0, rows, columns)
    values = entries["value"].to_numpy() * scales[columns]
    thresholds, weights = _fit_ordinal_regression(ranks, rows, columns, values, penalty)
    is_nonzero = weights * scales > 0
    return SeverityModel(
        levels, thresholds, words[is_nonzero], (weights * scales)[is_nonzero]
    )


def score_severity(
    docs: DataFrame, model: SeverityModel, threshold: float | None = None
) -> DataFrame:
    """Return ``(doc_id, text_key, probabilities, expected_severity, grade, is_toxic)`` per row.

    ``grade`` is the most probable grade, with ties going to the lower one. A text is toxic if its
    expected severity is at least ``threshold``, which defaults to the midpoint of the two lowest
    grades. Null and empty texts score the same as any text that matches no model features.

    Long texts are not truncated, extra columns are ignored, and empty input returns no rows.
    Duplicate input rows produce duplicate output rows.
    """
    if threshold is None:
        threshold = model.grades[:2].mean() if len(model.grades) > 1 else np.inf

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_with_memory_release(batches):
            probabilities = model.probabilities(batch["text"])
            offsets = np.arange(len(batch) + 1) * len(model.grades)
            yield (
                batch.select(ROW_KEY)
                .append_column(
                    "probabilities", to_list_array(probabilities.ravel(), offsets)
                )
                .append_column(
                    "expected_severity", pa.array(probabilities @ model.grades)
                )
                .append_column(
                    "grade", pa.array(model.grades[probabilities.argmax(axis=1)])
                )
            )

    scored = texts(spread(docs)).mapInArrow(
        score_batches,
        "doc_id long, text_key long, probabilities array<double>, expected_severity double,"
        " grade double",
    )
    return scored.withColumn("is_toxic", F.col("expected_severity") >= float(threshold))


def drop_toxic(
    docs: DataFrame, model: SeverityModel, threshold: float | None = None
) -> DataFrame:
    """Remove the documents that :func:`score_severity` flags as toxic."""
    with small_batches(docs.sparkSession):
        return exclude_docs(
            docs, score_severity(docs, model, threshold).filter("is_toxic")
        )


def _words_and_stems(column: pa.Array) -> Words:
    words = hash_words(column)
    stems = hash_words(column, _STEM_LETTERS)
    return Words(
        np.stack([words.keys, mix_keys(stems.keys)], axis=1).ravel(), 2 * words.bounds
    )


def _feature_values(counts: np.ndarray, doc_lengths: np.ndarray) -> np.ndarray:
    """Log-scale counts and divide by the square root of text length relative to a short page."""
    return np.log1p(counts) / np.sqrt(0.2 + doc_lengths / 400)


def _extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in iter_with_memory_release(batches):
        words = _words_and_stems(batch["text"])
        keys, counts, offsets = distinct_per_row(*words)
        values = _feature_values(
            counts, np.diff(words.bounds)[offsets_to_row_indices(offsets)]
        )
        yield (
            batch.select(["text_key", "grade"])
            .append_column("word", to_list_array(keys, offsets))
            .append_column("value", to_list_array(values.astype(np.float32), offsets))
        )


def _select_top_features(
    examples: DataFrame, lowest_grade: float, positive_rate: float, max_features: int
) -> pa.Table:
    """Return sparse ``(text_key, word, value)`` entries for words that best predict high grades."""
    entries = examples.select(
        "text_key", "grade", F.inline(F.arrays_zip("word", "value"))
    )
    is_positive = (F.col("grade") > lowest_grade).cast("int")
    association_score = F.sum(is_positive - positive_rate) / F.sqrt(F.count("*"))
    top_features = (
        entries.groupBy("word")
        .agg(
            F.round(association_score, 6).alias("leaning"),
            F.count("*").alias("examples"),
        )
        .filter("leaning > 0 AND examples > 1")
        .orderBy(F.desc("leaning"), "word")
        .limit(max_features)
    )
    selected_entries = entries.join(
        F.broadcast(top_features), "word", "left_semi"
    ).drop("grade")
    return selected_entries.toArrow().sort_by(
        [("text_key", "ascending"), ("word", "ascending")]
    )


def _log_count_ratios(
    is_positive: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute scales that reduce the penalty on predictive features (Wang and Manning, 2012)."""
    positive_counts, negative_counts = (
        np.bincount(columns, mask[rows]) / mask.mean() + _PRIOR_EXAMPLES
        for mask in (is_positive, ~is_positive)
    )
    return np.maximum(np.log(positive_counts / negative_counts), 0)


def _fit_ordinal_regression(
    ranks: np.ndarray,
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the thresholds and weights that maximise the penalised likelihood.

    The parameter vector holds the first threshold, the gaps between thresholds, and the weights.
    Constraining the gaps to be positive keeps the thresholds ordered.
    """
    num_thresholds = ranks.max()
    num_features = columns.max(initial=-1) + 1

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        edges = np.concatenate(
            [[-np.inf], np.cumsum(params[:num_thresholds]), [np.inf]]
        )
        weights = params[num_thresholds:]
        scores = np.bincount(rows, values * weights[columns], len(ranks))
        upper_logit = scores - edges[ranks + 1]
        lower_logit = edges[ranks] - scores
        gap_term = 1 / np.expm1(np.minimum(np.diff(edges), 700))[ranks]
        nll = (
            np.logaddexp(0, upper_logit)
            + np.logaddexp(0, lower_logit)
            + np.log1p(gap_term)
        )

        upper_grad = _sigmoid(upper_logit) + gap_term
        lower_grad = _sigmoid(lower_logit) + gap_term
        threshold_grad = (
            np.bincount(ranks, lower_grad)[1:] - np.bincount(ranks, upper_grad)[:-1]
        )
        weight_grad = np.bincount(
            columns, values * (upper_grad - lower_grad)[rows], num_features
        )
        gradients = [
            np.cumsum(threshold_grad[::-1])[::-1],
            weight_grad + penalty * (1 + weights),
        ]
        return nll.sum() + penalty * weights @ (1 + weights / 2), np.concatenate(
            gradients
        )

    lower_bounds = np.concatenate(
        [[-np.inf], np.full(num_thresholds - 1, 1e-3), np.zeros(num_features)]
    )
    solution = minimize(
        loss_and_gradient,
        np.concatenate([np.ones(num_thresholds), np.zeros(num_features)]),
        lower_bounds,
    )
    return np.cumsum(solution[:num_thresholds]), solution[num_thresholds:]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
