"""Train/test splitting and feature extraction shared by the models."""

from dataclasses import dataclass

from pyspark.ml.feature import HashingTF
from pyspark.ml.linalg import Vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slowspot.functions.columns import bind_once
from slowspot.functions.notebook_text import live_code
from slowspot.operators import rules
from slowspot.vocabulary import HIGH_SEVERITY_THRESHOLD

TRAIN = "train"
TEST = "test"
UNLABELED = "unlabeled"

_CODE_RULES = (*rules.TEXT_RULES, rules.MISSING_CACHE)
_OTHER_LANGUAGES = ("sql", "scala", "r")
# Approximate number of characters a prompt and a reply add around the code. These offsets keep the
# log size of a tiny notebook from being an outlier.
_PROMPT_OVERHEAD, _REPLY_OVERHEAD = 500, 200
_NUM_HASH_FEATURES = 2**14


@dataclass(frozen=True)
class TrainingResult:
    """Predictions for all rows, and test set metrics in ``quality`` (None if not computable)."""

    predictions: DataFrame
    quality: dict[str, float | None]


def assign_split(label: Column) -> Column:
    """Hold out 25% of notebooks by their random id, so none appears in both train and test."""
    is_test = F.right("notebook_id", F.lit(1)).isin("0", "1", "2", "3")
    return F.when(label.isNull(), UNLABELED).when(is_test, TEST).otherwise(TRAIN)


def source_features() -> Column:
    """Build a numeric feature array from a notebook's full source, language and size."""

    def build_features(code: Column, counts: Column) -> Column:
        rule_flags = [counts[i] > 0 for i in range(len(_CODE_RULES))]
        severe_flags = [
            flag
            for flag, rule in zip(rule_flags, _CODE_RULES)
            if rule.severity >= HIGH_SEVERITY_THRESHOLD
        ]
        total_matches = F.aggregate(counts, F.lit(0), lambda acc, count: acc + count)
        log_code_size = F.log(F.length(code) + _REPLY_OVERHEAD)
        values = [
            *rule_flags,
            F.greatest(*severe_flags),
            total_matches > 0,
            F.log1p(total_matches),
            F.log(F.greatest(F.col("size_bytes"), F.lit(0.0)) + _PROMPT_OVERHEAD),
            log_code_size,
            F.signum(total_matches) * log_code_size,
            *(F.col("language") == language for language in _OTHER_LANGUAGES),
        ]
        return F.array(*(value.cast("double") for value in values))

    def featurize_code(code: Column) -> Column:
        counts = F.array(*(rule.count(code, None) for rule in _CODE_RULES))
        return bind_once(
            counts, lambda bound_counts: build_features(code, bound_counts)
        )

    return bind_once(live_code(F.col("code_content")), featurize_code)


def linear_score(features: Column, coefficients: Vector, intercept: float) -> Column:
    """Express a fitted linear model as a column expression over a feature array."""
    terms = (features[i] * float(weight) for i, weight in enumerate(coefficients))
    return sum(terms, F.lit(intercept))


def tokenize_prose(text: Column) -> Column:
    """Split text into lowercase words, dropping variable and table names."""
    token_pattern = F.lit(r"(?!df\b)(\p{L}++)(?!\.?\w)|\w++(?:\.\w++)*+")
    return F.array_remove(F.regexp_extract_all(F.lower(text), token_pattern, 1), "")


def with_word_pairs(words: Column) -> Column:
    """Return the words followed by their bigrams."""
    bigrams = F.transform(
        words, lambda word, i: F.concat(word, F.lit(" "), F.get(words, i + 1))
    )
    return F.concat(words, F.array_compact(bigrams))


def with_term_counts(df: DataFrame, terms: Column) -> DataFrame:
    """Add ``features``, the hashed frequencies of ``terms``. Hashing keeps the model size fixed."""
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=_NUM_HASH_FEATURES
    )
    return hashing_tf.transform(df.withColumn("terms", terms)).drop("terms")
