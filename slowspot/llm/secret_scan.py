"""Secret detection: broad regexes find candidates and a random forest filters out false positives.

The forest is trained on labelled findings with Spark ML, then compiled to SQL, so a scan uses only
DataFrame expressions and the trained model can be stored as plain text.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slowspot.functions.columns import bind_once, evaluate_once
from slowspot.llm.corpus import ROW_KEY, hash_sample, texts
from slowspot.scratch import materialize, scope

# Matches a private key block, a long token containing a digit, or the value of an assignment.
_KEY_LABEL = "[A-Z ]{0,20}PRIVATE KEY-----"
CANDIDATE = "|".join(
    [
        rf"-----BEGIN {_KEY_LABEL}[A-Za-z0-9+/=\s]*+(?:-----END {_KEY_LABEL})?",
        r"(?<![\w+/-])(?=[A-Za-z_+/-]*+\d)[\w+/-]{16,}+={0,2}",
        r"""(?=[^\s"'`,;=/])(?<=[=:] ?["']?)[^\s"'`,;]{8,}+""",
    ]
)

# Words that are common in identifiers and placeholders but unlikely in random keys.
DICTIONARY = (
    "access account api app auth batch cache change class client config count data default dummy "
    "enabled env example factory false file get handler here host index insert key list local "
    "manager name none null number object password path placeholder provider read redacted replace "
    "request result sample secret server service set string table test the this todo token true "
    "type update user value version with write xxx your"
).split()

# Context keywords that suggest a credential or a harmless identifier, respectively.
_SECRET_WORDS = (
    "access|api.?key|auth|bearer|credential|key|login|passw|private|pwd|secret|token"
)
_HARMLESS_WORDS = (
    "build|checksum|commit|digest|etag|example|hash|id|md5|order|revision|sample|sha1|sha256|"
    "trace|uuid|version"
)

# Patterns for paths that typically contain real secrets or dummy values, respectively.
_CONFIG_PATHS = (
    r"\.env|\.ini|\.pem|\.properties|\.toml|\.ya?ml|config|credential|deploy|secret"
)
_SAMPLE_PATHS = r"\.lock|\.md|demo|docs?/|example|fixture|mock|sample|test"

_CONTEXT_CHARS = 48
_FINDING_COLUMNS = ["value", "before", "after", "path"]


@dataclass(frozen=True)
class SecretClassifier:
    """Decision trees as SQL expressions returning 0 or 1, and the dictionary their features use."""

    trees: tuple[str, ...]
    dictionary: tuple[str, ...] = tuple(DICTIONARY)


def find_candidates(docs: DataFrame, path_col: str | None = None) -> DataFrame:
    """Return ``(doc_id, text_key, number, start, value, before, after, path)`` per candidate.

    ``path_col`` names the column holding each document's source path; nulls are treated as empty.
    ``number`` is the candidate's zero-based index within its text and ``start`` is its character
    offset. Null and empty texts have no candidates. Results for duplicate rows are deduplicated.

    Long texts are not truncated, extra columns are ignored, and empty input returns no rows.
    """
    source_path = (
        F.coalesce(F.col(path_col).cast("string"), F.lit("")) if path_col else F.lit("")
    )
    matches = F.regexp_extract_all("text", F.lit(CANDIDATE), 0)

    def build_candidates(gaps: Column) -> Column:
        return F.transform(
            "values",
            lambda value, index: F.struct(
                index.alias("number"),
                (F.length(gaps[index]) + F.length(value)).alias("advance"),
                value.alias("value"),
                F.right(gaps[index], F.lit(_CONTEXT_CHARS)).alias("before"),
                F.left(gaps[index + 1], F.lit(_CONTEXT_CHARS)).alias("after"),
            ),
        )

    running_window = Window.partitionBy(*ROW_KEY, "path").orderBy("number")
    start = F.sum("advance").over(running_window) - F.length("value")
    return (
        texts(docs, source_path.alias("path"))
        .select("*", evaluate_once(matches, "values"))
        .filter(F.size("values") > 0)
        .select(
            *ROW_KEY,
            "path",
            F.inline_outer(bind_once(F.split("text", CANDIDATE), build_candidates)),
        )
        .repartition(*ROW_KEY)
        .distinct()
        .select(*ROW_KEY, "number", start.alias("start"), *_FINDING_COLUMNS)
    )


def fit_forest(
    findings: DataFrame,
    dictionary: Sequence[str] = DICTIONARY,
    num_trees: int = 25,
    max_depth: int = 8,
    max_findings: int = 20_000,
) -> SecretClassifier:
    """Train a random forest on labelled ``(value, before, after, path, is_secret)`` rows.

    Uses a hash-based sample of at most ``max_findings`` distinct rows, ignoring those with a null
    value or label. With no training data, the model classifies every candidate as a secret.
    """
    features = _build_features(dictionary)
    labelled = (
        findings.select(*_FINDING_COLUMNS, F.col("is_secret").cast("double"))
        .dropna(subset=["value", "is_secret"])
        .fillna("")
        .distinct()
    )
    sample = hash_sample(labelled, max_findings, *labelled.columns)
    with scope():
        examples = materialize(
            sample.withColumns(features).drop(*_FINDING_COLUMNS), "findings"
        )
        if examples.isEmpty():
            return SecretClassifier(("1",), tuple(dictionary))
        assembler = VectorAssembler(inputCols=list(features), outputCol="features")
        forest = RandomForestClassifier(
            labelCol="is_secret",
            numTrees=num_trees,
            maxDepth=max_depth,
            minInstancesPerNode=2,
            seed=1,
        ).fit(assembler.transform(examples))
    tree_dumps = (iter(tree.toDebugString.splitlines()[1:]) for tree in forest.trees)
    return SecretClassifier(
        tuple(_tree_to_sql(lines, list(features)) for lines in tree_dumps),
        tuple(dictionary),
    )


def classify_candidates(
    candidates: DataFrame, classifier: SecretClassifier, min_vote_fraction: float = 0.5
) -> DataFrame:
    """Add ``votes`` (fraction of trees predicting a secret) and ``is_secret`` (true on ties)."""
    features = _build_features(classifier.dictionary)
    votes = F.aggregate(
        F.array(*map(F.expr, classifier.trees)), F.lit(0), lambda acc, x: acc + x
    )
    return (
        candidates.withColumns(features)
        .withColumn("votes", votes / len(classifier.trees))
        .select(
            *candidates.columns,
            "votes",
            (F.col("votes") >= min_vote_fraction).alias("is_secret"),
        )
    )


def redact_secrets(
    docs: DataFrame,
    classifier: SecretClassifier,
    path_col: str | None = None,
    mask: str = "[SECRET]",
) -> DataFrame:
    """Replace detected secrets with ``mask``. Documents without secrets are returned unchanged."""
    classified = materialize(
        classify_candidates(find_candidates(docs, path_col), classifier), "candidates"
    )
    secrets = (
        classified.filter("is_secret")
        .groupBy(*ROW_KEY)
        .agg(F.collect_set("number").alias("hit"))
    )
    replacements = F.transform(
        F.regexp_extract_all("text", F.lit(CANDIDATE), 0),
        lambda value, index: F.when(F.array_contains("hit", index), mask).otherwise(
            value
        ),
    )
    parts = F.zip_with(
        F.split("text", CANDIDATE), replacements, lambda a, b: F.concat_ws("", a, b)
    )
    redacted_text = F.when(F.isnull("hit"), F.col("row.text")).otherwise(
        F.array_join(parts, "")
    )
    joined = texts(docs, F.struct("*").alias("row")).join(secrets, ROW_KEY, "left")
    return joined.select(
        F.col("row").withField("text", redacted_text).alias("row")
    ).select("row.*")


def _build_features(dictionary: Sequence[str]) -> dict[str, Column]:
    value = F.col("value")
    length = F.greatest(F.length(value), F.lit(1))
    before, after, path = (
        F.lower(F.coalesce(name, F.lit(""))) for name in _FINDING_COLUMNS[1:]
    )
    dictionary_pattern = "|".join(
        re.escape(word.lower()) for word in sorted(dictionary, key=len, reverse=True)
    )
    class_change_pattern = (
        r"[a-z](?=[^a-z])|[A-Z](?=[^A-Z])|\d(?=\D)|[^a-zA-Z\d](?=[a-zA-Z\d])"
    )
    harmless_pattern = rf"(?<![a-z])(?:{_HARMLESS_WORDS})(?![a-z])"

    def match_fraction(pattern: str, text: Column = value) -> Column:
        return 1 - F.length(F.regexp_replace(text, pattern, "")) / length

    features = {
        "length": length,
        "class_changes": F.regexp_count(value, F.lit(class_change_pattern)) / length,
        "repeats": F.regexp_count(value, F.lit(r"(.)(?=\1)")) / length,
        "digit_share": match_fraction(r"\d"),
        "upper_share": match_fraction("[A-Z]"),
        "hex_share": match_fraction(r"[\da-fA-F]"),
        "sign_share": match_fraction(r"[^\p{L}\d]"),
        "dictionary_share": match_fraction(dictionary_pattern, F.lower(value)),
        "config_path": path.rlike(_CONFIG_PATHS),
        "sample_path": path.rlike(_SAMPLE_PATHS),
        "assigned": before.rlike(r"""[=:] ?["']?\z"""),
        "secret_word_before": before.rlike(rf"(?:{_SECRET_WORDS})\w*\W*\z"),
        "harmless_word_before": before.rlike(rf"{harmless_pattern}\W*\z"),
        "secret_words_near": F.regexp_count(
            F.concat_ws(" ", before, after), F.lit(_SECRET_WORDS)
        ),
        "harmless_words_near": F.regexp_count(
            F.concat_ws(" ", before, after), F.lit(harmless_pattern)
        ),
    }
    return {name: feature.cast("double") for name, feature in features.items()}


def _tree_to_sql(lines: Iterator[str], feature_names: list[str]) -> str:
    """Convert the next subtree in Spark ML's ``toDebugString`` output to a SQL expression."""
    line = next(lines).strip()
    if split := re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line):
        left_sql = _tree_to_sql(lines, feature_names)
        next(lines)
        right_sql = _tree_to_sql(lines, feature_names)
        return f"IF({feature_names[int(split[1])]} <= {split[2]}D, {left_sql}, {right_sql})"
    return str(round(float(line.removeprefix("Predict: "))))
