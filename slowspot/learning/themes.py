"""Discover recurring themes among findings that have no known category.

Labels propagate from labeled to unlabeled findings through the terms in their full descriptions
(bootstrapping, after Yarowsky, 1995). A term associated with many labels, such as a symptom shared
by several problems, propagates none of them. The number of themes is unbounded, and each distinct
wording (normalized description) is processed once.
"""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slowspot.functions.columns import bind_once
from slowspot.learning.features import tokenize_prose, with_word_pairs
from slowspot.operators.grouping import salted_join
from slowspot.scratch import materialize
from slowspot.vocabulary import MAX_SEVERITY, MIN_SEVERITY, OTHER

# A term is foreign if the fraction of its findings in known categories is below _FOREIGN_BELOW.
# A wording is new if the fraction of its terms that are foreign is at least _NEW_FROM.
_FOREIGN_BELOW, _NEW_FROM = 0.2, 0.25

# A term is an indicator of a label if at least _MARK_PURITY of its labeled findings have that label.
# A wording needs at least _MARKS_NEEDED indicator terms to inherit the label.
_MARK_PURITY, _MARKS_NEEDED = 0.9, 2


def discover_themes(
    issues: DataFrame, guidance: DataFrame, min_notebooks: int = 3
) -> DataFrame:
    """Return one row per theme among findings whose category is OTHER, invented or missing.

    A finding that uses the vocabulary of the known categories is not new: it is assigned to the
    category its terms indicate, or to UNSPECIFIC. Any other finding takes a label the LLM invented
    for similar findings, or else is grouped by its most frequent foreign term under a label built
    from its own words. ``deserves_category`` flags new themes found in at least ``min_notebooks``.
    """
    known_categories = guidance.select(
        _normalize_category("pattern_name"), F.lit(True)
    ).toDF("filed", "is_known")
    findings = materialize(
        issues.withColumns(
            {
                "filed": _normalize_category("category"),
                "wording": _normalize_description("description"),
            }
        )
        .join(known_categories.distinct(), "filed", "left")
        .select(
            "notebook_path", "description", "severity", "filed", "is_known", "wording"
        )
        .fillna({"is_known": False}),
        "findings",
    )
    notebook_count = F.count_distinct("notebook_path")
    valid_severity = F.when(
        F.col("severity").between(MIN_SEVERITY, MAX_SEVERITY), F.col("severity")
    )
    return (
        salted_join(
            findings.filter("NOT is_known"),
            _assign_themes(findings),
            "wording",
            "notebook_path",
        )
        .groupBy("theme", "is_new")
        .agg(
            (F.col("is_new") & (notebook_count >= min_notebooks)).alias(
                "deserves_category"
            ),
            F.count("*").alias("findings"),
            notebook_count.alias("notebooks"),
            F.round(F.avg(valid_severity), 2).alias("avg_severity"),
            F.max(F.struct("weight", "wording"))["wording"].alias("key_words"),
            F.max(F.struct("weight", "wording", "description"))["description"].alias(
                "example"
            ),
        )
        .drop("is_new")
        .orderBy(F.desc("deserves_category"), F.desc("findings"), "theme")
    )


def _normalize_category(category_col: str) -> Column:
    """Convert a category to UPPER_SNAKE_CASE, or to null if it is empty or OTHER."""
    normalized = F.upper(
        F.btrim(F.regexp_replace(category_col, r"(?U)[\W_]+", "_"), F.lit("_"))
    )
    return F.when(~normalized.isin(OTHER, ""), normalized)


def _normalize_description(description_col: str) -> Column:
    """Return a description's words without stop words, joined by spaces, or '' if none remain."""
    stop_words = StopWordsRemover.loadDefaultStopWords("english")
    words = F.filter(
        tokenize_prose(F.col(description_col)), lambda word: ~word.isin(stop_words)
    )
    return F.concat_ws(" ", words)


def _assign_themes(findings: DataFrame) -> DataFrame:
    """Assign a theme to each distinct wording, returning ``(wording, weight, is_new, theme)``."""
    wording_stats = materialize(_aggregate_by_wording(findings), "filings")
    terms = materialize(_extract_terms(wording_stats), "terms")
    foreign_terms = F.collect_list(
        F.when(F.col("is_foreign"), F.struct("term_weight", "term"))
    )
    novelty = terms.groupBy("wording").agg(
        (F.avg(F.col("is_foreign").cast("int")) >= _NEW_FROM).alias("is_new"),
        foreign_terms.alias("foreign"),
    )
    seed_label = F.when(F.col("is_new"), F.col("invented")).otherwise(F.col("category"))
    wordings = materialize(
        wording_stats.join(novelty, "wording", "left")
        .fillna(False)
        .withColumn("theme", seed_label),
        "wordings",
    )
    labeled_df = wordings.drop("theme").join(
        _propagate_theme_labels(wordings, terms), "wording", "left"
    )

    anchored_df = labeled_df.withColumn(
        "anchor", F.when(F.isnull("theme"), F.array_max("foreign")["term"])
    )
    candidate_label = F.array_join(
        F.array_intersect(F.split("wording", " "), "foreign.term"), "_"
    )
    generated_labels = anchored_df.groupBy("anchor").agg(
        F.upper(
            F.max_by(candidate_label, F.struct("is_new", "weight", "wording"))
        ).alias("coined")
    )
    fallback_label = F.when(F.col("is_new"), F.col("coined")).otherwise("UNSPECIFIC")
    theme = F.when(F.col("wording") == "", "UNDESCRIBED").otherwise(
        F.coalesce("theme", fallback_label)
    )
    return materialize(
        anchored_df.join(generated_labels, "anchor", "left").select(
            "wording", "weight", "is_new", theme.alias("theme")
        ),
        "themes",
    )


def _aggregate_by_wording(findings: DataFrame) -> DataFrame:
    """Count findings per wording and pick the dominant known ``category`` and ``invented`` label."""
    is_known = F.col("is_known")

    def most_frequent_category(condition: Column) -> Column:
        return F.max(F.when(condition, F.struct("count", "filed")))["filed"]

    known_count = F.col("count") * is_known.cast("int")
    has_majority = 2 * F.max(known_count) > F.sum(known_count)
    category = F.when(has_majority, most_frequent_category(is_known)).when(
        F.max(is_known), "UNSPECIFIC"
    )
    return (
        findings.groupBy("wording", "filed", "is_known")
        .count()
        .groupBy("wording")
        .agg(
            F.sum("count").alias("weight"),
            F.sum(known_count).alias("known_weight"),
            category.alias("category"),
            most_frequent_category(~is_known & F.isnotnull("filed")).alias("invented"),
        )
    )


def _extract_terms(wording_stats: DataFrame) -> DataFrame:
    """Return ``(wording, term, term_weight, is_foreign)`` for each wording's unigrams and bigrams."""
    terms = F.array_distinct(bind_once(F.split("wording", " "), with_word_pairs))
    wording_terms = wording_stats.filter("wording != ''").withColumn(
        "term", F.explode(terms)
    )
    term_stats = wording_terms.groupBy("term").agg(
        F.sum("weight").alias("term_weight"),
        (F.sum("known_weight") < _FOREIGN_BELOW * F.sum("weight")).alias("is_foreign"),
    )
    return salted_join(
        wording_terms.select("wording", "term"), term_stats, "term", "wording"
    )


def _propagate_theme_labels(wordings: DataFrame, terms: DataFrame) -> DataFrame:
    """Propagate labels through indicator terms until convergence and return ``(wording, theme)``."""
    wording_terms = terms.join(
        wordings.select("wording", "weight", "is_new"), "wording"
    )
    labels = wordings.select("wording", "theme").dropna()
    while True:
        indicator_terms = (
            wording_terms.join(labels, "wording")
            .groupBy("term", "theme", "is_new")
            .agg(F.sum("weight").alias("support"))
            .groupBy("term")
            .agg(
                F.max(F.struct("support", "theme", "is_new")).alias("mark"),
                F.sum("support").alias("named"),
            )
            .filter(F.col("mark.support") >= _MARK_PURITY * F.col("named"))
        )
        unlabeled_df = wording_terms.join(labels, "wording", "left_anti")
        new_labels = materialize(
            salted_join(unlabeled_df, indicator_terms, "term", "wording", "inner")
            .filter(F.col("mark.is_new") == F.col("is_new"))
            .groupBy("wording", "mark.theme")
            .agg(F.count("*").alias("marks"), F.sum("mark.support").alias("support"))
            .filter(F.col("marks") >= _MARKS_NEEDED)
            .groupBy("wording")
            .agg(F.max(F.struct("marks", "support", "theme"))["theme"].alias("theme")),
            "names",
        )
        if new_labels.isEmpty():
            return labels
        labels = labels.union(new_labels)
