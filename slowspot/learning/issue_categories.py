"""Predict a known category for findings whose category the LLM misspelled, invented or left null."""

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slowspot.functions.columns import has_text
from slowspot.learning import features
from slowspot.learning.features import TEST, TRAIN, TrainingResult
from slowspot.scratch import materialize, materialize_with_metrics

_PASSTHROUGH_COLUMNS = (
    "call_id",
    "issue_no",
    "notebook_id",
    "category",
    "label",
    "split",
)


def learn_issue_categories(issues: DataFrame, guidance: DataFrame) -> TrainingResult:
    """Assign a ``predicted_category`` to each issue with a description, using unigrams and bigrams."""
    label, split = F.col("label"), F.col("split")
    examples, train_metrics = materialize_with_metrics(
        issues.filter(has_text(F.col("description")))
        .join(
            guidance.select("pattern_name").toDF("label"),
            F.col("category") == label,
            "left",
        )
        .withColumn("split", features.assign_split(label))
        .select(
            *_PASSTHROUGH_COLUMNS,
            features.tokenize_prose(F.col("description")).alias("words")
        ),
        "examples",
        labels=F.collect_set(F.when(split == TRAIN, label)),
    )
    labels = sorted(train_metrics["labels"])
    if len(labels) > 1:
        examples = _classify(examples, labels)
        predicted_category = F.get(F.lit(labels), F.col("prediction").cast("int"))
    else:
        predicted_category = F.lit(labels[0] if labels else None).cast("string")
    predictions = examples.select(
        *_PASSTHROUGH_COLUMNS, predicted_category.alias("predicted_category")
    )

    accuracy = F.avg((F.col("predicted_category") == label).cast("double")).alias(
        "accuracy"
    )
    return TrainingResult(
        predictions, predictions.filter(split == TEST).agg(accuracy).first().asDict()
    )


def _classify(examples: DataFrame, labels: list[str]) -> DataFrame:
    """Add ``prediction``, an index into ``labels``. Duplicate examples train as one weighted row."""
    terms = features.with_word_pairs(F.col("words"))
    label_index = F.array_position(F.lit(labels), F.col("label")) - 1
    train_df = examples.filter(F.col("split") == TRAIN)
    weighted_df = train_df.groupBy("words", label_index.alias("label")).count()
    classifier = LogisticRegression(weightCol="count", regParam=1e-3, maxIter=20)
    model = classifier.fit(
        features.with_term_counts(materialize(weighted_df, "training"), terms)
    )
    prediction_only_params = {model.rawPredictionCol: "", model.probabilityCol: ""}
    return model.transform(
        features.with_term_counts(examples, terms), prediction_only_params
    )
