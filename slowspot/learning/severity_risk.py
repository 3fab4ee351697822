"""Predict which notebooks are likely to be high severity, so the LLM can analyze them first."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slowspot.functions.severity import analysis_failed
from slowspot.learning.features import (
    TEST,
    TRAIN,
    TrainingResult,
    linear_score,
    source_features,
    assign_split,
)
from slowspot.operators.grouping import current_notebooks, current_results
from slowspot.scratch import materialize_with_metrics
from slowspot.vocabulary import HIGH_SEVERITY_THRESHOLD


def learn_severity_risk(inventory: DataFrame, results: DataFrame) -> TrainingResult:
    """Predict each path's ``risk`` of high severity using logistic regression on source features.

    The label is taken from the path's latest result, unless that analysis failed.
    """
    label, split = F.col("label"), F.col("split")
    is_high_severity = F.when(
        ~analysis_failed(), F.col("severity_score") >= HIGH_SEVERITY_THRESHOLD
    ).alias("label")
    labels = current_results(results, is_high_severity).select("notebook_path", "label")
    examples, positive_rates = materialize_with_metrics(
        current_notebooks(inventory, source_features().alias("features"))
        .join(labels, "notebook_path", "left")
        .withColumn("split", assign_split(label)),
        "examples",
        **{
            split_name: F.avg(F.when(split == split_name, label.cast("double")))
            for split_name in (TRAIN, TEST)
        },
    )
    risk = _fit(examples.filter(split == TRAIN), positive_rates[TRAIN])
    predictions = examples.select(
        "notebook_path", "notebook_id", split, label, risk.alias("risk")
    )

    auc = None
    if _has_both_classes(positive_rates[TEST]):
        test_predictions = predictions.filter(split == TEST).select(
            "risk", label.cast("double")
        )
        auc = BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(
            test_predictions
        )
    return TrainingResult(predictions, {"area_under_roc": auc})


def _fit(train_df: DataFrame, positive_rate: float | None) -> Column:
    if not _has_both_classes(positive_rate):
        return F.lit(0.5 if positive_rate is None else positive_rate)
    model = LogisticRegression(regParam=0.01, tol=1e-4).fit(
        train_df.select(
            array_to_vector("features").alias("features"), F.col("label").cast("int")
        )
    )
    return 1 / (
        1 + F.exp(-linear_score(F.col("features"), model.coefficients, model.intercept))
    )


def _has_both_classes(positive_rate: float | None) -> bool:
    return positive_rate not in (None, 0.0, 1.0)
