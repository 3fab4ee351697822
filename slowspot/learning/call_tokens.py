"""Predict the token usage of an analysis, to budget an audit before calling the LLM."""

import sys

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slowspot.learning.features import (
    TEST,
    TRAIN,
    TrainingResult,
    linear_score,
    source_features,
    assign_split,
)
from slowspot.operators.replies import latest_calls
from slowspot.scratch import materialize_with_metrics


def learn_call_tokens(inventory: DataFrame, replies: DataFrame) -> TrainingResult:
    """Estimate ``predicted_tokens`` per notebook, training on the latest calls with usage data.

    Sizes span orders of magnitude, so the regression is fit in log space, where errors are relative.
    """
    label, split = F.col("label"), F.col("split")
    total_tokens = F.col("prompt_tokens").cast("long") + F.col("completion_tokens")
    token_label = F.when(
        F.col("error").isNull() & (total_tokens > 0), total_tokens
    ).alias("label")
    examples, train_metrics = materialize_with_metrics(
        inventory.select("notebook_id", source_features().alias("features"))
        .join(latest_calls(replies, token_label), "notebook_id", "left")
        .select("notebook_id", assign_split(label).alias("split"), label, "features"),
        "examples",
        fewest=F.min(F.when(split == TRAIN, label)),
        most=F.max(F.when(split == TRAIN, label)),
    )
    if train_metrics["fewest"] == train_metrics["most"]:
        estimate = F.lit(train_metrics["most"]).cast("double")
    else:
        # Cap the estimate: a model fit on a few similar rows can be steep enough to overflow.
        estimate = F.least(
            _fit(examples.filter(split == TRAIN)), F.lit(sys.float_info.max)
        )
    predictions = examples.select(
        "notebook_id", split, label, estimate.alias("predicted_tokens")
    )

    relative_error = F.abs(F.col("predicted_tokens") - label) / label
    median_error = F.percentile_approx(relative_error, 0.5).alias(
        "median_relative_error"
    )
    return TrainingResult(
        predictions,
        predictions.filter(split == TEST).agg(median_error).first().asDict(),
    )


def _fit(train_df: DataFrame) -> Column:
    model = LinearRegression(solver="normal", regParam=1e-4).fit(
        train_df.select(array_to_vector("features"), F.log("label")).toDF(
            "features", "label"
        )
    )
    return F.exp(linear_score(F.col("features"), model.coefficients, model.intercept))
