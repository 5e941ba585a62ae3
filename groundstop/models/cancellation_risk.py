"""Predict weather cancellation risk by logistic regression on each flight's as-of weather reading."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Matrices
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, greatest, lit, log, when

from groundstop.functions.clock import timestamp_lit
from groundstop.models.features import (
    PRIOR_ROWS,
    ScoringResult,
    laplace_smoothed_rate,
    weather_features,
)
from groundstop.storage.scratch import materialize

_MIN_PROBABILITY = 1e-15


def score_flights(observed: DataFrame, train_before: datetime) -> ScoringResult:
    """Train on flights scheduled before ``train_before`` and predict ``risk`` for later flights.

    The quality metrics are ROC AUC and log loss on those held-out flights.
    """
    features = weather_features()
    examples = materialize(
        observed.select(
            "row_id",
            (col("sched_local") < timestamp_lit(train_before)).alias("is_training"),
            col("weather_cancelled").cast("int").alias("label"),
            array(*features.values()).alias("features"),
        )
    )
    # Aggregate flights with identical features and label into one weighted example, so the solver
    # iterates over a table whose size does not grow with the number of flights.
    train_df = materialize(
        examples.where("is_training").groupBy("features", "label").count()
    )
    label_counts = dict(train_df.groupBy("label").sum("count").collect())
    training_cnt = sum(label_counts.values())
    test_df = examples.where("NOT is_training")
    if len(label_counts) == 2:
        # Constrain coefficients to be non-negative so that worse weather never lowers the risk.
        model = LogisticRegression(
            family="binomial",
            weightCol="count",
            regParam=PRIOR_ROWS / training_cnt,
            lowerBoundsOnCoefficients=Matrices.dense(
                1, len(features), [0.0] * len(features)
            ),
        ).fit(_vectorize_features(train_df.sortWithinPartitions("features", "label")))
        test_df = model.transform(_vectorize_features(test_df))
        risk = vector_to_array("probability")[1]
    elif label_counts:
        risk = lit(
            laplace_smoothed_rate(label_counts.get(1, 0), training_cnt, outcome_cnt=2)
        )
    else:
        risk = lit(None).cast("double")

    scored = test_df.select("row_id", "label", risk.alias("risk"))
    return ScoringResult(scored, _evaluate_predictions(scored.dropna()))


def _vectorize_features(examples: DataFrame) -> DataFrame:
    return examples.withColumn("features", array_to_vector("features"))


def _evaluate_predictions(scored: DataFrame) -> dict[str, float | None]:
    likelihood = when(col("label") == 1, col("risk")).otherwise(1 - col("risk"))
    log_loss, has_both_labels = scored.agg(
        -avg(log(greatest(likelihood, lit(_MIN_PROBABILITY)))),
        F.min("label") < F.max("label"),
    ).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="risk")
    auc = evaluator.evaluate(scored) if has_both_labels else None
    return {"area_under_roc": auc, "log_loss": log_loss}
