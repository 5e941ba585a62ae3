"""Infer cancellation reasons by multinomial logistic regression on weather and context features."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    col,
    count,
    count_if,
    get,
    lit,
)

from groundstop.functions.clock import timestamp_lit
from groundstop.functions.flights import CANCELLATION_REASONS, UNKNOWN_REASON
from groundstop.models.features import (
    PRIOR_ROWS,
    ScoringResult,
    laplace_smoothed_rate,
    weather_features,
)
from groundstop.operators.tuning import broadcast_if_small
from groundstop.storage.scratch import materialize

# A high airport cancellation rate suggests weather; a high carrier rate suggests a carrier issue.
_CONTEXT_RATE_GROUPS = {
    "airport_day_rate": ["origin_code", "flight_date"],
    "carrier_month_rate": ["carrier_code", "flight_month"],
}


def infer_reasons(observed: DataFrame, train_before: datetime) -> ScoringResult:
    """Train on stated reasons before ``train_before`` and classify all other cancellations.

    The quality metric is accuracy on the held-out cancellations that have a stated reason.
    """
    weather_cols = weather_features()
    context_cols = {
        name for group_cols in _CONTEXT_RATE_GROUPS.values() for name in group_cols
    }
    flights = materialize(
        observed.withColumns(weather_cols).select(
            "row_id",
            "sched_local",
            "cancelled",
            "reason",
            *sorted(context_cols),
            *weather_cols
        )
    )
    cancellations = flights.where("cancelled")
    for name, group_cols in _CONTEXT_RATE_GROUPS.items():
        # Materialize first: Spark does not split skewed partitions in a direct join to an aggregate.
        rates = materialize(_compute_leave_one_out_rate(flights, group_cols, name))
        cancellations = cancellations.join(broadcast_if_small(rates), group_cols)

    reasons = lit(list(CANCELLATION_REASONS.values()))
    has_reason = col("reason") != UNKNOWN_REASON
    examples = materialize(
        cancellations.select(
            "row_id",
            "reason",
            (has_reason & (col("sched_local") < timestamp_lit(train_before))).alias(
                "is_training"
            ),
            array_to_vector(array(*weather_cols, *_CONTEXT_RATE_GROUPS)).alias(
                "features"
            ),
        )
    )
    train_df = examples.where("is_training")
    inference_df = examples.where("NOT is_training")
    reason_counts = dict(train_df.groupBy("reason").count().collect())
    training_cnt = sum(reason_counts.values())
    if len(reason_counts) > 1:
        labelled_df = train_df.withColumn(
            "label", array_position(reasons, col("reason")) - 1
        )
        estimator = LogisticRegression(
            family="multinomial", regParam=PRIOR_ROWS / training_cnt, tol=1e-4
        )
        inference_df = estimator.fit(labelled_df).transform(inference_df)
        predicted = get(reasons, col("prediction").cast("int"))
        confidence = array_max(vector_to_array("probability"))
    elif reason_counts:
        predicted = lit(*reason_counts)
        confidence = lit(
            laplace_smoothed_rate(training_cnt, training_cnt, len(CANCELLATION_REASONS))
        )
    else:
        predicted = lit(None).cast("string")
        confidence = lit(None).cast("double")

    scored = inference_df.select(
        "row_id",
        "reason",
        predicted.alias("predicted_reason"),
        confidence.alias("confidence"),
    )
    is_correct = col("predicted_reason") == col("reason")
    (accuracy,) = scored.where(has_reason).agg(avg(is_correct.cast("int"))).first()
    return ScoringResult(scored, {"accuracy": accuracy})


def _compute_leave_one_out_rate(
    flights: DataFrame, group_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Compute each group's smoothed cancellation rate, leaving out one cancelled flight."""
    rate = (count_if("cancelled") - 1) / (count("*") + PRIOR_ROWS)
    return flights.groupBy(*group_cols).agg(rate.alias(output_col))
