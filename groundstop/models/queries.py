"""Entry points that run each model on a data directory containing a warehouse or raw tables."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from groundstop.models.attribution import estimate_attributable_cancellations
from groundstop.models.cancellation_risk import score_flights
from groundstop.models.delay_regression import fit_delay_regression
from groundstop.models.reason_inference import infer_reasons
from groundstop.models.regimes import assign_regimes
from groundstop.plans.dataset import open_dataset

logger = logging.getLogger(__name__)

TRAIN_BEFORE = datetime(2025, 2, 1)


def weather_cancellation_risk_model(
    spark: SparkSession, data_dir: str, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Train on flights before ``train_before`` and score later ones for weather cancellation risk."""
    result = score_flights(
        open_dataset(spark, data_dir).observed_departures, train_before
    )
    logger.info(
        "cancellation risk on the flights from %s on: %s", train_before, result.quality
    )
    return result.rows


def cancellation_reason_inference(
    spark: SparkSession, data_dir: str, train_before: datetime = TRAIN_BEFORE
) -> DataFrame:
    """Predict the reason, with its probability, for each held-out or unlabelled cancellation."""
    result = infer_reasons(
        open_dataset(spark, data_dir).observed_departures, train_before
    )
    logger.info(
        "reasons for the cancellations from %s on: %s", train_before, result.quality
    )
    return result.rows


def weather_delay_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress departure delay minutes on wind, frost and precipitation for each airport."""
    return fit_delay_regression(open_dataset(spark, data_dir).observed_departures)


def weather_regime_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the readings into six weather regimes."""
    return assign_regimes(open_dataset(spark, data_dir).readings)


def weather_attributable_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate cancellations due to weather per airport and month, regardless of stated reason."""
    dataset = open_dataset(spark, data_dir)
    return estimate_attributable_cancellations(
        dataset.departures, dataset.airports, dataset.spans_in_force
    )
