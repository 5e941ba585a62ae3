"""Cluster standardized weather readings into regimes with k-means."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, lit, stddev_pop, struct

from groundstop.functions.values import null_to_zero
from groundstop.functions.weather import has_precipitation
from groundstop.schemas import READING_KEY
from groundstop.storage.scratch import materialize

_FEATURES = ("temperature", "w_speed", "gust", "precip")

# k-means can converge to a poor local optimum. Restart it until at most this fraction of the
# variance is unexplained; if no run meets the threshold, keep the best one.
GOOD_FIT_THRESHOLD = 0.35
MAX_INITIALIZATIONS = 8


def assign_regimes(readings: DataFrame, regime_cnt: int = 6) -> DataFrame:
    """Assign a zero-based ``regime`` to each reading that has a temperature and a wind speed."""
    points = materialize(
        readings.dropna(subset=["temperature", "w_speed"])
        .withColumns(
            {
                "gust": null_to_zero("max_gws"),
                "precip": has_precipitation().cast("double"),
            }
        )
        .select(*READING_KEY, *_FEATURES)
    )
    reading_cnt, *feature_stats = points.agg(
        count("*"),
        *[struct(avg(name), stddev_pop(name)) for name in _FEATURES],
    ).first()
    standardized_cols = [
        (col(name) - mean) / stddev
        for name, (mean, stddev) in zip(_FEATURES, feature_stats, strict=True)
        if stddev
    ]
    if not standardized_cols:
        return points.select(*READING_KEY, lit(0).alias("regime"))

    features = array_to_vector(array(*standardized_cols))
    weighted_points = materialize(points.groupBy(*_FEATURES).count())
    model = _fit_best_kmeans(
        weighted_points.withColumn("features", features),
        regime_cnt=min(regime_cnt, weighted_points.count()),
        total_cost=reading_cnt * len(standardized_cols),
    )
    return model.transform(points.withColumn("features", features)).select(
        *READING_KEY, "regime"
    )


def _fit_best_kmeans(
    weighted_points: DataFrame, regime_cnt: int, total_cost: float
) -> KMeansModel:
    fits = []
    for seed in range(MAX_INITIALIZATIONS):
        model = KMeans(
            k=regime_cnt,
            weightCol="count",
            predictionCol="regime",
            seed=seed,
            maxIter=60,
            tol=0.01,
        ).fit(weighted_points)
        empty_cluster_cnt = list(model.summary.clusterSizes).count(0)
        fits.append(((empty_cluster_cnt, model.summary.trainingCost), model))
        if (
            empty_cluster_cnt == 0
            and model.summary.trainingCost <= GOOD_FIT_THRESHOLD * total_cost
        ):
            break
    return min(fits, key=lambda fit: fit[0])[1]
