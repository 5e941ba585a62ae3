"""Model tests using holdout flights, NumPy references and synthetic data with known ground truth."""

import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from groundstop.definitions import get_sql_definition
from groundstop.models import queries
from groundstop.models.cancellation_risk import score_flights
from groundstop.models.reason_inference import infer_reasons
from groundstop.models.regimes import assign_regimes
from groundstop.plans.dataset import Dataset
from groundstop.schemas import RAW_WEATHER
from groundstop.storage.scratch import materialize
from tests import made_up
from tests.support import create_df, run_sql, collect_sorted, write_tables

TRAIN_CUTOFF = queries.TRAIN_BEFORE


def load_observed_flights(data_dir):
    sql = f"SELECT * FROM ({get_sql_definition('weather_in_force')}) WHERE reading_time IS NOT NULL"
    flights = run_sql(data_dir, sql).to_pandas().set_index("row_id")
    return flights.assign(
        is_later=flights.sched_local.to_numpy("datetime64[us]") >= TRAIN_CUTOFF
    )


def area_under_roc(scores, labels):
    n_pos = labels.sum()
    n_neg = len(labels) - labels.sum()
    return (scores.rank()[labels == 1].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )


def log_loss(probabilities, labels):
    return -np.mean(
        np.where(labels == 1, np.log(probabilities), np.log1p(-probabilities))
    )


@pytest.fixture(scope="module")
def large_sample(spark, large_sample_dir):
    """Return flights with a matching weather reading as Spark and pandas DataFrames."""
    observed_df = materialize(Dataset(spark, large_sample_dir).observed_departures)
    return observed_df, load_observed_flights(large_sample_dir)


@pytest.fixture(scope="module")
def awkward_observed(spark, awkward_dir):
    return materialize(Dataset(spark, awkward_dir).observed_departures)


def test_risk_model_beats_wind_and_base_rate_baselines_on_holdout(large_sample):
    observed_df, flights = large_sample
    scored = score_flights(observed_df, TRAIN_CUTOFF)
    holdout = flights[flights.is_later].join(
        scored.rows.toPandas().set_index("row_id"), how="outer"
    )
    assert (holdout.label == holdout.weather_cancelled).all()

    auc = area_under_roc(holdout.risk, holdout.label)
    loss = log_loss(holdout.risk, holdout.label)
    assert auc >= area_under_roc(holdout.w_speed.fillna(0), holdout.label)
    assert loss < log_loss(
        flights[~flights.is_later].weather_cancelled.mean(), holdout.label
    )
    assert scored.quality == pytest.approx(
        {"area_under_roc": auc, "log_loss": loss}, abs=0.005
    )


def test_risk_model_is_comparable_to_wind_baseline_on_small_training_set(
    spark, sample_dir
):
    scored = queries.weather_cancellation_risk_model(spark, sample_dir).toPandas()
    holdout = scored.set_index("row_id").join(load_observed_flights(sample_dir))
    baseline_auc = area_under_roc(holdout.w_speed.fillna(0), holdout.label)
    assert area_under_roc(holdout.risk, holdout.label) >= baseline_auc - 0.05


def test_holdout_labels_do_not_leak_into_risk_scores(awkward_observed):
    is_holdout = col("sched_local") >= lit(TRAIN_CUTOFF.isoformat()).cast(
        "timestamp_ntz"
    )
    label = col("weather_cancelled") != is_holdout
    flipped_df = awkward_observed.withColumn("weather_cancelled", label)
    risks = [
        dict(collect_sorted(score_flights(df, TRAIN_CUTOFF).rows, "row_id", "risk"))
        for df in (awkward_observed, flipped_df)
    ]
    assert all(0 <= risk <= 1 for risk in risks[0].values())
    assert risks[0] == pytest.approx(risks[1], abs=1e-9)


def test_reason_inference_beats_majority_class_baseline_on_holdout(large_sample):
    observed_df, flights = large_sample
    scored = infer_reasons(observed_df, TRAIN_CUTOFF)
    cancelled = flights[flights.cancelled]
    is_training = ~cancelled.is_later & (cancelled.reason != "unknown")
    predictions = scored.rows.toPandas().set_index("row_id")
    assert sorted(predictions.index) == sorted(cancelled[~is_training].index)
    assert predictions.confidence.between(0.25, 1).all()

    labelled = predictions[predictions.reason != "unknown"]
    accuracy = (labelled.predicted_reason == labelled.reason).mean()
    majority_class = cancelled[is_training].reason.mode()[0]
    assert accuracy >= (labelled.reason == majority_class).mean() + 0.03
    assert scored.quality["accuracy"] == pytest.approx(accuracy)


def test_empty_training_set_yields_null_predictions(awkward_observed):
    early_cutoff = datetime(1, 1, 2)
    risks_df = score_flights(awkward_observed, early_cutoff).rows
    reasons_df = infer_reasons(awkward_observed, early_cutoff).rows
    assert collect_sorted(risks_df.select("risk").distinct()) == [(None,)]
    assert collect_sorted(
        reasons_df.select("predicted_reason", "confidence").distinct()
    ) == [(None, None)]


@pytest.mark.parametrize("reason", ["carrier", "security"])
def test_single_training_class_is_predicted_for_all_rows(awkward_observed, reason):
    constant_labels = {"reason": lit(reason), "weather_cancelled": lit(False)}
    single_class_df = awkward_observed.withColumns(constant_labels)
    assert all(
        risk < 0.01
        for (risk,) in collect_sorted(
            score_flights(single_class_df, TRAIN_CUTOFF).rows, "risk"
        )
    )
    predictions_df = (
        infer_reasons(single_class_df, TRAIN_CUTOFF)
        .rows.select("predicted_reason")
        .distinct()
    )
    assert collect_sorted(predictions_df) == [(reason,)]


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_delay_regression_matches_numpy_ridge_solution_per_airport(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    flights = load_observed_flights(data_dir)
    flights = flights[~flights.cancelled].dropna(
        subset=["dep_delay_min", "w_speed", "temperature"]
    )
    expected = {}
    for origin, group in flights.groupby("origin_code"):
        degrees_below_zero = np.maximum(-group.temperature, 0)
        features = np.column_stack(
            [np.ones(len(group)), group.w_speed, degrees_below_zero, group.has_precip]
        )
        features = features.astype(float)
        delays = group.dep_delay_min.to_numpy(float)
        coefs = np.linalg.solve(
            features.T @ features + np.diag([0, 1, 1, 1]), features.T @ delays
        )
        expected[origin] = [
            len(group),
            *coefs,
            np.sqrt(np.mean((features @ coefs - delays) ** 2)),
        ]

    rows = queries.weather_delay_regression(spark, data_dir).collect()
    actual = {origin: fit_stats for origin, *fit_stats in rows}
    assert actual.keys() == expected.keys()
    for origin, fit_stats in actual.items():
        assert fit_stats == pytest.approx(expected[origin], abs=1e-6)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_regime_clusters_are_compact_and_non_empty(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    readings = run_sql(data_dir, get_sql_definition("current_readings")).to_pandas()
    readings = readings.dropna(subset=["temperature", "w_speed"]).fillna({"max_gws": 0})
    regimes = queries.weather_regime_clusters(spark, data_dir).toArrow().to_pandas()
    joined = readings.merge(
        regimes, "outer", ["icao_code", "local_time"], validate="1:1"
    )
    assert set(joined.regime) == set(range(6))

    feature_columns = ["temperature", "w_speed", "max_gws", "has_precip"]
    assert (joined.groupby(feature_columns).regime.nunique() == 1).all()
    points = joined[feature_columns].to_numpy(float)
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    centroids = np.array(
        [points[joined.regime == regime].mean(axis=0) for regime in range(6)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == joined.regime).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(joined)), joined.regime].sum()
        <= 0.4 * (points**2).sum()
    )


@pytest.mark.parametrize("distinct_cnt", [1, 2, 6])
def test_low_cardinality_input_yields_one_cluster_per_distinct_reading(
    spark, distinct_cnt
):
    wind_speeds = [0.0] * 200 + [0.1 * step for step in range(distinct_cnt)]
    rows = [
        made_up.reading("2025-01-01T00:00", speed, f"S{n}")
        for n, speed in enumerate(wind_speeds)
    ]
    regimes_df = assign_regimes(create_df(spark, rows, RAW_WEATHER))
    assert regimes_df.count() == len(rows)
    assert regimes_df.select("regime").distinct().count() == distinct_cnt


def test_attribution_recovers_injected_weather_cancellations_regardless_of_code(
    spark, tmp_path
):
    rng = random.Random(11)
    start = datetime(2025, 1, 1)
    base_rates = {"YY": 0.02, "ZZ": 0.2}
    readings = []
    records = []
    injected_count = 0
    for hour in range(31 * 24):
        time = start + timedelta(hours=hour)
        is_stormy = hour // 24 % 5 == 0
        readings.append(made_up.reading(time.isoformat(), 20.0 if is_stormy else 2.0))
        # Confounder: the carrier with the higher base rate dominates in storms. This must not bias the estimate.
        for flight_num in range(8):
            carrier = "ZZ" if flight_num < (6 if is_stormy else 2) else "YY"
            baseline_cancelled = rng.random() < base_rates[carrier]
            storm_cancelled = is_stormy and rng.random() < 0.3
            injected_count += storm_cancelled and not baseline_cancelled
            record = made_up.flight(
                flight_num, f"{time:%m/%d/%Y}", f"{time:%H%M}", origin_code="BBB"
            )
            status = {
                "cancelled_flg": float(baseline_cancelled or storm_cancelled),
                "cancellation_code": "A",
            }
            records.append(
                record | status | {"carrier_code": carrier, "tail_num": None}
            )
    raw_flights = made_up.load("2025-02-10T00:00", *records)
    data_dir = write_tables(
        tmp_path,
        raw_airports=made_up.AIRPORTS,
        raw_flights=raw_flights,
        raw_weather=readings,
    )

    (estimate,) = queries.weather_attributable_cancellations(spark, data_dir).collect()
    assert estimate.stated_weather_cnt == 0
    assert estimate.attributable_est == pytest.approx(
        injected_count, abs=2 * estimate.std_error
    )
    assert 2 * estimate.std_error < 0.2 * injected_count


def estimate_on_synthetic_rotations(spark, data_dir, storms_ground_aircraft):
    """Return estimated and injected weather cancellations per origin for daily B-C-D-E-B rotations.

    Storms occur only at CCC, and mostly in January, when the baseline cancellation rate is also higher.
    """
    rng = random.Random(5)
    codes = ["BBB", "CCC", "DDD", "EEE", "BBB"]
    airports = [
        made_up.GREENWICH | {"row_id": n, "icao_code": f"J{code}", "iata_code": code}
        for n, code in enumerate(codes[:4])
    ]
    readings = []
    records = []
    injected_counts = Counter()
    for day in (datetime(2025, 1, 1) + timedelta(days) for days in range(59)):
        is_stormy = rng.random() < (0.5 if day.month == 1 else 0.15)
        for code in codes[:4]:
            wind_speed = 20.0 if is_stormy and code == "CCC" else 2.0
            readings.append(made_up.reading(day.isoformat(), wind_speed, f"J{code}"))
        for aircraft in range(40):
            is_grounded = storms_ground_aircraft and is_stormy and rng.random() < 0.4
            for leg, (origin, dest) in enumerate(pairwise(codes)):
                baseline_cancelled = rng.random() < (0.2 if day.month == 1 else 0.05)
                injected_counts[origin] += is_grounded and not baseline_cancelled
                overrides = {
                    "origin_code": origin,
                    "dest_code": dest,
                    "tail_num": f"N{aircraft}",
                }
                overrides |= {"scheduled_arr_tm": f"1{2 * leg + 1}00"}
                overrides |= {"cancelled_flg": float(baseline_cancelled or is_grounded)}
                records.append(
                    made_up.flight(aircraft, f"{day:%m/%d/%Y}", f"1{2 * leg}00")
                    | overrides
                )
    raw_flights = made_up.load("2025-03-10T00:00", *records)
    write_tables(
        data_dir, raw_airports=airports, raw_flights=raw_flights, raw_weather=readings
    )
    estimates = queries.weather_attributable_cancellations(
        spark, str(data_dir)
    ).toPandas()
    totals = (
        estimates.assign(variance=estimates.std_error**2).groupby("origin_code").sum()
    )
    return totals, injected_counts


def test_attribution_captures_destination_weather_and_full_knock_on_chains(
    spark, tmp_path
):
    totals, injected_counts = estimate_on_synthetic_rotations(
        spark, tmp_path, storms_ground_aircraft=True
    )
    estimate_columns = {
        "BBB": "direct_est",
        "CCC": "direct_est",
        "DDD": "knock_on_est",
        "EEE": "knock_on_est",
    }
    for origin, column in estimate_columns.items():
        tolerance = 2 * totals.variance[origin] ** 0.5
        assert totals[column][origin] == pytest.approx(
            injected_counts[origin], abs=tolerance
        )
        assert tolerance < 0.25 * injected_counts[origin]


def test_attribution_ignores_noise_and_seasonality(spark, tmp_path):
    totals, _ = estimate_on_synthetic_rotations(
        spark, tmp_path, storms_ground_aircraft=False
    )
    assert abs(totals.attributable_est.sum()) < 2 * totals.variance.sum() ** 0.5


def test_attribution_accounts_for_every_departure(spark, sample_dir):
    select_list = "origin_code, flight_month, count(*), count(*) FILTER (cancelled)"
    departures_sql = get_sql_definition("departures")
    expected = run_sql(
        sample_dir, f"SELECT {select_list} FROM ({departures_sql}) GROUP BY ALL"
    )
    actual_df = queries.weather_attributable_cancellations(spark, sample_dir)
    assert collect_sorted(actual_df, *actual_df.columns[:4]) == sorted(
        zip(*expected.to_pydict().values())
    )
