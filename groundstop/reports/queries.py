"""Report entry points. ``data_dir`` is either a warehouse or a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from groundstop.functions.zones import TimeZoneShift
from groundstop.plans.dataset import open_dataset
from groundstop.plans.facts import COMPLETED
from groundstop.plans.weather import format_history_for_export
from groundstop.reports import (
    aircraft,
    cancellations,
    carriers,
    disruptions,
    estimates,
    flight_context,
    reroutes,
    stations,
    taxiing,
    weather_effects,
)


def cancellation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cancellations by airport, carrier, month and reason, with subtotals and shares."""
    return cancellations.summary(open_dataset(spark, data_dir).departures)


def cancellation_rate_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airport's daily, trailing 7-day and prior 28-day cancellation rates."""
    return cancellations.compute_rate_trend(open_dataset(spark, data_dir).departures)


def disruption_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cancellations and departure delays by airport, local weekday and hour."""
    return cancellations.aggregate_by_weekday_and_hour(
        open_dataset(spark, data_dir).departures
    )


def cancellation_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each airport's cancellation waves, with their time range, counts and main reason."""
    return cancellations.find_cancellation_waves(
        open_dataset(spark, data_dir).departures
    )


def worst_weather_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three routes most often disrupted by weather for each airport."""
    return cancellations.rank_worst_routes(open_dataset(spark, data_dir).departures)


def approx_frequent_cancelled_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return routes that account for at least 0.2% of all cancellations."""
    return cancellations.find_frequent_routes(open_dataset(spark, data_dir).departures)


def delay_cause_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each carrier's monthly delay minutes by the five delay causes."""
    return carriers.aggregate_delay_causes(open_dataset(spark, data_dir).departures)


def carrier_monthly_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank carriers by monthly cancellation rate, with on-time rate and p90 arrival delay."""
    return carriers.rank_carriers_by_month(open_dataset(spark, data_dir).departures)


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 departure delay per airport, by month and overall."""
    return estimates.estimate_delay_quantiles(open_dataset(spark, data_dir).departures)


def approx_affected_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate total and weather-affected distinct aircraft counts for each airport."""
    return estimates.estimate_affected_aircraft(
        open_dataset(spark, data_dir).departures
    )


def flights_true_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flights with their true UTC departure and arrival times."""
    return flight_context.build_utc_schedule(
        open_dataset(spark, data_dir).utc_departures
    )


def aircraft_turnarounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute planned and actual turnaround times to show whether they absorb inbound delays."""
    return aircraft.compute_turnarounds(open_dataset(spark, data_dir).utc_departures)


def delay_propagation_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each propagated late-aircraft delay back to its root flight."""
    return aircraft.find_delay_chains(open_dataset(spark, data_dir).utc_departures)


def cancellation_knock_on_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each cancellation with a cancelled inbound flight back to the root cancellation."""
    return aircraft.find_cancellation_chains(
        open_dataset(spark, data_dir).utc_departures
    )


def cancelled_flight_reroutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the earliest-arriving alternative to each cancelled flight to gauge passenger delay."""
    return reroutes.find_best_reroutes(open_dataset(spark, data_dir).utc_departures)


def weather_disruption_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster weather-disrupted airport-days into events spanning multiple airports and days."""
    return disruptions.find_disruption_clusters(
        open_dataset(spark, data_dir).departures
    )


def weather_history_true_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weather history in true UTC so airports are comparable across time zones."""
    return format_history_for_export(
        open_dataset(spark, data_dir).history(TimeZoneShift.LOCAL_TO_UTC)
    )


def station_daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily time-weighted weather metrics per station."""
    return stations.aggregate_daily_weather(open_dataset(spark, data_dir).readings)


def adverse_weather_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find adverse weather episodes, with the cancellations and delays for each."""
    dataset = open_dataset(spark, data_dir)
    return stations.find_adverse_episodes(
        dataset.readings, dataset.departures, dataset.airports
    )


def weather_recovery_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how long each airport's cancellations and delays persist after adverse weather."""
    dataset = open_dataset(spark, data_dir)
    return stations.compute_recovery_curve(dataset.reading_spans, dataset.departures)


def departures_with_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join every flight, operated or cancelled, to the weather as of its scheduled departure."""
    dataset = open_dataset(spark, data_dir)
    return flight_context.get_weather_at_departure(
        dataset.departures, dataset.spans_in_force
    )


def cancellation_weather_both_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each weather cancellation against the conditions at its origin and destination."""
    dataset = open_dataset(spark, data_dir)
    return flight_context.classify_endpoint_weather(
        dataset.utc_departures, dataset.spans_in_force
    )


def weather_before_cancellation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the weather over the six hours leading up to each cancelled flight."""
    dataset = open_dataset(spark, data_dir)
    return flight_context.aggregate_preceding_weather(
        dataset.departures, dataset.readings, dataset.airports
    )


def weather_delay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the completed fact's weather delays by airport, wind band and precipitation."""
    dataset = open_dataset(spark, data_dir)
    return weather_effects.aggregate_delays_by_weather(
        dataset.fact(COMPLETED), dataset.history()
    )


def cancellation_rate_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airport's cancellation rate by wind, temperature and precipitation band."""
    return weather_effects.compute_rates_by_band(
        open_dataset(spark, data_dir).observed_departures
    )


def cancellation_reason_weather_profile(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Profile the weather by reported cancellation reason, with operated flights as a baseline."""
    return weather_effects.profile_weather_by_outcome(
        open_dataset(spark, data_dir).observed_departures
    )


def weather_cancellation_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each cancellation reason with wind, gusts, temperature and precipitation."""
    return weather_effects.compute_correlations(
        open_dataset(spark, data_dir).observed_departures
    )


def disruption_by_phenomenon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cancellation and delay frequency for each reported weather phenomenon."""
    return weather_effects.aggregate_by_phenomenon(
        open_dataset(spark, data_dir).observed_departures
    )


def taxi_out_queues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each operated flight's taxi-out time with the queue and weather at departure."""
    dataset = open_dataset(spark, data_dir)
    return taxiing.compute_taxi_queues(dataset.departures, dataset.spans_in_force)
