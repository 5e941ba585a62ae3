"""Station weather reports: daily averages, adverse weather episodes and recovery curves."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    sequence,
    when,
)

from groundstop.functions.clock import (
    DAY,
    MINUTES_PER_HOUR,
    exact_minutes_between,
    just_before,
    minutes_interval,
    slot_number,
    whole_minutes_between,
)
from groundstop.functions.values import null_to_zero
from groundstop.functions.weather import has_precipitation, is_adverse
from groundstop.operators.intervals import with_interval_end
from groundstop.operators.ordered import with_runs
from groundstop.plans.figures import metric_columns, with_interval_metrics
from groundstop.plans.weather import join_readings_to_airports, join_weather_as_of


def aggregate_daily_weather(readings: DataFrame) -> DataFrame:
    """Aggregate weather per station and day, weighting each reading by its duration."""
    intervals = with_interval_end(readings, ["icao_code"], "local_time", "until")
    days = sequence(
        col("local_time").cast("date"), just_before(col("until")).cast("date")
    )
    day_start = col("weather_date").cast("timestamp_ntz")
    duration_min = exact_minutes_between(
        greatest("local_time", day_start),
        least("until", day_start + minutes_interval(DAY)),
    )

    def weighted_mean(col_name: str) -> Column:
        weight = when(isnotnull(col_name), col("held_min"))
        return F.sum(col(col_name) * weight) / F.sum(weight)

    return (
        intervals.where("until IS NOT NULL")
        .withColumn("weather_date", explode(days))
        .withColumn("held_min", duration_min)
        .groupBy("icao_code", "weather_date")
        .agg(
            least(F.sum("held_min"), lit(DAY)).alias("covered_min"),
            null_to_zero(F.sum(when(has_precipitation(), col("held_min")))).alias(
                "precip_min"
            ),
            weighted_mean("temperature").alias("avg_temperature"),
            weighted_mean("w_speed").alias("avg_w_speed"),
            F.max("max_gws").alias("top_gust"),
        )
    )


def find_adverse_episodes(
    readings: DataFrame, departures: DataFrame, airports: DataFrame
) -> DataFrame:
    """Find each airport's runs of adverse readings, with metrics for flights scheduled in each."""
    flagged_readings = join_readings_to_airports(readings, airports).select(
        "iata_code", "local_time", "w_speed", is_adverse().alias("is_adverse")
    )
    # Sort by descending time so each adverse run is keyed by the non-adverse reading that ended it.
    runs = with_runs(
        flagged_readings,
        ["iata_code"],
        [desc("local_time")],
        slot_number(col("local_time"), MINUTES_PER_HOUR),
        head=when(~col("is_adverse"), col("local_time")),
    )
    interval_cols = ("episode_start", "episode_end")
    episodes = (
        runs.where("is_adverse")
        .groupBy("iata_code", col("run_head").alias("episode_end"))
        .agg(
            F.min("local_time").alias("episode_start"),
            count("*").alias("reading_cnt"),
            F.max("w_speed").alias("max_w_speed"),
        )
        .select("iata_code", *interval_cols, "reading_cnt", "max_w_speed")
    )
    metric_names = (
        "departure_cnt",
        "cancelled_cnt",
        "weather_cnt",
        "weather_delay_total",
    )
    return with_interval_metrics(episodes, interval_cols, departures, *metric_names)


def compute_recovery_curve(
    weather_intervals: DataFrame, departures: DataFrame, horizon_hours: int = 12
) -> DataFrame:
    """Aggregate flight metrics by airport and whole hours since adverse weather last ended.

    ``phase`` is ``adverse`` during adverse weather and ``recovering`` within ``horizon_hours`` of
    its end. All other flights in non-adverse weather are ``settled`` and serve as the baseline.
    """
    # Key each run of non-adverse readings by the end time of the preceding adverse reading.
    adverse_end = when(is_adverse(), col("next_reading_time"))
    hour_bucket = slot_number(col("reading_time"), MINUTES_PER_HOUR)
    runs = with_runs(
        weather_intervals,
        ["iata_code"],
        ["reading_time"],
        hour_bucket,
        head=adverse_end,
    )
    calm_hours = floor(
        whole_minutes_between(col("run_head"), col("sched_local")) / MINUTES_PER_HOUR
    )
    is_recovering = ~is_adverse() & (calm_hours < horizon_hours)
    phase = (
        when(is_adverse(), "adverse")
        .when(is_recovering, "recovering")
        .otherwise("settled")
    )
    is_operated = ~col("cancelled")
    return (
        join_weather_as_of(departures, runs, "inner")
        .groupBy(
            "origin_code",
            phase.alias("phase"),
            when(is_recovering, calm_hours).cast("int").alias("calm_hours"),
        )
        .agg(
            *metric_columns(
                "departure_cnt", "cancelled_cnt", "weather_cnt", "cancel_rate"
            ),
            avg(when(is_operated, col("dep_delay_min"))).alias("avg_dep_delay_min"),
            count_if(is_operated & (col("late_aircraft_delay_min") > 0)).alias(
                "knock_on_cnt"
            ),
        )
    )
