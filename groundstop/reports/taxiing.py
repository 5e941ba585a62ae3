"""Taxi-out times, with the queue length and weather at gate departure."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    floor,
    inline,
    isnotnull,
    lit,
    pmod,
    struct,
    when,
)

from groundstop.functions.clock import (
    DAY,
    minute_number,
    minutes_interval,
    timestamp_lit,
)
from groundstop.functions.flights import minute_of_day
from groundstop.functions.values import is_true, null_to_zero
from groundstop.plans.weather import join_weather_as_of
from groundstop.storage.scratch import materialize

_WEATHER_COLUMNS = ("temperature", "w_speed", "has_precip")


def compute_taxi_queues(
    departures: DataFrame, weather_intervals: DataFrame
) -> DataFrame:
    """Return each operated flight's taxi-out time, with the queue and weather at gate departure.

    Times are local to the origin. A flight taxis from ``gate_out`` (inclusive) to take-off
    (exclusive). If the departure delay is null, so are ``gate_out``, the queue and the weather.
    """
    flights = materialize(_compute_ground_times(departures.where(~col("cancelled"))))
    # Flights with a null gate_out would all share one join key and skew the join. Fall back to the
    # scheduled time, then null out the joined values.
    with_join_time = flights.withColumn("_at", coalesce("gate_out", "sched_local"))
    with_taxi_counts = with_join_time.withColumn(
        "minute", minute_number(col("_at"))
    ).join(_count_taxiing_by_minute(flights), ["origin_code", "minute"], "left")
    other_taxiing_cnt = col("taxiing_cnt") - is_true(col("taxi_out_min") > 0).cast(
        "long"
    )
    gate_out_cols = {"queue_cnt": other_taxiing_cnt} | {
        name: col(name) for name in _WEATHER_COLUMNS
    }
    return join_weather_as_of(with_taxi_counts, weather_intervals, at="_at").select(
        "row_id",
        "origin_code",
        "gate_out",
        "taxi_out_min",
        *[
            when(isnotnull("gate_out"), value).alias(name)
            for name, value in gate_out_cols.items()
        ],
    )


def _compute_ground_times(operated_flights: DataFrame) -> DataFrame:
    gate_out = col("sched_local") + minutes_interval(col("dep_delay_min"))
    is_in_range = gate_out.between(
        timestamp_lit(datetime.min), timestamp_lit(datetime.max)
    )
    taxi_out_min = pmod(
        _parse_actual_minute("wheels_off_tm") - _parse_actual_minute("actual_dep_tm"),
        DAY,
    )
    return operated_flights.select(
        "row_id",
        "origin_code",
        "sched_local",
        when(is_in_range, gate_out).alias("gate_out"),
        taxi_out_min.alias("taxi_out_min"),
    )


def _parse_actual_minute(col_name: str) -> Column:
    """Parse an actual time to its minute of day. Unlike scheduled times, ``2400`` is valid."""
    return when(col(col_name) == "2400", 0).otherwise(minute_of_day(col(col_name)))


def _count_taxiing_by_minute(flights: DataFrame) -> DataFrame:
    """Count the flights taxiing at each airport in every minute with a gate departure.

    A running sum of +1 and -1 events avoids a self-join. A flight that taxis past midnight is added
    again to the next day's sum, so a window partition holds at most one day of minutes.
    """
    start = minute_number(col("gate_out"))
    end = start + null_to_zero(col("taxi_out_min"))
    midnight = end - end % DAY
    events = [
        (start, lit(1)),
        (end, lit(-1)),
        (midnight, (start < midnight).cast("int")),
    ]
    changes = array(
        *[
            struct(minute.alias("minute"), delta.alias("change"))
            for minute, delta in events
        ]
    )
    daily_window = Window.partitionBy(
        "origin_code", floor(col("minute") / DAY)
    ).orderBy("minute")
    return (
        flights.where("gate_out IS NOT NULL")
        .select("origin_code", inline(changes))
        .groupBy("origin_code", "minute")
        .agg(F.sum("change").alias("change"))
        .select(
            "origin_code",
            "minute",
            F.sum("change").over(daily_window).alias("taxiing_cnt"),
        )
    )
