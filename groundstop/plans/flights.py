"""Transformations from raw flight records to staged rows, current flights and departures.

A *version* is a record with a non-null flight key. The *current flight* for a key is its latest
version. A *departure* is a current flight that has a scheduled time and an origin, and was either
flown or cancelled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
)

from groundstop.functions.clock import (
    DAY,
    interval_end,
    minutes_interval,
    format_year_month,
)
from groundstop.functions.flights import (
    cancellation_reason,
    minute_of_day,
    scheduled_time,
)
from groundstop.functions.values import any_null, any_of, is_true, to_int_half_even
from groundstop.functions.zones import to_local, to_utc
from groundstop.operators.keys import latest_per_key
from groundstop.operators.sieve import is_large_input, split_duplicate_candidates
from groundstop.operators.tuning import with_column_no_pushdown
from groundstop.plans.airports import join_airport
from groundstop.plans.stamps import advance_to_run_interval_end
from groundstop.schemas import FLIGHT_KEY, FLIGHT_LINEAGE, FLIGHT_MEASURES

LOAD_ORDER = ("processed_dttm", "row_id")


def get_flight_versions(raw: DataFrame) -> DataFrame:
    """Return records with a non-null key, rounding their measures to integers (half to even)."""
    rounded_measures = {
        name: to_int_half_even(name) for name in FLIGHT_MEASURES if name in raw.columns
    }
    return raw.where(~any_null(FLIGHT_KEY)).withColumns(rounded_measures)


def get_current_flights(raw: DataFrame) -> DataFrame:
    """Return the latest version of each flight, without merging values from earlier versions."""
    return latest_per_key(get_flight_versions(raw), FLIGHT_KEY, LOAD_ORDER)


def with_lineage(raw: DataFrame) -> DataFrame:
    """Add the lineage columns, using null for any that the source does not provide."""
    missing_columns = {
        name: lit(None).cast(data_type)
        for name, data_type in FLIGHT_LINEAGE.items()
        if name not in raw.columns
    }
    return raw.withColumns(missing_columns | {"loaded_dttm": col("processed_dttm")})


def prepare_staged_flights(raw: DataFrame) -> DataFrame:
    """Return flight versions with lineage and ``processed_dttm`` set to their run interval's end."""
    run_end = interval_end(col("loaded_dttm"))
    return with_lineage(get_flight_versions(raw)).withColumn("processed_dttm", run_end)


def get_null_key_rows(raw: DataFrame) -> DataFrame:
    """Return the records that staging rejects because a key column is null.

    File records get a null ``loaded_dttm``, since a reloaded line is still the same record.
    """
    loaded_at = when(isnull("line_no"), col("loaded_dttm"))
    null_key_rows = with_lineage(raw.where(any_null(FLIGHT_KEY)))
    return null_key_rows.withColumns(
        {"loaded_dttm": loaded_at, "problem": lit("null_key")}
    )


def find_staging_warnings(raw: DataFrame) -> DataFrame:
    """Find keys that are duplicated or have an out-of-range measure within each run interval."""
    is_out_of_range = any_of(
        isnotnull(name) & to_int_half_even(name).isNull() for name in FLIGHT_MEASURES
    )
    records = advance_to_run_interval_end(raw.where(~any_null(FLIGHT_KEY)))
    key = ["processed_dttm", *FLIGHT_KEY]
    if is_large_input(raw):
        duplicate_candidates, unique_rows = split_duplicate_candidates(records, key)
        records = duplicate_candidates.unionByName(unique_rows.where(is_out_of_range))
    return (
        records.groupBy(key)
        .agg(
            count("*").alias("row_cnt"),
            count_if(is_out_of_range).alias("out_of_range_cnt"),
        )
        .where("row_cnt > 1 OR out_of_range_cnt > 0")
    )


def departures(flights: DataFrame) -> DataFrame:
    """Filter current flights to departures and add the columns used in report aggregations.

    ``reason`` is null for flights that were not cancelled.
    """
    eligible = flights.where("origin_code IS NOT NULL AND cancelled_flg IN (0, 1)")
    with_schedule = with_column_no_pushdown(eligible, "sched_local", scheduled_time())
    scheduled = col("sched_local")
    is_cancelled = col("cancelled_flg") == 1
    reason = when(is_cancelled, cancellation_reason())
    return with_schedule.where(scheduled.isNotNull()).withColumns(
        {
            "flight_date": scheduled.cast("date"),
            "flight_month": format_year_month(scheduled),
            "cancelled": is_cancelled,
            "reason": reason,
            "weather_cancelled": reason.eqNullSafe("weather"),
            "weather_delayed": ~is_cancelled & is_true(col("weather_delay_min") > 0),
        }
    )


def with_utc_times(departures: DataFrame, airports: DataFrame) -> DataFrame:
    """Return departures from usable airports, with their scheduled ``dep_utc`` and ``arr_utc``.

    The source has an arrival time but no arrival date, so ``arr_local`` is assumed to be the first
    occurrence of that time at the destination after departure. Both arrival columns are null if
    the destination is not usable or the arrival time cannot be parsed.
    """
    return _convert_schedule_to_utc(_with_time_zones(departures, airports, "inner"))


def with_estimated_utc_times(departures: DataFrame, airports: DataFrame) -> DataFrame:
    """Like ``with_utc_times``, but unusable origins fall back to the destination's zone, then UTC."""
    zone = coalesce("time_zone", "dest_zone", lit("UTC"))
    return _convert_schedule_to_utc(
        _with_time_zones(departures, airports, "left").withColumn("time_zone", zone)
    )


def _with_time_zones(departures: DataFrame, airports: DataFrame, how: str) -> DataFrame:
    origin_columns = {"iata_code": "origin_code", "time_zone": "time_zone"}
    dest_columns = {"iata_code": "dest_code", "time_zone": "dest_zone"}
    with_origin_zone = join_airport(departures, airports, origin_columns, how)
    return join_airport(with_origin_zone, airports, dest_columns, "left")


def _convert_schedule_to_utc(flights: DataFrame) -> DataFrame:
    with_dep_utc = flights.withColumn(
        "dep_utc", to_utc(col("sched_local"), col("time_zone"))
    )
    arrival_local = to_local(col("arr_utc"), col("dest_zone"))
    return _with_utc_arrival(with_dep_utc).withColumn("arr_local", arrival_local)


def _with_utc_arrival(flights: DataFrame) -> DataFrame:
    """Add ``arr_utc``, using temporary columns to evaluate each costly zone conversion once."""
    dep_utc = col("dep_utc")
    zone = col("dest_zone")
    # Find the latest occurrence of the local arrival time at or before departure.
    arrival_minute = minute_of_day(col("scheduled_arr_tm"))
    base_date = (
        (to_local(dep_utc, zone) - minutes_interval(col("_minute")))
        .cast("date")
        .cast("timestamp_ntz")
    )

    def candidate_arrival(day_offset: int) -> Column:
        return to_utc(col("_last_shown") + minutes_interval(day_offset * DAY), zone)

    # Arrival is normally one day after that occurrence, but can be zero or two around a DST change.
    same_day = col("_early")
    next_day = col("_usual")
    arrival = (
        when(same_day > dep_utc, same_day)
        .when(next_day > dep_utc, next_day)
        .otherwise(candidate_arrival(2))
    )
    return (
        flights.withColumn("_minute", arrival_minute)
        .withColumn("_last_shown", base_date + minutes_interval(col("_minute")))
        .withColumns({"_early": candidate_arrival(0), "_usual": candidate_arrival(1)})
        .select(*flights.columns, arrival.alias("arr_utc"))
    )
