"""Streaming jobs that consume both the flight and weather feeds.

Both feeds go through a single query, so they share a checkpoint and each table has one writer.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, nullif
from pyspark.sql.streaming import StreamingQuery

from groundstop.functions.clock import (
    DAY,
    interval_end,
    minutes_interval,
    timestamp_lit,
)
from groundstop.functions.flights import scheduled_time
from groundstop.jobs.airports import read_airport_dimension
from groundstop.jobs.arrivals import lines_to_facts, lines_to_history
from groundstop.jobs.history import (
    get_entry_time_ranges,
    merge_into_history,
    filter_valid_during,
)
from groundstop.jobs.marts import refresh_stale_periods
from groundstop.plans.flights import departures, get_flight_versions
from groundstop.plans.weather import (
    join_readings_to_airports,
    clean_readings,
    join_weather_as_of,
)
from groundstop.schemas import RAW_FLIGHTS, RAW_WEATHER, READING_VALUES
from groundstop.session import run_concurrently
from groundstop.sources.flight_files import monthly_file_pattern
from groundstop.sources.landing import FLIGHTS, WEATHER
from groundstop.sources.weather_files import station_file_pattern
from groundstop.storage import stream_catalog
from groundstop.storage.catalog import OPEN_END
from groundstop.storage.scratch import materialize
from groundstop.storage.warehouse import Warehouse
from groundstop.streaming.run import (
    number_batch_lines,
    start,
    read_text_stream,
    read_parquet_stream,
)

# A row loaded more than this many days after its event time counts as late.
WATERMARK_DELAY_DAYS = 45


def keep_warehouse(
    warehouse: Warehouse,
    flight_folder: str,
    weather_folder: str,
    every: str | None = None,
) -> StreamingQuery:
    """Stream new flight and station files through staging, facts and history into the marts.

    This stream replaces all the five-minute batch loads. Airports must be loaded first.
    """
    flights = read_text_stream(
        warehouse, "warehouse", flight_folder, monthly_file_pattern()
    )
    readings = read_text_stream(
        warehouse, "warehouse", weather_folder, station_file_pattern()
    )
    return start(
        warehouse,
        "warehouse",
        _union_feeds(flights, readings),
        _load_and_refresh_marts,
        every,
    )


def keep_weather_matches(
    warehouse: Warehouse,
    flight_inbox: str,
    weather_inbox: str,
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally join weather cancellations to readings, handling late data on either side."""
    flights = read_parquet_stream(
        warehouse.spark, flight_inbox, stream_catalog.RAW_STATUS_FIELDS
    )
    readings = read_parquet_stream(warehouse.spark, weather_inbox, RAW_WEATHER)
    combined_df = _union_feeds(flights, readings)
    return start(
        warehouse,
        "cancellations_with_weather",
        combined_df,
        _update_weather_matches,
        every,
    )


def keep_load_monitor(
    warehouse: Warehouse,
    flight_inbox: str,
    weather_inbox: str,
    every: str | None = None,
) -> StreamingQuery:
    """Track volume and lateness metrics for both feeds per five-minute interval.

    Running totals are held in Spark's state store: two rows per interval, regardless of volume.
    """

    def select_events(feed: str, df: DataFrame, event_time: Column) -> DataFrame:
        return df.select(
            lit(feed).alias("feed"), "processed_dttm", event_time.alias("event_time")
        )

    flights = read_parquet_stream(warehouse.spark, flight_inbox, RAW_FLIGHTS)
    readings = read_parquet_stream(warehouse.spark, weather_inbox, RAW_WEATHER)
    is_late = col("processed_dttm") > col("event_time") + minutes_interval(
        WATERMARK_DELAY_DAYS * DAY
    )
    totals = (
        select_events("flights", flights, scheduled_time())
        .unionByName(select_events("weather", readings, col("local_time")))
        .groupBy("feed", interval_end(col("processed_dttm")).alias("interval_end"))
        .agg(
            count("*").alias("row_cnt"),
            count_if(isnull("event_time")).alias("untimed_cnt"),
            count_if(is_late).alias("late_cnt"),
            F.min("event_time").alias("min_event_time"),
            F.max("event_time").alias("max_event_time"),
        )
    )
    return start(warehouse, "load_monitor", totals, _upsert_load_totals, every)


def _union_feeds(flights: DataFrame, weather: DataFrame) -> DataFrame:
    return flights.withColumn("feed", lit("flights")).unionByName(
        weather.withColumn("feed", lit("weather")), allowMissingColumns=True
    )


def _load_and_refresh_marts(warehouse: Warehouse, scanned: DataFrame) -> None:
    lines = number_batch_lines(warehouse, scanned, FLIGHTS, WEATHER)
    run_concurrently(
        warehouse.spark,
        lambda: lines_to_facts(warehouse, lines.where("feed = 'flights'")),
        lambda: lines_to_history(warehouse, lines.where("feed = 'weather'")),
    )
    refresh_stale_periods(warehouse)


def _upsert_load_totals(warehouse: Warehouse, changed: DataFrame) -> None:
    # Materialize first: every evaluation of a stateful batch reloads and updates the state store.
    warehouse[stream_catalog.LOAD_MONITOR].upsert(materialize(changed))


def _update_weather_matches(warehouse: Warehouse, batch: DataFrame) -> None:
    flights_table = warehouse[stream_catalog.MATCHED_FLIGHTS]
    history_table = warehouse[stream_catalog.LOCAL_HISTORY]
    matches_table = warehouse[stream_catalog.WEATHER_MATCHES]
    readings = clean_readings(batch.where("feed = 'weather'"))
    new_entries = join_readings_to_airports(
        readings, read_airport_dimension(warehouse)
    ).withColumns(
        {"airport_rk": col("iata_code"), "valid_from_dttm": col("local_time")}
    )
    stale_periods, weather_periods = run_concurrently(
        warehouse.spark,
        lambda: flights_table.upsert(
            get_flight_versions(batch.where("feed = 'flights'"))
        ),
        lambda: merge_into_history(history_table, new_entries),
    )
    if weather_periods:
        # A reading is valid until the next one, so it can also affect matches in later periods.
        snapshot = matches_table.snapshot()
        if later_periods := {
            period
            for period in snapshot.periods - stale_periods
            if period >= min(weather_periods)
        }:
            stale_periods |= matches_table.periods_of(
                _find_stale_matches(snapshot.read(later_periods), new_entries)
            )
    if not stale_periods:
        return

    weather_intervals = filter_valid_during(
        history_table.snapshot(), stale_periods, warehouse.grain
    ).select(
        col("airport_rk").alias("iata_code"),
        col("valid_from_dttm").alias("reading_time"),
        nullif("valid_to_dttm", timestamp_lit(OPEN_END)).alias("next_reading_time"),
        *READING_VALUES,
    )
    cancellations = departures(flights_table.read(stale_periods)).where(
        "weather_cancelled"
    )
    matches_table.replace_periods(
        stale_periods,
        join_weather_as_of(cancellations, weather_intervals, few_flights=True),
    )


def _find_stale_matches(matches: DataFrame, new_entries: DataFrame) -> DataFrame:
    """Return matches whose airport may have a new entry between the reading and the departure."""
    may_be_stale = (
        (col("origin_code") == col("airport_rk"))
        & (col("first_entry") <= col("sched_local"))
        & (isnull("reading_time") | (col("reading_time") <= col("last_entry")))
    )
    return matches.join(get_entry_time_ranges(new_entries), may_be_stale, "left_semi")
