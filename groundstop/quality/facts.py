"""Data quality checks for flights that are missing or misrepresented in the fact tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    count_if,
    least,
    max_by,
    sort_array,
    struct,
    when,
)

from groundstop.functions.flights import DELAY_CAUSES, LATE_MINUTES, sum_delay_causes
from groundstop.functions.values import sum_columns, null_to_zero
from groundstop.functions.zones import TimeZoneShift
from groundstop.operators.vetting import filter_rejected
from groundstop.plans.facts import CANCELLED, route_flights_to_facts
from groundstop.schemas import FLIGHT_VERSION


def find_key_collisions(
    flights: DataFrame, airports: DataFrame, shift: TimeZoneShift
) -> DataFrame:
    """Find cancellation fact keys shared by multiple current flights, and which flight is kept."""
    key = CANCELLED.table.key
    cancellations = (
        route_flights_to_facts(flights.where("cancelled_flg = 1"), airports, shift)
        .where("problem IS NULL")
        .withColumnsRenamed(
            {"event_dttm": "sched_dttm_local", "origin_code": "origin_airport_dk"}
        )
    )
    per_carrier = cancellations.groupBy(*key, "carrier_code").agg(
        count("*").alias("flight_cnt"), F.max(struct(*FLIGHT_VERSION)).alias("latest")
    )
    return (
        per_carrier.groupBy(*key)
        .agg(
            F.sum("flight_cnt").alias("flight_cnt"),
            count("*").alias("carrier_cnt"),
            array_join(sort_array(collect_list("carrier_code")), ",").alias("carriers"),
            F.max("latest")["row_id"].alias("kept_row_id"),
            max_by("carrier_code", "latest").alias("kept_carrier_code"),
        )
        .where("flight_cnt > 1")
    )


def find_delay_cause_mismatches(departures: DataFrame) -> DataFrame:
    """Find operated flights whose delay causes are negative, incomplete, missing or do not add up."""
    min_cause_delay = least(*DELAY_CAUSES)
    arrival_delay = col("arr_delay_min")
    problem = (
        when(min_cause_delay < 0, "negative_cause")
        .when(
            min_cause_delay.isNull(),
            when(arrival_delay >= LATE_MINUTES, "missing_causes"),
        )
        .when(sum_delay_causes().isNull(), "partial_causes")
        .when(~sum_delay_causes().eqNullSafe(arrival_delay), "sum_differs")
    )
    non_null_sum = sum_columns(
        null_to_zero(cause).cast("long") for cause in DELAY_CAUSES
    )
    validated = departures.where("NOT cancelled").select(
        "row_id",
        problem.alias("problem"),
        "carrier_code",
        "origin_code",
        "flight_date",
        "dep_delay_min",
        "arr_delay_min",
        sum_delay_causes().alias("cause_sum_min"),
        non_null_sum.alias("known_sum_min"),
    )
    return filter_rejected(validated)


def find_key_aliases(departures: DataFrame) -> DataFrame:
    """Find flights duplicated in staging because their date appears in multiple formats.

    Staging compares ``flight_dt`` as a string, so a correction in another format is inserted as a
    new row and the flight is counted twice. The latest record holds the authoritative status.
    """
    latest = F.max(struct(*FLIGHT_VERSION, "cancelled"))
    return (
        departures.groupBy("carrier_code", "carrier_flight_num", "sched_local")
        .agg(
            count("*").alias("spelling_cnt"),
            count_if("cancelled").alias("cancelled_cnt"),
            latest["row_id"].alias("latest_row_id"),
            latest["cancelled"].alias("latest_cancelled"),
        )
        .where("spelling_cnt > 1")
    )
