"""Aircraft turnarounds and the propagation of delays and cancellations between flights."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, when

from groundstop.functions.clock import (
    DAY,
    MINUTES_PER_HOUR,
    minutes_interval,
    slot_number,
    whole_minutes_between,
)
from groundstop.functions.values import is_non_empty, is_true
from groundstop.operators.ordered import with_lag_and_lead, with_runs

_AIRCRAFT_KEY = ["tail_num"]
_FLIGHT_ORDER = ["dep_utc", "row_id"]
_ROOT_COLUMNS = ["root_row_id", "root_origin_code", "depth"]


def compute_turnarounds(utc_departures: DataFrame) -> DataFrame:
    """Compute the ground time between each operated flight and its aircraft's previous one."""
    inbound = struct("row_id", "dest_code", "arr_utc", "arr_delay_min")
    legs = with_lag_and_lead(
        _filter_flown(utc_departures),
        _AIRCRAFT_KEY,
        _FLIGHT_ORDER,
        _departure_hour_slot(),
        previous={"inbound": inbound},
    )
    is_connected = is_true(col("inbound.dest_code") == col("origin_code"))
    planned_ground_min = when(
        is_connected, whole_minutes_between(col("inbound.arr_utc"), col("dep_utc"))
    )
    actual_ground_min = (
        planned_ground_min + col("dep_delay_min") - col("inbound.arr_delay_min")
    )
    return legs.where("inbound IS NOT NULL").select(
        "row_id",
        col("inbound.row_id").alias("previous_row_id"),
        "tail_num",
        "origin_code",
        is_connected.alias("connected"),
        col("inbound.arr_delay_min").alias("inbound_delay_min"),
        planned_ground_min.alias("planned_ground_min"),
        actual_ground_min.alias("actual_ground_min"),
    )


def find_delay_chains(utc_departures: DataFrame) -> DataFrame:
    """Trace each propagated late-aircraft delay back to its root flight."""
    chains = _find_propagation_chains(
        _filter_flown(utc_departures),
        passes_on=col("arr_delay_min") > 0,
        takes_over=col("late_aircraft_delay_min") > 0,
        root_detail="weather_delayed",
    )
    weather_rooted = col("root_detail").alias("weather_rooted")
    return chains.select(
        "row_id", "tail_num", "late_aircraft_delay_min", *_ROOT_COLUMNS, weather_rooted
    )


def find_cancellation_chains(utc_departures: DataFrame) -> DataFrame:
    """Trace each cancellation with a cancelled inbound flight back to the root cancellation.

    A ``root_reason`` of weather with a different ``reason`` indicates an indirect weather impact
    that the cancellation codes do not capture.
    """
    flights = utc_departures.where(is_non_empty("tail_num"))
    is_cancelled = col("cancelled")
    chains = _find_propagation_chains(
        flights, passes_on=is_cancelled, takes_over=is_cancelled, root_detail="reason"
    )
    root_reason = col("root_detail").alias("root_reason")
    return chains.select(
        "row_id", "tail_num", "origin_code", "reason", *_ROOT_COLUMNS, root_reason
    )


def _find_propagation_chains(
    flights: DataFrame, passes_on: Column, takes_over: Column, root_detail: str
) -> DataFrame:
    """Return flights that inherit a disruption, each with the root flight of its chain.

    A flight inherits a disruption if it matches ``takes_over`` and its aircraft's previous flight
    matches ``passes_on``. The previous flight must be bound for this flight's origin and depart
    at most a day earlier. A chain is a run of consecutive flights by one aircraft, so the root
    is found in a fixed number of steps regardless of chain length.
    """
    arrival = when(passes_on, struct("dep_utc", "dest_code"))
    departure = when(takes_over, struct("dep_utc", "origin_code"))
    legs = with_lag_and_lead(
        flights,
        _AIRCRAFT_KEY,
        _FLIGHT_ORDER,
        _departure_hour_slot(),
        previous={"inbound": arrival},
        following={"onward": departure},
    )
    chained_legs = legs.withColumn(
        "inherits", _connects_to(col("inbound"), departure)
    ).where(col("inherits") | _connects_to(arrival, col("onward")))
    root = when(~col("inherits"), struct("row_id", "origin_code", root_detail))
    chain_columns = {
        "root_row_id": col("run_head.row_id"),
        "root_origin_code": col("run_head.origin_code"),
        "root_detail": col("run_head")[root_detail],
        "depth": col("run_step").cast("int"),
    }
    runs = with_runs(
        chained_legs, _AIRCRAFT_KEY, _FLIGHT_ORDER, _departure_hour_slot(), head=root
    )
    return runs.where("inherits").withColumns(chain_columns)


def _filter_flown(utc_departures: DataFrame) -> DataFrame:
    return utc_departures.where(~col("cancelled") & is_non_empty("tail_num"))


def _departure_hour_slot() -> Column:
    return slot_number(col("dep_utc"), MINUTES_PER_HOUR)


def _connects_to(inbound: Column, outbound: Column) -> Column:
    return is_true(
        (inbound["dest_code"] == outbound["origin_code"])
        & (outbound["dep_utc"] <= inbound["dep_utc"] + minutes_interval(DAY))
    )
