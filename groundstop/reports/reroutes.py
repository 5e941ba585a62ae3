"""Find the earliest available arrival for the passengers of each cancelled flight.

The search adds one leg per iteration and prunes itineraries that cannot improve on the best arrival
so far. It is bidirectional: forward from the reachable stops, and backward from the final legs that
arrive in time. Its cost therefore depends on the flights at both ends within the time window, not
on the size of the carrier's network.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    greatest,
    isnotnull,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    when,
)

from groundstop.functions.clock import (
    DAY,
    MINUTES_PER_HOUR,
    just_after,
    just_before,
    minutes_interval,
    whole_minutes_between,
)
from groundstop.operators.intervals import join_points_to_intervals
from groundstop.operators.keys import first_per_key
from groundstop.operators.tuning import disable_broadcast
from groundstop.storage.scratch import materialize

_JOURNEY_KEY = ["carrier_code", "origin_code", "dest_code", "dep_utc"]

# The range join compares a journey with every flight in its time bucket. Frequent flights use short
# buckets and infrequent ones use long buckets, so no route has more than a few dozen per bucket.
_SHORT_SLOT = 30
_LONG_SLOT = 12 * MINUTES_PER_HOUR

# Bucket size for range joins between a journey and all flights from or to one airport.
_AIRPORT_SLOT_MINUTES = 3 * MINUTES_PER_HOUR


def find_best_reroutes(
    utc_departures: DataFrame,
    max_legs: int = 3,
    connection_min: int = 45,
    within_min: int = DAY,
) -> DataFrame:
    """Return each cancellation with the earliest arrival using its carrier's operated flights.

    An itinerary must depart no earlier than the cancelled flight, allow ``connection_min`` for each
    connection, and arrive within ``within_min`` of the cancelled departure. Ties are broken by the
    fewest legs.
    """
    flights = materialize(
        utc_departures.select("row_id", *_JOURNEY_KEY, "arr_utc", "cancelled")
    )
    with_arrival = flights.where("arr_utc IS NOT NULL")
    cancellations = with_arrival.where("cancelled")
    timetable = materialize(
        _build_timetable(with_arrival.where("NOT cancelled"), within_min)
    )

    journeys = _find_direct_flights(cancellations, timetable, within_min)
    if max_legs > 1:
        journeys = _search_connections(
            journeys, timetable, max_legs, minutes_interval(connection_min)
        )

    return cancellations.join(disable_broadcast(journeys), _JOURNEY_KEY, "left").select(
        "row_id",
        "carrier_code",
        "origin_code",
        "dest_code",
        "best_arr_utc",
        "leg_cnt",
        whole_minutes_between(col("arr_utc"), col("best_arr_utc"))
        .cast("int")
        .alias("lost_min"),
    )


def _build_timetable(operated_flights: DataFrame, within_min: int) -> DataFrame:
    """Build a per-route lookup of the best flight for ready times in ``(missed, leaves]``.

    A flight is dropped if a later departure arrives at least as early. A route has at most one row
    per minute here, so the date range bounds the size of its window partition.
    """
    route_window = Window.partitionBy("carrier_code", "airport", "neighbour").orderBy(
        desc("leaves")
    )
    min_later_arrival = F.min("lands").over(
        route_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    ready_lower_bound = just_before(col("lands") - minutes_interval(within_min))
    is_frequent = col("leaves") <= col("missed") + minutes_interval(_SHORT_SLOT)
    return (
        operated_flights.groupBy(
            "carrier_code",
            col("origin_code").alias("airport"),
            col("dest_code").alias("neighbour"),
            col("dep_utc").alias("leaves"),
        )
        .agg(F.min("arr_utc").alias("lands"))
        .withColumn("soonest_later", min_later_arrival)
        .where("soonest_later IS NULL OR lands < soonest_later")
        .withColumn(
            "missed", greatest(lead("leaves").over(route_window), ready_lower_bound)
        )
        .withColumn("slot_min", when(is_frequent, _SHORT_SLOT).otherwise(_LONG_SLOT))
        .drop("soonest_later")
    )


def _find_direct_flights(
    cancellations: DataFrame, timetable: DataFrame, within_min: int
) -> DataFrame:
    """Return each journey with an ID, its best direct flight and the arrival bound ``to_beat``."""
    journeys = (
        cancellations.select(*_JOURNEY_KEY)
        .distinct()
        .withColumn("neighbour", col("dest_code"))
    )
    arrival_cutoff = just_after(col("dep_utc") + minutes_interval(within_min))
    direct_flights = _join_next_flight(_start_at_origin(journeys), timetable).where(
        col("lands") < arrival_cutoff
    )
    return materialize(
        journeys.join(
            disable_broadcast(direct_flights.select(*_JOURNEY_KEY, "lands")),
            _JOURNEY_KEY,
            "left",
        ).select(
            monotonically_increasing_id().alias("journey"),
            *_JOURNEY_KEY,
            col("lands").alias("best_arr_utc"),
            when(isnotnull("lands"), 1).alias("leg_cnt"),
            least("lands", arrival_cutoff).alias("to_beat"),
        )
    )


def _search_connections(
    journeys: DataFrame, timetable: DataFrame, max_legs: int, connection_time: Column
) -> DataFrame:
    """Update each journey with any earlier arrival that takes two to ``max_legs`` legs."""
    stops = materialize(
        _expand_one_leg(_start_at_origin(journeys), timetable, connection_time)
    )
    last_legs = materialize(_find_last_legs(journeys, timetable, connection_time))
    connections = stops.withColumnRenamed("airport", "neighbour").join(
        disable_broadcast(last_legs), ["journey", "neighbour"]
    )
    journeys = _update_best_itineraries(
        journeys, connections.where("ready <= last_leaves"), 2
    )

    for leg_cnt in range(3, max_legs + 1):
        bounds = disable_broadcast(journeys.select("journey", "to_beat"))
        if leg_cnt > 3:
            next_stops = _expand_one_leg(
                stops.join(bounds, "journey"), timetable, connection_time
            )
            stops = materialize(
                first_per_key(next_stops, ["journey", "airport"], ["ready"])
            )
        candidate_last_legs = last_legs.join(bounds, "journey").where(
            "arrives < to_beat"
        )
        candidate_pairs = stops.join(
            disable_broadcast(candidate_last_legs), "journey"
        ).where(col("ready") + connection_time <= col("last_leaves"))
        itineraries = _join_next_flight(candidate_pairs, timetable).where(
            col("lands") + connection_time <= col("last_leaves")
        )
        journeys = _update_best_itineraries(journeys, itineraries, leg_cnt)
    return journeys


def _start_at_origin(journeys: DataFrame) -> DataFrame:
    return journeys.withColumns(
        {"airport": col("origin_code"), "ready": col("dep_utc")}
    )


def _join_next_flight(stops: DataFrame, timetable: DataFrame) -> DataFrame:
    """Inner join the best ``airport`` to ``neighbour`` flight departing at or after ``ready``."""
    join_keys = ["carrier_code", "airport", "neighbour", "slot_min"]
    interval_cols = ("missed", "leaves")
    points = stops.withColumn("_at", just_before(col("ready"))).withColumn(
        "slot_min", explode(lit([_SHORT_SLOT, _LONG_SLOT]))
    )
    return join_points_to_intervals(
        points, timetable, join_keys, "_at", interval_cols, "inner", col("slot_min")
    )


def _expand_one_leg(
    stops: DataFrame, timetable: DataFrame, connection_time: Column
) -> DataFrame:
    """Return the stops reachable with one more leg whose ``ready`` time is before ``to_beat``."""
    join_keys = ["carrier_code", "airport"]
    interval_cols = ("ready", "to_beat")
    search_intervals = stops.select("journey", *join_keys, *interval_cols)
    next_ready_time = col("lands") + connection_time
    return (
        join_points_to_intervals(
            timetable,
            search_intervals,
            join_keys,
            "leaves",
            interval_cols,
            "inner",
            _AIRPORT_SLOT_MINUTES,
        )
        .where((col("missed") < col("ready")) & (next_ready_time < col("to_beat")))
        .withColumns({"airport": col("neighbour"), "ready": next_ready_time})
        .select("journey", *join_keys, "ready")
    )


def _find_last_legs(
    journeys: DataFrame, timetable: DataFrame, connection_time: Column
) -> DataFrame:
    """Find flights from any ``neighbour`` that reach a journey's destination before ``to_beat``."""
    join_keys = ["carrier_code", "dest_code"]
    interval_cols = ("dep_utc", "to_beat")
    inbound = timetable.select(
        "carrier_code",
        col("neighbour").alias("dest_code"),
        col("airport").alias("neighbour"),
        col("leaves").alias("last_leaves"),
        col("lands").alias("arrives"),
    )
    search_intervals = journeys.select("journey", *join_keys, *interval_cols)
    return (
        join_points_to_intervals(
            inbound,
            search_intervals,
            join_keys,
            "arrives",
            interval_cols,
            "inner",
            _AIRPORT_SLOT_MINUTES,
        )
        .where(col("dep_utc") + connection_time <= col("last_leaves"))
        .select("journey", "neighbour", "last_leaves", "arrives")
    )


def _update_best_itineraries(
    journeys: DataFrame, itineraries: DataFrame, leg_cnt: int
) -> DataFrame:
    """Update each journey's best arrival if one of ``itineraries`` arrives strictly earlier."""
    earliest_arrivals = itineraries.groupBy("journey").agg(
        F.min("arrives").alias("arrives")
    )
    arrival_time = col("arrives")
    new_values = {
        "best_arr_utc": arrival_time,
        "leg_cnt": lit(leg_cnt),
        "to_beat": arrival_time,
    }
    updates = {
        name: when(arrival_time < col("to_beat"), value).otherwise(col(name))
        for name, value in new_values.items()
    }
    joined = journeys.join(disable_broadcast(earliest_arrivals), "journey", "left")
    return materialize(joined.withColumns(updates).drop("arrives"))
