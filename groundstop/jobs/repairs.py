"""Repair jobs for stale rows left by plain upserts and for data outdated by a new airport list."""

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from groundstop.errors import WarehouseError
from groundstop.functions.clock import Interval
from groundstop.jobs.airports import file_to_dimension, read_airport_dimension
from groundstop.jobs.history import merge_into_history
from groundstop.operators.keys import any_field_changed, join_snapshots
from groundstop.operators.sieve import bloom_semi_join
from groundstop.operators.tuning import disable_broadcast
from groundstop.operators.vetting import filter_rejected
from groundstop.plans import weather
from groundstop.plans.facts import FACTS, FactSpec, route_flights_to_facts
from groundstop.plans.stamps import with_processed_time
from groundstop.schemas import FLIGHT_KEY, FLIGHT_VERSION
from groundstop.session import run_concurrently
from groundstop.storage import catalog
from groundstop.storage.scratch import materialize
from groundstop.storage.warehouse import Warehouse


def reconcile_facts(warehouse: Warehouse) -> DataFrame:
    """Delete and return the fact rows that no longer match a staged flight with the same status.

    A row whose source version is still current is kept, even if its airport has since been removed
    or changed time zone; ``rebuild_conformed`` applies those changes.
    """
    staged = warehouse[catalog.STG_FLIGHTS].read()
    routed = route_flights_to_facts(
        staged, read_airport_dimension(warehouse), warehouse.shift
    )
    version_col = struct(*FLIGHT_VERSION).alias("report")

    def delete_stale_rows(fact: FactSpec) -> DataFrame:
        table = warehouse[fact.table]
        unmatched = table.read().join(
            fact.rows(routed), list(fact.table.key), "left_anti"
        )
        candidates = materialize(unmatched.select("*", version_col))
        current_versions = bloom_semi_join(
            staged.select(version_col), candidates, ["report"]
        )
        stale = materialize(
            candidates.join(disable_broadcast(current_versions), "report", "left_anti")
        )
        table.delete(stale)
        return fact.labelled(stale).select(
            "fact",
            "carrier_flight_num",
            "event_dttm",
            "origin_airport_dk",
            "carrier_code",
            "processed_dttm",
        )

    deleted = run_concurrently(
        warehouse.spark, *[partial(delete_stale_rows, fact) for fact in FACTS]
    )
    return reduce(DataFrame.unionByName, deleted)


def recover_flights(
    warehouse: Warehouse, landing: str, loaded_at: datetime
) -> DataFrame:
    """Load a new airport list and reprocess the quarantined flights that now match an airport.

    Starts from the quarantine table to avoid reprocessing all of staging. Superseded versions are
    removed from quarantine without being loaded into a fact table. Returns the recovered flights.
    """
    file_to_dimension(warehouse, landing, loaded_at)
    quarantine = warehouse[catalog.REJECTED_STAGED_FLIGHTS]
    staging = warehouse[catalog.STG_FLIGHTS]
    quarantined = with_processed_time(
        quarantine.read().where("problem = 'no_airport'"),
        _conformed_timestamp(loaded_at),
    )
    routed = route_flights_to_facts(
        quarantined, read_airport_dimension(warehouse), warehouse.shift
    )
    resolved = materialize(routed.where("problem IS NULL"))

    staged = staging.read(staging.periods_of(resolved)).select(
        *FLIGHT_KEY, *FLIGHT_VERSION
    )
    matched = bloom_semi_join(staged, resolved, FLIGHT_KEY)
    current_versions = join_snapshots(
        matched, disable_broadcast(resolved), FLIGHT_KEY, "inner"
    ).where(~any_field_changed(FLIGHT_VERSION))
    recovered = materialize(current_versions.select(*FLIGHT_KEY, "new.*"))
    run_concurrently(
        warehouse.spark,
        *[
            partial(warehouse[fact.table].upsert, fact.rows(recovered))
            for fact in FACTS
        ],
    )
    quarantine.delete(resolved)
    return recovered.select(
        "row_id",
        "fact",
        "carrier_code",
        "carrier_flight_num",
        "origin_code",
        "time_zone",
        "event_dttm",
    )


def recover_readings(warehouse: Warehouse) -> DataFrame:
    """Move quarantined readings into the history once their station matches a usable airport.

    Readings displaced by a clock change stay in quarantine with that as their rejection reason.
    Returns the history rows for the recovered readings.
    """
    quarantine = warehouse[catalog.REJECTED_READINGS]
    history = warehouse[catalog.DDS_WEATHER]
    airports = read_airport_dimension(warehouse)
    quarantined = quarantine.read().where("problem = 'no_airport'").drop("problem")
    resolved = weather.join_readings_to_airports(quarantined, airports, "left_semi")

    # Preserve the original timestamps so that recovered entries cannot overwrite newer versions.
    entries = materialize(
        weather.build_history_entries(resolved, airports, warehouse.shift)
    )
    rewritten_periods = merge_into_history(history, entries)
    clock_change_rejects = weather.find_readings_lost_to_clock_change(
        resolved, airports, warehouse.shift
    )
    quarantine.upsert(clock_change_rejects)
    no_airport_rejects = quarantine.read().where("problem = 'no_airport'")
    quarantine.delete(
        weather.join_readings_to_airports(no_airport_rejects, airports, "left_semi")
    )

    version_key = [*history.spec.key, *weather.HISTORY_ORDER]
    return weather.format_history_for_export(
        history.read(rewritten_periods).join(entries, version_key, "left_semi")
    )


def rebuild_conformed(warehouse: Warehouse, loaded_at: datetime) -> None:
    """Rebuild both fact tables and the weather history from staging with the current airport list.

    Stored timestamps depend on the airport's time zone and are part of the keys, so a time zone
    correction changes every key for that airport. Rows for airports that are no longer usable are
    quarantined.
    """
    targets_by_source = {
        catalog.STG_FLIGHTS: [fact.table for fact in FACTS],
        catalog.STG_WEATHER: [catalog.DDS_WEATHER],
    }
    for source, targets in targets_by_source.items():
        has_target_data = any(warehouse[spec].snapshot().periods for spec in targets)
        if has_target_data and not warehouse[source].snapshot().periods:
            raise WarehouseError(
                f"{source.name} is empty, so a rebuild would lose stored rows"
            )

    airports = read_airport_dimension(warehouse)
    shift = warehouse.shift
    processed_at = _conformed_timestamp(loaded_at)
    routed = route_flights_to_facts(
        with_processed_time(warehouse[catalog.STG_FLIGHTS].read(), processed_at),
        airports,
        shift,
    )
    readings = with_processed_time(warehouse[catalog.STG_WEATHER].read(), processed_at)
    rows_by_table = {
        **{fact.table: fact.latest(routed) for fact in FACTS},
        catalog.REJECTED_STAGED_FLIGHTS: filter_rejected(routed),
        catalog.DDS_WEATHER: weather.build_history_from_staged(
            readings, airports, shift
        ),
        catalog.REJECTED_READINGS: weather.find_rejected_readings(
            readings, airports, shift
        ),
    }
    write_tasks = [
        partial(warehouse[spec].replace, df) for spec, df in rows_by_table.items()
    ]
    run_concurrently(warehouse.spark, *write_tasks)


def _conformed_timestamp(loaded_at: datetime) -> datetime:
    """Return the processing timestamp for conformed rows of a load started at ``loaded_at``."""
    return Interval.around(loaded_at).following().end
