"""Roll back a faulty flight load and restore the versions it overwrote."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit, when

from groundstop.errors import WarehouseError
from groundstop.functions.clock import Interval
from groundstop.functions.values import any_of
from groundstop.jobs.airports import read_airport_dimension
from groundstop.jobs.marts import refresh_stale_periods
from groundstop.operators.keys import latest_per_key, join_snapshots
from groundstop.operators.sieve import bloom_semi_join
from groundstop.operators.tuning import broadcast_if_small, disable_broadcast
from groundstop.operators.vetting import filter_rejected
from groundstop.plans.facts import FACTS, FactSpec, route_flights_to_facts
from groundstop.plans.stamps import advance_to_run_interval_end
from groundstop.schemas import FLIGHT_KEY, FLIGHT_VERSION
from groundstop.session import run_concurrently
from groundstop.storage import catalog
from groundstop.storage.scratch import materialize
from groundstop.storage.table import Table
from groundstop.storage.warehouse import Warehouse

_WITHDRAWN = "withdrawn"

# Columns that identify a flight record's source file.
_FILE_KEY = ["delivery_id", "year_month"]


def roll_back_load(warehouse: Warehouse, interval: Interval) -> DataFrame:
    """Roll back the flights loaded in ``interval`` from staging, the fact tables and the marts.

    Returns each affected fact row, labelled ``restore`` if another version replaces it and
    ``delete`` otherwise. The rollback is recorded first so that no run stages those flights again
    and a failed rollback can be completed by retrying it.

    Earlier versions come from ``stg.flight_batches``. For loads that bypass that table, such as
    direct file-to-mart loads, raises ``WarehouseError`` without changing anything.
    """
    spark = warehouse.spark
    staging = warehouse[catalog.STG_FLIGHTS]
    batches = warehouse[catalog.STG_FLIGHT_BATCHES]
    tables = [batches, staging, *[warehouse[fact.table] for fact in FACTS]]
    batch_rows, staged, *fact_dfs = run_concurrently(
        spark, *[partial(_read_loaded_within, table, interval) for table in tables]
    )
    if batch_rows.isEmpty() and not all(df.isEmpty() for df in (staged, *fact_dfs)):
        raise WarehouseError(
            "this load kept no record of the versions that it replaced"
        )

    _record(warehouse, interval, batch_rows)
    candidates = _find_replacement_candidates(warehouse, batch_rows)
    restored = _select_latest_replacements(candidates, staged, FLIGHT_KEY)
    in_load = interval.holds("loaded_dttm")
    _, *changes = run_concurrently(
        spark,
        lambda: _restore_quarantine(warehouse, staged, restored),
        *[
            partial(_restore_fact, warehouse, fact, in_load, fact_df, candidates)
            for fact, fact_df in zip(FACTS, fact_dfs, strict=True)
        ],
    )
    run_concurrently(
        spark,
        lambda: staging.withdraw(in_load, restored),
        lambda: refresh_stale_periods(warehouse),
    )
    batches.withdraw(in_load)
    return reduce(DataFrame.unionByName, changes)


def exclude_withdrawn(warehouse: Warehouse, raw_flights: DataFrame) -> DataFrame:
    """Filter out raw flights from rolled-back loads, even if their source file was re-ingested."""
    if not _get_withdrawn_intervals(warehouse):
        return raw_flights
    filtered = raw_flights.where(~_is_withdrawn(warehouse, "processed_dttm"))
    if not set(_FILE_KEY) <= set(raw_flights.columns):
        return filtered
    withdrawn_files = (
        warehouse[catalog.WITHDRAWN_FLIGHTS].read().select(_FILE_KEY).distinct()
    )
    return filtered.join(
        broadcast_if_small(materialize(withdrawn_files)), _FILE_KEY, "left_anti"
    )


def _get_withdrawn_intervals(warehouse: Warehouse) -> list[Interval]:
    return [
        *map(
            Interval.parse, warehouse[catalog.WITHDRAWN_FLIGHTS].note(_WITHDRAWN) or ()
        )
    ]


def _is_withdrawn(warehouse: Warehouse, load_time_col: str) -> Column:
    return any_of(
        interval.holds(load_time_col)
        for interval in _get_withdrawn_intervals(warehouse)
    )


def _record(warehouse: Warehouse, interval: Interval, batch_rows: DataFrame) -> None:
    table = warehouse[catalog.WITHDRAWN_FLIGHTS]
    recorded_intervals = _get_withdrawn_intervals(warehouse)
    if interval not in recorded_intervals:
        table.set_note(_WITHDRAWN, *map(str, [*recorded_intervals, interval]))
    table.upsert(batch_rows.withColumn("problem", lit(_WITHDRAWN)), is_keyed=True)


def _read_loaded_within(table: Table, interval: Interval) -> DataFrame:
    snapshot = table.snapshot()
    return materialize(
        snapshot.located(snapshot.periods).where(interval.holds("loaded_dttm"))
    )


def _find_replacement_candidates(
    warehouse: Warehouse, withdrawn: DataFrame
) -> DataFrame:
    """Return the remaining versions with a matching flight number in the same or nearby periods."""
    staging = warehouse[catalog.STG_FLIGHTS]
    nearby_periods = warehouse.grain.widened(staging.periods_of(withdrawn))
    flight_numbers = broadcast_if_small(
        materialize(withdrawn.select("carrier_flight_num").distinct())
    )
    versions = warehouse[catalog.STG_FLIGHT_BATCHES].read()
    remaining = versions.where(~_is_withdrawn(warehouse, "loaded_dttm"))
    return materialize(
        remaining.where(staging.period.isin(nearby_periods)).join(
            flight_numbers, flight_numbers.columns, "left_semi"
        )
    )


def _select_latest_replacements(
    rivals: DataFrame, withdrawn: DataFrame, key: tuple[str, ...]
) -> DataFrame:
    """Return the latest replacement candidate for each rolled-back key."""
    return materialize(
        latest_per_key(bloom_semi_join(rivals, withdrawn, key), key, FLIGHT_VERSION)
    )


def _match_staged_airports(warehouse: Warehouse, staged: DataFrame) -> DataFrame:
    return route_flights_to_facts(
        advance_to_run_interval_end(staged),
        read_airport_dimension(warehouse),
        warehouse.shift,
    )


def _restore_quarantine(
    warehouse: Warehouse, staged: DataFrame, restored: DataFrame
) -> None:
    table = warehouse[catalog.REJECTED_STAGED_FLIGHTS]
    quarantined = bloom_semi_join(
        table.snapshot().located(table.periods_of(staged)), staged, FLIGHT_KEY
    )
    table.exchange(
        quarantined, filter_rejected(_match_staged_airports(warehouse, restored))
    )


def _restore_fact(
    warehouse: Warehouse,
    fact: FactSpec,
    in_load: Column,
    former: DataFrame,
    rivals: DataFrame,
) -> DataFrame:
    key = fact.table.key
    restored = _select_latest_replacements(
        fact.rows(_match_staged_airports(warehouse, rivals)), former, key
    )
    warehouse[fact.table].withdraw(in_load, restored)

    def get_restored_column(name: str, data_type: str) -> Column:
        return (col(f"new.{name}") if name in fact.table.columns else lit(None)).cast(
            data_type
        )

    # Copy carrier_code to a non-key column, since only one of the two fact tables has it in its key.
    old, new = (
        df.withColumn("carrier", col("carrier_code")) for df in (former, restored)
    )
    return fact.labelled(
        join_snapshots(old, disable_broadcast(new), key, "left")
    ).select(
        "fact",
        "carrier_flight_num",
        "event_dttm",
        "origin_airport_dk",
        col("old.carrier").alias("carrier_code"),
        when(isnull("new"), "delete").otherwise("restore").alias("change_type"),
        col("new.processed_dttm").alias("restored_dttm"),
        col("new.carrier").alias("restored_carrier_code"),
        get_restored_column("dep_delay_min", "int").alias("restored_delay_min"),
        get_restored_column("cancellation_code", "string").alias(
            "restored_cancellation_code"
        ),
    )
