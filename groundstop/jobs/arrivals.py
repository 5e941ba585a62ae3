"""Merge batches into the warehouse with the same result regardless of arrival order.

Every step is idempotent. Steps that take numbered, timestamped file lines parse them once,
quarantine the malformed ones, and return all data lines with their ``problem`` column.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from groundstop.functions.flights import scheduled_time
from groundstop.jobs.airports import read_airport_dimension
from groundstop.jobs.flights import quarantine_unmatched_flights, stage_reports
from groundstop.jobs.history import merge_into_history
from groundstop.jobs.rollback import exclude_withdrawn
from groundstop.jobs.weather import stage_readings
from groundstop.operators.sieve import is_large_input, latest_in_bulk
from groundstop.operators.tuning import broadcast_if_small, disable_broadcast
from groundstop.operators.vetting import (
    filter_valid,
    filter_rejected,
    clear_valid_line_text,
)
from groundstop.plans.facts import FACTS, FactSpec, route_flights_to_facts
from groundstop.plans.flights import prepare_staged_flights, get_null_key_rows
from groundstop.plans.stamps import advance_to_run_interval_end
from groundstop.plans.weather import (
    build_history_entries,
    find_readings_without_airport,
    prepare_staged_readings_by_load,
)
from groundstop.schemas import RAW_WEATHER, READING_KEY
from groundstop.session import run_concurrently
from groundstop.sources.flight_files import parse_flights
from groundstop.sources.weather_files import parse_readings
from groundstop.storage import catalog, stream_catalog
from groundstop.storage.periods import PeriodGranularity
from groundstop.storage.scratch import materialize
from groundstop.storage.table import TableSpec
from groundstop.storage.warehouse import Warehouse


def stage_flight_lines(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Load flight file lines into staging for a later fact load."""
    parsed_df = _validate_flight_lines(warehouse, lines)
    stage_reports(warehouse, filter_valid(parsed_df))
    return parsed_df


def lines_to_facts(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Load flight file lines into staging and both fact tables."""
    parsed_df = _validate_flight_lines(warehouse, lines)
    run_concurrently(
        warehouse.spark,
        lambda: rebuild_facts(
            warehouse, filter_valid(parsed_df), kept_in=catalog.STG_FLIGHTS
        ),
        lambda: warehouse[catalog.REJECTED_RAW_FLIGHTS].upsert(
            get_null_key_rows(filter_valid(parsed_df))
        ),
    )
    return parsed_df


def stage_weather_lines(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Load station file lines into staging for a later weather history load."""
    parsed_df, latest_df = _validate_weather_lines(warehouse, lines)
    stage_readings(warehouse, latest_df)
    return parsed_df


def lines_to_history(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Load station file lines into staging and the weather history."""
    parsed_df, latest_df = _validate_weather_lines(warehouse, lines)
    extend_history(warehouse, latest_df, are_current=True)
    return parsed_df


def extend_history(
    warehouse: Warehouse, readings: DataFrame, are_current: bool = False
) -> None:
    """Merge clean readings into the weather history and into staging, which feeds the reports."""
    airports_df = read_airport_dimension(warehouse)
    history_table = warehouse[catalog.DDS_WEATHER]
    entries_df = build_history_entries(readings, airports_df, warehouse.shift)
    unmatched_df = find_readings_without_airport(readings, airports_df)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse[catalog.STG_WEATHER].upsert(
            prepare_staged_readings_by_load(readings)
        ),
        lambda: merge_into_history(history_table, entries_df, are_current),
        lambda: warehouse[catalog.REJECTED_READINGS].upsert(unmatched_df),
    )


def rebuild_facts(
    warehouse: Warehouse,
    raw: DataFrame,
    kept_in: TableSpec = stream_catalog.FACT_FLIGHTS,
) -> None:
    """Upsert into a table of current flights and recompute the fact rows that may be affected.

    Upserting the facts is not enough: a correction may free a key for a flight it had displaced.
    That flight has the same number and a nearby date. Small results are diffed against the stored
    rows so that only changes are written. For large results, rewriting the partitions is cheaper.
    """
    flights_table = warehouse[kept_in]
    airports_df = read_airport_dimension(warehouse)
    staged_df = prepare_staged_flights(exclude_withdrawn(warehouse, raw))
    scheduled_partitions, affected_days = _get_affected_partitions(raw, warehouse.grain)

    def route_flights(df: DataFrame) -> DataFrame:
        return route_flights_to_facts(
            advance_to_run_interval_end(df), airports_df, warehouse.shift
        )

    flight_numbers_df, *_ = run_concurrently(
        warehouse.spark,
        lambda: materialize(
            staged_df.select(col("carrier_flight_num").alias("_number")).distinct()
        ),
        lambda: flights_table.upsert(staged_df),
        lambda: quarantine_unmatched_flights(
            warehouse,
            advance_to_run_interval_end(staged_df),
            filter_rejected(route_flights(staged_df)),
            scheduled_partitions,
        ),
    )
    if not affected_days:
        return
    flight_numbers_df, partitions = broadcast_if_small(
        flight_numbers_df
    ), warehouse.grain.holding(affected_days)
    same_number = col("carrier_flight_num") == col("_number")
    # Read adjacent days too, as the time zone shift can move flights across a day boundary.
    candidates_df = flights_table.read(
        warehouse.grain.holding(PeriodGranularity.DAY.widened(affected_days))
    )
    routed_df = route_flights(
        candidates_df.join(flight_numbers_df, same_number, "left_semi")
    )

    def rebuild_fact(fact: FactSpec) -> None:
        table = warehouse[fact.table]
        derived_df = materialize(fact.rows(routed_df))
        in_affected_days = PeriodGranularity.DAY.period(col(fact.time_column)).isin(
            affected_days
        )
        latest_df = latest_in_bulk(
            derived_df, fact.table.key, fact.table.version
        ).where(in_affected_days)
        snapshot = table.snapshot()
        is_affected = same_number & in_affected_days
        if is_large_input(derived_df):
            unaffected_df = snapshot.read(partitions).join(
                flight_numbers_df, is_affected, "left_anti"
            )
            table.rewrite_periods(partitions, latest_df.unionByName(unaffected_df))
        else:
            table.exchange(
                snapshot.located(partitions).join(
                    flight_numbers_df, is_affected, "left_semi"
                ),
                latest_df,
            )

    run_concurrently(warehouse.spark, *[partial(rebuild_fact, fact) for fact in FACTS])


def _get_affected_partitions(
    raw: DataFrame, grain: PeriodGranularity
) -> tuple[set[str], set[str]]:
    """Return the flights' scheduled departure partitions and the fact days they can affect.

    No time zone shifts a flight by more than a day.
    """
    scheduled_date = col("due")
    dates_df = raw.select(scheduled_time().cast("date").alias("due")).distinct()
    days = (
        dates_df.select(
            PeriodGranularity.DAY.period(scheduled_date), scheduled_date.isNotNull()
        )
        .distinct()
        .collect()
    )
    affected_days = PeriodGranularity.DAY.widened(
        day for day, has_date in days if has_date
    )
    return grain.holding(day for day, _ in days), affected_days


def _validate_flight_lines(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    parsed_df = materialize(clear_valid_line_text(parse_flights(lines)))
    warehouse[catalog.REJECTED_FLIGHT_LINES].upsert(filter_rejected(parsed_df))
    return parsed_df


def _validate_weather_lines(
    warehouse: Warehouse, lines: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the parsed lines and the valid readings not superseded by a later line.

    Deliveries can arrive out of order, so each reading's source line is persisted.
    """
    parsed_df = materialize(clear_valid_line_text(parse_readings(lines)))
    delivered_table = warehouse[stream_catalog.DELIVERED_READINGS]
    affected_partitions, _ = run_concurrently(
        warehouse.spark,
        lambda: delivered_table.upsert(filter_valid(parsed_df)),
        lambda: warehouse[catalog.REJECTED_WEATHER_LINES].upsert(
            filter_rejected(parsed_df)
        ),
    )
    join_keys = [*READING_KEY, *delivered_table.spec.version]
    latest_df = filter_valid(parsed_df).join(
        disable_broadcast(delivered_table.read(affected_partitions)),
        join_keys,
        "left_semi",
    )
    return parsed_df, materialize(latest_df.select(*RAW_WEATHER))
