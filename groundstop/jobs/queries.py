"""Batch jobs exposed as functions of a data directory.

Each function creates a temporary warehouse, runs the job against it and returns the resulting table
or report, so a load can be previewed without modifying a real warehouse. ``data_dir`` contains the
raw tables and also serves as the landing directory.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from groundstop.functions.clock import RUN_LENGTH, Interval, timestamp_lit, utc_now
from groundstop.jobs import (
    airports,
    catch_up,
    flights,
    full_run,
    ledger,
    marts,
    repairs,
    rollback,
    upkeep,
    weather,
)
from groundstop.jobs.trial import create_partial_landing, create_temp_warehouse
from groundstop.plans.dataset import Dataset, open_dataset
from groundstop.plans.facts import CANCELLED, COMPLETED, FactSpec, union_facts
from groundstop.plans.weather import format_history_for_export
from groundstop.schemas import (
    AIRPORT_FIELDS,
    FILE_KEY,
    FLIGHT_FIELDS,
    FLIGHT_LINEAGE,
    READING_FIELDS,
)
from groundstop.sources.tables import table_path
from groundstop.storage.catalog import (
    DDS_AIRPORT,
    DDS_CANCELLED,
    DDS_COMPLETED,
    DDS_WEATHER,
    DM_AIRPORT_DASHBOARD,
    DM_CANCELLED_BASE,
    DM_CANCELLED_DUE_WEATHER,
    ODS_AIRPORT,
    ODS_FLIGHTS,
    ODS_WEATHER,
    REJECTED_READINGS,
    REJECTED_STAGED_FLIGHTS,
    REJECTED_WEATHER_LINES,
    STG_FLIGHT_BATCHES,
    STG_FLIGHTS,
    STG_WEATHER,
)
from groundstop.storage.retention import MANUAL_CLEANUP
from groundstop.storage.warehouse import Warehouse

ALL_TIME = Interval()


def load_airports_to_ods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the airport list and return the raw airport table, one row per well-formed line."""
    warehouse = Warehouse.temporary(spark)
    airports.load_raw_airports(warehouse, data_dir, utc_now())
    return (
        warehouse[ODS_AIRPORT]
        .read()
        .select(col("row_id").alias("line_no"), *AIRPORT_FIELDS)
    )


def load_airports_to_dds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the airport dimension from the raw table, with one row per ICAO code."""
    warehouse = create_temp_warehouse(spark, data_dir, ODS_AIRPORT)
    airports.rebuild_dimension(warehouse, utc_now())
    return warehouse[DDS_AIRPORT].read().drop("is_usable", "processed_dttm")


def load_flights_to_ods(
    spark: SparkSession, data_dir: str, year_month: str = "2025-04"
) -> DataFrame:
    """Load one month's files from all deliveries and return the raw flight table."""
    warehouse = Warehouse.temporary(spark)
    flights.load_raw_flights(warehouse, data_dir, utc_now(), year_month)
    return (
        warehouse[ODS_FLIGHTS].read().select("delivery_id", "line_no", *FLIGHT_FIELDS)
    )


def flight_files_strict_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight file's load status, rejecting the whole file if any line is malformed."""
    return flights.load_whole_files(Warehouse.temporary(spark), data_dir, utc_now())


def load_flights_to_stg(
    spark: SparkSession, data_dir: str, interval: Interval = ALL_TIME
) -> DataFrame:
    """Run the five-minute staging batches and return the latest version of each flight."""
    warehouse = create_temp_warehouse(spark, data_dir, ODS_FLIGHTS)
    flights.stage_flights(warehouse, interval)
    return warehouse[STG_FLIGHTS].read().drop(*FLIGHT_LINEAGE)


def flights_interval_batch(
    spark: SparkSession,
    data_dir: str,
    interval: Interval = Interval.around(datetime(2025, 3, 11, 14, 20)),
) -> DataFrame:
    """Return the rows inserted and updated by one staging run, after all earlier runs."""
    prior_interval = Interval(end=interval.start)
    warehouse = create_temp_warehouse(
        spark, data_dir, ODS_FLIGHTS, STG_FLIGHTS, loads=prior_interval
    )
    return flights.stage_and_list_changes(warehouse, interval)


def flights_backfill_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all delivered months in one run and return the staging table with row lineage."""
    warehouse = Warehouse.temporary(spark)
    flights.files_to_staging(warehouse, data_dir, utc_now())
    staged = warehouse[STG_FLIGHTS].read()
    return staged.select(*FLIGHT_FIELDS, "year_month", "delivery_id", "line_no")


def flights_month_restatement(
    spark: SparkSession, data_dir: str, year_month: str = "2025-03"
) -> DataFrame:
    """Return the flights that a restated month adds, changes or omits compared with staging."""
    warehouse = create_temp_warehouse(spark, data_dir, STG_FLIGHTS)
    return flights.restate_month(warehouse, data_dir, utc_now(), year_month)


def load_completed_flights(
    spark: SparkSession, data_dir: str, interval: Interval = ALL_TIME
) -> DataFrame:
    """Load the completed flights fact table, with shifted time, total delay and delay labels."""
    return _loaded_fact(spark, data_dir, COMPLETED, interval)


def load_cancelled_flights(
    spark: SparkSession, data_dir: str, interval: Interval = ALL_TIME
) -> DataFrame:
    """Load the cancelled flights fact table, with shifted scheduled time and cancellation code."""
    return _loaded_fact(spark, data_dir, CANCELLED, interval)


def flight_files_to_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all flight files through the raw and staging layers and union both fact tables."""
    warehouse = create_temp_warehouse(spark, data_dir, DDS_AIRPORT)
    flights.files_to_facts(warehouse, data_dir, utc_now())
    return union_facts(warehouse[DDS_COMPLETED].read(), warehouse[DDS_CANCELLED].read())


def warehouse_resume_after_stop(
    spark: SparkSession,
    data_dir: str,
    stopped_at: datetime = datetime(2025, 2, 11, 8, 35),
) -> DataFrame:
    """Return flight table row counts after resuming a load interrupted between layers.

    The first run stages the interval ending at ``stopped_at`` but does not load it into the fact
    tables. The second run resumes using only the state in the warehouse directory.
    """
    interrupted = create_temp_warehouse(spark, data_dir, ODS_FLIGHTS, DDS_AIRPORT)
    catch_up.catch_up_staging(interrupted, stopped_at)
    catch_up.catch_up_facts(interrupted, stopped_at)

    resumed = Warehouse(spark, interrupted.root.path)
    catch_up.catch_up(resumed, until=ALL_TIME.end)
    return catch_up.count_flight_rows(resumed)


def flights_load_rollback(
    spark: SparkSession,
    data_dir: str,
    interval: Interval = Interval.around(datetime(2025, 3, 11, 14, 20)),
) -> DataFrame:
    """Roll back one load and return the fact rows deleted or restored to an earlier version."""
    tables = (
        DDS_AIRPORT,
        STG_FLIGHTS,
        STG_FLIGHT_BATCHES,
        DDS_COMPLETED,
        DDS_CANCELLED,
    )
    return rollback.roll_back_load(
        create_temp_warehouse(spark, data_dir, *tables), interval
    )


def fact_status_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact rows deleted because a later version changed the flight's status."""
    tables = (DDS_AIRPORT, STG_FLIGHTS, DDS_COMPLETED, DDS_CANCELLED)
    return repairs.reconcile_facts(create_temp_warehouse(spark, data_dir, *tables))


def late_airport_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flights backfilled into the facts once a new airport list resolves their origin."""
    tables = (STG_FLIGHTS, DDS_COMPLETED, DDS_CANCELLED, REJECTED_STAGED_FLIGHTS)
    return repairs.recover_flights(
        create_temp_warehouse(spark, data_dir, *tables), data_dir, utc_now()
    )


def weather_clean_files(
    spark: SparkSession, data_dir: str, stations: str = ""
) -> DataFrame:
    """Return the weather file lines normalized to six fields, without preamble or quotes."""
    return weather.clean_files(
        Warehouse.temporary(spark), data_dir, utc_now(), stations
    )


def weather_line_quarantine(
    spark: SparkSession, data_dir: str, stations: str = ""
) -> DataFrame:
    """Return every rejected weather file line with its rejection reason."""
    warehouse = Warehouse.temporary(spark)
    weather.quarantine_lines(warehouse, data_dir, utc_now(), stations)
    rejected_lines = warehouse[REJECTED_WEATHER_LINES].read()
    return rejected_lines.select(*FILE_KEY, "line_no", "problem", "line_text")


def load_weather_to_ods(
    spark: SparkSession, data_dir: str, stations: str = ""
) -> DataFrame:
    """Load the station files and return the raw weather table, one row per station and time."""
    warehouse = Warehouse.temporary(spark)
    weather.load_raw_weather(warehouse, data_dir, utc_now(), stations)
    return warehouse[ODS_WEATHER].read().select(*READING_FIELDS)


def load_weather_to_stg(
    spark: SparkSession,
    data_dir: str,
    end: datetime = datetime(2025, 5, 1),
    already_staged: Interval = Interval(end=datetime(2025, 2, 1)),
) -> DataFrame:
    """Timestamp and upsert all raw readings into a partially loaded staging table in one run."""
    warehouse = create_temp_warehouse(
        spark, data_dir, ODS_WEATHER, STG_WEATHER, loads=already_staged
    )
    weather.stage_weather(warehouse, end)
    return warehouse[STG_WEATHER].read().drop("loaded_dttm")


def load_weather_to_dds(
    spark: SparkSession,
    data_dir: str,
    interval: Interval = Interval.around(datetime(2025, 5, 1)),
) -> DataFrame:
    """Build each airport's weather history with validity intervals from all readings in one run."""
    warehouse = create_temp_warehouse(
        spark, data_dir, DDS_AIRPORT, STG_WEATHER, staged_at=interval.start
    )
    weather.load_history(warehouse, interval)
    return format_history_for_export(warehouse[DDS_WEATHER].read(), "processed_dttm")


def weather_history_by_batch(
    spark: SparkSession, data_dir: str, interval: Interval = ALL_TIME
) -> DataFrame:
    """Build the weather history from each batch in isolation; validity intervals may overlap."""
    warehouse = create_temp_warehouse(spark, data_dir, DDS_AIRPORT, ODS_WEATHER)
    weather.load_history_by_batch(warehouse, interval)
    return format_history_for_export(warehouse[DDS_WEATHER].read(), "processed_dttm")


def weather_history_late_repair(
    spark: SparkSession, data_dir: str, built_at: datetime = datetime(2025, 3, 15)
) -> DataFrame:
    """Return the history rows inserted, corrected or shortened by late-arriving readings."""
    before_build = Interval(end=built_at)
    after_build = Interval(start=built_at)
    warehouse = create_temp_warehouse(
        spark, data_dir, DDS_AIRPORT, DDS_WEATHER, loads=before_build
    )
    late_readings = Dataset(spark, data_dir).raw_weather.where(after_build.holds())
    return weather.repair_history(warehouse, late_readings, utc_now())


def weather_catch_up(
    spark: SparkSession,
    data_dir: str,
    stopped_at: datetime = datetime(2025, 2, 1, 9, 30),
    late: Interval = Interval(datetime(2024, 12, 1), datetime(2025, 1, 1)),
) -> DataFrame:
    """Return weather table row counts after an interruption between layers and after resuming.

    The first run stages the interval ending at ``stopped_at`` but does not load it into the history.
    The loads in ``late`` arrive only after that. The second run resumes using only the state in the
    warehouse directory.
    """
    interrupted = create_temp_warehouse(spark, data_dir, DDS_AIRPORT)
    on_time_readings = Dataset(spark, data_dir).raw_weather.where(~late.holds())
    interrupted[ODS_WEATHER].replace(on_time_readings, is_keyed=True)
    catch_up.catch_up_weather(interrupted, stopped_at - RUN_LENGTH)
    catch_up.catch_up_readings(interrupted, stopped_at)
    counts_before = catch_up.count_weather_rows(interrupted).select(
        lit("stopped").alias("moment"), "*"
    )
    interrupted[ODS_WEATHER].adopt(table_path(data_dir, "raw_weather"))

    resumed = Warehouse(spark, interrupted.root.path)
    catch_up.catch_up_weather(resumed, ALL_TIME.end)
    return counts_before.union(
        catch_up.count_weather_rows(resumed).select(lit("resumed"), "*")
    )


def weather_files_to_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new weather files into the history and return it, flagging rows from those files."""
    warehouse = create_temp_warehouse(
        spark, data_dir, DDS_AIRPORT, STG_WEATHER, DDS_WEATHER
    )
    processed_at = weather.files_to_history(warehouse, data_dir, utc_now())
    is_from_file = col("processed_dttm") == timestamp_lit(processed_at)
    return format_history_for_export(
        warehouse[DDS_WEATHER].read(), is_from_file.alias("from_file")
    )


def late_station_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return history rows recovered from quarantine once a new airport list adds their station."""
    warehouse = create_temp_warehouse(spark, data_dir, DDS_WEATHER, REJECTED_READINGS)
    airports.file_to_dimension(warehouse, data_dir, utc_now())
    return repairs.recover_readings(warehouse)


def refresh_cancelled_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the base mart of cancelled flights with their reasons and origin airport names."""
    warehouse = create_temp_warehouse(spark, data_dir, DDS_AIRPORT, DDS_CANCELLED)
    marts.refresh_base(warehouse)
    return warehouse[DM_CANCELLED_BASE].read()


def refresh_cancelled_due_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the mart that joins each weather cancellation to the conditions at its origin."""
    warehouse = create_temp_warehouse(
        spark, data_dir, DDS_AIRPORT, DDS_CANCELLED, DDS_WEATHER
    )
    marts.refresh_marts(warehouse)
    return warehouse[DM_CANCELLED_DUE_WEATHER].read()


def cancelled_mart_incremental_refresh(
    spark: SparkSession, data_dir: str, loaded_until: datetime = datetime(2025, 3, 1)
) -> DataFrame:
    """Return the incremental changes to a base mart built from loads before ``loaded_until``."""
    warehouse = create_temp_warehouse(spark, data_dir, DDS_AIRPORT, STG_FLIGHT_BATCHES)
    refreshed_at = loaded_until + RUN_LENGTH
    flights.load_facts(warehouse, Interval(end=refreshed_at), [CANCELLED])
    marts.refresh_base(warehouse)
    flights.load_facts(warehouse, Interval(start=refreshed_at), [CANCELLED])
    return marts.refresh_base_incrementally(warehouse)


def weather_mart_incremental_refresh(
    spark: SparkSession, data_dir: str, built_at: datetime = datetime(2025, 3, 15)
) -> DataFrame:
    """Return weather cancellations whose conditions change with readings loaded since ``built_at``."""
    full_dataset = Dataset(spark, data_dir)
    before_build = Interval(end=built_at)
    after_build = Interval(start=built_at)
    warehouse = create_temp_warehouse(
        spark, data_dir, DDS_AIRPORT, DDS_WEATHER, loads=before_build
    )
    warehouse[DDS_CANCELLED].upsert(CANCELLED.rows(full_dataset.placed_flights))
    marts.refresh_stale_periods(warehouse)
    weather.repair_history(
        warehouse, full_dataset.raw_weather.where(after_build.holds()), utc_now()
    )
    return marts.refresh_and_list_changes(warehouse)


def focus_airport_dashboard(
    spark: SparkSession,
    data_dir: str,
    focus: Sequence[str] = ("QHB", "QNF", "QMV", "QDL"),
) -> DataFrame:
    """Build the dashboard of monthly disruptions and observed weather for the ``focus`` airports."""
    warehouse = Warehouse.temporary(spark)
    marts.refresh_dashboard(warehouse, focus, open_dataset(spark, data_dir))
    return warehouse[DM_AIRPORT_DASHBOARD].read()


def warehouse_full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse in one run from the landing files alone and return the weather mart."""
    warehouse = Warehouse.temporary(spark)
    full_run.build_warehouse(warehouse, data_dir, utc_now())
    return warehouse[DM_CANCELLED_DUE_WEATHER].read()


def warehouse_load_new_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two incremental loads of new files through to the marts and return the delivery ledger.

    The first run sees the middle half of each file's deliveries; the second sees all of them.
    """
    warehouse = Warehouse.temporary(spark)
    for landing in (
        create_partial_landing(spark, data_dir, after=0.25, up_to=0.75),
        data_dir,
    ):
        ledger.load_new_deliveries(warehouse, landing, utc_now())
    return ledger.delivery_ledger(warehouse).drop("staged_cnt")


def warehouse_free_replaced_data(
    spark: SparkSession,
    data_dir: str,
    reloaded_at: datetime = datetime(2025, 3, 1),
    grace: timedelta = timedelta(0),
) -> DataFrame:
    """Load, reload and vacuum, then return current and stored row counts and bytes freed per table."""
    raw_tables = (ODS_AIRPORT, ODS_FLIGHTS, ODS_WEATHER)
    warehouse = create_temp_warehouse(
        spark, data_dir, *raw_tables, free_after=MANUAL_CLEANUP
    )
    for until in (reloaded_at, ALL_TIME.end):
        airports.rebuild_dimension(warehouse, utc_now())
        catch_up.catch_up(warehouse, until)
        marts.refresh_marts(warehouse)
    freed_bytes = upkeep.vacuum_replaced_data(warehouse, grace)

    tables = {
        "load_airports_to_dds": DDS_AIRPORT,
        "load_flights_to_stg": STG_FLIGHTS,
        "load_completed_flights": DDS_COMPLETED,
        "load_cancelled_flights": DDS_CANCELLED,
        "load_weather_to_stg": STG_WEATHER,
        "load_weather_to_dds": DDS_WEATHER,
        "refresh_cancelled_base": DM_CANCELLED_BASE,
        "refresh_cancelled_due_weather": DM_CANCELLED_DUE_WEATHER,
    }
    row_counts = upkeep.count_storage_rows(warehouse, tables).withColumnRenamed(
        "label", "loaded_by"
    )
    size_exprs = [
        when(col("loaded_by") == job, freed_bytes[spec.name])
        for job, spec in tables.items()
    ]
    return row_counts.withColumn("freed_bytes", coalesce(*size_exprs).cast("long"))


def _loaded_fact(
    spark: SparkSession, data_dir: str, fact: FactSpec, interval: Interval
) -> DataFrame:
    warehouse = create_temp_warehouse(spark, data_dir, DDS_AIRPORT, STG_FLIGHT_BATCHES)
    flights.load_facts(warehouse, interval, [fact])
    return warehouse[fact.table].read().drop(*FLIGHT_LINEAGE)
