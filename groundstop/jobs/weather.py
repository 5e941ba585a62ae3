"""Jobs that clean and load weather files, stage the readings and maintain the history table."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from groundstop.functions.clock import (
    RUN_MINUTES,
    Interval,
    interval_end,
    minutes_interval,
)
from groundstop.jobs.airports import read_airport_dimension
from groundstop.jobs.deliveries import read_delivered_lines, load_new_files
from groundstop.jobs.hand_over import IncrementalHandoff
from groundstop.jobs.history import check_one_open_row, diff_history, merge_into_history
from groundstop.operators.keys import latest_per_key
from groundstop.operators.vetting import (
    filter_valid,
    filter_rejected,
    clear_valid_line_text,
)
from groundstop.plans import weather
from groundstop.plans.stamps import advance_to_run_interval_end, with_processed_time
from groundstop.session import run_concurrently
from groundstop.sources import weather_files
from groundstop.sources.landing import WEATHER, require_lines
from groundstop.storage import catalog
from groundstop.storage.scratch import materialize
from groundstop.storage.warehouse import Warehouse


def clean_files(
    warehouse: Warehouse, landing: str, loaded_at: datetime, stations: str = ""
) -> DataFrame:
    """Write six-field copies of the weather files for bulk loading and return the cleaned lines.

    ``stations`` is a whitespace-separated list of ICAO codes; by default all files are processed.
    """
    cleaned = weather_files.clean_lines(_station_lines(warehouse, landing, stations))
    rejected = with_processed_time(filter_rejected(cleaned), loaded_at)
    run_concurrently(
        warehouse.spark,
        lambda: _write_cleaned(warehouse, cleaned),
        lambda: warehouse[catalog.REJECTED_WEATHER_LINES].upsert(rejected),
    )
    return filter_valid(cleaned).select(
        "delivery_id", "icao_code", "line_no", "clean_text"
    )


def quarantine_lines(
    warehouse: Warehouse, landing: str, loaded_at: datetime, stations: str = ""
) -> None:
    """Quarantine invalid and duplicate lines of the weather files without loading any readings."""
    parsed = weather_files.parse_readings(_station_lines(warehouse, landing, stations))
    lines = with_processed_time(
        filter_rejected(weather_files.reject_duplicates(parsed)), loaded_at
    )
    warehouse[catalog.REJECTED_WEATHER_LINES].upsert(lines)


def load_raw_weather(
    warehouse: Warehouse, landing: str, loaded_at: datetime, stations: str = ""
) -> None:
    """Overwrite ``ods.weather`` with the files' readings, deduplicated by station and time.

    Also writes cleaned copies of the files and quarantines invalid and duplicate lines.
    """
    _replace_raw_weather(
        warehouse, _station_lines(warehouse, landing, stations), loaded_at
    )


def stage_weather(warehouse: Warehouse, end: datetime) -> None:
    """Upsert all of ``ods.weather`` into ``stg.weather``, timestamped with the interval end.

    Unchanged readings also get the new timestamp, so the next history load sees each station's
    full delivery.
    """
    _stage(warehouse, warehouse[catalog.ODS_WEATHER].read(), end)


def stage_readings(warehouse: Warehouse, raw: DataFrame) -> None:
    """Upsert raw readings into staging and mark them as pending for the history load.

    Each reading is timestamped from its load time, as its own five-minute run would have done,
    so a late-arriving reading never overwrites a newer version.
    """
    staged = weather.prepare_staged_readings_by_load(raw)
    _, (min_dttm, max_dttm) = run_concurrently(
        warehouse.spark,
        lambda: warehouse[catalog.STG_WEATHER].upsert(staged),
        staged.agg(F.min("processed_dttm"), F.max("processed_dttm")).first,
    )
    if min_dttm is not None:
        staging_to_history(warehouse).offer(min_dttm, max_dttm)


def staging_to_history(warehouse: Warehouse) -> IncrementalHandoff:
    """Return the handoff that tracks staged readings pending for the history table."""
    return IncrementalHandoff(
        warehouse[catalog.STG_WEATHER], [warehouse[catalog.DDS_WEATHER]]
    )


def load_history(warehouse: Warehouse, interval: Interval) -> None:
    """Build history rows from the readings staged within the interval and upsert them.

    Each row is valid until the next reading in the same batch; other stored rows are unchanged.
    This is only correct if every batch has a station's full history. Otherwise use
    ``update_history``.
    """
    readings = _read_staged_batch(warehouse, interval)
    airports = read_airport_dimension(warehouse)
    history = weather.build_history_from_staged(readings, airports, warehouse.shift)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse[catalog.DDS_WEATHER].upsert(history, is_keyed=True),
        lambda: _quarantine_readings(warehouse, readings, airports),
    )


def update_history(warehouse: Warehouse, interval: Interval) -> set[str]:
    """Merge the readings staged within the interval into the history without gaps or overlaps.

    Returns the history periods that may have changed.
    """
    with staging_to_history(warehouse).taking(interval):
        readings = _read_staged_batch(warehouse, interval)
        airports = read_airport_dimension(warehouse)
        entries = weather.build_history_entries(readings, airports, warehouse.shift)
        affected_periods, _ = run_concurrently(
            warehouse.spark,
            lambda: merge_into_history(
                warehouse[catalog.DDS_WEATHER], entries, are_current=True
            ),
            lambda: _quarantine_readings(warehouse, readings, airports),
        )
    return affected_periods


def load_history_by_batch(warehouse: Warehouse, interval: Interval) -> None:
    """Emulate ``load_history`` with each run limited to the raw readings of its five minutes.

    All runs in the interval are backfilled in one pass. Their validity intervals may overlap.
    """
    raw = weather.clean_readings(
        warehouse[catalog.ODS_WEATHER].read().where(interval.holds())
    )
    airports = read_airport_dimension(warehouse)
    run_end = interval_end(col("processed_dttm")) + minutes_interval(RUN_MINUTES)
    entries = weather.build_history_entries(raw, airports, warehouse.shift).withColumn(
        "run", run_end
    )
    latest = latest_per_key(
        entries, [*catalog.DDS_WEATHER.key, "run"], weather.HISTORY_ORDER
    )
    history = weather.close_intervals(latest, per=["run"])
    rows = history.withColumn("processed_dttm", col("run"))
    unmatched = weather.find_readings_without_airport(raw, airports)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse[catalog.DDS_WEATHER].upsert(rows),
        lambda: warehouse[catalog.REJECTED_READINGS].upsert(unmatched),
    )


def repair_history(
    warehouse: Warehouse, raw: DataFrame, repaired_at: datetime
) -> DataFrame:
    """Stage and merge late-arriving readings into the history, validate it and return the diff.

    ``ods.weather`` is not modified. Readings that cannot be merged are quarantined.
    """
    table = warehouse[catalog.DDS_WEATHER]
    staging_run = Interval.around(repaired_at)
    before = table.snapshot()
    _stage(warehouse, raw, staging_run.end)
    affected_periods = update_history(warehouse, staging_run.following())
    check_one_open_row(table.read())
    return diff_history(before.read(affected_periods), table.read(affected_periods))


def files_to_history(
    warehouse: Warehouse, landing: str, loaded_at: datetime, stations: str = ""
) -> datetime:
    """Load delivered weather files into the history and return the rows' processed timestamp."""
    return _lines_to_history(
        warehouse, loaded_at, _station_lines(warehouse, landing, stations)
    )


def new_files_to_history(
    warehouse: Warehouse, landing: str, loaded_at: datetime
) -> None:
    """Incrementally load the weather files that are new or changed since this job last ran."""
    load = partial(_lines_to_history, warehouse, loaded_at)
    load_new_files(
        warehouse, landing, WEATHER, weather_files.station_file_pattern(), load
    )


def _lines_to_history(
    warehouse: Warehouse, loaded_at: datetime, lines: DataFrame
) -> datetime:
    staging_run = Interval.around(loaded_at)
    _replace_raw_weather(warehouse, lines, loaded_at)
    stage_weather(warehouse, staging_run.end)
    update_history(warehouse, staging_run.following())
    return staging_run.following().end


def _station_lines(warehouse: Warehouse, landing: str, stations: str) -> DataFrame:
    lines = read_delivered_lines(
        warehouse, landing, WEATHER, weather_files.station_file_pattern(stations)
    )
    if stations.strip():
        require_lines(lines, f"weather file for {stations}")
    return lines


def _replace_raw_weather(
    warehouse: Warehouse, lines: DataFrame, loaded_at: datetime
) -> None:
    """Parse and deduplicate once, then write the ODS table, the quarantine and cleaned copies."""
    ranked = weather_files.reject_duplicates(weather_files.parse_lines(lines))
    validated = materialize(clear_valid_line_text(ranked))
    data_lines = with_processed_time(
        validated.where(weather_files.is_data_line()), loaded_at
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse[catalog.ODS_WEATHER].replace(
            filter_valid(data_lines), is_keyed=True
        ),
        lambda: warehouse[catalog.REJECTED_WEATHER_LINES].upsert(
            filter_rejected(data_lines)
        ),
        lambda: _write_cleaned(warehouse, validated),
    )


def _write_cleaned(warehouse: Warehouse, cleaned: DataFrame) -> None:
    warehouse.cleaned_weather.write(
        cleaned.where("clean_text IS NOT NULL"), "clean_text"
    )


def _stage(warehouse: Warehouse, raw: DataFrame, end: datetime) -> None:
    table = warehouse[catalog.STG_WEATHER]
    table.check_key(table.upsert(weather.prepare_staged_readings(raw, end)))
    staging_to_history(warehouse).offer(end, end)


def _read_staged_batch(warehouse: Warehouse, interval: Interval) -> DataFrame:
    return advance_to_run_interval_end(
        warehouse[catalog.STG_WEATHER].read().where(interval.holds())
    )


def _quarantine_readings(
    warehouse: Warehouse, readings: DataFrame, airports: DataFrame
) -> None:
    rejected = weather.find_rejected_readings(readings, airports, warehouse.shift)
    warehouse[catalog.REJECTED_READINGS].upsert(rejected)
