"""Streaming jobs that load flight reports into staging, fact and daily count tables."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from groundstop.jobs.arrivals import rebuild_facts, stage_flight_lines
from groundstop.jobs.flights import stage_reports
from groundstop.plans.flights import departures, get_flight_versions
from groundstop.reports.cancellations import compute_daily_counts
from groundstop.schemas import RAW_FLIGHTS
from groundstop.sources.flight_files import monthly_file_pattern
from groundstop.sources.landing import FLIGHTS
from groundstop.storage import stream_catalog
from groundstop.storage.warehouse import Warehouse
from groundstop.streaming.run import (
    number_batch_lines,
    start,
    read_text_stream,
    read_parquet_stream,
)


def keep_staging(
    warehouse: Warehouse, inbox: str, every: str | None = None
) -> StreamingQuery:
    """Stream raw flight rows from ``inbox`` into ``stg.flights``."""
    raw_flights = read_parquet_stream(warehouse.spark, inbox, RAW_FLIGHTS)
    return start(warehouse, "flight_staging", raw_flights, stage_reports, every)


def stage_arriving_files(
    warehouse: Warehouse, folder: str, every: str | None = None
) -> StreamingQuery:
    """Stage each monthly CSV file once, as it arrives in the ``flights`` landing folder."""
    lines = read_text_stream(warehouse, "flight_files", folder, monthly_file_pattern())
    return start(warehouse, "flight_files", lines, _stage_lines, every)


def keep_facts(
    warehouse: Warehouse, inbox: str, every: str | None = None
) -> StreamingQuery:
    """Maintain both fact tables, moving a flight between them when its status is corrected."""
    raw_flights = read_parquet_stream(
        warehouse.spark, inbox, stream_catalog.RAW_FACT_INPUT_FIELDS
    )
    return start(warehouse, "flight_facts", raw_flights, rebuild_facts, every)


def keep_daily_counts(
    warehouse: Warehouse, inbox: str, every: str | None = None
) -> StreamingQuery:
    """Maintain daily cancellation counts per airport, recomputing them after corrections."""
    raw_flights = read_parquet_stream(
        warehouse.spark, inbox, stream_catalog.RAW_STATUS_FIELDS
    )
    return start(
        warehouse,
        "daily_cancellations",
        raw_flights,
        _update_daily_cancellations,
        every,
    )


def _stage_lines(warehouse: Warehouse, scanned: DataFrame) -> None:
    stage_flight_lines(warehouse, number_batch_lines(warehouse, scanned, FLIGHTS))


def _update_daily_cancellations(warehouse: Warehouse, raw: DataFrame) -> None:
    flights_table = warehouse[stream_catalog.COUNTED_FLIGHTS]
    if affected_periods := flights_table.upsert(get_flight_versions(raw)):
        counts = compute_daily_counts(departures(flights_table.read(affected_periods)))
        warehouse[stream_catalog.DAILY_CANCELLATIONS].replace_periods(
            affected_periods, counts
        )
