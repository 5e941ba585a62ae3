"""Small streaming micro-batches have low write amplification under the default settings."""

from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from groundstop.schemas import RAW_FLIGHTS, RAW_WEATHER
from groundstop.storage import catalog
from groundstop.storage.warehouse import Warehouse
from groundstop.streaming import flights, weather
from tests.made_up import cancellation, flight, load, reading
from tests.support import create_arrow_table

HOURS = [datetime(2025, 3, 1) + timedelta(hours=hour) for hour in range(30 * 24 - 1)]


@pytest.fixture(params=[False, True], ids=["small", "large"])
def is_large(request, monkeypatch):
    if request.param:
        monkeypatch.setattr("groundstop.storage.table.SMALL_TABLE_BYTES", 0)
        monkeypatch.setattr("groundstop.jobs.history.SMALL_TABLE_BYTES", 0)
    return request.param


@pytest.fixture
def rows_written(spark, with_airports, tmp_path):
    """Return a function that runs one micro-batch and counts the rows written to each table."""
    warehouse = Warehouse(spark, str(tmp_path / "default"))
    input_dir = tmp_path / "inbox"
    warehouse[catalog.DDS_AIRPORT].replace(with_airports[catalog.DDS_AIRPORT].read())
    root = Path(warehouse.root.path)
    input_dir.mkdir()

    def run_batch(start_stream, rows, schema):
        existing_files = set(root.rglob("*.parquet"))
        row_counts = Counter()
        pq.write_table(
            create_arrow_table(rows, schema),
            input_dir / f"{len([*input_dir.iterdir()])}.parquet",
        )
        start_stream(warehouse, str(input_dir)).awaitTermination()
        for file in set(root.rglob("*.parquet")) - existing_files:
            row_counts[file.relative_to(root).parts[1]] += pq.read_metadata(
                file
            ).num_rows
        return dict(row_counts)

    return run_batch


def test_single_reading_appends_or_rewrites_one_daily_partition(rows_written, is_large):
    def ingest_and_count(*rows):
        return rows_written(weather.keep_history, rows, RAW_WEATHER).get("weather", 0)

    assert ingest_and_count(*[reading(hour.isoformat()) for hour in HOURS]) == 2 * len(
        HOURS
    )
    # The reading is inserted into both staging and history, and the open history row is closed.
    assert ingest_and_count(reading("2025-03-30T23:00")) == (3 if is_large else 2 * 24)
    assert (
        ingest_and_count(reading("2025-03-10T12:00", 9.0, loaded="2025-05-02T00:00"))
        == 2 * 24
    )


def test_single_flight_appends_or_rewrites_one_daily_partition(rows_written, is_large):
    def ingest_and_count(processed_at, *records):
        return rows_written(
            flights.keep_facts, load(processed_at, *records), RAW_FLIGHTS
        )

    ingest_and_count(
        "2025-05-01T10:00", *[flight(hour.hour, f"{hour:%m/%d/%Y}") for hour in HOURS]
    )
    insert_counts = ingest_and_count("2025-05-02T10:00", flight(99, "03/20/2025"))
    assert insert_counts == {
        "fact_flights": 1 if is_large else 25,
        "completed_flights": 1,
    }
    update_counts = ingest_and_count(
        "2025-05-03T10:00", cancellation(7, day="03/10/2025")
    )
    assert update_counts == {
        "fact_flights": 24,
        "completed_flights": 23,
        "cancelled_flights": 1,
    }
