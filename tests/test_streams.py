"""Test streams with late-arriving data, corrections, restarts and partially failed micro-batches."""

from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from groundstop.schemas import RAW_FLIGHTS, RAW_WEATHER
from groundstop.storage import catalog, stream_catalog
from groundstop.storage.table import Table
from groundstop.streaming import both_feeds, flights, weather
from tests.made_up import (
    APRIL_FILE,
    cancellation,
    deliver,
    flight,
    flight_file,
    load,
    reading,
    weather_file,
)
from tests.support import create_arrow_table, at, collect_sorted

FLIGHT_NUM_COL = "carrier_flight_num"
EARLY = "2025-05-01T10:00"
LATE = "2025-05-02T10:00"
LATEST = "2025-05-03T10:00"


class Inbox:
    """A streaming source folder that receives raw rows as Parquet files."""

    def __init__(self, folder, columns):
        folder.mkdir()
        self.path = str(folder)
        self._columns = columns
        self._numbers = count()

    def receive(self, rows):
        file_path = f"{self.path}/{next(self._numbers)}.parquet"
        pq.write_table(create_arrow_table(rows, self._columns), file_path)


@pytest.fixture
def reports(tmp_path):
    return Inbox(tmp_path / "reports", RAW_FLIGHTS)


@pytest.fixture
def readings(tmp_path):
    return Inbox(tmp_path / "readings", RAW_WEATHER)


def test_late_arriving_report_does_not_overwrite_newer_version(warehouse, reports):
    for rows in (
        load(LATE, flight(1)),
        load(EARLY, cancellation(1), flight(2, flight_dt=None)),
    ):
        reports.receive(rows)
        flights.keep_staging(warehouse, reports.path).awaitTermination()
    assert collect_sorted(
        warehouse[catalog.STG_FLIGHTS].read(), FLIGHT_NUM_COL, "cancelled_flg"
    ) == [("1", 0)]
    assert collect_sorted(
        warehouse[catalog.REJECTED_RAW_FLIGHTS].read(), FLIGHT_NUM_COL
    ) == [("2",)]


def test_running_stream_processes_new_rows(warehouse, reports):
    reports.receive(load(EARLY, flight(1)))
    query = flights.keep_staging(warehouse, reports.path, every="100 milliseconds")
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert warehouse[catalog.STG_FLIGHTS].read().count() == 1


def test_restarted_stream_reads_only_new_files(warehouse, landing):
    def deliver_and_stage(delivery_id, *lines):
        deliver(
            landing,
            {
                f"{delivery_id}/{APRIL_FILE}": flight_file(*lines),
                "1/notes.txt": ["a", "b"],
            },
        )
        flights.stage_arriving_files(warehouse, landing).awaitTermination()

    deliver_and_stage(2, flight(1), "cut,off")
    deliver_and_stage(1, cancellation(1), flight(2))
    staged = collect_sorted(
        warehouse[catalog.STG_FLIGHTS].read(), FLIGHT_NUM_COL, "delivery_id"
    )
    assert staged == [("1", 2), ("2", 1)]
    rejected = collect_sorted(
        warehouse[catalog.REJECTED_FLIGHT_LINES].read(), "delivery_id", "line_no"
    )
    assert rejected == [(2, 3)]


def test_correction_moves_flight_between_fact_tables_and_releases_key(
    with_airports, reports
):
    def ingest_and_read_facts(rows):
        reports.receive(rows)
        flights.keep_facts(with_airports, reports.path).awaitTermination()
        fact_specs = (catalog.DDS_COMPLETED, catalog.DDS_CANCELLED)
        return [
            collect_sorted(with_airports[spec].read(), "carrier_code")
            for spec in fact_specs
        ]

    # The time zone shift moves this departure into the previous month.
    schedule = {"day": "04/01/2025", "clock": "0100"}
    same_key_rows = [
        cancellation(1, carrier_code="YY", **schedule),
        cancellation(1, **schedule),
    ]
    assert ingest_and_read_facts(load(EARLY, *same_key_rows)) == [[], [("ZZ",)]]
    assert ingest_and_read_facts(load(LATE, flight(1, **schedule))) == [
        [("ZZ",)],
        [("YY",)],
    ]
    assert ingest_and_read_facts(
        load(LATEST, flight(1, origin_code="NOT", **schedule))
    ) == [[], [("YY",)]]
    rejected = collect_sorted(
        with_airports[catalog.REJECTED_STAGED_FLIGHTS].read(), "problem"
    )
    assert rejected == [("no_airport",)]


@pytest.mark.parametrize("day", [15, 30])
def test_month_rebuild_keeps_flights_moved_in_by_time_zone_shift(
    with_airports, reports, day
):
    for report in (flight(1, "04/01/2025", "0100"), flight(2, f"03/{day}/2025")):
        reports.receive(load(EARLY, report))
        flights.keep_facts(with_airports, reports.path).awaitTermination()
    assert collect_sorted(
        with_airports[catalog.DDS_COMPLETED].read(), FLIGHT_NUM_COL, "flight_dttm_local"
    ) == [
        ("1", at("2025-03-31T17:00")),
        ("2", at(f"2025-03-{day}T02:00")),
    ]


def test_partially_failed_batch_is_counted_exactly_once(
    warehouse, reports, monkeypatch
):
    def read_counts():
        daily_df = warehouse[stream_catalog.DAILY_CANCELLATIONS].read()
        return collect_sorted(daily_df, "origin_code", "departure_cnt", "weather_cnt")

    def raise_connection_error(*_):
        raise ConnectionError("the application was lost")

    reports.receive(
        load(EARLY, cancellation(1), cancellation(2), flight(3, origin_code="BBB"))
    )
    flights.keep_daily_counts(warehouse, reports.path).awaitTermination()
    reports.receive(
        load(LATE, flight(1), cancellation(2), flight(3, cancelled_flg=None))
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Table, "replace_periods", raise_connection_error)
        flights.keep_daily_counts(warehouse, reports.path).awaitTermination()
    assert read_counts() == [("AAA", 2, 2), ("BBB", 1, 0)]

    flights.keep_daily_counts(warehouse, reports.path).awaitTermination()
    assert read_counts() == [("AAA", 2, 1)]


def test_late_reading_splits_validity_interval(with_airports, readings):
    times = ["2025-01-31T23:00", "2025-02-10T00:00", "2025-04-01T00:00"]
    first, late, last = map(reading, times)
    for rows in ([first, last], [late, reading(EARLY, station="?")]):
        readings.receive(rows)
        weather.keep_history(with_airports, readings.path).awaitTermination()
    history = collect_sorted(
        with_airports[catalog.DDS_WEATHER].read(), "valid_from_dttm", "valid_to_dttm"
    )
    start_times = list(map(at, times))
    assert history == list(
        zip(start_times, [*start_times[1:], catalog.OPEN_END], strict=True)
    )
    assert collect_sorted(
        with_airports[catalog.REJECTED_READINGS].read(), "icao_code"
    ) == [("?",)]


def test_older_weather_delivery_only_backfills_missing_readings(with_airports, landing):
    deliveries = {
        2: [reading(LATE, 2), "short"],
        1: [reading(LATE, 1), reading(EARLY, 1)],
    }
    for delivery_id, lines in deliveries.items():
        deliver(landing, {f"{delivery_id}/JBBB_weather.csv": weather_file(*lines)})
        weather.load_arriving_files(with_airports, landing).awaitTermination()
    history = collect_sorted(
        with_airports[catalog.DDS_WEATHER].read(), "valid_to_dttm", "w_speed"
    )
    assert history == [(at(LATE), 1.0), (catalog.OPEN_END, 2.0)]
    assert with_airports[catalog.REJECTED_WEATHER_LINES].read().count() == 1


def test_retracted_precipitation_reverts_last_precip_time(warehouse, readings):
    def ingest_and_read_conditions(*rows):
        readings.receive(rows)
        weather.keep_station_board(warehouse, readings.path).awaitTermination()
        conditions_df = warehouse[stream_catalog.STATION_CONDITIONS].read()
        return collect_sorted(conditions_df, "local_time", "last_precip_time")

    january = "2025-01-05T00:00"
    march = "2025-03-05T00:00"
    assert ingest_and_read_conditions(reading(march, w_phenomena="Rain")) == [
        (at(march), at(march))
    ]
    assert ingest_and_read_conditions(reading(january, w_phenomena="Snow")) == [
        (at(march), at(march))
    ]
    assert ingest_and_read_conditions(reading(march, loaded=LATEST)) == [
        (at(march), at(january))
    ]


def test_weather_join_is_updated_when_either_side_arrives_late(
    with_airports, reports, readings
):
    def ingest_and_read_wind_speeds(inbox, rows):
        inbox.receive(rows)
        query = both_feeds.keep_weather_matches(
            with_airports, reports.path, readings.path
        )
        query.awaitTermination()
        return collect_sorted(
            with_airports[stream_catalog.WEATHER_MATCHES].read(), "w_speed"
        )

    assert ingest_and_read_wind_speeds(reports, load(EARLY, cancellation(1))) == [
        (None,)
    ]
    assert ingest_and_read_wind_speeds(
        readings, [reading("2025-01-01T00:00", 3.0, "JAAA")]
    ) == [(3.0,)]
    assert ingest_and_read_wind_speeds(
        readings, [reading("2025-04-10T10:00", 9.0, "JAAA")]
    ) == [(9.0,)]
    assert ingest_and_read_wind_speeds(reports, load(LATE, cancellation(1, "A"))) == []


def test_load_monitor_accumulates_interval_counts_after_restart(
    warehouse, reports, readings
):
    readings.receive([reading("2025-03-01T00:00", loaded=EARLY)])
    for report in (flight(1), flight(1, clock="2400")):
        reports.receive(load(EARLY, report))
        both_feeds.keep_load_monitor(
            warehouse, reports.path, readings.path
        ).awaitTermination()
    monitor_df = warehouse[stream_catalog.LOAD_MONITOR].read()
    metrics = collect_sorted(monitor_df, "feed", "row_cnt", "untimed_cnt", "late_cnt")
    assert metrics == [("flights", 2, 1, 0), ("weather", 1, 0, 1)]


def test_end_to_end_stream_loads_marts_and_cleans_up_scratch(with_airports, tmp_path):
    folders = [
        deliver(tmp_path / feed, {"notes.txt": []}) for feed in ("flights", "weather")
    ]
    checkpoint_dir = Path(with_airports.spark.conf.get("spark.checkpoint.dir"))
    scratch_before = set(checkpoint_dir.iterdir())

    def ingest_and_read_mart(files):
        deliver(tmp_path, files)
        both_feeds.keep_warehouse(with_airports, *folders).awaitTermination()
        return collect_sorted(
            with_airports[catalog.DM_CANCELLED_DUE_WEATHER].read(),
            FLIGHT_NUM_COL,
            "w_speed",
        )

    storm_file = weather_file(reading("2025-04-10T09:00", 17.0))
    assert ingest_and_read_mart(
        {f"flights/1/{APRIL_FILE}": flight_file(cancellation(1))}
    ) == [("1", None)]
    assert ingest_and_read_mart({"weather/1/JAAA_weather.csv": storm_file}) == [
        ("1", 17.0)
    ]
    assert (
        ingest_and_read_mart({f"flights/2/{APRIL_FILE}": flight_file(flight(1))}) == []
    )
    for spec in (catalog.STG_FLIGHTS, catalog.STG_WEATHER, catalog.DDS_COMPLETED):
        assert with_airports[spec].read().count() == 1
    assert set(checkpoint_dir.iterdir()) == scratch_before
