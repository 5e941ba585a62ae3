"""Tests that no rows are lost between batch jobs, streams and repairs, regardless of run order."""

import os
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from groundstop.errors import InvalidLayoutError
from groundstop.functions.clock import Interval
from groundstop.jobs import catch_up, flights, marts, repairs, weather
from groundstop.reports.queries import departures_with_weather
from groundstop.schemas import RAW_WEATHER
from groundstop.storage import catalog
from groundstop.streaming import flights as flight_streams
from groundstop.streaming import weather as weather_streams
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
from tests.support import at, create_df, collect_sorted

NOW = at("2025-05-01T08:02")
LATER = at("2025-05-01T09:02")
NOON = "2025-03-31T12:00"
NIGHT = "2025-03-31T23:00"
FLIGHT_NUM_COL = "carrier_flight_num"


def overwrite_table(warehouse, spec, rows):
    warehouse[spec].replace(create_df(warehouse.spark, rows, spec.columns))


def read_column(warehouse, spec, column=FLIGHT_NUM_COL):
    return [value for (value,) in collect_sorted(warehouse[spec].read(), column)]


def test_late_load_in_processed_interval_reaches_both_fact_tables(with_airports):
    overwrite_table(
        with_airports, catalog.ODS_FLIGHTS, load("2025-05-01T10:01", flight(1))
    )
    catch_up.catch_up(with_airports, at("2025-05-01T10:05"))
    overwrite_table(
        with_airports,
        catalog.ODS_FLIGHTS,
        load("2025-05-01T10:04", flight(2), cancellation(3)),
    )
    catch_up.catch_up(with_airports, at("2025-05-01T10:10"))
    assert read_column(with_airports, catalog.DDS_COMPLETED) == ["1", "2"]
    assert read_column(with_airports, catalog.DDS_CANCELLED) == ["3"]

    target_tables = [
        with_airports[spec] for spec in (catalog.STG_FLIGHTS, catalog.DDS_COMPLETED)
    ]
    versions = [table.edition() for table in target_tables]
    catch_up.catch_up(with_airports, at("2025-05-01T10:15"))
    assert [table.edition() for table in target_tables] == versions


def test_weather_load_resumes_after_failure_between_staging_and_history(
    with_airports, monkeypatch
):
    def raise_connection_error(*_, **__):
        raise ConnectionError("the application was lost")

    overwrite_table(
        with_airports,
        catalog.ODS_WEATHER,
        [reading(NOON, 1.0, loaded="2025-05-01T10:07")],
    )
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(weather, "merge_into_history", raise_connection_error)
        catch_up.catch_up(with_airports, at("2025-05-01T10:10"))
    overwrite_table(
        with_airports,
        catalog.ODS_WEATHER,
        [reading(NIGHT, 2.0, loaded="2025-05-01T10:01")],
    )
    catch_up.catch_up(with_airports, at("2025-05-01T10:15"))
    assert read_column(with_airports, catalog.DDS_WEATHER, "w_speed") == [1.0, 2.0]
    assert weather.staging_to_history(with_airports).waiting() is None


def test_late_weather_load_replaces_only_older_versions(with_airports):
    early, late, latest = (f"2025-05-0{day}T10:00" for day in (1, 2, 3))
    on_time_rows = [
        reading(NOON, 1.0, loaded=early),
        reading(NIGHT, 3.0, loaded=latest),
    ]
    for rows in (
        on_time_rows,
        [reading(time, 2.0, loaded=late) for time in (NOON, NIGHT)],
    ):
        overwrite_table(with_airports, catalog.ODS_WEATHER, rows)
        catch_up.catch_up(with_airports, at("2025-05-04T00:00"))
    assert read_column(with_airports, catalog.STG_WEATHER, "w_speed") == [2.0, 3.0]
    assert read_column(with_airports, catalog.DDS_WEATHER, "w_speed") == [2.0, 3.0]


def test_incremental_mart_handles_out_of_order_intervals(with_airports):
    early, late = (Interval.around(at(f"2025-05-01T{hour}:00")) for hour in (10, 11))
    rows = load("2025-05-01T10:00", cancellation(1)) + load(
        "2025-05-01T11:00", cancellation(2)
    )
    overwrite_table(with_airports, catalog.ODS_FLIGHTS, rows)
    for interval, flight_num in ((late, "2"), (early, "1")):
        flights.stage_flights(with_airports, interval)
        flights.load_facts(with_airports, interval.following())
        changes_df = marts.refresh_base_incrementally(with_airports)
        assert collect_sorted(changes_df, FLIGHT_NUM_COL, "change_type") == [
            (flight_num, "insert")
        ]
    assert read_column(with_airports, catalog.DM_CANCELLED_BASE) == ["1", "2"]


def test_streamed_tables_feed_batch_jobs_and_reports(with_airports, landing):
    files = {f"flights/1/{APRIL_FILE}": flight_file(flight(1), cancellation(2))}
    deliver(
        landing,
        files | {"weather/1/JAAA_weather.csv": weather_file(reading(NOON, 17.0))},
    )
    flight_streams.stage_arriving_files(
        with_airports, f"{landing}/flights"
    ).awaitTermination()
    weather_streams.load_arriving_files(
        with_airports, f"{landing}/weather"
    ).awaitTermination()
    catch_up.catch_up(with_airports, at("2025-05-01T10:00"))
    assert read_column(with_airports, catalog.DDS_COMPLETED) == ["1"]
    assert read_column(with_airports, catalog.DDS_CANCELLED) == ["2"]
    report_df = departures_with_weather(with_airports.spark, with_airports.root.path)
    assert collect_sorted(report_df, "w_speed") == [(17.0,), (17.0,)]


def test_repair_is_staged_and_survives_rebuild(spark, with_airports, landing):
    deliver(landing, {"weather/1/JBBB_weather.csv": weather_file(reading(NOON, 1.0))})
    weather.files_to_history(with_airports, landing, NOW)
    late_df = create_df(
        spark, [reading(NIGHT, 2.0), reading(NIGHT, station="JZZZ")], RAW_WEATHER
    )
    weather.repair_history(with_airports, late_df, LATER)
    assert read_column(with_airports, catalog.REJECTED_READINGS, "icao_code") == [
        "JZZZ"
    ]
    repairs.rebuild_conformed(with_airports, LATER)
    assert read_column(with_airports, catalog.DDS_WEATHER, "w_speed") == [1.0, 2.0]


def test_restating_month_without_file_leaves_raw_table_unchanged(warehouse, landing):
    deliver(landing, {f"flights/1/{APRIL_FILE}": flight_file(flight(1))})
    flights.load_raw_flights(warehouse, landing, NOW)
    assert flights.restate_month(warehouse, landing, LATER, "2025-03").isEmpty()
    assert read_column(warehouse, catalog.ODS_FLIGHTS) == ["1"]


def test_quarantine_is_idempotent_and_releases_corrected_rows(with_airports, landing):
    unknown_origin_flights = [
        flight(flight_num, origin_code="?") for flight_num in (1, 2)
    ]
    initial_file = flight_file(
        *unknown_origin_flights, flight(3, carrier_code=None), "cut,off"
    )
    flights.files_to_facts(
        with_airports, deliver(landing, {f"flights/2/{APRIL_FILE}": initial_file}), NOW
    )
    deliver(
        landing,
        {f"flights/{n}/{APRIL_FILE}": flight_file(flight(n % 3 + 1)) for n in (1, 3)},
    )
    flights.files_to_facts(with_airports, landing, LATER)
    assert read_column(with_airports, catalog.REJECTED_FLIGHT_LINES, "line_text") == [
        "cut,off"
    ]
    assert read_column(with_airports, catalog.REJECTED_RAW_FLIGHTS) == ["3"]
    assert read_column(with_airports, catalog.REJECTED_STAGED_FLIGHTS) == ["2"]


def test_republished_unnumbered_file_is_applied(warehouse, landing):
    for mtime_offset, records in enumerate([[flight(2), flight(1)], [cancellation(1)]]):
        deliver(landing, {f"flights/{APRIL_FILE}": flight_file(*records)})
        os.utime(f"{landing}/flights/{APRIL_FILE}", (0, 1_700_000_000 + mtime_offset))
        flights.files_to_staging(warehouse, landing, NOW)
    assert read_column(warehouse, catalog.STG_FLIGHTS, "cancelled_flg") == [0, 1]


def test_rejects_mixed_numbered_and_unnumbered_deliveries(warehouse, landing):
    unnumbered, numbered = (
        {f"flights/{prefix}{APRIL_FILE}": flight_file(flight(1))}
        for prefix in ("", "2/")
    )
    flights.load_raw_flights(warehouse, deliver(landing, unnumbered), NOW)
    for landing_dir in (landing, f"{landing}-other"):
        with pytest.raises(InvalidLayoutError, match="cannot be ordered"):
            flights.load_raw_flights(warehouse, deliver(landing_dir, numbered), LATER)


def test_stream_rejects_unnumbered_and_modified_files(warehouse, tmp_path):
    landing_dir = deliver(
        tmp_path / "with a space", {f"1/{APRIL_FILE}": flight_file(flight(1))}
    )
    flight_streams.stage_arriving_files(warehouse, landing_dir).awaitTermination()
    deliver(landing_dir, {APRIL_FILE: flight_file(flight(2))})
    with pytest.raises(StreamingQueryException, match="would miss corrections"):
        flight_streams.stage_arriving_files(warehouse, landing_dir).awaitTermination()
    os.utime(f"{landing_dir}/1/{APRIL_FILE}", (0, 1_700_000_000))
    with pytest.raises(InvalidLayoutError, match="changed after it was read"):
        flight_streams.stage_arriving_files(warehouse, landing_dir)


def test_only_new_and_changed_flight_files_are_read(with_airports, landing):
    def load_and_read_raw(hours, files):
        loaded_at = NOW + timedelta(hours=hours)
        flights.new_files_to_facts(with_airports, deliver(landing, files), loaded_at)
        return read_column(with_airports, catalog.ODS_FLIGHTS)

    assert load_and_read_raw(
        0, {f"flights/1/{APRIL_FILE}": flight_file(flight(1))}
    ) == ["1"]
    assert load_and_read_raw(
        1, {f"flights/2/{APRIL_FILE}": flight_file(flight(2), flight(3))}
    ) == ["2", "3"]
    assert load_and_read_raw(
        2, {f"flights/2/{APRIL_FILE}": flight_file(cancellation(3))}
    ) == ["3"]
    assert read_column(with_airports, catalog.STG_FLIGHTS, "cancelled_flg") == [0, 0, 1]
    version = with_airports[catalog.ODS_FLIGHTS].edition()
    load_and_read_raw(3, {})
    assert with_airports[catalog.ODS_FLIGHTS].edition() == version


def test_out_of_order_weather_delivery_does_not_overwrite_newer_data(
    with_airports, landing
):
    for delivery_id, loaded_at, times in ((2, NOW, [NOON]), (1, LATER, [NOON, NIGHT])):
        lines = weather_file(*[reading(time, delivery_id) for time in times])
        deliver(landing, {f"weather/{delivery_id}/JBBB_weather.csv": lines})
        weather.new_files_to_history(with_airports, landing, loaded_at)
    assert read_column(with_airports, catalog.DDS_WEATHER, "w_speed") == [1.0, 2.0]
