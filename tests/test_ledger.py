"""Tests that each version of a delivered file is loaded and counted exactly once."""

from pathlib import Path

import pytest

from groundstop.errors import InvalidLayoutError
from groundstop.jobs import catch_up, ledger
from groundstop.jobs.upkeep import TABLES
from groundstop.storage import catalog
from groundstop.streaming.republished import stage_republished_files
from tests.made_up import (
    ANCHORAGE,
    APRIL_FILE,
    GREENWICH,
    MARCH_FILE,
    airport_file,
    cancellation,
    deliver,
    flight,
    flight_file,
    reading,
    weather_file,
)
from tests.support import at, collect_sorted

NOW = at("2025-05-01T08:02")
NOON = "2025-04-09T12:00"
STATION = "JBBB_weather.csv"
STATUS_COLUMNS = ("carrier_flight_num", "cancelled_flg")


def die(*_):
    raise ConnectionError("the application was lost")


def test_retry_completes_failed_run_and_skips_loaded_files(
    warehouse, landing, monkeypatch
):
    newer_file = f"flights/2/{APRIL_FILE}"
    lines = flight_file(cancellation(1), "cut,short", flight(2, carrier_code=None))
    deliver(landing, {"airports.csv": airport_file(ANCHORAGE), newer_file: lines})
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(ledger, "refresh_stale_periods", die)
        ledger.load_new_deliveries(warehouse, landing, NOW)
    ledger.load_new_deliveries(warehouse, landing, NOW)

    # Corrupt the file without changing its size; any run that re-read it would quarantine its lines.
    loaded_path = Path(landing) / newer_file
    loaded_path.write_text("\n" * loaded_path.stat().st_size)
    older_files = {
        APRIL_FILE: flight_file(flight(1), flight(3)),
        MARCH_FILE: flight_file(),
    }
    deliver(f"{landing}/flights/1", older_files)
    ledger.load_new_deliveries(warehouse, landing, NOW)
    assert collect_sorted(ledger.delivery_ledger(warehouse).drop("feed")) == [
        (1, MARCH_FILE, 2, 0, 0, 0, 0, 0),
        (1, APRIL_FILE, 2, 2, 0, 1, 1, 1),
        (2, APRIL_FILE, 1, 3, 2, 1, 1, 1),
    ]
    single_row_specs = (
        catalog.REJECTED_FLIGHT_LINES,
        catalog.REJECTED_RAW_FLIGHTS,
        catalog.DM_CANCELLED_BASE,
    )
    assert [warehouse[spec].read().count() for spec in single_row_specs] == [1, 1, 1]

    versions = [warehouse[spec].edition() for spec in TABLES.values()]
    ledger.load_new_deliveries(warehouse, landing, NOW)
    assert [warehouse[spec].edition() for spec in TABLES.values()] == versions
    deliver(landing, {newer_file: flight_file()})
    with pytest.raises(InvalidLayoutError, match="changed after it was loaded"):
        ledger.load_new_deliveries(warehouse, landing, NOW)


def test_loads_new_airport_and_weather_correction_in_same_run(warehouse, landing):
    for delivery_id, airports in ((1, [ANCHORAGE]), (2, [ANCHORAGE, GREENWICH])):
        weather_files = {
            f"weather/{delivery_id}/{STATION}": weather_file(
                reading(NOON, float(delivery_id))
            )
        }
        deliver(landing, weather_files | {"airports.csv": airport_file(*airports)})
        ledger.load_new_deliveries(warehouse, landing, NOW)
    assert collect_sorted(
        warehouse[catalog.DDS_WEATHER].read(), "airport_rk", "w_speed"
    ) == [("BBB", 2.0)]
    assert warehouse[catalog.REJECTED_READINGS].read().isEmpty()


def test_stream_reprocesses_only_overwritten_files(with_airports, landing):
    initial_files = {
        f"flights/{APRIL_FILE}": flight_file(flight(1), flight(2), "cut,short")
    }
    initial_files[f"weather/{STATION}"] = weather_file(reading(NOON))
    updated_files = {
        f"flights/{APRIL_FILE}": flight_file(cancellation(2), flight(3), "cut,short")
    }
    for files in (initial_files, updated_files, {}):
        stage_republished_files(
            with_airports, deliver(landing, files)
        ).awaitTermination()

    ledger_columns = (
        "file_name",
        "delivery_id",
        "read_cnt",
        "rejected_cnt",
        "staged_cnt",
    )
    entries = collect_sorted(ledger.delivery_ledger(with_airports), *ledger_columns)
    assert entries == [
        (STATION, 1, 1, 0, 1),
        (APRIL_FILE, 1, 3, 1, 1),
        (APRIL_FILE, 2, 3, 1, 2),
    ]
    assert collect_sorted(
        with_airports[catalog.REJECTED_FLIGHT_LINES].read(), "delivery_id"
    ) == [(1,), (2,)]
    catch_up.catch_up(with_airports, at("2025-05-01T08:05"))
    assert collect_sorted(
        with_airports[catalog.DDS_CANCELLED].read(), "carrier_flight_num"
    ) == [("2",)]
    assert with_airports[catalog.DDS_WEATHER].read().count() == 1


def test_new_file_version_supersedes_partially_loaded_version(
    warehouse, landing, monkeypatch
):
    deliver(landing, {f"flights/{APRIL_FILE}": flight_file(flight(1), flight(2))})
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(ledger, "_with_count", die)
        ledger.stage_new_file_versions(warehouse, landing, NOW)
    deliver(landing, {f"flights/{APRIL_FILE}": flight_file(cancellation(2))})
    ledger.stage_new_file_versions(warehouse, landing, NOW)
    assert collect_sorted(warehouse[catalog.STG_FLIGHTS].read(), *STATUS_COLUMNS) == [
        ("1", 0),
        ("2", 1),
    ]

    deliver(landing, {f"flights/7/{APRIL_FILE}": flight_file()})
    with pytest.raises(InvalidLayoutError, match="more than one"):
        ledger.stage_new_file_versions(warehouse, landing, NOW)


def test_file_versioning_rejects_packed_lines_layout(warehouse, empty_dir):
    with pytest.raises(InvalidLayoutError, match="packed lines"):
        ledger.stage_new_file_versions(warehouse, empty_dir, NOW)
