"""Test that rolling back a load leaves the warehouse as if the load had never run."""

import pytest

from groundstop.errors import WarehouseError
from groundstop.functions.clock import Interval
from groundstop.jobs import catch_up, flights, ledger, marts, rollback
from groundstop.storage import catalog
from groundstop.storage.warehouse import Warehouse
from tests.made_up import (
    ANCHORAGE,
    APRIL_FILE,
    airport_file,
    cancellation,
    deliver,
    flight,
    flight_file,
    load,
)
from tests.support import at, create_df, collect_sorted

FIRST = "2025-05-01T08:01"
FAULTY = "2025-05-01T09:01"
LAST = "2025-05-01T10:01"
ROLLBACK_INTERVAL = Interval.around(at(FAULTY))
VALID_ROWS = [
    *load(
        FIRST,
        flight(1),
        cancellation(2, "A", carrier_code="YY"),
        flight(3, origin_code="???"),
    ),
    *load(LAST, flight(5, tail_num="N3"), first_row_id=20),
]
FAULTY_ROWS = load(
    FAULTY,
    flight(1, tail_num="N2"),
    cancellation(2),
    flight(3),
    flight(4, cancelled_flg=7.0),
    flight(5),
    first_row_id=10,
)
TABLES = (
    catalog.STG_FLIGHTS,
    catalog.STG_FLIGHT_BATCHES,
    catalog.DDS_COMPLETED,
    catalog.DDS_CANCELLED,
    catalog.DM_CANCELLED_BASE,
    catalog.DM_CANCELLED_DUE_WEATHER,
    catalog.REJECTED_STAGED_FLIGHTS,
)


def run_loads(warehouse, rows):
    raw_table = warehouse[catalog.ODS_FLIGHTS]
    raw_table.replace(create_df(warehouse.spark, rows, raw_table.spec.columns))
    catch_up.catch_up(warehouse, Interval().end)
    marts.refresh_stale_periods(warehouse)


def read_tables(warehouse):
    return {spec.name: collect_sorted(warehouse[spec].read()) for spec in TABLES}


def test_interrupted_rollback_completes_on_retry_and_survives_reload(
    with_airports, tmp_path, monkeypatch
):
    def raise_connection_error(*_):
        raise ConnectionError("the application was lost")

    warehouse = Warehouse(with_airports.spark, str(tmp_path / "daily"))
    warehouse[catalog.DDS_AIRPORT].replace(with_airports[catalog.DDS_AIRPORT].read())
    run_loads(with_airports, VALID_ROWS)
    run_loads(warehouse, VALID_ROWS + FAULTY_ROWS)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(rollback, "refresh_stale_periods", raise_connection_error)
        rollback.roll_back_load(warehouse, ROLLBACK_INTERVAL)
    rollback.roll_back_load(warehouse, ROLLBACK_INTERVAL)
    expected = read_tables(with_airports)
    assert read_tables(warehouse) == expected

    snapshot_paths = [warehouse[spec].snapshot().paths for spec in TABLES]
    assert rollback.roll_back_load(warehouse, ROLLBACK_INTERVAL).isEmpty()
    assert [warehouse[spec].snapshot().paths for spec in TABLES] == snapshot_paths
    run_loads(warehouse, VALID_ROWS + FAULTY_ROWS)
    assert read_tables(warehouse) == expected


def test_rolled_back_file_is_not_restaged(with_airports, landing):
    deliver(landing, {f"flights/1/{APRIL_FILE}": flight_file(flight(1))})
    flights.files_to_facts(with_airports, landing, at(FAULTY))
    changes_df = rollback.roll_back_load(with_airports, ROLLBACK_INTERVAL)
    assert collect_sorted(changes_df, "carrier_flight_num", "change_type") == [
        ("1", "delete")
    ]
    deliver(landing, {f"flights/2/{APRIL_FILE}": flight_file(flight(2))})
    flights.files_to_staging(with_airports, landing, at(LAST))
    assert collect_sorted(
        with_airports[catalog.STG_FLIGHTS].read(), "carrier_flight_num"
    ) == [("2",)]


def test_rollback_fails_for_load_without_version_history(warehouse, landing):
    files = {
        "airports.csv": airport_file(ANCHORAGE),
        f"flights/1/{APRIL_FILE}": flight_file(flight(1)),
    }
    ledger.load_new_deliveries(warehouse, deliver(landing, files), at(FAULTY))
    with pytest.raises(WarehouseError, match="kept no record"):
        rollback.roll_back_load(warehouse, ROLLBACK_INTERVAL)
    assert warehouse[catalog.DDS_COMPLETED].read().count() == 1
