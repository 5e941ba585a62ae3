"""Tests for the jobs that load, stage and conform flights and repair the fact tables."""

from datetime import timedelta

import pytest

from groundstop.errors import KeyViolationError, MissingDeliveryError
from groundstop.functions.clock import Interval
from groundstop.jobs import airports, catch_up, flights, repairs
from groundstop.schemas import RAW_FLIGHTS
from groundstop.storage import catalog
from groundstop.storage.table import Table
from groundstop.storage.warehouse import Warehouse
from tests import made_up
from tests.made_up import (
    APRIL_FILE,
    MARCH_FILE,
    cancellation,
    deliver,
    flight,
    flight_file,
    load,
)
from tests.support import at, create_df, collect_sorted

NOW = at("2025-05-01T08:02")
FLIGHT_NUM_COL = "carrier_flight_num"
KEYED_TABLES = (catalog.STG_FLIGHTS, catalog.DDS_COMPLETED, catalog.DDS_CANCELLED)

# Three runs. Flight 1 is cancelled, then corrected to completed; two carriers cancel flight 2.
RAW_ROWS = [
    *load(
        "2025-05-01T10:00",
        cancellation(1),
        cancellation(2, "A"),
        flight(3, distance=2.5),
    ),
    *load(
        "2025-05-01T10:07",
        flight(1),
        cancellation(2, "C", carrier_code="YY"),
        first_row_id=3,
    ),
    *load("2025-05-01T10:14:59", flight(3, distance=3.5), first_row_id=5),
]
ALL_RUNS = Interval(at("2025-05-01T10:00"), at("2025-05-01T10:20"))


def write_raw_flights(warehouse, rows):
    raw_df = create_df(warehouse.spark, rows, catalog.ODS_FLIGHTS.columns | RAW_FLIGHTS)
    warehouse[catalog.ODS_FLIGHTS].replace(raw_df)


def read_tables(warehouse, specs=KEYED_TABLES):
    return [collect_sorted(warehouse[spec].read()) for spec in specs]


def test_monthly_load_overwrites_raw_table_and_quarantines_malformed_lines(
    warehouse, landing
):
    files = {
        f"flights/1/{MARCH_FILE}": flight_file(flight(1, "03/01/2025")),
        f"flights/1/{APRIL_FILE}": flight_file(flight(2), "cut,off"),
        f"flights/2/{APRIL_FILE}": flight_file(flight(2), flight("03")),
    }
    deliver(landing, files)
    flights.load_raw_flights(warehouse, landing, NOW, "2025-03")
    flights.load_raw_flights(warehouse, landing, NOW, "2025-04")

    raw = collect_sorted(
        warehouse[catalog.ODS_FLIGHTS].read(),
        "delivery_id",
        FLIGHT_NUM_COL,
        "processed_dttm",
    )
    assert raw == [(1, "2", NOW), (2, "03", NOW), (2, "2", NOW)]
    rejected = collect_sorted(warehouse[catalog.REJECTED_FLIGHT_LINES].read())
    assert rejected == [(1, APRIL_FILE, 3, "cut,off", "field_count", NOW)]


def test_missing_monthly_file_leaves_raw_table_unchanged(warehouse, landing):
    deliver(landing, {f"flights/1/{APRIL_FILE}": flight_file(flight(1))})
    flights.load_raw_flights(warehouse, landing, NOW, "2025-04")
    with pytest.raises(MissingDeliveryError, match="2025-05"):
        flights.load_raw_flights(warehouse, landing, NOW, "2025-05")
    assert collect_sorted(warehouse[catalog.ODS_FLIGHTS].read(), FLIGHT_NUM_COL) == [
        ("1",)
    ]


def test_rejected_file_is_skipped_without_blocking_other_files(warehouse, landing):
    files = {
        f"flights/1/{APRIL_FILE}": flight_file(flight(1), '"open quote'),
        f"flights/2/{APRIL_FILE}": flight_file(flight(2)),
        f"flights/2/{APRIL_FILE}.bak": flight_file(flight(3)),
    }
    file_status_df = flights.load_whole_files(warehouse, deliver(landing, files), NOW)
    assert collect_sorted(file_status_df, "verdict") == [
        ("ignored",),
        ("loaded",),
        ("rejected",),
    ]
    assert collect_sorted(warehouse[catalog.ODS_FLIGHTS].read(), FLIGHT_NUM_COL) == [
        ("2",)
    ]


def test_staging_loads_one_interval_and_records_rejects_and_warnings(warehouse):
    edge_cases = [
        flight(1),
        flight(1, distance=3e9),
        flight(2, carrier_code=None),
        flight(""),
    ]
    write_raw_flights(
        warehouse,
        load("2025-05-01T10:00", *edge_cases) + load("2025-05-01T10:05", flight(9)),
    )
    interval = Interval.around(at("2025-05-01T10:00"))
    flights.stage_flights(warehouse, interval)

    staged = collect_sorted(
        warehouse[catalog.STG_FLIGHTS].read(),
        FLIGHT_NUM_COL,
        "row_id",
        "processed_dttm",
    )
    assert staged == [("", 3, interval.end), ("1", 1, interval.end)]
    rejected = collect_sorted(
        warehouse[catalog.REJECTED_RAW_FLIGHTS].read(), FLIGHT_NUM_COL, "problem"
    )
    assert rejected == [("2", "null_key")]
    warnings_df = warehouse[catalog.FLIGHT_WARNINGS].read()
    assert collect_sorted(
        warnings_df, FLIGHT_NUM_COL, "row_cnt", "out_of_range_cnt"
    ) == [("1", 2, 1)]


@pytest.mark.parametrize("second", [flight(1), flight(2, carrier_code=None)])
def test_strict_staging_writes_nothing_on_null_or_duplicate_key(warehouse, second):
    write_raw_flights(warehouse, load("2025-05-01T10:00", flight(1), second))
    with pytest.raises(KeyViolationError, match="flight key"):
        flights.stage_flights(warehouse, ALL_RUNS, strict=True)
    assert not warehouse[catalog.STG_FLIGHTS].snapshot().periods


def test_strict_staging_allows_corrections_from_later_runs(warehouse):
    write_raw_flights(warehouse, RAW_ROWS)
    assert flights.stage_flights(warehouse, ALL_RUNS, strict=True) == {"2025-04"}


def test_fact_load_converts_time_zones_and_quarantines_invalid_flights(with_airports):
    causes = {"carrier_delay_min": 10.0, "weather_delay_min": 4.5, "nas_delay_min": 0.0}
    causes |= {"security_delay_min": 0.0, "late_aircraft_delay_min": 1.0}
    valid = [flight(1, "01/15/2025", dep_delay_min=99.0, **causes), cancellation(2)]
    invalid = [
        flight(3, cancelled_flg=2.0),
        flight(4, clock="2400"),
        flight(5, origin_code="aaa"),
    ]
    write_raw_flights(with_airports, load("2025-05-01T10:00", *valid, *invalid))
    catch_up.catch_up(with_airports, ALL_RUNS.end)

    completed_df = with_airports[catalog.DDS_COMPLETED].read()
    assert collect_sorted(
        completed_df, "flight_dttm_local", "dep_delay_min", "delay_reasons_code"
    ) == [(at("2025-01-15T01:00"), 15, "Carrier Weather Late_aircraft")]
    cancelled_df = with_airports[catalog.DDS_CANCELLED].read()
    assert collect_sorted(cancelled_df, "sched_dttm_local", "processed_dttm") == [
        (at("2025-04-10T02:00"), at("2025-05-01T10:10"))
    ]
    rejected = collect_sorted(
        with_airports[catalog.REJECTED_STAGED_FLIGHTS].read(), FLIGHT_NUM_COL, "problem"
    )
    assert rejected == [("3", "bad_flag"), ("4", "bad_time"), ("5", "no_airport")]


def test_incremental_runs_reruns_and_backfill_produce_same_tables(with_airports):
    write_raw_flights(with_airports, RAW_ROWS)
    interval = Interval.around(ALL_RUNS.start)
    while interval.end <= ALL_RUNS.end:
        flights.stage_flights(with_airports, interval)
        flights.load_facts(with_airports, interval)
        interval = interval.following()
    incremental_tables = read_tables(with_airports)
    cancelled_df = with_airports[catalog.DDS_CANCELLED].read()
    assert collect_sorted(cancelled_df, FLIGHT_NUM_COL, "carrier_code") == [
        ("1", "ZZ"),
        ("2", "YY"),
    ]

    flights.stage_flights(with_airports, Interval.around(ALL_RUNS.start))
    flights.load_facts(with_airports, ALL_RUNS)
    assert read_tables(with_airports) == incremental_tables

    backfill_warehouse = Warehouse.temporary(with_airports.spark)
    backfill_warehouse[catalog.DDS_AIRPORT].replace(
        with_airports[catalog.DDS_AIRPORT].read()
    )
    write_raw_flights(backfill_warehouse, RAW_ROWS)
    catch_up.catch_up(backfill_warehouse, ALL_RUNS.end)
    assert read_tables(backfill_warehouse) == incremental_tables


@pytest.mark.parametrize("failing", [catalog.STG_FLIGHT_BATCHES, catalog.DDS_CANCELLED])
def test_run_failing_before_commit_resumes_without_data_loss(
    with_airports, monkeypatch, failing
):
    write_raw_flights(with_airports, RAW_ROWS)
    original_write = Table._write

    def write_then_fail(table, output_df):
        parts = original_write(table, output_df)
        if table.spec is failing:
            raise ConnectionError("the application was lost")
        return parts

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Table, "_write", write_then_fail)
        catch_up.catch_up(with_airports, ALL_RUNS.end)
    assert with_airports[failing].read().isEmpty()
    assert with_airports[failing].unused_folders()

    resumed_warehouse = Warehouse(with_airports.spark, with_airports.root.path)
    catch_up.catch_up(resumed_warehouse, ALL_RUNS.end)
    assert [len(rows) for rows in read_tables(resumed_warehouse)] == [4, 2, 2]


def test_late_arriving_load_is_not_skipped(with_airports):
    write_raw_flights(with_airports, load("2025-05-01T10:00", flight(1)))
    catch_up.catch_up(with_airports, at("2025-05-01T11:00"))
    write_raw_flights(with_airports, load("2025-05-01T10:30", flight(2)))
    catch_up.catch_up(with_airports, at("2025-05-01T11:05"))
    assert collect_sorted(
        with_airports[catalog.DDS_COMPLETED].read(), FLIGHT_NUM_COL
    ) == [("1",), ("2",)]


def test_reconciliation_deletes_stale_fact_rows_and_is_idempotent(with_airports):
    write_raw_flights(with_airports, RAW_ROWS)
    catch_up.catch_up(with_airports, ALL_RUNS.end)
    assert collect_sorted(
        repairs.reconcile_facts(with_airports), "fact", FLIGHT_NUM_COL
    ) == [("cancelled", "1")]
    assert collect_sorted(
        with_airports[catalog.DDS_CANCELLED].read(), FLIGHT_NUM_COL
    ) == [("2",)]
    assert repairs.reconcile_facts(with_airports).isEmpty()


def test_reconciliation_keeps_current_flights_after_airport_change(
    with_airports, landing
):
    write_raw_flights(
        with_airports, load("2025-05-01T10:00", flight(1), flight(2, origin_code="BBB"))
    )
    catch_up.catch_up(with_airports, ALL_RUNS.end)
    updated_file = made_up.airport_file(made_up.ANCHORAGE | {"time_zone": "Asia/Tokyo"})
    airports.file_to_dimension(
        with_airports, deliver(landing, {"airports.csv": updated_file}), NOW
    )
    assert repairs.reconcile_facts(with_airports).isEmpty()


def test_month_restatement_upserts_staging_and_keeps_missing_flights(
    warehouse, landing
):
    initial_file = flight_file(flight(1), flight(2), flight(3))
    flights.files_to_staging(
        warehouse, deliver(landing, {f"flights/1/{APRIL_FILE}": initial_file}), NOW
    )
    restated_files = {
        f"flights/2/{APRIL_FILE}": flight_file(flight(1), cancellation(2), flight(4))
    }
    restated_dir = deliver(f"{landing}-later", restated_files)

    report_df = flights.restate_month(
        warehouse, restated_dir, NOW + timedelta(days=1), "2025-04"
    )
    assert collect_sorted(report_df, FLIGHT_NUM_COL, "change_type", "changed_cnt") == [
        ("1", "unchanged", 0),
        ("2", "updated", 2),
        ("3", "missing", None),
        ("4", "inserted", None),
    ]
    staged = collect_sorted(
        warehouse[catalog.STG_FLIGHTS].read(), FLIGHT_NUM_COL, "cancelled_flg"
    )
    assert staged == [("1", 0), ("2", 1), ("3", 0), ("4", 0)]


def test_late_arriving_airport_recovers_matching_quarantined_flights(
    with_airports, landing
):
    unmatched = [flight(1, origin_code="NEW"), cancellation(2, origin_code="NEW")]
    unmatched += [flight(3, origin_code="NOT"), flight(4, origin_code="NEW")]
    corrected = load("2025-05-01T10:05", flight(4), first_row_id=9)
    write_raw_flights(with_airports, load("2025-05-01T10:00", *unmatched) + corrected)
    catch_up.catch_up(with_airports, ALL_RUNS.end)
    new_airport = {"icao_code": "JNEW", "iata_code": "NEW", "time_zone": "Asia/Tokyo"}
    deliver(
        landing, {"airports.csv": made_up.airport_file(*made_up.AIRPORTS, new_airport)}
    )

    recovered_df = repairs.recover_flights(
        with_airports, landing, at("2025-05-02T00:00")
    )
    event_time = at("2025-04-10T19:00")
    assert collect_sorted(recovered_df, FLIGHT_NUM_COL, "event_dttm") == [
        ("1", event_time),
        ("2", event_time),
    ]
    completed = collect_sorted(
        with_airports[catalog.DDS_COMPLETED].read(), FLIGHT_NUM_COL, "origin_airport_dk"
    )
    assert completed == [("1", "NEW"), ("4", "AAA")]
    assert collect_sorted(
        with_airports[catalog.REJECTED_STAGED_FLIGHTS].read(), FLIGHT_NUM_COL
    ) == [("3",)]
