"""Tests that mart refreshes recompute only the partitions whose inputs have changed."""

import pytest
from pyspark.sql.functions import lit

from groundstop.jobs import marts
from groundstop.jobs.airports import read_airport_dimension
from groundstop.jobs.history import merge_into_history
from groundstop.plans.weather import build_history_entries
from groundstop.schemas import RAW_WEATHER
from groundstop.storage import catalog
from tests.made_up import reading
from tests.support import at, create_df, collect_sorted

FLIGHT_NUM_COL = "carrier_flight_num"
JANUARY = "2025-01-15T10:00"
MARCH = "2025-03-15T10:00"


def upsert_cancellation(warehouse, flight_num, scheduled_at, code="B"):
    table = warehouse[catalog.DDS_CANCELLED]
    row = {
        FLIGHT_NUM_COL: flight_num,
        "sched_dttm_local": at(scheduled_at),
        "origin_airport_dk": "BBB",
    }
    table.upsert(
        create_df(
            warehouse.spark, [row | {"cancellation_code": code}], table.spec.columns
        )
    )


def merge_reading(warehouse, time, wind_speed):
    readings_df = create_df(warehouse.spark, [reading(time, wind_speed)], RAW_WEATHER)
    entries_df = build_history_entries(
        readings_df, read_airport_dimension(warehouse), warehouse.shift
    )
    merge_into_history(warehouse[catalog.DDS_WEATHER], entries_df)


def refresh_and_collect_changes(warehouse):
    return collect_sorted(
        marts.refresh_and_list_changes(warehouse),
        FLIGHT_NUM_COL,
        "change_type",
        "w_speed",
    )


@pytest.fixture
def refreshed(with_airports):
    """Return a warehouse whose marts hold two weather cancellations joined to a prior-year reading."""
    upsert_cancellation(with_airports, "1", JANUARY)
    upsert_cancellation(with_airports, "2", MARCH)
    merge_reading(with_airports, "2024-12-01T00:00", 1.0)
    marts.refresh_marts(with_airports)
    return with_airports


def test_late_reading_updates_flights_in_later_partitions(refreshed):
    assert marts.refresh_stale_periods(refreshed) == []
    merge_reading(refreshed, "2025-02-01T00:00", 9.0)
    assert refresh_and_collect_changes(refreshed) == [("2", "update", 9.0)]
    merge_reading(refreshed, "2025-02-20T00:00", 12.0)
    assert marts.refresh_stale_periods(refreshed) == ["2025-03"]
    mart_df = refreshed[catalog.DM_CANCELLED_DUE_WEATHER].read()
    assert collect_sorted(mart_df, FLIGHT_NUM_COL, "w_speed") == [
        ("1", 1.0),
        ("2", 12.0),
    ]


def test_marts_reflect_flight_upserts_deletes_and_airport_renames(refreshed):
    base_mart = refreshed[catalog.DM_CANCELLED_BASE]
    fact_table = refreshed[catalog.DDS_CANCELLED]
    january_partition = base_mart.snapshot().paths["2025-01"]
    upsert_cancellation(refreshed, "2", MARCH, code="A")
    upsert_cancellation(refreshed, "3", MARCH)
    assert refresh_and_collect_changes(refreshed) == [
        ("2", "delete", 1.0),
        ("3", "insert", 1.0),
    ]
    assert base_mart.snapshot().paths["2025-01"] == january_partition

    fact_table.delete(fact_table.read(["2025-01"]))
    airport_dim = refreshed[catalog.DDS_AIRPORT]
    airport_dim.replace(airport_dim.read().withColumn("airport_nm", lit("Renamed")))
    assert refresh_and_collect_changes(refreshed) == [
        ("1", "delete", 1.0),
        ("3", "update", 1.0),
    ]
    assert collect_sorted(base_mart.read(), FLIGHT_NUM_COL, "airport_nm") == [
        ("2", "Renamed"),
        ("3", "Renamed"),
    ]
