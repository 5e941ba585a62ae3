"""Large batches produce correct results without broadcasting or sorting all of their rows."""

import pytest

from groundstop.functions.clock import Interval
from groundstop.jobs import flights
from groundstop.jobs.trial import create_temp_warehouse
from groundstop.operators import keys, sieve, tuning
from groundstop.plans.dataset import Dataset
from groundstop.plans.facts import CANCELLED
from groundstop.plans.flights import find_staging_warnings
from groundstop.registry import QUERIES
from groundstop.schemas import LONG
from groundstop.storage import catalog
from groundstop.storage import table as table_module
from groundstop.storage.table import Table, TableSpec
from groundstop.streaming import weather
from tests import made_up
from tests.made_up import cancellation, flight, load, reading
from tests.support import (
    assert_matches_sql,
    get_physical_plan,
    collect_sorted,
    write_tables,
)

UPSERTING_STREAMS = [
    "stream_flights_to_stg",
    "stream_daily_cancellations",
    "stream_station_conditions",
]
HISTORY_STREAMS = [
    "stream_weather_history",
    "stream_cancellations_with_weather",
]
LOADS = [
    "stream_flight_facts",
    "flights_load_rollback",
    "load_flights_to_stg",
    "stream_warehouse",
    "flights_month_restatement",
    "warehouse_resume_after_stop",
    "fact_status_reconcile",
    "load_completed_flights",
    "load_cancelled_flights",
    "late_airport_backfill",
    "cancelled_mart_incremental_refresh",
]

# Well above the number of corrected flights, and well below the row count of either fact table.
SMALL_ROW_COUNT = 30

NUMBERS = TableSpec("test.numbers", {"id": LONG, "value": LONG}, key=("id",))


def numbered(lines, **file_metadata):
    return [
        file_metadata | {"line_no": n, "line_text": text}
        for n, text in enumerate(lines, 1)
    ]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    """Write synthetic flights and readings, a few of which are corrected by a later load."""
    day = "03/05/2025"
    new_airport = made_up.GREENWICH | {"icao_code": "JCCC", "iata_code": "CCC"}
    initial = [
        flight(n, day) if n % 2 else cancellation(n, day=day) for n in range(200)
    ]
    initial += [
        flight(200, day, origin_code="CCC"),
        flight(201, day, origin_code="CCC"),
    ]
    updates = [flight(0, day), cancellation(1, day=day), flight(3, day, tail_num="N2")]
    updates += [
        flight(3, day),
        flight(201, day),
        cancellation(2, day=day, carrier_code="YY"),
    ]
    readings = [reading(f"2025-03-{n:02}T10:00") for n in range(1, 29)]
    restated_lines = made_up.flight_file(
        *updates, *[flight(n, day) for n in range(300, 400)]
    )
    archive_lines = made_up.weather_file(*readings)
    return write_tables(
        tmp_path_factory.mktemp("bulk"),
        raw_airports=made_up.AIRPORTS,
        raw_flights=load("2025-02-01T10:00", *initial)
        + load("2025-03-11T14:20", *updates, first_row_id=len(initial)),
        raw_weather=[
            *readings,
            reading("2025-03-05T10:00", 9.0, loaded="2025-05-02T00:00"),
        ],
        airport_lines=numbered(made_up.airport_file(*made_up.AIRPORTS, new_airport)),
        flight_lines=numbered(
            restated_lines, delivery_id=1, file_name=made_up.MARCH_FILE
        ),
        weather_lines=numbered(
            archive_lines, delivery_id=1, file_name="JBBB_weather.csv"
        ),
    )


@pytest.fixture
def as_if_large(monkeypatch):
    monkeypatch.setattr("groundstop.storage.table.SMALL_TABLE_BYTES", 0)
    monkeypatch.setattr("groundstop.storage.table.SMALL_BATCH_ROWS", 0)
    monkeypatch.setattr("groundstop.jobs.history.SMALL_TABLE_BYTES", 0)
    monkeypatch.setattr("groundstop.jobs.history.BROADCAST_LIMIT_ROWS", 0)
    monkeypatch.setattr(sieve, "BULK_BYTES", 0)
    monkeypatch.setattr(sieve, "BROADCAST_LIMIT_ROWS", 0)


@pytest.fixture
def calls_of(monkeypatch):
    """Return a helper that spies on a function, recording each call's positional arguments."""

    def spy_on(target, name):
        calls, original = [], getattr(target, name)

        def spy(*args, **kwargs):
            calls.append(args)
            return original(*args, **kwargs)

        monkeypatch.setattr(target, name, spy)
        return calls

    return spy_on


@pytest.fixture
def sort_sizes(monkeypatch):
    """Record the input row count of each sort-based deduplication."""
    row_counts, first_per_key = [], keys.first_per_key

    def spy(df, key, order):
        row_counts.append(df.count())
        return first_per_key(df, key, order)

    monkeypatch.setattr(keys, "first_per_key", spy)
    return row_counts


@pytest.mark.parametrize("name", UPSERTING_STREAMS)
def test_large_batch_keys_are_not_broadcast(
    spark, data_dir, as_if_large, calls_of, name
):
    period_lookups = calls_of(Table, "periods_of")
    assert_matches_sql(QUERIES[name](spark, data_dir), name, data_dir)
    plans = "".join(get_physical_plan(df) for _, df in period_lookups)
    assert "LeftSemi" in plans and "Broadcast" not in plans


@pytest.mark.parametrize("name", LOADS)
def test_sorts_only_flights_with_duplicate_keys(
    spark, data_dir, as_if_large, sort_sizes, name
):
    assert_matches_sql(QUERIES[name](spark, data_dir), name, data_dir)
    assert max(sort_sizes) < SMALL_ROW_COUNT


@pytest.mark.parametrize("max_words", [1, 4, 1000], ids=["overrun", "crowded", "roomy"])
def test_duplicate_filter_size_does_not_affect_results(
    spark, as_if_large, monkeypatch, max_words
):
    monkeypatch.setattr(sieve, "MAX_WORDS", max_words)
    df = spark.range(1000).selectExpr("nullif(id % 900, 7) AS key", "id AS version")
    latest_df = sieve.latest_in_bulk(df, ["key"], ["version"])
    assert collect_sorted(latest_df, "version") == [
        (version,) for version in range(100, 1000)
    ]


def test_bulk_load_warnings_count_only_candidate_rows(spark, awkward_dir, monkeypatch):
    raw_df = Dataset(spark, awkward_dir).raw_flights
    expected = collect_sorted(find_staging_warnings(raw_df))
    monkeypatch.setattr(sieve, "BULK_BYTES", 0)
    warnings_df = find_staging_warnings(raw_df)
    assert expected and collect_sorted(warnings_df) == expected
    assert "LeftSemi" in get_physical_plan(warnings_df)


@pytest.mark.parametrize(("own", "used"), [(None, "16"), ("0", "0")])
def test_enables_concurrent_writers_unless_already_configured(spark, own, used):
    session = spark.newSession()
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    if own:
        session.conf.set(config_key, own)
    tuning.build_partitioned_writer(session.range(3), "id")
    assert session.conf.get(config_key) == used


def test_load_and_reload_sort_only_duplicate_flights(
    spark, data_dir, as_if_large, sort_sizes
):
    stats_df = QUERIES["warehouse_free_replaced_data"](spark, data_dir)
    counts = {row.loaded_by: row[1:3] for row in stats_df.collect()}
    assert counts["load_flights_to_stg"] == (203, 203)
    assert max(sort_sizes) < SMALL_ROW_COUNT


def test_unchanged_rows_bypass_join_in_large_row_replacement(
    spark, warehouse, as_if_large, calls_of
):
    table = warehouse[NUMBERS]
    write_calls = calls_of(Table, "_write")
    table.upsert(spark.range(500).selectExpr("id", "0L AS value"))
    snapshot = table.snapshot()
    old_df = snapshot.located(snapshot.periods).where("id < 20")
    table.exchange(old_df, spark.range(10).selectExpr("id", "1L AS value"))
    assert collect_sorted(table.read()) == [
        (n, int(n < 10)) for n in [*range(10), *range(20, 500)]
    ]
    assert (
        "_bits" in get_physical_plan(write_calls[-1][1]).partition("SortMergeJoin")[0]
    )


@pytest.mark.parametrize("name", HISTORY_STREAMS)
def test_batch_overlapping_most_history_skips_replacement_by_key(
    spark, data_dir, as_if_large, calls_of, name
):
    exchange_calls = calls_of(Table, "exchange")
    assert_matches_sql(QUERIES[name](spark, data_dir), name, data_dir)
    assert not exchange_calls


def test_upsert_does_not_broadcast_500k_row_batch(spark, warehouse, monkeypatch):
    monkeypatch.setattr(table_module, "SMALL_TABLE_BYTES", 0)
    table, broadcast_flags = warehouse[NUMBERS], []

    def spy(stored_df, batch_df, key, broadcast):
        broadcast_flags.append(broadcast)
        return keys.split_by_keys(stored_df, batch_df, key, broadcast)

    monkeypatch.setattr(table_module, "split_by_keys", spy)
    for value, batch_size in enumerate((10, 10, 500_000)):
        table.upsert(spark.range(batch_size).selectExpr("id", f"{value}L AS value"))
    assert broadcast_flags == [True, False]
    assert collect_sorted(table.read().groupBy("value").count()) == [(2, 500_000)]


def test_station_conditions_sort_two_readings_per_station_and_period(
    spark, tmp_path, as_if_large, monkeypatch
):
    row_counts, get_latest = [], weather._newest

    def spy(readings_df, *partition_cols):
        row_counts.append(readings_df.count())
        return get_latest(readings_df, *partition_cols)

    monkeypatch.setattr(weather, "_newest", spy)
    readings = [
        reading(f"2025-03-{day:02}T10:00")
        | {"w_phenomena": "Snow" if day < 10 else None}
        for day in range(1, 29)
    ]
    name = "stream_station_conditions"
    input_dir = write_tables(tmp_path, raw_weather=readings)
    assert_matches_sql(QUERIES[name](spark, input_dir), name, input_dir)
    assert max(row_counts) == 2


def test_duplicate_filter_runs_before_non_key_columns_are_computed(spark):
    costly_expr = (
        "if(id % 10 = 0, id, raise_error('computed for a lone key')) AS costly"
    )
    df = spark.range(11).selectExpr("id % 10 AS key", costly_expr)
    candidates_df, _ = sieve.split_duplicate_candidates(df, ["key"])
    assert collect_sorted(candidates_df) == [(0, 0), (0, 10)]


def test_cancellation_load_does_not_materialize_completed_flights(
    spark, data_dir, monkeypatch
):
    row_counts, materialize = [], flights.materialize

    def spy(df):
        row_counts.append(df.count())
        return materialize(df)

    monkeypatch.setattr(flights, "materialize", spy)
    warehouse = create_temp_warehouse(
        spark, data_dir, catalog.DDS_AIRPORT, catalog.STG_FLIGHT_BATCHES
    )
    flights.load_facts(warehouse, Interval(), [CANCELLED])
    cancelled_cnt, unmatched_cnt = 102, 2
    assert max(row_counts) == cancelled_cnt + unmatched_cnt
    # The correction for flight 201 clears its quarantine entry even though it is not cancelled.
    quarantined_df = warehouse[catalog.REJECTED_STAGED_FLIGHTS].read()
    assert collect_sorted(quarantined_df, "carrier_flight_num") == [("200",)]


def test_large_mart_refresh_avoids_hash_shuffle(spark, data_dir, as_if_large, calls_of):
    name = "cancelled_mart_incremental_refresh"
    write_calls = calls_of(Table, "_write")
    assert_matches_sql(QUERIES[name](spark, data_dir), name, data_dir)
    mart, written_df = write_calls[-1]
    assert mart.spec is catalog.DM_CANCELLED_BASE
    assert "Exchange hashpartitioning" not in get_physical_plan(written_df)
