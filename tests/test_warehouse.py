"""End-to-end tests that build a warehouse from files through the CLI and query it."""

from datetime import timedelta

import pytest

from groundstop import cli
from groundstop.errors import MissingDeliveryError
from groundstop.functions.zones import TimeZoneShift
from groundstop.jobs import airports, flights, full_run, marts, repairs
from groundstop.jobs.trial import create_temp_warehouse
from groundstop.registry import QUERIES
from groundstop.storage import catalog
from groundstop.storage.warehouse import Warehouse
from tests import made_up
from tests.made_up import (
    APRIL_FILE,
    cancellation,
    deliver,
    flight,
    flight_file,
    reading,
    weather_file,
)
from tests.support import (
    assert_matches_sql,
    at,
    get_physical_plan,
    settings,
    collect_sorted,
)

NOW = at("2025-05-01T08:02")
FLIGHT_NUM_COL = "carrier_flight_num"
FILES = {
    "airports.csv": made_up.airport_file(
        made_up.ANCHORAGE,
        made_up.GREENWICH,
        made_up.ANCHORAGE | {"name": "A later row for the same code"},
        {"icao_code": "FAR TOO LONG"},
        "too,short",
    ),
    f"flights/1/{APRIL_FILE}": flight_file(
        cancellation(1, clock="0859"),
        cancellation(2, clock="0900"),
        cancellation(3, "A"),
        cancellation(4, origin_code="BBB"),
        flight(5, weather_delay_min=20),
    ),
    "weather/1/JAAA_weather.csv": weather_file(
        reading("2025-04-10T09:00", 17.0, w_phenomena="Heavy snow"),
        reading("2025-04-10T06:00", 2.0),
    ),
}


@pytest.fixture
def run(spark):
    """Run a CLI command in the shared Spark session, then restore the session time zone."""

    def run_cli(*args):
        time_zone_key = "spark.sql.session.timeZone"
        with settings(spark, {time_zone_key: spark.conf.get(time_zone_key)}):
            return cli.main(list(map(str, args)))

    return run_cli


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("built")
    warehouse = Warehouse(spark, str(base_dir / "warehouse"))
    full_run.build_warehouse(warehouse, deliver(base_dir / "landing", FILES), NOW)
    return warehouse


def read_weather_mart(warehouse):
    mart_df = warehouse[catalog.DM_CANCELLED_DUE_WEATHER].read()
    return collect_sorted(
        mart_df,
        FLIGHT_NUM_COL,
        "sched_dttm_local",
        "airport_nm",
        "w_speed",
        "has_precip",
    )


def test_weather_mart_joins_cancellations_to_readings(built):
    assert read_weather_mart(built) == [
        ("1", at("2025-04-10T00:59"), "North Field", 2.0, False),
        ("2", at("2025-04-10T01:00"), "North Field", 17.0, True),
        ("4", at("2025-04-10T10:00"), "Zero Field", None, None),
    ]


def test_build_writes_all_layers_and_quarantines_rejected_rows(built):
    expected_counts = {
        catalog.ODS_AIRPORT: 4,
        catalog.ODS_FLIGHTS: 5,
        catalog.ODS_WEATHER: 2,
        catalog.STG_FLIGHTS: 5,
        catalog.STG_WEATHER: 2,
        catalog.DDS_AIRPORT: 2,
        catalog.DDS_COMPLETED: 1,
        catalog.DDS_CANCELLED: 4,
        catalog.DDS_WEATHER: 2,
        catalog.DM_CANCELLED_BASE: 4,
    }
    assert {
        spec: built[spec].read().count() for spec in expected_counts
    } == expected_counts
    assert collect_sorted(
        built[catalog.REJECTED_AIRPORTS].read(), "row_id", "problem"
    ) == [(5, "overlong")]
    assert collect_sorted(
        built[catalog.REJECTED_AIRPORT_LINES].read(), "line_text"
    ) == [("too,short",)]


def test_build_with_utc_shift_and_daily_grain_is_idempotent(
    spark, tmp_path, landing, run
):
    root = tmp_path / "utc"
    command = [
        "job",
        "build",
        "--warehouse",
        root,
        "--landing",
        deliver(landing, FILES),
    ]
    assert run(*command, "--shift", "local_to_utc", "--grain", "day") == 0
    warehouse = Warehouse(spark, str(root))
    first_build_rows = read_weather_mart(warehouse)
    assert warehouse.shift is TimeZoneShift.LOCAL_TO_UTC
    assert first_build_rows[1] == (
        "2",
        at("2025-04-10T17:00"),
        "North Field",
        17.0,
        True,
    )
    assert run(*command) == 0
    assert read_weather_mart(warehouse) == first_build_rows


def test_failed_step_blocks_downstream_steps(warehouse, landing):
    deliver(
        landing,
        {name: lines for name, lines in FILES.items() if name != "airports.csv"},
    )
    with pytest.raises(MissingDeliveryError):
        full_run.build_warehouse(warehouse, landing, NOW)
    assert warehouse[catalog.STG_FLIGHTS].read().count() == 5
    for spec in (
        catalog.DDS_CANCELLED,
        catalog.REJECTED_STAGED_FLIGHTS,
        catalog.DM_CANCELLED_BASE,
    ):
        assert not warehouse[spec].snapshot().periods


def test_empty_airport_file_does_not_truncate_dimension(with_airports, landing):
    with pytest.raises(MissingDeliveryError, match="airport"):
        airports.file_to_dimension(
            with_airports, deliver(landing, {"airports.csv": []}), NOW
        )
    assert with_airports[catalog.DDS_AIRPORT].read().count() == 2


def test_rebuild_applies_corrected_time_zone_and_quarantines_unmatched_flights(
    warehouse, landing
):
    full_run.build_warehouse(warehouse, deliver(landing, FILES), NOW)
    corrected_file = made_up.airport_file(
        made_up.ANCHORAGE | {"time_zone": "Asia/Tokyo"}
    )
    airports.file_to_dimension(
        warehouse, deliver(landing, {"airports.csv": corrected_file}), NOW
    )
    repairs.rebuild_conformed(warehouse, NOW)
    marts.refresh_stale_periods(warehouse)
    assert read_weather_mart(warehouse) == [
        ("1", at("2025-04-10T17:59"), "North Field", 2.0, False),
        ("2", at("2025-04-10T18:00"), "North Field", 17.0, True),
    ]
    rejected_rows = collect_sorted(
        warehouse[catalog.REJECTED_STAGED_FLIGHTS].read(), FLIGHT_NUM_COL, "problem"
    )
    assert rejected_rows == [("4", "no_airport")]


def test_incremental_refresh_upserts_fact_changes_into_base_mart(
    with_airports, landing
):
    def load_flights(delivery_id, *records):
        deliver(landing, {f"flights/{delivery_id}/{APRIL_FILE}": flight_file(*records)})
        flights.files_to_facts(
            with_airports, landing, NOW + timedelta(hours=delivery_id)
        )

    load_flights(1, cancellation(1, "A"), cancellation(2, "A"))
    marts.refresh_base(with_airports)
    load_flights(2, cancellation(2, "B"), cancellation(3, "C"))
    changes_df = marts.refresh_base_incrementally(with_airports)
    assert collect_sorted(changes_df, FLIGHT_NUM_COL, "change_type", "old_reason") == [
        ("2", "update", "carrier"),
        ("3", "insert", None),
    ]
    mart_rows = collect_sorted(
        with_airports[catalog.DM_CANCELLED_BASE].read(), FLIGHT_NUM_COL, "reason"
    )
    assert mart_rows == [("1", "carrier"), ("2", "weather"), ("3", "nas")]
    assert marts.refresh_base_incrementally(with_airports).isEmpty()


def test_dashboard_job_aggregates_warehouse_tables(built, run, capsys):
    assert (
        run("job", "dashboard", "--warehouse", built.root.path, "--focus", "AAA XXX")
        == 0
    )
    table = catalog.DM_AIRPORT_DASHBOARD
    columns = (
        "origin_code",
        "departure_cnt",
        "weather_cnt",
        "weather_delay_total",
        "avg_w_speed",
    )
    assert collect_sorted(built[table].read(), *columns) == [("AAA", 4, 2, 20, 9.5)]
    assert (
        run("job", "show", "--warehouse", built.root.path, "--table", table.name) == 0
    )
    assert "|AAA        |2025-04" in capsys.readouterr().out


def test_warehouse_query_writes_parquet_output(spark, built, run, tmp_path):
    output_path = tmp_path / "result"
    command = ["query", "departures_with_weather", "--data-dir", built.root.path]
    assert run(*command, "--output", output_path) == 0
    result_df = spark.read.parquet(str(output_path))
    assert collect_sorted(result_df, "age_min") == [(None,), (0,), (60,), (60,), (179,)]
    assert result_df.select("row_id").dropna().distinct().count() == 5


def test_new_warehouse_passes_integrity_checks(built, run):
    assert run("job", "check", "--warehouse", built.root.path) == 0


def test_sql_job_joins_warehouse_tables(spark, built, run, tmp_path):
    statement = """
        SELECT time_zone, count(*) AS flight_cnt
        FROM dm_cancelled_base JOIN DDS_AIRPORT ON iata_code = origin_airport_dk GROUP BY ALL"""
    command = ["job", "sql", "--warehouse", built.root.path, "--statement", statement]
    assert run(*command, "--output", tmp_path / "result") == 0
    result_df = spark.read.parquet(str(tmp_path / "result"))
    assert collect_sorted(result_df) == [("America/Anchorage", 3), ("UTC", 1)]


def test_actionable_errors_return_nonzero_exit_code(built, run, capsys):
    assert run("query", "flight_corrections", "--data-dir", built.root.path) == 1
    assert (
        run("job", "show", "--warehouse", built.root.path, "--table", "dm.absent") == 1
    )
    stderr = capsys.readouterr().err
    assert "keeps no earlier loads" in stderr
    assert "no table dm.absent" in stderr


def test_interval_argument_is_normalized_to_utc():
    interval_arg = "2025-03-11T15:20:00+01:00/2025-03-11T14:25"
    command = [
        "job",
        "flights-to-stg",
        "--warehouse",
        "anywhere",
        "--interval",
        interval_arg,
    ]
    interval = cli.build_arg_parser().parse_args(command).interval
    assert (interval.start, interval.end) == (
        at("2025-03-11T14:20"),
        at("2025-03-11T14:25"),
    )


@pytest.fixture(scope="module")
def stored_awkward(spark, awkward_dir):
    tables = (
        catalog.ODS_AIRPORT,
        catalog.DDS_AIRPORT,
        catalog.STG_FLIGHTS,
        catalog.STG_WEATHER,
    )
    facts = (catalog.DDS_COMPLETED, catalog.DDS_WEATHER)
    return create_temp_warehouse(spark, awkward_dir, *tables, *facts).root.path


@pytest.mark.parametrize(
    "name",
    [
        "aircraft_turnarounds",
        "airport_quality_report",
        "cancelled_key_collisions",
        "departures_with_weather",
        "weather_delay_summary",
        "weather_history_true_utc",
    ],
)
def test_warehouse_query_matches_reference_sql_on_raw_data(
    spark, stored_awkward, awkward_dir, name
):
    assert_matches_sql(QUERIES[name](spark, stored_awkward), name, awkward_dir)


def test_warehouse_query_skips_redundant_deduplication(spark, stored_awkward):
    assert "row_number" not in get_physical_plan(
        QUERIES["cancellation_summary"](spark, stored_awkward)
    )
