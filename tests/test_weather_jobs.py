"""Tests for the weather ingestion, staging and history jobs."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from groundstop.errors import KeyViolationError, MissingDeliveryError, WarehouseError
from groundstop.functions.clock import Interval
from groundstop.jobs import repairs, upkeep, weather
from groundstop.jobs.airports import file_to_dimension, read_airport_dimension
from groundstop.jobs.history import check_one_open_row, merge_into_history
from groundstop.plans.weather import build_history_entries, build_weather_history
from groundstop.schemas import RAW_WEATHER
from groundstop.storage import catalog
from groundstop.storage.catalog import OPEN_END
from groundstop.storage.periods import PeriodGranularity
from groundstop.storage.warehouse import Warehouse
from tests.made_up import ANCHORAGE, airport_file, deliver, reading, weather_file
from tests.support import at, create_df, collect_sorted

NOW = at("2025-05-01T08:02")
RUN_INTERVAL = Interval.around(NOW)
NOON = "2025-03-31T12:00"
NIGHT = "2025-03-31T23:00"
LATER = "2025-04-20T06:00"


def stage_readings(warehouse, interval_end, *readings):
    warehouse[catalog.ODS_WEATHER].replace(
        create_df(warehouse.spark, readings, RAW_WEATHER)
    )
    weather.stage_weather(warehouse, interval_end)


def read_validity_intervals(warehouse):
    history_df = warehouse[catalog.DDS_WEATHER].read()
    return collect_sorted(history_df, "valid_from_dttm", "valid_to_dttm", "w_speed")


def test_cleans_and_loads_only_selected_stations(warehouse, landing):
    files = {
        "weather/1/JAAA_weather.csv": weather_file(
            reading(NOON, w_phenomena="Снег"), "short"
        ),
        "weather/1/JBBB_weather.csv": weather_file(reading(NOON)),
        "weather/1/JCCC_weather.csv": weather_file(reading(NOON)),
    }
    weather.load_raw_weather(warehouse, deliver(landing, files), NOW, " JAAA\tJCCC ")

    loaded_rows = collect_sorted(
        warehouse[catalog.ODS_WEATHER].read(), "icao_code", "processed_dttm"
    )
    assert loaded_rows == [("JAAA", NOW), ("JCCC", NOW)]
    rejected_rows = collect_sorted(
        warehouse[catalog.REJECTED_WEATHER_LINES].read(), "line_no", "problem"
    )
    assert rejected_rows == [(9, "too_few_fields")]
    folder = warehouse.cleaned_weather.index.read().first().folder
    partition_dir = Path(
        warehouse.cleaned_weather.home.path, folder, "delivery_id=1/icao_code=JAAA"
    )
    assert "".join(
        part.read_text("utf-8") for part in sorted(partition_dir.glob("part-*"))
    ) == ("JAAA;Local time;T;Ff;ff10;WW\nJAAA;31.03.2025 12:00;5.0;1.0;;Снег\n")
    with pytest.raises(MissingDeliveryError, match="JZZZ"):
        weather.load_raw_weather(warehouse, landing, NOW, "JZZZ")


def test_staging_upserts_raw_readings_with_processing_timestamp(warehouse):
    stage_readings(
        warehouse,
        RUN_INTERVAL.start,
        reading(NOON, 1.0),
        reading(NIGHT, 2.0),
        reading(LATER, 3.0),
    )
    for _ in range(2):
        stage_readings(
            warehouse,
            RUN_INTERVAL.end,
            reading(NIGHT, float("nan")),
            reading(LATER, 3.0),
        )
        staged_df = warehouse[catalog.STG_WEATHER].read()
        assert collect_sorted(staged_df, "local_time", "w_speed", "processed_dttm") == [
            (at(NOON), 1.0, RUN_INTERVAL.start),
            (at(NIGHT), None, RUN_INTERVAL.end),
            (at(LATER), 3.0, RUN_INTERVAL.end),
        ]


def test_history_load_quarantines_dst_collisions_and_unknown_stations(with_airports):
    colliding_readings = [
        reading(f"2024-11-03T{hour:02}:30", hour, "JAAA") for hour in (9, 10)
    ]
    stage_readings(
        with_airports,
        RUN_INTERVAL.start,
        *colliding_readings,
        reading(NOON, station="JZZZ"),
    )
    for _ in range(2):
        weather.load_history(with_airports, RUN_INTERVAL)
        assert read_validity_intervals(with_airports) == [
            (at("2024-11-03T01:30"), OPEN_END, 10.0)
        ]
        rejected_df = with_airports[catalog.REJECTED_READINGS].read()
        assert collect_sorted(rejected_df, "icao_code", "w_speed", "problem") == [
            ("JAAA", 9.0, "clock_change"),
            ("JZZZ", 1.0, "no_airport"),
        ]


def test_recovers_quarantined_readings_for_newly_added_station(with_airports, landing):
    colliding_readings = [
        reading(f"2024-11-03T{hour:02}:30", hour, "JNEW") for hour in (9, 10)
    ]
    other_readings = [reading(NOON, 1, "JNEW"), reading(NOON, 3, "JNOT")]
    stage_readings(
        with_airports, RUN_INTERVAL.start, *colliding_readings, *other_readings
    )
    weather.update_history(with_airports, RUN_INTERVAL)
    airport_lines = airport_file(ANCHORAGE | {"icao_code": "JNEW"})
    file_to_dimension(
        with_airports, deliver(landing, {"airports.csv": airport_lines}), NOW
    )
    # Merge a correction into the history first; recovery must not overwrite it.
    stage_readings(with_airports, RUN_INTERVAL.end, reading(NOON, 2, "JNEW"))
    weather.update_history(with_airports, RUN_INTERVAL.following())

    assert collect_sorted(repairs.recover_readings(with_airports), "w_speed") == [
        (10.0,)
    ]
    assert read_validity_intervals(with_airports) == [
        (at("2024-11-03T01:30"), at("2025-03-31T04:00"), 10.0),
        (at("2025-03-31T04:00"), OPEN_END, 2.0),
    ]
    rejected_rows = collect_sorted(
        with_airports[catalog.REJECTED_READINGS].read(), "w_speed", "problem"
    )
    assert rejected_rows == [(3.0, "no_airport"), (9.0, "clock_change")]
    assert repairs.recover_readings(with_airports).isEmpty()


def test_rebuild_fails_when_history_exists_but_staging_is_empty(spark, with_airports):
    readings_df = create_df(spark, [reading(NOON)], RAW_WEATHER)
    airports_df = read_airport_dimension(with_airports)
    with_airports[catalog.DDS_WEATHER].replace(
        build_weather_history(readings_df, airports_df)
    )
    with pytest.raises(WarehouseError, match="stg.weather is empty"):
        repairs.rebuild_conformed(with_airports, NOW)


def test_load_history_does_not_close_previous_open_row(with_airports):
    for interval, reading_time in (
        (RUN_INTERVAL, NOON),
        (RUN_INTERVAL.following(), LATER),
    ):
        stage_readings(with_airports, interval.start, reading(reading_time))
        weather.load_history(with_airports, interval)
    assert [valid_to for _, valid_to, _ in read_validity_intervals(with_airports)] == [
        OPEN_END,
        OPEN_END,
    ]
    with pytest.raises(KeyViolationError, match="BBB has 2 open rows"):
        check_one_open_row(with_airports[catalog.DDS_WEATHER].read())
    with pytest.raises(
        KeyViolationError, match="overlap at BBB after 2025-03-31 12:00"
    ):
        upkeep.check_tables(with_airports)


def test_later_files_close_split_and_correct_stored_intervals(with_airports, landing):
    initial_files = {
        "weather/1/JBBB_weather.csv": weather_file(reading(NOON, 1), reading(LATER, 2))
    }
    weather.files_to_history(with_airports, deliver(landing, initial_files), NOW)
    latest_time = "2025-06-01T00:00"
    late_file = weather_file(
        reading(latest_time, 5), reading(LATER, 4), reading(NIGHT, 3)
    )
    deliver(landing, {"weather/2/JBBB_weather.csv": late_file})
    weather.files_to_history(with_airports, landing, NOW + timedelta(hours=1))
    assert read_validity_intervals(with_airports) == [
        (at(NOON), at(NIGHT), 1.0),
        (at(NIGHT), at(LATER), 3.0),
        (at(LATER), at(latest_time), 4.0),
        (at(latest_time), OPEN_END, 5.0),
    ]


@pytest.mark.parametrize("grain", list(PeriodGranularity))
@pytest.mark.parametrize("as_if_large", [False, True])
def test_merging_out_of_order_batches_matches_full_build(
    spark, with_airports, tmp_path, monkeypatch, grain, as_if_large
):
    if as_if_large:
        monkeypatch.setattr("groundstop.jobs.history.SMALL_TABLE_BYTES", 0)
    rng = random.Random(5)
    airports_df = read_airport_dimension(with_airports)
    days = [datetime(1960, 1, 1), datetime(2200, 1, 1)]
    days += [datetime(2025, month, day) for month in (1, 2, 5, 9) for day in (1, 28)]
    timestamps = [day + timedelta(hours=hour) for day in days for hour in (0, 12)]
    readings = [
        reading(
            rng.choice(timestamps).isoformat(),
            n,
            rng.choice(["JAAA", "JBBB"]),
            f"{2000 + n}-01-01",
        )
        for n in range(24)
    ]
    rng.shuffle(readings)

    table = Warehouse(spark, str(tmp_path / "merged"), grain)[catalog.DDS_WEATHER]
    for start in range(0, len(readings), 3):
        batch_df = create_df(spark, readings[start : start + 3], RAW_WEATHER)
        merge_into_history(
            table, build_history_entries(batch_df, airports_df, with_airports.shift)
        )
    expected_df = build_weather_history(
        create_df(spark, readings, RAW_WEATHER), airports_df
    )
    assert collect_sorted(table.read()) == collect_sorted(
        expected_df, *catalog.DDS_WEATHER.columns
    )
