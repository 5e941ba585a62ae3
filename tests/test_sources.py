"""Test reading and parsing source files. The lines are synthetic, and many are deliberately malformed."""

import gzip
import os

import pytest

from groundstop.errors import MissingDeliveryError
from groundstop.schemas import DOUBLE, FILE_LINES, INT, TEXT
from groundstop.sources import flight_files, weather_files
from groundstop.sources.delimited import parse_csv
from groundstop.sources.landing import AIRPORTS, FLIGHTS, WEATHER, read_lines
from groundstop.streaming.replay import NUM_BATCHES, Recording
from tests.made_up import (
    APRIL_FILE,
    MARCH_FILE,
    deliver,
    flight,
    flight_file,
    reading,
    weather_file,
)
from tests.support import at, create_df, settings, collect_sorted, write_tables

FIELDS = {"name": TEXT, "count": INT, "size": DOUBLE}


def numbered(spark, files):
    rows = [
        (delivery_id, file_name, line_no, text)
        for (delivery_id, file_name), lines in files.items()
        for line_no, text in enumerate(lines, 1)
    ]
    return create_df(spark, rows, FILE_LINES)


def test_parse_csv_maps_fields_by_position(spark):
    cases = {
        "plain,1,2.5": ("plain", 1, 2.5),
        ",,": (None, None, None),
        '"",-7,1e3': ("", -7, 1000.0),
        '"a, ""b""","+3", .5 ': ('a, "b"', 3, 0.5),
        " Pädded 😀 , 007 ,-0": (" Pädded 😀 ", 7, 0.0),
        '#not a comment\\,2147483647,"5."': ("#not a comment\\", 2147483647, 5.0),
        '"ends in \\",,': ("ends in \\", None, None),
        "null,,": ("null", None, None),
        '"' + 'x""' * 50_000 + '",,': ('x"' * 50_000, None, None),
    }
    parsed_df = parse_csv(
        create_df(spark, [(text,) for text in cases], {"line_text": TEXT}), FIELDS
    )
    assert collect_sorted(parsed_df) == sorted(
        (text, *values, None) for text, values in cases.items()
    )


def test_parse_csv_flags_malformed_lines_with_rejection_reason(spark):
    cases = dict.fromkeys(
        ['"open,1,2', 'in"side,1,2', '"a" ,1,2', ' "a",1,2'], "bad_quoting"
    )
    cases |= dict.fromkeys(["", "a,1", "a,1,2,", '"a,1",2'], "field_count")
    cases |= dict.fromkeys(
        ["a,1.0,2", "a,2147483648,2", 'a,"",2', "a, ,2"], "bad_number"
    )
    cases |= dict.fromkeys(
        ["a,1,NaN", "a,1,1e999", "a,1,2d", "name,count,size"], "bad_number"
    )
    parsed_df = parse_csv(
        create_df(spark, [(text,) for text in cases], {"line_text": TEXT}), FIELDS
    )
    assert collect_sorted(parsed_df, "line_text", "problem") == sorted(cases.items())


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path, line_end):
    lines = [f"línea {n}" * (n % 7) for n in range(1, 2001)]
    files = {f"flights/7/{APRIL_FILE}": lines, f"flights/8/{APRIL_FILE}": ["x"]}
    landing = deliver(tmp_path, files, line_end)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        actual = collect_sorted(read_lines(spark, landing, FLIGHTS), *FILE_LINES)
    assert actual == [
        *[(7, APRIL_FILE, n, text) for n, text in enumerate(lines, 1)],
        (8, APRIL_FILE, 1, "x"),
    ]


def test_file_outside_delivery_folder_uses_mtime_as_delivery_id(spark, tmp_path):
    landing = deliver(tmp_path, {"weather/Ж +%_weather.csv": ["only line"]})
    os.utime(tmp_path / "weather/Ж +%_weather.csv", (0, 1_700_000_000))
    actual = collect_sorted(read_lines(spark, landing, WEATHER), *FILE_LINES)
    assert actual == [(1_700_000_000_000, "Ж +%_weather.csv", 1, "only line")]


def test_reads_only_files_matching_pattern(spark, tmp_path):
    names = [
        APRIL_FILE,
        MARCH_FILE,
        f"{APRIL_FILE}.bak",
        f"x{APRIL_FILE}",
        "T_ONTIME_REPORTING-2025-4.csv",
    ]
    landing = deliver(tmp_path, {f"flights/1/{name}": ["header"] for name in names})
    (tmp_path / f"flights/1/{APRIL_FILE}.gz").write_bytes(gzip.compress(b"header\n"))

    def read_file_names(year_month):
        pattern = flight_files.monthly_file_pattern(year_month)
        return collect_sorted(read_lines(spark, landing, FLIGHTS, pattern), "file_name")

    assert read_file_names("2025-04") == [(APRIL_FILE,)]
    assert read_file_names(None) == [(MARCH_FILE,), (APRIL_FILE,)]
    with pytest.raises(ValueError, match="yyyy-MM"):
        flight_files.monthly_file_pattern("2025-4")


def test_non_matching_file_is_not_opened(spark, tmp_path):
    files = {
        f"flights/1/{APRIL_FILE}": ["header"],
        f"flights/1/{MARCH_FILE}.gz": ["no gzip data"],
    }
    lines_df = read_lines(
        spark, deliver(tmp_path, files), FLIGHTS, flight_files.monthly_file_pattern()
    )
    assert collect_sorted(lines_df, "file_name") == [(APRIL_FILE,)]


def test_absent_feed_raises_missing_delivery_error(spark, tmp_path):
    with pytest.raises(MissingDeliveryError, match="airports.csv"):
        read_lines(spark, str(tmp_path), AIRPORTS)


def test_lines_table_round_trips_through_text_files(spark, tmp_path):
    files = {
        (3, APRIL_FILE): [f"line {n}" for n in range(300)],
        (-1, "odd: name=é.csv"): ["", "b", ""],
    }
    lines_df = numbered(spark, files)
    folder = write_tables(
        tmp_path, flight_lines=[row.asDict() for row in lines_df.collect()]
    )
    recording = Recording.of_files(read_lines(spark, folder, FLIGHTS))
    for batch_id in range(NUM_BATCHES):
        recording.deliver(batch_id)
    feed = FLIGHTS._replace(files="inbox")
    assert collect_sorted(
        read_lines(spark, recording.folder.path, feed), *FILE_LINES
    ) == collect_sorted(lines_df)


def test_one_malformed_line_rejects_entire_file(spark):
    files = {
        (1, APRIL_FILE): flight_file(flight(1), flight(2)),
        (2, APRIL_FILE): flight_file(flight(1), "cut,off", flight(2), ""),
        (3, APRIL_FILE): flight_file(),
        (3, "notes.txt"): ["header", "text"],
    }
    assert collect_sorted(
        flight_files.validate_flight_files(numbered(spark, files))
    ) == [
        (1, APRIL_FILE, 2, 0, None, "loaded"),
        (2, APRIL_FILE, 4, 2, 3, "rejected"),
        (3, APRIL_FILE, 0, 0, None, "loaded"),
        (3, "notes.txt", 1, 1, 2, "ignored"),
    ]


def test_quotes_are_stripped_before_splitting_weather_lines(spark):
    noon_reading = reading(
        "2025-04-01T12:00", max_gws=9, w_phenomena="Rain; later snow"
    )
    lines_df = numbered(
        spark, {(1, "JBBB_weather.csv"): weather_file(noon_reading, "a;b")}
    )
    assert collect_sorted(
        weather_files.clean_lines(lines_df), "line_no", "clean_text", "problem"
    )[:2] == [
        (7, "JBBB;Local time;T;Ff;ff10;WW", None),
        (8, "JBBB;01.04.2025 12:00;5.0;1.0;9;Rain", None),
    ]


def test_each_weather_line_is_loaded_or_rejected(spark):
    noon = "2025-04-01T12:00"
    night = "2025-04-01T23:00"
    first_delivery = [
        reading(noon, 1),
        reading(night, 2),
        reading(night, 3),
        "31.04.2025 10:00;;;;;;;;",
        "",
    ]
    files = {
        (1, "JBBB_weather.csv"): weather_file(*first_delivery),
        (2, "JBBB_weather.csv"): weather_file(reading(noon, 4), reading(night, "4,5")),
    }
    parsed_df = weather_files.parse_readings(numbered(spark, files))
    loaded = collect_sorted(
        weather_files.get_latest_readings(parsed_df), "local_time", "w_speed", "max_gws"
    )
    assert loaded == [(at(noon), 4.0, None), (at(night), 3.0, None)]
    rejected_df = weather_files.reject_duplicates(parsed_df).where(
        "problem IS NOT NULL"
    )
    assert collect_sorted(rejected_df, "delivery_id", "line_no", "problem") == [
        (1, 8, "repeated_key"),
        (1, 9, "repeated_key"),
        (1, 11, "bad_time"),
        (1, 12, "too_few_fields"),
        (2, 9, "bad_number"),
    ]
