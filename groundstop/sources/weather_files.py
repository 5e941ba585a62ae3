"""Parser for weather archives: one file per station, with a preamble, header and quoted fields."""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    desc,
    get,
    isnull,
    lit,
    nullif,
    regexp_extract,
    replace,
    row_number,
    size,
    split,
    struct,
    substring,
    when,
)

from groundstop.functions.clock import try_make_timestamp
from groundstop.functions.values import any_of, matches, parse_decimal
from groundstop.operators.keys import latest_per_key
from groundstop.operators.tuning import with_column_no_pushdown
from groundstop.operators.vetting import filter_valid
from groundstop.schemas import READING_KEY, READING_MEASURES

# Archive format: the number of lines before the header, and the index of each field that is used.
PREAMBLE_LINES = 6
FIELD_POSITIONS = {
    "local_time": 0,
    "temperature": 1,
    "w_speed": 6,
    "max_gws": 7,
    "w_phenomena": 8,
}

_LINE_ORDER = ("delivery_id", "line_no")

# dd.MM.yyyy HH:mm
_TIME_PATTERN = r"\d\d\.\d\d\.\d{4} \d\d:\d\d"


def station_file_pattern(stations: str = "") -> str:
    """Return the file name regex for whitespace-separated ``stations``, or any station if empty."""
    codes = "|".join(re.escape(code) for code in stations.split())
    return rf"({codes or '.+'})_weather\.csv"


def clean_lines(lines: DataFrame) -> DataFrame:
    """Validate header and data lines, adding ``clean_text`` with the station and selected fields."""
    return _split_fields(lines).drop("_fields")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Clean and parse lines, flagging ``too_few_fields``, ``bad_time`` or ``bad_number``."""
    reading = struct(
        _parse_time(_field("local_time")).alias("local_time"),
        *[parse_decimal(_field(name)).alias(name) for name in READING_MEASURES],
        nullif(_field("w_phenomena"), lit("")).alias("w_phenomena"),
    )
    has_invalid_number = any_of(
        isnull(name) & (_field(name) != "") for name in READING_MEASURES
    )
    parse_error = when(isnull("local_time"), "bad_time").when(
        has_invalid_number, "bad_number"
    )
    return (
        with_column_no_pushdown(_split_fields(lines), "_reading", reading)
        .select("*", "_reading.*")
        .withColumn("problem", coalesce("problem", parse_error))
        .drop("_fields", "_reading")
    )


def is_data_line() -> Column:
    """Return whether a line comes after its file's preamble and header."""
    return col("line_no") > PREAMBLE_LINES + 1


def parse_readings(lines: DataFrame) -> DataFrame:
    """Apply ``parse_lines`` to the data lines only, dropping ``clean_text``."""
    return parse_lines(lines.where(is_data_line())).drop("clean_text")


def get_latest_readings(parsed: DataFrame) -> DataFrame:
    """Return the latest valid reading per station and time, by delivery and then line number."""
    return latest_per_key(filter_valid(parsed), READING_KEY, _LINE_ORDER)


def reject_duplicates(parsed: DataFrame) -> DataFrame:
    """Return all lines, flagging valid ones that ``get_latest_readings`` drops as ``repeated_key``."""
    is_valid = isnull("problem") & is_data_line()
    key_window = Window.partitionBy(*READING_KEY, when(~is_valid, struct(*_LINE_ORDER)))
    is_duplicate = row_number().over(key_window.orderBy(*map(desc, _LINE_ORDER))) > 1
    duplicate_error = when(is_valid & is_duplicate, "repeated_key")
    return parsed.withColumn("problem", coalesce("problem", duplicate_error))


def _split_fields(lines: DataFrame) -> DataFrame:
    """Drop the preamble, strip quotes and split on every semicolon, even within quoted fields."""
    fields = split(replace("line_text", lit('"')), ";")
    has_too_few_fields = size("_fields") <= max(FIELD_POSITIONS.values())
    station = regexp_extract("file_name", "(?s)" + station_file_pattern(), 1)
    clean_text = concat_ws(";", station, *[_field(name) for name in FIELD_POSITIONS])
    body = lines.where(col("line_no") > PREAMBLE_LINES)
    return with_column_no_pushdown(body, "_fields", fields).withColumns(
        {
            "icao_code": station,
            "clean_text": when(~has_too_few_fields, clean_text),
            "problem": when(has_too_few_fields, "too_few_fields"),
        }
    )


def _field(name: str) -> Column:
    return get("_fields", FIELD_POSITIONS[name])


def _parse_time(text: Column) -> Column:
    timestamp = try_make_timestamp(
        day=substring(text, 1, 2),
        month=substring(text, 4, 2),
        year=substring(text, 7, 4),
        hour=substring(text, 12, 2),
        minute=substring(text, 15, 2),
    )
    return when(matches(text, _TIME_PATTERN), timestamp)
