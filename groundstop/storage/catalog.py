"""Warehouse table definitions, grouped by layer.

``ods`` holds the latest raw load, ``stg`` the latest row per key, ``dds`` the conformed
dimension, facts and history, and ``dm`` the data marts. Rejected records go to ``quarantine``
with the reason in ``problem``, and warnings go to ``audit``.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import col

from groundstop.functions.clock import timestamp_lit
from groundstop.functions.flights import DELAY_CAUSES, scheduled_time
from groundstop.schemas import (
    BOOLEAN,
    DOUBLE,
    FILE_KEY,
    FILE_LINES,
    FLIGHT_FIELDS,
    FLIGHT_KEY,
    FLIGHT_LINEAGE,
    FLIGHT_VERSION,
    INT,
    LONG,
    RAW_AIRPORTS,
    RAW_FLIGHTS,
    RAW_WEATHER,
    READING_KEY,
    STAGED_FLIGHT_FIELDS,
    PROCESSED_TIME_FIELD,
    TEXT,
    TIMESTAMP,
    Columns,
    select_fields,
)
from groundstop.storage.table import TableSpec

# Staged flight columns required to build the fact tables.
FACT_INPUT_FIELDS: Columns = (
    select_fields(
        STAGED_FLIGHT_FIELDS,
        *FLIGHT_KEY,
        "tail_num",
        "origin_code",
        "dest_code",
        "cancelled_flg",
        "cancellation_code",
        "distance",
        *DELAY_CAUSES,
    )
    | PROCESSED_TIME_FIELD
    | FLIGHT_LINEAGE
)
_PROBLEM_FIELD: Columns = {"problem": TEXT}

# Sentinel end date for an airport's current history row.
OPEN_END = datetime(5999, 1, 1)


def is_open_ended() -> Column:
    """Return a predicate that matches each airport's current history row."""
    return col("valid_to_dttm") == timestamp_lit(OPEN_END)


ODS_AIRPORT = TableSpec("ods.airport", RAW_AIRPORTS)
ODS_FLIGHTS = TableSpec(
    "ods.flights",
    select_fields(FLIGHT_LINEAGE, "delivery_id", "year_month", "line_no") | RAW_FLIGHTS,
)
ODS_WEATHER = TableSpec(
    "ods.weather", RAW_WEATHER, key=(*READING_KEY, "processed_dttm")
)

STG_FLIGHTS = TableSpec(
    "stg.flights",
    STAGED_FLIGHT_FIELDS | PROCESSED_TIME_FIELD | FLIGHT_LINEAGE,
    key=FLIGHT_KEY,
    version=FLIGHT_VERSION,
    dated_by=scheduled_time,
)
# Rows staged in each run interval. Fact loads read this table instead of stg.flights, so a
# lagging load still sees the versions that later intervals have overwritten.
# Rollbacks also restore those versions from this table.
STG_FLIGHT_BATCHES = TableSpec(
    "stg.flight_batches",
    STG_FLIGHTS.columns,
    key=("processed_dttm", *FLIGHT_KEY),
    version=FLIGHT_VERSION,
    dated_by="processed_dttm",
)
STG_WEATHER = TableSpec(
    "stg.weather",
    RAW_WEATHER | {"loaded_dttm": TIMESTAMP},
    key=READING_KEY,
    version=("processed_dttm", "loaded_dttm"),
    dated_by="local_time",
)

DDS_AIRPORT = TableSpec(
    "dds.airport",
    {
        "airport_rk": TEXT,
        "icao_code": TEXT,
        "iata_code": TEXT,
        "airport_type_code": TEXT,
        "airport_nm": TEXT,
        "elevation_ft": DOUBLE,
        "country_iso_code": TEXT,
        "region_iso_code": TEXT,
        "region_nm": TEXT,
        "city_nm": TEXT,
        "city_code": TEXT,
        "time_zone": TEXT,
        "is_usable": BOOLEAN,
        **PROCESSED_TIME_FIELD,
    },
    key=("airport_rk",),
)
DDS_COMPLETED = TableSpec(
    "dds.completed_flights",
    {
        "carrier_flight_num": TEXT,
        "flight_dttm_local": TIMESTAMP,
        "origin_airport_dk": TEXT,
        "dest_airport_dk": TEXT,
        "carrier_code": TEXT,
        "tail_num": TEXT,
        "distance_m": DOUBLE,
        "dep_delay_min": INT,
        "delay_reasons_code": TEXT,
        **PROCESSED_TIME_FIELD,
        **FLIGHT_LINEAGE,
    },
    key=(
        "carrier_flight_num",
        "flight_dttm_local",
        "origin_airport_dk",
        "carrier_code",
    ),
    version=FLIGHT_VERSION,
    dated_by="flight_dttm_local",
)
_CANCELLATION_KEY = ("carrier_flight_num", "sched_dttm_local", "origin_airport_dk")
_CANCELLATION_FIELDS: Columns = {
    "carrier_flight_num": TEXT,
    "sched_dttm_local": TIMESTAMP,
    "origin_airport_dk": TEXT,
    "dest_airport_dk": TEXT,
    "carrier_code": TEXT,
}
DDS_CANCELLED = TableSpec(
    "dds.cancelled_flights",
    _CANCELLATION_FIELDS
    | {"cancellation_code": TEXT}
    | PROCESSED_TIME_FIELD
    | FLIGHT_LINEAGE,
    key=_CANCELLATION_KEY,
    version=FLIGHT_VERSION,
    dated_by="sched_dttm_local",
)
WEATHER_CONDITION_FIELDS: Columns = {
    "w_speed": DOUBLE,
    "max_gws": DOUBLE,
    "t_deg": DOUBLE,
    "w_phenomena": TEXT,
}
DDS_WEATHER = TableSpec(
    "dds.weather",
    {
        "airport_rk": TEXT,
        **WEATHER_CONDITION_FIELDS,
        "valid_from_dttm": TIMESTAMP,
        "valid_to_dttm": TIMESTAMP,
        **PROCESSED_TIME_FIELD,
        "local_time": TIMESTAMP,
    },
    key=("airport_rk", "valid_from_dttm"),
    version=("processed_dttm",),
    dated_by="valid_from_dttm",
    costly_batches=True,
    is_open=is_open_ended,
)

AIRPORT_NAME_FIELDS: Columns = {"airport_nm": TEXT, "city_nm": TEXT, "region_nm": TEXT}
DM_CANCELLED_BASE = TableSpec(
    "dm.cancelled_base",
    _CANCELLATION_FIELDS
    | {"cancellation_code": TEXT, "reason": TEXT}
    | AIRPORT_NAME_FIELDS,
    key=_CANCELLATION_KEY,
    dated_by="sched_dttm_local",
)
DM_CANCELLED_DUE_WEATHER = TableSpec(
    "dm.cancelled_due_weather",
    {
        **_CANCELLATION_FIELDS,
        **AIRPORT_NAME_FIELDS,
        "valid_from_dttm": TIMESTAMP,
        **WEATHER_CONDITION_FIELDS,
        "has_precip": BOOLEAN,
    },
    key=_CANCELLATION_KEY,
    dated_by="sched_dttm_local",
)
DM_AIRPORT_DASHBOARD = TableSpec(
    "dm.airport_dashboard",
    {
        "origin_code": TEXT,
        "flight_month": TEXT,
        "departure_cnt": LONG,
        "carrier_cnt": LONG,
        "weather_cnt": LONG,
        "nas_cnt": LONG,
        "security_cnt": LONG,
        "unknown_cnt": LONG,
        "cancel_rate": DOUBLE,
        "weather_delayed_cnt": LONG,
        "weather_delay_total": LONG,
        "avg_temperature": DOUBLE,
        "avg_w_speed": DOUBLE,
        "top_gust": DOUBLE,
        "precip_share": DOUBLE,
    },
)


def _rejected_lines_spec(name: str) -> TableSpec:
    return TableSpec(
        name,
        FILE_LINES | _PROBLEM_FIELD | PROCESSED_TIME_FIELD,
        key=(*FILE_KEY, "line_no"),
        version=("processed_dttm",),
        costly_batches=True,
    )


REJECTED_AIRPORT_LINES = _rejected_lines_spec("quarantine.airport_lines")
REJECTED_FLIGHT_LINES = _rejected_lines_spec("quarantine.flight_lines")
REJECTED_WEATHER_LINES = _rejected_lines_spec("quarantine.weather_lines")
REJECTED_AIRPORTS = TableSpec("quarantine.airports", RAW_AIRPORTS | _PROBLEM_FIELD)
REJECTED_RAW_FLIGHTS = TableSpec(
    "quarantine.raw_flights",
    FLIGHT_FIELDS | FLIGHT_LINEAGE | _PROBLEM_FIELD | PROCESSED_TIME_FIELD,
    key=FLIGHT_VERSION,
    dated_by="loaded_dttm",
    key_may_be_null=True,
    costly_batches=True,
)
REJECTED_STAGED_FLIGHTS = TableSpec(
    "quarantine.staged_flights",
    FACT_INPUT_FIELDS | _PROBLEM_FIELD,
    key=FLIGHT_KEY,
    version=FLIGHT_VERSION,
    dated_by=scheduled_time,
    costly_batches=True,
)
WITHDRAWN_FLIGHTS = TableSpec(
    "quarantine.withdrawn_flights",
    STG_FLIGHTS.columns | _PROBLEM_FIELD,
    key=STG_FLIGHT_BATCHES.key,
    dated_by="processed_dttm",
)
REJECTED_READINGS = TableSpec(
    "quarantine.readings",
    RAW_WEATHER | _PROBLEM_FIELD,
    key=READING_KEY,
    version=("processed_dttm",),
    dated_by="local_time",
    costly_batches=True,
)

FLIGHT_WARNINGS = TableSpec(
    "audit.flight_warnings",
    PROCESSED_TIME_FIELD
    | select_fields(FLIGHT_FIELDS, *FLIGHT_KEY)
    | {"row_cnt": LONG, "out_of_range_cnt": LONG},
    key=("processed_dttm", *FLIGHT_KEY),
    dated_by="processed_dttm",
    costly_batches=True,
)
FLIGHT_FILE_VERDICTS = TableSpec(
    "audit.flight_files",
    {
        **select_fields(FILE_LINES, *FILE_KEY),
        "data_line_cnt": LONG,
        "bad_line_cnt": LONG,
        "first_bad_line_no": LONG,
        "verdict": TEXT,
    },
)
LOADED_FILES = TableSpec(
    "audit.loaded_files",
    {"path": TEXT, "modified_ms": LONG, "size": LONG},
    key=("path",),
)
DELIVERIES = TableSpec(
    "audit.deliveries",
    {
        "feed": TEXT,
        **select_fields(FILE_LINES, *FILE_KEY),
        "modified_ms": LONG,
        "size": LONG,
        "run_no": INT,
        "read_cnt": LONG,
        "rejected_cnt": LONG,
        "applied_cnt": LONG,
    },
    key=("feed", *FILE_KEY),
)
CLEANED_WEATHER = TableSpec(
    "audit.cleaned_weather",
    {"delivery_id": LONG, "icao_code": TEXT, "folder": TEXT},
    key=("delivery_id", "icao_code"),
)
