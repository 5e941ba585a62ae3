"""Streaming table definitions: ``state`` for out-of-order batches and ``live`` for metrics."""

from groundstop.functions.flights import scheduled_time
from groundstop.schemas import (
    BOOLEAN,
    DATE,
    DOUBLE,
    FILE_LINES,
    FLIGHT_KEY,
    FLIGHT_VERSION,
    LONG,
    RAW_FLIGHTS,
    RAW_WEATHER,
    READING_KEY,
    READING_VALUES,
    STAGED_FLIGHT_FIELDS,
    PROCESSED_TIME_FIELD,
    TEXT,
    TIMESTAMP,
    Columns,
    select_fields,
)
from groundstop.storage.catalog import FACT_INPUT_FIELDS, is_open_ended
from groundstop.storage.table import TableSpec

# Minimum columns required to derive a departure from a flight report.
_STATUS_COLUMNS = (
    "row_id",
    *FLIGHT_KEY,
    "origin_code",
    "cancelled_flg",
    "cancellation_code",
    "weather_delay_min",
    "processed_dttm",
)
RAW_STATUS_FIELDS: Columns = select_fields(RAW_FLIGHTS, *_STATUS_COLUMNS)
RAW_FACT_INPUT_FIELDS: Columns = {
    name: dtype for name, dtype in RAW_FLIGHTS.items() if name in FACT_INPUT_FIELDS
}


def _flight_status_spec(name: str) -> TableSpec:
    return TableSpec(
        name,
        select_fields(RAW_FLIGHTS | STAGED_FLIGHT_FIELDS, *_STATUS_COLUMNS),
        key=FLIGHT_KEY,
        version=("processed_dttm", "row_id"),
        dated_by=scheduled_time,
    )


FACT_FLIGHTS = TableSpec(
    "state.fact_flights",
    FACT_INPUT_FIELDS,
    key=FLIGHT_KEY,
    version=FLIGHT_VERSION,
    dated_by=scheduled_time,
)

COUNTED_FLIGHTS = _flight_status_spec("state.counted_flights")
DAILY_CANCELLATIONS = TableSpec(
    "live.daily_cancellations",
    {
        "origin_code": TEXT,
        "flight_date": DATE,
        "departure_cnt": LONG,
        "cancelled_cnt": LONG,
        "weather_cnt": LONG,
        "cancel_rate": DOUBLE,
    },
    key=("origin_code", "flight_date"),
    dated_by="flight_date",
)

DELIVERED_READINGS = TableSpec(
    "state.delivered_readings",
    select_fields(RAW_WEATHER | FILE_LINES, *READING_KEY, "delivery_id", "line_no"),
    key=READING_KEY,
    version=("delivery_id", "line_no"),
    dated_by="local_time",
)

_STATION_STATE_COLUMNS: Columns = RAW_WEATHER | {"last_precip_time": TIMESTAMP}
STATION_READINGS = TableSpec(
    "state.station_readings",
    RAW_WEATHER,
    key=READING_KEY,
    version=("processed_dttm",),
    dated_by="local_time",
)
STATION_PERIODS = TableSpec(
    "state.station_periods",
    _STATION_STATE_COLUMNS,
    key=READING_KEY,
    dated_by="local_time",
)
STATION_CONDITIONS = TableSpec("live.station_conditions", _STATION_STATE_COLUMNS)

MATCHED_FLIGHTS = _flight_status_spec("state.matched_flights")
LOCAL_HISTORY = TableSpec(
    "state.local_history",
    {
        "airport_rk": TEXT,
        "valid_from_dttm": TIMESTAMP,
        "valid_to_dttm": TIMESTAMP,
        **select_fields(
            RAW_WEATHER, "local_time", *READING_VALUES, *PROCESSED_TIME_FIELD
        ),
    },
    key=("airport_rk", "valid_from_dttm"),
    dated_by="valid_from_dttm",
    is_open=is_open_ended,
)
WEATHER_MATCHES = TableSpec(
    "live.cancellations_with_weather",
    {
        **select_fields(
            RAW_FLIGHTS, "row_id", "carrier_code", "carrier_flight_num", "origin_code"
        ),
        "sched_local": TIMESTAMP,
        "reading_time": TIMESTAMP,
        **select_fields(RAW_WEATHER, *READING_VALUES),
        "has_precip": BOOLEAN,
    },
    dated_by="sched_local",
)

LOAD_MONITOR = TableSpec(
    "live.load_monitor",
    {
        "feed": TEXT,
        "interval_end": TIMESTAMP,
        "row_cnt": LONG,
        "untimed_cnt": LONG,
        "late_cnt": LONG,
        "min_event_time": TIMESTAMP,
        "max_event_time": TIMESTAMP,
    },
    key=("feed", "interval_end"),
)
