"""Schemas for the three feeds: airports, flights and weather readings."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

Columns = dict[str, DataType]

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()

# The fields of the airport file, in file order.
AIRPORT_FIELDS: Columns = {
    "icao_code": TEXT,
    "iata_code": TEXT,
    "type": TEXT,
    "name": TEXT,
    "elevation_ft": INT,
    "iso_country": TEXT,
    "iso_region": TEXT,
    "region_name": TEXT,
    "city_name": TEXT,
    "city_code": TEXT,
    "time_zone": TEXT,
}

# The fields of a monthly flight file, in file order.
FLIGHT_FIELDS: Columns = {
    "year": INT,
    "month": INT,
    "flight_dt": TEXT,
    "carrier_code": TEXT,
    "tail_num": TEXT,
    "carrier_flight_num": TEXT,
    "origin_code": TEXT,
    "origin_city_name": TEXT,
    "dest_code": TEXT,
    "dest_city_name": TEXT,
    "scheduled_dep_tm": TEXT,
    "actual_dep_tm": TEXT,
    "dep_delay_min": DOUBLE,
    "dep_delay_group_num": DOUBLE,
    "wheels_off_tm": TEXT,
    "wheels_on_tm": TEXT,
    "scheduled_arr_tm": TEXT,
    "actual_arr_tm": TEXT,
    "arr_delay_min": DOUBLE,
    "arr_delay_group_num": DOUBLE,
    "cancelled_flg": DOUBLE,
    "cancellation_code": TEXT,
    "flights_cnt": DOUBLE,
    "distance": DOUBLE,
    "distance_group_num": DOUBLE,
    "carrier_delay_min": DOUBLE,
    "weather_delay_min": DOUBLE,
    "nas_delay_min": DOUBLE,
    "security_delay_min": DOUBLE,
    "late_aircraft_delay_min": DOUBLE,
}
FLIGHT_KEY = ("flight_dt", "scheduled_dep_tm", "carrier_code", "carrier_flight_num")
FLIGHT_VALUES = tuple(name for name in FLIGHT_FIELDS if name not in FLIGHT_KEY)

# Measures arrive as decimals ("15.00") but represent integers.
FLIGHT_MEASURES = tuple(
    name for name, dtype in FLIGHT_FIELDS.items() if dtype == DOUBLE
)
STAGED_FLIGHT_FIELDS: Columns = FLIGHT_FIELDS | dict.fromkeys(FLIGHT_MEASURES, INT)

# Lineage columns for a flight record. Records read from files have the first three; records from a
# raw table have a row_id.
FLIGHT_LINEAGE: Columns = {
    "delivery_id": LONG,
    "year_month": TEXT,
    "line_no": LONG,
    "loaded_dttm": TIMESTAMP,
    "row_id": LONG,
}
# Sort order for picking the latest record. A file modified in place supersedes its earlier load.
FLIGHT_VERSION = ("delivery_id", "year_month", "loaded_dttm", "line_no", "row_id")

READING_FIELDS: Columns = {
    "icao_code": TEXT,
    "local_time": TIMESTAMP,
    "temperature": DOUBLE,
    "w_speed": DOUBLE,
    "max_gws": DOUBLE,
    "w_phenomena": TEXT,
}
READING_KEY = ("icao_code", "local_time")
READING_MEASURES = ("temperature", "w_speed", "max_gws")
READING_VALUES = (*READING_MEASURES, "w_phenomena")

PROCESSED_TIME_FIELD: Columns = {"processed_dttm": TIMESTAMP}

RAW_AIRPORTS: Columns = {"row_id": LONG} | AIRPORT_FIELDS
RAW_FLIGHTS: Columns = {"row_id": LONG} | FLIGHT_FIELDS | PROCESSED_TIME_FIELD
RAW_WEATHER: Columns = READING_FIELDS | PROCESSED_TIME_FIELD

FILE_KEY = ("delivery_id", "file_name")
FILE_LINES: Columns = {
    "delivery_id": LONG,
    "file_name": TEXT,
    "line_no": LONG,
    "line_text": TEXT,
}


def to_struct_type(columns: Columns) -> StructType:
    """Convert a mapping of column names to data types into a Spark schema."""
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


def select_fields(columns: Columns, *names: str) -> Columns:
    """Return the subset of ``columns`` with the given names."""
    return {name: columns[name] for name in names}
