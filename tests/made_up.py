"""Synthetic test data: airports and builders for flights, weather readings and source files."""

from pathlib import Path

from groundstop.schemas import AIRPORT_FIELDS, FLIGHT_FIELDS
from tests.support import at

ANCHORAGE = {
    "icao_code": "JAAA",
    "iata_code": "AAA",
    "name": "North Field",
    "city_name": "Northtown",
    "region_name": "North",
    "time_zone": "America/Anchorage",
}
GREENWICH = {
    "icao_code": "JBBB",
    "iata_code": "BBB",
    "name": "Zero Field",
    "time_zone": "UTC",
}
AIRPORTS = [airport | {"row_id": n} for n, airport in enumerate([ANCHORAGE, GREENWICH])]

APRIL_FILE = "T_ONTIME_REPORTING-2025-04.csv"
MARCH_FILE = "T_ONTIME_REPORTING-2025-03.csv"


def flight(number, day="04/10/2025", clock="1000", **changes):
    """Build a record for a completed flight from AAA to BBB."""
    return {
        "year": int(day[-4:]),
        "month": int(day.partition("/")[0]),
        "flight_dt": f"{day} 12:00:00 AM",
        "scheduled_dep_tm": clock,
        "carrier_code": "ZZ",
        "carrier_flight_num": str(number),
        "tail_num": "N1",
        "origin_code": "AAA",
        "dest_code": "BBB",
        "cancelled_flg": 0.0,
    } | changes


def cancellation(number, code="B", **changes):
    """Build a record for a cancelled flight from AAA to BBB. The reason defaults to weather."""
    return flight(number, **{"cancelled_flg": 1.0, "cancellation_code": code} | changes)


def load(processed_at, *records, first_row_id=0):
    """Build the raw rows of one load by adding row IDs and a load timestamp to flight records."""
    return [
        record | {"row_id": row_id, "processed_dttm": at(processed_at)}
        for row_id, record in enumerate(records, first_row_id)
    ]


def reading(time, wind=1.0, station="JBBB", loaded="2025-05-01T00:00", **changes):
    """Build a raw weather reading, with calm conditions by default."""
    return {
        "icao_code": station,
        "local_time": at(time),
        "temperature": 5.0,
        "w_speed": wind,
        "processed_dttm": at(loaded),
    } | changes


def airport_file(*airports):
    """Return the lines of an airport CSV file. Strings are included verbatim."""
    return _csv_file(AIRPORT_FIELDS, airports)


def flight_file(*records):
    """Return the lines of a monthly flight CSV file. Strings are included verbatim."""
    return _csv_file(FLIGHT_FIELDS, records)


def weather_file(*readings):
    """Return the lines of a weather station's archive file. Strings are included verbatim."""

    def format_row(row):
        fields = [f"{row['local_time']:%d.%m.%Y %H:%M}", row["temperature"], *[""] * 4]
        fields += [
            row["w_speed"],
            row.get("max_gws", ""),
            row.get("w_phenomena", ""),
            *[""] * 4,
        ]
        return "".join(f'"{field}";' for field in fields)

    header = '"Local time";"T";"P0";"P";"U";"DD";"Ff";"ff10";"WW";"W1";"c";"VV";"Td";'
    lines = [row if isinstance(row, str) else format_row(row) for row in readings]
    return ["# Made-up station", "no hash here", "", "#", "#", "#", header, *lines]


def deliver(landing_dir, files, line_ending="\n"):
    """Write files to the landing directory from a mapping of relative path to lines."""
    for relative_path, lines in files.items():
        path = Path(landing_dir) / relative_path
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes("".join(line + line_ending for line in lines).encode())
    return str(landing_dir)


def _csv_file(columns, rows):
    def format_row(row):
        return ",".join(
            "" if row.get(name) is None else f'"{row[name]}"' for name in columns
        )

    return [
        ",".join(columns),
        *[row if isinstance(row, str) else format_row(row) for row in rows],
    ]
