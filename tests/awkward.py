"""Generate a small test dataset with a high proportion of edge cases.

All airports, flights and readings are synthetic, and many lines are deliberately malformed.
Low-cardinality values produce duplicate keys, and the dates span DST transitions and month ends.
"""

import random
from datetime import date, datetime, time, timedelta

from groundstop.functions.flights import DELAY_CAUSES
from groundstop.schemas import AIRPORT_FIELDS, FLIGHT_FIELDS, FLIGHT_KEY
from tests.support import at, write_tables

NAN, INFINITY = float("nan"), float("inf")

AIRPORTS = [
    ("JQHB", "QHB", "America/Anchorage"),
    ("JQNF", "QNF", "America/Chicago"),
    ("JQMV", "QMV", "Australia/Lord_Howe"),
    ("JQDL", "QDL", "America/Havana"),
    ("JKIR", "KIR", "Pacific/Kiritimati"),
    ("JDRY", "DRY", "UTC"),
    ("JQNF", "DUP", "Europe/Berlin"),
    ("KQHB", "QHB", "Asia/Tokyo"),
    ("AQNF", "QNF", "america/chicago"),
    ("JBAD", "BAD", "America/Nowhere"),
    ("JOFF", "OFF", "+02:00"),
    ("JPST", "PST", "PST"),
    ("JNUL", "NUL", None),
    ("JNOI", None, "UTC"),
    ("JEMP", "", "UTC"),
    ("", "NOI", "UTC"),
    (None, "NOI", "UTC"),
    ("FAR TOO LONG", "LNG", "UTC"),
]
NAMES = ['The "Old", Field', " Pädded ", "", None, '"', "back\\slash", "😀" * 100]
CODES = (
    ["QHB"] * 12
    + ["QNF", "QMV", "QDL"] * 5
    + ["KIR", "DRY", "BAD", "NEW", "qhb", "", None]
)
STATIONS = (
    ["JQHB"] * 6
    + ["JQNF", "JQMV", "JQDL"] * 2
    + ["JKIR", "KQHB", "JBAD", "JNEW", "JNOI"]
)
DAYS = [
    date.fromisoformat(day)
    for day in """2024-10-05 2024-10-06 2024-10-31 2024-11-01 2024-11-02 2024-11-03 2024-11-03
    2025-01-31 2025-02-01 2025-03-01 2025-03-08 2025-03-09 2025-03-09""".split()
]
LOAD_TIMES = [
    at(timestamp)
    for timestamp in """2024-11-12T09:00 2024-11-12T09:04:59.999999 2024-11-12T09:05 2025-02-01T00:00
    2025-02-11T08:29:59 2025-02-11T08:30 2025-02-11T08:35 2025-02-28T23:59:59 2025-03-01T00:00
    2025-03-09T02:31 2025-03-11T14:20 2025-03-11T14:24:30 2025-03-15T00:00
    2025-04-20T10:01""".split()
]
PHENOMENA = [None] * 6 + [
    "",
    " , ",
    "Light RAIN, mist",
    "mist,light rain , Mist",
    "Heavy snow",
    "ТУМАН, Fog",
    "none",
    "\tice pellets",
]


def write_data_folder(folder, seed, num_flights=1500, num_readings=900):
    """Write all six input tables. The output is deterministic for a given seed."""
    rng = random.Random(seed)
    flights = _random_flights(rng, num_flights)
    row_ids = rng.sample(range(-1000, 400_000), len(flights))
    readings = {}
    for _ in range(num_readings):
        reading = _random_reading(rng) | {"processed_dttm": rng.choice(LOAD_TIMES)}
        readings[
            reading["icao_code"], reading["local_time"], reading["processed_dttm"]
        ] = reading
    return write_tables(
        folder,
        raw_airports=[
            _random_airport(rng, *codes) | {"row_id": n}
            for n, codes in enumerate(AIRPORTS)
        ],
        raw_flights=[
            flight | {"row_id": row_id, "processed_dttm": rng.choice(LOAD_TIMES)}
            for flight, row_id in zip(flights, row_ids, strict=True)
        ],
        raw_weather=readings.values(),
        airport_lines=_random_airport_lines(rng),
        flight_lines=_random_flight_lines(rng, flights),
        weather_lines=_random_weather_lines(rng),
    )


def _maybe_edge_case(rng, default, *edge_cases):
    return rng.choice(edge_cases) if rng.random() < 0.08 else default


def _random_airport(rng, icao, iata, time_zone):
    return {
        "icao_code": icao,
        "iata_code": iata,
        "type": "small_airport",
        "name": rng.choice(NAMES),
        "elevation_ft": rng.choice([-12, 0, 5000, None]),
        "region_name": rng.choice(["North", "#1 Region", None]),
        "city_name": f"City of {iata}",
        "time_zone": time_zone,
    }


def _random_hhmm(rng):
    valid_hhmm = f"{rng.randrange(24):02}{rng.choice([0, 0, 30, 45]):02}"
    return _maybe_edge_case(
        rng, valid_hhmm, "2400", "930", "1260", "", " 0930", "٠٩٣٠", None
    )


def _random_flight(rng):
    day = rng.choice(DAYS)
    unpadded_date = f"{day.month}/{day.day}/{day.year}"
    cause_delays = [rng.choice([0.0, 0.0, 7.0, 20.5]) for _ in DELAY_CAUSES]
    flight = {
        "year": _maybe_edge_case(rng, day.year, None),
        "month": _maybe_edge_case(rng, day.month, 3, None),
        "flight_dt": _maybe_edge_case(
            rng,
            rng.choice([f"{day:%m/%d/%Y} 12:00:00 AM"] * 3 + [unpadded_date]),
            "02/30/2025 12:00:00 AM",
            "01/15/1880",
            "06/01/2150",
            day.isoformat(),
            unpadded_date + "x",
            "",
            None,
        ),
        "carrier_code": _maybe_edge_case(
            rng, rng.choice(["AA", "AA", "BB", "CC"]), "aa", "", None
        ),
        "tail_num": _maybe_edge_case(
            rng, rng.choice(["N1", "N1", "N2", "N3"]), "", None
        ),
        "carrier_flight_num": _maybe_edge_case(
            rng, rng.choice(["1", "2"]), "01", "", None
        ),
        "origin_code": rng.choice(CODES),
        "origin_city_name": rng.choice(["Town, XY", 'A "B" C', "", None]),
        "dest_code": rng.choice(CODES),
        "scheduled_dep_tm": _random_hhmm(rng),
        "scheduled_arr_tm": _random_hhmm(rng),
        "dep_delay_min": _maybe_edge_case(
            rng, float(rng.randrange(-9, 60)), 14.5, 15.5, NAN, 3e9, None
        ),
        "arr_delay_min": _maybe_edge_case(
            rng, sum(cause_delays), -0.0, 0.0, 2147483647.4, INFINITY, None
        ),
        "cancelled_flg": _maybe_edge_case(
            rng, rng.choice([0.0, 0.0, 1.0]), 0.5, 1.4, 1.5, NAN, None
        ),
        "cancellation_code": rng.choice(["A", "B", "B", "B", "C", "D", "b", "", None]),
        "distance": rng.choice([100.0, 250.5, None]),
    }
    if rng.random() < 0.8:
        for column, delay in zip(DELAY_CAUSES, cause_delays, strict=True):
            flight[column] = _maybe_edge_case(rng, delay, -3.0, 2e9, 2e9, 0.5, None)
    return flight


def _random_flight_version(rng, flight):
    """Return ``flight`` unchanged, with one column regenerated, or with all non-key columns new."""
    other_flight = _random_flight(rng)
    changed_column = rng.choice(
        ["cancelled_flg", "cancellation_code", "origin_code", "dep_delay_min"]
    )
    key_values = {column: flight[column] for column in FLIGHT_KEY}
    return rng.choice(
        [
            flight,
            flight | {changed_column: other_flight[changed_column]},
            other_flight | key_values,
        ]
    )


def _random_flights(rng, count):
    flights = [_random_flight(rng) for _ in range(count * 2 // 3)]
    hot_key_flight = next(
        flight for flight in flights if all(flight[column] for column in FLIGHT_KEY)
    )
    while len(flights) < count:
        flights.append(
            _random_flight_version(
                rng, hot_key_flight if rng.random() < 0.2 else rng.choice(flights)
            )
        )
    return flights


def _random_reading(rng):
    base_time = datetime.combine(
        rng.choice(DAYS), time(rng.randrange(24), rng.choice([0, 0, 30]))
    )
    jitter_seconds = rng.choice([0] * 6 + [-0.000001, 20, 40.5])
    return {
        "icao_code": _maybe_edge_case(rng, rng.choice(STATIONS), "", "jqhb"),
        "local_time": base_time + timedelta(seconds=jitter_seconds),
        "temperature": _maybe_edge_case(
            rng, rng.choice([-20.0, -15.0, -0.1, 0.0, 15.0]), NAN, None
        ),
        "w_speed": _maybe_edge_case(
            rng, rng.choice([0.0, 2.5, 5.0, 9.9, 10.0, 15.0]), -INFINITY, None
        ),
        "max_gws": rng.choice([None, None, 0.0, 18.0, 99.9, NAN]),
        "w_phenomena": rng.choice(PHENOMENA),
    }


def _random_csv_line(rng, row, columns):
    def format_field(value):
        if value is None:
            return ""
        if not isinstance(value, str) and rng.random() < 0.03:
            return rng.choice(
                [" 7 ", '"+7"', "7.", ".5e1", "1e999", "7d", '""', " ", "2147483648"]
            )
        text = str(value)
        must_quote = text == "" or "," in text or '"' in text
        return (
            '"' + text.replace('"', '""') + '"'
            if must_quote or rng.random() < 0.2
            else text
        )

    line = ",".join(format_field(row.get(column)) for column in columns)
    return _maybe_edge_case(
        rng, line, "", line + ",", line[:-9], '"' + line, line.replace(",", '" ,', 1)
    )


def _number_lines(lines, **file_metadata):
    return [
        file_metadata | {"line_no": n, "line_text": text}
        for n, text in enumerate(lines, 1)
    ]


def _random_airport_lines(rng):
    updated_airports = [
        ("JBAD", "BAD", "Asia/Kathmandu"),
        ("JNEW", "NEW", "Europe/Lisbon"),
        *AIRPORTS,
    ]
    updated_airports.remove(("JDRY", "DRY", "UTC"))
    rows = [
        _random_airport(rng, *codes)
        for codes in updated_airports[:1] + updated_airports * 2
    ]
    return _number_lines(_random_csv_line(rng, row, AIRPORT_FIELDS) for row in rows)


def _random_flight_lines(rng, flights):
    files = [
        (7, "T_ONTIME_REPORTING-2025-03.csv", 150),
        (7, "T_ONTIME_REPORTING-2025-04.csv", 150),
        (10, "T_ONTIME_REPORTING-2025-03.csv", 80),
        (11, "T_ONTIME_REPORTING-2024-11.csv", 80),
        (12, "T_ONTIME_REPORTING-2025-04.csv", 1),
        (12, "T_ONTIME_REPORTING-2025-05.csv", 0),
        (13, "T_ONTIME_REPORTING-2025-04.csv.bak", 9),
        (13, "T_ONTIME_REPORTING-2025-4.csv", 9),
    ]
    lines = []
    for delivery_id, file_name, num_rows in files:
        rows = [
            _random_flight_version(rng, rng.choice(flights[:300]))
            for _ in range(num_rows + 1)
        ]
        csv_lines = [_random_csv_line(rng, row, FLIGHT_FIELDS) for row in rows]
        lines += _number_lines(csv_lines, delivery_id=delivery_id, file_name=file_name)
    return lines


def _random_weather_line(rng):
    reading = _random_reading(rng)
    valid_time = f"{reading['local_time']:%d.%m.%Y %H:%M}"
    timestamp = _maybe_edge_case(
        rng,
        valid_time,
        "30.02.2025 10:00",
        "01.03.2025 24:00",
        valid_time + " ",
        valid_time[1:],
        "",
    )
    wind_speed = _maybe_edge_case(
        rng, reading["w_speed"], " 4 ", " ", "4,5", "1e1", "1;2"
    )
    values = [
        timestamp,
        reading["temperature"],
        1,
        2,
        3,
        "north",
        wind_speed,
        reading["max_gws"],
    ]
    values += [reading["w_phenomena"], "", "", "", ""]
    line = "".join(f'"{"" if value is None else value}";' for value in values)
    return _maybe_edge_case(
        rng, line, "", line[:30], line.replace('"', ""), ";" * 8, line[:-13]
    )


def _random_weather_lines(rng):
    file_names = [
        f"{code}_weather.csv" for code in ("JQHB", "JQNF", "JQMV", "JNEW", "JNOI", "")
    ]
    lines = []
    for delivery_id in (3, 20):
        for file_name in [*file_names, "JQHB_weather.csv.tmp"]:
            csv_lines = [
                _random_weather_line(rng)
                for _ in range(90 if file_name in file_names[:2] else 15)
            ]
            lines += _number_lines(
                csv_lines, delivery_id=delivery_id, file_name=file_name
            )
    return lines
