"""Test each report on small synthetic boundary cases with hand-calculated expected results."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from groundstop.functions.flights import DELAY_CAUSES
from groundstop.registry import QUERIES
from groundstop.schemas import FLIGHT_FIELDS
from tests import made_up
from tests.made_up import ANCHORAGE, GREENWICH, load
from tests.support import at, sort_rows, collect_sorted, write_tables

LOAD = "2025-05-01T10:00"
NEXT_LOAD = "2025-05-01T10:05"
AIRPORTS = made_up.AIRPORTS + [
    GREENWICH | {"row_id": n, "icao_code": f"J{code}", "iata_code": code}
    for n, code in enumerate(["CCC", "DDD", "EEE", "FFF"], 2)
]
EXAMPLES = {}


def april_time(clock, day=10):
    """Return the timestamp for an HHMM time on the given day of April 2025."""
    return at(f"2025-04-{day:02}T{clock[:2]}:{clock[2:]}")


def flown(clock="1000", route="BC", day=10, lands=None, **changes):
    """Build a flight record for April 2025. Route "BC" means BBB to CCC, both in UTC."""
    route_fields = {
        "origin_code": route[0] * 3,
        "dest_code": route[1] * 3,
        "scheduled_arr_tm": lands,
    }
    record = made_up.flight(0, f"04/{day:02}/2025", clock, **route_fields | changes)
    return record | {"carrier_flight_num": changes.get("carrier_flight_num")}


def lost(clock="1000", route="BC", day=10, code="B", **changes):
    """Build a cancelled flight record. The cancellation reason defaults to weather."""
    return flown(
        clock, route, day, cancelled_flg=1.0, cancellation_code=code, **changes
    )


def seen(clock, wind=1.0, text=None, day=10, station="JBBB", **changes):
    """Build a weather reading for April 2025."""
    return made_up.reading(
        april_time(clock, day).isoformat(), wind, station, w_phenomena=text, **changes
    )


def make_file_lines(file_name, lines, delivery_id=1):
    file_metadata = {"delivery_id": delivery_id, "file_name": file_name}
    return [
        file_metadata | {"line_no": n, "line_text": text}
        for n, text in enumerate(lines, 1)
    ]


def register_example(name, columns, expected_rows, flights=(), readings=(), **tables):
    """Register a query's input tables and expected rows.

    Each flight's zero-based index is used as its ``row_id`` and default flight number.
    """
    numbered_flights = [
        record | {"carrier_flight_num": record["carrier_flight_num"] or str(n)}
        for n, record in enumerate(flights)
    ]
    default_tables = dict(
        raw_airports=AIRPORTS,
        raw_flights=load(LOAD, *numbered_flights),
        raw_weather=readings,
    )
    EXAMPLES[name] = (default_tables | tables, columns.split(), expected_rows)


ONE = {"carrier_flight_num": "1"}
FLIGHT_TWO = {"carrier_flight_num": "2"}

register_example(
    "cancellation_summary",
    "depth reason cancelled_cnt parent_share",
    [(0, None, 4, None), *[(depth, None, 4, 1) for depth in (1, 2, 3)]]
    + [(4, "weather", 1, 0.25), (4, "unknown", 3, 0.75)],
    [lost(), lost(code=None), lost(code="b"), lost(code="E"), flown(), lost("2400")],
)
register_example(
    "cancellation_rate_trend",
    "flight_date rate_7d rate_prior_28d",
    [
        (date(2025, 4, 1), 1, None),
        (date(2025, 4, 7), 0.25, None),
        (date(2025, 4, 8), 0, 1),
    ],
    [lost(day=1), *[flown(day=7)] * 3, flown(day=8)],
)
register_example(
    "disruption_by_weekday_hour",
    "day_of_week hour_of_day departure_cnt delayed_cnt avg_dep_delay_min",
    [(7, 23, 3, 1, 14.5), (1, 0, 1, 0, None)],
    [flown("2359", day=13, dep_delay_min=delay) for delay in (14.5, 15.0)]
    + [lost("2300", day=13, dep_delay_min=99.0), flown("0000", day=14)],
)
register_example(
    "cancellation_waves",
    "wave_start wave_end cancelled_cnt main_reason",
    [(april_time("2200"), april_time("0100", 11), 2, "nas")],
    [lost("1859"), lost("2200"), flown("2300"), lost("0100", day=11, code="C")],
)
register_example(
    "worst_weather_routes",
    "place dest_code weather_delay_total disrupted_rate",
    [(1, "FFF", 9, 1), (2, "CCC", 0, 0.5), (3, "DDD", 0, 1)],
    [lost(route=route) for route in ("BE", "BD", "BC")]
    + [
        flown(weather_delay_min=0.0),
        flown(route="BF", weather_delay_min=9.0),
        lost(dest_code=""),
    ],
)
register_example(
    "approx_frequent_cancelled_routes",
    "origin_code dest_code cancelled_est total_cnt",
    [("BBB", "CCC", 2, 3), ("CCC", "BBB", 1, 3)],
    [lost(), lost(code="A"), lost(route="CB"), lost(dest_code=None), flown()],
)
register_example(
    "delay_cause_breakdown",
    "cause flight_cnt sole_cause_cnt total_min max_min minute_share",
    [("weather", 2, 1, 30, 20, 0.75), ("nas", 1, 0, 10, 10, 0.25)],
    [flown(weather_delay_min=20.0, nas_delay_min=-5.0), lost(nas_delay_min=7.0)]
    + [flown(weather_delay_min=10.0, nas_delay_min=10.0, carrier_delay_min=0.5)],
)
register_example(
    "carrier_monthly_ranking",
    "flight_month carrier_code on_time_rate p90_arr_delay_min month_rank rank_change",
    [("2025-03", "XX", None, None, 1, None), ("2025-04", "XX", None, None, 3, 2)]
    + [("2025-04", "YY", None, None, 1, None), ("2025-04", "ZZ", 0.9, 14, 1, None)],
    [flown(arr_delay_min=float(delay)) for delay in range(6, 16)]
    + [flown(carrier_code="YY"), lost(carrier_code="XX")]
    + [flown(carrier_code="XX", flight_dt="3/31/2025")],
)
register_example(
    "flights_true_utc",
    "dep_utc clock_state block_min",
    [(at("2025-03-09T11:30"), "skipped", 1440), (at("2024-11-03T09:30"), "repeated", 1)]
    + [(april_time("1000"), "normal", None)],
    [flown("0230", "AB", lands="1130", flight_dt="3/9/2025"), flown(lands="2400")]
    + [flown("0130", "AB", lands="0931", flight_dt="11/3/2024"), flown(route="XB")],
)
register_example(
    "aircraft_turnarounds",
    "row_id previous_row_id connected planned_ground_min actual_ground_min",
    [(2, 0, True, 30, -5), (3, 2, False, None, None)],
    [flown("0800", lands="0900", arr_delay_min=40.0), lost("0910")]
    + [flown("0930", "CD", lands="1000", dep_delay_min=5.0), flown("1100", "EB")],
)
register_example(
    "delay_propagation_chains",
    "row_id root_row_id depth weather_rooted",
    [(1, 0, 1, True), (2, 0, 2, True)],
    [flown("0800", arr_delay_min=30.0, weather_delay_min=30.0)]
    + [
        flown(clock, route, day, arr_delay_min=9.0, late_aircraft_delay_min=9.0)
        for clock, route, day in [
            ("1000", "CD", 10),
            ("1000", "DE", 11),
            ("1001", "EB", 12),
        ]
    ],
)
register_example(
    "cancellation_knock_on_chains",
    "row_id root_row_id root_reason depth",
    [(1, 0, "weather", 1), (2, 0, "weather", 2)],
    [lost("0800"), lost("1000", "CD", code="A")]
    + [lost("1000", "DE", 11, "A"), lost("1001", "EB", 12)],
)
register_example(
    "cancelled_flight_reroutes",
    "row_id best_arr_utc leg_cnt lost_min",
    [
        (0, april_time("1430"), 3, 210),
        (1, april_time("1000", 11), 1, 1380),
        (2, None, None, None),
    ],
    [lost("1000", "BE", lands="1100"), lost("1000", "BF", lands="1100")]
    + [lost("0959", "BF", lands="1100"), flown("0900", "BF", 11, "1000")]
    + [flown("1000", "BC", lands="1100"), flown("1144", "CE", lands="1200")]
    + [flown("1145", "CD", lands="1245"), flown("1330", "DE", lands="1430")]
    + [
        flown("1600", "EF", lands="1700"),
        flown("1000", "BE", lands="1100", carrier_code="YY"),
    ],
)
register_example(
    "weather_disruption_clusters",
    "origin_code flight_date cluster_origin_code cluster_size",
    [("BBB", date(2025, 4, 10), "BBB", 3), ("CCC", date(2025, 4, 10), "BBB", 3)]
    + [("CCC", date(2025, 4, 11), "BBB", 3), ("CCC", date(2025, 4, 13), "CCC", 1)],
    [lost(), *[flown()] * 9, lost(route="DB"), *[flown(route="DB")] * 10]
    + [lost(route="CD", day=day) for day in (10, 11, 13)],
)
register_example(
    "weather_history_true_utc",
    "w_speed max_gws valid_from_dttm valid_to_dttm",
    [(1, 0, at("2025-03-09T10:30"), "2025-03-09 11:30:00")]
    + [(3, 0, at("2025-03-09T11:30"), "5999-01-01 00:00:00")],
    readings=[
        made_up.reading(f"2025-03-09T0{hour}:30", hour, "JAAA") for hour in (1, 2, 3)
    ],
)
register_example(
    "station_daily_weather",
    "weather_date covered_min precip_min avg_w_speed top_gust",
    [(date(2025, 4, 10), 240, 60, 3, None), (date(2025, 4, 11), 1440, 1440, 6, None)],
    readings=[
        seen("2000", 2.0),
        seen("2300", 6.0, "SNOW"),
        seen("0000", day=12, max_gws=30.0),
    ],
)
register_example(
    "adverse_weather_episodes",
    "episode_start episode_end reading_cnt max_w_speed departure_cnt weather_cnt",
    [
        (april_time("0900"), april_time("1100"), 2, 10, 1, 1),
        (april_time("1200"), None, 1, None, 1, 0),
    ],
    [flown("0859"), lost("0900"), lost("1100"), flown(day=30)],
    [
        seen("0900", 10.0),
        seen("1000", 1.0, "rain"),
        seen("1100", 9.9),
        seen("1200", None, "hail"),
    ],
)
register_example(
    "weather_recovery_curve",
    "phase calm_hours departure_cnt",
    [
        ("adverse", None, 1),
        ("recovering", 0, 2),
        ("recovering", 11, 1),
        ("settled", None, 1),
    ],
    [flown(clock) for clock in ("0759", "0859", "0900", "0959", "2059", "2100")],
    [seen("0800", 10.0), seen("0900"), seen("1500")],
)
register_example(
    "departures_with_weather",
    "row_id w_speed has_precip age_min",
    [
        (0, None, None, None),
        (1, 4, True, 59),
        (2, None, False, 0),
        (3, None, None, None),
    ],
    [flown("0859"), flown("0959"), flown("1000"), flown(route="XB")],
    [seen("0900", 4.0, "Drizzle"), seen("1000", 7.0), seen("1000", None, loaded=LOAD)],
)
register_example(
    "cancellation_weather_both_ends",
    "row_id dest_reading_time verdict",
    [
        (0, april_time("0900"), "neither"),
        (1, april_time("1200"), "destination"),
        (2, None, "unknown"),
    ]
    + [(3, april_time("1200"), "both"), (4, None, "origin")],
    [lost(lands="1159"), lost(lands="1200"), lost()]
    + [lost("1100", lands="1000"), lost("1100", "BX")],
    [seen("0900"), seen("1100", 10.0), seen("0900", station="JCCC")]
    + [seen("1200", 1.0, "snow", station="JCCC")],
)
register_example(
    "weather_before_cancellation",
    "row_id reading_cnt precip_cnt max_w_speed temperature_change",
    [(0, 2, 1, 3, -7), (1, 0, 0, None, None)],
    [lost(), lost(route="CB")],
    [seen("0359", 20.0), seen("0400", 3.0, "rain")]
    + [seen("1000", temperature=-2.0), seen("1001", 9.0)],
)
register_example(
    "weather_delay_summary",
    "wind_band precip flight_cnt avg_delay_min",
    [("unknown", "unknown", 1, None), ("moderate", "no", 2, 50)],
    [
        flown("0859", weather_delay_min=5.0),
        flown(weather_delay_min=5.0),
        flown(nas_delay_min=5.0),
    ]
    + [flown(**dict.fromkeys(DELAY_CAUSES, 10.0))],
    [seen("0900", 5.0)],
)
register_example(
    "cancellation_rate_by_weather",
    "wind_band temp_band departure_cnt lift",
    [("severe", "frost", 1, 4), ("strong", "cool", 3, 0)],
    [lost("0859"), lost("0900"), *[flown()] * 3],
    [seen("0900", 15.0, temperature=-15.0), seen("1000", 10.0, temperature=0.0)],
)
register_example(
    "cancellation_reason_weather_profile",
    "outcome flight_cnt avg_w_speed median_w_speed precip_share",
    [("weather", 4, 4, 2, 0.25), ("completed", 1, 3, 3, 0)],
    [*map(lost, ["0900", "0930", "1000", "1100"]), flown(cancellation_code="B")],
    [seen("0900", 1.0), seen("1000", 3.0), seen("1100", 11.0, "ice pellets")],
)
register_example(
    "weather_cancellation_correlation",
    "reason factor pair_cnt correlation",
    [
        ("weather", "wind", 2, 1),
        ("weather", "gust", 2, -1),
        ("weather", "precip", 2, None),
    ]
    + [
        (reason, "temperature", 0, None)
        for reason in ("carrier", "weather", "nas", "security")
    ]
    + [
        (reason, factor, 2, None)
        for reason in ("carrier", "nas", "security")
        for factor in ("wind", "gust", "precip")
    ],
    [flown("0900"), lost("1000")],
    [
        seen("0900", 1.0, temperature=None, max_gws=4.0),
        seen("1000", 3.0, temperature=None),
    ],
)
register_example(
    "disruption_by_phenomenon",
    "phenomenon departure_cnt cancel_rate",
    [("rain", 1, 1), ("light rain", 1, 1), ("снег", 1, 1), ("none", 2, 0)],
    [lost("0900"), flown("1000"), flown("1100")],
    [
        seen("0900", 1.0, " Rain,rain , light RAIN,,Снег"),
        seen("1000", 1.0, " , "),
        seen("1100"),
    ],
)
register_example(
    "airport_quality_report",
    "row_id problem",
    [(0, "overlong"), (1, "shared_iata"), (2, "repeated_icao"), (3, "shared_iata")]
    + [(3, "bad_zone"), (4, "missing_icao"), (5, "missing_iata")],
    raw_airports=[
        GREENWICH | changes | {"row_id": n}
        for n, changes in enumerate(
            [
                {"name": "é" * 101},
                {"name": "é" * 100},
                {},
                {"icao_code": "J", "time_zone": "utc"},
            ]
            + [{"icao_code": ""}, {"icao_code": "jbbb", "iata_code": ""}]
        )
    ],
)
register_example(
    "airport_dimension_changes",
    "icao_code change_type changed_columns flight_cnt",
    [("JAAA", "removed", None, 0), ("JBBB", "changed", "iata_code,name", 2)]
    + [("JNEW", "added", None, 0)],
    [flown(), flown(route="XB"), flown(route="YB")],
    raw_airports=made_up.AIRPORTS,
    airport_lines=make_file_lines(
        "airports.csv",
        made_up.airport_file(
            GREENWICH | {"name": None, "iata_code": "XXX"},
            ANCHORAGE | {"icao_code": "JNEW"},
        ),
    ),
)
register_example(
    "orphan_airport_codes",
    "used_as airport_code problem row_cnt",
    [
        ("origin", "bbb", "unknown", 2),
        ("dest", None, "missing", 1),
        ("dest", "", "missing", 1),
    ]
    + [("station", "JAAA", "unusable", 1)],
    [flown(route="bB", dest_code=None), flown(route="bB", dest_code="")],
    [
        seen("1000"),
        seen("1000", station="JAAA"),
        seen("1000", station="JAAA", loaded=LOAD),
    ],
    raw_airports=[made_up.AIRPORTS[0] | {"time_zone": None}, made_up.AIRPORTS[1]],
)
register_example(
    "flights_upsert_audit",
    "interval_end read_cnt null_key_cnt repeated_cnt inserted_cnt changed_cnt unchanged_cnt",
    [(at(NEXT_LOAD), 4, 1, 1, 2, 0, 0), (at("2025-05-01T10:10"), 2, 0, 0, 0, 1, 1)],
    raw_flights=load(LOAD, lost(**ONE), flown(**FLIGHT_TWO), flown())
    + load("2025-05-01T10:04:59", flown(distance=2.0, **ONE))
    + load(NEXT_LOAD, flown(distance=2.5, **ONE), lost(**FLIGHT_TWO)),
)
register_example(
    "flight_corrections",
    "row_id previous_row_id column_name old_value new_value",
    [(2, 1, "distance", "2", "4"), (2, 1, "actual_dep_tm", None, "")],
    [flown(distance=2.0, **ONE), flown(distance=2.5, **ONE)]
    + [flown(distance=3.5, actual_dep_tm="", **ONE)],
)
register_example(
    "flight_key_violations",
    "first_row_id problem row_cnt variant_cnt",
    [(0, "conflict", 2, 2), (2, "repeat", 2, 1), (4, "null_key", 1, 1)],
    raw_flights=load(LOAD, flown(distance=2.0, **ONE), flown(distance=2.25, **ONE))
    + load(
        LOAD, *[flown(distance=float("nan"), **FLIGHT_TWO)] * 2, flown(), first_row_id=2
    )
    + load(NEXT_LOAD, lost(**FLIGHT_TWO), first_row_id=5),
)
register_example(
    "flights_row_reconciliation",
    "outcome row_cnt load_share",
    [("completed", 2, 0.25)]
    + [
        (name, 1, 0.125)
        for name in ("null_key", "replaced", "bad_flag", "bad_time", "no_airport")
    ]
    + [("cancelled", 1, 0.125)],
    [lost(**ONE), flown(), flown(carrier_code=None), flown("2400", cancelled_flg=1.5)]
    + [flown("2400", "XB"), flown(route="XB"), flown(cancelled_flg=0.5), lost()],
)
register_example(
    "flights_load_profile",
    "column_name null_cnt empty_cnt distinct_cnt min_value max_length",
    [("distance", 0, 0, 2, 0, None), ("tail_num", 0, 1, 3, None, 2)]
    + [
        (name, 3, 0, 0, None, None)
        for name in FLIGHT_FIELDS.keys() - {"distance", "tail_num"}
    ],
    raw_flights=load(
        LOAD,
        {"distance": 0.0, "tail_num": ""},
        {"distance": -0.0, "tail_num": "é1"},
        {"distance": float("nan"), "tail_num": "É1"},
    ),
)
register_example(
    "cancelled_key_collisions",
    "sched_dttm_local flight_cnt carriers kept_carrier_code",
    [(april_time("0200"), 2, "YY,ZZ", "YY")],
    [lost(route="AB", **ONE), lost(route="AB", carrier_code="YY")]
    + [flown(route="AB", carrier_code="XX", **ONE), lost(carrier_code="WW", **ONE)],
)
register_example(
    "flight_key_aliases",
    "spelling_cnt cancelled_cnt latest_row_id latest_cancelled",
    [(2, 1, 1, False)],
    [lost(**ONE), flown(flight_dt="4/10/2025"), flown("1001", **ONE)],
)
register_example(
    "delay_cause_mismatches",
    "row_id problem cause_sum_min known_sum_min",
    [(0, "negative_cause", None, -1), (1, "partial_causes", None, 0)]
    + [(2, "missing_causes", None, 0), (3, "sum_differs", 15, 15)],
    [flown(nas_delay_min=-1.0), flown(nas_delay_min=-0.5), flown(arr_delay_min=15.0)]
    + [
        flown(arr_delay_min=delay, **dict.fromkeys(DELAY_CAUSES, 3.0))
        for delay in (None, 15.0)
    ]
    + [flown(arr_delay_min=14.5)],
)
register_example(
    "weather_shift_collisions",
    "direction valid_from_dttm kept_local_time values_differ",
    [("local_to_utc", at("2025-03-09T11:30"), at("2025-03-09T03:30"), True)]
    + [("utc_to_local", at("2024-11-03T01:30"), at("2024-11-03T10:30"), False)],
    readings=[
        made_up.reading(f"2025-03-09T0{hour}:30", hour, "JAAA") for hour in (1, 2, 3)
    ]
    + [
        made_up.reading(f"2024-11-03T{hour:02}:30", None, "JAAA")
        for hour in (9, 10, 11)
    ],
)
register_example(
    "weather_reporting_gaps",
    "gap_start gap_min usual_min departure_cnt cancelled_cnt",
    [(april_time("0050"), 31, 10, 2, 1)],
    [lost("0050"), lost("0051"), flown("0120"), lost("0121")],
    [*map(seen, ["0000", "0010", "0020", "0050", "0121"])],
)
register_example(
    "weather_coverage",
    "origin_code no_airport_cnt no_reading_cnt stale_cnt fresh_share max_age_min",
    [("BBB", 0, 1, 1, 0.5, 181), ("XXX", 1, 0, 0, 0, None)],
    [*map(flown, ["0859", "0900", "1200", "1201"]), flown(route="XB")],
    [seen("0900")],
)
register_example(
    "weather_sensor_spikes",
    "reading_time measure value departure_cnt",
    [(april_time("0300"), "w_speed", 26.5, 1)],
    [flown("0300"), flown("0400")],
    [
        seen(f"0{hour}00", wind)
        for hour, wind in enumerate([1.0, 26.0, 1.0, 26.5, 1.0, 1.0, 90.0])
    ],
)
register_example(
    "weather_corrections",
    "local_time changed_columns turned",
    [
        (april_time("0900"), "w_speed", "adverse"),
        (april_time("1000"), "w_speed,w_phenomena", None),
    ],
    readings=[seen("0900", 9.9), seen("1000", 1.0, "rain"), seen("1100", None)]
    + [seen(clock, 10.0, loaded=LOAD) for clock in ("0900", "1000")]
    + [seen("1100", float("nan"), loaded=LOAD)],
)
register_example(
    "weather_files_audit",
    "file_name line_cnt malformed_cnt superseded_cnt inserted_cnt changed_cnt unchanged_cnt",
    [("JBBB_weather.csv", 5, 1, 1, 1, 1, 1), ("JCCC_weather.csv", 0, 0, 0, 0, 0, 0)],
    readings=[seen("0900"), seen("1000")],
    weather_lines=make_file_lines("JCCC_weather.csv", made_up.weather_file())
    + make_file_lines(
        "JBBB_weather.csv",
        made_up.weather_file(
            *[seen(clock, 1.0, "") for clock in ("0900", "1000", "1100")],
            seen("1000", 2.0, ""),
            "short",
        ),
    ),
)


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected examples concurrently and yield their futures, keyed by query name."""

    def run_example(name, data_dir):
        tables, columns, _ = EXAMPLES[name]
        return collect_sorted(
            QUERIES[name](spark, write_tables(data_dir, **tables)), *columns
        )

    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if _needs_results(item)
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(run_example, name, tmp_path_factory.mktemp(name))
        for name in names
    }
    pool.shutdown(cancel_futures=True)


def _needs_results(item):
    return "results" in item.fixturenames


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(results, name):
    rounded_rows = [
        [round(value, 12) if isinstance(value, float) else value for value in row]
        for row in results[name].result()
    ]
    assert sort_rows(rounded_rows) == sort_rows(EXAMPLES[name][2])
