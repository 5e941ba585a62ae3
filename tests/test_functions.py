"""Unit tests for column expressions, using hand-written cases."""

from datetime import UTC, timedelta
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql.functions import col, lit, struct

from groundstop.functions import clock, flights, values, weather, zones
from groundstop.functions.clock import Interval
from groundstop.schemas import DOUBLE, INT, TEXT, TIMESTAMP
from tests.support import at, create_df

NAN, INFINITY = float("nan"), float("inf")


@pytest.fixture
def check(spark):
    """Return a function that checks an expression against ``(*inputs, expected)`` cases."""

    def assert_cases(expression, schema, cases):
        df = create_df(spark, [case[:-1] for case in cases], schema)
        results = [value for (value,) in df.select(expression).collect()]
        assert [
            (*case[:-1], value) for case, value in zip(cases, results, strict=True)
        ] == cases

    return assert_cases


def test_int_conversion_rounds_half_to_even_and_is_null_on_overflow(check):
    cases = [
        (2.5, 2),
        (3.5, 4),
        (-2.5, -2),
        (2.6, 3),
        (-0.4, 0),
        (2147483647.4, 2147483647),
    ]
    cases += [
        (2147483647.5, None),
        (-2147483648.5, -(2**31)),
        (NAN, None),
        (-INFINITY, None),
    ]
    check(values.to_int_half_even("x"), {"x": DOUBLE}, [*cases, (None, None)])


def test_parse_decimal_accepts_only_finite_decimal_numbers(check):
    cases = [(" 4 ", 4.0), ("-.5", -0.5), ("+7.", 7.0), ("1e2", 100.0)]
    cases += [
        (text, None)
        for text in ("", " ", "4,5", "NaN", "1e999", "7d", "0x10", "4\n", "٤")
    ]
    check(values.parse_decimal(col("x")), {"x": TEXT}, cases)


def test_scheduled_time_requires_valid_date_and_time(check):
    cases = [
        ("01/02/2025 12:00:00 AM", "0005", at("2025-01-02T00:05")),
        ("1/2/2025", "2359", at("2025-01-02T23:59")),
        ("02/29/2024 anything/else", "1200", at("2024-02-29T12:00")),
        ("03/09/2025", "0230", at("2025-03-09T02:30")),
    ]
    bad_dates = (
        "02/29/2025",
        "13/01/2025",
        "00/01/2025",
        "01/01/0000",
        "1/2/25",
        "2025-01-02",
    )
    bad_dates += ("1/2/2025x", " 1/2/2025", "1/2/2025\n", "001/2/2025", "", None)
    cases += [(date, "1000", None) for date in bad_dates]
    cases += [
        ("1/2/2025", text, None) for text in ("2400", "930", "1260", "10000", "", None)
    ]
    check(
        flights.scheduled_time(), {"flight_dt": TEXT, "scheduled_dep_tm": TEXT}, cases
    )


def test_delay_labels_preserve_order_and_trailing_spaces(check):
    cases = [
        (1, 1, 1, 1, 1, "Carrier Weather NAS Security Late_aircraft"),
        (0, 5, None, -1, 0, "Weather "),
        (None, None, None, None, None, ""),
    ]
    check(flights.delay_reasons(), dict.fromkeys(flights.DELAY_CAUSES, INT), cases)


def test_sum_delay_causes_propagates_nulls_and_does_not_overflow(check):
    cases = [
        (1, 2, 3, 4, 5, 15),
        (1, 2, None, 4, 5, None),
        (2**31 - 1, 1, 0, 0, 0, 2**31),
    ]
    check(flights.sum_delay_causes(), dict.fromkeys(flights.DELAY_CAUSES, INT), cases)


def test_cancellation_reason_matches_exact_codes_and_accepts_custom_mapping(check):
    cases = [("A", "carrier"), ("B", "weather"), ("C", "nas"), ("D", "security")]
    cases += [(code, "unknown") for code in ("b", "B ", "", None)]
    check(flights.cancellation_reason(), {"cancellation_code": TEXT}, cases)
    custom_reason = flights.cancellation_reason({"T": "technical"})
    check(
        custom_reason,
        {"cancellation_code": TEXT},
        [("T", "technical"), ("A", "unknown")],
    )


def test_precipitation_match_is_ascii_case_insensitive(check):
    cases = [
        ("Light RAIN, mist", True),
        ("ice pellets", True),
        ("fog", False),
        (None, False),
    ]
    check(weather.has_precipitation(), {"w_phenomena": TEXT}, [*cases, ("RAİN", False)])


def test_phenomena_are_trimmed_lowercased_and_deduplicated(check):
    cases = [
        ("Mist, mist ,ТУМАН", ["mist", "туман"]),
        (" , ", ["none"]),
        (None, ["none"]),
    ]
    check(weather.phenomena(), {"w_phenomena": TEXT}, cases)


def test_wind_band_upper_bounds_are_exclusive(check):
    cases = [(4.9, "light"), (5.0, "moderate"), (15.0, "severe"), (None, "unknown")]
    check(weather.wind_band(), {"w_speed": DOUBLE}, cases)


def test_run_interval_start_is_inclusive(check):
    cases = [
        ("2025-03-11T10:00", "2025-03-11T10:05"),
        ("2025-03-11T10:04:59.999999", "2025-03-11T10:05"),
        ("2025-03-09T02:31", "2025-03-09T02:35"),
        ("1969-12-31T23:59:30", "1970-01-01T00:00"),
    ]
    check(
        clock.interval_end(col("t")),
        {"t": TIMESTAMP},
        [tuple(map(at, c)) for c in cases],
    )


def test_wall_clock_arithmetic_ignores_session_dst_transitions(check):
    start = at("2025-03-09T01:30")
    end = at("2025-03-09T03:30:30")
    schema = {"start": TIMESTAMP, "end": TIMESTAMP}
    check(
        clock.whole_minutes_between(col("start"), col("end")),
        schema,
        [(start, end, 120)],
    )
    check(
        clock.exact_minutes_between(col("start"), col("end")),
        schema,
        [(start, end, 120.5)],
    )
    dst_gap_time = at("2025-03-09T02:30")
    check(
        clock.format_timestamp(col("t")),
        {"t": TIMESTAMP},
        [(dst_gap_time, "2025-03-09 02:30:00")],
    )


def test_intervals_must_align_to_five_minute_boundaries():
    interval = Interval.around(at("2025-03-11T10:04:59"))
    assert interval == Interval(at("2025-03-11T10:00"), at("2025-03-11T10:05"))
    assert interval.following() == Interval(interval.end, at("2025-03-11T10:10"))
    with pytest.raises(ValueError, match="mark"):
        Interval(at("2025-03-11T10:01"), interval.end)
    with pytest.raises(ValueError, match="after its end"):
        Interval(interval.end, interval.start)


def test_time_zone_shift_converts_to_and_from_utc(check):
    schema = {"t": TIMESTAMP, "zone": TEXT}
    timestamp = at("2025-01-15T10:00")
    for shift, hour in (
        (zones.TimeZoneShift.UTC_TO_LOCAL, 1),
        (zones.TimeZoneShift.LOCAL_TO_UTC, 19),
    ):
        cases = [
            (timestamp, "America/Anchorage", timestamp.replace(hour=hour)),
            (timestamp, None, None),
        ]
        check(shift.apply(col("t"), col("zone")), schema, cases)


@pytest.mark.parametrize(
    ("zone", "days"),
    [
        ("America/Anchorage", ["2024-11-03", "2025-03-09"]),
        ("America/Havana", ["2024-11-02", "2024-11-03", "2025-03-09"]),
        ("Australia/Lord_Howe", ["2024-10-06", "2025-04-06"]),
    ],
)
def test_dst_transitions_match_zoneinfo(check, zone, days):
    def get_expected(local_time):
        first, second = (
            local_time.replace(tzinfo=ZoneInfo(zone), fold=fold) for fold in (0, 1)
        )
        offset_diff = second.utcoffset() - first.utcoffset()
        state = (
            "normal"
            if not offset_diff
            else "skipped" if offset_diff > timedelta() else "repeated"
        )
        return first.astimezone(UTC).replace(tzinfo=None), state

    times = [at(day) + timedelta(minutes=15 * n) for day in days for n in range(96)]
    utc = zones.to_utc(col("t"), lit(zone))
    utc_and_state = struct(utc, zones.clock_state(col("t"), utc, lit(zone)))
    check(
        utc_and_state,
        {"t": TIMESTAMP},
        [(local_time, get_expected(local_time)) for local_time in times],
    )


def test_is_known_zone_requires_exact_name(spark, check):
    cases = [(name, True) for name in ("America/Chicago", "UTC", "Etc/GMT+5", "EST")]
    cases += [
        (name, False) for name in ("america/chicago", "+02:00", "PST", " UTC", "", None)
    ]
    check(zones.is_known_zone(spark, col("zone")), {"zone": TEXT}, cases)
