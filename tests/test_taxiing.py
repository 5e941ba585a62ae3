"""Test taxi-out queues on synthetic boundary cases with hand-computed expected values."""

from groundstop.reports.queries import taxi_out_queues
from tests.made_up import AIRPORTS, flight, load, reading
from tests.support import collect_sorted, write_tables


def make_taxiing_flight(flight_num, delay_min, dep_time, wheels_off_time, **overrides):
    times = {
        "dep_delay_min": delay_min,
        "actual_dep_tm": dep_time,
        "wheels_off_tm": wheels_off_time,
    }
    return flight(
        flight_num, clock="2350", **{"origin_code": "BBB"} | times | overrides
    )


def test_queue_spans_midnight_and_ends_at_takeoff(spark, tmp_path):
    flights = [
        make_taxiing_flight(0, 0.0, "2350", "0010"),
        make_taxiing_flight(1, 0.0, "2350", "2400"),
        make_taxiing_flight(2, 10.0, "2400", "0000"),
        make_taxiing_flight(3, 19.0, "0009", "9:99"),
        make_taxiing_flight(4, 20.0, "0010", "0009"),
        make_taxiing_flight(5, None, "2355", "0030"),
        make_taxiing_flight(6, -2e9, "2355", "0030"),
        make_taxiing_flight(7, 5.0, "2355", "0030", origin_code="AAA"),
        make_taxiing_flight(8, 0.0, "2350", "0030", cancelled_flg=1.0),
    ]
    folder = write_tables(
        tmp_path,
        raw_airports=AIRPORTS,
        raw_flights=load("2025-05-01T10:00", *flights),
        raw_weather=[
            reading("2025-04-10T23:00", 1.0),
            reading("2025-04-11T00:00", 2.0),
        ],
    )
    queues_df = taxi_out_queues(spark, folder)
    assert collect_sorted(
        queues_df, "row_id", "taxi_out_min", "queue_cnt", "w_speed"
    ) == [
        (0, 20, 1, 1.0),
        (1, 10, 1, 1.0),
        (2, 0, 1, 2.0),
        (3, None, 1, 2.0),
        (4, 1439, 0, 2.0),
        (5, 35, None, None),
        (6, 35, None, None),
        (7, 35, 0, None),
    ]
