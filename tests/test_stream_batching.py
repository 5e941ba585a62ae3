"""Test streams whose micro-batches each cover a few dates, leaving most table partitions unchanged."""

from functools import partial

import pytest
from pyspark.sql.functions import col

from groundstop.plans.dataset import Dataset
from groundstop.plans.facts import union_facts
from groundstop.plans.stamps import with_processed_time
from groundstop.plans.weather import format_history_for_export
from groundstop.session import run_concurrently
from groundstop.storage.catalog import (
    DDS_AIRPORT,
    DDS_CANCELLED,
    DDS_COMPLETED,
    DDS_WEATHER,
)
from groundstop.storage.periods import PeriodGranularity
from groundstop.storage.stream_catalog import (
    DAILY_CANCELLATIONS,
    STATION_CONDITIONS,
    WEATHER_MATCHES,
)
from groundstop.storage.warehouse import Warehouse
from groundstop.streaming import both_feeds, flights, weather
from groundstop.streaming.replay import Recording, replay
from tests.support import assert_matches_sql, at


@pytest.mark.parametrize(
    ("grain", "as_if_large"),
    [(PeriodGranularity.MONTH, True), (PeriodGranularity.DAY, False)],
)
def test_streams_batched_by_date_match_reference_sql(
    spark, awkward_dir, tmp_path, monkeypatch, grain, as_if_large
):
    if as_if_large:
        monkeypatch.setattr("groundstop.storage.table.SMALL_TABLE_BYTES", 0)
        monkeypatch.setattr("groundstop.jobs.history.SMALL_TABLE_BYTES", 0)
    dataset = Dataset(spark, awkward_dir)
    warehouse = Warehouse(spark, str(tmp_path), grain)
    warehouse[DDS_AIRPORT].replace(
        with_processed_time(dataset.dimension, at("2025-01-01T00:00"))
    )
    dated_readings_df = dataset.raw_weather.withColumn(
        "day", col("local_time").cast("date")
    )
    record_flights = partial(Recording.of_rows, dataset.raw_flights, ["flight_dt"])
    record_weather = partial(Recording.of_rows, dated_readings_df, ["day"])

    def make_replay_task(start_stream, *recording_factories):
        return lambda: replay(
            partial(start_stream, warehouse),
            *[factory() for factory in recording_factories]
        )

    run_concurrently(
        spark,
        make_replay_task(flights.keep_facts, record_flights),
        make_replay_task(flights.keep_daily_counts, record_flights),
        make_replay_task(weather.keep_history, record_weather),
        make_replay_task(weather.keep_station_board, record_weather),
        make_replay_task(
            both_feeds.keep_weather_matches, record_flights, record_weather
        ),
    )
    facts_df = union_facts(
        warehouse[DDS_COMPLETED].read(), warehouse[DDS_CANCELLED].read()
    )
    results = {
        "stream_flight_facts": facts_df,
        "stream_daily_cancellations": warehouse[DAILY_CANCELLATIONS].read(),
        "stream_weather_history": format_history_for_export(
            warehouse[DDS_WEATHER].read()
        ),
        "stream_station_conditions": warehouse[STATION_CONDITIONS].read(),
        "stream_cancellations_with_weather": warehouse[WEATHER_MATCHES].read(),
    }
    for name, result_df in results.items():
        assert_matches_sql(result_df, name, awkward_dir)
