"""Tests for the physical plan properties that queries need in order to scale."""

import re

import pytest

from groundstop.functions.clock import Interval
from groundstop.jobs.trial import create_temp_warehouse
from groundstop.operators import tuning
from groundstop.plans.dataset import Dataset
from groundstop.plans.weather import join_weather_history
from groundstop.quality import queries as quality
from groundstop.registry import QUERIES
from groundstop.reports import queries as reports
from groundstop.sources.landing import WEATHER, read_lines
from groundstop.sources.weather_files import parse_lines, reject_duplicates
from groundstop.storage.catalog import DDS_CANCELLED, DDS_WEATHER
from tests.support import at, get_physical_plan, settings

REPORTS = [name for name in QUERIES if name in vars(quality) | vars(reports)]
NO_AUTOMATIC_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_cross_joins_python_udfs_and_single_partition_bottlenecks(
    spark, awkward_dir, name
):
    plan = get_physical_plan(QUERIES[name](spark, awkward_dir))
    assert not re.search("CartesianProduct|NestedLoopJoin|Python|Pandas", plan)
    for child_node in re.findall(r"Exchange SinglePartition.*\n(.*)", plan):
        assert "partial_" in child_node


def test_report_prunes_unused_columns(spark, sample_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "9999"}):
        plan = get_physical_plan(reports.cancellation_summary(spark, sample_dir))
    (schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert len(schema.split(",")) == 9


def test_run_interval_filter_is_pushed_down_to_scan(spark, sample_dir):
    dataset = Dataset(spark, sample_dir, Interval.around(at("2025-03-11T14:20")))
    with settings(spark, {"spark.sql.maxMetadataStringLength": "9999"}):
        (pushed_filters,) = re.findall(
            r"PushedFilters: \[(.*?)\]", get_physical_plan(dataset.flights)
        )
    assert "GreaterThanOrEqual(processed_dttm" in pushed_filters
    assert "LessThan(processed_dttm" in pushed_filters


def test_airports_are_broadcast_only_within_size_limit(spark, sample_dir, monkeypatch):
    with settings(spark, NO_AUTOMATIC_BROADCAST):
        assert "BroadcastHashJoin" in get_physical_plan(
            Dataset(spark, sample_dir).utc_departures
        )
        monkeypatch.setattr(tuning, "BROADCAST_LIMIT_BYTES", 1000)
        assert "Broadcast" not in get_physical_plan(
            Dataset(spark, sample_dir).utc_departures
        )


def test_weather_join_keys_include_hour_bucket(spark, sample_dir):
    plan = get_physical_plan(Dataset(spark, sample_dir).observed_departures)
    (join_keys,) = re.findall(r"SortMergeJoin \[(.*?)\]", plan)
    assert "_point_place" in join_keys


def test_readings_are_deduplicated_per_minute_before_first_shuffle(spark, sample_dir):
    plan = get_physical_plan(Dataset(spark, sample_dir).spans_in_force)
    assert re.search(r"WindowGroupLimit .*_minute.*Partial", plan)


def get_shuffle_input_plan(plan, key):
    """Return the plan text below the lowest exchange that hash-partitions on `key`."""
    return plan[
        [*re.finditer(rf"Exchange hashpartitioning\([^\n]*{key}", plan)][-1].end() :
    ]


def test_selective_queries_filter_before_first_shuffle(spark, sample_dir):
    single_origin_plan = get_physical_plan(
        Dataset(spark, sample_dir).departures_from(["QDL"])
    )
    assert "LeftSemi" in get_shuffle_input_plan(single_origin_plan, "flight_dt")
    collisions_plan = get_physical_plan(
        quality.weather_shift_collisions(spark, sample_dir)
    )
    assert "convert_timezone" in get_shuffle_input_plan(collisions_plan, "local_time")


def test_weather_mart_prunes_history_with_semi_join_before_shuffle(spark, sample_dir):
    warehouse = create_temp_warehouse(spark, sample_dir, DDS_CANCELLED, DDS_WEATHER)
    facts_df = warehouse[DDS_CANCELLED].read()
    history_df = warehouse[DDS_WEATHER].read()
    plan = get_physical_plan(
        join_weather_history(facts_df, history_df, "sched_dttm_local")
    )
    assert re.search(
        "BroadcastHashJoin .* LeftSemi", get_shuffle_input_plan(plan, "_interval_place")
    )


def test_weather_lines_are_split_once_and_shuffled_once(spark, sample_dir):
    plan = get_physical_plan(
        reject_duplicates(parse_lines(read_lines(spark, sample_dir, WEATHER)))
    )
    assert (plan.count("split("), plan.count("Exchange")) == (1, 1)
