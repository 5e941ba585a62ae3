"""Vacuum removes only the current run's replaced and uncommitted output."""

from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from groundstop.definitions import get_sql_definition
from groundstop.jobs import upkeep, weather
from groundstop.jobs.queries import warehouse_free_replaced_data
from groundstop.storage import catalog
from groundstop.storage.retention import MANUAL_CLEANUP
from groundstop.storage.warehouse import Warehouse
from tests.made_up import deliver, reading, weather_file
from tests.support import at, create_df, run_sql, collect_sorted

NOON, AT_ONCE = "2025-04-09T12:00", timedelta(0)


def reload(warehouse, wind_speed):
    table = warehouse[catalog.ODS_WEATHER]
    table.replace(
        create_df(warehouse.spark, [reading(NOON, wind_speed)], table.spec.columns),
        is_keyed=True,
    )


def free_and_list_tables(warehouse, retention):
    return {
        name
        for name, size in upkeep.vacuum_replaced_data(warehouse, retention).items()
        if size
    }


@pytest.fixture
def run(spark, warehouse):
    return Warehouse(spark, warehouse.root.path, free_after=MANUAL_CLEANUP)


def test_vacuum_removes_only_own_unused_output_after_retention(
    warehouse, run, monkeypatch
):
    original_write = DataFrameWriter.parquet

    def write_then_fail(writer, path):
        original_write(writer, path)
        raise ConnectionError("an executor was lost")

    reload(warehouse, 1.0)
    (previous_run_paths,) = warehouse[catalog.ODS_WEATHER].snapshot().paths.values()
    reload(run, 2.0)
    reload(run, 3.0)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(DataFrameWriter, "parquet", write_then_fail)
        reload(run, 4.0)

    table = run[catalog.ODS_WEATHER]
    assert free_and_list_tables(run, timedelta(hours=1)) == set()
    assert table.rows_on_storage().count() == 4
    assert free_and_list_tables(run, AT_ONCE) == {"ods.weather"}
    assert free_and_list_tables(run, AT_ONCE) == set()
    assert collect_sorted(table.read(), "w_speed") == [(3.0,)]
    assert upkeep.unused_folders(run) == previous_run_paths


def test_vacuum_never_deletes_external_directory(spark, run, tmp_path):
    external_dir = tmp_path / "outside"
    table = run[catalog.ODS_WEATHER]
    create_df(spark, [reading(NOON)], table.spec.columns).write.parquet(
        str(external_dir)
    )
    table.adopt(str(external_dir))
    reload(run, 2.0)
    assert free_and_list_tables(run, AT_ONCE) == set()
    assert any(external_dir.glob("part-*"))


def test_vacuum_removes_replaced_cleaned_files(run, landing):
    deliver(landing, {"weather/1/JBBB_weather.csv": weather_file(reading(NOON))})
    for _ in range(2):
        weather.clean_files(run, landing, at("2025-05-01T08:00"))
    assert "cleaned" in free_and_list_tables(run, AT_ONCE)
    remaining = [
        (folder.name,) for folder in Path(run.cleaned_weather.home.path).iterdir()
    ]
    assert remaining == collect_sorted(run.cleaned_weather.index.read(), "folder")


def test_storage_contains_only_live_rows_after_vacuum(spark, awkward_dir):
    stats = warehouse_free_replaced_data(spark, awkward_dir).collect()
    for job, row_cnt, stored_row_cnt, _ in stats:
        assert (
            row_cnt
            == stored_row_cnt
            == len(run_sql(awkward_dir, get_sql_definition(job)))
        ), job
    assert sum(row.freed_bytes for row in stats) > 0
