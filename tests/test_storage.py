"""Test table storage: partition-level writes, atomicity and snapshot isolation."""

import random
from dataclasses import replace
from datetime import datetime, timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import rand

from groundstop.errors import KeyViolationError, WarehouseError, WriteConflictError
from groundstop.functions.zones import TimeZoneShift
from groundstop.schemas import FILE_LINES, INT, TEXT, TIMESTAMP
from groundstop.session import run_concurrently
from groundstop.storage import editions as editions_module
from groundstop.storage import table as table_module
from groundstop.storage.editions import SnapshotStore
from groundstop.storage.periods import PeriodGranularity
from groundstop.storage.scratch import materialize, create_scratch_folder, scratch_scope
from groundstop.storage.table import Table, TableSpec
from groundstop.storage.warehouse import Warehouse
from tests.support import at, create_df, get_physical_plan, collect_sorted

COLUMNS = {"name": TEXT, "time": TIMESTAMP, "version": INT}
SPEC = TableSpec(
    "test.rows", COLUMNS, key=("name", "time"), version=("version",), dated_by="time"
)
JANUARY, FEBRUARY, MARCH = (datetime(2025, month, 15) for month in (1, 2, 3))


@pytest.fixture
def table(warehouse):
    return warehouse[SPEC]


@pytest.fixture
def rows(spark):
    return lambda *values: create_df(spark, values, COLUMNS)


@pytest.fixture
def as_if_large(monkeypatch):
    monkeypatch.setattr(table_module, "SMALL_TABLE_BYTES", 0)


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every table write, in order."""
    plans, original_write = [], Table._write

    def write_spy(self, output_df):
        plans.append(get_physical_plan(output_df))
        return original_write(self, output_df)

    monkeypatch.setattr(Table, "_write", write_spy)
    return plans


def test_unwritten_table_is_empty(table):
    assert table.read().columns == list(COLUMNS)
    assert table.read().isEmpty()


def test_upsert_rewrites_only_affected_partitions(table, rows):
    table.upsert(rows(("a", JANUARY, 1), ("a", FEBRUARY, 1)))
    paths_before = table.snapshot().paths
    assert table.upsert(rows(("a", FEBRUARY, 2), ("b", MARCH, 1))) == {
        "2025-02",
        "2025-03",
    }
    assert collect_sorted(table.read()) == [
        ("a", JANUARY, 1),
        ("a", FEBRUARY, 2),
        ("b", MARCH, 1),
    ]
    assert table.snapshot().paths["2025-01"] == paths_before["2025-01"]
    assert table.unused_folders() == paths_before["2025-02"]


@pytest.mark.parametrize("grain", list(PeriodGranularity))
@pytest.mark.parametrize(
    ("spec", "sizes"),
    [
        (SPEC, {}),
        (SPEC, {"SMALL_TABLE_BYTES": 0, "SMALL_BATCH_ROWS": 6}),
        (
            replace(SPEC, costly_batches=True),
            {"SMALL_TABLE_BYTES": 0, "FEW_PERIODS": 2},
        ),
    ],
)
def test_all_upsert_strategies_produce_same_result(
    spark, tmp_path, rows, monkeypatch, grain, spec, sizes
):
    for name, threshold in sizes.items():
        monkeypatch.setattr(table_module, name, threshold)
    table = Warehouse(spark, str(tmp_path), grain)[spec]
    rng = random.Random(3)
    expected = {}
    times = [
        JANUARY,
        JANUARY + timedelta(days=1),
        MARCH,
        at("1800-01-01"),
        at("3000-01-01"),
    ]
    for batch_size in (12, 2, 9, 0, 5, 1):
        batch = [
            (rng.choice("abc"), rng.choice(times), rng.randrange(99))
            for _ in range(batch_size)
        ]
        table.upsert(rows(*batch))
        for name, time, version in batch:
            expected[name, time] = max(version, expected.get((name, time), -1))
    assert collect_sorted(table.read()) == sorted(
        (*key, version) for key, version in expected.items()
    )


def test_new_keys_are_appended_until_partition_needs_compaction(
    table, rows, as_if_large, monkeypatch
):
    monkeypatch.setattr(table_module, "MAX_FOLDERS", 3)
    folder_counts = []
    for name in "abcd":
        table.upsert(rows((name, JANUARY, 1)))
        folder_counts.append(len(table.snapshot().paths["2025-01"]))
    assert folder_counts == [1, 2, 3, 1]
    assert collect_sorted(table.read(), "name") == [(name,) for name in "abcd"]


def test_small_batch_does_not_shuffle_unchanged_rows(
    table, rows, as_if_large, written_plans
):
    table.upsert(rows(("a", JANUARY, 1), ("b", JANUARY, 1)))
    table.upsert(rows(("a", JANUARY, 2)))
    assert collect_sorted(table.read()) == [("a", JANUARY, 2), ("b", JANUARY, 1)]
    (anti_join,) = [
        line for line in written_plans[-1].splitlines() if "LeftAnti" in line
    ]
    assert "BroadcastHashJoin" in anti_join


@pytest.mark.parametrize("is_large", [False, True])
def test_upsert_into_few_partitions_shuffles_once(
    table, rows, written_plans, monkeypatch, is_large
):
    if is_large:
        monkeypatch.setattr(table_module, "SMALL_TABLE_BYTES", 0)
        monkeypatch.setattr(table_module, "SMALL_BATCH_ROWS", 0)
    for version in (1, 2):
        table.upsert(
            rows(*[("a", month, version) for month in (JANUARY, FEBRUARY, MARCH)])
        )
        _, pre_shuffle_plan = written_plans[-1].split("Exchange")
        assert "WindowGroupLimit" in pre_shuffle_plan


def test_replace_vetted_splits_valid_and_rejected_rows(spark, warehouse):
    schema = COLUMNS | {"problem": TEXT}
    table = warehouse[TableSpec("test.loaded", {"name": TEXT})]
    quarantine = warehouse[replace(SPEC, name="test.refused", columns=schema)]
    for batch in (
        [("a", JANUARY, 1, None), ("b", MARCH, 2, "bad")],
        [("c", MARCH, 3, None)],
    ):
        table.replace_vetted(create_df(spark, batch, schema), quarantine)
        assert collect_sorted(table.read()) == [batch[0][:1]]
        assert collect_sorted(quarantine.read()) == [("b", MARCH, 2, "bad")]


def test_reader_keeps_snapshot_when_table_is_overwritten(table, rows):
    table.replace(rows(("old", JANUARY, 1)))
    snapshot_df = table.read()
    table.replace(rows(("new", FEBRUARY, 1)))
    assert collect_sorted(snapshot_df, "name") == [("old",)]
    assert collect_sorted(table.read(), "name") == [("new",)]


def test_retention_deletes_only_files_written_and_replaced_by_same_run(
    spark, warehouse, table, rows
):
    table.upsert(rows(("a", JANUARY, 0)))
    existing_paths = table.snapshot().paths["2025-01"]
    retention_table, new_paths = (
        Warehouse(spark, warehouse.root.path, free_after=timedelta(0))[SPEC],
        [],
    )
    for version in range(1, 6):
        retention_table.upsert(rows(("a", JANUARY, version)))
        new_paths += retention_table.snapshot().paths["2025-01"]
    assert [Path(path).exists() for path in existing_paths + new_paths] == [
        True,
        False,
        False,
        *[True] * 3,
    ]
    assert collect_sorted(table.read()) == [("a", JANUARY, 5)]


def test_failed_write_leaves_table_unchanged(table, rows):
    table.replace(rows(("kept", JANUARY, 1)))
    with pytest.raises(KeyViolationError, match="repeated"):
        table.replace(rows(("twice", JANUARY, 1), ("twice", JANUARY, 2)))
    with pytest.raises(PySparkException, match="null in its key"):
        table.upsert(rows(("fine", FEBRUARY, 1), (None, JANUARY, 1)))
    with pytest.raises(WriteConflictError, match="unexpected periods"):
        table.replace_periods({"2025-02"}, rows(("stray", JANUARY, 1)))
    assert collect_sorted(table.read(), "name") == [("kept",)]


def test_second_concurrent_writer_raises_write_conflict(warehouse):
    store = SnapshotStore(warehouse.root / "rivals")
    base_snapshot = store.current()
    store.publish(base_snapshot)
    with pytest.raises(WriteConflictError, match="another writer"):
        store.publish(base_snapshot)


def test_finds_latest_snapshot_across_snapshot_folders(warehouse, table, monkeypatch):
    monkeypatch.setattr(editions_module, "EDITIONS_PER_SHELF", 5)
    for minute in range(12):
        table.mark_covered(JANUARY + timedelta(minutes=minute))
    # Simulate a writer that crashed right after creating the next snapshot folder.
    (warehouse.root / "test/rows/editions/000000003").make_folder()
    assert table.covered_until() == JANUARY + timedelta(minutes=11)


def test_delete_drops_emptied_partition(table, rows):
    table.upsert(rows(("a", JANUARY, 1), ("a", FEBRUARY, 1), ("b", FEBRUARY, 1)))
    table.delete(rows(("a", JANUARY, 9), ("b", FEBRUARY, 9), ("absent", MARCH, 9)))
    assert collect_sorted(table.read()) == [("a", FEBRUARY, 1)]
    assert table.snapshot().periods == {"2025-02"}


def test_read_between_prunes_partitions(table, rows):
    table.upsert(rows(("a", JANUARY, 1), ("a", FEBRUARY, 1), ("a", MARCH, 1)))
    files = table.read_between(
        at("2025-02-01T00:00"), at("2025-02-01T00:05")
    ).inputFiles()
    assert {Path(file).parent.name for file in files} == {"period=2025-02"}


def test_first_period_has_no_lower_bound():
    assert PeriodGranularity.MONTH.start_of("2025-02") == datetime(2025, 2, 1)
    assert PeriodGranularity.DAY.start_of("2025-02-03") == datetime(2025, 2, 3)
    assert (
        PeriodGranularity.DAY.start_of(
            PeriodGranularity.DAY.period_at(datetime(1800, 5, 5))
        )
        == datetime.min
    )


def test_widened_adds_adjacent_periods():
    assert PeriodGranularity.MONTH.widened(["2025-01"]) == {
        "2024-12",
        "2025-01",
        "2025-02",
    }
    assert PeriodGranularity.MONTH.widened(["2025-02"]) == {
        "2025-01",
        "2025-02",
        "2025-03",
    }
    assert PeriodGranularity.DAY.widened(["2024-03-01"]) == {
        "2024-02-29",
        "2024-03-01",
        "2024-03-02",
    }
    assert PeriodGranularity.DAY.widened(["1970-01-01"]) == {"1970-01-01", "1970-01-02"}


def test_warehouse_persists_initial_settings(spark, tmp_path):
    root = str(tmp_path / "with a space")
    assert not Warehouse.exists(spark, root)
    Warehouse(spark, root, PeriodGranularity.DAY, TimeZoneShift.LOCAL_TO_UTC)[
        SPEC
    ].mark_covered(JANUARY)
    reopened = Warehouse(spark, root)
    assert (reopened.grain, reopened.shift) == (
        PeriodGranularity.DAY,
        TimeZoneShift.LOCAL_TO_UTC,
    )
    assert reopened[SPEC].covered_until() == JANUARY
    with pytest.raises(WarehouseError, match="was created with"):
        Warehouse(spark, root, shift=TimeZoneShift.UTC_TO_LOCAL)


def test_text_files_preserve_line_order_and_are_overwritten_individually(
    spark, warehouse
):
    def write_file(name, lines):
        lines_df = create_df(
            spark, [(1, name, n, text) for n, text in enumerate(lines)], FILE_LINES
        )
        file_store.write(
            lines_df.withColumnRenamed("file_name", "icao_code").repartition(5),
            "line_text",
        )

    def read_file_lines(name, folder):
        part_files = Path(file_store.home.path, folder).glob(
            f"delivery_id=1/icao_code={name}/part-*"
        )
        return "".join(part.read_text() for part in sorted(part_files)).split()

    file_store = warehouse.cleaned_weather
    long_file_lines = [str(number) for number in range(500)]
    write_file("long", long_file_lines)
    write_file("short", ["old", "older"])
    write_file("short", ["new"])
    actual = {
        name: read_file_lines(name, folder)
        for _, name, folder in file_store.index.read().collect()
    }
    assert actual == {"long": long_file_lines, "short": ["new"]}
    assert len(file_store.unused_folders()) == 1


def test_materialize_truncates_lineage_using_shared_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3).select(rand().alias("drawn")))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialized_df.inputFiles()
    )
    assert collect_sorted(materialized_df) == collect_sorted(materialized_df)


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_df = materialize(spark.range(3))
    paths_before = set(checkpoint_dir.iterdir())
    with pytest.raises(ConnectionError), scratch_scope():
        run_concurrently(spark, lambda: materialize(existing_df))
        assert len(set(checkpoint_dir.iterdir()) - paths_before) == 1
        raise ConnectionError("the batch failed")
    assert set(checkpoint_dir.iterdir()) == paths_before
    assert materialize(existing_df).count() == 3


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(WarehouseError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
