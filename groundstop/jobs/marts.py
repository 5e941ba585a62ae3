"""Jobs that refresh the marts from the conformed tables.

Every table write creates new directories, so the paths show whether a period has changed. Each mart
stores an input fingerprint per period, and ``refresh_stale_periods`` skips periods whose
fingerprint is unchanged without scanning their data.
"""

from collections.abc import Callable, Collection, Mapping, Sequence
from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, when

from groundstop.functions.flights import CANCELLATION_REASONS
from groundstop.jobs.history import filter_valid_during
from groundstop.operators.keys import any_field_changed, join_snapshots
from groundstop.operators.sieve import is_large_input
from groundstop.plans.airports import filter_usable_airports
from groundstop.plans.dataset import Dataset, WarehouseDataset
from groundstop.plans.marts import (
    build_airport_dashboard,
    build_cancelled_base,
    build_cancelled_due_weather,
)
from groundstop.session import run_concurrently
from groundstop.storage import catalog
from groundstop.storage.table import Snapshot, Table
from groundstop.storage.warehouse import Warehouse


def refresh_base(
    warehouse: Warehouse, reasons: Mapping[str, str] = CANCELLATION_REASONS
) -> None:
    """Overwrite ``dm.cancelled_base`` and record the latest fact timestamp as its watermark."""
    mart = warehouse[catalog.DM_CANCELLED_BASE]
    fact = warehouse[catalog.DDS_CANCELLED].snapshot()
    dimension = warehouse[catalog.DDS_AIRPORT].snapshot()
    df = build_cancelled_base(
        fact.read(), filter_usable_airports(dimension.read()), reasons
    )
    _, (max_timestamp,) = run_concurrently(
        warehouse.spark,
        lambda: mart.replace(df),
        fact.read().agg(F.max("processed_dttm")).first,
    )
    mart.mark_built(_base_input_fingerprints(fact, dimension, reasons))
    if max_timestamp is not None:
        mart.mark_covered(max_timestamp)


def refresh_base_incrementally(
    warehouse: Warehouse, reasons: Mapping[str, str] = CANCELLATION_REASONS
) -> DataFrame:
    """Rebuild the base mart's stale periods and return the changed rows.

    Staleness is detected from the fact table's paths, not its timestamps, so loads may arrive out
    of order. Each row is labelled ``insert``, ``update`` or ``delete`` (removed by reconciliation).
    """
    mart = warehouse[catalog.DM_CANCELLED_BASE]
    old_snapshot = mart.snapshot()
    rebuilt_periods = _rebuild_stale_base(warehouse, reasons)
    (max_timestamp,) = (
        warehouse[catalog.DDS_CANCELLED]
        .read(rebuilt_periods)
        .agg(F.max("processed_dttm"))
        .first()
    )
    if max_timestamp is not None:
        mart.mark_covered(max(max_timestamp, mart.covered_until()))
    return _diff_mart(
        mart, old_snapshot, rebuilt_periods, col("old.reason").alias("old_reason")
    )


def refresh_marts(
    warehouse: Warehouse, reasons: Mapping[str, str] = CANCELLATION_REASONS
) -> None:
    """Fully refresh the base mart, then the weather mart that depends on it."""
    refresh_base(warehouse, reasons)
    mart = warehouse[catalog.DM_CANCELLED_DUE_WEATHER]
    base = warehouse[catalog.DM_CANCELLED_BASE].snapshot()
    history = warehouse[catalog.DDS_WEATHER].snapshot()
    mart.replace(build_cancelled_due_weather(base.read(), history.read()))
    mart.mark_built(_weather_input_fingerprints(base, history))


def refresh_stale_periods(
    warehouse: Warehouse, reasons: Mapping[str, str] = CANCELLATION_REASONS
) -> list[str]:
    """Rebuild the periods of both marts whose inputs have changed since the last build.

    The result matches ``refresh_marts``, but the cost scales with the recent loads rather than
    the size of the warehouse. Returns the rebuilt periods of the weather mart.
    """
    _rebuild_stale_base(warehouse, reasons)
    base = warehouse[catalog.DM_CANCELLED_BASE].snapshot()
    history = warehouse[catalog.DDS_WEATHER].snapshot()

    def build_weather_rows(periods: set[str]) -> DataFrame:
        conditions = filter_valid_during(history, periods, warehouse.grain)
        return build_cancelled_due_weather(base.read(periods), conditions)

    weather_mart = warehouse[catalog.DM_CANCELLED_DUE_WEATHER]
    return sorted(
        _rebuild_stale(
            weather_mart, _weather_input_fingerprints(base, history), build_weather_rows
        )
    )


def refresh_and_list_changes(warehouse: Warehouse) -> DataFrame:
    """Refresh the marts' stale periods and return the changed rows of the weather mart.

    Each row is labelled ``insert``, ``update`` or ``delete``. Deleted rows keep their last values.
    """
    mart = warehouse[catalog.DM_CANCELLED_DUE_WEATHER]
    old_snapshot = mart.snapshot()
    return _diff_mart(mart, old_snapshot, refresh_stale_periods(warehouse))


def refresh_dashboard(
    warehouse: Warehouse, focus: Sequence[str], source: Dataset | None = None
) -> None:
    """Overwrite ``dm.airport_dashboard`` with monthly metrics for the IATA codes in ``focus``.

    Reads from the warehouse's staging tables unless a ``source`` is given.
    """
    dataset = source or WarehouseDataset(warehouse.spark, warehouse.root.path)
    readings = dataset.readings_where(col("iata_code").isin(list(focus)))
    df = build_airport_dashboard(dataset.departures_from(focus), readings)
    warehouse[catalog.DM_AIRPORT_DASHBOARD].replace(df)


def _diff_mart(
    mart: Table,
    old_snapshot: Snapshot,
    periods: Collection[str],
    *extra_columns: Column,
) -> DataFrame:
    key = mart.spec.key
    change_type = (
        when(isnull("old"), "insert")
        .when(isnull("new"), "delete")
        .when(
            any_field_changed(name for name in mart.spec.columns if name not in key),
            "update",
        )
    )
    return (
        join_snapshots(old_snapshot.read(periods), mart.read(periods), key, "full")
        .withColumns({"row": coalesce("new", "old"), "change_type": change_type})
        .where("change_type IS NOT NULL")
        .select(*key, "row.*", "change_type", *extra_columns)
    )


def _rebuild_stale_base(warehouse: Warehouse, reasons: Mapping[str, str]) -> set[str]:
    fact = warehouse[catalog.DDS_CANCELLED].snapshot()
    dimension = warehouse[catalog.DDS_AIRPORT].snapshot()

    def build_base_rows(periods: set[str]) -> DataFrame:
        return build_cancelled_base(
            fact.read(periods), filter_usable_airports(dimension.read()), reasons
        )

    fingerprints = _base_input_fingerprints(fact, dimension, reasons)
    return _rebuild_stale(
        warehouse[catalog.DM_CANCELLED_BASE], fingerprints, build_base_rows
    )


def _rebuild_stale(
    mart: Table,
    fingerprints: dict[str, str],
    build_rows: Callable[[set[str]], DataFrame],
) -> set[str]:
    stored_fingerprints = mart.built_from()
    changed_periods = {
        period
        for period, fingerprint in fingerprints.items()
        if stored_fingerprints.get(period) != fingerprint
    }
    if stale_periods := changed_periods | (
        mart.snapshot().periods - fingerprints.keys()
    ):
        df = build_rows(stale_periods)
        write_periods = (
            mart.rewrite_periods if is_large_input(df) else mart.replace_periods
        )
        write_periods(stale_periods, df)
        mart.mark_built(fingerprints)
    return stale_periods


def _base_input_fingerprints(
    fact: Snapshot, dimension: Snapshot, reasons: Mapping[str, str]
) -> dict[str, str]:
    shared_digest = _digest(dimension.paths, sorted(reasons.items()))
    return {
        period: _digest(shared_digest, paths) for period, paths in fact.paths.items()
    }


def _weather_input_fingerprints(base: Snapshot, history: Snapshot) -> dict[str, str]:
    """Return the input fingerprint for each period of the weather mart.

    A reading is valid until the next one, so a period depends on all history up to and including it.
    """
    fingerprints, history_digest = {}, ""
    for period in sorted(base.periods | history.periods):
        if period in history.paths:
            history_digest = _digest(history_digest, history.paths[period])
        if period in base.paths:
            fingerprints[period] = _digest(history_digest, base.paths[period])
    return fingerprints


def _digest(*values: object) -> str:
    return sha256(repr(values).encode()).hexdigest()
