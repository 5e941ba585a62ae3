"""Incremental ingestion and auditing of files not yet in the ``audit.deliveries`` ledger.

A file's row counts are committed to the ledger after all other writes. It does not count as loaded
until then, so the next run retries the files of a failed run.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_list,
    count,
    explode,
    format_string,
    isnotnull,
    isnull,
    lit,
    xxhash64,
)

from groundstop.errors import InvalidLayoutError, MissingDeliveryError
from groundstop.functions.values import any_null, null_to_zero
from groundstop.jobs import arrivals
from groundstop.jobs.airports import file_to_dimension, read_airport_dimension
from groundstop.jobs.marts import refresh_stale_periods
from groundstop.jobs.repairs import rebuild_conformed
from groundstop.operators.keys import (
    any_field_changed,
    find_invalid_keys,
    latest_per_key,
    join_snapshots,
)
from groundstop.operators.tuning import broadcast_if_small
from groundstop.operators.vetting import filter_valid
from groundstop.plans.facts import FACTS
from groundstop.plans.stamps import with_processed_time
from groundstop.plans.weather import join_readings_to_airports
from groundstop.schemas import FILE_KEY
from groundstop.session import run_concurrently
from groundstop.sources.flight_files import monthly_file_pattern
from groundstop.sources.landing import (
    AIRPORTS,
    FLIGHTS,
    WEATHER,
    Feed,
    FeedLayout,
    is_packed,
    list_files,
    read_lines,
    read_listed_files,
)
from groundstop.sources.weather_files import station_file_pattern
from groundstop.storage import catalog, stream_catalog
from groundstop.storage.location import Location
from groundstop.storage.scratch import materialize, scratch_scope
from groundstop.storage.table import TableSpec
from groundstop.storage.warehouse import Warehouse

_ENTRY = list(catalog.DELIVERIES.key)
_NAME = ["feed", "file_name"]
_COUNT_COLUMNS = ["read_cnt", "rejected_cnt", "applied_cnt"]
_AIRPORT_LIST = "airport list"


@dataclass(frozen=True)
class _FeedLoader:
    """Defines how to load a feed's files and map each ``traced_in`` row to its source file."""

    feed: Feed
    names: str
    to_staging: Callable[[Warehouse, DataFrame], DataFrame]
    to_conformed: Callable[[Warehouse, DataFrame], DataFrame]
    traced_in: TableSpec
    name_format: str
    name_column: str

    def labelled(self, df: DataFrame) -> DataFrame:
        return df.withColumn("feed", lit(self.feed.files))

    def sources_of(self, df: DataFrame) -> DataFrame:
        file_name = format_string(self.name_format, self.name_column)
        return self.labelled(df).withColumn("file_name", file_name).select(_ENTRY)


_FLIGHT_LOADER = _FeedLoader(
    FLIGHTS,
    monthly_file_pattern(),
    to_staging=arrivals.stage_flight_lines,
    to_conformed=arrivals.lines_to_facts,
    traced_in=catalog.STG_FLIGHTS,
    name_format="T_ONTIME_REPORTING-%s.csv",
    name_column="year_month",
)
_WEATHER_LOADER = _FeedLoader(
    WEATHER,
    station_file_pattern(),
    to_staging=arrivals.stage_weather_lines,
    to_conformed=arrivals.lines_to_history,
    traced_in=stream_catalog.DELIVERED_READINGS,
    name_format="%s_weather.csv",
    name_column="icao_code",
)
_FEED_LOADERS = (_FLIGHT_LOADER, _WEATHER_LOADER)


def load_new_deliveries(
    warehouse: Warehouse, landing: str, loaded_at: datetime
) -> None:
    """Load files missing from the ledger through to both marts, without reading the other files.

    The result matches a full run over all deliveries, regardless of arrival order. Changes to the
    airport list are also applied. Raises ``InvalidLayoutError`` if a file in a numbered delivery
    has changed size since it was loaded.
    """
    spark = warehouse.spark
    ledger = warehouse[catalog.DELIVERIES]

    def load_files(loader: _FeedLoader, files: DataFrame) -> DataFrame:
        if is_packed(spark, landing, loader.feed):
            packed_lines = read_lines(spark, landing, loader.feed)
            lines = packed_lines.join(
                broadcast_if_small(files), list(FILE_KEY), "left_semi"
            )
        else:
            enforce_layout = partial(warehouse.keep_layout, loader.feed.files)
            lines = read_listed_files(_paths(files), loader.names, enforce_layout)
        return loader.to_conformed(warehouse, with_processed_time(lines, loaded_at))

    with scratch_scope():
        joined = join_snapshots(
            ledger.read(), _list_landing_files(spark, landing), _ENTRY, "right"
        )
        size_changed = col("old.size") != col("new.size")
        pending_files, _ = run_concurrently(
            spark,
            lambda: materialize(joined.where(isnull("old") | size_changed)),
            lambda: _apply_airport_list(warehouse, landing, loaded_at),
        )
        if changed_file := pending_files.where(size_changed).first():
            name = f"{changed_file.file_name} of delivery {changed_file.delivery_id}"
            raise InvalidLayoutError(
                f"{name} changed after it was loaded; move it to a new delivery"
            )
        entries = _ingest_files(
            warehouse, pending_files.select(*_ENTRY, "new.*"), load_files
        )
        refresh_stale_periods(warehouse)
        if entries:
            ledger.upsert(_union(entries), is_keyed=True)


def stage_new_file_versions(
    warehouse: Warehouse, landing: str, loaded_at: datetime
) -> None:
    """Stage new or overwritten files from a landing folder with unique file names.

    A change in size or modification time increments the file's version, used as its delivery ID.
    Keys missing from a new version are not deleted. The version number is reserved before the file
    is read, so rows staged by a failed run cannot take precedence over the next version.
    """
    if any(
        is_packed(warehouse.spark, landing, loader.feed) for loader in _FEED_LOADERS
    ):
        raise InvalidLayoutError(
            f"{landing} holds packed lines, which do not show when a file changed"
        )
    ledger = warehouse[catalog.DELIVERIES]

    def load_files(loader: _FeedLoader, files: DataFrame) -> DataFrame:
        lines = read_listed_files(_paths(files), loader.names).drop("delivery_id")
        versioned_lines = lines.join(
            broadcast_if_small(files.select(*FILE_KEY)), "file_name"
        )
        return loader.to_staging(
            warehouse, with_processed_time(versioned_lines, loaded_at)
        )

    with scratch_scope():
        landing_files = materialize(
            _list_landing_files(warehouse.spark, landing).drop("delivery_id")
        )
        if duplicate := find_invalid_keys(landing_files, _NAME).first():
            raise InvalidLayoutError(
                f"{landing} holds more than one {duplicate.file_name}"
            )
        latest_entries = latest_per_key(ledger.read(), _NAME, ["delivery_id"])
        is_changed = any_field_changed(["modified_ms", "size"])
        version = null_to_zero(col("old.delivery_id")) + is_changed.cast("long")
        pending_files = materialize(
            join_snapshots(latest_entries, landing_files, _NAME, "right")
            .where(is_changed | isnull("old.run_no"))
            .select(*_NAME, version.alias("delivery_id"), "new.*")
        )
        if pending_files.isEmpty():
            return
        for loader in _FEED_LOADERS:
            warehouse.keep_layout(loader.feed.files, FeedLayout.EDITIONS)
        reserved_entries = pending_files.withColumns(
            dict.fromkeys(["run_no", *_COUNT_COLUMNS], lit(None))
        )
        ledger.upsert(reserved_entries, is_keyed=True)
        ledger.upsert(
            materialize(_union(_ingest_files(warehouse, pending_files, load_files)))
        )


def delivery_ledger(warehouse: Warehouse) -> DataFrame:
    """Return each loaded file with its run number and row counts per layer.

    ``read_cnt`` counts its data lines, ``rejected_cnt`` its malformed or null-key lines, and
    ``applied_cnt`` its staged rows immediately after that run. ``staged_cnt`` counts its current
    rows in staging, and ``conformed_cnt`` its current rows in the fact or history tables.
    """
    staged = [
        loader.sources_of(warehouse[loader.traced_in].read())
        for loader in _FEED_LOADERS
    ]
    history = (
        warehouse[catalog.DDS_WEATHER]
        .read()
        .withColumnRenamed("airport_rk", "iata_code")
    )
    readings = join_readings_to_airports(
        warehouse[_WEATHER_LOADER.traced_in].read(), read_airport_dimension(warehouse)
    )
    conformed = [
        *[_FLIGHT_LOADER.sources_of(warehouse[fact.table].read()) for fact in FACTS],
        _WEATHER_LOADER.sources_of(
            readings.join(history, ["iata_code", "local_time"], "left_semi")
        ),
    ]
    loaded_files = warehouse[catalog.DELIVERIES].read().where("run_no IS NOT NULL")
    entries = _with_count(
        loaded_files.select(*_ENTRY, "run_no", *_COUNT_COLUMNS),
        _union(staged),
        "staged_cnt",
    )
    return _with_count(entries, _union(conformed), "conformed_cnt")


def _list_landing_files(spark: SparkSession, landing: str) -> DataFrame:
    """Return one row per flight or station file. Packed files have no ``paths``, mtime or size."""
    listings = []
    for loader in _FEED_LOADERS:
        if is_packed(spark, landing, loader.feed):
            metadata_types = {"path": "string", "modified_ms": "long", "size": "long"}
            listing = read_lines(spark, landing, loader.feed, loader.names).select(
                *FILE_KEY
            )
            null_columns = {
                name: lit(None).cast(dtype) for name, dtype in metadata_types.items()
            }
            listing = listing.distinct().withColumns(null_columns)
        elif (folder := Location(spark, landing) / loader.feed.files).exists():
            listing = list_files(spark, folder.path, loader.names).drop("uri")
        else:
            continue
        listings.append(loader.labelled(listing))
    if not listings:
        raise MissingDeliveryError(f"{landing} holds neither flights nor weather")
    return (
        _union(listings)
        .groupBy(_ENTRY)
        .agg(
            collect_list("path").alias("paths"),
            F.max("modified_ms").alias("modified_ms"),
            F.sum("size").alias("size"),
        )
    )


def _ingest_files(
    warehouse: Warehouse,
    files: DataFrame,
    load_files: Callable[[_FeedLoader, DataFrame], DataFrame],
) -> list[DataFrame]:
    """Load the files and return one DataFrame of ledger entries per feed that has files."""
    if not (feeds := {feed for (feed,) in files.select("feed").distinct().collect()}):
        return []
    (last_run,) = (
        warehouse[catalog.DELIVERIES].read().agg(null_to_zero(F.max("run_no"))).first()
    )

    def ingest_feed(loader: _FeedLoader) -> DataFrame:
        feed_files = files.where(col("feed") == loader.feed.files)
        lineage_table = warehouse[loader.traced_in]
        lines = loader.labelled(load_files(loader, feed_files))
        rejected = lines.where(isnotnull("problem") | any_null(lineage_table.spec.key))
        applied = loader.sources_of(
            lineage_table.read(lineage_table.periods_of(filter_valid(lines)))
        )
        for name, df in zip(_COUNT_COLUMNS, (lines, rejected, applied), strict=True):
            feed_files = _with_count(feed_files, df, name)
        return feed_files.withColumn("run_no", lit(last_run + 1))

    active_loaders = [loader for loader in _FEED_LOADERS if loader.feed.files in feeds]
    return list(
        run_concurrently(
            warehouse.spark,
            *[partial(ingest_feed, loader) for loader in active_loaders],
        )
    )


def _apply_airport_list(
    warehouse: Warehouse, landing: str, loaded_at: datetime
) -> None:
    """If the airport list's checksum has changed, reload it and rebuild the conformed tables."""
    ledger = warehouse[catalog.DELIVERIES]
    lines = read_lines(warehouse.spark, landing, AIRPORTS)
    (checksum,) = lines.agg(bit_xor(xxhash64("line_no", "line_text"))).first()
    if ledger.note(_AIRPORT_LIST) == [str(checksum)]:
        return
    file_to_dimension(warehouse, landing, loaded_at)
    if any(warehouse[loader.traced_in].snapshot().periods for loader in _FEED_LOADERS):
        rebuild_conformed(warehouse, loaded_at)
    ledger.set_note(_AIRPORT_LIST, str(checksum))


def _with_count(entries: DataFrame, df: DataFrame, name: str) -> DataFrame:
    counts = df.groupBy(_ENTRY).agg(count("*").alias(name))
    return entries.join(counts, _ENTRY, "left").fillna(0, name)


def _paths(files: DataFrame) -> DataFrame:
    return files.select(explode("paths").alias("path"))


def _union(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
