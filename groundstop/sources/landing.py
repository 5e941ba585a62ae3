"""Read files in the landing folder as numbered lines.

Expected directory layout::

    airports.csv
    flights/<delivery_id>/T_ONTIME_REPORTING-<yyyy-MM>.csv
    weather/<delivery_id>/<icao_code>_weather.csv

A higher delivery ID means a later delivery. A file outside a delivery folder uses its modification
time in milliseconds as its ID. The two kinds of ID are not comparable, so a feed must use a single
layout. Partitioned Spark output is also supported: ``delivery_id=<n>/file_name=<name>/part-*``.

Alternatively, a feed's files can be packed into a Parquet table with one row per line:
``airport_lines``, ``flight_lines`` or ``weather_lines``. Every load accepts both formats.
"""

import re
from collections.abc import Callable
from enum import StrEnum
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    left,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    replace,
    substring_index,
    unix_millis,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from groundstop.errors import InvalidLayoutError, MissingDeliveryError
from groundstop.functions.values import matches, null_to_zero
from groundstop.operators.tuning import broadcast_if_small
from groundstop.schemas import FILE_KEY, FILE_LINES, to_struct_type
from groundstop.sources.tables import table_path
from groundstop.storage.location import Location
from groundstop.storage.scratch import materialize

ANY_NAME_PATTERN = ".*"

# Patterns that capture the delivery ID from the path of a part file and a whole file, respectively.
_DELIVERY_PATH_PATTERNS = (
    r"/delivery_id=(-?\d+)/file_name=[^/]+/part-[^/]+\z",
    r"/(\d+)/[^/]+\z",
)


class Feed(NamedTuple):
    """A feed's path within the landing folder, and the name of its packed Parquet table."""

    files: str
    packed: str


class FeedLayout(StrEnum):
    """The layout that determines how a feed's files are ordered."""

    NUMBERED = "numbered delivery folders"
    LOOSE = "files outside delivery folders"
    EDITIONS = "the counted editions of overwritten files"


AIRPORTS = Feed("airports.csv", "airport_lines")
FLIGHTS = Feed("flights", "flight_lines")
WEATHER = Feed("weather", "weather_lines")


def read_lines(
    spark: SparkSession,
    landing_dir: str,
    feed: Feed,
    name_pattern: str = ANY_NAME_PATTERN,
    check_layout: Callable[[FeedLayout], None] | None = None,
) -> DataFrame:
    """Read the lines of the feed's files whose name fully matches the regex ``name_pattern``.

    The columns are ``delivery_id``, ``file_name``, ``line_no`` (1-based) and ``line_text``.
    """
    if is_packed(spark, landing_dir, feed):
        lines = spark.read.schema(to_struct_type(FILE_LINES)).parquet(
            table_path(landing_dir, feed.packed)
        )
        if feed == AIRPORTS:
            lines = lines.fillna({"delivery_id": 0, "file_name": feed.files})
        return lines.where(matches(col("file_name"), name_pattern))
    return number_lines(
        scan_text(spark.read, get_feed_folder(spark, landing_dir, feed), name_pattern),
        check_layout,
    )


def is_packed(spark: SparkSession, landing_dir: str, feed: Feed) -> bool:
    """Return whether the feed is stored as a Parquet table of lines rather than as text files."""
    return Location(spark, table_path(landing_dir, feed.packed)).exists()


def get_feed_folder(spark: SparkSession, landing_dir: str, feed: Feed) -> str:
    """Return the path to a feed's files, or raise ``MissingDeliveryError`` if it does not exist."""
    location = Location(spark, landing_dir) / feed.files
    if not location.exists():
        raise MissingDeliveryError(f"{location.path} does not exist")
    return location.path


def list_files(spark: SparkSession, folder: str, name_pattern: str) -> DataFrame:
    """Recursively list the files whose name matches ``name_pattern``, without opening them."""
    files = (
        spark.read.option("recursiveFileLookup", True).format("binaryFile").load(folder)
    )
    uri = col("_metadata.file_path")
    modified_ms = unix_millis("modificationTime")
    return files.where(matches(_extract_file_name(uri), name_pattern)).select(
        "path",
        uri.alias("uri"),
        modified_ms.alias("modified_ms"),
        col("length").alias("size"),
        coalesce(_extract_delivery_id(uri), modified_ms).alias("delivery_id"),
        _extract_file_name(uri).alias("file_name"),
    )


def read_listed_files(
    file_listing: DataFrame,
    name_pattern: str,
    check_layout: Callable[[FeedLayout], None] | None = None,
) -> DataFrame:
    """Like ``read_lines``, but read only the paths in ``file_listing``, which must not be empty.

    Collecting the paths to the driver uses no more memory than listing their folder did.
    """
    paths = [
        re.sub(r"[][*?{}\\]", r"\\\g<0>", path)
        for (path,) in file_listing[["path"]].collect()
    ]
    return number_lines(
        scan_text(file_listing.sparkSession.read, paths, name_pattern), check_layout
    )


def require_lines(lines: DataFrame, description: str) -> None:
    """Raise ``MissingDeliveryError`` on empty input, so that a reload cannot truncate its table."""
    if lines.isEmpty():
        raise MissingDeliveryError(f"the landing folder holds no {description}")


def scan_text(
    reader: DataFrameReader | DataStreamReader, path: str | list[str], name_pattern: str
) -> DataFrame:
    """Read or stream UTF-8 files as unnumbered lines with file path and split metadata.

    Spark pushes the ``name_pattern`` filter down to the file listing, so other files are not opened.
    """
    text = reader.option("recursiveFileLookup", True).option("lineSep", "\n").text(path)
    line = col("value")
    line_text = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)
    return text.where(
        matches(_extract_file_name(col("_metadata.file_path")), name_pattern)
    ).select(
        "_metadata.file_path",
        "_metadata.file_block_start",
        unix_millis("_metadata.file_modification_time").alias("_modified"),
        line_text.alias("line_text"),
    )


def number_lines(
    raw_lines: DataFrame, check_layout: Callable[[FeedLayout], None] | None = None
) -> DataFrame:
    """Add the file key and ``line_no`` to the output of ``scan_text``.

    Offsets come from a running sum of per-split line counts, so no file has to be shuffled into a
    single partition. The scan is materialized first, because a rescan might produce different splits.

    Mixed layouts raise ``InvalidLayoutError``. ``check_layout`` is called with the detected layout
    and may also reject it.
    """
    split_key = ["file_path", "file_block_start"]
    path = col("file_path")
    lines = materialize(raw_lines.withColumn("_serial", monotonically_increasing_id()))
    splits = lines.groupBy(*split_key).agg(
        coalesce(_extract_delivery_id(path), F.max("_modified")).alias("delivery_id"),
        _extract_file_name(path).alias("file_name"),
        F.min("_serial").alias("first_serial"),
        F.count("*").alias("line_cnt"),
    )
    preceding_window = (
        Window.partitionBy(*FILE_KEY)
        .orderBy(*split_key)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset = (
        null_to_zero(F.sum("line_cnt").over(preceding_window)) + 1 - col("first_serial")
    )
    offsets = materialize(splits.select(*split_key, *FILE_KEY, offset.alias("_shift")))
    layout_flags = (
        offsets.select(isnull(_extract_delivery_id(path))).distinct().collect()
    )
    layouts = [
        FeedLayout.LOOSE if is_loose else FeedLayout.NUMBERED
        for (is_loose,) in layout_flags
    ]
    if len(layouts) > 1:
        raise InvalidLayoutError(
            f"{FeedLayout.LOOSE} cannot be ordered with {FeedLayout.NUMBERED}"
        )
    if check_layout and layouts:
        check_layout(*layouts)
    return (
        lines.join(broadcast_if_small(offsets), split_key)
        .withColumn("line_no", col("_serial") + col("_shift"))
        .drop(*split_key, "_modified", "_serial", "_shift")
    )


def _extract_delivery_id(path: Column) -> Column:
    """Extract the delivery ID from a path, or null if it is not in a delivery folder."""
    candidates = [
        regexp_extract(path, pattern, 1).try_cast("long")
        for pattern in _DELIVERY_PATH_PATTERNS
    ]
    return coalesce(*candidates)


def _extract_file_name(path: Column) -> Column:
    """Extract the file name from a path, using the ``file_name`` partition value for part files."""
    suffix = substring_index(path, "/", -2)
    parent_dir, basename = (substring_index(suffix, "/", count) for count in (1, -1))
    is_part_file = parent_dir.startswith("file_name=") & basename.startswith("part-")
    # Paths are URI-encoded and partition values were already escaped once, so decode those twice.
    partition_value = _percent_decode(substring_index(parent_dir, "=", -1))
    return _percent_decode(when(is_part_file, partition_value).otherwise(basename))


def _percent_decode(text: Column) -> Column:
    """Decode percent-encoded text, preserving literal plus signs."""
    return url_decode(replace(text, lit("+"), lit("%2B")))
