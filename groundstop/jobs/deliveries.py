"""Read delivered files, enforcing a consistent layout and tracking what a warehouse has loaded."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import bool_or, isnull, lit

from groundstop.sources.landing import (
    ANY_NAME_PATTERN,
    Feed,
    get_feed_folder,
    list_files,
    read_lines,
    read_listed_files,
)
from groundstop.storage import catalog
from groundstop.storage.scratch import materialize
from groundstop.storage.warehouse import Warehouse


def read_delivered_lines(
    warehouse: Warehouse, landing: str, feed: Feed, name_pattern: str = ANY_NAME_PATTERN
) -> DataFrame:
    """Call ``read_lines``, rejecting files whose layout differs from previously loaded ones."""
    validate_layout = partial(warehouse.keep_layout, feed.files)
    return read_lines(warehouse.spark, landing, feed, name_pattern, validate_layout)


def load_new_files(
    warehouse: Warehouse,
    landing: str,
    feed: Feed,
    name_pattern: str,
    load: Callable[[DataFrame], object],
) -> None:
    """Pass the lines of new or changed files to ``load``, then record the files as loaded.

    Later deliveries of the same file are reread so that they still take precedence. No other
    files are opened.
    """
    spark = warehouse.spark
    ledger = warehouse[catalog.LOADED_FILES]
    files_df = list_files(spark, get_feed_folder(spark, landing, feed), name_pattern)
    loaded_df = ledger.read().withColumn("is_known", lit(True))
    cumulative_window = Window.partitionBy("file_name").orderBy("delivery_id")
    pending_df = materialize(
        files_df.join(loaded_df, list(ledger.spec.columns), "left")
        .withColumn("is_wanted", bool_or(isnull("is_known")).over(cumulative_window))
        .where("is_wanted")
    )
    if not pending_df.isEmpty():
        load(
            read_listed_files(
                pending_df, name_pattern, partial(warehouse.keep_layout, feed.files)
            )
        )
        ledger.upsert(pending_df, is_keyed=True)
