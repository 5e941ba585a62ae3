"""Key-based deduplication, upserts, validation and snapshot comparison."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    equal_null,
    lit,
    row_number,
    struct,
    xxhash64,
)

from groundstop.functions.values import any_null, any_of, labels_where
from groundstop.operators.tuning import disable_broadcast


def first_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row in ``order``.

    Spark also applies the limit before the shuffle, so each input partition shuffles at most one
    row per key regardless of the number of duplicates.
    """
    # Spark's sort compares a prefix of the first column before it compares whole rows.
    # Leading with a hash lets that prefix resolve nearly every comparison.
    window = Window.partitionBy(xxhash64(*key), *key).orderBy(*order)
    return (
        rows.withColumn("_rank", row_number().over(window))
        .where("_rank = 1")
        .drop("_rank")
    )


def latest_per_key(
    rows: DataFrame, key: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``version``. Nulls rank lowest."""
    return first_per_key(rows, key, [desc(name) for name in version])


def upsert(
    existing: DataFrame,
    batch: DataFrame,
    key: Sequence[str],
    version: Sequence[str] = (),
    deduplicate: Callable[
        [DataFrame, Sequence[str], Sequence[str]], DataFrame
    ] = latest_per_key,
) -> DataFrame:
    """Upsert ``batch`` into ``existing`` by key and return the result.

    With ``version`` columns, the highest version from either side is kept, so a batch may contain
    duplicate keys and batches may arrive out of order. Without them, the batch always takes
    precedence. ``deduplicate`` must return the same rows as ``latest_per_key``.
    """
    combined = existing.withColumn("_incoming", lit(False)).unionByName(
        batch.select(*existing.columns, lit(True).alias("_incoming"))
    )
    return deduplicate(combined, key, [*version, "_incoming"]).drop("_incoming")


def split_by_keys(
    existing: DataFrame, batch: DataFrame, key: Sequence[str], broadcast: bool
) -> tuple[DataFrame, DataFrame]:
    """Split ``existing`` into rows whose key may be in the batch and rows whose key is not.

    Keys are compared by a 64-bit hash, so ``broadcast`` sends 8 bytes per batch row regardless of
    key length. Without it, the hashes are shuffled regardless of Spark's size estimate. A hash
    collision only adds a harmless false positive to the first DataFrame.
    """
    key_hash = xxhash64(*key).alias("_key_hash")
    hashed, batch_hashes = existing.select("*", key_hash), batch.select(key_hash)
    batch_hashes = (
        F.broadcast(batch_hashes)
        if broadcast
        else disable_broadcast(batch_hashes.distinct())
    )
    matched, unmatched = (
        hashed.join(batch_hashes, "_key_hash", how)
        for how in ("left_semi", "left_anti")
    )
    return matched.drop("_key_hash"), unmatched.drop("_key_hash")


def find_invalid_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the keys that contain a null or are duplicated, with their ``row_cnt``."""
    counts = rows.groupBy(*key).agg(count("*").alias("row_cnt"))
    return counts.where(any_null(key) | (col("row_cnt") > 1))


def join_snapshots(
    old: DataFrame, new: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Join two snapshots of a table, returning the key and the structs ``old`` and ``new``.

    A struct is null when the key is missing from that snapshot.
    """

    def pack_values(rows: DataFrame, struct_name: str) -> DataFrame:
        value_cols = [column for column in rows.columns if column not in key]
        return rows.select(*key, struct(*value_cols).alias(struct_name))

    return pack_values(old, "old").join(pack_values(new, "new"), list(key), how)


def any_field_changed(names: Iterable[str]) -> Column:
    """Check whether any named field differs between ``old`` and ``new`` (null-safe)."""
    return any_of(~equal_null(f"old.{name}", f"new.{name}") for name in names)


def changed_field_names(names: Iterable[str]) -> Column:
    """Return the names of the given fields that differ between ``old`` and ``new``."""
    return labels_where({name: any_field_changed([name]) for name in names})
