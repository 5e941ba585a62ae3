"""Parquet-backed tables with full overwrite, upsert by key and delete by key."""

from collections.abc import Callable, Collection
from contextlib import nullcontext
from dataclasses import dataclass, replace
from datetime import datetime, timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    isnotnull,
    isnull,
    lit,
    raise_error,
    substring_index,
    when,
)

from groundstop.errors import KeyViolationError, WriteConflictError
from groundstop.functions.values import any_null, is_true
from groundstop.operators.keys import (
    any_field_changed,
    find_invalid_keys,
    latest_per_key,
    join_snapshots,
    split_by_keys,
    upsert,
)
from groundstop.operators.sieve import is_large_input, latest_in_bulk, bloom_anti_join
from groundstop.operators.tuning import (
    BROADCAST_LIMIT_ROWS,
    scanned_bytes,
    build_partitioned_writer,
)
from groundstop.schemas import Columns, to_struct_type
from groundstop.storage.editions import Edition, SnapshotStore, PartitionFolders
from groundstop.storage.location import Location
from groundstop.storage.periods import PeriodGranularity
from groundstop.storage.retention import RetentionManager
from groundstop.storage.scratch import materialize

# Maximum partitions a task writes to. Above this, rows are rebalanced first to avoid small files.
FEW_PERIODS = 8

# Up to this size, processing all the data is cheaper than an extra scan to find what to skip.
SMALL_TABLE_BYTES = 32 * 2**20

# Maximum row count for broadcasting a batch's key hashes.
SMALL_BATCH_ROWS = BROADCAST_LIMIT_ROWS

# A partition is compacted once it accumulates this many appended folders.
MAX_FOLDERS = 32

_WHOLE_TABLE = "all"
_REFUSED = "refused"
_OPEN_SUFFIX = ".open"


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table's schema, key and partitioning.

    ``version`` orders rows with the same key, as in ``operators.keys.upsert``. ``dated_by`` is
    the time column or expression that the table is partitioned by. It must depend only on the
    key, so that an update never moves a row to another partition.

    ``costly_batches`` marks batches that cost much more to compute than to store, such as a few
    rejected rows filtered from a large load. An upsert then computes the batch only once.

    ``is_open`` identifies the few rows that the next batch will replace. They are written to a
    separate folder, so that ``exchange`` does not rewrite the rest of the partition.
    """

    name: str
    columns: Columns
    key: tuple[str, ...] = ()
    version: tuple[str, ...] = ()
    dated_by: str | Callable[[], Column] | None = None
    key_may_be_null: bool = False
    costly_batches: bool = False
    is_open: Callable[[], Column] | None = None


@dataclass(frozen=True)
class Snapshot:
    """An immutable view of one table version, unaffected by later writes."""

    spark: SparkSession
    columns: Columns
    paths: PartitionFolders

    @property
    def periods(self) -> set[str]:
        """The non-empty partitions."""
        return set(self.paths)

    def read(self, periods: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions, or all partitions by default."""
        schema = to_struct_type(self.columns)
        selected_periods = (
            self.periods if periods is None else self.periods.intersection(periods)
        )
        paths = [
            path for period in sorted(selected_periods) for path in self.paths[period]
        ]
        if not paths:
            empty_df = self.spark.range(0).limit(0)
            return empty_df.select(lit(None).cast(schema).alias("row")).select("row.*")
        return self.spark.read.schema(schema).parquet(*paths)

    def located(self, periods: Collection[str]) -> DataFrame:
        """Read the given partitions with each row's source ``_folder``, for ``Table.exchange``."""
        existing_periods = self.periods.intersection(periods)
        file_path = (
            col("_metadata.file_path") if existing_periods else lit(None).cast("string")
        )
        folder = substring_index(substring_index(file_path, "/", -4), "/", 3)
        return self.read(periods).withColumn("_folder", folder)


class Table:
    """A warehouse table. The first write creates the table and its layer.

    Each write commits the affected partitions atomically and leaves the others unchanged.
    """

    def __init__(
        self,
        root: Location,
        spec: TableSpec,
        grain: PeriodGranularity,
        retention: RetentionManager | None = None,
    ) -> None:
        self.spec = spec
        self.grain = grain
        self._retention = retention
        self._spark = root.spark
        self._editions = SnapshotStore(root / spec.name.replace(".", "/"))

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the current table version."""
        return self._snapshot(self._editions.current().parts)

    def read(self, periods: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions of the current version, or all partitions by default."""
        return self.snapshot().read(periods)

    def read_between(self, start: datetime, end: datetime) -> DataFrame:
        """Read the current rows of all partitions that overlap a time range."""
        snapshot, first, last = self.snapshot(), *map(
            self.grain.period_at, (start, end)
        )
        return snapshot.read(
            {period for period in snapshot.periods if first <= period <= last}
        )

    @cached_property
    def period(self) -> Column:
        """The expression for a row's partition value."""
        dated_by = self.spec.dated_by
        if dated_by is None:
            return lit(_WHOLE_TABLE)
        return self.grain.period(
            col(dated_by) if isinstance(dated_by, str) else dated_by()
        )

    def periods_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values of ``df``."""
        return set(self._row_counts(df))

    def replace(self, df: DataFrame, is_keyed: bool = False) -> None:
        """Overwrite the table. Nothing is committed if ``df`` has null or duplicate keys.

        Set ``is_keyed`` to skip the uniqueness check when ``df`` is already deduplicated by key.
        """
        base = self._editions.current()
        parts = self._write(self._clustered(df))
        if not is_keyed:
            self._check_key(self._snapshot(parts).read())
        self._switch(base, parts)

    def replace_vetted(self, validated_df: DataFrame, quarantine: "Table") -> None:
        """Overwrite a keyless table with the rows whose ``problem`` is null; quarantine the rest.

        Valid and rejected rows are written in one pass, so each input line is read and parsed once.
        """
        base = self._editions.current()
        columns = self.spec.columns | quarantine.spec.columns
        is_rejected = isnotnull("problem")
        quarantine_only_cols = columns.keys() - self.spec.columns.keys()
        routing_exprs = {
            name: when(is_rejected, col(name)) for name in quarantine_only_cols
        }
        routing_exprs["period"] = when(is_rejected, _REFUSED).otherwise(self.period)
        parts = self._write(
            validated_df.to(to_struct_type(columns)).withColumns(routing_exprs)
        )
        if _REFUSED in parts:
            rejected_snapshot = self._snapshot({_REFUSED: parts.pop(_REFUSED)})
            quarantine.upsert(replace(rejected_snapshot, columns=columns).read())
        self._switch(base, parts)

    def replace_periods(self, periods: Collection[str], df: DataFrame) -> None:
        """Overwrite the given partitions with ``df``."""
        self._publish(self._editions.current(), self._clustered(df), replaced=periods)

    def rewrite_periods(self, periods: Collection[str], df: DataFrame) -> None:
        """Bulk variant of ``replace_periods`` that rebalances only if there are many partitions."""
        self._publish(
            self._editions.current(), self._in_bulk(df, periods), replaced=periods
        )

    def exchange(self, old: DataFrame, new: DataFrame) -> None:
        """Replace the ``old`` rows, which must come from ``Snapshot.located``, with ``new`` rows.

        Only the diff is written. Inserts are appended, and only folders with updated or deleted
        rows are rewritten, without a shuffle if the diff is small.
        """
        base = self._editions.current()
        key = list(self.spec.key)
        if not base.parts:
            self._publish(base, self._clustered(new))
            return
        is_changed = any_field_changed(
            name for name in self.spec.columns if name not in key
        )
        changes_df = materialize(
            join_snapshots(old, self._conformed(new), key, "full")
            .where(isnull("old") | isnull("new") | is_changed)
            .select(*key, "new.*", "old._folder", isnotnull("new").alias("_stays"))
        )
        if not (
            period_folder_pairs := changes_df.select(self.period, "_folder")
            .distinct()
            .collect()
        ):
            return
        affected_periods, stale_folders = map(
            set, zip(*period_folder_pairs, strict=True)
        )
        stale_folders.update(
            folder
            for name in _get_periods_to_compact(base, affected_periods)
            for folder in base.parts[name]
        )
        rewrite_parts, retained_parts = _split_parts_by_folders(
            base.parts, stale_folders
        )
        stale_df = changes_df.where("_folder IS NOT NULL")
        unchanged_df = bloom_anti_join(
            self._snapshot(rewrite_parts).read(), stale_df, key
        )
        output = self._clustered(changes_df.where("_stays")).unionByName(
            self._with_period(unchanged_df)
        )
        self._publish(
            replace(base, parts=retained_parts), output, appended=affected_periods
        )

    def upsert(self, batch_df: DataFrame, is_keyed: bool = False) -> set[str]:
        """Upsert a batch by key and return the affected partitions.

        Large tables avoid unnecessary rewrites: partitions with no matching keys are appended to,
        and a small batch replaces its matched rows through ``exchange``. Set ``is_keyed`` if the
        batch is already deduplicated by key, so that loading an empty table can skip the merge.
        """
        base = self._editions.current()
        batch_df = self._conformed(batch_df)
        snapshot = self._snapshot(base.parts)
        if not snapshot.periods and is_keyed:
            return self._publish(base, self._clustered(batch_df))
        if not snapshot.periods:
            return self._publish(
                base, self._merged(snapshot.read(), batch_df, self._is_narrow(batch_df))
            )
        if self.spec.costly_batches and scanned_bytes(batch_df) > SMALL_TABLE_BYTES:
            batch_df = materialize(batch_df.hint("rebalance"))

        row_counts = self._row_counts(batch_df)
        if not (affected_periods := set(row_counts)):
            return affected_periods
        existing_df = snapshot.read(affected_periods)
        has_few_periods = len(affected_periods) <= FEW_PERIODS
        if scanned_bytes(existing_df) <= SMALL_TABLE_BYTES:
            return self._publish(
                base,
                self._merged(existing_df, batch_df, has_few_periods),
                replaced=affected_periods,
            )

        is_small_batch = sum(row_counts.values()) <= SMALL_BATCH_ROWS
        matched_df, _ = split_by_keys(
            snapshot.located(affected_periods),
            batch_df,
            self.spec.key,
            broadcast=is_small_batch,
        )
        if is_small_batch:
            matched_df = materialize(matched_df)
            self.exchange(
                matched_df,
                upsert(
                    matched_df.drop("_folder"),
                    batch_df,
                    self.spec.key,
                    self.spec.version,
                ),
            )
            return affected_periods
        replaced = self.periods_of(matched_df) | _get_periods_to_compact(
            base, affected_periods
        )
        output = self._merged(snapshot.read(replaced), batch_df, has_few_periods)
        return self._publish(
            base, output, replaced, appended=affected_periods - replaced
        )

    def delete(self, keys: DataFrame) -> None:
        """Delete the rows with the given keys."""
        base = self._editions.current()
        if affected_periods := self.periods_of(keys) & set(base.parts):
            existing_df = self._snapshot(base.parts).read(affected_periods)
            remaining_df = bloom_anti_join(existing_df, keys, self.spec.key)
            output = (
                self._in_bulk(remaining_df, affected_periods)
                if is_large_input(existing_df)
                else self._clustered(remaining_df)
            )
            self._publish(base, output, replaced=affected_periods)

    def withdraw(
        self, condition: Column, replacement_df: DataFrame | None = None
    ) -> None:
        """Delete rows matching ``condition``, optionally replacing some with ``replacement_df``.

        Only folders with deleted rows are rewritten, without a shuffle however many are deleted.
        """
        base = self._editions.current()
        deleted_df = self._snapshot(base.parts).located(base.parts).where(condition)
        if stale_folders := {
            folder for (folder,) in deleted_df.select("_folder").distinct().collect()
        }:
            rewrite_parts, retained_parts = _split_parts_by_folders(
                base.parts, stale_folders
            )
            output = self._with_period(
                self._snapshot(rewrite_parts).read().where(~is_true(condition))
            )
            if replacement_df is not None:
                output = output.unionByName(self._clustered(replacement_df))
            self._publish(
                replace(base, parts=retained_parts), output, appended=rewrite_parts
            )

    def adopt(self, path: str) -> None:
        """Register existing Parquet data as an unpartitioned table's content without copying it."""
        if self.spec.dated_by is not None:
            raise ValueError(
                f"{self.spec.name} is partitioned by date and cannot adopt a folder"
            )
        parts = {_WHOLE_TABLE: [Location(self._spark, path).uri()]}
        self._switch(self._editions.current(), parts)

    def check_key(self, periods: Collection[str] | None = None) -> None:
        """Raise ``KeyViolationError`` if any stored key is null or duplicated."""
        self._check_key(self.read(periods))

    def covered_until(self) -> datetime:
        """Return the input high-water mark last recorded by ``mark_covered``."""
        watermark = self._editions.current().covered_until
        return datetime.fromisoformat(watermark) if watermark else datetime.min

    def mark_covered(self, until: datetime) -> None:
        """Persist the high-water mark that the next run resumes from."""
        self._editions.publish(
            replace(self._editions.current(), covered_until=until.isoformat())
        )

    def built_from(self) -> dict[str, str]:
        """Return each partition's input versions, as last recorded by ``mark_built``."""
        return self._editions.current().built_from

    def mark_built(self, input_versions: dict[str, str]) -> None:
        """Record each partition's input versions so that the next refresh can detect changes."""
        self._editions.publish(
            replace(self._editions.current(), built_from=input_versions)
        )

    def edition(self) -> str:
        """Return the current table version, which changes with every commit."""
        return str(self._editions.current().number)

    def note(self, name: str) -> list[str] | None:
        """Return the table property last stored under ``name`` by ``set_note``, if any."""
        return self._editions.current().notes.get(name)

    def set_note(self, name: str, *values: str) -> None:
        """Persist a short list of strings as a table property."""
        base = self._editions.current()
        self._editions.publish(replace(base, notes=base.notes | {name: list(values)}))

    def unused_folders(self) -> list[str]:
        """List the folders that the current version does not reference."""
        return self._editions.unused_folders()

    def free_replaced(self, grace_period: timedelta) -> int:
        """Delete this run's output unused for ``grace_period`` and return the bytes freed.

        This counts as a write, so it must not run concurrently with another one.
        """
        if not self._retention:
            return 0
        self._retention.note_used(
            self._editions.home, _folders(self._editions.current().parts)
        )
        return self._retention.free(self._editions.home, grace_period)

    def rows_on_storage(self) -> DataFrame:
        """Read every fully written data file in the table's folder, including unreferenced ones."""
        return self._snapshot(
            {_WHOLE_TABLE: self._editions.home.find("data/*/period=*")}
        ).read()

    def _snapshot(self, parts: PartitionFolders) -> Snapshot:
        paths = {
            name: [*map(self._editions.path_of, folders)]
            for name, folders in parts.items()
        }
        return Snapshot(self._spark, self.spec.columns, paths)

    def _row_counts(self, df: DataFrame) -> dict[str, int]:
        return dict(df.groupBy(self.period).count().collect())

    def _conformed(self, df: DataFrame) -> DataFrame:
        return df.to(to_struct_type(self.spec.columns))

    def _with_period(self, df: DataFrame) -> DataFrame:
        period = self.period
        if self.spec.is_open:
            period = concat(
                period, when(self.spec.is_open(), _OPEN_SUFFIX).otherwise("")
            )
        if self.spec.key and not self.spec.key_may_be_null:
            null_key_error = raise_error(
                f"a row for {self.spec.name} has a null in its key"
            )
            period = when(any_null(self.spec.key), null_key_error).otherwise(period)
        return df.withColumn("period", period)

    def _clustered(self, df: DataFrame) -> DataFrame:
        """Add the partition column and, if date-partitioned, rebalance for well-sized files."""
        output = self._with_period(self._conformed(df))
        return (
            output if self.spec.dated_by is None else output.hint("rebalance", "period")
        )

    def _in_bulk(self, df: DataFrame, periods: Collection[str]) -> DataFrame:
        """Add the partition column to a large input, rebalancing only for many partitions."""
        has_few_periods = len(periods) <= FEW_PERIODS
        return (
            self._with_period(self._conformed(df))
            if has_few_periods
            else self._clustered(df)
        )

    def _is_narrow(self, batch_df: DataFrame) -> bool:
        """Return whether an initial batch, whose partitions are unknown, can skip rebalancing."""
        if scanned_bytes(batch_df) <= SMALL_TABLE_BYTES:
            return self.grain is PeriodGranularity.MONTH
        # Scanning a large batch's dates is cheap compared with the shuffle it may avoid.
        return (
            not self.spec.costly_batches
            and len(self.periods_of(batch_df)) <= FEW_PERIODS
        )

    def _merged(
        self, existing_df: DataFrame, batch_df: DataFrame, has_few_periods: bool
    ) -> DataFrame:
        """Merge the batch and add the partition column, in one shuffle if partitions are few."""
        deduplicate = latest_per_key if self.spec.costly_batches else latest_in_bulk
        merged_df = upsert(
            existing_df, batch_df, self.spec.key, self.spec.version, deduplicate
        )
        return (
            self._with_period(merged_df)
            if has_few_periods
            else self._clustered(merged_df)
        )

    def _write(self, output: DataFrame) -> PartitionFolders:
        """Write rows to a new, uncommitted location and return its folders by partition."""
        home = self._editions.home
        folder = self._editions.new_folder()
        target = home / folder
        with (
            self._retention.writing(home, folder) if self._retention else nullcontext()
        ):
            build_partitioned_writer(output, "period").parquet(target.path)
        parts: PartitionFolders = {}
        for name in target.find("period=*"):
            period = name.removeprefix("period=").removesuffix(_OPEN_SUFFIX)
            parts.setdefault(period, []).append(f"{folder}/{name}")
        if self._retention:
            self._retention.after_write(home, _folders(parts))
        return parts

    def _switch(self, base: Edition, parts: PartitionFolders) -> None:
        self._editions.publish(replace(base, parts=parts))
        if self._retention:
            self._retention.note_used(self._editions.home, _folders(parts))

    def _publish(
        self,
        base: Edition,
        output: DataFrame,
        replaced: Collection[str] = (),
        appended: Collection[str] = (),
    ) -> set[str]:
        """Write and commit partition overwrites and appends; return the partitions written."""
        retained_parts = {
            period: folders
            for period, folders in base.parts.items()
            if period not in replaced
        }
        written_parts = self._write(output)
        if unexpected_periods := sorted(
            written_parts.keys() & retained_parts.keys() - set(appended)
        ):
            raise WriteConflictError(
                f"rows for {self.spec.name} fall into unexpected periods {unexpected_periods}"
            )
        updated_parts = {
            period: retained_parts.get(period, []) + folders
            for period, folders in written_parts.items()
        }
        self._switch(base, retained_parts | updated_parts)
        return set(written_parts)

    def _check_key(self, df: DataFrame) -> None:
        if self.spec.key and (
            violation := find_invalid_keys(df, self.spec.key).first()
        ):
            raise KeyViolationError(
                f"{self.spec.name} has a null or repeated key: {violation.asDict()}"
            )


def _folders(parts: PartitionFolders) -> set[str]:
    return {folder for folders in parts.values() for folder in folders}


def _get_periods_to_compact(edition: Edition, periods: Collection[str]) -> set[str]:
    return {
        period
        for period in periods
        if len(edition.parts.get(period, ())) >= MAX_FOLDERS
    }


def _split_parts_by_folders(
    parts: PartitionFolders, folders: Collection[str]
) -> tuple[PartitionFolders, PartitionFolders]:
    """Split ``parts`` into the given folders and the rest, both grouped by partition."""
    selected, remaining = {}, {}
    for period, period_folders in parts.items():
        for folder in period_folders:
            (selected if folder in folders else remaining).setdefault(
                period, []
            ).append(folder)
    return selected, remaining
