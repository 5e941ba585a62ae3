"""Jobs that load flight files, stage their rows, and upsert the two fact tables."""

from collections.abc import Collection, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, size, when

from groundstop.errors import KeyViolationError
from groundstop.functions.clock import Interval, timestamp_lit
from groundstop.jobs.airports import read_airport_dimension
from groundstop.jobs.deliveries import read_delivered_lines, load_new_files
from groundstop.jobs.hand_over import IncrementalHandoff
from groundstop.jobs.rollback import exclude_withdrawn
from groundstop.operators.keys import (
    changed_field_names,
    find_invalid_keys,
    join_snapshots,
    upsert,
)
from groundstop.operators.sieve import latest_in_bulk, bloom_semi_join
from groundstop.operators.tuning import broadcast_if_small
from groundstop.operators.vetting import filter_rejected
from groundstop.plans.facts import FACTS, FactSpec, route_flights_to_facts
from groundstop.plans.flights import (
    prepare_staged_flights,
    find_staging_warnings,
    get_null_key_rows,
)
from groundstop.plans.stamps import advance_to_run_interval_end, with_processed_time
from groundstop.schemas import (
    FILE_KEY,
    FLIGHT_FIELDS,
    FLIGHT_KEY,
    FLIGHT_VALUES,
    FLIGHT_VERSION,
)
from groundstop.session import run_concurrently
from groundstop.sources.flight_files import (
    validate_flight_files,
    monthly_file_pattern,
    parse_flights,
)
from groundstop.sources.landing import FLIGHTS, require_lines
from groundstop.storage import catalog
from groundstop.storage.scratch import materialize, scratch_scope
from groundstop.storage.warehouse import Warehouse


def load_raw_flights(
    warehouse: Warehouse,
    landing: str,
    loaded_at: datetime,
    year_month: str | None = None,
) -> None:
    """Overwrite ``ods.flights`` with the files for one or all months, and quarantine invalid lines.

    Raises ``MissingDeliveryError`` before writing if the requested month has no file.
    """
    lines = read_delivered_lines(
        warehouse, landing, FLIGHTS, monthly_file_pattern(year_month)
    )
    if year_month is not None:
        require_lines(lines, f"flight file for {year_month}")
    _replace_raw_flights(warehouse, lines, loaded_at)


def load_whole_files(
    warehouse: Warehouse, landing: str, loaded_at: datetime
) -> DataFrame:
    """Overwrite ``ods.flights`` with only the files that contain no malformed lines.

    Returns each file's validation result, which is also saved to ``audit.flight_files``.
    """
    lines = read_delivered_lines(warehouse, landing, FLIGHTS)
    warehouse[catalog.FLIGHT_FILE_VERDICTS].replace(validate_flight_files(lines))
    validation_results = warehouse[catalog.FLIGHT_FILE_VERDICTS].read()
    valid_files = broadcast_if_small(validation_results.where("verdict = 'loaded'"))
    parsed = parse_flights(lines.join(valid_files, list(FILE_KEY), "left_semi"))
    warehouse[catalog.ODS_FLIGHTS].replace(with_processed_time(parsed, loaded_at))
    return validation_results


def stage_flights(
    warehouse: Warehouse, interval: Interval, strict: bool = False
) -> set[str]:
    """Upsert the raw flights loaded within the interval into ``stg.flights``.

    An interval spanning several runs is backfilled in one pass, with the same result as running
    them sequentially. Null keys are quarantined; duplicate keys and out-of-range measures are
    reported in ``audit.flight_warnings``. With ``strict``, a key that is null or duplicated within
    a run raises ``KeyViolationError`` before any write. Returns the affected staging periods.
    """
    loaded = warehouse[catalog.ODS_FLIGHTS].read().where(interval.holds())
    raw = exclude_withdrawn(warehouse, loaded)
    if strict and (
        violation := find_invalid_keys(
            advance_to_run_interval_end(raw), catalog.STG_FLIGHT_BATCHES.key
        ).first()
    ):
        raise KeyViolationError(
            f"a run holds a null or repeated flight key: {violation.asDict()}"
        )
    affected_periods, _ = run_concurrently(
        warehouse.spark,
        lambda: stage_reports(warehouse, loaded),
        lambda: warehouse[catalog.FLIGHT_WARNINGS].upsert(
            find_staging_warnings(raw), is_keyed=True
        ),
    )
    return affected_periods


def stage_reports(warehouse: Warehouse, raw: DataFrame) -> set[str]:
    """Upsert raw flights into staging, queue them for the fact load, and quarantine null keys."""
    raw = exclude_withdrawn(warehouse, raw)
    staged = prepare_staged_flights(raw)
    affected_periods, (min_timestamp, max_timestamp), *_ = run_concurrently(
        warehouse.spark,
        lambda: warehouse[catalog.STG_FLIGHTS].upsert(staged),
        advance_to_run_interval_end(raw)
        .agg(F.min("processed_dttm"), F.max("processed_dttm"))
        .first,
        lambda: warehouse[catalog.STG_FLIGHT_BATCHES].upsert(staged),
        lambda: warehouse[catalog.REJECTED_RAW_FLIGHTS].upsert(get_null_key_rows(raw)),
    )
    if min_timestamp is not None:
        staging_to_facts(warehouse).offer(min_timestamp, max_timestamp)
    return affected_periods


def staging_to_facts(
    warehouse: Warehouse, facts: Sequence[FactSpec] = FACTS
) -> IncrementalHandoff:
    """Return the handoff that tracks staged flights not yet loaded into the fact tables."""
    targets = [warehouse[fact.table] for fact in facts]
    return IncrementalHandoff(warehouse[catalog.STG_FLIGHT_BATCHES], targets)


def stage_and_list_changes(warehouse: Warehouse, interval: Interval) -> DataFrame:
    """Stage an interval and return the written rows, labelled ``insert`` or ``update``."""
    table = warehouse[catalog.STG_FLIGHTS]
    old_snapshot = table.snapshot()
    affected_periods = stage_flights(warehouse, interval)
    processed_at = col("processed_dttm")
    written = table.read(affected_periods).where(
        (processed_at > timestamp_lit(interval.start))
        & (processed_at <= timestamp_lit(interval.end))
    )
    previous = old_snapshot.read(affected_periods).select(
        *FLIGHT_KEY, processed_at.alias("previous_dttm")
    )
    change_type = when(isnull("previous_dttm"), "insert").otherwise("update")
    return written.join(previous, list(FLIGHT_KEY), "left").select(
        *FLIGHT_FIELDS,
        "processed_dttm",
        change_type.alias("change_type"),
        "previous_dttm",
    )


def load_facts(
    warehouse: Warehouse, interval: Interval, facts: Sequence[FactSpec] = FACTS
) -> None:
    """Upsert flights with a staging timestamp within the interval into the given fact tables.

    Flights with an unrecognized flag, no scheduled time or no usable origin are quarantined. When a
    flight changes status, its old row is not deleted here; ``repairs.reconcile_facts`` does that.
    """
    with staging_to_facts(warehouse, facts).taking(interval), scratch_scope():
        batches = warehouse[catalog.STG_FLIGHT_BATCHES].read_between(
            interval.start, interval.end
        )
        staged = advance_to_run_interval_end(
            batches.where(interval.holds()).select(*catalog.FACT_INPUT_FIELDS)
        )
        routed = route_flights_to_facts(
            staged, read_airport_dimension(warehouse), warehouse.shift
        )
        is_target_fact = col("fact").isin([fact.name for fact in facts])
        selected = materialize(
            routed.where(is_target_fact | isnotnull("problem")).drop("sched_local")
        )
        run_concurrently(
            warehouse.spark,
            *[
                partial(warehouse[fact.table].upsert, fact.rows(selected))
                for fact in facts
            ],
            lambda: quarantine_unmatched_flights(
                warehouse, staged, filter_rejected(selected)
            ),
        )


def quarantine_unmatched_flights(
    warehouse: Warehouse,
    staged: DataFrame,
    unmatched: DataFrame,
    periods: Collection[str] | None = None,
) -> None:
    """Quarantine ``unmatched`` staged flights, and release any superseded by a newer valid version.

    Pass the ``periods`` the flights are scheduled in, if known, to avoid an extra scan.
    """
    table = warehouse[catalog.REJECTED_STAGED_FLIGHTS]
    snapshot = table.snapshot()
    columns = list(table.spec.columns)
    if periods is None:
        periods = table.periods_of(staged) if snapshot.periods else ()
    quarantined = snapshot.located(periods)
    candidates = materialize(
        quarantined.select(columns).union(unmatched.select(columns))
    )
    matched = bloom_semi_join(staged, candidates, FLIGHT_KEY)
    airports = read_airport_dimension(warehouse)
    valid_versions = route_flights_to_facts(matched, airports, warehouse.shift).where(
        "problem IS NULL"
    )
    table.exchange(
        quarantined,
        filter_rejected(upsert(candidates, valid_versions, FLIGHT_KEY, FLIGHT_VERSION)),
    )


def files_to_staging(
    warehouse: Warehouse,
    landing: str,
    loaded_at: datetime,
    year_month: str | None = None,
) -> None:
    """Load and stage one month, or all months in one batch so they do not overwrite each other."""
    load_raw_flights(warehouse, landing, loaded_at, year_month)
    stage_flights(warehouse, Interval.around(loaded_at))


def files_to_facts(
    warehouse: Warehouse,
    landing: str,
    loaded_at: datetime,
    year_month: str | None = None,
) -> None:
    """Load delivered flight files through the raw and staging layers into both fact tables."""
    files_to_staging(warehouse, landing, loaded_at, year_month)
    load_facts(warehouse, Interval.around(loaded_at).following())


def new_files_to_facts(warehouse: Warehouse, landing: str, loaded_at: datetime) -> None:
    """Load only the flight files that are new or changed since this job last ran."""

    def load_batch(lines: DataFrame) -> None:
        _replace_raw_flights(warehouse, lines, loaded_at)
        stage_flights(warehouse, Interval.around(loaded_at))
        load_facts(warehouse, Interval.around(loaded_at).following())

    load_new_files(warehouse, landing, FLIGHTS, monthly_file_pattern(), load_batch)


def restate_month(
    warehouse: Warehouse, landing: str, loaded_at: datetime, year_month: str
) -> DataFrame:
    """Stage a republished month and return its diff against the previously staged data.

    Each flight is ``inserted``, ``updated``, ``unchanged`` or ``missing`` from the new files.
    Missing flights are not deleted. If the month has no file, nothing is written.
    """
    table = warehouse[catalog.STG_FLIGHTS]
    old_snapshot = table.snapshot()
    lines = read_delivered_lines(
        warehouse, landing, FLIGHTS, monthly_file_pattern(year_month)
    )
    affected_periods = set()
    raw = warehouse[catalog.ODS_FLIGHTS].read(periods=())
    if not lines.isEmpty():
        _replace_raw_flights(warehouse, lines, loaded_at)
        affected_periods = stage_flights(warehouse, Interval.around(loaded_at))
        raw = warehouse[catalog.ODS_FLIGHTS].read()
    restated = latest_in_bulk(prepare_staged_flights(raw), FLIGHT_KEY, FLIGHT_VERSION)
    # A row's reporting month can differ from the month of its flight date, so scan every period.
    year, month = (int(part) for part in year_month.split("-"))
    in_month = (col("year") == year) & (col("month") == month)
    staged = old_snapshot.read(affected_periods).unionByName(
        old_snapshot.read(old_snapshot.periods - affected_periods).where(in_month)
    )

    joined = join_snapshots(
        staged.withColumn("in_month", in_month), restated, FLIGHT_KEY, "full"
    )
    changed_cnt = when(
        isnotnull("old") & isnotnull("new"), size(changed_field_names(FLIGHT_VALUES))
    )
    change_type = (
        when(isnull("old"), "inserted")
        .when(isnull("new"), "missing")
        .when(col("changed_cnt") > 0, "updated")
        .otherwise("unchanged")
    )
    return (
        joined.where("new IS NOT NULL OR old.in_month")
        .withColumn("changed_cnt", changed_cnt)
        .select(
            *FLIGHT_KEY,
            change_type.alias("change_type"),
            "changed_cnt",
            col("old.cancelled_flg").alias("old_cancelled_flg"),
            col("new.cancelled_flg").alias("new_cancelled_flg"),
        )
    )


def _replace_raw_flights(
    warehouse: Warehouse, lines: DataFrame, loaded_at: datetime
) -> None:
    parsed = with_processed_time(parse_flights(lines), loaded_at)
    warehouse[catalog.ODS_FLIGHTS].replace_vetted(
        parsed, warehouse[catalog.REJECTED_FLIGHT_LINES]
    )
