"""Profiling, upsert audits and row reconciliation for flight loads."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    explode,
    floor,
    inline,
    isnull,
    lag,
    length,
    lit,
    struct,
    when,
)

from groundstop.functions.clock import interval_end
from groundstop.functions.values import any_null, finite_or_null, null_to_zero
from groundstop.operators.keys import any_field_changed, latest_per_key
from groundstop.operators.ordered import with_lag_and_lead
from groundstop.plans.facts import route_flights_to_facts
from groundstop.plans.flights import (
    LOAD_ORDER,
    get_current_flights,
    get_flight_versions,
)
from groundstop.schemas import FLIGHT_FIELDS, FLIGHT_KEY, FLIGHT_VALUES, TEXT

# Maximum number of row IDs from one load that a task has to sort for a single flight key.
_ROW_IDS_PER_SLICE = 2**16


def audit_upserts(raw: DataFrame) -> DataFrame:
    """Count rows by upsert outcome for each staging run. The outcome counts sum to ``read_cnt``."""
    with_run_end = raw.withColumn("interval_end", interval_end(col("processed_dttm")))
    read_counts = with_run_end.groupBy("interval_end").agg(
        count("*").alias("read_cnt"),
        count_if(any_null(FLIGHT_KEY)).alias("null_key_cnt"),
    )
    # Each key keeps at most one row per run, so the number of runs bounds its window partition.
    latest_per_run = latest_per_key(
        get_flight_versions(with_run_end), ["interval_end", *FLIGHT_KEY], LOAD_ORDER
    )
    values = struct(*FLIGHT_VALUES)
    previous_values = lag(values).over(
        Window.partitionBy(*FLIGHT_KEY).orderBy("interval_end")
    )
    upsert_counts = (
        latest_per_run.withColumn("is_same", previous_values == values)
        .groupBy("interval_end")
        .agg(
            count("*").alias("winner_cnt"),
            count_if(isnull("is_same")).alias("inserted_cnt"),
            count_if(~col("is_same")).alias("changed_cnt"),
            count_if("is_same").alias("unchanged_cnt"),
        )
    )
    duplicate_count = col("read_cnt") - col("null_key_cnt") - col("winner_cnt")
    return (
        read_counts.join(upsert_counts, "interval_end", "left")
        .fillna(0)
        .select(
            *read_counts.columns,
            duplicate_count.alias("repeated_cnt"),
            "inserted_cnt",
            "changed_cnt",
            "unchanged_cnt",
        )
    )


def find_corrections(raw: DataFrame) -> DataFrame:
    """Return one row per flight version and column whose value differs from the previous version."""
    versions = get_flight_versions(raw).select(
        *LOAD_ORDER, *FLIGHT_KEY, struct(*FLIGHT_VALUES).alias("new")
    )
    version_pairs = with_lag_and_lead(
        versions,
        FLIGHT_KEY,
        LOAD_ORDER,
        struct("processed_dttm", floor(col("row_id") / _ROW_IDS_PER_SLICE)),
        previous={"previous_row_id": col("row_id"), "old": col("new")},
    )

    def diff_column(name: str) -> Column:
        change = struct(
            lit(name).alias("column_name"),
            col(f"old.{name}").cast("string").alias("old_value"),
            col(f"new.{name}").cast("string").alias("new_value"),
        )
        return when(any_field_changed([name]), change)

    changes = array_compact(array(*[diff_column(name) for name in FLIGHT_VALUES]))
    return (
        version_pairs.where("old != new")
        .select("*", inline(changes))
        .select(
            "row_id",
            "column_name",
            "previous_row_id",
            *FLIGHT_KEY,
            "processed_dttm",
            "old_value",
            "new_value",
        )
    )


def find_key_violations(raw: DataFrame) -> DataFrame:
    """Find flight keys that are null or duplicated within a staging run.

    Duplicates are labelled ``conflict`` if their values differ and ``repeat`` otherwise.
    """
    run_end = interval_end(col("processed_dttm")).alias("interval_end")
    variants = raw.groupBy(run_end, *FLIGHT_FIELDS).agg(
        count("*").alias("row_cnt"), F.min("row_id").alias("first_row_id")
    )
    problem = (
        when(any_null(FLIGHT_KEY), "null_key")
        .when(col("variant_cnt") > 1, "conflict")
        .otherwise("repeat")
    )
    return (
        variants.groupBy("interval_end", *FLIGHT_KEY)
        .agg(
            F.min("first_row_id").alias("first_row_id"),
            F.sum("row_cnt").alias("row_cnt"),
            count("*").alias("variant_cnt"),
        )
        .where(any_null(FLIGHT_KEY) | (col("row_cnt") > 1))
        .select(
            "first_row_id",
            "interval_end",
            *FLIGHT_KEY,
            problem.alias("problem"),
            "row_cnt",
            "variant_cnt",
        )
    )


def count_row_outcomes(raw: DataFrame, airports: DataFrame) -> DataFrame:
    """Count each load's rows by target fact table or reason for exclusion."""
    initial_counts = raw.groupBy(
        "processed_dttm",
        when(any_null(FLIGHT_KEY), "null_key").otherwise("replaced").alias("outcome"),
    ).count()
    routed = route_flights_to_facts(get_current_flights(raw), airports)
    current_counts = routed.groupBy(
        "processed_dttm", coalesce("problem", "fact").alias("fate")
    ).count()
    # All rows with a non-null key start as "replaced". Reassign current flights to their outcome.
    count_deltas = create_map("fate", "count", lit("replaced"), -col("count"))
    adjustments = current_counts.select(
        "processed_dttm", explode(count_deltas).alias("outcome", "count")
    )
    load_size = F.sum("row_cnt").over(Window.partitionBy("processed_dttm"))
    return (
        initial_counts.unionByName(adjustments)
        .groupBy("processed_dttm", "outcome")
        .agg(F.sum("count").alias("row_cnt"))
        .where("row_cnt > 0")
        .withColumn("load_share", col("row_cnt") / load_size)
    )


def profile_loads(raw: DataFrame) -> DataFrame:
    """Profile each column per load: null, empty and exact distinct counts, range and max length."""

    def build_unpivot_struct(name: str) -> Column:
        is_text = FLIGHT_FIELDS[name] == TEXT
        return struct(
            lit(name).alias("column_name"),
            (col(name) if is_text else lit(None)).cast("string").alias("text"),
            (lit(None) if is_text else col(name)).cast("double").alias("number"),
        )

    text, number = col("text"), col("number")
    is_null = text.isNull() & number.isNull()
    return (
        raw.select(
            "processed_dttm",
            inline(array(*[build_unpivot_struct(name) for name in FLIGHT_FIELDS])),
        )
        .groupBy("processed_dttm", "column_name", "text", "number")
        .count()
        .groupBy("processed_dttm", "column_name")
        .agg(
            F.sum("count").alias("row_cnt"),
            null_to_zero(F.sum(when(is_null, col("count")))).alias("null_cnt"),
            null_to_zero(F.sum(when(text == "", col("count")))).alias("empty_cnt"),
            count_if(~is_null).alias("distinct_cnt"),
            F.min(finite_or_null(number)).alias("min_value"),
            F.max(finite_or_null(number)).alias("max_value"),
            F.max(length(text)).alias("max_length"),
        )
    )
