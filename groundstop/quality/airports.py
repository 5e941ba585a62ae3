"""Airport data quality checks: rule violations, snapshot diffs and orphan codes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    when,
)

from groundstop.functions.values import is_non_empty, labels_where, null_to_zero
from groundstop.functions.zones import is_known_zone
from groundstop.operators.keys import (
    changed_field_names,
    any_field_changed,
    join_snapshots,
)
from groundstop.operators.tuning import broadcast_if_small
from groundstop.plans.airports import (
    has_overlong_text,
    deduplicate_valid_airports,
    filter_usable_airports,
)
from groundstop.schemas import AIRPORT_FIELDS


def find_airport_violations(raw: DataFrame) -> DataFrame:
    """Return one row per raw airport and violation that would fail, drop or duplicate rows downstream."""
    dimension = deduplicate_valid_airports(raw)
    retained_row_ids = dimension.select("row_id", lit(True).alias("is_listed"))
    iata_counts = dimension.groupBy("iata_code").agg(count("*").alias("holder_cnt"))
    in_dimension = isnotnull("is_listed")
    problems = labels_where(
        {
            "missing_icao": ~is_non_empty("icao_code"),
            "overlong": has_overlong_text(),
            "repeated_icao": is_non_empty("icao_code")
            & ~has_overlong_text()
            & ~in_dimension,
            "missing_iata": in_dimension & ~is_non_empty("iata_code"),
            "bad_zone": in_dimension
            & ~is_known_zone(raw.sparkSession, col("time_zone")),
            "shared_iata": in_dimension
            & is_non_empty("iata_code")
            & (col("holder_cnt") > 1),
        }
    )
    return (
        raw.join(broadcast_if_small(retained_row_ids, raw), "row_id", "left")
        .join(broadcast_if_small(iata_counts, raw), "iata_code", "left")
        .select("row_id", explode(problems).alias("problem"), "icao_code", "iata_code")
    )


def diff_airport_dimension(
    old_raw: DataFrame, new_raw: DataFrame, flights: DataFrame
) -> DataFrame:
    """Return airports added, removed or changed in a new snapshot, with outbound flight counts."""
    fields = [name for name in AIRPORT_FIELDS if name != "icao_code"]
    change_type = (
        when(isnull("old"), "added")
        .when(isnull("new"), "removed")
        .when(any_field_changed(fields), "changed")
    )
    changed_columns = when(
        change_type == "changed", array_join(changed_field_names(fields), ",")
    )
    old, new = (
        deduplicate_valid_airports(raw).select(*AIRPORT_FIELDS)
        for raw in (old_raw, new_raw)
    )
    changes = (
        join_snapshots(old, new, ["icao_code"], "full")
        .withColumn("change_type", change_type)
        .where("change_type IS NOT NULL")
        .select(
            "icao_code",
            "change_type",
            changed_columns.alias("changed_columns"),
            col("old.iata_code").alias("old_iata_code"),
            col("new.iata_code").alias("new_iata_code"),
        )
    )
    codes = array_distinct(array("old_iata_code", "new_iata_code"))
    origin_counts = (
        flights.where(is_non_empty("origin_code")).groupBy("origin_code").count()
    )
    return (
        changes.withColumn("origin_code", explode(codes))
        .join(origin_counts, "origin_code", "left")
        .groupBy(*changes.columns)
        .agg(null_to_zero(F.sum("count")).alias("flight_cnt"))
    )


def find_orphan_codes(
    flights: DataFrame, readings: DataFrame, dimension: DataFrame
) -> DataFrame:
    """Find origin, destination and station codes that match no usable airport.

    A code is ``missing`` (null or empty), ``unusable`` (in the dimension, but not usable) or
    ``unknown``.
    """
    join_keys = ["used_as", "airport_code"]
    endpoints = flights.withColumnsRenamed(
        {"origin_code": "origin", "dest_code": "dest"}
    )
    stations = readings.withColumnRenamed("icao_code", "station")
    code_usage = (
        endpoints.unpivot("processed_dttm", ["origin", "dest"], *join_keys)
        .unionByName(stations.unpivot("processed_dttm", "station", *join_keys))
        .groupBy(*join_keys)
        .agg(
            count("*").alias("row_cnt"),
            F.min("processed_dttm").alias("first_loaded"),
            F.max("processed_dttm").alias("last_loaded"),
        )
    )

    def build_code_lookup(airports: DataFrame) -> DataFrame:
        codes_by_role = airports.select("iata_code", "iata_code", "icao_code")
        codes = codes_by_role.toDF("origin", "dest", "station").unpivot(
            [], None, *join_keys
        )
        return broadcast_if_small(
            codes.distinct().withColumn("is_listed", lit(True)), dimension
        )

    problem = (
        when(~is_non_empty("airport_code"), "missing")
        .when(col("is_listed"), "unusable")
        .otherwise("unknown")
    )
    return (
        code_usage.join(
            build_code_lookup(filter_usable_airports(dimension)), join_keys, "left_anti"
        )
        .join(build_code_lookup(dimension), join_keys, "left")
        .select(
            *join_keys,
            problem.alias("problem"),
            "row_cnt",
            "first_loaded",
            "last_loaded"
        )
    )
