"""Build the airport dimension from the raw airport list and look up usable airports."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, length, row_number, when

from groundstop.functions.values import any_of, is_non_empty, is_true
from groundstop.functions.zones import is_known_zone
from groundstop.operators.keys import first_per_key
from groundstop.operators.tuning import broadcast_if_small
from groundstop.operators.vetting import filter_valid

# Maximum length, in characters, that the dimension allows for each text column.
TEXT_LIMITS = {
    "icao_code": 10,
    "iata_code": 10,
    "type": 30,
    "name": 100,
    "iso_country": 10,
    "iso_region": 100,
    "region_name": 100,
    "city_name": 100,
    "city_code": 10,
    "time_zone": 100,
}


def has_overlong_text() -> Column:
    """Check whether any text column of a raw airport exceeds the dimension's length limit."""
    return is_true(any_of(length(name) > limit for name, limit in TEXT_LIMITS.items()))


def validate_airports(raw: DataFrame) -> DataFrame:
    """Add a ``problem`` column to raw airports: ``missing_icao``, ``overlong`` or null."""
    reject_reason = when(~is_non_empty("icao_code"), "missing_icao").when(
        has_overlong_text(), "overlong"
    )
    return raw.withColumn("problem", reject_reason)


def deduplicate_valid_airports(raw: DataFrame) -> DataFrame:
    """Return the first valid row per ICAO code, with its raw columns."""
    return first_per_key(
        filter_valid(validate_airports(raw)), ["icao_code"], ["row_id"]
    )


def build_airport_dimension(raw: DataFrame) -> DataFrame:
    """Build the airport dimension, keyed by ``airport_rk``, from the raw airport list.

    An airport ``is_usable`` if it has an IATA code and a valid time zone. If several such airports
    share an IATA code, only the one with the lowest ICAO code is usable.
    """
    is_eligible = is_non_empty("iata_code") & is_known_zone(
        raw.sparkSession, col("time_zone")
    )
    # Ineligible airports, such as the many without an IATA code, each get their own partition.
    iata_window = Window.partitionBy("iata_code", when(~is_eligible, col("icao_code")))
    is_usable = is_eligible & (row_number().over(iata_window.orderBy("icao_code")) == 1)
    return deduplicate_valid_airports(raw).select(
        col("icao_code").alias("airport_rk"),
        "icao_code",
        "iata_code",
        col("type").alias("airport_type_code"),
        col("name").alias("airport_nm"),
        col("elevation_ft").cast("double"),
        col("iso_country").alias("country_iso_code"),
        col("iso_region").alias("region_iso_code"),
        col("region_name").alias("region_nm"),
        col("city_name").alias("city_nm"),
        "city_code",
        "time_zone",
        is_usable.alias("is_usable"),
    )


def filter_usable_airports(dimension: DataFrame) -> DataFrame:
    """Return the airports that flights and readings can be joined to.

    IATA and ICAO codes are both unique in the result, so a join to it never fans out or fails on
    an invalid time zone.
    """
    return dimension.where("is_usable")


def join_airport(
    df: DataFrame,
    airports: DataFrame,
    column_mapping: Mapping[str, str],
    how: str = "inner",
) -> DataFrame:
    """Join a DataFrame to the usable airports.

    ``column_mapping`` maps airport columns to their names in the result. The first entry is the
    join key, and the rest are added as columns.
    """
    lookup = airports.select(
        [col(name).alias(alias) for name, alias in column_mapping.items()]
    )
    return df.join(broadcast_if_small(lookup, airports), lookup.columns[0], how)
