"""Build the completed and cancelled fact tables from staged flights."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, when

from groundstop.functions.flights import sum_delay_causes, delay_reasons, scheduled_time
from groundstop.functions.zones import TimeZoneShift
from groundstop.operators.keys import latest_per_key
from groundstop.operators.tuning import with_column_no_pushdown
from groundstop.plans.airports import join_airport
from groundstop.schemas import FLIGHT_LINEAGE
from groundstop.storage.catalog import DDS_CANCELLED, DDS_COMPLETED
from groundstop.storage.table import TableSpec


@dataclass(frozen=True)
class FactSpec:
    """Definition of a flight fact: which flights it includes and its target table."""

    name: str
    cancelled_flg: int
    time_column: str
    table: TableSpec

    def rows(self, routed: DataFrame) -> DataFrame:
        """Select this fact's valid rows from ``route_flights_to_facts``, without deduplicating."""
        fact_rows = routed.where(
            (col("cancelled_flg") == self.cancelled_flg) & isnull("problem")
        )
        derived_cols = {
            self.time_column: col("event_dttm"),
            "origin_airport_dk": col("origin_code"),
            "dest_airport_dk": col("dest_code"),
            "distance_m": col("distance").cast("double"),
            # Despite its name, this column is the sum of the five delay causes.
            "dep_delay_min": sum_delay_causes().try_cast("int"),
            "delay_reasons_code": delay_reasons(),
        }
        return fact_rows.withColumns(derived_cols).select(*self.table.columns)

    def latest(self, routed: DataFrame) -> DataFrame:
        """Return this fact's latest row per key from the output of ``route_flights_to_facts``."""
        return latest_per_key(self.rows(routed), self.table.key, self.table.version)

    def labelled(self, df: DataFrame) -> DataFrame:
        """Add the ``fact`` label and rename the time column to the shared ``event_dttm``."""
        renamed = df.withColumnRenamed(self.time_column, "event_dttm")
        return renamed.withColumn("fact", lit(self.name))


COMPLETED = FactSpec("completed", 0, "flight_dttm_local", DDS_COMPLETED)
CANCELLED = FactSpec("cancelled", 1, "sched_dttm_local", DDS_CANCELLED)
FACTS = (COMPLETED, CANCELLED)


def route_flights_to_facts(
    staged: DataFrame,
    airports: DataFrame,
    shift: TimeZoneShift = TimeZoneShift.UTC_TO_LOCAL,
) -> DataFrame:
    """Validate staged flights and add their target ``fact`` and time-zone-shifted ``event_dttm``.

    ``problem`` is the first of ``bad_flag``, ``bad_time`` and ``no_airport`` that applies.
    """
    with_time_zone = join_airport(
        with_column_no_pushdown(staged, "sched_local", scheduled_time()),
        airports,
        {"iata_code": "origin_code", "time_zone": "time_zone"},
        "left",
    )
    cancelled_flg = col("cancelled_flg")
    fact_name = coalesce(
        *[when(cancelled_flg == fact.cancelled_flg, fact.name) for fact in FACTS]
    )
    reject_reason = (
        when(fact_name.isNull(), "bad_flag")
        .when(isnull("sched_local"), "bad_time")
        .when(isnull("time_zone"), "no_airport")
    )
    event_time = shift.apply(col("sched_local"), col("time_zone"))
    return with_time_zone.withColumns(
        {"fact": fact_name, "event_dttm": event_time, "problem": reject_reason}
    )


def union_facts(completed: DataFrame, cancelled: DataFrame) -> DataFrame:
    """Union the two fact tables, filling missing columns with null."""
    combined = COMPLETED.labelled(completed).unionByName(
        CANCELLED.labelled(cancelled), allowMissingColumns=True
    )
    key = [
        "fact",
        "carrier_flight_num",
        "event_dttm",
        "origin_airport_dk",
        "carrier_code",
    ]
    excluded_cols = {*key, "processed_dttm", *FLIGHT_LINEAGE}
    return combined.select(
        *key, *[name for name in combined.columns if name not in excluded_cols]
    )
