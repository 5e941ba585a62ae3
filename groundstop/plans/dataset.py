"""Base views for reports, backed by raw tables or a stored warehouse."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, xxhash64

from groundstop.errors import WarehouseError
from groundstop.functions.clock import Interval
from groundstop.functions.zones import TimeZoneShift
from groundstop.operators.keys import split_by_keys
from groundstop.operators.sieve import latest_in_bulk
from groundstop.plans import airports, flights, weather
from groundstop.plans.facts import FactSpec, route_flights_to_facts
from groundstop.plans.stamps import advance_to_run_interval_end
from groundstop.schemas import FLIGHT_KEY, FLIGHT_VERSION
from groundstop.sources.tables import read_raw
from groundstop.storage import catalog
from groundstop.storage.table import SMALL_BATCH_ROWS
from groundstop.storage.warehouse import Warehouse


@dataclass(frozen=True)
class Dataset:
    """Lazy DataFrames over the raw tables in ``data_dir``. Nothing is read until one is used.

    ``loads`` restricts flights and readings to those loaded within that interval.
    """

    spark: SparkSession
    data_dir: str
    loads: Interval | None = None

    @property
    def shift(self) -> TimeZoneShift:
        """The time zone conversion used by the fact tables and the weather history."""
        return TimeZoneShift.UTC_TO_LOCAL

    @cached_property
    def raw_airports(self) -> DataFrame:
        """The airport list as loaded."""
        return read_raw(self.spark, self.data_dir, "raw_airports")

    @cached_property
    def raw_flights(self) -> DataFrame:
        """Raw flight records from all loads."""
        return self._all_loads("raw_flights")

    @cached_property
    def raw_weather(self) -> DataFrame:
        """Raw weather readings from all loads."""
        return self._all_loads("raw_weather")

    @cached_property
    def dimension(self) -> DataFrame:
        """The airport dimension, with one row per ICAO code."""
        return airports.build_airport_dimension(self.raw_airports)

    @cached_property
    def airports(self) -> DataFrame:
        """The usable airports."""
        return airports.filter_usable_airports(self.dimension)

    @cached_property
    def flights(self) -> DataFrame:
        """The current version of each flight, with lineage columns."""
        return flights.with_lineage(flights.get_current_flights(self.raw_flights))

    @cached_property
    def readings(self) -> DataFrame:
        """The current version of each weather reading."""
        return weather.current_readings(self.raw_weather)

    @cached_property
    def departures(self) -> DataFrame:
        """Current completed or cancelled flights that have an origin and a known time."""
        return flights.departures(self.flights)

    @cached_property
    def utc_departures(self) -> DataFrame:
        """The departures from usable airports, with true UTC times."""
        return flights.with_utc_times(self.departures, self.airports)

    @cached_property
    def reading_spans(self) -> DataFrame:
        """Current readings at usable airports, each valid until the next reading."""
        return weather.reading_spans(self.readings, self.airports)

    @cached_property
    def spans_in_force(self) -> DataFrame:
        """The reading validity intervals that can match a flight."""
        return weather.spans_in_force(self._reading_versions, self.airports)

    @cached_property
    def observed_departures(self) -> DataFrame:
        """Departures inner joined to the weather reading in effect at the time."""
        return weather.join_weather_as_of(self.departures, self.spans_in_force, "inner")

    @cached_property
    def placed_flights(self) -> DataFrame:
        """Every flight version output by a staging run, routed to its fact table and validated."""
        batch_spec = catalog.STG_FLIGHT_BATCHES
        staged = flights.prepare_staged_flights(self.raw_flights)
        deduplicated = latest_in_bulk(staged, batch_spec.key, batch_spec.version)
        return route_flights_to_facts(
            advance_to_run_interval_end(deduplicated), self.airports
        )

    def departures_from(self, origins: Sequence[str]) -> DataFrame:
        """Return the departures from the given origins.

        A correction may change the origin, so all versions of any flight that ever had one of
        these origins are needed. If there are few, other flights are dropped before the shuffle.
        """
        origin_filter = col("origin_code").isin(list(origins))
        raw = self.raw_flights
        if (matched := raw.where(origin_filter)).count() <= SMALL_BATCH_ROWS:
            raw, _ = split_by_keys(raw, matched, FLIGHT_KEY, broadcast=True)
        return flights.departures(flights.get_current_flights(raw)).where(origin_filter)

    def readings_where(self, condition: Column) -> DataFrame:
        """Return matching current readings at usable airports, with ``iata_code`` and ``time_zone``.

        ``condition`` may reference those two columns and the key. It is applied before the shuffle.
        """
        airport_readings = weather.join_readings_to_airports(
            self.raw_weather, self.airports
        )
        return weather.current_readings(airport_readings.where(condition))

    def history(self, shift: TimeZoneShift | None = None) -> DataFrame:
        """Return the full weather history, by default with the fact tables' time zone shift."""
        return weather.build_weather_history(
            self.raw_weather, self.airports, shift or self.shift
        )

    def fact(self, fact: FactSpec) -> DataFrame:
        """Return a flight fact table as the five-minute incremental loads would produce it."""
        return fact.latest(self.placed_flights)

    @property
    def _reading_versions(self) -> DataFrame:
        return self.raw_weather

    def _all_loads(self, name: str) -> DataFrame:
        df = read_raw(self.spark, self.data_dir, name)
        return df if self.loads is None else df.where(self.loads.holds())


class WarehouseDataset(Dataset):
    """The ``Dataset`` views, backed by the warehouse in ``data_dir``.

    Its tables are already deduplicated by key, so reports start with a scan instead of a shuffle.
    """

    @property
    def shift(self) -> TimeZoneShift:
        return self._warehouse.shift

    @cached_property
    def raw_airports(self) -> DataFrame:
        return self._warehouse[catalog.ODS_AIRPORT].read()

    @cached_property
    def dimension(self) -> DataFrame:
        return self._warehouse[catalog.DDS_AIRPORT].read()

    @cached_property
    def flights(self) -> DataFrame:
        # Records ingested from files have no row_id, so derive one by hashing the source position.
        row_id = coalesce("row_id", xxhash64(*FLIGHT_VERSION))
        staged = self._warehouse[catalog.STG_FLIGHTS].read()
        return staged.withColumns(
            {"row_id": row_id, "processed_dttm": col("loaded_dttm")}
        )

    @cached_property
    def readings(self) -> DataFrame:
        staged = self._warehouse[catalog.STG_WEATHER].read()
        return staged.drop("processed_dttm").withColumnRenamed(
            "loaded_dttm", "processed_dttm"
        )

    def departures_from(self, origins: Sequence[str]) -> DataFrame:
        return self.departures.where(col("origin_code").isin(list(origins)))

    def readings_where(self, condition: Column) -> DataFrame:
        return weather.join_readings_to_airports(self.readings, self.airports).where(
            condition
        )

    def history(self, shift: TimeZoneShift | None = None) -> DataFrame:
        if shift in (None, self.shift):
            return self._warehouse[catalog.DDS_WEATHER].read()
        return weather.build_history_from_staged(self.readings, self.airports, shift)

    def fact(self, fact: FactSpec) -> DataFrame:
        return self._warehouse[fact.table].read()

    @cached_property
    def _warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.data_dir)

    @property
    def _reading_versions(self) -> DataFrame:
        return self.readings

    def _all_loads(self, name: str) -> DataFrame:
        raise WarehouseError(
            f"a warehouse keeps no earlier loads; this needs the table {name}"
        )


def open_dataset(spark: SparkSession, data_dir: str) -> Dataset:
    """Open a dataset over a directory containing either a warehouse or raw tables."""
    dataset_cls = WarehouseDataset if Warehouse.exists(spark, data_dir) else Dataset
    return dataset_cls(spark, data_dir)
