"""Entry points that run each data quality report against a data directory.

Reports on individual loads require the raw tables. The others also accept a warehouse.
"""

from pyspark.sql import DataFrame, SparkSession

from groundstop.operators.vetting import filter_valid
from groundstop.plans.dataset import open_dataset
from groundstop.quality import airports, facts, loads, weather
from groundstop.sources.airport_file import parse_airports
from groundstop.sources.landing import AIRPORTS, WEATHER, read_lines
from groundstop.sources.weather_files import station_file_pattern


def airport_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report violations in the airport list that would fail, drop or duplicate rows downstream."""
    return airports.find_airport_violations(open_dataset(spark, data_dir).raw_airports)


def airport_dimension_changes(
    spark: SparkSession, data_dir: str, landing: str | None = None
) -> DataFrame:
    """Report the changes in the incoming airport list and the number of flights affected.

    The list is read from ``landing`` if given, otherwise from ``data_dir``.
    """
    dataset = open_dataset(spark, data_dir)
    incoming_airports = filter_valid(
        parse_airports(read_lines(spark, landing or data_dir, AIRPORTS))
    )
    return airports.diff_airport_dimension(
        dataset.raw_airports, incoming_airports, dataset.flights
    )


def orphan_airport_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report airport codes in flights and readings that have no usable match in the dimension."""
    dataset = open_dataset(spark, data_dir)
    return airports.find_orphan_codes(
        dataset.flights, dataset.readings, dataset.dimension
    )


def flights_upsert_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows read, rejected, duplicated, inserted, updated and unchanged per staging run."""
    return loads.audit_upserts(open_dataset(spark, data_dir).raw_flights)


def flight_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report column-level changes between consecutive versions of each flight."""
    return loads.find_corrections(open_dataset(spark, data_dir).raw_flights)


def flight_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null and duplicate flight keys within each staging run."""
    return loads.find_key_violations(open_dataset(spark, data_dir).raw_flights)


def flights_row_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each load's raw flight rows by target fact table or reason for exclusion."""
    dataset = open_dataset(spark, data_dir)
    return loads.count_row_outcomes(dataset.raw_flights, dataset.airports)


def flights_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of each flight load to help detect data drift."""
    return loads.profile_loads(open_dataset(spark, data_dir).raw_flights)


def cancelled_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cancellations that overwrite each other because the fact table key omits the carrier."""
    dataset = open_dataset(spark, data_dir)
    return facts.find_key_collisions(dataset.flights, dataset.airports, dataset.shift)


def flight_key_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report flights counted more than once because of inconsistent date formats."""
    return facts.find_key_aliases(open_dataset(spark, data_dir).departures)


def delay_cause_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report operated flights whose five delay causes give a null or misleading fact table total."""
    return facts.find_delay_cause_mismatches(open_dataset(spark, data_dir).departures)


def weather_shift_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report readings whose history keys collide at a DST change, under either time zone shift."""
    return weather.find_shift_collisions(open_dataset(spark, data_dir))


def weather_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report station outages that leave a stale reading in effect, and the flights affected."""
    dataset = open_dataset(spark, data_dir)
    return weather.find_reporting_gaps(
        dataset.readings, dataset.departures, dataset.airports
    )


def weather_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each airport's departures with a fresh, stale or missing reading."""
    dataset = open_dataset(spark, data_dir)
    return weather.compute_weather_coverage(
        dataset.departures, dataset.spans_in_force, dataset.airports
    )


def weather_sensor_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report temperature and wind speed spikes against both adjacent readings, and flights affected."""
    dataset = open_dataset(spark, data_dir)
    return weather.find_sensor_spikes(
        dataset.readings, dataset.departures, dataset.airports
    )


def weather_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revisions to readings in later loads, and whether they change the adverse weather flag."""
    return weather.find_reading_revisions(open_dataset(spark, data_dir).raw_weather)


def weather_files_audit(
    spark: SparkSession, data_dir: str, landing: str | None = None
) -> DataFrame:
    """Count malformed, superseded, new, changed and unchanged lines per incoming station file.

    The files are read from ``landing`` if given, otherwise from ``data_dir``.
    """
    lines = read_lines(spark, landing or data_dir, WEATHER, station_file_pattern())
    return weather.audit_station_files(lines, open_dataset(spark, data_dir).readings)
