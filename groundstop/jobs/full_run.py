"""End-to-end pipeline run from the landing folder to the marts."""

from datetime import datetime

from groundstop.functions.clock import Interval
from groundstop.jobs import airports, flights, marts, weather
from groundstop.session import run_concurrently
from groundstop.storage import catalog
from groundstop.storage.warehouse import Warehouse

# The other keyed tables are validated by the jobs that write them.
_TABLES_TO_CHECK = (
    catalog.STG_FLIGHTS,
    catalog.DDS_COMPLETED,
    catalog.DDS_CANCELLED,
    catalog.DDS_WEATHER,
)


def build_warehouse(warehouse: Warehouse, landing: str, loaded_at: datetime) -> None:
    """Load all delivered files through every layer, and refresh both marts.

    The three feeds are loaded concurrently. Facts and history load after the airport dimension,
    and the marts refresh after key validation. A failed step raises before the next phase begins.
    """
    spark = warehouse.spark
    staging_interval = Interval.around(loaded_at)

    def load_and_stage_weather() -> None:
        weather.load_raw_weather(warehouse, landing, loaded_at)
        weather.stage_weather(warehouse, staging_interval.end)

    run_concurrently(
        spark,
        lambda: flights.files_to_staging(warehouse, landing, loaded_at),
        load_and_stage_weather,
        lambda: airports.file_to_dimension(warehouse, landing, loaded_at),
    )
    run_concurrently(
        spark,
        lambda: flights.load_facts(warehouse, staging_interval.following()),
        lambda: weather.update_history(warehouse, staging_interval.following()),
    )
    run_concurrently(spark, *[warehouse[spec].check_key for spec in _TABLES_TO_CHECK])
    marts.refresh_marts(warehouse)
