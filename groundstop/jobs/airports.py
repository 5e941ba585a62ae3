"""Jobs that load the airport list and rebuild the airport dimension."""

from datetime import datetime

from pyspark.sql import DataFrame

from groundstop.errors import MissingDeliveryError
from groundstop.operators.vetting import filter_rejected
from groundstop.plans.airports import (
    build_airport_dimension,
    filter_usable_airports,
    validate_airports,
)
from groundstop.plans.stamps import with_processed_time
from groundstop.session import run_concurrently
from groundstop.sources.airport_file import parse_airports
from groundstop.sources.landing import AIRPORTS, read_lines
from groundstop.storage import catalog
from groundstop.storage.warehouse import Warehouse


def load_raw_airports(warehouse: Warehouse, landing: str, loaded_at: datetime) -> None:
    """Replace ``ods.airport`` with the delivered list and quarantine malformed lines."""
    parsed_df = parse_airports(read_lines(warehouse.spark, landing, AIRPORTS))
    quarantine = warehouse[catalog.REJECTED_AIRPORT_LINES]
    warehouse[catalog.ODS_AIRPORT].replace_vetted(
        with_processed_time(parsed_df, loaded_at), quarantine
    )


def rebuild_dimension(warehouse: Warehouse, loaded_at: datetime) -> None:
    """Rebuild ``dds.airport`` from ``ods.airport`` and quarantine invalid rows.

    Raises ``MissingDeliveryError`` rather than empty the dimension, which would reject all flights.
    """
    raw_df = warehouse[catalog.ODS_AIRPORT].read()
    table = warehouse[catalog.DDS_AIRPORT]
    dimension_df = with_processed_time(build_airport_dimension(raw_df), loaded_at)
    if table.snapshot().periods and dimension_df.isEmpty():
        raise MissingDeliveryError("the raw airport list holds no acceptable airport")
    run_concurrently(
        warehouse.spark,
        lambda: table.replace(dimension_df),
        lambda: warehouse[catalog.REJECTED_AIRPORTS].replace(
            filter_rejected(validate_airports(raw_df))
        ),
    )


def file_to_dimension(warehouse: Warehouse, landing: str, loaded_at: datetime) -> None:
    """Load the delivered airport list and rebuild the dimension."""
    load_raw_airports(warehouse, landing, loaded_at)
    rebuild_dimension(warehouse, loaded_at)


def read_airport_dimension(warehouse: Warehouse) -> DataFrame:
    """Read the usable airports from the dimension table."""
    return filter_usable_airports(warehouse[catalog.DDS_AIRPORT].read())
