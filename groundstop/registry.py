"""Registry of queries by name. Each takes a session and data directory and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from groundstop.jobs import queries as jobs
from groundstop.models import queries as models
from groundstop.quality import queries as quality
from groundstop.reports import queries as reports
from groundstop.streaming import queries as streams

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (jobs, quality, reports, streams, models)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
