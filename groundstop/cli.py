"""Command-line interface that exposes every job, stream and query as a schedulable command.

Each command's options are generated from its function's signature.
"""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from groundstop.errors import WarehouseError
from groundstop.functions.clock import Interval, run_start, utc_now
from groundstop.functions.zones import TimeZoneShift
from groundstop.jobs import (
    airports,
    catch_up,
    flights,
    full_run,
    ledger,
    marts,
    repairs,
    rollback,
    upkeep,
    weather,
)
from groundstop.registry import QUERIES
from groundstop.session import build_session
from groundstop.storage.periods import PeriodGranularity
from groundstop.storage.warehouse import Warehouse
from groundstop.streaming import both_feeds, republished
from groundstop.streaming import flights as flight_streams
from groundstop.streaming import weather as weather_streams

JOBS = {
    "build": full_run.build_warehouse,
    "airports": airports.file_to_dimension,
    "flights": flights.files_to_facts,
    "weather": weather.files_to_history,
    "new-flights": flights.new_files_to_facts,
    "new-weather": weather.new_files_to_history,
    "new-deliveries": ledger.load_new_deliveries,
    "ledger": ledger.delivery_ledger,
    "marts": marts.refresh_marts,
    "stale-marts": marts.refresh_stale_periods,
    "weather-mart-changes": marts.refresh_and_list_changes,
    "base-mart-changes": marts.refresh_base_incrementally,
    "dashboard": marts.refresh_dashboard,
    "airports-to-ods": airports.load_raw_airports,
    "airports-to-dds": airports.rebuild_dimension,
    "flights-to-ods": flights.load_raw_flights,
    "whole-files-to-ods": flights.load_whole_files,
    "flights-to-stg": flights.stage_flights,
    "flights-to-dds": flights.load_facts,
    "catch-up": catch_up.catch_up,
    "clean-weather-files": weather.clean_files,
    "weather-to-ods": weather.load_raw_weather,
    "weather-to-stg": weather.stage_weather,
    "weather-to-dds": weather.update_history,
    "restate-month": flights.restate_month,
    "roll-back": rollback.roll_back_load,
    "reconcile-facts": repairs.reconcile_facts,
    "recover-flights": repairs.recover_flights,
    "recover-readings": repairs.recover_readings,
    "rebuild-conformed": repairs.rebuild_conformed,
    "show": upkeep.read_table,
    "sql": upkeep.query_tables,
    "check": upkeep.check_tables,
    "unused-folders": upkeep.unused_folders,
}

STREAMS = {
    "warehouse": both_feeds.keep_warehouse,
    "republished-files": republished.stage_republished_files,
    "flight-files": flight_streams.stage_arriving_files,
    "flight-staging": flight_streams.keep_staging,
    "flight-facts": flight_streams.keep_facts,
    "daily-cancellations": flight_streams.keep_daily_counts,
    "weather-files": weather_streams.load_arriving_files,
    "weather-history": weather_streams.keep_history,
    "station-conditions": weather_streams.keep_station_board,
    "weather-matches": both_feeds.keep_weather_matches,
    "load-monitor": both_feeds.keep_load_monitor,
}


def moment(text: str) -> datetime:
    """Parse an ISO 8601 string into a naive UTC datetime."""
    parsed = datetime.fromisoformat(text)
    return parsed.astimezone(UTC).replace(tzinfo=None) if parsed.tzinfo else parsed


def interval(text: str) -> Interval:
    """Parse ``START/END``; both must be aligned to five-minute boundaries."""
    start, end = text.split("/")
    return Interval(moment(start), moment(end))


def duration(text: str) -> timedelta:
    """Parse a number of minutes into a timedelta."""
    return timedelta(minutes=float(text))


# (parser, metavar) for each parameter type. Parameters of other types keep their defaults.
_ARG_PARSERS = {
    str: (str, None),
    str | None: (str, None),
    Sequence[str]: (str.split, '"A B ..."'),
    datetime: (moment, "TIME"),
    timedelta: (duration, "MINUTES"),
    Interval: (interval, "START/END"),
}


def build_arg_parser() -> argparse.ArgumentParser:
    """Build the parser for ``groundstop job``, ``groundstop stream`` and ``groundstop query``."""
    parser = argparse.ArgumentParser(
        "groundstop", description=__doc__.partition("\n")[0]
    )
    subparsers = parser.add_subparsers(required=True)
    for group, functions, summary in (
        ("job", JOBS, "load, refresh or repair a warehouse"),
        ("stream", STREAMS, "keep warehouse tables current as files arrive"),
        ("query", QUERIES, "run a report or model, or try out a job on a data folder"),
    ):
        _add_commands(subparsers.add_parser(group, help=summary), functions)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = vars(build_arg_parser().parse_args(argv))
    function = options.pop("function")
    output = options.pop("output")
    logging.basicConfig(format="%(message)s")
    logging.getLogger("groundstop").setLevel(logging.INFO)
    spark = build_session()
    try:
        if "warehouse" in options:
            settings = [options.pop(name) for name in ("warehouse", "grain", "shift")]
            retention = options.pop("free_after")
            warehouse = Warehouse(spark, *settings, free_after=retention)
            _write_result(function(warehouse, **options), output)
            if retention is not None:
                upkeep.vacuum_replaced_data(warehouse, retention)
        else:
            _write_result(function(spark, **options), output)
    except WarehouseError as error:
        print(f"groundstop: {error}", file=sys.stderr)
        return 1
    return 0


def _add_commands(
    parser: argparse.ArgumentParser, functions: Mapping[str, Callable]
) -> None:
    subparsers = parser.add_subparsers(required=True, metavar="NAME")
    for name, function in functions.items():
        docstring = inspect.getdoc(function)
        summary = docstring.partition("\n")[0].replace("%", "%%")
        command = subparsers.add_parser(name, help=summary, description=docstring)
        command.set_defaults(function=function, output=None)
        signature = inspect.signature(function)
        for parameter in signature.parameters.values():
            _add_option(command, parameter)
        if signature.return_annotation is DataFrame:
            command.add_argument(
                "--output", help="a new folder for all rows, as Parquet"
            )


def _add_option(command: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    if parameter.annotation is Warehouse:
        command.add_argument(
            "--warehouse", required=True, help="its folder; created if absent"
        )
        for flag, enum in (("--grain", PeriodGranularity), ("--shift", TimeZoneShift)):
            command.add_argument(
                flag, type=enum, choices=list(enum), help="fixed at creation"
            )
        help_text = "remove what this run wrote once it has been replaced for so long"
        command.add_argument(
            "--free-after", type=duration, metavar="MINUTES", help=help_text
        )
    elif parameter.annotation is bool:
        command.add_argument(f"--{parameter.name}", action="store_true")
    elif parameter.annotation in _ARG_PARSERS:
        time_defaults = {"loaded_at": utc_now(), "until": run_start(utc_now())}
        default = time_defaults.get(parameter.name, parameter.default)
        parse, metavar = _ARG_PARSERS[parameter.annotation]
        flag = "--" + parameter.name.replace("_", "-")
        required = default is parameter.empty
        command.add_argument(
            flag, type=parse, metavar=metavar, default=default, required=required
        )


def _write_result(result: object, output: str | None) -> None:
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame) and output:
        result.write.parquet(output)
    elif isinstance(result, DataFrame):
        result.show(truncate=False)
    elif isinstance(result, list):
        print(*result, sep="\n")
