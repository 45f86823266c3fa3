"""Command-line interface. Each job is a subcommand, with its scalar parameters exposed as options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from functools import partial
from types import ModuleType
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

import shelfcast
from shelfcast.plans import (
    feature_sets,
    forecasts,
    loads,
    lookups,
    modelling,
    purchasing,
    quality,
    reports,
)
from shelfcast.session import build_session
from shelfcast.sources.store import Store
from shelfcast.sources.tables import Tables
from shelfcast.streaming import jobs
from shelfcast.streaming.runner import read_csv_line_stream, read_parquet_stream

BATCH_MODULES = (
    loads,
    quality,
    lookups,
    reports,
    feature_sets,
    forecasts,
    purchasing,
    modelling,
)

# Subcommand -> (streaming job, Parquet source table or None for CSV input, static lookup tables).
STREAMS = {
    "stream-csv": (jobs.ingest_csv, None, ()),
    "stream-daily-sales": (jobs.track_daily_sales, "store_feed", ()),
    "stream-daily-context": (jobs.track_daily_context, "store_feed", ()),
    "stream-stock": (jobs.track_stock, "store_feed", ()),
    "stream-risk-alerts": (
        jobs.track_risk_alerts,
        "store_feed",
        ("products", "suppliers", "product_sales"),
    ),
    "stream-lag-features": (jobs.track_lag_features, "product_sales", ()),
    "stream-stock-requests": (
        jobs.answer_stock_requests,
        "tool_requests",
        ("products", "inventory"),
    ),
    "stream-forecast-error": (jobs.track_forecast_error, "store_feed", ("products",)),
}

OPTION_TYPES = {str: str, int: int, float: float, datetime: datetime.fromisoformat}
PREVIEW_ROWS = 20


def _options(job: Callable) -> dict[inspect.Parameter, Callable]:
    """Map each job parameter that can be a CLI option to the function that parses its value."""
    parameters = inspect.signature(job).parameters.values()
    types = {
        parameter: (get_args(parameter.annotation) or [parameter.annotation])[0]
        for parameter in parameters
    }
    return {
        parameter: OPTION_TYPES[type_]
        for parameter, type_ in types.items()
        if type_ in OPTION_TYPES
    }


def _is_batch_job(job: Callable) -> bool:
    """Check that a function is public, returns a DataFrame, and requires only a SparkSession and CLI options."""
    if (
        job.__name__.startswith("_")
        or inspect.signature(job).return_annotation is not DataFrame
    ):
        return False
    non_options = [
        param
        for param in inspect.signature(job).parameters.values()
        if param not in _options(job)
    ]
    return [
        param.annotation for param in non_options if param.default is param.empty
    ] == [SparkSession]


def discover_batch_jobs(
    modules: Sequence[ModuleType] = BATCH_MODULES,
) -> dict[str, Callable]:
    """Return the batch jobs defined in `modules`, keyed by subcommand name."""
    return {
        name.replace("_", "-"): job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and _is_batch_job(job)
    }


def _run_batch(
    job: Callable, spark: SparkSession, arguments: argparse.Namespace
) -> None:
    result_df = job(
        spark,
        **{
            parameter.name: getattr(arguments, parameter.name)
            for parameter in _options(job)
        },
    )
    if arguments.save:
        result_df.write.parquet(arguments.save)
    else:
        result_df.show(PREVIEW_ROWS, truncate=False)


def _run_stream(spark: SparkSession, arguments: argparse.Namespace) -> None:
    job, source_table, lookup_tables = STREAMS[arguments.job]
    path = arguments.landing_dir
    stream_df = (
        read_parquet_stream(spark, path, source_table)
        if source_table
        else read_csv_line_stream(spark, path)
    )
    lookup_dfs = [
        Tables(spark, arguments.data_dir).read(name) for name in lookup_tables
    ]
    job(
        stream_df,
        Store(spark, arguments.output_dir),
        *lookup_dfs,
        every=arguments.every,
    ).awaitTermination()


def build_parser(
    package: ModuleType = shelfcast,
    modules: Sequence[ModuleType] = BATCH_MODULES,
    streams: Mapping = STREAMS,
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(package.__name__, description=package.__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")

    def add_command(
        name: str, job: Callable, handler: Callable
    ) -> argparse.ArgumentParser:
        description = inspect.getdoc(job)
        command = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        command.set_defaults(run=handler)
        return command

    for name, job in discover_batch_jobs(modules).items():
        command = add_command(name, job, partial(_run_batch, job))
        for parameter, converter in _options(job).items():
            flag = f"--{parameter.name.replace('_', '-')}"
            if parameter.default is parameter.empty:
                command.add_argument(flag, type=converter, required=True)
            else:
                command.add_argument(
                    flag,
                    type=converter,
                    default=parameter.default,
                    help="default: %(default)s",
                )
        command.add_argument(
            "--save",
            help="a new folder for the whole result; without it the first rows are shown",
        )

    for name, (job, _, lookup_tables) in streams.items():
        command = add_command(name, job, _run_stream)
        command.add_argument(
            "--landing-dir", required=True, help="where new files arrive"
        )
        command.add_argument(
            "--output-dir",
            required=True,
            help="a folder that only this stream writes to",
        )
        command.add_argument(
            "--every",
            help="a trigger interval such as '1 minute'; without it, catch up and stop",
        )
        if lookup_tables:
            command.add_argument(
                "--data-dir",
                required=True,
                help=f"where to find {', '.join(lookup_tables)}",
            )
    return parser


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> None:
    """Parse the command-line arguments and run the selected job."""
    arguments = (parser or build_parser()).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("shelfcast").setLevel(logging.INFO)
    arguments.run(build_session(), arguments)
