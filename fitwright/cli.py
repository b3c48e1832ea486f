"""Command-line interface: ``python -m fitwright JOB ...``.

Each job is a library function. Its parameters become CLI arguments and its docstring the help text.
"""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from fitwright.plans import analysis, datasets, news, pages, rentals, sentences, vectors
from fitwright.session import build_session
from fitwright.streaming import news as news_streams
from fitwright.streaming import pages as page_streams
from fitwright.streaming import rentals as rental_streams

_BATCH_MODULES = (pages, rentals, news, sentences, analysis, vectors, datasets)
_STREAM_MODULES = (page_streams, rental_streams, news_streams)
_STREAMS = {
    "rental_scoring": rental_streams.RentalScoring,
    "hourly_errors": rental_streams.HourlyErrors,
    "online_regression": rental_streams.OnlineRegression,
    "article_classes": news_streams.ArticleClasses,
    "class_counts": news_streams.ClassCounts,
    "bayes_refresh": news_streams.BayesRefresh,
    "scaler_refresh": page_streams.ScalerRefresh,
}
_PREVIEW_ROWS = 50


def discover_jobs(
    modules: Sequence[ModuleType] = (*_BATCH_MODULES, *_STREAM_MODULES)
) -> dict[str, Callable]:
    """Return the public functions defined in ``modules`` whose first parameter is ``spark``."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(function).parameters), None) == "spark"
    }


def build_parser(
    batch_jobs: Mapping[str, Callable] | None = None,
    streams: Mapping[str, type] = _STREAMS,
) -> argparse.ArgumentParser:
    """Build a parser with a subcommand per job and a ``follow_<stream>`` subcommand per stream."""
    parser = argparse.ArgumentParser(
        "fitwright", description="Run a batch or a streaming job."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in (batch_jobs or discover_jobs()).items():
        command = _add_command(subparsers, name, job, _run_job)
        command.add_argument(
            "--save-to", help="write the result to this new Parquet folder"
        )
    for name, stream in streams.items():
        command = _add_command(subparsers, f"follow_{name}", stream, _run_stream)
        command.add_argument(
            "--inbox", required=True, help="the folder where Parquet files land"
        )
        command.add_argument(
            "--every", help="such as '1 minute'; otherwise stop when caught up"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars((parser or build_parser()).parse_args(argv))
    logging.basicConfig(format="%(message)s")
    logging.getLogger("fitwright").setLevel(logging.INFO)
    options.pop("run")(SparkSession.getActiveSession() or build_session(), **options)


def _run_job(
    spark: SparkSession, target: Callable, save_to: str | None, **options: object
) -> None:
    result = target(spark, **options)
    if isinstance(result, DataFrame):
        if save_to:
            result.write.parquet(save_to)
        else:
            result.show(_PREVIEW_ROWS, truncate=60)


def _run_stream(
    spark: SparkSession,
    target: Callable,
    inbox: str,
    every: str | None,
    **options: object,
) -> None:
    job = target(spark, **options)
    job.start(inbox, every).awaitTermination()
    job.result().show(_PREVIEW_ROWS, truncate=60)


def _add_command(
    subparsers: argparse._SubParsersAction,
    name: str,
    target: Callable,
    runner: Callable,
) -> argparse.ArgumentParser:
    description = inspect.getdoc(target).replace("``", "")
    summary = description.splitlines()[0].replace("%", "%%")
    command = subparsers.add_parser(name, help=summary, description=description)
    command.set_defaults(target=target, run=runner)
    for parameter in list(inspect.signature(target).parameters.values())[1:]:
        type_hint = parameter.annotation
        if type_hint is bool:
            kwargs = {"action": argparse.BooleanOptionalAction}
        else:
            kwargs = {"type": next(iter(typing.get_args(type_hint)), type_hint)}
        if typing.get_origin(type_hint) is Sequence:
            kwargs["nargs"] = "+"
        if parameter.default is parameter.empty:
            command.add_argument(parameter.name, **kwargs)
        else:
            flag = "--" + parameter.name.replace("_", "-")
            command.add_argument(
                flag, default=parameter.default, help="[%(default)s]", **kwargs
            )
    return command
