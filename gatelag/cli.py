"""Command-line interface: one subcommand per job, plus two that run any named query or stream."""

import inspect
import sys
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from gatelag import catalog
from gatelag.jobs import forecasting, history, statistics
from gatelag.jobs.exploration import describe_file, run_exploration
from gatelag.jobs.ingest import ingest_folder
from gatelag.jobs.loading import DeliveryLoader
from gatelag.jobs.training import MissingIdsError, run_training
from gatelag.operators.selection import MissingColumnsError
from gatelag.session import build_session
from gatelag.sources.tables import write_table
from gatelag.streaming.running import StreamOptions

type Command = Callable[[SparkSession, Namespace], DataFrame | None]

_MAX_REPORT_ROWS = 1_000
_PATH_ARG_HELP = {
    "input": "a headed CSV flight file, or a folder of them",
    "output": "the folder to write; tables of an earlier run are replaced",
    "csv_dir": "a folder of CSV deliveries",
    "store": "the folder in which the job keeps its state between runs",
    "flights": "the Parquet flight table",
    "departures": "a Parquet table of departures",
    "model_dir": "the saved model's folder",
    "data_dir": "a folder of Parquet tables named <table>.parquet",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand, show the first rows of its result, and return the process exit code."""
    args = _build_parser().parse_args(argv)
    if args.run is None:
        for name, query in catalog.QUERIES.items():
            print(f"{name}: {_get_docstring_summary(query)}")
        return 0
    try:
        result = args.run(build_session(f"gatelag {args.command}"), args)
    except (MissingColumnsError, MissingIdsError) as error:
        print(f"gatelag: {error}", file=sys.stderr)
        return 1
    if result is not None:
        result.show(args.rows, truncate=False, vertical=args.vertical)
    return 0


def _describe(spark: SparkSession, given: Namespace) -> DataFrame:
    """Show the inferred schema and shape of a CSV file with a header row."""
    return describe_file(spark, given.input)


def _explore(spark: SparkSession, given: Namespace) -> DataFrame:
    """Profile a flight file, compute delay breakdowns, and write the data for six charts."""
    report = run_exploration(
        spark, given.input, given.output, given.infer_types, dict(given.csv_option)
    )
    return report.orderBy("section", "item", "measure")


def _train(spark: SparkSession, given: Namespace) -> DataFrame:
    """Train and evaluate three delay models on a flight file, and export their predictions."""
    return run_training(
        spark, given.input, given.output, given.infer_types, dict(given.csv_option)
    )


def _ingest(spark: SparkSession, given: Namespace) -> DataFrame:
    """Validate a folder of CSV deliveries, write the typed flights, and quarantine invalid lines."""
    return (
        ingest_folder(spark, given.csv_dir, given.output)["quarantine"]
        .groupBy("reason", "bad_column")
        .count()
    )


def _load(spark: SparkSession, given: Namespace) -> DataFrame:
    """Incrementally append new CSV deliveries to a stored flight table."""
    loader = DeliveryLoader(spark, given.store)
    loader.load_folder(given.csv_dir, given.max_files)
    return loader.ledger()


def _merge(spark: SparkSession, given: Namespace) -> DataFrame:
    """Merge new CSV deliveries into the history table, and count the quarantined lines."""
    history.initialize_history(
        history.get_history_table(spark, given.store), spark.read.parquet(given.flights)
    )
    history.merge_folder(spark, given.store, given.csv_dir)
    return (
        history.get_quarantine_table(spark, given.store)
        .read()
        .groupBy("reason", "bad_column")
        .count()
    )


def _update_statistics(spark: SparkSession, given: Namespace) -> DataFrame:
    """Incrementally update the stored descriptive statistics with new CSV deliveries."""
    moments_table = statistics.get_moments_table(spark, given.store)
    statistics.initialize_statistics(moments_table, spark.read.parquet(given.flights))
    statistics.add_folder(moments_table, given.csv_dir)
    return statistics.get_current_statistics(moments_table)


def _save_model(spark: SparkSession, given: Namespace) -> None:
    """Fit the delay regressor on all complete flights and save it."""
    forecasting.save_delay_model(spark.read.parquet(given.flights), given.model_dir)


def _forecast(spark: SparkSession, given: Namespace) -> DataFrame:
    """Forecast the arrival delay of departures with a saved model."""
    return forecasting.forecast_delays(
        spark.read.parquet(given.departures), given.model_dir, given.output
    )


def _query(spark: SparkSession, given: Namespace) -> DataFrame:
    """Run a named query; the list command shows the names."""
    query = catalog.QUERIES[given.name]
    output_params = inspect.signature(query).parameters.keys() & {"output_dir", "store"}
    result = query(
        spark, given.data_dir, **dict.fromkeys(output_params, given.output_dir)
    )
    return write_table(result, given.save_as) if given.save_as else result


def _stream(spark: SparkSession, given: Namespace) -> DataFrame:
    """Run a streaming query, resuming from its last checkpoint."""
    options = StreamOptions(given.every, given.files_per_batch)
    return catalog.STREAMS[given.name](spark, given.data_dir, given.store, options)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="gatelag",
        description="Flight-delay profiling, reporting and forecasting on Spark.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the named queries.").set_defaults(run=None)

    def add_command(
        name: str, handler: Command, *path_args: str, choices: Sequence[str] = ()
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=_get_docstring_summary(handler),
            description=_get_docstring_summary(handler),
        )
        subparser.set_defaults(run=handler)
        if choices:
            subparser.add_argument("name", choices=choices, metavar="name")
        for path_arg in path_args:
            subparser.add_argument(path_arg, help=_PATH_ARG_HELP[path_arg])
        subparser.add_argument(
            "--rows", type=int, default=20, help="rows of the result to show"
        )
        subparser.add_argument(
            "--vertical", action="store_true", help="show one line per column"
        )
        return subparser

    add_command("describe", _describe, "input").set_defaults(rows=_MAX_REPORT_ROWS)
    for name, handler in (("explore", _explore), ("train", _train)):
        job_parser = add_command(name, handler, "input", "output")
        job_parser.set_defaults(rows=_MAX_REPORT_ROWS)
        job_parser.add_argument(
            "--infer-types",
            action="store_true",
            help="infer the types, which costs a pass",
        )
        job_parser.add_argument(
            "--csv-option",
            type=_parse_setting,
            action="append",
            default=[],
            help="NAME=VALUE for Spark's CSV reader",
        )
    add_command("ingest", _ingest, "csv_dir", "output")
    load_parser = add_command("load", _load, "csv_dir", "store")
    load_parser.add_argument("--max-files", type=int, help="stop after this many files")
    add_command("merge", _merge, "flights", "csv_dir", "store")
    add_command(
        "update-statistics", _update_statistics, "flights", "csv_dir", "store"
    ).set_defaults(rows=_MAX_REPORT_ROWS)
    add_command("save-model", _save_model, "flights", "model_dir")
    add_command("forecast", _forecast, "model_dir", "departures", "output")
    query_parser = add_command(
        "query", _query, "data_dir", choices=list(catalog.QUERIES)
    )
    query_parser.add_argument(
        "--save-as", help="also write the result as this Parquet table"
    )
    query_parser.add_argument(
        "--output-dir",
        help="where a query that writes exports, metrics or state keeps them",
    )
    stream_parser = add_command(
        "stream", _stream, "data_dir", "store", choices=list(catalog.STREAMS)
    )
    stream_parser.add_argument(
        "--every",
        help="keep running, with a batch at this interval, such as '1 minute'",
    )
    stream_parser.add_argument(
        "--files-per-batch", type=int, help="the most input files in one batch"
    )
    return parser


def _parse_setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("``", "")
