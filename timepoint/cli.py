"""Command-line interface: ``python -m timepoint job|stream|query|sql ...``."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from timepoint import tables
from timepoint.functions.clock import DEFAULT_ZONE, today
from timepoint.jobs.arrivals import LOAD_MODES
from timepoint.jobs.runner import JOBS, Settings, run_job
from timepoint.plans.catalog import named_queries
from timepoint.session import start_session
from timepoint.sources.dataset import Dataset
from timepoint.sources.warehouse import Warehouse
from timepoint.streaming.runner import STREAMS, run_named_stream

_QUERY_OPTIONS = ("agencies", "limit", "station_agency", "station_prefix", "reports")


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("timepoint").setLevel(logging.INFO)
    options.run(start_session(), options)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="timepoint", description="Transit punctuality on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    job = subparsers.add_parser(
        "job", help="run a batch job that writes to a warehouse"
    )
    job.set_defaults(run=_run_job)
    _add_name_argument(job, JOBS)
    _add_job_options(job)

    stream = subparsers.add_parser(
        "stream", help="run a streaming job that keeps a table current"
    )
    stream.set_defaults(run=_run_stream)
    _add_name_argument(stream, STREAMS)
    stream.add_argument(
        "--every", help='keep running, as in "5 minutes"; else catch up and stop'
    )

    query = subparsers.add_parser(
        "query", help="run a named query over a folder of tables"
    )
    query.set_defaults(run=_run_query)
    _add_name_argument(query, named_queries())
    query.add_argument(
        "--reports", help="warehouse that keeps the reports of rejected input"
    )

    sql = subparsers.add_parser("sql", help="run Spark SQL over a folder of tables")
    sql.set_defaults(run=_run_sql)
    sql.add_argument("statement")

    for subparser in (job, stream, query, sql):
        subparser.add_argument(
            "--input", dest="input_root", required=True, help="folder to read"
        )
    for subparser in (job, stream):
        subparser.add_argument(
            "--output", dest="output_root", required=True, help="the warehouse"
        )
    for subparser in (query, sql):
        subparser.add_argument(
            "--output", help="new Parquet folder for the result; else show its start"
        )
    for subparser in (job, stream, query):
        subparser.add_argument(
            "--zone",
            default=DEFAULT_ZONE,
            help="local time zone (default: %(default)s)",
        )
    for subparser in (job, query):
        subparser.add_argument(
            "--as-of",
            type=date.fromisoformat,
            help="first day left out (default: today)",
        )
        subparser.add_argument(
            "--agency", dest="agencies", action="append", help="load only this agency"
        )
        subparser.add_argument(
            "--limit",
            type=int,
            help="greatest delay that cleaning keeps (default: 3600)",
        )
        subparser.add_argument(
            "--station-agency", help="agency of the station to extract"
        )
        subparser.add_argument(
            "--station-prefix", help="prefix of the station's stop ids"
        )
    return parser


def _add_name_argument(
    parser: argparse.ArgumentParser, choices: Mapping[str, Callable]
) -> None:
    """Add the ``name`` argument and list each choice in the help with its docstring summary."""
    parser.add_argument("name", choices=choices, metavar="name")
    help_lines = (
        f"  {name:30}{inspect.getdoc(func).splitlines()[0]}"
        for name, func in choices.items()
    )
    parser.epilog = "\n".join(["names:", *help_lines])
    parser.formatter_class = argparse.RawDescriptionHelpFormatter


def _add_job_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--mode", choices=LOAD_MODES, help="which archived days to load (default: all)"
    )
    parser.add_argument(
        "--in-place", action="store_true", help="clean the delay table itself"
    )
    parser.add_argument(
        "--station-from-cleaned", action="store_true", help="extract cleaned delays"
    )
    parser.add_argument(
        "--keep-versions",
        type=int,
        help="how many versions outlast expiry (default: 2)",
    )
    parser.add_argument("--database-url", help="JDBC URL to publish to")
    parser.add_argument(
        "--table",
        dest="table_names",
        action="append",
        choices=tables.TABLES_BY_NAME,
        metavar="NAME",
        help="table to work on",
    )
    parser.add_argument(
        "--database-table", help="its name in the database, for the job publish"
    )
    parser.add_argument(
        "--database-properties",
        type=_read_properties,
        metavar="FILE",
        help="file of name=value lines, such as the user and password",
    )


def _run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    overrides = {
        field.name: getattr(options, field.name)
        for field in dataclasses.fields(Settings)
    }
    settings = Settings(
        **{name: value for name, value in overrides.items() if value is not None}
    )
    run_job(spark, options.name, settings)


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, options.output_root)
    run_named_stream(
        options.name, options.input_root, warehouse, options.zone, options.every
    )


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    query = named_queries()[options.name]
    parameters = inspect.signature(query).parameters
    common_options = {
        "as_of": options.as_of or today(options.zone),
        "zone": options.zone,
    }
    query_kwargs = {
        name: getattr(options, name)
        for name in _QUERY_OPTIONS
        if getattr(options, name) is not None
    }
    if unsupported := sorted(query_kwargs.keys() - parameters.keys()):
        raise ValueError(f"the query {options.name} takes no {', '.join(unsupported)}")
    if (
        "station_agency" in parameters
        and not {"station_agency", "station_prefix"} <= query_kwargs.keys()
    ):
        raise ValueError(
            f"the query {options.name} needs --station-agency and --station-prefix"
        )
    common_kwargs = {
        name: value for name, value in common_options.items() if name in parameters
    }
    _write_or_show(
        query(spark, options.input_root, **common_kwargs, **query_kwargs),
        options.output,
    )


def _run_sql(spark: SparkSession, options: argparse.Namespace) -> None:
    _write_or_show(
        Dataset(spark, options.input_root).sql(options.statement), options.output
    )


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show()


def _read_properties(path: str) -> dict[str, str]:
    with open(path, encoding="utf-8") as file:
        return dict(line.rstrip("\n").split("=", 1) for line in file if "=" in line)
