"""CLI exposing each job in :mod:`duelrank.plans` as a subcommand, with its arguments as options."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import asdict
from pathlib import Path
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from duelrank.errors import DuelrankError
from duelrank.model import MODEL_TABLES
from duelrank.params import Params
from duelrank.plans import (
    evaluation,
    gradients,
    increments,
    ingest,
    preparation,
    publishing,
    sampling,
    serving,
    streams,
    training,
)
from duelrank.session import build_session
from duelrank.sources.database import DatabaseTable
from duelrank.sources.ratings import RatingFiles, RatingSource
from duelrank.sources.tables import Overlay, table_path, write_table

Job = Callable[..., DataFrame]

_MODULES = (
    ingest,
    preparation,
    increments,
    sampling,
    gradients,
    training,
    publishing,
    serving,
    evaluation,
    streams,
)


def get_jobs() -> dict[str, Job]:
    """Return all jobs, keyed by name."""
    return {
        name: job
        for module in _MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job, show or write its result, and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("duelrank").setLevel(logging.INFO)
    try:
        source = _build_source(args)
        settings = _resolve_job_settings(args)
        result_df = args.job(build_session(args.master), source, **settings)
    except (DuelrankError, AnalysisException, ValueError) as error:
        print(f"duelrank: {error}", file=sys.stderr)
        return 1
    if args.result:
        write_table(result_df, args.result)
    else:
        result_df.show(truncate=60)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="duelrank", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in get_jobs().items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.partition("\n")[0],
            description=description,
            epilog="Values other than paths are JSON, such as 0.1, null or [5,10].",
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job, format=None, jdbc_table=None)
        subparser.add_argument(
            "source", help="the folder that holds each table as NAME.parquet"
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--result", help="store the result here instead of showing its top"
        )
        subparser.add_argument(
            "--model", help="a folder with the model to use instead of source's"
        )
        subparser.add_argument(
            "--table",
            action="append",
            nargs=2,
            default=[],
            metavar=("NAME", "PATH"),
            help="read a table from another path; may be repeated",
        )
        if "source" in inspect.signature(job).parameters:
            _add_source_options(subparser)
        for setting, default in _get_job_defaults(job).items():
            _add_option(subparser, setting, default)
    return parser


def _add_source_options(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group("ratings from elsewhere")
    source_types = group.add_mutually_exclusive_group()
    source_types.add_argument(
        "--format", help="source is the path of rating files in this format"
    )
    source_types.add_argument(
        "--jdbc-table", help="source is a JDBC URL, and this its ratings table"
    )
    group.add_argument(
        "--properties", type=Path, help="JSON file of options or credentials"
    )
    group.add_argument(
        "--columns", type=json.loads, default={}, help="the source's column names"
    )
    group.add_argument(
        "--connections",
        type=int,
        default=DatabaseTable.connections,
        help="parallel JDBC reads",
    )
    group.add_argument(
        "--split-column", help="an indexed integer column to slice the table by"
    )


def _add_option(parser: argparse.ArgumentParser, name: str, default: Any) -> None:
    flag = f"--{name.replace('_', '-')}"
    if isinstance(default, Params):
        for field, value in asdict(default).items():
            _add_option(parser, field, value)
    elif name == "output_dir":
        parser.add_argument(
            flag, help="default: a new folder under spark.checkpoint.dir"
        )
    else:
        parser.add_argument(
            flag,
            type=json.loads,
            default=default,
            help=f"default: {json.dumps(default)}",
        )


def _get_job_defaults(job: Job) -> dict[str, Any]:
    parameters = inspect.signature(job).parameters.values()
    return {
        param.name: param.default
        for param in parameters
        if param.default is not param.empty
    }


def _resolve_job_settings(args: argparse.Namespace) -> dict[str, Any]:
    def resolve(name: str, default: Any) -> Any:
        if isinstance(default, Params):
            return Params(**{field: getattr(args, field) for field in asdict(default)})
        return getattr(args, name)

    return {
        name: resolve(name, default)
        for name, default in _get_job_defaults(args.job).items()
    }


def _build_source(args: argparse.Namespace) -> RatingSource:
    if not args.format and not args.jdbc_table:
        model_paths = {
            name: table_path(args.model, name) for name in MODEL_TABLES if args.model
        }
        return Overlay(args.source, model_paths | dict(args.table))
    properties = json.loads(args.properties.read_text()) if args.properties else {}
    if args.format:
        return RatingFiles(args.source, args.format, properties, args.columns)
    partitioning = args.connections, args.split_column
    return DatabaseTable(
        args.source, args.jdbc_table, properties, args.columns, *partitioning
    )
