"""Command-line interface with one subcommand per job and one option per keyword-only job parameter."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from gridreach.jobs import JOBS
from gridreach.operators.columns import MissingColumnsError
from gridreach.regions import Box
from gridreach.session import build_session
from gridreach.sinks.csv_export import write_csv
from gridreach.sources.jdbc import JdbcTable
from gridreach.storage import files
from gridreach.storage.catalog import TableExistsError


def box(text: str) -> Box:
    """SOUTH,NORTH[,WEST,EAST] in degrees"""
    return Box(*map(float, text.split(",")))


def jdbc_settings(path: str) -> JdbcTable:
    """a JSON file with the database's url, table and options"""
    return JdbcTable(**json.loads(Path(path).read_text("utf-8")))


_OPTION_KWARGS_BY_TYPE = {
    Box: {"type": box, "help": box.__doc__},
    JdbcTable | None: {"type": jdbc_settings, "help": jdbc_settings.__doc__},
    str | None: {"type": str},
    tuple[str, ...]: {"type": str, "nargs": "+"},
    tuple[int, ...]: {"type": int, "nargs": "+"},
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand for each job."""
    parser = argparse.ArgumentParser(
        "gridreach", description="Cellular signal and broadband coverage jobs on Spark."
    )
    subparsers = parser.add_subparsers(
        title="jobs", dest="job", metavar="JOB", required=True
    )
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        _add_options(
            subparsers.add_parser(
                name, help=description.splitlines()[0], description=description
            ),
            job,
        )
    return parser


def run(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run the selected job and write or show its result, optionally printing the physical plan."""
    job = JOBS[arguments.job]
    output_path = arguments.to_csv or arguments.to_parquet
    if output_path and files.exists(spark, output_path):
        raise FileExistsError(f"{output_path} already exists.")
    _, *param_names = inspect.signature(job).parameters
    result = job(spark, **{name: getattr(arguments, name) for name in param_names})
    if arguments.explain:
        result.explain("formatted")
    if arguments.to_csv:
        write_csv(result, output_path)
    elif arguments.to_parquet:
        result.write.parquet(output_path)
    elif arguments.glimpse:
        result.printSchema()
        result.show(arguments.glimpse, vertical=True)
    else:
        result.show(truncate=40)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line and run one job, exiting with an error message on invalid input."""
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("gridreach").setLevel(logging.INFO)
    try:
        run(build_session(), arguments)
    except (
        FileExistsError,
        FileNotFoundError,
        MissingColumnsError,
        TableExistsError,
    ) as error:
        raise SystemExit(f"{arguments.job}: {error}") from error


def _add_options(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    parameters = inspect.signature(job).parameters
    parser.add_argument("data_dir", help="the folder that holds the datasets")
    if "out_dir" in parameters:
        parser.add_argument(
            "--out-dir",
            help="where the job keeps what it writes; by default a new shared folder",
        )
    for name, parameter in parameters.items():
        if parameter.kind is parameter.KEYWORD_ONLY:
            type_kwargs = _OPTION_KWARGS_BY_TYPE.get(
                parameter.annotation, {"type": parameter.annotation}
            )
            option_kwargs = {
                **type_kwargs,
                "help": f"{type_kwargs.get('help', '')} (default: %(default)s)",
            }
            parser.add_argument(
                f"--{name.replace('_', '-')}",
                default=parameter.default,
                **option_kwargs,
            )

    parser.add_argument(
        "--explain", action="store_true", help="print the physical plan of the result"
    )
    output_group = parser.add_mutually_exclusive_group()
    output_group.add_argument(
        "--to-parquet",
        metavar="FOLDER",
        help="write the result to a new folder as Parquet",
    )
    output_group.add_argument(
        "--to-csv", metavar="FOLDER", help="write the result to a new folder as CSV"
    )
    output_group.add_argument(
        "--glimpse",
        metavar="ROWS",
        type=int,
        help="show the schema and some rows, a column per line",
    )
