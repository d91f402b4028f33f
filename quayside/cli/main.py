"""Parse command-line arguments, run the selected job and output its result."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quayside.cli.commands import COMMANDS, RATE_LIMITED_STREAMS
from quayside.cli.options import add_parameter_options
from quayside.runtime.filesystem import require_disjoint_paths
from quayside.runtime.scratch import scratch_scope
from quayside.sources.parquet import parquet_sink
from quayside.streaming.runner import await_all


def build_parser() -> ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = ArgumentParser(
        prog="quayside",
        description="Build, audit and query a lake of import figures. @FILE reads options from a file, one per line.",
        fromfile_prefix_chars="@",
    )
    parser.add_argument(
        "--hive", action="store_true", help="use the Hive metastore as the catalog"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for job in COMMANDS:
        doc, signature = inspect.getdoc(job), inspect.signature(job)
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=doc.splitlines()[0], description=doc
        )
        builders = {
            name: add_parameter_options(subparser, param)
            for name, param in signature.parameters.items()
        }
        subparser.set_defaults(
            job=job, builders=builders, paced=job in RATE_LIMITED_STREAMS
        )
        if signature.return_annotation is DataFrame:
            subparser.add_argument(
                "--output",
                metavar="PATH",
                help="write the result as Parquet instead of showing it",
            )
            subparser.add_argument(
                "--show",
                type=int,
                default=20,
                metavar="ROWS",
                help="default: %(default)s",
            )
    return parser


def _check_no_input_overwrite(spark: SparkSession, options: Namespace) -> None:
    """Raise if an output path overlaps an input table.

    For jobs with DataFrame inputs, every required string parameter is treated as an output path.
    """
    params = inspect.signature(options.job).parameters.values()
    input_params = [param.name for param in params if param.annotation is DataFrame]
    output_params = [
        param.name
        for param in params
        if param.annotation is str and param.default is param.empty
    ]
    output_paths = list(
        filter(None, map(vars(options).get, [*output_params, "output", "checkpoint"]))
    )
    for name in input_params:
        require_disjoint_paths(spark, getattr(options, name), *output_paths)
    if "path" in options and vars(options).get("output"):
        require_disjoint_paths(spark, options.path, options.output)


def _output_result(result: object, options: Namespace) -> None:
    items = result if isinstance(result, list) else [result]
    if isinstance(result, DataFrame) and options.output:
        parquet_sink(result, options.output)
    elif isinstance(result, DataFrame):
        result.show(options.show, truncate=False)
    elif any(isinstance(item, StreamingQuery) for item in items):
        await_all(items)
    elif result is not None:
        print(*items, sep="\n")


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Exceptions propagate, so the process exits with a non-zero status on failure."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("quayside").setLevel(logging.INFO)
    builder = SparkSession.builder.appName(f"quayside {options.job.__name__}")
    spark = (builder.enableHiveSupport() if options.hive else builder).getOrCreate()
    _check_no_input_overwrite(spark, options)
    with scratch_scope(spark):
        job_kwargs = {
            name: build(spark, options) for name, build in options.builders.items()
        }
        _output_result(options.job(**job_kwargs), options)
