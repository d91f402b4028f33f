"""Command-line options generated from job signatures, which keeps the CLI and the jobs in sync.

Registering a parameter's options returns a builder that resolves its value once Spark is running.
"""

from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Callable, Mapping, Sequence
from inspect import Parameter
from types import UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quayside import schemas
from quayside.lake import DEFAULT_FOLDERS, Lake
from quayside.operators.cleaning import MONEY_RULES, CleaningRules
from quayside.sources.csv_files import csv_scan
from quayside.sources.deliveries import read_delivery_folder
from quayside.sources.parquet import parquet_scan
from quayside.streaming.runner import StreamRun, read_delivery_stream, read_table_stream

ValueBuilder = Callable[[SparkSession, Namespace], object]

# Declared schema of each input table, keyed by job parameter name.
_INPUT_SCHEMAS = {
    "raw": schemas.FACTS,
    "silver": schemas.SILVER,
    "revisions": schemas.REVISIONS,
    "deliveries": schemas.DELIVERIES,
    "commodities": schemas.COMMODITIES,
    "recodes": schemas.RECODES,
    "countries": schemas.COUNTRIES,
}
_LAKE_SETTINGS = (*DEFAULT_FOLDERS, "database", "database_location", "document_format")


def _flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def _parse_key_values(entries: Sequence[str] | None) -> dict[str, str]:
    return dict(entry.split("=", 1) for entry in entries or ())


def _schema(ddl: str | None) -> StructType | None:
    return StructType.fromDDL(ddl) if ddl else None


def _add_lake_options(parser: ArgumentParser) -> ValueBuilder:
    group = parser.add_argument_group(
        "lake", "Every layer lies below --lake unless its own option moves it."
    )
    group.add_argument("--lake", required=True, metavar="ROOT")
    for name in _LAKE_SETTINGS:
        group.add_argument(_flag(name))
    group.add_argument("--document-options", nargs="+", metavar="KEY=VALUE")

    def build(_: SparkSession, args: Namespace) -> Lake:
        overrides = {
            name: getattr(args, name) for name in _LAKE_SETTINGS if getattr(args, name)
        }
        return Lake.under(
            args.lake,
            document_options=_parse_key_values(args.document_options),
            **overrides,
        )

    return build


def _add_rules_options(parser: ArgumentParser) -> ValueBuilder:
    group = parser.add_argument_group("cleaning rules")
    group.add_argument(
        "--units", nargs="+", default=MONEY_RULES.units, help="units to keep"
    )
    group.add_argument(
        "--rollups",
        nargs="*",
        default=MONEY_RULES.rollups,
        help="country names to leave out",
    )
    return lambda _, args: CleaningRules(tuple(args.units), tuple(args.rollups))


def _build_stream_run(args: Namespace) -> StreamRun:
    return StreamRun(args.checkpoint, args.interval, args.state_partitions)


def _add_stream_run_options(parser: ArgumentParser) -> ValueBuilder:
    group = parser.add_argument_group("stream")
    group.add_argument(
        "--checkpoint",
        required=True,
        help="shared folder for the stream's progress and state",
    )
    group.add_argument(
        "--interval",
        help="keep running and look for input this often, such as '1 minute'",
    )
    group.add_argument("--files-per-batch", type=int)
    group.add_argument("--state-partitions", type=int)
    return lambda _, args: _build_stream_run(args)


def _add_input_options(parser: ArgumentParser, name: str) -> ValueBuilder:
    parser.add_argument(_flag(name), required=True, metavar="PATH")
    parser.add_argument(
        _flag(f"{name}_format"), choices=("parquet", "csv"), default="parquet"
    )
    parser.add_argument(
        _flag(f"{name}_schema"),
        metavar="DDL",
        help="for CSV or streams with other columns",
    )
    if name == "deliveries":
        parser.add_argument(
            "--charset",
            choices=("utf-8", "iso-8859-1"),
            help="encoding of loose CSV files",
        )

    def build(spark: SparkSession, args: Namespace) -> DataFrame:
        path = getattr(args, name)
        file_format = getattr(args, f"{name}_format")
        schema = _schema(getattr(args, f"{name}_schema")) or _INPUT_SCHEMAS.get(name)
        is_csv_delivery = name == "deliveries" and file_format == "csv"
        if "checkpoint" in args:
            if is_csv_delivery:
                return read_delivery_stream(
                    spark, path, args.charset, args.files_per_batch
                )
            bytes_per_batch = (
                _build_stream_run(args).bytes_per_batch(spark) if args.paced else None
            )
            return read_table_stream(
                spark, path, schema, args.files_per_batch, file_format, bytes_per_batch
            )
        if is_csv_delivery:
            return read_delivery_folder(spark, path, args.charset)
        return (
            csv_scan(spark, path, schema)
            if file_format == "csv"
            else parquet_scan(spark, path)
        )

    return build


def _add_value_option(
    parser: ArgumentParser, parameter: Parameter, param_type: type
) -> ValueBuilder:
    name = parameter.name
    if parameter.default is Parameter.empty:
        kwargs = {"required": True}
    else:
        kwargs = {"default": parameter.default, "help": "default: %(default)s"}
    if param_type is StructType:
        parser.add_argument(
            _flag(name), metavar="DDL", help="such as 'code string, filed date'"
        )
        return lambda _, args: _schema(getattr(args, name))
    if get_origin(param_type) is Mapping:
        parser.add_argument(_flag(name), nargs="+", metavar="KEY=VALUE")
        return lambda _, args: _parse_key_values(getattr(args, name))
    if get_origin(param_type) is Sequence:
        parser.add_argument(
            _flag(name), nargs="+", type=get_args(param_type)[0], **kwargs
        )
    elif param_type is bool:
        parser.add_argument(_flag(name), action=BooleanOptionalAction, **kwargs)
    else:
        parser.add_argument(_flag(name), type=param_type, **kwargs)
    return lambda _, args: getattr(args, name)


def add_parameter_options(parser: ArgumentParser, parameter: Parameter) -> ValueBuilder:
    """Add the CLI options for one job parameter and return its value builder."""
    param_type = parameter.annotation
    if isinstance(param_type, UnionType):
        param_type = get_args(param_type)[0]
    if param_type is SparkSession:
        return lambda spark, _: spark
    if param_type is DataFrame:
        return _add_input_options(parser, parameter.name)
    option_groups = {
        Lake: _add_lake_options,
        CleaningRules: _add_rules_options,
        StreamRun: _add_stream_run_options,
    }
    return (
        option_groups[param_type](parser)
        if param_type in option_groups
        else _add_value_option(parser, parameter, param_type)
    )
