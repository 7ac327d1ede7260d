"""Command-line interface: `python -m wayside <job> <data folder> [options]`. Options mirror each job's parameters."""

import argparse
import inspect
import json
import logging
import re
import typing
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields
from datetime import datetime, timedelta
from types import NoneType, UnionType

from pyspark.sql import SparkSession

from wayside.catalog import JOBS
from wayside.session import build_session
from wayside.sources.sheets import CSV_OPTIONS
from wayside.streaming.sink import StreamOptions

TIME_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}

OPTION_HELP = {
    "target": "where to write tables; by default a new folder under spark.checkpoint.dir",
    "folder": "read the files of this folder instead of the landing table",
    "follow": "keep running until stopped, instead of catching up and returning",
    "files_per_batch": "the most input files that one batch takes",
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one job, then write its result or show the first rows."""
    args = vars(build_parser().parse_args(argv))
    job = JOBS[args.pop("job")]
    output = args.pop("output")
    output_format = args.pop("format")
    num_rows = args.pop("show")
    stream_options = {
        field.name: args.pop(field.name)
        for field in fields(StreamOptions)
        if field.name in args
    }
    if stream_options:
        args["options"] = StreamOptions(**stream_options)

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("wayside").setLevel(logging.INFO)
    result = job(spark or build_session(), **args)
    if output:
        result.write.format(output_format).options(**CSV_OPTIONS).save(output)
    else:
        result.show(num_rows, truncate=False)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wayside", description="Traffic, telemetry and 3-D model jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("data_dir", help="the folder that holds the tables")
        _add_options(subparser, job)
        subparser.add_argument(
            "--output", help="write the result to this new folder instead of showing it"
        )
        subparser.add_argument(
            "--format",
            choices=("parquet", "csv", "json"),
            default="parquet",
            help="of the output",
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="how many rows to show"
        )
    return parser


def duration(text: str) -> timedelta:
    """Parse a duration such as 15s, 5m, 12h or 15d."""
    match = re.fullmatch(r"(\d+(?:\.\d+)?)([smhd])", text)
    if not match:
        raise ValueError(text)
    return timedelta(**{TIME_UNITS[match[2]]: float(match[1])})


def triple(text: str) -> tuple[float, float, float]:
    """Parse three comma-separated numbers."""
    x, y, z = map(float, text.split(","))
    return x, y, z


ARGUMENT_PARSERS = {
    datetime: datetime.fromisoformat,
    timedelta: duration,
    tuple: triple,
    Mapping: json.loads,
}


def _add_options(parser: argparse.ArgumentParser, func: Callable) -> None:
    for name, parameter in inspect.signature(func).parameters.items():
        if parameter.default is parameter.empty:
            continue
        flag = f"--{name.replace('_', '-')}"
        base_type = _get_base_type(parameter.annotation)
        if base_type is StreamOptions:
            _add_options(parser, base_type)
            continue
        kwargs = (
            {"action": "store_true"}
            if base_type is bool
            else {"type": ARGUMENT_PARSERS.get(base_type, base_type)}
        )
        default_help = (
            None if parameter.default is None else f"default: {parameter.default}"
        )
        parser.add_argument(
            flag,
            **kwargs,
            default=argparse.SUPPRESS,
            help=OPTION_HELP.get(name, default_help),
        )


def _get_base_type(annotation) -> type:
    """Strip `| None` and any generic parameters from a type annotation."""
    if isinstance(annotation, UnionType):
        (annotation,) = set(typing.get_args(annotation)) - {NoneType}
    return typing.get_origin(annotation) or annotation
