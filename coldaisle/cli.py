"""Command-line interface: ``python -m coldaisle <job> --data-dir <folder> [options]``.

Options are generated from each job's function signature, so the two stay in sync. Keyword-only parameters take
DataFrames or functions, and are only available from Python.
"""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import json
import logging
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime, timedelta
from functools import partial
from types import NoneType, UnionType

from coldaisle.catalog import discover_jobs
from coldaisle.session import build_session

_MAX_DISPLAY_ROWS = 50


def from_json(kind: type, value: object) -> object:
    """Convert a JSON value to the annotated type. Timestamps are ISO-8601 strings and durations are in seconds."""
    type_args = [arg for arg in typing.get_args(kind) if arg is not NoneType]
    if value is None:
        return None
    if isinstance(kind, UnionType):
        return from_json(type_args[0], value)
    if typing.get_origin(kind) is Sequence:
        return tuple(from_json(type_args[0], item) for item in value)
    if dataclasses.is_dataclass(kind):
        type_hints = typing.get_type_hints(kind)
        return kind(
            **{
                name: from_json(type_hints.get(name), field_value)
                for name, field_value in value.items()
            }
        )
    if kind is datetime:
        return datetime.fromisoformat(value)
    return timedelta(seconds=value) if kind is timedelta else value


def _option_value(kind: type, text: str) -> object:
    try:
        return from_json(
            kind, text if kind in (str, str | None, datetime) else json.loads(text)
        )
    except (AttributeError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def build_parser(
    offered: Mapping[str, Callable] | None = None,
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="coldaisle", description="Run an analytics job on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in sorted((offered or discover_jobs()).items()):
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.partition("\n")[0].replace("%", "%%"), description=doc
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--output",
            help="a new folder for the whole result as Parquet; by default some rows are shown",
        )
        type_hints = typing.get_type_hints(job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            if parameter.kind is parameter.KEYWORD_ONLY:
                continue
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                type=partial(_option_value, type_hints[parameter.name]),
                required=parameter.default is parameter.empty,
                default=argparse.SUPPRESS,
                help=parameter.annotation,
            )
    return parser


def main(
    argv: Sequence[str] | None = None, offered: Mapping[str, Callable] | None = None
) -> None:
    options = vars(build_parser(offered).parse_args(argv))
    job = options.pop("job")
    output = options.pop("output")
    logging.basicConfig()
    logging.getLogger(__package__).setLevel(logging.INFO)
    result = job(build_session(f"coldaisle {job.__name__}"), **options)
    if output:
        result.write.parquet(output)
    else:
        (
            result.orderBy("list_position")
            if "list_position" in result.columns
            else result
        ).show(_MAX_DISPLAY_ROWS)
