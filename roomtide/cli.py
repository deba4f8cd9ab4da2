"""Command-line interface. Each job is a subcommand with arguments derived from its signature."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import datetime
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from roomtide.catalog import JOBS_BY_CATEGORY
from roomtide.operators.sliding import SlidingWindow
from roomtide.plans.frequency.snapshots import stored_frequent_values
from roomtide.plans.ingestion.files import (
    load_location_files,
    load_log_files,
    send_log_files,
    sort_log_files,
)
from roomtide.session import build_session
from roomtide.sources.versioned import list_unused_folders, read_versioned_table
from roomtide.streaming.job import StreamJob
from roomtide.streaming.live import follow_landing, follow_readings, follow_topics

type Commands = dict[str, tuple[Callable[..., DataFrame | StreamJob], ...]]

COMMANDS: Commands = {
    "Text files": (load_location_files, sort_log_files, load_log_files, send_log_files),
    "Live feeds": (follow_topics, follow_landing, follow_readings),
    "Stored results": (
        stored_frequent_values,
        read_versioned_table,
        list_unused_folders,
    ),
    **JOBS_BY_CATEGORY,
}

_PARSERS = {datetime: datetime.fromisoformat, SlidingWindow: SlidingWindow.parse}


def _format_command_list(by_category: Commands) -> str:
    lines = []
    for category, commands in by_category.items():
        lines += ["", f"{category}:"]
        for command in commands:
            lines.append(f"  {command.__name__}: {command.__doc__.splitlines()[0]}")
    return "\n".join(lines)


def _get_argparse_options(annotation: Any) -> dict[str, Any]:
    """Return the argparse options for a scalar, optional or sequence type annotation."""
    if annotation is bool:
        return {"action": "store_true"}
    value_type = (get_args(annotation) or [annotation])[0]
    nargs_option = {"nargs": "+"} if get_origin(annotation) is Sequence else {}
    return {"type": _PARSERS.get(value_type, value_type), **nargs_option}


def _add_arguments(parser: argparse.ArgumentParser, command: Callable) -> None:
    _session, *parameters = inspect.signature(command).parameters.values()
    for parameter in parameters:
        options = _get_argparse_options(parameter.annotation)
        if parameter.default is inspect.Parameter.empty:
            parser.add_argument(parameter.name, **options)
        else:
            flag = f"--{parameter.name.replace('_', '-')}"
            options |= {"default": parameter.default, "help": "default: %(default)s"}
            parser.add_argument(flag, **options)
    parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )
    parser.add_argument(
        "--save", metavar="PATH", help="write the result to a new Parquet folder"
    )
    parser.set_defaults(command=command)


def build_parser(by_category: Commands) -> argparse.ArgumentParser:
    epilog = _format_command_list(by_category)
    formatter = argparse.RawDescriptionHelpFormatter
    parser = argparse.ArgumentParser(
        "roomtide", epilog=epilog, formatter_class=formatter
    )
    subparsers = parser.add_subparsers(
        metavar="COMMAND", required=True, help="one of those below"
    )
    for commands in by_category.values():
        for command in commands:
            description = inspect.getdoc(command)
            subparser = subparsers.add_parser(command.__name__, description=description)
            _add_arguments(subparser, command)
    return parser


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    commands: Commands = COMMANDS,
) -> None:
    """Run a command and print or save its result. Streaming jobs block until stopped."""
    options = vars(build_parser(commands).parse_args(argv))
    command, rows_to_show, path = (
        options.pop(name) for name in ("command", "show", "save")
    )
    result = command(spark or build_session(), **options)
    if isinstance(result, StreamJob):
        result.wait()
    elif path:
        result.write.parquet(path)
    else:
        result.show(rows_to_show, truncate=False)
