"""Command-line interface. Subcommands and flags are generated from the functions in :mod:`tillflow.commands`."""

import argparse
import inspect
import os
import posixpath
from collections.abc import Callable, Sequence
from itertools import permutations
from pathlib import PurePosixPath
from types import NoneType, UnionType
from typing import Annotated, get_args, get_origin

from tillflow.commands import COMMANDS, FLAG_HELP
from tillflow.session import build_session
from tillflow.sources.location import Location

MAX_DISPLAY_ROWS = 20
DEFAULT_FORMATS = {"exports": "csv"}
FOLDER_FLAGS = ("output", "table", "checkpoint", "model", "models", "versions", "data")
ENVIRONMENT_PREFIX = "env:"


def _setting(text: str) -> tuple[str, str]:
    """Parse ``KEY=VALUE``. ``KEY=env:NAME`` reads an environment variable, keeping credentials off the command line."""
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("expected KEY=VALUE")
    if not value.startswith(ENVIRONMENT_PREFIX):
        return key, value
    env_var = value.removeprefix(ENVIRONMENT_PREFIX)
    if env_var not in os.environ:
        raise argparse.ArgumentTypeError(
            f"the environment variable {env_var} is not set"
        )
    return key, os.environ[env_var]


def _get_command_parameters(command: Callable) -> list[tuple[inspect.Parameter, type]]:
    """Return each parameter after ``spark`` with its type, unwrapping optional types."""
    parameters = []
    for parameter in list(inspect.signature(command).parameters.values())[1:]:
        param_type = parameter.annotation
        if isinstance(param_type, UnionType):
            (param_type,) = set(get_args(param_type)) - {NoneType}
        parameters.append((parameter, param_type))
    return parameters


def _get_docstring_summary(obj: object) -> str:
    return (inspect.getdoc(obj) or "").replace("``", "").partition("\n")[0]


def _add_flags(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter, param_type: type
) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    help_text = FLAG_HELP.get(parameter.name)
    if param_type is Location:
        default_format = DEFAULT_FORMATS.get(parameter.name, "parquet")
        group = parser.add_argument_group(help_text)
        group.add_argument(flag, metavar="PATH")
        group.add_argument(
            f"{flag}-format",
            metavar="FORMAT",
            help=f"a Spark data source (default: {default_format})",
        )
        group.add_argument(
            f"{flag}-option",
            metavar="KEY=VALUE",
            type=_setting,
            action="append",
            default=[],
        )
    elif param_type is bool:
        parser.add_argument(flag, action="store_true", help=help_text)
    elif get_origin(param_type) is Annotated:
        choices = get_args(param_type)[1]
        choices_help = "\n".join(
            f"{name}: {_get_docstring_summary(choice)}".removesuffix(": ")
            for name, choice in choices.items()
        )
        parser.add_argument(
            parameter.name,
            choices=list(choices),
            metavar=parameter.name,
            help=choices_help,
        )
    elif parameter.default is parameter.empty:
        parser.add_argument(flag, type=param_type, required=True, help=help_text)
    else:
        parser.add_argument(
            flag, type=param_type, default=parameter.default, help=help_text
        )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per command function."""
    parser = argparse.ArgumentParser(
        prog="tillflow", description="Retail ingestion, reports and models."
    )
    parser.add_argument(
        "--conf",
        metavar="KEY=VALUE",
        type=_setting,
        action="append",
        help="a Spark setting",
    )
    subcommands = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        subparser = subcommands.add_parser(
            command.__name__.replace("_", "-"),
            help=_get_docstring_summary(command),
            description=inspect.getdoc(command).replace("``", ""),
            formatter_class=argparse.RawTextHelpFormatter,
        )
        subparser.set_defaults(command=command)
        for parameter, param_type in _get_command_parameters(command):
            _add_flags(subparser, parameter, param_type)
    return parser


def _parse_location(flags: dict, name: str) -> Location | None:
    path = flags[name]
    data_format = flags[f"{name}_format"]
    if path is None and data_format is None:
        return None
    return Location(
        path,
        data_format or DEFAULT_FORMATS.get(name, "parquet"),
        dict(flags[f"{name}_option"]),
    )


def _find_overlapping_paths(arguments: dict) -> tuple[str, str] | None:
    """Return the names of two arguments with equal or nested paths, if any. Overwriting one would delete both."""
    paths = {
        name: value.path
        for name, value in arguments.items()
        if isinstance(value, Location)
    }
    paths |= {
        name: arguments[name]
        for name in FOLDER_FLAGS
        if isinstance(arguments.get(name), str)
    }
    folders = {
        name: PurePosixPath(posixpath.normpath(path))
        for name, path in paths.items()
        if path
    }
    return next(
        (
            (a, b)
            for a, b in permutations(folders, 2)
            if folders[a].is_relative_to(folders[b])
        ),
        None,
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and show the first rows of its result, if any."""
    parser = build_parser()
    flags = vars(parser.parse_args(argv))
    command, arguments = flags["command"], {}
    for parameter, param_type in _get_command_parameters(command):
        name = parameter.name
        arguments[name] = (
            _parse_location(flags, name) if param_type is Location else flags[name]
        )
        if arguments[name] is None and parameter.default is parameter.empty:
            parser.error(f"--{name.replace('_', '-')} needs a path or a format")
    if overlap := _find_overlapping_paths(arguments):
        parser.error(f"{overlap[0]} and {overlap[1]} need separate folders")

    result = command(
        build_session(f"tillflow {command.__name__}", dict(flags["conf"] or [])),
        **arguments,
    )
    if result is not None:
        result.show(MAX_DISPLAY_ROWS, truncate=60)
