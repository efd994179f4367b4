"""Command-line interface. Commands print a JSON summary and exit with status 1 on failure."""

import argparse
import inspect
import logging
import sys
import typing
from collections.abc import Callable, Mapping, Sequence
from dataclasses import is_dataclass

from pyspark.sql import SparkSession

from feedmart.cli import batch, streams
from feedmart.errors import JobFailure
from feedmart.session import build_session

COMMANDS = (*batch.COMMANDS, *streams.COMMANDS)


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("feedmart").setLevel(logging.INFO)
    spark = spark or build_session(f"feedmart {options.command.__name__}")
    try:
        _call_with_options(options.command, vars(options) | {"spark": spark})
    except JobFailure as failure:
        print(f"failed: {failure}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="feedmart", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        command_parser = subparsers.add_parser(
            _to_kebab_case(command.__name__), help=command.__doc__
        )
        command_parser.description = command.__doc__
        command_parser.set_defaults(command=command)
        _add_options(command_parser, command)
    return parser


def _add_options(parser: argparse.ArgumentParser, target: Callable) -> None:
    """Add a CLI option for each ``Annotated[type, help]`` parameter, expanding dataclasses recursively."""
    for name, parameter in inspect.signature(target).parameters.items():
        if is_dataclass(parameter.annotation):
            _add_options(parser, parameter.annotation)
        elif parameter.annotation is not SparkSession:
            option_type, help_text = typing.get_args(parameter.annotation)
            required = parameter.default is parameter.empty
            parser.add_argument(
                f"--{_to_kebab_case(name)}",
                **_get_argument_kwargs(option_type),
                required=required,
                default=parameter.default,
                help=help_text,
            )


def _get_argument_kwargs(option_type: type) -> dict[str, object]:
    if option_type is bool:
        return {"action": "store_true"}
    if typing.get_origin(option_type) is typing.Literal:
        return {"choices": typing.get_args(option_type)}
    return {"type": int if option_type in (int, int | None) else str}


def _call_with_options(target: Callable, options: Mapping[str, object]) -> object:
    kwargs = {
        name: (
            _call_with_options(parameter.annotation, options)
            if is_dataclass(parameter.annotation)
            else options[name]
        )
        for name, parameter in inspect.signature(target).parameters.items()
    }
    return target(**kwargs)


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")
