"""Build a CLI from function signatures: each parameter becomes an option, and a dataclass one option per field."""

import argparse
import inspect
import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import is_dataclass
from typing import get_args

from itemrank.sources.connectors import Connector
from itemrank.sources.tables import Warehouse


def parse_options(
    program: str,
    description: str,
    commands: Mapping[str, Callable],
    argv: Sequence[str] | None,
) -> dict:
    """Parse ``argv`` into a dict holding the selected ``command`` name and its option values."""
    parser = argparse.ArgumentParser(program, description=description)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, function in commands.items():
        _add_options(
            subparsers.add_parser(
                name, help=function.__doc__, description=function.__doc__
            ),
            function,
        )
    return vars(parser.parse_args(argv))


def call_with_options(function: Callable, options: Mapping[str, object]) -> object:
    """Call ``function`` with the options that match its parameters."""
    arguments = [
        (
            call_with_options(parameter.annotation, options)
            if _is_option_group(parameter.annotation)
            else options[name]
        )
        for name, parameter in get_parameters(function).items()
    ]
    return function(*arguments)


def get_parameters(function: Callable) -> Mapping[str, inspect.Parameter]:
    return inspect.signature(function, eval_str=True).parameters


def _is_option_group(annotation: object) -> bool:
    return is_dataclass(annotation) and annotation is not Warehouse


def _add_options(parser: argparse.ArgumentParser, function: Callable) -> None:
    for name, parameter in get_parameters(function).items():
        flag = "--" + name.replace("_", "-")
        annotation = parameter.annotation
        default = parameter.default
        if _is_option_group(annotation):
            _add_options(parser, annotation)
        elif annotation is Warehouse:
            parser.add_argument(flag, required=True)
            parser.add_argument(
                "--retain-seconds",
                type=float,
                help="remove this run's folders once unused so long",
            )
        elif annotation is bool:
            parser.add_argument(flag, action="store_true")
        elif Connector in get_args(annotation):
            parser.add_argument(
                flag,
                type=_parse_connector,
                help='such as {"format": "orc", "path": "/served/{table}"}',
            )
        elif Mapping[str, float] in get_args(annotation):
            parser.add_argument(
                flag, type=json.loads, help='such as {"news": 2, "code": 1}'
            )
        elif default is parameter.empty:
            parser.add_argument(flag, required=True)
        else:
            help_text = None if default is None else "default: %(default)s"
            parser.add_argument(
                flag,
                type=(get_args(annotation) or [annotation])[0],
                default=default,
                help=help_text,
            )


def _parse_connector(text: str) -> Connector:
    options = json.loads(text)
    return Connector(options.pop("format", "parquet"), options)
