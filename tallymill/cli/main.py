"""Build the argument parser from the command signatures, run a command, and print or save its result."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallymill.catalog import get_public_functions, get_docstring_summary
from tallymill.cli import batch, learning, streams
from tallymill.cli.options import parse_options
from tallymill.session import build_session
from tallymill.sources.tables import StoredTable

COMMANDS = get_public_functions(batch, learning, streams)


def main(
    argv: Sequence[str] | None = None,
    commands: Mapping[str, Callable] = COMMANDS,
    program: str = "tallymill",
) -> None:
    args = vars(build_parser(commands, program).parse_args(argv))
    command = args.pop("command")
    save_target = args.pop("save")
    num_rows = args.pop("rows")
    save_options = parse_options(args.pop("save_options"))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tallymill").setLevel(logging.INFO)
    if "spark" in inspect.signature(command).parameters:
        args["spark"] = SparkSession.getActiveSession() or build_session(
            f"tallymill {command.__name__}"
        )
    result = command(**args)
    if result is None:
        return
    if save_target:
        StoredTable(*save_target, save_options).append(result)
    else:
        result.show(num_rows, truncate=False)


def build_parser(
    commands: Mapping[str, Callable], program: str
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog=program, description="Counting, ranking and learning jobs for Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, command in commands.items():
        summary = get_docstring_summary(command).replace("%", "%%")
        subparser = subparsers.add_parser(
            name.replace("_", "-"), help=summary, description=command.__doc__
        )
        _add_arguments(subparser, command)
    return parser


def _add_arguments(
    parser: argparse.ArgumentParser, command: Callable[..., DataFrame | None]
) -> None:
    """Add keyword-only parameters as options and all others, except ``spark``, as positional arguments."""
    for parameter in inspect.signature(command).parameters.values():
        if parameter.name == "spark":
            continue
        hint = parameter.annotation
        arg_type, *_ = typing.get_args(hint) or [hint]
        if typing.get_origin(hint) is typing.Literal:
            kwargs = {"choices": typing.get_args(hint)}
        elif arg_type is bool:
            kwargs = {"action": argparse.BooleanOptionalAction}
        else:
            kwargs = {
                "type": arg_type,
                "nargs": "+" if typing.get_origin(hint) is Sequence else None,
            }
        if parameter.kind is parameter.KEYWORD_ONLY:
            flag = "--" + parameter.name.replace("_", "-")
            parser.add_argument(
                flag, default=parameter.default, help="default: %(default)s", **kwargs
            )
        else:
            parser.add_argument(parameter.name, **kwargs)
    parser.add_argument(
        "--rows", type=int, default=20, help="how many rows of the result to print"
    )
    parser.add_argument(
        "--save",
        nargs=2,
        metavar=("STORE", "TABLE"),
        help="append the whole result to a table",
    )
    parser.add_argument(
        "--save-options",
        nargs="+",
        default=(),
        metavar="KEY=VALUE",
        help="options of that store",
    )
    parser.set_defaults(command=command)
