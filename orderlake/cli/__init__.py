"""Command-line interface with one subcommand per job. Commands exit with 0 on success, so any scheduler can run them."""

import argparse
import logging
from collections.abc import Sequence

from orderlake.cli import analytics, layers, streams, warehouse
from orderlake.cli.options import OPTIONS
from orderlake.session import start_session

# Maps each command handler to its option names. The handler's name and docstring supply the command name and help.
COMMANDS = layers.COMMANDS | warehouse.COMMANDS | streams.COMMANDS | analytics.COMMANDS


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    parser = argparse.ArgumentParser(prog="orderlake", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for handler, option_names in COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.set_defaults(run=handler, batch_limit=None, namespace=None)
        for option in option_names:
            subparser.add_argument(option, **OPTIONS[option])
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("orderlake").setLevel(logging.INFO)
    return args.run(start_session(f"orderlake {args.command}"), args) or 0
