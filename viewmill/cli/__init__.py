"""Build ranking features from watch events."""

import logging
from argparse import ArgumentParser
from collections.abc import Sequence

from viewmill.cli.commands import COMMANDS, STREAM_JOBS
from viewmill.cli.options import add_command, add_option
from viewmill.cli.queries import add_query_commands
from viewmill.operators.columns import SchemaError
from viewmill.plans.health import UnhealthySnapshotError
from viewmill.settings import SettingsError
from viewmill.sources.snapshots import NoSnapshotError


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. On invalid input or settings, exit with a message and no traceback."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("viewmill").setLevel(logging.INFO)
    args = build_parser().parse_args(argv)
    try:
        args.run(args)
    except (
        NoSnapshotError,
        SchemaError,
        SettingsError,
        UnhealthySnapshotError,
    ) as error:
        raise SystemExit(f"viewmill: {error}") from error


def build_parser() -> ArgumentParser:
    """Build the argument parser. Each subcommand sets ``run`` to its handler."""
    parser = ArgumentParser(prog="viewmill", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, command in COMMANDS.items():
        subparser = add_command(subparsers.add_parser, name, command.run)
        subparser.set_defaults(run=command.run)
        for option in command.required:
            add_option(subparser, option, required=True)
        for option in command.optional:
            add_option(subparser, option)
    subparsers.choices["stream"].add_argument("job", choices=STREAM_JOBS)
    add_query_commands(subparsers.add_parser)
    return parser
