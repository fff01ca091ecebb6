"""CLI commands for listing and running the built-in queries."""

import inspect
from argparse import Namespace

from viewmill.catalog import PACKAGES, Query, get_all_queries, get_package_queries
from viewmill.cli.options import (
    AddParser,
    add_command,
    add_option,
    get_docstring_summary,
)
from viewmill.session import get_or_create_session


def list_queries(args: Namespace) -> None:
    """List the built-in queries."""
    for package in PACKAGES:
        print(package)
        for name, query in get_package_queries(package).items():
            print(f"  {name:32}{get_docstring_summary(query)}")


def run_query(args: Namespace) -> None:
    """Run a built-in query on a directory of input tables."""
    options = {name: getattr(args, name) for name in _get_query_parameters(args.query)}
    result = args.query(get_or_create_session(), args.data, **options)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


def add_query_commands(add_parser: AddParser) -> None:
    """Register ``list`` and ``query``, with a subcommand per query and an option per parameter."""
    add_command(add_parser, "list", list_queries).set_defaults(run=list_queries)
    command = add_command(add_parser, "query", run_query)
    subparsers = command.add_subparsers(required=True, metavar="name")
    for name, query in get_all_queries().items():
        parser = add_command(subparsers.add_parser, name, query)
        parser.set_defaults(run=run_query, query=query)
        add_option(parser, "data", required=True)
        add_option(
            parser,
            "output",
            help="new folder for the result; else a few rows are shown",
        )
        for parameter, default in _get_query_parameters(query).items():
            add_option(parser, parameter, default=default)


def _get_query_parameters(query: Query) -> dict[str, object]:
    """Return a query's parameters and their defaults, excluding the session and data directory."""
    _, _, *parameters = inspect.signature(query).parameters.values()
    return {parameter.name: parameter.default for parameter in parameters}
