"""Shared CLI option definitions for all commands and queries."""

import inspect
import os
from argparse import ArgumentParser, ArgumentTypeError, RawDescriptionHelpFormatter
from collections.abc import Callable
from datetime import datetime
from typing import Any

from viewmill.settings import (
    DEFAULT_SETTINGS,
    FEED_LENGTH,
    WINDOW_MONTHS,
    FeatureSettings,
    SettingsError,
    load_settings,
)
from viewmill.sinks.retention import MIN_AGE
from viewmill.streaming.refresh import REFRESH_INTERVAL

AddParser = Callable[..., ArgumentParser]

# Connection URLs may contain passwords, so they can be set through environment variables.
ENVIRONMENT_VARIABLES = {
    "asset_store": "VIEWMILL_ASSET_STORE",
    "user_store": "VIEWMILL_USER_STORE",
    "url": "VIEWMILL_WAREHOUSE_URL",
}


def _parse_settings_file(path: str) -> FeatureSettings:
    try:
        return load_settings(path)
    except (OSError, SettingsError) as error:
        raise ArgumentTypeError(str(error)) from error


OPTIONS: dict[str, dict[str, Any]] = {
    # Inputs
    "data": {"help": "folder of input tables"},
    "events": {"help": "Parquet table of watch events"},
    "requests": {"help": "Parquet table of ranking requests"},
    "snapshots": {"help": "folder where raw snapshots land"},
    "table": {"help": "folder of one saved training table"},
    "undo": {
        "help": "folder of the bad training table; the fields that only it gave are removed"
    },
    "done_after_minutes": {
        "type": float,
        "help": "for exporters that leave no _SUCCESS: a folder this long unchanged is finished",
    },
    "model": {"help": "folder of a saved ranking model"},
    "url": {"help": "JDBC address"},
    "view": {"help": "name of the warehouse view"},
    "split_column": {
        "default": "event_id",
        "help": "integer column to split on; '' for none",
    },
    "readers": {
        "type": int,
        "default": 8,
        "help": "parallel connections to the warehouse",
    },
    # Outputs
    "output": {"help": "folder to write to"},
    "folder": {"help": "shared folder for what the job keeps"},
    "state": {"help": "shared folder for the stream's checkpoint and tables"},
    "tag": {"help": "names the training table; by default the present time"},
    "asset_store": {"help": "Redis address or folder of the online store"},
    "user_store": {"help": "store of the user records, if not the asset store"},
    "publish_to": {
        "help": "Redis address or folder of a store to update after each batch"
    },
    "writers": {"type": int, "help": "most connections to Redis at a time"},
    "mirror": {
        "help": "folder that remembers what was published, so that only changes are sent"
    },
    # Computation parameters
    "settings": {
        "type": _parse_settings_file,
        "default": DEFAULT_SETTINGS,
        "help": "YAML or JSON file of feature settings",
    },
    "guard": {
        "action": "store_true",
        "help": "refuse a snapshot whose size or mean label is far from the last one's",
    },
    "as_of": {"type": datetime.fromisoformat, "help": "end of the rolling window"},
    "months": {
        "type": int,
        "default": WINDOW_MONTHS,
        "help": "length of the rolling window",
    },
    "cutoff": {"type": datetime.fromisoformat, "help": "start of the held-out views"},
    "days": {"type": int, "help": "how long before the window's end new totals start"},
    "smoothing": {"type": float, "help": "weight of the prior, in views"},
    "tolerance": {
        "type": float,
        "help": "greatest move of a probability that is no change",
    },
    "half_life_days": {"type": float, "help": "days after which a view counts half"},
    "pause_minutes": {"type": int, "help": "longest pause within a session"},
    "places": {"type": int, "default": FEED_LENGTH, "help": "length of a ranked list"},
    # Scheduling
    "every": {"default": REFRESH_INTERVAL, "help": "interval between batches"},
    "once": {"action": "store_true", "help": "process what has arrived, then stop"},
    "min_age_days": {
        "type": float,
        "default": MIN_AGE.days,
        "help": "leave out anything newer",
    },
}


def get_docstring_summary(function: Callable) -> str:
    """Return the first line of a function's docstring."""
    return inspect.getdoc(function).splitlines()[0]


def add_command(add_parser: AddParser, name: str, function: Callable) -> ArgumentParser:
    """Add a subcommand that uses the function's docstring as its help text."""
    return add_parser(
        name,
        help=get_docstring_summary(function),
        description=inspect.getdoc(function),
        formatter_class=RawDescriptionHelpFormatter,
    )


def add_option(parser: ArgumentParser, name: str, **overrides: Any) -> None:
    """Add one of `OPTIONS` to a command."""
    definition = OPTIONS[name] | overrides
    if env_var := ENVIRONMENT_VARIABLES.get(name):
        definition["help"] += f" (or ${env_var})"
        if os.environ.get(env_var):
            definition |= {"default": os.environ[env_var], "required": False}
    elif isinstance(definition.get("default"), str | int | float | datetime):
        definition["help"] += " (default: %(default)s)"
    parser.add_argument("--" + name.replace("_", "-"), **definition)
