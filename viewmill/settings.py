"""Feature refresh settings and the defaults shared by all jobs."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, fields
from datetime import datetime
from pathlib import Path
from typing import Any

# Values that trained ranking models and the feed service depend on.
COMPLETION_THRESHOLD = 0.8
SMOOTHING = 20
UNKNOWN = "Unknown"
KEY_PREFIX = "recommendations_preprocessing"
BATCH_SIZE = 1000
WINDOW_MONTHS = 3
REFRESH_HOURS = 4
SNAPSHOT_PREFIX = "raw_ranking_data_"
TRAINING_PREFIX = "preprocessed_data_"

# Defaults for the built-in queries: the as-of timestamp, the start of the holdout period, and the
# length of a ranked list.
AS_OF = datetime(2024, 5, 31, 12)
HOLDOUT_START = datetime(2024, 5, 1)
FEED_LENGTH = 10

# Absolute tolerance within which a probability is treated as unchanged.
CHANGE_TOLERANCE = 0.001

# Training table columns in output order, mapping internal names to the names the model expects.
TRAINING_COLUMNS = {
    "USER_ID": "user_id",
    "ASSET_ID": "asset_id",
    "PC_1": "primary_category_1",
    "PC_1_H": "primary_category_1_hash",
    "ASSET_ID_H": "asset_id_hash",
    "USER_ID_H": "user_id_hash",
    "TE_USER_ID_H": "prob_user_watch",
    "TE_PC_1_H": "prob_pc_1_watch",
    "TE_ASSET_ID_H": "prob_asset_watch",
    "CE_ASSET_ID_H": "asset_vv",
    "CE_USER_ID_H": "user_vv",
    "target": "target",
}

# Maps legacy keys used by existing settings files to their current names.
LEGACY_SETTING_ALIASES = {
    "target_encoding_columns": "target_encoded",
    "count_encoding_columns": "count_encoded",
    "req_columns": "kept",
    "model_features": "output",
    "col_rename": "renames",
}
# Legacy files define a record as a column list with the ID first. Their bucket setting is accepted
# but ignored, since paths are passed as arguments.
USER_LIST = "user_feature_list"
ASSET_LIST = "asset_feature_list"
BUCKET = "s3_bucket_name"

Key = str | Sequence[str]


class SettingsError(ValueError):
    """Raised when settings are invalid or inconsistent with the data."""


def key_columns(key: Key) -> tuple[str, ...]:
    """Normalize a single-column or composite key to a tuple of column names."""
    return (key,) if isinstance(key, str) else tuple(key)


def encoding_name(prefix: str, key: Key) -> str:
    """Return the encoded column name for a key, such as ``TE_USER_ID_PC_1``."""
    return "_".join((prefix, *key_columns(key)))


def require_known_columns(
    setting: str, names: Iterable[str], available: Iterable[str]
) -> None:
    """Raise `SettingsError` if a setting references a column unavailable at its pipeline step."""
    available = list(available)
    missing = [name for name in names if name not in available]
    if missing:
        raise SettingsError(
            f"{setting} names missing columns {missing}; there are {available}"
        )


def find_duplicate_names(names: Iterable[str]) -> list[str]:
    """Return duplicate names, compared case-insensitively as in Spark."""
    return [name for name, count in Counter(map(str.lower, names)).items() if count > 1]


@dataclass(frozen=True)
class RecordLayout:
    """Online record schema for an entity type, using the training table's final column names.

    If an entity has conflicting rows, the one with the smallest known value in ``prefer`` is
    published, so reruns are deterministic.
    """

    entity: str
    id_column: str
    fields: Sequence[str]
    prefer: Sequence[str] = ()

    @property
    def columns(self) -> list[str]:
        """All columns required to build the record."""
        return list(dict.fromkeys([self.id_column, *self.prefer, *self.fields]))


ASSET_RECORD = RecordLayout(
    entity="asset",
    id_column="asset_id",
    fields=("asset_id", "prob_pc_1_watch", "asset_vv", "prob_asset_watch"),
    prefer=("primary_category_1",),
)
USER_RECORD = RecordLayout("user", "user_id", fields=("prob_user_watch", "user_vv"))


@dataclass(frozen=True)
class FeatureSettings:
    """Configuration for a training table and the online records published from it.

    Columns use internal names until ``renames`` is applied: the raw columns in upper case,
    ``completion_rate``, ``target``, ``PC_1``, ``PC_2``, ``SC_1``, ``SC_2``, ``ts_hour``,
    ``ts_minute``, ``ts_weekday``, ``ts_day``, ``ts_month``, and ``<column>_H``, ``TE_<key>`` and
    ``CE_<key>`` for hashed, target-encoded and count-encoded columns respectively.
    """

    hashed: Sequence[str] = ("PC_1", "ASSET_ID", "USER_ID")
    kept: Sequence[str] = (
        "USER_ID",
        "ASSET_ID",
        "PC_1",
        "PC_1_H",
        "ASSET_ID_H",
        "USER_ID_H",
        "target",
    )
    target_encoded: Sequence[Key] = ("USER_ID_H", "PC_1_H", "ASSET_ID_H")
    count_encoded: Sequence[str] = ("ASSET_ID_H", "USER_ID_H")
    output: Sequence[str] = tuple(TRAINING_COLUMNS)
    renames: Mapping[str, str] = field(default_factory=TRAINING_COLUMNS.copy)
    threshold: float = COMPLETION_THRESHOLD
    smoothing: float = SMOOTHING
    asset_record: RecordLayout = ASSET_RECORD
    user_record: RecordLayout = USER_RECORD
    key_prefix: str = KEY_PREFIX
    compression: str = "snappy"

    def __post_init__(self) -> None:
        if self.smoothing < 0:
            raise SettingsError("smoothing must not be negative")
        for key in self.target_encoded:
            require_known_columns(
                "target_encoded", [*key_columns(key), "target"], self.kept
            )
        require_known_columns("count_encoded", self.count_encoded, self.kept)
        available = [
            *self.kept,
            *(encoding_name("TE", key) for key in self.target_encoded),
            *(encoding_name("CE", key) for key in self.count_encoded),
        ]
        require_known_columns("output", self.output, available)
        require_known_columns("renames", self.renames, available)
        if duplicates := find_duplicate_names(available) or find_duplicate_names(
            self.final_columns
        ):
            raise SettingsError(
                f"the settings give several columns the names {duplicates}"
            )

    @property
    def final_columns(self) -> list[str]:
        """The training table's column names after renaming."""
        return [self.renames.get(name, name) for name in self.output]

    @classmethod
    def from_mapping(cls, values: Mapping[str, Any]) -> FeatureSettings:
        """Build settings from parsed YAML or JSON, using defaults for omitted keys.

        Legacy keys (see `LEGACY_SETTING_ALIASES`) are accepted. Unknown keys raise `SettingsError`.
        """
        valid = [
            *(f.name for f in fields(cls)),
            *LEGACY_SETTING_ALIASES,
            USER_LIST,
            ASSET_LIST,
            BUCKET,
        ]
        if unknown := [key for key in values if key not in valid]:
            raise SettingsError(
                f"unknown settings {unknown}; the valid ones are {valid}"
            )
        try:
            kwargs = _resolve_legacy_aliases(_lists_to_tuples(values))
            for name in kwargs.keys() & {"asset_record", "user_record"}:
                kwargs[name] = RecordLayout(**kwargs[name])
            return cls(**kwargs)
        except (AttributeError, IndexError, TypeError) as error:
            raise SettingsError(f"missing or malformed setting: {error}") from error


def _resolve_legacy_aliases(values: dict[str, Any]) -> dict[str, Any]:
    user_cols, asset_cols, _ = (
        values.pop(key, None) for key in (USER_LIST, ASSET_LIST, BUCKET)
    )
    settings = [
        (LEGACY_SETTING_ALIASES.get(key, key), value) for key, value in values.items()
    ]
    if user_cols is not None:
        settings.append(
            (
                "user_record",
                dict(entity="user", id_column=user_cols[0], fields=user_cols[1:]),
            )
        )
    if asset_cols is not None:
        overrides = dict(settings)
        output, renames = (
            overrides.get(key, TRAINING_COLUMNS) for key in ("output", "renames")
        )
        prefer = (renames.get("PC_1", "PC_1"),) if "PC_1" in output else ()
        record = dict(
            entity="asset", id_column=asset_cols[0], fields=asset_cols, prefer=prefer
        )
        settings.append(("asset_record", record))
    if duplicates := find_duplicate_names(name for name, _ in settings):
        raise SettingsError(f"the settings {duplicates} are given under two names")
    return dict(settings)


def _lists_to_tuples(value: Any) -> Any:
    if isinstance(value, Mapping):
        return {key: _lists_to_tuples(item) for key, item in value.items()}
    return tuple(map(_lists_to_tuples, value)) if isinstance(value, list) else value


DEFAULT_SETTINGS = FeatureSettings()


def load_settings(path: str | Path) -> FeatureSettings:
    """Load a settings file, parsed as JSON if its suffix is ``.json`` and as YAML otherwise."""
    text = Path(path).read_text(encoding="utf-8")
    try:
        values = json.loads(text) if Path(path).suffix == ".json" else _parse_yaml(text)
    except ValueError as error:
        raise SettingsError(f"cannot read {path}: {error}") from error
    if not isinstance(values, Mapping):
        raise SettingsError(f"{path} must map the names of settings to their values")
    return FeatureSettings.from_mapping(values)


def _parse_yaml(text: str) -> Any:
    try:
        import yaml
    except ImportError as error:
        raise ValueError("YAML needs the PyYAML package; JSON does not") from error
    try:
        return yaml.safe_load(text) or {}
    except yaml.YAMLError as error:
        raise ValueError(str(error)) from error
