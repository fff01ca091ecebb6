"""Build the ranking model's training table from raw watch events.

The events are scanned once and shuffled once, for deduplication. The narrow result is materialized,
all encoded keys are aggregated from it in one pass, and their statistics are joined back.

A row's own label contributes to its group's probability, exactly as in the published features;
`viewmill.evaluation` measures the effect of this target leakage.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from viewmill.operators.columns import (
    fill_missing_text,
    rename_columns,
    uppercase_columns,
)
from viewmill.operators.copies import (
    FINGERPRINT_COLUMNS,
    deduplicate_by_fingerprint,
    with_fingerprint,
)
from viewmill.operators.derive import add_label, add_time_parts, split_category_lists
from viewmill.operators.encoding import KeyStatistics
from viewmill.operators.hashing import with_hashes
from viewmill.operators.views import CATEGORY_COLUMN
from viewmill.scratch import materialize
from viewmill.settings import (
    COMPLETION_THRESHOLD,
    DEFAULT_SETTINGS,
    FeatureSettings,
    SettingsError,
    encoding_name,
    require_known_columns,
)
from viewmill.sources.tables import conform_events


def build_training_table(
    events: DataFrame, settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row per distinct event, with the configured label and encodings."""
    return encode_views(materialize(prepare_views(events, settings)), settings)


def prepare_views(
    events: DataFrame,
    settings: FeatureSettings = DEFAULT_SETTINGS,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Preprocess and deduplicate events, selecting ``carried`` and ``settings.kept`` columns."""
    preprocessed = (
        conform_events(events)
        .transform(uppercase_columns)
        .transform(with_fingerprint)
        .transform(add_label, settings.threshold)
        .transform(split_category_lists)
        .transform(add_time_parts)
        .transform(fill_missing_text)
    )
    source_columns, hash_sources = _resolve_source_columns(preprocessed, settings)
    # Add the hashes after deduplication so that only their source columns are shuffled.
    views = with_hashes(
        deduplicate_by_fingerprint(preprocessed, *carried, *source_columns),
        hash_sources,
    )
    return views.select(*carried, *settings.kept)


def prepare_ingested(
    views: DataFrame, settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Like `prepare_views`, for views that are already deduplicated, labelled and null-filled."""
    if settings.threshold != COMPLETION_THRESHOLD:
        raise SettingsError(
            f"ingested views are labelled at the threshold {COMPLETION_THRESHOLD}"
        )
    renames = {name: name.upper() for name in views.columns} | {
        CATEGORY_COLUMN: "PC_1",
        "target": "target",
    }
    preprocessed = add_time_parts(rename_columns(views, renames))
    return with_hashes(
        preprocessed, _resolve_source_columns(preprocessed, settings)[1]
    ).select(*settings.kept)


def _resolve_source_columns(
    df: DataFrame, settings: FeatureSettings
) -> tuple[list[str], dict[str, str]]:
    """Return the source columns of ``settings.kept`` and a map of its hash columns to sources."""
    available = [name for name in df.columns if name not in FINGERPRINT_COLUMNS]
    hash_sources = {f"{source}_H": source for source in settings.hashed}
    require_known_columns("hashed", settings.hashed, available)
    require_known_columns("kept", settings.kept, [*available, *hash_sources])
    source_columns = list(
        dict.fromkeys(hash_sources.get(name, name) for name in settings.kept)
    )
    return source_columns, {
        name: source for name, source in hash_sources.items() if name in settings.kept
    }


def encode_views(
    views: DataFrame,
    settings: FeatureSettings = DEFAULT_SETTINGS,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Encode materialized `prepare_views` rows per ``scope`` group and rename output columns."""
    keys = [*settings.target_encoded, *settings.count_encoded]
    if keys:
        label = "target" if settings.target_encoded else None
        views = KeyStatistics.fit(views, keys, label, scope).encode(
            views,
            probabilities={
                encoding_name("TE", key): key for key in settings.target_encoded
            },
            counts={encoding_name("CE", key): key for key in settings.count_encoded},
            smoothing=settings.smoothing,
        )
    # The model reads count-encoded keys, including hashes, as categorical strings.
    string_casts = {key: col(key).cast("string") for key in settings.count_encoded}
    table = views.withColumns(string_casts).select(*scope, *settings.output)
    return rename_columns(table, settings.renames)
