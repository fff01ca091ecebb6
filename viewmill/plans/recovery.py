"""Rebuild training tables and the online store from all archived snapshots.

Snapshots are processed together, with the snapshot included in every key, so the number of scans
does not grow with the number of snapshots.
"""

import hashlib
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    lit,
    right,
    sha2,
    substring,
    substring_index,
)

from viewmill import files
from viewmill.features.entities import asset_table, user_table
from viewmill.operators.joins import LookupTable, lookup
from viewmill.operators.ordering import first_per_key
from viewmill.operators.views import CATEGORY_COLUMN, select_views
from viewmill.plans.publishing import build_online_records
from viewmill.plans.training import build_training_table, encode_views, prepare_views
from viewmill.scratch import materialize, scratch_scope
from viewmill.session import create_local_dataframe
from viewmill.settings import (
    ASSET_RECORD,
    DEFAULT_SETTINGS,
    TRAINING_PREFIX,
    USER_RECORD,
    FeatureSettings,
)
from viewmill.sinks.online import OnlineStore
from viewmill.sinks.parquet import (
    commit_staged_table,
    new_staging_path,
    table_path,
    write_table,
)
from viewmill.sources.archive import (
    select_ranked_snapshot_rows,
    with_snapshot_paths,
    with_recency_rank,
)
from viewmill.sources.snapshots import parse_snapshot_tag

SNAPSHOTS_PER_BATCH = 16
_DIGEST_LENGTH = 16


def backfill_name(snapshot_path: str) -> str:
    """Return a backfilled table's name, suffixed with a path digest because tags are not unique."""
    digest = hashlib.sha256(snapshot_path.encode()).hexdigest()[:_DIGEST_LENGTH]
    return f"{TRAINING_PREFIX}{parse_snapshot_tag(snapshot_path)}-{digest}"


def backfill(
    listing: DataFrame,
    snapshot_rows: DataFrame,
    output_folder: str,
    settings: FeatureSettings = DEFAULT_SETTINGS,
    wave_size: int = SNAPSHOTS_PER_BATCH,
) -> DataFrame:
    """Write a training table for each listed snapshot that does not have one yet.

    Snapshots are processed in batches of ``wave_size``, so an interruption loses at most one batch.
    Returns the rows of all the tables, each with its ``snapshot_path``.
    """
    spark = snapshot_rows.sparkSession
    # Each snapshot gets its own output folder, so the driver needs the paths but not the rows.
    paths = sorted(
        row.snapshot_path for row in listing.select("snapshot_path").collect()
    )
    if not paths:
        empty_table = build_training_table(snapshot_rows.limit(0), settings)
        return empty_table.select(lit("").alias("snapshot_path"), "*")
    table_paths = {
        path: table_path(output_folder, backfill_name(path)) for path in paths
    }
    pending_paths = [
        path for path in paths if not files.is_complete(spark, table_paths[path])
    ]
    for batch_paths in batched(pending_paths, wave_size):
        with scratch_scope(spark):
            _backfill_batch(snapshot_rows, list(batch_paths), output_folder, settings)
    training_rows = spark.read.parquet(*map(files.literal_path, table_paths.values()))
    return _with_snapshot_path(training_rows, listing)


def _with_snapshot_path(training_rows: DataFrame, listing: DataFrame) -> DataFrame:
    """Prepend ``snapshot_path`` by joining on the digest suffix of each table's folder name."""
    folder_name = substring_index(
        substring_index("_metadata.file_path", "/", -2), "/", 1
    )
    digest = substring(sha2("snapshot_path", 256), 1, _DIGEST_LENGTH).alias("_digest")
    path_lookup = LookupTable.measure(
        listing.select(digest, "snapshot_path"), "_digest"
    )
    with_digest = training_rows.withColumn(
        "_digest", right(folder_name, lit(_DIGEST_LENGTH))
    )
    return lookup(with_digest, path_lookup).select(
        "snapshot_path", *training_rows.columns
    )


def _backfill_batch(
    snapshot_rows: DataFrame,
    batch_paths: list[str],
    output_folder: str,
    settings: FeatureSettings,
) -> None:
    spark = snapshot_rows.sparkSession
    batch_rows = (
        snapshot_rows.filter(col("snapshot_path").isin(batch_paths))
        .withColumn("SNAPSHOT", array_position(lit(batch_paths), col("snapshot_path")))
        .drop("snapshot_path")
    )
    views = materialize(prepare_views(batch_rows, settings, carried=["SNAPSHOT"]))
    encoded = encode_views(views, settings, scope=["SNAPSHOT"])
    staging_path = new_staging_path(output_folder)
    encoded.write.partitionBy("SNAPSHOT").parquet(
        staging_path, compression=settings.compression
    )
    for index, path in enumerate(batch_paths, start=1):
        partition_path = f"{staging_path}/SNAPSHOT={index}"
        if files.exists(spark, partition_path):
            commit_staged_table(
                spark, partition_path, output_folder, backfill_name(path)
            )
        else:
            empty_table = create_local_dataframe(
                spark, [], encoded.drop("SNAPSHOT").schema
            )
            write_table(empty_table, output_folder, backfill_name(path))


def rebuild_store(
    listing: DataFrame,
    snapshot_rows: DataFrame,
    asset_store: OnlineStore,
    user_store: OnlineStore,
) -> DataFrame:
    """Publish every asset and user from the latest snapshot that contains it.

    This is equivalent to refreshing from each snapshot in order, but writes every record only
    once. Returns each entity's ``vv``, ``prob`` and source snapshot.
    """
    ranked_snapshots = with_recency_rank(listing)
    columns = ["recency", "user_id", "asset_id", CATEGORY_COLUMN, "target"]
    views = materialize(
        select_views(
            select_ranked_snapshot_rows(ranked_snapshots, snapshot_rows), *columns
        )
    )
    published = []
    for layout, build_features, store in (
        (ASSET_RECORD, asset_table, asset_store),
        (USER_RECORD, user_table, user_store),
    ):
        snapshot_features = build_features(views, pooled=True, scope=["recency"])
        latest_features = materialize(
            first_per_key(snapshot_features, [layout.id_column], ["recency"])
        )
        store.upsert(build_online_records(latest_features, layout))
        published.append(
            latest_features.select(
                lit(layout.entity).alias("entity"),
                col(layout.id_column).alias("entity_id"),
                "recency",
                col(f"{layout.entity}_vv").alias("vv"),
                col(f"prob_{layout.entity}_watch").alias("prob"),
            )
        )
    assets, users = published
    return with_snapshot_paths(assets.unionByName(users), ranked_snapshots).select(
        "entity", "entity_id", "snapshot_path", "vv", "prob"
    )
