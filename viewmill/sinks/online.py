"""The online store: string keys mapped to records of string fields, published only by upsert."""

from dataclasses import dataclass
from functools import reduce
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, create_map, explode

from viewmill.settings import BATCH_SIZE
from viewmill.sinks.redis_store import RedisStore
from viewmill.sinks.versioned import VERSION, VersionedTable, latest_per

_FIELD_KEY = ["store_key", "field_name"]


class OnlineStore(Protocol):
    """Interface for the sink that a feature refresh publishes to."""

    def upsert(self, records: DataFrame) -> None:
        """Upsert the ``fields`` of each ``store_key``, leaving other keys and fields unchanged.

        A null value deletes its field; only rollbacks send nulls. Implementations must be
        idempotent under both full and partial retries.
        """


@dataclass(frozen=True)
class ParquetStore:
    """An online store in a shared folder, for bulk loaders, dry runs and deployments without Redis.

    Each batch of records is one row group, and upserts are atomic. After ``compact_after`` upserts,
    the store is compacted by rewriting it with the default row group size.
    """

    path: str
    batch_size: int = BATCH_SIZE
    compact_after: int = 16

    def upsert(self, records: DataFrame) -> None:
        """Write the records in batches of at most ``batch_size``."""
        table = self._table(records.sparkSession)
        write_options = {"parquet.block.row.count.limit": str(self.batch_size)}
        table.add(
            records.select("store_key", "fields"), table.next_version(), **write_options
        )
        if len(table.read_steps()) > self.compact_after:
            snapshot = _to_single_field_records(self.dump(records.sparkSession))
            table.replace(
                snapshot.sortWithinPartitions("store_key"), table.next_version()
            )

    def version(self, spark: SparkSession) -> int:
        """Return the current version, which starts at 0 and increases with every upsert."""
        return self._table(spark).last_version() or 0

    def dump(self, spark: SparkSession, key_prefix: str = "") -> DataFrame:
        """Return ``store_key``, ``field_name`` and ``field_value`` rows for a key prefix.

        The oldest version usually holds most of the data, so it is only anti-joined against newer
        versions rather than deduplicated with them.
        """
        table = self._table(spark)
        *deltas, base = (
            explode_record_fields(
                records.filter(col("store_key").startswith(key_prefix))
            )
            for records in table.read_steps() or [table.read_since(0)]
        )
        fields = base.drop(VERSION)
        if deltas:
            changes = reduce(DataFrame.union, deltas)
            latest = (
                latest_per(*_FIELD_KEY)(changes)
                if len(deltas) > 1
                else changes.drop(VERSION)
            )
            fields = fields.join(latest, _FIELD_KEY, "left_anti").union(latest)
        return fields.dropna(subset="field_value")

    def sent_since(self, spark: SparkSession, version: int) -> DataFrame:
        """Return the latest value of each field upserted after the given `version`."""
        return latest_per(*_FIELD_KEY)(
            explode_record_fields(self._table(spark).read_since(version))
        )

    def _table(self, spark: SparkSession) -> VersionedTable:
        return VersionedTable(
            spark, self.path, "store_key string, fields map<string, string>"
        )


def open_store(
    location: str, batch_size: int = BATCH_SIZE, writers: int | None = None
) -> OnlineStore:
    """Open a Redis store for a URL such as ``redis://host:6379/0``, or a Parquet store for a path.

    ``writers`` limits the number of concurrent Redis connections.
    """
    if location.startswith(("redis://", "rediss://")):
        return RedisStore.at(location, batch_size, writers)
    return ParquetStore(location, batch_size)


def restore_dump(dump: DataFrame, store: OnlineStore) -> None:
    """Upsert the rows of a store dump."""
    store.upsert(_to_single_field_records(dump))


def explode_record_fields(records: DataFrame) -> DataFrame:
    """Explode records into one row per key and field."""
    fields = explode("fields").alias("field_name", "field_value")
    return records.select("*", fields).drop("fields")


def _to_single_field_records(dump: DataFrame) -> DataFrame:
    """Convert each dump row to a single-field record.

    Fields are not grouped by key because another service's records can be arbitrarily large.
    """
    return dump.select(
        "store_key", create_map("field_name", "field_value").alias("fields")
    )
