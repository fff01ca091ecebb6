"""An online store backed by Redis hashes and written from the executors."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import closing
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import size

from viewmill.settings import BATCH_SIZE


@dataclass(frozen=True)
class RedisStore:
    """An online store backed by a single Redis database.

    ``connect`` creates a client and is called once per task. ``writers`` sets the number of write
    tasks, to keep a large cluster from overloading a server that is also serving the feed.
    """

    connect: Callable[[], Any]
    batch_size: int = BATCH_SIZE
    writers: int | None = None

    @classmethod
    def at(
        cls, url: str, batch_size: int = BATCH_SIZE, writers: int | None = None
    ) -> RedisStore:
        """Create a store from a ``redis://`` URL. Only executors need the ``redis`` package."""

        def connect() -> Any:
            import redis

            return redis.Redis.from_url(url)

        return cls(connect, batch_size, writers)

    def upsert(self, records: DataFrame) -> None:
        """Write the records in batches of at most ``batch_size``.

        Writes are idempotent, so task retries need no cleanup.
        """
        self.send(records).select().write.format("noop").mode("append").save()

    def send(self, records: DataFrame) -> DataFrame:
        """Return a lazy DataFrame of acknowledged records. Evaluating it triggers the writes."""
        connect = self.connect
        batch_size = self.batch_size

        def write_partition(
            arrow_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            batches = (
                arrow_batch[start : start + batch_size]
                for arrow_batch in arrow_batches
                for start in range(0, len(arrow_batch), batch_size)
            )
            with closing(connect()) as client:
                for batch in batches:
                    pipeline = client.pipeline(transaction=False)
                    for key, fields in zip(*batch.to_pydict().values()):
                        if updates := {
                            name: value for name, value in fields if value is not None
                        }:
                            pipeline.hset(key, mapping=updates)
                        if deletes := [name for name, value in fields if value is None]:
                            pipeline.hdel(key, *deletes)
                    pipeline.execute()
                    yield batch

        non_empty = records.select("store_key", "fields").filter(size("fields") > 0)
        if self.writers:
            non_empty = non_empty.repartition(self.writers, "store_key")
        return non_empty.mapInArrow(write_partition, non_empty.schema)
