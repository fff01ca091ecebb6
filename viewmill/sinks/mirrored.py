"""Publish only changed fields to reduce write load on the store that serves the feed."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    map_from_entries,
    struct,
    transform_values,
)

from viewmill.functions.records import usable_probability
from viewmill.scratch import materialize, scratch_scope
from viewmill.settings import CHANGE_TOLERANCE
from viewmill.sinks.online import OnlineStore, ParquetStore, explode_record_fields

# Marks an unconfirmed write in the mirror: the store may hold either the old or the new value.
_PENDING_WRITE_MARKER = "<being written>"


@dataclass(frozen=True)
class MirroredStore:
    """An online store with a Parquet mirror of its published values, used for change detection.

    Each refresh shifts the prior slightly, which changes every probability. Probabilities within
    ``tolerance`` of the last published value are skipped. Comparing against that value rather than
    the previous refresh catches cumulative drift, so the store always stays within ``tolerance``.
    """

    store: OnlineStore
    mirror: ParquetStore
    tolerance: float = CHANGE_TOLERANCE

    def upsert(self, records: DataFrame) -> None:
        """Upsert the changed fields. Fields from an interrupted upsert are always resent."""
        spark = records.sparkSession
        with scratch_scope(spark):
            changed = materialize(
                changed_fields(records, self.mirror.dump(spark), self.tolerance)
            )
            pending = transform_values(
                "fields", lambda name, value: lit(_PENDING_WRITE_MARKER)
            )
            self.mirror.upsert(changed.withColumn("fields", pending))
            self.store.upsert(changed)
            self.mirror.upsert(changed)


def changed_fields(records: DataFrame, dump: DataFrame, tolerance: float) -> DataFrame:
    """Filter records to the fields that are new or changed relative to a store dump."""
    new_value = col("field_value")
    stored_value = col("held_value")
    abs_diff = F.abs(usable_probability(new_value) - usable_probability(stored_value))
    within_tolerance = col("field_name").startswith("prob_") & (abs_diff <= tolerance)
    is_unchanged = coalesce(
        new_value.eqNullSafe(stored_value) | within_tolerance, lit(False)
    )
    # Each collected list is bounded by the number of fields in its input record.
    fields = map_from_entries(collect_list(struct("field_name", "field_value")))
    stored_fields = dump.withColumnRenamed("field_value", "held_value")
    return (
        explode_record_fields(records)
        .join(stored_fields, ["store_key", "field_name"], "left")
        .filter(~is_unchanged)
        .groupBy("store_key")
        .agg(fields.alias("fields"))
    )
