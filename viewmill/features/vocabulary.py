"""Dense integer codes for users, assets and categories: a collision-free alternative to hashing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, desc, lit, when

from viewmill.operators.ordering import add_running_totals
from viewmill.operators.totals import ENTITY_KEY, unpivot_entities
from viewmill.operators.views import ALL_ENTITIES
from viewmill.scratch import materialize, scratch_scope
from viewmill.sinks.versioned import VersionedTable


class Vocabulary:
    """A persisted id-to-code mapping per entity. Codes start at 1; 0 is reserved for unseen ids.

    Assigned codes never change, so a model's embedding table stays valid as ids are added and needs
    only one row per id.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = VersionedTable(
            spark, path, "entity string, entity_id string, code bigint"
        )

    def read(self) -> DataFrame:
        """Return every id in the vocabulary with its ``code``."""
        return self._table.read()

    def extend(self, views: DataFrame) -> None:
        """Assign the next available codes to new ids, ordered by descending view count, then id."""
        existing = self.read()
        max_codes = dict(existing.groupBy("entity").max("code").collect())
        code_offset = coalesce(
            *(
                when(col("entity") == name, max_codes.get(name, 0))
                for name in ALL_ENTITIES
            )
        )
        with scratch_scope(self._table.spark):
            counts = unpivot_entities(views, ALL_ENTITIES).groupBy(*ENTITY_KEY).count()
            new_ids = materialize(counts.join(existing, ENTITY_KEY, "left_anti"))
            order_by = [desc("count"), "entity_id"]
            ranked = add_running_totals(
                new_ids.withColumn("ids", lit(1)), ["entity"], order_by, "ids"
            )
            code = (code_offset + col("running_ids")).alias("code")
            self._table.add(
                ranked.select(*ENTITY_KEY, code), self._table.next_version()
            )
