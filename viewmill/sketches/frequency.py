"""Heavy hitters and view counts from sketches whose size is independent of id cardinality."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    lit,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from viewmill.operators.joins import LookupTable, lookup
from viewmill.operators.totals import ENTITY_KEY, unpivot_entities
from viewmill.operators.views import (
    ENTITY_COLUMNS,
    PUBLISHED_ENTITIES,
    select_views,
    view_column,
)
from viewmill.scratch import materialize
from viewmill.sinks.parquet import replace_table

HEAVY_HITTER_MIN_SHARE = 0.005


def find_heavy_hitters(
    events: DataFrame, share: float = HEAVY_HITTER_MIN_SHARE
) -> DataFrame:
    """Find the users and assets with at least ``share`` of the raw rows, including duplicates.

    The first pass builds a frequent-items summary per task, which yields at most ``2 / share``
    candidates per entity with no false negatives. The second pass counts only those candidates.
    Neither pass shuffles the long tail of ids.
    """
    id_columns = [ENTITY_COLUMNS[entity] for entity in PUBLISHED_ENTITIES]
    ids = events.select(*map(view_column, id_columns))
    frequent_items = ids.freqItems(id_columns, support=share / 2).toDF(*id_columns)
    candidates = unpivot_entities(frequent_items, PUBLISHED_ENTITIES).select(
        "entity", explode("entity_id").alias("entity_id"), lit(True).alias("is_suspect")
    )
    counts = materialize(
        unpivot_entities(ids, PUBLISHED_ENTITIES)
        .join(broadcast(candidates), ENTITY_KEY, "left")
        .groupBy("entity", when(col("is_suspect"), col("entity_id")).alias("entity_id"))
        .count()
    )
    total_rows = counts.agg(F.sum("count") / len(PUBLISHED_ENTITIES)).scalar()
    heavy_hitters = counts.dropna(subset="entity_id").filter(
        col("count") / total_rows >= share
    )
    return heavy_hitters.withColumnRenamed("count", "estimated_rows")


@dataclass(frozen=True)
class CountMinSketch:
    """The dimensions of a count-min sketch (Cormode and Muthukrishnan, 2005) stored as a table.

    The sketch never underestimates. It overestimates by more than ``e / width`` of all views with
    probability at most ``exp(-depth)``. Each entity has ``depth * width`` counters, and only the
    non-zero ones are stored.
    """

    width: int
    depth: int

    @classmethod
    def with_error(
        cls, share: float = 1e-5, failure_probability: float = 0.007
    ) -> CountMinSketch:
        """Return the smallest sketch that meets an error bound.

        The error exceeds ``share`` of all views with probability at most ``failure_probability``.
        """
        return cls(math.ceil(math.e / share), math.ceil(-math.log(failure_probability)))

    def save(self, counts: DataFrame, path: str) -> None:
        """Write a sketch of (``entity``, ``entity_id``, ``count``) rows, partitioned by entity."""
        total = F.sum("count").alias("counter")
        counters = self._cells(counts).groupBy("entity", "cell").agg(total)
        replace_table(counters, self._folder(path), partition_by=["entity"])

    def load(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the counters that `save` wrote for these dimensions."""
        schema = "cell bigint, counter bigint, entity string"
        return spark.read.schema(schema).parquet(self._folder(path))

    def estimate(self, ids: DataFrame, counters: DataFrame) -> DataFrame:
        """Compute ``estimated_vv`` for each distinct id as the minimum of its counters."""
        counter_lookup = LookupTable.measure(counters, "entity", "cell")
        return (
            lookup(self._cells(ids.select(*ENTITY_KEY)), counter_lookup)
            .groupBy(*ENTITY_KEY)
            .agg(F.min(zeroifnull("counter")).alias("estimated_vv"))
        )

    def _cells(self, ids: DataFrame) -> DataFrame:
        cells = [
            row_index * self.width
            + pmod(xxhash64(lit(row_index), "entity_id"), lit(self.width))
            for row_index in range(self.depth)
        ]
        return ids.withColumn("cell", explode(array(*cells)))

    def _folder(self, path: str) -> str:
        """Encode the dimensions in the path, so a mismatched sketch cannot read the counters."""
        return f"{path}/count_min_{self.depth}x{self.width}"


def estimate_view_counts(
    events: DataFrame, sketch_path: str, sketch: CountMinSketch
) -> DataFrame:
    """Save a sketch of user and asset view counts, then estimate each id's count from it."""
    views = unpivot_entities(
        select_views(events, "user_id", "asset_id"), PUBLISHED_ENTITIES
    )
    counts = materialize(views.groupBy(*ENTITY_KEY).count())
    sketch.save(counts, sketch_path)
    return sketch.estimate(counts, sketch.load(events.sparkSession, sketch_path))
