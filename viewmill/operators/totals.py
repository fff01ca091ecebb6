"""View counts, label sums and watch probabilities per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct

from viewmill.functions.smoothing import mean_label, smoothed_mean
from viewmill.operators.hashing import with_hashes
from viewmill.operators.joins import LookupTable, lookup
from viewmill.operators.views import ENTITY_COLUMNS
from viewmill.scratch import materialize
from viewmill.settings import SMOOTHING

ENTITY_KEY = ["entity", "entity_id"]


def sum_columns(*names: str) -> list[Column]:
    """Return a sum expression for each column, aliased to its original name."""
    return [F.sum(name).alias(name) for name in names]


def group_totals(views: DataFrame, *keys: Column | str) -> DataFrame:
    """Count ``views`` and ``positives`` per key."""
    return views.groupBy(*keys).agg(
        count("*").alias("views"), F.sum("target").alias("positives")
    )


def unpivot_entities(rows: DataFrame, entities: Sequence[str]) -> DataFrame:
    """Unpivot each row into one row per entity, so that a single aggregation covers all entities.

    The ID columns are replaced by ``entity`` and ``entity_id``.
    """
    entity_structs = [
        struct(
            lit(entity).alias("entity"), col(ENTITY_COLUMNS[entity]).alias("entity_id")
        )
        for entity in entities
    ]
    unpivoted = rows.select("*", inline(array(*entity_structs)))
    return unpivoted.drop(*(ENTITY_COLUMNS[entity] for entity in entities))


def entity_totals(
    views: DataFrame, entities: Sequence[str], scope: Sequence[str] = ()
) -> DataFrame:
    """Compute `group_totals` by the ``scope`` columns, entity and entity ID."""
    return group_totals(unpivot_entities(views, entities), *scope, *ENTITY_KEY)


def pool_by_hash(
    totals: DataFrame, id_column: str, scope: Sequence[str] = ()
) -> DataFrame:
    """Replace each ID's totals with the sum over IDs sharing its hash, as in the training table.

    Adds ``hash_value`` and ``sharing_values``, the number of IDs with that hash.
    """
    hash_window = Window.partitionBy(*scope, "hash_value")
    return with_hashes(totals, {"hash_value": id_column}).withColumns(
        {
            "views": F.sum("views").over(hash_window),
            "positives": F.sum("positives").over(hash_window),
            "sharing_values": count("*").over(hash_window),
        }
    )


def with_prior(totals: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Add ``prior``, the mean label of all views in the row's scope.

    Every view must be counted the same number of times in ``totals``. The totals are materialized
    first, so that computing the prior does not rescan the events.
    """
    materialized = materialize(totals)
    priors = materialized.groupBy(*scope).agg(mean_label().alias("prior"))
    if scope:
        return lookup(materialized, LookupTable.measure(priors, *scope))
    return materialized.withColumn("prior", priors.scalar())


def watch_probability(smoothing: Column | float = SMOOTHING) -> Column:
    """Compute the smoothed watch probability from ``positives``, ``views`` and ``prior``."""
    return smoothed_mean(col("positives"), col("views"), col("prior"), smoothing)
