"""Empirical Bayes estimation of the smoothing strength.

Smoothing with strength ``m`` is the posterior mean under a beta prior of weight ``m``, so the best
``m`` maximises the beta-binomial likelihood of the groups. That likelihood depends only on the
histograms of view, positive and negative counts per group, and ``N`` views produce at most
``sqrt(2N)`` distinct counts. A fine grid search over those histograms then finds the global
maximum in one pass.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    lit,
    log,
    log1p,
    max_by,
    sequence,
    struct,
    when,
    zeroifnull,
)

from viewmill.operators.totals import entity_totals, with_prior
from viewmill.operators.views import ALL_ENTITIES, CATEGORY_COLUMN, select_views
from viewmill.session import create_local_dataframe

WEAKEST, STRONGEST = 0.1, 1000.0

# Adjacent grid points differ by 0.5%.
GRID_STEPS = math.ceil(math.log(STRONGEST / WEAKEST) / math.log(1.005))

# Stirling's series is accurate to about 1e-9 for arguments at least this large.
_SHIFT = 7


def fit_strengths(events: DataFrame) -> DataFrame:
    """Return each entity's group count and maximum-likelihood strength (null if unidentifiable)."""
    spark = events.sparkSession
    views = select_views(events, "user_id", "asset_id", CATEGORY_COLUMN, "target")
    totals = with_prior(entity_totals(views, ALL_ENTITIES))
    group_stats = totals.groupBy("entity").agg(
        F.count("*").alias("group_count"), (F.max("views") > 1).alias("has_repeats")
    )
    entities = create_local_dataframe(
        spark, [(entity,) for entity in ALL_ENTITIES], "entity string"
    )
    return (
        entities.join(group_stats, "entity", "left")
        .join(_grid_search_strength(totals), "entity", "left")
        .select(
            "entity",
            zeroifnull("group_count").alias("group_count"),
            when(col("has_repeats"), col("strength")).alias("strength"),
        )
    )


def log_gamma_offset(count: Column, offset: Column) -> Column:
    """Compute ``lgamma(count + offset)``, omitting terms that depend only on ``count``.

    Omitting those terms avoids precision loss when counts are in the billions.
    """
    base = count + _SHIFT
    x = base + offset
    series = (1 / 12 - (1 / 360 - 1 / (1260 * x * x)) / (x * x)) / x
    shift_product = math.prod(count + offset + step for step in range(_SHIFT))
    stirling = (base - 0.5) * log1p(offset / base) + offset * (log(x) - 1) + series
    return stirling - log(shift_product)


def _grid_search_strength(totals: DataFrame) -> DataFrame:
    views = col("views")
    positives = col("positives")
    prior = col("prior")
    likelihood_terms = [
        struct(count.alias("count"), share.alias("share"), lit(sign).alias("sign"))
        for count, share, sign in (
            (positives, prior, 1),
            (views - positives, 1 - prior, 1),
            (views, lit(1.0), -1),
        )
    ]
    histograms = (
        totals.filter((prior > 0) & (prior < 1))
        .select("entity", inline(array(*likelihood_terms)))
        .filter(col("count") > 0)
        .groupBy("entity", "count", "share")
        .agg(F.sum("sign").alias("groups"))
    )
    strength = WEAKEST * F.pow(lit(STRONGEST / WEAKEST), col("step") / GRID_STEPS)
    offset = col("offset")
    log_rising_factorial = log_gamma_offset(col("count"), offset) - log_gamma_offset(
        lit(0), offset
    )
    # Repartition before the explode: the histograms are tiny, but evaluating the grid is expensive.
    return (
        histograms.repartition(
            totals.sparkSession.sparkContext.defaultParallelism, "count"
        )
        .withColumn("step", explode(sequence(lit(0), lit(GRID_STEPS))))
        .withColumn("offset", strength * col("share"))
        .groupBy("entity", "step")
        .agg(F.sum(col("groups") * log_rising_factorial).alias("likelihood"))
        .groupBy("entity")
        .agg(max_by(strength, struct("likelihood", "step")).alias("strength"))
    )
