"""Evaluate features fitted on historical views against a time-based holdout set.

A feature has the same value for all views of an ID. Most metrics therefore use one row per ID,
containing both its history and holdout totals, and avoid a join back to the views.
"""

import math
from collections.abc import Sequence
from datetime import datetime
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    explode,
    get,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    log2,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from viewmill.features.model_inputs import COUNTS, FEATURE_KEYS, FEATURES, PROBABILITIES
from viewmill.functions.smoothing import mean_label, probability_bin, squared_error
from viewmill.operators.joins import LookupTable, lookup
from viewmill.operators.ordering import add_running_totals, top_per_group
from viewmill.operators.totals import (
    ENTITY_KEY,
    group_totals,
    unpivot_entities,
    sum_columns,
    watch_probability,
    with_prior,
)
from viewmill.operators.views import ALL_ENTITIES, ENTITY_COLUMNS, split_views
from viewmill.scratch import materialize
from viewmill.settings import FEED_LENGTH

SMOOTHING_STRENGTHS = (0, 1, 5, 10, 20, 50, 100, 200)


def split_totals(events: DataFrame, cutoff: datetime) -> DataFrame:
    """Aggregate history and holdout totals for each user, asset and category with holdout views.

    Views at or after the cutoff are held out. ``prior`` is the mean label of the historical views,
    or null if there are none.
    """
    views = unpivot_entities(
        split_views(events, cutoff, *FEATURE_KEYS, "target"), ALL_ENTITIES
    )
    is_history = col("is_history")
    is_positive = col("target") == 1
    totals = views.groupBy(*ENTITY_KEY).agg(
        count_if(is_history).alias("views"),
        count_if(is_history & is_positive).alias("positives"),
        count_if(~is_history).alias("later_views"),
        count_if(~is_history & is_positive).alias("later_positives"),
    )
    return with_prior(totals).filter(col("later_views") > 0)


def smoothing_errors(
    totals: DataFrame, strengths: Sequence[int] = SMOOTHING_STRENGTHS
) -> DataFrame:
    """Compute holdout mean squared error per smoothing strength from `split_totals` output."""
    prediction = watch_probability(col("strength"))
    error = squared_error(col("later_positives"), col("later_views"), prediction)
    return (
        totals.dropna(subset="prior")
        .withColumn("strength", explode(lit(list(strengths)).cast("array<bigint>")))
        .groupBy("entity", "strength")
        .agg(
            F.sum("later_views").alias("holdout_views"),
            (F.sum(error) / F.sum("later_views")).alias("squared_error"),
        )
    )


def calibration(totals: DataFrame) -> DataFrame:
    """Compare predicted and observed completion rates in `split_totals` output per 0.1-wide bin."""
    probability = watch_probability()
    weight = col("later_views")
    return (
        totals.dropna(subset="prior")
        .groupBy("entity", probability_bin(probability).alias("prob_bin"))
        .agg(
            F.sum(weight).alias("views"),
            (F.sum(probability * weight) / F.sum(weight)).alias("mean_prob"),
            mean_label("later_positives", "later_views").alias("mean_target"),
        )
    )


def single_feature_auc(totals: DataFrame) -> DataFrame:
    """Compute the exact ROC AUC of each individual feature from `split_totals` output.

    Positives outrank negatives with a lower feature value and tie with those at the same value,
    so a cumulative count replaces pairwise comparison.
    """
    entity_by_column = {column: entity for entity, column in ENTITY_COLUMNS.items()}
    feature_structs = [
        struct(
            lit(feature).alias("feature"),
            lit(entity_by_column[key]).alias("describes"),
            (col("views") if feature in COUNTS else watch_probability()).alias("value"),
        )
        for feature, key in (PROBABILITIES | COUNTS).items()
    ]
    histogram = (
        totals.select("*", inline(array(*feature_structs)))
        .filter(col("describes") == col("entity"))
        .groupBy("feature", "value", isnotnull("prior").alias("has_history"))
        .agg(
            F.sum("later_positives").alias("positives"),
            F.sum(col("later_views") - col("later_positives")).alias("negatives"),
        )
    )
    outranked_negatives = col("running_negatives") - col("negatives") / 2
    concordant_pairs = when(col("has_history"), col("positives") * outranked_negatives)

    def summarize_feature(feature: str) -> Column:
        def sum_for_feature(column: Column) -> Column:
            return F.sum(when(col("feature") == feature, column))

        positives = sum_for_feature(col("positives"))
        negatives = sum_for_feature(col("negatives"))
        return struct(
            lit(feature).alias("feature"),
            zeroifnull(positives).alias("positives"),
            zeroifnull(negatives).alias("negatives"),
            try_divide(
                sum_for_feature(concordant_pairs), positives.cast("double") * negatives
            ).alias("auc"),
        )

    ranked = add_running_totals(histogram, ["feature"], ["value"], "negatives")
    return ranked.agg(array(*map(summarize_feature, FEATURES)).alias("rows")).select(
        inline("rows")
    )


def user_ndcg(events: DataFrame, cutoff: datetime, k: int = FEED_LENGTH) -> DataFrame:
    """Compute NDCG@k per user, ranking their holdout assets by historical watch probability."""
    views = split_views(events, cutoff, "user_id", "asset_id", "target")
    holdout_user_id = when(~col("is_history"), col("user_id")).alias("user_id")
    totals = materialize(group_totals(views, holdout_user_id, "asset_id"))

    history = totals.filter(isnull("user_id"))
    history_lookup = LookupTable.measure(
        history.select("asset_id", "views", "positives"), "asset_id"
    )
    relevance = totals.dropna(subset="user_id").select(
        "user_id",
        "asset_id",
        (col("positives") > 0).cast("long").alias("relevant_assets"),
    )
    scored = (
        lookup(relevance, history_lookup)
        .withColumn("prior", history.agg(mean_label()).scalar())
        .withColumn("prob", watch_probability())
    )
    user_dcg = (
        top_per_group(scored, ["user_id"], [desc("prob"), "asset_id"], k)
        .groupBy("user_id")
        .agg(F.sum(col("relevant_assets") / log2(col("place") + 1)).alias("gain"))
    )
    ideal_dcg_values = list(
        accumulate(1 / math.log2(rank + 1) for rank in range(1, k + 1))
    )
    ideal_dcg = get(
        lit(ideal_dcg_values), least("relevant_assets", lit(k)).cast("int") - 1
    )
    return (
        relevance.groupBy("user_id")
        .agg(count("*").alias("assets"), *sum_columns("relevant_assets"))
        .filter(col("relevant_assets") > 0)
        .join(user_dcg, "user_id")
        .select(
            "user_id",
            "assets",
            "relevant_assets",
            (col("gain") / ideal_dcg).alias("ndcg"),
        )
    )
