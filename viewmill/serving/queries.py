"""Entry points for the serving jobs, which read from a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from viewmill.scratch import new_scratch_path
from viewmill.serving import candidates, feeds, outcomes, related, store
from viewmill.sources.tables import read_events, read_table


def store_typed_export(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export the online store as a typed table and quarantine invalid values.

    The store holds only strings and is shared with other services. Writes ``typed_records``, with
    one row per user or asset key, and a ``quarantine`` table of values that are not plain numbers.
    """
    dump = read_table(spark, data_dir, "online_store")
    typed, _ = store.export_typed_records(
        dump, folder or new_scratch_path(spark, "store-export")
    )
    return typed


def candidate_feature_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the five served features for each candidate of each ranking request.

    Replays the feed's online store reads, returning one row per candidate list entry. Missing or
    invalid values become null and never cause a row to be dropped.
    """
    requests = read_table(spark, data_dir, "ranking_requests")
    return candidates.lookup_candidate_features(
        requests, read_table(spark, data_dir, "online_store")
    )


def rank_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten candidates per request by served watch probability.

    This ranking needs no model, so it serves as the fallback and as a baseline for other rankers.
    Assets without a valid probability rank last.
    """
    requests = read_table(spark, data_dir, "ranking_requests")
    dump = read_table(spark, data_dir, "online_store")
    return candidates.rank_by_served_probability(requests, dump)


def position_bias_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report start and finish rates by candidate position.

    If top positions have much higher start rates, view counts reflect the previous ranking as much
    as the videos themselves. Returns one row per zero-based position in the deduplicated candidate
    list. Impressions for logged-out viewers cannot be attributed and are counted separately.
    """
    requests = read_table(spark, data_dir, "ranking_requests")
    impressions = outcomes.compute_impression_outcomes(
        requests, read_events(spark, data_dir)
    )
    return outcomes.aggregate_outcomes_by_position(impressions)


def top_assets_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten assets per category by watch probability.

    These lists are the cold-start feed for users with no history.
    """
    return feeds.rank_assets_per_category(read_events(spark, data_dir))


def user_category_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three categories per user by watch probability.

    These are the categories to use when generating the user's candidates.
    """
    return feeds.rank_categories_per_user(read_events(spark, data_dir))


def co_watched_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten co-watched videos per asset, normalized by audience size.

    Two assets are co-watched if the same user finishes both within 30 minutes. The lists provide
    ranking candidates based on what the user has just watched.
    """
    return related.find_related_assets(read_events(spark, data_dir))
