"""Reports comparing archived snapshots by size, rows and features."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    col,
    count,
    count_distinct,
    explode,
    isnull,
    lit,
    log,
    sequence,
    struct,
    when,
    zip_with,
)

from viewmill.features.entities import published_values
from viewmill.functions.smoothing import PROBABILITY_BINS, probability_bin
from viewmill.operators.copies import (
    FINGERPRINT_COLUMNS,
    split_duplicate_candidates,
    with_fingerprint,
)
from viewmill.operators.ordering import first_per_key
from viewmill.operators.totals import (
    ENTITY_KEY,
    entity_totals,
    group_totals,
    watch_probability,
    with_prior,
)
from viewmill.operators.views import (
    ALL_ENTITIES,
    CATEGORY_COLUMN,
    select_views,
    view_column,
)
from viewmill.plans.health import HealthLimits
from viewmill.scratch import materialize
from viewmill.settings import CHANGE_TOLERANCE
from viewmill.sources.archive import (
    select_ranked_snapshot_rows,
    select_latest_snapshot_rows,
    with_snapshot_paths,
    with_recency_rank,
)
from viewmill.sources.snapshots import snapshot_tag
from viewmill.sources.tables import EVENT_COLUMNS

# The baseline is the largest of this many preceding snapshots, as some of them may be broken too.
BASELINE_SNAPSHOTS = 3

_NEW, _OLD = 1, 2

# Pseudocount added to every bin to avoid log(0) for empty bins.
_PSEUDO_VIEWS = 0.5


def build_snapshot_catalog(listing: DataFrame, rows: DataFrame) -> DataFrame:
    """List every snapshot with its tag, recency rank and row counts. A refresh reads recency 1."""
    row_counts = (
        with_fingerprint(rows)
        .groupBy("snapshot_path")
        .agg(
            count("*").alias("row_count"),
            count_distinct(*FINGERPRINT_COLUMNS).alias("distinct_rows"),
        )
    )
    tag = snapshot_tag("snapshot_path").alias("snapshot_tag")
    tagged = with_recency_rank(listing.select("snapshot_path", "modified_at", tag))
    return tagged.join(row_counts, "snapshot_path", "left").fillna(
        0, ["row_count", "distinct_rows"]
    )


def check_snapshot_health(
    listing: DataFrame, rows: DataFrame, limits: HealthLimits
) -> DataFrame:
    """Return each listed snapshot's view count and prior, their baselines, and a ``verdict``."""
    ranked = with_recency_rank(listing)
    views = select_views(select_ranked_snapshot_rows(ranked, rows), "recency", "target")
    prior = (col("positives") / col("views")).alias("prior")
    snapshot_stats = materialize(
        group_totals(views, "recency").select("recency", "views", prior)
    )

    newer_ranks = explode(
        sequence(col("recency") - BASELINE_SNAPSHOTS, col("recency") - 1)
    )
    baseline = struct(
        col("views").alias("usual_views"), col("prior").alias("usual_prior")
    )
    baselines = (
        snapshot_stats.withColumn("recency", newer_ranks)
        .groupBy("recency")
        .agg(F.max(baseline).alias("usual"))
        .select("recency", "usual.*")
    )
    verdict = (
        when(col("views") == 0, "empty")
        .when(limits.is_truncated(col("views"), col("usual_views")), "truncated")
        .when(limits.is_shifted(col("prior"), col("usual_prior")), "shifted")
        .otherwise("healthy")
    )
    return (
        ranked.select("recency", "snapshot_path")
        .join(snapshot_stats, "recency", "left")
        .join(baselines, "recency", "left")
        .fillna(0, ["views"])
        .withColumn("verdict", verdict)
    )


def diff_snapshot_rows(listing: DataFrame, rows: DataFrame) -> DataFrame:
    """Find events added or removed between the two latest snapshots, using a single shuffle."""
    change_kind = when(F.max("recency") == _NEW, "added").when(
        F.min("recency") == _OLD, "removed"
    )
    return (
        select_latest_snapshot_rows(listing, rows, 2)
        .groupBy(*EVENT_COLUMNS)
        .agg(change_kind.alias("change_kind"))
        .dropna(subset="change_kind")
        .select("change_kind", *EVENT_COLUMNS)
    )


def diff_snapshot_features(
    listing: DataFrame, rows: DataFrame, tolerance: float = CHANGE_TOLERANCE
) -> DataFrame:
    """Find users and assets added, removed or changed between the two latest snapshots."""
    pivot_columns = [
        F.max(when(col("recency") == recency, col(feature))).alias(
            f"{prefix}_{feature}"
        )
        for feature in ("vv", "prob")
        for prefix, recency in (("old", _OLD), ("new", _NEW))
    ]
    prob_changed = F.abs(col("new_prob") - col("old_prob")) > tolerance
    change_kind = (
        when(isnull("old_vv"), "new")
        .when(isnull("new_vv"), "gone")
        .when((col("new_vv") != col("old_vv")) | prob_changed, "changed")
    )
    return (
        published_values(
            select_latest_snapshot_rows(listing, rows, 2), scope=["recency"]
        )
        .groupBy(*ENTITY_KEY)
        .agg(*pivot_columns)
        .select(
            *ENTITY_KEY,
            change_kind.alias("change_kind"),
            "old_vv",
            "new_vv",
            "old_prob",
            "new_prob",
        )
        .dropna(subset="change_kind")
    )


def compute_probability_drift(listing: DataFrame, rows: DataFrame) -> DataFrame:
    """Compute the population stability index of each snapshot's probabilities against the latest.

    Empty snapshots are skipped, so the reference is the latest non-empty snapshot.
    """
    ranked = with_recency_rank(listing)
    columns = ["recency", "user_id", "asset_id", CATEGORY_COLUMN, "target"]
    # Snapshots read directly from their files may not have event ids.
    dedup_keys = (
        ["event_id"] if "event_id" in rows.columns else ["user_id", "event_time"]
    )
    possible_duplicates, unique_rows = split_duplicate_candidates(
        select_ranked_snapshot_rows(ranked, rows), "recency", *dedup_keys
    )
    views = select_views(possible_duplicates, *columns).unionByName(
        unique_rows.select(*map(view_column, columns))
    )
    totals = with_prior(entity_totals(views, ALL_ENTITIES, ["recency"]), ["recency"])
    shares = array(*map(_bin_share, range(PROBABILITY_BINS)))
    histograms = materialize(
        totals.withColumn("bin", probability_bin(watch_probability()))
        .groupBy("recency", "entity")
        .agg(F.sum("views").alias("views"), shares.alias("shares"))
    )
    latest_histograms = first_per_key(histograms, ["entity"], ["recency"]).select(
        "entity", col("shares").alias("newest_shares")
    )
    terms = zip_with("shares", "newest_shares", lambda a, b: (a - b) * log(a / b))
    psi = aggregate(terms, lit(0.0), lambda total, term: total + term)
    return (
        with_snapshot_paths(histograms, ranked)
        .join(broadcast(latest_histograms), "entity")
        .select("snapshot_path", "entity", "views", psi.alias("psi"))
    )


def _bin_share(number: int) -> Column:
    bin_views = F.sum(when(col("bin") == number, col("views")).otherwise(0))
    return (bin_views + _PSEUDO_VIEWS) / (
        F.sum("views") + _PSEUDO_VIEWS * PROBABILITY_BINS
    )
