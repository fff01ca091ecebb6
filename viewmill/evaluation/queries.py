"""Evaluation queries over the input tables. Views at or after ``cutoff`` form the holdout set."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from viewmill.evaluation import freshness, holdout, in_sample, replay
from viewmill.features.model_inputs import fit_transform_views
from viewmill.settings import HOLDOUT_START
from viewmill.sources.tables import read_events, read_table


def label_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each category's positive label rate across completion thresholds.

    Returns one row per category and threshold from 50% to 100%. A steep drop near 80% means that
    the category's labels are sensitive to the exact threshold.
    """
    return in_sample.completion_rates_by_threshold(read_events(spark, data_dir))


def label_leakage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure label leakage in the target encodings by group size.

    Returns the mean squared error with and without each row's own label, per entity and number of
    digits in the group size. The gap is accuracy that appears in training but not in serving.
    """
    return in_sample.measure_label_leakage(read_events(spark, data_dir))


def feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the five features and the label.

    Returns one row per pair, over all views. Highly correlated features are largely redundant.
    """
    encoded, _ = fit_transform_views(read_events(spark, data_dir))
    return in_sample.correlations(encoded)


def smoothing_sweep(
    spark: SparkSession, data_dir: str, cutoff: datetime = HOLDOUT_START
) -> DataFrame:
    """Compare each encoding's holdout error across smoothing strengths.

    Returns one row per entity and strength from 0 to 200, with the holdout mean squared error.
    """
    return holdout.smoothing_errors(
        holdout.split_totals(read_events(spark, data_dir), cutoff)
    )


def window_length_sweep(
    spark: SparkSession, data_dir: str, cutoff: datetime = HOLDOUT_START
) -> DataFrame:
    """Compare each encoding's holdout error across lookback windows of one to four months.

    Returns one row per entity and window length, with the mean squared error and the share of
    holdout views whose ID is missing from the window. A shorter window makes every refresh cheaper.
    """
    return freshness.window_length_errors(read_events(spark, data_dir), cutoff)


def refresh_interval_sweep(
    spark: SparkSession, data_dir: str, cutoff: datetime = HOLDOUT_START
) -> DataFrame:
    """Measure the accuracy lost by refreshing features twice a day, daily or weekly.

    Each holdout view is replayed against the preceding refresh for each interval. Returns one row
    per entity and interval, with the mean squared error and the share of views with an unseen ID.
    """
    return freshness.refresh_interval_errors(read_events(spark, data_dir), cutoff)


def feature_calibration(
    spark: SparkSession, data_dir: str, cutoff: datetime = HOLDOUT_START
) -> DataFrame:
    """Evaluate the calibration of watch probabilities on holdout views.

    Returns the mean prediction and observed positive rate per entity and 0.1-wide probability bin.
    Where the two agree, the probability can be served without recalibration.
    """
    return holdout.calibration(
        holdout.split_totals(read_events(spark, data_dir), cutoff)
    )


def feature_auc(
    spark: SparkSession, data_dir: str, cutoff: datetime = HOLDOUT_START
) -> DataFrame:
    """Compute the ROC AUC of each individual feature on holdout views.

    Returns one row per feature with its exact AUC; 0.5 is no better than chance.
    """
    return holdout.single_feature_auc(
        holdout.split_totals(read_events(spark, data_dir), cutoff)
    )


def ranking_quality(
    spark: SparkSession, data_dir: str, cutoff: datetime = HOLDOUT_START
) -> DataFrame:
    """Compute NDCG@10 per user, ranking their holdout videos by asset watch probability.

    Completed videos count as relevant. Users with no completed holdout views are excluded.
    """
    return holdout.user_ndcg(read_events(spark, data_dir), cutoff)


def ranking_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare rankings based on served features with the feed's logged order.

    Returns one row per ranking strategy, with how often its top pick among a request's started
    videos was completed. Features are taken from the last refresh before each request.
    """
    requests = read_table(spark, data_dir, "ranking_requests")
    return replay.top_pick_rates(requests, read_events(spark, data_dir))
