"""Column expressions for estimating and evaluating watch probabilities from counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, least, lit, try_divide, when

from viewmill.settings import SMOOTHING

PROBABILITY_BINS = 10


def smoothed_mean(
    positives: Column,
    views: Column,
    prior: Column,
    prior_weight: Column | float = SMOOTHING,
) -> Column:
    """Return a group's mean label, shrunk toward ``prior`` by a pseudo-count of ``prior_weight``.

    This is the m-estimate (Micci-Barreca, 2001). Groups with no views fall back to the prior.
    """
    estimate = try_divide(positives + prior * prior_weight, views + prior_weight)
    return when(views > 0, estimate).otherwise(prior)


def mean_label(positives: str = "positives", views: str = "views") -> Column:
    """Aggregate positive and view counts to the overall mean label; null if there are no views."""
    return try_divide(F.sum(positives), F.sum(views))


def probability_bin(probability: Column) -> Column:
    """Assign a probability to one of ten equal-width bins, indexed 0 to 9."""
    return least(floor(probability * PROBABILITY_BINS), lit(PROBABILITY_BINS - 1))


def squared_error(positives: Column, views: Column, prediction: Column) -> Column:
    """Return the sum of squared errors of a constant prediction over a group's views."""
    return positives * (1 - prediction) ** 2 + (views - positives) * prediction**2
