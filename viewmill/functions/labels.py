"""Column expressions for video completion rates and binary completion labels."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, nanvl, try_divide, when

from viewmill.settings import COMPLETION_THRESHOLD


def completion_rate(
    watch_time: str = "watch_time", duration: str = "video_duration"
) -> Column:
    """Return watch time / duration, uncapped. Zero duration gives infinity or NaN, not an error."""
    numerator = col(watch_time).cast("double")
    denominator = col(duration).cast("double")
    signed_infinity = F.pow(denominator, -1)
    return when(denominator == 0, numerator * signed_infinity).otherwise(
        try_divide(numerator, denominator)
    )


def completion_label(rate: Column, threshold: float = COMPLETION_THRESHOLD) -> Column:
    """Return 1 if ``rate`` is at least ``threshold``, otherwise 0.

    Spark orders NaN above every number, so it is handled explicitly. Both NaN and null return 0.
    """
    return when(nanvl(rate, lit(-math.inf)) >= threshold, 1).otherwise(0).cast("long")


def is_finite(value: Column) -> Column:
    """Return whether ``value`` is finite: false for null, NaN and positive or negative infinity."""
    return coalesce(F.abs(value) < math.inf, lit(False))
