"""First row per key, top-N, row numbers and running totals without single-task group sorts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    get,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
)

from viewmill.scratch import materialize, get_scratch_dir
from viewmill.session import get_shuffle_partitions

Order = Sequence[Column | str]

# Window frame for running totals.
CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)

# monotonically_increasing_id() stores the row number within a partition in its lower 33 bits.
_ROW_BITS = 33


def first_per_key(frame: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Return the first row for each key, by ascending ``order`` with nulls last.

    Partial aggregation means each task shuffles only one row per key, regardless of skew.
    """
    sort_key = struct(*(part for column in order for part in (isnull(column), column)))
    payload = struct(*(name for name in frame.columns if name not in keys))
    return (
        frame.groupBy(*keys)
        .agg(min_by(payload, sort_key).alias("_first"))
        .select(*keys, "_first.*")
    )


def top_per_group(
    frame: DataFrame, group: Sequence[str], order: Order, places: int
) -> DataFrame:
    """Return the top ``places`` rows of each group, with their 1-based rank in ``place``.

    Spark optimizes the filter into a window group limit that each task applies before the shuffle.
    """
    rank = row_number().over(Window.partitionBy(*group).orderBy(*order))
    top_rows = frame.withColumn("place", rank).filter(col("place") <= places)
    return top_rows.withColumn("place", col("place").cast("long"))


def add_row_numbers(frame: DataFrame, order: Order, name: str) -> DataFrame:
    """Sort by ``order`` and add consecutive row numbers starting at 0.

    Each range partition numbers its own rows, offset by the row count of the preceding partitions.
    The checkpoint fixes the range boundaries, which would change if the sort were recomputed.
    """
    get_scratch_dir(frame.sparkSession)
    # Break ties by input partition ID so that many equal rows can span several ranges. Set the
    # partition count explicitly, or AQE would coalesce those ranges because they compress so well.
    sorted_rows = (
        frame.withColumn(name, spark_partition_id())
        .repartitionByRange(get_shuffle_partitions(frame.sparkSession), *order, name)
        .sortWithinPartitions(*order)
    )
    indexed = sorted_rows.withColumn(name, monotonically_increasing_id()).checkpoint()
    partition_id = shiftright(name, _ROW_BITS).cast("int")
    partition_sizes = dict(indexed.groupBy(partition_id).count().collect())
    offsets = [0]
    for index in range(max(partition_sizes, default=0)):
        offsets.append(offsets[-1] + partition_sizes.get(index, 0))
    local_row_number = col(name) % 2**_ROW_BITS
    return indexed.withColumn(name, get(lit(offsets), partition_id) + local_row_number)


def add_running_totals(
    frame: DataFrame, group: Sequence[str], order: Order, *metrics: str
) -> DataFrame:
    """Add ``running_<metric>``, the cumulative sum within the group, including the current row.

    ``order`` must be unique within a group, and the group columns must be non-null. Rows are evenly
    range-partitioned; each task sums within one range and adds the totals of the preceding ranges.
    """
    partitioned = materialize(
        frame.repartitionByRange(*group, *order).withColumn(
            "_range", spark_partition_id()
        )
    )
    # The first window processes one row per range; the second processes the rows of a single range.
    offset_window = Window.partitionBy(*group).orderBy("_range")
    local_window = (
        Window.partitionBy(*group, "_range")
        .orderBy(*order)
        .rowsBetween(*CUMULATIVE_FRAME)
    )
    preceding_totals = [
        (F.sum(F.sum(name)).over(offset_window) - F.sum(name)).alias(name)
        for name in metrics
    ]
    offsets = partitioned.groupBy(*group, "_range").agg(
        struct(*preceding_totals).alias("_start")
    )
    totals = {
        f"running_{name}": col(f"_start.{name}") + F.sum(name).over(local_window)
        for name in metrics
    }
    return (
        partitioned.join(offsets, [*group, "_range"])
        .withColumns(totals)
        .drop("_range", "_start")
    )
