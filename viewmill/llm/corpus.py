"""Utilities for preparing a document table and for materializing and joining derived results."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    length,
    lit,
    make_valid_utf8,
    max_by,
    pmod,
    struct,
    xxhash64,
)

from viewmill.operators.columns import named
from viewmill.scratch import materialize, materialize_partitioned
from viewmill.session import session_setting, get_shuffle_partitions

_SHUFFLE_CLEANUP_CONF = (
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
    "true",
)
# Keep Arrow batches small: sending one to Python holds several copies outside the executor heap.
_ARROW_BATCH_SIZE_CONF = "spark.sql.execution.arrow.maxBytesPerBatch", "3m"


@dataclass(frozen=True)
class Corpus:
    """The output of `select_texts`, with its document count and total text size in bytes."""

    texts: DataFrame
    documents: int
    size: int

    @classmethod
    def of(cls, docs: DataFrame, **carried: Column) -> Self:
        """Build a corpus from a document table and compute its size statistics."""
        texts = select_texts(docs, **carried)
        num_docs, total_bytes = texts.agg(count("*"), F.sum(length("text"))).first()
        return cls(texts, num_docs, total_bytes or 0)


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id`` and keep the row with the greatest text for each ID.

    Only the IDs are shuffled unless duplicates are found.
    """
    valid_docs = docs.filter(col("doc_id").isNotNull())
    num_rows, num_ids = valid_docs.agg(count("*"), count_distinct("doc_id")).first()
    if num_rows == num_ids:
        return valid_docs
    row = struct(*map(named, docs.columns))
    max_row = max_by(row, struct("text", row.cast("string")))
    return valid_docs.groupBy("doc_id").agg(max_row.alias("row")).select("row.*")


def select_texts(docs: DataFrame, repair: bool = False, **carried: Column) -> DataFrame:
    """Deduplicate by ID and select ``doc_id``, binary ``text`` and the extra ``carried`` columns.

    If ``repair`` is set, invalid UTF-8 bytes become the Unicode replacement character.
    """
    return deduplicate_by_id(docs).select(
        col("doc_id").cast("long").alias("doc_id"),
        text_bytes(col("text"), repair).alias("text"),
        *(column.alias(name) for name, column in carried.items()),
    )


def text_bytes(text: Column, repair: bool = False) -> Column:
    """Convert a text column to UTF-8 bytes, treating null as empty."""
    text = coalesce(text.cast("string"), lit(""))
    return (make_valid_utf8(text) if repair else text).cast("binary")


def store(df: DataFrame, **options: str) -> DataFrame:
    """Materialize an intermediate result to shared storage and clean up its shuffle files.

    This limits recomputation after an executor loss to the current step, and shuffle disk usage
    to one step's files.
    """
    spark = df.sparkSession
    with session_setting(spark, *_SHUFFLE_CLEANUP_CONF), session_setting(
        spark, *_ARROW_BATCH_SIZE_CONF
    ):
        return materialize(df, options=options)


def store_partitioned(df: DataFrame) -> DataFrame:
    """Like `store`, but for a join result that will be joined on the same key again."""
    with session_setting(df.sparkSession, *_SHUFFLE_CLEANUP_CONF):
        return materialize_partitioned(df)


def spread_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Run a salted join of potentially skewed rows to a lookup table unique on ``join_key``.

    The salt is derived from the ``salt_by`` column. Each lookup row is replicated only for the
    salts that occur with its key. ``skewed_df`` is scanned twice.
    """
    salt = pmod(xxhash64(salt_by), lit(get_shuffle_partitions(skewed_df.sparkSession)))
    salted_df = skewed_df.withColumn("salt", salt)
    salted_lookup_df = (
        salted_df.select(join_key, "salt").distinct().join(lookup_df, join_key)
    )
    return salted_df.join(salted_lookup_df, [join_key, "salt"], how).drop("salt")
