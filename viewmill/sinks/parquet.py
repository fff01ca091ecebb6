"""Write named Parquet tables that can be safely overwritten on rerun."""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from viewmill import files

# Both start with an underscore, so Spark's readers skip them.
PREVIOUS_FOLDER = "_previous"
STAGING_PREFIX = "_staging-"


def write_table(
    df: DataFrame,
    folder: str,
    name: str,
    partition_by: Sequence[str] = (),
    **options: str,
) -> DataFrame:
    """Write ``df`` to ``folder/name`` and return a DataFrame that reads the written table.

    An existing table stays readable until its replacement is fully written, so a failed rerun loses
    no data. Other tables in the folder are unaffected. ``options`` are passed to the Parquet writer.
    """
    spark = df.sparkSession
    destination = table_path(folder, name)
    writer = df.write.options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if files.exists(spark, destination):
        staging_path = new_staging_path(folder)
        writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        ).parquet(staging_path)
        commit_staged_table(spark, staging_path, folder, name)
    else:
        writer.parquet(destination)
        if not files.is_complete(spark, destination):
            # Some clusters disable Spark's own success marker.
            files.write_success_marker(spark, destination)
    return spark.read.schema(df.schema).parquet(files.literal_path(destination))


def replace_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), **options: str
) -> DataFrame:
    """Write a table like `write_table`, given its full path."""
    folder, separator, name = path.rstrip("/").rpartition("/")
    return write_table(df, folder if separator else ".", name, partition_by, **options)


def commit_staged_table(
    spark: SparkSession, staging_path: str, folder: str, name: str
) -> None:
    """Move the staged files to ``folder/name``, then write the success marker.

    The previous table is kept under ``_previous`` so that a bad run can be rolled back.
    """
    destination = table_path(folder, name)
    if files.exists(spark, destination):
        files.move(
            spark, destination, f"{folder}/{PREVIOUS_FOLDER}/{name}-{uuid4().hex}"
        )
    files.move(spark, staging_path, destination)
    files.write_success_marker(spark, destination)


def new_staging_path(folder: str) -> str:
    """Return a unique staging path in ``folder`` that Spark's readers skip."""
    return f"{folder}/{STAGING_PREFIX}{uuid4().hex}"


def table_path(folder: str, name: str) -> str:
    """Return ``folder/name``, validating the name to prevent path traversal."""
    if "/" in name or not name.strip("."):
        raise ValueError(f"not a table name: {name!r}")
    return f"{folder}/{name}"
