"""Input table schemas and readers. Each is a ``<name>.parquet`` file or folder in a data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from viewmill import files
from viewmill.files import literal_path
from viewmill.functions.times import to_naive_timestamp
from viewmill.operators.columns import Types, bind_columns

_LONG = LongType()
_DOUBLE = DoubleType()
_TEXT = StringType()
_TIME = TimestampNTZType()

EVENT_COLUMNS = {
    "event_id": _LONG,
    "user_id": _TEXT,
    "asset_id": _TEXT,
    "watch_time": _DOUBLE,
    "video_duration": _DOUBLE,
    "primary_categories": _TEXT,
    "secondary_categories": _TEXT,
    "event_time": _TIME,
}

# Warehouse exports store timestamps as strings.
SNAPSHOT_COLUMNS = {**EVENT_COLUMNS, "event_time": _TEXT}

TABLES: dict[str, dict[str, DataType]] = {
    "watch_events": {**EVENT_COLUMNS, "received_at": _TIME, "platform": _TEXT},
    "snapshot_files": {"snapshot_path": _TEXT, "modified_at": _TIME},
    "snapshot_rows": {"snapshot_path": _TEXT, **SNAPSHOT_COLUMNS},
    "online_store": {"store_key": _TEXT, "field_name": _TEXT, "field_value": _TEXT},
    "ranking_requests": {
        "request_id": _LONG,
        "user_id": _TEXT,
        "requested_at": _TIME,
        "candidates": ArrayType(_TEXT),
    },
}

# Declared explicitly so that a stream can start on a folder that has no partitions yet.
_PARTITION_COLUMNS = {
    "watch_events": {"event_date": DateType(), "received_date": DateType()}
}

_REQUIRED_TRAINING_TYPES: dict[str, Types] = {
    "user_id": (StringType, IntegralType),
    "asset_id": (StringType, IntegralType),
    "watch_time": (NumericType,),
    "video_duration": (NumericType,),
    "primary_categories": (StringType,),
    "secondary_categories": (StringType,),
    "event_time": (TimestampNTZType, TimestampType, DateType, StringType),
}


def build_schema(columns: dict[str, DataType]) -> StructType:
    """Build a schema from a mapping of column names to data types."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as stored, without validation or normalization."""
    return spark.read.parquet(literal_path(f"{data_dir}/{name}.parquet"))


def conform_table(df: DataFrame, name: str) -> DataFrame:
    """Lowercase the column names of ``df`` and validate it against the table's declared schema.

    Numeric columns accept any numeric type. Timezone-aware timestamps are converted to naive UTC.
    """
    declared_types = TABLES[name]
    validated_df = bind_columns(
        df, {column: _accepted_types(dtype) for column, dtype in declared_types.items()}
    )
    timestamp_casts = {
        field.name: to_naive_timestamp(col(field.name), field.dataType)
        for field in validated_df.schema
        if field.name in declared_types and isinstance(field.dataType, TimestampType)
    }
    return (
        validated_df.withColumns(timestamp_casts) if timestamp_casts else validated_df
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table and validate it with `conform_table`."""
    return conform_table(read_raw(spark, data_dir, name), name)


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the watch event log."""
    return read_table(spark, data_dir, "watch_events")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_bytes_per_batch: int = 2**40
) -> DataFrame:
    """Read a table as a file stream, using its declared schema.

    The table may be a single file, a folder, or a date-partitioned folder. Partition columns are
    dropped. The size limit splits a large backlog into separately committed micro-batches.
    """
    path = f"{data_dir}/{name}.parquet"
    # The file stream source accepts a single file only through a glob pattern.
    is_file = (
        files.exists(spark, path) and not files.get_file_status(spark, path).is_folder
    )
    source_path = (
        f"{literal_path(data_dir)}/{{{name}}}.parquet"
        if is_file
        else literal_path(path)
    )
    reader = spark.readStream.schema(
        build_schema(TABLES[name] | _PARTITION_COLUMNS.get(name, {}))
    )
    stream_df = reader.option("maxBytesPerTrigger", max_bytes_per_batch).parquet(
        source_path
    )
    return stream_df.select(*TABLES[name])


def conform_events(df: DataFrame) -> DataFrame:
    """Validate watch events for training, lowercasing column names and casting ids to strings.

    Extra columns are preserved because they determine which rows are duplicates.
    """
    events = bind_columns(df, _REQUIRED_TRAINING_TYPES)
    numeric_id_columns = [
        name
        for name in ("user_id", "asset_id")
        if events.schema[name].dataType != _TEXT
    ]
    string_casts = {name: col(name).cast("string") for name in numeric_id_columns}
    return events.withColumns(string_casts) if string_casts else events


def _accepted_types(declared_type: DataType) -> Types:
    if isinstance(declared_type, NumericType):
        return (NumericType,)
    return (
        (TimestampNTZType, TimestampType)
        if declared_type == _TIME
        else (type(declared_type),)
    )
