"""Discover, order and read raw snapshots."""

import logging
import time
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, substring_index
from pyspark.sql.types import LongType

from viewmill import files
from viewmill.functions.times import from_epoch_micros
from viewmill.session import create_local_dataframe
from viewmill.settings import REFRESH_HOURS, SNAPSHOT_PREFIX
from viewmill.sources.tables import SNAPSHOT_COLUMNS, build_schema

log = logging.getLogger(__name__)

_POLL_SECONDS = 1
_PARQUET_MAGIC = b"PAR1"
_TEMPORARY_FOLDER = "_temporary"


class NoSnapshotError(FileNotFoundError):
    """Raised when a snapshot folder contains no completed snapshot."""


class StalledExportError(NoSnapshotError):
    """Raised when the latest export is incomplete and has stopped making progress."""


@dataclass(frozen=True)
class ExportCompletionPolicy:
    """Rules for deciding when a multi-file snapshot is complete.

    Attributes:
        done_after: Idle time after which a folder is considered complete, for writers that do not
            create a ``_SUCCESS`` marker. By default the marker is required.
        stalled_after: Idle time after which an incomplete export is treated as an error.
    """

    done_after: timedelta | None = None
    stalled_after: timedelta = timedelta(hours=REFRESH_HOURS)


@dataclass(frozen=True)
class Snapshot:
    """One export of raw events: a Parquet file, or a folder of part files read as a unit."""

    path: str
    modified_at: datetime
    is_finished: bool = True

    @property
    def tag(self) -> str:
        """The tag under which the snapshot's training table is saved."""
        return parse_snapshot_tag(self.path)


def parse_snapshot_tag(path: str) -> str:
    """Extract the text between `SNAPSHOT_PREFIX` and the next dot in a path's basename."""
    return path.rpartition("/")[2].rpartition(SNAPSHOT_PREFIX)[2].partition(".")[0]


def snapshot_tag(path: Column | str) -> Column:
    """Extract the tag from a path column, matching `parse_snapshot_tag`."""
    basename = substring_index(path, "/", -1)
    return substring_index(substring_index(basename, SNAPSHOT_PREFIX, -1), ".", 1)


def list_snapshots(
    spark: SparkSession,
    folder: str,
    exporter: ExportCompletionPolicy = ExportCompletionPolicy(),
) -> Iterator[Snapshot]:
    """Recursively yield a folder's snapshots, without listing subfolders marked complete.

    A subfolder is a single snapshot if it is marked complete, is named like a snapshot, or contains
    only part files. Non-Parquet files are skipped with a warning. An empty file is a failed export.
    """
    for entry in _filter_visible_entries(files.list_directory(spark, folder)):
        if not entry.is_folder:
            if entry.size == 0 or _has_parquet_header(spark, entry):
                yield Snapshot(
                    entry.path, entry.modified_at, _is_complete_file(spark, entry)
                )
            else:
                log.warning("skipping %s, which is not a Parquet file", entry.path)
        elif files.is_complete(spark, entry.path):
            marker = files.get_file_status(
                spark, f"{entry.path}/{files.SUCCESS_MARKER}"
            )
            yield Snapshot(entry.path, marker.modified_at)
        elif _is_single_export(spark, entry):
            yield _inspect_unmarked_export(spark, entry, exporter)
        else:
            yield from list_snapshots(spark, entry.path, exporter)


def get_latest_snapshot(snapshots: Iterable[Snapshot]) -> Snapshot | None:
    """Return the most recently modified snapshot, breaking ties by ascending path.

    Modification time is used because snapshot names do not sort chronologically.
    """
    return min(
        snapshots,
        key=lambda snapshot: (datetime.max - snapshot.modified_at, snapshot.path),
        default=None,
    )


def wait_for_latest_snapshot(
    spark: SparkSession,
    folder: str,
    patience: timedelta = timedelta(0),
    exporter: ExportCompletionPolicy = ExportCompletionPolicy(),
) -> Snapshot:
    """Return the latest completed snapshot in a folder.

    If a newer export is in progress, poll until it completes. Once it has been idle for
    ``patience``, skip it with a warning.

    Raises:
        StalledExportError: The latest export has stalled, so all other snapshots are stale.
        NoSnapshotError: There is no completed snapshot.
    """
    while True:
        snapshots = list(list_snapshots(spark, folder, exporter))
        latest = get_latest_snapshot(snapshots)
        if (
            latest is None
            or latest.is_finished
            or abs(_elapsed_since(latest.modified_at)) >= patience
        ):
            break
        time.sleep(_POLL_SECONDS)
    if (
        latest
        and not latest.is_finished
        and _elapsed_since(latest.modified_at) >= exporter.stalled_after
    ):
        raise StalledExportError(
            f"{latest.path} is unfinished and has not changed since {latest.modified_at}. Export it"
            f" again, or say when it counts as done if its writer leaves no {files.SUCCESS_MARKER}"
        )
    for incomplete in (snapshot for snapshot in snapshots if not snapshot.is_finished):
        log.warning("skipping %s, which is not finished", incomplete.path)
    latest_completed = get_latest_snapshot(
        snapshot for snapshot in snapshots if snapshot.is_finished
    )
    if latest_completed is None:
        raise NoSnapshotError(f"no snapshot in {folder}")
    return latest_completed


def read_snapshot(spark: SparkSession, snapshot: Snapshot) -> DataFrame:
    """Read a snapshot's rows. An empty file or folder produces an empty DataFrame."""
    if not any(
        entry.is_folder or entry.size
        for entry in files.list_directory(spark, snapshot.path)
    ):
        return create_local_dataframe(spark, [], build_schema(SNAPSHOT_COLUMNS))
    df = spark.read.parquet(files.literal_path(snapshot.path))
    if spark.conf.get("spark.sql.legacy.parquet.nanosAsLong") == "true":
        for field in df.schema:
            if field.name.lower() == "event_time" and isinstance(
                field.dataType, LongType
            ):
                micros = expr(f"{field.name} div 1000")
                df = df.withColumn(field.name, from_epoch_micros(micros))
    return df


def _filter_visible_entries(
    entries: Sequence[files.FileStatus],
) -> list[files.FileStatus]:
    return [entry for entry in entries if not entry.name.startswith(("_", "."))]


def _elapsed_since(timestamp: datetime) -> timedelta:
    return datetime.now(UTC).replace(tzinfo=None) - timestamp


def _has_parquet_header(spark: SparkSession, file: files.FileStatus) -> bool:
    return files.read_bytes(spark, file.path, 0, len(_PARQUET_MAGIC)) == _PARQUET_MAGIC


def _is_complete_file(spark: SparkSession, file: files.FileStatus) -> bool:
    """Return whether a file is empty or has the Parquet footer, which is written last."""
    magic_size = len(_PARQUET_MAGIC)
    if file.size < 2 * magic_size:
        return file.size == 0
    return (
        files.read_bytes(spark, file.path, file.size - magic_size, magic_size)
        == _PARQUET_MAGIC
    )


def _is_single_export(spark: SparkSession, folder: files.FileStatus) -> bool:
    """Return whether a folder without a success marker holds one snapshot rather than several."""
    if SNAPSHOT_PREFIX in folder.name or ".parquet" in folder.name:
        return True
    entries = files.list_directory(spark, folder.path)
    if any(SNAPSHOT_PREFIX in entry.name for entry in entries):
        return False
    subfolders = [entry for entry in entries if entry.is_folder]
    if any(
        entry.name == _TEMPORARY_FOLDER or _is_partition(spark, entry)
        for entry in subfolders
    ):
        return True
    return any(
        _has_parquet_header(spark, e)
        for e in _filter_visible_entries(entries)
        if not e.is_folder
    )


def _is_partition(spark: SparkSession, folder: files.FileStatus) -> bool:
    """Return whether a folder is a ``key=value`` partition rather than a snapshot.

    It counts as a snapshot only if it has both ``.parquet`` in its name and a success marker.
    Neither is sufficient alone: some writers mark every partition, and a partition value may be a
    file name.
    """
    if "=" not in folder.name:
        return False
    return not (".parquet" in folder.name and files.is_complete(spark, folder.path))


def _inspect_unmarked_export(
    spark: SparkSession, folder: files.FileStatus, exporter: ExportCompletionPolicy
) -> Snapshot:
    entries = list(_walk(spark, folder.path))
    part_files = [
        entry for entry in _filter_visible_entries(entries) if not entry.is_folder
    ]
    modified_at = max(
        (part.modified_at for part in part_files), default=folder.modified_at
    )
    is_finished = (
        exporter.done_after is not None
        and _elapsed_since(modified_at) >= exporter.done_after
        and all(entry.name != _TEMPORARY_FOLDER for entry in entries)
        and all(part.size and _is_complete_file(spark, part) for part in part_files)
    )
    return Snapshot(folder.path, modified_at, is_finished)


def _walk(spark: SparkSession, folder: str) -> Iterator[files.FileStatus]:
    for entry in files.list_directory(spark, folder):
        yield entry
        if entry.is_folder:
            yield from _walk(spark, entry.path)
