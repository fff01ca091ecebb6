"""Target and count encoding: fit statistics for many keys in one pass, then join them to rows."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    count,
    grouping_id,
    isnull,
    lit,
    try_divide,
    when,
)

from viewmill import files
from viewmill.functions.smoothing import mean_label, smoothed_mean
from viewmill.operators.columns import SchemaError, quoted
from viewmill.operators.joins import Lookup, LookupTable, lookup, estimate_row_bytes
from viewmill.operators.totals import sum_columns
from viewmill.scratch import materialize
from viewmill.settings import SMOOTHING, Key, encoding_name, key_columns
from viewmill.sinks.parquet import replace_table

HELD_OUT = -1
PRIOR = "_prior"
_METRIC_COLUMNS = ("views", "labelled", "positives")
_RESERVED_NAMES = ("key_name", "count", *_METRIC_COLUMNS)

# The key name that identifies scope-level totals.
_GLOBAL_SCOPE = ""

_OVERVIEW_FILE = "_overview.json"


class EncodingMetadata(NamedTuple):
    """The mean label of the training data and the size in bytes of each key's totals."""

    prior: float | None
    sizes: dict[str, int]


@dataclass(frozen=True)
class KeyStatistics:
    """Row counts and label sums for every value of several keys.

    Attributes:
        totals: One row per key and value, with ``key_name``, the key columns, ``views`` (row
            count), ``labelled`` (non-null label count) and ``positives`` (label sum).
        scope: Columns that define independent groups, each with its own statistics and prior.
        fitted_on: The training DataFrame, if available. Used to avoid recounting its hot keys.
        saved_overview: The metadata saved with the totals, set only on loaded statistics.
        join: The function used to join the totals to input rows.
    """

    totals: DataFrame
    scope: tuple[str, ...] = ()
    fitted_on: DataFrame | None = None
    saved_overview: EncodingMetadata | None = None
    join: Lookup = lookup

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        keys: Iterable[Key],
        label: str | None = "target",
        scope: Sequence[str] = (),
    ) -> KeyStatistics:
        """Aggregate all keys in one scan and one shuffle, combining hot keys map-side."""
        grouping_sets = {_key_name(key): [*scope, *key_columns(key)] for key in keys}
        if scope:
            grouping_sets[_GLOBAL_SCOPE] = list(scope)
        columns = list(
            dict.fromkeys(name for names in grouping_sets.values() for name in names)
        )
        if conflicts := [name for name in columns if name.lower() in _RESERVED_NAMES]:
            raise SchemaError(
                f"rename the key columns {conflicts}; the statistics use those names"
            )
        key_name = coalesce(
            *(
                when(grouping_id() == _grouping_id(names, columns), name)
                for name, names in grouping_sets.items()
            )
        )
        label_value = (col(label) if label else lit(None)).cast("double")
        totals = rows.groupingSets(list(grouping_sets.values()), *columns).agg(
            key_name.alias("key_name"),
            count("*").alias("views"),
            count(label_value).alias("labelled"),
            coalesce(F.sum(label_value), lit(0.0)).alias("positives"),
        )
        return cls(materialize(totals), tuple(scope), fitted_on=rows)

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, scope: Sequence[str] = ()
    ) -> KeyStatistics:
        """Load statistics written by `save`."""
        metadata = EncodingMetadata(
            **json.loads(files.read_text(spark, f"{path}/{_OVERVIEW_FILE}"))
        )
        totals = spark.read.parquet(files.literal_path(path))
        return cls(totals, tuple(scope), saved_overview=metadata)

    def save(self, path: str) -> None:
        """Save the totals and metadata to a directory, overwriting any existing statistics."""
        replace_table(self.totals, path)
        metadata_json = json.dumps(self._overview._asdict())
        files.write_text(
            self.totals.sparkSession, f"{path}/{_OVERVIEW_FILE}", metadata_json
        )

    @property
    def prior(self) -> float | None:
        """The mean label of the training data, or None if no rows were labelled."""
        return self._overview.prior

    def without_scope(self) -> KeyStatistics:
        """Aggregate the statistics across all scopes without rescanning the training data."""
        group_columns = self.totals.drop(*self.scope, *_METRIC_COLUMNS).columns
        return KeyStatistics(
            self.totals.groupBy(*group_columns).agg(*sum_columns(*_METRIC_COLUMNS))
        )

    def out_of_fold(self, fold_column: str) -> KeyStatistics:
        """Compute each fold's statistics from the other folds; ``fold_column`` is a scope column.

        This prevents target leakage. The `HELD_OUT` fold never contributes to the statistics.
        """
        key_window = Window.partitionBy(
            *(self.totals.drop(fold_column, *_METRIC_COLUMNS).columns)
        )
        oof_metrics = {}
        for name in _METRIC_COLUMNS:
            in_fold = when(col(fold_column) != HELD_OUT, col(name)).otherwise(0)
            oof_metrics[name] = F.sum(in_fold).over(key_window) - in_fold
        return replace(
            self,
            totals=materialize(self.totals.withColumns(oof_metrics)),
            fitted_on=None,
        )

    def attach(self, rows: DataFrame, keys: Mapping[str, Key]) -> DataFrame:
        """Add `PRIOR` and, per named key, ``<name>_views``, ``_labelled`` and ``_positives``.

        The metrics are null for key values that are null or were not seen during fitting.
        """
        tables = [self._table(rows, name, key) for name, key in keys.items()]
        if not self.scope:
            return self.join(rows, *tables).withColumn(
                PRIOR, lit(self.prior).cast("double")
            )
        scope_totals = self.totals.filter(col("key_name") == _GLOBAL_SCOPE)
        priors = scope_totals.select(
            *self.scope, try_divide("positives", "labelled").alias(PRIOR)
        )
        return self.join(rows, *tables, LookupTable.measure(priors, *self.scope))

    def encode(
        self,
        rows: DataFrame,
        probabilities: Mapping[str, Key],
        counts: Mapping[str, Key],
        smoothing: float = SMOOTHING,
    ) -> DataFrame:
        """Add target and count encodings under the given names, with one join per distinct key.

        Unseen values get the prior and nulls get a null probability. Both get a count of 0.
        """
        keys = {
            _key_name(key): key for key in [*probabilities.values(), *counts.values()]
        }
        prefixes = {name: f"_key_{index}" for index, name in enumerate(keys)}
        encodings = {}
        for name, key in probabilities.items():
            prefix = prefixes[_key_name(key)]
            probability = smoothed_mean(
                col(f"{prefix}_positives"),
                col(f"{prefix}_labelled"),
                col(PRIOR),
                smoothing,
            )
            has_null = array_contains(array(*map(isnull, key_columns(key))), True)
            encodings[name] = when(~has_null, probability)
        for name, key in counts.items():
            encodings[name] = coalesce(f"{prefixes[_key_name(key)]}_views", lit(0))
        joined = self.attach(rows, {prefixes[name]: key for name, key in keys.items()})
        return joined.withColumns(encodings).select(
            *map(quoted, rows.columns), *encodings
        )

    @cached_property
    def _overview(self) -> EncodingMetadata:
        if self.saved_overview:
            return self.saved_overview
        size_bytes = F.sum(
            estimate_row_bytes(self.totals.drop("key_name").schema)
        ).alias("size")
        prior = mean_label(views="labelled").alias("prior")
        key_stats = self.totals.groupBy("key_name").agg(size_bytes, prior).collect()
        # Every key's totals yield the same prior, so use the first.
        global_prior = next((row.prior for row in key_stats), None)
        return EncodingMetadata(
            global_prior, {row.key_name: row.size for row in key_stats}
        )

    def _table(self, rows: DataFrame, prefix: str, key: Key) -> LookupTable:
        join_keys = (*self.scope, *key_columns(key))
        size_bytes = self._overview.sizes[_key_name(key)] if self._overview.sizes else 0
        totals = self.totals.filter(col("key_name") == _key_name(key))
        metrics = [
            col(metric).alias(f"{prefix}_{metric}") for metric in _METRIC_COLUMNS
        ]
        table = LookupTable(totals.select(*join_keys, *metrics), join_keys, size_bytes)
        if rows is self.fitted_on:
            key_counts = totals.select(*join_keys, col("views").alias("count"))
            return replace(table, demand=key_counts, popularity=f"{prefix}_views")
        return table


def target_encode(
    rows: DataFrame, *keys: Key, label: str = "target", smoothing: float = SMOOTHING
) -> DataFrame:
    """Add ``TE_<key>`` per key: the group's smoothed mean label, including the current row.

    ``rows`` is scanned twice, so `materialize` it first if it is expensive to compute.
    """
    keys_by_name = {encoding_name("TE", key): key for key in keys}
    return KeyStatistics.fit(rows, keys, label).encode(
        rows, keys_by_name, {}, smoothing
    )


def count_encode(rows: DataFrame, *keys: Key) -> DataFrame:
    """Add ``CE_<key>`` per key: the number of rows with the same value, or 0 for null.

    ``rows`` is scanned twice, so `materialize` it first if it is expensive to compute.
    """
    keys_by_name = {encoding_name("CE", key): key for key in keys}
    return KeyStatistics.fit(rows, keys, label=None).encode(rows, {}, keys_by_name)


def _key_name(key: Key) -> str:
    return ",".join(sorted(key_columns(key)))


def _grouping_id(grouping_set: Sequence[str], columns: Sequence[str]) -> int:
    """Compute the ``grouping_id()`` bitmask of a grouping set, with 1 for each excluded column."""
    return int("".join("0" if name in grouping_set else "1" for name in columns), 2)
