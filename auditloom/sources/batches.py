"""Incrementally loaded Parquet tables that support resuming after an interruption.

Each load, or micro-batch, is written to its own folder and becomes visible only once complete. Writing
a batch under an existing name is a no-op, so every step is idempotent. This module never modifies or
deletes complete batches; :meth:`KeyedTable.superseded` lists those that are safe to delete.
Each table supports only one writer at a time.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit
from pyspark.sql.types import StructType

from auditloom.functions.columns import any_of
from auditloom.operators.frames import union_all
from auditloom.operators.joins import enrich, null_safe_join
from auditloom.sources.folders import (
    is_complete,
    list_folder,
    stage,
    get_size_in_bytes,
    write_table,
)

_MAX_LOOKUP_RANGES = 16
_BATCH_COLUMN = "batch"
_TOMBSTONE_COLUMN = "_removed"
_BATCH_NAME_PATTERN = r"[A-Za-z0-9_.-]+"
_BATCH_FOLDER_PATTERN = re.compile(
    rf"{_BATCH_COLUMN}=([0-9]+)-(full|part)-({_BATCH_NAME_PATTERN})"
)


class Batch(NamedTuple):
    """A stored batch. A full batch is a snapshot of the whole table at the time of writing."""

    number: int
    is_full: bool
    name: str

    @property
    def folder(self) -> str:
        return f"{_BATCH_COLUMN}={self.number:09d}-{'full' if self.is_full else 'part'}-{self.name}"


class _BatchedTable:
    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._schema: StructType | None = None
        self._complete: dict[str, Batch] = {}

    def batches(self, before: str | None = None) -> list[Batch]:
        """Return the complete batches in write order, up to but excluding the one named ``before``."""
        folders = list_folder(self.spark, self.path)
        self._complete = {
            folder: self._complete[folder]
            for folder in folders
            if folder in self._complete
        }
        for folder in folders:
            match = _BATCH_FOLDER_PATTERN.fullmatch(folder)
            if (
                match
                and folder not in self._complete
                and is_complete(self.spark, f"{self.path}/{folder}")
            ):
                self._complete[folder] = Batch(
                    int(match[1]), match[2] == "full", match[3]
                )
        return list(
            takewhile(
                lambda batch: batch.name != before, sorted(self._complete.values())
            )
        )

    def names(self) -> list[str]:
        return [batch.name for batch in self.batches()]

    def has(self, name: str) -> bool:
        return name in self.names()

    def number_of(self, name: str | None = None) -> int:
        """Return the number of the named batch, or the next batch number if it does not exist."""
        batches = self.batches()
        next_number = batches[-1].number + 1 if batches else 0
        return next(
            (batch.number for batch in batches if batch.name == name), next_number
        )

    def _write(self, batch: Batch, df: DataFrame) -> None:
        if not re.fullmatch(_BATCH_NAME_PATTERN, batch.name):
            raise ValueError(
                f"A batch name must match {_BATCH_NAME_PATTERN}: {batch.name!r}"
            )
        self._schema = write_table(df, f"{self.path}/{batch.folder}").schema

    def _scan(self, batches: Sequence[Batch]) -> DataFrame:
        if not batches:
            raise FileNotFoundError(f"No complete batch is stored in {self.path}")
        folders = [f"{self.path}/{batch.folder}" for batch in batches]
        self._schema = self._schema or self.spark.read.parquet(folders[-1]).schema
        return (
            self.spark.read.schema(self._schema)
            .option("basePath", self.path)
            .parquet(*folders)
        )


class AppendTable(_BatchedTable):
    """An append-only table in which each batch is written exactly once."""

    def append(self, name: str, df: DataFrame) -> None:
        if not self.has(name):
            self._write(Batch(self.number_of(), False, name), df)

    def read(self, name: str | None = None) -> DataFrame:
        """Read all rows, or only those of the named batch."""
        return self._scan([b for b in self.batches() if name in (None, b.name)]).drop(
            _BATCH_COLUMN
        )


def _build_key_range_filter(keys: DataFrame, column_name: str) -> Column:
    """Build a predicate of a few ranges that cover every value of an integer column, including null."""
    key_col = col(column_name)
    min_key, max_key = (
        bound or 0 for bound in keys.agg(F.min(key_col), F.max(key_col)).first()
    )
    bucket = floor(key_col / ((max_key - min_key) // _MAX_LOOKUP_RANGES + 1))
    ranges = keys.groupBy(bucket).agg(F.min(key_col), F.max(key_col)).collect()
    predicates = (
        key_col.isNull() if low is None else key_col.between(low, high)
        for _, low, high in ranges
    )
    return any_of([lit(False), *predicates])


class KeyedTable(_BatchedTable):
    """A merge-on-read table in which each batch replaces all rows for the keys it contains.

    A batch stores only the changed keys, so write cost scales with the delta rather than the table.
    Once the deltas reach half the size of the last snapshot, and at most once every
    ``compact_every`` batches, the table is compacted into a new snapshot to bound read cost.

    ``sorted_by`` optionally names an integer key column whose values tend to cluster by batch. Files are
    then sorted by it, so lookups can skip row groups and pages outside their key ranges.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        compact_every: int = 16,
        sorted_by: str | None = None,
    ) -> None:
        super().__init__(spark, path)
        self.key = list(key)
        self.compact_every = compact_every
        self.sorted_by = sorted_by

    def upsert(self, name: str, df: DataFrame, remove: DataFrame | None = None) -> None:
        """Atomically replace all rows whose key is in ``df`` or ``remove`` with the rows of ``df``."""
        batches = self.batches()
        if any(batch.name == name for batch in batches):
            return
        batch_df = df.withColumn(_TOMBSTONE_COLUMN, lit(False))
        if remove is not None:
            batch_df = union_all(
                [batch_df, remove.select(*self.key, lit(True).alias(_TOMBSTONE_COLUMN))]
            )
        is_full = not batches or self._is_due(self._live(batches))
        if is_full and batches:
            # Stage the delta: it is read twice, and computing it may call a model or advance a stream.
            batch_df = stage(batch_df)
            batch_df = self._untouched(self._current(batches), batch_df).unionByName(
                batch_df
            )
        if self.sorted_by:
            batch_df = batch_df.sortWithinPartitions(self.sorted_by)
        self._write(Batch(self.number_of(), is_full, name), batch_df)

    def add(self, name: str, increments: DataFrame) -> None:
        """Add the non-key columns of ``increments`` to the stored totals, exactly once."""
        sums = [
            F.sum(column).alias(column)
            for column in increments.columns
            if column not in self.key
        ]
        increments = increments.groupBy(*self.key).agg(*sums)
        self.upsert(
            name, self.with_stored(increments, self.key).groupBy(*self.key).agg(*sums)
        )

    def read(self, before: str | None = None) -> DataFrame:
        """Read the current state of the table, or its state before the given batch."""
        return self._current(self.batches(before)).drop(_TOMBSTONE_COLUMN)

    def superseded(self) -> list[str]:
        """Return the folders that are safe to delete: neither readers nor a retry of the last batch need them."""
        prior_batches = self.batches()[:-1]
        return [
            f"{self.path}/{batch.folder}"
            for batch in prior_batches[: -len(self._live(prior_batches))]
        ]

    def changes(self, name: str) -> DataFrame:
        """Return the rows written by one batch. For a full batch, this is the whole table."""
        df = self._scan([batch for batch in self.batches() if batch.name == name])
        return df.filter(~col(_TOMBSTONE_COLUMN)).drop(_BATCH_COLUMN, _TOMBSTONE_COLUMN)

    def lookup(self, keys: DataFrame, before: str | None = None) -> DataFrame | None:
        """Return the rows that match ``keys``, which holds some or all of the key columns.

        With ``before``, reads the state before that batch even if it has since been written, so a
        retry sees the same data as the first attempt. Returns ``None`` if nothing is stored yet.
        """
        active_batches = self._live(self.batches(before))
        if not active_batches:
            return None
        df = self._scan(active_batches)
        if self.sorted_by in keys.columns:
            df = df.filter(_build_key_range_filter(keys, self.sorted_by))
        if missing_key_columns := [
            name for name in self.key if name not in keys.columns
        ]:
            # A partial key can match any number of rows, so the join may be skewed.
            df = enrich(
                df,
                keys.distinct(),
                keys.columns,
                "left_semi",
                spread_by=missing_key_columns,
            )
        else:
            df = null_safe_join(df, keys, keys.columns, "left_semi")
        return (
            self._latest(df, active_batches)
            .filter(~col(_TOMBSTONE_COLUMN))
            .drop(_TOMBSTONE_COLUMN)
        )

    def with_stored(
        self, df: DataFrame, join_keys: Sequence[str], before: str | None = None
    ) -> DataFrame:
        """Union ``df`` with the stored rows that match it on ``join_keys``, ready to be merged."""
        stored = self.lookup(df.select(*join_keys), before)
        return df if stored is None else union_all([df, stored])

    def _is_due(self, active_batches: Sequence[Batch]) -> bool:
        if len(active_batches) % self.compact_every:
            return False
        snapshot_size, *delta_sizes = (
            get_size_in_bytes(self.spark, f"{self.path}/{batch.folder}")
            for batch in active_batches
        )
        return 2 * sum(delta_sizes) >= snapshot_size

    @staticmethod
    def _live(batches: list[Batch]) -> list[Batch]:
        last_snapshot_index = max(
            (i for i, batch in enumerate(batches) if batch.is_full), default=0
        )
        return batches[last_snapshot_index:]

    def _latest(self, df: DataFrame, batches: Sequence[Batch]) -> DataFrame:
        if len(batches) > 1:
            latest_batch = F.max(_BATCH_COLUMN).over(Window.partitionBy(*self.key))
            df = df.withColumn("_newest", latest_batch).filter(
                col(_BATCH_COLUMN) == col("_newest")
            )
        return df.drop(_BATCH_COLUMN, "_newest")

    def _untouched(self, df: DataFrame, changes: DataFrame) -> DataFrame:
        return null_safe_join(
            df, changes.select(*self.key).distinct(), self.key, "left_anti"
        )

    def _current(self, batches: list[Batch]) -> DataFrame:
        active_batches = self._live(batches)
        df = self._scan(active_batches[:1]).drop(_BATCH_COLUMN)
        delta_batches = active_batches[1:]
        if delta_batches:
            changes = self._scan(delta_batches)
            df = self._untouched(df, changes).unionByName(
                self._latest(changes, delta_batches)
            )
        return df.filter(~col(_TOMBSTONE_COLUMN))
