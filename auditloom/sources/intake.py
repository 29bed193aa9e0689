"""Exactly-once incremental ingestion of a growing table, across any number of runs.

Progress is tracked explicitly rather than inferred from arrival time, so rows can arrive arbitrarily
late. Files are tracked by path, size and modification time, so a run opens only new or rewritten
files. Rows are tracked by id, so only the new rows of a rewritten file are ingested. Updates to
an already ingested id are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from auditloom.functions.columns import is_in_strings, null_as_false
from auditloom.functions.dates import is_before
from auditloom.sources.batches import AppendTable
from auditloom.sources.folders import FILE_METADATA_COLUMNS, stage, staging_scope
from auditloom.sources.inputs import InputError

DEFAULT_CUTOFFS = (date(2024, 5, 1), date(2024, 10, 1))

# Above this many changed files, read the whole table instead of listing their paths in the query plan.
MAX_NAMED_FILES = 20_000

_LOAD_NUMBER_COLUMN = "load_no"


@dataclass(frozen=True)
class Arrivals:
    """A growing source table. ``files`` lists its files; ``read`` loads the given paths, or all for ``None``."""

    files: DataFrame
    read: Callable[[Sequence[str] | None], DataFrame]
    id_column: str

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Arrivals:
        return replace(self, read=lambda paths: func(self.read(paths)))

    def select(self, *columns: str) -> Arrivals:
        return self.transform(
            lambda df: df.select(self.id_column, "loaded_at", *columns)
        )


def filter_by_file_paths(df: DataFrame, paths: Sequence[str] | None) -> DataFrame:
    """Return the rows from the given files. Spark prunes all other files from the scan."""
    if paths is None:
        return df
    with_file_path = df.withColumn("_file", col("_metadata.file_path"))
    return with_file_path.filter(is_in_strings("_file", paths)).drop("_file")


def load_number(cutoffs: Sequence[date]) -> Column:
    """Return 0 for rows whose ``loaded_at`` is before the first cutoff, 1 before the second, and so on."""
    return sum(
        (
            (~null_as_false(is_before("loaded_at", cutoff))).cast("int")
            for cutoff in cutoffs
        ),
        lit(0),
    )


class IngestionCheckpoint:
    """Tracks the row ids and files that one job has ingested.

    A load's ids are written before it is merged, and the file list after the run's last load. An
    interrupted load can therefore be detected and replayed with the same rows under the same name.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.ids = AppendTable(spark, f"{folder}/ids")
        self.files = AppendTable(spark, f"{folder}/files")

    def take_in(
        self,
        source: Arrivals,
        merge: Callable[[str, DataFrame], None],
        cutoffs: Sequence[date] = (),
    ) -> None:
        """Pass new rows to ``merge``, as one named load per interval between ``cutoffs``.

        ``merge`` must be idempotent. The first run calls it even if there are no rows.
        """
        started_loads = self.ids.names()
        if started_loads and not self.files.has(started_loads[-1]):
            with staging_scope(self.spark):
                merge(started_loads[-1], self._rows_again(source, started_loads[-1]))
        with staging_scope(self.spark):
            changed_files, paths = self._changed_files(source.files)
            if paths == []:
                return
            new_rows = (
                self._unseen(source.read(paths), source.id_column)
                if started_loads
                else source.read(paths)
            )
            for number, load in enumerate(
                _split_into_loads(new_rows, cutoffs), len(started_loads)
            ):
                name = f"load-{number}"
                self.ids.append(name, load.select(source.id_column))
                merge(name, load)
            self.files.append(name, changed_files)

    def _changed_files(self, files: DataFrame) -> tuple[DataFrame, list[str] | None]:
        if not self.files.batches():
            return files, None
        changed_files = stage(
            files.join(self.files.read(), FILE_METADATA_COLUMNS, "left_anti")
        )
        paths = [file.file_path for file in changed_files.take(MAX_NAMED_FILES + 1)]
        return changed_files, paths if len(paths) <= MAX_NAMED_FILES else None

    def _unseen(self, df: DataFrame, id_column: str) -> DataFrame:
        # Ids are mostly increasing, so pushing these bounds down to Parquet skips nearly all ingested ids.
        bounds = df.agg(F.min(id_column), F.max(id_column)).first()
        return stage(
            df.join(
                self.ids.read().filter(col(id_column).between(*bounds)),
                id_column,
                "left_anti",
            )
        )

    def _rows_again(self, source: Arrivals, name: str) -> DataFrame:
        ids = self.ids.read(name).dropna()
        df = stage(source.read(None).join(ids, source.id_column, "left_semi"))
        if missing_ids := ids.join(df, source.id_column, "left_anti").take(1):
            raise InputError(
                f"A stopped run cannot be finished, since the input no longer has {missing_ids[0]}"
            )
        return df


def _split_into_loads(df: DataFrame, cutoffs: Sequence[date]) -> list[DataFrame]:
    """Return the non-empty loads, or a single empty one. Data is partitioned by load, so each scans only its own rows."""
    if not cutoffs:
        return [df]
    staged = stage(
        df.withColumn(_LOAD_NUMBER_COLUMN, load_number(cutoffs)),
        partition_by=[_LOAD_NUMBER_COLUMN],
    )
    loads = [
        staged.filter(col(_LOAD_NUMBER_COLUMN) == number).drop(_LOAD_NUMBER_COLUMN)
        for number in range(len(cutoffs) + 1)
    ]
    return [load for load in loads if not load.isEmpty()] or loads[:1]
