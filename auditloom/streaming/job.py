"""Shared streaming job logic: starting, resuming, and incrementally processing a stored table.

Spark may replay a micro-batch after a restart. Jobs write each batch under its id to the tables in
:mod:`auditloom.sources.batches`, which are idempotent per batch name, giving exactly-once semantics.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from auditloom.session import default_settings
from auditloom.sources.batches import AppendTable
from auditloom.sources.folders import (
    count_input_files,
    resolve_output_folder,
    staging_scope,
)
from auditloom.sources.intake import Arrivals, IngestionCheckpoint

CATCH_UP_BATCHES = 3

# Cap the batch size so that little work is lost if a large backlog is interrupted.
MAX_FILES_PER_CORE = 8

# A cluster may start with a single executor, and state cannot be repartitioned later.
MIN_STATE_PARTITIONS_ON_CLUSTER = 200

# For unbounded state, which has a row for every key ever seen and must be kept off the heap.
ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_parquet_stream(
    spark: SparkSession, folder: str, num_batches: int = CATCH_UP_BATCHES
) -> DataFrame:
    """Stream a folder of Parquet files, splitting the existing files into about ``num_batches`` batches."""
    static_df = spark.read.option("recursiveFileLookup", True).parquet(folder)
    max_files = MAX_FILES_PER_CORE * spark.sparkContext.defaultParallelism
    files_per_batch = min(
        math.ceil(count_input_files(static_df) / num_batches), max_files
    )
    # Without a longer maxFileAge, Spark ignores files a week older than the newest it has seen.
    options = {
        "maxFilesPerTrigger": files_per_batch,
        "maxFileAge": "36500d",
        "recursiveFileLookup": True,
    }
    return spark.readStream.schema(static_df.schema).options(**options).parquet(folder)


def advance_state(batch_df: DataFrame) -> None:
    """Run an already written batch through the no-op sink, since Spark updates state only on evaluation."""
    batch_df.write.format("noop").mode("append").save()


class StreamingJob(ABC):
    """A streaming job with its checkpoint and tables in ``<output_dir>/<name>``. Reuse that folder to resume.

    The number of state partitions is fixed at the first start by ``spark.sql.shuffle.partitions``.
    If the session does not set it, ``state_partitions`` is used.
    """

    name: str
    output_mode = "append"
    settings: Mapping[str, str] = {}

    def __init__(self, spark: SparkSession, output_dir: str | None = None) -> None:
        self.spark = spark
        self.folder = f"{resolve_output_folder(spark, output_dir)}/{self.name}"
        sc = spark.sparkContext
        min_partitions = (
            1 if sc.master.startswith("local") else MIN_STATE_PARTITIONS_ON_CLUSTER
        )
        self.state_partitions = max(sc.defaultParallelism, min_partitions)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations, including any stateful operations."""
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_name: str) -> None:
        """Write one prepared micro-batch. Must be idempotent, as a batch may be replayed with the same name."""

    def start(self, stream_df: DataFrame, **trigger: object) -> StreamingQuery:
        """Start the streaming query. With no trigger, it processes the available data and stops."""
        partition_conf = {"spark.sql.shuffle.partitions": str(self.state_partitions)}
        is_stateful = self.output_mode == "update"
        with default_settings(
            stream_df.sparkSession,
            {**(partition_conf if is_stateful else {}), **self.settings},
        ):
            return (
                self.prepare(stream_df)
                .writeStream.outputMode(self.output_mode)
                .option("checkpointLocation", f"{self.folder}/progress")
                .trigger(**(trigger or {"availableNow": True}))
                .foreachBatch(self._take_batch)
                .start()
            )

    def catch_up(self, source: Arrivals, num_batches: int = CATCH_UP_BATCHES) -> None:
        """Process the new rows of a stored table, then stop.

        A file stream misses appends to existing files and duplicates rows when a table is rewritten,
        so new rows are first copied to an inbox table of immutable files. A folder that only ever
        receives new files needs no inbox: pass :func:`read_parquet_stream` to :meth:`drain`.
        """
        inbox = AppendTable(self.spark, f"{self.folder}/inbox")
        min_files = max(num_batches, self.spark.sparkContext.defaultParallelism)

        def append_to_inbox(batch_name: str, df: DataFrame) -> None:
            inbox.append(
                batch_name,
                df.repartition(min_files) if count_input_files(df) < min_files else df,
            )

        IngestionCheckpoint(self.spark, f"{self.folder}/intake").take_in(
            source, append_to_inbox
        )
        self.drain(read_parquet_stream(self.spark, inbox.path, num_batches))

    def drain(self, stream_df: DataFrame) -> None:
        """Process all data currently available in the stream, then stop."""
        query = self.start(stream_df)
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def _take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with staging_scope(self.spark):
            self.store(batch_df, str(batch_id))
