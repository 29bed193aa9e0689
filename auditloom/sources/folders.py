"""Helpers for managing folders and writing tables on the cluster's shared file system."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_replace,
    timestamp_seconds,
    zeroifnull,
)

from auditloom.functions.columns import quoted

SUCCESS_MARKER = "_SUCCESS"
FILE_METADATA_COLUMNS = ["file_path", "file_size", "file_modification_time"]

_staged_in_scope: ContextVar[list[str]] = ContextVar("staged_in_scope")


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.getFileStatus(hadoop_path).isDirectory()


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether a table was fully written, based on its ``_SUCCESS`` marker."""
    return exists(spark, f"{path}/{SUCCESS_MARKER}")


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)
    )


def get_size_in_bytes(spark: SparkSession, path: str) -> int:
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def count_input_files(df: DataFrame) -> int:
    """Count a DataFrame's input files without transferring their names out of the JVM."""
    return len(df._jdf.inputFiles())


def list_files(spark: SparkSession, path: str, pattern: str = "*") -> DataFrame:
    """Return the ``file_path`` (a URI), ``file_size`` and ``file_modification_time`` of all files under a path.

    No file is opened. Scans skip zero-byte files, so those come from Spark's distributed file
    listing instead, with their modification time set to the epoch.
    """
    binary_files = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter=pattern, recursiveFileLookup=True)
        .load(path)
    )
    jvm = spark._jvm
    input_files = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        binary_files._jdf.inputFiles()
    )
    paths_rdd = spark._jsc.parallelize(
        jvm.scala.collection.JavaConverters.seqAsJavaList(input_files)
    )
    uris = spark._jsparkSession.createDataset(
        paths_rdd.rdd(), jvm.org.apache.spark.sql.Encoders.STRING()
    )
    listed_files = DataFrame(uris.toDF(), spark).select(
        regexp_replace("value", ":///", ":/").alias("file_path")
    )
    scanned_files = binary_files.select(
        *(f"_metadata.{name}" for name in FILE_METADATA_COLUMNS)
    )
    return (
        scanned_files.unionByName(listed_files, allowMissingColumns=True)
        .groupBy("file_path")
        .agg(
            zeroifnull(F.max("file_size")).alias("file_size"),
            coalesce(F.max("file_modification_time"), timestamp_seconds(lit(0))).alias(
                FILE_METADATA_COLUMNS[2]
            ),
        )
    )


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a session that runs on a single machine falls back to a temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="auditloom-"))
    return context.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the checkpoint folder."""
    return (
        output_dir
        or f"{get_checkpoint_folder(spark)}/auditloom-output-{uuid.uuid4().hex}"
    )


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet table at ``path``, including all partitions, and read it back."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        .parquet(path, partitionBy=list(partition_by))
    )
    stored = df.sparkSession.read.schema(df.schema).parquet(path)
    return stored.selectExpr(*map(quoted, df.columns)) if partition_by else stored


def empty_table(spark: SparkSession, path: str) -> None:
    """Truncate the table at ``path``, if it exists, preserving its schema."""
    if is_complete(spark, path):
        columns = [
            lit(None).cast(field.dataType).alias(field.name)
            for field in spark.read.parquet(path).schema
        ]
        write_table(spark.range(0).select(columns), path)


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a checkpoint subfolder that is deleted when the application or the enclosing :func:`staging_scope` exits."""
    path = f"{get_checkpoint_folder(spark)}/auditloom-stage-{uuid.uuid4().hex}"
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    _staged_in_scope.get([]).append(path)
    return path


def stage(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize a DataFrame and truncate its lineage in a way that survives executor loss.

    The data is written as Parquet to a folder from :func:`create_scratch_folder`. Unlike an RDD
    checkpoint, it is compressed, supports column pruning and has a known size.
    """
    return write_table(df, create_scratch_folder(df.sparkSession), partition_by)


@contextmanager
def staging_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables created by :func:`stage` within the block.

    Use this for steps that persist all their results, so long-running jobs do not accumulate staged data.
    """
    staged_paths: list[str] = []
    token = _staged_in_scope.set(staged_paths)
    try:
        yield
    finally:
        _staged_in_scope.reset(token)
        for path in staged_paths:
            file_system, hadoop_path = _get_filesystem_and_path(spark, path)
            file_system.delete(hadoop_path, True)
            file_system.cancelDeleteOnExit(hadoop_path)
