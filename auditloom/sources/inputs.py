"""Path resolution for a job's input tables.

An input folder holds each table under its name, as a single file or a folder of files:
``payroll.parquet``, ``payroll.csv`` or ``payroll.xlsx``. Instead of a folder, every job also
accepts :class:`Inputs`, which overrides the path of some or all tables.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from auditloom.sources.folders import exists, is_folder, list_files

FORMATS = ("parquet", "csv", "xlsx")


class InputError(ValueError):
    """Raised when an input is missing, is unreadable or lacks a required column."""


@dataclass(frozen=True)
class Inputs:
    """Input locations. ``paths`` maps table names to arbitrary paths; other tables are looked up in ``folder``."""

    folder: str | None = None
    paths: Mapping[str, str] = field(default_factory=dict)

    def __str__(self) -> str:
        return " + ".join(filter(None, [self.folder, *self.paths.values()]))


def find_table(
    spark: SparkSession,
    data_dir: str | Inputs,
    name: str,
    formats: Sequence[str] = FORMATS,
) -> str | None:
    """Return the path of a table, or ``None`` if it does not exist."""
    inputs = data_dir if isinstance(data_dir, Inputs) else Inputs(data_dir)
    default_paths = [
        f"{inputs.folder}/{name}.{suffix}" for suffix in formats if inputs.folder
    ]
    candidates = [inputs.paths[name]] if name in inputs.paths else default_paths
    return next((path for path in candidates if exists(spark, path)), None)


def require_table_path(
    spark: SparkSession,
    data_dir: str | Inputs,
    name: str,
    formats: Sequence[str] = FORMATS,
) -> str:
    if path := find_table(spark, data_dir, name, formats):
        return path
    raise InputError(f"{data_dir} has no {name} table ({', '.join(formats)})")


def detect_format(spark: SparkSession, path: str) -> str:
    """Infer the format from the extension of the path or else of its first file, defaulting to Parquet."""

    def match_extension(name: str) -> str | None:
        return next(
            (
                suffix
                for suffix in FORMATS
                if name.lower().rstrip("/").endswith(f".{suffix}")
            ),
            None,
        )

    if not match_extension(path) and is_folder(spark, path):
        path = next(
            (
                file.file_path
                for file in list_files(spark, path).orderBy("file_path").take(1)
            ),
            path,
        )
    return match_extension(path) or "parquet"
