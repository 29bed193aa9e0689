"""Fault injection helpers that simulate a node failure partway through a job."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter


class SimulatedFailure(Exception):
    pass


@contextmanager
def stopping_at(path_pattern: str) -> Iterator[None]:
    """Fail the enclosed job when it writes to a matching path, leaving that table without a _SUCCESS marker."""
    original_write = DataFrameWriter.parquet

    def write_with_failure(
        writer: DataFrameWriter, path: str, **options: object
    ) -> None:
        original_write(writer, path, **options)
        if re.search(path_pattern, path):
            Path(path, "_SUCCESS").unlink()
            raise SimulatedFailure("stopped for the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped for the test"
    ):
        patch.setattr(DataFrameWriter, "parquet", write_with_failure)
        yield


def list_files(directory: str) -> set[Path]:
    """List Parquet paths recursively. Spark's file names are unique per write, so an unchanged set means no rewrite."""
    return set(Path(directory).rglob("*.parquet"))
