from __future__ import annotations

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample_rows(sample_dir: str):
    """Return a function that reads selected columns of a sample table as row tuples, without Spark."""

    def read_rows(table_name: str, *columns: str) -> list[tuple]:
        arrow_table = pq.read_table(
            f"{sample_dir}/{table_name}.parquet", columns=list(columns)
        )
        return list(zip(*(column.to_pylist() for column in arrow_table.columns)))

    return read_rows
