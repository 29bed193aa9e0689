from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from auditloom.operators import joins, ordering
from auditloom.session import build_session
from tests.support.awkward import generate_edge_case_tables
from tests.support.tables import write_tables

pytest.register_assert_rewrite("tests.support.compare")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def strained_session(spark: SparkSession) -> SparkSession:
    """Return a session that forces large-table query plans and uses a time zone with daylight saving."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    return session


@pytest.fixture(scope="module")
def strained(strained_session: SparkSession):
    """Yield ``strained_session`` with low thresholds, so a few dozen rows skew a key or fill a slice."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(joins, "ROWS_PER_SALT", 10)
        patch.setattr(joins, "ROWS_PER_TILE_SIDE", 10)
        patch.setattr(ordering, "SLICE_BITS", 4)
        yield strained_session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def tables(tmp_path_factory: pytest.TempPathFactory):
    """Return a function that writes tables to a new input directory. Unspecified tables are empty."""
    return lambda **rows_by_table: write_tables(
        tmp_path_factory.mktemp("input"), **rows_by_table
    )


@pytest.fixture
def out(tmp_path: Path) -> str:
    return str(tmp_path / "output")
