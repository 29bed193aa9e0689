"""Tests for checkpoint and staging directories, and for tables written in incremental batches."""

from __future__ import annotations

import shutil
from pathlib import Path
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import assert_true, col

from auditloom.operators.frames import create_literal_table
from auditloom.session import run_concurrently
from auditloom.sources import folders
from auditloom.sources.batches import AppendTable, KeyedTable
from tests.support.compare import assert_same_rows, collect_sorted_rows

SCHEMA = "key string, amount bigint"


def fake_session(master, checkpoint_dir):
    recorded_dirs = []
    context = SimpleNamespace(
        master=master,
        setCheckpointDir=recorded_dirs.append,
        getCheckpointDir=lambda: next(iter(recorded_dirs), None),
    )
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_uses_configured_checkpoint_dir():
    assert (
        folders.get_checkpoint_folder(fake_session("yarn", "hdfs:///work/"))
        == "hdfs:///work"
    )


def test_temporary_checkpoint_dir_is_allowed_only_in_local_mode():
    assert Path(folders.get_checkpoint_folder(fake_session("local[2]", None))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        folders.get_checkpoint_folder(fake_session("yarn", None))


def test_staged_rows_are_read_from_checkpoint_dir(spark):
    staged_df = folders.stage(spark.range(3))
    assert staged_df.count() == 3
    assert all(
        folders.get_checkpoint_folder(spark).removeprefix("file:") in file
        for file in staged_df.inputFiles()
    )


def test_staging_scope_cleans_up_only_its_own_staged_files(spark, out):
    def input_files_exist(df):
        return all(folders.exists(spark, file) for file in df.inputFiles())

    unscoped_df = folders.stage(spark.range(1))
    with folders.staging_scope(spark):
        (scoped_df,) = run_concurrently(spark, lambda: folders.stage(spark.range(1)))
        written_df = folders.write_table(scoped_df, out)
    assert [input_files_exist(df) for df in (unscoped_df, scoped_df, written_df)] == [
        True,
        False,
        True,
    ]


def test_batch_append_is_idempotent_and_atomic(spark, out):
    table = AppendTable(spark, out)
    table.append("first", spark.range(2))
    table.append("first", spark.range(50))
    failing_df = spark.range(2, 10, numPartitions=4).filter(
        assert_true(col("id") < 9).isNull()
    )
    with pytest.raises(Exception, match="is not true"):
        table.append("second", failing_df)
    assert not table.has("second")
    assert collect_sorted_rows(table.read()) == [(0,), (1,)]
    table.append("second", spark.range(2, 3))
    assert collect_sorted_rows(table.read()) == [(0,), (1,), (2,)]
    assert collect_sorted_rows(table.read("second")) == [(2,)]


def test_keyed_table_matches_reference_dict_across_compactions(spark, out):
    rng, expected = Random(1), {}
    table = KeyedTable(spark, out, ["key"], compact_every=3)
    keys = [None, *"abcd"]
    for step in range(6):
        previous_state = dict(expected)
        updates = {key: [step] * rng.randrange(3) for key in rng.sample(keys, 3)}
        expected |= updates
        df = create_literal_table(
            spark,
            [(key, n) for key, amounts in updates.items() for n in amounts],
            SCHEMA,
        )
        table.upsert(
            f"step-{step}",
            df,
            remove=create_literal_table(spark, [(k, 0) for k in updates], SCHEMA),
        )
        assert_same_rows(
            table.read().collect(),
            [(k, n) for k, amounts in expected.items() for n in amounts],
        )
    keys_df = create_literal_table(spark, [[None], ["a"], ["a"], ["b"]], "key string")
    previous_df = table.lookup(keys_df, before="step-5")
    assert_same_rows(
        previous_df.collect(),
        [(k, n) for k in (None, "a", "b") for n in previous_state.get(k, [])],
    )


def test_small_upserts_do_not_rewrite_large_table(spark, out):
    table = KeyedTable(spark, out, ["id"], compact_every=2)
    table.upsert("all", spark.range(50_000))
    for batch_name in "ab":
        table.upsert(batch_name, spark.range(1))
    assert [batch.is_full for batch in table.batches()] == [True, False, False]


def test_lookup_pushes_down_key_range_filters(spark, out, capsys):
    table = KeyedTable(spark, out, ["id"], sorted_by="id")
    keys_df = create_literal_table(spark, [[None], [3], [5], [990]], "id bigint")
    table.upsert("all", spark.range(1000).union(keys_df.filter("id IS NULL")))
    assert collect_sorted_rows(table.lookup(keys_df)) == collect_sorted_rows(keys_df)
    table.lookup(keys_df).explain("formatted")
    assert (
        "And(GreaterThanOrEqual(id,3),LessThanOrEqual(id,5))" in capsys.readouterr().out
    )


def test_superseded_batches_can_be_deleted(spark, out):
    table = KeyedTable(spark, out, ["key"], compact_every=2)
    increment_df = create_literal_table(spark, [("a", 1)], SCHEMA)
    for batch_name in "abcd":
        table.add(batch_name, increment_df)
    assert len(table.superseded()) == 2
    for batch_dir in table.superseded():
        shutil.rmtree(batch_dir)
    for batch_name in "de":
        KeyedTable(spark, out, ["key"]).add(batch_name, increment_df)
    assert collect_sorted_rows(table.read()) == [("a", 5)]


def test_amounts_are_added_exactly_once(spark, out):
    table = KeyedTable(spark, out, ["key"])
    for batch_name in ("first", "second", "first", "second"):
        table.add(
            batch_name,
            create_literal_table(
                spark, [(None, 1), (None, 2), (batch_name, 5)], SCHEMA
            ),
        )
    assert collect_sorted_rows(table.read()) == [("first", 5), ("second", 5), (None, 6)]


def test_rejects_path_traversal_in_batch_name(spark, out):
    with pytest.raises(ValueError, match="batch name"):
        AppendTable(spark, out).append("../elsewhere", spark.range(1))
