"""Tests for column profiling, upsert tables and scratch directories."""

import csv
import itertools
from pathlib import Path
from types import SimpleNamespace

import pytest

from gridcast import scratch
from gridcast.operators.profiling import profile_columns
from gridcast.sources.literals import create_literal_df
from gridcast.sources.upserts import UpsertTable
from tests.support import assert_same_rows

VERSIONED_SCHEMA = "id int, version int, text string"


def test_profile_columns_returns_exact_counts(spark):
    rows = [
        (2**62, "a", None),
        (2**62 + 1, "a ", None),
        (None, "a", None),
        (None, None, None),
    ]
    profile = profile_columns(
        create_literal_df(spark, rows, "id bigint, text string, empty bigint")
    ).collect()
    assert profile == [
        ("id", "bigint", 4, 2, 2),
        ("text", "string", 4, 1, 2),
        ("empty", "bigint", 4, 4, 0),
    ]


@pytest.mark.parametrize(
    ("seed_rows", "folders_read"), [(4, 2), (20_000, 3)], ids=["compacted", "rolled up"]
)
def test_upsert_keeps_highest_version_across_rollup_and_compaction(
    spark, tmp_path, seed_rows, folders_read
):
    table = UpsertTable(
        spark, str(tmp_path), VERSIONED_SCHEMA, ["id"], ["version"], loads_per_rollup=3
    )
    assert not table.exists() and table.read().collect() == []
    table.seed(
        spark.range(seed_rows).selectExpr(
            "id", "if(id = 2, 9, NULL) AS version", "'seed' AS text"
        )
    )
    table.seed(create_literal_df(spark, [(-8, None, "second seed")], VERSIONED_SCHEMA))
    batches = [
        [(1, 5, None), (1, 4, "older")],
        [(2, 1, "late"), (-1, 1, "new")],
        [(1, 2, "late")],
        [(-1, 2, "last")],
    ]
    for batch in batches:
        table.upsert(create_literal_df(spark, batch, VERSIONED_SCHEMA))
    unchanged_rows = [
        (key, None, "seed") for key in range(seed_rows) if key not in (1, 2)
    ]
    expected = [(-1, 2, "last"), (1, 5, None), (2, 9, "seed"), *unchanged_rows]
    assert_same_rows(table.read().collect(), expected)
    assert (
        len({Path(file).parent for file in table.read().inputFiles()}) == folders_read
    )
    table.compact()
    assert_same_rows(table.read().collect(), expected)
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 1


def test_uncommitted_upsert_is_ignored_and_retry_is_idempotent(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), VERSIONED_SCHEMA, ["id"], ["version"])
    batch_df = create_literal_df(spark, [(1, 1, "first")], VERSIONED_SCHEMA)
    uncommitted_writer = batch_df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    uncommitted_writer.parquet(str(tmp_path / "0000000000-changes"))
    assert not table.exists()
    table.upsert(batch_df)
    table.upsert(batch_df)
    assert table.read().collect() == [(1, 1, "first")]


def test_materialize_writes_under_scratch_root(spark):
    [file] = scratch.materialize(spark.range(3).coalesce(1)).inputFiles()
    assert f"{scratch.get_scratch_root(spark)}/gridcast-" in file


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_root_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=context
    )
    assert scratch.get_scratch_root(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(SimpleNamespace(conf={}, sparkContext=context))
