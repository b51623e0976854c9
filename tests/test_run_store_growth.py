"""Tests that run store listings stay cheap as the store grows and that maintenance compacts it without data loss."""

from datetime import datetime, timedelta
from functools import partial
from pathlib import Path

import pytest

from gridcast.concurrency import run_concurrently
from gridcast.plans.maintenance import get_archive_store, maintain_run_store
from gridcast.sources import appends
from gridcast.sources.appends import AppendTable
from gridcast.sources.files import list_names
from gridcast.sources.literals import create_literal_df
from gridcast.tracking.store import RunStore
from tests.support import assert_same_rows, run_sql

LATEST_TIMESTAMP = datetime(2025, 3, 20)
RETENTION_CUTOFF = LATEST_TIMESTAMP - timedelta(hours=720)
EXPIRED_TIMESTAMP = RETENTION_CUTOFF - timedelta(microseconds=1)
NAN = float("nan")


def test_lookup_lists_few_directories_after_many_concurrent_writes(
    spark, tmp_path, monkeypatch
):
    store = RunStore(spark, str(tmp_path), fan_out=3)
    records = [(f"run{i}", "model", f"at{i}") for i in range(45)]
    writes = [partial(store.append_values, "run_artifacts", [row]) for row in records]
    run_concurrently(spark, writes, at_once=2)
    assert_same_rows(store.read("run_artifacts").collect(), records)
    assert_same_rows(run_sql(store.root, "FROM run_artifacts").fetchall(), records)

    list_calls = []
    monkeypatch.setattr(
        appends,
        "list_names",
        lambda *args: list_calls.append(args) or list_names(*args),
    )
    assert store.artifact_path("run1", "model") == "at1"
    assert len(list_calls) <= 16 and len(store.table("run_artifacts").parts()) <= 11


def test_failed_append_leaves_table_unchanged(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path / "numbers"), "id int")
    table.append(spark.range(2))
    with pytest.raises(Exception, match="CAST_OVERFLOW"):
        table.append(spark.range(2**31 - 4, 2**31 + 1))
    assert_same_rows(table.read().collect(), [(0,), (1,)])


def test_replace_rejects_stale_snapshot_and_preserves_later_append(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path / "numbers"), "id int")
    parts, snapshot_df = table.parts(), table.read()
    table.append(spark.range(1))
    with pytest.raises(RuntimeError, match="changed"):
        table.replace(parts, snapshot_df)
    assert table.read().collect() == [(0,)]


def test_maintenance_recovers_from_interruption_and_is_idempotent(spark, tmp_path):
    store = RunStore(spark, str(tmp_path))
    referenced_runs_df = create_literal_df(spark, [("cited",)] * 2, "run_id string")
    runs = [
        (run_id, experiment, None, status, started_at, None)
        for run_id, experiment, status, started_at in [
            ("expired", "a", "KILLED", EXPIRED_TIMESTAMP),
            ("cited", "a", "FAILED", EXPIRED_TIMESTAMP),
            ("recent", "b", "FAILED", RETENTION_CUTOFF),
            ("misspelt", "b", "failed", EXPIRED_TIMESTAMP),
            ("newest", "b", "FINISHED", LATEST_TIMESTAMP),
        ]
    ]
    metrics = [
        (run_id, "f1", value, EXPIRED_TIMESTAMP)
        for run_id in ("expired", "cited", "unknown")
        for value in (NAN, None)
    ]
    store.append_values("runs", runs)
    for _ in range(2):
        store.append_values("run_metrics", metrics)

    def raise_storage_error(*_):
        raise OSError("The storage is unreachable")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError):
        patch.setattr(AppendTable, "replace", raise_storage_error)
        maintain_run_store(spark, store.root, referenced_runs_df)
    assert_same_rows(
        maintain_run_store(spark, store.root, referenced_runs_df).collect(),
        [
            ("runs", "a", 2, 1, 1, 0),
            ("runs", "b", 3, 0, 3, 0),
            ("run_metrics", "a", 8, 4, 2, 2),
            ("run_metrics", None, 4, 0, 2, 2),
        ],
    )
    assert_same_rows(
        get_archive_store(store).read("run_metrics").collect(), metrics[:2] * 2
    )
    assert_same_rows(store.read("run_metrics").collect(), metrics[2:])
    assert len(store.read("run_metrics").inputFiles()) == 1
    files_before = set(Path(store.root).rglob("*"))
    maintain_run_store(spark, store.root, referenced_runs_df)
    assert set(Path(store.root).rglob("*")) == files_before
