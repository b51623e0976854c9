"""Run store maintenance: archive old failed or killed runs, deduplicate records and compact tables."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.concurrency import run_concurrently
from gridcast.operators.joins import lookup_join
from gridcast.operators.reshape import union_all
from gridcast.plans.scores import RUN_KEYS
from gridcast.scratch import materialize
from gridcast.tracking.records import FAILED, KILLED
from gridcast.tracking.store import RunStore

RETENTION = timedelta(hours=720)

# Process `runs` last: while an expired run is still listed there, a retry can find its remaining records.
_RUN_DETAIL_TABLES = ("run_params", "run_metrics", "run_artifacts")
_TABLES = (*_RUN_DETAIL_TABLES, "runs")


def get_archive_store(store: RunStore) -> RunStore:
    """Return the store's archive, which is itself a run store that reports can read."""
    return RunStore(store.spark, f"{store.root}/archive")


def maintain_run_store(
    spark: SparkSession,
    root: str,
    predictions: DataFrame,
    retention: timedelta = RETENTION,
) -> DataFrame:
    """Archive expired runs, deduplicate and compact the tables, and report row counts per table and experiment.

    A run expires if it failed or was killed, started more than `retention` before the latest run, and is not
    referenced by any `run_id` in `predictions`. Records are archived before they are deleted, so an
    interrupted job loses no data and is safe to retry. Concurrent writes to the store are not allowed.
    """
    store = RunStore.existing(spark, root)
    original_dfs = {table: store.read(table) for table in _TABLES}
    expired = materialize(
        _find_expired_runs(original_dfs["runs"], predictions, retention)
    )
    maintain_table = partial(_archive_and_compact_table, store, expired=expired)
    run_concurrently(
        spark,
        [
            partial(maintain_table, table)
            for table in (*_RUN_DETAIL_TABLES, "run_starts")
        ],
    )
    maintain_table("runs")

    def read_archived(table: str) -> DataFrame:
        return lookup_join(
            get_archive_store(store).read(table), expired, RUN_KEYS, "left_semi"
        )

    def count_by_run(table: str, state: str, df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*RUN_KEYS)
            .count()
            .withColumns({"table_name": F.lit(table), "state": F.lit(state)})
        )

    states = {
        "before": original_dfs,
        "archived": {table: read_archived(table) for table in _TABLES},
        "kept": {table: store.read(table) for table in _TABLES},
    }
    counts = union_all(
        count_by_run(table, state, states[state][table])
        for state in states
        for table in _TABLES
    )
    return (
        lookup_join(
            counts,
            original_dfs["runs"].select(*RUN_KEYS, "experiment_id").distinct(),
            RUN_KEYS,
        )
        .groupBy("table_name", "experiment_id")
        .agg(
            *(
                F.expr(f"sum(if(state = '{state}', count, 0)) AS rows_{state}")
                for state in states
            )
        )
        .withColumn(
            "repeats_dropped",
            F.expr("greatest(rows_before - rows_archived - rows_kept, 0)"),
        )
    )


def _find_expired_runs(
    runs: DataFrame, predictions: DataFrame, retention: timedelta
) -> DataFrame:
    cutoff = runs.agg((F.max("started_at") - F.lit(retention)).cast("string")).first()[
        0
    ]
    is_past_retention = F.col("started_at") < F.lit(cutoff).cast("timestamp_ntz")
    candidate_runs = runs.filter(
        F.col("run_status").isin(FAILED, KILLED) & is_past_retention
    ).select(*RUN_KEYS)
    return candidate_runs.join(
        predictions.select(*RUN_KEYS).distinct(), RUN_KEYS, "left_anti"
    )


def _archive_and_compact_table(store: RunStore, name: str, expired: DataFrame) -> None:
    """Archive a table's expired rows, then deduplicate and compact it. Skip the rewrite if nothing would change."""
    table = store.table(name)
    archive = get_archive_store(store).table(name)
    parts, df = table.parts(), table.read()
    already_archived = lookup_join(archive.read(), expired, RUN_KEYS, "left_semi")
    to_archive = materialize(
        lookup_join(df, expired, RUN_KEYS, "left_semi").exceptAll(already_archived)
    )
    if not to_archive.isEmpty():
        archive.append(to_archive)
    retained = lookup_join(df, expired, RUN_KEYS, "left_anti").distinct()
    if len(parts) > 1 or retained.count() < df.count():
        table.replace(parts, retained)
