"""Storage for experiments, runs, parameters, metrics and artifacts under one root directory.

Every write takes a DataFrame, so logging a million runs takes no more Spark jobs than logging one. Writes are
append-only, so runs can log concurrently, and old directories are compacted to keep listings small. A run's
row in `runs` is written last, so a reader that sees it as finished also sees everything it logged.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.concurrency import run_concurrently
from gridcast.functions.dates import timestamp_literal, utc_now
from gridcast.operators.joins import lookup_join
from gridcast.scratch import materialize
from gridcast.sources.appends import FAN_OUT, AppendTable
from gridcast.sources.files import exists
from gridcast.sources.literals import create_literal_df
from gridcast.sources.tables import SCHEMAS
from gridcast.tracking.records import (
    FAILED,
    FINISHED,
    PARAM_KEYS,
    RUN_ORDER,
    RUNNING,
    get_latest_metrics,
    filter_finished_runs,
    filter_artifacts_with_location,
    get_unambiguous_params,
)

_SCHEMAS = {
    **SCHEMAS,
    "run_starts": SCHEMAS["runs"],
    "run_param_conflicts": SCHEMAS["run_params"],
}


@dataclass(frozen=True)
class RunStore:
    """The tracking tables under `root`, with the same names and schemas as those in a data directory."""

    spark: SparkSession
    root: str
    fan_out: int = FAN_OUT

    @classmethod
    def existing(cls, spark: SparkSession, root: str) -> RunStore:
        """Open an existing store. Raises FileNotFoundError so a mistyped root is not read as an empty store."""
        if not exists(spark, root):
            raise FileNotFoundError(f"There is no run store at {root}")
        return cls(spark, root)

    def table(self, name: str) -> AppendTable:
        """Return the `AppendTable` backing a tracking table."""
        return AppendTable(
            self.spark, f"{self.root}/{name}", _SCHEMAS[name], self.fan_out
        )

    def read(self, table: str) -> DataFrame:
        """Return a tracking table's current rows, or an empty DataFrame if nothing has been written."""
        return self.table(table).read()

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows as is, for example to import another store's history."""
        self.table(table).append(df)

    def append_values(self, table: str, rows: Sequence[tuple]) -> None:
        """Append a small number of Python tuples as a single file."""
        self.append(
            table, create_literal_df(self.spark, rows, _SCHEMAS[table]).coalesce(1)
        )

    def runs(self) -> DataFrame:
        """Return one row per run, including runs that started but have not ended."""
        ended_runs = self.read("runs")
        return ended_runs.unionByName(
            self.read("run_starts").join(ended_runs, "run_id", "left_anti")
        )

    def newest_finished_run(self) -> str | None:
        """Return the ID of the most recently started finished run, or None if no run has finished."""
        latest_run = (
            filter_finished_runs(self.read("runs"))
            .orderBy(*map(F.desc, RUN_ORDER))
            .first()
        )
        return latest_run.run_id if latest_run else None

    def ensure_experiments(self, experiments: DataFrame) -> None:
        """Insert each distinct `experiment_name` that does not exist yet. Existing experiments keep their IDs.

        New IDs are hashes of the name, so a retried task produces the same ID.
        """
        names = experiments.select("experiment_name").dropna().distinct()
        new_names = names.join(self.read("experiments"), "experiment_name", "left_anti")
        self.append(
            "experiments",
            new_names.withColumn("experiment_id", F.sha2("experiment_name", 256)),
        )

    def ensure_experiment(self, name: str) -> str:
        """Return the ID of the named experiment, creating it if it does not exist."""
        experiment = (
            self.read("experiments").filter(F.col("experiment_name") == name).first()
        )
        if experiment:
            return experiment.experiment_id
        experiment_id = hashlib.sha256(name.encode()).hexdigest()
        self.append_values("experiments", [(experiment_id, name)])
        return experiment_id

    @contextmanager
    def start_run(
        self, experiment_id: str, run_name: str, run_id: str | None = None
    ) -> Iterator[Run]:
        """Start a run and mark it finished on exit. If the block raises, mark it failed and re-raise."""
        run = Run(self, run_id or uuid4().hex)
        started_at = utc_now()

        def log_status(table: str, status: str, ended_at: datetime | None) -> None:
            self.append_values(
                table,
                [(run.run_id, experiment_id, run_name, status, started_at, ended_at)],
            )

        log_status("run_starts", RUNNING, None)
        try:
            yield run
        except BaseException:
            log_status("runs", FAILED, utc_now())
            raise
        log_status("runs", FINISHED, utc_now())

    def log_params(self, params: DataFrame) -> None:
        """Log each parameter once per run, skipping nulls and previously logged values.

        If a parameter has multiple distinct values, they are all written to `run_param_conflicts` instead.
        A value that conflicts with an existing one is also written there, leaving the existing value unchanged.
        """
        existing_df = self.read("run_params").unionByName(
            self.read("run_param_conflicts")
        )
        incoming_df = (
            params.select(*existing_df.columns).dropna(subset="param_value").distinct()
        )
        new_df = materialize(
            incoming_df.join(existing_df, existing_df.columns, "left_anti")
        )
        unambiguous_keys = get_unambiguous_params(
            new_df.unionByName(existing_df)
        ).select(*PARAM_KEYS)
        join_type_by_table = {
            "run_params": "left_semi",
            "run_param_conflicts": "left_anti",
        }
        write_tasks = [
            partial(
                self.append,
                table,
                lookup_join(new_df, unambiguous_keys, PARAM_KEYS, how),
            )
            for table, how in join_type_by_table.items()
        ]
        run_concurrently(self.spark, write_tasks)

    def log_metrics(self, metrics: DataFrame) -> None:
        """Log metrics from a wide DataFrame with `run_id` and one column per metric."""
        unpivoted_df = metrics.unpivot("run_id", None, "metric_key", "metric_value")
        self.append(
            "run_metrics",
            unpivoted_df.withColumn("logged_at", timestamp_literal(utc_now())),
        )

    def metrics(self, run_id: str) -> dict[str, float]:
        """Return the latest finite value of each metric for a run."""
        run_metrics = self.read("run_metrics").filter(F.col("run_id") == run_id)
        return {
            row.metric_key: row.metric_value
            for row in get_latest_metrics(run_metrics).collect()
        }

    def new_artifact_path(self, name: str) -> str:
        """Generate a unique artifact path in the store."""
        return f"{self.root}/artifacts/{name}/{uuid4().hex}"

    def index_artifact(self, run_ids: DataFrame, name: str, path: str) -> None:
        """Register an artifact for each of the runs. The artifact must already be fully written."""
        artifact_cols = {"artifact_name": F.lit(name), "artifact_path": F.lit(path)}
        self.append("run_artifacts", run_ids.withColumns(artifact_cols))

    def log_table_artifact(self, run_ids: DataFrame, name: str, df: DataFrame) -> None:
        """Log each run's rows as an artifact, stored in one shared table rather than a directory per run."""
        path = self.new_artifact_path(name)
        df.write.parquet(path)
        self.index_artifact(run_ids, name, path)

    def artifact_path(self, run_id: str, name: str) -> str:
        """Return the path of a run's artifact. Raises LookupError if the run has no artifact with that name."""
        predicate = (F.col("run_id") == run_id) & (F.col("artifact_name") == name)
        row = (
            filter_artifacts_with_location(self.read("run_artifacts"))
            .filter(predicate)
            .orderBy("artifact_path")
            .first()
        )
        if row is None:
            raise LookupError(f"Run {run_id} has no artifact named {name!r}")
        return row.artifact_path

    def read_table_artifact(self, run_id: str, name: str) -> DataFrame:
        """Read the rows that `log_table_artifact` logged for a run."""
        return self.spark.read.parquet(self.artifact_path(run_id, name)).filter(
            F.col("run_id") == run_id
        )


@dataclass(frozen=True)
class Run:
    """An active run."""

    store: RunStore
    run_id: str

    def id_frame(self) -> DataFrame:
        """Return the run ID as a single-row DataFrame, for use with the store's bulk methods."""
        return create_literal_df(self.store.spark, [(self.run_id,)], "run_id string")

    def log_params(self, params: Mapping[str, object]) -> None:
        """Log the run's hyperparameters as strings."""
        rows = [(self.run_id, key, str(value)) for key, value in params.items()]
        self.store.append_values("run_params", rows)
