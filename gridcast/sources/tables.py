"""Schemas and readers for source tables. Each is a Parquet file or directory named `<table>.parquet`."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

# Timestamps are timezone-naive and interpreted as UTC.
SCHEMAS = {
    "results": (
        "result_id bigint, race_id bigint, driver_id bigint, constructor_id bigint, grid int, "
        "position_order int, points double, laps int, finish_ms bigint, fastest_lap string, remark string"
    ),
    "races": (
        "race_id bigint, race_year int, race_round int, circuit_id bigint, race_name string, race_date date"
    ),
    "drivers": "driver_id bigint, dob string, nationality string, driver_name string",
    "constructors": "constructor_id bigint, nationality string, constructor_name string",
    "qualifying": (
        "race_id bigint, driver_id bigint, qualifying_position int, q1 string, q2 string, q3 string"
    ),
    "result_lines": (
        "line_id bigint, file_name string, line_no int, issued_at timestamp_ntz, line_text string"
    ),
    "scored_entries": (
        "run_id string, model_name string, race_id bigint, driver_id bigint, constructor_id bigint, "
        "actual_winner int, predicted_proba double, scored_at timestamp_ntz"
    ),
    "experiments": "experiment_id string, experiment_name string",
    "runs": (
        "run_id string, experiment_id string, run_name string, run_status string, "
        "started_at timestamp_ntz, ended_at timestamp_ntz"
    ),
    "run_params": "run_id string, param_key string, param_value string",
    "run_metrics": "run_id string, metric_key string, metric_value double, logged_at timestamp_ntz",
    "run_artifacts": "run_id string, artifact_name string, artifact_path string",
}

FILES_PER_BATCH = 1_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read a table as a stream of its existing and newly added files."""
    # The file source only accepts directories and globs; using a glob also matches a single-file table.
    glob_pattern = f"{data_dir}/{{{name}.parquet}}"
    # The default maxFileAge would skip late-arriving files more than a week older than the newest file.
    options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": "36500d"}
    return (
        spark.readStream.schema(SCHEMAS[name]).options(**options).parquet(glob_pattern)
    )


class RacingTables(NamedTuple):
    """The five source tables used to build features."""

    results: DataFrame
    races: DataFrame
    drivers: DataFrame
    constructors: DataFrame
    qualifying: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> RacingTables:
        """Read the five Parquet tables lazily. Only those referenced by a query plan are scanned."""
        return cls(*(read_table(spark, data_dir, name) for name in cls._fields))
