"""Filtering and deduplication of tracking records to handle retries, corrections and invalid values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.functions.numbers import is_finite
from gridcast.operators.ranking import latest_per_key

RUNNING = "RUNNING"
FINISHED = "FINISHED"
FAILED = "FAILED"
KILLED = "KILLED"
MODEL, CONFUSION_MATRIX, ROC_CURVE = ARTIFACTS = (
    "model",
    "confusion_matrix",
    "roc_curve",
)
PARAM_KEYS = ["run_id", "param_key"]
RUN_ORDER = ["started_at", "run_id"]


def filter_finished_runs(runs: DataFrame) -> DataFrame:
    """Return the runs that finished successfully."""
    return runs.filter(F.col("run_status") == FINISHED)


def get_latest_finished_runs(runs: DataFrame) -> DataFrame:
    """Return the latest finished run per experiment and run name. Unnamed runs are excluded."""
    named_runs = filter_finished_runs(runs).filter(F.col("run_name").isNotNull())
    return latest_per_key(named_runs, ["experiment_id", "run_name"], RUN_ORDER)


def filter_finite_metrics(run_metrics: DataFrame) -> DataFrame:
    """Return the metric records with a finite value."""
    return run_metrics.filter(is_finite(F.col("metric_value")))


def get_latest_metrics(run_metrics: DataFrame) -> DataFrame:
    """Return the latest finite value per run and metric, breaking timestamp ties by the highest value."""
    finite_df = filter_finite_metrics(run_metrics)
    return latest_per_key(
        finite_df, ["run_id", "metric_key"], ["logged_at", "metric_value"]
    ).drop("logged_at")


def get_unambiguous_params(run_params: DataFrame) -> DataFrame:
    """Return the parameters for which a run logged exactly one distinct non-null value."""
    min_max_df = run_params.groupBy(*PARAM_KEYS).agg(
        F.min("param_value").alias("param_value"),
        F.max("param_value").alias("greatest"),
    )
    return min_max_df.filter(F.col("param_value") == F.col("greatest")).drop("greatest")


def filter_artifacts_with_location(run_artifacts: DataFrame) -> DataFrame:
    """Return the artifact records with a non-null path."""
    return run_artifacts.filter(F.col("artifact_path").isNotNull())
