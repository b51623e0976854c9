"""Test helpers for comparing results, plus slow but simple reference implementations of the statistics."""

import math
from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path
from typing import NamedTuple

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row, SparkSession

from gridcast.sources.tables import SCHEMAS

LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
    "DOUBLE[]": "array<double>",
    "VARCHAR[]": "array<string>",
    "MAP(VARCHAR, VARCHAR)": "map<string,string>",
    "MAP(VARCHAR, DOUBLE)": "map<string,double>",
}


def start_test_session() -> SparkSession:
    """Start a local SparkSession in a non-UTC time zone with daylight saving, which must not affect results."""
    return (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.log.level", "ERROR")
        .getOrCreate()
    )


def run_sql(data_dir: str, sql: str) -> duckdb.DuckDBPyConnection:
    """Run a DuckDB query against the Parquet tables in a data directory."""
    connection = duckdb.connect()
    for table_name in SCHEMAS:
        path = Path(data_dir) / f"{table_name}.parquet"
        if path.exists():
            files = path / "**" / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM read_parquet('{files}')"
            )
    return connection.execute(sql)


def run_sql_to_pandas(data_dir: str, sql: str) -> pd.DataFrame:
    """Return the result of `run_sql` as a pandas DataFrame."""
    return run_sql(data_dir, sql).df()


def to_pandas(df: DataFrame) -> pd.DataFrame:
    """Convert a Spark DataFrame to pandas via Arrow."""
    return df.toArrow().to_pandas()


class Outcome(NamedTuple):
    """The column types, collected rows and executed plan of a DataFrame."""

    dtypes: list[tuple[str, str]]
    rows: list[Row]
    plan: str

    @classmethod
    def of(cls, df: DataFrame) -> "Outcome":
        return cls(
            df.dtypes, df.collect(), df._jdf.queryExecution().executedPlan().toString()
        )

    def to_pandas(self) -> pd.DataFrame:
        return pd.DataFrame(self.rows, columns=[name for name, _ in self.dtypes])


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run an action and return the total number of shuffle records written by its stages."""
    context = spark.sparkContext._jsc.sc()

    def get_next_stage_id() -> int:
        return context.dagScheduler().nextStageId()

    first_stage_id = get_next_stage_id()
    action()
    context.listenerBus().waitUntilEmpty()
    stages = (
        context.statusStore().lastStageAttempt(stage_id)
        for stage_id in range(first_stage_id, get_next_stage_id())
    )
    return sum(stage.shuffleWriteRecords() for stage in stages)


def run_jobs_concurrently(
    spark: SparkSession, jobs: Iterable[Callable], data_dir: str
) -> dict[Callable, Future[Outcome]]:
    """Run jobs in a thread pool, since on small tables each one spends most of its time waiting on Spark."""
    with ThreadPoolExecutor(6) as pool:
        return {
            job: pool.submit(lambda job: Outcome.of(job(spark, data_dir)), job)
            for job in jobs
        }


def assert_matches_sql(
    actual: DataFrame | Outcome, data_dir: str, sql: str, ordered: bool = False
) -> None:
    """Assert that the result has the same column names, types and rows as the DuckDB query."""
    outcome = actual if isinstance(actual, Outcome) else Outcome.of(actual)
    expected = run_sql(data_dir, sql)
    assert outcome.dtypes == [
        (name, _SPARK_TYPES[str(duckdb_type)])
        for name, duckdb_type, *_ in expected.description
    ]
    assert_same_rows(outcome.rows, expected.fetchall(), ordered)


def assert_same_rows(actual, expected, ordered: bool = False) -> None:
    """Assert that two collections contain the same rows, including duplicates, within floating-point tolerance."""
    actual = list(map(tuple, actual))
    expected = list(map(tuple, expected))
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} is not {right}"
    assert len(actual) == len(expected)


def compute_pairwise_outcomes(labels, scores) -> np.ndarray:
    """Compare every (positive, negative) pair: 1 if the positive scores higher, 0.5 for a tie, otherwise 0."""
    labels = np.asarray(labels)
    scores = np.asarray(scores, dtype=float)
    return (np.sign(scores[labels == 1, None] - scores[None, labels == 0]) + 1) / 2


def brute_force_auc(labels, scores) -> float | None:
    """Compute ROC AUC over all (positive, negative) pairs, or return None if either class is missing."""
    outcomes = compute_pairwise_outcomes(labels, scores)
    return float(outcomes.mean()) if outcomes.size else None


class ReferenceLogisticRegression:
    """L2-regularized logistic regression, fitted in memory by iteratively reweighted least squares (IRLS)."""

    def __init__(self, features, labels, c: float = 1.0, balanced: bool = True) -> None:
        features = np.asarray(features, dtype=float)
        labels = np.asarray(labels)
        weights = (
            c
            * (len(labels) / (2 * np.bincount(labels)) if balanced else np.ones(2))[
                labels
            ]
        )
        self._origin = np.median(features, axis=0)
        design = self._design(features)
        ridge = np.diag([1.0] * features.shape[1] + [0.0])
        self._solution = np.zeros(design.shape[1])
        for _ in range(200):
            proba = self.probability(features)
            gradient = design.T @ (weights * (proba - labels)) + ridge @ self._solution
            hessian = (
                design.T @ (design * (weights * proba * (1 - proba))[:, None]) + ridge
            )
            self._solution -= np.linalg.solve(hessian, gradient) / 2
        self.slopes = self._solution[:-1]
        self.intercept = self._solution[-1] - self.slopes @ self._origin
        self.objective = (
            weights @ self.losses(features, labels) + self.slopes @ self.slopes / 2
        )

    def log_odds(self, features) -> np.ndarray:
        return self._design(features) @ self._solution

    def probability(self, features) -> np.ndarray:
        return np.exp(-np.logaddexp(0, -self.log_odds(features)))

    def losses(self, features, labels) -> np.ndarray:
        return np.logaddexp(0, (1 - 2 * np.asarray(labels)) * self.log_odds(features))

    def _design(self, features) -> np.ndarray:
        return np.column_stack(
            [np.asarray(features, dtype=float) - self._origin, np.ones(len(features))]
        )


def _values_match(ours, theirs) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        both_nan = math.isnan(ours) and math.isnan(theirs)
        return both_nan or math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-12)
    return ours == theirs


def _sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float | dict)]
    return exact_values, [
        f"{value + 0.0:.12e}" for value in row if isinstance(value, float)
    ]
