"""Per-group Platt scaling: fit a logistic regression of the label on the score's log-odds for each group.

Groups that fit in one task are hashed into buckets, and each bucket is solved in a vectorized batch. Larger
groups stay distributed, with one scan of their rows per Newton step. Both paths give the exact minimizer.
"""

import math
import sys
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.functions.metrics import clipped_log_odds, sigmoid
from gridcast.models.newton import minimize, row_terms
from gridcast.operators.row_blocks import RowBlocks
from gridcast.sources.literals import create_literal_df

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SCORE_EPSILON = 1e-6
ROWS_PER_TASK = 250_000
MAX_LARGE_GROUPS = 100_000

_SUMS_PER_GROUP = 7
_FIT_SCHEMA = "row_count long, slope double, intercept double, loss_before double, loss_after double"


def fit_recalibration(
    scored: DataFrame,
    key: str,
    label: str,
    score: str,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Fit a Platt scaling `slope` and `intercept` for each non-null key that has both classes.

    The objective is the total log loss plus half the squared slope. `loss_before` is the mean log loss of the
    raw scores, clipped to within `SCORE_EPSILON` of 0 and 1; `loss_after` is that of the calibrated scores.
    """
    spark = scored.sparkSession
    points = scored.select(
        key, clipped_log_odds(F.col(score), SCORE_EPSILON).alias("x"), label
    )
    key_ddl = f"{key} {points.dtypes[0][1]}"
    total_rows = points.count()
    # Raise the size limit for very large inputs so that at most MAX_LARGE_GROUPS groups can exceed it.
    size_limit = max(rows_per_task, math.ceil(total_rows / MAX_LARGE_GROUPS))
    sizes = points.groupBy(key).agg(
        F.count("*").alias("size"), F.sum(label).alias("positives")
    )
    large_groups = (
        sizes.filter(F.col("size") > size_limit).collect()
        if total_rows > size_limit
        else []
    )
    large_keys = create_literal_df(
        spark, [(group[key],) for group in large_groups], key_ddl
    )

    num_buckets = max(
        math.ceil(total_rows / size_limit), 4 * spark.sparkContext.defaultParallelism
    )
    small_fits = (
        points.join(F.broadcast(large_keys), key, "left_anti")
        .groupBy(F.pmod(F.xxhash64(key), F.lit(num_buckets)))
        .applyInArrow(_fit_bucket, f"{key_ddl}, {_FIT_SCHEMA}")
    )
    two_class_groups = [
        group for group in large_groups if 0 < group["positives"] < group["size"]
    ]
    if not two_class_groups:
        return small_fits

    group_ids = create_literal_df(
        spark,
        [(g[key], i) for i, g in enumerate(two_class_groups)],
        f"{key_ddl}, number int",
    )
    indexed_points = points.join(F.broadcast(group_ids), key).select(
        "number", "x", label
    )
    large_fits = _fit_distributed(
        indexed_points, np.array([group["size"] for group in two_class_groups])
    )
    rows = zip(
        [group[key] for group in two_class_groups],
        *(column.tolist() for column in large_fits.values()),
        strict=True,
    )
    return small_fits.unionByName(
        create_literal_df(spark, rows, f"{key_ddl}, {_FIT_SCHEMA}")
    )


def recalibrate_score(score: str) -> Column:
    """Return the calibrated probability. Each row must have its group's `slope` and `intercept` columns."""
    return sigmoid(
        F.col("slope") * clipped_log_odds(F.col(score), SCORE_EPSILON)
        + F.col("intercept")
    )


def _fit_bucket(points: pa.Table) -> pa.Table:
    """Fit all groups in one bucket together, skipping single-class groups."""
    keys = points[0].combine_chunks().dictionary_encode()
    group_ids, x, labels = (
        keys.indices.to_numpy(),
        points[1].to_numpy(),
        points[2].to_numpy(),
    )
    sizes = np.bincount(group_ids)
    positives = np.bincount(group_ids, labels)
    has_both_classes = (0 < positives) & (positives < sizes)
    row_mask = has_both_classes[group_ids]
    group_ids, x, labels = (
        (np.cumsum(has_both_classes) - 1)[group_ids[row_mask]],
        x[row_mask],
        labels[row_mask],
    )
    fits = _solve_coefficients(
        lambda coefficients: _compute_loss_and_derivatives(
            group_ids, x, labels, coefficients
        ),
        sizes[has_both_classes],
    )
    return pa.table(
        {points.column_names[0]: keys.dictionary.filter(has_both_classes), **fits}
    )


def _fit_distributed(
    indexed_points: DataFrame, sizes: np.ndarray
) -> dict[str, np.ndarray]:
    """Fit the large groups, indexed from 0, with one pass over their rows per Newton step."""
    with RowBlocks(indexed_points) as blocks:

        def compute_sums(coefficients: np.ndarray) -> np.ndarray:
            return blocks.sum(
                lambda block: _compute_loss_and_derivatives(*block, coefficients),
                (len(sizes), _SUMS_PER_GROUP),
            )

        return _solve_coefficients(compute_sums, sizes)


def _compute_loss_and_derivatives(
    group_ids: np.ndarray, x: np.ndarray, labels: np.ndarray, coefficients: np.ndarray
) -> np.ndarray:
    """Return the summed loss, gradient and Hessian for each group id."""
    group_ids = group_ids.astype(int, copy=False)
    loss, grad, hess = row_terms(
        coefficients[group_ids, 0] * x + coefficients[group_ids, 1], labels
    )
    terms = [loss, grad * x, grad, hess * x * x, hess * x, hess * x, hess]
    return np.column_stack(
        [np.bincount(group_ids, term, len(coefficients)) for term in terms]
    )


def _solve_coefficients(
    compute_sums: Callable[[np.ndarray], np.ndarray], sizes: np.ndarray
) -> dict[str, np.ndarray]:
    slope_only = np.tile([1.0, 0.0], (len(sizes), 1))
    solution = minimize(compute_sums, penalties=slope_only)
    slope, intercept = solution.coefficients.T
    return {
        "row_count": sizes,
        "slope": slope,
        "intercept": intercept,
        "loss_before": compute_sums(slope_only)[:, 0] / sizes,
        "loss_after": (solution.objective - slope**2 / 2) / sizes,
    }
