"""Exact stratified splits and folds, and balanced class weights.

Rows are ordered by a seeded hash of their unique key, and each class is split at fixed ranks in that order.
Only the boundary rows are looked up: a histogram of the hashes identifies the buckets that contain a
boundary, and only those buckets are ranked. Rows are then assigned by comparison with literals, so the full
dataset is never shuffled and the result does not depend on row order or partitioning.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from gridcast.functions.numbers import to_indicator
from gridcast.operators.sizing import get_source_bytes

CLASSES = (0, 1)


def stratified_split(
    rows: DataFrame, label: str, key: str, test_share: float = 0.25, seed: int = 42
) -> DataFrame:
    """Add a `split_name` column of "train" or "test", with per-class sizes from `compute_test_sizes`.

    The input is scanned twice here and again when the result is evaluated, so it should be cheap to read.
    """
    if not 0 < test_share < 1:
        raise ValueError(f"The test share must lie between 0 and 1, not {test_share}")

    def get_boundary_ranks(class_counts: Mapping[int, int]) -> dict[int, list[int]]:
        validate_class_sizes(class_counts, 2)
        return {
            class_id: [size]
            for class_id, size in compute_test_sizes(class_counts, test_share).items()
        }

    split_index = _split_index(rows, label, key, seed, get_boundary_ranks)
    return rows.withColumn(
        "split_name", F.when(split_index == 0, "test").otherwise("train")
    )


def stratified_folds(
    rows: DataFrame, label: str, key: str, folds: int = 5, seed: int = 42
) -> DataFrame:
    """Add a 1-based `fold` column. Within each class, fold sizes differ by at most one row."""

    def get_boundary_ranks(class_counts: Mapping[int, int]) -> dict[int, list[int]]:
        validate_class_sizes(class_counts, folds)
        return {
            class_id: [size * fold // folds for fold in range(1, folds)]
            for class_id, size in class_counts.items()
        }

    return rows.withColumn(
        "fold", _split_index(rows, label, key, seed, get_boundary_ranks) + 1
    )


def compute_test_sizes(
    class_counts: Mapping[int, int], test_share: float
) -> dict[int, int]:
    """Return the number of test rows for each class.

    The total test size is rounded up. Training rows are allocated in proportion to the class sizes using
    the largest remainder method, with ties going to the lower class label.
    """
    total = sum(class_counts.values())
    train_total = total - math.ceil(total * Fraction(str(test_share)))
    train_sizes = {
        class_id: train_total * size // total for class_id, size in class_counts.items()
    }
    classes_by_remainder = sorted(
        class_counts,
        key=lambda class_id: (
            -(train_total * class_counts[class_id] % total),
            class_id,
        ),
    )
    for class_id in classes_by_remainder[: train_total - sum(train_sizes.values())]:
        train_sizes[class_id] += 1
    return {
        class_id: size - train_sizes[class_id]
        for class_id, size in class_counts.items()
    }


def class_sizes(rows: DataFrame, label: str) -> dict[int, int]:
    """Count the rows in each class."""
    counts = rows.agg(
        *(F.count_if(F.col(label) == class_id) for class_id in CLASSES)
    ).first()
    return dict(zip(CLASSES, counts, strict=True))


def validate_class_sizes(class_counts: Mapping[int, int], min_size: int) -> None:
    """Raise a ValueError if any class has fewer than `min_size` rows."""
    for class_id, size in class_counts.items():
        if size < min_size:
            raise ValueError(
                f"Class {class_id} has {size} row(s), but at least {min_size} are needed"
            )


def compute_class_weights(class_counts: Mapping[int, int]) -> dict[int, float]:
    """Compute balanced weights: each class has the same total weight, and row weights sum to the row count."""
    validate_class_sizes(class_counts, 1)
    return {
        class_id: sum(class_counts.values()) / (len(class_counts) * size)
        for class_id, size in class_counts.items()
    }


def with_balanced_weights(
    rows: DataFrame, label: str, class_counts: Mapping[int, int] | None = None
) -> DataFrame:
    """Add a `weight` column from `compute_class_weights`. Pass `class_counts` to avoid recounting the classes."""
    weights = compute_class_weights(class_counts or class_sizes(rows, label))
    return rows.withColumn(
        "weight", F.when(F.col(label) == 1, weights[1]).otherwise(weights[0])
    )


def _split_index(
    rows: DataFrame,
    label: str,
    key: str,
    seed: int,
    get_boundary_ranks: Callable[[Mapping[int, int]], Mapping[int, Sequence[int]]],
) -> Column:
    """Build each row's zero-based split index. `get_boundary_ranks` maps class counts to per-class split points."""
    key_hash = F.xxhash64(F.lit(seed), key)
    hashed_df = rows.select(
        F.col(label).alias("label"),
        F.shiftright(key_hash, 64 - _choose_bucket_bits(rows)).alias("bucket"),
        key_hash.alias("draw"),
        F.col(key).alias("key"),
    )
    histogram = (
        hashed_df.groupBy("label", "bucket")
        .count()
        .toArrow()
        .to_pandas()
        .sort_values("bucket")
    )
    buckets_by_class = {
        class_id: histogram[histogram["label"] == class_id] for class_id in CLASSES
    }
    boundary_ranks = get_boundary_ranks(
        {
            class_id: int(buckets["count"].sum())
            for class_id, buckets in buckets_by_class.items()
        }
    )

    boundary_positions = []
    for class_id, buckets in buckets_by_class.items():
        bucket_offsets = (
            np.cumsum(buckets["count"].to_numpy()) - buckets["count"].to_numpy()
        )
        for rank in boundary_ranks[class_id]:
            index = np.searchsorted(bucket_offsets, rank, side="right") - 1
            boundary_positions.append(
                (
                    class_id,
                    int(buckets["bucket"].iloc[index]),
                    int(rank - bucket_offsets[index]) + 1,
                )
            )

    split_index = F.lit(0)
    row_label = F.col(label)
    row_key = F.col(key)
    for boundary in _fetch_rows_at_positions(hashed_df, boundary_positions):
        is_at_or_after_boundary = (key_hash > boundary.draw) | (
            (key_hash == boundary.draw) & (row_key >= boundary.key)
        )
        split_index += to_indicator(
            (row_label == boundary.label) & is_at_or_after_boundary
        )
    return split_index


def _choose_bucket_bits(rows: DataFrame) -> int:
    """Target about one bucket per MiB, clamped to 256-65,536, to keep both the buckets and the histogram small."""
    return min(max((get_source_bytes(rows) // 2**20).bit_length(), 8), 16)


def _fetch_rows_at_positions(
    hashed_df: DataFrame, positions: Sequence[tuple[int, int, int]]
) -> list[Row]:
    """Collect the row at each (class, bucket, position within the bucket), if it exists."""
    row_number = F.row_number().over(
        Window.partitionBy("label", "bucket").orderBy("draw", "key")
    )
    predicate = " OR ".join(
        f"(label = {class_id} AND bucket = {bucket} AND position = {position})"
        for class_id, bucket, position in positions
    )
    candidates_df = hashed_df.where(
        F.col("bucket").isin([bucket for _, bucket, _ in positions])
    )
    return candidates_df.withColumn("position", row_number).where(predicate).collect()
