"""Minimum, latest and top-N selection per key. Each operator reduces rows map-side, before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def min_per_key(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return the minimum non-null value per key. Rows with a null key are dropped."""
    return (
        df.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(F.min(value_col).alias(output_col))
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest version. Null versions sort lowest."""
    non_key_cols = [name for name in df.columns if name not in keys]
    latest_df = df.groupBy(*keys).agg(
        F.max_by(F.struct(*non_key_cols), F.struct(*version_cols)).alias("_row")
    )
    return latest_df.select(
        *(name if name in keys else f"_row.{name}" for name in df.columns)
    )


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top `n` rows per key, numbered from 1 in `rank_col`.

    Spark plans a filtered `row_number` as a window group limit on both sides of the shuffle, so each task
    shuffles at most `n` rows per key, even for skewed keys.
    """
    ranked_df = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.filter(F.col(rank_col) <= n)
