"""Skew-tolerant joins against lookup tables that have one row per join key."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.operators.sizing import (
    is_small_input,
    get_shuffle_partitions,
    get_source_bytes,
)

MAX_BROADCAST_KEYS = 2_000_000

_MAX_SOURCE_BYTES_PER_HASH_TABLE = 16 * 1024**2


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Enrich `df` with the non-key columns of a stored lookup table.

    Spark broadcasts the lookup table if its estimated size is small. Otherwise it shuffles, and adaptive query
    execution splits skewed partitions across tasks. Null keys match nothing unless `match_nulls` is set.
    """
    if match_nulls:
        return _join_on(df, lookup_df, keys, how, ["{ours} <=> {theirs}"])
    return df.join(lookup_df, list(keys), how)


def lookup_join_aggregated(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Like `lookup_join`, for a lookup table that was just aggregated by `keys` and may be as large as `df`.

    Spark skips skew handling when a join shares its partitioning with an aggregate, so redundant join keys
    are added to prevent that. It also underestimates narrow projections of large tables, so the join strategy
    is chosen from the source size: broadcast, shuffled hash, or sort-merge, which can spill to disk.
    """
    if not is_small_input(lookup_df):
        fits_in_memory = (
            get_source_bytes(lookup_df)
            <= get_shuffle_partitions(lookup_df) * _MAX_SOURCE_BYTES_PER_HASH_TABLE
        )
        lookup_df = lookup_df.hint("shuffle_hash" if fits_in_memory else "merge")
    return _join_on(
        df,
        lookup_df,
        keys,
        how,
        ["{ours} = {theirs}", "isnull({ours}) = isnull({theirs})"],
    )


def prefilter_lookup_table(
    lookup_df: DataFrame, df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Semi-join a large lookup table to the keys of a small batch `df`, so unmatched rows are not shuffled."""
    if df.isStreaming or is_small_input(lookup_df) or not is_small_input(df):
        return lookup_df
    return lookup_df.join(F.broadcast(df.select(*keys)), list(keys), "left_semi")


def make_batch_key_filter(
    batch_df: DataFrame,
    keys: Sequence[str],
    max_broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that filters out history rows that cannot match the batch, without a shuffle.

    Each numeric key's min/max range is pushed down to the scan to skip row groups. If the batch has at most
    `max_broadcast_keys` rows, its keys are also broadcast for a semi join; a larger batch justifies a shuffle join.
    """
    batch_keys_df = batch_df.select(*keys).dropna()
    key_count, *key_ranges = batch_keys_df.agg(
        F.count("*"), *(F.array(F.min(key), F.max(key)) for key in keys)
    ).first()

    def filter_history(history_df: DataFrame) -> DataFrame:
        for key, (min_value, max_value) in zip(keys, key_ranges, strict=True):
            history_df = history_df.filter(F.col(key).between(min_value, max_value))
        return (
            history_df.join(F.broadcast(batch_keys_df), list(keys), "left_semi")
            if key_count <= max_broadcast_keys
            else history_df
        )

    return filter_history


def _join_on(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    condition_templates: Sequence[str],
) -> DataFrame:
    """Join on every SQL condition template applied to every key, then drop the lookup table's key columns."""
    aliases = {key: f"_lookup_{key}" for key in keys}
    predicates = [
        template.format(ours=f"`{key}`", theirs=f"`{alias}`")
        for template in condition_templates
        for key, alias in aliases.items()
    ]
    joined_df = df.join(
        lookup_df.withColumnsRenamed(aliases), F.expr(" AND ".join(predicates)), how
    )
    return joined_df.drop(*aliases.values())
