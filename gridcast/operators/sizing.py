"""Helpers for tuning a plan to its input size, which is read from file statistics without running a job."""

from pyspark.sql import DataFrame

_MIN_BYTES_PER_TASK = 128 * 1024
_BYTES_PER_SPLIT = 128 * 1024**2


def get_source_bytes(df: DataFrame) -> int:
    """Return the total size in bytes of a batch DataFrame's sources, before filtering or column pruning."""
    leaf_nodes = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        leaf_nodes.apply(index).stats().sizeInBytes()
        for index in range(leaf_nodes.size())
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's number of shuffle partitions, before adaptive execution coalesces small ones."""
    return df.sparkSession._jconf.numShufflePartitions()


def is_small_input(df: DataFrame) -> bool:
    """Whether all that the frame reads is within `spark.sql.autoBroadcastJoinThreshold`.

    Spark would hand that much to every task anyway, so operators can skip stages that only spread the load.
    Switching automatic broadcasts off switches these shortcuts off too.
    """
    return get_source_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def spread(df: DataFrame) -> DataFrame:
    """Repartition a modest input before expensive per-row work, as a single row group would run in one task."""
    source_bytes = get_source_bytes(df)
    num_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism,
        source_bytes // _MIN_BYTES_PER_TASK,
    )
    return (
        df.repartition(num_partitions)
        if num_partitions > 1 and source_bytes <= _BYTES_PER_SPLIT
        else df
    )


def coalesce_if_small(df: DataFrame) -> DataFrame:
    """Coalesce a small DataFrame to one partition, so it is written as one file instead of one per core."""
    return df.coalesce(1) if is_small_input(df) else df
