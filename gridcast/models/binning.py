"""Feature binning for tree training, which only needs a small bin index for each feature value."""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.models.examples import Examples, feature_array
from gridcast.operators.ordered import OrderedGroups
from gridcast.operators.sampling import class_sizes, validate_class_sizes
from gridcast.scratch import new_scratch_dir
from gridcast.session import separate_session

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROWS_PER_BLOCK = 500_000
PACKED_SCHEMA = "size long, packed binary"

# Each tree batch reshuffles the rows, so delete its shuffle files on completion instead of waiting for GC.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class BinnedRows:
    """Materialized blocks, each a `packed` matrix with one row of bin indices per feature and a final label row.

    A value's bin index is the number of its feature's `thresholds` that are less than the value.
    """

    blocks: DataFrame
    partitions: int
    thresholds: list[np.ndarray]
    bins: int
    class_sizes: Mapping[int, int]

    @classmethod
    def of(cls, examples: Examples, bins: int) -> BinnedRows:
        """Bin the examples and write them as compressed blocks.

        The layout depends only on the row count, keys and values, because random sampling depends on it.
        """
        df, features, label, key = examples
        class_counts = class_sizes(df, label)
        validate_class_sizes(class_counts, 1)
        thresholds = find_thresholds(examples, bins)
        num_partitions = math.ceil(sum(class_counts.values()) / ROWS_PER_BLOCK)
        # Sort by the lowest-cardinality features first to produce long runs that compress well.
        sort_keys = [
            *sorted(range(len(features)), key=lambda index: len(thresholds[index])),
            len(features),
        ]

        def bin_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            chunks = []
            for batch in batches:
                block_ids, *values, labels = (
                    column.to_numpy() for column in batch.columns
                )
                chunks.append(
                    np.array(
                        [*map(np.searchsorted, thresholds, values), labels],
                        _bin_dtype(bins),
                    )
                )
            if chunks:
                matrix = np.hstack(chunks)
                sorted_matrix = matrix.take(np.lexsort(matrix[sort_keys[::-1]]), axis=1)
                yield pa.RecordBatch.from_pylist(
                    [{"block": int(block_ids[0]), **pack_bin_matrix(sorted_matrix)}]
                )

        columns = [F.col(name).cast("double") for name in (*features, label)]
        repartitioned = df.repartition(num_partitions, key, *features).select(
            F.spark_partition_id(), *columns
        )
        path = new_scratch_dir(df.sparkSession, "bins")
        schema = f"block long, {PACKED_SCHEMA}"
        repartitioned.mapInArrow(bin_partition, schema).write.parquet(path)
        blocks = (
            separate_session(df.sparkSession, _SHUFFLE_CLEANUP_CONF)
            .read.schema(schema)
            .parquet(path)
        )
        return cls(blocks, num_partitions, thresholds, bins, class_counts)


def find_thresholds(examples: Examples, bins: int) -> list[np.ndarray]:
    """Return the bin thresholds for each feature.

    Thresholds are the midpoints between distinct values or, if there are more than `bins` distinct values,
    between class-balanced quantile bins.
    """
    df, features, label, _ = examples
    values = df.select(F.posexplode(feature_array(features)), label).toDF(
        "feature", "value", "label"
    )
    counts = values.groupBy("feature", "value").agg(
        F.expr("count(*) - sum(label) AS zeros"),
        F.expr("sum(label) AS ones"),
        F.lit(1).alias("seen"),
    )
    cumulative = (
        OrderedGroups.of(counts, ["feature"], ["value"])
        .with_sums("zeros", "ones", "seen")
        .rows
    )
    quantile_sql = "((zeros_so_far - zeros / 2) / zeros_total + (ones_so_far - ones / 2) / ones_total) / 2"
    bin_index = F.expr(
        f"if(seen_total <= {bins}, seen_so_far, floor({quantile_sql} * {bins}))"
    )
    bin_ranges = sorted(
        cumulative.groupBy("feature", bin_index)
        .agg(F.min("value"), F.max("value"))
        .collect()
    )
    if not np.isfinite(np.array(bin_ranges, float)).all():
        raise ValueError("Features must not be null, NaN or infinite")
    by_feature = [
        [bounds for index, _, *bounds in bin_ranges if index == feature]
        for feature in range(len(features))
    ]
    return [
        np.array([(low + high) / 2 for (_, low), (high, _) in pairwise(ranges)])
        for ranges in by_feature
    ]


def pack_bin_matrix(matrix: np.ndarray) -> dict[str, object]:
    """Compress a bin matrix, with one column per training example, into the fields of `PACKED_SCHEMA`."""
    return {
        "size": matrix.shape[1],
        "packed": pa.compress(matrix.tobytes(), "zstd", asbytes=True),
    }


def unpack_bin_matrices(
    table: pa.Table | pa.RecordBatch, num_features: int, bins: int
) -> Iterator[np.ndarray]:
    """Decompress and yield the matrices produced by `pack_bin_matrix`, one at a time."""
    dtype = _bin_dtype(bins)
    num_rows = num_features + 1
    for size, packed in zip(table["size"].to_pylist(), table["packed"]):
        data = pa.decompress(
            packed.as_buffer(), size * num_rows * dtype.itemsize, "zstd", asbytes=True
        )
        yield np.frombuffer(data, dtype).reshape(num_rows, size)


def _bin_dtype(bins: int) -> np.dtype:
    return np.min_scalar_type(bins - 1)
