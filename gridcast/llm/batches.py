"""Helpers for processing Arrow batches of text in Python with bounded memory."""

from collections.abc import Callable, Iterator
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

_OUTPUT_BATCH_SIZE = 256


def apply_udf_with_setup(
    setup: Callable[[], Callable], return_type: str, *cols: Column
) -> Column:
    """Apply the function returned by `setup` to `cols` as an Arrow UDF with the DDL type `return_type`.

    `setup` runs once per task, so use it for expensive work such as loading a vocabulary. Data is transferred
    in Arrow batches, but only one input row and a few hundred results exist as Python objects at a time.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    @F.arrow_udf(spark_type)
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        row_fn = None
        for batch in batches:
            row_fn = row_fn or setup()
            results = (
                row_fn(*(value.as_py() for value in row))
                for row in zip(*batch.flatten())
            )
            while output_batch := list(islice(results, _OUTPUT_BATCH_SIZE)):
                yield pa.array(output_batch, arrow_type)

    return compute(
        F.struct(*(col.alias(f"argument_{index}") for index, col in enumerate(cols)))
    )


def split_batch_by_cost(
    batch: pa.RecordBatch, costs: np.ndarray, limit: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices whose total cost, excluding each slice's first row, is below `limit`."""
    slice_ids = np.cumsum(costs, dtype=np.int64) // limit
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
    for start, end in pairwise([*starts, len(batch)]):
        yield batch.slice(start, end - start)


def split_text_batches(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches with `split_batch_by_cost` on the byte length of `text`, which must not be null.

    Releases unused Arrow memory after each batch, because Python workers are reused and NumPy cannot use
    memory retained by Arrow's allocator.
    """
    for batch in batches:
        yield from split_batch_by_cost(
            batch, pc.binary_length(batch["text"]).to_numpy(), max_bytes
        )
        pa.default_memory_pool().release_unused()
