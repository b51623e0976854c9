"""Streaming merge of late and out-of-order correction files into the results table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridcast.plans.corrections import ResultStore
from gridcast.plans.entries import RESULT_COLUMNS
from gridcast.scratch import new_scratch_dir
from gridcast.sources.tables import read_table, stream_table
from gridcast.streaming.running import await_all, start_foreach_batch


def start_result_merge(
    results: DataFrame, lines: DataFrame, root: str, interval: str | None = None
) -> StreamingQuery:
    """Seed the results table under `root` if it does not exist, then merge a stream of result lines into it."""
    store = ResultStore(results.sparkSession, root)
    store.seed(results)
    return start_foreach_batch(lines, store.merge, f"{root}/checkpoint", interval)


def read_merged_results(spark: SparkSession, root: str) -> DataFrame:
    """Read the current results, each with its source line ID and number of accepted versions."""
    store = ResultStore(spark, root)
    counts_df = store.deliveries.accepted.read().groupBy("result_id").count()
    version_count = F.coalesce("count", F.lit(0)).alias("version_count")
    merged_df = store.table.read().join(counts_df, "result_id", "left")
    return merged_df.select(
        *RESULT_COLUMNS, F.col("line_id").alias("source_line_id"), version_count
    )


def stream_result_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge streamed result lines into the stored results, keeping the most recently issued version."""
    root = output_dir or new_scratch_dir(spark, "results")
    results = read_table(spark, data_dir, "results")
    lines = stream_table(spark, data_dir, "result_lines")
    await_all(start_result_merge(results, lines, root))
    return read_merged_results(spark, root)
