"""Streaming jobs that publish and monitor model scores."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridcast.functions.metrics import confusion_counts, confusion_metrics
from gridcast.operators.reshape import conform_to_schema
from gridcast.plans.publishing import PREDICTION_SCHEMA, PredictionTables
from gridcast.plans.scores import LABEL_COL, is_valid_score, with_prediction
from gridcast.scratch import new_scratch_dir
from gridcast.session import separate_session
from gridcast.sources.tables import stream_table
from gridcast.sources.upserts import UpsertTable
from gridcast.streaming.running import (
    await_all,
    build_checkpointed_writer,
    start_foreach_batch,
)

# The aggregation state has one row per model and day, regardless of input volume.
STATE_PARTITIONS = 8


def start_publishing(
    scores: DataFrame, tables: PredictionTables, interval: str | None = None
) -> list[StreamingQuery]:
    """Append each model's valid scores to its table. Raises ValueError if a table has rows from a batch job.

    Spark's file sink logs the files of each batch, so replays are idempotent, while duplicates in the input
    are preserved. The checkpoint is stored in the table's directory, so resetting the table also resets the
    stream's progress.
    """
    predictions = conform_to_schema(
        with_prediction(scores.filter(is_valid_score())), PREDICTION_SCHEMA
    )
    tables.ensure()
    schema, queries = tables.schema, []
    for table in tables.names.values():
        schema.require_open_to_stream(table)
    for model_name, table in tables.names.items():
        model_predictions = predictions.filter(F.col("model_name") == model_name)
        writer = build_checkpointed_writer(
            model_predictions, f"{schema.folder_of(table)}/_checkpoint", interval
        )
        queries.append(
            writer.format(schema.table_format).toTable(schema.qualified(table))
        )
    return queries


def start_daily_counts(
    spark: SparkSession,
    read_scores: Callable[[SparkSession], DataFrame],
    root: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain row and confusion matrix counts per model and UTC day, upserting those that each batch updates.

    Every state partition is committed on every batch, and the partition count comes from the query's session.
    The scores stream is therefore read in a separate session with its own shuffle partition setting.
    """
    scores = read_scores(
        separate_session(spark, {"spark.sql.shuffle.partitions": str(STATE_PARTITIONS)})
    )
    labelled_df = with_prediction(scores).withColumn(
        "usable_label", F.when(is_valid_score(), F.col(LABEL_COL))
    )
    count_exprs = confusion_counts("usable_label", "predicted_winner")
    grouped = labelled_df.groupBy(
        "model_name", F.col("scored_at").cast("date").alias("score_date")
    )
    daily_counts = grouped.agg(F.count("*").alias("all_rows"), *count_exprs.values())
    upsert_batch = partial(
        _get_daily_counts_table(spark, root).upsert, unique_keys=True
    )
    return start_foreach_batch(
        daily_counts, upsert_batch, f"{root}/checkpoint", interval
    )


def read_daily_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Return each model's daily row counts and classification metrics for the input processed so far."""
    usable_rows = F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")
    unusable_rows = F.col("all_rows") - usable_rows
    daily_counts = _get_daily_counts_table(spark, root).read()
    return daily_counts.select(
        "model_name",
        "score_date",
        usable_rows.alias("usable_rows"),
        unusable_rows.alias("unusable_rows"),
        *confusion_metrics(),
    )


def stream_publish_predictions(
    spark: SparkSession, data_dir: str, schema: str | None = None
) -> DataFrame:
    """Route streamed scores to one prediction table per model, with exactly-once semantics."""
    tables = PredictionTables.in_schema(spark, schema)
    await_all(
        *start_publishing(stream_table(spark, data_dir, "scored_entries"), tables)
    )
    return tables.read()


def stream_daily_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each deployed model's daily volume, invalid row count and metrics from the scores stream."""
    root = output_dir or new_scratch_dir(spark, "daily-metrics")
    read_scores = partial(stream_table, data_dir=data_dir, name="scored_entries")
    await_all(start_daily_counts(spark, read_scores, root))
    return read_daily_metrics(spark, root)


def _get_daily_counts_table(spark: SparkSession, root: str) -> UpsertTable:
    schema = "model_name string, score_date date, all_rows bigint, tp bigint, fp bigint, fn bigint, tn bigint"
    # Counts increase monotonically, so `all_rows` serves as the version column.
    return UpsertTable(
        spark,
        f"{root}/daily_counts",
        schema,
        ["model_name", "score_date"],
        ["all_rows"],
    )
