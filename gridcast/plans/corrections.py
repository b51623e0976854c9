"""Upsert delivered corrections into the results table and propagate them to the feature table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.concurrency import run_concurrently
from gridcast.operators.changes import diff_rows
from gridcast.operators.ranking import latest_per_key
from gridcast.plans.deliveries import DeliveryStore
from gridcast.plans.entries import RESULT_COLUMNS, RESULT_SCHEMA
from gridcast.plans.features import (
    FEATURE_SCHEMA,
    build_features,
    build_entries_with_nationalities,
    load_or_fit_codes,
)
from gridcast.scratch import materialize, new_scratch_dir
from gridcast.sources.tables import RacingTables, read_table
from gridcast.sources.upserts import UpsertTable

# The most recently issued file takes precedence, regardless of arrival order. Ties go to the last line received.
_VERSION_COLUMNS = ["issued_at", "line_id"]


def get_latest_corrections(accepted_df: DataFrame) -> DataFrame:
    """Return the latest version of each result in the accepted lines."""
    return latest_per_key(
        accepted_df.drop("remark"), ["result_id"], _VERSION_COLUMNS
    ).select(*RESULT_COLUMNS)


class ResultStore:
    """The current results table. `line_id` and `issued_at` come from the correction, and are null if there is none."""

    def __init__(self, spark: SparkSession, root_dir: str) -> None:
        schema = f"{RESULT_SCHEMA}, issued_at timestamp_ntz, line_id bigint"
        self.deliveries = DeliveryStore(spark, root_dir)
        self.table = UpsertTable(
            spark, f"{root_dir}/results", schema, ["result_id"], _VERSION_COLUMNS
        )

    def seed(self, results_df: DataFrame) -> None:
        """Initialize the table with the original results, unless it already exists."""
        self.table.seed(
            results_df.withColumns({name: F.lit(None) for name in _VERSION_COLUMNS})
        )

    def merge(self, lines_df: DataFrame) -> None:
        """Validate the lines and upsert the accepted ones. Safe to retry after an interruption."""
        self.table.upsert(self.deliveries.load(lines_df).drop("remark"))


class FeatureStore:
    """A feature table persisted with its encoding dictionaries, so category codes are stable across refreshes."""

    def __init__(
        self, spark: SparkSession, root_dir: str, tables: RacingTables
    ) -> None:
        """Open the store, building it from the source tables if it does not exist."""
        schema = f"{FEATURE_SCHEMA}, change_kind string, load_no bigint"
        self._tables = tables
        self._codes = load_or_fit_codes(
            spark, f"{root_dir}/codes", build_entries_with_nationalities(tables)
        )
        self._table = UpsertTable(
            spark, f"{root_dir}/features", schema, ["result_id"], ["load_no"]
        )
        initial_metadata = {"change_kind": F.lit("added"), "load_no": F.lit(None)}
        self._table.seed(
            build_features(tables, self._codes).withColumns(initial_metadata)
        )

    def read(self) -> DataFrame:
        """Return the current feature rows, excluding soft-deleted ones."""
        return (
            self._table.read()
            .filter(F.col("change_kind") != "removed")
            .drop("change_kind", "load_no")
        )

    def refresh(self, corrected_results_df: DataFrame) -> DataFrame:
        """Recompute features for the corrected results only, then upsert and return the changes."""
        old_features_df = self.read().join(
            corrected_results_df, "result_id", "left_semi"
        )
        new_features_df = build_features(
            self._tables._replace(results=corrected_results_df), self._codes
        )
        load_no = F.lit(self._table.next_load_number())
        changes_df = diff_rows(
            old_features_df, new_features_df, "result_id"
        ).withColumn("load_no", load_no)
        upserted_df = self._table.upsert(changes_df, unique_keys=True)
        return upserted_df.select(*changes_df.columns).drop("load_no")


def merge_result_corrections(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert corrections into a stored copy of the results, and mark each row inserted, updated or unchanged."""
    results_df = read_table(spark, data_dir, "results").select(*RESULT_COLUMNS)
    store = ResultStore(spark, output_dir or new_scratch_dir(spark, "results"))
    store.seed(results_df)
    store.merge(read_table(spark, data_dir, "result_lines"))

    corrections_df = get_latest_corrections(store.deliveries.accepted.read())
    changes_df = diff_rows(
        results_df.join(corrections_df, "result_id", "left_semi"),
        corrections_df,
        "result_id",
    )
    change_kind = F.col("change_kind")
    merge_status = (
        F.when(change_kind == "added", "inserted")
        .when(change_kind == "changed", "updated")
        .otherwise("unchanged")
    )
    merged_df = store.table.read().join(
        changes_df.select("result_id", change_kind), "result_id", "left"
    )
    return merged_df.select(*RESULT_COLUMNS, merge_status.alias("change_kind"))


def refresh_feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply corrections to a stored feature table, and return the added, changed and removed rows."""
    root_dir = output_dir or new_scratch_dir(spark, "features")

    def load_corrections() -> DataFrame:
        deliveries = DeliveryStore(spark, root_dir)
        deliveries.load(read_table(spark, data_dir, "result_lines"))
        return materialize(get_latest_corrections(deliveries.accepted.read()))

    open_store = partial(
        FeatureStore, spark, root_dir, RacingTables.read(spark, data_dir)
    )
    store, corrections_df = run_concurrently(spark, [open_store, load_corrections])
    return store.refresh(corrections_df)
