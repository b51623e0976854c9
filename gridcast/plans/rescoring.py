"""Propagate result corrections to stored predictions without retraining the deployed model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.models import recipes
from gridcast.operators.joins import make_batch_key_filter
from gridcast.plans.corrections import get_latest_corrections
from gridcast.plans.deliveries import DeliveryStore
from gridcast.plans.entries import ENTRY_KEY
from gridcast.plans.features import (
    FEATURE_SCHEMA,
    FEATURES,
    MaterializedFeatures,
    build_features,
    drop_null_features,
)
from gridcast.plans.scores import LABEL_COL, SCORE_COL, with_prediction
from gridcast.plans.training import deploy
from gridcast.scratch import materialize, new_scratch_dir
from gridcast.sources.tables import RacingTables, read_table
from gridcast.sources.upserts import UpsertTable
from gridcast.tracking.saved_models import load_model
from gridcast.tracking.store import RunStore


class PredictionStore:
    """A deployed model and its prediction for every model row, stored with the input features."""

    def __init__(self, spark: SparkSession, root: str, tables: RacingTables) -> None:
        """Open the store. On first use, train the model on `tables` and score all model rows."""
        run_store = RunStore(spark, f"{root}/runs")
        scored_schema = f"{FEATURE_SCHEMA}, {SCORE_COL} double"
        run_id = run_store.newest_finished_run()
        if run_id is None:
            features, codes = MaterializedFeatures.of(tables)
            run_id = deploy(
                run_store,
                recipes.logistic_regression(),
                drop_null_features(features),
                codes,
            )
        self._tables = tables
        self._model = load_model(run_store, run_id)
        self._original = UpsertTable(
            spark, f"{root}/original", scored_schema, ["result_id"]
        )
        self._original.seed(
            self._model.classifier.score(self._model_rows(tables.results), SCORE_COL)
        )
        schema = f"{scored_schema}, change_kind string, load_no bigint"
        self._current = UpsertTable(
            spark, f"{root}/predictions", schema, ["result_id"], ["load_no"]
        )
        self._current.seed(
            self._original.read().selectExpr(
                "*", "'kept' AS change_kind", "NULL AS load_no"
            )
        )

    def read(self) -> DataFrame:
        """Return the current predictions, with a `change_kind` relative to the original prediction."""
        current = with_prediction(
            self._current.read().filter(F.col("change_kind") != "removed")
        )
        prediction_cols = [
            F.col("winner").alias(LABEL_COL),
            "predicted_winner",
            SCORE_COL,
            "change_kind",
        ]
        return current.select(
            "result_id", *ENTRY_KEY, "constructor_id", *prediction_cols
        )

    def apply(self, corrected_results: DataFrame) -> None:
        """Upsert or soft-delete the predictions for the corrected results only, in one idempotent load."""
        features = F.struct(*FEATURES)
        original = self._original.read_part(
            make_batch_key_filter(corrected_results, ["result_id"])
        )
        old_df = original.select(
            "result_id",
            F.struct(features.alias("features"), "winner", SCORE_COL).alias("old"),
        )
        new_df = self._model.classifier.score(
            self._model_rows(corrected_results), SCORE_COL
        )
        features_unchanged = F.col("old.features") == features
        change_kind = (
            F.when(F.isnull("winner"), "removed")
            .when(F.isnull("old"), "added")
            .when(~features_unchanged, "rescored")
            .when(F.col("old.winner") != F.col("winner"), "relabelled")
            .otherwise("kept")
        )
        column_updates = {
            "change_kind": change_kind,
            SCORE_COL: F.when(features_unchanged, F.col("old")[SCORE_COL]).otherwise(
                F.col(SCORE_COL)
            ),
            "load_no": F.lit(self._current.next_load_number()),
        }
        corrected_ids = corrected_results.select("result_id")
        joined = corrected_ids.join(new_df, "result_id", "left").join(
            old_df, "result_id", "left"
        )
        self._current.upsert(joined.withColumns(column_updates), unique_keys=True)

    def _model_rows(self, results: DataFrame) -> DataFrame:
        return drop_null_features(
            build_features(self._tables._replace(results=results), self._model.codes)
        )


def rescore_after_corrections(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update stored predictions from the delivered results, without retraining or a full refresh."""
    root = output_dir or new_scratch_dir(spark, "predictions")
    store = PredictionStore(spark, root, RacingTables.read(spark, data_dir))
    deliveries = DeliveryStore(spark, root)
    deliveries.load(read_table(spark, data_dir, "result_lines"))
    store.apply(materialize(get_latest_corrections(deliveries.accepted.read())))
    return store.read()
