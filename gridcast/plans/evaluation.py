"""Evaluate each run's stored scores. Only valid rows are used, and all runs are evaluated in one job."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions.metrics import METRICS
from gridcast.functions.numbers import round_half_even
from gridcast.models.recalibration import fit_recalibration, recalibrate_score
from gridcast.models.recipes import FOREST, LOGISTIC
from gridcast.operators import classification, curves
from gridcast.operators.comparison import best_of, side_by_side
from gridcast.operators.joins import lookup_join
from gridcast.operators.profiling import approximate_percentiles
from gridcast.plans.scores import (
    CLASS_COLUMNS,
    CLASS_COUNTS,
    CLASS_NAMES,
    LABEL_COL,
    RUN_KEYS,
    SCORE_COL,
    read_valid_scores,
)
from gridcast.sources.tables import read_table

SCORE_PERCENTILES = (1, 10, 25, 50, 75, 90, 99)
MIN_CLASS_SIZE_FOR_STD_ERROR = 10


def build_comparison_table(
    metric_values: DataFrame, models: Sequence[str]
) -> DataFrame:
    """Pivot the five metrics, in order, to one rounded column per model. `better_model` uses unrounded values."""
    rounded_columns = [round_half_even(F.col(name)).alias(name) for name in models]
    comparison = side_by_side(metric_values, [], models, METRICS).orderBy(
        "metric_order"
    )
    return comparison.select(
        "metric", *rounded_columns, best_of(models).alias("better_model")
    )


def confusion_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's confusion matrix, with one row per actual and predicted class, for a heatmap."""
    cells = classification.confusion_matrix(
        read_valid_scores(spark, data_dir), RUN_KEYS, LABEL_COL, SCORE_COL, CLASS_NAMES
    )
    return cells.withColumnsRenamed(CLASS_COLUMNS)


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's accuracy, precision, recall and F1, with winners as the positive class."""
    return classification.compute_threshold_metrics(
        read_valid_scores(spark, data_dir), RUN_KEYS, LABEL_COL, SCORE_COL
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's exact ROC AUC, which is null for a run with only one class."""
    auc_df = classification.compute_roc_auc(
        read_valid_scores(spark, data_dir), RUN_KEYS, LABEL_COL, SCORE_COL
    )
    return auc_df.withColumnsRenamed(CLASS_COUNTS)


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each run's ROC AUC to within 0.005 without shuffling its scores, for frequent checks."""
    auc_df = classification.approximate_roc_auc(
        read_valid_scores(spark, data_dir), RUN_KEYS, LABEL_COL, SCORE_COL
    )
    return auc_df.withColumnsRenamed(CLASS_COUNTS)


def auc_standard_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC AUC standard error for runs with at least ten rows per class, to assess significance."""
    auc_df = curves.roc_area_with_error(
        read_valid_scores(spark, data_dir), RUN_KEYS, LABEL_COL, SCORE_COL
    )
    has_min_class_size = (
        F.least("positives", "negatives") >= MIN_CLASS_SIZE_FOR_STD_ERROR
    )
    return auc_df.filter(has_min_class_size).withColumnsRenamed(CLASS_COUNTS)


def roc_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's exact ROC curve, dropping intermediate points that do not affect its shape."""
    return curves.roc_curve(
        read_valid_scores(spark, data_dir), RUN_KEYS, LABEL_COL, SCORE_COL
    )


def full_roc_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's ROC point for every distinct score, to look up the rates at any threshold."""
    return curves.roc_curve(
        read_valid_scores(spark, data_dir), RUN_KEYS, LABEL_COL, SCORE_COL, thin=False
    )


def compact_roc_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each run's ROC curve for plotting to about 200 exact points that approximate it within 0.01."""
    return curves.compact_roc_curve(
        read_valid_scores(spark, data_dir), RUN_KEYS, LABEL_COL, SCORE_COL
    )


def precision_recall_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's precision-recall curve, which is more informative than accuracy as winners are rare."""
    return curves.precision_recall_curve(
        read_valid_scores(spark, data_dir), RUN_KEYS, LABEL_COL, SCORE_COL
    )


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold that maximizes each run's F1, and compare it with the default of 0.5."""
    return curves.best_f1_threshold(
        read_valid_scores(spark, data_dir), RUN_KEYS, LABEL_COL, SCORE_COL
    )


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed win rates per score bin, showing how class balancing inflates scores."""
    bins = classification.compute_calibration_bins(
        read_valid_scores(spark, data_dir), RUN_KEYS, LABEL_COL, SCORE_COL
    )
    return bins.withColumnRenamed("positive_rate", "win_rate")


def recalibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic recalibration per run that maps its scores to calibrated win probabilities."""
    return fit_recalibration(
        read_valid_scores(spark, data_dir), "run_id", LABEL_COL, SCORE_COL
    )


def recalibrated_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add `calibrated_proba` to each valid score. It is null for runs with only one class."""
    coefficients = recalibrate_scores(spark, data_dir).select(
        *RUN_KEYS, "slope", "intercept"
    )
    scored = lookup_join(read_valid_scores(spark, data_dir), coefficients, RUN_KEYS)
    return scored.withColumn("calibrated_proba", recalibrate_score(SCORE_COL)).drop(
        "slope", "intercept"
    )


def probability_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's log loss and Brier score, with a baseline that always predicts the win rate."""
    return classification.compute_probability_metrics(
        read_valid_scores(spark, data_dir), RUN_KEYS, LABEL_COL, SCORE_COL
    )


def compare_stored_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the two models on all their stored scores, rather than on the metrics their runs reported."""
    models = [LOGISTIC, FOREST]
    scored = read_valid_scores(spark, data_dir).filter(F.col("model_name").isin(models))
    metrics = classification.compute_all_metrics(
        scored, ["model_name"], LABEL_COL, SCORE_COL
    )
    metric_values = metrics.unpivot(
        "model_name", list(METRICS), "metric_key", "metric_value"
    )
    return build_comparison_table(metric_values, models)


def metrics_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five metrics per run and season. Rows with an unknown season are grouped under a null year."""
    seasons = read_table(spark, data_dir, "races").select("race_id", "race_year")
    scored = lookup_join(read_valid_scores(spark, data_dir), seasons, ["race_id"])
    return classification.compute_all_metrics(
        scored, [*RUN_KEYS, "race_year"], LABEL_COL, SCORE_COL
    )


def auc_by_constructor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROC AUC, win rate and mean score per run and constructor, to find poor ranking or overprediction."""
    scored = read_valid_scores(spark, data_dir).filter(F.isnotnull("constructor_id"))
    auc_df = classification.compute_roc_auc(
        scored,
        [*RUN_KEYS, "constructor_id"],
        LABEL_COL,
        SCORE_COL,
        {"scores": F.sum(SCORE_COL)},
    )
    constructor_names = read_table(spark, data_dir, "constructors").select(
        "constructor_id", "constructor_name"
    )
    row_count = F.col("positives") + F.col("negatives")
    return lookup_join(auc_df, constructor_names, ["constructor_id"]).select(
        *RUN_KEYS,
        "constructor_id",
        "constructor_name",
        row_count.alias("row_count"),
        (F.col("positives") / row_count).alias("win_rate"),
        (F.col("scores") / row_count).alias("mean_proba"),
        "roc_auc",
    )


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate score percentiles per model, separately for winners and non-winners."""
    scored = read_valid_scores(spark, data_dir).withColumnRenamed(SCORE_COL, "score")
    return approximate_percentiles(
        scored, ["model_name", LABEL_COL], "score", SCORE_PERCENTILES
    )
