"""Analyses of the class-balanced logistic regression model: coefficients, regularization and stability."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions.metrics import linear_log_odds, log_loss_from_log_odds, sigmoid
from gridcast.functions.numbers import double_array
from gridcast.models.logistic_family import LogisticFamily, LogisticFit, Variant
from gridcast.operators.classification import compute_roc_auc
from gridcast.operators.profiling import lower_medians
from gridcast.operators.reshape import explode_records
from gridcast.operators.sampling import stratified_folds
from gridcast.plans.entries import get_latest_season
from gridcast.plans.features import FEATURES, materialize_model_rows
from gridcast.plans.scores import LABEL_COL, SCORE_COL, with_prediction
from gridcast.sources.literals import create_literal_df
from gridcast.sources.tables import RacingTables

C_PARAM_GRID = (0.0001, 0.01, 0.1, 1.0, 10.0)
NUM_FOLDS = 5


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the final model on all model rows to convergence, and report its coefficients."""
    family = _build_logistic_family(
        materialize_model_rows(RacingTables.read(spark, data_dir)), segment=F.lit(0)
    )
    [fit] = family.fit([Variant(family.segments)])
    terms = zip([*FEATURES, "intercept"], fit.coefficients, strict=True)
    rows = [
        (term, coefficient, fit.objective, fit.iterations)
        for term, coefficient in terms
    ]
    return create_literal_df(
        spark, rows, "term string, coefficient double, objective double, iterations int"
    )


def regularization_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune C by training on earlier seasons at five regularization strengths and evaluating on the latest."""
    df = materialize_model_rows(RacingTables.read(spark, data_dir))
    latest_season = F.lit(get_latest_season(df))
    family = _build_logistic_family(
        df.filter(F.col("race_year") < latest_season), segment=F.lit(0)
    )
    fits = family.fit([Variant(family.segments, c) for c in C_PARAM_GRID])
    candidates = [
        {
            "c_value": c,
            "objective": fit.objective,
            "log_odds": linear_log_odds(FEATURES, double_array(fit.coefficients)),
        }
        for c, fit in zip(C_PARAM_GRID, fits, strict=True)
    ]
    scored = df.filter(F.col("race_year") == latest_season).select(
        "winner", explode_records(candidates)
    )
    return _compute_holdout_metrics(scored, ["c_value", "objective"]).drop("test_rows")


def cross_validated_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold predictions for every model row using stratified five-fold cross-validation."""
    tables = RacingTables.read(spark, data_dir)
    df = stratified_folds(
        materialize_model_rows(tables), "winner", "result_id", NUM_FOLDS
    )
    family = _build_logistic_family(df, segment=F.col("fold"))
    fits = family.fit(
        [Variant(set(family.segments) - {fold}) for fold in family.segments]
    )
    scored = _with_log_odds(df, "fold", dict(zip(family.segments, fits, strict=True)))
    scored = with_prediction(scored.withColumn(SCORE_COL, sigmoid(F.col("log_odds"))))
    return scored.select(
        "result_id",
        "fold",
        F.col("winner").alias(LABEL_COL),
        "predicted_winner",
        SCORE_COL,
    )


def season_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a walk-forward backtest, evaluating each season with a model trained only on all earlier seasons."""
    df = materialize_model_rows(RacingTables.read(spark, data_dir))
    family = _build_logistic_family(df, segment=F.col("race_year"))
    train_years = {year: range(family.segments[0], year) for year in family.segments}
    test_years = [
        year
        for year, prior_years in train_years.items()
        if all(family.class_sizes(prior_years).values())
    ]
    fits = dict(
        zip(
            test_years,
            family.fit([Variant(train_years[year]) for year in test_years]),
            strict=True,
        )
    )
    return _compute_holdout_metrics(
        _with_log_odds(df, "race_year", fits), ["race_year", "train_rows"]
    )


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each entry's log-odds into per-feature contributions relative to a baseline entry.

    The baseline uses the lower median of every feature. `top_feature` has the largest absolute contribution.
    """
    df = materialize_model_rows(RacingTables.read(spark, data_dir))
    [fit] = _build_logistic_family(df, segment=F.lit(0)).fit([Variant([0])])
    *weights, intercept = fit.coefficients
    terms = list(zip(FEATURES, weights, lower_medians(df, FEATURES), strict=True))
    base_log_odds = math.fsum(
        [intercept, *(weight * median for _, weight, median in terms)]
    )
    # Subtract as decimals: the difference of two 64-bit IDs can overflow a bigint or be lost to double rounding.
    contributions = [
        weight * (F.col(name).cast("decimal(20)") - median)
        for name, weight, median in terms
    ]
    magnitudes = F.array(*map(F.abs, contributions))
    top_position = F.array_position(magnitudes, F.array_max(magnitudes)).cast("int")
    return df.select(
        "result_id",
        sigmoid(sum(contributions, F.lit(base_log_odds))).alias(SCORE_COL),
        F.lit(base_log_odds).alias("base_log_odds"),
        F.array(*(contribution + 0.0 for contribution in contributions)).alias(
            "contributions"
        ),
        F.element_at(F.lit(list(FEATURES)), top_position).alias("top_feature"),
    )


def _build_logistic_family(df: DataFrame, segment: Column) -> LogisticFamily:
    return LogisticFamily(df, FEATURES, "winner", segment)


def _with_log_odds(
    df: DataFrame, segment: str, fits: Mapping[int, LogisticFit]
) -> DataFrame:
    """Add `log_odds` and `train_rows` from each segment's fitted model, dropping rows whose segment has none."""
    models = [(key, fit.row_count, fit.coefficients) for key, fit in fits.items()]
    models_df = create_literal_df(
        df.sparkSession,
        models,
        f"{segment} int, train_rows bigint, model array<double>",
    )
    return df.join(models_df, segment).withColumn(
        "log_odds", linear_log_odds(FEATURES, F.col("model"))
    )


def _compute_holdout_metrics(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    total_loss = F.sum(log_loss_from_log_odds(F.col("winner"), F.col("log_odds")))
    test_rows = F.col("positives") + F.col("negatives")
    return compute_roc_auc(
        scored, keys, "winner", "log_odds", {"loss": total_loss}
    ).select(
        *keys,
        test_rows.alias("test_rows"),
        (F.col("loss") / test_rows).alias("log_loss"),
        "roc_auc",
    )
