"""Race-level and entry-level diagnostics for stored model scores."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.functions.metrics import predicted_class
from gridcast.models.recipes import FOREST, LOGISTIC
from gridcast.operators.classification import compute_all_metrics
from gridcast.operators.curves import paired_area_gap
from gridcast.operators.joins import lookup_join, lookup_join_aggregated
from gridcast.operators.ranking import top_n_per_key
from gridcast.plans.entries import ENTRY_KEY, winner_label
from gridcast.plans.scores import (
    CLASS_COUNTS,
    LABEL_COL,
    RUN_KEYS,
    SCORE_COL,
    SCORE_ORDER,
    is_valid_score,
    read_valid_scores,
    with_prediction,
)
from gridcast.scratch import materialize
from gridcast.sources.tables import read_table

ERRORS_PER_KIND = 10


def predicted_winners_per_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's races by number of predicted winners, which varies as entries are scored independently."""
    winners_per_race = (
        _aggregate_driver_scores(read_valid_scores(spark, data_dir))
        .groupBy(*RUN_KEYS, "race_id")
        .agg(F.sum(predicted_class(F.col(SCORE_COL))).alias("predicted_winners"))
    )
    race_counts = winners_per_race.groupBy(*RUN_KEYS, "predicted_winners").agg(
        F.count("*").alias("race_count")
    )
    # k distinct counts require about k * k / 2 scores, so the window partition stays small even for a huge run.
    total_races = F.sum("race_count").over(Window.partitionBy(*RUN_KEYS))
    return race_counts.withColumn("race_share", F.col("race_count") / total_races)


def race_favourites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-scored driver per run and race, with their share of the race's total score and their outcome."""
    ranking_struct = F.struct(
        (-F.col(SCORE_COL)).alias("rank"), "driver_id", SCORE_COL, "won"
    )
    race_stats = (
        _aggregate_driver_scores(read_valid_scores(spark, data_dir))
        .groupBy(*RUN_KEYS, "race_id")
        .agg(
            F.min(ranking_struct).alias("best"),
            F.count("*").alias("field_size"),
            F.sum(SCORE_COL).alias("scores"),
        )
    )
    win_share = F.try_divide(f"best.{SCORE_COL}", "scores").alias("win_share")
    return race_stats.select(
        *RUN_KEYS, "race_id", "best.*", "field_size", win_share
    ).drop("rank")


def race_win_chances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each run's scores to sum to 1 per race, since only one driver can win."""
    scores = _aggregate_driver_scores(read_valid_scores(spark, data_dir)).drop("won")
    race_totals = scores.groupBy(*RUN_KEYS, "race_id").agg(
        F.sum(SCORE_COL).alias("scores")
    )
    win_chance = F.try_divide(SCORE_COL, "scores").alias("win_chance")
    return lookup_join_aggregated(scores, race_totals, [*RUN_KEYS, "race_id"]).select(
        *scores.columns, win_chance
    )


def model_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries whose latest logistic regression and random forest scores predict different classes."""
    logistic_pred = predicted_class(F.col("logistic_proba"))
    forest_pred = predicted_class(F.col("forest_proba"))
    positive_model = F.when(logistic_pred == 1, LOGISTIC).otherwise(FOREST)
    score_pairs = _get_latest_score_pairs(read_valid_scores(spark, data_dir))
    return score_pairs.filter(logistic_pred != forest_pred).withColumn(
        "backed_by", positive_model
    )


def model_gap_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the paired ROC AUC difference (forest minus logistic) and its standard error per season.

    Uses the latest scores of entries scored by both models, with labels from the current results. A difference
    below two standard errors may be due to chance. Seasons without both winners and non-winners are omitted.
    """
    outcomes = _get_current_outcomes(read_table(spark, data_dir, "results"))
    seasons = read_table(spark, data_dir, "races").select("race_id", "race_year")
    score_pairs = lookup_join_aggregated(
        _get_latest_score_pairs(read_valid_scores(spark, data_dir)),
        outcomes,
        ENTRY_KEY,
        "inner",
    )
    entries = materialize(
        lookup_join(score_pairs, seasons, ["race_id"]).drop(*ENTRY_KEY).dropna()
    )
    auc_diffs = paired_area_gap(
        entries, ["race_year"], "current_winner", "logistic_proba", "forest_proba"
    )
    return auc_diffs.withColumnsRenamed(
        {**CLASS_COUNTS, "first_auc": "logistic_auc", "second_auc": "forest_auc"}
    )


def worst_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's ten most confident false positives and ten false negatives, with race and driver names."""
    is_winner = F.col(LABEL_COL) == 1
    errors = (
        with_prediction(read_valid_scores(spark, data_dir))
        .filter(F.col("predicted_winner") != F.col(LABEL_COL))
        .withColumn(
            "error_kind",
            F.when(is_winner, "false_negative").otherwise("false_positive"),
        )
    )
    sort_order = [
        F.when(is_winner, F.col(SCORE_COL)).otherwise(-F.col(SCORE_COL)),
        *map(F.asc_nulls_last, ENTRY_KEY),
    ]
    top_errors = top_n_per_key(
        errors, [*RUN_KEYS, "error_kind"], sort_order, ERRORS_PER_KIND, "error_rank"
    )
    races = read_table(spark, data_dir, "races").select("race_id", "race_name")
    drivers = read_table(spark, data_dir, "drivers").select("driver_id", "driver_name")
    enriched = lookup_join(
        lookup_join(top_errors, races, ["race_id"]), drivers, ["driver_id"]
    )
    return enriched.select(
        *RUN_KEYS,
        "error_kind",
        "error_rank",
        *ENTRY_KEY,
        SCORE_COL,
        "race_name",
        "driver_name",
    )


def stale_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored scores whose label no longer matches the results, so their runs can be re-evaluated."""
    outcomes = _get_current_outcomes(read_table(spark, data_dir, "results"))
    return (
        lookup_join_aggregated(
            read_table(spark, data_dir, "scored_entries"), outcomes, ENTRY_KEY, "inner"
        )
        .filter(~F.col(LABEL_COL).eqNullSafe(F.col("current_winner")))
        .groupBy(*RUN_KEYS, *ENTRY_KEY, "current_winner")
        .agg(F.count("*").alias("stale_rows"))
    )


def relabelled_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each run's metrics with labels from the current results, excluding entries with no result."""
    outcomes = _get_current_outcomes(read_table(spark, data_dir, "results"))
    scored = lookup_join_aggregated(
        read_table(spark, data_dir, "scored_entries"), outcomes, ENTRY_KEY, "inner"
    )
    relabelled = scored.withColumn(LABEL_COL, F.col("current_winner")).filter(
        is_valid_score()
    )
    return compute_all_metrics(relabelled, RUN_KEYS, LABEL_COL, SCORE_COL)


def _get_current_outcomes(results: DataFrame) -> DataFrame:
    """Return one row per race and driver, with `current_winner` set to 1 if any of their results is a win."""
    return results.groupBy(*ENTRY_KEY).agg(
        F.max(winner_label()).alias("current_winner")
    )


def _get_latest_score_pairs(scored: DataFrame) -> DataFrame:
    """Return the latest `logistic_proba` and `forest_proba` for each entry scored by both models."""
    latest_score_aggs = [
        F.max(F.when(F.col("model_name") == model, F.struct(*SCORE_ORDER)))[
            SCORE_COL
        ].alias(name)
        for model, name in [(LOGISTIC, "logistic_proba"), (FOREST, "forest_proba")]
    ]
    model_scores = scored.filter(F.col("model_name").isin(LOGISTIC, FOREST)).dropna(
        subset=ENTRY_KEY
    )
    return model_scores.groupBy(*ENTRY_KEY).agg(*latest_score_aggs).dropna()


def _aggregate_driver_scores(scored: DataFrame) -> DataFrame:
    """Return the maximum score per run, race and driver, with `won` true if any row is labelled a winner."""
    grouped = scored.dropna(subset=ENTRY_KEY).groupBy(*RUN_KEYS, *ENTRY_KEY)
    return grouped.agg(
        F.max(SCORE_COL).alias(SCORE_COL), (F.max(LABEL_COL) == 1).alias("won")
    )
