"""Point-in-time form features for drivers and teams, computed from earlier races."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.operators.joins import lookup_join, lookup_join_aggregated
from gridcast.operators.ranking import top_n_per_key
from gridcast.plans.entries import started_from_grid, winner_label
from gridcast.scratch import materialize
from gridcast.sources.tables import read_table

DRIVER_WINDOW_STARTS = 5
TEAM_WINDOW_DAYS = 365


def pre_race_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute driver and team form for each start, using only earlier days to avoid data leakage.

    Starts are pre-aggregated to one row per ID and day before windowing. This limits skew: even a team with
    a third of all starts sends at most one row per calendar day to a task.
    """
    race_dates = (
        read_table(spark, data_dir, "races").select("race_id", "race_date").dropna()
    )
    starters = read_table(spark, data_dir, "results").filter(started_from_grid())
    with_dates = lookup_join(starters, race_dates, ["race_id"], "inner")
    columns = [
        "result_id",
        "driver_id",
        "constructor_id",
        "position_order",
        "race_date",
    ]
    starts = materialize(
        with_dates.select(*columns, F.unix_date("race_date").alias("day"))
    )
    with_driver_form = lookup_join_aggregated(
        starts, _compute_driver_form(starts), ["driver_id", "day"]
    )
    return lookup_join_aggregated(
        with_driver_form, _compute_team_form(starts), ["constructor_id", "day"]
    ).select(
        "result_id",
        "race_date",
        *(
            F.coalesce(name, F.lit(0)).alias(name)
            for name in ("driver_starts", "driver_wins")
        ),
        "days_since_start",
        "recent_position",
        *(
            F.coalesce(name, F.lit(0)).alias(name)
            for name in ("team_starts", "team_wins")
        ),
    )


def _aggregate_daily_totals(starts: DataFrame, key_col: str) -> DataFrame:
    grouped = starts.dropna(subset=key_col).groupBy(key_col, "day")
    return grouped.agg(
        F.count("*").alias("starts"), F.sum(winner_label()).alias("wins")
    )


def _compute_driver_form(starts: DataFrame) -> DataFrame:
    keys = ["driver_id", "day"]
    day_window = Window.partitionBy("driver_id").orderBy("day")
    history_window = day_window.rowsBetween(Window.unboundedPreceding, -1)
    totals = _aggregate_daily_totals(starts, "driver_id").select(
        *keys,
        F.sum("starts").over(history_window).alias("driver_starts"),
        F.sum("wins").over(history_window).alias("driver_wins"),
        (F.col("day") - F.lag("day").over(day_window)).alias("days_since_start"),
    )
    # Only the last `DRIVER_WINDOW_STARTS` starts of a day can fall in a later day's rolling window.
    tail = top_n_per_key(
        starts.dropna(subset="driver_id"),
        keys,
        [F.desc("result_id")],
        DRIVER_WINDOW_STARTS,
        "place",
    )
    rolling_window = (
        Window.partitionBy("driver_id")
        .orderBy("day", "result_id")
        .rowsBetween(-DRIVER_WINDOW_STARTS, -1)
    )
    rolling_means = tail.withColumn(
        "mean", F.avg("position_order").over(rolling_window)
    )
    return totals.join(
        rolling_means.groupBy(*keys).agg(
            F.min_by("mean", "result_id").alias("recent_position")
        ),
        keys,
    )


def _compute_team_form(starts: DataFrame) -> DataFrame:
    rolling_window = (
        Window.partitionBy("constructor_id")
        .orderBy("day")
        .rangeBetween(-TEAM_WINDOW_DAYS, -1)
    )
    rolling_sums = (
        F.sum(name).over(rolling_window).alias(f"team_{name}")
        for name in ("starts", "wins")
    )
    return _aggregate_daily_totals(starts, "constructor_id").select(
        "constructor_id", "day", *rolling_sums
    )
