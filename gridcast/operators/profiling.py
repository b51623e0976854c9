"""Data profiling and summary statistics for tables and features."""

from collections.abc import Sequence
from itertools import combinations, combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.functions.numbers import double_array
from gridcast.operators.joins import lookup_join
from gridcast.operators.ordered import OrderedGroups
from gridcast.operators.reshape import explode_records
from gridcast.scratch import materialize


def shape(df: DataFrame) -> DataFrame:
    """Return a single row with the DataFrame's `row_count` and `column_count`."""
    return df.agg(
        F.count("*").alias("row_count"), F.lit(len(df.columns)).alias("column_count")
    )


def lower_medians(df: DataFrame, columns: Sequence[str]) -> list[int]:
    """Return the exact lower median of each non-null integer column, regardless of cardinality."""
    values_df = df.select(F.posexplode(F.array(*columns)).alias("position", "value"))
    counts_df = materialize(values_df.groupBy("position", "value").count())
    cumulative_df = (
        OrderedGroups.of(counts_df, ["position"], ["value"]).with_sums("count").rows
    )
    medians_df = (
        cumulative_df.filter("2 * count_so_far >= count_total")
        .groupBy("position")
        .min("value")
    )
    return [median for _, median in sorted(medians_df.collect())]


def profile_columns(df: DataFrame) -> DataFrame:
    """Return the `type_name` and exact `row_count`, `null_count` and `distinct_count` per `column_name`.

    A single scan unpivots the table into narrow rows with one value field per data type. A `count(DISTINCT)`
    per column would instead expand every cell into a full-width row.
    """
    distinct_types = list(dict.fromkeys(type_name for _, type_name in df.dtypes))

    def build_struct_sql(position: int, name: str, type_name: str) -> str:
        field_values = [
            f"`{name}`" if field_type == type_name else "NULL"
            for field_type in distinct_types
        ]
        fields_sql = ", ".join(
            f"{value} AS slot{index}" for index, value in enumerate(field_values)
        )
        return (
            f"struct({position} AS position, isnull(`{name}`) AS missing, {fields_sql})"
        )

    structs_sql = ", ".join(
        build_struct_sql(position, *column) for position, column in enumerate(df.dtypes)
    )
    values_df = df.selectExpr(f"inline(array({structs_sql}))")
    records = [
        {
            "column_name": name,
            "type_name": type_name,
            "row_count": F.expr(
                f"coalesce(sum(cells) FILTER (WHERE position = {position}), 0)"
            ),
            "null_count": F.expr(
                f"coalesce(sum(cells) FILTER (WHERE position = {position} AND missing), 0)"
            ),
            "distinct_count": F.expr(
                f"coalesce(sum(kinds) FILTER (WHERE position = {position}), 0)"
            ),
        }
        for position, (name, type_name) in enumerate(df.dtypes)
    ]
    return (
        values_df.groupBy(*values_df.columns)
        .count()
        .groupBy("position", "missing")
        .agg(F.expr("sum(count) AS cells"), F.expr("count_if(NOT missing) AS kinds"))
        .agg(explode_records(records))
    )


def approximate_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Sequence[int],
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate each `percentile` per group to a rank error of about 1 / `accuracy`, with the exact `row_count`."""
    fractions = double_array(percentile / 100 for percentile in percentiles)
    sketches_df = df.groupBy(*keys).agg(
        F.count("*").alias("row_count"),
        F.percentile_approx(value_col, fractions, accuracy).alias("values"),
    )
    records = [
        {
            "percentile": percentile,
            "row_count": F.col("row_count"),
            value_col: F.col("values")[index],
        }
        for index, percentile in enumerate(percentiles)
    ]
    return sketches_df.select(*keys, explode_records(records))


def label_rate_by_value(
    df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> DataFrame:
    """Compute `entries`, `positives`, `rate` and `lift` over the base rate per `feature` and `feature_value`."""
    counts_df = (
        _value_counts(df, feature_cols, label_col)
        .groupBy("feature", "feature_value")
        .agg(
            F.expr("sum(count) AS entries"),
            F.expr(f"sum(count * `{label_col}`) AS positives"),
        )
    )
    base_rates_df = counts_df.groupBy("feature").agg(
        (F.sum("positives") / F.sum("entries")).alias("overall_rate")
    )
    rate = F.col("positives") / F.col("entries")
    rate_exprs = {"rate": rate, "lift": F.try_divide(rate, F.col("overall_rate"))}
    # Safe to broadcast: there is only one row per feature.
    return (
        lookup_join(counts_df, F.broadcast(base_rates_df), ["feature"])
        .withColumns(rate_exprs)
        .drop("overall_rate")
    )


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson `correlation` of each pair of non-null numeric columns; null if either is constant.

    The input is scanned twice: once for the means, then for sums of mean-centred products. These sums preserve
    precision for 64-bit IDs and, unlike one `corr` per pair, stay within Spark's codegen limits.
    """
    column_stats = df.agg(
        *(F.struct(F.avg(name), F.min(name) < F.max(name)) for name in columns)
    ).first()
    centred_df = df.select(
        *(
            (F.col(name) - mean if has_variance else F.lit(0.0)).alias(f"x{index}")
            for index, (name, (mean, has_variance)) in enumerate(
                zip(columns, column_stats, strict=True)
            )
        )
    )
    indexes = range(len(columns))
    sums_df = centred_df.selectExpr(
        *(
            f"sum(x{a} * x{b}) AS s{a}_{b}"
            for a, b in combinations_with_replacement(indexes, 2)
        )
    )
    pairs = [
        {
            "column_a": columns[a],
            "column_b": columns[b],
            "correlation": F.expr(f"try_divide(s{a}_{b}, sqrt(s{a}_{a} * s{b}_{b}))"),
        }
        for a, b in combinations(indexes, 2)
    ]
    return sums_df.select(explode_records(pairs))


def drift_by_period(
    df: DataFrame, feature_cols: Sequence[str], period_col: str
) -> DataFrame:
    """Measure drift per `feature` by comparing each period after the first with all prior periods combined.

    `distance` is the total variation distance between the two distributions, and `unseen_rows` counts rows
    with a previously unseen value. The distance equals the sum of the increases in relative frequency, so
    values absent from a period need no row. Each window partition holds at most one row per period.
    """
    counts_df = _value_counts(df, feature_cols, period_col)

    def sum_prior_periods(column: str, *keys: str) -> Column:
        prior_window = (
            Window.partitionBy(*keys)
            .orderBy(period_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.coalesce(F.sum(column).over(prior_window), F.lit(0))

    totals_df = (
        counts_df.groupBy("feature", period_col)
        .agg(F.sum("count").alias("total"))
        .withColumn("earlier_total", sum_prior_periods("total", "feature"))
        .filter("earlier_total > 0")
    )
    values_df = counts_df.withColumn(
        "earlier", sum_prior_periods("count", "feature", "feature_value")
    )
    return (
        lookup_join(values_df, totals_df, ["feature", period_col], "inner")
        .groupBy(period_col, "feature")
        .agg(
            F.expr(
                "least(sum(greatest(count / total - earlier / earlier_total, 0)), 1) AS distance"
            ),
            F.expr("sum(if(earlier = 0, count, 0)) AS unseen_rows"),
        )
    )


def _value_counts(
    df: DataFrame, feature_cols: Sequence[str], group_col: str
) -> DataFrame:
    """Materialize the row `count` per `feature`, `feature_value` and value of `group_col`."""
    # Grouping by feature index is much cheaper than grouping by feature name.
    values_df = df.select(
        group_col,
        F.posexplode(F.array(*feature_cols)).alias("position", "feature_value"),
    )
    counts_df = values_df.groupBy("position", "feature_value", group_col).count()
    return materialize(
        counts_df.withColumn("feature", F.get(F.lit(list(feature_cols)), "position"))
    )
