"""Binary classification metrics, computed per group from scored rows.

Every operator takes the grouping `keys`, a 0/1 `label_col`, and a non-null `score_col` in which higher
values mean the positive class is more likely. Rows are unweighted, and duplicates are counted.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.functions.metrics import (
    CONFUSION_CELLS,
    confusion_counts,
    confusion_metrics,
    predicted_class,
)
from gridcast.functions.numbers import double_array
from gridcast.operators.ordered import (
    PRECEDING_ROWS_FRAME,
    SLICE_COLUMN,
    repartition_by_slice,
    window,
    with_slice_ids,
)
from gridcast.operators.reshape import explode_records

MIN_PROBABILITY = 1e-15

# Pair counts can overflow 64-bit integers, so they are computed as doubles.
_TIED_PAIR_CREDIT_SQL = "positives * (negatives / 2)"
_ROC_AUC_SQL = "try_divide(pairs_won, double(positives) * negatives) AS roc_auc"


def compute_threshold_metrics(
    scored_df: DataFrame, keys: Sequence[str], label_col: str, score_col: str
) -> DataFrame:
    """Compute `row_count`, `accuracy`, `precision`, `recall` and `f1` per group in a single aggregation."""
    counts_df = _aggregate_confusion_counts(scored_df, keys, label_col, score_col)
    return counts_df.select(
        *keys, F.expr("tp + fp + fn + tn AS row_count"), *confusion_metrics()
    )


def compute_all_metrics(
    scored_df: DataFrame,
    keys: Sequence[str],
    label_col: str,
    score_col: str,
    prediction: Column | None = None,
) -> DataFrame:
    """Compute the metrics of `compute_threshold_metrics` and the exact `roc_auc` in a single scan.

    `prediction` overrides the default decision rule, for scores that are not probabilities.
    """
    prediction_expr = (
        predicted_class(F.col(score_col)) if prediction is None else prediction
    )
    count_aggs = confusion_counts(label_col, "_predicted")
    auc_df = compute_roc_auc(
        scored_df.withColumn("_predicted", prediction_expr),
        keys,
        label_col,
        score_col,
        count_aggs,
    )
    return auc_df.select(
        *keys,
        F.expr("positives + negatives AS row_count"),
        *confusion_metrics(),
        "roc_auc",
    )


def confusion_matrix(
    scored_df: DataFrame,
    keys: Sequence[str],
    label_col: str,
    score_col: str,
    class_names: Sequence[str],
) -> DataFrame:
    """Return four rows per group, including zero counts: `actual`, `predicted`, their names, and `cnt`."""
    return unpivot_confusion_counts(
        _aggregate_confusion_counts(scored_df, keys, label_col, score_col),
        keys,
        class_names,
    )


def unpivot_confusion_counts(
    counts_df: DataFrame, keys: Sequence[str], class_names: Sequence[str]
) -> DataFrame:
    """Unpivot each group's `tp`, `fp`, `fn` and `tn` columns into the long format of `confusion_matrix`."""
    cells = [
        {
            "actual": actual,
            "predicted": predicted,
            "actual_name": class_names[actual],
            "predicted_name": class_names[predicted],
            "cnt": F.col(count_col),
        }
        for count_col, (actual, predicted) in CONFUSION_CELLS.items()
    ]
    return counts_df.select(*keys, explode_records(cells))


def count_labels_by_score(
    scored_df: DataFrame,
    keys: Sequence[str],
    label_col: str,
    score_col: str,
    extra_aggs: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Count `positives` and `negatives` per group and distinct score, which is returned as `threshold`.

    Partial aggregation combines tied scores before the shuffle, so a very common score does not cause skew.
    """
    return scored_df.groupBy(*keys, F.expr(f"`{score_col}` AS threshold")).agg(
        F.expr(f"count_if(`{label_col}` = 1) AS positives"),
        F.expr(f"count_if(`{label_col}` = 0) AS negatives"),
        *(agg_expr.alias(name) for name, agg_expr in (extra_aggs or {}).items()),
    )


def compute_roc_auc(
    scored_df: DataFrame,
    keys: Sequence[str],
    label_col: str,
    score_col: str,
    extra_aggs: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute `positives`, `negatives` and the exact `roc_auc` per group. The AUC is null if a class is missing.

    AUC is the fraction of (positive, negative) pairs in which the positive scores higher, with ties counting
    as half. Pairs are counted without being materialized: first within each score slice, then across
    slices. `extra_aggs` adds named counts or sums to compute in the same scan.
    """
    extra_cols = list(extra_aggs or {})
    ranges_df = count_labels_by_score(
        scored_df, keys, label_col, score_col, extra_aggs
    ).withColumn("pairs_won", F.expr(_TIED_PAIR_CREDIT_SQL))
    sliced_df = repartition_by_slice(with_slice_ids(ranges_df, keys, ["threshold"]))
    totals_df = _merge_score_ranges(
        _merge_score_ranges(sliced_df, [*keys, SLICE_COLUMN], extra_cols),
        keys,
        extra_cols,
    )
    return totals_df.select(
        *keys, "positives", "negatives", F.expr(_ROC_AUC_SQL), *extra_cols
    )


def approximate_roc_auc(
    scored_df: DataFrame,
    keys: Sequence[str],
    label_col: str,
    score_col: str,
    num_quantiles: int = 400,
) -> DataFrame:
    """Approximate `compute_roc_auc` by shuffling bounded-size quantile sketches instead of all scores.

    Each class is represented by up to `num_quantiles` evenly spaced quantiles. These are rank-based, so the
    error stays below 1.2 / `num_quantiles` even for clustered or tied scores. A class with at most
    `num_quantiles` rows is represented exactly. The class counts are always exact.
    """
    midpoints = double_array(
        (index + 0.5) / num_quantiles for index in range(num_quantiles)
    )
    sketches_df = scored_df.groupBy(*keys, label_col).agg(
        F.expr("count(*) AS size"),
        F.expr(f"int(least(count(*), {num_quantiles})) AS kept"),
        F.percentile_approx(score_col, midpoints, accuracy=12 * num_quantiles).alias(
            "quantiles"
        ),
    )
    sampled_quantiles_sql = f"transform(sequence(0, kept - 1), i -> quantiles[int((i + 0.5D) * {num_quantiles} / kept)])"
    quantiles_df = sketches_df.select(
        *keys,
        label_col,
        "size",
        F.posexplode(F.expr(sampled_quantiles_sql)).alias("place", score_col),
    )
    if keys:
        # Each group now has at most 2 * `num_quantiles` rows, so the remaining steps can share one shuffle.
        quantiles_df = quantiles_df.repartition(*keys)
    class_size_aggs = {
        "all_positives": F.expr(f"sum(if(`{label_col}` = 1 AND place = 0, size, 0))"),
        "all_negatives": F.expr(f"sum(if(`{label_col}` = 0 AND place = 0, size, 0))"),
    }
    ranges_df = count_labels_by_score(
        quantiles_df, keys, label_col, score_col, class_size_aggs
    ).withColumn("pairs_won", F.expr(_TIED_PAIR_CREDIT_SQL))
    output_exprs = [
        "all_positives AS positives",
        "all_negatives AS negatives",
        _ROC_AUC_SQL,
    ]
    return _merge_score_ranges(ranges_df, keys, list(class_size_aggs)).select(
        *keys, *map(F.expr, output_exprs)
    )


def compute_calibration_bins(
    scored_df: DataFrame,
    keys: Sequence[str],
    label_col: str,
    score_col: str,
    num_bins: int = 10,
) -> DataFrame:
    """Compute `row_count`, `mean_proba` and `positive_rate` per group and non-empty probability bin (`band`)."""
    bin_index = F.expr(
        f"int(least(floor(`{score_col}` * {num_bins}), {num_bins - 1})) AS band"
    )
    return scored_df.groupBy(*keys, bin_index).agg(
        F.count("*").alias("row_count"),
        F.avg(score_col).alias("mean_proba"),
        F.avg(label_col).alias("positive_rate"),
    )


def compute_probability_metrics(
    scored_df: DataFrame, keys: Sequence[str], label_col: str, score_col: str
) -> DataFrame:
    """Compute each group's `log_loss`, `brier` score, and the `baseline_brier` of predicting its base rate."""
    actual = F.col(label_col)
    probability = F.col(score_col)
    base_rate = F.avg(label_col)
    true_class_probability = F.when(actual == 1, probability).otherwise(1 - probability)
    error = probability - actual
    return scored_df.groupBy(*keys).agg(
        F.count("*").alias("row_count"),
        F.avg(-F.log(F.greatest(true_class_probability, F.lit(MIN_PROBABILITY)))).alias(
            "log_loss"
        ),
        F.avg(error * error).alias("brier"),
        (base_rate * (1 - base_rate)).alias("baseline_brier"),
    )


def _aggregate_confusion_counts(
    scored_df: DataFrame, keys: Sequence[str], label_col: str, score_col: str
) -> DataFrame:
    predictions_df = scored_df.withColumn(
        "_predicted", predicted_class(F.col(score_col))
    )
    return predictions_df.groupBy(*keys).agg(
        *confusion_counts(label_col, "_predicted").values()
    )


def _merge_score_ranges(
    ranges_df: DataFrame, keys: Sequence[str], extra_cols: Sequence[str]
) -> DataFrame:
    """Merge disjoint score ranges, adding the concordant pairs that positives form with lower ranges' negatives."""
    lower_negatives_sql = f"coalesce(sum(negatives) OVER ({window(keys, ['threshold'])} {PRECEDING_ROWS_FRAME}), 0)"
    sum_exprs = [
        f"sum({name}) AS {name}"
        for name in ["positives", "negatives", "pairs_won", *extra_cols]
    ]
    return (
        ranges_df.withColumn(
            "pairs_won",
            F.expr(f"pairs_won + positives * double({lower_negatives_sql})"),
        )
        .groupBy(*keys)
        .agg(F.expr("min(threshold) AS threshold"), *map(F.expr, sum_exprs))
    )
