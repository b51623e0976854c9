"""Column expressions for binary classification metrics. Class 1 is always the positive class."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridcast.functions.numbers import to_indicator

# Metrics logged for every run, in report order.
METRICS = ("accuracy", "precision", "recall", "f1", "roc_auc")

DECISION_THRESHOLD = 0.5

# The (actual, predicted) classes for each confusion matrix cell.
CONFUSION_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}


def predicted_class(probability: Column) -> Column:
    """Return 1 if the probability exceeds the decision threshold, else 0. Exactly 0.5 predicts 0."""
    return to_indicator(probability > DECISION_THRESHOLD)


def confusion_counts(label_col: str, prediction_col: str) -> dict[str, Column]:
    """Return aggregate expressions for the confusion matrix counts `tp`, `fp`, `fn` and `tn`."""
    return {
        name: F.expr(
            f"count_if(`{label_col}` = {actual} AND `{prediction_col}` = {predicted}) AS {name}"
        )
        for name, (actual, predicted) in CONFUSION_CELLS.items()
    }


def confusion_metrics() -> list[Column]:
    """Compute accuracy, precision, recall and F1 from columns `tp`, `fp`, `fn` and `tn`; 0 if undefined."""
    return [
        F.expr("coalesce(try_divide(tp + tn, tp + fp + fn + tn), 0) AS accuracy"),
        F.expr("coalesce(try_divide(tp, tp + fp), 0) AS precision"),
        F.expr("coalesce(try_divide(tp, tp + fn), 0) AS recall"),
        F.expr("coalesce(try_divide(2 * tp, 2 * tp + fp + fn), 0) AS f1"),
    ]


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))


def linear_log_odds(feature_cols: Sequence[str], coefficients: Column) -> Column:
    """Compute a linear model's log-odds. `coefficients` holds one value per feature, then the intercept."""
    terms = (
        F.get(coefficients, index) * F.col(name)
        for index, name in enumerate(feature_cols)
    )
    return sum(terms, F.get(coefficients, len(feature_cols)))


def clipped_log_odds(probability: Column, epsilon: float) -> Column:
    """Compute the log-odds of a probability clipped to `[epsilon, 1 - epsilon]`."""
    clipped = F.least(F.greatest(probability, F.lit(epsilon)), F.lit(1 - epsilon))
    return F.log(clipped / (1 - clipped))


def log_loss_from_log_odds(label: Column, log_odds: Column) -> Column:
    """Compute per-row log loss in a numerically stable form that stays finite for extreme log-odds."""
    negative_margin = F.when(label == 1, -log_odds).otherwise(log_odds)
    return F.greatest(negative_margin, F.lit(0.0)) + F.log1p(F.exp(-F.abs(log_odds)))
