"""Helpers for validating stored scores and converting them to predictions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions.metrics import predicted_class
from gridcast.sources.tables import read_table

RUN_KEYS = ["run_id"]
LABEL_COL = "actual_winner"
SCORE_COL = "predicted_proba"
# Sort key for an entry's scores: the row with the greatest values in these columns is the latest.
SCORE_ORDER = ["scored_at", "run_id", SCORE_COL]
# Display names for classes 0 and 1, and name mappings for the operators' class and class count columns.
CLASS_NAMES = ("Not Winner", "Winner")
CLASS_COLUMNS = {"actual": LABEL_COL, "predicted": "predicted_winner"}
CLASS_COUNTS = {"positives": "winners", "negatives": "non_winners"}


def is_valid_score() -> Column:
    """Check that the label is 0 or 1 and the score is in [0, 1]. NaN sorts above every number, so it also fails."""
    return F.expr(f"{LABEL_COL} IN (0, 1) AND {SCORE_COL} >= 0 AND {SCORE_COL} <= 1")


def read_valid_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid rows of `scored_entries` from `data_dir`, without deduplicating."""
    return read_table(spark, data_dir, "scored_entries").filter(is_valid_score())


def with_prediction(scored: DataFrame) -> DataFrame:
    """Add `predicted_winner`."""
    return scored.withColumn("predicted_winner", predicted_class(F.col(SCORE_COL)))


def with_lineage(scored: DataFrame, model_name: str, run_id: str) -> DataFrame:
    """Add `model_name` and `run_id` columns identifying the model and run that scored the rows."""
    return scored.withColumns(
        {"model_name": F.lit(model_name), "run_id": F.lit(run_id)}
    )
