"""DuckDB SQL equivalents of the plans that evaluate stored scores."""

IS_VALID_SCORE = "actual_winner IN (0, 1) AND predicted_proba BETWEEN 0 AND 1 AND NOT isnan(predicted_proba)"

VALID_SCORES = f"""
SELECT *, (predicted_proba > 0.5)::INT AS predicted_winner FROM scored_entries WHERE {IS_VALID_SCORE}
"""

THRESHOLD_METRICS = """
coalesce(avg((actual_winner = predicted_winner)::INT), 0) AS accuracy,
coalesce(avg(actual_winner) FILTER (predicted_winner = 1), 0) AS precision,
coalesce(avg(predicted_winner) FILTER (actual_winner = 1), 0) AS recall,
coalesce(2 * sum(actual_winner * predicted_winner)
         / nullif(sum(actual_winner + predicted_winner), 0), 0) AS f1
"""

# ROC AUC via the Mann-Whitney U statistic, aggregated over the rows of a `build_midrank_sql` query.
RANK_BASED_AUC = """
(sum(midrank * actual_winner) - sum(actual_winner) * (sum(actual_winner) + 1) / 2)
/ nullif(sum(actual_winner) * sum(1 - actual_winner), 0) AS roc_auc
"""


def build_midrank_sql(scores_sql: str, partition_keys: str) -> str:
    """Build SQL that adds each score's `midrank` within its partition. Tied scores get their average rank."""
    return f"""
    SELECT *, rank() OVER (PARTITION BY {partition_keys} ORDER BY predicted_proba)
              + (count(*) OVER (PARTITION BY {partition_keys}, predicted_proba) - 1) / 2 AS midrank
    FROM ({scores_sql})
    """


_THRESHOLD_COUNTS = f"""
SELECT run_id, predicted_proba AS threshold, sum(actual_winner) AS p, sum(1 - actual_winner) AS n,
       sum(p) OVER falling AS tp, sum(n) OVER falling AS fp,
       sum(p) OVER whole AS winners, sum(n) OVER whole AS non_winners
FROM ({VALID_SCORES})
GROUP BY run_id, predicted_proba
WINDOW whole AS (PARTITION BY run_id), falling AS (PARTITION BY run_id ORDER BY predicted_proba DESC)
"""

CONFUSION_CELLS = f"""
WITH cells AS (
    SELECT run_id, unnest([0, 0, 1, 1]) AS actual_winner, unnest([0, 1, 0, 1]) AS predicted_winner
    FROM (SELECT DISTINCT run_id FROM ({VALID_SCORES}))
)
SELECT run_id, actual_winner, predicted_winner,
       ['Not Winner', 'Winner'][actual_winner + 1] AS actual_name,
       ['Not Winner', 'Winner'][predicted_winner + 1] AS predicted_name,
       count(predicted_proba) AS cnt
FROM cells LEFT JOIN ({VALID_SCORES}) USING (run_id, actual_winner, predicted_winner)
GROUP BY ALL
"""

CLASSIFICATION_METRICS = f"""
SELECT run_id, count(*) AS row_count, {THRESHOLD_METRICS} FROM ({VALID_SCORES}) GROUP BY run_id
"""

ROC_AUC = f"""
SELECT run_id, sum(actual_winner)::BIGINT AS winners, sum(1 - actual_winner)::BIGINT AS non_winners,
       {RANK_BASED_AUC}
FROM ({build_midrank_sql(VALID_SCORES, "run_id")})
GROUP BY run_id
"""


def _build_roc_points_sql(keep_condition: str) -> str:
    return f"""
    WITH kept AS (
        SELECT * FROM ({_THRESHOLD_COUNTS})
        WHERE winners > 0 AND non_winners > 0
        WINDOW falling AS (PARTITION BY run_id ORDER BY threshold DESC)
        QUALIFY row_number() OVER falling = 1 OR {keep_condition}
    )
    SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY threshold DESC) AS point_no, threshold,
           fp / non_winners AS fpr, tp / winners AS tpr
    FROM kept
    UNION ALL
    SELECT DISTINCT run_id, 0, NULL, 0, 0 FROM kept
    """


ROC_POINTS = _build_roc_points_sql("lead([p, n]) OVER falling IS DISTINCT FROM [p, n]")

FULL_ROC_POINTS = _build_roc_points_sql("true")

PRECISION_RECALL_POINTS = f"""
SELECT run_id, threshold, tp / (tp + fp) AS precision, tp / winners AS recall,
       sum(p * tp / (tp + fp)) OVER (PARTITION BY run_id) / winners AS average_precision
FROM ({_THRESHOLD_COUNTS})
WHERE winners > 0
"""

BEST_THRESHOLD = f"""
SELECT run_id, threshold, tp / (tp + fp) AS precision, tp / winners AS recall,
       2 * tp / (tp + fp + winners) AS f1, default_f1
FROM ({_THRESHOLD_COUNTS})
JOIN (SELECT run_id, f1 AS default_f1 FROM ({CLASSIFICATION_METRICS})) USING (run_id)
WHERE winners > 0
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY f1 DESC, threshold DESC) = 1
"""

CALIBRATION_TABLE = f"""
SELECT run_id, least(floor(predicted_proba * 10), 9)::INT AS band, count(*) AS row_count,
       avg(predicted_proba) AS mean_proba, avg(actual_winner) AS win_rate
FROM ({VALID_SCORES})
GROUP BY ALL
"""

PROBABILITY_LOSSES = f"""
SELECT run_id, count(*) AS row_count,
       avg(-ln(greatest(if(actual_winner = 1, predicted_proba, 1 - predicted_proba), 1e-15))) AS log_loss,
       avg((predicted_proba - actual_winner) ^ 2) AS brier,
       avg(actual_winner) * (1 - avg(actual_winner)) AS baseline_brier
FROM ({VALID_SCORES})
GROUP BY run_id
"""

METRICS_BY_SEASON = f"""
SELECT run_id, race_year, count(*) AS row_count, {THRESHOLD_METRICS}, {RANK_BASED_AUC}
FROM ({build_midrank_sql(f"FROM ({VALID_SCORES}) LEFT JOIN races USING (race_id)", "run_id, race_year")})
GROUP BY run_id, race_year
"""

AUC_BY_CONSTRUCTOR = f"""
SELECT run_id, constructor_id, constructor_name, count(*) AS row_count, avg(actual_winner) AS win_rate,
       avg(predicted_proba) AS mean_proba, {RANK_BASED_AUC}
FROM ({build_midrank_sql(VALID_SCORES, "run_id, constructor_id")}) LEFT JOIN constructors USING (constructor_id)
WHERE constructor_id IS NOT NULL
GROUP BY run_id, constructor_id, constructor_name
"""

STORED_SCORE_COMPARISON = f"""
WITH metrics AS (
    SELECT model_name, unnest(range(5)) AS place,
           unnest(['accuracy', 'precision', 'recall', 'f1', 'roc_auc']) AS metric,
           unnest([accuracy, precision, recall, f1, roc_auc]) AS value
    FROM (SELECT model_name, {THRESHOLD_METRICS}, {RANK_BASED_AUC}
          FROM ({build_midrank_sql(VALID_SCORES, "model_name")})
          GROUP BY model_name)
)
SELECT metric, round_even(a.value * 1e4, 0) / 1e4 AS LogisticRegression,
       round_even(b.value * 1e4, 0) / 1e4 AS RandomForest,
       CASE WHEN b.value >= a.value THEN b.model_name WHEN b.value < a.value THEN a.model_name
       END AS better_model
FROM metrics a JOIN metrics b USING (place, metric)
WHERE a.model_name = 'LogisticRegression' AND b.model_name = 'RandomForest'
ORDER BY place
"""
