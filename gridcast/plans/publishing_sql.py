"""DuckDB SQL equivalents of the published prediction tables."""

from gridcast.plans.evaluation_sql import VALID_SCORES

PUBLISHED_PREDICTIONS = f"""
SELECT race_id, driver_id, constructor_id, actual_winner, predicted_winner, predicted_proba,
       model_name, run_id
FROM ({VALID_SCORES})
WHERE model_name IN ('LogisticRegression', 'RandomForest')
"""

VERIFY_PREDICTION_TABLES = f"""
SELECT model_name, predicted_winner, count(*) AS cnt,
       (sum(count(*)) OVER (PARTITION BY model_name))::BIGINT AS row_count,
       format('{{:,}}', row_count) AS written_label
FROM ({PUBLISHED_PREDICTIONS})
GROUP BY model_name, predicted_winner
ORDER BY model_name, predicted_winner
"""

PREDICTION_TABLE_SHAPES = f"""
SELECT table_name, count(run_id) AS row_count, 8 AS column_count
FROM (VALUES ('LogisticRegression', 'predictions_logreg'), ('RandomForest', 'predictions_rf'))
     names(model_name, table_name)
LEFT JOIN ({PUBLISHED_PREDICTIONS}) USING (model_name)
GROUP BY table_name
"""

PREDICTION_TABLE_LIFECYCLE = f"""
SELECT unnest([1, 2, 3, 4]) AS step_no, table_name, unnest([0, row_count, 2 * row_count, 0]) AS row_count,
       column_count
FROM ({PREDICTION_TABLE_SHAPES})
"""

LATEST_PREDICTIONS = f"""
SELECT model_name, race_id, driver_id, predicted_winner, predicted_proba, run_id
FROM ({VALID_SCORES})
WHERE race_id IS NOT NULL AND driver_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY model_name, race_id, driver_id ORDER BY scored_at DESC, run_id DESC, predicted_proba DESC
) = 1
"""
