"""DuckDB SQL equivalents of the race-level and entry-level diagnostics."""

from gridcast.plans.evaluation_sql import (
    IS_VALID_SCORE,
    RANK_BASED_AUC,
    THRESHOLD_METRICS,
    VALID_SCORES,
    build_midrank_sql,
)
from gridcast.plans.publishing_sql import LATEST_PREDICTIONS

_SCORES_WITH_KEYS = f"SELECT * FROM ({VALID_SCORES}) WHERE race_id IS NOT NULL AND driver_id IS NOT NULL"

PREDICTED_WINNERS_PER_RACE = f"""
SELECT run_id, predicted_winners, count(*) AS race_count,
       count(*) / sum(count(*)) OVER (PARTITION BY run_id) AS race_share
FROM (SELECT run_id, race_id, count(DISTINCT driver_id) FILTER (predicted_winner = 1) AS predicted_winners
      FROM ({_SCORES_WITH_KEYS})
      GROUP BY ALL)
GROUP BY run_id, predicted_winners
"""

RACE_FAVOURITES = f"""
SELECT *, count(*) OVER race AS field_size,
       predicted_proba / nullif(sum(predicted_proba) OVER race, 0) AS win_share
FROM (SELECT run_id, race_id, driver_id, max(predicted_proba) AS predicted_proba,
             bool_or(actual_winner = 1) AS won
      FROM ({_SCORES_WITH_KEYS})
      GROUP BY ALL)
WINDOW race AS (PARTITION BY run_id, race_id)
QUALIFY row_number() OVER (PARTITION BY run_id, race_id ORDER BY predicted_proba DESC, driver_id) = 1
"""

RACE_WIN_CHANCES = f"""
SELECT *, predicted_proba / nullif(sum(predicted_proba) OVER (PARTITION BY run_id, race_id), 0) AS win_chance
FROM (SELECT run_id, race_id, driver_id, max(predicted_proba) AS predicted_proba
      FROM ({_SCORES_WITH_KEYS})
      GROUP BY ALL)
"""

LATEST_SCORE_PAIRS = f"""
WITH latest AS ({LATEST_PREDICTIONS})
SELECT race_id, driver_id, logistic.predicted_proba AS logistic_proba, forest.predicted_proba AS forest_proba
FROM latest logistic JOIN latest forest USING (race_id, driver_id)
WHERE logistic.model_name = 'LogisticRegression' AND forest.model_name = 'RandomForest'
"""

MODEL_DISAGREEMENT = f"""
SELECT *, if(logistic_proba > 0.5, 'LogisticRegression', 'RandomForest') AS backed_by
FROM ({LATEST_SCORE_PAIRS})
WHERE (logistic_proba > 0.5) <> (forest_proba > 0.5)
"""

WORST_ERRORS = f"""
SELECT run_id, if(actual_winner = 1, 'false_negative', 'false_positive') AS error_kind,
       (row_number() OVER (
           PARTITION BY run_id, actual_winner
           ORDER BY predicted_proba * (2 * actual_winner - 1), race_id NULLS LAST, driver_id NULLS LAST
       ))::INT AS error_rank,
       race_id, driver_id, predicted_proba, race_name, driver_name
FROM ({VALID_SCORES}) LEFT JOIN races USING (race_id) LEFT JOIN drivers USING (driver_id)
WHERE actual_winner <> predicted_winner
QUALIFY error_rank <= 10
"""

CURRENT_OUTCOMES = """
SELECT race_id, driver_id, max(if(position_order = 1, 1, 0)) AS current_winner FROM results GROUP BY ALL
"""

STALE_LABELS = f"""
SELECT run_id, race_id, driver_id, current_winner, count(*) AS stale_rows
FROM scored_entries JOIN ({CURRENT_OUTCOMES}) USING (race_id, driver_id)
WHERE actual_winner IS DISTINCT FROM current_winner
GROUP BY ALL
"""

_RELABELLED = f"""
SELECT run_id, current_winner AS actual_winner, (predicted_proba > 0.5)::INT AS predicted_winner,
       predicted_proba
FROM scored_entries JOIN ({CURRENT_OUTCOMES}) USING (race_id, driver_id)
"""

RELABELLED_METRICS = f"""
SELECT run_id, count(*) AS row_count, {THRESHOLD_METRICS}, {RANK_BASED_AUC}
FROM ({build_midrank_sql(f"FROM ({_RELABELLED}) WHERE {IS_VALID_SCORE}", "run_id")})
GROUP BY run_id
"""
