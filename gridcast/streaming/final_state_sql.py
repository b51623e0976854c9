"""DuckDB reference queries that compute the final state of the streaming tables from the full input."""

from gridcast.plans.entries_sql import BEST_QUALIFYING
from gridcast.plans.evaluation_sql import IS_VALID_SCORE, THRESHOLD_METRICS

DAILY_METRICS = f"""
SELECT model_name, scored_at::DATE AS score_date, count(actual_winner) AS usable_rows,
       count(*) - count(actual_winner) AS unusable_rows, {THRESHOLD_METRICS}
FROM (SELECT model_name, scored_at, if({IS_VALID_SCORE}, actual_winner, NULL) AS actual_winner,
             (predicted_proba > 0.5)::INT AS predicted_winner
      FROM scored_entries)
GROUP BY model_name, score_date
"""

QUALIFIED_ENTRIES = f"""
SELECT result_id, race_id, driver_id, grid, coalesce(qual_position, 99) AS qual_position
FROM results LEFT JOIN ({BEST_QUALIFYING}) USING (race_id, driver_id)
WHERE grid > 0
"""
