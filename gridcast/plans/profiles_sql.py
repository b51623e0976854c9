"""DuckDB SQL equivalents of the source and feature profiling reports."""

from itertools import combinations

from gridcast.plans.entries_sql import (
    BIRTH_DATES,
    CLEAN_ENTRIES,
    FEATURE_TABLE,
    MERGED_ENTRIES,
    MODEL_ROWS,
)
from gridcast.plans.evaluation_sql import (
    RANK_BASED_AUC,
    THRESHOLD_METRICS,
    build_midrank_sql,
)
from gridcast.plans.features import FEATURES

TABLE_SHAPES = f"""
SELECT 'results' AS stage, count(*) AS row_count, 11 AS column_count FROM results
UNION ALL SELECT 'races', count(*), 6 FROM races
UNION ALL SELECT 'drivers', count(*), 4 FROM drivers
UNION ALL SELECT 'constructors', count(*), 3 FROM constructors
UNION ALL SELECT 'qualifying', count(*), 6 FROM qualifying
UNION ALL SELECT 'merged', count(*), 16 FROM ({MERGED_ENTRIES})
UNION ALL SELECT 'features', count(*), 9 FROM ({CLEAN_ENTRIES})
UNION ALL SELECT 'model', count(*), 9 FROM ({MODEL_ROWS})
"""

CLASS_BALANCE = f"""
WITH clean AS ({CLEAN_ENTRIES})
SELECT winner, count(*) AS row_count, (SELECT round_even(avg(winner) * 1e4, 0) / 1e4 FROM clean) AS win_rate
FROM clean
GROUP BY winner
ORDER BY row_count DESC, winner
"""

SOURCE_INTEGRITY_REPORT = f"""
WITH outcomes AS (
    SELECT race_id, count(result_id) AS entries, count(*) FILTER (position_order = 1) AS wins
    FROM races LEFT JOIN results USING (race_id)
    GROUP BY race_id
),
pairs AS (
    SELECT race_id, driver_id, min(result_id) AS first_id
    FROM results
    WHERE race_id IS NOT NULL AND driver_id IS NOT NULL
    GROUP BY ALL
)
SELECT 'unknown_race' AS check_name, count(*) AS checked, count(*) - count(races.race_id) AS violations
FROM results LEFT JOIN races USING (race_id)
UNION ALL SELECT 'unknown_driver', count(*), count(*) - count(drivers.driver_id)
FROM results LEFT JOIN drivers USING (driver_id)
UNION ALL SELECT 'unknown_constructor', count(*), count(*) - count(constructors.constructor_id)
FROM results LEFT JOIN constructors USING (constructor_id)
UNION ALL SELECT 'repeated_entry', count(*), count(*) FILTER (result_id > first_id)
FROM results LEFT JOIN pairs USING (race_id, driver_id)
UNION ALL SELECT 'no_matching_result', count(*), count(*) - count(first_id)
FROM qualifying LEFT JOIN pairs USING (race_id, driver_id)
UNION ALL SELECT 'no_results', count(*), count(*) FILTER (entries = 0) FROM outcomes
UNION ALL SELECT 'no_winner', count(*), count(*) FILTER (entries > 0 AND wins = 0) FROM outcomes
UNION ALL SELECT 'several_winners', count(*), count(*) FILTER (wins > 1) FROM outcomes
UNION ALL SELECT 'bad_dob', count(*), count(*) - count(birth_date) FROM ({BIRTH_DATES})
"""

_POLE_PREDICTIONS = f"""
SELECT race_year, winner AS actual_winner, (grid = 1)::INT AS predicted_winner, -grid AS predicted_proba
FROM ({CLEAN_ENTRIES})
"""

POLE_BASELINE = f"""
SELECT race_year, count(*) AS row_count, {THRESHOLD_METRICS}, {RANK_BASED_AUC}
FROM ({build_midrank_sql(_POLE_PREDICTIONS, "race_year")})
GROUP BY race_year
"""

_FEATURE_VALUES = f"""
SELECT race_year, winner, unnest({list(FEATURES)}) AS feature,
       unnest([{", ".join(FEATURES)}]) AS feature_value
FROM ({FEATURE_TABLE})
"""

WIN_RATE_BY_FEATURE = f"""
WITH cells AS ({_FEATURE_VALUES})
SELECT feature, feature_value, count(*) AS entries, sum(winner)::BIGINT AS winners, avg(winner) AS win_rate,
       avg(winner) / (SELECT nullif(avg(winner), 0) FROM cells) AS lift
FROM cells
GROUP BY feature, feature_value
"""

FEATURE_CORRELATIONS = f"WITH model AS MATERIALIZED ({MODEL_ROWS})" + "UNION ALL".join(
    f"""
    SELECT '{a}' AS column_a, '{b}' AS column_b,
           if(min({a}) < max({a}) AND min({b}) < max({b}), corr({a}, {b}), NULL) AS correlation
    FROM model
    """ for a, b in combinations([*FEATURES, "winner"], 2)
)

FEATURE_DRIFT_BY_SEASON = f"""
WITH counts AS (
    SELECT race_year, feature, feature_value, count(*) AS n
    FROM ({_FEATURE_VALUES})
    WHERE feature <> 'race_year'
    GROUP BY ALL
),
seasons AS (SELECT DISTINCT race_year FROM counts WHERE race_year > (SELECT min(race_year) FROM counts)),
sides AS (
    SELECT seasons.race_year, feature, feature_value,
           sum(if(counts.race_year = seasons.race_year, n, 0)) AS now,
           sum(if(counts.race_year < seasons.race_year, n, 0)) AS earlier
    FROM seasons JOIN counts ON counts.race_year <= seasons.race_year
    GROUP BY ALL
),
gaps AS (
    SELECT *, abs(now / sum(now) OVER side - earlier / sum(earlier) OVER side) AS gap
    FROM sides
    WINDOW side AS (PARTITION BY race_year, feature)
)
SELECT race_year, feature, sum(gap) / 2 AS distance, sum(if(earlier = 0, now, 0))::BIGINT AS unseen_rows
FROM gaps
GROUP BY ALL
"""
