"""DuckDB SQL equivalents of the entry, feature and train/test split tables."""

BEST_QUALIFYING = """
SELECT race_id, driver_id, min(qualifying_position) AS qual_position
FROM qualifying
WHERE race_id IS NOT NULL AND driver_id IS NOT NULL
GROUP BY ALL
"""

BIRTH_DATES = """
SELECT driver_id,
       CASE WHEN regexp_full_match(dob, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN try_cast(dob AS DATE) END AS birth_date
FROM drivers
"""

MERGED_ENTRIES = f"""
SELECT result_id, race_id, driver_id, constructor_id, grid, position_order, points, laps,
       race_year, race_round, circuit_id, birth_date, drivers.nationality AS driver_nationality,
       (race_year - year(birth_date))::INT AS driver_age,
       constructors.nationality AS constructor_nationality, qual_position
FROM results
LEFT JOIN races USING (race_id)
LEFT JOIN drivers USING (driver_id)
LEFT JOIN ({BIRTH_DATES}) USING (driver_id)
LEFT JOIN constructors USING (constructor_id)
LEFT JOIN ({BEST_QUALIFYING}) USING (race_id, driver_id)
"""

CLEAN_ENTRIES = f"""
SELECT *, coalesce(position_order = 1, false)::INT AS winner
FROM ({MERGED_ENTRIES})
WHERE grid > 0 AND driver_age IS NOT NULL
"""

REJECTED_ENTRIES = f"""
SELECT result_id, race_id, driver_id,
       CASE WHEN grid IS NULL OR grid <= 0 THEN 'no_grid'
            WHEN race_id IS NULL OR race_id NOT IN (SELECT race_id FROM races) THEN 'unknown_race'
            WHEN race_year IS NULL THEN 'no_year'
            WHEN driver_id IS NULL OR driver_id NOT IN (SELECT driver_id FROM drivers) THEN 'unknown_driver'
            WHEN birth_date IS NULL THEN 'bad_dob'
            WHEN constructor_id IS NULL OR circuit_id IS NULL OR race_round IS NULL THEN 'null_feature'
       END AS reason
FROM ({MERGED_ENTRIES})
WHERE reason IS NOT NULL
"""


def build_codes_sql(entries_sql: str) -> str:
    """Build SQL that derives the nationality code lookup table from a query of clean entries."""
    return f"""
    SELECT kind,
           if(nationality IS NULL, -1,
              row_number() OVER (PARTITION BY kind ORDER BY nationality NULLS LAST) - 1)::INT AS code,
           nationality, count(*) AS entries
    FROM (SELECT unnest(['driver', 'constructor']) AS kind,
                 unnest([driver_nationality, constructor_nationality]) AS nationality
          FROM ({entries_sql}))
    GROUP BY kind, nationality
    """


def build_features_sql(entries_sql: str, codes_sql: str) -> str:
    """Build SQL that derives feature rows from a query of clean entries, using the given nationality codes."""
    return f"""
    SELECT result_id, race_id, driver_id, grid, coalesce(qual_position, 99) AS qual_position, constructor_id,
           circuit_id, race_year, race_round, driver_age,
           coalesce(d.code, -1) AS driver_nat_code, coalesce(c.code, -1) AS constructor_nat_code, winner
    FROM ({entries_sql})
    LEFT JOIN ({codes_sql}) d ON d.kind = 'driver' AND d.nationality = driver_nationality
    LEFT JOIN ({codes_sql}) c ON c.kind = 'constructor' AND c.nationality = constructor_nationality
    """


NATIONALITY_CODES = build_codes_sql(CLEAN_ENTRIES)

FEATURE_TABLE = build_features_sql(CLEAN_ENTRIES, NATIONALITY_CODES)

MODEL_ROWS = f"SELECT * FROM ({FEATURE_TABLE}) WHERE COLUMNS(*) IS NOT NULL"

FEATURE_VECTORS = f"""
SELECT result_id, race_id, driver_id, constructor_id,
       [grid, qual_position, constructor_id, circuit_id, race_year, race_round, driver_age,
        driver_nat_code, constructor_nat_code]::DOUBLE[] AS features,
       winner
FROM ({MODEL_ROWS})
"""

ENCODE_WITH_SAVED_CODES = f"""
WITH clean AS ({CLEAN_ENTRIES}),
newest AS (FROM clean WHERE race_year = (SELECT max(race_year) FROM clean)),
earlier AS (FROM clean WHERE race_year < (SELECT max(race_year) FROM clean))
SELECT result_id, driver_nat_code, constructor_nat_code,
       (driver_nat_code = -1 AND driver_nationality IS NOT NULL)
       OR (constructor_nat_code = -1 AND constructor_nationality IS NOT NULL) AS has_unseen
FROM ({build_features_sql("FROM newest", build_codes_sql("FROM earlier"))}) JOIN newest USING (result_id)
"""

_SPLIT_SIZES = f"""
WITH classes AS (SELECT winner, count(*) AS size, sum(count(*)) OVER () AS n FROM ({MODEL_ROWS}) GROUP BY 1),
shares AS (
    SELECT winner, size, n - (n + 3) // 4 AS places, places * size // n AS whole, places * size % n AS rest
    FROM classes
),
training AS (
    SELECT winner, size,
           whole + (row_number() OVER (ORDER BY rest DESC, winner) <= places - sum(whole) OVER ())::INT AS n
    FROM shares
)
SELECT winner, unnest(['train', 'test']) AS split_name, unnest([n, size - n])::BIGINT AS n FROM training
"""

SPLIT_SUMMARY = f"""
SELECT split_name, sum(n)::BIGINT AS row_count, sum(n * winner)::BIGINT AS winners,
       round_even(winners / row_count * 1e4, 0) / 1e4 AS win_rate
FROM ({_SPLIT_SIZES})
GROUP BY split_name
"""

BALANCED_WEIGHTS = f"""
SELECT winner, n AS train_rows, sum(n) OVER () / (2 * n) AS class_weight, sum(n) OVER () / 2 AS total_weight
FROM ({_SPLIT_SIZES})
WHERE split_name = 'train'
"""

PRE_RACE_FORM = """
WITH starts AS (FROM results JOIN races USING (race_id) WHERE grid > 0 AND race_date IS NOT NULL),
of_driver AS (
    SELECT own.result_id, own.race_date, count(past.result_id) AS driver_starts,
           count(*) FILTER (past.position_order = 1) AS driver_wins,
           (own.race_date - max(past.race_date))::INT AS days_since_start,
           list_avg(list(past.position_order ORDER BY past.race_date DESC, past.result_id DESC)[:5])
               AS recent_position
    FROM starts own LEFT JOIN starts past ON past.driver_id = own.driver_id AND past.race_date < own.race_date
    GROUP BY own.result_id, own.race_date),
of_team AS (
    SELECT own.result_id, count(past.result_id) AS team_starts,
           count(*) FILTER (past.position_order = 1) AS team_wins
    FROM starts own LEFT JOIN starts past
      ON past.constructor_id = own.constructor_id
     AND past.race_date < own.race_date AND past.race_date >= own.race_date - 365
    GROUP BY own.result_id)
FROM of_driver JOIN of_team USING (result_id)
"""
