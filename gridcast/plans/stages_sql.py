"""DuckDB SQL equivalents of the individual feature pipeline stages."""

from gridcast.plans.entries_sql import CLEAN_ENTRIES, FEATURE_TABLE, MERGED_ENTRIES

RESULT_COLUMNS = """
SELECT result_id, race_id, driver_id, constructor_id, grid, position_order, points, laps FROM results
"""

RESULTS_WITH_RACE = f"SELECT result_id, race_id, race_year, race_round, circuit_id FROM ({MERGED_ENTRIES})"

RESULTS_WITH_DRIVER = f"SELECT result_id, driver_id, birth_date, driver_nationality FROM ({MERGED_ENTRIES})"

RESULTS_WITH_CONSTRUCTOR = f"""
SELECT result_id, constructor_id, constructor_nationality FROM ({MERGED_ENTRIES})
"""

RESULTS_WITH_QUALIFYING = (
    f"SELECT result_id, race_id, driver_id, qual_position FROM ({MERGED_ENTRIES})"
)

MARKED_QUALIFYING = f"""
SELECT * REPLACE (coalesce(qual_position, 99) AS qual_position) FROM ({RESULTS_WITH_QUALIFYING})
"""

DRIVER_AGES = (
    f"SELECT result_id, race_year, birth_date, driver_age FROM ({MERGED_ENTRIES})"
)

RESULTS_WITH_KNOWN_AGE = f"FROM ({DRIVER_AGES}) WHERE driver_age IS NOT NULL"

GRID_STARTERS = f"FROM ({RESULT_COLUMNS}) WHERE grid > 0"

WINNER_LABELS = """
SELECT result_id, position_order, coalesce(position_order = 1, false)::INT AS winner FROM results
"""

ENTRY_NATIONALITIES = f"SELECT result_id, driver_nationality, constructor_nationality FROM ({CLEAN_ENTRIES})"

ENTRY_CODES = f"""
SELECT entries.*, driver_nat_code, constructor_nat_code
FROM ({ENTRY_NATIONALITIES}) entries JOIN ({FEATURE_TABLE}) USING (result_id)
"""
