"""DuckDB SQL equivalents of the plans that validate and merge delivered lines."""

from gridcast.plans.entries_sql import (
    CLEAN_ENTRIES,
    FEATURE_TABLE,
    MODEL_ROWS,
    NATIONALITY_CODES,
    build_features_sql,
)

_RESULT_COLUMNS_SQL = (
    "result_id, race_id, driver_id, constructor_id, grid, position_order, points, laps"
)
_NINE_FIELDS_REGEX = "^" + ",".join(['("(?:[^"]|"")*"|[^,"]*)'] * 9) + "$"
_EXTRACTED_FIELDS = ", ".join(
    f"regexp_extract(line_text, '{_NINE_FIELDS_REGEX}', {group})"
    for group in range(1, 10)
)

_SPLIT_LINES = f"""
SELECT *, CASE WHEN regexp_matches(line_text, '{_NINE_FIELDS_REGEX}')
               THEN [if(f[1] = '"', replace(f[2:-2], '""', '"'), f) FOR f IN [{_EXTRACTED_FIELDS}]] END AS fields
FROM result_lines
WHERE line_no <> 1
"""

_VALIDATED_LINES = rf"""
WITH texts AS (SELECT *, [nullif(nullif(f, ''), '\N') FOR f IN fields] AS t FROM ({_SPLIT_LINES})),
spelled AS (
    SELECT *, [if(regexp_full_match(f, '-?[0-9]+'), f, NULL) FOR f IN t] AS whole,
           try_cast(if(regexp_full_match(t[7], '-?[0-9]+(\.[0-9]+)?'), t[7], NULL) AS DOUBLE) AS fraction
    FROM texts
),
typed AS (
    SELECT *, try_cast(whole[1] AS BIGINT) AS result_id, try_cast(whole[2] AS BIGINT) AS race_id,
           try_cast(whole[3] AS BIGINT) AS driver_id, try_cast(whole[4] AS BIGINT) AS constructor_id,
           try_cast(whole[5] AS INT) AS grid, try_cast(whole[6] AS INT) AS position_order,
           if(isfinite(fraction), fraction, NULL) AS points, try_cast(whole[8] AS INT) AS laps, t[9] AS remark
    FROM spelled
)
SELECT line_id, issued_at, {_RESULT_COLUMNS_SQL}, remark,
       CASE WHEN fields IS NULL THEN 'bad_shape'
            WHEN list_count([{_RESULT_COLUMNS_SQL}]) < list_count(t[1:8]) THEN 'bad_value'
            WHEN result_id IS NULL THEN 'no_key'
            ELSE 'accepted' END AS verdict
FROM typed
"""

LOAD_RESULT_DELIVERIES = f"""
WITH judged AS ({_VALIDATED_LINES})
SELECT line_id, verdict, {_RESULT_COLUMNS_SQL}, remark FROM judged WHERE verdict = 'accepted'
UNION ALL BY NAME
SELECT line_id, verdict FROM judged WHERE verdict <> 'accepted'
"""


def _infer_type_sql(column: str) -> str:
    return rf"""
    CASE WHEN bool_and(regexp_full_match({column}, '-?[0-9]+')) THEN 'integer'
         WHEN bool_and(regexp_full_match({column}, '-?[0-9]+(\.[0-9]+)?')) THEN 'double'
         ELSE 'string' END
    """


INFER_DELIVERY_TYPES = rf"""
WITH texts AS (
    SELECT file_name, unnest(range(1, 10))::INT AS field_no, unnest(fields) AS field
    FROM ({_SPLIT_LINES})
    WHERE fields IS NOT NULL
)
SELECT file_name, field_no, {_infer_type_sql("plain")} AS plain_type, {_infer_type_sql("unmarked")} AS marker_type,
       count(plain) - count(unmarked) AS marker_count
FROM (SELECT *, nullif(field, '') AS plain, nullif(plain, '\N') AS unmarked FROM texts)
GROUP BY file_name, field_no
"""

MERGED_RESULTS = f"""
WITH latest AS (
    SELECT {_RESULT_COLUMNS_SQL}, line_id AS source_line_id, count(*) OVER (PARTITION BY result_id) AS version_count
    FROM ({_VALIDATED_LINES})
    WHERE verdict = 'accepted'
    QUALIFY row_number() OVER (PARTITION BY result_id ORDER BY issued_at DESC, line_id DESC) = 1
)
SELECT * FROM latest
UNION ALL
SELECT {_RESULT_COLUMNS_SQL}, NULL, 0 FROM results ANTI JOIN latest USING (result_id)
"""

MERGE_RESULT_CORRECTIONS = f"""
SELECT merged.*,
       CASE WHEN original.result_id IS NULL THEN 'inserted'
            WHEN merged IS DISTINCT FROM original THEN 'updated'
            ELSE 'unchanged' END AS change_kind
FROM (SELECT {_RESULT_COLUMNS_SQL} FROM ({MERGED_RESULTS})) merged
LEFT JOIN (SELECT {_RESULT_COLUMNS_SQL} FROM results) original ON merged.result_id = original.result_id
"""

REFRESH_FEATURE_TABLE = f"""
WITH stored AS ({FEATURE_TABLE}),
codes AS ({NATIONALITY_CODES}),
corrected AS ({MERGED_RESULTS}),
rebuilt AS (WITH results AS (FROM corrected) {build_features_sql(CLEAN_ENTRIES, "FROM codes")})
SELECT result_id, if(result_id IN (SELECT result_id FROM stored), 'changed', 'added') AS change_kind,
       * EXCLUDE (result_id)
FROM (FROM rebuilt EXCEPT FROM stored)
UNION ALL
SELECT result_id, 'removed', * EXCLUDE (result_id) FROM stored ANTI JOIN rebuilt USING (result_id)
"""

_FEATURE_VALUES = """
[grid, qual_position, constructor_id, circuit_id, race_year, race_round, driver_age,
 driver_nat_code, constructor_nat_code]
"""

CORRECTED_MODEL_ROWS = f"""
WITH codes AS ({NATIONALITY_CODES}),
original AS (SELECT result_id, {_FEATURE_VALUES} AS old_values, winner AS old_winner FROM ({MODEL_ROWS})),
corrected AS ({MERGED_RESULTS}),
rebuilt AS (WITH results AS (FROM corrected) {build_features_sql(CLEAN_ENTRIES, "FROM codes")}),
complete AS (FROM rebuilt WHERE COLUMNS(*) IS NOT NULL)
SELECT complete.*,
       CASE WHEN old_winner IS NULL THEN 'added' WHEN old_values <> {_FEATURE_VALUES} THEN 'rescored'
            WHEN old_winner <> winner THEN 'relabelled' ELSE 'kept' END AS change_kind
FROM complete LEFT JOIN original USING (result_id)
"""
