"""DuckDB SQL equivalents of run logging and the run reports."""

from gridcast.plans.evaluation_sql import (
    RANK_BASED_AUC,
    THRESHOLD_METRICS,
    VALID_SCORES,
    build_midrank_sql,
)

_METRIC_KEYS = "['accuracy', 'precision', 'recall', 'f1', 'roc_auc']"
_ARTIFACT_KEYS = "['model', 'confusion_matrix', 'roc_curve']"

LATEST_METRICS = """
SELECT run_id, metric_key, metric_value
FROM run_metrics
WHERE isfinite(metric_value)
QUALIFY row_number() OVER (PARTITION BY run_id, metric_key ORDER BY logged_at DESC, metric_value DESC) = 1
"""

UNAMBIGUOUS_PARAMS = """
SELECT run_id, param_key, min(param_value) AS param_value
FROM run_params
GROUP BY run_id, param_key
HAVING count(DISTINCT param_value) = 1
"""

RECORDED_RUN_METRICS = f"""
SELECT run_id, unnest({_METRIC_KEYS}) AS metric_key,
       unnest([accuracy, precision, recall, f1, roc_auc]) AS metric_value, 'FINISHED' AS run_status
FROM (SELECT run_id, {THRESHOLD_METRICS}, {RANK_BASED_AUC}
      FROM ({build_midrank_sql(VALID_SCORES, "run_id")})
      GROUP BY run_id)
"""

LOGGED_RUN_PARAMS = """
SELECT run_id, param_key, if(count(DISTINCT param_value) = 1, min(param_value), NULL) AS param_value,
       CASE count(DISTINCT param_value) WHEN 0 THEN 'empty' WHEN 1 THEN 'stored' ELSE 'conflict'
       END AS outcome,
       count(*) AS times_sent
FROM run_params
GROUP BY run_id, param_key
"""

_PIVOTED_MODEL_METRICS = f"""
WITH metrics AS ({LATEST_METRICS}),
latest AS (
    FROM runs
    WHERE run_status = 'FINISHED'
    QUALIFY row_number() OVER (PARTITION BY experiment_id, run_name ORDER BY started_at DESC, run_id DESC) = 1
),
slots AS (
    SELECT experiment_id, a.run_id AS logistic_run, b.run_id AS forest_run,
           unnest({_METRIC_KEYS}) AS metric, unnest([1, 2, 3, 4, 5]) AS metric_order
    FROM latest a JOIN latest b USING (experiment_id)
    WHERE a.run_name = 'Model_1_LogisticRegression' AND b.run_name = 'Model_2_RandomForest'
)
SELECT experiment_id, metric, metric_order, a.metric_value AS logistic, b.metric_value AS forest
FROM slots
LEFT JOIN metrics a ON a.run_id = logistic_run AND a.metric_key = metric
LEFT JOIN metrics b ON b.run_id = forest_run AND b.metric_key = metric
"""

MODEL_COMPARISON = f"""
SELECT experiment_id, metric, metric_order,
       round_even(logistic * 1e4, 0) / 1e4 AS logistic_regression,
       round_even(forest * 1e4, 0) / 1e4 AS random_forest,
       CASE WHEN forest >= logistic THEN 'RandomForest' WHEN forest < logistic THEN 'LogisticRegression'
       END AS better_model
FROM ({_PIVOTED_MODEL_METRICS})
ORDER BY experiment_id, metric_order
"""

COMPARISON_SERIES = f"""
SELECT *, printf('%.3f', score) AS score_label
FROM (SELECT experiment_id, 2 * metric_order - unnest([1, 0]) AS bar_no, metric,
             unnest(['LogisticRegression', 'RandomForest']) AS model_name, unnest([logistic, forest]) AS score
      FROM ({_PIVOTED_MODEL_METRICS}))
"""

RUN_OVERVIEW = f"""
SELECT run_id, experiment_name, run_name, run_status,
       if(ended_at >= started_at, epoch_us(ended_at) - epoch_us(started_at), NULL) / 1e6 AS duration_seconds,
       coalesce(params, MAP {{}}) AS params, coalesce(metrics, MAP {{}}) AS metrics,
       coalesce(artifacts, []) AS artifacts
FROM runs
LEFT JOIN experiments USING (experiment_id)
LEFT JOIN (SELECT run_id, map_from_entries(list((param_key, param_value) ORDER BY param_key)) AS params
           FROM ({UNAMBIGUOUS_PARAMS})
           GROUP BY run_id) USING (run_id)
LEFT JOIN (SELECT run_id, map_from_entries(list((metric_key, metric_value) ORDER BY metric_key)) AS metrics
           FROM ({LATEST_METRICS})
           GROUP BY run_id) USING (run_id)
LEFT JOIN (SELECT run_id, list_sort(list(DISTINCT artifact_name)) AS artifacts
           FROM run_artifacts
           WHERE artifact_path IS NOT NULL
           GROUP BY run_id) USING (run_id)
"""

RUN_LEADERBOARD = f"""
SELECT experiment_id, metric_key,
       (row_number() OVER (
           PARTITION BY experiment_id, metric_key ORDER BY metric_value DESC, started_at DESC, run_id DESC
       ))::INT AS place,
       run_id, run_name, metric_value, model_path
FROM runs
JOIN ({LATEST_METRICS}) USING (run_id)
JOIN (SELECT run_id, min(artifact_path) AS model_path
      FROM run_artifacts
      WHERE artifact_name = 'model'
      GROUP BY run_id) USING (run_id)
WHERE run_status = 'FINISHED' AND model_path IS NOT NULL
QUALIFY place <= 3
"""

RUN_COMPLETENESS_AUDIT = f"""
SELECT *
FROM (SELECT run_id, unnest(['params'] || {_METRIC_KEYS} || {_ARTIFACT_KEYS}) AS missing_item, experiment_id
      FROM runs
      WHERE run_status = 'FINISHED')
ANTI JOIN (
    SELECT run_id, 'params' AS missing_item FROM run_params WHERE param_value IS NOT NULL
    UNION ALL
    SELECT run_id, metric_key FROM run_metrics WHERE isfinite(metric_value) AND metric_key IN {_METRIC_KEYS}
    UNION ALL
    SELECT run_id, artifact_name FROM run_artifacts
    WHERE artifact_path IS NOT NULL AND artifact_name IN {_ARTIFACT_KEYS}
) USING (run_id, missing_item)
"""

PREDICTION_LINEAGE = """
SELECT run_id, model_name, row_count, run_name, experiment_name,
       CASE WHEN run_status IS NULL THEN 'unknown_run'
            WHEN run_status <> 'FINISHED' THEN 'unfinished'
            WHEN EXISTS (FROM runs later
                         WHERE later.run_status = 'FINISHED' AND later.experiment_id = runs.experiment_id
                           AND later.run_name = runs.run_name
                           AND (later.started_at, later.run_id) > (runs.started_at, runs.run_id))
                 THEN 'superseded'
            ELSE 'current' END AS verdict
FROM (SELECT run_id, model_name, count(*) AS row_count FROM scored_entries GROUP BY ALL)
LEFT JOIN runs USING (run_id)
LEFT JOIN experiments USING (experiment_id)
"""

_RUNS_WITH_AUC = f"""
SELECT runs.*, metric_value AS roc_auc
FROM runs JOIN ({LATEST_METRICS}) USING (run_id)
WHERE run_status = 'FINISHED' AND run_name IS NOT NULL AND metric_key = 'roc_auc'
"""

PARAMETER_EFFECTS = f"""
SELECT run_name, param_key, param_value, count(*) AS run_count, avg(roc_auc) AS mean_auc,
       max(roc_auc) AS best_auc
FROM ({_RUNS_WITH_AUC}) JOIN ({UNAMBIGUOUS_PARAMS}) USING (run_id)
GROUP BY ALL
"""

METRIC_CHANGES_BETWEEN_RUNS = f"""
SELECT run_id, experiment_id, run_name, roc_auc, lag(run_id) OVER earlier AS previous_run_id,
       roc_auc - lag(roc_auc) OVER earlier AS auc_change, max(roc_auc) OVER earlier AS best_earlier_auc
FROM ({_RUNS_WITH_AUC})
WINDOW earlier AS (
    PARTITION BY experiment_id, run_name ORDER BY started_at, run_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
"""
