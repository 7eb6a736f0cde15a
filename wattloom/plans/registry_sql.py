"""Expected results of the registry queries, expressed in DuckDB SQL."""

from wattloom.plans.shared_sql import finite_or_null

_LOADABLE = """(
    len(fitted.ar) <= 3 AND len(fitted.ma) <= 1 AND len(fitted.seasonal_ar) <= 2 AND fitted.sigma2 >= 0
    AND [v FOR v IN fitted.ar || fitted.ma || fitted.seasonal_ar || [fitted.sigma2] IF isfinite(v) IS NOT TRUE] = []
)"""

_LABEL = "format('SARIMA({}, 0, {})x({}, 1, 0, 24)', len(fitted.ar), len(fitted.ma), len(fitted.seasonal_ar))"

_CANDIDATES = """
SELECT run_id, meter_id, unnest(candidates) AS c, generate_subscripts(candidates, 1) AS place
FROM model_runs WHERE phase = 'train'
"""

LATEST_MODEL_LOOKUP = f"""
WITH tried AS (
    SELECT *, 'registry' AS model_source FROM model_runs WHERE registry_version IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY meter_id ORDER BY registry_version DESC, run_id DESC) = 1
    UNION ALL
    SELECT *, 'run' FROM model_runs WHERE phase = 'train'
    QUALIFY row_number() OVER (PARTITION BY meter_id ORDER BY started_at DESC, run_id DESC) <= 20
),
chosen AS (
    SELECT * FROM tried WHERE {_LOADABLE}
    QUALIFY row_number() OVER (PARTITION BY meter_id ORDER BY model_source, started_at DESC, run_id DESC) = 1
)
SELECT meter_id, coalesce(model_source, 'none') AS model_source, run_id, started_at, {_LABEL} AS model_order,
       fitted.sigma2 AS sigma2
FROM (SELECT DISTINCT meter_id FROM model_runs) LEFT JOIN chosen USING (meter_id)
"""

SELECT_BEST_CANDIDATE = f"""
WITH winners AS (
    SELECT run_id, c, count(*) OVER (PARTITION BY run_id) AS n_eligible, lead(c.aic) OVER merit - c.aic AS aic_margin
    FROM ({_CANDIDATES}) WHERE c.fit_status = 'success' AND isfinite(c.aic) AND c.candidate_idx IS NOT NULL
    WINDOW merit AS (PARTITION BY run_id ORDER BY c.aic, c.candidate_idx, place)
    QUALIFY row_number() OVER merit = 1
)
SELECT run_id, meter_id, coalesce(list_count(candidates), 0)::INT AS n_candidates,
       coalesce(n_eligible, 0)::INT AS n_eligible, c.candidate_idx AS candidate_idx, c.aic AS aic,
       {finite_or_null("c.test_mae")} AS test_mae, aic_margin
FROM model_runs LEFT JOIN winners USING (run_id) WHERE phase = 'train'
"""

EXPORT_MODEL_VERSIONS = f"""
SELECT meter_id, strftime(started_at, '%Y%m%d%H') AS version_id, run_id,
       strftime(started_at, '%Y-%m-%dT%H:00:00') AS train_date, {_LABEL} AS model_order,
       21 AS history_days, 72 AS n_periods, fitted.*
FROM model_runs WHERE phase = 'train' AND {_LOADABLE}
QUALIFY row_number() OVER (PARTITION BY meter_id, version_id ORDER BY started_at DESC, run_id DESC) = 1
"""

RUN_LOG_LONG = f"""
WITH numbered AS (SELECT run_id, meter_id, c.* FROM ({_CANDIDATES}) WHERE c.candidate_idx IS NOT NULL),
params AS (
    SELECT *, unnest(['order', 'seasonal_order', 'status', 'error']) AS entry, unnest([
        '(' || p || ', 0, ' || q || ')', '(' || seasonal_p || ', 1, 0, 24)', fit_status,
        nullif(left(error_text, 240), '')
    ]) AS param_text
    FROM numbered
),
metrics AS (
    SELECT *, unnest(['aic', 'bic', 'test_mae', 'test_rmse', 'test_mape']) AS entry,
           unnest([aic, bic, test_mae, test_rmse, test_mape]) AS metric_value
    FROM numbered
)
SELECT run_id, meter_id, 'param' AS entry_kind, 'candidate_' || candidate_idx || '_' || entry AS entry_key,
       param_text, NULL::DOUBLE AS metric_value
FROM params WHERE param_text IS NOT NULL
UNION ALL
SELECT run_id, meter_id, 'metric', 'candidate_' || candidate_idx || '_' || entry, NULL, metric_value
FROM metrics
WHERE entry IN ('aic', 'bic') OR (NOT isnan(test_mae) AND (entry <> 'test_mape' OR NOT isnan(test_mape)))
"""

MODEL_VERSION_HISTORY = """
WITH versions AS (
    SELECT meter_id, registry_version, max(run_id) AS run_id, arg_max(started_at, run_id) AS started_at
    FROM model_runs WHERE registry_version IS NOT NULL GROUP BY ALL
),
evaluations AS (
    SELECT * FROM forecast_scores WHERE horizon_hours = 72
    QUALIFY row_number() OVER (PARTITION BY meter_id, forecast_date ORDER BY evaluation_date DESC) = 1
),
scores AS (
    SELECT meter_id, registry_version, count(*) AS n_forecasts, sum(mae * n_points) / sum(n_points) AS mae
    FROM (
        SELECT meter_id, forecast_date, mae, n_points, max(registry_version) AS registry_version
        FROM evaluations JOIN versions USING (meter_id)
        WHERE started_at <= forecast_date AND isfinite(mae) AND n_points > 0 GROUP BY ALL
    ) GROUP BY ALL
),
checks AS (
    SELECT meter_id, registry_version, count(*) AS n_checks, count(*) FILTER (drift_detected) AS n_drifted
    FROM (
        SELECT meter_id, forecast_date, drift_detected, max(registry_version) AS registry_version
        FROM drift_checks JOIN versions USING (meter_id) WHERE started_at <= forecast_date GROUP BY ALL
    ) GROUP BY ALL
)
SELECT versions.*, coalesce(n_forecasts, 0) AS n_forecasts, mae,
       lag(mae) OVER (PARTITION BY meter_id ORDER BY registry_version) AS previous_mae,
       coalesce(n_checks, 0) AS n_checks, coalesce(n_drifted, 0) AS n_drifted
FROM versions LEFT JOIN scores USING (meter_id, registry_version) LEFT JOIN checks USING (meter_id, registry_version)
"""
