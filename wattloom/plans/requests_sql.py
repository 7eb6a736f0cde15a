"""Expected results of the exact (non-approximate) request queries, expressed in DuckDB SQL."""

from wattloom.plans.shared_sql import finite_or_null

_REQUESTS = (
    f"(SELECT DISTINCT *, {finite_or_null('duration_ms')} AS ms FROM api_requests)"
)

APPEND_REQUEST_LOG = f"""
SELECT request_id, logged_at, logged_at::DATE AS log_day, meter_id, http_method, url_path, query_params,
       status_code, round(duration_ms, 2) AS duration_ms, client_ip
FROM {_REQUESTS}
"""

STREAM_REQUEST_ERRORS = f"""
SELECT date_trunc('hour', logged_at) AS hour_ts, status_code, count(*) AS n_requests,
       min(logged_at) AS first_seen, max(logged_at) AS last_seen, max(ms) AS max_ms
FROM {_REQUESTS} WHERE status_code >= 400 GROUP BY ALL
"""

REQUEST_HOURLY_ROLLUP = f"""
SELECT date_trunc('hour', logged_at) AS hour_ts, url_path, count(*) AS n_requests,
       count(*) FILTER (status_code BETWEEN 400 AND 499) AS n_client_errors,
       count(*) FILTER (status_code >= 500) AS n_server_errors, 100 * avg((status_code >= 400)::INT) AS error_pct,
       avg(ms) AS mean_ms, quantile_cont(ms, 0.5) AS p50_ms, quantile_cont(ms, 0.95) AS p95_ms, max(ms) AS max_ms
FROM {_REQUESTS} GROUP BY ALL
"""

ANSWER_FORECAST_REQUESTS = f"""
WITH asked AS (
    SELECT request_id, meter_id, logged_at,
           [piece[6:] FOR piece IN string_split(query_params, '&') IF starts_with(piece, 'date=')][-1] AS given,
           CASE WHEN regexp_full_match(given, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND given >= '0001'
                THEN try_cast(given AS DATE) END AS requested_day
    FROM {_REQUESTS} WHERE http_method = 'GET' AND url_path = '/forecast/consumption'
),
hours AS (
    SELECT request_id, a.meter_id, requested_day, hour_ts, arg_max(predicted_kwh, forecast_date) AS kwh
    FROM asked a LEFT JOIN forecast_history f
        ON f.meter_id = a.meter_id AND hour_ts::DATE = requested_day AND forecast_date <= logged_at
    GROUP BY ALL
)
SELECT request_id, meter_id, requested_day,
       CASE WHEN requested_day IS NULL OR meter_id IS NULL THEN 422 WHEN count(hour_ts) = 0 THEN 404 ELSE 200 END
           AS answer_code,
       count(hour_ts)::INT AS n_hours, sum({finite_or_null("kwh")}) AS total_kwh
FROM hours GROUP BY 1, 2, 3
"""
