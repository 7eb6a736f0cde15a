"""Expected results of the scoring queries, expressed in DuckDB SQL."""

from wattloom.plans.shared_sql import HOURLY_TOTALS, NOW

_FORECASTS_WITH_ACTUALS = f"""
SELECT f.*, kwh AS actual, date_diff('hour', forecast_date, f.hour_ts)::INT AS lead_hours,
       CASE WHEN isfinite(predicted_kwh) THEN abs(kwh - predicted_kwh) END AS miss,
       CASE WHEN isfinite(lower_kwh) AND isfinite(upper_kwh) THEN (kwh BETWEEN lower_kwh AND upper_kwh)::INT END AS hit
FROM forecast_history f LEFT JOIN ({HOURLY_TOTALS}) USING (meter_id, hour_ts)
WHERE lead_hours BETWEEN 1 AND 72
"""

_SCORES = """
avg(miss) AS mae, avg(miss * miss) AS mse, sqrt(avg(miss * miss)) AS rmse,
100 * avg(CASE WHEN actual > 0 THEN miss / actual END) AS mape, 100 * avg(hit) AS coverage_80
"""

LATEST_SCORABLE_FORECAST = f"""
WITH issues AS (
    SELECT meter_id, forecast_date, forecast_date + INTERVAL 72 HOUR AS ends,
           count(*) FILTER (hour_ts > forecast_date AND hour_ts <= forecast_date + INTERVAL 72 HOUR) AS n_hours
    FROM forecast_history GROUP BY ALL
),
runs AS (
    SELECT meter_id, unnest(generate_series({NOW} - INTERVAL 72 HOUR, {NOW}, INTERVAL 6 HOUR)) AS run_ts
    FROM issues GROUP BY meter_id
)
SELECT r.meter_id, run_ts, forecast_date, coalesce(n_hours, 0)::INT AS n_hours
FROM runs r ASOF LEFT JOIN issues i ON r.meter_id = i.meter_id AND run_ts >= ends
"""

SCORE_PREVIOUS_FORECAST = f"""
SELECT meter_id, forecast_date, {NOW} AS evaluation_date, 72 AS horizon_hours, {_SCORES},
       count(miss)::INT AS n_points, first(model_order ORDER BY hour_ts) AS model_order
FROM ({_FORECASTS_WITH_ACTUALS})
SEMI JOIN (SELECT * FROM ({LATEST_SCORABLE_FORECAST}) WHERE run_ts = {NOW}) USING (meter_id, forecast_date)
GROUP BY meter_id, forecast_date HAVING n_points > 0
"""

SCORE_ALL_FORECASTS = f"""
SELECT meter_id, forecast_date, forecast_date <= {NOW} - INTERVAL 72 HOUR AS is_complete,
       count(miss)::INT AS n_points, {_SCORES}
FROM ({_FORECASTS_WITH_ACTUALS}) GROUP BY meter_id, forecast_date HAVING n_points > 0
"""

UPSERT_FORECAST_SCORES = f"""
WITH fresh AS ({SCORE_PREVIOUS_FORECAST})
SELECT * FROM fresh
UNION ALL BY NAME
SELECT * FROM forecast_scores ANTI JOIN fresh USING (meter_id, forecast_date, horizon_hours)
"""

ERROR_BY_LEAD_HOUR = f"""
SELECT model_order, lead_hours, count(miss) AS n_points, avg(miss) AS mae, sqrt(avg(miss * miss)) AS rmse,
       median(miss) AS median_abs_error, 100 * avg(hit) AS coverage_80
FROM ({_FORECASTS_WITH_ACTUALS}) GROUP BY ALL HAVING n_points > 0
"""

SKILL_AGAINST_NAIVE = f"""
SELECT c.meter_id, count(*) AS n_points, avg(miss) AS model_mae, avg(abs(actual - n.kwh)) AS naive_mae,
       model_mae / nullif(naive_mae, 0) AS mae_ratio
FROM ({_FORECASTS_WITH_ACTUALS}) c
JOIN ({HOURLY_TOTALS}) n ON n.meter_id = c.meter_id AND n.hour_ts = c.hour_ts - to_hours(24 * (lead_hours // 24 + 1))
WHERE miss IS NOT NULL GROUP BY c.meter_id
"""

ACCURACY_WEEKLY_TREND = """
WITH latest AS (
    SELECT * FROM forecast_scores WHERE horizon_hours = 72
    QUALIFY evaluation_date = max(evaluation_date) OVER (PARTITION BY meter_id, forecast_date)
)
SELECT date_trunc('week', forecast_date)::DATE AS week_start, model_order, count(*) AS n_forecasts,
       count(DISTINCT meter_id) AS n_meters,
       sum(mae * n_points) FILTER (isfinite(mae)) / sum(n_points) FILTER (isfinite(mae)) AS mae,
       sqrt(sum(rmse * rmse * n_points) FILTER (isfinite(rmse)) / sum(n_points) FILTER (isfinite(rmse))) AS rmse,
       sum(coverage_80 * n_points) FILTER (isfinite(coverage_80))
           / sum(n_points) FILTER (isfinite(coverage_80)) AS coverage_80
FROM latest WHERE n_points >= 1 GROUP BY 1, 2
"""
