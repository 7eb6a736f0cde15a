"""DuckDB reference SQL for the baseline forecasts."""

from wattloom.plans.shared_sql import build_prepared_series_sql

_SEASONAL_DIFFERENCES = f"""
SELECT meter_id, hour_ts, t, n, y, y - lag(y, 24) OVER s AS w, lag(y, 1) OVER s - lag(y, 25) OVER s AS w_before
FROM ({build_prepared_series_sql()}) WINDOW s AS (PARTITION BY meter_id ORDER BY t)
"""

_PREDICTIONS = """
round(greatest(f, 0), 9) AS predicted_kwh, round(greatest(f - 1.2815515655 * se, 0), 9) AS lower_kwh,
round(f + 1.2815515655 * se, 9) AS upper_kwh
"""

FORECAST_SEASONAL_NAIVE = f"""
WITH last_day AS (SELECT *, avg(w * w) OVER (PARTITION BY meter_id) AS sigma2 FROM ({_SEASONAL_DIFFERENCES}) QUALIFY t > n - 24),
days AS (SELECT *, unnest([1, 2, 3]) AS m FROM last_day WHERE n >= 25)
SELECT meter_id, (t - n + 24 * m)::INT AS step_no, hour_ts + to_hours(24 * m) AS hour_ts, {_PREDICTIONS}
FROM (SELECT *, y AS f, sqrt(sigma2 * m) AS se FROM days)
"""

FORECAST_SEASONAL_AR1 = f"""
WITH changes AS MATERIALIZED ({_SEASONAL_DIFFERENCES}),
factors AS (
    SELECT meter_id, arg_max(w, t) AS w_last,
           CASE WHEN sum(w_before ^ 2) < 1e-12 THEN 0 ELSE sum(w * w_before) / sum(w_before ^ 2) END AS phi
    FROM changes WHERE n >= 26 GROUP BY meter_id
),
last_day AS (
    SELECT *, avg((w - phi * w_before) ^ 2) OVER (PARTITION BY meter_id) AS sigma2
    FROM changes JOIN factors USING (meter_id) QUALIFY t > n - 24
),
steps AS (SELECT *, t - n + 24 * m AS h FROM (SELECT *, unnest([1, 2, 3]) AS m FROM last_day)),
means AS (
    SELECT *, y + sum(phi ^ h * w_last) OVER same_hour AS f, sum(phi ^ (h - 1)) OVER same_hour AS psi
    FROM steps WINDOW same_hour AS (PARTITION BY meter_id, t ORDER BY m)
)
SELECT meter_id, h::INT AS step_no, hour_ts + to_hours(24 * m) AS hour_ts, phi, {_PREDICTIONS}
FROM (SELECT *, sqrt(sigma2 * sum(psi * psi) OVER (PARTITION BY meter_id ORDER BY h)) AS se FROM means)
"""
