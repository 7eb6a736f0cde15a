"""DuckDB reference SQL for the drift queries that do not need an exact p-value."""

from wattloom.plans.shared_sql import NOW, finite_or_null, build_prepared_series_sql

DRIFT_TEST_BOTH_PREPARED = f"""
WITH pooled AS (
    SELECT meter_id, round(y, 6) AS kwh, 1 AS now FROM ({build_prepared_series_sql()})
    UNION ALL
    SELECT meter_id, round(y, 6), 0 FROM ({build_prepared_series_sql(f"({NOW} - INTERVAL 504 HOUR)")})
),
curves AS (
    SELECT meter_id, (sum(now) OVER whole)::INT AS n_current, (sum(1 - now) OVER whole)::INT AS n_reference,
           sum(now) OVER so_far / nullif(n_current, 0) - sum(1 - now) OVER so_far / nullif(n_reference, 0) AS gap
    FROM pooled WINDOW whole AS (PARTITION BY meter_id), so_far AS (PARTITION BY meter_id ORDER BY kwh)
),
tests AS (
    SELECT meter_id, n_current, n_reference, max(abs(gap)) AS ks_statistic,
           ks_statistic * sqrt(n_current * n_reference / (n_current + n_reference)) AS z
    FROM curves WHERE n_current > 0 GROUP BY 1, 2, 3
)
SELECT * EXCLUDE (z),
       CASE WHEN z < 0.2 THEN 1
            ELSE round(2 * list_sum([pow(-1, k - 1) * exp(-2 * k * k * z * z) FOR k IN range(1, 101)]), 9)
       END AS limit_pvalue,
       (limit_pvalue < 0.05) IS TRUE AS drift_detected
FROM tests
"""

DRIFT_ALERT_EPISODES = f"""
WITH checks AS (
    SELECT *, count(*) FILTER (drift_detected IS NOT TRUE) OVER w AS n_calm, lead(1) OVER w IS NULL AS is_last
    FROM drift_checks WINDOW w AS (PARTITION BY meter_id ORDER BY forecast_date)
)
SELECT meter_id, min(forecast_date) AS first_date, max(forecast_date) AS last_date, count(*)::INT AS n_checks,
       max({finite_or_null("ks_statistic")}) AS max_statistic, bool_or(is_last) AS is_open
FROM checks WHERE drift_detected GROUP BY meter_id, n_calm
"""
