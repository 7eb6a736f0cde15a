"""Expected results of the series queries, expressed in DuckDB SQL."""

from wattloom.plans.shared_sql import (
    NOW,
    build_prepared_series_sql,
    build_window_totals_sql,
)

SERIES_HOURLY_WINDOW = f"SELECT meter_id, hour_ts, kwh AS consumption_kwh, n_rows FROM ({build_window_totals_sql(NOW)})"

SERIES_MISSING_HOURS = f"""
WITH hours AS (
    SELECT *, t - max(t) FILTER (NOT is_filled) OVER (PARTITION BY meter_id ORDER BY t) AS depth FROM ({build_prepared_series_sql()})
)
SELECT meter_id, min(hour_ts) AS first_hour, max(hour_ts) AS last_hour, count(*)::INT AS n_hours,
       (count(*) FILTER (is_filled))::INT AS n_missing, 100 * avg(is_filled::INT) AS missing_pct,
       (count(*) FILTER (depth = 1))::INT AS n_gaps, max(depth)::INT AS longest_gap
FROM hours GROUP BY meter_id
"""

SERIES_INTERPOLATED = f"SELECT meter_id, hour_ts, uncapped AS consumption_kwh, is_filled FROM ({build_prepared_series_sql()})"

SERIES_OUTLIER_CAPS = f"""
SELECT meter_id, n::INT AS n_points, q1, q3, cap_kwh, (count(*) FILTER (is_capped))::INT AS n_capped,
       coalesce(sum(uncapped - cap_kwh) FILTER (is_capped), 0) AS removed_kwh
FROM ({build_prepared_series_sql()}) GROUP BY ALL
"""

SERIES_PREPARED = f"SELECT meter_id, hour_ts, y AS consumption_kwh, is_filled, is_capped FROM ({build_prepared_series_sql()})"

SERIES_TRAIN_TEST_SPLIT = f"""
SELECT meter_id, hour_ts, t::INT AS hour_no, CASE WHEN 10 * t <= 7 * n THEN 'train' ELSE 'test' END AS split_name,
       y AS consumption_kwh
FROM ({build_prepared_series_sql()})
"""

SERIES_SUMMARY_STATS = f"""
SELECT meter_id, count(*)::INT AS n_points, avg(y) AS mean_kwh, min(y) AS min_kwh, max(y) AS max_kwh,
       round(stddev_pop(y), 9) AS std_population, round(stddev_samp(y), 9) AS std_sample
FROM ({build_prepared_series_sql()}) GROUP BY meter_id
"""

SERIES_SEASONAL_DIFFERENCE = f"""
SELECT meter_id, hour_ts, y AS consumption_kwh, lag(y, 24) OVER (PARTITION BY meter_id ORDER BY t) AS day_before_kwh,
       round(y - day_before_kwh, 9) AS difference_kwh
FROM ({build_prepared_series_sql()}) QUALIFY day_before_kwh IS NOT NULL
"""

SERIES_AUTOCORRELATION = f"""
WITH centred AS MATERIALIZED (SELECT meter_id, t, y - avg(y) OVER (PARTITION BY meter_id) AS d FROM ({build_prepared_series_sql()})),
spread AS (SELECT meter_id, sum(d * d) AS squares FROM centred GROUP BY meter_id),
lagged AS (SELECT *, unnest(range(1, 49))::INT AS lag_hours FROM centred)
SELECT a.meter_id, lag_hours, count(*)::INT AS n_pairs,
       CASE WHEN squares >= 1e-12 THEN round(sum(a.d * b.d) / squares, 9) END AS autocorrelation
FROM lagged a JOIN spread USING (meter_id) JOIN centred b ON a.meter_id = b.meter_id AND b.t = a.t - lag_hours
GROUP BY a.meter_id, lag_hours, squares
"""
