"""Expected results of the serving queries, expressed in DuckDB SQL."""

from wattloom.plans.shared_sql import (
    HOURLY_TOTALS,
    LATEST_PREDICTIONS,
    NOW,
    finite_or_null,
)

_FORECAST_72H_ROWS = f"SELECT * FROM ({LATEST_PREDICTIONS}) WHERE hour_ts::DATE BETWEEN '2025-02-16' AND '2025-02-18'"

_LATEST_BATCH_ROWS = """
SELECT *, count(*) OVER same_hour - 1 AS n_older FROM forecast_batch
WINDOW same_hour AS (PARTITION BY meter_id, hour_ts) QUALIFY batch_row_id = max(batch_row_id) OVER same_hour
"""

CHECK_FORECAST_BATCH = f"""
SELECT meter_id, count(*)::INT AS n_hours, sum(n_older)::INT AS n_superseded,
       (count(*) - count(predicted_kwh))::INT AS n_null,
       (count(*) FILTER (isfinite(predicted_kwh) AND predicted_kwh < 0))::INT AS n_negative,
       (count(*) FILTER (NOT (isfinite(predicted_kwh) AND isfinite(lower_kwh) AND isfinite(upper_kwh))))::INT
           AS n_not_finite,
       (count(*) FILTER (isfinite(lower_kwh) AND isfinite(upper_kwh) AND lower_kwh > upper_kwh))::INT AS n_crossed,
       (date_diff('hour', min(hour_ts), max(hour_ts)) + 1 - count(*))::INT AS n_gap_hours,
       n_null = 0 AND n_negative = 0 AS passed
FROM ({_LATEST_BATCH_ROWS}) GROUP BY meter_id
"""

REPLACE_FORECAST_HOURS = f"""
WITH accepted AS (SELECT * FROM ({_LATEST_BATCH_ROWS}) WHERE predicted_kwh IS NOT NULL)
SELECT * FROM forecast_history ANTI JOIN accepted USING (meter_id, hour_ts)
UNION ALL
SELECT meter_id, {NOW}, hour_ts, predicted_kwh, lower_kwh, upper_kwh, model_order FROM accepted
"""

LATEST_FORECAST_PER_HOUR = f"""
WITH issues AS (
    SELECT meter_id, hour_ts, count(*)::INT AS n_issues,
           list({finite_or_null("predicted_kwh")} ORDER BY forecast_date DESC)[2] AS previous_kwh
    FROM forecast_history GROUP BY ALL
)
SELECT * FROM ({LATEST_PREDICTIONS}) JOIN issues USING (meter_id, hour_ts)
"""

SERVE_DAY_FORECASTS = f"""
SELECT meter_id, hour_ts::DATE AS forecast_day, count(*)::INT AS n_hours,
       list(struct_pack(hour_ts, predicted_kwh, lower_kwh, upper_kwh) ORDER BY hour_ts) AS predictions
FROM ({LATEST_PREDICTIONS}) GROUP BY ALL
"""

SERVE_SINGLE_DAY = (
    f"SELECT * FROM ({SERVE_DAY_FORECASTS}) WHERE forecast_day = '2025-02-16'"
)

FORECAST_VIEW_72H = f"""
SELECT meter_id, hour_ts, (row_number() OVER (PARTITION BY meter_id ORDER BY hour_ts))::INT AS row_no,
       strftime(hour_ts, '%a %d %H:%M') AS display_time, predicted_kwh, lower_kwh, upper_kwh
FROM ({_FORECAST_72H_ROWS})
"""

FORECAST_KPIS_72H = f"""
SELECT meter_id, count(*)::INT AS n_hours, count(DISTINCT hour_ts::DATE)::INT AS n_days,
       coalesce(sum(predicted_kwh), 0) AS total_kwh, max(predicted_kwh) AS peak_kwh,
       min(predicted_kwh) AS trough_kwh, avg(predicted_kwh) AS mean_kwh,
       first(hour_ts ORDER BY predicted_kwh DESC, hour_ts) FILTER (predicted_kwh IS NOT NULL) AS peak_hour
FROM ({_FORECAST_72H_ROWS}) GROUP BY meter_id
"""

MISSING_FORECAST_DAYS = """
WITH wanted AS (
    SELECT meter_id, unnest(['2025-02-16', '2025-02-17', '2025-02-18']::DATE[]) AS forecast_day
    FROM (SELECT meter_id FROM hourly_energy UNION SELECT meter_id FROM forecast_history)
)
SELECT *, count(*) OVER (PARTITION BY meter_id) = 3 AS all_missing
FROM (SELECT * FROM wanted EXCEPT SELECT meter_id, hour_ts::DATE FROM forecast_history)
"""

FLEET_FORECAST_TOTALS = f"""
SELECT hour_ts, count(*) AS n_meters, sum(f.predicted_kwh) AS predicted_kwh, count(kwh) AS n_measured,
       sum(kwh) AS actual_kwh, sum(f.predicted_kwh) FILTER (kwh IS NOT NULL) AS measured_predicted_kwh
FROM ({LATEST_PREDICTIONS}) f LEFT JOIN ({HOURLY_TOTALS}) USING (meter_id, hour_ts)
WHERE f.predicted_kwh IS NOT NULL GROUP BY hour_ts
"""

STREAM_INTERVAL_BREACHES = f"""
WITH tiers AS (
    SELECT meter_id, date_trunc('hour', reading_ts) AS hour_ts, tier_num, max(energy_kwh) - min(energy_kwh) AS kwh
    FROM energy_readings WHERE isfinite(energy_kwh) GROUP BY ALL
),
used AS (SELECT meter_id, hour_ts, round(sum(kwh), 6) AS actual_kwh FROM tiers GROUP BY ALL)
SELECT meter_id, hour_ts, forecast_date, actual_kwh, lower_kwh, upper_kwh,
       CASE WHEN actual_kwh < lower_kwh THEN 'below' ELSE 'above' END AS breach
FROM used JOIN ({LATEST_PREDICTIONS}) USING (meter_id, hour_ts)
WHERE lower_kwh IS NOT NULL AND upper_kwh IS NOT NULL AND actual_kwh NOT BETWEEN lower_kwh AND upper_kwh
"""
