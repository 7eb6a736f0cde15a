"""Expected results of the gold queries, expressed in DuckDB SQL."""

from wattloom.plans.ingest_sql import UPSERT_SILVER_STREAM
from wattloom.plans.shared_sql import (
    GOLD_COLUMNS,
    HOURLY_TOTALS,
    finite_or_null,
    build_gold_sql,
)

_ON_TIME = "stored_at <= date_trunc('hour', reading_ts) + INTERVAL 185 MINUTE"

_READING_DELTAS = """
SELECT meter_id, tier_num, reading_ts, energy_kwh, lag(reading_ts) OVER w AS previous_ts,
       lag(energy_kwh) OVER w AS previous_kwh, lead(energy_kwh) OVER w AS next_kwh,
       energy_kwh - previous_kwh AS step,
       date_trunc('hour', reading_ts) = date_trunc('hour', previous_ts) AS same_hour
FROM energy_readings WHERE isfinite(energy_kwh)
WINDOW w AS (PARTITION BY meter_id, tier_num ORDER BY reading_ts)
"""


def _trailing_gold_sql(cutoff: str, run_time: str) -> str:
    condition = f"reading_ts >= '{cutoff}:00+00' AND stored_at <= '{run_time}:00+00'"
    return (
        f"SELECT {GOLD_COLUMNS} FROM ({build_gold_sql('energy_readings', condition)})"
    )


REFRESH_GOLD_TRAILING = f"""
SELECT * FROM hourly_energy WHERE hour_ts < '2025-02-15 23:00:00+00'
UNION ALL {_trailing_gold_sql("2025-02-15 23:00", "2025-02-16 02:05")}
"""

STORED_QUERY_ROLLUP = _trailing_gold_sql("2025-02-17 21:00", "2025-02-18 00:05")

CATCH_UP_MESSAGES_TO_GOLD = f"""
WITH silver AS ({UPSERT_SILVER_STREAM}), fresh AS ({build_gold_sql("silver")})
SELECT {GOLD_COLUMNS} FROM fresh
UNION ALL
SELECT * FROM hourly_energy ANTI JOIN fresh USING (meter_id, hour_ts)
"""

GOLD_FULL_REBUILD = build_gold_sql("energy_readings")

GOLD_DUPLICATE_REPAIR = f"""
WITH cleaned AS (
    SELECT * REPLACE ({finite_or_null("consumption_kwh")} AS consumption_kwh, {finite_or_null("index_kwh")} AS index_kwh)
    FROM hourly_energy
)
SELECT *, count(*) OVER copies AS n_copies FROM cleaned
WINDOW copies AS (PARTITION BY meter_id, hour_ts, colour, tariff_period, tier_num)
QUALIFY row_number() OVER (copies ORDER BY consumption_kwh DESC NULLS LAST, index_kwh DESC NULLS LAST) = 1
"""

STREAM_GOLD_HOURLY = (
    f"SELECT {GOLD_COLUMNS} FROM ({build_gold_sql('energy_readings', _ON_TIME)})"
)

STREAM_CLOSED_HOURS = f"""
SELECT * FROM ({build_gold_sql("energy_readings", _ON_TIME)})
WHERE hour_ts + INTERVAL '185 minutes 1 second' <= (SELECT max(least(reading_ts, stored_at)) FROM energy_readings)
"""

CHECK_GOLD_TABLE = """
WITH judged AS (
    SELECT meter_id, hour_ts, tier_num, unnest([
        CASE WHEN (isfinite(consumption_kwh) AND isfinite(index_kwh)) IS NOT TRUE THEN 'missing_value' END,
        CASE WHEN isfinite(consumption_kwh) AND consumption_kwh < 0 THEN 'negative_consumption' END,
        CASE WHEN row_number() OVER (PARTITION BY meter_id, hour_ts, tier_num) > 1 THEN 'repeated_key' END,
        CASE WHEN t.metric IS NULL THEN 'unknown_tier' END,
        CASE WHEN g.colour <> t.colour OR g.tariff_period <> t.tariff_period THEN 'wrong_label' END
    ]) AS check_name
    FROM hourly_energy g LEFT JOIN tariff_tiers t USING (tier_num)
)
SELECT *, CASE check_name WHEN 'wrong_label' THEN 'warning' ELSE 'error' END AS severity, count(*) AS n_rows
FROM judged WHERE check_name IS NOT NULL GROUP BY ALL
"""

GOLD_COUNTER_DELTAS = """
WITH tops AS (
    SELECT meter_id, tier_num, date_trunc('hour', reading_ts) AS hour_ts, max(energy_kwh) AS index_kwh
    FROM energy_readings WHERE isfinite(energy_kwh) GROUP BY ALL
)
SELECT a.meter_id, a.tier_num, a.hour_ts, b.hour_ts AS previous_hour, a.index_kwh,
       CASE WHEN a.index_kwh >= b.index_kwh THEN a.index_kwh - b.index_kwh END AS consumption_kwh,
       (a.index_kwh < b.index_kwh) IS TRUE AS is_reset
FROM tops a ASOF LEFT JOIN tops b ON a.meter_id = b.meter_id AND a.tier_num = b.tier_num AND a.hour_ts > b.hour_ts
"""

GOLD_ENERGY_LOSS = f"""
SELECT meter_id, reading_ts::DATE AS reading_day, count(*) AS n_steps, count(*) FILTER (step < 0) AS n_falls,
       coalesce(sum(step) FILTER (step >= 0 AND same_hour), 0) AS within_kwh,
       coalesce(sum(step) FILTER (step >= 0 AND NOT same_hour), 0) AS across_kwh,
       100 * across_kwh / nullif(within_kwh + across_kwh, 0) AS lost_pct
FROM ({_READING_DELTAS}) WHERE step IS NOT NULL GROUP BY 1, 2
"""

COUNTER_RESETS = f"""
SELECT meter_id, tier_num, reading_ts, energy_kwh, previous_ts, previous_kwh, next_kwh >= previous_kwh AS recovered
FROM ({_READING_DELTAS}) WHERE step < 0
"""

GOLD_LATE_RECONCILE = f"""
SELECT meter_id, date_trunc('hour', reading_ts) AS hour_ts, tier_num,
       count(*) FILTER (NOT {_ON_TIME}) AS n_late, count(*) FILTER ({_ON_TIME}) AS n_on_time,
       max(energy_kwh) - min(energy_kwh) AS full_kwh,
       max(energy_kwh) FILTER ({_ON_TIME}) - min(energy_kwh) FILTER ({_ON_TIME}) AS on_time_kwh,
       round(full_kwh - coalesce(on_time_kwh, 0), 6) AS missed_kwh
FROM energy_readings WHERE isfinite(energy_kwh) GROUP BY 1, 2, 3 HAVING n_late > 0
"""

DAILY_TARIFF_CONSUMPTION = """
WITH days AS (
    SELECT meter_id, hour_ts::DATE AS usage_day, coalesce(t.colour, 'unknown') AS colour,
           coalesce(t.tariff_period, 'unknown') AS tariff_period,
           count(DISTINCT hour_ts)::INT AS n_hours, sum(consumption_kwh) AS kwh
    FROM hourly_energy LEFT JOIN tariff_tiers t USING (tier_num) WHERE isfinite(consumption_kwh) GROUP BY ALL
),
shares AS (SELECT *, round(sum(kwh) OVER (PARTITION BY meter_id, usage_day), 6) AS total FROM days)
SELECT * EXCLUDE (kwh, total), round(kwh, 6) AS consumption_kwh,
       CASE WHEN total > 0 THEN 100 * round(kwh, 6) / total END AS share_pct
FROM shares
"""

FLEET_HOURLY_LOAD = f"""
SELECT hour_ts, count(*) AS n_meters, sum(kwh) AS total_kwh, avg(kwh) AS mean_kwh, max(kwh) AS max_kwh,
       first(meter_id ORDER BY kwh DESC, meter_id) AS top_meter_id
FROM ({HOURLY_TOTALS}) GROUP BY hour_ts
"""
