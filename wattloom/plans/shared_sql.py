"""Shared DuckDB SQL fragments. All statements assume the session time zone is UTC."""

NOW = "TIMESTAMPTZ '2025-02-16 00:00:00+00'"

GOLD_COLUMNS = (
    "meter_id, hour_ts, colour, tariff_period, tier_num, consumption_kwh, index_kwh"
)

HOURLY_TOTALS = """
SELECT meter_id, hour_ts, round(sum(consumption_kwh), 6) AS kwh, count(*) AS n_rows
FROM hourly_energy WHERE isfinite(consumption_kwh) GROUP BY ALL
"""


def finite_or_null(value: str) -> str:
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def build_gold_sql(readings_table: str, condition: str = "true") -> str:
    return f"""
    SELECT meter_id, date_trunc('hour', reading_ts) AS hour_ts, colour, tariff_period, tier_num,
           max({finite_or_null("energy_kwh")}) - min({finite_or_null("energy_kwh")}) AS consumption_kwh,
           max({finite_or_null("energy_kwh")}) AS index_kwh, count({finite_or_null("energy_kwh")}) AS n_readings
    FROM {readings_table} WHERE {condition} GROUP BY ALL
    """


def build_window_totals_sql(end_ts: str) -> str:
    return f"SELECT * FROM ({HOURLY_TOTALS}) WHERE hour_ts >= {end_ts} - INTERVAL 504 HOUR AND hour_ts < {end_ts}"


def build_prepared_series_sql(end_ts: str = NOW) -> str:
    """Build the SQL for all series preprocessing steps, using an hourly time spine and two as-of joins."""
    return f"""
    WITH seen AS MATERIALIZED ({build_window_totals_sql(end_ts)}),
    calendar AS (
        SELECT meter_id, unnest(generate_series(min(hour_ts), max(hour_ts), INTERVAL 1 HOUR)) AS hour_ts
        FROM seen GROUP BY meter_id
    ),
    filled AS (
        SELECT c.meter_id, c.hour_ts, a.hour_ts < b.hour_ts AS is_filled,
               greatest(0, CASE WHEN a.hour_ts = b.hour_ts THEN a.kwh ELSE round(
                   a.kwh + (b.kwh - a.kwh) * date_diff('hour', a.hour_ts, c.hour_ts)
                                           / date_diff('hour', a.hour_ts, b.hour_ts), 9) END) AS uncapped
        FROM calendar c
        ASOF JOIN seen a ON a.meter_id = c.meter_id AND a.hour_ts <= c.hour_ts
        ASOF JOIN seen b ON b.meter_id = c.meter_id AND b.hour_ts >= c.hour_ts
    ),
    caps AS (
        SELECT meter_id, count(*) AS n, quantile_cont(uncapped, 0.25) AS q1, quantile_cont(uncapped, 0.75) AS q3,
               q3 + 3 * (q3 - q1) AS cap_kwh
        FROM filled GROUP BY meter_id
    )
    SELECT *, least(uncapped, cap_kwh) AS y, uncapped - cap_kwh > 1e-7 AS is_capped,
           row_number() OVER (PARTITION BY meter_id ORDER BY hour_ts) AS t
    FROM filled JOIN caps USING (meter_id)
    """


LATEST_PREDICTIONS = f"""
SELECT meter_id, forecast_date, hour_ts, {finite_or_null("predicted_kwh")} AS predicted_kwh,
       {finite_or_null("lower_kwh")} AS lower_kwh, {finite_or_null("upper_kwh")} AS upper_kwh, model_order
FROM forecast_history
QUALIFY row_number() OVER (PARTITION BY meter_id, hour_ts ORDER BY forecast_date DESC) = 1
"""
