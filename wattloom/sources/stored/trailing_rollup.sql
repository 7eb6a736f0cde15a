-- Consumption per tier in the last :hours hours, from the readings stored by :run_time.
-- The first hour is taken whole. Hours come from epoch seconds, so they are UTC in any session.
-- reads energy_readings since timestamp_seconds((floor(unix_seconds(:run_time) / 3600) - :hours) * 3600)
SELECT
    meter_id,
    timestamp_seconds(floor(unix_seconds(reading_ts) / 3600) * 3600) AS hour_ts,
    colour,
    tariff_period,
    tier_num,
    max(counter) - min(counter) AS consumption_kwh,
    max(counter) AS index_kwh
FROM (
    SELECT *, CASE WHEN abs(energy_kwh) < double('inf') THEN energy_kwh END AS counter
    FROM {energy_readings}
)
WHERE reading_ts >= timestamp_seconds((floor(unix_seconds(:run_time) / 3600) - :hours) * 3600)
  AND stored_at <= :run_time
GROUP BY ALL
