"""Expected results of the ingestion queries, expressed in DuckDB SQL."""

_MESSAGES = r"""
SELECT *, regexp_full_match(topic, 'meter/sensor/[^/]*/state') AS subscribed,
       replace(replace(topic, 'meter/sensor/hub_tic_', ''), '/state', '') AS metric,
       trim(payload, ' ' || chr(9) || chr(10) || chr(13)) AS bare,
       CASE WHEN regexp_full_match(bare, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
             AND isfinite(try_cast(bare AS DOUBLE)) THEN try_cast(bare AS DOUBLE) END AS metric_value
FROM meter_messages
"""

INGEST_BRONZE_STREAM = f"""
SELECT message_id, meter_id, metric, metric_value, sent_at, received_at
FROM ({_MESSAGES}) WHERE subscribed AND metric_value IS NOT NULL
"""

UPSERT_SILVER_STREAM = f"""
WITH winners AS (
    SELECT meter_id, sent_at AS reading_ts, colour, tariff_period, tier_num,
           metric_value AS energy_kwh, received_at AS stored_at
    FROM ({INGEST_BRONZE_STREAM}) JOIN tariff_tiers USING (metric)
    QUALIFY row_number() OVER (PARTITION BY meter_id, sent_at, tier_num ORDER BY received_at DESC, message_id DESC) = 1
)
SELECT * FROM winners
UNION ALL
SELECT * FROM energy_readings ANTI JOIN winners USING (meter_id, reading_ts, tier_num)
"""

STREAM_DEDUPLICATE_MESSAGES = """
SELECT meter_id, topic, sent_at, payload, min(received_at) AS first_received FROM meter_messages GROUP BY ALL
"""

STREAM_LATEST_VALUES = f"""
SELECT meter_id, metric, metric_value, sent_at, message_id FROM ({INGEST_BRONZE_STREAM})
QUALIFY row_number() OVER (PARTITION BY meter_id, metric ORDER BY sent_at DESC, received_at DESC, message_id DESC) = 1
"""

STREAM_METER_SILENCES = """
WITH heard AS (SELECT DISTINCT meter_id, date_trunc('hour', sent_at) AS hour_ts FROM meter_messages)
SELECT meter_id, lag(hour_ts) OVER (PARTITION BY meter_id ORDER BY hour_ts) + INTERVAL 1 HOUR AS first_hour,
       hour_ts - INTERVAL 1 HOUR AS last_hour, date_diff('hour', first_hour, hour_ts)::INT AS n_hours
FROM heard QUALIFY n_hours > 0
"""

QUARANTINED_MESSAGES = f"""
SELECT message_id, meter_id, topic, payload, received_at,
       CASE WHEN bare <> '' THEN 'not_numeric' ELSE 'no_payload' END AS reason
FROM ({_MESSAGES}) WHERE subscribed AND metric_value IS NULL
"""

INGEST_RECONCILIATION = f"""
SELECT meter_id, received_at::DATE AS received_day, count(*) AS n_rows,
       count(*) FILTER (NOT subscribed) AS n_unsubscribed,
       count(*) FILTER (subscribed AND metric_value IS NULL) AS n_quarantined,
       count(metric_value) FILTER (subscribed AND tier_num IS NOT NULL) AS n_counter,
       count(metric_value) FILTER (subscribed AND tier_num IS NULL) AS n_bronze_only,
       count(*) - count(DISTINCT message_id) AS n_repeats
FROM ({_MESSAGES}) LEFT JOIN tariff_tiers USING (metric) GROUP BY ALL
"""

UNMAPPED_METRICS = f"""
SELECT metric, count(*) AS n_rows, count(DISTINCT meter_id) AS n_meters, min(sent_at) AS first_sent,
       max(sent_at) AS last_sent, min(metric_value) AS min_value, max(metric_value) AS max_value
FROM ({INGEST_BRONZE_STREAM}) WHERE metric NOT IN (SELECT metric FROM tariff_tiers) GROUP BY ALL
"""
