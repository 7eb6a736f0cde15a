"""Specs for every table the jobs read or write.

Files are always read with these schemas, so columns missing from older files are read as null.
"""

from wattloom.functions.clock import HOUR
from wattloom.functions.models import MODEL_TYPE
from wattloom.sources import merge_rules
from wattloom.sources.spec import TableSpec

CANDIDATE_TYPE = (
    "struct<candidate_idx: int, p: int, q: int, seasonal_p: int, fit_status: string, error_text: string, "
    "aic: double, bic: double, test_mae: double, test_rmse: double, test_mape: double>"
)
PREDICTION_TYPE = "struct<hour_ts: timestamp, predicted_kwh: double, lower_kwh: double, upper_kwh: double>"

_TIER_COLUMNS = dict(colour="string", tariff_period="string", tier_num="int")
_PREDICTION_COLUMNS = dict(
    predicted_kwh="double", lower_kwh="double", upper_kwh="double", model_order="string"
)
_REQUEST_COLUMNS = dict(
    meter_id="bigint",
    http_method="string",
    url_path="string",
    query_params="string",
    status_code="int",
    duration_ms="double",
    client_ip="string",
)

# Ingestion: broker messages to hourly consumption

# sent_at is the event time from the meter's clock. Rows with the same message_id are duplicates.
MESSAGES = TableSpec(
    "meter_messages",
    dict(
        message_id="bigint",
        meter_id="bigint",
        topic="string",
        payload="string",
        sent_at="timestamp",
        received_at="timestamp",
    ),
)

# Lookup table of energy counter metrics, one per tariff tier.
TIERS = TableSpec(
    "tariff_tiers", dict(metric="string", **_TIER_COLUMNS), key=("metric",)
)

BRONZE = TableSpec(
    "bronze_metrics",
    dict(
        message_id="bigint",
        meter_id="bigint",
        metric="string",
        metric_value="double",
        sent_at="timestamp",
        received_at="timestamp",
    ),
    time_column="received_at",
)

QUARANTINE = TableSpec(
    "quarantine",
    dict(
        message_id="bigint",
        meter_id="bigint",
        topic="string",
        payload="string",
        received_at="timestamp",
        reason="string",
    ),
    time_column="received_at",
)

# energy_kwh is the cumulative counter. message_id identifies the source message and is null
# for rows imported from a snapshot.
SILVER = TableSpec(
    "energy_readings",
    dict(
        meter_id="bigint",
        reading_ts="timestamp",
        **_TIER_COLUMNS,
        energy_kwh="double",
        stored_at="timestamp",
        message_id="bigint",
    ),
    key=("meter_id", "reading_ts", "tier_num"),
    time_column="reading_ts",
    grain=HOUR,
    merge_rule=merge_rules.last_received,
)

# index_kwh is the hour's maximum counter value. Gold declares no key because imported history has duplicate keys.
GOLD = TableSpec(
    "hourly_energy",
    dict(
        meter_id="bigint",
        hour_ts="timestamp",
        **_TIER_COLUMNS,
        consumption_kwh="double",
        index_kwh="double",
    ),
    required=("meter_id", "hour_ts", *_TIER_COLUMNS),
    time_column="hour_ts",
)

# Models, forecasts and monitoring

# Tracked runs. Those with a registry_version form the model registry; each meter's latest version is active.
MODEL_RUNS = TableSpec(
    "model_runs",
    dict(
        run_id="bigint",
        meter_id="bigint",
        phase="string",
        started_at="timestamp",
        registry_version="int",
        fitted=MODEL_TYPE,
        candidates=f"array<{CANDIDATE_TYPE}>",
    ),
    key=("meter_id", "run_id"),
    required=("meter_id", "run_id", "started_at"),
    time_column="started_at",
)

# Models exported as JSON for external consumers, partitioned by training hour.
MODEL_ARCHIVE = TableSpec(
    "model_archive",
    dict(
        meter_id="bigint",
        run_id="bigint",
        trained_hour="timestamp",
        metadata="struct<train_date: string, model_order: string, history_days: int, n_periods: int>",
        model=MODEL_TYPE,
    ),
    key=("meter_id", "trained_hour"),
    required=("meter_id", "trained_hour", "model"),
    time_column="trained_hour",
    grain=HOUR,
    period_name="version_id",
    file_format="json",
)

# entry_kind is 'param' or 'tag' (value in param_text), or 'metric' (value in metric_value).
RUN_LOG = TableSpec(
    "run_log",
    dict(
        run_id="bigint",
        meter_id="bigint",
        started_at="timestamp",
        entry_kind="string",
        entry_key="string",
        param_text="string",
        metric_value="double",
    ),
    required=("run_id", "meter_id", "started_at", "entry_kind", "entry_key"),
    time_column="started_at",
)

# forecast_date is the issue hour and hour_ts is the target hour. The bounds are the 80% prediction interval.
FORECASTS = TableSpec(
    "forecast_history",
    dict(
        meter_id="bigint",
        forecast_date="timestamp",
        hour_ts="timestamp",
        **_PREDICTION_COLUMNS,
    ),
    key=("meter_id", "forecast_date", "hour_ts"),
    required=("meter_id", "forecast_date", "hour_ts", "predicted_kwh"),
    time_column="hour_ts",
)

# Meters with recent consumption that the latest run could not forecast, with the reason.
UNSERVED_METERS = TableSpec(
    "unserved_meters",
    dict(meter_id="bigint", forecast_date="timestamp", run_status="string"),
)

# Externally generated predictions staged for loading. batch_row_id increases in arrival order.
FORECAST_BATCH = TableSpec(
    "forecast_batch",
    dict(
        batch_row_id="bigint",
        meter_id="bigint",
        hour_ts="timestamp",
        **_PREDICTION_COLUMNS,
    ),
)

# mape and coverage_80 are percentages. mse was added later: the first write to an older table
# evolves its schema, and existing rows have a null mse.
SCORES = TableSpec(
    "forecast_scores",
    dict(
        meter_id="bigint",
        forecast_date="timestamp",
        evaluation_date="timestamp",
        horizon_hours="int",
        mae="double",
        mse="double",
        rmse="double",
        mape="double",
        coverage_80="double",
        n_points="int",
        model_order="string",
    ),
    key=("meter_id", "forecast_date", "evaluation_date", "horizon_hours"),
    required=("meter_id", "forecast_date", "evaluation_date", "horizon_hours"),
    time_column="forecast_date",
)

DRIFT_CHECKS = TableSpec(
    "drift_checks",
    dict(
        meter_id="bigint",
        forecast_date="timestamp",
        ks_statistic="double",
        ks_pvalue="double",
        drift_detected="boolean",
        reference_period="string",
    ),
    key=("meter_id", "forecast_date"),
    required=("meter_id", "forecast_date"),
    time_column="forecast_date",
)

# Forecast serving

# One precomputed JSON response per meter and day.
DAILY_FORECAST_RESPONSES = TableSpec(
    "day_answers",
    dict(
        meter_id="bigint",
        forecast_day="date",
        n_hours="int",
        predictions=f"array<{PREDICTION_TYPE}>",
    ),
    key=("meter_id", "forecast_day"),
    time_column="forecast_day",
    period_name="day",
    file_format="json",
)

# Raw records from the log shipper. Rows with the same request_id are duplicates.
REQUESTS = TableSpec(
    "api_requests", dict(request_id="bigint", logged_at="timestamp", **_REQUEST_COLUMNS)
)

REQUEST_LOG = TableSpec(
    "request_log",
    dict(
        request_id="bigint", logged_at="timestamp", log_day="date", **_REQUEST_COLUMNS
    ),
    key=("request_id",),
    time_column="logged_at",
)

# Tables maintained by streaming queries

# start_kwh is the hour's minimum counter value, stored so later micro-batches can extend the range exactly.
LIVE_GOLD = TableSpec(
    "live_hourly_energy",
    dict(**GOLD.columns, start_kwh="double"),
    key=("meter_id", "hour_ts", *_TIER_COLUMNS),
    time_column="hour_ts",
    grain=HOUR,
    merge_rule=merge_rules.widest_range,
)

CLOSED_HOURS = TableSpec(
    "closed_hours", dict(**GOLD.columns, n_readings="bigint"), time_column="hour_ts"
)

DISTINCT_MESSAGES = TableSpec(
    "distinct_messages",
    dict(
        meter_id="bigint",
        topic="string",
        sent_at="timestamp",
        payload="string",
        first_received="timestamp",
    ),
    key=("meter_id", "topic", "sent_at", "payload"),
    time_column="sent_at",
    grain=HOUR,
)

LATEST_VALUES = TableSpec(
    "latest_values",
    BRONZE.columns,
    key=("meter_id", "metric"),
    merge_rule=merge_rules.last_sent,
)

# heard_hours is a bitmask: bit h is set if the meter sent any message in hour h of the day.
DAILY_METER_ACTIVITY = TableSpec(
    "heard_days",
    dict(meter_id="bigint", heard_day="date", heard_hours="int"),
    key=("meter_id", "heard_day"),
    time_column="heard_day",
    merge_rule=merge_rules.all_heard_hours,
)

COUNTER_RANGES = TableSpec(
    "counter_ranges",
    dict(
        meter_id="bigint",
        hour_ts="timestamp",
        tier_num="int",
        start_kwh="double",
        index_kwh="double",
    ),
    key=("meter_id", "hour_ts", "tier_num"),
    time_column="hour_ts",
    grain=HOUR,
    merge_rule=merge_rules.widest_range,
)

BREACHES = TableSpec(
    "interval_breaches",
    dict(
        meter_id="bigint",
        hour_ts="timestamp",
        forecast_date="timestamp",
        actual_kwh="double",
        lower_kwh="double",
        upper_kwh="double",
        breach="string",
    ),
    key=("meter_id", "hour_ts"),
    time_column="hour_ts",
    grain=HOUR,
)

FAILED_REQUESTS = TableSpec(
    "failed_requests",
    dict(
        request_id="bigint",
        logged_at="timestamp",
        status_code="int",
        duration_ms="double",
    ),
    key=("request_id",),
    time_column="logged_at",
)

REQUEST_ERRORS = TableSpec(
    "request_errors",
    dict(
        hour_ts="timestamp",
        status_code="int",
        n_requests="bigint",
        first_seen="timestamp",
        last_seen="timestamp",
        max_ms="double",
    ),
    key=("hour_ts", "status_code"),
    time_column="hour_ts",
)

# Validation and data quality checks

FLOW_FILES = TableSpec(
    "flow_files",
    dict(file_id="bigint", site_id="bigint", file_path="string", body="string"),
    key=("file_id",),
)

# Names that job definitions may reference. name_kind is 'flow_id', 'sql_file' or 'kv_key'.
KNOWN_NAMES = TableSpec(
    "known_names",
    dict(known_name="string", name_kind="string", is_required="boolean"),
    key=("known_name", "name_kind"),
)

FLOW_FINDINGS = TableSpec(
    "flow_findings",
    dict(
        site_id="bigint",
        file_id="bigint",
        file_path="string",
        check_name="string",
        severity="string",
        detail="string",
    ),
)

GOLD_FINDINGS = TableSpec(
    "gold_findings",
    dict(
        meter_id="bigint",
        hour_ts="timestamp",
        tier_num="int",
        check_name="string",
        severity="string",
        n_rows="bigint",
    ),
)

# Tables that a new warehouse can import from a snapshot and that stored queries can read.
SHARED_TABLES = (
    TIERS,
    SILVER,
    GOLD,
    MODEL_RUNS,
    FORECASTS,
    SCORES,
    DRIFT_CHECKS,
    FLOW_FILES,
    KNOWN_NAMES,
)

# Append-only tables written by Spark's file sink.
APPENDED_TABLES = (BRONZE, QUARANTINE, CLOSED_HOURS)

# Tables updated by publishing a new version.
VERSIONED_TABLES = (
    *SHARED_TABLES,
    MODEL_ARCHIVE,
    RUN_LOG,
    UNSERVED_METERS,
    DAILY_FORECAST_RESPONSES,
    REQUEST_LOG,
    FLOW_FINDINGS,
    GOLD_FINDINGS,
    LIVE_GOLD,
    DISTINCT_MESSAGES,
    LATEST_VALUES,
    DAILY_METER_ACTIVITY,
    COUNTER_RANGES,
    BREACHES,
    FAILED_REQUESTS,
    REQUEST_ERRORS,
)
