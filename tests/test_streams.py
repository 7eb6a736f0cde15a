"""Tests that streaming output is unaffected by micro-batch boundaries, restarts and replays."""

import json
import os
from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    assert_same_rows,
    time_at,
    create_df,
    collect_rows,
    run_sql,
    started_ahead,
    create_snapshot_warehouse,
    collect_sorted_tuples,
    write_parquet,
)
from wattloom.functions.clock import HOUR
from wattloom.plans import gold_sql, ingest_sql, requests_sql, serving_sql
from wattloom.sources import catalog
from wattloom.sources.catalog import MESSAGES, REQUESTS, SILVER
from wattloom.sources.landing import Landing
from wattloom.sources.spec import TableSpec
from wattloom.streaming import consumption, ingest, requests
from wattloom.streaming.runner import read_appended

ARRIVAL_TIME_COLUMNS = {MESSAGES.name: "received_at", SILVER.name: "stored_at"}


class StreamCase(NamedTuple):
    run: Callable
    source: TableSpec
    target: TableSpec
    statement: str
    needs_order: bool = False


STREAM_CASES = {
    "bronze": StreamCase(
        ingest.ingest_bronze, MESSAGES, catalog.BRONZE, ingest_sql.INGEST_BRONZE_STREAM
    ),
    "quarantine": StreamCase(
        ingest.ingest_bronze,
        MESSAGES,
        catalog.QUARANTINE,
        ingest_sql.QUARANTINED_MESSAGES,
    ),
    "silver": StreamCase(
        ingest.upsert_silver, MESSAGES, SILVER, ingest_sql.UPSERT_SILVER_STREAM
    ),
    "distinct": StreamCase(
        ingest.deduplicate_messages,
        MESSAGES,
        catalog.DISTINCT_MESSAGES,
        ingest_sql.STREAM_DEDUPLICATE_MESSAGES,
        True,
    ),
    "latest": StreamCase(
        ingest.track_latest_values,
        MESSAGES,
        catalog.LATEST_VALUES,
        ingest_sql.STREAM_LATEST_VALUES,
    ),
    "silences": StreamCase(
        ingest.track_heard_hours,
        MESSAGES,
        catalog.DAILY_METER_ACTIVITY,
        ingest_sql.STREAM_METER_SILENCES,
    ),
    "live": StreamCase(
        consumption.maintain_live_gold,
        SILVER,
        catalog.LIVE_GOLD,
        gold_sql.STREAM_GOLD_HOURLY,
    ),
    "closed": StreamCase(
        consumption.emit_closed_hours,
        SILVER,
        catalog.CLOSED_HOURS,
        gold_sql.STREAM_CLOSED_HOURS,
        True,
    ),
    "breaches": StreamCase(
        consumption.watch_interval_breaches,
        SILVER,
        catalog.BREACHES,
        serving_sql.STREAM_INTERVAL_BREACHES,
    ),
    "log": StreamCase(
        requests.append_log,
        REQUESTS,
        catalog.REQUEST_LOG,
        requests_sql.APPEND_REQUEST_LOG,
    ),
    "errors": StreamCase(
        requests.count_errors,
        REQUESTS,
        catalog.REQUEST_ERRORS,
        requests_sql.STREAM_REQUEST_ERRORS,
    ),
}


def read_output(warehouse, spec: TableSpec):
    if spec == catalog.DAILY_METER_ACTIVITY:
        return ingest.get_current_reporting_gaps(warehouse)
    return (
        read_appended(warehouse, spec)
        if spec in catalog.APPENDED_TABLES
        else warehouse.table(spec).read()
    )


def remove_last_checkpoint_commit(warehouse) -> None:
    """Delete each checkpoint's latest commit to simulate a crash after the last batch was written but not committed."""
    for commits_dir in Path(warehouse.root).glob("checkpoints/*/commits"):
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


@pytest.fixture(scope="module")
def interrupted_streams(request, spark, awkward_dir, tmp_path_factory):
    root = tmp_path_factory.mktemp("streams")

    def run_with_restart(name: str) -> list[dict]:
        stream = STREAM_CASES[name]
        landing_dir = root / name / "landing"
        warehouse = create_snapshot_warehouse(
            spark, root / name / "warehouse", awkward_dir
        )
        rows = pq.read_table(f"{awkward_dir}/{stream.source.name}.parquet")
        rows = (
            rows.sort_by(ARRIVAL_TIME_COLUMNS[stream.source.name])
            if stream.needs_order
            else rows
        )
        landing_dir.mkdir(parents=True)

        def write_batch(batch_id: int) -> None:
            pq.write_table(
                rows[batch_id * len(rows) // 3 : (batch_id + 1) * len(rows) // 3],
                landing_dir / f"{batch_id}.parquet",
            )
            os.utime(landing_dir / f"{batch_id}.parquet", (batch_id + 1, batch_id + 1))

        write_batch(0)
        write_batch(1)
        stream.run(Landing(landing_dir, batch_bytes=1), warehouse)
        remove_last_checkpoint_commit(warehouse)
        write_batch(2)
        stream.run(Landing(landing_dir, batch_bytes=1), warehouse)
        assert all(
            (commits_dir / "2").exists()
            for commits_dir in Path(warehouse.root).glob("checkpoints/*/commits")
        )
        return collect_rows(read_output(warehouse, stream.target))

    with started_ahead(request, run_with_restart) as results:
        yield results


@pytest.mark.parametrize("name", STREAM_CASES)
def test_stream_matches_batch_query_after_restart_and_replay(
    interrupted_streams, awkward_dir, name
):
    expected = run_sql(awkward_dir, STREAM_CASES[name].statement)
    actual = [
        {column: row[column] for column in expected[0]}
        for row in interrupted_streams[name].result()
    ]
    assert_same_rows(actual, expected)


@pytest.fixture
def deliver(tmp_path):
    """Provide a function that writes rows to a new landing file and returns the landing zone."""
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def write_batch(spec: TableSpec, rows: list) -> Landing:
        write_parquet(
            landing_dir / f"{len(list(landing_dir.iterdir()))}.parquet", spec, rows
        )
        return Landing(landing_dir)

    return write_batch


def reading(minute: int, kwh: float, stored_minute: float = 60) -> tuple:
    return 1, time_at(0, minute), "blue", "peak", 2, kwh, time_at(0, stored_minute)


def test_late_messages_split_then_close_reporting_gap(warehouse, deliver):
    def ingest_and_get_gaps(*hours: int) -> list[tuple]:
        landing = deliver(
            MESSAGES,
            [(hour, 1, "any", None, time_at(hour), time_at(9)) for hour in hours],
        )
        ingest.track_heard_hours(landing, warehouse)
        return collect_sorted_tuples(
            ingest.get_current_reporting_gaps(warehouse), "first_hour", "n_hours"
        )

    assert ingest_and_get_gaps(-2, 2) == [(time_at(-1), 3)]
    assert ingest_and_get_gaps(0) == [(time_at(-1), 1), (time_at(1), 1)]
    assert ingest_and_get_gaps(-1, 1) == []


def test_breach_is_retracted_when_new_readings_bring_hour_within_interval(
    spark, warehouse, deliver
):
    warehouse.table(catalog.FORECASTS).overwrite(
        create_df(
            spark, catalog.FORECASTS, [(1, time_at(-6), time_at(0), 1.5, 1.0, 2.0)]
        )
    )

    def ingest_and_get_breaches(*readings: tuple) -> list[tuple]:
        consumption.watch_interval_breaches(deliver(SILVER, readings), warehouse)
        return collect_sorted_tuples(
            warehouse.table(catalog.BREACHES).read(), "breach", "actual_kwh"
        )

    assert ingest_and_get_breaches(reading(0, 10.0), reading(20, 10.5)) == [
        ("below", 0.5)
    ]
    assert ingest_and_get_breaches(reading(40, 12.0)) == []


def test_late_readings_are_dropped_and_counted(warehouse, deliver):
    landing = deliver(
        SILVER, [reading(0, 10.0), reading(20, 11.0, 185), reading(40, 15.0, 185.01)]
    )
    assert consumption.maintain_live_gold(landing, warehouse) == 1
    assert collect_sorted_tuples(
        warehouse.table(catalog.LIVE_GOLD).read(), "consumption_kwh", "index_kwh"
    ) == [(1.0, 11.0)]


def test_future_dated_readings_aggregate_by_event_time_without_closing_hours_early(
    warehouse, deliver
):
    def ingest_and_get_closed_hours(*readings: tuple) -> tuple:
        dropped = consumption.emit_closed_hours(deliver(SILVER, readings), warehouse)
        return (
            collect_sorted_tuples(
                read_appended(warehouse, catalog.CLOSED_HOURS),
                "hour_ts",
                "consumption_kwh",
            ),
            dropped,
        )

    future_readings = reading(62, 12.0, 58), reading(500_000, 99.0, 59)
    assert ingest_and_get_closed_hours(
        reading(10, 10.0, 10), reading(50, 11.0, 50), *future_readings
    ) == ([], consumption.DroppedCounts())
    expected_hours = [(time_at(0), 1.0), (time_at(1), 1.0)]
    assert ingest_and_get_closed_hours(
        reading(90, 13.0, 90), reading(300, 20.0, 300)
    ) == (expected_hours, consumption.DroppedCounts())
    late = reading(55, 11.5, 301)
    out_of_order = reading(5, 9.0, 6)
    assert ingest_and_get_closed_hours(late, out_of_order) == (
        expected_hours,
        consumption.DroppedCounts(late_readings=1, closed_rows=1),
    )


def test_closed_hours_match_live_gold_with_clock_skew(warehouse, sample_dir):
    feed = Landing(f"{sample_dir}/reading_feed.parquet")
    n_late = consumption.maintain_live_gold(feed, warehouse)
    assert consumption.emit_closed_hours(feed, warehouse) == consumption.DroppedCounts(
        late_readings=n_late
    )
    closed_hours = collect_rows(
        read_appended(warehouse, catalog.CLOSED_HOURS).drop("n_readings")
    )
    last_hour = max(row["hour_ts"] for row in closed_hours)
    assert last_hour == time_at(3 * 24 + 8)
    assert_same_rows(
        closed_hours,
        warehouse.table(catalog.LIVE_GOLD)
        .read(until=last_hour + HOUR)
        .drop("start_kwh"),
    )


def test_failed_log_write_warns_and_succeeds_on_retry(warehouse, deliver, caplog):
    landing = deliver(
        REQUESTS, [(1, time_at(0), None, "GET", "/health", "", 200, 0.125, None)]
    )
    blocking_file = Path(warehouse.path(catalog.REQUEST_LOG), "files")
    blocking_file.parent.mkdir(parents=True)
    blocking_file.touch()
    assert requests.append_log(landing, warehouse) is False
    assert "could not write the request log" in caplog.text
    blocking_file.unlink()
    assert requests.append_log(landing, warehouse) is True
    assert collect_sorted_tuples(
        warehouse.table(catalog.REQUEST_LOG).read(), "request_id", "duration_ms"
    ) == [(1, 0.13)]


def test_stream_ingests_json_and_fails_on_malformed_file(warehouse, tmp_path):
    timestamps = {
        "sent_at": "2025-02-16T01:00:00+01:00",
        "received_at": "2025-02-16T00:00:01Z",
    }
    message = {
        "message_id": 1,
        "meter_id": 7,
        "topic": "meter/sensor/hub_tic_power/state",
        "payload": "5.",
    } | timestamps
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    message_without_tz = message | {"sent_at": "2025-02-16T02:00:00"}
    (landing_dir / "first.json").write_text(
        f"{json.dumps(message)}\n{json.dumps(message_without_tz)}"
    )
    ingest.ingest_bronze(Landing(landing_dir, "json"), warehouse)
    # Synthetic test case: a file truncated in transit.
    (landing_dir / "second.json").write_text(json.dumps(message)[:40])
    with pytest.raises(StreamingQueryException):
        ingest.ingest_bronze(Landing(landing_dir, "json"), warehouse)
    bronze = read_appended(warehouse, catalog.BRONZE)
    assert collect_sorted_tuples(bronze, "metric", "metric_value", "sent_at") == [
        ("power", 5.0, time_at(0)),
        ("power", 5.0, time_at(2)),
    ]


def test_new_file_with_old_modification_time_is_ingested(warehouse, deliver):
    ingest.ingest_bronze(
        deliver(
            MESSAGES, [(1, 1, "meter/sensor/x/state", "1", time_at(0), time_at(0))]
        ),
        warehouse,
    )
    landing = deliver(
        MESSAGES, [(2, 1, "meter/sensor/x/state", "2", time_at(0), time_at(0))]
    )
    os.utime(landing.path / "1.parquet", (1, 1))
    ingest.ingest_bronze(landing, warehouse)
    assert collect_sorted_tuples(
        read_appended(warehouse, catalog.BRONZE), "message_id"
    ) == [(1,), (2,)]


def test_empty_landing_zone_produces_empty_tables(warehouse, tmp_path):
    (tmp_path / "landing").mkdir()
    ingest.ingest_bronze(Landing(tmp_path / "landing"), warehouse)
    assert read_appended(warehouse, catalog.BRONZE).isEmpty()
