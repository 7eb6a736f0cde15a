"""Tests for the CLI commands, invoked as a scheduler would call them."""

import os

import pyarrow.parquet as pq
import pytest

from tests.support import run_sql
from wattloom.cli import main
from wattloom.plans import ingest_sql
from wattloom.plans.index import named_queries


@pytest.fixture
def snapshot():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture
def run(spark, tmp_path, snapshot):
    """Return a function that runs a command on a warehouse seeded from the snapshot and returns its exit code."""

    def run_command(*args) -> int:
        return main([*map(str, args), "--warehouse", str(tmp_path / "warehouse")])

    assert run_command("adopt", "--snapshot", snapshot) == 0
    return run_command


def test_end_to_end_from_message_backlog_to_dashboard(run, snapshot, tmp_path):
    def run_and_read_output(*args) -> list[dict]:
        output_path = tmp_path / f"output{len(list(tmp_path.iterdir()))}"
        assert run(*args, "--output", output_path) == 0
        return pq.read_table(output_path).to_pylist()

    assert run("recover", "--landing", f"{snapshot}/meter_messages.parquet") == 0
    assert run("promote") == 0
    assert run("refresh-gold", "--run-time", "2025-02-21T00:05") == 0
    assert run("train", "--run-time", "2025-02-21T00:10") == 0
    assert (
        run("forecast", "--run-time", "2025-02-21T01:15+01:00", "--pooled-fallback")
        == 0
    )
    assert run("publish", "--first-day", "2025-02-21") == 0

    assert len(run_and_read_output("show", "quarantine")) == len(
        run_sql(snapshot, ingest_sql.QUARANTINED_MESSAGES)
    )
    answers = run_and_read_output("answers", "--day", "2025-02-22")
    assert {answer["n_hours"] for answer in answers} == {24}
    [kpis] = run_and_read_output(
        "view", "--day", "2025-02-21", "--figures", "--meter", answers[0]["meter_id"]
    )
    assert kpis["n_days"] == 3 and kpis["total_kwh"] > 0

    report_args = [
        "query",
        "forecast_kpis_72h",
        "--day",
        "2025-02-21",
        "--output",
        str(tmp_path / "report"),
    ]
    assert main([*report_args, "--data", str(tmp_path / "warehouse")]) == 0
    assert pq.read_table(tmp_path / "report").num_rows == len(answers)


def test_maintenance_commands(run, snapshot, tmp_path, capsys):
    assert (
        run("stream", "request-log", "--landing", f"{snapshot}/api_requests.parquet")
        == 0
    )
    assert (
        main(
            ["query", "approx_distinct_callers", "--data", str(tmp_path / "warehouse")]
        )
        == 0
    )
    assert "2025-02-14" in capsys.readouterr().out

    assert (
        run(
            "run-sql",
            "trailing_rollup",
            "--set",
            "run_time=2025-02-18T00:05",
            "--set",
            "hours=3",
        )
        == 0
    )
    assert (
        run(
            "backfill-drift",
            "--first-run",
            "2025-02-15T12:00",
            "--run-time",
            "2025-02-16",
        )
        == 0
    )
    assert (
        run(
            "save-batch",
            "--batch",
            f"{snapshot}/forecast_batch.parquet",
            "--run-time",
            "2025-02-16",
        )
        == 0
    )
    assert run("export-models", "--archive", tmp_path / "archive") == 0
    assert list((tmp_path / "archive").glob("files/*/version_id=*/*.json"))
    assert run("compact", "forecast_history") == 0
    assert "period=20250216" in capsys.readouterr().out


def test_errors_and_failed_checks_return_nonzero_exit_code(run, tmp_path):
    assert run("run-sql", "absent") == run("show", "run_log") == 1
    assert run("repair-gold") == 0
    assert run("check-gold") == 1

    (tmp_path / "jobs").mkdir()
    (tmp_path / "jobs" / "load.json").write_text(
        '{"id": "load", "namespace": "home", "tasks": []}'
    )
    assert run("validate-flows", "--folder", tmp_path / "jobs") == 1
    assert (
        run("validate-flows", "--folder", tmp_path / "jobs", "--namespace", "home") == 0
    )


def test_every_query_is_listed_with_description(spark, capsys):
    assert main(["queries"]) == 0
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == named_queries().keys() and all(descriptions.values())


@pytest.mark.parametrize(
    "line",
    [
        "view --warehouse any",
        "view --warehouse any --day 2025-02-30",
        "forecast --warehouse any",
        "query unmapped_metrics --data any --day 2025-02-16",
    ],
)
def test_missing_or_invalid_arguments_are_rejected(spark, line):
    with pytest.raises(SystemExit, match="2"):
        main(line.split())
