"""Tests for physical plan properties that matter at scale, such as shuffle counts, pushdown and pruning."""

from pathlib import Path

import pytest

from tests.support import NOW, time_at, physical_plan, recorded_writes
from wattloom.jobs.stored_query import run_stored_query
from wattloom.operators import fitting, series
from wattloom.plans.index import named_queries
from wattloom.sources.catalog import FORECASTS, GOLD, SILVER
from wattloom.sources.snapshot import read_snapshot

QUERIES = named_queries()


@pytest.fixture
def plan_of(unaided_spark, awkward_dir):
    return lambda name: physical_plan(QUERIES[name](unaided_spark, awkward_dir))


@pytest.mark.parametrize(
    "name, n_shuffles, n_python_calls",
    [
        ("quarantined_messages", 0, 0),
        ("select_best_candidate", 0, 0),
        ("check_plain_secrets", 0, 1),
        ("check_template_references", 0, 1),
        ("gold_late_reconcile", 1, 0),
        ("missing_forecast_days", 1, 0),
        ("ingest_reconciliation", 2, 0),
        ("expected_flows_difference", 2, 1),
        ("series_prepared", 2, 0),
        ("series_autocorrelation", 2, 0),
        ("forecast_seasonal_ar1", 2, 0),
        ("drift_test_both_prepared", 2, 0),
        ("drift_test", 2, 1),
        ("drift_backfill", 2, 1),
        ("fit_candidate_grid", 2, 1),
        ("fit_state_space_likelihood", 2, 1),
    ],
)
def test_plan_has_expected_shuffle_and_python_udf_counts(
    plan_of, name, n_shuffles, n_python_calls
):
    plan = plan_of(name)
    assert (plan.count(") Exchange"), plan.count(") ArrowEvalPython")) == (
        n_shuffles,
        n_python_calls,
    )


@pytest.mark.parametrize(
    "name, unread",
    [
        ("series_prepared", "index_kwh"),
        ("drift_backfill", "colour"),
        ("forecast_stored_model", "candidates"),
        ("serve_single_day", "model_order"),
        ("forecast_kpis_72h", "lower_kwh"),
    ],
)
def test_scans_push_down_time_filters_and_prune_columns(plan_of, name, unread):
    plan = plan_of(name)
    assert "GreaterThanOrEqual(hour_ts," in plan and "LessThan(hour_ts," in plan
    assert unread not in plan


def test_training_on_gold_bucketed_by_meter_avoids_shuffle(
    unaided_spark, awkward_dir, tmp_path
):
    writer = read_snapshot(unaided_spark, awkward_dir, GOLD).write.bucketBy(
        4, "meter_id"
    )
    writer.saveAsTable("bucketed_gold", path=str(tmp_path / "gold"))
    trained = fitting.with_trained_model(
        series.prepare(unaided_spark.table("bucketed_gold"), NOW)
    )
    assert "Exchange" not in physical_plan(trained)


def test_crashed_runs_are_discarded_before_shuffle(plan_of):
    assert "row_number(), 20, Partial" in plan_of("latest_model_lookup")


def test_payload_is_parsed_once(plan_of):
    assert plan_of("unmapped_metrics").count("try_cast(payload") == 1


@pytest.mark.parametrize(
    "name, most_shuffles",
    [
        ("request_hourly_rollup", 6),
        ("error_by_lead_hour", 7),
        ("validate_flow_files", 9),
        ("score_previous_forecast", 4),
    ],
)
def test_total_job_shuffle_count_is_within_limit(
    unaided_spark, awkward_dir, name, most_shuffles
):
    with recorded_writes() as written_dfs:
        result = QUERIES[name](unaided_spark, awkward_dir)
    assert (
        sum(physical_plan(df).count(") Exchange") for df in (*written_dfs, result))
        <= most_shuffles
    )


def test_warehouse_queries_prune_partitions(spark, warehouse, awkward_dir):
    def get_input_partitions(df) -> list[int]:
        return sorted(
            {
                int(Path(file_path).parent.name.partition("=")[2])
                for file_path in df.inputFiles()
            }
        )

    for spec in (GOLD, FORECASTS, SILVER):
        warehouse.table(spec).overwrite(read_snapshot(spark, awkward_dir, spec))
    assert get_input_partitions(QUERIES["serve_single_day"](spark, warehouse.root)) == [
        20250216
    ]
    days = get_input_partitions(QUERIES["series_prepared"](spark, warehouse.root))
    assert (days[0], days[-1], len(days)) == (20250126, 20250215, 21)
    with recorded_writes() as written_dfs:
        run_stored_query(
            warehouse, "trailing_rollup", {"run_time": time_at(50, 5), "hours": 3}
        )
    assert get_input_partitions(written_dfs[0]) == [
        2025021723,
        2025021800,
        2025021801,
        2025021802,
    ]
