"""Test that gold layer jobs report their results and can be rerun safely after an interruption."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from tests.support import (
    assert_same_rows,
    time_at,
    create_df,
    collect_rows,
    run_sql,
    create_snapshot_warehouse,
    collect_sorted_tuples,
)
from wattloom.jobs import catch_up, gold, stored_query, validation
from wattloom.operators.counters import hourly_consumption
from wattloom.plans import gold_sql, ingest_sql
from wattloom.sources.catalog import GOLD, MESSAGES, SILVER, TIERS
from wattloom.sources.merges import merge_batch
from wattloom.sources.snapshot import snapshot_as_landing_zone
from wattloom.sources.stored_queries import UnknownName


def test_trailing_refresh_is_idempotent(stocked, awkward_dir):
    expected = run_sql(awkward_dir, gold_sql.REFRESH_GOLD_TRAILING)
    n_existing, n_refreshed = (
        sum(row["hour_ts"] >= time_at(-1) for row in rows)
        for rows in (run_sql(awkward_dir, "FROM hourly_energy"), expected)
    )
    assert gold.refresh_trailing(stocked, time_at(2, 5)) == gold.RefreshResult(
        time_at(-1), n_existing, n_refreshed
    )
    assert gold.refresh_trailing(stocked, time_at(2, 5)) == gold.RefreshResult(
        time_at(-1), n_refreshed, n_refreshed
    )
    assert_same_rows(stocked.table(GOLD).read(), expected)


def test_incremental_refreshes_match_full_rebuild(spark, warehouse):
    rows = [
        (
            1,
            time_at(0, minute),
            "blue",
            "peak",
            2,
            minute**2 / 100,
            time_at(0, minute + 1),
        )
        for minute in range(-120, 180, 7)
    ]
    readings_df = create_df(spark, SILVER, rows)
    warehouse.table(SILVER).overwrite(readings_df)
    for hour in range(0, 4):
        gold.refresh_trailing(warehouse, time_at(hour, 5))
    assert_same_rows(
        warehouse.table(GOLD).read(), hourly_consumption(readings_df).drop("n_readings")
    )


def test_single_day_read_of_rebuilt_gold_prunes_partitions(
    spark, tmp_path, awkward_dir
):
    warehouse = create_snapshot_warehouse(spark, tmp_path, awkward_dir, [SILVER])
    days = {row["hour_ts"].date() for row in collect_rows(gold.rebuild(warehouse))}
    assert len(days) > 2
    files = warehouse.table(GOLD).read(time_at(0), time_at(24)).inputFiles()
    assert {Path(name).parent.name for name in files} == {"period=20250216"}


def test_rebuild_preserves_hours_outside_silver_or_date_range(stocked, awkward_dir):
    def expected_after_rebuild(condition: str) -> list[dict]:
        rebuild_sql = f"SELECT * EXCLUDE n_readings FROM ({gold_sql.GOLD_FULL_REBUILD}) WHERE {condition}"
        return run_sql(
            awkward_dir,
            f"({rebuild_sql}) UNION ALL FROM hourly_energy ANTI JOIN ({rebuild_sql}) USING (meter_id, hour_ts)",
        )

    day = time_at(0).date()
    assert {
        row["hour_ts"].date() for row in collect_rows(gold.rebuild(stocked, day, day))
    } == {day}
    assert_same_rows(
        stocked.table(GOLD).read(), expected_after_rebuild(f"hour_ts::DATE = '{day}'")
    )
    assert_same_rows(
        gold.rebuild(stocked), run_sql(awkward_dir, gold_sql.GOLD_FULL_REBUILD)
    )
    assert_same_rows(stocked.table(GOLD).read(), expected_after_rebuild("true"))


def test_recomputes_only_changed_hours_regardless_of_age(spark, warehouse):
    def merge_and_recompute(*readings: tuple) -> int:
        rows = [
            (1, time_at(hour, minute), "blue", "peak", 2, kwh, time_at(1))
            for hour, minute, kwh in readings
        ]
        merge_batch(warehouse.table(SILVER), create_df(spark, SILVER, rows))
        return gold.recompute_hours(warehouse)

    assert [
        merge_and_recompute((-900, 0, 1.0), (-5, 0, 7.0), (0, 0, 8.0)),
        merge_and_recompute((-900, 30, 3.0)),
    ] == [3, 1]
    assert gold.recompute_hours(warehouse) == 0
    actual = collect_sorted_tuples(
        warehouse.table(GOLD).read(), "hour_ts", "consumption_kwh"
    )
    assert actual == [(time_at(-900), 2.0), (time_at(-5), 0.0), (time_at(0), 0.0)]


def test_deduplication_is_idempotent(stocked, awkward_dir):
    n_before = len(run_sql(awkward_dir, "FROM hourly_energy"))
    first_run = gold.repair_duplicates(stocked)
    second_run = gold.repair_duplicates(stocked)
    assert (first_run.n_removed, second_run.n_removed) == (
        n_before - first_run.rows.count(),
        0,
    )
    assert_same_rows(second_run.rows.drop("n_copies"), first_run.rows.drop("n_copies"))


def test_catch_up_resumes_after_interruption_between_layers(
    stocked, awkward_dir, monkeypatch
):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    backlog = snapshot_as_landing_zone(awkward_dir, MESSAGES)
    for step in ("promote_bronze", "recompute_hours", "together"):
        with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
            patch.setattr(catch_up, step, raise_interrupt)
            catch_up.catch_up(backlog, stocked)
    layer_queries = (
        ingest_sql.INGEST_BRONZE_STREAM,
        ingest_sql.QUARANTINED_MESSAGES,
        ingest_sql.UPSERT_SILVER_STREAM,
        gold_sql.CATCH_UP_MESSAGES_TO_GOLD,
    )
    expected = [run_sql(awkward_dir, query) for query in layer_queries]
    assert catch_up.catch_up(backlog, stocked) == catch_up.LayerCounts(
        *map(len, expected)
    )
    assert_same_rows(stocked.table(GOLD).read(), expected[-1])


def test_gold_validation_fails_only_on_errors(spark, warehouse):
    tiers = [("index", "blue", "peak", 2), ("renamed_index", "blue", "peak", 2)]
    warehouse.table(TIERS).overwrite(create_df(spark, TIERS, tiers))

    def validate_rows(*rows: tuple) -> tuple[bool, dict]:
        warehouse.table(GOLD).overwrite(create_df(spark, GOLD, rows))
        result = validation.check_gold(warehouse)
        return result.passed, {
            name: n_rows for name, n_rows in result.n_rows_by_check.items() if n_rows
        }

    mislabelled = (1, time_at(0), "BLUE", "peak", 2, 1.0, 5.0)
    assert validate_rows(mislabelled) == (True, {"wrong_label": 1})
    assert validate_rows(mislabelled, mislabelled) == (
        False,
        {"wrong_label": 2, "repeated_key": 1},
    )


def test_stored_query_parameters_prevent_sql_injection(stocked, tmp_path):
    (tmp_path / "by_colour.sql").write_text(
        "SELECT tier_num FROM {tariff_tiers} WHERE colour = :colour"
    )
    assert (
        stored_query.run_stored_query(
            stocked, "by_colour", {"colour": "red"}, tmp_path
        ).n_rows
        == 2
    )
    # Dummy SQL injection payloads that would alter the query if interpolated into its text.
    assert (
        stored_query.run_stored_query(
            stocked, "by_colour", {"colour": "red' OR '1' = '1"}, tmp_path
        ).n_rows
        == 0
    )
    with pytest.raises(PySparkException, match="CAST_INVALID_INPUT"):
        stored_query.run_stored_query(
            stocked, "trailing_rollup", {"run_time": time_at(0), "hours": "3) OR (1"}
        )


def test_stored_query_allows_special_characters_in_column_names(stocked, tmp_path):
    (tmp_path / "tiers.sql").write_text(
        "SELECT max(tier_num) * 0.5D, count(*) AS `all tiers` FROM {tariff_tiers}"
    )
    assert stored_query.run_stored_query(
        stocked, "tiers", {}, tmp_path
    ).rows.collect() == [(3.0, 6)]


@pytest.mark.parametrize(
    "name", ["absent", "../queries/present", "present.sql", "present"]
)
def test_rejects_unknown_queries_and_tables(warehouse, tmp_path, name):
    (tmp_path / "queries").mkdir()
    (tmp_path / "queries" / "present.sql").write_text("SELECT * FROM {absent}")
    with pytest.raises(UnknownName):
        stored_query.run_stored_query(warehouse, name, {}, tmp_path / "queries")
