"""Tests that table writes are atomic and idempotent, and touch few partitions."""

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import (
    time_at,
    list_files,
    create_df,
    collect_sorted_tuples,
    write_parquet,
)
from wattloom.functions.clock import HOUR
from wattloom.session import MICROSECOND_TIMESTAMPS
from wattloom.sources.folders import (
    CHECKPOINT_SETTING,
    Location,
    materialize,
    create_scratch_folder,
)
from wattloom.sources.merges import (
    COMPACTION_THRESHOLD,
    ContractError,
    append_new,
    compact,
    merge_batch,
    overwrite_partitions,
    overwrite_since,
    upsert,
)
from wattloom.sources.spec import TableSpec
from wattloom.sources.table import Table

SPEC = TableSpec(
    "levels",
    dict(meter_id="bigint", hour_ts="timestamp", kwh="double"),
    key=("meter_id", "hour_ts"),
    required=("meter_id", "hour_ts"),
    time_column="hour_ts",
)
INITIAL_ROWS = [
    (1, time_at(-30), 1.0),
    (1, time_at(-2), 2.0),
    (1, time_at(5), 4.0),
    (2, time_at(-20), None),
]


def content(table: Table, **bounds) -> list[tuple]:
    return collect_sorted_tuples(table.read(**bounds), *table.spec.columns)


def list_written_partitions(table: Table) -> set[str]:
    return {path.name for path in Path(table.path).glob("files/*/period=*")}


@pytest.fixture
def table(spark, tmp_path):
    write_parquet(tmp_path / "origin.parquet", SPEC, INITIAL_ROWS)
    return Table(spark, tmp_path / "table", SPEC, str(tmp_path / "origin.parquet"))


def test_reading_missing_table_raises_until_first_write(spark, tmp_path):
    table = Table(spark, tmp_path / "new", SPEC)
    with pytest.raises(FileNotFoundError):
        table.read()
    assert content(table, missing_ok=True) == []
    assert upsert(table, create_df(spark, SPEC, INITIAL_ROWS)) == 4
    assert content(table) == INITIAL_ROWS


def test_upsert_rewrites_only_partitions_with_matched_keys_and_preserves_origin(
    spark, table, tmp_path
):
    origin_bytes = (tmp_path / "origin.parquet").read_bytes()
    rows = [(1, time_at(-2), None), (3, time_at(6), 9.0)]
    expected = [INITIAL_ROWS[0], rows[0], *INITIAL_ROWS[2:], rows[1]]
    upsert(table, create_df(spark, SPEC, rows))
    assert content(table) == expected
    assert list_written_partitions(table) == {"period=20250215", "period=20250216"}
    assert any(
        path.endswith("origin.parquet") for path in table.ensure().folders[20250216]
    )
    upsert(table, create_df(spark, SPEC, rows))
    assert content(table) == expected
    assert (tmp_path / "origin.parquet").read_bytes() == origin_bytes


@pytest.mark.parametrize(
    "rows, complaint",
    [
        ([(1, time_at(0), 1.0), (1, time_at(0), 2.0)], "1 values of the key"),
        (
            [(None, time_at(0), 1.0), (1, None, 1.0), (1, time_at(1), None)],
            "2 rows lack",
        ),
    ],
)
def test_contract_violations_are_rejected_before_writing(spark, table, rows, complaint):
    with pytest.raises(ContractError, match=complaint):
        upsert(table, create_df(spark, SPEC, rows))
    assert content(table) == INITIAL_ROWS and not list_written_partitions(table)


def test_empty_upsert_writes_nothing(spark, table):
    table.ensure()
    files_before = list_files(table.path)
    assert upsert(table, create_df(spark, SPEC, [])) == 0
    assert list_files(table.path) == files_before


def test_failed_write_leaves_table_unchanged(spark, table):
    with pytest.raises(PySparkException, match="a row lacks its hour_ts"):
        overwrite_since(
            table,
            time_at(-10),
            create_df(spark, SPEC, [(1, time_at(0), 1.0), (1, None, 1.0)]),
        )
    assert content(table) == INITIAL_ROWS


def test_interrupt_before_commit_leaves_table_unchanged(spark, table, monkeypatch):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    table.ensure()
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Location, "create_text", raise_interrupt)
        upsert(table, create_df(spark, SPEC, [(1, time_at(-30), 7.0)]))
    assert content(table) == INITIAL_ROWS
    upsert(table, create_df(spark, SPEC, [(1, time_at(-30), 7.0)]))
    assert content(table) == [(1, time_at(-30), 7.0), *INITIAL_ROWS[1:]]


def test_reader_has_snapshot_isolation_and_conflicting_commit_is_rejected(spark, table):
    table.overwrite(create_df(spark, SPEC, INITIAL_ROWS))
    stale_version = table.ensure()
    snapshot = table.read()
    Table(spark, table.path, SPEC).overwrite(create_df(spark, SPEC, INITIAL_ROWS[:1]))
    assert snapshot.count() == 4
    with pytest.raises(FileExistsError):
        table.publish(stale_version, table.stage(snapshot))
    assert content(table) == INITIAL_ROWS[:1]


def test_new_column_is_null_in_existing_rows(spark, table):
    upsert(table, create_df(spark, SPEC, INITIAL_ROWS[:1]))
    evolved_table = Table(spark, table.path, SPEC.extended(note="string"))
    upsert(
        evolved_table,
        create_df(spark, evolved_table.spec, [(3, time_at(-30), 1.0, "new")]),
    )
    assert content(evolved_table) == [
        *((*row, None) for row in INITIAL_ROWS),
        (3, time_at(-30), 1.0, "new"),
    ]
    assert "note" in table.ensure().columns


def test_time_range_read_prunes_partitions(spark, table):
    table.overwrite(create_df(spark, SPEC, INITIAL_ROWS))
    assert content(table, since=time_at(-2), until=time_at(0)) == [INITIAL_ROWS[1]]
    assert {
        Path(file_path).parent.name
        for file_path in table.read(time_at(-2), time_at(0)).inputFiles()
    } == {"period=20250215"}


def test_overwrite_since_preserves_same_day_rows_before_cutoff(spark, table):
    overwrite_since(table, time_at(-2), create_df(spark, SPEC, [(5, time_at(-1), 5.0)]))
    assert content(table) == [INITIAL_ROWS[0], INITIAL_ROWS[3], (5, time_at(-1), 5.0)]


def test_overwrite_partitions_clears_targets_and_rejects_rows_outside_them(
    spark, table
):
    with pytest.raises(ContractError, match="outside the replaced periods"):
        overwrite_partitions(
            table, {20250215}, create_df(spark, SPEC, [(5, time_at(0), 5.0)])
        )
    overwrite_partitions(table, {20250215}, create_df(spark, SPEC, []))
    assert content(table) == [INITIAL_ROWS[0], INITIAL_ROWS[2]]


def greatest(rows, keys):
    return rows.groupBy(*keys).agg(F.max("kwh").alias("kwh"))


def test_merge_batch_combines_new_and_existing_rows(spark, table):
    table.spec = replace(SPEC, merge_rule=greatest)
    rows = create_df(
        spark,
        SPEC,
        [(1, time_at(-2), 0.5), (2, time_at(-20), 3.0), (2, time_at(50), 6.0)],
    )
    assert merge_batch(table, rows) == {20250215, 20250218}
    assert content(table) == [
        *INITIAL_ROWS[:3],
        (2, time_at(-20), 3.0),
        (2, time_at(50), 6.0),
    ]
    assert compact(table) == 1
    assert content(table) == [
        *INITIAL_ROWS[:3],
        (2, time_at(-20), 3.0),
        (2, time_at(50), 6.0),
    ]


def test_write_amplification_is_at_most_3x_for_small_batches_with_late_rows(
    spark, tmp_path
):
    table = Table(
        spark, tmp_path / "table", replace(SPEC, grain=HOUR, merge_rule=greatest)
    )
    n_batches = 24
    n_meters = 3000
    meter_id = F.col("id")
    for batch_id in range(n_batches):
        hours_late = F.when(meter_id < 3, meter_id + batch_id % 2).otherwise(0)
        event_time = F.timestamp_seconds(
            int(time_at(0, 10 * batch_id).timestamp()) - 3600 * hours_late + batch_id
        )
        merge_batch(
            table,
            spark.range(0, n_meters, 1, 1)
            .select(meter_id, event_time, F.rand(batch_id))
            .toDF(*SPEC.columns),
        )
    n_written = sum(
        pq.read_metadata(path).num_rows for path in Path(table.path).rglob("*.parquet")
    )
    assert (
        table.read().count()
        == n_batches * n_meters
        < n_written
        <= 3 * n_batches * n_meters
    )
    assert max(map(len, table.ensure().folders.values())) <= COMPACTION_THRESHOLD + 1


def test_single_meter_hourly_partition_is_written_by_multiple_tasks(spark, tmp_path):
    table = Table(
        spark, tmp_path / "table", replace(SPEC, grain=HOUR, merge_rule=greatest)
    )
    merge_batch(
        table,
        spark.range(200_000)
        .select(F.lit(1), F.timestamp_micros("id"), F.rand(1))
        .toDF(*SPEC.columns),
    )
    assert len(table.ensure().folders) == 1 and len(table.read().inputFiles()) >= 4


def test_timestamps_are_written_with_statistics_regardless_of_session_config(
    spark, tmp_path
):
    session, (config_key, _) = spark.newSession(), MICROSECOND_TIMESTAMPS
    session.conf.set(config_key, "INT96")
    Table(session, tmp_path, SPEC).overwrite(create_df(session, SPEC, INITIAL_ROWS))
    assert {
        pq.read_metadata(path).schema.column(1).physical_type
        for path in tmp_path.rglob("*.parquet")
    } == {"INT64"}
    assert session.conf.get(config_key) == "INT96"


def test_appends_skip_existing_keys_and_can_be_compacted(spark, table):
    for _ in range(2):
        append_new(
            table,
            create_df(spark, SPEC, [(1, time_at(-2), 9.0), (None, time_at(-2), 8.0)]),
        )
    assert compact(table) == 1
    assert content(table) == [(None, time_at(-2), 8.0), *INITIAL_ROWS]
    active_files = table.read().inputFiles()
    superseded = table.superseded_paths()
    assert any("period=20250215" in path for path in superseded)
    assert (
        sum(path.endswith(".json") for path in superseded) == table.ensure().number - 1
    )
    assert not any(
        path in active_file for path in superseded for active_file in active_files
    )


def test_partition_is_compacted_after_append_to_later_partition(
    spark, table, monkeypatch
):
    monkeypatch.setattr("wattloom.sources.merges.MOST_APPENDS", 1)
    append_new(table, create_df(spark, SPEC, [(3, time_at(-2), 8.0)]))
    assert len(table.ensure().folders[20250215]) == 2
    append_new(table, create_df(spark, SPEC, [(3, time_at(30), 9.0)]))
    assert len(table.ensure().folders[20250215]) == 1
    assert content(table) == [
        *INITIAL_ROWS,
        (3, time_at(-2), 8.0),
        (3, time_at(30), 9.0),
    ]


def test_extreme_timestamps_round_trip_through_hourly_partitions(spark, tmp_path):
    seconds = [-70 * 10**9, -1, 0, 3599, 4 * 10**11]
    rows = spark.createDataFrame(
        [(1, second, 1.0) for second in seconds], list(SPEC.columns)
    )
    rows = rows.withColumn("hour_ts", F.timestamp_seconds("hour_ts"))
    rows.write.parquet(str(tmp_path / "origin"))
    table = Table(
        spark, tmp_path / "table", replace(SPEC, grain=HOUR), str(tmp_path / "origin")
    )
    upsert(table, rows.withColumn("meter_id", F.lit(2)))
    assert sorted(
        row[0] for row in table.read().select(F.unix_seconds("hour_ts")).collect()
    ) == sorted(seconds * 2)


def test_materialize_writes_to_configured_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(CHECKPOINT_SETTING, str(tmp_path))
    materialized = materialize(session.range(5), "numbers")
    assert materialized.count() == 5 and all(
        str(tmp_path) in file_path for file_path in materialized.inputFiles()
    )


def test_checkpoint_dir_is_optional_only_in_local_mode(spark, monkeypatch, tmp_path):
    checkpoint_dirs = []
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "setCheckpointDir", checkpoint_dirs.append)
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    scratch_dir = create_scratch_folder(spark, "numbers")
    assert checkpoint_dirs[0] in scratch_dir and Location(spark, scratch_dir).exists()

    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        create_scratch_folder(spark, "numbers")
