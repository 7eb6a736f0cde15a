"""Test helpers for building small tables and comparing results."""

import math
import re
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime, timedelta
from functools import cache
from importlib import import_module
from importlib.util import find_spec
from io import StringIO
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter

from wattloom.plans import GOLD_END as NOW
from wattloom.plans.index import named_queries
from wattloom.sources import catalog
from wattloom.sources.snapshot import snapshot_path
from wattloom.sources.warehouse import Warehouse

NAN, INF = math.nan, math.inf
_EPOCH = datetime.fromtimestamp(0, UTC)

SNAPSHOT_TABLES = (
    *catalog.SHARED_TABLES,
    catalog.MESSAGES,
    catalog.FORECAST_BATCH,
    catalog.REQUESTS,
)

# Columns added after the snapshot schemas were frozen.
_NEWER_COLUMNS = {catalog.SILVER.name: ["message_id"], catalog.SCORES.name: ["mse"]}


def time_at(hours: float = 0, minutes: float = 0) -> datetime:
    return NOW + timedelta(hours=hours, minutes=minutes)


@cache
def _arrow_schema(ddl: str) -> pa.Schema:
    ddl = re.sub("[:`]", "", ddl).replace("timestamp", "timestamptz")
    while "<" in ddl:
        ddl = re.sub(
            r"array<([^<>]*)>", r"\1[]", re.sub(r"struct<([^<>]*)>", r"struct(\1)", ddl)
        )
    return (
        duckdb.sql(f"SELECT row.* FROM (SELECT NULL::struct({ddl}) AS row)")
        .to_arrow_table()
        .schema
    )


def create_arrow_table(spec, rows) -> pa.Table:
    """Build an Arrow table from dicts or from tuples in column order. Omitted columns are null."""
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(spec.columns, row)) for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, _arrow_schema(spec.schema))


def create_df(spark, spec, rows) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(spec, rows))


def write_parquet(path, spec, rows) -> None:
    pq.write_table(
        create_arrow_table(spec, rows).drop_columns(_NEWER_COLUMNS.get(spec.name, [])),
        path,
    )


def create_snapshot_warehouse(
    spark, root, data_dir: str, specs=catalog.SHARED_TABLES
) -> Warehouse:
    return Warehouse(
        spark, root, {spec.name: snapshot_path(data_dir, spec) for spec in specs}
    )


def list_files(directory) -> set[Path]:
    return {path for path in Path(directory).rglob("*") if path.is_file()}


@contextmanager
def started_ahead(request, run):
    """Submit ``run(name)`` for each ``name`` parameter of the selected tests that use the requesting fixture.

    Yields the futures keyed by name. Small jobs leave most cores idle, so several run concurrently.
    """
    dependent_tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    try:
        yield {
            name: pool.submit(run, name)
            for name in dict.fromkeys(
                item.callspec.params["name"] for item in dependent_tests
            )
        }
    finally:
        pool.shutdown(cancel_futures=True)


@contextmanager
def recorded_writes():
    """Yield a list that captures every DataFrame written within the context."""
    written_dfs = []
    original_init = DataFrameWriter.__init__

    def record_write(writer: DataFrameWriter, df: DataFrame) -> None:
        written_dfs.append(df)
        original_init(writer, df)

    with patch.object(DataFrameWriter, "__init__", record_write):
        yield written_dfs


@cache
def _get_duckdb_connection(data_dir: str):
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for table_path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(table_path)).create_view(table_path.stem)
    return connection


def statement_for(name: str) -> str | None:
    """Return the reference DuckDB SQL for a named query, or None if it has none."""
    sql_module_name = f"{named_queries()[name].__module__}_sql"
    return (
        getattr(import_module(sql_module_name), name.upper(), None)
        if find_spec(sql_module_name)
        else None
    )


def run_sql(data_dir: str, statement: str) -> list[dict]:
    return _arrow_to_rows(
        _get_duckdb_connection(str(data_dir)).sql(statement).to_arrow_table()
    )


def collect_rows(result: DataFrame | list[dict]) -> list[dict]:
    return _arrow_to_rows(result.toArrow()) if isinstance(result, DataFrame) else result


def _arrow_to_rows(table: pa.Table) -> list[dict]:
    def column_to_list(column: pa.ChunkedArray) -> list:
        if not pa.types.is_timestamp(column.type):
            return column.to_pylist()
        # Convert timestamps manually because Arrow repeats the time zone lookup for every value.
        epoch_micros = (
            column.cast(pa.timestamp("us", "UTC")).cast(pa.int64()).to_pylist()
        )
        return [
            None if micros is None else _EPOCH + timedelta(microseconds=micros)
            for micros in epoch_micros
        ]

    return [
        dict(zip(table.column_names, row))
        for row in zip(*map(column_to_list, table.columns))
    ]


def physical_plan(result: DataFrame) -> str:
    with redirect_stdout(StringIO()) as stdout:
        result.explain("formatted")
    return stdout.getvalue()


def collect_sorted_tuples(result, *columns: str) -> list[tuple]:
    """Return the given columns of every row as a sorted list of tuples."""
    return sorted(
        (tuple(row[name] for name in columns) for row in collect_rows(result)),
        key=_sort_key,
    )


def group_rows(rows, key: str = "meter_id") -> dict[object, list[dict]]:
    groups = defaultdict(list)
    for row in collect_rows(rows):
        groups[row[key]].append(row)
    return groups


def _sort_key(value):
    if isinstance(value, dict):
        value = sorted(value.items())
    if isinstance(value, (list, tuple)):
        return 1, [_sort_key(element) for element in value]
    if isinstance(value, float):
        return (2, 0) if math.isnan(value) else (1, float(f"{value:.7g}"))
    if isinstance(value, datetime):
        return 1, value - NOW
    return (0, 0) if value is None else (1, value)


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, dict) and isinstance(expected, dict):
        return actual.keys() == expected.keys() and all(
            _is_close(actual[k], expected[k], tolerance) for k in actual
        )
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, (float, int)):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected


def assert_same_rows(actual, expected, tolerance: float = 1e-8) -> None:
    """Assert that the rows match in any order, including duplicates, comparing floats within ``tolerance``."""
    actual, expected = collect_rows(actual), collect_rows(expected)
    inexact_columns = {
        name
        for row in actual + expected
        for name, value in row.items()
        if isinstance(value, (float, list))
    }
    sort_columns = sorted(
        set().union(*actual, *expected),
        key=lambda name: (name in inexact_columns, name),
    )

    def row_sort_key(row: dict):
        return [_sort_key(row[name]) for name in sort_columns]

    for a, b in zip(
        sorted(actual, key=row_sort_key), sorted(expected, key=row_sort_key)
    ):
        assert a == b or _is_close(
            a, b, tolerance
        ), f"{len(actual)}/{len(expected)} rows:\n found {a}\nwanted {b}"
    assert len(actual) == len(expected)
