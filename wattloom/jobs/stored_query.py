"""Run a stored query and save its result to a table."""

import logging
import re
from dataclasses import dataclass
from datetime import UTC, datetime
from string import Formatter

from pyspark.sql import DataFrame

from wattloom.sources.catalog import SHARED_TABLES
from wattloom.sources.spec import TableSpec
from wattloom.sources.stored_queries import UnknownName, load_query
from wattloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_READS_SINCE_PATTERN = re.compile(r"^-- reads (\w+) since (.+)$", re.MULTILINE)


@dataclass(frozen=True)
class StoredQueryResult:
    rows: DataFrame
    n_rows: int


def run_stored_query(
    warehouse: Warehouse, name: str, parameters: dict, folder: str | None = None
) -> StoredQueryResult:
    """Run the named query and write its result to the table ``results/NAME``.

    The SQL references tables as ``{table}`` (literal braces must be doubled) and parameters as
    ``:parameter``. Spark binds values after parsing, so they are never interpolated into the SQL.
    A ``-- reads TABLE since EXPRESSION`` directive limits a table to rows from that time onward,
    which avoids listing and scanning earlier partitions.
    """
    query = load_query(name, folder)
    table_names = {field for _, field, _, _ in Formatter().parse(query) if field}
    start_times = {
        table: _evaluate_timestamp(warehouse, expr, parameters)
        for table, expr in _READS_SINCE_PATTERN.findall(query)
    }
    specs = [spec for spec in SHARED_TABLES if spec.name in table_names]
    tables = {
        spec.name: warehouse.table(spec).read(start_times.get(spec.name))
        for spec in specs
    }
    if unknown_tables := (table_names | start_times.keys()) - tables.keys():
        raise UnknownName(
            f"the query {name!r} reads unknown tables: {', '.join(sorted(unknown_tables))}"
        )
    query_df = warehouse.spark.sql(query, args=parameters, **tables)
    table = warehouse.table(TableSpec(f"results/{name}", dict(query_df.dtypes)))
    table.overwrite(query_df)
    rows = table.read()
    result = StoredQueryResult(rows, rows.count())
    log.info("stored query %s: %d rows in %s", name, result.n_rows, table.path)
    return result


def _evaluate_timestamp(
    warehouse: Warehouse, expression: str, parameters: dict
) -> datetime:
    [epoch_seconds] = warehouse.spark.sql(
        f"SELECT unix_seconds({expression})", args=parameters
    ).first()
    return datetime.fromtimestamp(epoch_seconds, UTC)
