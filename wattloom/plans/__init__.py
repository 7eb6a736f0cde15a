"""Named queries: each takes a SparkSession and a snapshot directory, and returns a DataFrame.

Queries that write use a scratch copy, so the snapshot is never modified. The matching ``*_sql``
modules provide independent DuckDB SQL reference implementations for the tests to compare against.

Default run times match the sample snapshot; override them for other datasets.
"""

from datetime import UTC, datetime

# End timestamps of the sample snapshot's gold table, silver table and message backlog.
GOLD_END = datetime(2025, 2, 16, tzinfo=UTC)
SILVER_END = datetime(2025, 2, 18, tzinfo=UTC)
BACKLOG_END = datetime(2025, 2, 21, tzinfo=UTC)
