"""Partition-level change tracking for incremental jobs."""

import json
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from wattloom.sources.folders import Location
from wattloom.sources.table import Table


@contextmanager
def changed_rows(table: Table, bookmarks: str) -> Iterator[DataFrame]:
    """Yield all rows in partitions that changed since the latest bookmark in the ``bookmarks`` folder.

    The bookmark advances only if the ``with`` block succeeds. Compaction also counts as a change.
    """
    version = table.ensure()
    latest = max(
        (
            name
            for name in Location(table.spark, bookmarks).names()
            if name.endswith(".json")
        ),
        default=None,
    )
    processed = (
        dict(json.loads(Location(table.spark, f"{bookmarks}/{latest}").read_text()))
        if latest
        else {}
    )
    changed = {
        partition: folders
        for partition, folders in version.folders.items()
        if processed.get(partition) != folders
    }
    yield table.scan(changed)
    if changed:
        bookmark = Location(table.spark, f"{bookmarks}/{version.number:012d}.json")
        bookmark.create_text(json.dumps(sorted(version.folders.items())))
