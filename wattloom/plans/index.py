"""Discover the public query functions and index them by name."""

from collections.abc import Callable
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame

from wattloom.plans import (
    drift,
    flows,
    forecasts,
    gold,
    ingest,
    registry,
    requests,
    scores,
    series,
    serving,
    training,
)

_MODULES = (
    ingest,
    gold,
    series,
    training,
    registry,
    forecasts,
    drift,
    scores,
    serving,
    requests,
    flows,
)


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    return {
        name: query
        for module in _MODULES
        for name, query in getmembers(module, isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
