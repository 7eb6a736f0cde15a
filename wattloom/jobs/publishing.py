"""Publish forecast service responses as JSON documents partitioned by day."""

from datetime import date

from pyspark.sql import DataFrame

from wattloom.functions.clock import DAY, midnight
from wattloom.operators import serving
from wattloom.sources.catalog import DAILY_FORECAST_RESPONSES, FORECASTS
from wattloom.sources.merges import overwrite_since
from wattloom.sources.warehouse import Warehouse


def publish_daily_forecasts(
    warehouse: Warehouse, first_day: date | None = None
) -> None:
    """Write one document per meter and day, for all days or from ``first_day`` onward."""
    responses = warehouse.table(DAILY_FORECAST_RESPONSES)
    forecasts = warehouse.table(FORECASTS)
    if first_day is None:
        responses.overwrite(serving.day_answers(forecasts.read()))
    else:
        overwrite_since(
            responses,
            midnight(first_day),
            serving.day_answers(forecasts.read(midnight(first_day))),
        )


def read_daily_forecasts(warehouse: Warehouse, day: date) -> DataFrame:
    """Read one day's documents, scanning only that partition. Meters without a forecast have no document."""
    if day is None:
        raise ValueError("a day is required")
    return warehouse.table(DAILY_FORECAST_RESPONSES).read(
        midnight(day), midnight(day) + DAY
    )
