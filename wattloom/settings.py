"""Business rules shared across jobs."""

from datetime import timedelta
from typing import NamedTuple


class SarimaOrder(NamedTuple):
    """The configurable orders of SARIMA(p, 0, q)x(seasonal_p, 1, 0, 24)."""

    p: int
    q: int
    seasonal_p: int


# Gold is refreshed at five past every hour with a three-hour lookback. A reading stored after
# its hour's last refresh is late.
REFRESH_HOURS = 3
LATE_AFTER = timedelta(hours=REFRESH_HOURS, minutes=5)

# Series preparation: lookback window, and outlier cap in interquartile ranges above the third quartile.
HISTORY_DAYS = 21
OUTLIER_IQR_MULTIPLIER = 3.0

# Training: candidate models in tie-break order, and the percentage of each series in the training split.
SEASON_HOURS = 24
CANDIDATE_ORDERS = (
    SarimaOrder(1, 0, 1),
    SarimaOrder(2, 0, 1),
    SarimaOrder(2, 0, 2),
    SarimaOrder(2, 1, 2),
    SarimaOrder(3, 0, 2),
)
DEFAULT_ORDER = SarimaOrder(2, 0, 2)
LARGEST_ORDER = SarimaOrder(3, 1, 2)
TRAIN_PERCENT = 70

# Hours of history the largest model needs before its first residual. All models skip the same
# hours, which keeps their information criteria comparable.
WARM_UP_HOURS = LARGEST_ORDER.p + SEASON_HOURS * (LARGEST_ORDER.seasonal_p + 1)

# Forecasting: run interval, horizon, and z-score for a two-sided 80% prediction interval.
FORECAST_INTERVAL = timedelta(hours=6)
HORIZON_HOURS = 72
Z_80 = 1.2815515655

# Drift is reported below this p-value.
DRIFT_SIGNIFICANCE_LEVEL = 0.05
