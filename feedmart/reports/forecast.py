"""Monthly creation cost forecast, backtested on the last twelve months."""

import datetime
import logging
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.functions.arithmetic import sum_or_zero
from feedmart.functions.dates import month_index
from feedmart.model.star import drop_null_ids, expected_title_cost
from feedmart.schemas import DATE, DOUBLE, LONG, schema_of
from feedmart.scratch import create_local_df

log = logging.getLogger(__name__)

HOLDOUT_MONTHS = 12
MIN_TRAINING_MONTHS = 24

# Hyperparameter grid: weight half-life in months, and trend scaling factor. Backtesting selects the best pair.
HALF_LIVES = (32, 16, 8, 4, 2)
TREND_SHARES = (1.0, 0.5, 0.0)

# Slopes are computed for every pair of months at most this many months apart.
_MAX_LAG = 24

FORECAST = schema_of(
    month_start=DATE, actual_cost_eur=LONG, baseline_eur=DOUBLE, forecast_eur=DOUBLE
)


@dataclass(frozen=True)
class Backtest:
    """The holdout months, with the mean absolute errors of the forecast and the training-mean baseline."""

    months: DataFrame
    forecast_error: float | None = None
    baseline_error: float | None = None


def backtest_cost_forecast(staged: DataFrame) -> Backtest:
    """Forecast the last twelve months from the earlier ones. The result is empty if the history is too short.

    Spark aggregates cost by calendar month, and the trend is fitted to those totals on the driver.
    """
    dated = drop_null_ids(staged).filter(F.col("published_date").isNotNull())
    costs = dict(
        dated.groupBy(month_index("published_date"))
        .agg(sum_or_zero(expected_title_cost()))
        .collect()
    )
    months = range(min(costs, default=0), max(costs, default=0) + 1)
    if len(months) < MIN_TRAINING_MONTHS + HOLDOUT_MONTHS:
        return Backtest(create_local_df(staged.sparkSession, [], FORECAST))

    series = [costs.get(month, 0) for month in months]
    training = series[:-HOLDOUT_MONTHS]
    actual = series[-HOLDOUT_MONTHS:]
    baseline = sum(training) / len(training)
    forecast = forecast_months(training, HOLDOUT_MONTHS)
    rows = [
        (datetime.date(month // 12, month % 12 + 1, 1), cost, baseline, predicted)
        for month, cost, predicted in zip(
            months[-HOLDOUT_MONTHS:], actual, forecast, strict=True
        )
    ]
    errors = [
        float(np.abs(np.subtract(actual, predicted)).mean())
        for predicted in (forecast, baseline)
    ]
    log.info(
        "mean absolute error: %.2f euros for the forecast, %.2f for the baseline",
        *errors
    )
    return Backtest(create_local_df(staged.sparkSession, rows, FORECAST), *errors)


def forecast_months(history: Sequence[int], steps: int) -> list[float]:
    """Forecast ``steps`` months with a robust linear trend. Requires more than ``steps + 1`` months of history.

    Weights decay exponentially with age. The half-life is tuned by backtesting on the last ``steps``
    months: a stable series favours a long half-life, and a level shift or plateau favours a short one.
    """
    values = np.array(history, dtype=float)

    def backtest_error(params: tuple[int, float]) -> float:
        errors = (
            _extrapolate_trend(values[:-n], n, *params) - values[-n:]
            for n in range(1, steps + 1)
        )
        return sum(np.abs(error).mean() for error in errors)

    return _extrapolate_trend(
        values, steps, *min(product(HALF_LIVES, TREND_SHARES), key=backtest_error)
    ).tolist()


def _extrapolate_trend(
    values: np.ndarray, steps: int, half_life: int, trend_share: float
) -> np.ndarray:
    """Extrapolate a weighted Theil-Sen fit, which is robust to outliers such as one very long title."""
    ages = np.arange(len(values))[::-1]
    weights = 0.5 ** (ages / half_life)
    lags = range(1, _MAX_LAG + 1)
    slopes = np.concatenate([(values[lag:] - values[:-lag]) / lag for lag in lags])
    slope = trend_share * _weighted_median(
        slopes, np.concatenate([weights[lag:] * weights[:-lag] for lag in lags])
    )
    return np.maximum(
        _weighted_median(values + slope * ages, weights)
        + slope * np.arange(1, steps + 1),
        0.0,
    )


def _weighted_median(values: np.ndarray, weights: np.ndarray) -> float:
    return np.quantile(values, 0.5, weights=weights, method="inverted_cdf")
