"""Damped-trend exponential smoothing of one short weekly series, run inside Spark tasks.

Only numpy and pandas are used here, and the module is shipped to the
executors by value, so tasks do not need the package installed.
"""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd

FORECAST_SCHEMA = ("series_type string, series_key string, horizon int, week_start date, forecast double, "
                   "lower double, upper double, alpha double, beta double, points int")

ALPHAS = (0.2, 0.4, 0.6, 0.8)
BETAS = (0.05, 0.2, 0.4)
DAMPING = 0.9
Z_80 = 1.2816


def _holt(values: np.ndarray, alpha: float, beta: float) -> tuple[float, float, np.ndarray]:
    level, trend = values[0], (values[1] - values[0]) if len(values) > 1 else 0.0
    errors = []
    for y in values[1:]:
        predicted = level + DAMPING * trend
        errors.append(y - predicted)
        new_level = alpha * y + (1 - alpha) * predicted
        trend = beta * (new_level - level) + (1 - beta) * DAMPING * trend
        level = new_level
    return level, trend, np.asarray(errors)


def fit_and_forecast(series: pd.DataFrame, horizon: int) -> pd.DataFrame:
    """Damped-trend smoothing with parameters chosen by one-step-ahead squared error.

    Loads and waits cannot be negative, so forecasts and lower bounds stop at 0.
    """
    series = series.sort_values("week_start")
    values = series["value"].to_numpy(dtype=float)
    best = None
    for alpha, beta in itertools.product(ALPHAS, BETAS):
        level, trend, errors = _holt(values, alpha, beta)
        sse = float(np.sum(errors ** 2)) if len(errors) else 0.0
        if best is None or sse < best[0]:
            best = (sse, alpha, beta, level, trend, errors)
    _, alpha, beta, level, trend, errors = best
    sigma = float(np.std(errors)) if len(errors) > 1 else 0.0
    last = pd.Timestamp(series["week_start"].iloc[-1])
    rows = []
    for h in range(1, horizon + 1):
        damp = sum(DAMPING ** i for i in range(1, h + 1))
        point = max(level + damp * trend, 0.0)
        spread = Z_80 * sigma * np.sqrt(h)
        rows.append((series["series_type"].iloc[0], series["series_key"].iloc[0], h,
                     (last + pd.Timedelta(days=7 * h)).date(), point, max(point - spread, 0.0), point + spread, alpha, beta,
                     len(values)))
    return pd.DataFrame(rows, columns=["series_type", "series_key", "horizon", "week_start", "forecast", "lower",
                                       "upper", "alpha", "beta", "points"])


def forecaster(horizon: int):
    """An ``applyInPandas`` function forecasting one series ``horizon`` weeks ahead."""

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        return fit_and_forecast(pdf, horizon)

    return run


def ship_to_executors() -> None:
    """Pickle this module's functions by value for Python tasks."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
