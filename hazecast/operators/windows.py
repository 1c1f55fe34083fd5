"""Row-window features of a PM2.5 series: rolling statistics, back-filled lags and the forward label.

"24h" and "1h" count rows of the series: an hour without any reading has no row and
the windows stretch across it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from hazecast.operators.fill import next_non_null, series_window

LAGS = (1, 6, 24)


def rolling_mean(col: str, w: WindowSpec, rows: int = 24) -> Column:
    """Mean of the non-null values on this row and the ``rows - 1`` before it."""
    return F.avg(col).over(w.rowsBetween(-(rows - 1), 0))


def rolling_var(col: str, w: WindowSpec, rows: int = 24) -> Column:
    """Sample variance on the same frame; 0 with fewer than two values."""
    return F.coalesce(F.var_samp(col).over(w.rowsBetween(-(rows - 1), 0)), F.lit(0.0))


def add_pm25_windows(
    df: DataFrame,
    keys: Sequence[str] = ("station_id",),
    col: str = "pm25",
    lags: Sequence[int] = LAGS,
    horizon: int = 24,
    window_rows: int = 24,
    with_label: bool = True,
) -> DataFrame:
    """Rolling mean and variance, lags and (optionally) the next-``horizon`` label of ``col``.

    Lag k is the value k rows back; a null lag then takes the nearest later non-null
    lag, so the first k rows carry row 0's value. The label shifts ``horizon`` rows
    ahead and then takes a trailing ``window_rows`` mean, as the training data defines it.
    All three passes share one window ordering, so they need one sort.
    """
    w = series_window(keys)
    raw = {f"__lag_{k}": F.lag(col, k).over(w) for k in lags}
    first = {
        f"{col}_rolling_24h_mean": rolling_mean(col, w, window_rows),
        f"{col}_rolling_24h_var": rolling_var(col, w, window_rows),
        **raw,
    }
    if with_label:
        first["__ahead"] = F.lead(col, horizon).over(w)
    out = df.withColumns(first)
    second = {f"{col}_lag_{k}h": F.coalesce(F.col(f"__lag_{k}"), next_non_null(f"__lag_{k}", w)) for k in lags}
    if with_label:
        second["target_24h_mean"] = F.avg("__ahead").over(w.rowsBetween(-(window_rows - 1), 0))
    out = out.withColumns(second)
    return out.drop(*raw.keys(), *(["__ahead"] if with_label else []))
