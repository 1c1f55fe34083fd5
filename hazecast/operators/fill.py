"""Gap filling along each series.

Row-limited fills count rows, not hours. Unlimited backward fills use
``lead(x) IGNORE NULLS``, which runs in one pass; a frame reaching to the end of the
partition would be re-evaluated per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def series_window(keys: Sequence[str], order: str = "timestamp") -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(order)


def ffill_limited(col: str, w: WindowSpec, limit: int = 3) -> Column:
    """Own value, else the nearest earlier non-null within ``limit`` rows."""
    return F.coalesce(F.col(col), F.last(col, ignorenulls=True).over(w.rowsBetween(-limit, -1)))


def fill_limited_both(col: str, w: WindowSpec, limit: int = 3) -> Column:
    """Forward then backward fill, each up to ``limit`` rows; earlier values win.

    A run of up to ``2 * limit`` nulls closes.
    """
    return F.coalesce(
        F.col(col),
        F.last(col, ignorenulls=True).over(w.rowsBetween(-limit, -1)),
        F.first(col, ignorenulls=True).over(w.rowsBetween(1, limit)),
    )


def next_non_null(col: str, w: WindowSpec) -> Column:
    """The first non-null value on a later row of the same series."""
    return F.expr(f"lead(`{col}`, 1) IGNORE NULLS").over(w)


def fill_unlimited(col: str, w: WindowSpec) -> Column:
    """Own value, else the nearest earlier non-null, else the nearest later non-null."""
    return F.coalesce(
        F.col(col),
        F.last(col, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1)),
        next_non_null(col, w),
    )


def fill_by_time(
    df: DataFrame, cols: Sequence[str], keys: Sequence[str] = ("station_id",), ts: str = "timestamp"
) -> DataFrame:
    """Fill nulls from the latest strictly earlier instant of the series, else the earliest later one.

    Several rows may share an instant; the donor value at an instant is the largest of
    its rows. Frames are ranges over the instant, so rows at the same instant never
    feed each other. Both directions run as running frames (one ascending, one
    descending sort inside the same partitioning), so the cost stays n log n per series and
    one shuffle serves all windows.
    """
    keys = list(keys)
    micros = F.unix_micros(F.col(ts))
    same_instant = Window.partitionBy(*keys, ts)
    before = Window.partitionBy(*keys).orderBy(micros).rangeBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy(*keys).orderBy(-micros).rangeBetween(Window.unboundedPreceding, -1)
    donors = {c: f"__donor_{c}" for c in cols}
    out = df.repartition(*keys).withColumns({d: F.max(c).over(same_instant) for c, d in donors.items()})
    out = out.withColumns(
        {
            c: F.coalesce(
                F.col(c),
                F.last(d, ignorenulls=True).over(before),
                F.last(d, ignorenulls=True).over(after),
            )
            for c, d in donors.items()
        }
    )
    return out.drop(*donors.values())
