"""Row-window features against a plain-Python reading of their definitions, on random gappy series."""

import datetime as dt
import math
import random
import statistics

from hazecast.operators.features import pm25_features
from hazecast.schemas import LABEL

SCHEMA = "station_id long, timestamp timestamp, pm25 double, temperature double, relativehumidity double"


def random_series(seed=7, stations=40):
    """Made-up wide rows: random lengths, random runs of missing PM2.5 and temperature."""
    rng = random.Random(seed)
    rows = []
    for st in range(stations):
        n = rng.randint(1, 90)
        t = dt.datetime(2025, 1, 1)
        p_missing = rng.choice([0.0, 0.2, 0.5, 0.9])
        for i in range(n):
            t += dt.timedelta(hours=rng.choice([1, 1, 1, 2, 5]))
            pm = None if rng.random() < p_missing else round(rng.uniform(-2, 80), 1)
            te = None if rng.random() < p_missing else round(rng.uniform(-5, 30), 1)
            rows.append((st, t, pm, te, 50.0))
    return rows


def nearest(values, i, step, limit):
    for d in range(1, limit + 1):
        j = i + step * d
        if 0 <= j < len(values) and values[j] is not None:
            return values[j]
    return None


def expected_station(series):
    pm_raw = [r[2] for r in series]
    te_raw = [r[3] for r in series]
    n = len(series)
    pm = [v if v is not None else (nearest(pm_raw, i, -1, 3) if nearest(pm_raw, i, -1, 3) is not None else nearest(pm_raw, i, 1, 3))
          for i, v in enumerate(pm_raw)]
    te = [v if v is not None else nearest(te_raw, i, -1, 3) for i, v in enumerate(te_raw)]
    out = []
    for i in range(n):
        frame = [v for v in pm[max(0, i - 23): i + 1] if v is not None]
        mean = sum(frame) / len(frame) if frame else None
        var = statistics.variance(frame) if len(frame) >= 2 else 0.0
        lags = []
        for k in (1, 6, 24):
            raw = [pm[j - k] if j - k >= 0 else None for j in range(n)]
            v = raw[i]
            if v is None:
                v = next((raw[j] for j in range(i + 1, n) if raw[j] is not None), None)
            lags.append(v)
        lo, hi = max(24, i + 1), min(i + 24, n - 1)
        ahead = [pm[j] for j in range(lo, hi + 1) if pm[j] is not None] if lo <= hi else []
        label = sum(ahead) / len(ahead) if ahead else None
        out.append((series[i][1], pm[i], te[i], mean, var, *lags, label))
    return out


def close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def test_windows_match_definitions(spark):
    rows = random_series()
    got = pm25_features(spark.createDataFrame(rows, SCHEMA)).collect()
    by_station = {}
    for r in got:
        by_station.setdefault(r["station_id"], []).append(r)
    for st in {r[0] for r in rows}:
        series = sorted((r for r in rows if r[0] == st), key=lambda r: r[1])
        want = expected_station(series)
        have = sorted(by_station[st], key=lambda r: r["timestamp"])
        assert len(have) == len(want)
        for h, w in zip(have, want):
            vals = (h["timestamp"], h["pm25"], h["temperature"], h["pm25_rolling_24h_mean"], h["pm25_rolling_24h_var"],
                    h["pm25_lag_1h"], h["pm25_lag_6h"], h["pm25_lag_24h"], h[LABEL])
            assert vals[0] == w[0]
            assert all(close(a, b) for a, b in zip(vals[1:], w[1:])), (st, vals, w)
