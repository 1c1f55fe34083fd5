"""Run a reference SQL file in DuckDB over the same Parquet tables and compare with a Spark result."""

from __future__ import annotations

import datetime as dt
import math
import os
from importlib import resources

import duckdb
import pandas as pd

PROJECT_TABLES = [
    "stations", "sensors", "measurements", "sensor_fetches", "weather_fetches",
    "weather_hours", "feature_history", "model_runs", "sensor_answers", "weather_answers",
]


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def reference_sql(name: str) -> str:
    return resources.files("hazecast.plans").joinpath("sql", f"{name}.sql").read_text()


def run_sql(sql: str, base_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in PROJECT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        if pd.isna(v):
            return None
        v = v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
        return v.to_pydatetime()
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return v.item()
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, round(x, 5) if isinstance(x, float) else x) for x in row)


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=_key)


def same_value(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def compare(spark_df, expected: pd.DataFrame) -> list[str]:
    """Differences between a Spark DataFrame and an expected pandas frame (order ignored)."""
    cols = spark_df.columns
    problems = []
    missing = [c for c in cols if c not in expected.columns]
    if missing or len(cols) != len(expected.columns):
        return [f"columns differ: spark={cols} expected={list(expected.columns)}"]
    rows = spark_df.collect()
    got = sorted([tuple(_norm(v) for v in r) for r in rows], key=_key)
    exp = rows_of(expected, cols)
    if len(got) != len(exp):
        problems.append(f"row count spark={len(got)} expected={len(exp)}")
    for g, e in zip(got, exp):
        if not all(same_value(x, y) for x, y in zip(g, e)):
            problems.append(f"row differs: spark={g} expected={e}")
            if len(problems) > 5:
                break
    return problems
