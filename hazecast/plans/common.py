"""Shared inputs of the jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from hazecast.operators.pivot import hourly_wide, tasks_for
from hazecast.operators.readings import normalize_readings, typed_readings
from hazecast.session import ensure_utc
from hazecast.sources.tables import read_table

# The instant the scheduled runs treat as "now" for the landed tables.
REFERENCE_INSTANT = dt.datetime(2026, 1, 1, 0, 0, 0)
LIVE_DAYS = 14
BACKFILL_SLICES = 36
BACKFILL_SLICE_DAYS = 20


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, base_dir, name)


def readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per reading with a valid period end."""
    return normalize_readings(table(spark, base_dir, "measurements"))


def wide(spark: SparkSession, base_dir: str, by_hour: bool = False) -> DataFrame:
    """Hourly wide rows of every station, from typed rows (repeats collapse inside the pivot)."""
    landed = table(spark, base_dir, "measurements")
    tasks = tasks_for(landed.count(), spark.sparkContext.defaultParallelism)
    return hourly_wide(typed_readings(landed), by_hour=by_hour, tasks=tasks)
