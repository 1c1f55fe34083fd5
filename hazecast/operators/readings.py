"""Typing and cleaning of landed long-format readings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazecast.functions.time import parse_instant, utc_lit

READING_COLUMNS = ["reading_id", "station_id", "sensor_id", "parameter", "ts", "value", "received_at"]


def clean_parameter(c: Column | str) -> Column:
    """Parameter names as one spelling: white space trimmed, lower case."""
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(F.regexp_replace(col, r"^\s+|\s+$", ""))


def typed_readings(measurements: DataFrame) -> DataFrame:
    """Per delivered row: clean parameter, parsed UTC ``ts``, NaN value as null.

    Rows whose period end is not a valid instant are left out. Repeated deliveries are
    still present; see :func:`normalize_readings`.
    """
    return (
        measurements.select(
            "reading_id",
            "station_id",
            "sensor_id",
            clean_parameter("parameter").alias("parameter"),
            parse_instant("period_end").alias("ts"),
            F.nanvl("value", F.lit(None).cast("double")).alias("value"),
            "received_at",
        )
        .filter(F.col("ts").isNotNull())
    )


def normalize_readings(measurements: DataFrame) -> DataFrame:
    """One row per reading: repeated deliveries (same ``reading_id``, all columns equal) count once.

    Corrections carry a new ``reading_id`` and stay separate. The dedup shuffles on
    ``reading_id``, which spreads evenly however busy one station is.
    """
    return typed_readings(measurements).dropDuplicates(["reading_id"]).select(*READING_COLUMNS)


def known_at(readings: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Readings that had landed by ``as_of``."""
    return readings.filter(F.col("received_at") <= utc_lit(as_of))


def in_window(readings: DataFrame, start: dt.datetime, end: dt.datetime, ts: str = "ts") -> DataFrame:
    """Readings with ``start < ts <= end``: a stamp is a period end, so ``start`` belongs to the window before."""
    return readings.filter((F.col(ts) > utc_lit(start)) & (F.col(ts) <= utc_lit(end)))


def accepted_within(max_delay: dt.timedelta) -> Column:
    """True for readings that arrived less than ``max_delay`` after their period ended."""
    return F.col("ts") > F.col("received_at") - F.lit(max_delay)
