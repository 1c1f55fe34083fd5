"""Long readings to one wide row per station and instant."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.functions.time import floor_hour
from hazecast.schemas import CORE_PARAMETERS

HOUR_KEY = "__hour"
TASK_ROWS = 500_000
"""Readings that one task of the pivot holds in memory, some 200 bytes each."""


def tasks_for(rows: int, cores: int) -> int | None:
    """Over how many tasks to spread ``rows`` readings; None if a share per core is small enough."""
    needed = -(-rows // TASK_ROWS)
    return needed if needed > cores else None


def hourly_wide(
    readings: DataFrame,
    keys: Sequence[str] = ("station_id",),
    parameters: Sequence[str] = tuple(CORE_PARAMETERS),
    dedup_by: str | None = "reading_id",
    by_hour: bool = False,
    tasks: int | None = None,
) -> DataFrame:
    """Mean value per parameter for each ``(keys, ts)``; instants without any value have no row.

    No resampling: off-hour instants keep their own rows. Every listed parameter becomes
    a column, null where it has no value, so a declared parameter without data is a
    null column rather than a missing one.

    With ``dedup_by`` the input may still hold repeated deliveries: rows are first
    clustered on ``(keys, ts)`` (which spreads a busy station over its hours), repeated
    readings collapse inside that partitioning and the pivot runs there too, so the
    only exchange is this one.

    With ``by_hour`` rows are clustered on station and hour instead and keep the hour as column
    ``__hour``, so that hourly data can be joined without moving them again.

    ``tasks`` says over how many tasks the readings are spread; see :func:`tasks_for`. Without it Spark
    decides, and gives each core a share that grows with the input.
    """
    keys = list(keys)
    cluster = ["station_id", HOUR_KEY] if by_hour else [*keys, "ts"]
    if by_hour:
        readings, keys = readings.withColumn(HOUR_KEY, floor_hour("ts")), [*keys, HOUR_KEY]
    r = readings.filter(F.col("parameter").isin(list(parameters)) & F.col("value").isNotNull())
    if dedup_by is not None:
        r = (
            r.repartition(*([tasks] if tasks else []), *cluster)
            .groupBy(*keys, "ts", "parameter", dedup_by)
            .agg(F.max("value").alias("value"))
        )
    aggs = [F.avg(F.when(F.col("parameter") == p, F.col("value"))).alias(p) for p in parameters]
    return r.groupBy(*keys, F.col("ts").alias("timestamp")).agg(*aggs)
