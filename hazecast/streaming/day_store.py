"""Land arriving readings once, typed and stored by the day they measure.

An hourly run needs two weeks of readings. From the raw table it would have to read and parse all of them, since their
period ends are text. Here each reading is parsed once, when it arrives, and stored under its day, so that a run opens only
the days it needs. A reading without a valid period end is kept as it came, in quarantine.

Each batch of the stream writes partitions of its own (``batch_id``) and replaces them when it is replayed. It looks for repeated
deliveries only in the days that its readings belong to. Last it writes a few log rows: what arrived on each day, and
which days of measurements that may change.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.functions.time import parse_instant
from hazecast.operators.readings import READING_COLUMNS, in_window, typed_readings
from hazecast.schemas import MEASUREMENTS
from hazecast.sources.store import try_read

DAY, LANDED, BATCH = "ts_date", "landed_on", "batch_id"
READINGS = (
    "reading_id long, station_id long, sensor_id long, parameter string, ts timestamp, value double, received_at timestamp, "
    f"{DAY} date, {BATCH} long"
)
LOG = f"{LANDED} date, {DAY} date, n_input long, n_stored long, n_rejected long, first_ts timestamp, last_ts timestamp, {BATCH} long"


def _held(spark: SparkSession, path: str, day: str, days: list[dt.date], batch_id: int) -> DataFrame:
    """Ids of the readings that earlier batches stored under ``days``."""
    stored = try_read(spark, path, f"reading_id long, {day} date, {BATCH} long")
    if stored is None:
        return spark.createDataFrame([], "reading_id long")
    return stored.filter(F.col(day).isin(days) & (F.col(BATCH) < batch_id)).select("reading_id")


def _replace(rows: DataFrame, path: str, day: str, batch_id: int) -> None:
    """Store ``rows`` by day as what ``batch_id`` brought, in place of an earlier try."""
    dated = rows.withColumn(BATCH, F.lit(batch_id)).hint("rebalance", day)
    dated.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(day, BATCH).parquet(path)


def land_batch(spark: SparkSession, batch: DataFrame, batch_id: int, root: str) -> None:
    """Store one batch of delivered readings under ``root`` (safe to run again for the same ``batch_id``).

    Deliveries that share a reading_id are copies; the first one counts, in whichever batch it came.
    """
    delivered = F.struct(*MEASUREMENTS.names)
    once = batch.groupBy("reading_id").agg(F.min(delivered).alias("row"), F.count("*").alias("n_input")).select("row.*", "n_input")
    once = once.withColumns({DAY: F.to_date(parse_instant("period_end")), LANDED: F.to_date("received_at")}).checkpoint()
    days, landed = once.agg(F.collect_set(DAY), F.collect_set(LANDED)).first()
    held = _held(spark, f"{root}/readings", DAY, days, batch_id).union(_held(spark, f"{root}/quarantine", LANDED, landed, batch_id))
    judged = once.join(held.withColumn("held", F.lit(True)), "reading_id", "left").withColumn("is_new", F.col("held").isNull()).checkpoint()

    new = judged.filter("is_new")
    readings = typed_readings(new).select(*READING_COLUMNS, F.to_date("ts").alias(DAY))
    _replace(readings, f"{root}/readings", DAY, batch_id)
    _replace(new.filter(F.col(DAY).isNull()).select(*MEASUREMENTS.names, LANDED), f"{root}/quarantine", LANDED, batch_id)
    good, ts = F.col("is_new") & F.col(DAY).isNotNull(), parse_instant("period_end")
    log = judged.groupBy(LANDED, DAY).agg(
        F.sum("n_input").alias("n_input"),
        F.count_if(good).alias("n_stored"),
        F.count_if(F.col("is_new") & F.col(DAY).isNull()).alias("n_rejected"),
        F.min(F.when(good, ts)).alias("first_ts"),
        F.max(F.when(good, ts)).alias("last_ts"),
    )
    log.coalesce(1).write.mode("overwrite").parquet(f"{root}/arrivals/{BATCH}={batch_id}")


def land_stream(spark: SparkSession, landing: str, root: str, max_files_per_trigger: int = 1000) -> None:
    """Store everything that has landed since the last call with the same ``root``."""
    arriving = spark.readStream.schema(MEASUREMENTS).option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing)
    query = (
        arriving.writeStream.foreachBatch(lambda batch, batch_id: land_batch(batch.sparkSession, batch, batch_id, root))
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stored_readings(spark: SparkSession, root: str, start: dt.datetime | None = None, end: dt.datetime | None = None) -> DataFrame:
    """Typed readings, one row each. With ``start`` and ``end`` only those between (``start < ts <= end``), from their days alone."""
    stored = try_read(spark, f"{root}/readings", READINGS)
    if stored is None:
        stored = spark.createDataFrame([], READINGS)
    if start is not None and end is not None:
        stored = in_window(stored.filter(F.col(DAY).between(start.date(), end.date())), start, end)
    return stored.select(*READING_COLUMNS)


def arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Per day of arrival: readings stored, rejected and repeated, the span of their instants, and how many days they measure."""
    log = try_read(spark, f"{root}/arrivals", LOG)
    if log is None:
        log = spark.createDataFrame([], LOG)
    stored, rejected = F.sum("n_stored"), F.sum("n_rejected")
    return log.groupBy(LANDED).agg(
        stored.alias("n_stored"),
        rejected.alias("n_rejected"),
        (F.sum("n_input") - stored - rejected).alias("n_repeated"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.count_distinct(F.when(F.col("n_stored") > 0, F.col(DAY))).alias("n_days"),
    )
