"""Keep the feature table current from readings that arrive as a stream.

Row windows (lags, rolling frames, the forward label) cannot run on a streaming
DataFrame, and a late reading changes rows around it. So the job keeps the accepted raw
readings as its state, in a Parquet table partitioned by the date of the reading, and in
``foreachBatch``:

1. types the batch and splits it: readings that arrived less than ``max_delay`` after
   their period ended are accepted, older ones are set aside (one folder per batch);
2. appends the accepted readings to the state; a replayed batch appends copies, which
   collapse because readings are deduplicated by id before the pivot;
3. per touched station, takes ``lo``, the earliest instant the batch changes. A feature
   row depends on at most ``RADIUS`` rows on each side (24-row windows plus the 3-row
   fill), so only rows from the ``RADIUS``-th instant before ``lo`` onward can change,
   and they need input from the ``2 * RADIUS``-th instant before ``lo`` onward. Those
   instants are found in a time range around ``lo`` that widens only for stations
   whose range holds too few instants and does not yet reach their first instant;
4. recomputes the features of that tail and replaces the station's rows from the
   ``RADIUS``-th instant on, in the stream's result table and in the feature table
   (where keys the recomputation no longer has fall back to the base rows).

Because a reading is only accepted up to ``max_delay`` late, ``lo`` lies at most that far
back, and each batch recomputes a bounded tail per station instead of its whole history.
Progress lives in the checkpoint folder, so after a stop the query resumes with the next
unprocessed input. The result does not depend on how the input is cut into batches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hazecast.operators.features import station_features
from hazecast.operators.pivot import hourly_wide, tasks_for
from hazecast.operators.readings import accepted_within, typed_readings
from hazecast.schemas import CORE_PARAMETERS, FEATURE_COLUMNS, MEASUREMENTS
from hazecast.sources import store

MAX_DELAY = dt.timedelta(days=14)
RADIUS = 27
FIRST_MARGIN = dt.timedelta(days=4)
DAY = "ts_date"


def _replace_batch(df: DataFrame, root: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{root}/batch_id={batch_id}")


def _state(spark: SparkSession, state_dir: str) -> DataFrame:
    schema = T.StructType([*typed_readings(spark.createDataFrame([], MEASUREMENTS)).schema.fields,
                           T.StructField(DAY, T.DateType(), True)])
    return spark.read.schema(schema).parquet(state_dir)


def _wide_instants(readings: DataFrame) -> DataFrame:
    """Instants that form wide rows: a core parameter with a value."""
    return readings.filter(F.col("parameter").isin(CORE_PARAMETERS) & F.col("value").isNotNull())


def tail_starts(spark: SparkSession, state: DataFrame, spans: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Per station: ``need_from`` (instant ``2 * radius`` before ``lo``) and ``keep_from`` (``radius`` before).

    Null means the series start. ``spans`` holds ``station_id, lo, first_ts``. The time
    range searched before ``lo`` starts at a few days and quadruples only for stations
    that still lack instants; state partitions outside the range are pruned.
    """
    deep = 2 * radius
    found = None
    pending = spans
    margin = FIRST_MARGIN
    while not pending.isEmpty():
        lowest = pending.agg(F.to_date(F.min("lo") - F.lit(margin))).first()[0]
        window = (
            _wide_instants(state.filter(F.col(DAY) >= F.lit(lowest)))
            .select("station_id", "ts")
            .join(pending.select("station_id", "lo"), "station_id")
            .filter((F.col("ts") < F.col("lo")) & (F.col("ts") >= F.col("lo") - F.lit(margin)))
            .distinct()
        )
        back = Window.partitionBy("station_id").orderBy(F.col("ts").desc())
        ranked = window.withColumn("rk", F.row_number().over(back)).filter(F.col("rk") <= deep)
        counted = ranked.groupBy("station_id").agg(
            F.count("*").alias("n"),
            F.min(F.when(F.col("rk") == deep, F.col("ts"))).alias("need_from"),
            F.min(F.when(F.col("rk") == radius, F.col("ts"))).alias("keep_from"),
        )
        judged = pending.join(counted, "station_id", "left").withColumn(
            "done",
            (F.coalesce(F.col("n"), F.lit(0)) >= deep) | (F.col("lo") - F.lit(margin) <= F.col("first_ts")),
        ).checkpoint(eager=True)
        done = judged.filter("done").select("station_id", "need_from", "keep_from")
        found = done if found is None else found.unionByName(done)
        pending = judged.filter("NOT done").select("station_id", "lo", "first_ts")
        margin = margin * 4
    return found.checkpoint(eager=True)


def _replace_tails(
    spark: SparkSession, path: str, new_rows: DataFrame, starts: DataFrame, base: DataFrame | None, since: dt.date
) -> None:
    """Replace each station's rows from ``keep_from`` on with ``new_rows`` (plus base rows of keys they lack).

    No row before ``since`` changes, so earlier dates are neither read nor written.
    """
    tails = starts.select("station_id", F.col("keep_from").alias("__from"))
    in_tail = F.col("__from").isNull() | (F.col("timestamp") >= F.col("__from"))
    incoming = new_rows
    if base is not None:
        base = base.filter(F.col("timestamp") >= F.lit(since))
        restored = (
            base.join(tails, "station_id").filter(in_tail).drop("__from")
            .join(new_rows.select("station_id", "timestamp").distinct(), ["station_id", "timestamp"], "left_anti")
        )
        incoming = restored.select(*FEATURE_COLUMNS).unionByName(new_rows.select(*FEATURE_COLUMNS))
    old = store.feature_rows(spark, path, since)
    if old is None:
        store.write_dated(incoming, path)
        return
    # Whole dates are rewritten, and only those where a touched station had rows in its tail or gets some.
    replaced = old.join(tails, "station_id").filter(in_tail).select(F.to_date("timestamp").alias("date"))
    dates = replaced.union(incoming.select(F.to_date("timestamp"))).distinct().checkpoint(eager=True)
    dated = old.withColumn("date", F.to_date("timestamp")).join(dates, "date", "left_semi").drop("date")
    kept = dated.join(tails, "station_id", "left_anti").unionByName(
        dated.join(tails, "station_id").filter(~in_tail).drop("__from")
    )
    rows = kept.select(*FEATURE_COLUMNS).unionByName(incoming.select(*FEATURE_COLUMNS))
    store.overwrite_dates(spark, path, rows, dates)


def refresh_batch(
    spark: SparkSession,
    batch: DataFrame,
    batch_id: int,
    weather_hours: DataFrame,
    base_table: DataFrame,
    state_dir: str,
    late_dir: str,
    bounds_path: str,
    result_path: str,
    table_path: str,
    max_delay: dt.timedelta = MAX_DELAY,
) -> None:
    """Process one micro-batch of landed readings (safe to run again for the same ``batch_id``)."""
    typed = typed_readings(batch).withColumn("__ok", accepted_within(max_delay))
    _replace_batch(typed.filter("NOT __ok").drop("__ok"), late_dir, batch_id)
    accepted = typed.filter("__ok").drop("__ok").withColumn(DAY, F.to_date("ts")).checkpoint(eager=True)
    accepted.write.mode("append").partitionBy(DAY).parquet(state_dir)
    spans = _wide_instants(accepted).groupBy("station_id").agg(F.min("ts").alias("lo"))
    if spans.isEmpty():
        return
    old_bounds = store.try_read(spark, bounds_path)
    firsts = spans.select("station_id", F.col("lo").alias("first_ts"))
    if old_bounds is not None:
        firsts = firsts.unionByName(old_bounds)
    bounds = firsts.groupBy("station_id").agg(F.min("first_ts").alias("first_ts")).checkpoint(eager=True)
    bounds.write.mode("overwrite").parquet(bounds_path)
    spans = spans.join(bounds, "station_id").checkpoint(eager=True)

    state = _state(spark, state_dir)
    starts = tail_starts(spark, state, spans)
    # A station whose tail is its whole series has nothing before its first instant.
    limits = starts.join(spans, "station_id").agg(*(F.to_date(F.min(F.coalesce(c, "first_ts"))) for c in ("need_from", "keep_from")))
    needed, kept = limits.first()
    state = state.filter(F.col(DAY) >= F.lit(needed))
    weather_hours = weather_hours.filter(F.col("time") >= F.lit(needed))
    tail_input = state.join(starts.select("station_id", "need_from"), "station_id").filter(
        F.col("need_from").isNull() | (F.col("ts") >= F.col("need_from"))
    ).drop("need_from", DAY)
    tasks = tasks_for(accepted.count(), spark.sparkContext.defaultParallelism)
    feats = station_features(hourly_wide(tail_input, by_hour=True, tasks=tasks), weather_hours).select(*FEATURE_COLUMNS)
    keep = feats.join(starts.select("station_id", "keep_from"), "station_id").filter(
        F.col("keep_from").isNull() | (F.col("timestamp") >= F.col("keep_from"))
    ).drop("keep_from").checkpoint(eager=True)
    _replace_tails(spark, result_path, keep, starts, None, kept)
    _replace_tails(spark, table_path, keep, starts, base_table, kept)


def run_stream_refresh(
    spark: SparkSession,
    landing_dir: str,
    weather_hours: DataFrame,
    base_table: DataFrame,
    root: str,
    max_files_per_trigger: int = 1,
    max_delay: dt.timedelta = MAX_DELAY,
) -> DataFrame:
    """Consume everything landed so far (``availableNow``) and return the stream's feature rows.

    ``root`` holds the checkpoint, the accepted-reading state, the set-aside late
    readings, the result table and the feature table; rerunning with the same ``root``
    resumes where the last run stopped. The feature table starts as ``base_table``.
    """
    paths = {
        "checkpoint": f"{root}/checkpoint",
        "state": f"{root}/accepted_readings",
        "late": f"{root}/late_readings",
        "bounds": f"{root}/station_first_instant",
        "result": f"{root}/stream_features",
        "table": f"{root}/feature_table",
    }
    store.ensure_table(spark, paths["table"], base_table)
    source = (
        spark.readStream.schema(MEASUREMENTS)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing_dir)
    )

    def each(batch: DataFrame, batch_id: int) -> None:
        refresh_batch(
            batch.sparkSession, batch, batch_id, weather_hours, base_table, paths["state"], paths["late"],
            paths["bounds"], paths["result"], paths["table"], max_delay,
        )

    query = (
        source.writeStream.foreachBatch(each)
        .option("checkpointLocation", paths["checkpoint"])
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    result = store.feature_rows(spark, paths["result"])
    if result is None:
        empty = spark.createDataFrame([], MEASUREMENTS)
        return station_features(hourly_wide(typed_readings(empty)), weather_hours).select(*FEATURE_COLUMNS)
    return result.select(*FEATURE_COLUMNS)
