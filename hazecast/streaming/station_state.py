"""Keep features current from a stream whose memory lies in Spark's state store.

For each station the state store holds the readings that a late arrival can still affect: those of the
last ``max_delay`` plus ``disorder``, and the 54 instants before them that their features need. So a batch reads none of
the stored history. It gets its new readings together with the remembered ones around them, computes the features of
that tail and writes them as files of its own.

A batch replaces everything a station had from ``keep_from`` on. That is settled when the features are read
(:func:`current_features`), so a batch never rewrites what earlier ones stored and can be replayed at any time.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from hazecast.operators.features import station_features
from hazecast.operators.pivot import hourly_wide, tasks_for
from hazecast.operators.readings import accepted_within, typed_readings
from hazecast.schemas import CORE_PARAMETERS, FEATURE_COLUMNS, MEASUREMENTS
from hazecast.sources.store import try_read
from hazecast.streaming.refresh import MAX_DELAY, RADIUS

DISORDER = dt.timedelta(days=7)
READING, TAIL, ASIDE = "reading", "tail", "aside"
FOLLOWED = "station_id long, reading_id long, parameter string, value double, at long, kind string"
TOUCHED = "station_id long, reading_id long, parameter string, value double, ts timestamp, kind string"
BATCH = "batch_id"
HELD = ["reading_id", "parameter", "value", "at"]


def _packed(rows: pd.DataFrame) -> bytes:
    table, out = pa.Table.from_pandas(rows[HELD], preserve_index=False), pa.BufferOutputStream()
    with pa.ipc.new_stream(out, table.schema) as stream:
        stream.write_table(table)
    return out.getvalue().to_pybytes()


def _instant_before(at: pd.Series, limit: int, n: int) -> int | None:
    """The ``n``-th different instant before ``limit``, counted backwards; None if there are fewer."""
    earlier = np.unique(at[at < limit])
    return int(earlier[-n]) if len(earlier) >= n else None


def _from(rows: pd.DataFrame, start: int | None) -> pd.DataFrame:
    return rows if start is None else rows[rows["at"] >= start]


def follow_stations(readings: DataFrame, reach: dt.timedelta) -> DataFrame:
    """For each station of a batch: its new readings, remembered ones that their features need, and where its tail starts.

    ``readings`` is a stream of typed readings. Rows of kind ``tail`` have in ``at`` the first instant whose features change,
    null for the whole series. A reading from over ``reach`` before the latest arrival of earlier batches is of kind ``aside``:
    its surroundings are no longer remembered. New readings pass through in pieces, so a batch may bring any number of them.
    """
    back = reach // dt.timedelta(microseconds=1)

    def follow(key: tuple, arrived: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        def out(rows: pd.DataFrame, kind: str) -> pd.DataFrame:
            return rows[HELD].assign(station_id=key[0], kind=kind)[["station_id", *HELD, "kind"]]

        held, latest, oldest = pd.DataFrame(), None, None
        if state.exists:
            packed, latest = state.get
            held, oldest = pa.ipc.open_stream(packed).read_pandas(), latest - back
        first, recent = None, held
        for rows in arrived:
            if oldest is not None and (missed := rows["at"] < oldest).any():
                yield out(rows[missed], ASIDE)
                rows = rows[~missed]
            if rows.empty:
                continue
            yield out(rows, READING)
            first = min(int(rows["at"].min()), first if first is not None else int(rows["at"].min()))
            latest = max(int(rows["received"].max()), latest if latest is not None else int(rows["received"].max()))
            recent = pd.concat([recent, rows[HELD]]).drop_duplicates() if len(recent) else rows[HELD].drop_duplicates()
            recent = _from(recent, _instant_before(recent["at"], latest - back, 2 * RADIUS))
        if first is None:
            return
        start = None
        if len(held):
            start = _instant_before(held["at"], first, RADIUS)
            yield out(_from(held, _instant_before(held["at"], first, 2 * RADIUS)), READING)
        yield out(pd.DataFrame({"reading_id": [None], "parameter": [None], "value": [None], "at": [start]}), TAIL)
        state.update((_packed(recent), latest))

    columns = ["station_id", "reading_id", "parameter", "value", F.unix_micros("ts").alias("at"), F.unix_micros("received_at").alias("received")]
    return (
        readings.select(*columns)
        .groupBy("station_id")
        .applyInPandasWithState(follow, FOLLOWED, "held binary, latest long", "update", GroupStateTimeout.NoTimeout)
    )


def write_tails(followed: DataFrame, batch_id: int, weather_hours: DataFrame, root: str) -> None:
    """Store what one batch touches and the features of those tails (safe to run again for the same ``batch_id``)."""
    spark, path = followed.sparkSession, f"{root}/touched/{BATCH}={batch_id}"
    followed.withColumn("ts", F.timestamp_micros("at")).drop("at").write.mode("overwrite").partitionBy("kind").parquet(path)
    touched = spark.read.schema(TOUCHED).parquet(path)
    readings = touched.filter(F.col("kind") == READING).drop("kind")
    earliest, n = readings.agg(F.to_date(F.min("ts")), F.count("*")).first()
    if earliest is None:
        return
    weather = weather_hours.filter(F.col("time") >= F.lit(earliest))
    starts = touched.filter(F.col("kind") == TAIL).select("station_id", F.col("ts").alias("keep_from"))
    wide = hourly_wide(readings, by_hour=True, tasks=tasks_for(n, spark.sparkContext.defaultParallelism))
    features = station_features(wide, weather).select(*FEATURE_COLUMNS).join(starts, "station_id")
    changed = features.filter(F.col("keep_from").isNull() | (F.col("timestamp") >= F.col("keep_from"))).drop("keep_from")
    changed.write.mode("overwrite").parquet(f"{root}/features/{BATCH}={batch_id}")


def current_features(spark: SparkSession, root: str) -> DataFrame | None:
    """The features as of the last batch: of each station, rows that no later batch replaced. None before the first batch."""
    touched, stored = try_read(spark, f"{root}/touched", f"{TOUCHED}, {BATCH} long"), try_read(spark, f"{root}/features")
    if touched is None or stored is None:
        return None
    later = Window.partitionBy("station_id").orderBy(F.col(BATCH).desc()).rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce("ts", F.timestamp_micros(F.lit(-(10**17))))
    until = touched.filter(F.col("kind") == TAIL).select("station_id", BATCH, F.min(start).over(later).alias("until"))
    current = stored.join(until, ["station_id", BATCH]).filter(F.col("until").isNull() | (F.col("timestamp") < F.col("until")))
    return current.select(*FEATURE_COLUMNS)


def run_station_refresh(
    spark: SparkSession,
    landing: str,
    weather_hours: DataFrame,
    root: str,
    max_files_per_trigger: int = 1,
    max_delay: dt.timedelta = MAX_DELAY,
    disorder: dt.timedelta = DISORDER,
) -> DataFrame:
    """Take in everything that has landed since the last call with the same ``root``; all current features.

    Readings that arrived ``max_delay`` or more after their period ended don't count, nor do those without station. The result equals one
    batch over all others, as long as files come at most ``disorder`` out of the order in which their readings were received.
    """
    arriving = spark.readStream.schema(MEASUREMENTS).option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing)
    usable = F.col("parameter").isin(CORE_PARAMETERS) & F.col("value").isNotNull() & F.col("station_id").isNotNull()
    readings = typed_readings(arriving).filter(accepted_within(max_delay) & usable)
    query = (
        follow_stations(readings, max_delay + disorder)
        .writeStream.foreachBatch(lambda batch, batch_id: write_tails(batch, batch_id, weather_hours, root))
        .outputMode("update")
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    found = current_features(spark, root)
    if found is None:
        nothing = typed_readings(spark.createDataFrame([], MEASUREMENTS))
        return station_features(hourly_wide(nothing), weather_hours).select(*FEATURE_COLUMNS)
    return found
