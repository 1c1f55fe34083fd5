"""Validation reports over readings, wide series, weather and the feature table.

All of them are aggregations keyed by station (or finer), planned with map-side
partial aggregation, so a busy station is pre-aggregated in every task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazecast.functions.time import floor_hour, hour_of_day, instant_format, parse_instant
from hazecast.operators.fill import series_window
from hazecast.operators.readings import clean_parameter
from hazecast.operators.weather import weather_table
from hazecast.schemas import CORE_PARAMETERS, MODEL_FEATURES

_HOUR_US = 3_600_000_000.0


def duplicate_readings(readings: DataFrame) -> DataFrame:
    """Sensor periods with two or more readings and the spread the hourly mean smooths over."""
    return (
        readings.groupBy("sensor_id", "ts")
        .agg(
            F.count("*").alias("n_readings"),
            F.count("value").alias("n_values"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.avg("value").alias("mean_value"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
        .filter(F.col("n_readings") >= 2)
    )


def late_readings(readings: DataFrame) -> DataFrame:
    """Per station: readings, those landing over 1 hour and over 14 days late, and the largest delay in hours."""
    delay_us = F.unix_micros("received_at") - F.unix_micros("ts")
    return readings.groupBy("station_id").agg(
        F.count("*").alias("n_readings"),
        F.count(F.when(delay_us > 3_600_000_000, 1)).alias("n_late_1h"),
        F.count(F.when(delay_us > 14 * 24 * 3_600_000_000, 1)).alias("n_late_14d"),
        (F.max(delay_us) / F.lit(_HOUR_US)).alias("max_delay_hours"),
    )


def late_by_day(late: DataFrame) -> DataFrame:
    """Per station and UTC day of the period end: distinct readings and their largest delay in hours."""
    delay_us = F.unix_micros("received_at") - F.unix_micros("ts")
    once = late.groupBy("station_id", F.to_date("ts").alias("day"), "reading_id").agg(F.max(delay_us).alias("delay_us"))
    return once.groupBy("station_id", "day").agg(
        F.count("*").alias("n_readings"), (F.max("delay_us") / F.lit(_HOUR_US)).alias("max_delay_hours")
    )


def readings_quality(measurements: DataFrame) -> DataFrame:
    """Per station and clean parameter: rows, repeats, bad period ends, null/NaN/negative values, time range."""
    ts = parse_instant("period_end")
    return (
        measurements.select(
            "station_id",
            clean_parameter("parameter").alias("parameter"),
            "reading_id",
            "value",
            ts.alias("ts"),
        )
        .groupBy("station_id", "parameter")
        .agg(
            F.count("*").alias("n_rows"),
            (F.count("*") - F.count_distinct("reading_id")).alias("n_repeated"),
            F.count(F.when(F.col("ts").isNull(), 1)).alias("n_bad_time"),
            F.count(F.when(F.col("value").isNull(), 1)).alias("n_null_value"),
            F.count(F.when(F.isnan("value"), 1)).alias("n_nan_value"),
            F.count(F.when(F.col("value") < 0, 1)).alias("n_negative"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )


def period_end_formats(measurements: DataFrame) -> DataFrame:
    """Landed rows and stations by how the period end is written."""
    return (
        measurements.select(instant_format("period_end").alias("format"), "station_id")
        .groupBy("format")
        .agg(F.count("*").alias("n_rows"), F.count_distinct("station_id").alias("n_stations"))
    )


def readings_per_sensor(readings: DataFrame) -> DataFrame:
    return readings.groupBy("station_id", "sensor_id", "parameter").agg(
        F.count("*").alias("n_readings"),
        F.count("value").alias("n_values"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def station_parameters(sensors: DataFrame, readings: DataFrame, parameters: Sequence[str] = CORE_PARAMETERS) -> DataFrame:
    """Per station and core parameter: declared sensors, reported values, and the two flags.

    The station list is the union of both inputs; each station expands to the fixed
    parameter list with ``explode`` (a constant fan-out, not a join).
    """
    params = list(parameters)
    declared = (
        sensors.select("station_id", clean_parameter("parameter").alias("parameter"))
        .filter(F.col("parameter").isin(params))
        .groupBy("station_id", "parameter")
        .agg(F.count("*").alias("n_sensors"))
    )
    reported = (
        readings.filter(F.col("parameter").isin(params) & F.col("value").isNotNull())
        .groupBy("station_id", "parameter")
        .agg(F.count("*").alias("n_values"))
    )
    stations = sensors.select("station_id").union(readings.select("station_id")).distinct()
    grid = stations.select("station_id", F.explode(F.array(*[F.lit(p) for p in params])).alias("parameter"))
    out = grid.join(declared, ["station_id", "parameter"], "left").join(reported, ["station_id", "parameter"], "left")
    n_sensors = F.coalesce("n_sensors", F.lit(0).cast("long"))
    n_values = F.coalesce("n_values", F.lit(0).cast("long"))
    return out.select(
        "station_id",
        "parameter",
        n_sensors.alias("n_sensors"),
        n_values.alias("n_values"),
        (n_sensors > 0).alias("declared"),
        (n_values > 0).alias("reporting"),
    )


def series_time_bounds(wide: DataFrame) -> DataFrame:
    return (
        wide.groupBy("station_id")
        .agg(F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"), F.count("*").alias("n_rows"))
        .select(
            "station_id",
            "first_ts",
            "last_ts",
            F.to_date("first_ts").alias("first_date"),
            F.to_date("last_ts").alias("last_date"),
            "n_rows",
        )
    )


def hourly_completeness(wide: DataFrame) -> DataFrame:
    """Per station and UTC day: distinct hours with PM2.5 (a 24-bit mask, one pass), rows, share of 24."""
    hour_bit = F.expr("shiftleft(1L, hour(`timestamp`))")
    mask = F.bit_or(F.when(F.col("pm25").isNotNull(), hour_bit).otherwise(F.lit(0).cast("long")))
    return (
        wide.groupBy("station_id", F.to_date("timestamp").alias("day"))
        .agg(F.bit_count(mask).cast("int").alias("n_hours"), F.count("*").alias("n_rows"))
        .withColumn("completeness", F.col("n_hours") / F.lit(24.0))
    )


def pm25_daily_profile(wide: DataFrame) -> DataFrame:
    return (
        wide.filter(F.col("pm25").isNotNull())
        .groupBy("station_id", hour_of_day("timestamp").alias("hour"))
        .agg(F.count("*").alias("n_rows"), F.avg("pm25").alias("mean_pm25"))
    )


def pm25_quantiles(wide: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile per station from a mergeable quantile sketch.

    ``accuracy`` bounds the rank error at ``n / accuracy``.
    """
    q = F.percentile_approx("pm25", [0.5, 0.9, 0.99], accuracy)
    return (
        wide.filter(F.col("pm25").isNotNull())
        .groupBy("station_id")
        .agg(F.count("*").alias("n_values"), q.alias("q"))
        .select("station_id", "n_values", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def null_runs(filled: DataFrame, col: str = "pm25", keys: Sequence[str] = ("station_id",)) -> DataFrame:
    """Maximal runs of consecutive rows whose ``col`` is null, one row per run.

    A running count of non-null rows labels each run; the aggregation reuses the
    window's partitioning by station, so it adds no shuffle.
    """
    keys = list(keys)
    w = series_window(keys).rowsBetween(Window.unboundedPreceding, 0)
    run_id = F.sum(F.when(F.col(col).isNotNull(), 1).otherwise(0)).over(w)
    return (
        filled.withColumn("__run", run_id)
        .filter(F.col(col).isNull())
        .groupBy(*keys, "__run")
        .agg(F.min("timestamp").alias("gap_start"), F.max("timestamp").alias("gap_end"), F.count("*").alias("n_rows"))
        .drop("__run")
    )


def weather_duplicate_hours(weather_hours: DataFrame) -> DataFrame:
    return (
        weather_hours.groupBy("station_id", floor_hour("time").alias("hour"))
        .agg(
            F.count("*").alias("n_rows"),
            F.min("issued_at").alias("first_issued"),
            F.max("issued_at").alias("last_issued"),
            F.min("wind_speed").alias("min_wind_speed"),
            F.max("wind_speed").alias("max_wind_speed"),
        )
        .filter(F.col("n_rows") >= 2)
    )


def weather_join_misses(wide: DataFrame, weather_hours: DataFrame) -> DataFrame:
    """Per station: wide rows, rows without weather, rows with repeated weather, and join output rows.

    Weather is first counted per station-hour, so the join is one-to-one on that key.
    """
    per_hour = weather_table(weather_hours).groupBy("station_id", "__hour").agg(F.count("*").alias("__n"))
    matched = wide.withColumn("__hour", floor_hour("timestamp")).join(per_hour, ["station_id", "__hour"], "left")
    n = F.coalesce(F.col("__n"), F.lit(0).cast("long"))
    return matched.groupBy("station_id").agg(
        F.count("*").alias("n_rows"),
        F.count(F.when(n == 0, 1)).alias("n_missing"),
        F.count(F.when(n >= 2, 1)).alias("n_multiple"),
        F.sum(F.greatest(n, F.lit(1).cast("long"))).alias("n_output"),
    )


def feature_null_counts(features: DataFrame, columns: Sequence[str] = MODEL_FEATURES) -> DataFrame:
    """Per station and model feature: rows and rows lacking the value (null or NaN).

    One aggregation computes all counts; ``stack`` then turns them into one row per feature.
    """
    cols = list(columns)

    def missing(c: str):
        v = F.col(c)
        cond = v.isNull() | F.isnan(v) if dict(features.dtypes)[c] in ("double", "float") else v.isNull()
        return F.count(F.when(cond, 1)).alias(f"__n_{c}")

    agg = features.groupBy("station_id").agg(F.count("*").alias("n_rows"), *[missing(c) for c in cols])
    pairs = ", ".join(f"'{c}', {i + 1}, `__n_{c}`" for i, c in enumerate(cols))
    return agg.select(
        "station_id",
        "n_rows",
        F.expr(f"stack({len(cols)}, {pairs}) as (feature, position, n_null)"),
    ).select("station_id", "feature", F.col("position").cast("int"), "n_rows", F.col("n_null").cast("long"))


def feature_table_duplicates(features: DataFrame) -> DataFrame:
    """Keys held more than once, with the number of distinct full rows (nulls equal to nulls)."""
    row = F.struct(*[F.col(c) for c in features.columns])
    return (
        features.groupBy("station_id", "timestamp")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct(row).alias("n_distinct"),
            F.min("pm25_rolling_24h_mean").alias("min_mean"),
            F.max("pm25_rolling_24h_mean").alias("max_mean"),
        )
        .filter(F.col("n_rows") >= 2)
    )
