"""Jobs over landed readings: cleaning, pivot, per-series features and validation reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.operators import quality
from hazecast.operators.features import gap_fill, pm25_features, repair_live, station_features
from hazecast.operators.fill import series_window
from hazecast.operators.readings import READING_COLUMNS, in_window
from hazecast.operators.weather import join_weather
from hazecast.operators.windows import add_pm25_windows
from hazecast.plans.common import LIVE_DAYS, REFERENCE_INSTANT, readings, table, wide

_WIDE = ["station_id", "timestamp", "pm25", "temperature", "relativehumidity"]


def normalize_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed, cleaned readings: one row per reading_id, clean parameter, UTC instant, NaN as null."""
    return readings(spark, base_dir)


def readings_in_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings of the live run's 14 days before the reference instant (start excluded, end included)."""
    start = REFERENCE_INSTANT - dt.timedelta(days=LIVE_DAYS)
    return in_window(readings(spark, base_dir), start, REFERENCE_INSTANT).select(*READING_COLUMNS)


def hourly_wide_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Long to wide: mean PM2.5, temperature and humidity per station and instant."""
    return wide(spark, base_dir).select(*_WIDE)


def gap_filled_wide(spark: SparkSession, base_dir: str) -> DataFrame:
    """Short gaps closed per station (PM2.5 both ways up to 3 rows, temperature and humidity forward)."""
    return gap_fill(wide(spark, base_dir)).select(*_WIDE)


def rolling_pm25_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trailing 24-row mean and sample variance of gap-filled PM2.5."""
    f = add_pm25_windows(gap_fill(wide(spark, base_dir)), lags=(), with_label=False)
    return f.select("station_id", "timestamp", "pm25", "pm25_rolling_24h_mean", "pm25_rolling_24h_var")


def pm25_lags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lags of 1, 6 and 24 rows, each back-filled from the next available lag."""
    f = add_pm25_windows(gap_fill(wide(spark, base_dir)), with_label=False)
    return f.select("station_id", "timestamp", "pm25_lag_1h", "pm25_lag_6h", "pm25_lag_24h")


def forward_24h_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """The training label: PM2.5 shifted 24 rows ahead, then a trailing 24-row mean."""
    f = add_pm25_windows(gap_fill(wide(spark, base_dir)), lags=())
    return f.select("station_id", "timestamp", "target_24h_mean")


def calendar_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """UTC hour and weekday (Monday 0) of every wide row."""
    w = wide(spark, base_dir)
    return w.select(
        "station_id",
        "timestamp",
        F.hour("timestamp").cast("int").alias("hour"),
        F.weekday("timestamp").cast("int").alias("day_of_week"),
    )


def core_pm25_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per station and hour: filled PM2.5, rolling stats, lags, calendar and label; usable rows only."""
    f = pm25_features(wide(spark, base_dir))
    return f.filter(F.col("pm25").isNotNull() & F.col("pm25_rolling_24h_mean").isNotNull()).select(
        "station_id", "timestamp", "pm25", "pm25_rolling_24h_mean", "pm25_rolling_24h_var",
        "pm25_lag_1h", "pm25_lag_6h", "pm25_lag_24h", "hour", "day_of_week", "target_24h_mean",
    )


def wide_with_weather(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wide rows with each station's weather of the same hour; misses null, repeats multiply."""
    j = join_weather(wide(spark, base_dir), table(spark, base_dir, "weather_hours"))
    return j.select(*_WIDE, "wind_speed", "wind_direction", "surface_pressure")


def station_features_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 17 feature columns per station over all readings, usable rows only."""
    return station_features(wide(spark, base_dir, by_hour=True), table(spark, base_dir, "weather_hours"))


def unfillable_pm25_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of rows whose PM2.5 stays null after gap filling."""
    return quality.null_runs(gap_fill(wide(spark, base_dir))).select("station_id", "gap_start", "gap_end", "n_rows")


def series_time_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.series_time_bounds(wide(spark, base_dir))


def hourly_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.hourly_completeness(wide(spark, base_dir))


def pm25_daily_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.pm25_daily_profile(wide(spark, base_dir))


def pm25_quantiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.pm25_quantiles(wide(spark, base_dir))


def duplicate_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.duplicate_readings(readings(spark, base_dir))


def late_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.late_readings(readings(spark, base_dir))


def readings_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.readings_quality(table(spark, base_dir, "measurements"))


def period_end_formats(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.period_end_formats(table(spark, base_dir, "measurements"))


def readings_per_sensor(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.readings_per_sensor(readings(spark, base_dir))


def station_parameters(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.station_parameters(table(spark, base_dir, "sensors"), readings(spark, base_dir))


def weather_duplicate_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.weather_duplicate_hours(table(spark, base_dir, "weather_hours"))


def weather_join_misses(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.weather_join_misses(wide(spark, base_dir), table(spark, base_dir, "weather_hours"))


def live_wide(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wide rows of the 14 days before the reference instant."""
    start = REFERENCE_INSTANT - dt.timedelta(days=LIVE_DAYS)
    return in_window(wide(spark, base_dir), start, REFERENCE_INSTANT, ts="timestamp")


def repaired_live_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """A live PM2.5 series with all 14 model features: weather defaults, full fill, windows, interactions."""
    out = repair_live(live_wide(spark, base_dir))
    return out.select(
        "station_id", "timestamp", "pm25", "pm25_rolling_24h_mean", "pm25_rolling_24h_var",
        "pm25_lag_1h", "pm25_lag_6h", "pm25_lag_24h", "hour", "day_of_week", "temperature",
        "relativehumidity", "surface_pressure", "wind_speed", "wind_direction",
        "pm25_wind_interaction", "temp_humidity_interaction",
    )


def latest_readings_delta(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per station, the newest repaired readings and the PM2.5 change from the row before.

    One window ordering gives both the previous value and whether a row is the last.
    """
    rep = repair_live(live_wide(spark, base_dir))
    w = series_window(["station_id"])
    marked = rep.withColumns(
        {"__prev": F.lag("pm25").over(w), "__next_ts": F.lead("timestamp").over(w)}
    )
    return marked.filter(F.col("__next_ts").isNull()).select(
        "station_id",
        "timestamp",
        "pm25",
        (F.col("pm25") - F.coalesce(F.col("__prev"), F.col("pm25"))).alias("pm25_change"),
        "temperature",
        "relativehumidity",
        "wind_speed",
        "surface_pressure",
    )
