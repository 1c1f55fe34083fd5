"""Feature chains: ingest features, training rows and repaired live rows.

Each chain is one lazy plan. Windows always partition by the series keys, so one
station's rows never meet another's and the work spreads over stations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.functions.interactions import (
    model_temp_humidity,
    model_wind_interaction,
    temp_humidity_interaction,
    wind_interaction,
)
from hazecast.functions.time import day_of_week, hour_of_day, parse_instant
from hazecast.operators.blocks import own_rows
from hazecast.operators.fill import ffill_limited, fill_by_time, fill_limited_both, fill_unlimited, series_window
from hazecast.operators.weather import WEATHER_LIST, with_weather_lists
from hazecast.operators.windows import add_pm25_windows
from hazecast.schemas import FEATURE_COLUMNS, LABEL, MODEL_FEATURES

BASE_MEASURES = ["pm25", "temperature", "relativehumidity", "wind_speed", "wind_direction", "surface_pressure"]

# Serving defaults for the weather of a station without any.
WEATHER_DEFAULTS = {"wind_speed": 5.0, "wind_direction": 180.0, "surface_pressure": 1013.25}
# Serving defaults for every measure a live frame lacks entirely: temperature in °C,
# relative humidity in %, wind speed in km/h, wind direction in degrees, pressure in hPa.
MEASURE_DEFAULTS = {"temperature": 15.0, "relativehumidity": 70.0, **WEATHER_DEFAULTS}


def normalize_frame(df: DataFrame) -> DataFrame:
    """Lower-case column names, take ``index`` as ``timestamp`` when that is absent, parse text instants."""
    out = df.toDF(*[c.lower() for c in df.columns])
    if "timestamp" not in out.columns and "index" in out.columns:
        out = out.withColumnRenamed("index", "timestamp")
    if "timestamp" in out.columns and dict(out.dtypes)["timestamp"] == "string":
        out = out.withColumn("timestamp", parse_instant("timestamp"))
    return out


class MissingFeatures(ValueError):
    """A frame lacks model features; ``missing`` lists them in model order."""

    def __init__(self, missing: list[str]):
        super().__init__(f"missing model features: {', '.join(missing)}")
        self.missing = missing


def require_features(df: DataFrame, features: Sequence[str] = MODEL_FEATURES) -> DataFrame:
    """Keys and all model features in order, or :class:`MissingFeatures` naming the absent ones."""
    missing = [c for c in features if c not in df.columns]
    if missing:
        raise MissingFeatures(missing)
    keys = [c for c in ("station_id", "timestamp") if c in df.columns]
    return df.select(*keys, *features)


def gap_fill(wide: DataFrame, keys: Sequence[str] = ("station_id",), limit: int = 3) -> DataFrame:
    """PM2.5 forward then backward up to ``limit`` rows; temperature and humidity forward only."""
    w = series_window(keys)
    return wide.withColumns(
        {
            "pm25": fill_limited_both("pm25", w, limit),
            "temperature": ffill_limited("temperature", w, limit),
            "relativehumidity": ffill_limited("relativehumidity", w, limit),
        }
    )


def add_calendar(df: DataFrame) -> DataFrame:
    return df.withColumns({"hour": hour_of_day("timestamp"), "day_of_week": day_of_week("timestamp")})


def pm25_features(wide: DataFrame, keys: Sequence[str] = ("station_id",)) -> DataFrame:
    """Gap fill, rolling stats, lags, label and calendar over every row (no filter yet)."""
    filled = gap_fill(wide, keys)
    return add_calendar(add_pm25_windows(filled, keys))


def usable(df: DataFrame, require_label: bool = False) -> DataFrame:
    """Rows with a PM2.5 value and a rolling mean (and a label when training data is built)."""
    cond = F.col("pm25").isNotNull() & F.col("pm25_rolling_24h_mean").isNotNull()
    if require_label:
        cond = cond & F.col(LABEL).isNotNull()
    return df.filter(cond)


def station_features(
    wide: DataFrame,
    weather_hours: DataFrame | None,
    keys: Sequence[str] = ("station_id",),
    require_label: bool = False,
) -> DataFrame:
    """The full feature rows: weather, windows over all rows of each series, interactions, filter.

    Weather rides along as a list per row until the windows are done, because a repeated
    weather hour repeats the row and would otherwise shift every row count. Without weather
    the three weather columns and both interactions are absent. With the block of :func:`row_blocks` among
    the keys the result is the same, and the windows of one series run in many tasks.
    """
    if weather_hours is None:
        feats = own_rows(pm25_features(wide, keys))
        cols = [c for c in FEATURE_COLUMNS if c not in ("surface_pressure", "wind_speed", "wind_direction",
                                                        "pm25_wind_interaction", "temp_humidity_interaction")]
        return usable(feats, require_label).select(*[k for k in keys if k not in cols], *cols)
    feats = usable(own_rows(pm25_features(with_weather_lists(wide, weather_hours), keys)), require_label)
    joined = feats.select(*(c for c in feats.columns if c != WEATHER_LIST), F.inline_outer(WEATHER_LIST))
    out = joined.withColumns(
        {
            "pm25_wind_interaction": wind_interaction("pm25_lag_1h", "wind_speed"),
            "temp_humidity_interaction": temp_humidity_interaction("temperature", "relativehumidity"),
        }
    )
    return out.select(*[k for k in keys if k not in FEATURE_COLUMNS], *FEATURE_COLUMNS)


def repair_history(features: DataFrame) -> DataFrame:
    """Stored feature rows, one per station and instant, with everything derived computed anew.

    Rows of one key give each base measure its largest value. An interaction that none of them has
    stays null, as the row was written without weather. One shuffle by station serves the merge and
    the windows. Repairing the result again changes nothing.
    """
    interactions = ["pm25_wind_interaction", "temp_humidity_interaction"]
    known = {c: F.max(F.nanvl(c, F.lit(None).cast("double"))) for c in BASE_MEASURES + interactions}
    merged = features.repartition("station_id").groupBy("station_id", "timestamp").agg(*(v.alias(c) for c, v in known.items()))
    out = add_calendar(add_pm25_windows(merged))
    return out.withColumns(
        {
            "pm25_wind_interaction": F.when(
                F.col("pm25_wind_interaction").isNotNull(), wind_interaction("pm25_lag_1h", "wind_speed")
            ),
            "temp_humidity_interaction": F.when(
                F.col("temp_humidity_interaction").isNotNull(), temp_humidity_interaction("temperature", "relativehumidity")
            ),
        }
    ).select(*FEATURE_COLUMNS)


def training_rows(features: DataFrame, require_label: bool = True) -> DataFrame:
    """Stored feature rows made ready for the model.

    The six base measures and the rolling mean, rolling variance and lag 1 are filled
    from neighbouring instants of the station; lags 6 and 24 and the label are not.
    Both interactions are recomputed from the filled values, and only complete cases of
    the 14 features (and the label, unless ``require_label`` is false) remain. Repeated
    keys stay.
    """
    filled = fill_by_time(
        features,
        BASE_MEASURES + ["pm25_rolling_24h_mean", "pm25_rolling_24h_var", "pm25_lag_1h"],
    )
    out = filled.withColumns(
        {
            "pm25_wind_interaction": model_wind_interaction("pm25_lag_1h", "wind_speed"),
            "temp_humidity_interaction": model_temp_humidity("temperature", "relativehumidity"),
        }
    )
    required = MODEL_FEATURES + ([LABEL] if require_label else [])
    cond = F.lit(True)
    for c in required:
        cond = cond & F.col(c).isNotNull()
    return out.filter(cond).select("station_id", "timestamp", *MODEL_FEATURES, LABEL)


def add_missing_weather(df: DataFrame, defaults: dict[str, float] = MEASURE_DEFAULTS) -> DataFrame:
    """Add absent measure columns as constants. A present column, even all null, is kept as is."""
    missing = {c: F.lit(v).cast("double") for c, v in defaults.items() if c not in df.columns}
    return df.withColumns(missing) if missing else df


def repair_live(wide: DataFrame, keys: Sequence[str] = ("station_id",)) -> DataFrame:
    """Give a live series every model feature.

    Absent weather columns get defaults, the base measures are filled without limit
    (earlier value first, then later), window features are derived from the filled
    PM2.5 only where the frame lacks them, and both interactions are always recomputed.
    """
    out = add_missing_weather(wide)
    w = series_window(keys)
    out = out.withColumns({c: fill_unlimited(c, w) for c in BASE_MEASURES if c in out.columns})
    derived = ["pm25_rolling_24h_mean", "pm25_rolling_24h_var", "pm25_lag_1h", "pm25_lag_6h", "pm25_lag_24h"]
    if "pm25" in out.columns and any(c not in out.columns for c in derived):
        windowed = add_pm25_windows(out, keys, with_label=False)
        keep = [c for c in derived if c not in out.columns]
        out = windowed.select(*out.columns, *keep)
    out = add_calendar(out) if "hour" not in out.columns else out
    return out.withColumns(
        {
            "pm25_wind_interaction": model_wind_interaction("pm25_lag_1h", "wind_speed"),
            "temp_humidity_interaction": model_temp_humidity("temperature", "relativehumidity"),
        }
    )
