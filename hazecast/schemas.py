"""Explicit schemas of the landed tables and the column lists of the feature table."""

from __future__ import annotations

from pyspark.sql import types as T

CORE_PARAMETERS = ["pm25", "temperature", "relativehumidity"]

# Model features in the order the forecaster consumes them.
MODEL_FEATURES = [
    "pm25_rolling_24h_mean",
    "pm25_rolling_24h_var",
    "pm25_lag_1h",
    "pm25_lag_6h",
    "pm25_lag_24h",
    "hour",
    "day_of_week",
    "temperature",
    "relativehumidity",
    "surface_pressure",
    "wind_speed",
    "wind_direction",
    "pm25_wind_interaction",
    "temp_humidity_interaction",
]
LABEL = "target_24h_mean"

# Column order of the feature rows a feature job emits.
FEATURE_COLUMNS = [
    "station_id",
    "timestamp",
    "pm25",
    "pm25_rolling_24h_mean",
    "pm25_rolling_24h_var",
    "pm25_lag_1h",
    "pm25_lag_6h",
    "pm25_lag_24h",
    "target_24h_mean",
    "temperature",
    "relativehumidity",
    "hour",
    "day_of_week",
    "surface_pressure",
    "wind_speed",
    "wind_direction",
    "pm25_wind_interaction",
    "temp_humidity_interaction",
]

# Column order of the stored feature table.
FEATURE_TABLE_COLUMNS = [
    "station_id",
    "timestamp",
    "pm25",
    "pm25_rolling_24h_mean",
    "pm25_rolling_24h_var",
    "pm25_lag_1h",
    "pm25_lag_6h",
    "pm25_lag_24h",
    "hour",
    "day_of_week",
    "temperature",
    "relativehumidity",
    "surface_pressure",
    "wind_speed",
    "wind_direction",
    "pm25_wind_interaction",
    "temp_humidity_interaction",
    "target_24h_mean",
]

_D = T.DoubleType()
_L = T.LongType()
_I = T.IntegerType()
_S = T.StringType()
_TS = T.TimestampType()
_B = T.BooleanType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


MEASUREMENTS = _struct(
    ("reading_id", _L), ("station_id", _L), ("sensor_id", _L), ("parameter", _S), ("unit", _S),
    ("period_end", _S), ("value", _D), ("received_at", _TS),
)
SENSORS = _struct(
    ("sensor_id", _L), ("station_id", _L), ("parameter", _S), ("unit", _S), ("model", _S),
    ("installed_at", _TS), ("removed_at", _TS),
)
STATIONS = _struct(
    ("station_id", _L), ("station_code", _S), ("name", _S), ("locality", _S), ("country", _S),
    ("latitude", _D), ("longitude", _D), ("timezone", _S), ("provider", _S), ("is_monitor", _B),
    ("first_seen", _TS), ("last_seen", _TS),
)
SENSOR_FETCHES = _struct(
    ("fetch_id", _L), ("sensor_id", _L), ("mode", _S), ("slice_no", _I), ("date_from", _S),
    ("date_to", _S), ("requested_at", _TS), ("attempt", _I), ("http_status", _I), ("error", _S),
    ("body", _S),
)
WEATHER_FETCHES = _struct(
    ("fetch_id", _L), ("station_id", _L), ("latitude", _D), ("longitude", _D), ("start_date", _S),
    ("end_date", _S), ("requested_at", _TS), ("http_status", _I), ("body", _S),
)
WEATHER_HOURS = _struct(
    ("station_id", _L), ("time", _TS), ("wind_speed", _D), ("wind_direction", _I),
    ("surface_pressure", _D), ("issued_at", _TS),
)
FEATURE_HISTORY = _struct(
    ("station_id", _L), ("timestamp", _TS),
    *[(c, _I if c in ("hour", "day_of_week") else _D) for c in FEATURE_TABLE_COLUMNS[2:]],
)
SENSOR_ANSWERS = _struct(
    ("answer_id", _L), ("sensor_id", _L), ("mode", _S), ("slice_no", _I), ("page", _I), ("attempt", _I),
    ("http_status", _I), ("error", _S), ("body", _S),
)
WEATHER_ANSWERS = _struct(
    ("answer_id", _L), ("station_id", _L), ("mode", _S), ("slice_no", _I), ("start_date", _S), ("end_date", _S),
    ("http_status", _I), ("body", _S),
)
MODEL_RUNS = _struct(
    ("run_id", _L), ("experiment", _S), ("model_name", _S), ("version", _I), ("started_at", _TS),
    ("ended_at", _TS), ("status", _S), ("params", _S), ("n_features", _I), ("n_train_rows", _L),
    ("cv_r2_mean", _D), ("cv_rmse_mean", _D), ("cv_mae_mean", _D), ("artifact_path", _S),
)

TABLES = {
    "measurements": MEASUREMENTS,
    "sensors": SENSORS,
    "stations": STATIONS,
    "sensor_fetches": SENSOR_FETCHES,
    "weather_fetches": WEATHER_FETCHES,
    "weather_hours": WEATHER_HOURS,
    "feature_history": FEATURE_HISTORY,
    "sensor_answers": SENSOR_ANSWERS,
    "weather_answers": WEATHER_ANSWERS,
    "model_runs": MODEL_RUNS,
}
