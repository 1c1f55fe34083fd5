"""The streaming refresh equals one batch over the accepted readings, however it is cut and restarted."""

import datetime as dt
import re

from hazecast.operators.features import station_features
from hazecast.operators.pivot import hourly_wide
from hazecast.operators.readings import accepted_within, typed_readings
from hazecast.schemas import FEATURE_COLUMNS, FEATURE_HISTORY, MEASUREMENTS
from hazecast.streaming.refresh import run_stream_refresh
from tests.oracle import compare

T0 = dt.datetime(2025, 12, 1)
WEATHER = "station_id long, time timestamp, wind_speed double, wind_direction int, surface_pressure double, issued_at timestamp"


def measurements(spark):
    """Made-up landed readings of two stations over 200 hours, some late, one repeated, one too late."""
    rows, rid = [], 0
    for st in (1, 2):
        for h in range(200):
            end = T0 + dt.timedelta(hours=h)
            for p, v in (("pm25", 5.0 + (h * 7 + st) % 11), ("Temperature ", 1.0 + h % 5)):
                rid += 1
                late = dt.timedelta(days=3) if h % 13 == 0 else dt.timedelta(minutes=20)
                rows.append((rid, st, 10 * st, p, "u", end.isoformat() + "Z", v, end + late))
    rows.append(rows[5])
    rows.append((10_000, 1, 10, "pm25", "u", (T0 + dt.timedelta(hours=2)).isoformat(), 99.0, T0 + dt.timedelta(days=20)))
    return spark.createDataFrame(rows, MEASUREMENTS)


def land(df, path, cuts):
    for lo, hi in cuts:
        df.filter((df.received_at >= lo) & (df.received_at < hi)).coalesce(1).write.mode("append").parquet(path)


def expected(spark, df, weather):
    acc = typed_readings(df).filter(accepted_within(dt.timedelta(days=14)))
    return station_features(hourly_wide(acc), weather).select(*FEATURE_COLUMNS).toPandas()


def test_dates_without_rows_left_are_emptied(spark, tmp_path):
    """A late temperature puts the fill of a lone PM2.5 row out of reach; made-up readings."""
    late = dt.datetime(2025, 12, 3)
    items = [(1, "temperature", T0), (2, "relativehumidity", T0), (3, "pm25", T0 + dt.timedelta(hours=26))]
    items += [(10 + i, "temperature" if i % 2 else "pm25", T0 + dt.timedelta(hours=60 + i)) for i in range(4)]
    rows = [(i, 1, i, p, "u", ts.isoformat() + "Z", 5.0, T0 + dt.timedelta(hours=70)) for i, p, ts in items]
    rows += [(50 + i, 1, 9, "relativehumidity", "u", (T0 + dt.timedelta(hours=20 + i)).isoformat() + "Z", 40.0, late + dt.timedelta(days=4)) for i in range(5)]
    df = spark.createDataFrame(rows, MEASUREMENTS)
    weather, base = spark.createDataFrame([], WEATHER), spark.createDataFrame([], FEATURE_HISTORY)
    landing, root = str(tmp_path / "landing"), str(tmp_path / "job")
    middle = late + dt.timedelta(days=2)
    land(df, landing, [(dt.datetime(2000, 1, 1), middle), (middle, dt.datetime(2030, 1, 1))])
    assert compare(run_stream_refresh(spark, landing, weather, base, root), expected(spark, df, weather)) == []
