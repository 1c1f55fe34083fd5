"""Worked values of the feature chain on small hand-built series."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from hazecast.operators.features import pm25_features, repair_live, station_features
from hazecast.operators.pivot import hourly_wide
from hazecast.schemas import FEATURE_COLUMNS
from tests.conftest import START, ramp_rows, readings_df


def features(spark, rows, require_label=False, weather=None):
    wide = hourly_wide(readings_df(spark, rows))
    if weather is not None:
        return station_features(wide, weather, require_label=require_label)
    out = pm25_features(wide)
    cond = F.col("pm25").isNotNull() & F.col("pm25_rolling_24h_mean").isNotNull()
    if require_label:
        cond = cond & F.col("target_24h_mean").isNotNull()
    return out.filter(cond)


def by_row(df):
    return [r.asDict() for r in df.orderBy("station_id", "timestamp").collect()]


def close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def test_ramp_25_values(spark):
    rows = by_row(features(spark, ramp_rows(25)))
    assert len(rows) == 25
    expected = {
        0: (1.0, 0.0, 1, 1, 1, 25.0),
        1: (1.5, 0.5, 1, 1, 1, 25.0),
        22: (12.0, 46.0, 22, 17, 1, 25.0),
        23: (12.5, 50.0, 23, 18, 1, 25.0),
        24: (13.5, 50.0, 24, 19, 1, None),
    }
    for i, (mean, var, l1, l6, l24, label) in expected.items():
        r = rows[i]
        got = (r["pm25_rolling_24h_mean"], r["pm25_rolling_24h_var"], r["pm25_lag_1h"], r["pm25_lag_6h"],
               r["pm25_lag_24h"], r["target_24h_mean"])
        assert all(close(a, b) for a, b in zip(got, (mean, var, l1, l6, l24, label))), (i, got)
    assert rows[0]["hour"] == 0 and rows[1]["hour"] == 1 and rows[0]["day_of_week"] == 3
    assert rows[5]["pm25_lag_1h"] == pytest.approx(rows[4]["pm25"], rel=1e-3)


def test_ramp_backfill_mode_drops_unlabelled(spark):
    assert features(spark, ramp_rows(25), require_label=True).count() == 24


def test_three_hours(spark):
    ts = [dt.datetime(2026, 6, 1, h) for h in range(3)]
    rows = []
    for t, (p, te, rh) in zip(ts, [(10.0, 15.0, 60.0), (20.0, 16.0, 65.0), (30.0, 17.0, 70.0)]):
        rows += [(1, t, "pm25", p), (1, t, "temperature", te), (1, t, "relativehumidity", rh)]
    out = by_row(features(spark, rows))
    assert [r["pm25_rolling_24h_mean"] for r in out] == [10.0, 15.0, 20.0]
    assert [r["pm25_rolling_24h_var"] for r in out] == [0.0, 50.0, 100.0]
    assert [r["pm25_lag_1h"] for r in out] == [10.0, 10.0, 20.0]
    assert all(r["pm25_lag_6h"] is None and r["pm25_lag_24h"] is None and r["target_24h_mean"] is None for r in out)
    assert all(r["day_of_week"] == 0 for r in out)


def test_temperature_outage_fills_three_rows(spark):
    rows = [r for r in ramp_rows(10) if r[2] != "temperature" or r[1] == START]
    out = by_row(features(spark, rows))
    temps = [r["temperature"] for r in out]
    assert temps[:4] == [15.0, 15.0, 15.0, 15.0]
    assert temps[4:] == [None] * 6


def long_gap_rows():
    rows = []
    for i in range(18):
        t = START + dt.timedelta(hours=i)
        rows.append((1, t, "temperature", 10.0))
        if i == 4:
            rows.append((1, t, "pm25", 1.0))
        if i == 13:
            rows.append((1, t, "pm25", 9.0))
    return rows


def test_long_gap_closes_six_rows_and_drops_the_rest(spark):
    wide = hourly_wide(readings_df(spark, long_gap_rows()))
    full = by_row(pm25_features(wide))
    pm = [r["pm25"] for r in full]
    assert pm[1:8] == [1.0] * 7 and pm[10:17] == [9.0] * 7
    assert [pm[i] for i in (0, 8, 9, 17)] == [None] * 4
    kept = by_row(features(spark, long_gap_rows()))
    assert len(kept) == 14
    lag_at_10 = [r for r in full if r["timestamp"] == START + dt.timedelta(hours=10)][0]["pm25_lag_1h"]
    assert lag_at_10 == 9.0


def test_missing_hour_is_no_row(spark):
    out = by_row(features(spark, ramp_rows(8, skip=(3,))))
    stamps = [r["timestamp"] for r in out]
    assert START + dt.timedelta(hours=3) not in stamps
    at4 = [r for r in out if r["timestamp"] == START + dt.timedelta(hours=4)][0]
    assert at4["pm25_lag_1h"] == 3.0


def test_duplicate_reading_is_averaged(spark):
    wide = hourly_wide(readings_df(spark, [(1, START, "pm25", 10.0), (1, START, "pm25", 20.0)])).collect()
    assert len(wide) == 1 and wide[0]["pm25"] == 15.0


def test_repeated_delivery_counts_once(spark):
    df = readings_df(spark, [(1, START, "pm25", 10.0), (1, START, "pm25", 20.0)])
    repeated = df.unionByName(df.filter("value = 20.0"))
    assert hourly_wide(repeated).collect()[0]["pm25"] == 15.0


def test_label_edges(spark):
    out = by_row(features(spark, ramp_rows(60)))
    labels = [r["target_24h_mean"] for r in out]
    for i, v in {0: 25.0, 1: 25.5, 23: 36.5, 35: 48.5, 36: 49.0, 58: 60.0, 59: None}.items():
        assert close(labels[i], v), (i, labels[i])


def test_too_short_series(spark):
    out = by_row(features(spark, ramp_rows(24)))
    assert all(r["pm25_lag_24h"] is None and r["target_24h_mean"] is None for r in out)
    assert features(spark, ramp_rows(24), require_label=True).count() == 0


def test_weather_miss_keeps_row_and_interaction(spark):
    rows = [(1, START + dt.timedelta(minutes=90), "pm25", 5.0), (1, START + dt.timedelta(hours=3), "pm25", 7.0)]
    weather = spark.createDataFrame(
        [(1, START, 3.0, 90, 1000.0, START), (1, START + dt.timedelta(hours=2), 4.0, 90, 1000.0, START)],
        "station_id long, time timestamp, wind_speed double, wind_direction int, surface_pressure double, issued_at timestamp",
    )
    out = by_row(features(spark, rows, weather=weather))
    first = out[0]
    assert first["wind_speed"] is None and first["surface_pressure"] is None
    assert first["pm25_wind_interaction"] == first["pm25_lag_1h"]
    assert list(out[0].keys()) == FEATURE_COLUMNS


def test_repeated_weather_hour_repeats_row(spark):
    weather = spark.createDataFrame(
        [(1, START, 3.0, 90, 1000.0, START), (1, START, 5.0, 90, 1000.0, START)],
        "station_id long, time timestamp, wind_speed double, wind_direction int, surface_pressure double, issued_at timestamp",
    )
    out = features(spark, [(1, START, "pm25", 5.0)], weather=weather)
    assert out.count() == 2


def test_stations_do_not_affect_each_other(spark):
    one = by_row(features(spark, ramp_rows(30, station=1)))
    both = by_row(features(spark, ramp_rows(30, station=1) + ramp_rows(30, station=2, skip=(5, 6))))
    assert [r for r in both if r["station_id"] == 1] == one


def test_input_order_and_partitioning_do_not_matter(spark):
    df = readings_df(spark, ramp_rows(40, station=1) + ramp_rows(40, station=2, skip=(7,)))
    a = by_row(pm25_features(hourly_wide(df)))
    b = by_row(pm25_features(hourly_wide(df.repartition(7).orderBy(F.rand(3)))))
    assert a == b


def test_repair_adds_defaults_and_keeps_present_null_column(spark):
    wide = hourly_wide(readings_df(spark, ramp_rows(30))).drop("temperature", "relativehumidity")
    wide = wide.withColumn("temperature", F.lit(15.0)).withColumn("relativehumidity", F.lit(70.0))
    out = by_row(repair_live(wide))
    assert out[0]["surface_pressure"] == 1013.25 and out[0]["wind_speed"] == 5.0 and out[0]["wind_direction"] == 180.0
    assert out[0]["temp_humidity_interaction"] == 1050.0
    assert out[3]["pm25_wind_interaction"] == pytest.approx(out[3]["pm25_lag_1h"] / 6.0)
    present_null = repair_live(wide.withColumn("wind_speed", F.lit(None).cast("double")))
    assert present_null.filter(F.col("wind_speed").isNotNull()).count() == 0


def test_normalize_frame_and_required_features(spark):
    from hazecast.operators.features import MissingFeatures, normalize_frame, require_features

    df = spark.createDataFrame([("2026-01-01T05:00:00Z", 3.0)], "index string, PM25 double")
    out = normalize_frame(df).collect()[0]
    assert out["timestamp"] == dt.datetime(2026, 1, 1, 5) and out["pm25"] == 3.0
    try:
        require_features(normalize_frame(df))
        raise AssertionError("expected missing features")
    except MissingFeatures as e:
        assert e.missing[0] == "pm25_rolling_24h_mean" and len(e.missing) == 14


def test_absent_temperature_gets_default(spark):
    wide = hourly_wide(readings_df(spark, ramp_rows(5))).drop("temperature")
    out = repair_live(wide).collect()
    assert all(r["temperature"] == 15.0 for r in out)


def test_without_weather_the_weather_columns_are_absent(spark):
    out = station_features(hourly_wide(readings_df(spark, ramp_rows(30))), None)
    for c in ("surface_pressure", "wind_speed", "wind_direction", "pm25_wind_interaction", "temp_humidity_interaction"):
        assert c not in out.columns
    assert out.count() == 30


def test_declared_parameter_without_data_is_a_null_column(spark):
    rows = [r for r in ramp_rows(30) if r[2] == "pm25"]
    wide = hourly_wide(readings_df(spark, rows))
    assert "temperature" in wide.columns
    assert wide.filter(F.col("temperature").isNotNull()).count() == 0
