import datetime as dt
import os

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    checkpoints = tmp_path_factory.mktemp("checkpoints")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("hazecast-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", str(checkpoints))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


READING_SCHEMA = "reading_id long, station_id long, sensor_id long, parameter string, ts timestamp, value double, received_at timestamp"
START = dt.datetime(2026, 1, 1)


def readings_df(spark, rows):
    """rows: (station_id, ts, parameter, value); reading ids are made up in order."""
    data = [
        (i + 1, st, 100 + j, p, ts, v, ts + dt.timedelta(minutes=10))
        for i, (st, ts, p, v) in enumerate(rows)
        for j in [["pm25", "temperature", "relativehumidity", "wind_speed"].index(p) if p in ("pm25", "temperature", "relativehumidity", "wind_speed") else 9]
    ]
    return spark.createDataFrame(data, READING_SCHEMA)


def ramp_rows(n, station=1, skip=(), start=START):
    """The hourly ramp: pm25 = i + 1, temperature = 15 + 0.1 i, humidity 60."""
    rows = []
    for i in range(n):
        if i in skip:
            continue
        ts = start + dt.timedelta(hours=i)
        rows += [(station, ts, "pm25", float(i + 1)), (station, ts, "temperature", 15.0 + 0.1 * i),
                 (station, ts, "relativehumidity", 60.0)]
    return rows
