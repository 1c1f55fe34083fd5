"""The stream with one state per station equals one batch over the accepted readings, however it is cut and restarted."""

import datetime as dt

from pyspark.sql import functions as F

from hazecast.plans.common import table
from hazecast.plans.stream_jobs import feature_station_stream, feature_stream_refresh
from hazecast.schemas import MEASUREMENTS
from hazecast.streaming.station_state import run_station_refresh
from tests.oracle import compare, data_dir
from tests.test_streaming import T0, WEATHER, expected, land, measurements

FAR = dt.datetime(2030, 1, 1)


def test_equals_batch_across_restarts(spark, tmp_path):
    df = measurements(spark)
    weather = spark.createDataFrame([(1, T0 + dt.timedelta(hours=h), 2.0, 90, 990.0, T0) for h in range(0, 200, 2)], WEATHER)
    landing, root = str(tmp_path / "landing"), str(tmp_path / "job")
    cuts = [dt.datetime(2000, 1, 1), *(T0 + dt.timedelta(hours=h) for h in (90, 131, 170)), FAR]
    land(df, landing, list(zip(cuts[:2], cuts[1:3])))
    assert run_station_refresh(spark, landing, weather, root).count() > 0
    land(df, landing, list(zip(cuts[2:4], cuts[3:])))
    again = run_station_refresh(spark, landing, weather, root)
    assert compare(again, expected(spark, df, weather)) == []
    assert compare(run_station_refresh(spark, landing, weather, root), expected(spark, df, weather)) == []


def test_forgets_what_no_reading_can_reach(spark, tmp_path):
    """With short delays a station's state and the readings a batch works on stay small; the result is the same."""
    df = measurements(spark).filter("station_id = 1 AND reading_id < 10000").withColumn("received_at", F.to_timestamp("period_end"))
    weather = spark.createDataFrame([], WEATHER)
    landing, root, hour = str(tmp_path / "landing"), str(tmp_path / "job"), dt.timedelta(hours=1)
    cuts = [T0 + h * hour for h in (0, 150, 170, 201)]
    for cut in zip(cuts, cuts[1:]):
        land(df, landing, [cut])
        found = run_station_refresh(spark, landing, weather, root, max_delay=2 * hour, disorder=hour)
    assert compare(found, expected(spark, df, weather)) == []
    last = spark.read.parquet(f"{root}/touched/batch_id=2").filter("kind = 'reading'")
    assert last.select("ts").distinct().count() == 30 + 54
    # a made-up delivery from far back, sent again after its surroundings are forgotten
    land(df.filter("reading_id = 41").withColumn("value", F.lit(1e6)), landing, [(T0, FAR)])
    assert compare(run_station_refresh(spark, landing, weather, root, max_delay=2 * hour, disorder=hour), found.toPandas()) == []
    assert spark.read.parquet(f"{root}/touched/batch_id=3").filter("kind = 'aside'").count() == 1


def test_nothing_landed(spark, tmp_path):
    landing = str(tmp_path / "landing")
    spark.createDataFrame([], MEASUREMENTS).write.parquet(landing)
    assert run_station_refresh(spark, landing, spark.createDataFrame([], WEATHER), str(tmp_path / "job")).count() == 0


def test_job_equals_the_refresh_of_tables(spark):
    folder = data_dir("sf0.001")
    assert table(spark, folder, "measurements").count() > 0
    assert compare(feature_station_stream(spark, folder), feature_stream_refresh(spark, folder).toPandas()) == []
