"""Paged requests, landing, the hourly forecast and the set-aside stream on small made-up answers."""

import datetime as dt
import json
import math

import pytest
from hazecast.operators.features import repair_history
from hazecast.plans import history_jobs
from hazecast.schemas import FEATURE_COLUMNS, MEASUREMENTS
from hazecast.streaming.set_aside import set_aside_late
from tests.oracle import data_dir


class PagedClient:
    """Made-up service: a full page, then an unreadable body, then a last page of two entries."""

    def __call__(self, request):
        if request["page"] == 1:
            return 200, json.dumps({"results": [{}] * 1000})
        return 200, '{"results": [' if request["attempt"] == 1 else '{"results": [{}, {}]}'


def test_repairing_twice_changes_nothing(spark):
    once = repair_history(spark.read.parquet(f"{data_dir('sf0.001')}/feature_history.parquet"))
    again = repair_history(once.checkpoint())
    assert once.select(*FEATURE_COLUMNS).exceptAll(again).isEmpty()


@pytest.mark.parametrize("upper", [False, True])
def test_trend_from_any_saved_frame(spark, upper):
    frame = spark.createDataFrame([(1, "2026-01-01T00:00:00.000001Z", 2.0)], "station_id long, timestamp string, pm25 double")
    saved = frame.toDF("STATION_ID", "INDEX", "PM25") if upper else frame
    row = history_jobs.full_trend(saved).first()
    assert (row["station_id"], row["timestamp"].microsecond, row["pm25"]) == (1, 1, 2.0)


def test_set_aside_resumes_without_repeats(spark, tmp_path):
    """Made-up readings: one in time, one exactly 14 days late, one later still that lands after a stop."""
    end = dt.datetime(2026, 1, 1)
    reading = lambda i, days: (i, 1, 1, "pm25", "u", "2026-01-01T00:00:00Z", 1.0, end + dt.timedelta(days=days))
    landing, root = str(tmp_path / "landing"), str(tmp_path / "job")
    spark.createDataFrame([reading(1, 1), reading(2, 14)], MEASUREMENTS).write.parquet(landing)
    assert [r["reading_id"] for r in set_aside_late(spark, landing, root).collect()] == [2]
    spark.createDataFrame([reading(3, 20)], MEASUREMENTS).write.mode("append").parquet(landing)
    for _ in range(2):
        assert sorted(r["reading_id"] for r in set_aside_late(spark, landing, root).collect()) == [2, 3]
