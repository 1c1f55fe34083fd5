"""Readings are spread over more tasks when there are more of them, so that no task's memory grows with the table."""

import re

import pytest

from hazecast.operators import pivot
from hazecast.plans import readings_jobs
from tests.oracle import data_dir

JOBS = [
    "gap_filled_wide",
    "hourly_wide_readings",
    "unfillable_pm25_gaps",
    "rolling_pm25_stats",
    "core_pm25_features",
    "forward_24h_label",
    "pm25_lags",
    "pm25_quantiles_approx",
    "hourly_completeness",
    "pm25_daily_profile",
]


@pytest.mark.parametrize("job", JOBS)
def test_tasks_of_the_pivot_follow_the_number_of_readings(spark, monkeypatch, job):
    base = data_dir("sf0.001")
    rows = spark.read.parquet(f"{base}/measurements.parquet").count()
    for tasks in (40, 80):
        monkeypatch.setattr(pivot, "TASK_ROWS", -(-rows // tasks))
        plan = getattr(readings_jobs, job)(spark, base)._jdf.queryExecution().executedPlan().toString()
        spread = re.findall(r"hashpartitioning\(station_id[^)]*, ts[^)]*, (\d+)\), REPARTITION_BY_NUM", plan)
        assert [int(n) for n in spread] == [-(-rows // pivot.TASK_ROWS)]
