"""Plan shape: feature jobs stay on the JVM and every window is partitioned by station."""

import re

from hazecast.plans import history_jobs, readings_jobs
from hazecast.plans.common import table
from tests.oracle import data_dir


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_plans_have_no_python_and_no_single_partition(spark):
    base = data_dir("sf0.001")
    for job in (readings_jobs.station_features_job, readings_jobs.core_pm25_features, history_jobs.training_matrix):
        text = plan_text(job(spark, base))
        assert "PythonUDF" not in text and "ArrowEvalPython" not in text and "BatchEvalPython" not in text
        assert "SinglePartition" not in text
        for spec in re.findall(r"Window \[.*?\], \[(.*?)\]", text):
            assert "station_id" in spec


def test_measurement_scan_prunes_columns(spark):
    text = plan_text(readings_jobs.late_readings(spark, data_dir("sf0.001")))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", text).group(1)
    assert "unit" not in schema and "sensor_id" not in schema


def _without_broadcast_or_adaptive(spark):
    saved = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return saved


def test_latest_row_is_limited_before_the_shuffle(spark):
    text = plan_text(history_jobs.latest_feature_row(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in text and "Partial" in text
