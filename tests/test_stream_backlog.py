"""A backlog of landed files is taken in together, not file by file."""

import os

import pytest

from hazecast.plans import stream_jobs
from tests.oracle import data_dir


@pytest.mark.parametrize("job, stored", [("feature_station_stream", "features"), ("feature_stream_refresh", "late_readings")])
def test_landed_files_share_a_batch(spark, tmp_path, monkeypatch, job, stored):
    base, folder, root = data_dir("sf0.001"), str(tmp_path / "tables"), str(tmp_path / "job")
    for name in ("weather_hours", "feature_history"):
        spark.read.parquet(f"{base}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    spark.read.parquet(f"{base}/measurements.parquet").repartition(3).write.parquet(f"{folder}/measurements.parquet")
    monkeypatch.setattr(stream_jobs, "job_dir", lambda *_: root)
    assert getattr(stream_jobs, job)(spark, folder).count() > 0
    assert [d for d in os.listdir(f"{root}/{stored}") if d.startswith("batch_id=")] == ["batch_id=0"]
