"""Jobs that read the landed measurements as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hazecast.operators.quality import late_by_day
from hazecast.plans.common import table
from hazecast.session import job_dir
from hazecast.sources.tables import table_path
from hazecast.streaming.day_store import arrivals, land_stream
from hazecast.streaming.refresh import run_stream_refresh
from hazecast.streaming.set_aside import set_aside_late
from hazecast.streaming.station_state import run_station_refresh

BACKLOG_FILES = 1000
"""Landed files that one batch takes in. A batch rewrites the tails it touches, so a backlog goes faster in few batches."""


def _landed(base_dir: str) -> str:
    """The measurements as a glob: a stream takes a plain path for a folder, and the table may be one file."""
    return f"{table_path(base_dir, 'measurements')[:-1]}[t]"


def feature_stream_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feature rows of all readings that arrived in time, kept current batch by batch."""
    return run_stream_refresh(
        spark,
        _landed(base_dir),
        table(spark, base_dir, "weather_hours"),
        table(spark, base_dir, "feature_history"),
        job_dir(spark, "feature-stream-refresh"),
        max_files_per_trigger=BACKLOG_FILES,
    )


def feature_station_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The same feature rows from a stream that remembers recent readings per station and reads no stored history."""
    weather = table(spark, base_dir, "weather_hours")
    root = job_dir(spark, "station-stream")
    return run_station_refresh(spark, _landed(base_dir), weather, root, max_files_per_trigger=BACKLOG_FILES)


def stream_set_aside(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per station and day, the readings that arrived too late for the streaming refresh."""
    table(spark, base_dir, "measurements")
    return late_by_day(set_aside_late(spark, _landed(base_dir), job_dir(spark, "stream-set-aside")))


def readings_day_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land the measurements as typed readings stored by day; what each day's arrivals brought."""
    table(spark, base_dir, "measurements")
    land_stream(spark, _landed(base_dir), root := job_dir(spark, "readings-by-day"))
    return arrivals(spark, root)
