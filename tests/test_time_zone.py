"""Results don't depend on the time zone of the machine that starts a job."""

import os
import subprocess
import sys

from tests.oracle import data_dir

CODE = """
import sys
from pyspark.sql import SparkSession, functions as F
from hazecast.plans import history_jobs, readings_jobs
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.checkpoint.dir", sys.argv[2]).getOrCreate()
for df in (readings_jobs.readings_in_window(spark, sys.argv[1]), history_jobs.time_series_folds(spark, sys.argv[1])):
    print("RESULT", *df.agg(F.count("*"), F.bit_xor(F.xxhash64(*df.columns))).first())
"""


def test_windows_and_folds_are_the_same_in_any_zone(tmp_path):
    def run(zone):
        command = [sys.executable, "-c", CODE, data_dir("sf0.001"), str(tmp_path / zone.replace("/", "-"))]
        out = subprocess.run(command, env=os.environ | {"TZ": zone}, capture_output=True, text=True, check=True).stdout
        return [line for line in out.splitlines() if line.startswith("RESULT")]

    assert run("UTC") == run("America/New_York") == run("Asia/Tokyo")
