"""Model versions and the run log.

A finished training run appends one row to the run log and saves its model under a
numbered folder; the latest finished version is the one scoring uses.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.functions.time import utc_lit
from hazecast.schemas import MODEL_RUNS

MODEL_NAME = "pm25_forecaster"
EXPERIMENT = "pm25_next24h"


def model_path(registry_root: str, version: int, name: str = MODEL_NAME) -> str:
    return f"{registry_root}/{name}/{version:04d}"


def next_ids(runs: DataFrame) -> tuple[int, int]:
    """The next run id and the next model version (1 when no run has finished)."""
    r = runs.agg(F.max("run_id").alias("run_id"), F.max("version").alias("version")).first()
    return (r["run_id"] or 0) + 1, (r["version"] or 0) + 1


def run_record(
    spark: SparkSession,
    run_id: int,
    version: int,
    params_json: str,
    n_features: int,
    n_train_rows: int,
    summary: DataFrame,
    artifact_path: str | None,
    started_at: dt.datetime,
) -> DataFrame:
    """One finished run as a row of the run log; ``summary`` holds the mean fold metrics."""
    return summary.select(
        F.lit(run_id).cast("long").alias("run_id"),
        F.lit(EXPERIMENT).alias("experiment"),
        F.lit(MODEL_NAME).alias("model_name"),
        F.lit(version).cast("int").alias("version"),
        utc_lit(started_at).alias("started_at"),
        F.current_timestamp().alias("ended_at"),
        F.lit("FINISHED").alias("status"),
        F.lit(params_json).alias("params"),
        F.lit(n_features).cast("int").alias("n_features"),
        F.lit(n_train_rows).cast("long").alias("n_train_rows"),
        F.col("cv_r2_mean").cast("double"),
        F.col("cv_rmse_mean").cast("double"),
        F.col("cv_mae_mean").cast("double"),
        F.lit(artifact_path).cast("string").alias("artifact_path"),
    )


def append_run(record: DataFrame, runs_path: str) -> None:
    """Append to the run log; existing rows are never rewritten."""
    record.select(*[f.name for f in MODEL_RUNS.fields]).write.mode("append").parquet(runs_path)


def read_runs(spark: SparkSession, runs_path: str) -> DataFrame:
    return spark.read.schema(MODEL_RUNS).parquet(runs_path)
