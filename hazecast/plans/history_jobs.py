"""Jobs over the stored feature table: bands, null counts, duplicates, fills, training rows, folds and baselines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hazecast.functions.bands import risk_band
from hazecast.functions.interactions import temp_humidity_interaction, wind_interaction
from hazecast.operators import quality
from hazecast.operators.evaluation import assign_folds, cv_summary, fold_boundaries, fold_metrics
from hazecast.operators.features import BASE_MEASURES, normalize_frame, training_rows
from hazecast.operators.fill import fill_by_time
from hazecast.plans.common import table
from hazecast.schemas import LABEL, MODEL_FEATURES
from hazecast.session import written


def feature_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return table(spark, base_dir, "feature_history")


def hourly_risk_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    """Risk band of every stored PM2.5 value and of its label."""
    fh = feature_history(spark, base_dir)
    return fh.select("station_id", "timestamp", "pm25", risk_band("pm25").alias("band"), risk_band(LABEL).alias("label_band"))


def baseline_band_confusion(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often the band of the 24-row mean matches the band of the realized next-24-hour mean."""
    fh = feature_history(spark, base_dir)
    rows = fh.filter(F.col("pm25_rolling_24h_mean").isNotNull() & F.col(LABEL).isNotNull())
    return rows.groupBy(
        risk_band("pm25_rolling_24h_mean").alias("predicted_band"), risk_band(LABEL).alias("actual_band")
    ).agg(F.count("*").alias("n_rows"))


def feature_null_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.feature_null_counts(feature_history(spark, base_dir))


def feature_table_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.feature_table_duplicates(feature_history(spark, base_dir))


def interaction_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both interactions recomputed under the ingest null policy (missing inputs count as 0)."""
    fh = feature_history(spark, base_dir)
    return fh.select(
        "station_id",
        "timestamp",
        wind_interaction("pm25_lag_1h", "wind_speed").alias("pm25_wind_interaction"),
        temp_humidity_interaction("temperature", "relativehumidity").alias("temp_humidity_interaction"),
    )


def fill_all_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every gap of the six base measures filled from the latest earlier instant, else the earliest later one."""
    filled = fill_by_time(feature_history(spark, base_dir), BASE_MEASURES)
    return filled.select("station_id", "timestamp", *BASE_MEASURES)


def latest_feature_row(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored row at its station's newest timestamp.

    ``rank() = 1`` is limited inside each partition before the shuffle, so only each
    task's newest rows per station travel.
    """
    fh = feature_history(spark, base_dir)
    w = Window.partitionBy("station_id").orderBy(F.col("timestamp").desc())
    return fh.withColumn("__r", F.rank().over(w)).filter("__r = 1").drop("__r")


def pm25_trend(spark: SparkSession, base_dir: str, days: int = 14) -> DataFrame:
    """Stored PM2.5 over the ``days`` before each station's newest row."""
    rows = feature_history(spark, base_dir).select("station_id", "timestamp", "pm25")
    newest = rows.groupBy("station_id").agg(F.max("timestamp").alias("__newest"))
    recent = F.col("timestamp") > F.col("__newest") - F.lit(dt.timedelta(days=days))
    return rows.join(newest, "station_id").filter(recent).drop("__newest")


def full_trend(saved: DataFrame) -> DataFrame:
    """All stored PM2.5 of a saved frame, whatever its column case and whether time is a column or the index."""
    return normalize_frame(saved).select("station_id", "timestamp", "pm25")


def training_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Filled stored features, recomputed interactions, complete cases of 14 features and the label."""
    return training_rows(feature_history(spark, base_dir))


def training_input_example(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first five training rows by timestamp, then station, kept with the model as its input example."""
    tm = training_matrix(spark, base_dir)
    return tm.orderBy("timestamp", "station_id").limit(5).select("station_id", "timestamp", *MODEL_FEATURES)


def folded_training_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training rows tagged with every fold that uses them; the matrix is stored, as it is scanned twice."""
    tm = written(training_matrix(spark, base_dir), "training-rows")
    return assign_folds(tm, fold_boundaries(tm))


def time_series_folds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five expanding folds over the training rows, sharing boundaries across stations."""
    return folded_training_rows(spark, base_dir).select("fold", "role", "station_id", "timestamp")


def baseline_fold_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-fold MAE, RMSE and R² of the 24-row rolling mean taken as the forecast."""
    return fold_metrics(folded_training_rows(spark, base_dir), LABEL, "pm25_rolling_24h_mean")


def baseline_cv_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unweighted means of the baseline's fold metrics, with the training row count."""
    folded = folded_training_rows(spark, base_dir)
    summary = cv_summary(fold_metrics(folded, LABEL, "pm25_rolling_24h_mean"))
    n_rows = training_matrix(spark, base_dir).count()
    return summary.select(
        "n_folds",
        F.lit(n_rows).cast("long").alias("n_train_rows"),
        "cv_mae_mean",
        "cv_rmse_mean",
        "cv_r2_mean",
    )
