"""Read the landed tables with their declared schemas (no inference)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hazecast.schemas import TABLES


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan ``<base_dir>/<name>.parquet`` with the table's explicit schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(base_dir, name))
