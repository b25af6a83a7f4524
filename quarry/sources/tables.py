"""The landing tables, read from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LANDING_TABLES = ("user_lines", "activity_lines", "person_lines", "name_lines",
                  "text_lines", "payloads", "task_log_lines")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
