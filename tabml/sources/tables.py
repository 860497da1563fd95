"""Typed tables stored as Parquet, one ``<name>.parquet`` per table in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Columns of the typed tool-job table, in export order.
JOB_COLUMNS = [
    "job_ref", "c1", "c2", "c3", "c4", "c5", "site_code", "tool_days", "crew_size",
    "x1", "x2", "x3", "x4", "start_date", "end_date", "supervisor", "status", "remarks",
]
JOB_CATEGORIES = ["c1", "c2", "c3", "c4", "c5"]
JOB_NUMERICS = ["x1", "x2", "x3", "x4"]

# Declared telemetry schema, in export order.
READING_FIELDS = [
    ("record_id", "bigint"), ("failed", "int"), ("acq_time", "bigint"),
    ("event_type", "string"), ("channel", "string"), ("component", "string"),
    ("fail_time", "double"), ("reading", "int"), ("unit_id", "bigint"),
]
READING_COLUMNS = [name for name, _ in READING_FIELDS]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def job_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed tool-job table."""
    return read_table(spark, data_dir, "job_records")


def unit_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed telemetry readings table."""
    return read_table(spark, data_dir, "unit_readings")


def job_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw lines of the tool-job exports."""
    return read_table(spark, data_dir, "job_lines")


def reading_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw lines of the telemetry exports."""
    return read_table(spark, data_dir, "reading_lines")
