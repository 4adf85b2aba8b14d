"""Stored topic tables.

A landed topic is a Parquet table (or a folder of Parquet files) per topic.
Reads go through ``spark.read.parquet`` so Catalyst prunes columns and pushes
filters into the scan; nothing here collects data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventflow.sources.topic import read_landed_stream, stream_path

TOPIC_TABLES = ("ad_clicks", "click_lines", "page_views", "view_lines", "student_messages")


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table as a DataFrame."""
    return spark.read.parquet(table_path(data_dir, name))


def read_table_stream(spark: SparkSession, data_dir: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder of Parquet files as a stream, with the stored table's schema.

    New files are picked up in modification-time order; ``max_files_per_trigger``
    bounds each micro-batch so a backlog is consumed at a steady rate.
    """
    path = table_path(data_dir, name)
    schema = spark.read.parquet(path).schema
    return read_landed_stream(spark, stream_path(path), schema, max_files_per_trigger)
