"""Topic messages as text rows.

Every stream job starts from rows ``msg_partition, msg_offset, broker_time,
value``: the message text with its position in the log.  Keys, headers and
other broker metadata are not used.  In production the rows come from a Kafka
topic; a folder of landed Parquet files gives the same rows for replays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.schemas import OFFSET, PARTITION, TOPIC_TEXT


def read_kafka_topic(spark: SparkSession, bootstrap_servers: str, topic: str,
                     max_offsets_per_trigger: int | None = None, **options: str) -> DataFrame:
    """Subscribe to one Kafka topic as a stream of text rows.

    ``max_offsets_per_trigger`` bounds each micro-batch, which is how a slow
    sink pushes back on the source.  Needs the Spark Kafka connector on the
    class path.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    raw = reader.options(**options).load()
    return raw.select(F.col("partition").alias(PARTITION), F.col("offset").alias(OFFSET),
                      F.col("timestamp").alias("broker_time"), F.col("value").cast("string").alias("value"))


def read_landed_stream(spark: SparkSession, path: str, schema=TOPIC_TEXT,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream landed Parquet files under ``path`` (a folder or a glob).

    Files are taken in modification-time order, ``max_files_per_trigger`` per
    micro-batch when given.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def stream_path(path: str) -> str:
    """A path the streaming file source accepts: a single landed file is
    turned into a one-file glob, since the source lists folders or globs."""
    return path if not path.endswith(".parquet") else path[:-1] + "[t]"
