"""Batch loads of job results into relational tables.

Each job computes its rows, appends them to a :class:`TableTarget` through
parallel batched writers, and returns what the table holds afterwards.  With
no target given, a fresh Parquet table under the session's checkpoint folder
stands in for the database, so the jobs also run where no database is
reachable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventflow.operators import inactivity, messages
from eventflow.plans.uniques import on_time_uniques
from eventflow.session import fresh_folder
from eventflow.sources.sinks import ParquetTable, TableTarget
from eventflow.sources.tables import read_table
from eventflow.streaming.students import MalformedMessage

WRITERS = 5


def load(rows: DataFrame, target: TableTarget) -> DataFrame:
    """Append ``rows`` to ``target`` and return the table's contents."""
    target.append(rows)
    return target.read(rows.sparkSession)


def _target(spark: SparkSession, name: str, target: TableTarget | None) -> TableTarget:
    return target or ParquetTable(fresh_folder(spark, name), writers=WRITERS)


def student_batch_load(spark: SparkSession, data_dir: str, target: TableTarget | None = None,
                       on_error: str = "drop") -> DataFrame:
    """Decode every stored student message (copies included: a message stored
    twice is written twice) and append the records through five writers.

    ``on_error='drop'`` leaves malformed messages out; ``'fail'`` raises
    :class:`MalformedMessage` before anything is written.
    """
    if on_error not in ("drop", "fail"):
        raise ValueError("on_error must be 'drop' or 'fail'")
    decoded = messages.decode_students(read_table(spark, data_dir, "student_messages"), "keep")
    if on_error == "fail":
        # Check every message before the first row is written, so a malformed
        # one aborts the load with the table untouched.
        bad = decoded.filter(~decoded["ok"]).select("msg_partition", "msg_offset").first()
        if bad is not None:
            raise MalformedMessage(f"malformed student message at partition {bad[0]} offset {bad[1]}")
    rows = decoded.filter("ok").select("id", "name", "password", "age")
    return load(rows, _target(spark, "student_batch_load", target))


def hourly_uniques_to_table(spark: SparkSession, data_dir: str, target: TableTarget | None = None) -> DataFrame:
    """Append the on-time hourly distinct-device counts to a reporting table."""
    rows = on_time_uniques(read_table(spark, data_dir, "ad_clicks"))
    return load(rows, _target(spark, "hourly_uniques_to_table", target))


def alerts_to_table(spark: SparkSession, data_dir: str, target: TableTarget | None = None) -> DataFrame:
    """Append the event-time inactivity alerts to the offer service's table."""
    rows = inactivity.inactivity_alerts(read_table(spark, data_dir, "page_views"))
    return load(rows, _target(spark, "alerts_to_table", target))
