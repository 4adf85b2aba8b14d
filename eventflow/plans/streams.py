"""Stream jobs run over the stored topic tables as bounded replays.

Each function reads a stored table as a stream, drains it (``availableNow``,
or a short processing-time run where timers fire on the wall clock) and
returns what the job's sink holds.  The jobs themselves live in
:mod:`eventflow.streaming`; only the input source differs in production.
Every run gets a fresh folder under the session's checkpoint root.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.schemas import INACTIVITY_TIMEOUT_MS
from eventflow.session import fresh_folder
from eventflow.sources.sinks import ParquetTable
from eventflow.sources.tables import read_table, read_table_stream
from eventflow.streaming import clicks, uniques, views
from eventflow.streaming.lateness import late_rows
from eventflow.streaming.runner import finish, run_until
from eventflow.streaming.students import StudentIngest, StudentUpsert, current_students, start_student_ingest


#: Files that one micro-batch takes of a stored table whose order does not matter.
FILES_PER_BATCH = 64


def late_clicks_stream(spark: SparkSession, data_dir: str, stream: DataFrame | None = None) -> DataFrame:
    """Consume clicks as a stream and report each late click to a side output.

    ``stream`` delivers clicks in arrival order; without it, the stored table is read
    as one batch."""
    splitter = clicks.typed_splitter(fresh_folder(spark, "late_clicks_stream"))
    if stream is None:
        stream = read_table_stream(spark, data_dir, "ad_clicks")
    finish(clicks.start_split(stream, splitter, {"availableNow": True}))
    return late_rows(spark, splitter)


def running_unique_devices_stream(spark: SparkSession, data_dir: str, stream: DataFrame | None = None) -> DataFrame:
    """Publish growing distinct-device counts per ad and hour; returns the
    latest published count of every window.  ``stream`` as in :func:`late_clicks_stream`."""
    splitter = uniques.publish_running_counts(clicks.typed_splitter(fresh_folder(spark, "running_unique_devices_stream")))
    if stream is None:
        stream = read_table_stream(spark, data_dir, "ad_clicks")
    finish(clicks.start_split(stream, splitter, {"availableNow": True}))
    return uniques.running_counts(splitter).read(spark)


def pending_users_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each user's pending view while consuming page views; returns
    the final pending views (users whose last view was the goal are absent)."""
    folder = fresh_folder(spark, "pending_users_stream")
    stream = read_table_stream(spark, data_dir, "page_views", FILES_PER_BATCH)
    finish(views.start_pending(stream, folder, {"availableNow": True}))
    return views.latest_pending(spark, folder)


def _ingest(spark: SparkSession, data_dir: str, name: str):
    folder = fresh_folder(spark, name)
    target = ParquetTable(f"{folder}/students")
    quarantine = ParquetTable(f"{folder}/quarantine")
    messages_stream = read_table_stream(spark, data_dir, "student_messages", FILES_PER_BATCH)
    finish(start_student_ingest(messages_stream, StudentIngest(target, quarantine, "drop"),
                                f"{folder}/checkpoint", {"availableNow": True}))
    return target, quarantine


def student_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream student messages into the student table; returns the table."""
    target, _ = _ingest(spark, data_dir, "student_ingest_stream")
    return target.read(spark)


def student_ingest_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream student messages in drop mode; returns the quarantine table of
    rejected messages."""
    _, quarantine = _ingest(spark, data_dir, "student_ingest_quarantine")
    return quarantine.read(spark)


def student_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream student messages into a table with one current record per student;
    returns the table."""
    folder = fresh_folder(spark, "student_upsert_stream")
    students = current_students(f"{folder}/students")
    finish(start_student_ingest(read_table_stream(spark, data_dir, "student_messages", FILES_PER_BATCH),
                                StudentUpsert(students, ParquetTable(f"{folder}/quarantine")),
                                f"{folder}/checkpoint", {"availableNow": True}))
    return students.read(spark).select("id", "name", "password", "age")


def _wallclock(spark: SparkSession, stored: DataFrame, view_stream: DataFrame, name: str) -> DataFrame:
    """Run the processing-time job until every alert of the ``stored`` views is out.

    A view can alert up to one timeout after it was made, so a replay of recent
    views waits for the last of them; views dated after the start are not waited for.
    """
    folder = fresh_folder(spark, name)
    began = int(time.time() * 1000)
    latest = stored.where(F.col("time_ms") <= began).agg(F.max("time_ms")).first()[0]
    if stored.isEmpty():
        return spark.createDataFrame([], "user_id long, deadline_ms long")
    due = dt.datetime.fromtimestamp((latest or 0) / 1000 + INACTIVITY_TIMEOUT_MS / 1000, dt.timezone.utc)
    query = views.start_wallclock_alerts(view_stream, folder, {"processingTime": "1 second"})

    def all_alerts_sent() -> bool:
        # A batch without views, begun once the last deadline was over, has sent every alert.
        progress = query.lastProgress
        return (progress is not None and "addBatch" in progress["durationMs"]
                and not any(s["numInputRows"] for s in progress["sources"] if not s["description"].startswith("Rate"))
                and dt.datetime.fromisoformat(progress["timestamp"]) > due)

    run_until(query, all_alerts_sent)
    return views.wallclock_files(folder).read(spark)


def inactivity_alerts_wallclock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processing-time inactivity alerts over the page-view stream: a user is
    alerted once the wall clock passes their last non-goal view plus two
    minutes, even if no more data arrives."""
    return _wallclock(spark, read_table(spark, data_dir, "page_views"),
                      read_table_stream(spark, data_dir, "page_views", FILES_PER_BATCH), "inactivity_alerts_wallclock")


def inactivity_alerts_wallclock_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same from raw ``user,page,millis`` messages, decoded in the stream;
    the message's broker time is its arrival."""
    return _wallclock(spark, views.decode_view_stream(read_table(spark, data_dir, "view_lines")),
                      views.decode_view_stream(read_table_stream(spark, data_dir, "view_lines", FILES_PER_BATCH)),
                      "inactivity_alerts_wallclock_stream")
