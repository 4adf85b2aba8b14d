"""The student ingest job: JSON messages into a relational table.

Each micro-batch is decoded with Spark expressions and appended to the target
table through parallel batched writers (:mod:`eventflow.sources.sinks`).
Spark commits the batch's source offsets only after the ``foreachBatch``
function returns, so every decoded row is written before its progress is
saved: delivery is at least once, and a restart can only repeat the batch
that was in flight.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.functions.decode import student_fields, with_parsed_student
from eventflow.schemas import OFFSET, PARTITION
from eventflow.session import stored
from eventflow.sources.sinks import TableTarget
from eventflow.streaming.current import CurrentRows
from eventflow.streaming.runner import start


class MalformedMessage(ValueError):
    """A message could not be decoded and the job runs with ``on_error='fail'``."""


def _decoded(batch: DataFrame) -> DataFrame:
    fields, ok = student_fields(F.col("value"), F.col("_parsed"))
    return with_parsed_student(batch).select(*batch.columns, *fields, ok.alias("_ok"))


class StudentIngest:
    """``foreachBatch`` function decoding student messages into ``target``.

    ``on_error='drop'`` leaves malformed messages out and, when ``quarantine``
    is given, appends them there with their position and raw text.
    ``on_error='fail'`` checks the whole batch first and fails the query on a
    malformed message before anything of that batch is written.

    With ``progress``, a folder of the job, a large batch counts as many small ones:
    it is committed by epoch-aligned intervals of ``commit_ms`` of broker time.  A
    malformed message then fails the query once the intervals before its own are
    written.  How far they reach is saved for the batch, so a restart goes on from there.
    """

    def __init__(self, target: TableTarget, quarantine: TableTarget | None = None, on_error: str = "drop",
                 progress: str | None = None, commit_ms: int = 10_000):
        if on_error not in ("drop", "fail"):
            raise ValueError("on_error must be 'drop' or 'fail'")
        self.target, self.quarantine, self.on_error = target, quarantine, on_error
        self.progress, self.commit_ms = progress, commit_ms

    def _written_until(self, spark, batch_id: int) -> int | None:
        """The broker time up to which an earlier, failed try wrote this batch."""
        written = stored(spark, f"{self.progress}/batch_id={batch_id}")
        return None if written is None else written.agg(F.max("until_ms")).first()[0]

    def _write(self, rows: DataFrame) -> None:
        self.target.append(rows.filter("_ok").select("id", "name", "password", "age"))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        broker_ms = F.unix_millis("broker_time")
        if self.progress is not None and (until := self._written_until(spark, batch_id)) is not None:
            batch = batch.filter(broker_ms >= until)
        decoded = _decoded(batch).persist()
        try:
            if self.on_error == "fail":
                arrival = F.lit(0) if self.progress is None else broker_ms
                bad = (decoded.filter(~F.col("_ok")).select(arrival.alias("at"), PARTITION, OFFSET)
                       .orderBy("at", PARTITION, OFFSET).first())
                if bad is not None:
                    if self.progress is not None:
                        self._write_before(decoded, bad["at"] - bad["at"] % self.commit_ms, batch_id)
                    raise MalformedMessage(
                        f"malformed student message at partition {bad[PARTITION]} offset {bad[OFFSET]}")
            self._write(decoded)
            if self.quarantine is not None:
                self.quarantine.append(decoded.filter(~F.col("_ok")).select(PARTITION, OFFSET, "value"))
        finally:
            decoded.unpersist()

    def _write_before(self, decoded: DataFrame, until_ms: int, batch_id: int) -> None:
        """Write the intervals before ``until_ms`` and save how far they reach."""
        self._write(decoded.filter(F.unix_millis("broker_time") < until_ms))
        decoded.sparkSession.range(1).select(F.lit(until_ms).cast("bigint").alias("until_ms")).write.mode(
            "append").parquet(f"{self.progress}/batch_id={batch_id}")


class StudentUpsert:
    """``foreachBatch`` function keeping one current record per student in ``table``
    (see :func:`current_students`): that of the last decodable message by broker time,
    partition and offset, even if an older one is read after it."""

    def __init__(self, table: CurrentRows, quarantine: TableTarget):
        self.table, self.quarantine = table, quarantine

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        decoded = _decoded(batch).persist()
        try:
            self.table.put(decoded.filter("_ok").drop("_ok", "value"), batch_id)
            self.quarantine.append(decoded.filter(~F.col("_ok")).select(PARTITION, OFFSET, "value"))
        finally:
            decoded.unpersist()


def current_students(folder: str) -> CurrentRows:
    """The table of current student records kept in ``folder``."""
    return CurrentRows(folder, key=("id",), order=("broker_time", PARTITION, OFFSET))


def start_student_ingest(messages: DataFrame, ingest: StudentIngest | StudentUpsert, checkpoint: str,
                         trigger: dict | None = None):
    """Start the ingest query; ``trigger`` defaults to a 10-second cadence."""
    writer = (messages.writeStream.foreachBatch(ingest)
              .option("checkpointLocation", checkpoint))
    return start(messages.sparkSession, writer, trigger)
