"""Exact late-data splitting of a click stream, micro-batch by micro-batch.

Spark's own watermark advances once per micro-batch, from the previous
batches' largest event time.  The live rule is finer: the watermark before a
click is the largest event time of *every* click that arrived before it,
including earlier clicks of the same micro-batch.  The :class:`LateSplit`
``foreachBatch`` function applies that rule exactly:

* the largest event time of all earlier batches (the high-water mark) is
  saved per batch id in the job's folder, so a retried batch reads the same
  value and writes the same rows;
* the largest offset read of each topic partition is saved with it.  A log hands
  out a partition's messages in the order of their offsets, so a row at or below
  that offset is a redelivered copy and is skipped;
* rows whose time has no window within 64 bits are set aside in
  ``no_window/batch_id=N`` with their positions;
* within the batch, the running maximum in arrival order comes from the
  distributed prefix scan of :mod:`eventflow.operators.watermark`;
* late rows, with the watermark they failed against, go to the ``late/batch_id=N``
  side output.  Writes only append; a retried batch appends the same rows again, and
  readers ignore such copies, so a retry neither loses nor repeats a reported row;
* on-time rows are handed to the jobs chained with :meth:`LateSplit.then`, together with
  the watermark before and after the batch.  These jobs keep what they need of them
  until the watermark has passed it, so the feed itself is not stored.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.decode import Field, delimited_fields
from eventflow.functions.text import late_click_message
from eventflow.functions.windows import has_window
from eventflow.operators.watermark import MILLISECOND_BUCKETS, is_late, max_before, without_window
from eventflow.schemas import HOUR_MS, OFFSET, PARTITION, WATERMARK_DELAY_MS
from eventflow.session import MadeFolders
from eventflow.streaming.runner import start

LEAST_MS = -2**63


def late_click_report(late: DataFrame) -> DataFrame:
    """Late clicks as they are reported, with their printed message."""
    return late.select(PARTITION, OFFSET, "ad_id", "device_id", "time_ms", "watermark_ms",
                       late_click_message().alias("message"))


def raw_decoder(layout: tuple[Field, ...]):
    """A splitter's ``decode`` step for a raw topic of delimited messages: typed rows with
    their arrival in microseconds, and rejected messages (``msg_partition, msg_offset, value``)."""
    def decode(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
        fields, ok = delimited_fields(F.col("value"), layout)
        marked = batch.select(PARTITION, OFFSET, "broker_time", "value", *fields, ok.alias("_ok"))
        good = marked.filter("_ok").select(PARTITION, OFFSET, "broker_time", F.unix_micros("broker_time").alias("arrival_us"),
                                           *[field.name for field in layout])
        return good, marked.filter(~F.col("_ok")).select(PARTITION, OFFSET, "value")
    return decode


class LateSplit:
    """``foreachBatch`` function splitting each micro-batch into on-time and
    late rows under the exact arrival-order watermark.

    ``folder`` is owned by this job; ``arrival`` must be integral (use
    microseconds of ``broker_time`` for raw topics, with ``buckets`` in the
    same unit).  A row is late when the watermark has closed the window of
    ``size_ms`` that holds it or, with ``size_ms`` None, when its own time is below
    the watermark.  ``report`` makes the side output of the late rows; with
    ``pass_late`` they are reported and stay in the feed, which is then written to
    ``on_time/batch_id=N``.
    """

    def __init__(self, folder: str, time: str = "time_ms", arrival: str = "arrival_ms",
                 delay_ms: int = WATERMARK_DELAY_MS, size_ms: int | None = HOUR_MS,
                 buckets: tuple[int, ...] = MILLISECOND_BUCKETS,
                 report: Callable[[DataFrame], DataFrame] = late_click_report, pass_late: bool = False,
                 decode=None):
        self.folder = folder.rstrip("/")
        self.time, self.arrival, self.buckets = time, arrival, buckets
        self.delay_ms, self.size_ms = delay_ms, size_ms
        self.report, self.pass_late = report, pass_late
        # Optional ``batch -> (typed rows, rejected raw rows)`` step for raw
        # topics; rejected rows go to the quarantine folder.
        self.decode = decode
        self.downstream = []
        self.made = MadeFolders()

    def then(self, job) -> "LateSplit":
        """Run ``job(rows, batch_id, since, until)`` on every batch's on-time rows before the
        batch commits.  The watermark rose from ``since`` to ``until`` (None: not set yet): no
        row that comes later belongs to a window that ends, or has a time, below ``until``.
        A batch can be retried.  Jobs are chained before the stream first starts."""
        self.downstream.append(job)
        return self

    def _watermark(self, high_water: int | None) -> int | None:
        return None if high_water is None else max(high_water - self.delay_ms, LEAST_MS)

    @property
    def on_time_path(self) -> str:
        return f"{self.folder}/on_time"

    @property
    def late_path(self) -> str:
        return f"{self.folder}/late"

    @property
    def quarantine_path(self) -> str:
        return f"{self.folder}/quarantine"

    @property
    def no_window_path(self) -> str:
        return f"{self.folder}/no_window"

    @property
    def high_water_path(self) -> str:
        return f"{self.folder}/high_water"

    def reached(self, spark: SparkSession, batch_id: int) -> DataFrame | None:
        """``msg_partition, last_offset, high_water_ms`` of all batches before
        ``batch_id``; None for the first.

        Batch ``batch_id - 1`` always finished before ``batch_id`` starts, so
        its record is read directly; older records are never listed.
        """
        if batch_id == 0:
            return None
        # A missing record is an error: without it late clicks would pass as on time.
        return (spark.read.parquet(f"{self.high_water_path}/batch_id={batch_id - 1}")
                .groupBy(PARTITION).agg(F.max("last_offset").alias("last_offset"), F.max("high_water_ms").alias("high_water_ms")))

    def split(self, batch: DataFrame, previous_high: int | None) -> DataFrame:
        """Every row of ``batch`` with ``watermark_ms`` and ``late``."""
        marked = max_before(batch, self.time, arrival=self.arrival, buckets=self.buckets, out="_before")
        highest = F.greatest(F.col("_before"), F.lit(previous_high).cast("bigint"))
        late = (F.coalesce(F.col(self.time) < F.col("watermark_ms"), F.lit(False)) if self.size_ms is None
                else is_late(self.time, "watermark_ms", self.size_ms))
        return (marked.withColumn("watermark_ms", F.try_subtract(highest, F.lit(self.delay_ms)))
                .withColumn("late", late).drop("_before"))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        reached, previous, fresh = self.reached(spark, batch_id), None, batch
        if reached is not None:
            previous = reached.agg(F.max("high_water_ms")).first()[0]
            fresh = (batch.join(reached.select(PARTITION, "last_offset"), PARTITION, "left")
                     .filter(F.col("last_offset").isNull() | (F.col(OFFSET) > F.col("last_offset")))
                     .select(*batch.columns))
        raw = fresh.persist()
        try:
            rows = raw
            if self.decode is not None:
                rows, rejects = self.decode(raw)
                rejects.write.mode("append").parquet(f"{self.quarantine_path}/batch_id={batch_id}")
            if self.size_ms is not None:
                without_window(rows, self.time, self.size_ms).write.mode("append").parquet(
                    f"{self.no_window_path}/batch_id={batch_id}")
                rows = rows.filter(has_window(self.time, self.size_ms))
            split = self.split(rows, previous).persist()
            try:
                passed = split.filter(~F.col("late") | F.lit(self.pass_late)).drop("late", "watermark_ms")
                if self.pass_late:
                    passed.write.mode("append").parquet(f"{self.on_time_path}/batch_id={batch_id}")
                (self.report(split.filter("late"))
                 .write.mode("append").parquet(f"{self.late_path}/batch_id={batch_id}"))
                highest = split.agg(F.max(self.time).alias("m")).first()["m"]
                if previous is not None and (highest is None or highest < previous):
                    highest = previous
                for job in self.downstream:
                    job(passed, batch_id, self._watermark(previous), self._watermark(highest))
            finally:
                split.unpersist()
            offsets = raw.groupBy(PARTITION).agg(F.max(OFFSET).alias("last_offset"))
            if reached is not None:
                offsets = (offsets.unionByName(reached.select(PARTITION, "last_offset"))
                           .groupBy(PARTITION).agg(F.max("last_offset").alias("last_offset")))
            (offsets.withColumn("high_water_ms", F.lit(highest).cast("bigint")).coalesce(1)
             .write.mode("append").parquet(f"{self.high_water_path}/batch_id={batch_id}"))
            self.made.add(batch_id, f"{self.high_water_path}/batch_id={batch_id}")
            self.made.remove_before(batch_id - 1, spark)
        finally:
            raw.unpersist()


def start_late_split(stream: DataFrame, splitter: LateSplit, checkpoint: str, trigger: dict | None = None):
    """Start the splitting query over ``stream``; returns the running query."""
    writer = (stream.writeStream.foreachBatch(splitter)
              .option("checkpointLocation", checkpoint))
    return start(stream.sparkSession, writer, trigger)


def late_rows(spark: SparkSession, splitter: LateSplit) -> DataFrame:
    """Every late row reported so far, once (a retried batch may have written
    its rows twice)."""
    return spark.read.parquet(splitter.late_path).drop("batch_id").distinct()


def quarantined_rows(spark: SparkSession, splitter: LateSplit) -> DataFrame:
    """Every message the splitter's decoding rejected so far, once."""
    return spark.read.parquet(splitter.quarantine_path).drop("batch_id").distinct()
