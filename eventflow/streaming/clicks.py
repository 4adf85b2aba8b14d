"""The live click jobs: late-data splitting and windowed device counts in one query.

:func:`start_split` reads the click stream (typed clicks, or raw ``ad,device,millis``
messages that it decodes and quarantines) and splits each micro-batch into on-time and
late rows under the exact watermark (:class:`eventflow.streaming.lateness.LateSplit`).
The counts of :mod:`eventflow.streaming.uniques` are chained to the splitter and run on
the same batch, before it commits.  A restart continues from the job's folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventflow.functions.decode import CLICK_LINE
from eventflow.operators.watermark import MICROSECOND_BUCKETS
from eventflow.schemas import HOUR_MS, OFFSET, PARTITION, WATERMARK_DELAY_MS
from eventflow.sources.sinks import BatchFiles, TableTarget
from eventflow.streaming import uniques
from eventflow.streaming.lateness import LateSplit, late_rows, raw_decoder, start_late_split
from eventflow.streaming.runner import finish


def typed_splitter(folder: str, delay_ms: int = WATERMARK_DELAY_MS, size_ms: int = HOUR_MS) -> LateSplit:
    """Splitter for typed clicks ordered by ``arrival_ms``."""
    return LateSplit(folder, delay_ms=delay_ms, size_ms=size_ms)


def raw_splitter(folder: str, delay_ms: int = WATERMARK_DELAY_MS, size_ms: int = HOUR_MS) -> LateSplit:
    """Splitter for raw click messages ordered by ``broker_time``; malformed
    messages are quarantined."""
    return LateSplit(folder, arrival="arrival_us", buckets=MICROSECOND_BUCKETS, delay_ms=delay_ms,
                     size_ms=size_ms, decode=raw_decoder(CLICK_LINE))


def _late_positions(late: DataFrame) -> DataFrame:
    return late.select(PARTITION, OFFSET, "watermark_ms")


def judging_splitter(folder: str, delay_ms: int = WATERMARK_DELAY_MS) -> LateSplit:
    """Splitter that keeps every click, those behind the watermark with the watermark they met
    (:func:`judged_clicks`)."""
    return LateSplit(folder, delay_ms=delay_ms, size_ms=None, report=_late_positions, pass_late=True)


def judged_clicks(spark: SparkSession, splitter: LateSplit) -> DataFrame:
    """All clicks read so far, once each; ``watermark_ms`` is null for those that were not behind it."""
    kept = spark.read.parquet(splitter.on_time_path).drop("batch_id").dropDuplicates([PARTITION, OFFSET])
    return kept.join(late_rows(spark, splitter), [PARTITION, OFFSET], "left")


def start_split(stream: DataFrame, splitter: LateSplit, trigger: dict | None = None):
    """Start the splitting query; checkpoints under the splitter's folder."""
    return start_late_split(stream, splitter, f"{splitter.folder}/checkpoints/split",
                            trigger or {"processingTime": "10 seconds"})


def _uniques_files(splitter: LateSplit) -> BatchFiles:
    return BatchFiles(f"{splitter.folder}/uniques")


def _first_click_files(splitter: LateSplit) -> BatchFiles:
    return BatchFiles(f"{splitter.folder}/first_clicks")


def hourly_uniques_job(splitter: LateSplit, target: TableTarget | None = None) -> LateSplit:
    """Chain the hourly unique-device count to ``splitter``.

    Without ``target`` the rows go to the splitter's folder (:func:`emitted_uniques`);
    with one they are appended to it per micro-batch, at least once.
    """
    return uniques.count_closed_windows(splitter, target or _uniques_files(splitter))


def first_clicks_job(splitter: LateSplit) -> LateSplit:
    """Chain to ``splitter`` the job that passes each device once per ad and hour (:func:`passed_first_clicks`)."""
    return uniques.pass_first_clicks(splitter, _first_click_files(splitter))


def run_hourly_uniques(spark: SparkSession, stream: DataFrame, splitter: LateSplit,
                       target: TableTarget | None = None) -> None:
    """Drain everything available through the chained split and count."""
    hourly_uniques_job(splitter, target)
    finish(start_split(stream, splitter, {"availableNow": True}))


def emitted_uniques(spark: SparkSession, splitter: LateSplit) -> DataFrame:
    """The counts of all windows closed so far."""
    return _uniques_files(splitter).read(spark)


def passed_first_clicks(spark: SparkSession, splitter: LateSplit) -> DataFrame:
    """The first clicks passed on so far."""
    return _first_click_files(splitter).read(spark)
