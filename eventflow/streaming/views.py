"""The live page-view jobs: pending views and inactivity alerts.

* :func:`pending_view_stream` keeps each user's last-arriving view as a
  streaming aggregate (``max_by`` on the arrival order); the state is one row
  per user in the state store.
* :func:`then_alert` runs the event-time alert rule behind a splitter that judges every
  view against the watermark at its own arrival, so that alerts do not depend on how
  the stream is cut into batches.  Views stay in the job's folder until their deadline
  has passed; all times are 64-bit milliseconds.
* :func:`start_wallclock_alerts` is the processing-time variant: a table of pending
  views, of which each micro-batch takes those whose deadline the clock has passed.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventflow.functions.decode import VIEW_LINE
from eventflow.operators.inactivity import inactivity_alerts, is_goal, without_deadline
from eventflow.operators.messages import decode_lines
from eventflow.operators.watermark import MICROSECOND_BUCKETS
from eventflow.schemas import HOUR_MS, INACTIVITY_TIMEOUT_MS, OFFSET, PARTITION, SHOP_PAGE
from eventflow.session import MadeFolders
from eventflow.sources.sinks import BatchFiles, TableTarget
from eventflow.streaming.current import CurrentRows
from eventflow.streaming.lateness import LEAST_MS, LateSplit, raw_decoder
from eventflow.streaming.open_rows import OpenRows, passed
from eventflow.streaming.runner import start


def decode_view_stream(lines: DataFrame) -> DataFrame:
    """Typed views from a stream of raw ``user,page,millis`` messages.
    Malformed messages are dropped; broker time becomes ``arrival_ms``."""
    decoded = decode_lines(lines, VIEW_LINE, "drop", keep=(PARTITION, OFFSET, "broker_time"))
    return decoded.withColumn("arrival_ms", F.unix_millis("broker_time"))


def pending_view_stream(views: DataFrame, key: str = "user_id", time: str = "time_ms", page: str = "page",
                        arrival: str = "arrival_ms") -> DataFrame:
    """Per user, the last-arriving view so far (goal views included; the goal
    clears the pending view, so readers drop rows whose page is the goal).
    Run in update mode.  Output: ``key, last_view_ms, page``."""
    last = F.max_by(F.struct(F.col(time).alias("last_view_ms"), F.col(page).alias("page")),
                    F.struct(F.col(arrival), F.col(PARTITION), F.col(OFFSET)))
    return views.groupBy(key).agg(last.alias("_last")).select(key, "_last.last_view_ms", "_last.page")


def _published(folder: str) -> CurrentRows:
    return CurrentRows(f"{folder}/published", key=("user_id",), order=("published",))


def start_pending(views: DataFrame, folder: str, trigger: dict | None = None):
    """Start keeping each user's pending view; every micro-batch publishes the
    users it changed (read with :func:`latest_pending`)."""
    state = pending_view_stream(views)

    def publish(batch: DataFrame, batch_id: int) -> None:
        _published(folder).put(batch.withColumn("published", F.lit(batch_id)), batch_id)

    writer = (state.writeStream.outputMode("update").foreachBatch(publish)
              .option("checkpointLocation", f"{folder}/checkpoint"))
    return start(views.sparkSession, writer, trigger)


def latest_pending(spark, folder: str, goal: str = SHOP_PAGE) -> DataFrame:
    """The pending views published so far: each user's latest state, without
    users whose last view was the goal page."""
    latest = _published(folder).read(spark).drop("published")
    return latest.filter(F.coalesce(F.col("page") != F.lit(goal), F.lit(True)))


def _goal_or_null(page: str = "page") -> Column:
    """The page if it is the goal; of the others it only matters that they are not."""
    return F.when(is_goal(page), F.col(page)).alias(page)


def then_alert(splitter: LateSplit, target: TableTarget | None = None,
               timeout_ms: int = INACTIVITY_TIMEOUT_MS) -> LateSplit:
    """Chain inactivity alerts to ``splitter``: ``user_id, deadline_ms`` goes out once, when the
    watermark has passed the deadline, to ``target`` or the job's folder (:func:`emitted_alerts`).

    Views whose deadline does not fit 64 bits cannot alert; they are set aside in
    ``no_deadline/batch_id=N`` with their positions.
    """
    target = target or _alert_files(splitter)
    state = OpenRows(f"{splitter.folder}/undecided")
    time = F.col(splitter.time)

    def alert(rows: DataFrame, batch_id: int, since: int | None, until: int | None) -> None:
        without_deadline(rows, timeout_ms, splitter.time).write.mode("append").parquet(
            f"{splitter.folder}/no_deadline/batch_id={batch_id}")
        new = rows.select("user_id", splitter.time, _goal_or_null(), PARTITION, OFFSET)
        known = state.with_earlier(new, batch_id)
        if batch_id == 0 or since != until:
            # Views below the first bound are decided, and none from the second on can answer one that is not.
            open_views = known if since is None else known.filter(time >= max(since - timeout_ms, LEAST_MS))
            alerts = inactivity_alerts(open_views.filter(passed(time, None, until)), timeout_ms, time=splitter.time)
            target.append_batch(alerts.filter(passed(F.col("deadline_ms"), since, until)), batch_id)
        needed = known if until is None else known.filter(time >= max(until - timeout_ms, LEAST_MS))
        state.save(new, needed.distinct(), batch_id)
    return splitter.then(alert)


def _alert_files(splitter: LateSplit) -> BatchFiles:
    return BatchFiles(f"{splitter.folder}/alerts")


def emitted_alerts(spark, splitter: LateSplit) -> DataFrame:
    """The event-time alerts sent so far."""
    return _alert_files(splitter).read(spark)


_ARRIVAL = ("arrival_ms", PARTITION, OFFSET)


class WallclockAlerts:
    """``foreachBatch`` function of the processing-time alerts.

    Per user, the last view to arrive is pending unless it is the goal.  A batch alerts
    every pending view whose deadline lies between the clock of the batch before and its
    own, and those that arrive with a deadline already over.  The clock of each batch is
    saved, so a batch that comes again repeats its alerts and adds those that fell due
    since, and the next batch goes on from there.
    """

    def __init__(self, folder: str, timeout_ms: int = INACTIVITY_TIMEOUT_MS, clock=time.time):
        self.folder, self.timeout_ms, self.clock = folder, timeout_ms, clock
        self.state, self.made = OpenRows(f"{folder}/pending"), MadeFolders()

    def _clock_path(self, batch_id: int) -> str:
        return f"{self.folder}/clock/batch_id={batch_id}"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, now = batch.sparkSession, int(self.clock() * 1000)
        since = -2**63 if batch_id == 0 else spark.read.parquet(self._clock_path(batch_id - 1)).agg(F.max("now_ms")).first()[0]
        views = batch.filter("user_id is not null").select(
            "user_id", "time_ms", _goal_or_null(), *_ARRIVAL, F.lit(-batch_id).cast("bigint").alias("seen"))
        # A copy that arrives again in a later batch does not count as seen again.
        last = F.max_by(F.struct(*views.columns[1:]), F.struct(*_ARRIVAL, "seen")).alias("last")
        new = views.groupBy("user_id").agg(last).select("user_id", "last.*")
        latest = self.state.with_earlier(new, batch_id).groupBy("user_id").agg(last).select("user_id", "last.*")
        deadline = F.try_add("time_ms", F.lit(self.timeout_ms))
        pending = latest.filter(F.col("page").isNull() & deadline.isNotNull())
        due = pending.filter((deadline <= now) & ((deadline > since) | (F.col("seen") == -batch_id)))
        wallclock_files(self.folder).append_batch(due.select("user_id", deadline.alias("deadline_ms")), batch_id)
        self.state.save(new, pending.filter(deadline > now), batch_id)
        spark.range(1).select(F.lit(now).alias("now_ms")).write.mode("append").parquet(self._clock_path(batch_id))
        self.made.add(batch_id, self._clock_path(batch_id))
        self.made.remove_before(batch_id - 1, spark)


def wallclock_files(folder: str) -> BatchFiles:
    """The processing-time alerts sent so far: ``user_id, deadline_ms``."""
    return BatchFiles(f"{folder}/alerts")


def start_wallclock_alerts(views: DataFrame, folder: str, trigger: dict | None = None,
                           timeout_ms: int = INACTIVITY_TIMEOUT_MS):
    """Start the processing-time alert job over a view stream.

    A ticking source runs beside the views, so that alerts also go out while no view arrives.
    """
    spark = views.sparkSession
    slim = views.select("user_id", "time_ms", "page", *_ARRIVAL)
    ticks = spark.readStream.format("rate").option("rowsPerSecond", 1).load().select(
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in slim.schema.fields])
    writer = (slim.unionAll(ticks).writeStream.foreachBatch(WallclockAlerts(folder, timeout_ms))
              .option("checkpointLocation", f"{folder}/checkpoint"))
    return start(spark, writer, trigger)


def _late_view_report(late: DataFrame) -> DataFrame:
    return late.select(PARTITION, OFFSET, "user_id", "page", "time_ms", "watermark_ms")


def _backward_view_report(late: DataFrame) -> DataFrame:
    seen = F.col("watermark_ms") + 1
    return late.select(PARTITION, OFFSET, "user_id", "time_ms", seen.alias("max_seen_ms"),
                       (seen - F.col("time_ms")).alias("behind_ms"))


def view_splitter(folder: str, raw: bool, delay_ms: int = HOUR_MS, **kwargs) -> LateSplit:
    """Splitter that sets aside views more than ``delay_ms`` behind the latest earlier
    one; ``raw`` for a stream of ``user,page,millis`` messages."""
    options = {"delay_ms": delay_ms, "size_ms": None, "report": _late_view_report} | kwargs
    if raw:
        options |= {"arrival": "arrival_us", "buckets": MICROSECOND_BUCKETS, "decode": raw_decoder(VIEW_LINE)}
    return LateSplit(folder, **options)


def order_splitter(folder: str, raw: bool) -> LateSplit:
    """Splitter that reports every view that steps back in event time by more than a
    millisecond, and passes it on with the others."""
    return view_splitter(folder, raw, delay_ms=1, report=_backward_view_report, pass_late=True)
