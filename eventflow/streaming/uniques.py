"""Distinct devices per ad and hour, counted inside the batches of a late-data splitter.

Each job is a step for :meth:`eventflow.streaming.lateness.LateSplit.then`.  What it has
to remember are the devices already seen in each window that is still open
(:class:`eventflow.streaming.open_rows.OpenRows`).  A window is named by its end in 64-bit
milliseconds and is complete once the splitter's watermark has passed that end, so counts
do not depend on how the stream is cut into batches, and times beyond what a ``TIMESTAMP``
holds are treated like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.functions.windows import window_end_ms
from eventflow.sources.sinks import TableTarget
from eventflow.streaming.current import CurrentRows
from eventflow.streaming.lateness import LateSplit
from eventflow.streaming.open_rows import OpenRows, passed

WINDOW = ["window_end_ms", "ad_id"]
MEMBER = [*WINDOW, "device_id"]


def _members(splitter: LateSplit, rows: DataFrame) -> DataFrame:
    """The devices of each window in ``rows``; a null stands for clicks without a device."""
    return rows.select(window_end_ms(splitter.time, splitter.size_ms).alias("window_end_ms"), "ad_id", "device_id").distinct()


def _still_open(members: DataFrame, until: int | None) -> DataFrame:
    return (members if until is None else members.filter(F.col("window_end_ms") >= until)).distinct()


def count_closed_windows(splitter: LateSplit, target: TableTarget) -> LateSplit:
    """Append ``window_end_ms, ad_id, devices`` to ``target`` once for each window, as it closes.

    ``devices`` is the exact number of distinct non-null devices.
    """
    state = OpenRows(f"{splitter.folder}/members")

    def count(rows: DataFrame, batch_id: int, since: int | None, until: int | None) -> None:
        members = _members(splitter, rows)
        known = state.with_earlier(members, batch_id)
        if batch_id == 0 or since != until:
            # Grouped by device first, so that a popular ad is spread over all tasks.
            closed = known.filter(passed(F.col("window_end_ms"), since, until)).distinct()
            target.append_batch(closed.groupBy(*WINDOW).agg(F.count("device_id").alias("devices")), batch_id)
        state.save(members, _still_open(known, until), batch_id)
    return splitter.then(count)


def pass_first_clicks(splitter: LateSplit, target: TableTarget) -> LateSplit:
    """Append each device once per ad and window to ``target``, in the batch of its first on-time click.

    Output: ``window_end_ms, ad_id, device_id, first_arrival_ms``; clicks without a device are left out.
    """
    state = OpenRows(f"{splitter.folder}/passed")
    per_ms = splitter.buckets[-2] // 1_000

    def pass_on(rows: DataFrame, batch_id: int, since: int | None, until: int | None) -> None:
        firsts = (rows.filter(F.col("device_id").isNotNull())
                  .groupBy(window_end_ms(splitter.time, splitter.size_ms).alias("window_end_ms"), "ad_id", "device_id")
                  .agg(F.call_function("div", F.min(splitter.arrival), F.lit(per_ms)).alias("first_arrival_ms")))
        earlier = state.earlier(firsts.select(*MEMBER), batch_id)
        firsts = firsts.join(earlier, MEMBER, "left_anti").select(*firsts.columns).persist()
        try:
            target.append_batch(firsts, batch_id)
            members = firsts.select(*MEMBER)
            state.save(members, _still_open(state.with_earlier(members, batch_id), until), batch_id)
        finally:
            firsts.unpersist()
    return splitter.then(pass_on)


def publish_running_counts(splitter: LateSplit) -> LateSplit:
    """Publish the growing number of devices of each window to the table :func:`running_counts`."""
    state = OpenRows(f"{splitter.folder}/running_members")
    published = running_counts(splitter)

    def publish(rows: DataFrame, batch_id: int, since: int | None, until: int | None) -> None:
        members = _members(splitter, rows)
        known = state.with_earlier(members, batch_id)
        counts = (known.join(members.select(*WINDOW).distinct(), WINDOW, "left_semi").distinct()
                  .groupBy(*WINDOW).agg(F.count("device_id").alias("devices")))
        published.put(counts, batch_id)
        state.save(members, _still_open(known, until), batch_id)
    return splitter.then(publish)


def running_counts(splitter: LateSplit) -> CurrentRows:
    """The table of each window's latest published count (counts never decrease)."""
    return CurrentRows(f"{splitter.folder}/running", key=tuple(WINDOW), order=("devices",))
