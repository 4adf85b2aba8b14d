"""Event-time watermarks of a stored feed, computed in arrival order.

A live job's watermark before a message is the largest event time among the
messages that arrived before it, minus a delay.  On a stored table that is a
running maximum along the arrival order ``(arrival, msg_partition,
msg_offset)`` -- a prefix scan over the whole feed.

A window function with no ``PARTITION BY`` would put the whole feed in one
task, so the scan works by arrival second:

1. one narrow read of the feed takes the largest event time and the number of
   rows of each arrival second: a table of one row per second of the feed's
   time span, whatever its volume;
2. a running maximum over that table, hour by hour, gives each second the value
   it starts from;
3. the feed is shuffled once, by second.  On that partitioning redelivered
   copies are dropped, the starting value is joined and one window per second,
   ordered by ``(arrival, msg_partition, msg_offset)``, finishes the job.

If a second holds more rows than one window should, the feed takes a finer path:
running maxima per message within ``(arrival instant, topic partition)``, per
topic partition within an instant, and per instant within the enclosing buckets.
An instant of one partition that is still too full has its offsets cut into
nested blocks, so even one that held a third of the feed never puts more than
100 000 rows in one window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventflow.functions.windows import has_window, last_closed_window_end_ms, window_end_ms
from eventflow.schemas import HOUR_MS, OFFSET, PARTITION, WATERMARK_DELAY_MS
from eventflow.session import materialize

_BEFORE = (Window.unboundedPreceding, -1)


# Nested bucket widths, finest first, for arrivals in milliseconds and in
# microseconds.  The last two are one second and one hour.
MILLISECOND_BUCKETS = (1_000, HOUR_MS)
MICROSECOND_BUCKETS = (1_000, 1_000_000, HOUR_MS * 1_000)

# Rows of one arrival second that one window takes.
FULL_SECOND = 1_000_000

# Offsets of one (instant, partition) group are cut into blocks of this many
# offsets, and blocks nest in buckets of these many blocks: every window below
# holds at most 100 000 rows even if one instant of one partition held a third
# of the feed, and the coarsest level has at most 2^63 / 10^15 < 10 000 rows
# per group.
OFFSET_BLOCK = 100_000
BLOCK_BUCKETS = (100_000, 10_000_000_000)


def running_before(table: DataFrame, key: str, buckets: tuple[int, ...],
                   groups: tuple[str, ...] = (), how: str = "max") -> DataFrame:
    """``*groups, key, _before``: for each row of ``table`` (``*groups, key,
    _top``, one row per key), the largest (``how="max"``) or the total
    (``how="sum"``, 0 for the first) ``_top`` of the rows of the same groups
    with a smaller key.

    Computed from running values within each enclosing bucket of ``key``
    (widths nested, finest first), so each window holds at most one bucket's
    worth of keys; the coarsest level runs over one row per coarsest bucket of
    each group.
    """
    if not buckets:
        raise ValueError("at least one bucket width is needed")
    combine = {"max": F.max, "sum": F.sum}[how]
    keys = [key] + [f"_{key}_b{i}" for i in range(len(buckets))]
    level = table.select(*groups, key, "_top", *[F.floor(F.col(key) / F.lit(width)).alias(name)
                                                  for width, name in zip(buckets, keys[1:])])
    result = None
    for depth, name in enumerate(keys):
        parent = keys[depth + 1] if depth + 1 < len(keys) else None
        partition_by = [*groups, parent] if parent else list(groups)
        within = Window.partitionBy(*partition_by) if partition_by else Window
        before = level.withColumn(f"_before{depth}", combine("_top").over(
            within.orderBy(name).rangeBetween(*_BEFORE)))
        if result is None:
            result = before.select(*groups, *keys, "_before0")
        else:
            result = result.join(before.select(*groups, name, f"_before{depth}"), [*groups, name])
        if parent:
            level = level.groupBy(*groups, *keys[depth + 1:]).agg(combine("_top").alias("_top"))
    befores = [f"_before{depth}" for depth in range(len(keys))]
    if how == "max":
        total = F.greatest(*befores)
    else:
        total = F.coalesce(F.col(befores[0]), F.lit(0))
        for name in befores[1:]:
            total = total + F.coalesce(F.col(name), F.lit(0))
    return result.select(*groups, key, total.alias("_before"))


def max_before(df: DataFrame, value: str, arrival: str = "arrival_ms", partition: str = PARTITION,
               offset: str = OFFSET, buckets: tuple[int, ...] = MILLISECOND_BUCKETS,
               out: str = "max_before", full_second: int = FULL_SECOND) -> DataFrame:
    """One row per message with ``out``: the largest ``value`` among messages
    strictly earlier in the order ``(arrival, partition, offset)``; null for
    the first.

    Rows sharing all three order columns are redelivered copies of one message
    and come out once.  ``arrival`` must be integral; ``buckets`` are the
    nested bucket widths in its unit, finest first (see
    :data:`MILLISECOND_BUCKETS`, :data:`MICROSECOND_BUCKETS`).
    """
    second = F.col(arrival) - F.pmod(F.col(arrival), F.lit(buckets[-2]))
    seconds = materialize(df.groupBy(second.alias("_second"))
                          .agg(F.max(value).alias("_top"), F.count(F.lit(1)).alias("_rows")))
    if (seconds.agg(F.max("_rows")).first()[0] or 0) > full_second:
        return max_before_crowded(df, value, arrival, partition, offset, buckets, out)
    starts = running_before(seconds, "_second", buckets[-1:]).withColumnRenamed("_before", "_start")
    messages = (df.withColumn("_second", second).repartition("_second")
                .dropDuplicates(["_second", arrival, partition, offset]))
    earlier = Window.partitionBy("_second").orderBy(arrival, partition, offset).rowsBetween(*_BEFORE)
    return (messages.join(starts, "_second")
            .withColumn(out, F.greatest("_start", F.max(value).over(earlier)))
            .drop("_second", "_start"))


def max_before_crowded(df: DataFrame, value: str, arrival: str, partition: str, offset: str,
                       buckets: tuple[int, ...], out: str, offset_block: int = OFFSET_BLOCK,
                       block_buckets: tuple[int, ...] = BLOCK_BUCKETS) -> DataFrame:
    """:func:`max_before` for feeds with very many messages in one second.

    ``offset_block`` and ``block_buckets`` cut the offsets of one instant and
    partition.
    """
    # The maximum and row count per (instant, partition).  Copies do not change
    # a maximum, so this reads the feed directly with a map-side partial
    # aggregate; several branches read it, so it is written once.
    tops = materialize(df.groupBy(arrival, partition)
                       .agg(F.max(value).alias("_top"), F.count(F.lit(1)).alias("_rows")))
    # Earlier instants, then earlier partitions of the same instant.
    instants = tops.groupBy(arrival).agg(F.max("_top").alias("_top"))
    instant_before = running_before(instants, arrival, buckets)
    group_before = (
        tops.withColumn("_before_partition", F.max("_top").over(
            Window.partitionBy(arrival).orderBy(partition).rangeBetween(*_BEFORE)))
        .join(instant_before, arrival)
        .select(arrival, partition, F.greatest("_before", "_before_partition").alias("_before_group")))
    # Checked size: when no (instant, partition) holds more rows than one
    # block, copies included, its rows fit one window as they are.  A range
    # frame over the offset keeps copies of a message out of each other's
    # maximum, and they are dropped afterwards on the key the window's
    # partitioning already provides -- one shuffle of the feed in all.
    largest = tops.agg(F.max("_rows")).first()[0] or 0
    if largest <= offset_block:
        within_group = Window.partitionBy(arrival, partition).orderBy(offset).rangeBetween(*_BEFORE)
        return (df.join(group_before, [arrival, partition])
                .withColumn(out, F.greatest("_before_group", F.max(value).over(within_group)))
                .drop("_before_group")
                .dropDuplicates([arrival, partition, offset]))
    # Otherwise copies are removed first, with a map-side partial aggregate, so
    # a message copied many times cannot inflate a window (they are whole-row
    # equal, so a hash aggregate on all columns does it), and the offsets of
    # each group are cut into nested blocks so no window exceeds a block.
    messages = df.distinct()
    block = F.floor(F.col(offset) / F.lit(offset_block))
    blocks = materialize(df.groupBy(arrival, partition, block.alias("_block")).agg(F.max(value).alias("_top")))
    block_before = (
        running_before(blocks, "_block", block_buckets, groups=(arrival, partition))
        .join(group_before, [arrival, partition])
        .select(arrival, partition, "_block", F.greatest("_before", "_before_group").alias("_before_block")))
    within_block = Window.partitionBy(arrival, partition, "_block").orderBy(offset).rangeBetween(*_BEFORE)
    return (messages.withColumn("_block", block).join(block_before, [arrival, partition, "_block"])
            .withColumn(out, F.greatest("_before_block", F.max(value).over(within_block)))
            .drop("_block", "_before_block"))


def with_watermark_before(df: DataFrame, time: str = "time_ms", delay_ms: int = WATERMARK_DELAY_MS,
                          arrival: str = "arrival_ms", out: str = "watermark_ms",
                          buckets: tuple[int, ...] = MILLISECOND_BUCKETS) -> DataFrame:
    """Add ``out``: the watermark in force when each message arrived, the
    largest earlier event time minus ``delay_ms`` (null for the first, and where
    it would not fit 64 bits)."""
    return (max_before(df, time, arrival=arrival, buckets=buckets, out="_max_before")
            .withColumn(out, F.try_subtract("_max_before", F.lit(delay_ms)))
            .drop("_max_before"))


def is_late(time: Column | str, watermark: Column | str, size_ms: int = HOUR_MS, offset_ms: int = 0) -> Column:
    """True when the window holding ``time`` was closed under ``watermark``:
    ``window_end + 1 <= watermark``.  The test is on the window, so an old
    event in a still-open window is on time.  Null watermark: on time."""
    w = F.col(watermark) if isinstance(watermark, str) else watermark
    return F.coalesce(window_end_ms(time, size_ms, offset_ms) < w, F.lit(False))


def split_late(df: DataFrame, time: str = "time_ms", delay_ms: int = WATERMARK_DELAY_MS,
               size_ms: int = HOUR_MS, arrival: str = "arrival_ms",
               buckets: tuple[int, ...] = MILLISECOND_BUCKETS) -> DataFrame:
    """Add ``watermark_ms`` and ``late`` to every distinct message of a feed.

    Messages whose time has no window within 64 bits are left out and do not move
    the watermark; :func:`without_window` lists them."""
    marked = with_watermark_before(df.filter(has_window(time, size_ms)), time, delay_ms, arrival=arrival, buckets=buckets)
    return marked.withColumn("late", is_late(time, "watermark_ms", size_ms))


def without_window(df: DataFrame, time: str = "time_ms", size_ms: int = HOUR_MS) -> DataFrame:
    """``msg_partition, msg_offset`` and the time of messages that :func:`split_late` leaves out."""
    return df.filter(~has_window(time, size_ms)).select(PARTITION, OFFSET, time).distinct()


def order_violations(df: DataFrame, time: str = "time_ms", arrival: str = "arrival_ms",
                     tolerance_ms: int = 1) -> DataFrame:
    """Rows whose event time is below the ascending-time watermark, the largest
    earlier event time minus ``tolerance_ms``.  Adds ``max_seen_ms`` and
    ``behind_ms``."""
    marked = max_before(df, time, arrival=arrival, out="max_seen_ms")
    return (marked.filter(F.col(time) < F.col("max_seen_ms") - F.lit(tolerance_ms))
            .withColumn("behind_ms", F.col("max_seen_ms") - F.col(time)))


def watermark_by_arrival_window(df: DataFrame, time: str = "time_ms", arrival: str = "arrival_ms",
                                delay_ms: int = WATERMARK_DELAY_MS, size_ms: int = HOUR_MS) -> DataFrame:
    """Watermark reached by the end of each arrival window with data.

    Output: ``arrival_hour_end_ms, watermark_ms, lag_ms, closed_window_end_ms``.
    The per-window maxima form a table with one row per arrival window; the
    running maximum over it is the only unpartitioned step.
    """
    per_window = (df.groupBy(window_end_ms(arrival, size_ms).alias("arrival_hour_end_ms"))
                  .agg(F.max(time).alias("_top")))
    upto = Window.orderBy("arrival_hour_end_ms").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    watermark = F.max("_top").over(upto) - F.lit(delay_ms)
    return (per_window.select("arrival_hour_end_ms", watermark.alias("watermark_ms"))
            .select("arrival_hour_end_ms", "watermark_ms",
                    (F.col("arrival_hour_end_ms") - F.col("watermark_ms")).alias("lag_ms"),
                    last_closed_window_end_ms(F.col("watermark_ms"), size_ms).alias("closed_window_end_ms")))

