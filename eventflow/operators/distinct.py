"""Distinct devices per key and event-time window.

Exact counts use ``count(DISTINCT ...)``: Spark first aggregates on
``(keys, window, member)`` -- hashing the member too, so a hot ad's devices
spread over all tasks -- and then counts per ``(keys, window)`` with a
map-side partial count.  No device set is ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventflow.functions.windows import window_end_ms
from eventflow.schemas import HOUR_MS, OFFSET, PARTITION
from eventflow.operators.watermark import running_before
from eventflow.session import materialize


def with_window(df: DataFrame, time: str = "time_ms", size_ms: int = HOUR_MS, offset_ms: int = 0,
                start: str | None = "window_start_ms", end: str = "window_end_ms") -> DataFrame:
    """Tag each row with its epoch-aligned window, named by ``start`` and ``end``."""
    out = df.withColumn(end, window_end_ms(time, size_ms, offset_ms))
    if start:
        out = out.withColumn(start, F.col(end) - F.lit(size_ms))
    return out


def windowed_distinct(df: DataFrame, keys=("ad_id",), member: str = "device_id", time: str = "time_ms",
                      size_ms: int = HOUR_MS, offset_ms: int = 0, out: str = "devices") -> DataFrame:
    """Exact number of distinct non-null ``member`` values per key and window.

    One row per ``(window_end_ms, *keys)`` with at least one row; a window
    whose rows all lack a member counts 0.  Repeats and copies change nothing.
    """
    return (df.groupBy(window_end_ms(time, size_ms, offset_ms).alias("window_end_ms"), *keys)
            .agg(F.count_distinct(member).alias(out)))


def reach_growth(df: DataFrame, key: str = "ad_id", member: str = "device_id", time: str = "time_ms",
                 size_ms: int = HOUR_MS, offset_ms: int = 0) -> DataFrame:
    """Per key and window with a row: its distinct members, those of them that no earlier
    window of the key has, and all members up to there.

    Output: ``window_end_ms, key, devices, new_devices, reach``.  Null members are not counted.
    Members are hashed too in all steps on them, so a popular key spreads over all tasks; only
    the running total, over one row per window, runs by key.
    """
    window = window_end_ms(time, size_ms, offset_ms).alias("window_end_ms")
    counts = windowed_distinct(df, (key,), member, time, size_ms, offset_ms)
    first = df.filter(F.col(member).isNotNull()).groupBy(key, member).agg(F.min(time).alias(time))
    new = first.groupBy(window, key).agg(F.count(F.lit(1)).alias("new_devices"))
    upto = Window.partitionBy(key).orderBy("window_end_ms").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (counts.join(new, ["window_end_ms", key], "left").fillna(0, ["new_devices"])
            .withColumn("reach", F.sum("new_devices").over(upto)))


def windowed_distinct_approx(df: DataFrame, keys=("ad_id",), member: str = "device_id", time: str = "time_ms",
                             size_ms: int = HOUR_MS, lg_config_k: int = 12, out: str = "devices_est") -> DataFrame:
    """HyperLogLog estimate of :func:`windowed_distinct` in fixed memory per window.

    Each window keeps one HLL sketch with 2^``lg_config_k`` buckets (12: at
    most a few KB, relative standard error about 1.6%), merged map-side before
    the shuffle, so a hot ad never gathers its devices anywhere.  Small
    windows stay in the sketch's exact list and set modes, so their counts are
    exact but for 26-bit hash collisions.  Null members are not counted; an
    all-null window estimates exactly 0.  The sketch skips empty text, so
    every member gets a one-character prefix: the empty text is a member too.
    """
    marked = F.concat(F.lit("#"), F.col(member))
    return (df.groupBy(window_end_ms(time, size_ms).alias("window_end_ms"), *keys)
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg(marked, lg_config_k)).alias(out)))


def first_per_member(df: DataFrame, keys=("ad_id",), member: str = "device_id", time: str = "time_ms",
                     size_ms: int = HOUR_MS) -> DataFrame:
    """Each member once per key and window: its first event time there and the
    number of distinct messages it made.  Rows with a null member are left out.

    Output: ``window_end_ms, *keys, member, first_time_ms, clicks``.  Copies of
    one message collapse in a first, map-side-combined aggregate on the message
    key; the second aggregate then counts messages per member.
    """
    per_message = (df.filter(F.col(member).isNotNull())
                   .groupBy(window_end_ms(time, size_ms).alias("window_end_ms"), *keys, member, PARTITION, OFFSET)
                   .agg(F.min(time).alias("_time")))
    return (per_message.groupBy("window_end_ms", *keys, member)
            .agg(F.min("_time").alias("first_time_ms"), F.count(F.lit(1)).alias("clicks")))


def first_arrivals(df: DataFrame, keys=("ad_id",), member: str = "device_id", time: str = "time_ms",
                   arrival: str = "arrival_ms", size_ms: int = HOUR_MS) -> DataFrame:
    """The earliest-arriving row of each ``(window, keys, member)``, in the
    order ``(arrival, msg_partition, msg_offset)``.  Null members are left out.

    Output: ``window_end_ms, *keys, member, arrival_ms, msg_partition, msg_offset``.
    """
    first = F.min(F.struct(F.col(arrival).alias(arrival), F.col(PARTITION).alias(PARTITION),
                           F.col(OFFSET).alias(OFFSET))).alias("_first")
    return (df.filter(F.col(member).isNotNull())
            .groupBy(window_end_ms(time, size_ms).alias("window_end_ms"), *keys, member)
            .agg(first)
            .select("window_end_ms", *keys, member, "_first.*"))


def running_distinct(firsts: DataFrame, keys=("window_end_ms", "ad_id"), arrival: str = "arrival_ms",
                     bucket: int = 1000, out: str = "devices", limit: int = 100_000) -> DataFrame:
    """Running number of distinct members per key at each member's first arrival.

    ``firsts`` holds one row per member and key (see :func:`first_arrivals`).
    The rank is a prefix count in arrival order, split in levels so no group
    is unbounded: a count per ``(keys, arrival bucket)`` with a running sum
    over the buckets of each key (a key spans a bounded arrival range), and a
    ``row_number`` within each bucket.  The largest bucket is measured first;
    if one holds more than ``limit`` first arrivals, the running sum also
    steps through single instants, and the ``row_number`` runs within an
    instant.
    """
    # Every level reads the first arrivals, so they are written once to the
    # checkpoint folder instead of being recomputed per branch.
    keyed = materialize(firsts.withColumn("_bucket", F.floor(F.col(arrival) / F.lit(bucket))))
    per_bucket = keyed.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_top"))
    largest = per_bucket.agg(F.max("_top")).first()[0] or 0
    if largest <= limit:
        before = (per_bucket.withColumn("_before", F.coalesce(F.sum("_top").over(
            Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
            .select(*keys, "_bucket", "_before"))
        grain = [*keys, "_bucket"]
    else:
        per_instant = keyed.groupBy(*keys, arrival).agg(F.count(F.lit(1)).alias("_top"))
        before = (running_before(per_instant, arrival, (bucket,), groups=tuple(keys), how="sum")
                  .withColumn("_bucket", F.floor(F.col(arrival) / F.lit(bucket))))
        grain = [*keys, arrival]
    within = Window.partitionBy(*grain).orderBy(arrival, PARTITION, OFFSET)
    return (keyed.join(before.select(*grain, "_before"), grain)
            .withColumn(out, (F.col("_before") + F.row_number().over(within)).cast("bigint"))
            .drop("_bucket", "_before"))


def member_reach(df: DataFrame, key: str = "ad_id", member: str = "device_id", time: str = "time_ms",
                 min_keys: int = 50, out: str = "ads") -> DataFrame:
    """Members seen with at least ``min_keys`` distinct keys, with their
    distinct message count and first and last event times.

    Three aggregates, each combined map-side: per message (removing copies),
    per ``(member, key)``, then per member -- so one very busy member is spread
    over tasks by key until its last, already small, aggregate.
    Output: ``member, out, clicks, first_time_ms, last_time_ms``.
    """
    per_message = (df.filter(F.col(member).isNotNull())
                   .groupBy(member, key, PARTITION, OFFSET).agg(F.min(time).alias("_time")))
    per_key = (per_message.groupBy(member, key)
               .agg(F.count(F.lit(1)).alias("_n"), F.min("_time").alias("_first"), F.max("_time").alias("_last")))
    reach = (per_key.groupBy(member)
             .agg(F.count(F.lit(1)).alias(out), F.sum("_n").alias("clicks"),
                  F.min("_first").alias("first_time_ms"), F.max("_last").alias("last_time_ms")))
    return reach.filter(F.col(out) >= min_keys)


def undercounted(df: DataFrame, missed: str, keys=("ad_id",), member: str = "device_id", time: str = "time_ms",
                 size_ms: int = HOUR_MS) -> DataFrame:
    """Windows whose distinct count is too low without the rows that ``missed`` marks.

    Output: ``window_end_ms, *keys, live_devices, devices``, the counts without and
    with those rows.  Members are reduced to one row each before they are counted, so
    a hot key spreads over all tasks.
    """
    members = (df.groupBy(window_end_ms(time, size_ms).alias("window_end_ms"), *keys, member)
               .agg(F.min(missed).alias("_missed")))
    counts = members.groupBy("window_end_ms", *keys).agg(
        F.count(F.when(~F.col("_missed"), F.col(member))).alias("live_devices"), F.count(member).alias("devices"))
    return counts.filter("live_devices < devices")
