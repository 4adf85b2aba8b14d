"""Hourly unique-device jobs over the typed and raw click feeds.

The live rule: a click's window is the epoch-aligned hour holding its event
time, named by its end; the watermark before a click is the largest event time
of the clicks that arrived before it minus one minute; a click is late when
its window's end + 1 is at or below that watermark.  The stored-table jobs
here apply exactly that rule in arrival order (see
:mod:`eventflow.operators.watermark`), so a replay matches the live job.

Each ``*_SQL`` constant is the same result in plain SQL, used as a test oracle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.decode import CLICK_LINE
from eventflow.functions.text import late_click_message, uniques_line
from eventflow.functions.windows import window_end_or_null
from eventflow.operators import distinct, messages, watermark
from eventflow.operators.delays import delay_percentiles
from eventflow.schemas import DAY_MS, OFFSET, PARTITION
from eventflow.session import materialize
from eventflow.sources.sinks import print_lines
from eventflow.sources.tables import read_table

AD_CLICK_COLUMNS = ("msg_offset", "msg_partition", "arrival_ms", "ad_id", "device_id", "time_ms")

# Distinct click messages with the watermark in force at each one's arrival.
_CLICK_WATERMARKS = """
WITH c AS (SELECT DISTINCT * FROM ad_clicks)
SELECT *, max(time_ms) OVER (ORDER BY arrival_ms, msg_partition, msg_offset
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 60000 AS watermark_ms,
       (time_ms // 3600000 + 1) * 3600000 AS window_end_ms
FROM c
"""
_IS_LATE = "coalesce(window_end_ms + 1 <= watermark_ms, false)"

ASSIGN_HOUR_WINDOW_SQL = """
SELECT DISTINCT msg_partition, msg_offset, ad_id, device_id, time_ms,
       (time_ms // 3600000) * 3600000 AS window_start_ms, (time_ms // 3600000 + 1) * 3600000 AS window_end_ms
FROM ad_clicks
"""

CLICK_WATERMARKS_SQL = f"""
SELECT msg_partition, msg_offset, time_ms, watermark_ms,
       coalesce(time_ms < watermark_ms, false) AS behind
FROM ({_CLICK_WATERMARKS})
"""

ON_TIME_CLICKS_SQL = f"""
SELECT msg_offset, msg_partition, arrival_ms, ad_id, device_id, time_ms
FROM ({_CLICK_WATERMARKS}) WHERE NOT {_IS_LATE}
"""

LATE_CLICKS_SQL = f"""
SELECT msg_partition, msg_offset, ad_id, device_id, time_ms, watermark_ms,
       'late data: ' || ad_id || ',' || coalesce(device_id, '') || ',' || time_ms AS message
FROM ({_CLICK_WATERMARKS}) WHERE {_IS_LATE}
"""

LATE_CLICKS_PER_WINDOW_SQL = f"""
WITH w AS ({_CLICK_WATERMARKS}),
late AS (SELECT window_end_ms, ad_id, count(*) AS late_clicks, count(DISTINCT device_id) AS late_devices
         FROM w WHERE {_IS_LATE} GROUP BY ALL),
kept AS (SELECT window_end_ms, ad_id, count(*) AS on_time_clicks FROM w WHERE NOT {_IS_LATE} GROUP BY ALL)
SELECT late.*, coalesce(kept.on_time_clicks, 0) AS on_time_clicks
FROM late LEFT JOIN kept USING (window_end_ms, ad_id)
"""

HOURLY_UNIQUE_DEVICES_SQL = """
SELECT (time_ms // 3600000 + 1) * 3600000 AS window_end_ms, ad_id, count(DISTINCT device_id) AS devices
FROM ad_clicks GROUP BY ALL
"""

HOURLY_UNIQUE_DEVICES_ON_TIME_SQL = f"""
SELECT window_end_ms, ad_id, count(DISTINCT device_id) AS devices
FROM ({_CLICK_WATERMARKS}) WHERE NOT {_IS_LATE} GROUP BY ALL
"""

EXTREME_EVENT_TIMES_SQL = """
WITH c AS (SELECT DISTINCT * FROM mixed_clicks),
w AS (SELECT *, max(time_ms) OVER (ORDER BY arrival_ms, msg_partition, msg_offset
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)::HUGEINT - 60000 AS watermark_ms,
             (time_ms::HUGEINT // 3600000 + 1) * 3600000 AS end_ms
      FROM c)
SELECT read_as, msg_partition, msg_offset, ad_id, device_id, time_ms, TRY_CAST(end_ms AS BIGINT) AS window_end_ms,
       coalesce(end_ms + 1 <= watermark_ms, false) AS late
FROM w, (VALUES ('table'), ('stream')) r(read_as) WHERE time_ms >= 100000000000000000
"""

DAILY_UNIQUE_DEVICES_UTC8_SQL = """
SELECT ((time_ms + 28800000) // 86400000 + 1) * 86400000 - 28800000 AS window_end_ms, ad_id,
       count(DISTINCT device_id) AS devices
FROM ad_clicks GROUP BY ALL
"""

AD_REACH_GROWTH_SQL = f"""
WITH days AS ({DAILY_UNIQUE_DEVICES_UTC8_SQL}),
firsts AS (SELECT ad_id, ((min(time_ms) + 28800000) // 86400000 + 1) * 86400000 - 28800000 AS window_end_ms
           FROM ad_clicks WHERE device_id IS NOT NULL GROUP BY ad_id, device_id),
new AS (SELECT window_end_ms, ad_id, count(*) AS n FROM firsts GROUP BY ALL)
SELECT window_end_ms, ad_id, devices, coalesce(n, 0) AS new_devices,
       CAST(sum(coalesce(n, 0)) OVER (PARTITION BY ad_id ORDER BY window_end_ms) AS BIGINT) AS reach
FROM days LEFT JOIN new USING (window_end_ms, ad_id)
"""

FIRST_CLICKS_PER_AD_HOUR_SQL = """
SELECT (time_ms // 3600000 + 1) * 3600000 AS window_end_ms, ad_id, device_id,
       min(time_ms) AS first_time_ms, count(DISTINCT (msg_partition, msg_offset)) AS clicks
FROM ad_clicks WHERE device_id IS NOT NULL GROUP BY ALL
"""

RUNNING_UNIQUE_DEVICES_SQL = f"""
WITH kept AS (SELECT * FROM ({_CLICK_WATERMARKS}) WHERE NOT {_IS_LATE} AND device_id IS NOT NULL),
firsts AS (SELECT window_end_ms, ad_id, device_id, min(arrival_ms) AS arrival_ms,
                  min((arrival_ms, msg_partition, msg_offset)) AS k
           FROM kept GROUP BY ALL)
SELECT window_end_ms, ad_id, device_id, arrival_ms,
       row_number() OVER (PARTITION BY window_end_ms, ad_id ORDER BY k) AS devices
FROM firsts
"""

FIRST_ARRIVALS_SQL = f"""
SELECT window_end_ms, ad_id, device_id, min(arrival_ms) AS first_arrival_ms
FROM ({_CLICK_WATERMARKS}) WHERE NOT {_IS_LATE} AND device_id IS NOT NULL GROUP BY ALL
"""

DEVICE_AD_REACH_SQL = """
SELECT device_id, count(DISTINCT ad_id) AS ads, count(DISTINCT (msg_partition, msg_offset)) AS clicks,
       min(time_ms) AS first_time_ms, max(time_ms) AS last_time_ms
FROM ad_clicks WHERE device_id IS NOT NULL GROUP BY device_id HAVING count(DISTINCT ad_id) >= 50
"""

HOURLY_WATERMARK_PROGRESS_SQL = """
WITH h AS (SELECT (arrival_ms // 3600000 + 1) * 3600000 AS arrival_hour_end_ms, max(time_ms) AS m
           FROM ad_clicks GROUP BY ALL),
w AS (SELECT arrival_hour_end_ms,
             max(m) OVER (ORDER BY arrival_hour_end_ms ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 60000
               AS watermark_ms
      FROM h)
SELECT arrival_hour_end_ms, watermark_ms, arrival_hour_end_ms - watermark_ms AS lag_ms,
       ((watermark_ms - 1) // 3600000) * 3600000 AS closed_window_end_ms
FROM w
"""

FORMAT_UNIQUES_TEXT_SQL = f"""
SELECT window_end_ms, ad_id, 'AdCount(' || window_end_ms || ',' || ad_id || ',' || devices || ')' AS line
FROM ({HOURLY_UNIQUE_DEVICES_ON_TIME_SQL})
"""

HOURLY_UNIQUES_REPLAY_SQL = """
WITH m AS (SELECT DISTINCT msg_partition, msg_offset, broker_time, value FROM click_lines),
s AS (SELECT *, string_split(regexp_replace(value, ',+$', ''), ',') AS f FROM m),
c AS (SELECT msg_partition, msg_offset, broker_time, CAST(f[1] AS INTEGER) AS ad_id, f[2] AS device_id,
             CAST(f[3] AS BIGINT) AS time_ms
      FROM s
      WHERE value IS NOT NULL AND value <> '' AND len(f) >= 3
        AND regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL
        AND regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL),
w AS (SELECT *, max(time_ms) OVER (ORDER BY broker_time, msg_partition, msg_offset
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 60000 AS watermark_ms,
             (time_ms // 3600000 + 1) * 3600000 AS window_end_ms
      FROM c)
SELECT window_end_ms, ad_id, count(DISTINCT device_id) AS devices
FROM w WHERE NOT coalesce(window_end_ms + 1 <= watermark_ms, false) GROUP BY ALL
"""

PRINTED_UNIQUES_SQL = f"""
SELECT window_end_ms, ad_id, 'AdCount(' || window_end_ms || ',' || ad_id || ',' || devices || ')' AS line
FROM ({HOURLY_UNIQUES_REPLAY_SQL})
"""

HOURLY_UNIQUES_CORRECTION_SQL = HOURLY_UNIQUES_REPLAY_SQL.split("SELECT window_end_ms")[0] + """
SELECT window_end_ms, ad_id,
       count(DISTINCT device_id) FILTER (WHERE NOT coalesce(window_end_ms + 1 <= watermark_ms, false)) AS live_devices,
       count(DISTINCT device_id) AS devices
FROM w GROUP BY ALL HAVING live_devices <> devices
"""


def _clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ad_clicks")


def clicks_with_lateness(clicks: DataFrame) -> DataFrame:
    """Each distinct click with ``watermark_ms`` and ``late`` under the live rule."""
    return watermark.split_late(clicks)


def assign_hour_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct click tagged with the hour window holding its event time."""
    clicks = messages.distinct_messages(_clicks(spark, data_dir))
    return (distinct.with_window(clicks)
            .select(PARTITION, OFFSET, "ad_id", "device_id", "time_ms", "window_start_ms", "window_end_ms"))


#: As milliseconds, times from here on lie millions of years ahead: they were given in nanoseconds.
EXTREME_MS = 10**17


def extreme_times(judged: DataFrame, read_as: str) -> DataFrame:
    """The clicks of ``judged`` (with ``watermark_ms``) whose time is given in nanoseconds, with
    the window such a time falls in, taken as milliseconds, and whether it had closed.

    ``window_end_ms`` is null where the window does not fit 64 bits; such a window never closes."""
    end = window_end_or_null("time_ms")
    return judged.filter(F.col("time_ms") >= EXTREME_MS).select(
        F.lit(read_as).alias("read_as"), PARTITION, OFFSET, "ad_id", "device_id", "time_ms", end.alias("window_end_ms"),
        F.coalesce(end < F.col("watermark_ms"), F.lit(False)).alias("late"))


def click_watermarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The watermark in force when each click arrived, and whether the click's
    own time was behind it."""
    marked = watermark.with_watermark_before(_clicks(spark, data_dir))
    return marked.select(PARTITION, OFFSET, "time_ms", "watermark_ms",
                         F.coalesce(F.col("time_ms") < F.col("watermark_ms"), F.lit(False)).alias("behind"))


def on_time_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks whose hour window was still open when they arrived."""
    return clicks_with_lateness(_clicks(spark, data_dir)).filter(~F.col("late")).select(*AD_CLICK_COLUMNS)


def late_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks dropped as late, with the watermark they failed against and the
    ``late data:`` log line."""
    return (clicks_with_lateness(_clicks(spark, data_dir)).filter("late")
            .select(PARTITION, OFFSET, "ad_id", "device_id", "time_ms", "watermark_ms",
                    late_click_message().alias("message")))


def late_clicks_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late and on-time click counts per ad and hour, for windows that lost clicks."""
    marked = distinct.with_window(clicks_with_lateness(_clicks(spark, data_dir)), start=None)
    counts = (marked.groupBy("window_end_ms", "ad_id")
              .agg(F.count_if("late").alias("late_clicks"),
                   F.count_distinct(F.when(F.col("late"), F.col("device_id"))).alias("late_devices"),
                   F.count_if(~F.col("late")).alias("on_time_clicks")))
    return counts.filter(F.col("late_clicks") > 0)


def arrival_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival hour, quantiles of how far clicks arrive behind their event time."""
    return delay_percentiles(messages.distinct_messages(_clicks(spark, data_dir)))


def daily_unique_devices_utc8(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct devices per ad and calendar day in UTC+8 (days start 16:00 UTC)."""
    return distinct.windowed_distinct(_clicks(spark, data_dir), size_ms=DAY_MS, offset_ms=-8 * 3_600_000)


def ad_reach_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ad and day in UTC+8, the devices it reached for the first time and its reach
    so far, to see when an ad stops finding new people."""
    return distinct.reach_growth(_clicks(spark, data_dir), size_ms=DAY_MS, offset_ms=-8 * 3_600_000)


def hourly_watermark_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the click watermark had advanced by the end of each arrival hour."""
    return watermark.watermark_by_arrival_window(_clicks(spark, data_dir))


def first_clicks_per_ad_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each device once per ad and hour: its first click time and click count."""
    return distinct.first_per_member(_clicks(spark, data_dir))


def hourly_unique_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct devices per ad and event-time hour over the whole table."""
    return distinct.windowed_distinct(_clicks(spark, data_dir))


def on_time_uniques(clicks: DataFrame) -> DataFrame:
    """Exact distinct devices per ad and hour among clicks that were not late."""
    kept = watermark.split_late(clicks).filter(~F.col("late"))
    return distinct.windowed_distinct(kept)


def hourly_unique_devices_on_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct devices per ad and hour, counting only clicks that arrived
    before their window closed -- what the live job reports."""
    return on_time_uniques(_clicks(spark, data_dir))


def hourly_unique_devices_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct devices per ad and hour in fixed memory per window."""
    return distinct.windowed_distinct_approx(_clicks(spark, data_dir))


def running_unique_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running distinct-device count of each ad and hour at each new device's
    first arrival."""
    kept = watermark.split_late(_clicks(spark, data_dir)).filter(~F.col("late"))
    firsts = distinct.first_arrivals(kept)
    return (distinct.running_distinct(firsts)
            .select("window_end_ms", "ad_id", "device_id", "arrival_ms", "devices"))


def device_ad_reach(spark: SparkSession, data_dir: str, min_ads: int = 50) -> DataFrame:
    """Devices that clicked at least ``min_ads`` distinct ads: automated traffic
    that inflates every ad's unique-device count.  Output: ``device_id, ads,
    clicks, first_time_ms, last_time_ms``."""
    return distinct.member_reach(_clicks(spark, data_dir), min_keys=min_ads)


def format_uniques_text(spark: SparkSession, data_dir: str, echo: bool = True) -> DataFrame:
    """On-time hourly unique devices in their printed ``AdCount(...)`` form;
    with ``echo`` every line is also printed by the executors."""
    lines = hourly_unique_devices_on_time(spark, data_dir).select(
        "window_end_ms", "ad_id", uniques_line().alias("line"))
    if echo:
        lines = materialize(lines)  # printed and returned, computed once
        print_lines(lines)
    return lines


def _lines_with_lateness(lines: DataFrame) -> DataFrame:
    """Decoded click messages with the live job's ``late`` flag; arrival order is
    ``broker_time, msg_partition, msg_offset``."""
    decoded = messages.decode_lines(lines, CLICK_LINE, "drop",
                                    keep=(PARTITION, OFFSET, "broker_time"))
    timed = decoded.withColumn("_arrival_us", F.unix_micros("broker_time"))
    return watermark.split_late(timed, arrival="_arrival_us", buckets=watermark.MICROSECOND_BUCKETS)


def replay_uniques(lines: DataFrame) -> DataFrame:
    """Hourly unique devices from raw click messages, with the live decoding and
    late rule."""
    return distinct.windowed_distinct(_lines_with_lateness(lines).filter(~F.col("late")))


def hourly_uniques_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly unique devices per ad rebuilt from the stored click messages in
    one batch, with the live job's decoding and late-data rule."""
    return replay_uniques(read_table(spark, data_dir, "click_lines"))


def hourly_uniques_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly counts that the live job published too low because clicks came late,
    each with the published and the full number of devices."""
    clicks = _lines_with_lateness(read_table(spark, data_dir, "click_lines"))
    return distinct.undercounted(clicks, missed="late")
