"""Inactivity jobs over the page-view feeds.

A user who views any page but the shop page and then stays silent for the
timeout gets an alert (an offer) at the deadline.  See
:mod:`eventflow.operators.inactivity` for the rule and its scalable plan.

Each ``*_SQL`` constant is the same result in plain SQL, used as a test oracle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventflow.functions.decode import VIEW_LINE
from eventflow.functions.text import alert_line
from eventflow.operators import inactivity, messages, watermark
from eventflow.schemas import INACTIVITY_TIMEOUT_MS, OFFSET, PARTITION
from eventflow.session import materialize
from eventflow.sources.sinks import print_lines
from eventflow.sources.tables import read_table

TWO_HOURS_MS = 7_200_000

_ALERTS = """
WITH v AS (SELECT DISTINCT msg_partition, msg_offset, user_id, page, time_ms FROM page_views),
n AS (SELECT *, lead(time_ms) OVER (PARTITION BY user_id ORDER BY time_ms, msg_partition, msg_offset) AS next_ms
      FROM v)
SELECT DISTINCT user_id, time_ms + {timeout} AS deadline_ms
FROM n WHERE page IS DISTINCT FROM 'shop_page' AND (next_ms IS NULL OR next_ms > time_ms + {timeout})
"""

INACTIVITY_ALERTS_SQL = _ALERTS.format(timeout=INACTIVITY_TIMEOUT_MS)
INACTIVITY_ALERTS_TWO_HOURS_SQL = _ALERTS.format(timeout=TWO_HOURS_MS)

ALERTS_PER_HOUR_SQL = f"""
SELECT (deadline_ms // 3600000 + 1) * 3600000 AS hour_end_ms, count(*) AS alerts, count(DISTINCT user_id) AS users
FROM ({INACTIVITY_ALERTS_SQL}) GROUP BY ALL
"""

FORMAT_ALERTS_TEXT_SQL = f"""
SELECT user_id, deadline_ms, 'pushdata(' || user_id || ',' || deadline_ms || ')' AS line
FROM ({INACTIVITY_ALERTS_SQL})
"""

PENDING_USERS_SQL = """
WITH v AS (SELECT DISTINCT * FROM page_views),
l AS (SELECT user_id, arg_max({'t': time_ms, 'p': page}, (arrival_ms, msg_partition, msg_offset)) AS last
      FROM v GROUP BY user_id)
SELECT user_id, last.t AS last_view_ms, last.p AS page FROM l WHERE last.p IS DISTINCT FROM 'shop_page'
"""

WALLCLOCK_ALERTS_SINGLE_BATCH_SQL = f"""
SELECT user_id, last_view_ms + {INACTIVITY_TIMEOUT_MS} AS deadline_ms FROM ({PENDING_USERS_SQL})
"""

VIEW_ORDER_VIOLATIONS_SQL = """
WITH v AS (SELECT DISTINCT * FROM page_views),
m AS (SELECT *, max(time_ms) OVER (ORDER BY arrival_ms, msg_partition, msg_offset
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_seen_ms
      FROM v)
SELECT msg_partition, msg_offset, user_id, time_ms, max_seen_ms, max_seen_ms - time_ms AS behind_ms
FROM m WHERE time_ms < max_seen_ms - 1
"""

ABANDONED_PAGES_SQL = """
WITH v AS (SELECT DISTINCT msg_partition, msg_offset, user_id, page, time_ms FROM page_views),
n AS (SELECT *, lead(time_ms) OVER (PARTITION BY user_id ORDER BY time_ms, msg_partition, msg_offset) AS next_ms
      FROM v),
a AS (SELECT user_id, page FROM n
      WHERE page IS DISTINCT FROM 'shop_page' AND (next_ms IS NULL OR next_ms > time_ms + 120000))
SELECT page, count(*) AS alerts, count(DISTINCT user_id) AS users FROM a GROUP BY page
"""

USER_SESSIONS_SQL = """
WITH v AS (SELECT DISTINCT msg_partition, msg_offset, user_id, page, time_ms FROM page_views),
o AS (SELECT *, lag(time_ms) OVER (PARTITION BY user_id ORDER BY time_ms, msg_partition, msg_offset) AS prev_ms
      FROM v),
s AS (SELECT *, sum(CASE WHEN prev_ms IS NULL OR time_ms > prev_ms + 120000 THEN 1 ELSE 0 END)
                  OVER (PARTITION BY user_id ORDER BY time_ms, msg_partition, msg_offset ROWS UNBOUNDED PRECEDING) AS sid
      FROM o)
SELECT user_id, min(time_ms) AS session_start_ms, max(time_ms) AS session_end_ms, count(*) AS views,
       bool_or(coalesce(page = 'shop_page', false)) AS reached_goal,
       NOT arg_max(coalesce(page = 'shop_page', false), (time_ms, msg_partition, msg_offset)) AS alerted
FROM s GROUP BY user_id, sid
"""

# Distinct page-view messages, decoded.
_DECODED_VIEWS = """
WITH m AS (SELECT DISTINCT msg_partition, msg_offset, broker_time, value FROM view_lines),
s AS (SELECT *, string_split(regexp_replace(value, ',+$', ''), ',') AS f FROM m),
v AS (SELECT msg_partition, msg_offset, broker_time, CAST(f[1] AS BIGINT) AS user_id, f[2] AS page,
             CAST(f[3] AS BIGINT) AS time_ms
      FROM s
      WHERE value IS NOT NULL AND value <> '' AND len(f) >= 3
        AND regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
        AND regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL)
"""

INACTIVITY_ALERTS_REPLAY_SQL = _DECODED_VIEWS + """,
n AS (SELECT *, lead(time_ms) OVER (PARTITION BY user_id ORDER BY time_ms, msg_partition, msg_offset) AS next_ms
      FROM v)
SELECT DISTINCT user_id, time_ms + 120000 AS deadline_ms
FROM n WHERE page IS DISTINCT FROM 'shop_page' AND (next_ms IS NULL OR next_ms > time_ms + 120000)
"""

OFFER_OUTCOMES_SQL = _DECODED_VIEWS + f""",
a AS (SELECT *, lead(deadline_ms) OVER (PARTITION BY user_id ORDER BY deadline_ms) AS next_ms
      FROM ({INACTIVITY_ALERTS_REPLAY_SQL}))
SELECT a.user_id, deadline_ms, min(time_ms) AS return_ms,
       min(time_ms) FILTER (WHERE page = 'shop_page' AND (next_ms IS NULL OR time_ms < next_ms)) AS shop_ms
FROM a LEFT JOIN v ON v.user_id = a.user_id AND time_ms > deadline_ms
GROUP BY a.user_id, deadline_ms
"""

# Alerts of a live job that ignores views more than an hour behind the latest one.
_ON_TIME_ALERTS = """
w AS (SELECT *, max(time_ms) OVER (ORDER BY {arrival}, msg_partition, msg_offset
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 3600000 AS watermark_ms
      FROM v),
n AS (SELECT *, lead(time_ms) OVER (PARTITION BY user_id ORDER BY time_ms, msg_partition, msg_offset) AS next_ms
      FROM w WHERE NOT coalesce(time_ms < watermark_ms, false))
SELECT DISTINCT user_id, time_ms + 120000 AS deadline_ms
FROM n WHERE page IS DISTINCT FROM 'shop_page' AND (next_ms IS NULL OR next_ms > time_ms + 120000)
"""

INACTIVITY_ALERTS_ON_TIME_SQL = ("WITH v AS (SELECT DISTINCT * FROM page_views),"
                                 + _ON_TIME_ALERTS.format(arrival="arrival_ms"))

VIEW_LINE_ALERTS_ON_TIME_SQL = _DECODED_VIEWS + "," + _ON_TIME_ALERTS.format(arrival="broker_time")

PRINTED_ALERTS_SQL = f"""
SELECT user_id, deadline_ms, 'pushdata(' || user_id || ',' || deadline_ms || ')' AS line
FROM ({VIEW_LINE_ALERTS_ON_TIME_SQL})
"""

VIEW_LINE_ORDER_VIOLATIONS_SQL = _DECODED_VIEWS + """,
w AS (SELECT *, max(time_ms) OVER (ORDER BY broker_time, msg_partition, msg_offset
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_seen_ms
      FROM v)
SELECT msg_partition, msg_offset, user_id, time_ms, max_seen_ms, max_seen_ms - time_ms AS behind_ms
FROM w WHERE time_ms < max_seen_ms - 1
"""


def _views(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "page_views")


def inactivity_alerts(spark: SparkSession, data_dir: str, timeout_ms: int = INACTIVITY_TIMEOUT_MS) -> DataFrame:
    """Event-time alerts: each moment a user goes silent for the timeout after
    viewing any page but the shop page."""
    return inactivity.inactivity_alerts(_views(spark, data_dir), timeout_ms)


def inactivity_alerts_two_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same alerts with a two-hour timeout, for offers after longer silence."""
    return inactivity_alerts(spark, data_dir, TWO_HOURS_MS)


def alerts_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts and alerted users per hour of deadline, to size the offer sends."""
    return inactivity.alerts_per_window(inactivity_alerts(spark, data_dir))


def abandoned_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page, how many inactivity alerts followed a last view of it and how
    many users they reached: the pages where users go quiet instead of buying."""
    alerted = inactivity.inactivity_alerts(_views(spark, data_dir), keep_page=True)
    return inactivity.alerts_per_page(alerted)


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page-view sessions per user, cut at two minutes of silence, with their
    length, whether they reached the shop page and whether they ended in an
    inactivity alert."""
    return inactivity.sessions(_views(spark, data_dir))


def format_alerts_text(spark: SparkSession, data_dir: str, echo: bool = True) -> DataFrame:
    """Inactivity alerts in their printed ``pushdata(...)`` form; with ``echo``
    every line is also printed by the executors, as the live job prints."""
    lines = inactivity_alerts(spark, data_dir).select("user_id", "deadline_ms", alert_line().alias("line"))
    if echo:
        lines = materialize(lines)  # printed and returned, computed once
        print_lines(lines)
    return lines


def pending_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, the view still waiting for a timeout: the last-arriving view,
    unless it was the shop page."""
    return inactivity.pending_views(_views(spark, data_dir))


def wallclock_alerts_single_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processing-time alerts when every view arrives in one batch: only each
    user's last-arriving pending view can still fire."""
    return inactivity.single_batch_alerts(pending_users(spark, data_dir))


def view_order_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views that step backwards in event time against earlier arrivals
    (below the ascending-time watermark), which the live job logs but keeps."""
    found = watermark.order_violations(_views(spark, data_dir))
    return found.select(PARTITION, OFFSET, "user_id", "time_ms", "max_seen_ms", "behind_ms")


def replay_alerts(lines: DataFrame, timeout_ms: int = INACTIVITY_TIMEOUT_MS) -> DataFrame:
    """Inactivity alerts from raw ``user,page,millis`` messages; malformed lines
    are left out."""
    views = messages.decode_lines(lines, VIEW_LINE, "drop")
    return inactivity.inactivity_alerts(views, timeout_ms)


def inactivity_alerts_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inactivity alerts rebuilt from the stored page-view messages in one batch."""
    return replay_alerts(read_table(spark, data_dir, "view_lines"))



def offer_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per inactivity alert, when the user came back and when they reached the shop
    page before their next alert, to judge the offers sent."""
    views = messages.decode_lines(read_table(spark, data_dir, "view_lines"), VIEW_LINE, "drop")
    return inactivity.outcomes(views)
