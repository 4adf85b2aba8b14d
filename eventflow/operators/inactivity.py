"""Users who go quiet after a page view that is not the goal page.

The rule, per user: every view restarts a clock; a non-goal view at ``t``
alerts with deadline ``t + timeout`` unless the user's next view (in the order
``time, msg_partition, msg_offset``) comes at or before the deadline.  A goal
view cancels the clock like any view but never alerts itself.

The table form avoids a window over all of a user's views, which would put a
heavy user's whole history in one task:

* views collapse to one row per ``(user, instant)`` holding whether the last
  view at that instant was the goal -- only that view can alert, since the
  others are followed by a view at the same instant;
* instants are bucketed by the timeout; the next instant is either the next
  one in the same bucket (a window over ``(user, bucket)``, at most ``timeout``
  distinct instants, and cut into sub-buckets when a bucket holds more than
  100 000 rows) or the first one of the following bucket (an equi-join on
  ``(user, bucket + 1)``).  Anything later is past the deadline anyway.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventflow.functions.windows import window_end_ms
from eventflow.operators.watermark import MILLISECOND_BUCKETS, running_before
from eventflow.schemas import HOUR_MS, INACTIVITY_TIMEOUT_MS, OFFSET, PARTITION, SHOP_PAGE
from eventflow.session import materialize


def is_goal(page: str = "page", goal: str = SHOP_PAGE) -> Column:
    """True only for the exact goal text; a null page is an ordinary view."""
    return F.coalesce(F.col(page) == F.lit(goal), F.lit(False))


def deadline_ms(time: str, timeout_ms: int) -> Column:
    """When a view at ``time`` times out; null if that does not fit 64 bits."""
    return F.try_add(F.col(time), F.lit(timeout_ms))


def without_deadline(df: DataFrame, timeout_ms: int = INACTIVITY_TIMEOUT_MS, time: str = "time_ms") -> DataFrame:
    """``msg_partition, msg_offset`` and the time of views too close to the end of 64-bit time to time out."""
    return df.filter(deadline_ms(time, timeout_ms).isNull()).select(PARTITION, OFFSET, time).distinct()


def _bucket(time: str, width_ms: int) -> Column:
    """The number of the bucket of ``width_ms`` that holds ``time``, in whole numbers throughout."""
    t, width = F.col(time), F.lit(width_ms)
    return F.call_function("div", t, width) - F.when(F.pmod(t, width) != t % width, 1).otherwise(0)


# Largest number of instants one window may hold.  A (user, timeout bucket)
# with more rows than this is cut into sub-buckets (see inactivity_alerts).
INSTANT_LIMIT = 100_000


def inactivity_alerts(df: DataFrame, timeout_ms: int = INACTIVITY_TIMEOUT_MS, key: str = "user_id",
                      time: str = "time_ms", page: str = "page", goal: str = SHOP_PAGE,
                      keep_page: bool = False, instant_limit: int = INSTANT_LIMIT) -> DataFrame:
    """Event-time inactivity alerts: one row per distinct ``(key, deadline_ms)``,
    with the ``page`` of the view that alerted when ``keep_page``.  A view whose deadline
    does not fit 64 bits cannot alert (:func:`without_deadline` lists them).

    Redelivered copies need no special handling: they fall into the same
    ``(user, instant)`` group with the same values.  The row count of every
    (user, timeout bucket) is checked first; if one exceeds
    ``instant_limit`` (a long timeout and a very busy user), buckets are cut
    into sub-buckets of at most ``instant_limit`` milliseconds, and the next
    instant is found within the sub-bucket, then in the next non-empty
    sub-bucket of the same bucket, then in the next bucket.
    """
    order = F.struct(F.col(PARTITION), F.col(OFFSET))
    bucket = _bucket(time, timeout_ms)
    last = F.max_by(F.struct(is_goal(page, goal).alias("goal"), F.col(page).alias("page")), order)
    instants = (df.groupBy(key, time)
                .agg(last.alias("_last"))
                .select(key, time, F.col("_last.goal").alias("_goal"), F.col("_last.page").alias("_page"))
                .withColumn("_bucket", bucket))
    # The first instant and the row count of every (user, bucket), read
    # straight from the views with a map-side partial aggregate; small, and
    # read twice, so written once.
    per_bucket = materialize(df.groupBy(key, bucket.alias("_bucket"))
                             .agg(F.min(time).alias("_first"), F.count(F.lit(1)).alias("_rows")))
    following_bucket = per_bucket.select(key, (F.col("_bucket") - 1).alias("_bucket"),
                                         F.col("_first").alias("_next_bucket_first"))
    largest = per_bucket.agg(F.max("_rows")).first()[0] or 0
    if largest <= instant_limit:
        located = (instants.withColumn("_next", F.lead(time).over(
            Window.partitionBy(key, "_bucket").orderBy(time))))
    else:
        width = -(-timeout_ms // -(-timeout_ms // instant_limit))
        sub = F.floor(F.pmod(F.col(time), F.lit(timeout_ms)) / F.lit(width))
        instants = instants.withColumn("_sub", sub)
        next_sub = (instants.groupBy(key, "_bucket", "_sub").agg(F.min(time).alias("_sub_first"))
                    .withColumn("_next_sub_first", F.lead("_sub_first").over(
                        Window.partitionBy(key, "_bucket").orderBy("_sub")))
                    .drop("_sub_first"))
        located = (instants.withColumn("_in_sub", F.lead(time).over(
            Window.partitionBy(key, "_bucket", "_sub").orderBy(time)))
            .join(next_sub, [key, "_bucket", "_sub"])
            .withColumn("_next", F.coalesce("_in_sub", "_next_sub_first")))
    nxt = F.coalesce(F.col("_next"), F.col("_next_bucket_first"))
    deadline = deadline_ms(time, timeout_ms)
    return (located.join(following_bucket, [key, "_bucket"], "left")
            .filter(~F.col("_goal") & deadline.isNotNull() & (nxt.isNull() | (nxt > deadline)))
            .select(F.col(key), deadline.alias("deadline_ms"), *([F.col("_page").alias("page")] if keep_page else [])))


def sessions(df: DataFrame, timeout_ms: int = INACTIVITY_TIMEOUT_MS, key: str = "user_id",
             time: str = "time_ms", page: str = "page", goal: str = SHOP_PAGE,
             instant_limit: int = INSTANT_LIMIT) -> DataFrame:
    """Page-view sessions: runs of a user's views with no silence longer than
    the timeout between consecutive views (the same cut the alerts use).

    Output: ``key, session_start_ms, session_end_ms, views, reached_goal,
    alerted`` -- views counts distinct messages, ``reached_goal`` is true when
    any view was the goal page, ``alerted`` when the last view was not (the
    session ends in an inactivity alert).

    Like the alerts, nothing windows over a whole user.  Instants fall in
    timeout buckets, cut into sub-buckets when a bucket holds more than
    ``instant_limit`` rows.  The previous instant comes from the same
    sub-bucket, the previous non-empty sub-bucket of the bucket, or the bucket
    before (an equi-join).  A view's session start is the latest start at or
    before it: a running maximum within its sub-bucket, then over the earlier
    sub-buckets of its bucket, then over the user's earlier buckets (one row
    per active bucket).
    """
    order = F.struct(F.col(PARTITION), F.col(OFFSET))
    bucket = _bucket(time, timeout_ms)
    messages = df.groupBy(key, time, PARTITION, OFFSET).agg(F.max(is_goal(page, goal)).alias("_goal_view"))
    instants = (messages.groupBy(key, time)
                .agg(F.count(F.lit(1)).alias("_views"), F.max("_goal_view").alias("_any_goal"),
                     F.max_by("_goal_view", order).alias("_last_goal"))
                .withColumn("_bucket", bucket))
    # The last instant and row count of every (user, bucket), straight from the
    # views with a map-side partial aggregate; small, so written once.
    per_bucket = materialize(df.groupBy(key, bucket.alias("_bucket"))
                             .agg(F.max(time).alias("_last"), F.count(F.lit(1)).alias("_rows")))
    previous_bucket_last = per_bucket.select(key, (F.col("_bucket") + 1).alias("_bucket"),
                                             F.col("_last").alias("_prev_bucket_last"))
    largest = per_bucket.agg(F.max("_rows")).first()[0] or 0
    busy = largest > instant_limit
    if busy:
        width = -(-timeout_ms // -(-timeout_ms // instant_limit))
        instants = instants.withColumn(
            "_sub", F.floor(F.pmod(F.col(time), F.lit(timeout_ms)) / F.lit(width)))
    else:
        instants = instants.withColumn("_sub", F.lit(0).cast("bigint"))
    grain = [key, "_bucket", "_sub"]
    in_sub = Window.partitionBy(*grain).orderBy(time)
    located = instants.withColumn("_prev", F.lag(time).over(in_sub))
    if busy:
        previous_sub = (instants.groupBy(*grain).agg(F.max(time).alias("_sub_last"))
                        .withColumn("_prev_sub_last", F.lag("_sub_last").over(
                            Window.partitionBy(key, "_bucket").orderBy("_sub")))
                        .drop("_sub_last"))
        located = (located.join(previous_sub, grain)
                   .withColumn("_prev", F.coalesce("_prev", "_prev_sub_last")).drop("_prev_sub_last"))
    previous = F.coalesce(F.col("_prev"), F.col("_prev_bucket_last"))
    starts = (located.join(previous_bucket_last, [key, "_bucket"], "left")
              .withColumn("_start", F.when(previous.isNull() | (F.col(time) > F.try_add(previous, F.lit(timeout_ms))),
                                           F.col(time)))
              .drop("_prev", "_prev_bucket_last"))
    upto = in_sub.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Several branches read the starts, so they are written once instead of
    # being derived from the views again for each.
    starts = materialize(starts.withColumn("_start_in_bucket", F.max("_start").over(upto)))
    if busy:
        earlier_subs = (starts.groupBy(*grain).agg(F.max("_start").alias("_sub_start"))
                        .withColumn("_start_before_sub", F.max("_sub_start").over(
                            Window.partitionBy(key, "_bucket").orderBy("_sub")
                            .rowsBetween(Window.unboundedPreceding, -1)))
                        .drop("_sub_start"))
        starts = (starts.join(earlier_subs, grain)
                  .withColumn("_start_in_bucket", F.greatest("_start_in_bucket", "_start_before_sub")))
    earlier_buckets = (starts.groupBy(key, "_bucket").agg(F.max("_start").alias("_bucket_start"))
                       .withColumn("_start_before", F.max("_bucket_start").over(
                           Window.partitionBy(key).orderBy("_bucket")
                           .rowsBetween(Window.unboundedPreceding, -1)))
                       .select(key, "_bucket", "_start_before"))
    tagged = (starts.join(earlier_buckets, [key, "_bucket"])
              .withColumn("session_start_ms", F.greatest("_start_in_bucket", "_start_before")))
    return (tagged.groupBy(key, "session_start_ms")
            .agg(F.max(time).alias("session_end_ms"), F.sum("_views").alias("views"),
                 F.max("_any_goal").alias("reached_goal"),
                 F.max_by("_last_goal", F.col(time)).alias("_ends_on_goal"))
            .select(key, "session_start_ms", "session_end_ms", "views", "reached_goal",
                    (~F.col("_ends_on_goal")).alias("alerted")))


def outcomes(df: DataFrame, timeout_ms: int = INACTIVITY_TIMEOUT_MS, key: str = "user_id",
             time: str = "time_ms", page: str = "page", goal: str = SHOP_PAGE) -> DataFrame:
    """What followed each inactivity alert: ``key, deadline_ms, return_ms, shop_ms``.

    ``return_ms`` is the user's first view after the deadline, ``shop_ms`` their first
    goal view between it and their next alert; null where there is none.

    Every view belongs to the last alert before it, a running maximum of the
    deadlines that never windows over a whole user.
    """
    alerts = materialize(inactivity_alerts(df, timeout_ms, key, time, page, goal))
    instants = df.groupBy(key, time).agg(F.max(is_goal(page, goal)).alias("_goal"))
    moments = (alerts.select(key, F.col("deadline_ms").alias(time), F.col("deadline_ms").alias("_top"))
               .unionByName(instants.select(key, time, F.lit(None).cast("bigint").alias("_top")))
               .groupBy(key, time).agg(F.max("_top").alias("_top")))
    alerted = running_before(moments, time, MILLISECOND_BUCKETS, groups=(key,)).filter("_before is not null")
    followed = (instants.join(alerted, [key, time])
                .groupBy(key, F.col("_before").alias("deadline_ms"))
                .agg(F.min(time).alias("return_ms"), F.min(F.when(F.col("_goal"), F.col(time))).alias("shop_ms")))
    return alerts.join(followed, [key, "deadline_ms"], "left")


def pending_views(df: DataFrame, key: str = "user_id", time: str = "time_ms", page: str = "page",
                  arrival: str = "arrival_ms", goal: str = SHOP_PAGE) -> DataFrame:
    """Per user, the last-arriving view if it is not the goal page.

    Arrival order is ``(arrival, msg_partition, msg_offset)``; an out-of-order
    view overwrites a newer one, as a live per-user state does.  ``max_by`` is
    a mergeable aggregate, so a heavy user is combined map-side.
    Output: ``key, last_view_ms, page``.
    """
    last = F.max_by(F.struct(F.col(time).alias("last_view_ms"), F.col(page).alias("page")),
                    F.struct(F.col(arrival), F.col(PARTITION), F.col(OFFSET)))
    return (df.groupBy(key).agg(last.alias("_last"))
            .select(key, "_last.last_view_ms", "_last.page")
            .filter(~is_goal("page", goal)))


def single_batch_alerts(pending: DataFrame, timeout_ms: int = INACTIVITY_TIMEOUT_MS,
                        key: str = "user_id") -> DataFrame:
    """Processing-time alerts when every view arrives in one batch: only each
    user's pending view still has a live timer, firing at view time plus the
    timeout."""
    return pending.select(key, (F.col("last_view_ms") + F.lit(timeout_ms)).alias("deadline_ms"))


def alerts_per_page(alerts: DataFrame, key: str = "user_id") -> DataFrame:
    """Alerts and distinct alerted users per page last viewed before the
    silence (alerts carrying ``page``).  Output: ``page, alerts, users``."""
    return (alerts.groupBy("page")
            .agg(F.count(F.lit(1)).alias("alerts"), F.count_distinct(key).alias("users")))


def alerts_per_window(alerts: DataFrame, size_ms: int = HOUR_MS, key: str = "user_id") -> DataFrame:
    """Alerts and distinct alerted users per epoch-aligned window of deadline.
    Output: ``hour_end_ms, alerts, users``."""
    return (alerts.groupBy(window_end_ms("deadline_ms", size_ms).alias("hour_end_ms"))
            .agg(F.count(F.lit(1)).alias("alerts"), F.count_distinct(key).alias("users")))
