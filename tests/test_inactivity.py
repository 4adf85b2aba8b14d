"""Inactivity alerts and pending views."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from eventflow.operators import inactivity

VIEW = "msg_offset BIGINT, msg_partition INT, arrival_ms BIGINT, user_id BIGINT, page STRING, time_ms BIGINT"
BASE = 1_000_000_000


def _views(spark, per_user):
    rows, offset = [], 0
    for user, views in per_user.items():
        for page, t in views:
            rows.append((offset, 0, BASE + offset, user, page, BASE + t))
            offset += 1
    return spark.createDataFrame(rows, VIEW)


# user: views as (page, offset ms) in arrival order -> expected deadlines (offsets).
TIMEOUT_CASES = {
    1: ([("p", 0)], [120000]),                                    # plain timeout
    2: ([("p", 0), ("shop_page", 1000)], []),                     # goal cancels
    3: ([("p", 0), ("p", 60000)], [180000]),                      # clock restarts
    4: ([("p", 0), ("p", 120000)], [240000]),                     # view on the deadline
    5: ([("p", 0), ("p", 120001)], [120000, 240001]),             # second alert
    6: ([("p", 0), ("shop_page", 120001)], [120000]),             # goal too late
    7: ([("shop_page", 0)], []),                                  # goal only
    8: ([("shop_page", 0), ("p", 1000)], [121000]),               # view after the goal
    9: ([("p", 0), ("shop_page", 120000)], []),                   # goal on the deadline
    10: ([("p", 0), ("p", 0)], [120000]),                         # duplicate view
    11: ([("p", 0), ("shop_page", 0)], []),                       # tie, goal last
    12: ([("shop_page", 0), ("p", 0)], [120000]),                 # tie, goal first
    13: ([(None, 0), ("Shop_Page", 5000), ("shop_page ", 9000)], [129000]),  # not goals
}


def test_timeout_cases(spark):
    df = _views(spark, {u: v for u, (v, _) in TIMEOUT_CASES.items()})
    got = {}
    for r in inactivity.inactivity_alerts(df).collect():
        got.setdefault(r["user_id"], []).append(r["deadline_ms"] - BASE)
    assert {u: sorted(d) for u, d in got.items()} == {u: e for u, (_, e) in TIMEOUT_CASES.items() if e}


def test_sample_views(spark):
    # Four page views of one user, times as given in the original job's sample.
    times = [1578466369000, 1578269580000, 1578269760000, 1578271800000]
    rows = [(i, 0, i, 411, "page1", t) for i, t in enumerate(times)]
    got = sorted(r["deadline_ms"] for r in inactivity.inactivity_alerts(spark.createDataFrame(rows, VIEW)).collect())
    assert got == [1578269700000, 1578269880000, 1578271920000, 1578466489000]
    rows[0] = (0, 0, 0, 411, "page1", 1578269460000)
    got = sorted(r["deadline_ms"] for r in inactivity.inactivity_alerts(spark.createDataFrame(rows, VIEW)).collect())
    assert got == [1578269700000, 1578269880000, 1578271920000]


def _brute_force_alerts(rows, timeout):
    per_user = {}
    for offset, part, _, user, page, t in {(r[0], r[1], r[2], r[3], r[4], r[5]) for r in rows}:
        per_user.setdefault(user, []).append((t, part, offset, page))
    out = set()
    for user, views in per_user.items():
        views.sort(key=lambda v: (v[0], v[1], v[2]))
        for i, (t, _, _, page) in enumerate(views):
            nxt = views[i + 1][0] if i + 1 < len(views) else None
            if page != "shop_page" and (nxt is None or nxt > t + timeout):
                out.add((user, t + timeout))
    return out


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 3), st.sampled_from(["p", "shop_page", None, "Shop_Page"]),
                          st.integers(0, 12), st.integers(0, 1)), min_size=1, max_size=30),
       st.sampled_from([100_000, 2]))
def test_alerts_match_brute_force(spark, views, instant_limit):
    timeout = 20  # small, so gaps below, at and above the timeout all occur
    rows = [(i, part, i, user, page, t * 5) for i, (user, page, t, part) in enumerate(views)]
    # A limit of 2 forces the sub-bucket plan for any busy (user, bucket).
    alerts = inactivity.inactivity_alerts(spark.createDataFrame(rows, VIEW), timeout, instant_limit=instant_limit)
    assert {(r[0], r[1]) for r in alerts.collect()} == _brute_force_alerts(rows, timeout)


def test_pending_view_is_last_arrival(spark):
    rows = [(0, 0, 10, 1, "a", 500), (1, 0, 20, 1, "b", 100),          # out of order: b wins
            (2, 0, 10, 2, "a", 100), (3, 0, 20, 2, "shop_page", 200),  # goal last: absent
            (4, 0, 10, 3, None, 100), (4, 0, 10, 3, None, 100)]       # null page, copy
    got = {r["user_id"]: (r["last_view_ms"], r["page"])
           for r in inactivity.pending_views(spark.createDataFrame(rows, VIEW)).collect()}
    assert got == {1: (100, "b"), 3: (100, None)}


def test_sessions_agree_with_alerts(spark, data_root):
    views = spark.read.parquet(f"{data_root}/sf0.01/page_views.parquet")
    ended = {(r[0], r[1] + 120000) for r in inactivity.sessions(views).filter("alerted")
             .select("user_id", "session_end_ms").collect()}
    alerts = {(r[0], r[1]) for r in inactivity.inactivity_alerts(views).collect()}
    assert ended == alerts


def test_session_cases(spark):
    df = _views(spark, {u: v for u, (v, _) in TIMEOUT_CASES.items()})
    got = {}
    for r in inactivity.sessions(df).collect():
        got.setdefault(r["user_id"], []).append((r["session_start_ms"] - BASE, r["session_end_ms"] - BASE,
                                                 r["views"], r["reached_goal"], r["alerted"]))
    assert sorted(got[4]) == [(0, 120000, 2, False, True)]       # a view on the deadline continues
    assert sorted(got[5]) == [(0, 0, 1, False, True), (120001, 120001, 1, False, True)]
    assert sorted(got[8]) == [(0, 1000, 2, True, True)]          # goal reached, then left
    assert sorted(got[11]) == [(0, 0, 2, True, False)]           # tie, goal last


def _brute_force_sessions(rows, timeout):
    per_user = {}
    for offset, part, _, user, page, t in {(r[0], r[1], r[2], r[3], r[4], r[5]) for r in rows}:
        per_user.setdefault(user, []).append((t, part, offset, page))
    out = set()
    for user, views in per_user.items():
        views.sort(key=lambda v: (v[0], v[1], v[2]))
        session = [views[0]]
        for view in views[1:] + [None]:
            if view is None or view[0] > session[-1][0] + timeout:
                out.add((user, session[0][0], session[-1][0], len(session),
                         any(v[3] == "shop_page" for v in session), session[-1][3] != "shop_page"))
                session = [view]
            else:
                session.append(view)
    return out


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 3), st.sampled_from(["p", "shop_page", None, "Shop_Page"]),
                          st.integers(0, 12), st.integers(0, 1)), min_size=1, max_size=30),
       st.sampled_from([100_000, 2]))
def test_sessions_match_brute_force(spark, views, instant_limit):
    timeout = 20
    rows = [(i, part, i, user, page, t * 5) for i, (user, page, t, part) in enumerate(views)]
    # A limit of 2 forces the sub-bucket plan for any busy (user, bucket).
    got = {tuple(r) for r in inactivity.sessions(spark.createDataFrame(rows, VIEW), timeout,
                                                 instant_limit=instant_limit).collect()}
    assert got == _brute_force_sessions(rows, timeout)
