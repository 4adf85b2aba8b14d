"""What live jobs keep between batches, on rows made up for the tests.

Batches are handed to the jobs directly, in place of a stream.
"""

from __future__ import annotations

import os
from functools import partial

import pytest

from eventflow.functions.text import alert_line
from eventflow.operators import inactivity, watermark
from eventflow.plans.uniques import extreme_times
from eventflow.schemas import AD_CLICK, PAGE_VIEW
from eventflow.session import fresh_folder
from eventflow.sources.sinks import PrintedLines
from eventflow.streaming import clicks, uniques, views
from eventflow.streaming.open_rows import OpenRows

HOUR = 3_600_000


def rows_of(df, *columns):
    return sorted(tuple(r[c] for c in columns) for r in df.collect())


def run(spark, splitter, rows, schema, sizes):
    """Feeds ``rows`` to ``splitter`` in batches of the given sizes."""
    start = 0
    for batch_id, size in enumerate(sizes):
        splitter(spark.createDataFrame(rows[start:start + size], schema), batch_id)
        start += size
    assert start == len(rows)


# offset, partition, arrival, ad, device, time: three windows, repeats over batches, a click without a device, a late one.
CLICKS = [(i, 0, 10_000 + i, ad, device, time) for i, (ad, device, time) in enumerate([
    (1, "a", 10), (1, "b", 20), (2, "a", 30), (1, "a", 40), (1, "c", HOUR + 5), (1, "b", HOUR - 1), (2, None, HOUR + 6),
    (1, "d", HOUR + 90_000), (1, "late", 50), (1, "c", HOUR + 7), (1, "a", 10**18), (3, "z", 3 * 10**18)])]
COUNTS = [(HOUR, 1, 2), (HOUR, 2, 1), (2 * HOUR, 1, 2), (2 * HOUR, 2, 0), (10**18 - 10**18 % HOUR + HOUR, 1, 1)]


@pytest.mark.parametrize("sizes", [[12], [2, 2, 2, 1, 1, 2, 1, 1]])
def test_counts_do_not_depend_on_batches(spark, monkeypatch, sizes):
    monkeypatch.setattr(uniques, "OpenRows", partial(OpenRows, merge_every=3))
    splitter = clicks.typed_splitter(fresh_folder(spark, "test_counts"))
    run(spark, uniques.publish_running_counts(clicks.first_clicks_job(clicks.hourly_uniques_job(splitter))), CLICKS, AD_CLICK, sizes)
    assert rows_of(clicks.emitted_uniques(spark, splitter), "window_end_ms", "ad_id", "devices") == COUNTS
    firsts = clicks.passed_first_clicks(spark, splitter)
    assert rows_of(firsts, "first_arrival_ms") == [(10_000 + i,) for i in (0, 1, 2, 4, 7, 10, 11)]
    running = uniques.running_counts(splitter).read(spark)
    assert rows_of(running.filter("ad_id < 3"), "window_end_ms", "ad_id", "devices") == COUNTS
    if len(sizes) > 1:
        # Only the last merged rows and what came since are left.
        folder = splitter.folder.removeprefix("file:")
        assert {name for name in os.listdir(f"{folder}/members") if "=" in name} == {f"batch_id={i}" for i in (5, 6, 7)}
        assert len([name for name in os.listdir(f"{folder}/high_water") if "=" in name]) == 2
        assert not os.path.exists(f"{folder}/on_time")


def test_first_clicks_of_raw_messages(spark):
    lines = [(0, i, f"2026-03-02 00:00:0{i}.123456", line) for i, line in enumerate(["1,a,5", "1,a,6", "bad", "1,b,7"])]
    batch = spark.createDataFrame(lines, "msg_partition int, msg_offset bigint, at string, value string").selectExpr(
        "msg_partition", "msg_offset", "cast(at as timestamp) broker_time", "value")
    splitter = clicks.first_clicks_job(clicks.raw_splitter(fresh_folder(spark, "test_raw_firsts")))
    for batch_id, part in enumerate(("msg_offset < 1", "msg_offset >= 1")):
        splitter(batch.filter(part), batch_id)
    at = 1_772_409_600_123
    assert rows_of(clicks.passed_first_clicks(spark, splitter), "device_id", "first_arrival_ms") == [("a", at), ("b", at + 3_000)]


# offset, partition, arrival, user, page, time: times in nanoseconds among milliseconds, and one that cannot time out.
VIEWS = [(i, 0, i, user, page, time) for i, (user, page, time) in enumerate([
    (1, "p", 0), (1, "p", 100_000), (2, "p", 5), (2, "shop_page", 6), (3, None, 10**18), (3, "p", 10**18 + 120_000),
    (4, "p", 2**63 - 200_000), (5, "p", 2**63 - 5)])]


@pytest.mark.parametrize("sizes", [[8], [1, 2, 1, 1, 1, 1, 1]])
def test_alerts_at_extreme_times(spark, monkeypatch, sizes):
    monkeypatch.setattr(views, "OpenRows", partial(OpenRows, merge_every=2))
    splitter = views.then_alert(views.view_splitter(fresh_folder(spark, "test_extreme_views"), raw=False, delay_ms=10))
    run(spark, splitter, VIEWS, PAGE_VIEW, sizes)
    table = spark.createDataFrame(VIEWS, PAGE_VIEW)
    expected = [(1, 220_000), (3, 10**18 + 240_000), (4, 2**63 - 80_000)]
    assert rows_of(inactivity.inactivity_alerts(table), "user_id", "deadline_ms") == expected
    assert rows_of(views.emitted_alerts(spark, splitter), "user_id", "deadline_ms") == expected
    aside = spark.read.parquet(f"{splitter.folder}/no_deadline").drop("batch_id")
    assert rows_of(aside, "msg_offset") == rows_of(inactivity.without_deadline(table), "msg_offset") == [(7,)]
    assert inactivity.sessions(table).count() == 5


def test_a_batch_that_comes_again_prints_nothing_again(spark, tmp_path):
    log = str(tmp_path / "log")

    def write(line: str) -> None:
        with open(log, "a") as out:
            out.write(line + "\n")

    printed = PrintedLines(alert_line(), write, record=fresh_folder(spark, "test_printed_once"))
    alerts = spark.createDataFrame([(i, 10 * i) for i in range(50)], "user_id long, deadline_ms long")
    printed.append_batch(alerts.filter("user_id < 30"), 0)
    printed.append_batch(alerts.filter("user_id < 40"), 0)
    printed.append_batch(alerts.filter("user_id >= 40"), 1)
    with open(log) as lines:
        assert sorted(lines.read().split()) == sorted(f"pushdata({i},{10 * i})" for i in range(50))
    assert printed.read(spark).count() == 50


def test_wall_clock_alerts(spark, monkeypatch):
    monkeypatch.setattr(views, "OpenRows", partial(OpenRows, merge_every=3))
    now = [0.0]
    folder = fresh_folder(spark, "test_clock")
    job = views.WallclockAlerts(folder, timeout_ms=1_000, clock=lambda: now[0])
    sent = []
    # Per batch: the clock in seconds and views as (offset, user, page, time); the tick of a batch without views has no user.
    for batch_id, (clock, seen) in enumerate([
            (10.0, [(0, 1, "p", 9_500), (1, 2, "p", 9_600), (2, 3, "p", 2_000)]),   # user 3's deadline is over
            (10.3, [(3, 1, "p", 10_200), (2, 3, "p", 2_000)]),                      # user 1 goes on; a copy arrives again
            (10.7, []),                                                             # user 2 falls due without any view
            (11.0, [(4, 1, "shop_page", 10_900), (5, 4, None, 10_950)]),            # user 1 reaches the goal
            (11.1, []), (12.5, []), (13.0, [])]):
        now[0] = clock
        rows = [(offset, 0, offset, user, page, time) for offset, user, page, time in seen] + [(None, None, None, None, None, None)]
        batch = spark.createDataFrame(rows, "msg_offset long, msg_partition int, arrival_ms long, user_id long, page string, time_ms long")
        job(batch, batch_id)
        if batch_id == 2:
            job(batch, batch_id)
        sent.append(views.wallclock_files(folder).read(spark).count())
    assert sent == [1, 1, 2, 2, 2, 3, 3]
    assert rows_of(views.wallclock_files(folder).read(spark), "user_id", "deadline_ms") == [(2, 10_600), (3, 3_000), (4, 11_950)]


@pytest.mark.parametrize("sizes", [[6], [2, 1, 3]])
def test_times_in_nanoseconds_are_judged_alike_on_streams(spark, sizes):
    nano = 1_772_409_600_000_000_000
    times = [nano, 5, nano + 7 * HOUR, nano - HOUR, 2**63 - 1, nano + 6 * HOUR]
    rows = [(i, 0, i, 1, "d", time) for i, time in enumerate(times)]
    splitter = clicks.judging_splitter(fresh_folder(spark, "test_judged"))
    run(spark, splitter, rows, AD_CLICK, sizes)
    table = watermark.with_watermark_before(spark.createDataFrame(rows, AD_CLICK))
    columns = ("msg_offset", "late")
    expected = [(0, False), (2, False), (3, True), (4, False), (5, True)]
    assert rows_of(extreme_times(table, "table"), *columns) == expected
    judged = extreme_times(clicks.judged_clicks(spark, splitter), "stream")
    assert rows_of(judged, *columns) == expected
    assert [r["msg_offset"] for r in judged.filter("window_end_ms is null").collect()] == [4]
