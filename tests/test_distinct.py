"""Distinct devices per ad and window: exact, running, approximate; delay quantiles."""

from __future__ import annotations

import bisect
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventflow.operators import distinct
from eventflow.operators.delays import delay_percentiles
from eventflow.plans import uniques

CLICK = "msg_offset BIGINT, msg_partition INT, arrival_ms BIGINT, ad_id INT, device_id STRING, time_ms BIGINT"

# The original job's eight sample clicks: ad, device, event time.
SAMPLE_CLICKS = [(411, "1", 1578269460000), (411, "2", 1578272400000), (411, "3", 1578272460000),
                 (411, "2", 1578278940000), (412, "3", 1578282540000), (412, "4", 1578282900000),
                 (411, "6", 1578282920000), (416, "5", 1578283080000)]


def test_sample_clicks(spark):
    rows = [(i, 0, t, ad, dev, t) for i, (ad, dev, t) in enumerate(SAMPLE_CLICKS)]
    got = {(r[0], r[1], r[2]) for r in distinct.windowed_distinct(spark.createDataFrame(rows, CLICK)).collect()}
    assert got == {(1578272400000, 411, 1), (1578276000000, 411, 2), (1578279600000, 411, 1),
                   (1578283200000, 411, 1), (1578283200000, 412, 2), (1578283200000, 416, 1)}


def test_devices_are_exact_text_and_nulls_count_zero(spark):
    rows = [(0, 0, 0, 1, "d", 10), (1, 0, 1, 1, "D", 20), (2, 0, 2, 1, "d ", 30), (3, 0, 3, 1, "", 40),
            (4, 0, 4, 1, "d", 50), (5, 0, 5, 2, None, 60), (5, 0, 5, 2, None, 60)]
    got = {r["ad_id"]: r["devices"] for r in distinct.windowed_distinct(spark.createDataFrame(rows, CLICK)).collect()}
    assert got == {1: 4, 2: 0}
    approx = {r["ad_id"]: r["devices_est"]
              for r in distinct.windowed_distinct_approx(spark.createDataFrame(rows, CLICK)).collect()}
    assert approx == {1: 4, 2: 0}


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 2), st.sampled_from(["a", "b", "c", "d", None]), st.integers(0, 30)),
                min_size=1, max_size=30), st.sampled_from([100_000, 1]))
def test_running_distinct_matches_brute_force(spark, clicks, limit):
    rows = [(i, i % 2, arrival, ad, dev, 5) for i, (ad, dev, arrival) in enumerate(clicks)]
    firsts = distinct.first_arrivals(spark.createDataFrame(rows, CLICK))
    # A limit of 1 forces the per-instant plan whenever a bucket holds two first arrivals.
    got = {(r["ad_id"], r["device_id"]): (r["arrival_ms"], r["devices"])
           for r in distinct.running_distinct(firsts, bucket=4, limit=limit).collect()}
    first_of = {}
    for offset, part, arrival, ad, dev, _ in rows:
        if dev is not None:
            key = (arrival, part, offset)
            if (ad, dev) not in first_of or key < first_of[(ad, dev)]:
                first_of[(ad, dev)] = key
    expected = {}
    for (ad, dev), key in first_of.items():
        rank = sum(1 for (a, _), k in first_of.items() if a == ad and k <= key)
        expected[(ad, dev)] = (key[0], rank)
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_approx_error_bounds(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    exact = {(r[0], r[1]): r[2] for r in uniques.hourly_unique_devices(spark, data_dir).collect()}
    approx = {(r[0], r[1]): r[2] for r in uniques.hourly_unique_devices_approx(spark, data_dir).collect()}
    assert approx.keys() == exact.keys()
    for key, n in exact.items():
        assert approx[key] >= 0
        assert (approx[key] == 0) == (n == 0)
        if n <= 1000:
            assert abs(approx[key] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_delay_quantiles_within_rank_error(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables")
    clicks = spark.read.parquet(f"{data_dir}/ad_clicks.parquet").dropDuplicates(["msg_partition", "msg_offset"])
    per_hour = {}
    for r in clicks.select(((F.floor(F.col("arrival_ms") / 3600000) + 1) * 3600000).alias("h"),
                           (F.col("arrival_ms") - F.col("time_ms")).alias("d")).collect():
        per_hour.setdefault(r["h"], []).append(r["d"])
    result = delay_percentiles(clicks).collect()
    assert len(result) == len(per_hour)
    for r in result:
        delays = sorted(per_hour[r["window_end_ms"]])
        n = len(delays)
        assert r["clicks"] == n and r["max_ms"] == delays[-1]
        for q, value in ((0.5, r["p50_ms"]), (0.99, r["p99_ms"]), (0.999, r["p999_ms"])):
            low, high = bisect.bisect_left(delays, value), bisect.bisect_right(delays, value)
            target = q * n
            assert low - 0.01 * n - 1 <= target <= high + 0.01 * n + 1


def test_reach_growth(spark):
    # Made-up clicks as (ad, device, time); windows are ten long.
    rows = [(1, "a", 1), (1, "a", 2), (1, "b", 11), (1, "a", 12), (1, None, 25), (1, "b", 31), (1, "A", 32), (2, None, 5), (2, "a", 15)]
    found = distinct.reach_growth(spark.createDataFrame(rows, "ad_id int, device_id string, time_ms long"), size_ms=10)
    columns = ("ad_id", "window_end_ms", "devices", "new_devices", "reach")
    assert sorted(tuple(r[c] for c in columns) for r in found.collect()) == [
        (1, 10, 1, 1, 1), (1, 20, 2, 1, 2), (1, 30, 0, 0, 2), (1, 40, 2, 1, 3), (2, 10, 0, 0, 0), (2, 20, 1, 1, 1)]
