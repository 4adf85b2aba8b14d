"""Watermarks in arrival order and the window-level late rule."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from eventflow.operators import distinct, watermark
from eventflow.plans import feed
from eventflow.plans.uniques import on_time_uniques

CLICK = "msg_offset BIGINT, msg_partition INT, arrival_ms BIGINT, ad_id INT, device_id STRING, time_ms BIGINT"
HOUR0 = 1578268800000  # on the hour

# Duplicates and late clicks for ad 1, in arrival order: device, offset in ms.
LATE_CASE = [("a", 1800000), ("a", 2400000), ("b", 60000), ("x", 3600000), ("y", 3660000),
             ("c", 120000), ("z", 3660001), ("d", 180000)]


def _late_case(spark):
    rows = [(i, 0, HOUR0 + 4_000_000 + i, 1, dev, HOUR0 + off) for i, (dev, off) in enumerate(LATE_CASE)]
    return spark.createDataFrame(rows, CLICK)


def test_window_level_late_rule(spark):
    marked = {r["msg_offset"]: r for r in watermark.split_late(_late_case(spark)).collect()}
    assert [r["device_id"] for _, r in sorted(marked.items()) if r["late"]] == ["d"]
    # y moves the watermark exactly to the first window's end, which keeps it open.
    assert marked[5]["watermark_ms"] == HOUR0 + 3_600_000 and not marked[5]["late"]
    assert marked[7]["watermark_ms"] == HOUR0 + 3_600_001
    assert marked[0]["watermark_ms"] is None
    assert not marked[2]["late"]  # behind the watermark, but its window is open
    counts = {r["window_end_ms"]: r["devices"] for r in on_time_uniques(_late_case(spark)).collect()}
    assert counts == {HOUR0 + 3_600_000: 3, HOUR0 + 7_200_000: 3}
    without_rule = {r["window_end_ms"]: r["devices"] for r in distinct.windowed_distinct(_late_case(spark)).collect()}
    assert without_rule[HOUR0 + 3_600_000] == 4


rows_strategy = st.lists(
    st.tuples(st.integers(0, 40),      # arrival, few distinct instants so ties are common
              st.integers(0, 2),       # topic partition
              st.integers(-50, 500),   # event time
              st.booleans()),          # land a redelivered copy too
    min_size=1, max_size=40)


@settings(max_examples=20, deadline=None)
@given(rows_strategy, st.booleans())
def test_max_before_matches_brute_force(spark, rows, crowded):
    data, seen = [], set()
    for offset, (arrival, part, time, copy) in enumerate(rows):
        if crowded:  # every message in one instant of one partition: a hot group
            arrival, part = 7, 0
        data.append((offset, part, arrival, 1, "d", time))
        if copy:
            data.append((offset, part, arrival, 1, "d", time))
        seen.add((arrival, part, offset, time))
    df = spark.createDataFrame(data, CLICK)
    # Small buckets and blocks so that every level of the scan is exercised.
    order = ("arrival_ms", "msg_partition", "msg_offset")
    scans = [watermark.max_before(df, "time_ms", buckets=(3, 9)),
             watermark.max_before_crowded(df, "time_ms", *order, (3, 9), "max_before", offset_block=2, block_buckets=(2, 4))]
    expected = {}
    for arrival, part, offset, _ in seen:
        earlier = [t for a, p, o, t in seen if (a, p, o) < (arrival, part, offset)]
        expected[(part, offset)] = max(earlier) if earlier else None
    for marked in scans:
        found = marked.collect()
        assert len(found) == len(expected)
        assert {(r["msg_partition"], r["msg_offset"]): r["max_before"] for r in found} == expected


def test_one_shuffle_of_the_feed(spark, data_root):
    df = spark.read.parquet(f"{data_root}/sf0.01/ad_clicks.parquet")
    marked = watermark.max_before(df, "time_ms")
    marked.collect()
    plan = marked._jdf.queryExecution().executedPlan().toString()
    plan = plan[:plan.index("== Initial Plan ==")]
    # Only the shuffle by second carries the feed's columns.
    assert sum("Exchange hashpartitioning" in line for line in plan.splitlines()) <= 4
    assert plan.count("REPARTITION_BY_COL") == 1
    assert plan.count("FileScan parquet") == 1


def test_watermark_never_decreases(spark, data_root):
    df = spark.read.parquet(f"{data_root}/sf0.01/ad_clicks.parquet")
    rows = (watermark.with_watermark_before(df).select("arrival_ms", "msg_partition", "msg_offset", "watermark_ms")
            .dropDuplicates().orderBy("arrival_ms", "msg_partition", "msg_offset").collect())
    marks = [r["watermark_ms"] for r in rows if r["watermark_ms"] is not None]
    assert marks == sorted(marks)


def test_order_violations_use_one_millisecond(spark):
    rows = [(0, 0, 1, 1, "u", 100), (1, 0, 2, 1, "u", 99), (2, 0, 3, 1, "u", 98), (3, 0, 4, 1, "u", 200)]
    df = spark.createDataFrame(rows, CLICK)
    found = watermark.order_violations(df).select("msg_offset", "max_seen_ms", "behind_ms").collect()
    assert [(r[0], r[1], r[2]) for r in found] == [(2, 100, 2)]


def test_scans_read_only_needed_columns(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    counts = distinct.windowed_distinct(spark.read.parquet(f"{data_dir}/ad_clicks.parquet"))
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<ad_id:int,device_id:string,time_ms:bigint>" in plan
    decoded = feed.decode_click_lines(spark, data_dir)
    plan = decoded._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<msg_offset:bigint,msg_partition:int,value:string>" in plan
