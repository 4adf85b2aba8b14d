"""Reports over small tables made up for the tests, with the expected rows worked out by hand."""

from __future__ import annotations

import pytest

from eventflow.plans import alerts, feed, uniques
from eventflow.schemas import AD_CLICK, PAGE_VIEW

HOUR = 3_600_000
#: 16:00 UTC, when a day ends in UTC+8.
DAY_END = 16 * HOUR

# msg_offset, msg_partition, arrival_ms, ad_id, device_id, time_ms
CLICKS = [(0, 0, 1, 1, "a", 1000), (1, 0, 2, 1, "a", 500), (1, 0, 3, 1, "a", 500), (2, 0, 4, 1, "b", DAY_END - 1),
          (3, 0, 5, 1, "b", DAY_END), (0, 1, 6, 2, "a", 2000), (1, 1, 7, 1, None, 2000)]
# msg_offset, msg_partition, arrival_ms, user_id, page, time_ms
VIEWS = [(0, 0, 1, 1, "home", 0), (1, 0, 2, 1, "cart", 120_000), (2, 0, 3, 1, "home", HOUR - 10_000),
         (0, 1, 4, 2, "home", 1000), (1, 1, 5, 2, "shop_page", 2000), (2, 1, 6, 3, "cart", 5000), (2, 1, 7, 3, "cart", 5000)]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("reports"))
    spark.createDataFrame(CLICKS, AD_CLICK).write.parquet(f"{folder}/ad_clicks.parquet")
    spark.createDataFrame(VIEWS, PAGE_VIEW).write.parquet(f"{folder}/page_views.parquet")
    return folder


def rows(df, *columns: str) -> set[tuple]:
    found = [tuple(r) for r in df.select(*columns).collect()]
    assert len(found) == len(set(found))
    return set(found)


def test_days_end_at_midnight_in_utc8(spark, data_dir):
    found = uniques.daily_unique_devices_utc8(spark, data_dir)
    assert rows(found, "window_end_ms", "ad_id", "devices") == {
        (DAY_END, 1, 2), (DAY_END, 2, 1), (DAY_END + 24 * HOUR, 1, 1)}


def test_first_clicks_count_a_redelivered_click_once(spark, data_dir):
    found = uniques.first_clicks_per_ad_hour(spark, data_dir)
    assert rows(found, "window_end_ms", "ad_id", "device_id", "first_time_ms", "clicks") == {
        (HOUR, 1, "a", 500, 2), (HOUR, 2, "a", 2000, 1), (DAY_END, 1, "b", DAY_END - 1, 1), (DAY_END + HOUR, 1, "b", DAY_END, 1)}


def test_devices_that_click_several_ads(spark, data_dir):
    found = uniques.device_ad_reach(spark, data_dir, min_ads=2)
    assert rows(found, "device_id", "ads", "clicks", "first_time_ms", "last_time_ms") == {("a", 2, 3, 500, 2000)}


def test_alerts_by_hour_and_by_page(spark, data_dir):
    """User 1 comes back just in time once and then goes quiet twice, user 2 reaches the shop, user 3 never returns."""
    assert rows(alerts.alerts_per_hour(spark, data_dir), "hour_end_ms", "alerts", "users") == {(HOUR, 2, 2), (2 * HOUR, 1, 1)}
    assert rows(alerts.abandoned_pages(spark, data_dir), "page", "alerts", "users") == {("cart", 2, 2), ("home", 1, 1)}


# The third click arrives when the watermark is at the end of its hour, the later ones just after.
LATE = [(0, 0, 1, 1, "a", 1000), (1, 0, 2, 1, "b", HOUR + 60_000), (2, 0, 3, 1, "c", 2000), (3, 0, 4, 1, "b", HOUR + 60_001),
        (4, 0, 5, 1, "b", 3000), (5, 0, 6, 1, "b", 3001), (6, 0, HOUR + 5, 1, "d", 10)]
#: Messages made up for the tests.
STUDENT = '{"id":1,"name":"a","password":"b","age":2}'
TOPICS = {
    "click_lines": [(p, o, at, f"{ad},{device},{time}") for o, p, at, ad, device, time in LATE] + [(1, 0, 1, "1,a"), (1, 1, 2, None), (1, 2, 3, "")],
    "view_lines": [(0, 0, 1, "7,home,0"), (0, 1, 2, "7,home,200000"), (0, 2, 3, "7,shop_page,400000"), (0, 3, 4, "7;home;0"), (0, 4, 5, "7;home;1")],
    "student_messages": [(0, 0, 1, STUDENT), (0, 0, 1, STUDENT), (0, 1, 2, "")],
}


@pytest.fixture(scope="module")
def feed_dir(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("feed"))
    spark.createDataFrame(LATE, AD_CLICK).write.parquet(f"{folder}/ad_clicks.parquet")
    spark.createDataFrame([], PAGE_VIEW).write.parquet(f"{folder}/page_views.parquet")
    for name, messages in TOPICS.items():
        table = spark.createDataFrame(messages, "msg_partition int, msg_offset long, at long, value string")
        table.selectExpr("msg_partition", "msg_offset", "timestamp_millis(at) AS broker_time", "value").write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_clicks_lost_to_the_watermark(spark, feed_dir):
    assert rows(uniques.late_clicks_per_window(spark, feed_dir), "window_end_ms", "ad_id", "late_clicks", "late_devices", "on_time_clicks") == {
        (HOUR, 1, 3, 2, 2)}
    assert rows(uniques.hourly_uniques_correction(spark, feed_dir), "window_end_ms", "ad_id", "live_devices", "devices") == {(HOUR, 1, 2, 4)}


def test_watermark_at_the_end_of_each_hour(spark, feed_dir):
    found = uniques.hourly_watermark_progress(spark, feed_dir)
    assert rows(found, "arrival_hour_end_ms", "watermark_ms", "lag_ms", "closed_window_end_ms") == {
        (HOUR, HOUR + 1, -1, HOUR), (2 * HOUR, HOUR + 1, HOUR - 1, HOUR)}


def test_feed_quality(spark, feed_dir):
    assert rows(feed.decode_error_summary(spark, feed_dir), "source", "msg_partition", "decoded", "rejected") == {
        ("click_lines", 0, 7, 0), ("click_lines", 1, 0, 3), ("view_lines", 0, 3, 2), ("student_messages", 0, 1, 1)}
    samples = rows(feed.decode_error_samples(spark, feed_dir), "source", "msg_partition", "msg_offset", "value", "reason", "same_reason")
    assert samples == {
        ("click_lines", 1, 0, "1,a", "few_fields", 1), ("click_lines", 1, 1, None, "no_value", 1), ("click_lines", 1, 2, "", "empty", 1),
        ("view_lines", 0, 3, "7;home;0", "few_fields", 2), ("view_lines", 0, 4, "7;home;1", "few_fields", 2),
        ("student_messages", 0, 1, "", "empty", 1)}
    assert rows(feed.redelivered_messages(spark, feed_dir), "source", "msg_partition", "msg_offset", "copies") == {
        ("student_messages", 0, 0, 2)}


def test_users_who_return_after_an_offer(spark, feed_dir):
    """The user comes back, goes quiet again and then reaches the shop."""
    assert rows(alerts.offer_outcomes(spark, feed_dir), "user_id", "deadline_ms", "return_ms", "shop_ms") == {
        (7, 120_000, 200_000, None), (7, 320_000, 400_000, 400_000)}
