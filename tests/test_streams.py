"""Stream jobs give the same final rows as their table forms."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from eventflow.functions.text import uniques_line
from eventflow.operators import inactivity, messages, watermark
from eventflow.plans import alerts, feed, loads, streams, uniques
from eventflow.schemas import PAGE_VIEW
from eventflow.session import fresh_folder
from eventflow.sources.sinks import ParquetTable, PrintedLines
from eventflow.sources.tables import read_table, read_table_stream
from eventflow.streaming import clicks, views
from eventflow.streaming.lateness import late_rows
from eventflow.streaming.runner import finish
from eventflow.streaming.students import MalformedMessage, StudentIngest, start_student_ingest
from tests.conftest import canonical
from tests.test_watermark import CLICK, HOUR0, LATE_CASE


@pytest.fixture(scope="module")
def odd_dir(data_root):
    path = f"{data_root}/odd"
    if not os.path.isdir(path):
        pytest.skip("no odd tables")
    return path


def _rows(df, columns=None):
    columns = columns or df.columns
    return canonical([tuple(r[c] for c in columns) for r in df.collect()])


def test_late_side_output_equals_table(spark, odd_dir):
    assert _rows(streams.late_clicks_stream(spark, odd_dir)) == _rows(uniques.late_clicks(spark, odd_dir))


def test_running_counts_end_at_on_time_counts(spark, odd_dir):
    got = streams.running_unique_devices_stream(spark, odd_dir)
    assert _rows(got) == _rows(uniques.hourly_unique_devices_on_time(spark, odd_dir), got.columns)


def test_pending_stream_equals_table(spark, odd_dir):
    got = streams.pending_users_stream(spark, odd_dir)
    assert _rows(got) == _rows(alerts.pending_users(spark, odd_dir), got.columns)


def test_wallclock_alerts_on_replayed_views(spark, odd_dir):
    got = streams.inactivity_alerts_wallclock(spark, odd_dir)
    assert _rows(got) == _rows(alerts.wallclock_alerts_single_batch(spark, odd_dir), got.columns)


def test_ingest_writes_every_decodable_row_and_quarantines_the_rest(spark, odd_dir):
    table = streams.student_ingest_stream(spark, odd_dir)
    raw = read_table(spark, odd_dir, "student_messages")
    decoded = {(r[0], r[1]): tuple(r[2:]) for r in feed.decode_student_json(spark, odd_dir).collect()}
    expected = [decoded[(r[0], r[1])] for r in raw.select("msg_partition", "msg_offset").collect()
                if (r[0], r[1]) in decoded]
    assert _rows(table, ["id", "name", "password", "age"]) == canonical(expected)
    quarantine = streams.student_ingest_quarantine(spark, odd_dir)
    assert quarantine.count() == raw.count() - len(expected)


def _arrival_files(spark, df, folder, parts=3):
    """Write ``df`` as ``parts`` files in arrival order, one write after another."""
    cuts = df.approxQuantile("arrival_ms", [i / parts for i in range(1, parts)], 0.0)
    bounds = [None, *cuts, None]
    for i in range(parts):
        part = df
        if bounds[i] is not None:
            part = part.filter(F.col("arrival_ms") >= bounds[i])
        if bounds[i + 1] is not None:
            part = part.filter(F.col("arrival_ms") < bounds[i + 1])
        part.coalesce(1).write.parquet(f"{folder}/input/part_{i}")
    return f"{folder}/input/part_*/*.parquet"


def test_uniques_stream_over_several_batches_equals_table(spark, odd_dir):
    folder = fresh_folder(spark, "test_uniques_stream")
    table = read_table(spark, odd_dir, "ad_clicks")
    # A made-up click far in the future, so that every real window closes.
    closing = spark.createDataFrame([(-1, -1, 4_102_444_800_000, -1, None, 4_102_444_800_000)], table.schema)
    files = _arrival_files(spark, table.unionByName(closing), folder)
    stream = spark.readStream.schema(table.schema).option("maxFilesPerTrigger", 1).parquet(files)
    splitter = clicks.typed_splitter(f"{folder}/job")
    clicks.run_hourly_uniques(spark, stream, splitter)
    got = clicks.emitted_uniques(spark, splitter).filter(F.col("ad_id") != -1)
    assert _rows(got) == _rows(uniques.hourly_unique_devices_on_time(spark, odd_dir), got.columns)
    late = late_rows(spark, splitter)
    assert _rows(late) == _rows(uniques.late_clicks(spark, odd_dir), late.columns)


def test_extreme_times_and_copies_in_later_batches(spark):
    folder = fresh_folder(spark, "test_extreme_times")
    # Made-up clicks: the late case, then one whose time is in nanoseconds, one whose
    # window does not fit 64 bits, and one at the end of time that closes all windows.
    rows = [(i, 0, HOUR0 + 4_000_000 + i, 1, dev, HOUR0 + off) for i, (dev, off) in enumerate(LATE_CASE)]
    more = [(20, 0, HOUR0 + 5_000_000, 1, "nano", HOUR0 * 1_000_000), (21, 0, HOUR0 + 5_000_001, 1, "never", 2**63 - 1),
            (22, 0, HOUR0 + 5_000_002, 1, "last", 2**63 - 10_000_000)]
    # Copies of the first batch, on-time clicks of it included, land again in the second.
    for name, part in (("0", rows), ("1", rows[:4] + more)):
        spark.createDataFrame(part, CLICK).coalesce(1).write.parquet(f"{folder}/input/{name}")
    table = spark.createDataFrame(rows + more, CLICK)
    stream = spark.readStream.schema(table.schema).option("maxFilesPerTrigger", 1).parquet(f"{folder}/input/*/*.parquet")
    splitter = clicks.typed_splitter(f"{folder}/job")
    clicks.run_hourly_uniques(spark, stream, splitter)
    expected = uniques.on_time_uniques(table)
    closed = expected.filter(F.col("window_end_ms") < 2**62)
    assert closed.count() == 3
    assert _rows(clicks.emitted_uniques(spark, splitter), expected.columns) == _rows(closed)
    assert [r["device_id"] for r in late_rows(spark, splitter).collect()] == ["d"]
    outside = spark.read.parquet(splitter.no_window_path).drop("batch_id")
    assert _rows(outside) == _rows(watermark.without_window(table)) == [(0, 21, 2**63 - 1)]


def test_live_counts_are_printed(spark, tmp_path):
    folder = fresh_folder(spark, "test_printed")
    # The late case and a made-up click far ahead that closes its windows.
    rows = [(i, 0, HOUR0 + 4_000_000 + i, 1, dev, HOUR0 + off) for i, (dev, off) in enumerate(LATE_CASE)]
    rows.append((20, 0, HOUR0 + 5_000_000, 1, "far", HOUR0 + 10**10))
    spark.createDataFrame(rows, CLICK).write.parquet(f"{folder}/input")
    log = str(tmp_path / "printed")

    def write(line: str) -> None:
        with open(log, "a") as out:
            out.write(line + "\n")

    stream = spark.readStream.schema(CLICK).parquet(f"{folder}/input")
    clicks.run_hourly_uniques(spark, stream, clicks.typed_splitter(f"{folder}/job"), PrintedLines(uniques_line(), write))
    with open(log) as printed:
        assert sorted(printed.read().split()) == [f"AdCount({HOUR0 + 3_600_000},1,3)", f"AdCount({HOUR0 + 7_200_000},1,3)"]


def test_ingest_restart_loses_nothing(spark, odd_dir):
    folder = fresh_folder(spark, "test_ingest_restart")
    raw = read_table(spark, odd_dir, "student_messages").withColumn(
        "arrival_ms", F.unix_millis("broker_time"))
    files = _arrival_files(spark, raw, folder)
    target = ParquetTable(f"{folder}/students")
    ingest = StudentIngest(target, None, "drop")

    def stream():
        return spark.readStream.schema(raw.schema).option("maxFilesPerTrigger", 1).parquet(files)

    first = start_student_ingest(stream(), ingest, f"{folder}/checkpoint", {"processingTime": "1 second"})
    while first.isActive and (first.lastProgress is None or first.lastProgress["batchId"] < 0):
        first.awaitTermination(1)
    first.stop()
    finish(start_student_ingest(stream(), ingest, f"{folder}/checkpoint", {"availableNow": True}))
    got = target.read(spark)
    once = feed.decode_student_json(spark, odd_dir).select("id", "name", "password", "age")
    assert set(_rows(got)) == set(_rows(once))
    with_copies = messages.decode_students(read_table(spark, odd_dir, "student_messages"), "drop")
    assert got.count() >= with_copies.count()


def test_parquet_table_appends(spark):
    table = ParquetTable(fresh_folder(spark, "test_append"), writers=2)
    rows = spark.createDataFrame([(1, "a"), (2, None)], "id INT, name STRING")
    table.append(rows)
    table.append(rows)
    assert sorted(table.read(spark).collect(), key=repr) == sorted(rows.collect() * 2, key=repr)


def _one_file_per_row(spark, rows, schema, folder):
    for i, row in enumerate(rows):
        spark.createDataFrame([row], schema).coalesce(1).write.parquet(f"{folder}/input/part_{i:03d}")
    return f"{folder}/input/part_*/*.parquet"


def test_late_rule_holds_click_by_click(spark):
    folder = fresh_folder(spark, "test_click_by_click")
    rows = [(i, 0, HOUR0 + 4_000_000 + i, 1, dev, HOUR0 + off) for i, (dev, off) in enumerate(LATE_CASE)]
    # A made-up click far in the future, so that both windows close.
    rows.append((99, 0, 4_102_444_800_000, -1, None, 4_102_444_800_000))
    schema = spark.createDataFrame(rows[:1], CLICK).schema
    files = _one_file_per_row(spark, rows, schema, folder)
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(files)
    splitter = clicks.typed_splitter(f"{folder}/job")
    clicks.run_hourly_uniques(spark, stream, splitter)
    counts = {(r["window_end_ms"], r["ad_id"]): r["devices"] for r in clicks.emitted_uniques(spark, splitter).collect()}
    assert counts == {(HOUR0 + 3_600_000, 1): 3, (HOUR0 + 7_200_000, 1): 3}
    assert [r["device_id"] for r in late_rows(spark, splitter).collect()] == ["d"]


def test_uniques_stream_survives_a_restart(spark, odd_dir):
    folder = fresh_folder(spark, "test_uniques_restart")
    table = read_table(spark, odd_dir, "ad_clicks")
    # A made-up click far in the future, so that every real window closes.
    closing = spark.createDataFrame([(-1, -1, 4_102_444_800_000, -1, None, 4_102_444_800_000)], table.schema)
    files = _arrival_files(spark, table.unionByName(closing), folder, parts=4)

    def stream():
        return spark.readStream.schema(table.schema).option("maxFilesPerTrigger", 1).parquet(files)

    splitter = clicks.hourly_uniques_job(clicks.typed_splitter(f"{folder}/job"))
    first = clicks.start_split(stream(), splitter, {"processingTime": "1 second"})
    while first.isActive and (first.lastProgress is None or first.lastProgress["batchId"] < 1):
        first.awaitTermination(1)
    first.stop()
    finish(clicks.start_split(stream(), splitter, {"availableNow": True}))
    got = clicks.emitted_uniques(spark, splitter).filter(F.col("ad_id") != -1)
    assert _rows(got) == _rows(uniques.hourly_unique_devices_on_time(spark, odd_dir), got.columns)


def _with_closing_view(spark, views):
    # A made-up view far in the future, so that every real session closes.
    closing = spark.createDataFrame([(-1, -1, 4_102_444_800_000, -1, "closing", 4_102_444_800_000)], views.schema)
    return closing


def test_live_alerts_match_table_alerts(spark, odd_dir):
    folder = fresh_folder(spark, "test_session_alerts")
    table = read_table(spark, odd_dir, "page_views")
    _with_closing_view(spark, table).coalesce(1).write.parquet(f"{folder}/closing")
    stream = read_table_stream(spark, odd_dir, "page_views").unionByName(
        spark.readStream.schema(table.schema).parquet(f"{folder}/closing"))
    # No view is that far behind another.
    splitter = views.then_alert(views.view_splitter(f"{folder}/job", raw=False, delay_ms=10**12))
    finish(clicks.start_split(stream, splitter, {"availableNow": True}))
    got = views.emitted_alerts(spark, splitter).filter(F.col("user_id") != -1)
    assert _rows(got) == _rows(alerts.inactivity_alerts(spark, odd_dir), got.columns)


def _in_batches(spark, batches, schema, folder):
    """A stream with one micro-batch for each list of rows."""
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/input/part_{i}")
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{folder}/input/part_*/*.parquet")


# Made-up views of two users, in arrival order: offset, arrival, user, page, time.  The fourth is more than
# a second behind the third, the fifth a copy of the first.
VIEWS = [(1, 10, 1, "a", 0), (2, 20, 2, "b", 100), (3, 30, 1, "c", 5_000), (4, 40, 2, "late", 3_000),
         (1, 10, 1, "a", 0), (5, 50, 2, "shop_page", 5_050), (6, 60, 1, "d", 4_900), (7, 70, 9, "end", 10_000_000)]


@pytest.mark.parametrize("cut", [1, 3, 8])
def test_alerts_and_order_reports_do_not_depend_on_batches(spark, cut):
    rows = [(offset, 0, arrival, user, page, time) for offset, arrival, user, page, time in VIEWS]
    batches = [rows[i:i + -(-8 // cut)] for i in range(0, 8, -(-8 // cut))]
    folder = fresh_folder(spark, "test_view_batches")
    stream = _in_batches(spark, batches, PAGE_VIEW, folder)

    splitter = views.then_alert(views.view_splitter(f"{folder}/alerts", raw=False, delay_ms=1_000), timeout_ms=1_000)
    finish(clicks.start_split(stream, splitter, {"availableNow": True}))
    got = views.emitted_alerts(spark, splitter)
    assert _rows(got, ["user_id", "deadline_ms"]) == [(1, 1_000), (1, 6_000), (2, 1_100)]

    order = views.order_splitter(f"{folder}/order", raw=False)
    finish(clicks.start_split(stream, order, {"availableNow": True}))
    assert _rows(late_rows(spark, order), ["msg_offset", "max_seen_ms", "behind_ms"]) == [(4, 5_000, 2_000), (6, 5_050, 150)]
    passed = spark.read.parquet(order.on_time_path)
    assert sorted(r[0] for r in passed.select("msg_offset").distinct().collect()) == [1, 2, 3, 4, 5, 6, 7]


def test_wallclock_alerts_from_raw_lines(spark, odd_dir):
    got = streams.inactivity_alerts_wallclock_stream(spark, odd_dir)
    lines = read_table(spark, odd_dir, "view_lines")
    decoded = (messages.decode_views(lines, "drop", keep=("msg_partition", "msg_offset", "broker_time"))
               .withColumn("arrival_ms", F.unix_millis("broker_time")))
    expected = inactivity.single_batch_alerts(inactivity.pending_views(decoded))
    assert _rows(got) == _rows(expected, got.columns)


def test_ingest_fail_mode_writes_nothing_of_a_bad_batch(spark):
    target = ParquetTable(fresh_folder(spark, "test_fail_mode"))
    # Made-up student messages; the second is malformed on purpose.
    batch = spark.createDataFrame([(0, 1, '{"id":1,"name":"Ann"}'), (0, 2, '{"id":1.5}')],
                                  "msg_partition INT, msg_offset BIGINT, value STRING")
    with pytest.raises(MalformedMessage):
        StudentIngest(target, None, "fail")(batch, 0)
    StudentIngest(target, None, "fail")(batch.filter("msg_offset = 1"), 1)
    assert [tuple(r) for r in target.read(spark).collect()] == [(1, "Ann", None, 0)]


def test_late_side_output_survives_a_restart(spark, odd_dir):
    folder = fresh_folder(spark, "test_late_restart")
    table = read_table(spark, odd_dir, "ad_clicks")
    files = _arrival_files(spark, table, folder, parts=4)

    def stream():
        return spark.readStream.schema(table.schema).option("maxFilesPerTrigger", 1).parquet(files)

    splitter = clicks.typed_splitter(f"{folder}/job")
    first = clicks.start_split(stream(), splitter, {"processingTime": "1 second"})
    while first.isActive and (first.lastProgress is None or first.lastProgress["batchId"] < 1):
        first.awaitTermination(1)
    first.stop()
    finish(clicks.start_split(stream(), splitter, {"availableNow": True}))
    late = late_rows(spark, splitter)
    assert _rows(late) == _rows(uniques.late_clicks(spark, odd_dir), late.columns)


def test_pending_views_survive_a_restart(spark, odd_dir):
    folder = fresh_folder(spark, "test_pending_restart")
    table = read_table(spark, odd_dir, "page_views")
    files = _arrival_files(spark, table, folder, parts=4)

    def stream():
        return spark.readStream.schema(table.schema).option("maxFilesPerTrigger", 1).parquet(files)

    first = views.start_pending(stream(), f"{folder}/job", {"processingTime": "1 second"})
    while first.isActive and (first.lastProgress is None or first.lastProgress["batchId"] < 1):
        first.awaitTermination(1)
    first.stop()
    finish(views.start_pending(stream(), f"{folder}/job", {"availableNow": True}))
    got = views.latest_pending(spark, f"{folder}/job")
    assert _rows(got) == _rows(alerts.pending_users(spark, odd_dir), got.columns)


def test_batch_load_fail_mode_leaves_the_table_untouched(spark, odd_dir):
    target = ParquetTable(fresh_folder(spark, "test_load_fail"))
    with pytest.raises(MalformedMessage):
        loads.student_batch_load(spark, odd_dir, target, on_error="fail")
    assert not os.path.exists(target.path)
