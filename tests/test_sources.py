"""Reading topics as tables and streams, and the text forms of records."""

from __future__ import annotations

from pyspark.sql import functions as F

from eventflow.functions.text import alert_line, late_click_message, student_line, uniques_line
from eventflow.operators import messages
from eventflow.session import fresh_folder
from eventflow.sources import sinks
from eventflow.sources.tables import read_table, read_table_stream, table_path
from eventflow.sources.topic import stream_path
from eventflow.streaming.runner import finish, start


def test_stream_path_turns_a_file_into_a_glob():
    assert stream_path("/data/click_lines.parquet") == "/data/click_lines.parque[t]"
    assert stream_path("/data/landed/") == "/data/landed/"


def test_topic_text_keeps_values_byte_for_byte(spark):
    # Made-up messages: carriage return, byte-order mark, blanks and a copy.
    rows = [(0, 1, "a,b\r"), (0, 2, "\ufeffx"), (0, 3, "  "), (0, 3, "  "), (1, 1, None)]
    df = spark.createDataFrame(rows, "msg_partition INT, msg_offset BIGINT, value STRING")
    got = sorted((r[0], r[1], r[2]) for r in messages.topic_text(df).collect())
    assert got == [(0, 1, "a,b\r"), (0, 2, "\ufeffx"), (0, 3, "  "), (1, 1, None)]


def test_stored_table_replays_as_a_stream(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    folder = fresh_folder(spark, "test_replay")
    stream = read_table_stream(spark, data_dir, "click_lines")
    writer = stream.writeStream.format("parquet").option("path", f"{folder}/out").option(
        "checkpointLocation", f"{folder}/checkpoint")
    finish(start(spark, writer, {"availableNow": True}))
    assert spark.read.parquet(f"{folder}/out").count() == read_table(spark, data_dir, "click_lines").count()
    assert table_path(data_dir, "click_lines").endswith("click_lines.parquet")


def test_record_text(spark):
    df = spark.createDataFrame([(411, 1578269700000, 1578272400000, 411, 1, "Ann", None, 20, "d")],
                               "user_id BIGINT, deadline_ms BIGINT, window_end_ms BIGINT, ad_id INT, "
                               "devices BIGINT, name STRING, password STRING, age INT, device_id STRING")
    row = df.select(alert_line().alias("a"), uniques_line().alias("u"),
                    student_line(F.lit(2), "name", "password", "age").alias("s"),
                    late_click_message(device_id=F.lit(None).cast("string"), time_ms="deadline_ms").alias("m")).first()
    assert row["a"] == "pushdata(411,1578269700000)"
    assert row["u"] == "AdCount(1578272400000,411,1)"
    assert row["s"] == "Student{id=2, name='Ann', password='null', age=20}"
    assert row["m"] == "late data: 411,,1578269700000"


def test_live_lines_are_all_printed(spark, tmp_path):
    """More lines than a console table would show; the text is made up for the test."""
    log = str(tmp_path / "printed")

    def write(line: str) -> None:
        with open(log, "a") as out:
            out.write(line + "\n")

    spark.range(1500).selectExpr("concat('line-', id) AS line").write.parquet(str(tmp_path / "in"))
    query = sinks.console_lines(spark.readStream.schema("line string").parquet(str(tmp_path / "in")), write=write)
    query.processAllAvailable()
    query.stop()
    with open(log) as printed:
        assert sorted(printed.read().split()) == sorted(f"line-{i}" for i in range(1500))
