"""Tables kept at one current row per key, and student messages committed by interval."""

from __future__ import annotations

import pytest

from eventflow.session import fresh_folder
from eventflow.sources.sinks import ParquetTable
from eventflow.streaming.current import CurrentRows
from eventflow.streaming.students import MalformedMessage, StudentIngest, StudentUpsert, current_students


def test_latest_row_stays_whatever_the_order_of_batches(spark):
    table = CurrentRows(fresh_folder(spark, "test_current"), key=("k",), order=("at",), merge_every=3)
    expected = {}
    for batch_id in range(8):
        rows = [(k, (7 * batch_id + k) % 11, f"{batch_id}-{k}") for k in (0, 1, batch_id)]
        for k, at, text in rows:
            if k not in expected or at > expected[k][0]:
                expected[k] = at, text
        batch = spark.createDataFrame(rows, "k int, at int, text string").distinct()
        table.put(batch, batch_id)
        if batch_id in (2, 4):  # a retried batch, with and without the full copy
            table.put(batch, batch_id)
        assert {r["k"]: (r["at"], r["text"]) for r in table.read(spark).collect()} == expected


# Made-up student messages; the third is malformed on purpose.
MESSAGES = [(0, 1, "2026-03-02 00:00:01", '{"id":1,"name":"Ann"}'), (0, 2, "2026-03-02 00:00:12", '{"id":2}'),
            (0, 3, "2026-03-02 00:00:15", '{"id":'), (0, 4, "2026-03-02 00:00:31", '{"id":1,"age":7}')]


@pytest.fixture
def batch(spark):
    return spark.createDataFrame(MESSAGES, "msg_partition int, msg_offset bigint, at string, value string").selectExpr(
        "msg_partition", "msg_offset", "cast(at as timestamp) as broker_time", "value")


def test_intervals_before_a_malformed_message_are_written_once(spark, batch):
    folder = fresh_folder(spark, "test_intervals")
    target, quarantine = ParquetTable(f"{folder}/students"), ParquetTable(f"{folder}/quarantine")

    def ids():
        return sorted(r["id"] for r in target.read(spark).collect())
    for _ in range(2):
        with pytest.raises(MalformedMessage):
            StudentIngest(target, quarantine, "fail", progress=f"{folder}/written")(batch, 0)
        assert ids() == [1]
    StudentIngest(target, quarantine, "drop", progress=f"{folder}/written")(batch, 0)
    assert ids() == [1, 1, 2]
    assert [r["msg_offset"] for r in quarantine.read(spark).collect()] == [3]


def test_older_message_never_replaces_a_newer_record(spark, batch):
    folder = fresh_folder(spark, "test_upsert")
    students = current_students(f"{folder}/students")
    upsert = StudentUpsert(students, ParquetTable(f"{folder}/quarantine"))
    upsert(batch.filter("msg_offset > 2"), 0)
    upsert(batch.filter("msg_offset <= 2"), 1)
    got = {r["id"]: (r["name"], r["age"]) for r in students.read(spark).collect()}
    assert got == {1: (None, 7), 2: (None, 0)}
