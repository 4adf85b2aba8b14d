"""Decoding of delimited and JSON messages, including malformed input."""

from __future__ import annotations

import json
import math
import os
from decimal import Decimal, InvalidOperation

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.utils import CapturedException

from eventflow.functions.decode import _JSON_CLOSES_OBJECT, CLICK_LINE, VIEW_LINE, with_parsed_student
from eventflow.operators import messages
from eventflow.plans import feed
from eventflow.session import materialize
from eventflow.sources.tables import table_path
from eventflow.streaming.students import _decoded as ingest_decoded

TEXT = "msg_partition INT, msg_offset BIGINT, value STRING"


def _messages(spark, values):
    return spark.createDataFrame([(0, i, v) for i, v in enumerate(values)], TEXT)


def _decoded(df, fields):
    return {r["msg_offset"]: tuple(r[f] for f in fields) for r in df.collect()}


# Made-up click messages for the test; the malformed ones are corrupted on purpose.
CLICK_CASES = [
    ("411,a,1000", (411, "a", 1000)),
    ("411,a,1000,extra", (411, "a", 1000)),
    ("411,,1000", (411, "", 1000)),
    ("+411,a,-5", (411, "a", -5)),
    ("411,a,1000,,", (411, "a", 1000)),
    ("411,a,1000,\r", (411, "a", 1000)),       # the carriage return is a fourth field
    ("411,A ,1000", (411, "A ", 1000)),          # device text kept as is
    ("411,a", None),
    ("x,a,1000", None),
    ('411,"a,b",1000', None),
    ("3000000000,a,1000", None),
    ("411,a,1000.5", None),
    (" 411,a,1000", None),
    ("411;a;1000", None),
    ("411,a,1000\r", None),
    ("\ufeff411,a,1000", None),
    ("411,a,", None),
    ("", None),
    (None, None),
    ("garbage", None),
]


def test_click_lines(spark):
    df = _messages(spark, [v for v, _ in CLICK_CASES])
    got = _decoded(messages.decode_lines(df, CLICK_LINE, "drop"), ("ad_id", "device_id", "time_ms"))
    expected = {i: out for i, (_, out) in enumerate(CLICK_CASES) if out is not None}
    assert got == expected
    bad = {r["msg_offset"]: r["value"] for r in messages.rejected_lines(df, CLICK_LINE).collect()}
    assert bad == {i: v for i, (v, out) in enumerate(CLICK_CASES) if out is None}


def test_view_lines(spark):
    # Made-up page-view messages, some malformed on purpose.
    values = ["3000000000,page1,1000", "1,Shop_Page,5", "1,,5", "99999999999999999999,p,1", "1,p,", "1,p"]
    got = _decoded(messages.decode_lines(_messages(spark, values), VIEW_LINE, "drop"),
                   ("user_id", "page", "time_ms"))
    assert got == {0: (3000000000, "page1", 1000), 1: (1, "Shop_Page", 5), 2: (1, "", 5)}


def test_fail_mode_aborts(spark):
    # A made-up valid line followed by a made-up malformed one.
    df = _messages(spark, ["411,a,1000", "junk"])
    with pytest.raises((PySparkException, CapturedException)):
        messages.decode_lines(df, CLICK_LINE, "fail").collect()


# Made-up student messages for the test: the names and passwords are invented,
# and the malformed messages are corrupted on purpose.
STUDENT_CASES = [
    ('{"id":1,"name":"Ann","password":"x","age":20}', (1, "Ann", "x", 20)),
    ('{"id":2,"extra":true}', (2, None, None, 0)),
    ('{"id":"3","name":"张三","age":21.0}', (3, "张三", None, 21)),
    ('{"ID":4}', (0, None, None, 0)),
    ('{ "age" : 30 ,\n "id" : 5 }', (5, None, None, 30)),
    ('{"id":6,"name":null,"age":null}', (6, None, None, 0)),
    ('{"id":7,"nested":{"a":[1,2]},"name":"e\\u0301 "}', (7, "e\u0301 ", None, 0)),
    ('{"id":1.5}', None),
    ('{"id":12345678901}', None),
    ('{"name":5}', None),
    ('{"password":["x"]}', None),
    ('{"id":1,"x":1,"x":2}', (1, None, None, 0)),
    ('{"id":1,"id":2}', (2, None, None, 0)),
    ('{"id":1.0000000000000000000001}', None),
    ('{"id":"3.00000000000000000000010"}', None),
    ('{"id":"1.5e1"}', (15, None, None, 0)),
    ('{"id":1e-20}', None),
    ('{"id":1.00000000000000000000001e0}', None),
    ('{"id":"1.00000000000000000000001e0"}', None),
    ('{"id":2.1e1,"age": -0.0 }', (21, None, None, 0)),
    ('{"id":-214748364.80e1}', (-2147483648, None, None, 0)),
    ('{"id":2147483648.0}', None),
    ('{"id":1e99999999999999999999}', None),
    ('{"id":0e99999999999999999999}', (0, None, None, 0)),
    ('{"id":8,"name":"1.5, \\"2e3 \\\\","x":[0.5,{"y":1e3}]}', (8, '1.5, "2e3 \\', None, 0)),
    ('{"name":1.5}', None),
    ('{"id":01.0}', None),
    ('{1e5:2}', None),
    ('{"age":"."}', None),
    ('{"age":"old"}', None),
    ('{"id":1', None),
    ('{"id":1} {"id":2}', None),
    ('[{"id":1}]', None),
    ("null", None),
    ("", None),
    ("junk", None),
    (None, None),
]


def test_student_json(spark):
    df = _messages(spark, [v for v, _ in STUDENT_CASES])
    got = _decoded(messages.decode_students(df, "drop"), ("id", "name", "password", "age"))
    assert got == {i: out for i, (_, out) in enumerate(STUDENT_CASES) if out is not None}
    bad = {r["msg_offset"] for r in messages.rejected_students(df).collect()}
    assert bad == {i for i, (_, out) in enumerate(STUDENT_CASES) if out is None}


def _whole_32(value):
    """Brute-force reading of an id or age field."""
    if value is None:
        return 0, True
    if isinstance(value, bool) or not isinstance(value, (int, float, Decimal, str)):
        return None, False
    try:
        number = Decimal(value.strip()) if isinstance(value, str) else Decimal(str(value))
    except InvalidOperation:
        return None, False
    if not number.is_finite() or number != number.to_integral_value() or not -2**31 <= number < 2**31:
        return None, False
    return int(number), True


def _brute_force_student(value):
    if value is None:
        return None
    try:
        obj = json.loads(value, parse_float=Decimal,
                         parse_constant=lambda c: math.nan)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    sid, ok_id = _whole_32(obj.get("id"))
    age, ok_age = _whole_32(obj.get("age"))
    name, password = obj.get("name"), obj.get("password")
    texts_ok = all(v is None or isinstance(v, str) for v in (name, password))
    return (sid, name, password, age) if ok_id and ok_age and texts_ok else None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_student_json_against_brute_force(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables")
    rows = pq.read_table(table_path(data_dir, "student_messages")).to_pylist()
    expected = {}
    for r in rows:
        out = _brute_force_student(r["value"])
        if out is not None:
            expected[(r["msg_partition"], r["msg_offset"])] = out
    got = {(r[0], r[1]): tuple(r[2:]) for r in feed.decode_student_json(spark, data_dir).collect()}
    assert got == expected
    rejected = {(r[0], r[1]) for r in feed.bad_student_messages(spark, data_dir).collect()}
    assert rejected == {(r["msg_partition"], r["msg_offset"]) for r in rows} - set(expected)


def _brute_force_line(value, first_bits):
    """Decode one ``a,b,c`` line by the documented rule, in plain Python."""
    if value is None or value == "":
        return None
    fields = value.split(",")
    while fields and fields[-1] == "":
        fields.pop()
    if len(fields) < 3:
        return None

    def integer(text, bits):
        digits = text[1:] if text[:1] in "+-" else text
        if not digits or not all("0" <= ch <= "9" for ch in digits):
            return None
        number = int(text)
        return number if -2 ** (bits - 1) <= number < 2 ** (bits - 1) else None

    first, third = integer(fields[0], first_bits), integer(fields[2], 64)
    return None if first is None or third is None else (first, fields[1], third)


@settings(max_examples=30, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet="0123456789+-, a.\r", max_size=14),
                          st.sampled_from(["9999999999,x,1", "1,x,99999999999999999999", "-2147483648,,0"])),
                min_size=1, max_size=25))
def test_click_lines_match_brute_force(spark, values):
    df = _messages(spark, values)
    got = _decoded(messages.decode_lines(df, CLICK_LINE, "drop"), ("ad_id", "device_id", "time_ms"))
    expected = {i: out for i, v in enumerate(values) if (out := _brute_force_line(v, 32)) is not None}
    assert got == expected


def test_student_fail_mode_aborts(spark):
    # Made-up student messages; the second is malformed on purpose.
    df = _messages(spark, ['{"id":1}', '{"id":'])
    with pytest.raises((PySparkException, CapturedException)):
        messages.decode_students(df, "fail").collect()
    assert messages.decode_students(_messages(spark, ['{"id":1}']), "fail").count() == 1


def test_student_decoding_compiles(spark):
    """Decoding runs as generated code; expressions too long to compile are read node by node, many times slower."""
    modes = {"spark.sql.codegen.factoryMode": "CODEGEN_ONLY", "spark.sql.codegen.fallback": "false"}
    before = {key: spark.conf.get(key) for key in modes}
    try:
        for key, value in modes.items():
            spark.conf.set(key, value)
        # A made-up student message, read from a checkpoint so that it is not decoded while planning.
        df = materialize(_messages(spark, ['{"id":"1.5e1","age":20}']))
        assert _decoded(messages.decode_students(df, "drop"), ("id", "age")) == {0: (15, 20)}
        assert _decoded(ingest_decoded(df), ("id", "_ok")) == {0: (15, True)}
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def test_student_fields_are_taken_out_once(spark, capsys):
    """A message is checked to be one object once, not again for every field."""
    with_parsed_student(materialize(_messages(spark, ['{"id":1}']))).explain()
    assert capsys.readouterr().out.count(_JSON_CLOSES_OBJECT) == 1


def test_student_objects_of_odd_shapes(spark):
    # Made-up messages: null fields, nested fields, names that come twice or differ in case, and no single object.
    values = ['{"id":null,"name":null}', '{"id":{"id":1}}', '{"name":["a"]}', '{"id":1,"id":2,"ID":3}', "{}", "[{}]", "{},{}", "{},null", "null"]
    got = _decoded(messages.decode_students(_messages(spark, values), "keep"), ("ok", "id", "name"))
    assert {i: row for i, row in got.items() if row[0]} == {0: (True, 0, None), 3: (True, 2, None), 4: (True, 0, None)}
    assert len(got) == len(values)
