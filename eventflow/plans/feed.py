"""Jobs over the raw topic tables: text, decoding, quarantine, redelivery.

Each job is a function of ``(spark, data_dir)`` returning a DataFrame; the
``*_SQL`` constants state the same result in plain SQL over the stored tables
and serve as the jobs' test oracles.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.decode import CLICK_LINE, VIEW_LINE, line_fault, student_fault, with_parsed_student
from eventflow.functions.text import student_line
from eventflow.operators import messages
from eventflow.sources.tables import TOPIC_TABLES, read_table

# Distinct messages of a raw topic table.
_DISTINCT_TEXT = "SELECT DISTINCT msg_partition, msg_offset, value FROM {table}"

# Delimited decoding: strip trailing commas, split, and check the integer fields.
_SPLIT_LINES = f"""
WITH m AS ({_DISTINCT_TEXT}),
s AS (SELECT *, string_split(regexp_replace(value, ',+$', ''), ',') AS f FROM m)
"""

READ_TOPIC_TEXT_SQL = _DISTINCT_TEXT.format(table="click_lines")

DECODE_CLICK_LINES_SQL = _SPLIT_LINES.format(table="click_lines") + """
SELECT msg_partition, msg_offset, CAST(f[1] AS INTEGER) AS ad_id, f[2] AS device_id,
       CAST(f[3] AS BIGINT) AS time_ms
FROM s
WHERE value IS NOT NULL AND value <> '' AND len(f) >= 3
  AND regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL
  AND regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL
"""

BAD_CLICK_LINES_SQL = f"""
SELECT m.* FROM ({_DISTINCT_TEXT.format(table="click_lines")}) m
WHERE NOT EXISTS (SELECT 1 FROM ({DECODE_CLICK_LINES_SQL}) d
                  WHERE d.msg_partition = m.msg_partition AND d.msg_offset = m.msg_offset)
"""

DECODE_VIEW_LINES_SQL = _SPLIT_LINES.format(table="view_lines") + """
SELECT msg_partition, msg_offset, CAST(f[1] AS BIGINT) AS user_id, f[2] AS page,
       CAST(f[3] AS BIGINT) AS time_ms
FROM s
WHERE value IS NOT NULL AND value <> '' AND len(f) >= 3
  AND regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
  AND regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL
"""

BAD_VIEW_LINES_SQL = f"""
SELECT m.* FROM ({_DISTINCT_TEXT.format(table="view_lines")}) m
WHERE NOT EXISTS (SELECT 1 FROM ({DECODE_VIEW_LINES_SQL}) d
                  WHERE d.msg_partition = m.msg_partition AND d.msg_offset = m.msg_offset)
"""

# JSON decoding of student messages: one object; id and age absent, null, or a
# (quoted) number with a whole 32-bit value; name and password absent, null or
# text.  ``{rows}`` is the set of messages to decode.
_STUDENT_FIELDS = """
j AS (SELECT *, coalesce(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' END, false) AS shaped
      FROM {rows}),
f AS (SELECT *,
        CASE WHEN shaped THEN json_type(value, '$.id') END AS t_id,
        CASE WHEN shaped THEN json_type(value, '$.age') END AS t_age,
        CASE WHEN shaped THEN json_type(value, '$.name') END AS t_name,
        CASE WHEN shaped THEN json_type(value, '$.password') END AS t_password,
        CASE WHEN shaped THEN TRY_CAST(json_extract_string(value, '$.id') AS DECIMAL(38, 18)) END AS n_id,
        CASE WHEN shaped THEN TRY_CAST(json_extract_string(value, '$.age') AS DECIMAL(38, 18)) END AS n_age
      FROM j),
d AS (SELECT *,
        (t_id IS NULL OR t_id = 'NULL' OR (t_id IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'VARCHAR')
             AND n_id IS NOT NULL AND n_id = floor(n_id) AND n_id BETWEEN -2147483648 AND 2147483647)) AS ok_id,
        (t_age IS NULL OR t_age = 'NULL' OR (t_age IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'VARCHAR')
             AND n_age IS NOT NULL AND n_age = floor(n_age) AND n_age BETWEEN -2147483648 AND 2147483647)) AS ok_age,
        (t_name IS NULL OR t_name IN ('NULL', 'VARCHAR')) AS ok_name,
        (t_password IS NULL OR t_password IN ('NULL', 'VARCHAR')) AS ok_password,
        shaped AND ok_id AND ok_age AND ok_name AND ok_password AS ok,
        CAST(CASE WHEN n_id BETWEEN -2147483648 AND 2147483647 THEN n_id ELSE 0 END AS INTEGER) AS id,
        CASE WHEN t_name = 'VARCHAR' THEN json_extract_string(value, '$.name') END AS name,
        CASE WHEN t_password = 'VARCHAR' THEN json_extract_string(value, '$.password') END AS password,
        CAST(CASE WHEN n_age BETWEEN -2147483648 AND 2147483647 THEN n_age ELSE 0 END AS INTEGER) AS age
      FROM f)
"""

DECODE_STUDENT_JSON_SQL = (
    f"WITH m AS ({_DISTINCT_TEXT.format(table='student_messages')}),"
    + _STUDENT_FIELDS.format(rows="m")
    + "SELECT msg_partition, msg_offset, id, name, password, age FROM d WHERE ok")

BAD_STUDENT_MESSAGES_SQL = (
    f"WITH m AS ({_DISTINCT_TEXT.format(table='student_messages')}),"
    + _STUDENT_FIELDS.format(rows="m")
    + "SELECT msg_partition, msg_offset, value FROM d WHERE NOT ok")

FORMAT_STUDENT_TEXT_SQL = (
    "SELECT msg_partition, msg_offset, 'Student{id=' || id || ', name=''' || coalesce(name, 'null')"
    " || ''', password=''' || coalesce(password, 'null') || ''', age=' || age || '}' AS line"
    f" FROM ({DECODE_STUDENT_JSON_SQL})")

# Every stored row, copies included, decoded: what a load or an ingest appends.
STUDENT_ROWS_SQL = ("WITH" + _STUDENT_FIELDS.format(rows="student_messages")
                    + "SELECT id, name, password, age FROM d WHERE ok")

# Every stored row, copies included, that does not decode: the quarantine.
STUDENT_REJECTS_SQL = ("WITH" + _STUDENT_FIELDS.format(rows="student_messages")
                       + "SELECT msg_partition, msg_offset, value FROM d WHERE NOT ok")

_SPLIT_OK = """
SELECT msg_partition,
       coalesce(value IS NOT NULL AND value <> '' AND len(f) >= 3
       AND regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS {first}) IS NOT NULL
       AND regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL, false) AS ok
FROM (SELECT *, string_split(regexp_replace(value, ',+$', ''), ',') AS f
      FROM ({distinct}))
"""

DECODE_ERROR_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{source}' AS source, msg_partition, count(*) FILTER (WHERE ok) AS decoded, "
    f"count(*) FILTER (WHERE NOT ok) AS rejected FROM ({body}) GROUP BY msg_partition"
    for source, body in [
        ("click_lines", _SPLIT_OK.format(first="INTEGER", distinct=_DISTINCT_TEXT.format(table="click_lines"))),
        ("view_lines", _SPLIT_OK.format(first="BIGINT", distinct=_DISTINCT_TEXT.format(table="view_lines"))),
        ("student_messages", f"WITH m AS ({_DISTINCT_TEXT.format(table='student_messages')}),"
                             + _STUDENT_FIELDS.format(rows="m") + "SELECT msg_partition, ok FROM d"),
    ])

_LINE_REASON = """
SELECT '{table}' AS source, msg_partition, msg_offset, value,
       CASE WHEN value IS NULL THEN 'no_value' WHEN value = '' THEN 'empty' WHEN len(f) < 3 THEN 'few_fields'
            WHEN NOT regexp_full_match(f[1], '[+-]?[0-9]+') OR TRY_CAST(f[1] AS {first}) IS NULL THEN 'bad_id'
            WHEN NOT regexp_full_match(f[3], '[+-]?[0-9]+') OR TRY_CAST(f[3] AS BIGINT) IS NULL THEN 'bad_time'
       END AS reason
FROM (SELECT *, string_split(regexp_replace(value, ',+$', ''), ',') AS f FROM ({distinct}))
"""

_STUDENT_REASON = (f"WITH m AS ({_DISTINCT_TEXT.format(table='student_messages')}),"
                   + _STUDENT_FIELDS.format(rows="m") + """
SELECT 'student_messages' AS source, msg_partition, msg_offset, value,
       CASE WHEN value IS NULL THEN 'no_value' WHEN value = '' THEN 'empty' WHEN NOT shaped THEN 'not_object'
            WHEN NOT ok_id THEN 'bad_id' WHEN NOT ok_name THEN 'bad_name'
            WHEN NOT ok_password THEN 'bad_password' WHEN NOT ok_age THEN 'bad_age' END AS reason
FROM d
""")

DECODE_ERROR_SAMPLES_SQL = f"""
SELECT *, count(*) OVER (PARTITION BY source, msg_partition, reason) AS same_reason
FROM ({_LINE_REASON.format(table="click_lines", first="INTEGER", distinct=_DISTINCT_TEXT.format(table="click_lines"))}
      UNION ALL
      {_LINE_REASON.format(table="view_lines", first="BIGINT", distinct=_DISTINCT_TEXT.format(table="view_lines"))}
      UNION ALL SELECT * FROM ({_STUDENT_REASON}))
WHERE reason IS NOT NULL
"""

# The record of each student's last decodable message.
CURRENT_STUDENTS_SQL = ("WITH" + _STUDENT_FIELDS.format(rows="student_messages") + """
SELECT id, name, password, age FROM d WHERE ok
QUALIFY row_number() OVER (PARTITION BY id ORDER BY broker_time DESC, msg_partition DESC, msg_offset DESC) = 1
""")

# Every decodable row, and whether its 10 seconds of arrival end before those of the first malformed message.
STUDENT_ROWS_BEFORE_FAILURE_SQL = ("WITH" + _STUDENT_FIELDS.format(rows="student_messages") + """,
t AS (SELECT *, epoch_ms(broker_time) // 10000 AS slot FROM d)
SELECT id, name, password, age,
       coalesce(slot < (SELECT min(slot) FROM t WHERE NOT ok), true) AS before_failure FROM t WHERE ok
""")

REDELIVERED_MESSAGES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS source, msg_partition, msg_offset, count(*) AS copies FROM {t} "
    f"GROUP BY msg_partition, msg_offset HAVING count(*) > 1"
    for t in TOPIC_TABLES)

DEDUP_CLICKS_BY_OFFSET_SQL = """
SELECT DISTINCT msg_offset, msg_partition, arrival_ms, ad_id, device_id, time_ms FROM ad_clicks
"""


def _distinct_text(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return messages.topic_text(read_table(spark, data_dir, table))


def read_topic_text(spark: SparkSession, data_dir: str, table: str = "click_lines") -> DataFrame:
    """A topic's messages as text rows with their partition and offset, one per
    message; keys and broker metadata are ignored."""
    return _distinct_text(spark, data_dir, table)


def decode_click_lines(spark: SparkSession, data_dir: str, on_error: str = "drop") -> DataFrame:
    """Typed clicks from ``ad,device,millis`` messages; malformed ones dropped."""
    return messages.decode_lines(_distinct_text(spark, data_dir, "click_lines"), CLICK_LINE, on_error)


def bad_click_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click messages that cannot be decoded, with position and raw text."""
    return messages.rejected_lines(_distinct_text(spark, data_dir, "click_lines"), CLICK_LINE)


def decode_view_lines(spark: SparkSession, data_dir: str, on_error: str = "drop") -> DataFrame:
    """Typed page views from ``user,page,millis`` messages; malformed ones dropped."""
    return messages.decode_lines(_distinct_text(spark, data_dir, "view_lines"), VIEW_LINE, on_error)


def bad_view_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page-view messages that cannot be decoded, with position and raw text."""
    return messages.rejected_lines(_distinct_text(spark, data_dir, "view_lines"), VIEW_LINE)


def decode_student_json(spark: SparkSession, data_dir: str, on_error: str = "drop") -> DataFrame:
    """Typed student records from JSON messages; malformed ones dropped."""
    return messages.decode_students(_distinct_text(spark, data_dir, "student_messages"), on_error)


def bad_student_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Student messages that cannot be decoded, kept with position and raw text."""
    return messages.rejected_students(_distinct_text(spark, data_dir, "student_messages"))


def decode_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded and rejected message counts per topic and partition, to watch
    feed quality."""
    clicks = messages.decode_lines(_distinct_text(spark, data_dir, "click_lines"), CLICK_LINE, "keep")
    views = messages.decode_lines(_distinct_text(spark, data_dir, "view_lines"), VIEW_LINE, "keep")
    students = messages.decode_students(_distinct_text(spark, data_dir, "student_messages"), "keep")
    parts = [messages.decode_counts(clicks, "click_lines"), messages.decode_counts(views, "view_lines"),
             messages.decode_counts(students, "student_messages")]
    return reduce(DataFrame.unionByName, parts)


def decode_error_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rejected message of the raw topics with its position, raw text and
    fault, and how often its partition shows that fault."""
    def faulty(table: str, text: DataFrame, fault) -> DataFrame:
        return text.select(F.lit(table).alias("source"), "msg_partition", "msg_offset", "value",
                                fault.alias("reason")).filter("reason is not null")

    value = F.col("value")
    lines = [faulty(table, _distinct_text(spark, data_dir, table), line_fault(value, layout))
             for table, layout in (("click_lines", CLICK_LINE), ("view_lines", VIEW_LINE))]
    students = faulty("student_messages", with_parsed_student(_distinct_text(spark, data_dir, "student_messages")),
                      student_fault(value, F.col("_parsed")))
    return messages.with_same_reason(reduce(DataFrame.unionByName, [*lines, students]))


def redelivered_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages the at-least-once feed delivered more than once, per topic."""
    return messages.redelivered_across({t: read_table(spark, data_dir, t) for t in TOPIC_TABLES})


def dedup_clicks_by_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed click feed with redelivered copies removed."""
    return messages.distinct_messages(read_table(spark, data_dir, "ad_clicks"))


def format_student_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded student records in their printed text form."""
    students = decode_student_json(spark, data_dir)
    return students.select("msg_partition", "msg_offset", student_line().alias("line"))

