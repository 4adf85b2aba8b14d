"""Printed forms of result records.

The live jobs print each result in its record's text form; these columns
produce the same lines so they can be written to the console sink or to logs.
Numbers render in plain decimal (a ``BIGINT`` cast to ``STRING``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _text(column: Column | str) -> Column:
    return (F.col(column) if isinstance(column, str) else column).cast("string")


def uniques_line(window_end_ms="window_end_ms", ad_id="ad_id", devices="devices") -> Column:
    """``AdCount(<window end>,<ad>,<devices>)``."""
    return F.concat(F.lit("AdCount("), _text(window_end_ms), F.lit(","), _text(ad_id),
                    F.lit(","), _text(devices), F.lit(")"))


def alert_line(user_id="user_id", deadline_ms="deadline_ms") -> Column:
    """``pushdata(<user>,<deadline>)``."""
    return F.concat(F.lit("pushdata("), _text(user_id), F.lit(","), _text(deadline_ms), F.lit(")"))


def student_line(sid="id", name="name", password="password", age="age") -> Column:
    """``Student{id=I, name='N', password='P', age=A}``; a null text prints as null."""
    return F.concat(F.lit("Student{id="), _text(sid),
                    F.lit(", name='"), F.coalesce(_text(name), F.lit("null")),
                    F.lit("', password='"), F.coalesce(_text(password), F.lit("null")),
                    F.lit("', age="), _text(age), F.lit("}"))


def late_click_message(ad_id="ad_id", device_id="device_id", time_ms="time_ms") -> Column:
    """``late data: <ad>,<device>,<time>``, a null device giving an empty field."""
    return F.concat(F.lit("late data: "), _text(ad_id), F.lit(","),
                    F.coalesce(_text(device_id), F.lit("")), F.lit(","), _text(time_ms))
