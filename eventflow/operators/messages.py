"""Message-level operators: redelivery, topic text, decoding and quarantine.

A message is named by ``(msg_partition, msg_offset)``; the feed is
at-least-once, so a message may land several times as exact copies.
De-duplication is an aggregate on the message key, which Spark runs with a
map-side partial aggregate: a hot group of copies collapses before the
shuffle instead of landing in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventflow.functions.decode import (
    CLICK_LINE, VIEW_LINE, Field, delimited_fields, student_fields, with_parsed_student)
from eventflow.schemas import OFFSET, PARTITION
from eventflow.session import materialize

ON_ERROR = ("fail", "drop", "keep")


def distinct_messages(df: DataFrame) -> DataFrame:
    """One row per message: redelivered copies removed, all columns kept.

    Copies are whole-row equal, so removing equal rows removes exactly the
    copies, with a hash aggregate on all columns (a keep-first aggregate on
    the message key would have to sort).  Rows of distinct messages with
    equal payloads are all kept, since their keys differ.
    """
    return df.distinct()


def redelivered(df: DataFrame, source: str) -> DataFrame:
    """Messages of one topic table that landed more than once, with their copy
    count.  Output: ``source, msg_partition, msg_offset, copies``."""
    return (df.groupBy(PARTITION, OFFSET).count()
            .filter(F.col("count") > 1)
            .select(F.lit(source).alias("source"), PARTITION, OFFSET,
                    F.col("count").alias("copies")))


def redelivered_across(tables: dict[str, DataFrame]) -> DataFrame:
    """:func:`redelivered` over several topic tables, one ``source`` each."""
    return reduce(DataFrame.unionByName, [redelivered(df, name) for name, df in tables.items()])


def topic_text(df: DataFrame) -> DataFrame:
    """A topic's messages as ``msg_partition, msg_offset, value`` text rows.

    The value is kept byte for byte: no trimming and no escape decoding.
    """
    # Copies are whole-row equal, so a distinct on all three columns removes
    # them with a hash aggregate (text values make a first() aggregate sort).
    return df.select(PARTITION, OFFSET, "value").distinct()


def _apply_on_error(decoded: DataFrame, on_error: str) -> DataFrame:
    if on_error not in ON_ERROR:
        raise ValueError(f"on_error must be one of {ON_ERROR}, not {on_error!r}")
    if on_error == "keep":
        return decoded
    if on_error == "fail":
        # The filter forces the check on every row; the first malformed message
        # fails its task and therefore the job.
        guard = F.when(F.col("ok"), F.lit(True)).otherwise(F.raise_error(F.format_string(
            "malformed message at partition %s offset %s", F.col(PARTITION), F.col(OFFSET))))
        return decoded.filter(guard).drop("ok")
    return decoded.filter("ok").drop("ok")


def decode_lines(df: DataFrame, layout: tuple[Field, ...], on_error: str = "fail",
                 value: str = "value", keep: tuple[str, ...] = (PARTITION, OFFSET)) -> DataFrame:
    """Decode delimited text messages into the fields of ``layout``.

    ``on_error``: ``fail`` aborts the job on the first malformed message,
    ``drop`` leaves malformed messages out, ``keep`` returns every row with a
    boolean ``ok`` column (for quarantine and feed-quality counts).
    """
    fields, ok = delimited_fields(F.col(value), layout)
    decoded = df.select(*keep, *fields, ok.alias("ok"))
    return _apply_on_error(decoded, on_error)


def decode_clicks(df: DataFrame, on_error: str = "fail", **kwargs) -> DataFrame:
    """``ad_id,device_id,time_ms`` lines into typed clicks."""
    return decode_lines(df, CLICK_LINE, on_error, **kwargs)


def decode_views(df: DataFrame, on_error: str = "fail", **kwargs) -> DataFrame:
    """``user_id,page,time_ms`` lines into typed page views."""
    return decode_lines(df, VIEW_LINE, on_error, **kwargs)


def decode_students(df: DataFrame, on_error: str = "fail", value: str = "value",
                    keep: tuple[str, ...] = (PARTITION, OFFSET)) -> DataFrame:
    """JSON student messages into ``id, name, password, age`` (see
    :func:`eventflow.functions.decode.student_fields` for the rules)."""
    parsed = with_parsed_student(df, value)
    fields, ok = student_fields(F.col(value), F.col("_parsed"))
    decoded = parsed.select(*keep, *fields, ok.alias("ok"))
    return _apply_on_error(decoded, on_error)


def rejected(df: DataFrame, ok: Column, value: str = "value") -> DataFrame:
    """Rows whose ``ok`` is false, as ``msg_partition, msg_offset, value``
    with the raw text unchanged (null when the message had no value)."""
    return df.filter(~ok).select(PARTITION, OFFSET, value)


def rejected_lines(df: DataFrame, layout: tuple[Field, ...], value: str = "value") -> DataFrame:
    """Delimited messages that :func:`decode_lines` would reject."""
    _, ok = delimited_fields(F.col(value), layout)
    return rejected(df, ok, value)


def rejected_students(df: DataFrame, value: str = "value") -> DataFrame:
    """Student messages that :func:`decode_students` would reject."""
    _, ok = student_fields(F.col(value), F.col("_parsed"))
    return rejected(with_parsed_student(df, value), ok, value)


def with_same_reason(rejects: DataFrame) -> DataFrame:
    """Add ``same_reason``: how many of ``rejects`` share the row's source, partition
    and ``reason``.  Counted by an aggregate and joined, so that a flood of one fault
    never gathers in one task."""
    rejects = materialize(rejects)
    group = ["source", PARTITION, "reason"]
    counts = rejects.groupBy(*group).agg(F.count(F.lit(1)).alias("same_reason"))
    return rejects.join(counts, group).select(*rejects.columns, "same_reason")


def decode_counts(decoded: DataFrame, source: str) -> DataFrame:
    """Per partition, how many messages decoded and how many were rejected.

    ``decoded`` is the output of a decoder with ``on_error='keep'`` over
    distinct messages.  Output: ``source, msg_partition, decoded, rejected``.
    """
    return (decoded.groupBy(PARTITION)
            .agg(F.count_if("ok").alias("decoded"), F.count_if(~F.col("ok")).alias("rejected"))
            .select(F.lit(source).alias("source"), PARTITION, "decoded", "rejected"))

