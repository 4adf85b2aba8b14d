"""Strict decoding of message text into typed columns.

All decoding is Catalyst expressions (``split``, ``rlike``, ``try_cast``,
``try_parse_json`` and variant accessors), so it stays inside whole-stage
code generation and no row is shipped to Python.  Each decoder returns the
typed fields plus an ``ok`` flag; :mod:`eventflow.operators.messages` turns
the flag into the ``drop``, ``fail`` and quarantine behaviours.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# An integer field: optional sign, then ASCII digits only, nothing else.  Blanks,
# carriage returns, byte-order marks and decimal points make the field invalid.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"

# JSON whitespace allowed around the single object of a student message.
_JSON_OPENS_OBJECT = r"^[ \t\n\r]*\{"
_JSON_CLOSES_OBJECT = r"\}[ \t\n\r]*\z"


# Session setting under which JSON objects may repeat a name.
REPEATED_NAMES = ("spark.sql.variant.allowDuplicateKeys", "true")


def strict_integer(text: Column, sql_type: str) -> Column:
    """``text`` as ``sql_type`` ('int' or 'bigint'), or null unless it is an
    optional sign followed by ASCII digits within the type's range."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast(sql_type))


@dataclass(frozen=True)
class Field:
    """One positional field of a delimited message: its name and SQL type.

    ``string`` fields are taken as they are; ``int`` and ``bigint`` fields
    must pass :func:`strict_integer`, and ``fault`` names their failure to.
    """

    name: str
    sql_type: str
    fault: str = ""


# Wire layouts of the delimited topics, in field order.
CLICK_LINE = (Field("ad_id", "int", "bad_id"), Field("device_id", "string"), Field("time_ms", "bigint", "bad_time"))
VIEW_LINE = (Field("user_id", "bigint", "bad_id"), Field("page", "string"), Field("time_ms", "bigint", "bad_time"))


def _split_line(value: Column) -> Column:
    return F.split(F.regexp_replace(value, r",+\z", ""), ",", -1)


def delimited_fields(value: Column, layout: tuple[Field, ...]) -> tuple[list[Column], Column]:
    """Split ``value`` at every comma (no quoting) and type its leading fields.

    Empty fields at the very end are discarded before counting, as a plain
    string split does; at least ``len(layout)`` fields must remain and extra
    fields are ignored.  Returns the typed field columns and an ``ok`` column
    that is true exactly when the message decodes.
    """
    parts = _split_line(value)
    ok = value.isNotNull() & (value != "") & (F.size(parts) >= len(layout))
    columns = []
    for index, field in enumerate(layout):
        raw = F.get(parts, index)
        if field.sql_type == "string":
            typed = raw
        else:
            typed = strict_integer(raw, field.sql_type)
            ok = ok & typed.isNotNull()
        columns.append(typed.alias(field.name))
    return columns, F.coalesce(ok, F.lit(False))


def _first_fault(value: Column, checks: list[tuple[str, Column]]) -> Column:
    """The name of the first check that does not hold; null if all do."""
    fault = F.when(value.isNull(), "no_value").when(value == "", "empty")
    for name, ok in checks:
        fault = fault.when(~F.coalesce(ok, F.lit(False)), name)
    return fault


def line_fault(value: Column, layout: tuple[Field, ...]) -> Column:
    """Why :func:`delimited_fields` rejects ``value``: ``no_value``, ``empty``,
    ``few_fields`` or the fault of its first bad field; null if it decodes."""
    parts = _split_line(value)
    return _first_fault(value, [("few_fields", F.size(parts) >= len(layout))] + [
        (field.fault, strict_integer(F.get(parts, i), field.sql_type).isNotNull())
        for i, field in enumerate(layout) if field.sql_type != "string"])


# A number's text: sign, whole digits, fraction digits, exponent.
_NUMBER = r"^\s*([+-]?)(?=\.?[0-9])([0-9]*)(?:\.([0-9]*))?(?:[eE]([+-]?[0-9]+))?\s*\z"
# Digits alone, few enough for a cast to settle the rest.
_SHORT_INTEGER = r"^[+-]?[0-9]{1,18}\z"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often ``use`` mentions it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _exact_whole(text: Column) -> Column:
    """:func:`whole_number` on the digits of any number, so that no fraction is small enough to be lost."""
    def value(p: Column) -> Column:
        zeros = p["exponent"] - F.length(p["fraction"]) + F.length(p["digits"]) - F.length(F.rtrim(p["digits"], F.lit("0")))
        significant = F.regexp_replace(p["digits"], "^0+|0+$", "")
        return _once(F.struct(zeros.alias("zeros"), significant.alias("significant")), lambda n: (
            F.when(n["significant"] == "", F.lit(0))
            .when(n["zeros"].between(0, 10) & (F.length(n["significant"]) + n["zeros"] <= 10),
                  F.concat(p["sign"], n["significant"], F.repeat(F.lit("0"), n["zeros"].cast("int"))).try_cast("int"))))

    def parts(p: Column) -> Column:
        exponent = F.when(p["exponent"] == "", F.lit(0).cast("bigint")).otherwise(p["exponent"].try_cast("bigint"))
        return F.struct(p["sign"].alias("sign"), F.concat(p["whole"], p["fraction"]).alias("digits"),
                        p["fraction"].alias("fraction"), exponent.alias("exponent"))

    groups = F.struct(*[F.regexp_extract(text, _NUMBER, i).alias(name)
                        for i, name in enumerate(("sign", "whole", "fraction", "exponent"), 1)])
    return F.when(text.rlike(_NUMBER), _once(groups, lambda p: _once(parts(p), value)))


def whole_number(text: Column) -> Column:
    """``text`` as a 32-bit integer; null unless it is a number whose exact value is one.

    Most numbers are plain digits, which a cast reads; only others are taken apart.
    """
    return F.when(text.rlike(_SHORT_INTEGER), text.try_cast("int")).otherwise(_once(text, _exact_whole))


# A JSON string, or a number with a fraction or an exponent that is a value.
_STRING_OR_FRACTION = (r'("[^"\\]*+(?:\\.[^"\\]*+)*+")|(?<![0-9.eE+-])'
                       r"(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+(?:[eE][+-]?[0-9]+)?|[eE][+-]?[0-9]+))(?=[ \t\n\r]*[,}\]])")
# How the text of such a number begins once it is kept as a string.
_KEPT_NUMBER = "\x01number:"


def _with_number_texts(value: Column) -> Column:
    """JSON text whose fractions and exponents are strings, since a parser would round them.

    Raw control characters, which JSON forbids, mark the places in between.
    """
    marked = F.regexp_replace(value, _STRING_OR_FRACTION, "$1\x01$2\x02")
    strings = F.replace(F.replace(F.replace(marked, F.lit("\x01\x02"), F.lit("")), F.lit("\x01"), F.lit('"\\u0001number:')),
                        F.lit("\x02"), F.lit('"'))
    return F.when(value.rlike(r"[0-9][.eE]") & ~value.rlike(r"[\x01\x02]"), strings).otherwise(value)


def _json_whole_int(field: Column) -> tuple[Column, Column]:
    """Value and validity of a JSON field that must hold a whole 32-bit number.

    A number or a quoted number is accepted when its value is whole and within
    32 bits (``21.0`` is 21, ``1.5`` is not); absent or null gives 0; any other
    JSON type is invalid.
    """
    kind, number = field["kind"], field["number"]
    missing = kind.isNull() | (kind == "VOID")
    numeric = kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")
    ok = missing | ((numeric | (kind == "STRING")) & number.isNotNull())
    return F.when(missing, F.lit(0)).otherwise(number), ok


def _json_text(field: Column) -> tuple[Column, Column]:
    """Value and validity of a JSON field that must be a string, absent or null."""
    kind, text = field["kind"], field["text"]
    missing = kind.isNull() | (kind == "VOID")
    return F.when(~missing, text), missing | ((kind == "STRING") & ~text.startswith(_KEPT_NUMBER))


# The fields of a student message, and whether each is a whole number.
_STUDENT = {"id": True, "name": False, "password": False, "age": True}


def _parsed_list(value: Column) -> Column:
    """The message parsed as JSON, wrapped in a one-element array.

    Wrapping in brackets makes trailing content after the object (a second
    object, junk) a parse error instead of being silently ignored.
    """
    return F.try_parse_json(F.concat(F.lit("["), _with_number_texts(value), F.lit("]")))


def _record(value: Column, listed: Column) -> Column:
    """The fields that count of the one object that ``listed`` holds; null if it holds anything else."""
    shaped = (value.rlike(_JSON_OPENS_OBJECT) & value.rlike(_JSON_CLOSES_OBJECT)
              & listed.isNotNull() & F.variant_get(listed, "$[1]", "variant").isNull())
    fields = ", ".join(f"{name}: variant" for name in _STUDENT)
    return F.when(shaped, F.try_variant_get(listed, "$[0]", f"struct<{fields}>"))


def _field_texts(record: Column) -> Column:
    """Whether there is a :func:`_record`, and the JSON type and text of each of its fields."""
    fields = [F.struct(F.schema_of_variant(record[name]).alias("kind"),
                       F.try_variant_get(record[name], "$", "string").alias("text")).alias(name) for name in _STUDENT]
    return F.struct(record.isNotNull().alias("shaped"), *fields)


def _with_numbers(texts: Column) -> Column:
    """:func:`_field_texts` with the ``number`` that the text of each numeric field stands for."""
    fields = [F.struct(texts[name]["kind"].alias("kind"),
                       whole_number(F.replace(texts[name]["text"], F.lit(_KEPT_NUMBER), F.lit(""))).alias("number")).alias(name)
              if whole else texts[name].alias(name) for name, whole in _STUDENT.items()]
    return F.struct(texts["shaped"].alias("shaped"), *fields)


def parsed_student(value: Column) -> Column:
    """The fields of a student message with their JSON types, still to be checked."""
    return _with_numbers(_field_texts(_record(value, _parsed_list(value))))


def _student_checks(value: Column, parsed: Column | None) -> tuple[list[Column], list[tuple[str, Column]]]:
    """The typed columns of a student message, and what must hold for it to decode."""
    parsed = parsed_student(value) if parsed is None else parsed
    columns, checks = [], [("not_object", parsed["shaped"])]
    for name, whole in _STUDENT.items():
        column, ok = (_json_whole_int if whole else _json_text)(parsed[name])
        columns.append(column.alias(name))
        checks.append((f"bad_{name}", ok))
    return columns, checks


def student_fault(value: Column, parsed: Column | None = None) -> Column:
    """Why :func:`student_fields` rejects ``value``: ``no_value``, ``empty``, ``not_object``
    or ``bad_`` and the name of its first bad field; null if it decodes."""
    return _first_fault(value, _student_checks(value, parsed)[1])


def student_fields(value: Column, parsed: Column | None = None) -> tuple[list[Column], Column]:
    """Decode one JSON student object into ``id, name, password, age``.

    The text must be exactly one JSON object (whitespace around it allowed).
    Field names are case-sensitive and unknown fields are ignored whatever
    their type.  Strings keep their exact unescaped text.  ``parsed`` is
    :func:`parsed_student` of ``value``, when already computed.  Returns the
    typed columns and an ``ok`` column.
    """
    columns, checks = _student_checks(value, parsed)
    return columns, F.coalesce(reduce(Column.__and__, [ok for _, ok in checks]), F.lit(False))


def with_parsed_student(df: DataFrame, value: str = "value", out: str = "_parsed") -> DataFrame:
    """Add ``out``: :func:`parsed_student` of ``value``, parsed once per row.

    Each step comes out of a generator (one element per row), which the
    optimizer does not inline into later ones: a filter on the decoded fields
    would otherwise parse the message again for every field it tests, in code
    too long to compile.

    A name may come twice in an object; its last value counts.  Spark takes that
    rule from the session, where it is set here for sessions built elsewhere.
    """
    df.sparkSession.conf.set(*REPEATED_NAMES)
    for step in (_parsed_list(F.col(value)), _record(F.col(value), F.col(out)), _field_texts(F.col(out)),
                 _with_numbers(F.col(out))):
        df = df.withColumn(out, F.explode(F.array(step)))
    return df
