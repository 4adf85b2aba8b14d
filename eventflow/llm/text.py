"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventflow.session import fresh_folder

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character unchanged.

    Text of one byte per character takes the fast built-in ``lower``, which is
    the same thing there.
    """
    return (F.when(F.octet_length(text) == F.char_length(text), F.lower(text))
            .otherwise(F.translate(text, UPPER, UPPER.lower())))


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The two columns every operator needs, named ``doc_id`` and ``text``; null text is empty.

    Other columns are left behind, so none of their names can clash with an
    operator's own.
    """
    return docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def written(df: DataFrame, kind: str) -> DataFrame:
    """``df`` written once and read from there, so that joins are planned by its true size."""
    path = fresh_folder(df.sparkSession, kind)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def free_names(df: DataFrame, *names: str) -> list[str]:
    """``names`` for columns of an operator's own, changed where ``df`` already has such a column."""
    taken = {c.lower() for c in df.columns}
    out = []
    for name in names:
        while name.lower() in taken:
            name += "_"
        out.append(name)
        taken.add(name.lower())
    return out


def utf8(batch: pa.RecordBatch, name: str = "text") -> Iterator[bytes]:
    """The values of a string column as UTF-8 bytes, one at a time."""
    column = batch.column(batch.schema.get_field_index(name))
    kind = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    for value in column.cast(kind):
        yield value.as_py() or b""


def portions(batches: Iterator[pa.RecordBatch], size: int = 1 << 22, name: str = "text") -> Iterator[pa.RecordBatch]:
    """``batches`` cut so that each holds about ``size`` bytes of text, or one row.

    For steps whose working memory is many times the text they take at once.
    """
    for batch in batches:
        column = batch.column(batch.schema.get_field_index(name))
        ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < len(batch):
            base = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, base + size, side="right")))
            yield batch.slice(start, stop - start)
            start = stop
