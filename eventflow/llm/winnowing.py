"""Document fingerprints by winnowing.

A text is taken word by word; long words are cut into pieces, scripts written
without blanks and very short texts into characters, so that a fingerprint
outlives an edit there too.  Below, all of these are words.

Every run of ``gram`` words has a hash.  From each window of ``window``
consecutive hashes the smallest is kept, the rightmost of equals, with its
position.  Two texts that share ``gram + window - 1`` words in a row therefore
share a fingerprint entry.

All of it is column expressions.  A hash and its position make one number,
hash first and position counted backwards, so the smallest number is the hash
wanted; window minima are built by doubling.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventflow.llm.text import id_and_text

GRAM = 3
WINDOW = 4
#: Texts of fewer characters are taken character by character.
SHORT_TEXT = 40
_LAST = 2**31 - 1

_BLANKS = r"\x20\x09-\x0D"
#: Thai, Lao, Burmese, Khmer, Japanese and Chinese characters.
_UNSPACED = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}"
_WORDS = rf"[^{_BLANKS}{_UNSPACED}]{{1,16}}|[{_UNSPACED}]"


def _get(array: str, i: Column) -> Column:
    return F.get(F.col(array), i)


def words_of(text: Column) -> Column:
    """The words of ``text``, in order."""
    each = F.when(F.char_length(text) < SHORT_TEXT, F.regexp_extract_all(text, F.lit(f"[^{_BLANKS}]"), F.lit(0)))
    return each.otherwise(F.regexp_extract_all(text, F.lit(_WORDS), F.lit(0)))


def with_fingerprint(df: DataFrame, text: str, name: str, gram: int = GRAM, window: int = WINDOW) -> DataFrame:
    """``df`` with column ``name``: array of (hash long, position int), in order of position.

    Texts shorter than ``gram`` words have one entry for all their words, texts
    without words none.  ``window`` is a power of two.
    """
    if window & (window - 1):
        raise ValueError("window must be a power of two")
    w, g = f"_{name}_words", f"_{name}_grams"
    # Each step's column is used more than once in the next, so that it is computed once and not inlined.
    df = df.withColumn(w, F.transform(words_of(F.col(text)), lambda x: F.xxhash64(x)))
    places = F.when(F.size(w) > 0, F.sequence(F.lit(0), F.greatest(F.size(w) - gram, F.lit(0)))).otherwise(F.array().cast("array<int>"))

    def number(i: Column) -> Column:
        rolled = F.xxhash64(*[F.coalesce(_get(w, i + j), F.lit(0)) for j in range(gram)])
        return F.shiftleft(F.shiftrightunsigned(rolled, 32), 31) + (_LAST - i)
    df = df.withColumn(g, F.transform(places, number))
    step = 1
    while step < window:
        shift = step
        df = df.withColumn(g, F.when(F.size(g) > shift, F.transform(
            F.sequence(F.lit(0), F.size(g) - 1 - shift), lambda i: F.least(_get(g, i), _get(g, i + shift)))).otherwise(F.col(g)))
        step *= 2
    kept = F.transform(F.array_distinct(g), lambda x: F.struct(
        F.shiftright(x, 31).alias("hash"), (_LAST - x.bitwiseAND(_LAST)).cast("int").alias("position")))
    return df.withColumn(name, kept).drop(w, g)


def likeness(a: Column, b: Column) -> Column:
    """Shared hashes of two fingerprints over the hashes of the smaller one, 0 to 1; 1 if both are empty.

    Takes the fingerprints' arrays of hashes.
    """
    x, y = F.array_distinct(a), F.array_distinct(b)
    smaller = F.least(F.size(x), F.size(y))
    return (F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0).when((F.size(a) == 0) | (F.size(b) == 0), 0.0)
            .otherwise(F.size(F.array_intersect(x, y)) / smaller))


def fingerprint_text(hashes: Column) -> Column:
    """A fingerprint's hashes in order, eight hexadecimal digits each."""
    return F.lower(F.array_join(F.transform(hashes, lambda x: F.lpad(F.hex(x), 8, "0")), ""))


def with_next_text(docs: DataFrame, buckets: int | None = None) -> DataFrame:
    """doc_id, text and hashes (of its fingerprint); next_text and next_hashes of the row with the next smaller doc_id.

    After the smallest comes the largest.  Ids are cut into ranges of equal size,
    one window each; the top row of a range also visits the range above it, as
    the successor of that range's last row.  A null id is the smallest; of rows
    with one id, the order is by a hash of their text.
    """
    spark = docs.sparkSession
    docs = id_and_text(docs).withColumn("_key", F.coalesce("doc_id", F.lit(-sys.maxsize - 1)))
    n = buckets or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    # One id for each range: as many as there are tasks, not rows.
    cuts = docs.select(F.percentile_approx("_key", [i / n for i in range(n)], 20 * n)).first()[0]
    cuts = F.array(*[F.lit(c) for c in sorted(set(cuts or [0]))[1:]]).cast("array<bigint>")
    ranged = docs.withColumn("_range", F.size(F.filter(cuts, lambda c: c <= F.col("_key"))))
    tops = {r[0]: r[1] for r in ranged.groupBy("_range").agg(F.max("_key")).collect()}
    order = sorted(tops)
    visits = F.array().cast("array<int>")
    if order:
        host = F.create_map(*[F.lit(v) for i, r in enumerate(order) for v in (tops[r], order[(i + 1) % len(order)])])
        visits = F.when(F.col("_key").isin(list(tops.values())), F.array(F.lit(-1), F.element_at(host, F.col("_key")))).otherwise(F.array(F.lit(-1)))
    # Before rows are moved or repeated, so that each text is fingerprinted once.
    printed = with_fingerprint(ranged, "text", "_print").withColumn("hashes", F.col("_print.hash")).drop("_print")
    placed = (printed.withColumn("_visit", F.explode(visits))
              .withColumn("_range", F.when(F.col("_visit") < 0, F.col("_range")).otherwise(F.col("_visit"))))
    window = Window.partitionBy("_range").orderBy(F.col("_visit") >= 0, F.desc("_key"), F.xxhash64("text"))
    return (placed.withColumn("next_text", F.lead("text").over(window)).withColumn("next_hashes", F.lead("hashes").over(window))
            .where("_visit < 0").select("doc_id", "text", "hashes", "next_text", "next_hashes"))


def edited(text: Column, following: Column) -> Column:
    """``text`` with its last third replaced by as much of the beginning of ``following``."""
    n = F.char_length(text)
    third = F.floor(n / 3).cast("int")
    return F.concat(F.substring(text, F.lit(1), n - third), F.substring(following, F.lit(1), third))


def fingerprints(docs: DataFrame) -> DataFrame:
    """(doc_id, fingerprint) of each row; null text is empty."""
    return with_fingerprint(id_and_text(docs), "text", "fingerprint").select("doc_id", "fingerprint")
