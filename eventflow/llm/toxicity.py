"""Toxicity by two class-conditional word models that share their backoff.

Each class has a Kneser-Ney model of its words.  As usual there, a word counts by
the different places it turns up in, here documents, not by how often.  Both
models back off to the same counts, those of the two classes together: a class's
own count stands only where chance does not explain how it differs from what the
shared counts lead one to expect.  Rare expressions thus weigh the same in both.
The model is a table of the other words, which grows with the corpus and never
has to fit in one place.

A text's score compares its mean log-likelihood per word under both models.  The
comparison is turned into a probability with labelled documents that neither
model has seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventflow.llm.text import id_and_text, utf8
from eventflow.llm.words import hash_words, split_words
from eventflow.session import fresh_folder

#: A class's count stands only where it is this many standard deviations from what the shared counts expect.
DISCOUNT = 3.5
#: The comparison is calibrated on counts in classes of this width.
BIN_WIDTH = 0.0005
#: Weights are whole multiples of this, so a text's sum is the same in any order.
UNIT = 2.0**-24

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
#: Letters a-z, the apostrophe and every byte of other letters form words.
_PARTING = np.array([not (c >= 128 or 97 <= c <= 122 or c == 39) for c in range(256)])


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word of all texts, and where each text's words begin (one entry more than texts)."""
    data, starts, ends, first = split_words([t.translate(_LOWER) for t in texts], _PARTING)
    return hash_words(data, starts, ends), first


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), 1000):
            part = batch.slice(at, 1000)
            hashes, first = word_hashes(list(utf8(part)))
            ends = [*zip(first[:-1], first[1:])]
            digest = [blake2b(hashes[a:b].tobytes(), digest_size=16).digest() for a, b in ends]
            words, times = zip(*[np.unique(hashes[a:b].view(np.int64), return_counts=True) for a, b in ends])
            offsets = np.concatenate([[0], np.cumsum([len(x) for x in words])]).astype(np.int32)
            each = pa.StructArray.from_arrays([pa.array(np.concatenate(words)), pa.array(np.concatenate(times), pa.int64())], ["word", "times"])
            yield pa.record_batch([*(part.column(c) for c in ("row", "doc_id", "text_hash")), pa.array(digest, pa.binary()),
                                   pa.array(np.diff(first), pa.int64()), pa.ListArray.from_arrays(offsets, each)],
                                  ["row", "doc_id", "text_hash", "digest", "n_words", "words"])


def text_words(docs: DataFrame) -> DataFrame:
    """Each row's words: row (a number), doc_id, text_hash, digest, n_words and words.

    ``digest`` is one of all words in order, and ``words`` has the hash of each
    different word and how many times it occurs.
    """
    return id_and_text(docs).select("*", F.monotonically_increasing_id().alias("row"), F.xxhash64("text").alias("text_hash")).mapInArrow(
        _count_words, "row long, doc_id long, text_hash long, digest binary, n_words long, words array<struct<word: long, times: long>>")


def _stored(df: DataFrame) -> DataFrame:
    """``df`` written once and read from there, so that joins are planned by its true size."""
    path = fresh_folder(df.sparkSession, "toxicity")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _labelled(labels: DataFrame) -> DataFrame:
    """One row for each labelled document."""
    return _stored(labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic")))


def word_model(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(word, weight): the log of the word's probability in toxic over that in ordinary documents, in ``UNIT``.

    ``labels`` has one row a document, doc_id and toxic (1 or 0).  Copies of a text are one place, not many: of documents with the same words in the same order one counts
    for each label they have.  Words that are as likely in both classes weigh 0 and have no row.
    """
    texts = text_words(docs)
    # Labels reach the texts by digest, so that the words are shuffled once, not for each of join and grouping.
    known = texts.select("doc_id", "digest").join(labels, "doc_id").select("digest", "toxic").distinct()
    single = texts.groupBy("digest").agg(F.first("words.word").alias("words")).join(known, "digest")
    counted = _stored(single.select("toxic", F.explode("words").alias("word")).groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("ordinary")))
    totals = counted.agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")).first()
    shared = (F.col("toxic") + F.col("ordinary")) / float(max((totals["toxic"] or 0) + (totals["ordinary"] or 0), 1))

    def probability(name: str) -> Column:
        count, total = F.col(name), float(max(totals[name] or 0, 1))
        expected = total * shared
        chance = 2 * (F.when(count > 0, count * F.log(count / expected)).otherwise(0.0) - (count - expected))
        return F.greatest(F.when(chance > DISCOUNT**2, count).otherwise(expected) / total, shared * 0.02)
    weight = F.round(F.log(probability("toxic") / probability("ordinary")) / UNIT).cast("long")
    return _stored(counted.select("word", weight.alias("weight")).where("weight != 0"))


def compare(docs: DataFrame, model: DataFrame) -> DataFrame:
    """(doc_id, text_hash, margin) of each row: toxic minus ordinary log-likelihood per word; 0 without words."""
    row = ["row", "doc_id", "text_hash", "n_words"]
    words = text_words(docs).select(*row, F.inline_outer("words"))
    return words.join(model, "word", "left").groupBy(*row).agg(F.sum(F.col("times") * F.col("weight")).alias("total")).select(
        "doc_id", "text_hash", (F.coalesce("total", F.lit(0)) * UNIT / F.greatest("n_words", F.lit(1))).alias("margin"))


def calibration(margins: DataFrame, labels: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Points (margin, probability of toxic) of a rising curve through all labelled ``margins``.

    Only counts by class of margin reach the driver; margins are means of log ratios, which
    bound the number of classes.  Neighbouring classes are pooled until the share of toxic
    documents rises with the margin.  The curve is level over what is pooled.
    """
    rows = margins.join(labels, "doc_id").groupBy(F.ceil(F.col("margin") / BIN_WIDTH).alias("bin")).agg(
        F.count("*").alias("n"), F.sum("toxic").alias("toxic")).orderBy("bin").collect()
    blocks: list[list[int]] = []  # rows, toxic rows, first and last bin
    for r in rows:
        blocks.append([r["n"], r["toxic"], r["bin"], r["bin"]])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][0] >= blocks[-1][1] * blocks[-2][0]:
            n, toxic, _, last = blocks.pop()
            blocks[-1] = [blocks[-1][0] + n, blocks[-1][1] + toxic, blocks[-1][2], last]
    if not blocks:
        return np.array([0.0]), np.array([0.5])
    points = [(place * BIN_WIDTH, (toxic + 0.01) / (n + 0.02)) for n, toxic, *ends in blocks for place in sorted(set(ends))]
    return np.array([p[0] for p in points]), np.array([p[1] for p in points])


def _on_curve(margin: Column, at: np.ndarray, probability: np.ndarray) -> Column:
    """The height of the curve at ``margin``: the first point's, plus what each step up to there adds."""
    if len(at) == 1:
        return F.lit(float(probability[0]))
    steps = F.array(*[F.struct(F.lit(float(a)).alias("at"), F.lit(float(b - a)).alias("width"), F.lit(float(q - p)).alias("rise"))
                      for a, b, p, q in zip(at, at[1:], probability, probability[1:])])
    height = F.aggregate(steps, F.lit(float(probability[0])), lambda h, s: h + s["rise"] * F.least(
        F.greatest((margin - s["at"]) / s["width"], F.lit(0.0)), F.lit(1.0)))
    return F.least(F.greatest(height, F.lit(0.0)), F.lit(1.0))


def toxicity_scores(docs: DataFrame, labels: DataFrame, learn: DataFrame, calibrate: DataFrame) -> DataFrame:
    """(doc_id, score) of each row of ``docs``; 0 to 1, higher where toxic is likelier.

    The word models come from ``learn`` and the calibration from ``calibrate``,
    two separate sets of documents, as far as ``labels`` has them.  Null and empty
    texts have a margin of 0 and its score.  Without labels all scores are 0.5.
    """
    known = _labelled(labels)  # toxic is 1 or 0; other labels are left out
    model = word_model(learn, known)
    at, probability = calibration(compare(calibrate, model), known)
    return compare(docs, model).select("doc_id", _on_curve(F.col("margin"), at, probability).alias("score"))


def drop_toxic(docs: DataFrame, labels: DataFrame, learn: DataFrame, calibrate: DataFrame, score: float) -> DataFrame:
    """Rows of ``docs`` whose toxicity is below ``score``, all columns kept; see :func:`toxicity_scores`."""
    known = _labelled(labels)  # toxic is 1 or 0; other labels are left out
    model = word_model(learn, known)
    at, probability = calibration(compare(calibrate, model), known)
    if probability[-1] < score:
        return docs
    i = int(np.argmax(probability >= score))
    limit = at[0] - np.inf if i == 0 else np.interp(score, probability[i - 1:i + 1], at[i - 1:i + 1])
    toxic = _stored(compare(docs, model).where(F.col("margin") >= float(limit)).select("doc_id", "text_hash").distinct())
    return docs.join(toxic, docs["doc_id"].cast("long").eqNullSafe(toxic["doc_id"])
                     & (F.xxhash64(F.coalesce(docs["text"], F.lit(""))) == toxic["text_hash"]), "left_anti")
