"""Language identification with interpolated Kneser-Ney character models.

Each language has a trigram model of its lower-case characters that backs off to
pairs and single characters, stored as sorted arrays.  The language whose model
needs the fewest nats per character is chosen.  How far that figure may rise
before a text counts as none of the languages is read off texts that the models
have not seen.

Characters are kept as they are: three code points fit one 64-bit key.  A model
grows with the different trigrams of its language, some tens of thousands for an
alphabet and some millions for Chinese characters.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.llm.text import portions

DISCOUNT = 0.75
#: Share of a language's own texts that may be rejected.
REJECTED_SHARE = 0.001
UNKNOWN = "und"
#: Number of code points, and the bits that one takes in a key.
CHARACTERS, BITS = 0x110000, 21
PAIR = (1 << 2 * BITS) - 1
#: Bytes of text whose trigrams are held at once.
PORTION = 1 << 20

_KINDS: np.ndarray | None = None


def kinds() -> np.ndarray:
    """By code point: 2 for a letter, 1 for a mark that belongs to one, such as a vowel sign, else 0."""
    global _KINDS
    if _KINDS is None:
        _KINDS = np.fromiter(({"L": 2, "M": 1}.get(unicodedata.category(chr(c))[0], 0) for c in range(CHARACTERS)),
                             np.uint8, CHARACTERS)
    return _KINDS


def trigrams(text: str | None) -> np.ndarray:
    """A key for each three characters in a row of the lower-case text; none if it has no letter.

    Everything that is no part of a word counts as one blank, and blanks enclose the text.
    """
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)
    kind = kinds()[points]
    if not (kind == 2).any():
        return np.empty(0, np.int64)
    s = np.zeros(len(points) + 2, np.int64)
    s[1:-1] = np.where(kind > 0, points, 0)
    s = s[np.r_[True, (s[1:] != 0) | (s[:-1] != 0)]]
    return (s[:-2] << BITS | s[1:-1]) << BITS | s[2:]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in portions(batches, PORTION):
        keys: dict[str, list[np.ndarray]] = {}
        for text, name in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()):
            keys.setdefault(name, []).append(trigrams(text))
        for name, parts in keys.items():
            key, n = np.unique(np.concatenate(parts), return_counts=True)
            yield pa.record_batch([pa.array([name] * len(key), pa.string()), pa.array(key), pa.array(n)], ["lang", "key", "n"])


@dataclass
class Shares:
    """A value for each of some keys, in sorted arrays."""

    keys: np.ndarray
    values: np.ndarray

    def of(self, wanted: np.ndarray, missing: float) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.values[at], missing)


def _discounted(keys: np.ndarray, n: np.ndarray) -> tuple[Shares, Shares]:
    """Each key's discounted share among those with the same context, and what each context leaves to lower orders."""
    context, at, followers = np.unique(keys >> BITS, return_inverse=True, return_counts=True)
    total = np.bincount(at, n)
    return Shares(keys, (n - DISCOUNT) / total[at]), Shares(context, DISCOUNT * followers / total)


class CharacterModel:
    """The interpolated Kneser-Ney model of one language, from the counts of its trigrams.

    Pairs and single characters count by how many different characters come before them.
    """

    def __init__(self, keys: np.ndarray, n: np.ndarray) -> None:
        pairs, before_pair = np.unique(keys & PAIR, return_counts=True)
        singles, before_single = np.unique(pairs & (1 << BITS) - 1, return_counts=True)
        self.orders = [_discounted(k, c) for k, c in ((singles, before_single), (pairs, before_pair), (keys, n))]

    def probabilities(self, keys: np.ndarray) -> np.ndarray:
        """How likely each trigram's last character is after the first two."""
        found = np.full(len(keys), 1 / CHARACTERS)
        for order, (shares, left) in enumerate(self.orders, 1):
            part = keys & (1 << order * BITS) - 1
            found = shares.of(part, 0) + left.of(part >> BITS, 1) * found
        return found


@dataclass
class LanguageModels:
    """Models of several languages with their calibration."""

    names: list[str]
    models: list[CharacterModel]
    rejected_above: np.ndarray  #: by language: nats per character at which a text is rejected
    sharpness: float = 1.0      #: turns differences in nats per character into probabilities

    def entropies(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The best language of each text, -1 without a letter, and its nats per character under every language."""
        keys = [trigrams(t) for t in texts]
        sizes = np.fromiter(map(len, keys), np.int64, len(keys))
        nats = np.zeros((len(texts), len(self.names)))
        full = np.flatnonzero(sizes)
        if not len(full) or not self.names:
            return np.full(len(texts), -1), nats
        key, at = np.unique(np.concatenate(keys), return_inverse=True)
        starts = (np.cumsum(sizes) - sizes)[full]
        for i, model in enumerate(self.models):
            nats[full, i] = np.add.reduceat(-np.log(model.probabilities(key))[at], starts) / sizes[full]
        return np.where(sizes > 0, nats.argmin(axis=1), -1), nats


def learn_languages(docs: DataFrame) -> LanguageModels:
    """Models of every value of ``lang`` in ``docs`` (text, lang); rows without either are left out.

    One count for each different trigram of a language reaches the driver.
    """
    known = docs.select("text", F.col("lang").cast("string").alias("lang")).where("text is not null and lang is not null")
    counts = known.mapInArrow(_count, "lang string, key long, n long").groupBy("lang", "key").agg(F.sum("n").alias("n")).toPandas()
    parts = {name: part.sort_values("key") for name, part in counts.groupby("lang")}
    return LanguageModels(list(parts), [CharacterModel(p["key"].to_numpy(np.int64), p["n"].to_numpy(np.int64)) for p in parts.values()],
                          np.full(len(parts), np.inf))


_SHARPNESS = [2.0 ** i for i in range(-2, 9)]


def calibrate(models: LanguageModels, docs: DataFrame) -> LanguageModels:
    """Sets rejection limits and sharpness from texts the models have not seen."""
    if not models.names:
        return models
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = {n: i for i, n in enumerate(shared.value.names)}
        for batch in portions(batches, PORTION):
            rows = []
            for best, nats, lang in zip(*shared.value.entropies(batch.column("text").to_pylist()), batch.column("lang").to_pylist()):
                if best >= 0 and lang in index:
                    true = index[lang]
                    rows.append((lang, nats[true], [float(np.log(np.exp(k * (nats[true] - nats)).sum())) for k in _SHARPNESS]))
            columns = list(zip(*rows)) if rows else [[], [], []]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.float64(), pa.list_(pa.float64())))],
                                  ["lang", "nats", "loss"])
    with np.errstate(over="ignore"):
        seen = docs.select("text", F.col("lang").cast("string").alias("lang")).where("text is not null and lang is not null").mapInArrow(
            losses, "lang string, nats double, loss array<double>")
        found = seen.groupBy("lang").agg(
            F.percentile_approx("nats", 1 - REJECTED_SHARE, 10_000).alias("limit"),
            *[F.sum(F.least(F.get("loss", F.lit(i)), F.lit(50.0))).alias(f"l{i}") for i in range(len(_SHARPNESS))]).collect()
    for r in found:
        models.rejected_above[models.names.index(r["lang"])] = r["limit"]
    if found:
        models.sharpness = _SHARPNESS[int(np.argmin([sum(r[f"l{i}"] for r in found) for i in range(len(_SHARPNESS))]))]
    return models


def identify(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """doc_id, lang_pred, score (probability of that language) and rejected for each row.

    ``lang_pred`` is ``und`` with score 0 where the text is null or has no letter.
    ``rejected`` marks texts that fit even the best language worse than nearly all
    of its own texts do.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models = shared.value
        for batch in portions(batches, PORTION):
            names, scores, rejected = [], [], []
            for best, nats in zip(*models.entropies(batch.column("text").to_pylist())):
                names.append(models.names[best] if best >= 0 else UNKNOWN)
                scores.append(float(1 / np.exp(models.sharpness * (nats[best] - nats)).sum()) if best >= 0 else 0.0)
                rejected.append(bool(best < 0 or nats[best] > models.rejected_above[best]))
            yield pa.record_batch([batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(rejected, pa.bool_())],
                                  ["doc_id", "lang_pred", "score", "rejected"])
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, lang_pred string, score double, rejected boolean")
