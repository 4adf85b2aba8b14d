"""Passages that occur more than once, in the same text or in different ones.

A text is a row of units, words or bytes.  Every window of ``length`` units is
looked up, by content, against all windows of all texts.  Shipping each of them
would multiply the corpus, so:

1. A window's key is the smallest hash among its short runs of units.  Equal
   windows have equal keys, and neighbours mostly share theirs, so a text falls
   into a few segments of one key each.  Only keys travel.
2. Segments whose key occurs once cannot hold a repeated window.  Where all
   segments of a key are equal, as in copies of a text, all their windows repeat.
   Only where they differ is their text cut out and grouped by key.
3. Groups are gathered up to a memory-sized load, and equal segments are merged.
   For words, the suffixes that start a window grow a suffix tree from the root
   down: each step splits nodes by the next few words, and a node with a single
   suffix is a leaf and goes no further.  Nodes left at depth ``length`` are the
   repeats.  For bytes, all suffixes are sorted by external induction (see
   :mod:`eventflow.llm.suffix_sort`); neighbours with ``length`` bytes in common
   are the repeats.
4. Texts are joined with the spans found.

A key shared by more segments than one task should hold is split by the whole
window instead and reduced before it is shuffled.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.llm.suffix_sort import SuffixSort
from eventflow.llm.text import free_names, id_and_text, utf8
from eventflow.llm.words import hash_words, mix, split_words
from eventflow.session import fresh_folder, materialize

_NO_ID = -sys.maxsize - 1
_BYTE = mix(np.arange(1, 257, dtype=np.uint64))
#: Units hashed at a time, and bytes of segments whose suffixes are compared at a time.
BLOCK, LOAD = 1 << 20, 4 << 20
#: Segments of one key that one task holds.
FULL_KEY = 20_000


@dataclass(frozen=True)
class Windows:
    """What is compared: windows of ``length`` words or bytes."""

    length: int
    words: bool
    run: int           #: units in the short runs that keys come from; a power of two
    keep_first: bool   #: whether a repeated window's first occurrence stays
    step: int = 1      #: words by which a suffix tree grows at a time; divides ``length``

    def units(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """A hash of each unit of all texts, and where each text begins (one entry more than texts)."""
        if self.words:
            data, starts, ends, first = split_words(texts)
            return hash_words(data, starts, ends), first
        first = np.concatenate([[0], np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)))])
        return _BYTE[np.frombuffer(b"".join(texts), np.uint8)], first


def _runs(values: np.ndarray, n: int) -> np.ndarray:
    """A hash of each ``n`` values in a row, put together from halves."""
    total, done, out = len(values) - n + 1, 0, None
    power, width = values, 1
    while n:
        if n & width:
            part = power[done:done + total]
            out = part if out is None else mix(out * np.uint64(0x9E3779B97F4A7C15) + part)
            done, n = done + width, n - width
        if n:
            power = power[:-width] * np.uint64(0xD6E8FEB86659FD93 + 2 * width) + power[width:]
            width *= 2
    return out


def segments(values: np.ndarray, first: np.ndarray, kind: Windows) -> tuple[np.ndarray, ...]:
    """(text, key, first window, end of windows, again, content) of each segment, places counted from each text's start.

    ``again`` marks segments in which the run behind the key occurs several times, so
    that they may hold a window twice on their own.  ``content`` is a hash of the
    segment's first and last window, which cover any other segment.
    """
    found = []
    for at in range(0, max(len(values) - kind.length + 1, 0), BLOCK):
        block = values[at:at + BLOCK + kind.length - 1]
        low = run = mix(_runs(block, kind.run))
        width, wanted = 1, kind.length - kind.run + 1
        while 2 * width <= wanted:
            low = np.minimum(low[:-width], low[width:])
            width *= 2
        if rest := wanted - width:
            low = np.minimum(low[:-rest], low[rest:])
        inside = first[(first > at) & (first < at + len(low))] - at
        begin = np.unique(np.concatenate([[0], np.flatnonzero(low[1:] != low[:-1]) + 1, inside]))
        # A text that repeats one run on and on gets segments of bounded length all the same.
        over = np.flatnonzero(np.diff(np.append(begin, len(low))) > 2 * kind.length)
        if len(over):
            ends = np.append(begin, len(low))
            begin = np.unique(np.concatenate([begin, *[np.arange(ends[i], ends[i + 1], kind.length) for i in over]]))
        end = np.append(begin[1:], len(low))
        # Windows that begin with the run behind their key; the next one has the key from elsewhere.
        passed = np.concatenate([[0], np.cumsum(run[:len(low)] == low)])
        again = passed[end - 1] > passed[begin]
        text = np.searchsorted(first, begin + at, side="right") - 1
        end = np.minimum(end + at, first[text + 1] - kind.length + 1)
        begin = begin + at
        real = end > begin
        whole = _runs(block, kind.length)
        edges = [whole[np.where(real, x, at) - at] for x in (begin, end - 1)]
        content = mix(edges[0] * np.uint64(0x9E3779B97F4A7C15) + edges[1] + (end - begin).astype(np.uint64))
        found.append((text[real], low[begin[real] - at].view(np.int64), (begin - first[text])[real],
                      (end - first[text])[real], again[real], content[real].view(np.int64)))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, np.int64),) * 4 + (np.empty(0, bool), np.empty(0, np.int64))


def _keyed(kind: Windows) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                text, key, lo, hi, again, content = segments(*kind.units(list(utf8(part))), kind)
                yield pa.record_batch([part.column("id").take(pa.array(text)), part.column("h").take(pa.array(text)),
                                       pa.array(key), pa.array(lo.astype(np.int32)), pa.array(hi.astype(np.int32)), pa.array(again), pa.array(content)],
                                      ["id", "h", "key", "lo", "hi", "again", "content"])
    return run


def _cut(kind: Windows) -> Callable:
    """(key, n, id, h, lo, windows, again, body) of each segment listed beside its text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 200):
                part = batch.slice(at, 200)
                texts, listed = list(utf8(part)), part.column("segments")
                parents = pc.list_parent_indices(listed)
                flat = listed.flatten()
                key, n, lo, hi = (flat.field(c) for c in ("key", "n", "lo", "hi"))
                a, b = lo.to_numpy().astype(np.int64), hi.to_numpy() + np.int64(kind.length - 1)
                text = parents.to_numpy()
                if kind.words:
                    data, starts, ends, first = split_words(texts)
                    a, b = starts[first[text] + a], ends[first[text] + b - 1]
                    joined = data.tobytes()
                else:
                    joined = b"".join(texts)
                    offset = np.concatenate([[0], np.cumsum([len(t) for t in texts])])[text]
                    a, b = a + offset, b + offset
                bodies = pa.array([joined[i:j] for i, j in zip(a.tolist(), b.tolist())], pa.binary())
                yield pa.record_batch([key, n, part.column("id").take(parents), part.column("h").take(parents), lo,
                                       pc.subtract(hi, lo), flat.field("again"), bodies],
                                      ["key", "n", "id", "h", "lo", "windows", "again", "body"])
    return run


def deep_nodes(values: np.ndarray, starts: np.ndarray, kind: Windows) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes (as indices into ``starts``) below nodes of depth ``length`` with several, and their nodes."""
    label = _runs(values, kind.step)
    active, node = np.arange(len(starts)), np.zeros(len(starts), np.uint64)
    for depth in range(0, kind.length, kind.step):
        node = mix(node * np.uint64(0x9E3779B97F4A7C15) + label[starts[active] + depth])
        _, inverse, size = np.unique(node, return_inverse=True, return_counts=True)
        several = size[inverse] > 1
        active, node = active[several], node[several]
    return active, node


def equal_suffixes(data: bytes, starts: np.ndarray, length: int, folder: str) -> tuple[np.ndarray, np.ndarray]:
    """Like :func:`deep_nodes`, from sorted suffixes: those with ``length`` bytes in common share a node."""
    number = np.full(len(data), -1, np.int64)
    number[starts] = np.arange(len(starts))
    active, node, last = [], [], 0
    for place, common in SuffixSort(data, length, folder):
        group = last + np.cumsum(common < length)
        last = group[-1]
        found = number[place]
        active.append(found[found >= 0])
        node.append(group[found >= 0])
    active, node = np.concatenate(active), np.concatenate(node)
    several = np.bincount(node)[node] > 1
    return active[several], node[several]


def _repeated(table: pa.Table, kind: Windows, folder: str) -> pa.RecordBatch:
    """Spans (id, h, begin, end) of repeated windows in segments that hold all of their keys."""
    ids, h, lo, count, key = (table.column(c).to_numpy() for c in ("id", "h", "lo", "windows", "key"))
    coded = table.column("body").combine_chunks().dictionary_encode()
    body = coded.indices.to_numpy()
    order = np.lexsort((lo, h, ids, body))
    fresh = np.r_[True, np.diff(body[order]) != 0]
    lead = order[fresh][np.cumsum(fresh) - 1]  # first occurrence of each row's body, in this order
    other = (ids[order] != ids[lead]) | (h[order] != h[lead]) | (lo[order] != lo[lead])
    whole = np.zeros(len(ids), bool)
    whole[order] = other
    firsts = order[fresh]
    if not kind.keep_first:
        whole[lead[other]] = True
        # Rows that repeat a first occurrence itself share its fate.
        whole[order] |= whole[lead]
    begin, end, row = lo[whole], lo[whole] + count[whole], np.flatnonzero(whole)
    # Different bodies of one key may still share windows.
    _, inverse, kinds = np.unique(key[firsts], return_inverse=True, return_counts=True)
    mixed = firsts[kinds[inverse] > 1]
    mixed = np.union1d(mixed, firsts[table.column("again").to_numpy()[firsts]])
    if len(mixed):
        bodies = [coded.dictionary[i].as_py() for i in body[mixed].tolist()]
        values, first = kind.units(bodies)
        n = count[mixed].astype(np.int64)
        owner = np.repeat(np.arange(len(mixed)), n)
        offset = np.arange(int(n.sum())) - np.repeat(np.cumsum(n) - n, n)
        starts = first[owner] + offset
        active, node = deep_nodes(values, starts, kind) if kind.words else equal_suffixes(b"".join(bodies), starts, kind.length, folder)
        at = mixed[owner[active]]
        place = lo[at] + offset[active]
        order = np.lexsort((place, h[at], ids[at], node))
        at, place, node = at[order], place[order], node[order]
        fresh = np.r_[True, node[1:] != node[:-1]][:len(node)]
        lead = np.flatnonzero(fresh)[np.cumsum(fresh) - 1] if len(node) else np.empty(0, np.int64)
        gone = (ids[at] != ids[at[lead]]) | (h[at] != h[at[lead]]) | (place != place[lead])
        if not kind.keep_first:
            gone[lead[gone]] = True
            gone |= gone[lead]
        order = np.lexsort((place[gone], at[gone]))
        at, place = at[gone][order], place[gone][order]
        new = np.r_[True, (at[1:] != at[:-1]) | (place[1:] > place[:-1] + 1)][:len(at)]
        last = np.r_[new[1:], True][:len(at)]
        begin, end, row = (np.concatenate(x) for x in ((begin, place[new]), (end, place[last] + 1), (row, at[new])))
    return pa.record_batch([pa.array(ids[row]), pa.array(h[row]), pa.array(begin.astype(np.int32)),
                            pa.array((end + kind.length - 1).astype(np.int32))], ["id", "h", "begin", "end"])


def _compared(kind: Windows, load: int, folder: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Input sorted by key; loads end where a key does."""
        held: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            for at in range(0, len(batch), 2000):
                part = batch.slice(at, 2000)
                if size >= load:
                    key = part.column("key").to_numpy()
                    change = np.flatnonzero(np.r_[held[-1].column("key")[-1].as_py(), key[:-1]] != key)
                    if len(change):
                        yield _repeated(pa.Table.from_batches([*held, part.slice(0, change[0])]), kind, folder)
                        held, size, part = [], 0, part.slice(change[0])
                held.append(part)
                size += pc.sum(pc.binary_length(part.column("body"))).as_py() or 0
        if size:
            yield _repeated(pa.Table.from_batches(held), kind, folder)
    return run


def _digests(kind: Windows) -> Callable:
    """(digest, id, h, place) of every window of the segments."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for i, h, lo, n, body in zip(*(batch.column(c).to_pylist() for c in ("id", "h", "lo", "windows", "body"))):
                units = body.split() if kind.words else None
                for k in range(n):
                    window = b" ".join(units[k:k + kind.length]) if kind.words else body[k:k + kind.length]
                    rows.append((xxhash.xxh3_128_digest(window), i, h, lo + k))
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), (pa.binary(), pa.int64(), pa.int32(), pa.int32()))],
                                  ["digest", "id", "h", "place"])
    return run


_SPAN = "id long, h int, begin int, end int"


def _identified(docs: DataFrame) -> DataFrame:
    """(id, h, text) of each row: rows with the same id and text are one document."""
    return id_and_text(docs).select(F.coalesce("doc_id", F.lit(_NO_ID)).alias("id"), F.hash("text").alias("h"), "text")


def _stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table in the shared folder, packed better than a checkpoint."""
    folder = fresh_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def _in_equal_places(places: DataFrame, by: str, kind: Windows, begin: str) -> DataFrame:
    """Rows of ``places`` whose ``by`` is found at several places, without the first place where that stays."""
    place = F.struct("id", "h", begin)
    ends = materialize(places.groupBy(by).agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first <> last"))
    found = places.join(ends, by)
    return found.where(place != F.col("first")) if kind.keep_first else found


def repeated_spans(docs: DataFrame, kind: Windows, full_key: int = FULL_KEY, load: int = LOAD) -> DataFrame:
    """Spans (id, h, begin, end) of units in windows that repeat; spans may overlap."""
    docs = _identified(docs)
    keyed = _stored(docs.mapInArrow(
        _keyed(kind), "id long, h int, key long, lo int, hi int, again boolean, content long"), "segments")
    shared = keyed.groupBy("key").agg(
        F.count("*").alias("n"), F.max(F.col("again").cast("int")).alias("a"),
        F.min("content").alias("c1"), F.max("content").alias("c2")).where("n > 1 or a = 1").select(
        "key", "n", F.expr("a = 0 and c1 = c2").alias("equal"))
    found = _stored(keyed.drop("content").join(shared, "key"), "shared-segments")
    spans = _in_equal_places(found.where("equal"), "key", kind, "lo").select(
        "id", "h", F.col("lo").alias("begin"), (F.col("hi") + kind.length - 1).alias("end"))

    differ = found.where("not equal")
    listed = differ.groupBy("id", "h").agg(F.collect_list(F.struct("key", "n", "lo", "hi", "again")).alias("segments"))
    cut = docs.join(listed, ["id", "h"]).select("id", "h", "text", "segments").mapInArrow(
        _cut(kind), "key long, n long, id long, h int, lo int, windows int, again boolean, body binary")
    if not differ.where(F.col("n") > full_key).isEmpty():
        cut = _stored(cut, "cut-segments")
        windows = _stored(cut.where(F.col("n") > full_key).mapInArrow(
            _digests(kind), "digest binary, id long, h int, place int"), "windows")
        spans = spans.unionAll(_in_equal_places(windows, "digest", kind, "place").select(
            "id", "h", F.col("place").alias("begin"), (F.col("place") + kind.length).alias("end")))
    return spans.unionAll(cut.where(F.col("n") <= full_key).repartition("key").sortWithinPartitions("key")
                          .mapInArrow(_compared(kind, load, fresh_folder(docs.sparkSession, "suffixes")), _SPAN))


def _remove(kind: Windows) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, removed, runs, kept = [], [], [], []
            spans = batch.column("spans")
            for i, text in enumerate(utf8(batch)):
                found = spans[i].values
                units = text.split() if kind.words else text
                n.append(len(units))
                if found is None or not len(found):
                    removed.append(0), runs.append(0), kept.append(b" ".join(units) if kind.words else text)
                    continue
                edges = np.zeros(len(units) + 1, np.int32)
                np.add.at(edges, found.field("begin").to_numpy(), 1)
                np.add.at(edges, found.field("end").to_numpy(), -1)
                stays = np.cumsum(edges[:-1]) == 0
                removed.append(int((~stays).sum()))
                runs.append(int((~stays & np.r_[True, stays[:-1]]).sum()))
                kept.append(b" ".join([units[k] for k in np.flatnonzero(stays)]) if kind.words
                            else np.frombuffer(text, np.uint8)[stays].tobytes())
            yield pa.record_batch([batch.column(0), *(pa.array(x, pa.int64()) for x in (n, removed, runs)), pa.array(kept, pa.binary())],
                                  ["id", "n_units", "n_removed", "n_spans", "kept"])
    return run


def drop_repeats(docs: DataFrame, kind: Windows, full_key: int = FULL_KEY, load: int = LOAD) -> DataFrame:
    """doc_id, n_units, n_removed, n_spans and kept (bytes) of each row of ``docs``.

    Windows are judged on the input, not on what is left.  Null text is empty and
    keeps nothing; texts shorter than a window keep all.  Rows with the same id and
    the same text are one document and do not make each other repeated.  Null ids
    come before all others.
    """
    spans = repeated_spans(docs, kind, full_key, load).groupBy("id", "h").agg(F.collect_list(F.struct("begin", "end")).alias("spans"))
    # The same shuffle of the texts serves this join and the one that cuts segments out.
    left = _identified(docs).join(spans, ["id", "h"], "left").select("id", "text", "spans").mapInArrow(
        _remove(kind), "id long, n_units long, n_removed long, n_spans long, kept binary")
    return left.select(F.when(F.col("id") != _NO_ID, F.col("id")).alias("doc_id"), "n_units", "n_removed", "n_spans", "kept")


def without_repeats(docs: DataFrame, kind: Windows) -> DataFrame:
    """``docs`` with repeated windows cut from ``text``, all rows and columns kept.

    A text that loses nothing stays as it is; of others the words that stay are joined
    by single blanks.  ``n_chars``, where there is such a column, follows the text.
    """
    own_id, own_hash, own_spans = free_names(docs, "id", "h", "spans")
    spans = (repeated_spans(docs, kind).groupBy("id", "h").agg(F.collect_list(F.struct("begin", "end")).alias("spans"))
             .toDF(own_id, own_hash, own_spans))
    text = F.coalesce("text", F.lit(""))
    names = docs.columns
    marked = docs.withColumns({own_id: F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)), own_hash: F.hash(text)})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        remove = _remove(kind)
        for batch in batches:
            numbered = pa.record_batch([pa.array(np.arange(len(batch))), batch.column("text"), batch.column(own_spans)],
                                       ["doc_id", "text", "spans"])
            left = next(remove(iter([numbered])))
            cut = [k.decode("utf-8", "ignore") if n else t for k, n, t in
                   zip(left.column("kept").to_pylist(), left.column("n_removed").to_pylist(), batch.column("text").to_pylist())]
            columns = {c: batch.column(c) for c in names} | {"text": pa.array(cut, pa.string())}
            yield pa.record_batch(list(columns.values()), list(columns))
    schema = ", ".join(f"`{c}` {t}" for c, t in docs.dtypes)
    out = marked.join(spans, [own_id, own_hash], "left").mapInArrow(run, schema)
    return out.withColumn("n_chars", F.char_length("text").cast(dict(docs.dtypes)["n_chars"])) if "n_chars" in docs.columns else out


#: Of a passage of 20 words, everything but its first occurrence.
REPEATED_WORDS = Windows(length=20, words=True, run=4, keep_first=True, step=4)
#: Every occurrence of 200 bytes that occur more than once.
REPEATED_BYTES = Windows(length=200, words=False, run=32, keep_first=False)
