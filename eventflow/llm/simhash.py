"""Near-duplicates by SimHash fingerprints, searched through anchor points.

A 64-bit fingerprint has one bit per majority vote of its shingles' hashes.  Two
fingerprints within ``t`` = 3 bits differ by at most one bit in one of their two
32-bit halves.  In each half, the anchors are the codewords of a covering code:
the perfect Hamming code of length 31 with one free bit beside it, whose covering
radius is 1.  A fingerprint has its home at the one anchor within radius 1 and is
replicated to every anchor within 1 + 1 = 2, at most 17 of them, so every linked
pair meets at the home of either one.  Only there are fingerprints compared, over
all 64 bits.

Equal fingerprints are merged before the search.  Each anchor passes on a
spanning forest of its links, never all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.llm.components import components
from eventflow.llm.text import free_names, id_and_text, utf8
from eventflow.session import materialize

LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
MAX_DISTANCE = 3
#: Homes compared at one anchor by one task; a fuller anchor is cut into a grid of cells.
CELL = 4096

_BIT_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_BYTE_SLOT = np.arange(8, dtype=np.int64) * 256


def simhash(text: bytes, shingle_words: int = 3) -> int:
    """The fingerprint of one text; 0 without words, one shingle with fewer words than that."""
    words = text.translate(LOWER).split()  # splits on 0x20 and 0x09-0x0D, as wanted
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    width = min(shingle_words, len(words))
    starts = np.concatenate([[0], ends[:-1] + 1])[: len(words) - width + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in zip(starts, ends[width - 1:].tolist())),
                         np.uint64, len(starts))
    seen = np.bincount((hashes.view(np.uint8).reshape(-1, 8) + _BYTE_SLOT).ravel(), minlength=2048).reshape(8, 256)
    ones = (seen @ _BIT_OF_BYTE).ravel()
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, fp) for each row; ``fp`` holds the 64 bits as a signed long."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = np.array([simhash(t, shingle_words) for t in utf8(batch)], np.uint64)
            yield pa.record_batch([batch.column(0), pa.array(fps.view(np.int64))], ["doc_id", "fp"])
    return id_and_text(docs).mapInArrow(run, "doc_id long, fp long")


# Pairs of positions 1-31 by the XOR of their numbers: what turns a word with
# that syndrome into a codeword two bits away.
_PAIRS = np.zeros((32, 15), np.int64)
for _s in range(1, 32):
    _PAIRS[_s] = [(1 << (i - 1)) | (1 << ((i ^ _s) - 1)) for i in range(1, 32) if i < i ^ _s]
_POSITION_BITS = [sum(1 << (p - 1) for p in range(1, 32) if p >> b & 1) for b in range(5)]


def _parity(x: np.ndarray) -> np.ndarray:
    return np.bitwise_count(x) & 1


def anchors(half: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(home anchor of each 32-bit value; index and anchor of every further replica)."""
    free, word = half & (1 << 31), half & ((1 << 31) - 1)
    syndrome = sum(_parity(word & m).astype(np.int64) << b for b, m in enumerate(_POSITION_BITS))
    nearest = word ^ np.where(syndrome > 0, np.left_shift(1, np.maximum(syndrome, 1) - 1), 0)
    off = np.flatnonzero(syndrome)
    two_away = (word[off, None] ^ _PAIRS[syndrome[off]]) | free[off, None]
    index = np.concatenate([np.arange(len(half)), np.repeat(off, 15)])
    return nearest | free, index, np.concatenate([nearest | (free ^ (1 << 31)), two_away.ravel()])


def _replicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(anchor, fp, home) of each distinct fingerprint, for both halves."""
    for batch in batches:
        fps = batch.column(0).to_numpy(zero_copy_only=False)
        for side in (0, 1):
            half = (fps.view(np.uint64) >> np.uint64(32 * side) & np.uint64(0xFFFFFFFF)).astype(np.int64)
            home, index, other = anchors(half)
            anchor = np.concatenate([home, other]) | (side << 32)
            yield pa.record_batch([pa.array(anchor), pa.array(np.concatenate([fps, fps[index]])),
                                   pa.array(np.arange(len(anchor)) < len(home))], ["anchor", "fp", "home"])


def _forest(homes: np.ndarray, others: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that span the same components as all links between ``homes`` and ``others``."""
    nodes = np.unique(np.concatenate([homes, others]))
    root = np.arange(len(nodes))
    at = np.searchsorted(nodes, others)

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    links = []
    for h in homes:
        near = at[np.bitwise_count(others ^ h) <= distance]
        mine = find(int(np.searchsorted(nodes, h)))
        for i in near[root[near] != mine].tolist():
            theirs = find(i)
            if theirs != mine:
                links.append((int(h), int(nodes[i])))
                root[theirs] = mine
    return links


def _compare(distance: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Input sorted by (anchor, cell); the last, unfinished anchor is carried over."""
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([rest, table]) if rest is not None else table
            key = np.stack([table.column(c).to_numpy() for c in ("anchor", "cell")])
            starts = np.flatnonzero(np.r_[True, (key[:, 1:] != key[:, :-1]).any(0)]) if len(table) else np.array([0])
            yield _links_of(table.slice(0, starts[-1]), starts, distance)
            rest = table.slice(starts[-1])
        if rest is not None and len(rest):
            yield _links_of(rest, np.array([0, len(rest)]), distance)
    return run


def _links_of(table: pa.Table, starts: np.ndarray, distance: int) -> pa.RecordBatch:
    fps = table.column("fp").to_numpy().view(np.uint64) if len(table) else np.empty(0, np.uint64)
    home = table.column("home").to_numpy() if len(table) else np.empty(0, bool)
    found: list[tuple[int, int]] = []
    sizes = np.diff(starts)
    # Anchors with one home and one other fingerprint are most of them: compare them all at once.
    two = starts[:-1][sizes == 2]
    if len(two):
        a, b = fps[two], fps[two + 1]
        close = (np.bitwise_count(a ^ b) <= distance) & (home[two] | home[two + 1]) & (a != b)
        found += zip(a[close].tolist(), b[close].tolist())
    for i in np.flatnonzero(sizes > 2):
        part, own = fps[starts[i]:starts[i + 1]], home[starts[i]:starts[i + 1]]
        if own.any():
            found += _forest(part[own], part, distance)
    links = np.array(found, np.uint64).reshape(-1, 2).view(np.int64)
    return pa.record_batch([pa.array(links[:, 0]), pa.array(links[:, 1])], ["a", "b"])


def near_links(distinct: DataFrame, cell: int = CELL, distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (a, b) that join all fingerprints within ``distance`` (at most 3) bits into their components.

    ``distinct`` has one column ``fp`` without repeats.
    """
    if not 0 <= distance <= MAX_DISTANCE:
        raise ValueError("the anchors cover distances up to 3 bits")
    placed = distinct.mapInArrow(_replicate, "anchor long, fp long, home boolean")
    full = materialize(placed.where("home").groupBy("anchor").count().where(F.col("count") > cell)
                       .select("anchor", F.ceil(F.col("count") / cell).cast("int").alias("k")))
    if full.isEmpty():
        cells = placed.withColumn("cell", F.lit(0))
    else:
        # A full anchor becomes a k x k grid: homes fill one row of cells, replicas one column.
        own = F.pmod(F.xxhash64("fp"), F.col("k")).cast("int")
        k = F.coalesce("k", F.lit(1))
        placed = placed.join(full, "anchor", "left").withColumn("k", k).withColumn("own", own)
        steps = F.sequence(F.lit(0), F.col("k") - 1)
        row = F.explode(F.transform(steps, lambda i: F.col("own") * F.col("k") + i)).alias("cell")
        column = F.explode(F.transform(steps, lambda i: i * F.col("k") + F.col("own"))).alias("cell")
        as_home = placed.where("home").select("anchor", "fp", "home", row)
        as_other = placed.select("anchor", "fp", F.lit(False).alias("home"), column)
        cells = as_home.unionAll(as_other)
    return (cells.repartition("anchor", "cell").sortWithinPartitions("anchor", "cell")
            .mapInArrow(_compare(distance), "a long, b long"))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, distance: int = MAX_DISTANCE) -> DataFrame:
    """(doc_id, fp, component_id) for each row of ``docs``.

    ``component_id`` is the smallest doc_id that links of at most ``distance``
    differing bits reach, the row's own included.  Null and empty texts and texts
    without words have fingerprint 0 and link like any other.  A row without
    doc_id takes part and can have a null component only if no linked row has an id.
    """
    fps = materialize(fingerprints(docs, shingle_words))
    distinct = materialize(fps.groupBy("fp").agg(F.min("doc_id").alias("first_id")))
    member = components(near_links(distinct.select("fp"), distance=distance))
    grouped = distinct.join(member, F.col("fp") == F.col("node"), "left").select(
        "fp", "first_id", F.coalesce("root", "fp").alias("root"))
    grouped = materialize(grouped)
    named = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = materialize(grouped.join(named, "root").select("fp", "component_id"))
    return fps.join(named, "fp").select("doc_id", "fp", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, distance: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` with one row of each component, the one with the smallest doc_id; all columns kept.

    Rows that share that doc_id leave one row.  Rows without doc_id stay only
    where their component has no other, one of them.
    """
    name, = free_names(docs, "first")
    first = near_duplicates(docs, shingle_words, distance).select(F.col("component_id").alias(name)).distinct()
    return (docs.join(first, F.col("doc_id").eqNullSafe(F.col(name))).dropDuplicates([name]).select(*docs.columns))
