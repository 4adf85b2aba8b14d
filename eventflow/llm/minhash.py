"""Near-duplicates by bottom-k sketches of one hash function.

A document is the set of its distinct shingles of ``width`` words, as 64-bit hashes.
Its sketch keeps the ``SKETCH`` smallest.  Sets of equal content are merged; then

1. inverted lists, one for each run of three neighbours in a sketch, bring together
   documents that may be alike.  Of two documents with a likeness of 0.8, each value of
   the union's sketch is shared with probability 0.8, so that no run of three is shared
   in less than one case in 10^9;
2. the sketch of the union estimates the likeness of every two documents of a list and
   drops pairs that are seven standard deviations below the limit.  A list with more than
   ``CROWD`` documents is not paired up.  Those of its documents that have more than one
   in ``SPARE`` of their lists so crowded go on as one group; others meet all that they can
   be like in smaller lists as well;
3. groups of documents that pairs connect are compared by their full sets.

In a group, an inverted list of all its shingles gives the exact overlap of one document
with all others at once.  Documents of the largest component found so far need no
comparison with each other, so a large group of copies takes few steps.  A group that
exceeds ``CELL`` shingles is cut: every part meets a sample of the whole group first, then
only what is still outside the largest component meets all parts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventflow.llm.components import components
from eventflow.llm.text import id_and_text, portions, utf8
from eventflow.llm.words import hash_words, mix, split_words
from eventflow.session import materialize

LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
#: Hashes kept of each document, and how many neighbours key an inverted list.
SKETCH, RUN = 64, 3
#: Documents of one inverted list that are paired up, and the load of one task: shingles, and 200 for each document.
CROWD, CELL = 50, 4_000_000
#: A document with at most one in so many of its lists crowded needs only the others.
SPARE = 16
#: Up to so many documents to compare, the others' texts are left out before texts are shuffled.
FEW_IDS = 4_000_000


def shingle_sets(texts: list[bytes], width: int = 2) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a text of fewer words is one shingle."""
    data, starts, ends, first = split_words([t.translate(LOWER) for t in texts])
    words = hash_words(data, starts, ends)
    found = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        size = min(width, b - a)
        if not size:
            found.append(np.empty(0, np.uint64))
            continue
        shingles = mix(words[a:b - size + 1] + np.uint64(size))
        for i in range(1, size):
            shingles = mix(shingles * np.uint64(3) + words[a + i:b - size + 1 + i])
        found.append(np.unique(shingles))
    return found


def _digest(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def _sketches(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            sets = shingle_sets(list(utf8(batch)), width)
            yield pa.record_batch(
                [batch.column(0), batch.column(1), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([_digest(s) for s in sets], pa.binary()),
                 pa.array([(s[:SKETCH] >> np.uint64(32)).astype("<u4").tobytes() for s in sets], pa.binary())],
                ["row", "doc_id", "n", "digest", "sketch"])
    return run


def _list_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, node, n) for each run of neighbours in a sketch; a sketch that holds the whole set is a ring."""
    for batch in batches:
        keys, owner = [], []
        for i, (n, sketch) in enumerate(zip(batch.column(1).to_pylist(), batch.column(2))):
            kept = np.frombuffer(sketch.as_py(), "<u4").astype(np.uint64)
            if n <= SKETCH:
                kept = np.concatenate([kept, kept[:RUN - 1]])
            key = kept[:max(len(kept) - RUN + 1, 0)]
            for j in range(1, RUN):
                key = mix(key) + kept[j:j + len(key)]
            keys.append(np.unique(key))
            owner.append(np.full(len(keys[-1]), i))
        at = pa.array(np.concatenate([*owner, np.empty(0, np.int64)]).astype(np.int64))
        yield pa.record_batch([pa.array(np.concatenate([*keys, np.empty(0, np.uint64)]).view(np.int64)),
                               batch.column(0).take(at), batch.column(1).take(at)], ["key", "node", "n"])


def _likely(percent: int):
    """Keeps pairs (a, b) whose union's sketch does not rule out a likeness of ``percent``."""
    def padded(column: pa.Array) -> np.ndarray:
        out = np.full((len(column), SKETCH), np.uint64(1) << np.uint64(40))
        for i, value in enumerate(column):
            kept = np.frombuffer(value.as_py(), "<u4")
            out[i, :len(kept)] = kept
        return out

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        p = percent / 100
        for batch in batches:
            both = np.sort(np.concatenate([padded(batch.column(2)), padded(batch.column(3))], axis=1), axis=1)
            real = both < np.uint64(1) << np.uint64(40)
            again = np.zeros_like(real)
            again[:, 1:] = (both[:, 1:] == both[:, :-1]) & real[:, 1:]
            rank = np.cumsum(real & ~again, axis=1)
            shared = (again & (rank <= SKETCH)).sum(1)
            size = np.minimum(rank[:, -1], SKETCH)
            near = pa.array(shared >= p * size - 7 * np.sqrt(p * (1 - p) * size))
            yield pa.record_batch([batch.column(0).filter(near), batch.column(1).filter(near)], ["a", "b"])
    return run


def _candidates(nodes: DataFrame, percent: int, crowd: int) -> DataFrame:
    """Links (a, b) that connect all documents of ``nodes`` that can be alike."""
    keys = nodes.select("node", "n", "sketch").mapInArrow(_list_keys, "key long, node long, n long")
    listed = materialize(keys.withColumn("size", F.count("*").over(Window.partitionBy("key"))).where("size > 1"))
    crowded = (listed.where(F.col("size") > crowd).withColumn("lists", F.count("*").over(Window.partitionBy("node")))
               .where(F.col("lists") * SPARE > F.least("n", F.lit(SKETCH))))
    whole = crowded.select(F.col("node").alias("a"), F.min("node").over(Window.partitionBy("key")).alias("b")).where(
        "a <> b").distinct()
    small = (listed.where(F.col("size") <= crowd).groupBy("key")
             .agg(F.collect_list(F.struct("node", "n")).alias("members"))
             .select("members", F.explode("members").alias("one"))
             .select("one", F.explode("members").alias("other")))
    pairs = small.where(
        (F.col("one.node") < F.col("other.node")) & (F.least("one.n", "other.n") * 100 >= F.greatest("one.n", "other.n") * percent)
    ).select(F.col("one.node").alias("a"), F.col("other.node").alias("b")).distinct()
    sketch = nodes.select("node", "sketch")
    pairs = (pairs.join(sketch.toDF("a", "sketch_a"), "a").join(sketch.toDF("b", "sketch_b"), "b")
             .select("a", "b", "sketch_a", "sketch_b"))
    return pairs.mapInArrow(_likely(percent), "a long, b long").unionAll(whole)


def group_links(sets: list[np.ndarray], own: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links between ``sets`` (by index) that join all that are alike and of which one has ``own``.

    One step finds all partners of one set, those of small components first.  Sets of one
    component need no comparison with each other, so the search ends when all that were not
    searched for are in the same.
    """
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    values, token = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)[np.argsort(token, kind="stable")]
    begin = np.concatenate([[0], np.cumsum(np.bincount(token, minlength=len(values)))])
    first = np.concatenate([[0], np.cumsum(sizes)])
    label = np.arange(len(sets))
    members = np.ones(len(sets), np.int64)
    waiting, unsearched = own.copy(), np.ones(len(sets), bool)
    links = []
    while waiting.any():
        rest = label[unsearched]
        if (rest == rest[0]).all():
            break
        left = np.flatnonzero(waiting)
        i = int(left[np.argmin(members[label[left]])])
        unsearched[i] = False
        waiting[i] = False
        mine = token[first[i]:first[i + 1]]
        counts = begin[mine + 1] - begin[mine]
        at = np.arange(int(counts.sum())) + np.repeat(begin[mine] - (np.cumsum(counts) - counts), counts)
        shared = np.bincount(owner[at], minlength=len(sets))
        near = (100 * shared >= percent * (sizes[i] + sizes - shared)) & (label != label[i])
        for other in np.flatnonzero(near).tolist():
            if label[other] != label[i]:
                links.append((i, other))
                old, new = sorted((int(label[other]), int(label[i])), key=lambda x: members[x])
                label[label == old] = new
                members[new] += members[old]
                members[old] = 0
    return links


def _compare(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Input sorted by (root, cell, node), the row of a node to search for first."""
        key, group, links = None, [], []

        def finish() -> None:
            if len(group) > 1:
                found = group_links([np.frombuffer(s, np.uint64) for _, _, s in group],
                                    np.array([own for _, own, _ in group]), percent)
                links.extend((group[i][0], group[j][0]) for i, j in found)
            group.clear()

        def flush() -> pa.RecordBatch:
            out = np.array(links, np.int64).reshape(-1, 2)
            links.clear()
            return pa.record_batch([pa.array(out[:, 0]), pa.array(out[:, 1])], ["a", "b"])

        for batch in batches:
            for root, cell, node, own, shingles in zip(*[c.to_pylist() for c in batch.columns]):
                if (root, cell) != key:
                    finish()
                    key = (root, cell)
                if not group or group[-1][0] != node:
                    group.append((node, own, shingles))
            yield flush()
        finish()
        yield flush()
    return run


def _full_sets(docs: DataFrame, grouped: DataFrame, width: int) -> DataFrame:
    """``grouped`` (node, first_id, digest, root, cells) with the full ``shingles`` of each node; nodes can repeat."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            sets = shingle_sets(list(utf8(batch)), width)
            # Rows that share an id with the wanted document can have another text.
            same = pa.array([_digest(s) == d.as_py() for s, d in zip(sets, batch.column("digest"))], pa.bool_())
            out = pa.record_batch([*[batch.column(c) for c in ("node", "root", "cells")],
                                   pa.array([s.tobytes() for s in sets], pa.binary())], ["node", "root", "cells", "shingles"])
            yield out.filter(same)
    texts = id_and_text(docs)
    if grouped.count() <= FEW_IDS:
        ids = grouped.select(F.coalesce("first_id", F.lit(-1)).alias("wanted")).distinct()
        texts = texts.join(F.broadcast(ids), F.coalesce("doc_id", F.lit(-1)) == F.col("wanted"), "left_semi")
    wanted = grouped.join(texts, F.col("first_id").eqNullSafe(F.col("doc_id")))
    return (wanted.select("text", "digest", "node", "root", "cells")
            .mapInArrow(run, "node long, root long, cells array<struct<cell:int,own:boolean>>, shingles binary"))


def _links(docs: DataFrame, grouped: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (a, b) found in the ``cells`` of each group, by full sets, which are only passed on and never stored."""
    sets = _full_sets(docs, grouped, width).select("root", "node", "shingles", F.explode("cells").alias("at"))
    return materialize(sets.select("root", "at.cell", "node", "at.own", "shingles").repartition("root", "cell")
                       .sortWithinPartitions("root", "cell", "node", F.desc("own")).mapInArrow(_compare(percent), "a long, b long"))


def _cells(numbers, own: bool):
    return F.transform(numbers, lambda c: F.struct(c.cast("int").alias("cell"), F.lit(own).alias("own")))


def _verified(docs: DataFrame, nodes: DataFrame, candidates: DataFrame, width: int, percent: int, cell: int) -> DataFrame:
    """Links (a, b) between documents that are alike, enough to join every component."""
    member = materialize(nodes.join(components(candidates), "node").select("node", "first_id", "digest", "n", "root"))
    parts = member.groupBy("root").agg(F.ceil(F.sum(F.col("n") + 200) / cell).cast("int").alias("parts"))
    member = materialize(member.join(parts, "root"))
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    # One in eight parts' worth of a cut group meets every part.
    sampled = (F.col("parts") > 1) & (F.pmod(F.xxhash64("node", F.lit(1)), F.col("parts") * 8) == 0)
    everywhere = F.sequence(F.lit(0), F.col("parts") - 1)
    links = _links(docs, member.withColumn("cells", _cells(F.when(sampled, everywhere).otherwise(F.array(part)), True)),
                   width, percent)
    cut = member.where("parts > 1")
    if cut.isEmpty():
        return links
    label = cut.join(components(links).toDF("node", "label"), "node", "left").withColumn("label", F.coalesce("label", "node"))
    largest = label.groupBy("root", "label").count().groupBy("root").agg(F.max_by("label", "count").alias("main"))
    label = materialize(label.join(largest, "root").withColumn("outside", F.col("label") != F.col("main")))
    # Batches of documents outside the largest component, each against every part.
    batches = label.where("outside").groupBy("root").agg(F.ceil(F.sum(F.col("n") + 200) / cell).cast("int").alias("rows"))
    row = F.pmod(F.xxhash64("node", F.lit(2)), F.col("rows")).cast("int")
    as_own = _cells(F.transform(everywhere, lambda p: row * F.col("parts") + p), True)
    as_other = _cells(F.transform(F.sequence(F.lit(0), F.col("rows") - 1), lambda r: r * F.col("parts") + part), False)
    spread = label.join(batches, "root").withColumn("cells", F.when(F.col("outside"), F.concat(as_own, as_other)).otherwise(as_other))
    return links.unionAll(_links(docs, spread, width, percent))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, crowd: int = CROWD, cell: int = CELL) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for each row of ``docs``.

    Documents are linked when their sets of distinct ``width``-word shingles, with A-Z
    lower-cased, share ``percent`` (at least 80) or more of their union.  ``component_id`` is
    the smallest doc_id that links reach, the row's own included, and ``kept`` marks the rows
    that have it.  Null texts and texts without words are linked with nothing.  Rows may repeat;
    a row without doc_id has a null component only if no linked row has an id.
    """
    if not 80 <= percent <= 100:
        raise ValueError("the sketches find likenesses of 80 percent and more")
    rows = id_and_text(docs).select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    sketches = materialize(rows.mapInArrow(_sketches(width), "row long, doc_id long, n long, digest binary, sketch binary"))
    nodes = materialize(sketches.where("n > 0").groupBy("digest").agg(
        F.min("row").alias("node"), F.min("doc_id").alias("first_id"), F.first("n").alias("n"), F.first("sketch").alias("sketch")))
    links = _verified(docs, nodes, _candidates(nodes, percent, crowd), width, percent, cell)
    labelled = materialize(nodes.select("digest", "node", "first_id").join(components(links), "node", "left")
                           .select("digest", "first_id", F.coalesce("root", "node").alias("root")))
    least = labelled.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = materialize(labelled.join(least, "root").select("digest", "component_id"))
    found = sketches.select("doc_id", "n", "digest").join(named, "digest", "left")
    component = F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return found.select("doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"),
                        F.col("doc_id").eqNullSafe(component).alias("kept"))
