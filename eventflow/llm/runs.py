"""Periodic runs: stretches of a text in which the same words come around again and again.

A run is a stretch of consecutive words with smallest period q (words q apart are equal)
that no neighbouring word extends.  Runs of at least four periods are found from squares:

* the suffix automaton of the words has one state for each set of substrings that end in
  the same places, and its suffix links form a tree;
* words are appended one by one.  Each gives the path from its state to the root the new
  last end.  As in a link-cut tree's access, the path falls into segments of equal previous
  end, and each is recoloured whole.  The tree is known in advance, so that segments are
  kept in a stack for each heavy path instead of in splay trees;
* where a segment's longest substring is longer than the distance between its previous
  and its new end, both occurrences overlap in a square.  The longest of them begins where
  the run begins, and the last word that finds it is where the run ends.

Few texts repeat themselves, so automata are built only for stretches that can hold a run:
in a run of period q, every pair of neighbouring words past the first q has come before,
at most q words earlier.  That test is made for all texts of a batch at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.llm.text import id_and_text, portions, utf8
from eventflow.llm.words import hash_words, mix, split_words

PERIODS, LEAST_WORDS = 4, 6


def _automaton(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Length and suffix link of each state, and the state of each prefix."""
    length, link, after = [0], [-1], [{}]
    ends, last = [], 0
    for word in words:
        state = len(length)
        length.append(length[last] + 1)
        link.append(0)
        after.append({})
        at = last
        while at >= 0 and word not in after[at]:
            after[at][word] = state
            at = link[at]
        if at >= 0:
            found = after[at][word]
            if length[found] != length[at] + 1:
                clone = len(length)
                length.append(length[at] + 1)
                link.append(link[found])
                after.append(after[found].copy())
                while at >= 0 and after[at].get(word) == found:
                    after[at][word] = clone
                    at = link[at]
                link[found] = clone
                found = clone
            link[state] = found
        ends.append(state)
        last = state
    return length, link, ends


def _heavy_paths(length: list[int], link: list[int]) -> list[int]:
    """The top state of the heavy path of each state."""
    order = np.argsort(length, kind="stable").tolist()
    size = [1] * len(length)
    for state in reversed(order[1:]):
        size[link[state]] += size[state]
    heavy = [0] * len(length)
    for state in order[1:]:
        parent = link[state]
        if not heavy[parent] or size[state] > size[heavy[parent]]:
            heavy[parent] = state
    top = list(range(len(length)))
    for state in order[1:]:
        if heavy[link[state]] == state:
            top[state] = top[link[state]]
    return top


def runs_of(words: list[int], periods: int = PERIODS, least: int = LEAST_WORDS) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of ``words`` with ``periods`` or more periods, sorted."""
    length, link, ends = _automaton(words)
    top = _heavy_paths(length, link)
    # Of each heavy path: (longest substring of a segment, its last end), the shortest on top.
    segments: dict[int, list[tuple[int, int]]] = {}
    found: dict[tuple[int, int], int] = {}
    for now, state in enumerate(ends):
        below = -1
        while state > 0:
            path, reach, highest = segments.setdefault(top[state], []), length[state], -1
            while path:
                longest, end = path[-1]
                shared, distance = min(longest, reach), now - end
                # A segment that began on the path below was met there, with its longest substring.
                if end != below and shared >= (periods - 1) * distance and shared + distance >= least:
                    found[now - distance - shared + 1, distance] = now
                highest = max(highest, end)
                if longest <= reach:
                    path.pop()
                if longest >= reach:
                    break
            path.append((reach, now))
            below = highest
            state = link[top[state]]
    return sorted((start, end - start + 1, period) for (start, period), end in found.items())


def _stretches(words: np.ndarray, first: np.ndarray, periods: int, least: int) -> list[tuple[int, int]]:
    """Parts (from, to) of ``words`` that hold all runs; each lies in one text.  ``first`` has each text's first word."""
    if len(words) < least:
        return []
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    pair = mix(mix(words[:-1]) + words[1:] + mix(text[:-1].astype(np.uint64)))
    order = np.argsort(pair, kind="stable")
    since = np.full(len(pair), len(words))
    again = pair[order[1:]] == pair[order[:-1]]
    since[order[1:][again]] = (order[1:] - order[:-1])[again]
    since[text[1:] != text[:-1]] = len(words)
    parts = []
    period = 1
    while periods * period <= np.diff(first).max():
        # Periods from this one to its double.
        need = min(max(least, periods * q) - 1 - q for q in range(period, min(2 * period, period + least)))
        edges = np.flatnonzero(np.diff(since < 2 * period, prepend=False, append=False))
        begin, end = edges[0::2], edges[1::2]
        long = end - begin >= need
        begin, end = begin[long], end[long]
        parts.append(np.stack([np.maximum(begin - 2 * period + 1, first[text[begin]]), end + 1]))
        period *= 2
    merged: list[tuple[int, int]] = []
    for begin, end in sorted(zip(*np.concatenate(parts, axis=1).tolist())) if parts else []:
        if merged and begin < merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((begin, end))
    return merged


def runs_of_texts(texts: list[bytes], periods: int = PERIODS, least: int = LEAST_WORDS) -> list[list[tuple[int, int, int]]]:
    """The runs of each text, as in :func:`runs_of`."""
    data, starts, ends, first = split_words(texts)
    words = hash_words(data, starts, ends)
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for begin, end in _stretches(words, first, periods, least):
        text = int(np.searchsorted(first, begin, side="right")) - 1
        shift = begin - int(first[text])
        found[text] += [(start + shift, size, period) for start, size, period in runs_of(words[begin:end].tolist(), periods, least)]
    return found


def collapse(text: bytes, runs: list[tuple[int, int, int]]) -> bytes:
    """The words of ``text``, joined by one space, without what repeats the first period of a run."""
    words = text.split()
    if runs:
        kept = np.ones(len(words), bool)
        for start, size, period in runs:
            kept[start + period:start + size] = False
        words = [words[i] for i in np.flatnonzero(kept).tolist()]
    return b" ".join(words)


RUNS = "array<struct<start: long, length: long, period: long>>"


def periodic_runs(docs: DataFrame, periods: int = PERIODS, least: int = LEAST_WORDS) -> DataFrame:
    """(doc_id, runs, collapsed) for each row of ``docs``.

    ``runs`` lists start (in words from 0), length and period of every run of at least
    ``periods`` (2 or more) periods and ``least`` (more than that) words, in order of start, then period.
    ``collapsed`` is the text with one period left of each.  Null texts count as empty and
    have no runs; rows may repeat and need no doc_id.
    """
    if periods < 2 or least <= periods:
        raise ValueError("a run has at least two periods, and more words than periods")
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            texts = list(utf8(batch))
            found = runs_of_texts(texts, periods, least)
            listed = [[{"start": s, "length": n, "period": p} for s, n, p in sorted(runs, key=lambda r: (r[0], r[2]))] for runs in found]
            yield pa.record_batch([batch.column(0), pa.array(listed, kind),
                                   pa.array([collapse(t, r).decode() for t, r in zip(texts, found)], pa.string())],
                                  ["doc_id", "runs", "collapsed"])
    return id_and_text(docs).mapInArrow(run, f"doc_id long, runs {RUNS}, collapsed string")


def run_report(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: the number of its runs, the longest one and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, then the one with the smaller period.  ``start``,
    ``length``, ``period`` and ``exponent_milli`` (1000 times the number of periods) are null without runs.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    line = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return periodic_runs(docs).withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), "longest.length",
        (-F.col("longest.period")).alias("period"),
        F.floor(F.col("longest.length") * 1000 / -F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(line, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
