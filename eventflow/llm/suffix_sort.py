"""External induced sorting of all suffixes of a byte string, with their common prefixes.

Only the suffixes that begin a rise in the text are ranked outright; their ranks
come from a shorter text in which each stretch between two of them is one name.
All others are induced: the suffix one place before a sorted one belongs next in
the bucket of its own first byte.  One pass brings in those that a smaller suffix
follows, from the smallest on, and a second pass the others, from the largest down.

The tuples (place, common prefix) wait in :class:`Queue`, which yields them by first
byte and keeps to a fixed amount of memory; the rest waits on disk.  A tuple's
common prefix with its predecessor is one more than the least value between the
two suffixes that brought them in.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
from pyarrow import fs

#: Common prefixes are counted up to this length.
LONGEST = 255
#: Bytes of tuples that one queue holds before it writes them out.
MEMORY = 64 << 20


class Queue:
    """A priority queue of suffix tuples by first character; equals leave in the order they came."""

    def __init__(self, characters: int, folder: str, memory: int = MEMORY):
        self.held: list[list] = [[] for _ in range(characters)]
        self.written: list[list] = [[] for _ in range(characters)]
        self.folder, self.memory, self.size = folder, memory, 0

    def push(self, character: int, place: np.ndarray, common: np.ndarray) -> None:
        self.held[character].append((place, common))
        self.size += place.nbytes + common.nbytes
        if self.size > self.memory:
            self._write()

    def _write(self) -> None:
        disk, root = fs.FileSystem.from_uri(self.folder)
        disk.create_dir(root)
        for character, tuples in enumerate(self.held):
            if tuples:
                place, common = (np.concatenate(x) for x in zip(*tuples))
                path = f"{root}/{uuid.uuid4().hex}"
                with disk.open_output_stream(path) as out:
                    out.write(place.tobytes() + common.tobytes())
                self.written[character].append(path)
        self.held, self.size = [[] for _ in self.held], 0

    def pop(self, character: int) -> tuple[np.ndarray, np.ndarray]:
        """All tuples of a character; they leave the queue, and the disk."""
        found = []
        for path in self.written[character]:
            disk, _ = fs.FileSystem.from_uri(self.folder)
            with disk.open_input_stream(path) as data:
                raw = data.read()
            n = len(raw) // 5
            found.append((np.frombuffer(raw, np.int32, n), np.frombuffer(raw, np.uint8, n, 4 * n)))
            disk.delete_file(path)
        held = self.held[character]
        self.size -= sum(p.nbytes + c.nbytes for p, c in held)
        self.written[character], self.held[character] = [], []
        found += held
        if not found:
            return np.empty(0, np.int32), np.empty(0, np.uint8)
        place, common = (np.concatenate(x) for x in zip(*found))
        return place, common


def _least(values: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The least of ``values[begin:end]`` for each pair; no range may be empty."""
    level = np.frexp((end - begin).astype(np.float64))[1] - 1
    out = np.empty(len(begin), values.dtype)
    table = values
    for k in range(int(level.max(initial=-1)) + 1):
        if k:
            half = 1 << (k - 1)
            table = np.minimum(table[:-half], table[half:])
        of = np.flatnonzero(level == k)
        out[of] = np.minimum(table[begin[of]], table[end[of] - (1 << k)])
    return out


class _Induction:
    """Brings in the suffixes one place before sorted ones, of one kind (rising or not)."""

    def __init__(self, text: np.ndarray, wanted: np.ndarray, queue: Queue):
        self.text, self.wanted, self.queue = text, wanted, queue
        # The least common prefix since a bucket got its last suffix.
        self.since = np.zeros(len(queue.held), np.uint8)

    def scan(self, place: np.ndarray, common: np.ndarray) -> None:
        before = place - 1
        at = np.flatnonzero((place > 0) & self.wanted[before])
        bucket = self.text[before[at]]
        order = np.argsort(bucket, kind="stable")
        at, bucket = at[order], bucket[order]
        first = np.flatnonzero(np.diff(bucket, prepend=-1))
        last = np.append(first[1:], len(at)) - 1 if len(at) else first
        begin = np.append(0, at[:-1] + 1) if len(at) else at
        begin[first] = 0
        low = _least(common, begin, at + 1)
        low[first] = np.minimum(low[first], self.since[bucket[first]])
        self.since = np.minimum(self.since, common.min())
        rest = np.full(len(last), LONGEST, np.uint8)
        more = at[last] + 1 < len(place)
        rest[more] = _least(common, at[last][more] + 1, np.full(int(more.sum()), len(place)))
        self.since[bucket[first]] = rest
        low = np.minimum(low, LONGEST - 1) + np.uint8(1)
        before = before[at]
        for b, i, j in zip(bucket[first].tolist(), first.tolist(), (last + 1).tolist()):
            self.queue.push(b, before[i:j], low[i:j])

    def bucket(self, character: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """All suffixes of a bucket, those included that others of the same bucket bring in."""
        place, common = self.queue.pop(character)
        if len(place):
            common = np.append(np.uint8(0), common[1:])
        while len(place):
            yield place, common
            self.scan(place, common)
            place, common = self.queue.pop(character)


class SuffixSort:
    """The sorted suffixes of ``data``; ``folder`` takes what the queues cannot hold.

    Order and common prefixes are exact up to ``depth`` bytes, at most :data:`LONGEST`;
    suffixes that agree so far come in any order.
    """

    def __init__(self, data: bytes, depth: int, folder: str, memory: int = MEMORY):
        self.depth, self.folder, self.memory = depth, folder, memory
        n = len(data)
        raw = np.frombuffer(data, np.uint8)
        # The end of the text is smaller than any byte.
        self.text = text = np.append(raw.astype(np.int16) + np.int16(1), np.int16(0))
        ends = np.append(np.flatnonzero(text[1:] != text[:-1]), n)
        length = np.diff(ends, prepend=-1)
        self.rises = np.repeat(np.append(text[ends[:-1]] < text[ends[:-1] + 1], True), length)
        self.run = np.minimum(np.repeat(ends, length) - np.arange(n + 1) + 1, LONGEST).astype(np.uint8)
        padded = np.append(raw, np.zeros(LONGEST + 17, np.uint8))
        #: Eight bytes from each place on, the first one lowest.
        self.eight = np.ndarray(len(padded) - 7, "<u8", padded.tobytes(), strides=(1,))
        self.seeds = np.flatnonzero(self.rises[1:] & ~self.rises[:-1]).astype(np.int32) + np.int32(1)

    def _induced(self, seeds: np.ndarray, common: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(places, common prefixes with the one before) of all suffixes but the empty one, the largest first."""
        characters = 257
        falling = Queue(characters, self.folder, self.memory)
        up = _Induction(self.text, ~self.rises, Queue(characters, self.folder, self.memory))
        edge = np.searchsorted(self.text[seeds], np.arange(characters + 1))
        for c in range(characters):
            top = None
            for place, prefix in up.bucket(c):
                falling.push(c, place, prefix)
                top = place[-1]
            if edge[c] < edge[c + 1]:
                place, prefix = seeds[edge[c]:edge[c + 1]], common[edge[c]:edge[c + 1]].copy()
                prefix[0] = 0 if top is None else min(self.run[top], self.run[place[0]])
                up.scan(place, prefix)
        down = _Induction(self.text, self.rises, Queue(characters, self.folder, self.memory))
        for c in reversed(range(1, characters)):
            bottom = None
            for place, prefix in down.bucket(c):
                yield place, prefix
                bottom = place[-1]
            place, prefix = falling.pop(c)
            if len(place):
                place = place[::-1]
                seam = 0 if bottom is None else min(self.run[bottom], self.run[place[0]])
                prefix = np.append(np.uint8(seam), prefix[:0:-1])
                yield place, prefix
                down.scan(place, prefix)

    def _names(self) -> np.ndarray:
        """A rank for the stretch from each seed to the next, both ends included."""
        seeds = self.seeds
        by_first = seeds[np.argsort(self.text[seeds], kind="stable")]
        number = np.full(len(self.text), -1, np.int32)
        number[seeds] = np.arange(len(seeds))
        found = [number[place] for place, _ in self._induced(by_first, np.zeros(len(seeds), np.uint8))]
        order = np.concatenate([*found, [len(seeds) - 1]])[::-1]
        order = order[order >= 0]
        size = np.diff(seeds, append=seeds[-1])[order] + 1
        same = size[1:] == size[:-1]
        # The stretches at the end of the text have no equals.
        same &= (order[1:] < len(seeds) - 2) & (order[:-1] < len(seeds) - 2)
        pair, done = np.flatnonzero(same), 0
        while len(pair):
            left = size[pair] - done
            a, b = seeds[order[pair]] + done, seeds[order[pair + 1]] + done
            unlike = self.eight[a] ^ self.eight[b]
            unlike <<= (8 * np.maximum(8 - left, 0)).astype(np.uint64)
            same[pair[unlike != 0]] = False
            pair, done = pair[(unlike == 0) & (left > 8)], done + 8
        names = np.empty(len(seeds), np.int64)
        names[order] = np.append(0, np.cumsum(~same))
        return names

    def _ranked_seeds(self) -> tuple[np.ndarray, np.ndarray]:
        """Seeds in the order of their suffixes, and common prefixes with the one before."""
        rank, ahead = self._names(), 1
        # Neighbouring seeds are two bytes apart at least.
        while 2 * ahead < self.depth + 2 and rank.max() + 1 < len(rank):
            following = np.append(rank[ahead:] + 1, np.zeros(min(ahead, len(rank)), np.int64))
            rank = np.unique(rank * (len(rank) + 1) + following, return_inverse=True)[1]
            ahead *= 2
        seeds = self.seeds[np.argsort(rank, kind="stable")]
        common = np.zeros(len(seeds), np.int64)
        pair = np.arange(1, len(seeds))
        while len(pair):
            unlike = self.eight[seeds[pair] + common[pair]] ^ self.eight[seeds[pair - 1] + common[pair]]
            lowest = unlike & (~unlike + np.uint64(1))
            common[pair] += np.where(unlike == 0, 8, (np.frexp(lowest.astype(np.float64))[1] - 1) // 8)
            pair = pair[(unlike == 0) & (common[pair] < LONGEST)]
        room = len(self.text) - 1 - np.maximum(seeds, np.append(seeds[:1], seeds[:-1]))
        return seeds, np.minimum(np.minimum(common, room), LONGEST).astype(np.uint8)

    def __iter__(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Runs of (places, common prefixes with the suffix before), from the largest suffix down."""
        if len(self.text) > 1:
            yield from self._induced(*self._ranked_seeds())
