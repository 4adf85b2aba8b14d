"""Packing documents into fixed-length token sequences by bin completion.

Only a histogram of piece lengths, at most ``capacity`` numbers whatever the
corpus size, reaches the search.  It takes the longest remaining length, lists
the undominated fillings of the room beside it, and branches over them, least
waste first.  A branch ends when its waste rules out beating the best solution
so far; the first of those is the best-fit packing.  A filling is repeated as
often as its lengths allow, so the plan stays as small as the histogram.

The plan is then applied to the pieces in parallel: each piece has a rank among
those of its length, and the plan says which sequence that rank goes to.
"""

from __future__ import annotations

import os
import zlib
from array import array
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventflow.llm.text import id_and_text, utf8
from eventflow.session import materialize

CAPACITY = 2048
#: Pieces of one length are ranked in so many parts, in parallel.
RANK_PARTS = 256
#: Parts the search may try after its first solution before it settles for its best one.
SEARCH_STEPS = 30_000
CACHED_WORDS = 600_000

_SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
_VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
#: Byte-level vocabularies write each byte as one visible character.
_BYTE_CHARS = {b: chr(b) for b in _VISIBLE} | {
    b: chr(256 + i) for i, b in enumerate(b for b in range(256) if b not in set(_VISIBLE))}


def default_tokenizer_file() -> str:
    """The lower-case word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordTokenizer:
    """Ids of texts under a tokenizer that drops white space, word by word.

    White space always parts tokens here, so a word has the same ids in every
    text and they are looked up once.  Both tables are emptied when full.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        self.words: dict[bytes, bytes] = {}
        self.runs: dict[str, bytes] = {}

    def ids(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each UTF-8 text, packed as little-endian unsigned 32-bit integers."""
        split = [text.split() for text in texts]
        if len(self.words) > CACHED_WORDS:
            self.words.clear()
        if len(self.runs) > CACHED_WORDS:
            self.runs.clear()
        other = []
        for word in set().union(*split) - self.words.keys():
            text = word.decode()
            if max(text) < "Ā" and text.isprintable():  # one lower-case form, nothing to compose
                self.words[word] = self._plain(text.lower())
            else:
                other.append(text)
        for text, found in zip(other, self.tokenizer.encode_batch_fast(other, add_special_tokens=False)):
            self.words[text.encode()] = array("I", found.ids).tobytes()
        return [b"".join(map(self.words.__getitem__, words)) for words in split]

    def _plain(self, word: str) -> bytes:
        if word.isalpha():
            return self._run(word)
        if word[:-1].isalpha() and word[-1] in ".,":
            return self._run(word[:-1]) + self._run(word[-1])
        return b"".join(map(self._run, _SPLIT.findall(word)))

    def _run(self, run: str) -> bytes:
        """The ids of letters, a digit or signs in a row."""
        ids = self.runs.get(run)
        if ids is None:
            shown = run if run.isascii() else "".join(map(_BYTE_CHARS.__getitem__, run.encode()))
            ids = self.runs[run] = array("I", [t.id for t in self.model.tokenize(shown)]).tobytes()
        return ids


@lru_cache(maxsize=1)
def load_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a file, kept with its tables for the life of the Python process."""
    return WordTokenizer(path)


def token_pieces(docs: DataFrame, tokenizer_file: str | None = None, capacity: int = CAPACITY,
                 end_id: int = 0) -> DataFrame:
    """Each row's token ids with ``end_id`` behind them, cut where longer than ``capacity``.

    Returns doc_id, piece (from 0), start, length and ids_crc32, a checksum of the
    piece's ids as little-endian unsigned 32-bit integers.  Null text is empty:
    one piece that holds the end id alone.
    """
    path = tokenizer_file or default_tokenizer_file()
    end, step = array("I", [end_id]).tobytes(), 4 * capacity

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(path)
        for batch in batches:
            rows = []
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                for doc, ids in zip(part.column(0).to_pylist(), tokenizer.ids(list(utf8(part)))):
                    ids += end
                    rows += [(doc, i // step, i // 4, len(ids[i:i + step]) // 4, zlib.crc32(ids[i:i + step]))
                             for i in range(0, len(ids), step)]
            yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*rows)] if rows else [pa.array([], pa.int64())] * 5,
                                  ["doc_id", "piece", "start", "length", "ids_crc32"])
    return id_and_text(docs).mapInArrow(
        run, "doc_id long, piece long, start long, length long, ids_crc32 long").withColumn("piece", F.col("piece").cast("int"))


def _raised(sums: int, most: int) -> int:
    """``sums`` with 1 to ``most`` added to each; sets of sums are the bits of whole numbers."""
    out, width = sums << 1 if most else 0, 1
    while width < most:
        step = min(width, most - width)
        out |= out << step
        width += step
    return out


def fillings(stock: dict[int, int], room: int, waste: int) -> Iterator[tuple[int, ...] | None]:
    """The undominated fillings of ``room`` that waste at most ``waste``, least waste first.

    ``stock`` holds how many parts there are of each size.  A filling is dominated
    if a part left in stock fits in place of several of its parts that are no
    longer together, in place of one shorter part, or beside them all.  Each
    attempt at another part also yields None, so that a caller can limit the work.
    """
    sizes = sorted(s for s in stock if s <= room)
    sums = [1]  # sums[j]: what the j smallest sizes can add up to
    for size in sizes:
        reached, left, step = sums[-1], min(stock[size], room // size), 1
        while left:
            step = min(step, left)
            reached |= reached << step * size
            left -= step
            step *= 2
        sums.append(reached & (2 << room) - 1)

    def fill(left: int, below: int, unused: int, parts: tuple[int, ...], some: int, several: int,
             free: int) -> Iterator[tuple[int, ...] | None]:
        """``parts`` with more of the ``below`` smallest sizes that add up to ``left``.

        ``some`` and ``several`` are the sums of one or more and of two or more
        parts, ``free`` the sizes still in stock.
        """
        if not left:
            if not free & _raised(1, unused):
                yield parts
            return
        for j in range(min(below, bisect_right(sizes, left)) - 1, -1, -1):
            if not sums[j + 1] >> left & 1:
                return
            size = sizes[j]
            for n in range(min(stock[size], left // size), 0, -1):
                if not sums[j] >> left - n * size & 1:
                    continue
                yield None
                one, more = some, several
                for _ in range(n):
                    more |= one << size
                    one |= one << size | 1 << size
                rest = free & ~(1 << size) if n == stock[size] else free
                # Longer parts are settled, so what is dominated now stays so.
                if not rest & (more | _raised(one, unused)):
                    yield from fill(left - n * size, j, unused, (*parts, *[size] * n), one, more, rest)

    every = sum(1 << s for s in sizes)
    for unused in range(min(waste, room) + 1):
        if sums[-1] >> room - unused & 1:
            yield from fill(room - unused, len(sizes), unused, (), 0, 0, every)


def complete_bins(counts: np.ndarray, capacity: int = CAPACITY, steps: int = SEARCH_STEPS) -> list[tuple[tuple[int, ...], int]]:
    """Sequences as (lengths, how many such) for a histogram ``counts[length]``, as few as the search finds.

    The first descent is the best-fit packing and always ends; after it the search
    goes on for ``steps`` attempts, or until no packing can be better.
    """
    stock = {size: int(n) for size, n in enumerate(counts) if size and n}
    total = sum(size * n for size, n in stock.items())
    fewest = -(-total // capacity)
    best: list[tuple[tuple[int, ...], int]] = []
    used = total + 1
    path: list[tuple[tuple[int, ...], int]] = []
    placed = waste = 0

    def take(bin_: tuple[int, ...], times: int) -> None:
        for size in bin_:
            left = stock.pop(size, 0) - times
            if left:
                stock[size] = left

    def branches() -> Iterator[tuple[tuple[int, ...], int] | None]:
        """Ways to complete the sequence of the longest part: as often as the stock allows, then once."""
        top = max(stock)
        rest = {size: n - (size == top) for size, n in stock.items() if n > (size == top)}
        for found in fillings(rest, capacity - top, (used - 1) * capacity - total - waste):
            if found is None:
                yield None
                continue
            bin_ = (top, *found)
            times = min(stock[size] // n for size, n in Counter(bin_).items())
            yield bin_, times
            if times > 1:
                yield bin_, 1

    stack = [branches()] if stock else []
    while stack and used > fewest and (steps or not best):
        step = next(stack[-1], ())
        if step is None:
            steps -= bool(best)
        elif step == ():
            stack.pop()
            if path:
                bin_, times = path.pop()
                take(bin_, -times)
                placed -= times
                waste -= times * (capacity - sum(bin_))
        elif waste + step[1] * (capacity - sum(step[0])) <= (used - 1) * capacity - total:
            bin_, times = step
            take(bin_, times)
            path.append(step)
            placed += times
            waste += times * (capacity - sum(bin_))
            if stock:
                stack.append(branches())
            else:
                best, used = list(path), placed
                stack.append(iter(()))
    return best


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` (any columns, with ``length`` from 1 to ``capacity``) with sequence_id and offset.

    Every piece has a place, sequences have no gaps, and ``offset`` counts tokens
    from 0.  Which of several pieces of one length goes where is open.
    """
    pieces = materialize(pieces.withColumn(
        "_part", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(RANK_PARTS)).cast("int")))
    # At most capacity x RANK_PARTS numbers, however many pieces there are.
    sizes = pieces.groupBy("length", "_part").count().toPandas()
    count = np.zeros((capacity + 1, RANK_PARTS), np.int64)
    count[sizes["length"], sizes["_part"]] = sizes["count"]
    before = np.cumsum(count, axis=1) - count
    slots, sequence, rank = [], 0, np.zeros(capacity + 1, np.int64)
    for bin_, times in complete_bins(count.sum(axis=1), capacity):
        offset = 0
        for size in bin_:
            slots.append((size, rank[size], sequence - rank[size], offset))
            rank[size] += times
            offset += size
        sequence += times
    plan = np.array(sorted(slots), np.int64).reshape(-1, 4)
    keys = plan[:, 0] << 48 | plan[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, part, within = (batch.column(c).to_numpy() for c in ("length", "_part", "_rank"))
            at = before[length, part] + within - 1
            slot = plan[np.searchsorted(keys, length.astype(np.int64) << 48 | at, side="right") - 1]
            kept = [c for c in batch.schema.names if c not in ("_part", "_rank")]
            yield pa.record_batch([*(batch.column(c) for c in kept), pa.array(slot[:, 2] + at), pa.array(slot[:, 3])],
                                  [*kept, "sequence_id", "offset"])
    ranked = pieces.withColumn("_rank", F.row_number().over(Window.partitionBy("length", "_part").orderBy("length")))
    schema = ", ".join(f"`{n}` {t}" for n, t in pieces.drop("_part").dtypes)
    return ranked.mapInArrow(place, f"{schema}, sequence_id long, offset long")
