"""Byte-level BPE encoding and decoding of whole documents.

A long document is cut into overlapping chunks that are pre-tokenised in
parallel, each from its own start.  The first chunk is right from the beginning.
Where a chunk and its successor, both reading the text they overlap in, put a
pre-token boundary at the same place, they agree from there on, so that is where
they are stitched.  The pieces between two such places are encoded in parallel
and their ids joined in order.  Chunks that find no common boundary (one endless
word) stay together in one piece.  A short document is a single piece and never
leaves its scan.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventflow.llm.text import id_and_text

#: How the vocabularies' makers split text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_CHARS = 1 << 16
OVERLAP_CHARS = 1 << 10
#: Blanks in a row that are encoded apart.
LONG_BLANKS = 100_000


def default_rank_file() -> str:
    """The multi-language rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@lru_cache(maxsize=2)
def load_encoding(rank_file: str) -> tiktoken.Encoding:
    """The encoding of a rank file, read once per Python process; it has no special tokens."""
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(rank_file), pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


@lru_cache(maxsize=2)
def _whole_piece_encoding(rank_file: str) -> tiktoken.Encoding:
    """The same ranks for text that is one pre-token as a whole."""
    return tiktoken.Encoding("whole", pat_str=r"(?s).+", mergeable_ranks=load_encoding(rank_file)._mergeable_ranks, special_tokens={})


_LONG_BLANKS = regex.compile(r"\p{White_Space}{%d,}" % LONG_BLANKS)


def text_ids(text: str, rank_file: str) -> np.ndarray:
    """The ids of one text.

    The split pattern goes back and forth in a run of blanks, which exhausts the stack of the
    library's regex when the run is very long.  Such a run is one pre-token, but for its last
    blank if more text follows, so it is cut out here.
    """
    encoding = load_encoding(rank_file)
    ids, start = [], 0
    if len(text) >= LONG_BLANKS:
        for run in _LONG_BLANKS.finditer(text):
            end = run.end() - (run.end() < len(text))
            ids += [encoding.encode_to_numpy(text[start:run.start()]),
                    _whole_piece_encoding(rank_file).encode_to_numpy(text[run.start():end])]
            start = end
    rest = encoding.encode_to_numpy(text[start:])
    return np.concatenate([*ids, rest]) if ids else rest


def _boundaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds where a chunk's pre-tokens begin in the text it shares with each neighbour.

    Only a blank after a non-blank counts.  No pre-token runs across such a place,
    so a boundary there holds for every reader, whatever it read before.
    """
    pattern = regex.compile(PATTERN)
    for batch in batches:
        heads, tails = [], []
        for text, start, size in zip(*(batch.column(c).to_pylist() for c in ("part", "start", "size"))):
            begins = [b for b in (m.start() for m in pattern.finditer(text))
                      if b and text[b] in " \n" and not text[b - 1].isspace()]
            heads.append([start + b for b in begins if b < OVERLAP_CHARS])
            tails.append([start + b for b in begins if b >= size])
        places = [pa.array(x, pa.list_(pa.int64())) for x in (heads, tails)]
        yield pa.record_batch([*batch.columns, *places], [*batch.schema.names, "head", "tail"])


def _pieces(docs: DataFrame, chunk: int) -> DataFrame:
    """(row, doc_id, piece, text): documents longer than ``chunk`` characters in stitched pieces."""
    starts = F.sequence(F.lit(0).cast("long"), F.char_length("text").cast("long") - 1, F.lit(chunk).cast("long"))
    parts = (docs.withColumn("row", F.monotonically_increasing_id()).withColumn("start", F.explode(starts))
             .select("row", "doc_id", "start", F.lit(chunk).cast("long").alias("size"),
                     F.expr(f"substring(text, int(start) + 1, {chunk + OVERLAP_CHARS})").alias("part"))
             .repartition("row", "start"))
    read = parts.mapInArrow(_boundaries, "row long, doc_id long, start long, size long, part string,"
                                         "head array<long>, tail array<long>")
    order = Window.partitionBy("row").orderBy("start")
    common = F.array_min(F.array_intersect("head", F.lag("tail").over(order)))
    cut = read.withColumn("cut", F.when(F.col("start") == 0, F.lit(0).cast("long")).otherwise(common))
    # A chunk without a cut of its own belongs to the piece before it.
    placed = (cut.withColumn("piece", F.max(F.when(F.col("cut").isNotNull(), F.col("start"))).over(order))
              .withColumn("next_cut", F.lead("cut").over(order)))
    # Each chunk gives its text from its own cut to its successor's.
    begin = F.coalesce(F.col("cut") - F.col("start"), F.lit(0)).cast("int")
    end = F.coalesce(F.col("next_cut") - F.col("start"), F.col("size")).cast("int")
    own = placed.select("row", "doc_id", "piece", "start", F.substring("part", begin + 1, end - begin).alias("own"))
    chunks = F.array_sort(F.collect_list(F.struct("start", "own")))
    return own.groupBy("row", "doc_id", "piece").agg(
        F.array_join(F.transform(chunks, lambda c: c["own"]), "").alias("text"))


def _encoder(rank_file: str, decoded: bool) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(rank_file)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                ids = [text_ids(text, rank_file) for text in part.column("text").to_pylist()]
                back = [encoding.decode_bytes(i.tolist()) if decoded else None for i in ids]
                yield pa.record_batch(
                    [*part.columns[:3], pa.array([len(i) for i in ids], pa.int64()),
                     pa.array([i.astype("<u4").tobytes() for i in ids], pa.binary()), pa.array(back, pa.binary())],
                    ["row", "doc_id", "piece", "n_tokens", "ids", "decoded"])
    return run


def encode(docs: DataFrame, rank_file: str | None = None, decoded: bool = False,
           chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """Token ids of each row's whole text: doc_id, n_tokens, ids and, if asked for, decoded.

    ``ids`` packs them as little-endian unsigned 32-bit integers (see :func:`ids_of`).
    ``decoded`` is what they decode to, as bytes, null unless asked for.  Text that
    looks like a special token is ordinary text.  Null text is empty and has no
    tokens; repeated rows are encoded each.
    """
    run = _encoder(rank_file or default_rank_file(), decoded)
    schema = "row long, doc_id long, piece long, n_tokens long, ids binary, decoded binary"
    docs = id_and_text(docs)
    is_long = F.char_length("text") > chunk_chars
    zero = F.lit(0).cast("long")
    short = docs.where(~is_long).select(zero.alias("row"), "doc_id", zero.alias("piece"), "text").mapInArrow(run, schema)
    pieces = _pieces(docs.where(is_long), chunk_chars).repartition("row", "piece").mapInArrow(run, schema)
    ordered = F.array_sort(F.collect_list(F.struct("piece", F.hex("ids").alias("ids"), F.hex("decoded").alias("decoded"))))
    long = pieces.groupBy("row", "doc_id").agg(F.sum("n_tokens").alias("n_tokens"), ordered.alias("p")).select(
        "doc_id", "n_tokens", F.unhex(F.array_join("p.ids", "")).alias("ids"),
        F.unhex(F.array_join("p.decoded", "") if decoded else F.lit(None).cast("string")).alias("decoded"))
    return short.select("doc_id", "n_tokens", "ids", "decoded").unionAll(long)


def ids_of(packed: bytes) -> np.ndarray:
    """The ids in one ``ids`` value."""
    return np.frombuffer(packed, "<u4")


def decode(encoded: DataFrame, rank_file: str | None = None) -> DataFrame:
    """(doc_id, decoded): the bytes that the ``ids`` of each row stand for, joined."""
    path = rank_file or default_rank_file()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(path)
        for batch in batches:
            texts = [encoding.decode_bytes(ids_of(i or b"").tolist()) for i in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(texts, pa.binary())], ["doc_id", "decoded"])
    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, decoded binary")
