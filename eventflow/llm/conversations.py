"""Repair of conversation structure at the least cost.

A conversation is sound if it is empty or has an optional system turn, then user and
assistant turns in alternation, user first, assistant last.  Turns may be kept (K, free),
given the role user or assistant (R, 2), deleted (D, 3), and empty user or assistant turns
inserted (I, 2).  Blank and duplicate turns must be deleted; a truncated one that stays
adds 1.

What a turn does to the costs of the four states (nothing yet, after system, after user,
after assistant) depends only on its symbol, one of nine.  Cost vectors, less their
minimum, take few values, so the transitions of every block of ``BLOCK`` symbols are
computed once, and conversations are read from the end, one lookup a block.  Each block is
then expanded backward and traced forward: of equally cheap edits, the one whose letters
are least is taken.

Turns are put in order by a range sort, which spreads a long conversation over many tasks.
It is cut into pieces; a piece's effect on every vector and state is a small table, and the
tables, chained, tell each piece where it starts and ends.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventflow.session import materialize

BLANKS = " \t\n\x0b\f\r"
RETITLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
#: Turns of one lookup.
BLOCK = 4
#: Turns of a piece: two to this power.
PIECE_BITS = 16

# States of a sound conversation, and where a turn of role system, user or assistant leads from each.
START, SYSTEM, USER, ASSISTANT = range(4)
_FOLLOWS = {START: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}
_FILLED = (USER, USER, ASSISTANT, USER)
# Symbols: 0 must go; 1 to 8 are role system, user, assistant or other, whole or truncated; 9 fills up a block.
_MUST_GO, _NOTHING, _SYMBOLS = 0, 9, 10
_AT_END = (0, 2 * INSERT, INSERT, 0)


def _choices(symbol: int, state: int) -> list[tuple[str, int, int]]:
    """(letter, cost, next state) of what may happen to a turn."""
    out = [("D", DELETE, state)]
    if symbol != _MUST_GO:
        role, cost = (symbol + 1) // 2, TRUNCATED * (symbol % 2 == 0)
        out.append(("R", RETITLE + cost, _FILLED[state]))
        if role in _FOLLOWS[state]:
            out.append(("K", cost, role))
    return out


def _costs_before(symbol: int, after: tuple[int, ...]) -> tuple[int, ...]:
    if symbol == _NOTHING:
        return after
    least = [min(cost + after[to] for _, cost, to in _choices(symbol, state)) for state in range(4)]
    for _ in range(2):  # turns may be inserted before this one
        least = [min(c, INSERT + least[_FILLED[state]]) for state, c in enumerate(least)]
    return tuple(least)


def _trace_turn(symbol: int, after: tuple[int, ...], state: int) -> tuple[str, int]:
    """Letters of the least edits up to this turn's own, and the state they lead to."""
    if symbol == _NOTHING:
        return "", state
    costs, letters = _costs_before(symbol, after), ""
    while True:
        options = [(letter, to) for letter, cost, to in _choices(symbol, state) if cost + after[to] == costs[state]]
        if INSERT + costs[_FILLED[state]] == costs[state]:
            options.append(("I", _FILLED[state]))
        letter, state = min(options)
        letters += letter
        if letter != "I":
            return letters, state


class BlockTables:
    """Transitions of cost vectors for single symbols and for all blocks of them."""

    def __init__(self) -> None:
        self.vectors = [_AT_END]
        number = {_AT_END: 0}
        steps = []
        for vector in self.vectors:  # grows as new vectors turn up
            row = []
            for symbol in range(_SYMBOLS):
                costs = _costs_before(symbol, vector)
                costs = tuple(c - min(costs) for c in costs)
                if costs not in number:
                    number[costs] = len(self.vectors)
                    self.vectors.append(costs)
                row.append(number[costs])
            steps.append(row)
        self.step = np.array(steps)
        self.jump = self.step
        for _ in range(BLOCK - 1):
            # A turn in front of a block: the block's vector first, then that of the turn.
            self.jump = np.concatenate([self.step[self.jump, symbol] for symbol in range(_SYMBOLS)], axis=1)
        self.jumps = self.jump.tolist()

    def blocks(self, symbols: np.ndarray) -> list[int]:
        filled = np.concatenate([symbols, np.full(-len(symbols) % BLOCK, _NOTHING)]).reshape(-1, BLOCK)
        return (filled @ _SYMBOLS ** np.arange(BLOCK - 1, -1, -1)).tolist()

    def effect(self, symbols: np.ndarray) -> list[int]:
        """For each vector after ``symbols``, the one before them."""
        at = np.arange(len(self.vectors))
        for block in reversed(self.blocks(symbols)):
            at = self.jump[at, block]
        return at.tolist()

    @lru_cache(maxsize=1 << 16)
    def expand(self, block: int, after: int, state: int) -> tuple[tuple[str, ...], int]:
        """Letters of each turn of a block, and the state behind it."""
        symbols = [block // _SYMBOLS ** k % _SYMBOLS for k in range(BLOCK - 1, -1, -1)]
        behind = [after]
        for symbol in reversed(symbols[1:]):
            behind.append(int(self.step[behind[-1], symbol]))
        letters = []
        for symbol, vector in zip(symbols, reversed(behind)):
            found, state = _trace_turn(symbol, self.vectors[vector], state)
            letters.append(found)
        return tuple(letters), state

    def trace(self, symbols: np.ndarray, after: int = 0, state: int = START) -> tuple[list[str], int]:
        """Letters of each turn, and the state behind the last, when vector ``after`` follows."""
        blocks, behind = self.blocks(symbols), []
        for block in reversed(blocks):
            behind.append(after)
            after = self.jumps[after][block]
        letters: list[str] = []
        for block, vector in zip(blocks, reversed(behind)):
            found, state = self.expand(block, vector, state)
            letters += found
        return letters[:len(symbols)], state


@lru_cache(maxsize=1)
def block_tables() -> BlockTables:
    return BlockTables()


def _ordered(turns: DataFrame) -> DataFrame:
    """All turns with their place ``pos`` in the order of conversation, turn (nulls first), role and text."""
    plain = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
                         F.coalesce("text", F.lit("")).alias("text"))
    return materialize(plain.repartitionByRange(*plain.columns).sortWithinPartitions(*plain.columns)
                       .withColumn("pos", F.monotonically_increasing_id()))


def _fault(again: Column) -> Column:
    stripped = F.rtrim(F.col("text"), F.lit(BLANKS))
    return (F.when(stripped == "", "blank").when(again, "duplicate")
            .when(~F.right(stripped, F.lit(1)).isin(".", "!", "?"), "truncated"))


def _symbols(ordered: DataFrame) -> DataFrame:
    """(conv_id, pos, fault, symbol) for each turn."""
    same = F.unhex(F.sha2(F.to_json(F.struct("conv_id", "role", "text")), 256))
    turns = ordered.select("conv_id", "pos", "role", _fault(F.lit(False)).alias("fault"), same.alias("same"))
    repeated = turns.groupBy("same").agg(F.min("pos").alias("first"), F.count("*").alias("n")).where("n > 1")
    turns = turns.join(repeated, "same", "left")
    again = F.coalesce(F.col("pos") > F.col("first"), F.lit(False)) & ~F.col("fault").eqNullSafe("blank")
    fault = F.when(again, "duplicate").otherwise(F.col("fault"))
    initial = F.substring("role", 1, 1)
    role = F.when(initial == "s", 1).when(initial == "u", 3).when(initial == "a", 5).otherwise(7)
    symbol = F.when(fault.isin("blank", "duplicate"), _MUST_GO).otherwise(role + fault.isNotNull().cast("int"))
    return turns.select("conv_id", "pos", fault.alias("fault"), symbol.alias("symbol"))


def _chained(pieces: DataFrame, table: str, start: int, backward: bool) -> DataFrame:
    """(head, value) of each piece: ``start`` put through the tables of all pieces after it, or before it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            heads, values = [], []
            for chain in batch.column(0).to_pylist():
                value = start
                for piece in reversed(chain) if backward else chain:
                    heads.append(piece["head"])
                    values.append(value)
                    value = piece[table][value]
            yield pa.record_batch([pa.array(heads, pa.int64()), pa.array(values, pa.int32())], ["head", "value"])
    chains = pieces.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("head", table))).alias("chain"))
    return chains.select("chain").mapInArrow(run, "head long, value int")


def _per_piece(work, schema: str, names: list[str]):
    """A mapInArrow step that calls ``work(codes, after, state)`` for each piece."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [work(*row) for row in zip(*[c.to_pylist() for c in batch.columns])]
            yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in columns], schema)
    return run


def least_edits(symbols: DataFrame, piece_bits: int = PIECE_BITS) -> DataFrame:
    """(pos, edit) for each turn: the letters of what is inserted before it and of its own edit.

    The last turn's letters include what is inserted after it.
    """
    piece = F.shiftright("pos", piece_bits)
    pieces = symbols.groupBy("conv_id", piece.alias("piece")).agg(
        F.sort_array(F.collect_list(F.col("pos") * 16 + F.col("symbol"))).alias("codes"), F.min("pos").alias("head"))
    whole = Window.partitionBy("conv_id")
    pieces = materialize(pieces.select("conv_id", "head", "codes", F.count("*").over(whole).alias("pieces"),
                                       (F.col("head") == F.max("head").over(whole)).alias("last")))
    cut = pieces.where("pieces > 1")
    table = pa.schema([("conv_id", pa.int64()), ("head", pa.int64()), ("codes", pa.list_(pa.int64())), ("table", pa.list_(pa.int32()))])

    def effect(conv, head, codes):
        return conv, head, codes, block_tables().effect(np.array(codes) % 16)

    def exits(conv, head, codes, after):
        return conv, head, codes, [block_tables().trace(np.array(codes) % 16, after, state)[1] for state in range(4)]

    if cut.isEmpty():
        placed = pieces.withColumn("after", F.lit(0)).withColumn("state", F.lit(START))
    else:
        kind, names = "conv_id long, head long, codes array<long>, table array<int>", table.names
        effects = cut.select("conv_id", "head", "codes").mapInArrow(_per_piece(effect, table, names), kind)
        after = materialize(_chained(effects, "table", 0, backward=True).toDF("head", "after"))
        ends = (cut.join(after, "head").select("conv_id", "head", "codes", "after")
                .mapInArrow(_per_piece(exits, table, names), kind))
        state = materialize(_chained(ends, "table", START, backward=False).toDF("head", "state"))
        placed = pieces.join(after, "head", "left").join(state, "head", "left").fillna(0, ["after", "state"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, edits = [], []
            for codes, after, state, last in zip(*[c.to_pylist() for c in batch.columns]):
                codes = np.array(codes)
                letters, state = block_tables().trace(codes % 16, after, state)
                if last:
                    letters[-1] += "I" * (_AT_END[state] // INSERT)
                places.append(codes // 16)
                edits += letters
            yield pa.record_batch([pa.array(np.concatenate([*places, np.empty(0, np.int64)]).astype(np.int64)),
                                   pa.array(edits, pa.string())], ["pos", "edit"])
    return placed.select("codes", "after", "state", "last").mapInArrow(run, "pos long, edit string")


def marked_turns(turns: DataFrame, piece_bits: int = PIECE_BITS) -> DataFrame:
    """Each turn of ``turns`` (conv_id, turn, role, text) with its ``fault``, its ``edit`` and its place ``pos``.

    ``fault`` is blank, duplicate (role and text came before), truncated (the last character
    is none of ``.!?``) or null.  Turns of one number are ordered by role and text.  Null
    roles and texts count as empty; turns without conv_id form one conversation.
    """
    ordered = _ordered(turns)
    symbols = materialize(_symbols(ordered))
    edits = least_edits(symbols, piece_bits)
    return ordered.join(symbols.select("pos", "fault").join(edits, "pos"), "pos")


def _line_roles(edit: str, role: str, state: int) -> tuple[list[tuple[str, bool]], int]:
    """The turns that ``edit`` leaves of one, as (role, has its text), and the state behind them."""
    out = []
    for letter in edit:
        if letter == "K":
            state = {"s": SYSTEM, "u": USER, "a": ASSISTANT}[role[0]]
            out.append((role, True))
        elif letter != "D":
            state = _FILLED[state]
            out.append(("user" if state == USER else "assistant", letter == "R"))
    return out, state


def _in_order(marked: DataFrame, work, schema: str) -> DataFrame:
    """Runs ``work`` over all conversations, turn by turn; no conversation is held in memory."""
    return (marked.select("conv_id", "pos", "turn", "role", "text", "fault", "edit").repartition("conv_id")
            .sortWithinPartitions("conv_id", "pos").mapInArrow(work, schema))


def repaired_turns(marked: DataFrame) -> DataFrame:
    """The repaired conversations: (conv_id, place, role, text), from :func:`marked_turns`."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state, place = (), START, 0
        for batch in batches:
            rows = []
            for conv, _, _, role, text, _, edit in zip(*[c.to_pylist() for c in batch.columns]):
                if (conv,) != current:
                    current, state, place = (conv,), START, 0
                left, state = _line_roles(edit, role, state)
                for name, own in left:
                    rows.append((conv, place, name, text if own else ""))
                    place += 1
            yield pa.record_batch([pa.array(c, t) for c, t in zip(
                zip(*rows) if rows else [[]] * 4, (pa.int64(), pa.int64(), pa.string(), pa.string()))],
                ["conv_id", "place", "role", "text"])
    return _in_order(marked, run, "conv_id long, place long, role string, text string")


class _Report:
    """Counts of one conversation, turn by turn."""

    def __init__(self, conv) -> None:
        self.conv, self.state, self.before = conv, START, None
        self.first = self.turn = None
        self.numbers = self.illegal = self.cost = 0
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.audit: list[str] = []
        self.digest, self.joint = hashlib.sha256(), b""

    def add(self, turn, role: str, text: str, fault: str | None, edit: str) -> None:
        if turn is not None and turn != self.turn:
            self.first = turn if self.first is None else self.first
            self.turn = turn
            self.numbers += 1
        if fault:
            self.faults[fault] += 1
        if self.before is not None and self.before + role[:1] not in ("su", "ua", "au"):
            self.illegal += 1
        self.before = role[:1]
        self.audit.append(edit)
        self.cost += (INSERT * edit.count("I") + RETITLE * edit.count("R") + DELETE * edit.count("D")
                      + TRUNCATED * (fault == "truncated" and "D" not in edit))
        left, self.state = _line_roles(edit, role, self.state)
        for name, own in left:
            self.digest.update(self.joint + f"{name}:{text if own else ''}".encode())
            self.joint = b"\n"

    def row(self) -> tuple:
        gaps = 0 if self.turn is None else self.turn - self.first + 1 - self.numbers
        return (self.conv, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest())


REPORT = {"conv_id": pa.int64(), "gaps": pa.int64(), "blank": pa.int64(), "duplicate": pa.int64(), "truncated": pa.int64(),
          "illegal": pa.int64(), "cost": pa.int64(), "audit": pa.string(), "repaired_sha256": pa.string()}


def conversation_reports(marked: DataFrame) -> DataFrame:
    """What was wrong with each conversation, and the digest of its repaired ``role:text`` lines.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose roles do not follow
    each other, ``cost`` and ``audit`` the edits.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        report = None

        def rows(done: list[tuple]) -> pa.RecordBatch:
            return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*done) if done else [[]] * len(REPORT), REPORT.values())],
                                   list(REPORT))
        for batch in batches:
            done = []
            for conv, _, turn, role, text, fault, edit in zip(*[c.to_pylist() for c in batch.columns]):
                if report is None or report.conv != conv:
                    if report is not None:
                        done.append(report.row())
                    report = _Report(conv)
                report.add(turn, role, text, fault, edit)
            yield rows(done)
        if report is not None:
            yield rows([report.row()])
    return _in_order(marked, run, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, "
                                  "cost long, audit string, repaired_sha256 string")
