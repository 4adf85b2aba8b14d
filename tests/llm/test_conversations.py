"""Repaired conversations against a shortest-path search, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random

import pytest

from eventflow.llm import conversations

BLANK = " \t\n\x0b\f\r"
SCHEMA = "conv_id long, turn long, role string, text string"


def cheapest(turns: list[tuple[str, str, str | None]]) -> tuple[int, str, str]:
    """(cost, audit, repaired text) by a shortest path over (next turn, last role)."""
    queue, seen = [(0, "", 0, "", ())], set()
    while queue:
        cost, audit, i, last, lines = heapq.heappop(queue)
        if (i, last) in seen:
            continue
        seen.add((i, last))
        if i == len(turns) and last in ("", "a"):
            return cost, audit, "\n".join(lines)
        follows = "a" if last == "u" else "u"
        name = {"u": "user", "a": "assistant"}[follows]
        heapq.heappush(queue, (cost + 2, audit + "I", i, follows, (*lines, name + ":")))
        if i < len(turns):
            role, text, fault = turns[i]
            heapq.heappush(queue, (cost + 3, audit + "D", i + 1, last, lines))
            if fault not in ("blank", "duplicate"):
                extra = fault == "truncated"
                heapq.heappush(queue, (cost + 2 + extra, audit + "R", i + 1, follows, (*lines, f"{name}:{text}")))
                if role[:1] == follows or role[:1] == "s" and not last:
                    heapq.heappush(queue, (cost + extra, audit + "K", i + 1, role[:1], (*lines, f"{role}:{text}")))
    raise AssertionError("no repair")


def report(rows: list[tuple]) -> tuple:
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1].encode(), r[2].encode()))
    seen, marked, count = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, role, text in rows:
        left = text.rstrip(BLANK)
        fault = "blank" if not left else "duplicate" if (role, text) in seen else "truncated" if left[-1] not in ".!?" else None
        seen.add((role, text))
        marked.append((role, text, fault))
        if fault:
            count[fault] += 1
    turns = {t for t, _, _ in rows if t is not None}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    cost, audit, text = cheapest(marked)
    return gaps, *count.values(), illegal, cost, audit, hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("piece_bits", [16, 2])
def test_long_conversations_are_cut_into_pieces(spark, piece_bits):
    """Made-up turns with unusual roles; with pieces of four turns each conversation has several."""
    pick = random.Random(4)
    rows = [(c, t, pick.choice(["user", "assistant", "system", "tool", ""]), pick.choice(["a.", "b", "c!", "d?", " ", f"{t}.", f"{t}"]))
            for c in range(60) for t in range(pick.randrange(1, 30))]
    table = spark.createDataFrame(rows, SCHEMA)
    marked = conversations.marked_turns(table, piece_bits)
    found = {r[0]: tuple(r)[1:] for r in conversations.conversation_reports(marked).collect()}
    assert found == {c: report([r[1:] for r in rows if r[0] == c]) for c in {r[0] for r in rows}}


def test_repaired_turns_are_sound(spark):
    """Made-up turns: a repeated row, a null turn, role and text, a conversation without id and extra columns."""
    rows = [(1, 0, "system", "Be kind.", 7), (1, 1, "assistant", "Hi.", 7), (1, 1, "assistant", "Hi.", 7), (1, None, None, None, 7),
            (None, 3, "user", "Why?", 7), (2, 0, "user", " ", 7)]
    marked = conversations.marked_turns(spark.createDataFrame(rows, SCHEMA + ", pos int"))
    assert marked.count() == len(rows)
    left = {(r["conv_id"], r["place"]): (r["role"], r["text"]) for r in conversations.repaired_turns(marked).collect()}
    assert left == {(1, 0): ("system", "Be kind."), (1, 1): ("user", ""), (1, 2): ("assistant", "Hi."),
                    (None, 0): ("user", "Why?"), (None, 1): ("assistant", "")}
    reports = {r["conv_id"]: r for r in conversations.conversation_reports(marked).collect()}
    assert (reports[2]["audit"], reports[2]["cost"], reports[None]["audit"]) == ("D", 3, "KI")


def test_no_conversations(spark):
    marked = conversations.marked_turns(spark.createDataFrame([], SCHEMA))
    assert conversations.conversation_reports(marked).count() == conversations.repaired_turns(marked).count() == 0
