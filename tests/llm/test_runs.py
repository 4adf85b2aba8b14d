"""Periodic runs against a search over all periods, on texts made up for the tests."""

from __future__ import annotations

import random

import pytest

from eventflow.llm import runs


def all_runs(words: list, periods: int, least: int) -> list[tuple[int, int, int]]:
    """(start, length, period) of each run, by comparing words at every distance."""
    found = []
    for q in range(1, len(words) // periods + 1):
        i = 0
        while i + q < len(words):
            s = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            size = i - s + q
            if size >= max(least, periods * q) and not any(s0 <= s and s + size <= s0 + m and q % q0 == 0 for s0, m, q0 in found):
                found.append((s, size, q))
            i += 1
    return sorted(found, key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("periods,least", [(4, 6), (2, 3), (3, 5)])
def test_runs(periods, least):
    pick = random.Random(periods)
    texts = [b"", b"a", b"a a a a a", b"b " * 400]
    for _ in range(400):
        words = []
        for _ in range(pick.randrange(6)):
            part = [f"w{pick.randrange(pick.choice([1, 2, 3, 50]))}" for _ in range(pick.randrange(1, 7))]
            words += part * pick.randrange(1, 7)
            words = words[:len(words) - pick.randrange(2)]
        texts.append(" ".join(words).encode())
    found = runs.runs_of_texts(texts, periods, least)
    assert [sorted(f, key=lambda r: (r[0], r[2])) for f in found] == [all_runs(t.split(), periods, least) for t in texts]


def test_runs_of_odd_rows(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, "so\tgood so good so good  so good, he said", "x"), (3, "so so", "x"), (None, "la " * 9, "x")]
    found = runs.run_report(spark.createDataFrame(rows, "doc_id long, text string, runs string")).collect()
    assert sorted((r["doc_id"] or 0, r["n_runs"], r["length"]) for r in found if r["doc_id"] != 3) == [(0, 1, 9), (1, 0, None), (2, 0, None)]
    collapsed = runs.periodic_runs(spark.createDataFrame(rows[2:3], "doc_id long, text string, runs string")).first()
    assert collapsed["runs"] == [] and collapsed["collapsed"] == "so good so good so good so good, he said"
    assert runs.run_report(spark.createDataFrame([], "doc_id long, text string")).count() == 0
