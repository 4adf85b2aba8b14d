"""Near-duplicates by bottom-k sketches against all pairs, on texts made up for the tests."""

from __future__ import annotations

import random

import pytest

from eventflow.llm import minhash

LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
SCHEMA = "doc_id long, text string, node string"


def all_pairs(rows: list[tuple], width: int) -> dict[int, tuple[int, int]]:
    sets = []
    for _, text, _ in rows:
        words = (text or "").encode().translate(LOWER).split()
        sets.append({tuple(words[k:k + width]) for k in range(max(1, len(words) - width + 1))} if words else set())
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                group = [group[b] if g == group[a] else g for g in group]
    least: dict[int, int] = {}
    for g, (i, _, _) in zip(group, rows):
        least[g] = min(i, least.get(g, i))
    return {i: (len(s), least[g]) for (i, _, _), s, g in zip(rows, sets, group)}


@pytest.mark.parametrize("width,crowd,cell", [(2, 50, 4_000_000), (5, 50, 4_000_000), (2, 3, 20_000), (2, 2, 3_000)])
def test_components(spark, width, crowd, cell):
    """One group has 100 copies that differ here and there; small limits cut it into parts."""
    pick = random.Random(width)
    words = [f"W{i}" for i in range(300)]
    texts = []
    for g in range(40):
        base = [pick.choice(words) for _ in range(pick.choice([1, 2, 3, 5, 8, 20, 60, 150, 400]) if g else 90)]
        for _ in range(pick.choice([1, 2, 3, 6]) if g else 100):
            text = list(base)
            for _ in range(pick.randrange(2 + len(text) // 12)):
                text[pick.randrange(len(text))] = pick.choice(words).lower()
            texts.append(" ".join(text))
    pick.shuffle(texts)
    rows = [(i, t, "x") for i, t in enumerate([*texts, None, "", " \n"])]
    found = minhash.near_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(4), width, crowd=crowd, cell=cell).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == all_pairs(rows, width)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found)


def test_odd_rows(spark):
    rows = [(3, "one two three", "x"), (3, "one two three", "x"), (None, "One two three", "x"), (None, "other words", "x"), (3, "more words", "x")]
    found = minhash.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0, r["kept"]) for r in found) == [
        (0, 0, True), (0, 3, False), (3, 3, True), (3, 3, True), (3, 3, True)]
    assert minhash.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_common_phrase_joins_no_group(spark):
    """Documents that only share a quarter of their words fill crowded lists, but need no comparison by full sets."""
    pick = random.Random(5)
    phrase = " ".join(f"common{i}" for i in range(100))
    texts = [f"{phrase} {' '.join(str(pick.random()) for _ in range(300))}".encode() for _ in range(200)]
    sets = minhash.shingle_sets(texts)
    rows = [(i, len(s), bytearray((s[:minhash.SKETCH] >> 32).astype("<u4").tobytes())) for i, s in enumerate(sets)]
    nodes = spark.createDataFrame(rows, "node long, n long, sketch binary")
    lists = nodes.select("node", "n", "sketch").mapInArrow(minhash._list_keys, "key long, node long, n long").groupBy("key").count()
    assert lists.where("count > 5").count() > 0
    assert minhash._candidates(nodes, 80, crowd=5).count() < 20
