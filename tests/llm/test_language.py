"""Character models against Kneser-Ney probabilities counted one by one; the languages are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from eventflow.llm import language

TEXTS = ["Banana bandana!", "an  abba, a banana", "सन्तोष नाना", "\U00030001\U00030002 ab", "", "?!"]


def spelled(text: str) -> str:
    kept = "".join(c if language.kinds()[ord(c)] else " " for c in text.lower())
    return " " + " ".join(kept.split()) + " " if kept.strip() else ""


def brute_probability(texts: list[str], gram: str) -> float:
    seen = [s[i:i + 3] for s in map(spelled, texts) for i in range(len(s) - 2)]
    found = 1 / 0x110000
    for order in (1, 2, 3):
        # Lower orders count different characters in front instead of places.
        counted = seen if order == 3 else [g[-order:] for g in {g[-order - 1:] for g in seen}]
        same = [g for g in counted if g[:-1] == gram[3 - order:-1]]
        if same:
            n = same.count(gram[3 - order:])
            found = (max(n - 0.75, 0) + 0.75 * len(set(same)) * found) / len(same)
    return found


def test_probabilities():
    keys, n = np.unique(np.concatenate([language.trigrams(t) for t in TEXTS]), return_counts=True)
    model = language.CharacterModel(keys, n)
    for text in [*TEXTS, "abnana xyz", "漢字"]:
        s = spelled(text)
        expected = [brute_probability(TEXTS, s[i:i + 3]) for i in range(len(s) - 2)]
        assert model.probabilities(language.trigrams(text)) == pytest.approx(expected)


def test_languages_that_differ_in_rare_letters(spark):
    """Two languages that share no letter, all of them beyond U+30000."""
    first, second = ([chr(0x30000 + k + i) for i in range(12)] for k in (0, 12))
    rows = [(i, "".join(random.Random(i).choices(first if i % 2 else second, k=20)), "aa" if i % 2 else "bb") for i in range(120)]
    docs = spark.createDataFrame([*rows, *rows[:2], (500, "́́", None), (501, None, None)], "doc_id long, text string, lang string")
    models = language.calibrate(language.learn_languages(docs.where("doc_id % 4 < 2")), docs.where("doc_id % 4 = 2"))
    found = language.identify(docs, models).collect()
    assert len(found) == len(rows) + 4
    assert {r["doc_id"]: r["lang_pred"] for r in found} == {i: lang for i, _, lang in rows} | {500: "und", 501: "und"}


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    models = language.calibrate(language.learn_languages(empty), empty)
    assert language.identify(empty, models).count() == 0
    one = spark.createDataFrame([(1, "some text", None)], empty.schema)
    assert [tuple(r)[1:3] for r in language.identify(one, models).collect()] == [("und", 0.0)]
