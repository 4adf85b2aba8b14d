"""Operators that return documents leave all other columns alone, whatever their names."""

from __future__ import annotations

import pytest

from eventflow.llm import exact_dedup, repeats, simhash, toxicity

NAMES = ["id", "h", "spans", "sha", "kept_sha", "first", "_id", "_h", "_spans", "_sha", "_first", "row", "words", "digest", "text_hash", "toxic"]


@pytest.mark.parametrize("kind", ["string", "long"])
def test_columns_with_names_of_their_own(spark, kind):
    """Made-up documents: one of five is a copy, and one repeats a passage."""
    passage = " ".join(f"w{i}" for i in range(30))
    texts = ["one two three four", "ONE two three four", passage, f"before {passage}", None]
    rows = [(i, t, *[f"{10 * i + k}" if kind == "string" else 10 * i + k for k in range(len(NAMES))]) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, " + ", ".join(f"{n} {kind}" for n in NAMES))
    labels = spark.createDataFrame([(0, 0), (2, 1)], "doc_id long, toxic int")
    steps = {
        "exact": (exact_dedup.drop_exact_duplicates(docs), {0, 2, 3, 4}),
        "near": (simhash.drop_near_duplicates(docs), None),
        "repeats": (repeats.without_repeats(docs, repeats.REPEATED_WORDS), {0, 1, 2, 3, 4}),
        "toxic": (toxicity.drop_toxic(docs, labels, docs, docs, 1.1), {0, 1, 2, 3, 4}),
    }
    for name, (left, ids) in steps.items():
        assert left.dtypes == docs.dtypes, name
        found = left.collect()
        assert all(tuple(r)[2:] == rows[r["doc_id"]][2:] for r in found), name
        assert ids is None or {r["doc_id"] for r in found} == ids, name
