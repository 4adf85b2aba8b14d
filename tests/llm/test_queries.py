"""The corpus jobs over stored tables, on small documents made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter

import pytest
import xxhash

import corpus_pipeline
from eventflow.llm import line_dedup, queries, winnowing

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omikron pi rho sigma tau".split()


def prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randrange(40)) for _ in range(words))


PASSAGE = prose(1, 30)
#: Invented insults stand for toxic language.
TEXTS = {i: prose(100 + i, 40) + (" grumpf snarl" if i % 5 == 0 else "") for i in range(400)}
TEXTS |= {401: f"{prose(2, 50)} {PASSAGE}", 402: f"{PASSAGE} {prose(3, 50)}", 403: TEXTS[1].upper(), 404: None, 405: "", 406: "one two",
          407: "漢字仮名交文" * 12, 408: "a" * 300, 409: "x"}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("corpus"))
    docs = [(i, t, "aa" if i % 2 else "bb", "site", len(t or "")) for i, t in TEXTS.items()]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int(i % 5 == 0)) for i in range(400)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def part(i: int, of: int) -> int:
    return zlib.crc32(str(i).encode()) % of


def test_toxicity_holds_out_a_third(spark, data_dir):
    rows = {r["doc_id"]: r for r in queries.toxicity_scores(spark, data_dir).collect()}
    assert rows.keys() == TEXTS.keys()
    assert all(r["held_out"] == (part(i, 3) == 1) and r["predicted"] == (r["score"] >= 0.7) for i, r in rows.items())
    unseen = [rows[i]["predicted"] == (i % 5 == 0) for i in range(400) if rows[i]["held_out"]]
    assert sum(unseen) > 0.95 * len(unseen)


def test_languages_hold_out_a_quarter(spark, data_dir):
    rows = {r["doc_id"]: r for r in queries.document_languages(spark, data_dir).collect()}
    assert rows.keys() == TEXTS.keys()
    assert all(r["held_out"] == (part(i, 4) == 2) and 0 <= r["score"] <= 1 for i, r in rows.items())
    assert {i for i, r in rows.items() if r["lang_pred"] == "und"} == {404, 405}


def brute_fingerprint(text: str) -> list[int]:
    """The smallest hash of every window, the rightmost of equals, once for each place it was found."""
    if len(text) < winnowing.SHORT_TEXT:
        words = [c for c in text if not re.match(r"[ \t-\r]", c)]
    else:
        words = re.findall(r"[^ \t-\r぀-ヿ㐀-鿿]{1,16}|[぀-ヿ㐀-鿿]", text)
    hashes = [xxhash.xxh64_intdigest(w.encode(), 42) for w in words]
    grams = []
    for i in range(max(len(hashes) - 2, 1) if hashes else 0):
        h = 42
        for word in (hashes[i:i + 3] + [0, 0])[:3]:
            h = xxhash.xxh64_intdigest(word.to_bytes(8, "little"), h)
        grams.append((h >> 32, -i))
    width = 4 if len(grams) >= 4 else 2
    return [h for h, _ in dict.fromkeys(min(grams[i:i + width]) for i in range(max(len(grams) - width + 1, 1)))] if grams else []


def brute_likeness(a: list[int], b: list[int]) -> float:
    return len({*a} & {*b}) / min(len({*a}), len({*b})) if a and b else float(a == b)


def test_fingerprints_of_edited_texts(spark, data_dir):
    rows = {r["doc_id"]: r for r in queries.edit_fingerprints(spark, data_dir).collect()}
    assert rows.keys() == TEXTS.keys()
    order = sorted(TEXTS, reverse=True)
    for i, following in zip(order, order[1:] + order[:1]):
        text, after = TEXTS[i] or "", TEXTS[following] or ""
        third = len(text) // 3
        edited = text[:len(text) - third] + after[:third]
        own, changed = brute_fingerprint(text), brute_fingerprint(edited)
        assert tuple(rows[i]) == (
            i, len(text), hashlib.sha256(edited.encode()).hexdigest(), "".join(f"{h:08x}" for h in own),
            "".join(f"{h:08x}" for h in changed), pytest.approx(brute_likeness(own, changed)),
            pytest.approx(brute_likeness(own, brute_fingerprint(after)))), i
    assert all(rows[i]["near_edited"] > 0 for i in (407, 408))  # without blanks


@pytest.mark.parametrize("broadcast", ["10MB", "-1"])
def test_site_lines_by_count(spark, broadcast):
    """One site has most pages; its lines come from a small stock."""
    pick = random.Random(4)
    pages = [(i, "big.example" if i % 4 else f"s{i % 12}.example", [f"line {int(pick.paretovariate(0.7))}" for _ in range(5)]) for i in range(300)]
    site_pages = Counter(host for _, host, _ in pages)
    held = Counter((host, line) for _, host, lines in pages for line in set(lines))
    expected = {i: "\n".join(x for x in lines if held[host, x] < 3 or held[host, x] <= 0.1 * site_pages[host]) for i, host, lines in pages}
    table = spark.createDataFrame([(i, f"https://{host}/{i}", "".join(f"<p>{x}</p>" for x in lines)) for i, host, lines in pages],
                                  "page_id long, url string, html string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    try:
        found = line_dedup.drop_site_boilerplate(table).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert len(found) == len(pages) and {r["page_id"]: r["text"] for r in found} == expected


def test_pipeline_stages(spark, data_dir):
    """Each stage takes what the one before it kept."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)

    def ids(df) -> set[int]:
        assert df.columns == docs.columns
        return {r["doc_id"] for r in df.select("doc_id").collect()}
    clean = stages["toxicity"](spark, docs, data_dir)
    toxic = {i for i in range(400) if i % 5 == 0}
    assert len(toxic - ids(clean)) > 0.95 * len(toxic) and len(ids(clean)) > 0.95 * (len(TEXTS) - len(toxic))
    single = ids(stages["exact dedup"](spark, docs, data_dir))
    assert TEXTS.keys() - single == {1, 404}  # 403 and 405 are equal to them and later
    assert 401 in ids(stages["near dedup"](spark, docs, data_dir))
    cut = stages["substring dedup"](spark, docs, data_dir)
    texts = {r["doc_id"]: r["text"] for r in cut.collect()}
    assert texts[401] == TEXTS[401] and texts[402] == prose(3, 50)
    packed = corpus_pipeline.run(spark, data_dir).collect()
    assert {r["doc_id"] for r in packed} <= ids(clean) & single
