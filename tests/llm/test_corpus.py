"""Corpus operators against brute force, on small rows made up for the tests.

``ODD`` has null and empty texts, texts without words, repeated rows, a null id and
a column whose name an operator might use itself."""

from __future__ import annotations

import hashlib
import random
import zlib

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from eventflow.llm import (byte_bpe, components, exact_dedup, language, line_dedup, packing, repeats, simhash,
                           toxicity, winnowing)

LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
SCHEMA = "doc_id long, text string, row string, n_chars long"
WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omikron pi rho sigma tau".split()


def prose(seed: int, words: int) -> str:
    """Made-up text of random words."""
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randrange(40)) for _ in range(words))


BASE = prose(1, 120)
TEXTS = [BASE, BASE.upper(), BASE.replace("alpha", "other", 1), prose(2, 60) + "\n" + BASE[:400], prose(3, 300),
         "x y " * 60, "a" * 900, "", " \t\n", "?!", "Ünï 漢字 🙂 é́", prose(4, 25), prose(2, 60), "one two"]
ROWS = [(i, t, "r", len(t)) for i, t in enumerate(TEXTS)]
ODD = [*ROWS, (50, None, None, None), (3, TEXTS[3], "again", 0), (None, "no id here", "r", 1)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("keep,best", [("smallest", min), ("largest", max)])
def test_exact_duplicates(docs, keep, best):
    groups: dict[bytes, list[int]] = {}
    for i, text, *_ in ROWS:
        groups.setdefault(text.encode().translate(LOWER), []).append(i)
    expected = {(i, best(ids), len(ids), i == best(ids), hashlib.sha256(text).hexdigest())
                for text, ids in groups.items() for i in ids}
    assert {tuple(r)[:5] for r in exact_dedup.exact_duplicates(docs, keep).collect()} == expected


def test_exact_duplicates_of_odd_rows(odd, empty):
    rows = exact_dedup.exact_duplicates(odd).collect()
    assert len(rows) == len(ODD)
    assert sum(r["kept"] for r in rows) == len({(t or "").encode().translate(LOWER) for _, t, *_ in ODD})
    left = exact_dedup.drop_exact_duplicates(odd)
    assert left.columns == odd.columns and left.count() == sum(r["kept"] for r in rows)
    assert exact_dedup.exact_duplicates(empty).count() == 0


def brute_simhash(text: str) -> int:
    words = text.encode().translate(LOWER).split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_fingerprints():
    assert [simhash.simhash(t.encode()) for t in TEXTS] == [brute_simhash(t) for t in TEXTS]


@pytest.mark.parametrize("cell", [4096, 2])
def test_links_join_all_fingerprints_within_three_bits(spark, cell):
    pick = random.Random(5)
    fps = set()
    for _ in range(25):
        fp = pick.getrandbits(64)
        for _ in range(pick.randrange(1, 8)):
            fps.add(fp)
            for _ in range(pick.randrange(1, 5)):
                fp ^= 1 << pick.randrange(64)
    fps = np.array(sorted(fps), np.uint64)
    root = list(range(len(fps)))
    for _ in fps:
        for i, fp in enumerate(fps):
            root[i] = min(root[j] for j in np.flatnonzero(np.bitwise_count(fps ^ fp) <= 3))
    links = simhash.near_links(spark.createDataFrame([(int(x),) for x in fps.view(np.int64)], "fp long"), cell)
    assert all(bin((r["a"] ^ r["b"]) & (2**64 - 1)).count("1") <= 3 for r in links.collect())
    label = {r["node"]: r["root"] for r in components.components(links).collect()}
    found = [label.get(int(x), int(x)) for x in fps.view(np.int64)]
    assert len(set(zip(found, root))) == len(set(found)) == len(set(root))


def test_near_duplicates_of_odd_rows(odd, empty):
    assert simhash.near_duplicates(odd).count() == len(ODD)
    left = simhash.drop_near_duplicates(odd)
    assert left.columns == odd.columns
    assert left.count() == simhash.near_duplicates(odd).select("component_id").distinct().count()
    assert simhash.near_duplicates(empty).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7)], "a long, b long")
    assert {tuple(r) for r in components.components(links).collect()} == {(i, 0) for i in range(61)} | {(100, 100), (101, 100)}


@pytest.mark.parametrize("chunk", [50, 1 << 16])
def test_bpe_round_trip(odd, chunk):
    encoding = byte_bpe.load_encoding(byte_bpe.default_rank_file())
    rows = byte_bpe.encode(odd, decoded=True, chunk_chars=chunk).collect()
    expected = sorted((t or "", encoding.encode_ordinary(t or "")) for _, t, *_ in ODD)
    assert sorted((r["decoded"].decode(), byte_bpe.ids_of(r["ids"]).tolist()) for r in rows) == expected
    coded = byte_bpe.encode(odd)
    assert sorted(r["decoded"] for r in byte_bpe.decode(coded).collect()) == sorted(t.encode() for t, _ in expected)


def test_packing_places_every_piece_once(odd, empty):
    packed = packing.pack(packing.token_pieces(odd, capacity=64), 64).collect()
    tokenizer = Tokenizer.from_file(packing.default_tokenizer_file())
    tokenizer.encode_special_tokens = True
    expected = []
    for i, text, *_ in ODD:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        expected += [(i, k // 64, k, len(ids[k:k + 64]), zlib.crc32(ids[k:k + 64].tobytes())) for k in range(0, len(ids), 64)]
    assert sorted((tuple(r)[:5] for r in packed), key=repr) == sorted(expected, key=repr)
    filled: dict[int, int] = {}
    for r in sorted(packed, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == filled.get(r["sequence_id"], 0)
        filled[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(filled.values()) <= 64
    assert packing.pack(packing.token_pieces(empty)).count() == 0


def test_bin_completion_beats_best_fit():
    counts = np.zeros(101, np.int64)
    for size, n in ((60, 2), (50, 2), (30, 1), (25, 2), (20, 2), (40, 1)):
        counts[size] = n
    plan = packing.complete_bins(counts, 100)
    held = np.zeros(101, np.int64)
    for sizes, times in plan:
        assert sum(sizes) <= 100
        for s in sizes:
            held[s] += times
    assert (held == counts).all() and sum(t for _, t in plan) == 4


def brute_repeats(kind) -> dict[int, tuple[int, bytes]]:
    units = {i: t.encode().split() if kind.words else t.encode() for i, t, *_ in ROWS}
    places: dict = {}
    for i, u in sorted(units.items()):
        for k in range(len(u) - kind.length + 1):
            places.setdefault(b" ".join(u[k:k + kind.length]) if kind.words else u[k:k + kind.length], []).append((i, k))
    gone = {i: [False] * len(u) for i, u in units.items()}
    for found in places.values():
        for i, k in found[1:] if kind.keep_first else found if len(found) > 1 else []:
            gone[i][k:k + kind.length] = [True] * kind.length
    return {i: (sum(gone[i]), b" ".join(w for w, g in zip(u, gone[i]) if not g) if kind.words
                else bytes(b for b, g in zip(u, gone[i]) if not g)) for i, u in units.items()}


@pytest.mark.parametrize("full_key,load", [(20_000, 1 << 22), (1, 1 << 22), (20_000, 100)])
@pytest.mark.parametrize("kind", [repeats.REPEATED_WORDS, repeats.REPEATED_BYTES], ids=["words", "bytes"])
def test_repeats(docs, kind, full_key, load):
    rows = repeats.drop_repeats(docs, kind, full_key, load).collect()
    assert {r["doc_id"]: (r["n_removed"], r["kept"]) for r in rows} == brute_repeats(kind)


def test_repeats_of_odd_rows(odd, empty):
    assert repeats.drop_repeats(odd, repeats.REPEATED_BYTES).count() == len(ODD)
    left = repeats.without_repeats(odd, repeats.REPEATED_WORDS)
    assert left.columns == odd.columns and left.count() == len(ODD)
    assert repeats.drop_repeats(empty, repeats.REPEATED_WORDS).count() == 0


def test_winnowing_guarantee_and_edits(odd, spark, empty):
    rows = winnowing.with_next_text(odd, buckets=3).collect()
    order = sorted(((-1, t or "") if i is None else (i, t or "") for i, t, *_ in ODD), key=lambda r: -r[0])
    following = {i: order[(k + 1) % len(order)][1] for k, (i, _) in enumerate(order)}
    assert len(rows) == len(ODD)
    assert all(r["next_text"] == following[-1 if r["doc_id"] is None else r["doc_id"]] for r in rows if r["doc_id"] != 3)
    shared = prose(9, winnowing.GRAM + winnowing.WINDOW - 1)
    pair = spark.createDataFrame([(1, prose(10, 30) + " " + shared), (2, shared + " " + prose(11, 30)), (3, None)], "doc_id long, text string")
    prints = {r["doc_id"]: {x["hash"] for x in r["fingerprint"]} for r in winnowing.fingerprints(pair).collect()}
    assert prints[1] & prints[2] and not prints[3]
    assert winnowing.with_next_text(empty).count() == 0


def test_site_boilerplate(spark):
    rows = [(i, f"http://Site.example/{i}", f"<html><body><p>Menu &amp; more</p><p>story {i}</p><script>x()</script></body></html>")
            for i in range(20)]
    rows += [(100, "http://other.example/", "<p>Menu &amp; more</p>"), (101, None, None)]
    found = {r["page_id"]: r for r in line_dedup.drop_site_boilerplate(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert len(found) == len(rows)
    assert (found[7]["host"], found[7]["n_removed"], found[7]["text"]) == ("site.example", 1, "story 7")
    assert found[100]["text"] == "Menu & more" and found[101]["n_lines"] == 0


def test_toxicity_on_unseen_documents(spark):
    """Invented insults stand for toxic language."""
    rows = [(i, prose(1000 + i, 60) + (" grumpf snarl" if i % 5 == 0 else ""), int(i % 5 == 0)) for i in range(600)]
    rows += [(1000, None, 0), (1001, "", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    docs, labels = table.drop("toxic"), table.select("doc_id", "toxic")
    scores = {r["doc_id"]: r["score"] for r in toxicity.toxicity_scores(
        docs, labels, docs.where("doc_id % 3 = 0"), docs.where("doc_id % 3 = 1")).collect()}
    assert len(scores) == len(rows) and all(0 <= s <= 1 for s in scores.values())
    unseen = [(scores[i] >= 0.7) == bool(t) for i, _, t in rows if i % 3 == 2 and t is not None]
    assert np.mean(unseen) > 0.95
    left = toxicity.drop_toxic(docs, labels, docs.where("doc_id % 3 = 0"), docs.where("doc_id % 3 = 1"), 0.7)
    assert {r["doc_id"] for r in left.collect()} == {i for i, s in scores.items() if s < 0.7}


def test_toxicity_counts_documents_that_share_a_passage(spark):
    """All texts begin alike; invented insults stand for toxic language."""
    rows = [(i, f"{BASE} {prose(3000 + i, 5)}" + (" grumpf snarl" if i % 5 == 0 else ""), int(i % 5 == 0)) for i in range(300)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scores = toxicity.toxicity_scores(table, table, table.where("doc_id % 3 = 0"), table.where("doc_id % 3 = 1")).collect()
    assert all((r["score"] >= 0.7) == (r["doc_id"] % 5 == 0) for r in scores if r["doc_id"] % 3 == 2)


def test_toxicity_tells_words_with_similar_hashes_apart(spark):
    """Of two invented words whose hashes begin with the same 20 bits, one stands for toxic language."""
    words = [f"word{chr(97 + i // 676 % 26)}{chr(97 + i // 26 % 26)}{chr(97 + i % 26)}" for i in range(17576)]
    begin = (toxicity.word_hashes([w.encode() for w in words])[0] >> np.uint64(44)).tolist()
    last = {b: w for b, w in zip(begin, words)}
    ordinary, insult = next((w, last[b]) for b, w in zip(begin, words) if last[b] != w)
    rows = [(i, f"{prose(4000 + i, 30)} {ordinary if i % 5 else insult}", int(i % 5 == 0)) for i in range(300)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scores = toxicity.toxicity_scores(table, table, table.where("doc_id % 3 = 0"), table.where("doc_id % 3 = 1")).collect()
    assert all((r["score"] >= 0.7) == (r["doc_id"] % 5 == 0) for r in scores if r["doc_id"] % 3 == 2)


def test_languages_of_unseen_documents(spark):
    """Two invented languages with different letters."""
    rows = [(i, " ".join(random.Random(i).choices(["tha", "whe", "ing", "ould"] if i % 2 else ["zje", "krz", "öwn", "sży"], k=30)),
             "aa" if i % 2 else "bb") for i in range(200)]
    rows += [(900, None, "aa"), (901, "12 !?", "bb"), (902, "漢字", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    models = language.calibrate(language.learn_languages(docs.where("doc_id % 4 < 2")), docs.where("doc_id % 4 = 2"))
    found = {r["doc_id"]: r for r in language.identify(docs, models).collect()}
    assert all(found[i]["lang_pred"] == lang for i, _, lang in rows[:200])
    assert found[900]["lang_pred"] == found[901]["lang_pred"] == language.UNKNOWN
    assert found[902]["rejected"] and not found[3]["rejected"]
