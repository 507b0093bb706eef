"""Corpus operators against brute force, round trips and held-out labels.

All texts are made up for the tests.
"""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from promiselens.llm import (
    boosted_trees,
    contamination,
    language,
    line_overlap,
    packing,
    quality,
    repeats,
    simhash,
    toxicity,
    urls,
    word_classes,
)

SCHEMA = "doc_id bigint, text string, lang string, score string, host string"


def _words(rng: random.Random, n: int, letters: str = "abcdefgh") -> str:
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    rng = random.Random(5)
    shared = _words(rng, 60)
    found: dict[int, str | None] = {k: _words(rng, rng.randint(1, 150)) for k in range(40)}
    found |= {k: _words(rng, 15) + "\n" + shared + "\n" + _words(rng, 15) for k in range(40, 50)}
    found |= {50: None, 51: "", 52: " \n\t", 53: found[3], 54: found[3], 55: "a" * 400, 56: _words(rng, 9000), 57: "é" * 120, 58: "x\x00" * 90}
    return found


@pytest.fixture(scope="module")
def docs(spark, texts):
    # score and host clash with names of results
    return spark.createDataFrame([(k, t, None, "x", "y") for k, t in texts.items()], SCHEMA).repartition(4).cache()


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_bytes_match_brute_force(docs, no_docs, texts):
    seen, want = set(), {}
    for doc, text in sorted(texts.items()):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for s in range(len(data) - 99):
            if data[s:s + 100] in seen:
                gone[s:s + 100] = b"\1" * 100
            seen.add(data[s:s + 100])
        want[doc] = bytes(b for b, g in zip(data, gone, strict=True) if not g)
    got = {r.doc_id: r for r in repeats.remove_repeats(docs).collect()}
    assert {k: bytes(r.kept) for k, r in got.items()} == want
    assert all(r.n_bytes - r.n_removed == len(want[k]) for k, r in got.items())
    assert repeats.remove_repeats(no_docs).count() == 0


def test_common_passage_meets_once_per_part(spark, monkeypatch):
    monkeypatch.setattr(repeats, "PART", 5)
    rng = random.Random(6)
    shared = _words(rng, 40)
    texts = {k: _words(rng, 30) + shared + _words(rng, 30) for k in range(60)}
    met = []
    later = repeats._later
    monkeypatch.setattr(repeats, "_later", lambda strings: met.append(strings) or later(strings))
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string").repartition(4)
    found = {r.doc_id: r.kept.decode() for r in repeats.remove_repeats(docs).collect()}
    seen = set()
    for k, text in texts.items():
        gone = {b for a in range(len(text) - 99) if text[a:a + 100] in seen for b in range(a, a + 100)}
        seen |= {text[a:a + 100] for a in range(len(text) - 99)}
        assert found[k] == "".join(c for b, c in enumerate(text) if b not in gone)
    sizes = [r.n for r in met[0].groupBy("string").agg(F.countDistinct("doc_id").alias("n")).collect()]
    assert 1 < max(sizes) < len(texts) / 2  # once for each part of the anchors around it, not once per document


def test_packing_keeps_every_text(docs, no_docs, texts):
    rows = packing.pack(docs, (64, 256)).collect()
    pieces = sorted((p.doc_id, p.first_token, p.text) for r in rows for p in r.pieces)
    whole = {k: "".join(t for d, _, t in pieces if d == k) for k in texts}
    assert whole == {k: t or "" for k, t in texts.items()}
    for r in rows:
        assert r.n_tokens == sum(p.n_tokens for p in r.pieces) <= r.sequence_length
        assert r.sequence_length == 64 or r.n_tokens > 64
    assert packing.pack(no_docs).count() == 0


def test_near_duplicate_groups_match_brute_force(docs, no_docs, texts):
    def fingerprint(text: str | None) -> int:
        words = (text or "").encode().lower().split()
        runs = [b" ".join(words[k:k + 4]) for k in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {k: fingerprint(t) for k, t in texts.items()}
    root = {k: k for k in texts}
    for _ in texts:
        root = {a: min(root[b] for b in texts if (prints[a] ^ prints[b]).bit_count() <= 4) for a in texts}
    got = simhash.group(docs).collect()
    assert {r.doc_id: r.fingerprint % 2**64 for r in got} == prints
    assert {r.doc_id: r.component_id for r in got} == root
    assert simhash.group(no_docs).count() == 0


def test_bit_slices_find_all_close_fingerprints():
    rng = np.random.default_rng(1)
    base = rng.integers(0, 2**63, 40, dtype=np.uint64)
    flips = np.array([sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 8), replace=False)) for _ in range(400)], np.uint64)
    prints = np.unique(np.repeat(base, 10) ^ flips)
    close = simhash.close_pairs(prints, 4)
    bits = np.unpackbits(close.view(np.uint8), axis=1, bitorder="little")[:, :len(prints)].astype(bool)
    assert (bits == (np.bitwise_count(prints[:, None] ^ prints[None]) <= 4)).all()


def test_later_document_loses_shared_lines(docs, no_docs, texts):
    got = {r.doc_id: r for r in line_overlap.remove_repeated_lines(docs).collect()}
    assert got[40].text == texts[40] and got[50].text is None
    for k in range(41, 50):
        first, _, last = texts[k].split("\n")
        assert got[k].text == f"{first}\n{last}" and got[k].lines_removed == 1
    assert line_overlap.align([1, 2, 3, 4, 5], [9, 2, 3, 8, 5]) == [(1, 1), (2, 2), (4, 4)]
    assert line_overlap.remove_repeated_lines(no_docs).count() == 0


def test_repeated_and_moved_passages_go(spark):
    rng = random.Random(8)
    p, q, *other = (_words(rng, 24).replace(" ", "\n", 1) for _ in range(9))
    head, tail, end = _words(rng, 20), _words(rng, 5), _words(rng, 30)
    own = [_words(rng, 3) for _ in range(5)]
    rows = {1: [other[0], p, other[1], p, other[2]], 2: [own[0], p, own[1]], 3: [own[2], p, own[3], p],
            4: [p, q], 5: [q, own[4], p], 6: [head, other[3]], 7: [head, tail, other[4]], 8: [own[1], head, tail, end]}
    docs = spark.createDataFrame([(k, "\n".join(parts), "x", "y", "z") for k, parts in rows.items()],
                                 "doc_id bigint, text string, gone string, doc string, _id string")
    got = {r.doc_id: r.text for r in line_overlap.remove_repeated_lines(docs).collect()}
    want = {1: rows[1], 2: [own[0], own[1]], 3: [own[2], own[3]], 4: [q], 5: [own[4]], 6: rows[6], 7: [tail, other[4]], 8: [own[1], end]}
    assert got == {k: "\n".join(parts) for k, parts in want.items()}


def test_common_lines_match_brute_force():
    rng = random.Random(9)
    for _ in range(400):
        size = [rng.randint(1, 6) for _ in range(5)]
        a, b = ([rng.randrange(5) for _ in range(rng.randint(0, 12))] for _ in range(2))
        want = {k for i in range(len(b)) for j in range(i + 1, len(b) + 1) if sum(size[x] for x in b[i:j]) >= 8
                and any(a[x:x + j - i] == b[i:j] for x in range(len(a))) for k in range(i, j)}
        assert line_overlap.common_lines(a, b, [size[x] for x in b], 8) == sorted(want)


def test_benchmark_passages_match_brute_force(spark, docs, no_docs, texts):
    items = [(1, " ".join(texts[7].split()[3:40])), (2, "A" * 400), (10, texts[56][5000:5400]), (4, None), (5, "?!"), (6, texts[7])]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    found = {r.doc_id: r for r in contamination.find(docs, benchmark).collect()}
    for k, text in texts.items():
        words = (text or "").lower().replace("\x00", " ").split()
        hit, owners = set(), set()
        for item, passage in items:
            own = (passage or "").lower().replace("?!", "").split()
            size = min(13, len(own))
            for a in range(len(own) - size + 1) if size else ():
                for b in range(len(words) - size + 1):
                    if words[b:b + size] == own[a:a + size]:
                        hit |= set(range(b, b + size))
                        owners.add(str(item))
        assert (found[k].n_words, found[k].n_hit, found[k].items) == (len(words), len(hit), sorted(owners)), k
    assert contamination.find(no_docs, benchmark).count() == 0
    nothing = contamination.find(docs, benchmark.where("item_id = 4")).collect()
    assert len(nothing) == len(texts) and not any(r.n_hit or r.items or r.runs for r in nothing)


def test_blocks_of_a_benchmark_change_nothing(spark, texts, monkeypatch):
    items = [(str(k), " ".join(texts[7].split()[k:k + 20])) for k in range(0, 40, 5)] + [(None, texts[3]), ("x", None)]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    rows = [(1, texts[7]), (1, texts[8]), (None, texts[7]), (None, texts[8]), (None, None), (2, texts[3]), (2, texts[3])]
    docs = spark.createDataFrame([(k, t, "x", "y") for k, t in rows], "doc_id bigint, text string, row string, doc string")

    def found():
        return [sorted(map(str, df.collect())) for df in (contamination.find(docs, benchmark), contamination.drop_contaminated(docs, benchmark))]

    whole = found()
    assert len(whole[0]) == 7 and len(whole[1]) == 3
    monkeypatch.setattr(contamination, "BLOCK_BYTES", 100)
    assert found() == whole


def test_word_probabilities(docs, no_docs, texts):
    model, vocabulary = word_classes.fit(docs.where("doc_id % 2 = 0"))
    learned = [w for k, t in texts.items() if k % 2 == 0 for w in [*(t or "").encode().lower().split(), None]]
    counts = {w: learned.count(w) for w in set(learned)}
    scale = len(learned) + len(counts) + 1
    for r in word_classes.score(docs, model, vocabulary).collect():
        tokens = [*(texts[r.doc_id] or "").encode().lower().split(), None]
        assert (r.n_tokens, r.n_known) == (len(tokens), sum(w in counts for w in tokens))
        assert r.base_score == pytest.approx(sum(np.log10((counts.get(w, 0) + 1) / scale) for w in tokens))
        assert r.score < 0
    assert word_classes.score(no_docs, *word_classes.fit(no_docs)).count() == 0


def test_rare_words_get_the_class_of_their_neighbours(spark, monkeypatch):
    monkeypatch.setattr(word_classes, "CLUSTERED_WORDS", 6)
    monkeypatch.setattr(word_classes, "FREQUENT_WORDS", 6)
    # the rare words all end in the same letter
    rows = [f"the {w}x runs" for w in "abcdefgh"] + [f"we {w}x them" for w in "ijklmnop"] + ["the cat runs", "we saw them"] * 9
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id bigint, text string")
    model, vocabulary = word_classes.fit(docs)
    found = {r.word: r["class"] for r in vocabulary.collect()}
    first, second = ({found[int(h)] for h in word_classes.tokens_of(pa.array([" ".join(f"{w}x" for w in part)])).words}
                     for part in ("abcdefgh", "ijklmnop"))
    assert len(first) == len(second) == 1 and first != second
    new = spark.createDataFrame([(1, "the ax runs"), (2, "the ix runs"), (None, "we ix them"), (None, "we ax them")], docs.schema)
    told = sorted((r.doc_id or 0, r.score) for r in word_classes.score(new, model, vocabulary).collect())
    assert len(told) == 4 and told[2][1] > told[3][1] and told[1][1] > told[0][1]


def test_languages_of_held_out_texts():
    rng = random.Random(2)
    make = {"aa": "abcdef", "bb": "defghi"}
    learned = [(k, _words(rng, 30, s)) for _ in range(20) for k, s in make.items()]
    model = language.fit(pa.array([t for _, t in learned]), [k for k, _ in learned])
    names, score, _ = model.identify(pa.array([_words(rng, 20, "abcdef"), _words(rng, 20, "defghi"), None, "12 %"]))
    assert list(names) == ["aa", "bb", "und", "und"] and score[0] > 0.5 and score[2] == 0
    assert list(language.fit(pa.array([], pa.string()), []).identify(pa.array(["a"]))[0]) == ["und"]


def test_toxic_word_in_a_long_text():
    rng = random.Random(3)
    rows = [(k % 2, _words(rng, 60) + (" zzyxzz" if k % 2 else "") + _words(rng, 60)) for k in range(80)]
    model = toxicity.fit(pa.array([t for _, t in rows]), np.array([y for y, _ in rows]), 0.5)
    score = model.score(pa.array([_words(rng, 300) + " zzyxzz " + _words(rng, 300), _words(rng, 600), None, ""]))
    assert score[0] > 0.5 > score[1] and (score[2:] < 0.5).all()


def test_quality_statistics_and_monotonic_trees():
    run = "a b c d e f g h"
    counts, _ = quality.statistics(pa.array([f"{run} x {run}", "é# é\n\né# é\n", None]))
    assert [c.tolist() for c in counts] == [[17, 4, 0], [17, 6, 0], [0, 2, 0], [0, 1, 0], [16, 0, 0]]
    rng = np.random.default_rng(0)
    x = rng.random((2000, 2))
    y = (x[:, 0] + 0.3 * np.sin(9 * x[:, 0]) + 0.2 * rng.random(2000) > 0.6).astype(int)
    trees = boosted_trees.fit(x, y, np.array([1, 0]))
    line = np.stack([np.linspace(0, 1, 200), np.full(200, 0.5)], 1)
    assert (np.diff(trees.probability(line)) >= -1e-9).all()
    assert ((trees.probability(x) > 0.5) == y).mean() > 0.9


def test_url_rules(spark):
    given = ["http://A.Example.NET/en/1?x", "https://notexample.net/en/", "http://example.com/de/#a", "http://x.org/fr/", "http://x.org/FR/",
             None, "no url", "", "http://"]
    pages = spark.createDataFrame(list(enumerate(given)), "page_id bigint, url string")
    got = [tuple(r)[1:5] for r in urls.judge(pages).orderBy("page_id").collect()]
    assert got[:4] == [("a.example.net", "/en/1", "example.net/en/", "allow"), ("notexample.net", "/en/", "net/", "block"),
                       ("example.com", "/de/", "example.com/de/", "block"), ("x.org", "/fr/", "org/fr/", "allow")]
    assert got[4][:3] == ("x.org", "/FR/", None)
    assert got[5:] == [("", "", None, "allow")] * 4


def test_urls_without_a_rule_are_judged_by_all_their_characters(spark):
    rng = random.Random(6)
    word = lambda letters: "".join(rng.choice(letters) for _ in range(rng.randint(6, 12)))
    good, bad = (lambda: word("aeioulmnr")), (lambda: word("xzqkvjw"))
    given = [f"http://{good()}.org/fr/{good()}?{good()}" for _ in range(150)] + [f"http://{bad()}.net/{bad()}?{bad()}" for _ in range(150)]
    # only what follows the question mark or the # tells these apart
    new = [f"http://abc.com/{mark}{part()}{part()}{part()}" for mark in "?#" for part in (good, bad) for _ in range(20)]
    odd = ["http://abc.com/" + "x" * 20000, "http://", None]
    pages = spark.createDataFrame(list(enumerate([*new, *odd, *given])), "page_id bigint, url string")
    rows = urls.judge(pages).orderBy("page_id").collect()
    assert [r.verdict for r in rows[:80]] == (["allow"] * 20 + ["block"] * 20) * 2
    assert [r.verdict for r in rows[80:83]] == ["block", "allow", "allow"]
    assert not any(r.verdict == "block" and r.rule is None and r.score <= 0 for r in rows)
    assert urls.judge(pages.limit(0)).count() == 0
