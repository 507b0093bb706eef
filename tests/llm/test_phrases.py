"""Phrases of made-up texts against a count of all of them."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from promiselens.llm.phrases import collocations

SCHEMA = "doc_id bigint, text string, lang string, phrase string, n string"


def expected(rows, top, least):
    found = defaultdict(Counter)
    words_of = Counter()
    for text, lang in rows:
        lang = lang if lang is not None else "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            words_of[lang] += len(words)
            for k in range(len(words)):
                for size in range(1, min(4, len(words) - k) + 1):
                    found[lang][tuple(words[k:k + size])] += 1
    result = []
    for lang, counts in found.items():
        long = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        kept = []
        for p, a in long.items():
            if any(100 * b >= 80 * a and any(q[k:k + len(p)] == p for k in range(len(q) - len(p) + 1))
                   for q, b in long.items() if len(q) > len(p)):
                continue
            score, _, l, r = min((2_000_000 * a // (counts[p[:k]] + counts[p[k:]]), k, counts[p[:k]], counts[p[k:]]) for k in range(1, len(p)))
            kept.append((-score, -a, " ".join(p).encode(), l, r))
        result += [(lang, rank, p.decode(), -a, l, r, words_of[lang], -score) for rank, (score, a, p, l, r) in enumerate(sorted(kept)[:top], 1)]
    return sorted(result)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    words = ["the", "The", "of", "new", "york", "city", "é", "x\x01", "b" * 300, "an", "z\U0001F600"]
    texts = [("".join(rng.choice(words[:rng.randint(3, 11)]) + rng.choice([" ", " ", "  ", "\t", ". ", "\n"]) for _ in range(rng.randint(1, 60))),
              rng.choice(["en", "en", "fr", None, "und", ""])) for _ in range(300)]
    return [*texts, *[("new york city hall", "en")] * 40, (None, "en"), ("", None), (" . ", "de"), ("word " * 5000, "fr")]


# a small group makes frequent words, pairs and triples be split over several groups
@pytest.mark.parametrize("group", [1_000_000, 60])
def test_phrases_match_brute_force(spark, rows, group):
    docs = spark.createDataFrame([(k, t, lang, "x", "y") for k, (t, lang) in enumerate(rows)], SCHEMA).repartition(3)
    found = collocations(docs, top=25, least=6, group=group)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(tuple(r) for r in found.collect()) == expected(rows, 25, 6)


def test_words_that_name_languages(spark):
    rows = [("de en de de", "en"), ("en en de fr", "de"), ("de en und", None)] * 5
    docs = spark.createDataFrame([(k, t, lang, "x", "y") for k, (t, lang) in enumerate(rows)], SCHEMA).coalesce(1)
    assert sorted(tuple(r) for r in collocations(docs, top=25, least=3).collect()) == expected(rows, 25, 3)


def test_no_documents(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0
