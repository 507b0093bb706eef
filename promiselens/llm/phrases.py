"""Finds the phrases of each language whose words belong together.

Texts are lower-cased (A to Z), cut into pieces at punctuation and line ends, and
the pieces into words at blanks and tabs.  All occurrences of phrases of up to
``LONGEST`` words are counted with suffix trees that are built in groups, each
small enough for one task's memory:

1. Words are counted.  A phrase can't be more frequent than its rarest word, so
   rare words end the suffixes around them.  They are known by a bit map of fixed
   size; where it takes a rare word for a frequent one, only work is lost.
2. Suffixes are parted by their first word.  A word with more occurrences than a
   group may hold is extended by the next one, and so on, until every such prefix
   fits.  Prefixes are dealt to as many groups as their occurrences fill.
3. A task sorts the suffixes of its group, cut after ``LONGEST`` words.  Equal
   beginnings are the nodes of the tree, and the count of a node is the total of
   the leaves under it.

A phrase's score compares how often it occurs with how often its two parts do;
of all places to cut it, the one with the lowest score counts.  Phrases that
nearly always stand within a certain longer one are left out.

A null language counts as ``und``, a null text as an empty one.  Repeated rows
count each.  Ties go to the more frequent phrase, then to the first in byte order.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from promiselens.llm.rows import one_array, read_table, stored
from promiselens.llm.texts import LOWER, SpanHash, cut, flat, mix, slices, spans, totals

LONGEST = 4
LEAST = 30
#: A phrase goes if a longer one around it has at least this share of its occurrences, in percent.
WITHIN_PERCENT = 80
TOP = 2_000
#: Factor that keeps scores whole.
SCALE = 2_000_000
#: Occurrences that one group may hold, and at which a prefix is extended.
GROUP = 250_000
#: Places of the bit map of frequent words, a power of two.
PLACES = 1 << 26
#: Parts in which a language's phrases are ranked first.
PARTS = 256

BREAK = np.zeros(256, bool)
BREAK[[ord(c) for c in ".,;:!?\n\x0b\x0c\r"]] = True
WORD = ~BREAK
WORD[[9, 32]] = False
_U = np.uint64


@dataclass(frozen=True)
class Words:
    """The words of a slice, with a hash of each in its language, and whether the next one is in the same piece."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    texts: np.ndarray
    keys: np.ndarray
    joined: np.ndarray


def words_of(texts: pa.Array, langs: np.ndarray) -> Words:
    """``langs`` holds a number for the language of each text."""
    data, offsets = flat(texts)
    data = LOWER[data]
    starts, ends, firsts = spans(WORD[data], offsets)
    owner = np.repeat(np.arange(len(texts)), np.diff(firsts))
    piece = np.append(0, np.cumsum(BREAK[data]))[starts]
    joined = np.zeros(len(starts), bool)
    joined[:-1] = (piece[1:] == piece[:-1]) & (owner[1:] == owner[:-1])
    # the factor tells the word "en" in German from the word "de" in English
    return Words(data, starts, ends, owner, mix(SpanHash(data)(starts, ends) * _U(3) + langs[owner]), joined)


def _language_numbers(langs: pa.Array) -> np.ndarray:
    data, offsets = flat(langs)
    return SpanHash(data)(offsets[:-1], offsets[1:])


def prefix_keys(keys: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` words from each word on; of no meaning where fewer are left."""
    out = keys.copy()
    for k in range(1, length):
        out[:-k] = mix(out[:-k] * _U(3) + keys[k:])
    return out


def _counted(docs: DataFrame, length: int, wanted: np.ndarray | None = None) -> DataFrame:
    """``lang``, ``key`` and ``n`` of the prefixes of ``length`` words; only those that continue a ``wanted`` one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            langs = part.column("lang")
            words = words_of(part.column("text"), _language_numbers(langs))
            at = np.flatnonzero(_room(words.joined, length))
            if wanted is not None:
                at = at[np.isin(prefix_keys(words.keys, length - 1)[at], wanted)]
            keys, first, n = np.unique(prefix_keys(words.keys, length)[at], return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([langs.take(pa.array(words.texts[at[first]])), pa.array(keys.view(np.int64)), pa.array(n)],
                                             names=["lang", "key", "n"])

    return docs.mapInArrow(run, "lang string, key bigint, n bigint").groupBy("lang", "key").agg(F.sum("n").alias("n"))


def _room(joined: np.ndarray, length: int) -> np.ndarray:
    """Whether ``length`` words of one piece begin at each word."""
    fits = np.ones(len(joined), bool)
    for k in range(length - 1):
        fits[len(fits) - k - 1:] = False
        fits[:len(fits) - k] &= joined[k:]
    return fits


def _frequent(counts: DataFrame, least: int) -> np.ndarray:
    """A bit for each place, set if a word with at least ``least`` occurrences falls on it."""
    place = F.col("key").bitwiseAND(PLACES - 1) + 1  # Spark's bit maps begin at 1
    maps = (counts.where(F.col("n") >= least).groupBy(F.bitmap_bucket_number(place).alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect())
    held = np.zeros(PLACES // 8, np.uint8)
    for bucket, bits in maps:
        held[(bucket - 1) * len(bits):bucket * len(bits)] = np.frombuffer(bits, np.uint8)
    return held


def _suffixes(docs: DataFrame, frequent: np.ndarray, heavy: list[np.ndarray], groups: int) -> DataFrame:
    """The suffixes of all pieces, cut after ``LONGEST`` words: those of a slice, language and ``part`` in one row.

    In ``suffixes`` each ends with a line end; ``n`` counts them.  Nodes of fewer
    than ``whole`` words are spread over several groups.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            langs = part.column("lang")
            numbers = _language_numbers(langs)
            words = words_of(part.column("text"), numbers)
            place = (words.keys & _U(PLACES - 1)).astype(np.int64)
            often = frequent[place >> 3] >> (place & 7).astype(np.uint8) & 1 > 0
            joined = words.joined & often
            joined[:-1] &= often[1:]
            # ``key`` covers the whole suffix, ``group`` the prefix that it is dealt by
            key = group = longer = words.keys
            size, whole = np.ones(len(often), np.int64), np.ones(len(often), np.int8)
            for length in range(2, LONGEST + 1):
                fits = _room(joined, length)
                split = np.zeros(len(often), bool)
                if len(heavy) > length - 2:
                    split = (size == length - 1) & np.isin(longer, heavy[length - 2])
                    whole[split] = length
                longer = prefix_keys(words.keys, length)
                key, group = np.where(fits, longer, key), np.where(split & fits, longer, group)
                size += fits
            at = np.flatnonzero(often)
            # a suffix and the same words with more after them differ in size
            _, first, n = np.unique(key[at] + size[at].astype(_U), return_index=True, return_counts=True)
            at, parts = at[first], mix(group[at[first]]) % _U(groups)
            order = np.lexsort((words.keys[at], numbers[words.texts[at]], parts))  # neighbours begin alike, so that they pack well
            at, n, parts = at[order], n[order], parts[order]
            lang = numbers[words.texts[at]]
            edges = np.append(np.flatnonzero(np.append(True, (parts[1:] != parts[:-1]) | (lang[1:] != lang[:-1]))[:len(at)]), len(at)).astype(np.int32)
            text = cut(words.data, words.starts, words.ends, 32)
            places = np.append(0, np.cumsum(words.ends - words.starts + 1))
            begins, ends = places[at], places[at + size[at]]
            bounds = np.append(0, np.cumsum(ends - begins))[edges].astype(np.int32)
            found = pa.Array.from_buffers(pa.binary(), len(edges) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(cut(text, begins, ends - 1, 10))])
            yield pa.RecordBatch.from_arrays(
                [pa.array(parts[edges[:-1]].astype(np.int32)), langs.take(pa.array(words.texts[at[edges[:-1]]])), found,
                 pa.ListArray.from_arrays(pa.array(edges), pa.array(n.astype(np.int32))),
                 pa.ListArray.from_arrays(pa.array(edges), pa.array(whole[at]))], names=["part", "lang", "suffixes", "n", "whole"])

    return docs.mapInArrow(run, "part int, lang string, suffixes binary, n array<int>, whole array<tinyint>")


def tree_nodes(group: pa.Table, least: int) -> pa.Table:
    """``lang``, ``phrase`` and ``n`` of the nodes of one group; spread ones always, others from ``least`` occurrences on."""
    group = group.combine_chunks()
    data, offsets = flat(one_array(group["suffixes"]))
    stops = np.flatnonzero(data == 10)
    starts, ends, _ = spans((data != 32) & (data != 10), offsets)
    firsts = np.append(0, np.searchsorted(starts, stops))
    hashes, sizes = SpanHash(data)(starts, ends), np.diff(firsts)
    rows = np.searchsorted(offsets, stops, "right") - 1
    levels = [_language_numbers(one_array(group["lang"]))[rows]]
    for k in range(LONGEST):
        level = np.zeros(len(sizes), _U)
        level[sizes > k] = hashes[firsts[:-1][sizes > k] + k]
        levels.append(level)
    order = np.lexsort(levels[::-1])
    counts, whole = (one_array(group[c]).flatten().to_numpy()[order] for c in ("n", "whole"))
    new = np.arange(len(order)) == 0
    found = []
    for k, level in enumerate(levels):
        level = level[order]
        new[1:] |= level[1:] != level[:-1]
        if k:
            begins = np.flatnonzero(new)
            n = totals(counts, np.append(begins, len(order)))
            kept = (sizes[order[begins]] >= k) & ((n >= least) | (whole[begins] > k))
            found.append((order[begins[kept]], np.full(kept.sum(), k), n[kept]))
    suffix, length, n = (np.concatenate(x) for x in zip(*found, strict=True))
    begin, end = starts[firsts[suffix]], ends[firsts[suffix] + length - 1]
    phrases = [data[a:b].tobytes().decode() for a, b in zip(begin.tolist(), end.tolist(), strict=True)]
    return pa.table({"lang": group["lang"].take(pa.array(rows[suffix])), "phrase": pa.array(phrases, pa.string()), "n": n})


def count_phrases(docs: DataFrame, least: int = LEAST, group: int = GROUP) -> tuple[DataFrame, DataFrame]:
    """``lang``, ``phrase`` and ``n`` of all phrases with at least ``least`` occurrences; and ``lang`` and ``n``, its words."""
    docs = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text"))
    counts = stored(_counted(docs, 1))
    per_lang = stored(counts.groupBy("lang").agg(F.sum("n").alias("n")))
    total = per_lang.agg(F.sum("n")).first()[0] or 0
    heavy: list[np.ndarray] = []
    longer = counts
    while len(heavy) < LONGEST - 1:
        # no more prefixes than there are groups can be this frequent
        keys = longer.where(F.col("n") > group).select("key").toArrow()["key"].to_numpy().view(_U)
        if not len(keys):
            break
        heavy.append(np.sort(keys))
        if len(heavy) < LONGEST - 1:
            longer = _counted(docs, len(heavy) + 1, heavy[-1])
    groups = -(-total // group) or 1
    nodes = (_suffixes(docs, _frequent(counts, least), heavy, groups).groupBy("part")
             .applyInArrow(lambda t: tree_nodes(t, least), "lang string, phrase string, n bigint"))
    # nodes above a split prefix are in several groups
    return nodes.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least), per_lang


def collocations(docs: DataFrame, top: int = TOP, least: int = LEAST, group: int = GROUP) -> DataFrame:
    """The ``top`` phrases of two or more words of each language.

    ``a`` counts the phrase, ``l`` and ``r`` its parts, ``n`` all words of the language.
    """
    phrases, per_lang = count_phrases(docs, least, group)
    phrases = stored(phrases)
    words = F.split("phrase", " ")
    long = phrases.where(F.instr("phrase", " ") > 0).select("lang", "phrase", F.col("n").alias("a"), words.alias("words"))
    joined = lambda first, n: F.array_join(F.slice("words", first, n), " ")
    size = F.size("words")

    cuts = long.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), size - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", joined(F.lit(1), F.col("k")).alias("first"), joined(F.col("k") + 1, size - F.col("k")).alias("rest"))
    parts = lambda name, n: phrases.select("lang", F.col("phrase").alias(name), F.col("n").alias(n))
    # products may pass 64 bits
    score = F.expr(f"{SCALE} * cast(a AS decimal(20, 0)) DIV (cast(l AS decimal(20, 0)) + r)")
    scored = (cuts.join(parts("first", "l"), ["lang", "first"]).join(parts("rest", "r"), ["lang", "rest"])
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")))

    places = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda n: F.transform(
        F.sequence(F.lit(1), size - n + 1), lambda k: F.array_join(F.slice("words", k, n), " "))))
    around = long.where(size > 2).select("lang", F.explode(places).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("around"))
    own = (scored.join(around, ["lang", "phrase"], "left")
           .where(F.col("around").isNull() | F.expr(f"100 * cast(around AS decimal(20, 0)) < {WITHIN_PERCENT} * cast(a AS decimal(20, 0))"))
           .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    best = [F.desc("score"), F.desc("a"), "phrase"]
    part = F.pmod(F.xxhash64("phrase"), F.lit(PARTS))
    first = own.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*best))).where(F.col("rank") <= top)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best))).where(F.col("rank") <= top)
    return ranked.join(per_lang, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def top_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language of the documents whose words belong together most."""
    return collocations(read_table(spark, data_dir, "documents"))
