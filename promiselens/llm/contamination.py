"""Finds benchmark passages in documents with the Wu-Manber multi-pattern search.

Texts and benchmark items are lower-cased (A to Z) and cut into words of
letters, digits and characters beyond ASCII.  Every run of ``WINDOW`` words of
an item is a pattern; a shorter item is one pattern as a whole.  A search
looks at blocks of two words: a shift table says how far the window may jump
when the block under its end can't end a pattern, the hash of a pattern's last
block picks the patterns worth testing, and each of these is compared with the
text itself.

All texts of a slice are searched at the same time, each with its own window.
Benchmarks of any size are worked off in blocks of items, each block against
all documents; the result is the same for any size of blocks.

A null text, or one without words, matches nothing and isn't contaminated;
items without words are never found.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from promiselens.llm.rows import per_text, read_table, stored, where_text
from promiselens.llm.texts import ALPHANUMERIC, LOWER, SpanHash, flat, mix, spans, totals

WINDOW = 13
#: A document is contaminated when at least this share of its words, in percent, lies in benchmark passages.
SHARE_PERCENT = 5
#: What a search tells about a text.
KINDS = "n_words bigint, n_hit bigint, items array<string>, runs array<struct<first:bigint,last:bigint>>"
#: Bytes of benchmark text that one search looks for.
BLOCK_BYTES = 8 << 20
TABLE_BITS = 18
#: A text's windows are searched in stretches of at most this many words.
STRETCH = 1024


@dataclass(frozen=True)
class Words:
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray
    hashes: np.ndarray

    def run(self, first: int, n: int) -> bytes:
        """The given words, joined by blanks."""
        return b" ".join(self.data[s:e].tobytes() for s, e in
                         zip(self.starts[first:first + n].tolist(), self.ends[first:first + n].tolist(), strict=True))


def words_of(texts: pa.Array) -> Words:
    data, offsets = flat(texts)
    data = LOWER[data]
    starts, ends, firsts = spans(ALPHANUMERIC[data], offsets)
    return Words(data, starts, ends, firsts, SpanHash(data)(starts, ends))


def _blocks(hashes: np.ndarray, n: int) -> np.ndarray:
    """At each word, the hash of the ``n`` (1 or 2) words that end there."""
    if n == 1:
        return hashes
    out = hashes.copy()
    out[1:] = mix(hashes[:-1] * np.uint64(3) + hashes[1:])
    return out


@dataclass(frozen=True)
class Patterns:
    """Patterns of one length, ready to be searched for."""

    length: int
    texts: list[bytes]
    items: list[list[str]]
    shift: np.ndarray
    last: np.ndarray

    @classmethod
    def build(cls, length: int, found: dict[bytes, list[str]], hashes: dict[bytes, np.ndarray]) -> Patterns:
        n = min(2, length)
        blocks = np.array([_blocks(hashes[t], n) for t in found])
        order = np.argsort(blocks[:, -1], kind="stable")
        texts = list(found)
        shift = np.full(1 << TABLE_BITS, length - n + 1, np.int64)
        for at in range(n - 1, length):
            np.minimum.at(shift, _slot(blocks[:, at]), length - 1 - at)
        return cls(length, [texts[k] for k in order], [found[texts[k]] for k in order], shift, blocks[order, -1])

    def occurrences(self, words: Words) -> Iterator[tuple[int, int]]:
        """First word and pattern number of every occurrence."""
        blocks = _blocks(words.hashes, min(2, self.length))
        jumps = self.shift[_slot(blocks)]
        low, high = words.firsts[:-1] + self.length - 1, words.firsts[1:]
        n = np.maximum(-(-(high - low) // STRETCH), 0)
        at = np.repeat(low, n) + (np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)) * STRETCH
        stop = np.minimum(at + STRETCH, np.repeat(high, n))
        ends = []
        while len(at):
            jump = jumps[at]
            ends.append(at[jump == 0])
            at = at + np.maximum(jump, 1)
            inside = at < stop
            at, stop = at[inside], stop[inside]
        end = np.concatenate(ends) if ends else np.zeros(0, np.int64)
        left = np.searchsorted(self.last, blocks[end], "left")
        right = np.searchsorted(self.last, blocks[end], "right")
        for e, a, b in zip(end[right > left].tolist(), left[right > left].tolist(), right[right > left].tolist(), strict=True):
            text = words.run(e - self.length + 1, self.length)
            for k in range(a, b):
                if self.texts[k] == text:
                    yield e - self.length + 1, k


def _slot(blocks: np.ndarray) -> np.ndarray:
    return (blocks >> np.uint64(64 - TABLE_BITS)).astype(np.int64)


def patterns_of(items: list[tuple[str, str | None]], window: int = WINDOW) -> list[Patterns]:
    """The search tables of a block of benchmark items, one for each pattern length."""
    words = words_of(pa.array([text for _, text in items], pa.string()))
    found: dict[int, dict[bytes, list[str]]] = defaultdict(dict)
    hashes: dict[bytes, np.ndarray] = {}
    for (item, _), first, last in zip(items, words.firsts[:-1].tolist(), words.firsts[1:].tolist(), strict=True):
        size = min(window, last - first)
        for at in range(first, last - size + 1) if size else ():
            text = words.run(at, size)
            hashes[text] = words.hashes[at:at + size]
            owners = found[size].setdefault(text, [])
            if item not in owners:
                owners.append(item)
    return [Patterns.build(size, texts, hashes) for size, texts in sorted(found.items())]


def search(texts: pa.Array, patterns: list[Patterns]) -> tuple[np.ndarray, np.ndarray, pa.Array, pa.Array]:
    """Per text: its words, those inside occurrences, the items found, and the runs of words hit."""
    words = words_of(texts)
    edge = np.zeros(len(words.starts) + 1, np.int64)
    n = len(texts)
    items: list[set[str]] = [set() for _ in range(n)]
    for p in patterns:
        found = list(p.occurrences(words))
        if found:
            first = np.array([f for f, _ in found])
            np.add.at(edge, first, 1)
            np.add.at(edge, first + p.length, -1)
            for text, (_, k) in zip((np.searchsorted(words.firsts, first, "right") - 1).tolist(), found, strict=True):
                items[text].update(p.items[k])
    hit = np.cumsum(edge[:-1]) > 0
    runs: list[list[dict]] = [[] for _ in range(n)]
    starts, ends, firsts = spans(hit, words.firsts)
    for text in np.flatnonzero(np.diff(firsts)).tolist():
        runs[text] = [{"first": s - words.firsts[text], "last": e - words.firsts[text]} for s, e in
                      zip(starts[firsts[text]:firsts[text + 1]], ends[firsts[text]:firsts[text + 1]], strict=True)]
    run = pa.struct([("first", pa.int64()), ("last", pa.int64())])
    return (np.diff(words.firsts), totals(hit, words.firsts), pa.array([sorted(i) for i in items], pa.list_(pa.string())),
            pa.array(runs, pa.list_(run)))


def blocks_of(benchmark: DataFrame, limit: int) -> Iterator[list[tuple[str, str | None]]]:
    """All items, those of about ``limit`` bytes at a time; at least one list, which may be empty."""
    held, size, given = [], 0, False
    for item, text in benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string")).toLocalIterator():
        held.append((item or "", text))
        size += len(text or "")
        if size >= limit:
            yield held
            held, size, given = [], 0, True
    if held or not given:
        yield held


def _search_rows(rows: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``row`` and what ``find`` tells, for every row of ``rows``, which have a ``row`` number and a ``text``.

    The search tables of one block are on their way at a time: its occurrences
    are stored before those of the next block are built.
    """
    parts = []
    for items in blocks_of(benchmark, BLOCK_BYTES):
        patterns = patterns_of(items)
        found = per_text(rows, KINDS, lambda texts, p=patterns: list(search(texts, p)), id_column="row")
        parts.append(stored(found if not parts else found.where("n_hit > 0")))
    joined = reduce(DataFrame.union, parts).groupBy("row").agg(
        F.max("n_words").alias("n_words"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        F.array_sort(F.flatten(F.collect_list("runs"))).alias("runs"))
    def joined_up(runs: Column, run: Column) -> Column:
        last = F.get(runs, F.size(runs) - 1)
        longer = F.struct(last["first"].alias("first"), F.greatest(last["last"], run["last"]).alias("last"))
        return F.when(last["last"] >= run["first"], F.concat(F.slice(runs, 1, F.size(runs) - 1), F.array(longer))).otherwise(
            F.concat(runs, F.array(run)))

    joined = joined.withColumn("runs", F.aggregate("runs", F.slice("runs", 1, 0), joined_up))
    hit = F.aggregate("runs", F.lit(0).cast("long"), lambda n, run: n + run["last"] - run["first"])
    return joined.select("row", "n_words", hit.alias("n_hit"), "items", "runs")


def _only_block(benchmark: DataFrame) -> list[Patterns] | None:
    """The search tables of a benchmark that fits in one block; then no rows need to be stored."""
    blocks = blocks_of(benchmark, BLOCK_BYTES)
    first = next(blocks)
    return patterns_of(first) if next(blocks, None) is None else None


def find(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_hit``, the ``items`` found (sorted) and the ``runs`` of words hit.

    A run counts words from 0 and ends before ``last``.  Every row has a result
    of its own, whatever its id.
    """
    patterns = _only_block(benchmark)
    if patterns is not None:
        return per_text(docs, KINDS, lambda texts: list(search(texts, patterns)))
    rows = stored(docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row")))
    return rows.select("doc_id", "row").join(_search_rows(rows, benchmark), "row").drop("row")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, with all their columns, that aren't contaminated."""
    patterns = _only_block(benchmark)
    if patterns is not None:
        def clean(texts: pa.Array) -> np.ndarray:
            n_words, n_hit, *_ = search(texts, patterns)
            return (n_hit == 0) | (100 * n_hit < SHARE_PERCENT * n_words)
        return where_text(docs, clean)
    rows = stored(docs.select(F.struct("*").alias("doc"), "text", F.monotonically_increasing_id().alias("row")))
    found = _search_rows(rows, benchmark).where(_contaminated())
    return rows.join(found.select("row"), "row", "left_anti").select("doc.*")


def _contaminated() -> Column:
    return (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= SHARE_PERCENT * F.col("n_words"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document lies in passages of the benchmark, and of which items."""
    found = find(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
                        _contaminated().alias("contaminated"), "items")
