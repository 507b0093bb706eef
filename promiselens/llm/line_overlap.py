"""Removes passages of whole lines that an earlier document already has.

Two documents overlap when they share consecutive lines of at least
``LEAST_WORDS`` words together.  A line is deleted when it lies in such a run
that any document with a smaller id has too, wherever and however often it
stands there.  Texts are judged as they come in.

The shortest such runs, from every line on and up to every line, cover all
longer ones.  They are hashed; each hash ties the later documents that have it
to the first one only, so a passage that thousands of documents share makes one
pair for each of them.  The lines of both documents are then aligned with
patience diff: lines that are unique in both come first, in their longest
common order, and the gaps between them are aligned the same way.  Aligned
blocks of enough words are deleted from the later document.  Passages that
moved or repeat lie outside the common order; they are found by their runs.

Blank lines don't count and stay.  Null and empty texts, and texts that no
earlier document overlaps, stay as they are.  Repeats within a document stay.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promiselens.llm.rows import per_text, read_table, stored
from promiselens.llm.texts import SPACED, SpanHash, flat, mix, spans

LEAST_WORDS = 20


def align(a: Sequence[int], b: Sequence[int]) -> list[tuple[int, int]]:
    """Patience diff: pairs of equal lines, by number, in the order of both lists."""
    found: list[tuple[int, int]] = []
    todo = [(0, len(a), 0, len(b))]
    while todo:
        a0, a1, b0, b1 = todo.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            found.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            found.append((a1, b1))
        if a0 == a1 or b0 == b1:
            continue
        once_a, once_b = ({x for x, n in Counter(part).items() if n == 1} for part in (a[a0:a1], b[b0:b1]))
        place = {a[k]: k for k in range(a0, a1) if a[k] in once_a and a[k] in once_b}
        anchors = _longest_rise([(place[b[k]], k) for k in range(b0, b1) if b[k] in place])
        for x, y in anchors:
            todo.append((a0, x, b0, y))
            found.append((x, y))
            a0, b0 = x + 1, y + 1
        if anchors:
            todo.append((a0, a1, b0, b1))
    return sorted(found)


def _longest_rise(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest run of pairs, in the given order, whose first numbers rise."""
    tops: list[int] = []
    top_at: list[int] = []
    before = []
    for k, (x, _) in enumerate(pairs):
        pile = bisect_left(tops, x)
        before.append(top_at[pile - 1] if pile else -1)
        tops[pile:pile + 1] = [x]
        top_at[pile:pile + 1] = [k]
    rise = []
    k = top_at[-1] if top_at else -1
    while k >= 0:
        rise.append(pairs[k])
        k = before[k]
    return rise[::-1]


def shortest_runs(words: Sequence[int], least_words: int) -> list[tuple[int, int]]:
    """First line and end of the shortest runs of enough words, from every line on and up to every line."""
    before = [0, *accumulate(words)]
    found = set()
    for k in range(len(words)):
        end = bisect_left(before, before[k] + least_words)
        if end <= len(words):
            found.add((k, end))
        first = bisect_right(before, before[k + 1] - least_words) - 1
        if first >= 0:
            found.add((first, k + 1))
    return sorted(found)


def common_lines(earlier: Sequence[int], later: Sequence[int], words: Sequence[int],
                 least_words: int = LEAST_WORDS) -> list[int]:
    """Lines of the later document that lie in runs of at least ``least_words`` words that the earlier one has too."""
    gone: set[int] = set()
    block: list[tuple[int, int]] = []
    for x, y in [*align(earlier, later), (-1, -1)]:
        if block and (x, y) != (block[-1][0] + 1, block[-1][1] + 1):
            if sum(words[k] for _, k in block) >= least_words:
                gone.update(k for _, k in block)
            block = []
        block.append((x, y))

    known = set(earlier)
    left = [(a, b) for a, b in shortest_runs(words, least_words)
            if not gone.issuperset(range(a, b)) and known.issuperset(later[a:b])]
    if left:
        size = dict(zip(later, words, strict=True))  # lines that only the earlier document has are in no common run
        held = {tuple(earlier[a:b]) for a, b in shortest_runs([size.get(x, least_words) for x in earlier], least_words)}
        for a, b in left:
            if tuple(later[a:b]) in held:
                gone.update(range(a, b))
    return sorted(gone)


def _lines(texts: pa.Array, least_words: int) -> list:
    """Per text: hash, words and number of each line with words, and the hashes of its shortest runs of enough words."""
    data, offsets = flat(texts)
    word_starts, _, _ = spans(SPACED[data], offsets)
    starts, ends, _ = spans(data != 10, offsets)
    seen = np.append(np.searchsorted(word_starts, starts), len(word_starts))
    words = np.searchsorted(word_starts, ends) - seen[:-1]
    held = words > 0
    starts, ends, words = starts[held], ends[held], words[held]
    firsts = np.searchsorted(starts, offsets)
    hashes = SpanHash(data)(starts, ends)
    breaks = np.append(0, np.cumsum(data == 10))
    owner = np.repeat(np.arange(len(texts)), np.diff(firsts))
    number = breaks[starts] - breaks[offsets[owner]]
    # a run of lines is hashed like a text: sums of line hashes, weighted by their place in the run
    before = np.append(0, np.cumsum(words))
    line = np.arange(len(words))
    end = np.searchsorted(before, before[:-1] + least_words)
    first = np.searchsorted(before, before[1:] - least_words, "right") - 1
    onward, upward = end <= firsts[owner + 1], first >= firsts[owner]
    found = np.unique(np.stack([np.append(line[onward], first[upward]), np.append(end[onward], line[upward] + 1)], 1), axis=0)
    full, last = found[:, 0], found[:, 1]
    runs = np.zeros(len(full), np.uint64)
    step = 0
    while (more := full + step < last).any():
        runs[more] = mix(runs[more] * np.uint64(3) + hashes[full[more] + step])
        step += 1
    as_list = lambda edges, values: pa.ListArray.from_arrays(pa.array(edges.astype(np.int32)), pa.array(values))
    return [as_list(firsts, hashes.view(np.int64)), as_list(firsts, words.astype(np.int32)), as_list(firsts, number.astype(np.int32)),
            as_list(np.searchsorted(full, firsts), runs.view(np.int64))]


def repeated_lines(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``doc_id`` and ``gone``, the numbers of the lines to delete, counted from 0, for documents that lose any."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            gone = [[r["numbers"][k] for k in common_lines(r["earlier_lines"], r["lines"], r["words"], least_words)] for r in rows]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(gone, pa.list_(pa.int32()))], names=["doc_id", "gone"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    lines = stored(per_text(docs, "lines array<bigint>, words array<int>, numbers array<int>, runs array<bigint>",
                     lambda texts: _lines(texts, least_words)))
    runs = lines.select("doc_id", F.explode(F.array_distinct("runs")).alias("run"))
    first = (runs.groupBy(F.col("run").alias("known")).agg(F.min("doc_id").alias("earlier"), F.count("*").alias("n"))
             .where("n > 1").drop("n"))
    # null-safe keys give the first documents their own shuffle, so that adaptive execution can split a common passage
    pairs = runs.join(first, F.col("run").eqNullSafe(F.col("known"))).where("earlier < doc_id").select("doc_id", "earlier").distinct()
    both = (pairs.join(lines.select(F.col("doc_id").alias("earlier"), F.col("lines").alias("earlier_lines")), "earlier")
            .join(lines.drop("runs"), "doc_id").select("doc_id", "earlier_lines", "lines", "words", "numbers"))
    found = both.mapInArrow(run, f"doc_id {kind}, gone array<int>").where(F.size("gone") > 0)
    return found.groupBy("doc_id").agg(F.array_distinct(F.flatten(F.collect_list("gone"))).alias("gone"))


def remove_repeated_lines(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """The documents with all their columns, ``text`` without the repeated lines, and ``lines_removed``."""
    gone = repeated_lines(docs, least_words)
    # the document travels as one value, so that its columns may have any names
    joined = docs.select(F.col("doc_id"), F.struct("*").alias("doc")).join(gone, "doc_id", "left").select("doc", "gone")
    kept = F.array_join(F.filter(F.split("doc.text", "\n"), lambda line, k: ~F.array_contains("gone", k)), "\n")
    text = F.when(F.col("gone").isNull(), F.col("doc.text")).otherwise(kept)
    columns = [text.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns if c != "lines_removed"]
    return joined.select(*columns, F.coalesce(F.size("gone"), F.lit(0)).alias("lines_removed"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that an earlier one already has."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_lines(docs)
