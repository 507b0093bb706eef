"""Quality rules: fixed limits first, then boosted trees over document statistics.

A document fails the base rules when it has too few words or when too many of
its words lie in repeated passages.  The others are judged by gradient-boosted
trees that learned from labelled documents.  Symbols, repeated lines and
repeated passages can only lower the trees' verdict.

A null or empty text has no words and fails the base rules.  Without labelled
documents, the base rules decide alone.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promiselens.llm import boosted_trees
from promiselens.llm.boosted_trees import BoostedTrees
from promiselens.llm.rows import labelled_sample, one_array, per_text, read_table
from promiselens.llm.texts import SPACED, SpanHash, flat, mix, spans, totals

LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
#: The trees learn from at most so many labelled documents of each class.
SAMPLE_PER_CLASS = 6000
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_UPPER, _DIGIT = np.isin(np.arange(256), range(65, 91)), np.isin(np.arange(256), range(48, 58))
_MARKS = np.isin(np.arange(256), list(b".,;:!?"))
#: Directions of the features, in the order in which they are computed.
DIRECTION = np.array([0, 0, -1, -1, -1, 0, 0, 0, 0, 0])
STATISTICS = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"


def statistics(texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """The counts of ``STATISTICS``, and the features of the trees."""
    data, offsets = flat(texts)
    words = SPACED[data]
    starts, ends, firsts = spans(words, offsets)
    hashes = SpanHash(data)
    n_words = np.diff(firsts)
    chars = totals(words & ((data & 0xC0) != 0x80), offsets)
    symbols = totals(SYMBOLS[data], offsets)

    line_starts, line_ends, _ = spans(data != 10, offsets)
    filled = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[filled], line_ends[filled]
    owner = np.searchsorted(offsets, line_starts, "right") - 1
    _, first = np.unique(mix(hashes(line_starts, line_ends) + owner.astype(np.uint64)), return_index=True)
    lines = np.bincount(owner, minlength=len(texts))
    dup_lines = lines - np.bincount(owner[first], minlength=len(texts))

    word_hashes = hashes(starts, ends)
    owner = np.repeat(np.arange(len(texts)), n_words)
    repeated = _repeated(word_hashes, owner, firsts, REPEAT_WINDOW)
    n_repeated = totals(repeated, firsts)
    _, first = np.unique(mix(word_hashes + owner.astype(np.uint64)), return_index=True)
    distinct = np.bincount(owner[first], minlength=len(texts))

    count, size = np.maximum(n_words, 1), np.maximum(chars, 1)
    features = np.stack([
        np.log1p(n_words), chars / count, symbols / count, dup_lines / np.maximum(lines, 1), n_repeated / count,
        totals(_UPPER[data], offsets) / size, totals(_DIGIT[data], offsets) / size, totals(_MARKS[data], offsets) / count,
        distinct / np.sqrt(count), count / np.maximum(lines, 1)], 1)
    return [n_words, chars, symbols, dup_lines, n_repeated], features


def _repeated(hashes: np.ndarray, owner: np.ndarray, firsts: np.ndarray, window: int) -> np.ndarray:
    """Marks the words inside runs of ``window`` words (a power of two) that their text holds more than once."""
    runs, step = hashes, 1
    while step < window:
        runs = mix(runs[:-step] * np.uint64(3) + runs[step:]) if len(runs) > step else runs[:0]
        step *= 2
    last = firsts[owner + 1]
    begin = np.flatnonzero(np.arange(len(runs)) + window <= last[:len(runs)])
    _, which, n = np.unique(mix(runs[begin] + owner[begin].astype(np.uint64)), return_inverse=True, return_counts=True)
    begin = begin[n[which] > 1]
    edges = np.zeros(len(hashes) + 1, np.int64)
    edges[begin] += 1
    edges[begin + window] -= 1
    return np.cumsum(edges[:-1]) > 0


def fit_on(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> BoostedTrees:
    """Learns from a bounded sample; ``labels`` has ``doc_id`` and ``quality`` (0, 1 or null)."""
    marked = labels.select("doc_id", F.col("quality").cast("int").alias("label")).where("label in (0, 1)")
    counts = {r["label"]: r["count"] for r in marked.groupBy("label").count().collect()}
    sample = labelled_sample(docs, marked, per_class)
    y = sample["label"].to_numpy().astype(int)
    parts = [statistics(one_array(sample["text"].slice(k, 500)))[1] for k in range(0, len(y), 500)]
    x = np.concatenate(parts) if parts else np.zeros((0, len(DIRECTION)))
    trees = boosted_trees.fit(x, y, DIRECTION)
    if len(counts) < 2:
        return trees
    # the sample holds more of the rarer class than the corpus does
    drawn = np.log((y == 1).sum() / (y == 0).sum())
    return BoostedTrees(**{**vars(trees), "start": trees.start - drawn + np.log(counts[1] / counts[0])})


def judge(docs: DataFrame, trees: BoostedTrees) -> DataFrame:
    """Statistics, base rules and verdict of every document; ``quality`` is the trees' probability."""
    def verdict(texts: pa.Array) -> list:
        counts, features = statistics(texts)
        n_words, *_, repeated = counts
        failed = (n_words < LEAST_WORDS) | (100 * repeated > MOST_REPEATED_PERCENT * n_words)
        good = trees.probability(features) if len(trees.roots) else np.ones(len(texts))
        return [*counts, failed, ~failed & (good >= 0.5), good]

    return per_text(docs, f"{STATISTICS}, base_failed boolean, kept boolean, quality double", verdict)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judges the quality of every document."""
    docs = read_table(spark, data_dir, "documents")
    return judge(docs, fit_on(docs, read_table(spark, data_dir, "labels")))
