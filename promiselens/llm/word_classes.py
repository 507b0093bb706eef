"""Text scores from a class-based bigram model (Brown et al.) of the corpus.

Every word belongs to a class.  A text's probability is that of its classes,
each given the one before, times that of each word within its class.  The most
frequent words get their classes by exchange clustering: each word in turn
moves to the class that raises the likelihood of the corpus most, until none
moves.  Every other word then gets the class under which its neighbours, over
all its occurrences, are likeliest.  As neighbours, words without a class yet
are told apart by their last byte.  A word never seen counts to the class with
the most words seen once.

All counts cover every text that may be learned from, and live with the classes
in a table as large as the vocabulary.  Only the most frequent words travel to
the tasks; the rare ones of each text look up theirs in a join.

Texts are lower-cased (A to Z), cut at white space, and closed by one end
mark, which counts as a token.  A null text is its end mark alone.  Words are
told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from promiselens.llm.rows import read_table, stored
from promiselens.llm.texts import LOWER, SPACED, SpanHash, flat, mix, slices, spans, totals

#: Words that travel to every task, and those of them that are clustered by exchange.
FREQUENT_WORDS = 200_000
CLUSTERED_WORDS = 600
CLUSTERS = 40
ENDINGS = 16
ROUNDS = 8
#: Distinct words that a task counts before it hands them on.
HELD_WORDS = 1_000_000
#: Weight of a class's overall share against each time the class before was seen.
BACKOFF = 10.0
#: Stands for the class of a word that is still to be looked up.
OPEN = 255


@dataclass(frozen=True)
class Tokens:
    """The words of a slice: hash and ending class of each, and the first word of each text."""

    words: np.ndarray
    endings: np.ndarray
    firsts: np.ndarray


def tokens_of(texts: pa.Array) -> Tokens:
    data, offsets = flat(texts)
    data = LOWER[data]
    starts, ends, firsts = spans(SPACED[data], offsets)
    return Tokens(SpanHash(data)(starts, ends).view(np.int64), data[ends - 1] % ENDINGS if len(ends) else ends, firsts)


def _tally(docs: DataFrame, marks_of: Callable[[Tokens], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """``word`` (hash), ``mark`` and ``n``: how often words have each mark, in several rows to be added up."""
    def merged(held: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
        words, marks, n = (np.concatenate(x) for x in zip(*held, strict=True))
        keys = mix(words.view(np.uint64) + marks.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        _, first, which = np.unique(keys, return_index=True, return_inverse=True)
        return words[first], marks[first], np.bincount(which, n, len(first)).astype(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        for part in slices(batches):
            words, marks = marks_of(tokens_of(part.column("text")))
            held.append(merged([(words, marks, np.ones(len(words)))]))
            if sum(len(h[0]) for h in held) > HELD_WORDS:
                held = [merged(held)]
                if len(held[0][0]) > HELD_WORDS // 2:
                    yield row(held.pop())
        if held:
            yield row(merged(held))

    def row(counted: tuple[np.ndarray, ...]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counted[0]), pa.array(counted[1].astype(np.int32)), pa.array(counted[2])],
                                          names=["word", "mark", "n"])

    return docs.select(F.col("text").cast("string").alias("text")).mapInArrow(run, "word bigint, mark int, n bigint")


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` (hash) and ``n`` over all texts."""
    return _tally(docs, lambda t: (t.words, np.zeros(len(t.words), np.int64))).groupBy("word").agg(F.sum("n").alias("n"))


def count_pairs(docs: DataFrame, clustered: np.ndarray) -> np.ndarray:
    """How often each symbol follows each other one, over all texts.

    Symbols are the clustered words (sorted hashes), then the endings, then the
    text's end, which also comes before the first word.
    """
    size = len(clustered) + ENDINGS + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.zeros(size * size, np.int64)
        for part in slices(batches):
            t = tokens_of(part.column("text"))
            before, after = _steps(_symbols(t, clustered), t.firsts, size - 1)
            pairs += np.bincount(before * size + after, minlength=size * size)
        seen = np.flatnonzero(pairs)
        yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int32)), pa.array(pairs[seen])], names=["pair", "n"])

    counted = (docs.select(F.col("text").cast("string").alias("text")).mapInArrow(run, "pair int, n bigint")
               .groupBy("pair").agg(F.sum("n").alias("n")).toArrow())
    pairs = np.zeros(size * size)
    pairs[counted["pair"].to_numpy()] = counted["n"].to_numpy()
    return pairs.reshape(size, size)


def _symbols(t: Tokens, clustered: np.ndarray) -> np.ndarray:
    symbols = len(clustered) + t.endings.astype(np.int64)
    if len(clustered):
        at = np.minimum(np.searchsorted(clustered, t.words), len(clustered) - 1)
        symbols = np.where(clustered[at] == t.words, at, symbols)
    return symbols


def _steps(symbols: np.ndarray, firsts: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Each token with the one before it, text by text, from the first word to the end mark."""
    closed = np.insert(symbols, firsts[1:], end)
    return np.concatenate([[end], closed[:-1]]), closed


def exchange(pairs: np.ndarray, words: int, clusters: int = CLUSTERS, rounds: int = ROUNDS) -> np.ndarray:
    """A class for every symbol; the first ``words`` are clustered, the others keep one each."""
    clusters = max(1, min(clusters, words))
    others = len(pairs) - words
    owner = np.concatenate([np.arange(words) % clusters, clusters + np.arange(others)])
    size = clusters + others

    def gain(x: np.ndarray, more: np.ndarray) -> np.ndarray:
        return _xlogx(x + more) - _xlogx(x)

    table = np.zeros((size, size))
    np.add.at(table, (owner[:, None], owner[None, :]), pairs)
    for _ in range(rounds):
        moved = False
        for w in range(words):
            old, self_n = owner[w], pairs[w, w]
            after, before = np.bincount(owner, pairs[w], size), np.bincount(owner, pairs[:, w], size)
            after[old] -= self_n
            before[old] -= self_n
            table[old] -= after
            table[:, old] -= before
            table[old, old] -= self_n
            rows, columns = table[:clusters], table.T[:clusters]
            own = np.arange(clusters)
            alone = table[own, own]
            told = (gain(rows, after).sum(1) + gain(columns, before).sum(1)
                    - gain(alone, after[own]) - gain(alone, before[own]) + gain(alone, after[own] + before[own] + self_n)
                    - gain(rows.sum(1), after.sum() + self_n) - gain(columns.sum(1), before.sum() + self_n))
            best = int(told.argmax())
            best = best if told[best] > told[old] + 1e-6 else int(old)
            moved |= best != old
            owner[w] = best
            table[best] += after
            table[:, best] += before
            table[best, best] += self_n
        if not moved:
            break
    return owner


def _xlogx(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def _chances(table: np.ndarray) -> np.ndarray:
    """Per class, the log10 probability of each class after it."""
    share = (table.sum(0) + 1) / (table.sum() + len(table))
    return np.log10((table + BACKOFF * share) / (table.sum(1, keepdims=True) + BACKOFF))


def class_words(docs: DataFrame, clustered: np.ndarray, owner: np.ndarray, pairs: np.ndarray) -> DataFrame:
    """``word``, ``n`` and ``class`` of every word: that of ``owner`` for clustered ones, else the likeliest."""
    size, clusters, end = int(owner.max()) + 1, int(owner[len(clustered)]), int(owner[-1])
    table = np.zeros((size, size))
    np.add.at(table, (owner[:, None], owner[None, :]), pairs)
    told = np.concatenate([_chances(table.T)[:clusters], _chances(table)[:clusters]], 1).T

    def neighbours(t: Tokens) -> tuple[np.ndarray, np.ndarray]:
        before, closed = _steps(owner[_symbols(t, clustered)], t.firsts, end)
        at = np.arange(len(t.words)) + np.repeat(np.arange(len(t.firsts) - 1), np.diff(t.firsts))
        return np.tile(t.words, 2), np.concatenate([before[at], size + closed[at + 1]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, seen = batch.column("word").to_numpy(), batch.column("seen")
            which = np.repeat(np.arange(len(words)), np.diff(seen.offsets.to_numpy()))
            seen = seen.flatten()
            counts = np.bincount(which * 2 * size + seen.field("mark").to_numpy(), seen.field("n").to_numpy(),
                                 len(words) * 2 * size).reshape(-1, 2 * size)
            best = (counts @ told).argmax(1)
            if len(clustered):
                at = np.minimum(np.searchsorted(clustered, words), len(clustered) - 1)
                best = np.where(clustered[at] == words, owner[at], best)
            yield pa.RecordBatch.from_arrays([batch.column("word"), pa.array(counts[:, :size].sum(1).astype(np.int64)),
                                              pa.array(best.astype(np.int32))], names=["word", "n", "class"])

    seen = _tally(docs, neighbours).groupBy("word", "mark").agg(F.sum("n").alias("n"))
    return seen.groupBy("word").agg(F.collect_list(F.struct("mark", "n")).alias("seen")).mapInArrow(
        run, "word bigint, n bigint, class int")


@dataclass(frozen=True)
class FrequentWords:
    """Sorted hashes, counts and classes of the frequent words; ``unseen`` is the class of words never seen."""

    words: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    unseen: int


@dataclass(frozen=True)
class ClassModel:
    """``steps`` are the log10 probabilities of a class after another; the last class is the text's end.

    ``scale`` is the log10 of what each class's word counts are divided by.
    """

    frequent: FrequentWords
    steps: np.ndarray
    scale: np.ndarray
    texts: int
    tokens: int
    types: int


def _look_up(docs: DataFrame, frequent: FrequentWords, vocabulary: DataFrame) -> DataFrame:
    """Per text: ``codes``, a byte with the class of each word, and what is ``found`` of those still open."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            rows, ids, t = part.column("row"), part.column("doc_id"), tokens_of(part.column("text"))
            n = len(rows)
            counts, codes = np.zeros(len(t.words), np.int64), np.full(len(t.words), OPEN, np.uint8)
            if len(frequent.words):
                at = np.minimum(np.searchsorted(frequent.words, t.words), len(frequent.words) - 1)
                same = frequent.words[at] == t.words
                counts[same], codes[same] = frequent.counts[at[same]], frequent.classes[at[same]]
            text = pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer(t.firsts.astype(np.int32)), pa.py_buffer(codes)])
            # a text has no word to look up; its own number spreads the texts over the join's tasks
            yield pa.RecordBatch.from_arrays(
                [rows, ids, rows, text, pa.array(totals(codes != OPEN, t.firsts)),
                 pa.array(totals(np.log10(counts + 1.0), t.firsts)), pa.nulls(n, pa.list_(pa.int32()))], names=names)
            rare = np.flatnonzero(codes == OPEN)
            owner = np.repeat(np.arange(n), np.diff(t.firsts))[rare]
            order = np.lexsort((t.words[rare], owner))
            owner, rare = owner[order], rare[order]
            words = t.words[rare]
            new = np.flatnonzero(np.append(True, (owner[1:] != owner[:-1]) | (words[1:] != words[:-1]))[:len(words)])
            places = pa.ListArray.from_arrays(pa.array(np.append(new, len(words)).astype(np.int32)),
                                              pa.array((rare - t.firsts[owner]).astype(np.int32)))
            none = len(new)
            yield pa.RecordBatch.from_arrays(
                [rows.take(pa.array(owner[new])), pa.nulls(none, ids.type), pa.array(words[new]), pa.nulls(none, pa.binary()),
                 pa.nulls(none, pa.int64()), pa.nulls(none, pa.float64()), places], names=names)

    names = ["row", "doc_id", "word", "codes", "n_known", "told", "places"]
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.col("text").cast("string").alias("text"))
    rows = texts.mapInArrow(run, f"row bigint, doc_id {kind}, word bigint, codes binary, n_known bigint, told double, places array<int>")
    found = F.when(F.col("places").isNotNull(), F.struct("places", F.coalesce("class", F.lit(frequent.unseen)).alias("class"),
                                                         F.coalesce("n", F.lit(0)).alias("n")))
    first = [F.first(c, True).alias(c) for c in ("doc_id", "codes", "n_known", "told")]
    known = vocabulary.withColumnRenamed("word", "known")
    looked_up = rows.join(known, (F.col("word") == F.col("known")) & F.col("places").isNotNull(), "left")
    return looked_up.groupBy("row").agg(*first, F.collect_list(found).alias("found"))


def _filled(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Classes of all words, the first word of each text, and per text the known words and the log10 of their counts."""
    codes, firsts = flat(part.column("codes"))
    codes = codes.astype(np.int64)
    lists = part.column("found")
    owner, found = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy())), lists.flatten()
    places = found.field("places")
    times, n = np.diff(places.offsets.to_numpy()), found.field("n").to_numpy()
    codes[np.repeat(firsts[owner], times) + places.flatten().to_numpy()] = np.repeat(found.field("class").to_numpy(), times)
    known = part.column("n_known").to_numpy() + np.bincount(owner, times * (n > 0), len(lists)).astype(np.int64)
    return codes, firsts, known, part.column("told").to_numpy() + np.bincount(owner, times * np.log10(n + 1.0), len(lists))


def _class_pairs(looked_up: DataFrame, size: int) -> np.ndarray:
    """How often each class follows each other one; the last is the text's end."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.zeros(size * size, np.int64)
        for part in slices(batches, "codes"):
            codes, firsts, *_ = _filled(part)
            before, after = _steps(codes, firsts, size - 1)
            pairs += np.bincount(before * size + after, minlength=size * size)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size * size, dtype=np.int32)), pa.array(pairs)], names=["pair", "n"])

    counted = looked_up.mapInArrow(run, "pair int, n bigint").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    pairs = np.zeros(size * size)
    pairs[counted["pair"].to_numpy()] = counted["n"].to_numpy()
    return pairs.reshape(size, size)


def fit(docs: DataFrame) -> tuple[ClassModel, DataFrame]:
    """The model of all texts of ``docs``, and the counts and classes of all their words."""
    chosen = count_words(docs).orderBy(F.desc("n"), "word").limit(CLUSTERED_WORDS).toArrow()
    clustered = np.sort(chosen["word"].to_numpy())
    pairs = count_pairs(docs, clustered)
    owner = exchange(pairs, len(clustered))
    vocabulary = stored(class_words(docs, clustered, owner, pairs))

    size = int(owner[len(clustered)]) + 1
    total, types, once = np.zeros((3, size))
    for k, *counts in vocabulary.groupBy("class").agg(F.sum("n"), F.count("*"), F.count_if(F.col("n") == 1)).collect():
        total[k], types[k], once[k] = counts
    top = vocabulary.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).toArrow().sort_by("word")
    frequent = FrequentWords(*(top[c].to_numpy() for c in ("word", "n", "class")), int(once.argmax()))
    table = _class_pairs(_look_up(docs, frequent, vocabulary), size)
    texts = int(table[-1].sum())
    return ClassModel(frequent, _chances(table), np.log10(total + types + 1), texts, int(total.sum()) + texts,
                      int(types.sum()) + (texts > 0)), vocabulary


def score(docs: DataFrame, model: ClassModel, vocabulary: DataFrame) -> DataFrame:
    """Per document: ``n_tokens``, those known from learning, and the log10 probabilities of the text.

    ``base_score`` is that of single tokens with add-one counts, ``score`` the model's.
    """
    base_scale = np.log10(model.tokens + model.types + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "codes"):
            codes, firsts, known, told = _filled(part)
            n = np.diff(firsts) + 1
            path = totals(model.steps[_steps(codes, firsts, len(model.steps) - 1)], firsts + np.arange(len(firsts)))
            base = told + np.log10(model.texts + 1) - n * base_scale
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(n), pa.array(known + (model.texts > 0)), pa.array(base),
                 pa.array(path + told - totals(model.scale[codes], firsts))],
                names=["doc_id", "n_tokens", "n_known", "base_score", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return _look_up(docs, model.frequent, vocabulary).mapInArrow(
        run, f"doc_id {kind}, n_tokens bigint, n_known bigint, base_score double, score double")


def _held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 7 == 2


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores every document; a seventh of them, chosen by id, stays out of the learning."""
    docs = read_table(spark, data_dir, "documents")
    model, vocabulary = fit(docs.where(~_held_out()))
    return score(docs, model, vocabulary).select(
        "doc_id", _held_out().alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
