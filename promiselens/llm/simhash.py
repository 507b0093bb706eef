"""Near-duplicate groups by SimHash fingerprints, compared in bit slices.

A text's shingles are hashed, and each bit of its 64-bit fingerprint says
whether most hashes have it.  Fingerprints link when at most ``radius`` bits
differ; links join documents into groups.

Documents with equal fingerprints are one from the start.  To find the others,
fingerprints are cut into ``radius + 2`` parts: of two that link, at least two
parts are equal, so only fingerprints that share two parts meet.  Those that
meet are compared all at once: bit planes hold one bit of 64 fingerprints in a
word, bitwise counters add up the differences, and a word is given up once
all of its fingerprints differ too much.  Very large meetings are dealt to
several tasks in pairs of bounded blocks, so no link is lost.

A null text, or one without words, has fingerprint zero and links like any
other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from promiselens.llm.components import components
from promiselens.llm.rows import per_text, read_table, stored
from promiselens.llm.texts import LOWER, SPACED, cut, flat, spans

SHINGLE_WORDS = 4
RADIUS = 4
SEED = 42
#: Fingerprints that one comparison holds at least, and how many of one meeting go to the same block.
POOL = 1024
BLOCK = 4096

_U = np.uint64
_ALL = _U(0xFFFFFFFFFFFFFFFF)


def fingerprints(texts: pa.Array, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """The fingerprint of each text, as unsigned 64-bit numbers."""
    data, offsets = flat(texts)
    data = LOWER[data]
    starts, ends, firsts = spans(SPACED[data], offsets)
    joined = cut(data, starts, ends, 32).tobytes()
    place = np.concatenate([[0], np.cumsum(ends - starts + 1)])
    words = np.diff(firsts)
    n = np.where(words > 0, np.maximum(words - shingle_words + 1, 1), 0)
    first = np.arange(n.sum()) + np.repeat(firsts[:-1] - (np.cumsum(n) - n), n)
    last = np.minimum(first + shingle_words, np.repeat(firsts[1:], n))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(place[first].tolist(), (place[last] - 1).tolist(), strict=True)),
                         _U, len(first))
    found = np.zeros(len(texts), _U)
    full = n > 0
    if full.any():
        at = (np.cumsum(n) - n)[full]
        for bit in range(64):
            ones = np.add.reduceat((hashes >> _U(bit)) & _U(1), at)
            found[full] |= (2 * ones > n[full]).astype(_U) << _U(bit)
    return found


def close_pairs(prints: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint, the bits of those that differ in at most ``radius`` bits, itself included.

    Bit ``k`` of word ``w`` in a row stands for fingerprint ``64 * w + k``.
    """
    n, words = len(prints), -(-len(prints) // 64)
    padded = np.zeros(words * 64, _U)
    padded[:n] = prints
    planes = np.stack([np.packbits(((padded >> _U(b)) & _U(1)).astype(np.uint8), bitorder="little").view(_U) for b in range(64)])
    valid = np.packbits(np.arange(words * 64) < n, bitorder="little").view(_U)
    row, column = np.divmod(np.arange(n * words), words)
    # the counters start so that they run over at the first difference beyond the radius
    size = (radius + 1).bit_length()
    start = (1 << size) - 1 - radius
    counters = [np.full(n * words, _ALL if start >> k & 1 else 0, _U) for k in range(size)]
    over = ~valid[column]
    for bit in range(64):
        carry = planes[bit][column] ^ (_U(0) - ((prints[row] >> _U(bit)) & _U(1)))
        for k in range(size):
            counters[k], carry = counters[k] ^ carry, counters[k] & carry
        over |= carry
        if bit % 8 == 7:
            live = np.flatnonzero(over != _ALL)
            row, column, over = row[live], column[live], over[live]
            counters = [c[live] for c in counters]
    close = np.zeros((n, words), _U)
    close[row, column] = ~over
    return close


def linked(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join exactly the fingerprints joined by all close pairs: each one with the first of its group."""
    close = close_pairs(prints, radius)
    held = np.bitwise_count(close).sum(1) > 1
    first = np.full(len(prints), -1)
    for k in np.flatnonzero(held).tolist():
        if first[k] >= 0:
            continue
        new = np.array([k])
        while len(new):
            first[new] = k
            reached = np.bitwise_or.reduce(close[new], 0)
            members = np.flatnonzero(np.unpackbits(reached.view(np.uint8), bitorder="little")[:len(prints)])
            new = members[first[members] < 0]
    other = np.flatnonzero((first >= 0) & (first != np.arange(len(prints))))
    return prints[other], prints[first[other]]


def _meetings(radius: int) -> Column:
    """Keys under which a fingerprint meets all others within the radius: every choice of two equal parts."""
    parts = radius + 2
    edges = [64 * k // parts for k in range(parts + 1)]
    part = [F.shiftrightunsigned("fingerprint", a).bitwiseAND(F.lit((1 << (b - a)) - 1)) for a, b in zip(edges, edges[1:], strict=False)]
    return F.array(*(F.xxhash64(F.lit(k), part[i], part[j]) for k, (i, j) in enumerate(combinations(range(parts), 2))))


def links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Columns ``a`` and ``b``: links between the different values of ``fingerprint`` that join them into groups."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:  # rows of a meeting follow each other
            held.append(np.stack([batch.column(k).to_numpy(zero_copy_only=False) for k in range(2)], 1))
            rows = np.concatenate(held)
            ends = np.flatnonzero(rows[1:, 0] != rows[:-1, 0]) + 1
            at = 0
            while len(rows) - at > POOL and len(later := ends[ends >= at + POOL]):
                yield found(rows[at:later[0], 1])
                at = later[0]
            held = [rows[at:]]
        if held:
            yield found(np.concatenate(held)[:, 1])

    def found(values: np.ndarray) -> pa.RecordBatch:
        a, b = linked(np.unique(values).view(_U), radius)
        return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

    met = prints.select("fingerprint").distinct().select("fingerprint", F.explode(_meetings(radius)).alias("meeting"))
    sizes = met.groupBy("meeting").agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK)
    own = F.pmod(F.xxhash64("fingerprint"), blocks)
    each = F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("other")
    table = (met.join(sizes, "meeting").select("meeting", "fingerprint", own.alias("own"), each)
             .select(F.xxhash64("meeting", F.least("own", "other"), F.greatest("own", "other")).alias("meeting"), "fingerprint"))
    return table.repartition("meeting").sortWithinPartitions("meeting").mapInArrow(run, "a bigint, b bigint")


def group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (as a long) and ``component_id``, the smallest id in the document's group."""
    prints = stored(per_text(docs, "fingerprint bigint", lambda texts: [fingerprints(texts, shingle_words).view(np.int64)]))
    roots = components(links(prints, radius))
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    rooted = first.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return group(read_table(spark, data_dir, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
