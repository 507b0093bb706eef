"""Removes long byte strings that occurred before, found with suffix arrays.

A byte goes when it lies in a string of ``length`` bytes that also starts
earlier: in a document with a smaller id, or earlier in the same one.  Strings
are judged on the texts as they come in and never cross documents.

Only passages that may repeat are sorted.  Every string of ``length`` bytes has
an anchor: of the short strings in it, the one with the smallest hash.  Equal
strings have equal anchors, so an anchor that occurs once in the corpus
belongs to no repeat.  The surroundings of the others meet by anchor.  There,
surroundings equal to earlier ones are wholly repeated; a suffix array over
the rest shows, by the common prefixes of neighbours, which of their strings
repeat.  Anchors with very many occurrences are worked off in parts.  The
strings that were new in their part meet again by their own hash, so at most
one of each part and anchor comes together, however common the anchor is.

A null text counts as empty and loses nothing, like any text shorter than
``length``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promiselens.llm.rows import read_table, stored
from promiselens.llm.suffix_array import PAD, common_prefix_reaches, eight_bytes, suffix_array
from promiselens.llm.texts import SpanHash, flat, mix, slices, spans, totals

LENGTH = 100
#: Bytes of the short strings that anchors are chosen from.
ANCHOR = 32
#: Occurrences of one anchor that meet in one part, and surroundings that one suffix array holds at least.
PART = 5_000
POOL = 4_096
#: Bytes of text that anchors are chosen from at a time, few enough for a processor's cache.
SEARCHED_BYTES = 1 << 18
#: Factor that keeps a place and its anchor's number of parts in one number.
PARTS = 1 << 31

_U = np.uint64


def anchors(data: np.ndarray, offsets: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """Places of all anchors, and their hashes."""
    n = len(data) - ANCHOR + 1
    width = length - ANCHOR + 1
    if n < width:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    at = np.arange(n)
    hashes = SpanHash(data).each(ANCHOR)
    least = hashes & _U(0xFFFFFFFF00000000) | at.astype(_U)
    step = 1
    while 2 * step <= width:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    if width > step:
        least = np.minimum(least[:step - width], least[width - step:])
    inside = np.zeros(len(least) + 1, np.int64)  # starts of strings that don't cross documents
    long = np.diff(offsets) >= length
    np.add.at(inside, offsets[:-1][long], 1)
    np.add.at(inside, np.minimum(offsets[1:][long] - length + 1, len(least)), -1)
    places = (least[np.cumsum(inside[:-1]) > 0] & _U(0xFFFFFFFF)).astype(np.int64)
    places = places[np.append(True, places[1:] != places[:-1])[:len(places)]]
    return places, hashes[places].view(np.int64)


def _find_anchors(docs: DataFrame, length: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, limit=SEARCHED_BYTES):
            data, offsets = flat(part.column("text"))
            places, hashes = anchors(data, offsets, length)
            owner = np.searchsorted(offsets, places, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(pa.array(owner)), pa.array(hashes), pa.array((places - offsets[owner]).astype(np.int32))],
                names=["doc_id", "anchor", "at"])

    return docs.mapInArrow(run, "doc_id bigint, anchor bigint, at int")


def _surroundings(docs: DataFrame, length: int) -> DataFrame:
    """The bytes around each of a document's ``places``, as far as strings with that anchor reach."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            data, offsets = flat(part.column("text"))
            lists = part.column("places")
            found, sizes = lists.flatten().to_numpy(), np.diff(lists.offsets.to_numpy())
            owner = np.repeat(np.arange(len(sizes)), sizes)
            at = found // PARTS + offsets[owner]
            ids = part.column("doc_id").take(pa.array(owner))
            parts = found % PARTS
            dealt = np.where(parts > 1, (mix(ids.to_numpy().astype(_U)) % np.maximum(parts, 1).astype(_U)).astype(np.int64), -1)
            start = np.maximum(at - (length - ANCHOR), offsets[owner])
            end = np.minimum(at + length, offsets[owner + 1])
            edges = np.append(0, np.cumsum(end - start))
            index = np.arange(edges[-1]) + np.repeat(start - edges[:-1], end - start)
            text = pa.Array.from_buffers(pa.binary(), len(at), [None, pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(data[index])])
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(SpanHash(data)(at, at + ANCHOR).view(np.int64)), pa.array(dealt.astype(np.int32)),
                 pa.array((start - offsets[owner]).astype(np.int32)), text], names=["doc_id", "anchor", "part", "first", "text"])

    return docs.mapInArrow(run, "doc_id bigint, anchor bigint, part int, first int, text binary")


def repeated_runs(doc: np.ndarray, anchor: np.ndarray, first: np.ndarray, texts: pa.Array,
                  length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Which surroundings hold repeated runs of bytes, where these begin and end, and which surroundings are new.

    Surroundings with the same anchor must all be given.
    """
    data, offsets = flat(texts)
    hashes_of = SpanHash(data)
    hashes = mix(hashes_of(offsets[:-1], offsets[1:]) + anchor.view(_U))
    order = np.lexsort((first, doc, hashes))
    order = order[np.argsort(anchor[order], kind="stable")]
    new = np.ones(len(order), bool)
    new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (anchor[order][1:] != anchor[order][:-1])
    copies, kept = order[~new], order[new]
    alone = np.ones(len(kept), bool)
    same = anchor[kept][1:] == anchor[kept][:-1]
    alone[1:] &= ~same
    alone[:-1] &= ~same
    sizes = np.diff(offsets)
    held = kept[~alone]
    held = held[_may_repeat(hashes_of, offsets[held], sizes[held], first[held], anchor[held], length)]
    if not len(held):
        return copies, first[copies], first[copies] + sizes[copies], kept

    # lay the surroundings out with zeros between them
    size = sizes[held]
    begin = np.cumsum(size + PAD) - size - PAD
    total = int(begin[-1] + size[-1] + PAD)
    owner = np.repeat(np.arange(len(held)), size)
    within = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    laid = np.zeros(total, np.uint8)
    laid[begin[owner] + within] = data[offsets[held][owner] + within]
    end = np.arange(total)
    end[begin[owner] + within] = (begin + size)[owner]
    heads = eight_bytes(laid)
    suffixes = suffix_array(laid, end, heads, length)
    suffixes = suffixes[end[suffixes] - suffixes >= length]
    place = np.searchsorted(begin, suffixes, "right") - 1
    groups = np.flatnonzero(~common_prefix_reaches(length, suffixes, heads))
    rank = np.unique(doc[held], return_inverse=True)[1]
    when = (rank[place] << 32) + first[held][place] + suffixes - begin[place]
    earliest = np.repeat(np.minimum.reduceat(when, groups), np.diff(np.append(groups, len(when))))
    again = suffixes[when > earliest]
    cover = np.zeros(total + 1, np.int64)
    np.add.at(cover, again, 1)
    np.add.at(cover, again + length, -1)
    starts, ends, _ = spans(np.cumsum(cover[:-1]) > 0, np.array([0, total]))
    place = np.searchsorted(begin, starts, "right") - 1
    shift = first[held][place] - begin[place]
    return (np.concatenate([copies, held[place]]), np.concatenate([first[copies], starts + shift]),
            np.concatenate([first[copies] + sizes[copies], ends + shift]), kept)


def _may_repeat(hashes_of: SpanHash, begin: np.ndarray, size: np.ndarray, first: np.ndarray, anchor: np.ndarray,
                length: int) -> np.ndarray:
    """Leaves out surroundings that share too little with any other of their anchor.

    Strings that repeat have more in common than the anchor: at least half of
    the remaining bytes lie on one side of it.  Surroundings cut off by the
    beginning or end of a document are always kept.
    """
    rest = length - ANCHOR
    half = rest // 2
    whole = (first > 0) & (size == rest + length)
    found = ~whole
    at = np.where(whole, begin + rest, 0)
    for start, end in ((at - half, at), (at + ANCHOR, at + ANCHOR + half)):
        side = mix(hashes_of(np.where(whole, start, 0), np.where(whole, end, 0)) + anchor.view(_U))
        _, which, n = np.unique(side, return_inverse=True, return_counts=True)
        found |= n[which] > 1
    # one that was cut off may repeat any other of its anchor
    return found | np.isin(anchor, anchor[~whole])


def new_strings(doc: np.ndarray, group: np.ndarray, first: np.ndarray, texts: pa.Array,
                length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, hash and place of the first occurrence of every string in each group of surroundings."""
    data, offsets = flat(texts)
    n = np.maximum(np.diff(offsets) - length + 1, 0)
    owner = np.repeat(np.arange(len(n)), n)
    within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    begin = offsets[owner] + within
    hashes = SpanHash(data)(begin, begin + length)
    place = first[owner] + within
    same = mix(hashes + group[owner].view(_U))
    order = np.lexsort((place, doc[owner], same))
    kept = order[np.append(True, same[order][1:] != same[order][:-1])[:len(order)]]
    return doc[owner[kept]], hashes[kept].view(np.int64), place[kept]


def _meet(surroundings: DataFrame, length: int) -> DataFrame:
    """Repeated runs (with ``string`` null), and the new strings of anchors that were dealt in parts."""
    def solved(rows: pa.Table) -> pa.RecordBatch:
        rows = rows.combine_chunks()
        doc, anchor, part, first = (rows[k].to_numpy() for k in ("doc_id", "anchor", "part", "first"))
        texts = pa.concat_arrays(rows["text"].chunks)
        group = anchor * 31 + part
        which, start, end, new = repeated_runs(doc, group, first, texts, length)
        new = new[part[new] >= 0]
        docs, strings, places = new_strings(doc[new], group[new], first[new], texts.take(pa.array(new)), length)
        return pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate([doc[which], docs])), pa.concat_arrays([pa.nulls(len(which), pa.int64()), pa.array(strings)]),
             pa.array(np.concatenate([start, places]).astype(np.int32)),
             pa.array(np.concatenate([end, places + length]).astype(np.int32))], names=["doc_id", "string", "first", "last"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = pa.concat_tables([held, table]) if held is not None else table
            if held.num_rows < 2 * POOL:
                continue
            changes = np.zeros(held.num_rows - 1, bool)
            for k in ("anchor", "part"):
                column = held[k].to_numpy()
                changes |= column[1:] != column[:-1]
            last = np.flatnonzero(changes)
            at = 0
            while len(cut := last[last >= at + POOL]):
                yield solved(held.slice(at, int(cut[0]) + 1 - at))
                at = int(cut[0]) + 1
            held = held.slice(at)
        if held is not None and held.num_rows:
            yield solved(held)

    return surroundings.repartition("anchor", "part").sortWithinPartitions("anchor", "part").mapInArrow(
        run, "doc_id bigint, string bigint, first int, last int")


def _later(strings: DataFrame) -> DataFrame:
    """The occurrences of each string but the earliest, which may be given several times."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        earliest = np.zeros((0, 3), np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = np.stack([batch.column(k).to_numpy() for k in ("string", "doc_id", "first")], 1, dtype=np.int64)
            known = len(earliest)
            rows = np.concatenate([earliest, rows])
            begins = np.append(0, np.flatnonzero(rows[1:, 0] != rows[:-1, 0]) + 1)
            heads = np.repeat(begins, np.diff(np.append(begins, len(rows))))
            yield batch.filter(pa.array((rows != rows[heads]).any(1)[known:]))
            earliest = rows[begins[-1:]]

    return strings.repartition("string").sortWithinPartitions("string", "doc_id", "first").mapInArrow(run, strings.schema)


def repeated_bytes(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id`` and ``runs``, the byte ranges that repeat (they may overlap), for documents that have any."""
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").alias("text"))
    places = _find_anchors(docs, length)
    repeated = places.groupBy(F.col("anchor").alias("known")).agg(F.count("*").alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / PART)
    place = (F.col("at").cast("long") * PARTS + F.least(parts, F.lit(PARTS - 1))).alias("place")
    # null-safe keys give the counts their own shuffle, so that adaptive execution can split a common anchor
    chosen = stored(places.join(repeated, F.col("anchor").eqNullSafe(F.col("known"))).select("doc_id", place)
                    .groupBy("doc_id").agg(F.collect_list("place").alias("places")))
    met = stored(_meet(_surroundings(docs.join(chosen, "doc_id"), length), length))
    runs = met.where("string is null").union(_later(met.where("string is not null")))
    return runs.groupBy("doc_id").agg(F.collect_set(F.struct("first", "last")).alias("runs"))


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id``, ``kept`` (the remaining bytes), ``n_bytes``, ``n_removed`` and ``n_spans`` of every document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            data, offsets = flat(part.column("text"))
            lists = part.column("runs").fill_null([])
            sizes = np.diff(lists.offsets.to_numpy())
            owner, found = np.repeat(np.arange(len(sizes)), sizes), lists.flatten()
            cover = np.zeros(len(data) + 1, np.int64)
            np.add.at(cover, found.field("first").to_numpy() + offsets[owner], 1)
            np.add.at(cover, found.field("last").to_numpy() + offsets[owner], -1)
            gone = np.cumsum(cover[:-1]) > 0
            rest = np.append(0, np.cumsum(~gone))[offsets].astype(np.int32)
            kept = pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(rest), pa.py_buffer(data[~gone])])
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), kept, pa.array(np.diff(offsets)), pa.array(totals(gone, offsets)),
                 pa.array(np.diff(spans(gone, offsets)[2]))], names=["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").alias("text"))
    return texts.join(repeated_bytes(docs, length), "doc_id", "left").mapInArrow(
        run, "doc_id bigint, kept binary, n_bytes bigint, n_removed bigint, n_spans bigint")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What long repeats cost every document, and a digest of what is left of it."""
    found = remove_repeats(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
