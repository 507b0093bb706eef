"""Best-fit packing of texts into training sequences of several permitted lengths.

Texts are measured in white-space words plus one end mark, so a null or empty
text still takes one token.  A text longer than the longest permitted sequence
is cut; its full pieces fill sequences of their own.  The remaining pieces go,
longest first, into the open sequence with the least room that still holds
them.  When none does, the sequence length with the least cost per expected
token is opened.  At the end every sequence shrinks to the shortest permitted
length that holds its contents.

Texts are packed in blocks of rows that lie together in the input, so no text
is shuffled and a lost task repeats exactly the same sequences.  Each block
leaves a few sequences partly empty, whatever the size of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promiselens.llm.rows import read_table
from promiselens.llm.texts import SPACED, flat, slices, spans

LENGTHS = (512, 1024, 2048, 4096)
#: Bytes of text that are packed together.
BLOCK_BYTES = 24 << 20
#: Training cost of a sequence: its tokens, their attention to each other, and a fixed part.
ATTENTION_TOKENS = 16384
FIXED_TOKENS = 64


def cost(length: int) -> float:
    return FIXED_TOKENS + length * (1 + length / ATTENTION_TOKENS)


def best_fit(sizes: Sequence[int], lengths: Sequence[int] = LENGTHS) -> list[list[int]]:
    """Numbers of the pieces in each sequence; no size may exceed the longest length."""
    lengths = sorted(lengths)
    order = np.argsort(-np.asarray(sizes, np.int64), kind="stable").tolist()
    left = int(np.sum(sizes, dtype=np.int64))
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(lengths[-1] + 1)]
    rooms = 0  # bit r: a sequence with room for r tokens is open
    for piece in order:
        size = sizes[piece]
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room = min((n for n in lengths if n >= size), key=lambda n: cost(n) / min(n, left))
            chosen = len(bins)
            bins.append([])
        bins[chosen].append(piece)
        left -= size
        by_room[room - size].append(chosen)
        rooms |= 1 << (room - size)
    return bins


def _pieces(texts: pa.Array, longest: int) -> tuple[np.ndarray, ...]:
    """Text number, first token, tokens, and first byte of every piece."""
    data, offsets = flat(texts)
    starts, _, firsts = spans(SPACED[data], offsets)
    tokens = np.diff(firsts) + 1
    n = -(-tokens // longest)
    owner = np.repeat(np.arange(len(tokens)), n)
    at = (np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)) * longest
    size = np.minimum(tokens[owner] - at, longest)
    # a piece begins at its first word, at the text's end if only the end mark is left
    word = firsts[owner] + at
    begin = np.append(starts, len(data))[np.minimum(word, len(starts))]
    begin = np.where(at == 0, offsets[owner], np.minimum(begin, offsets[owner + 1]))
    return owner, at, size, begin


def pack(docs: DataFrame, lengths: Sequence[int] = LENGTHS) -> DataFrame:
    """One row per sequence: its length, its tokens, and its pieces in order.

    ``pieces`` holds the document's id, the piece's first token and tokens, and
    its text.  Every document is in at least one sequence, and the pieces of a
    document joined by their first token give back its whole text.
    """
    longest = max(lengths)
    permitted = np.array(sorted(lengths))

    def sequences(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        ids = pa.concat_arrays([b.column("doc_id") for b in held])
        parts = [_pieces(b.column("text"), longest) for b in held]
        before = np.cumsum([0, *(b.num_rows for b in held)])
        owner = np.concatenate([p[0] + k for p, k in zip(parts, before, strict=False)])
        at, size = (np.concatenate([p[k] for p in parts]) for k in (1, 2))
        texts = _texts(held, parts)
        bins = best_fit(size.tolist(), lengths)
        order = np.array([k for b in bins for k in b], np.int64)
        edges = np.cumsum([0, *map(len, bins)])
        used = np.add.reduceat(size[order], edges[:-1])
        pieces = pa.StructArray.from_arrays(
            [ids.take(pa.array(owner[order])), pa.array(at[order]), pa.array(size[order]), texts.take(pa.array(order))],
            names=["doc_id", "first_token", "n_tokens", "text"])
        return pa.RecordBatch.from_arrays(
            [pa.array(permitted[np.searchsorted(permitted, used)]), pa.array(used),
             pa.ListArray.from_arrays(pa.array(edges.astype(np.int32)), pieces)],
            names=["sequence_length", "n_tokens", "pieces"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for part in slices(batches):
            held.append(part)
            size += part.nbytes
            if size >= BLOCK_BYTES:
                yield sequences(held)
                held, size = [], 0
        if held:
            yield sequences(held)

    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        run, "sequence_length bigint, n_tokens bigint, "
        f"pieces array<struct<doc_id:{docs.schema['doc_id'].dataType.simpleString()},first_token:bigint,n_tokens:bigint,text:string>>")


def _texts(held: list[pa.RecordBatch], parts: list[tuple]) -> pa.Array:
    """The pieces' texts.  They lie one after the other in each slice, so only the offsets are new."""
    found = []
    for batch, (*_, begin) in zip(held, parts, strict=True):
        data, _ = flat(batch.column("text"))
        edges = np.append(begin, len(data)).astype(np.int32)
        found.append(pa.StringArray.from_buffers(len(begin), pa.py_buffer(edges), pa.py_buffer(np.ascontiguousarray(data))))
    return pa.concat_arrays(found)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packs all documents into training sequences."""
    return pack(read_table(spark, data_dir, "documents"))
