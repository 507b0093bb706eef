"""Whole-column text helpers shared by the corpus operators.

Texts arrive in Arrow batches.  The helpers work on the UTF-8 bytes of many
texts at once: every separator used here is an ASCII byte, and bytes of
multi-byte characters never look like ASCII, so words and lines can be cut
without decoding.  A null text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are worked on in slices of about this many bytes, which bounds the
#: memory of a Python worker; one longer text makes a slice of its own.
SLICE_BYTES = 2 << 20

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = [np.ones(1, _U), np.ones(1, _U)]

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Bytes of words that are cut at spaces, tabs and line ends.
SPACED = np.ones(256, bool)
SPACED[[32, 9, 10, 11, 12, 13]] = False
#: Bytes of words made of ASCII letters, digits and all other characters.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[65:91] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts batches into runs of rows that hold about ``limit`` bytes of text."""
    for batch in batches:
        _, offsets = flat(batch.column(column))
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
            end = min(end, batch.num_rows)
            yield batch.slice(at, end - at)
            at = end


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in one array, and where each text begins and the last ends."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, places, data = column.buffers()
    if len(column) == 0 or places is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(places, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    held = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return held[offsets[0]:offsets[-1]], offsets - offsets[0]


def spans(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the runs of marked bytes, and the first run of each text.

    Runs never cross from one text into the next.
    """
    before, after = np.zeros(len(inside), bool), np.zeros(len(inside), bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(inside))]
    before[edges] = False
    after[edges - 1] = False
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads the differences of 64-bit values over all their bits."""
    x = (x ^ (x >> _U(31))) * _U(0x7FB5D329728EA185)
    x = (x ^ (x >> _U(27))) * _U(0x81DADEF4BC2DD44D)
    return x ^ (x >> _U(33))


class SpanHash:
    """64-bit hashes of any byte ranges of one array, from one running sum."""

    def __init__(self, data: np.ndarray):
        n = len(data) + 1
        if len(_powers[0]) < n:
            for k, base in enumerate((_BASE, _INVERSE)):
                steps = np.full(max(n, SLICE_BYTES + 1), base, _U)
                steps[0] = 1
                _powers[k] = np.cumprod(steps, dtype=_U)
        self.sums = np.zeros(n, _U)
        np.cumsum((data.astype(_U) + _U(1)) * _powers[0][:n - 1], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * _powers[1][starts])

    def each(self, width: int) -> np.ndarray:
        """Hashes of all ranges of ``width`` bytes, by where they start."""
        return mix((self.sums[width:] - self.sums[:-width]) * _powers[1][:len(self.sums) - width])


def cut(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, end_mark: int) -> np.ndarray:
    """The bytes of the given ranges in one array, each followed by ``end_mark``."""
    lengths = ends - starts + 1
    after = np.cumsum(lengths)
    index = np.arange(after[-1] if len(after) else 0) + np.repeat(starts - (after - lengths), lengths)
    out = data[np.minimum(index, max(len(data) - 1, 0))]
    out[after - 1] = end_mark
    return out


def totals(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of rows; ``edges`` holds where each run begins and the last ends."""
    sums = np.zeros((len(values) + 1, *values.shape[1:]), np.result_type(values.dtype, np.int64))
    np.cumsum(values, axis=0, out=sums[1:])
    return sums[edges[1:]] - sums[edges[:-1]]
