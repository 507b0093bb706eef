"""Words as letter sequences, for character models.

Long corpora repeat their words, so a character model scores each different
word of a slice once and texts add up the scores of their words.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from promiselens.llm.kneser_ney import KneserNey
from promiselens.llm.texts import SLICE_BYTES, SPACED, SpanHash, cut, flat, slices, spans, totals


@dataclass(frozen=True)
class Words:
    """The words of a slice of texts; ``which`` numbers each one among the different words."""

    which: np.ndarray
    firsts: np.ndarray
    symbols: np.ndarray
    place: np.ndarray
    edges: np.ndarray

    @property
    def letters(self) -> np.ndarray:
        """Letters of each different word."""
        return np.diff(self.edges) - 1

    def log_probability(self, model: KneserNey) -> np.ndarray:
        """Log probability of each different word, ending included; words without letters count 0."""
        sums = totals(model.log_probability(self.symbols, self.place).astype(np.float64), self.edges)
        sums[self.letters == 0] = 0
        return sums

    @property
    def lengths(self) -> np.ndarray:
        """Symbols of each different word that a model predicts: its letters and its end."""
        return np.where(self.letters > 0, self.letters + 1, 0)


def fit(texts: pa.Array, label: np.ndarray, classes: int, order: int) -> KneserNey:
    """A character model per class from labelled texts; every occurrence of a word counts."""
    found: Counter[tuple[str, int]] = Counter()
    for rows in slices([pa.record_batch([texts, pa.array(label)], names=["text", "label"])], limit=SLICE_BYTES // 8):
        words = words_of(rows.column("text"))
        spelled = words.symbols.astype(np.uint32).tobytes().decode("utf-32-le").split("\n")
        owner = np.repeat(rows.column("label").to_numpy(), np.diff(words.firsts))
        pairs, times = np.unique(words.which * classes + owner, return_counts=True)
        for pair, n in zip(pairs.tolist(), times.tolist(), strict=True):
            found[spelled[pair // classes], pair % classes] += n
    joined = "".join(word + "\n" for word, _ in found)
    symbols = np.frombuffer(joined.encode("utf-32-le"), np.uint32).astype(np.uint64)
    sizes = np.diff(np.flatnonzero(symbols == 10), prepend=-1)
    place = np.arange(len(symbols)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    owner, times = (np.repeat(np.array(x, np.int64), sizes) for x in ([c for _, c in found], list(found.values())))
    return KneserNey.fit(symbols, place, owner, times, classes, order)


def words_of(column: pa.Array) -> Words:
    """Cuts texts at white space and spells each different word in lower-case letters."""
    data, offsets = flat(column)
    starts, ends, firsts = spans(SPACED[data], offsets)
    _, sample, which = np.unique(SpanHash(data)(starts, ends), return_index=True, return_inverse=True)
    spelled = cut(data, starts[sample], ends[sample], 10).tobytes().decode("utf-8", "replace").lower()
    codes = np.frombuffer(spelled.encode("utf-32-le", "replace"), np.uint32)
    known, at = np.unique(codes, return_inverse=True)
    kept = np.array([c == 10 or chr(c).isalpha() for c in known.tolist()], bool)[at] if len(codes) else np.zeros(0, bool)
    codes = codes[kept]
    edges = np.concatenate([[0], np.flatnonzero(codes == 10) + 1])
    place = np.arange(len(codes)) - np.repeat(edges[:-1], np.diff(edges))
    return Words(which, firsts, codes.astype(np.uint64), place, edges)
