"""Interpolated Kneser-Ney n-gram models of several classes, in sorted hash arrays.

One model holds a distribution per class (a language, or toxic against
ordinary text) over the same symbols.  Orders above the lowest count in how
many different longer n-grams an n-gram ends, as the method asks.  Below the
single symbols lies one distribution that all classes share, so an expression
that is rare everywhere hardly tells the classes apart.

Every order is two sorted arrays of 64-bit hashes, of n-grams and of their
contexts, each with one row of numbers per hash and one column per class.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from promiselens.llm.texts import mix

_U = np.uint64
DISCOUNT = 0.75


def _hashes(symbols: np.ndarray, place: np.ndarray, order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each order up to ``order``, the hashes of each position's n-gram and of its context.

    ``place`` is the symbol's number in its sequence; contexts reach back to
    the start of the sequence and hold a start mark before it.
    """
    context = np.zeros(len(symbols), _U)
    for k in range(1, order + 1):
        yield mix(context + symbols * _U(0x2545F4914F6CDD1D)), context
        earlier = np.zeros(len(symbols), _U)
        earlier[k:] = symbols[:-k]
        earlier[place < k] = _U(0x5851F42D4C957F2D)
        context = mix(context * _U(0xD1342543DE82EF95) + earlier + _U(k))


def _find(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, missing: float) -> np.ndarray:
    if not len(keys):
        return np.full((len(wanted), values.shape[1]), missing, np.float32)
    at = np.searchsorted(keys, wanted)
    at[at == len(keys)] = 0
    found = values[at]
    found[keys[at] != wanted] = missing
    return found


def _joined(parts: list[tuple[np.ndarray, np.ndarray]], missing: float) -> tuple[np.ndarray, np.ndarray]:
    """One sorted key array over all classes, with a column of values for each."""
    keys = np.unique(np.concatenate([k for k, _ in parts]))
    values = np.full((len(keys), len(parts)), missing, np.float32)
    for c, (k, v) in enumerate(parts):
        values[np.searchsorted(keys, k), c] = v
    return keys, values


@dataclass(frozen=True)
class KneserNey:
    grams: list[tuple[np.ndarray, np.ndarray]]
    contexts: list[tuple[np.ndarray, np.ndarray]]
    shared: tuple[np.ndarray, np.ndarray]
    unseen: float

    @classmethod
    def fit(cls, symbols: np.ndarray, place: np.ndarray, label: np.ndarray, times: np.ndarray,
            classes: int, order: int) -> KneserNey:
        """Counts the n-grams of all symbols.

        ``label`` is each symbol's class number, and ``times`` how often its
        sequence occurs.
        """
        alphas, gammas = [], []
        held = [np.flatnonzero(label == c) for c in range(classes)]
        for o in range(order, 0, -1):
            *_, (grams, contexts) = _hashes(symbols, place, o)
            parts = []
            for c in range(classes):
                keys, first, which = np.unique(grams[held[c]], return_index=True, return_inverse=True)
                n = np.bincount(which, times[held[c]] if o == order else None, len(keys))
                held[c] = held[c][first]
                known, which = np.unique(contexts[held[c]], return_inverse=True)
                total = np.bincount(which, n, len(known))
                parts.append(((keys, (n - DISCOUNT) / total[which]),
                              (known, DISCOUNT * np.bincount(which, minlength=len(known)) / total)))
            alphas.insert(0, _joined([a for a, _ in parts], 0))
            gammas.insert(0, _joined([g for _, g in parts], 1))
        keys, which = np.unique(grams, return_inverse=True)
        n = np.bincount(which, times, len(keys))
        scale = times.sum() + len(keys) + 1
        return cls(alphas, gammas, (keys, ((n + 1) / scale)[:, None].astype(np.float32)), 1 / scale)

    def log_probability(self, symbols: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Natural log probability of each symbol in its context, one column per class."""
        p = None
        for (grams, contexts), alpha, gamma in zip(_hashes(symbols, place, len(self.grams)), self.grams, self.contexts, strict=True):
            p = _find(*self.shared, grams, self.unseen) if p is None else p
            p = _find(*alpha, grams, 0) + _find(*gamma, contexts, 1) * p
        return np.log(p)
