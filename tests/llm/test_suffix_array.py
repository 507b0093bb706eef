"""Suffix arrays against plain sorting."""

import random

import numpy as np
import pytest

from promiselens.llm.suffix_array import PAD, eight_bytes, suffix_array


@pytest.mark.parametrize("depth", [9, 20, 100])
def test_suffixes_come_sorted_to_the_depth_asked_for(depth):
    rng = random.Random(depth)
    for _ in range(60):
        passages = [bytes(rng.choices(b"abc"[:rng.randint(1, 3)], k=rng.randint(1, 60))) for _ in range(rng.randint(1, 8))]
        passages += passages[:2]
        laid = b"".join(p + bytes(PAD) for p in passages)
        end = np.arange(len(laid))
        at = 0
        for p in passages:
            end[at:at + len(p)] = at + len(p)
            at += len(p) + PAD
        data = np.frombuffer(laid, np.uint8)
        places = suffix_array(data, end, eight_bytes(data), depth)
        assert sorted(places) == list(np.flatnonzero(end > np.arange(len(laid))))
        found = [laid[k:end[k]][:depth] for k in places]
        assert found == sorted(found)
