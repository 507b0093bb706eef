"""Whitened vectors against numpy."""

from __future__ import annotations

import gc
import time

import numpy as np

from promiselens.llm import whitening
from promiselens.llm.whitening import whiten, whole_entries

SCHEMA = "vec_id bigint, embedding array<float>, entries string, row string"


def _vectors(spark, rows):
    return whole_entries(spark.createDataFrame([(k, v, "x", "y") for k, v in rows], SCHEMA), 64, 1_000_000)


def test_whitened_rows_match_numpy(spark, monkeypatch):
    monkeypatch.setattr(whitening, "BLOCK_ROWS", 16)
    monkeypatch.setattr(whitening, "TASK_BLOCKS", 2)
    rng = np.random.default_rng(1)
    values = rng.normal(size=(150, 6)) * [1, 2, 3, 4, 5, 6]
    values[:, 5] = values[:, 4]  # one component doesn't vary
    values[70:110] = values[7]
    rows = [(k, v.tolist()) for k, v in enumerate(values.astype(np.float32))]
    odd = [(900, None), (901, [None] * 6), (902, [1.0] * 5 + [float("nan")]), (903, [float("-inf")] + [1.0] * 5), (904, [1.0]), (905, [])]
    found = whiten(_vectors(spark, [*rows, *odd, rows[3]]).repartition(5), 8)

    x = np.floor(64 * np.array([v for _, v in [*rows, rows[3]]])).astype(np.int64) + 1_000_000
    n, sums = len(x), x.sum(0)
    apart = n * x - sums
    values, axes = np.linalg.eigh((apart / n).T @ (apart / n) / n)
    want = (apart / n) @ axes[:, :0:-1] / np.sqrt(values[:0:-1])
    got = sorted((r.vec_id, r.deviation, r.whitened) for r in found.rows.collect())
    order = np.argsort([*range(150), 3], kind="stable")
    assert found.count == 151 and [g[0] for g in got] == np.array([*range(150), 3])[order].tolist()
    assert [g[1] for g in got] == (apart**2).sum(1)[order].tolist()
    white = np.array([g[2] for g in got])
    turned = white * np.sign((white * want[order]).sum(0))
    assert np.allclose(turned, want[order], atol=1e-9)
    assert np.allclose(found.explained, values[:0:-1] / values.sum()) and found.error < 1e-9


def test_matrix_is_held_while_its_rows_are_read(spark, monkeypatch):
    read = whitening.callMLlibFunc

    def after_a_while(*args):
        gc.collect()
        time.sleep(1)  # Spark may forget a matrix without references only a little later
        return read(*args)

    monkeypatch.setattr(whitening, "callMLlibFunc", after_a_while)
    found = whiten(_vectors(spark, [(k, [float(k), float(k * k % 7)]) for k in range(20)]))
    assert found.rows.count() == 20


def test_vectors_without_variance(spark):
    for rows in ([], [(1, [1.0, 2.0])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])], [(1, None)], [(1, [])]):
        found = whiten(_vectors(spark, rows))
        assert found.rows.count() == 0 and found.explained == []
