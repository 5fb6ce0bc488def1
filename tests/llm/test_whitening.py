"""Whitening against numpy's own eigenvectors and exact integers."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest

from lakeprep.llm import whitening


def check(rows, got, components):
    whole = [(i, [math.floor(64 * x) + 1_000_000 for x in v]) for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    width = max((len(x) for _, x in whole), key=[len(x) for _, x in whole].count)
    whole = [(i, x) for i, x in whole if len(x) == width]
    fitted = np.array(sorted({tuple(x) for _, x in whole}))
    n, sums = len(fitted), fitted.sum(axis=0)
    centred = fitted - sums / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1], vectors[:, ::-1]
    found = defaultdict(list)
    for r in got:
        found[r.component].append(r)
        assert r.n == n and r.identity_error < 1e-9
    assert sorted(found) == list(range(1, components + 1))
    for number, of_one in found.items():
        expected = defaultdict(list)
        for i, x in whole:
            expected[i, sum((n * int(a) - int(s)) ** 2 for a, s in zip(x, sums))].append((np.array(x) - sums / n) @ vectors[:, number - 1] / values[number - 1] ** 0.5)
        assert len(of_one) == len(whole)
        signs = set()
        for r in of_one:
            a = expected[r.vec_id, r.deviation][0]
            assert abs(r.whitened) == pytest.approx(abs(a), abs=1e-8)
            assert r.explained == pytest.approx(values[number - 1] / values.sum(), rel=1e-10)
            if abs(a) > 1e-6:
                signs.add(np.sign(a * r.whitened))
        assert len(signs) == 1


def test_whitened_rows(spark):
    draw = np.random.default_rng(3)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(draw.standard_normal((400, 12)) * np.linspace(3, 0.2, 12))]
    rows += [(7, rows[7][1]), (7, rows[8][1]), *[(1000 + i, rows[3][1]) for i in range(200)]]
    rows += [(900, None), (901, []), (902, [1.0, None]), (903, [math.nan] * 12), (904, [math.inf] * 12), (905, [1.0] * 5), (None, [1.0] * 12)]
    table = spark.createDataFrame([(i, v, 1, "x") for i, v in rows], "vec_id long, embedding array<double>, n int, x string")
    check(rows, whitening.whiten(table, components=5).collect(), 5)
    check(rows, whitening.whiten(table, components=16).collect(), 12)


def test_nothing_varies(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<float>")
    assert whitening.whiten(table).count() == 0
    assert whitening.whiten(table.limit(0)).count() == 0
    flat = spark.createDataFrame([(1, [1.0, 2.0]), (2, [3.0, 2.0])], "vec_id long, embedding array<float>")
    assert {(r.component, round(abs(r.whitened), 9), round(r.explained, 9)) for r in whitening.whiten(flat).collect()} == {(1, 1.0, 1.0)}


def test_feast_finds_equal_and_close_eigenvalues():
    draw = np.random.default_rng(4)
    for spectrum in (np.ones(20), np.r_[np.full(5, 9.0), np.full(30, 1.0)], np.linspace(60, 50, 64), np.r_[1e6, 1 + np.arange(20) * 1e-3], np.arange(2.0)):
        turn, _ = np.linalg.qr(draw.standard_normal((len(spectrum), len(spectrum))))
        matrix = turn * spectrum @ turn.T
        matrix = (matrix + matrix.T) / 2
        for k in (1, 3, 16):
            k = min(k, len(spectrum))
            low, high, count = whitening.leading_interval(matrix, k)
            values, vectors = whitening.feast(matrix, low, high, count)
            assert count >= k and np.allclose(values, np.sort(spectrum)[::-1][:count], atol=1e-10 * spectrum.max())
            assert np.allclose(vectors.T @ vectors, np.eye(count), atol=1e-12)
