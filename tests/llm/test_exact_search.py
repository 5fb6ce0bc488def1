"""Exact matches against plain Python."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeprep.llm import exact_search

VECTORS = "vec_id long, embedding array<float>, score string, weights int"


def expected(rows, k, queries):
    """The k best of each distinct query vector, with all scores worked out one by one."""
    whole = [(i, [math.floor(64 * x) for x in v]) for i, v in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    found = Counter()
    for query_id, q in {(i, tuple(v)) for i, v in whole if queries(i)}:
        scores = sorted((-sum(a * b for a, b in zip(q, v)), i) for i, v in whole if i != query_id)
        found.update((query_id, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1))
    return found


@pytest.mark.parametrize("blocks", [(2_048, 8_192, (128, 512)), (7, 40, (16, 5))])
def test_top_matches(spark, monkeypatch, blocks):
    for name, value in zip(("QUERIES", "CANDIDATES", "TILE"), blocks):
        monkeypatch.setattr(exact_search, name, value)
    draw = random.Random(5)
    rows = [(i, [draw.choice([0.0, 0.0, 0.3, -0.5, 1.1]) for _ in range(6)]) for i in range(300)]
    rows += [(7, rows[7][1]), (8, rows[9][1]), (20, rows[20][1]), (20, rows[21][1]), *[(1000 + i, rows[40][1]) for i in range(60)]]
    rows += [(400, None), (405, []), (410, [1.0, None]), (420, [math.nan] * 6), (430, [math.inf]), (440, [2.0]), (450, [0.5] * 9), (None, [1.0] * 6)]
    table = spark.createDataFrame([(i, v, "x", None) for i, v in rows], VECTORS)
    got = exact_search.top_matches(table, F.col("vec_id") % 20 == 0, k=5).collect()
    assert Counter((r.query_id, r.rank, r.vec_id, r.score) for r in got) == expected(rows, 5, lambda i: i % 20 == 0)


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 2.0]), (1, [1.0, 1.0])], "vec_id long, embedding array<float>")
    got = exact_search.top_matches(table, F.col("vec_id") % 20 == 0, k=20).collect()
    assert [(r.query_id, r.rank, r.vec_id, r.score) for r in got] == [(0, 1, 1, 3 * 64 * 64)]
    assert exact_search.top_matches(table.limit(0), F.lit(True), k=20).count() == 0


def test_wide_weights_need_wide_scores():
    """The number type follows from the vectors' lengths."""
    for size, kind in ((5, np.int16), (3_000, np.int32), (10**6, np.int64)):
        weights = np.full((40, 4), size)
        best = exact_search.BestMatches(np.arange(40), np.arange(40), weights, 3)
        assert best._number_type(weights) is kind
        best.add(np.arange(40), weights)
        assert set(best.found[2]) == {4 * size * size} and len(best.found[0]) == 120
