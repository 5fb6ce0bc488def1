"""Toxic spans: held-out accuracy on made-up texts, and probabilities against a sum over all paths."""

from __future__ import annotations

import itertools
import random

import numpy as np

from lakeprep.llm import toxicity
from tests.llm.odd_rows import documents, empty


def made_up(n: int, seed: int) -> tuple[list[tuple], list[tuple]]:
    """Documents of invented words; toxic ones have an invented slur or a word with an invented stem."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(800)]
    rows, labels = [], []
    for i in range(n):
        text = rng.choices(words, k=rng.randint(5, 120))
        if toxic := i % 5 == 0:
            text.insert(rng.randint(0, len(text)), rng.choice(["Zorgle", "blimfo,", "quéxu" + rng.choice(words)]))
        rows.append((i, " ".join(text)))
        labels.append((i, int(toxic)))
    return rows, labels


def test_held_out_documents_and_offsets(spark):
    rows, labels = made_up(900, 1)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    truth = spark.createDataFrame([*labels, (None, 1), (5000, None)], "doc_id long, toxic int")
    field = toxicity.train(docs, truth.where("doc_id IS NULL OR doc_id % 3 > 0"))
    text = dict(rows)
    wrong = 0
    for r in toxicity.score(docs.where("doc_id % 3 = 0"), field).collect():
        wrong += (r.score >= 0.5) != (r.doc_id % 5 == 0)
        assert all(text[r.doc_id][s.start : s.end].lower()[:5] in ("zorgl", "blimf", "quéxu") for s in r.spans)
    assert wrong <= 3
    odd = toxicity.score(documents(spark), field).collect()
    assert len(odd) == documents(spark).count() and all(r.score == 0 for r in odd if r.doc_id in (0, 1, 2))
    assert toxicity.score(empty(spark), toxicity.train(empty(spark), truth)).count() == 0


def test_probabilities_equal_a_sum_over_all_paths():
    rng = np.random.default_rng(6)
    field = toxicity.Field(np.zeros(0, np.uint64), np.zeros(0), -0.7, rng.normal(size=(2, 2)))
    weights, position, n_tokens = rng.normal(size=4), np.array([1, 2, 6, 0]), np.array([8, 0, 3])
    got = toxicity.toxic_tokens(field, weights, position, np.array([3, 0, 1]), n_tokens)
    expected = []
    for tokens, size in ((range(3), 8), ((3,), 3)):
        emit = np.full(size, field.bias)
        emit[position[list(tokens)]] += weights[list(tokens)]
        paths = np.array(list(itertools.product((0, 1), repeat=size)))
        before = np.c_[np.zeros(len(paths), int), paths[:, :-1]]
        mass = np.exp((paths * emit).sum(axis=1) + field.change[before, paths].sum(axis=1))
        expected += [(mass * paths[:, position[t]]).sum() / mass.sum() for t in tokens]
    assert np.allclose(got, expected)
