"""Ranked search against plain Python over the same texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from lakeprep.llm import ranked_search
from tests.llm.odd_rows import documents, empty, pairs

LETTERS = "abcdefghijklmnopqrstuvwxyz"


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, items, k):
    """All documents scored for all items, one by one."""
    held = [(i, Counter(terms(t))) for i, t in docs]
    held = [(i, c) for i, c in held if c]
    n_docs, all_terms = len(held), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    result = Counter()
    for item_id, text in set(items):
        scores = []
        for doc_id, count in held:
            m = 10 + 90 * sum(count.values()) * n_docs // all_terms
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (1_000_000_000 * count[t] // (1000 * count[t] + 8 * m))
                for t in set(terms(text)) if t in count
            )
            if score > 0:
                scores.append((-score, doc_id is None, doc_id or 0, doc_id))
        result.update((item_id, rank, s[3], -s[0]) for rank, s in enumerate(sorted(scores)[:k], 1))
    return result


@pytest.mark.parametrize(("bucket", "at_once"), [(4_096, 2_000_000), (16, 40)])
def test_top_documents(spark, monkeypatch, bucket, at_once):
    monkeypatch.setattr(ranked_search, "BUCKET", bucket)
    monkeypatch.setattr(ranked_search, "TERMS_AT_ONCE", at_once)
    draw = random.Random(2)
    words = [draw.choice(LETTERS) + "é" * (i % 2) + draw.choice(LETTERS) for i in range(90)]
    text = lambda size: " ".join(words[min(int(draw.expovariate(0.07)), 89)] for _ in range(size)).title()
    docs = documents(spark, [None, "", "one", "x" * 30_000, *[text(draw.randint(1, 60)) for _ in range(250)], *["same words again"] * 30])
    items = [(i, text(draw.randint(1, 25))) for i in range(12)]
    items += [(3, "same again"), (3, "same again"), (20, None), (21, ""), (22, "nowhere"), (None, "one x"), (23, " ".join(words))]
    got = ranked_search.top_documents(docs, spark.createDataFrame([(i, t, 1) for i, t in items], "item_id long, text string, rank int"), k=10).collect()
    assert Counter((r.item_id, r.rank, r.doc_id, r.score) for r in got) == expected(pairs(docs), items, 10)


def test_empty_tables(spark):
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_search.top_documents(empty(spark), items).count() == 0
    assert ranked_search.top_documents(documents(spark), items.limit(0)).count() == 0


def test_short_vectors_are_pruned():
    """A bucket whose longest vector can't reach the score is not looked into."""
    one = np.ones(1, np.int64)
    bucket = ranked_search.Bucket(one, np.array([5.0]), np.array([0, 1]), np.zeros(1, np.int64), 5 * one)
    found = lambda least: len(bucket.search(np.array([0, 1]), np.array([0, 1]), least, np.zeros(2, bool))[0])
    assert (found(5), found(6), found(8)) == (1, 0, 0)
