"""Repeated passages against a count of all windows."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from lakeprep.llm import repeats
from tests.llm.odd_rows import documents, empty, pairs

LENGTH = 60


def expected(rows: list[tuple], length: int) -> Counter:
    windows = Counter(t.encode()[i : i + length] for _, t in rows for i in range(len(t.encode()) - length + 1))
    out = Counter()
    for doc_id, text in rows:
        data = text.encode()
        removed = np.zeros(len(data), bool)
        for i in range(len(data) - length + 1):
            if windows[data[i : i + length]] > 1:
                removed[i : i + length] = True
        n_spans = int((removed & ~np.r_[False, removed[:-1]]).sum()) if len(data) else 0
        out[(doc_id, len(data), int(removed.sum()), n_spans, bytes(np.frombuffer(data, np.uint8)[~removed]))] += 1
    return out


def made_up_texts() -> list[str]:
    """Noise with shared passages of many lengths, at the ends, in the middle, overlapping and repeated in place."""
    rng = random.Random(9)
    noise = lambda k: "".join(rng.choices("abcdefé ", k=k))
    shared = [noise(k) for k in (LENGTH - 2, LENGTH - 1, LENGTH, LENGTH + 1, 150, 400)]
    texts = [noise(rng.randint(0, 300)) + rng.choice(shared) + noise(rng.randint(0, 200)) for _ in range(80)]
    texts += [shared[5][a : a + rng.randint(30, 200)] + noise(40) for a in range(0, 300, 9)]
    return [*texts, "ab" * 100, noise(LENGTH) * 2, noise(90), shared[4], shared[4]]


@pytest.mark.parametrize("passages", [2_000, 8])
def test_removed_bytes_equal_a_count_of_all_windows(spark, monkeypatch, passages):
    monkeypatch.setattr(repeats, "PASSAGES", passages)
    docs = documents(spark).select("doc_id", "text").union(spark.createDataFrame(list(enumerate(made_up_texts(), 100)), "doc_id long, text string"))
    got = repeats.remove_repeats(docs, LENGTH).collect()
    assert Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got) == expected(pairs(docs), LENGTH)


def without_repeated_words(rows: list[tuple], length: int) -> Counter:
    """Each text without words that a repeated window of words covers, nor what follows them up to the next word."""
    spans = [[m.span() for m in re.finditer(r"[a-z0-9\u0080-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), t))] for _, t in rows]
    words = [[re.sub("[A-Z]", lambda m: m[0].lower(), t[a:b]) for a, b in s] for (_, t), s in zip(rows, spans)]
    windows = Counter(tuple(w[i : i + length]) for w in words for i in range(len(w) - length + 1))
    out = Counter()
    for (doc_id, text), places, found in zip(rows, spans, words):
        gone = {k for i in range(len(found) - length + 1) if windows[tuple(found[i : i + length])] > 1 for k in range(i, i + length)}
        ends = [a for a, _ in places[1:]] + [len(text)]
        cut = {c for k in gone for c in range(places[k][0], ends[k])}
        out[(doc_id, "".join(c for i, c in enumerate(text) if i not in cut))] += 1
    return out


@pytest.mark.parametrize("passages", [2_000, 4])
def test_repeated_windows_of_words(spark, monkeypatch, passages):
    monkeypatch.setattr(repeats, "PASSAGES", passages)
    rng = random.Random(7)
    noise = lambda k: "".join(rng.choice(["a", "Be", "été", "x1", "漢字", "word"]) + rng.choice([" ", ", ", ". ", "\n", " - "]) for _ in range(k))
    shared = [noise(k) for k in (9, 10, 11, 25, 60)]
    texts = [noise(rng.randint(0, 60)) + rng.choice(shared) + noise(rng.randint(0, 40)) for _ in range(80)]
    texts += [shared[4], shared[4].upper(), "(" + shared[3], "again and " * 20]
    docs = documents(spark).select("doc_id", "text").union(spark.createDataFrame(list(enumerate(texts, 100)), "doc_id long, text string"))
    got = repeats.remove_repeats(docs, 10, by_words=True).collect()
    assert Counter((r.doc_id, bytes(r.kept).decode()) for r in got) == without_repeated_words(pairs(docs), 10)


def test_whole_characters_and_empty_tables(spark):
    texts = ["xé" + "ab" * 20, "yè" + "ab" * 20]
    got = repeats.remove_repeats(documents(spark, texts), 20, whole_characters=True).collect()
    assert {bytes(r.kept).decode() for r in got if r.doc_id in (0, 1)} == {"xé", "yè"}
    assert repeats.remove_repeats(empty(spark), LENGTH).count() == 0
    carried = repeats.remove_repeats(documents(spark, texts), 20, carry=["bits", "doc_id"]).where("doc_id = 1").collect()
    assert [tuple(r.row) for r in carried] == [("x", 1)]


def test_longest_matches_equal_those_of_all_pairs():
    rng = np.random.default_rng(5)
    for size in (1, 2, 30, 200):
        text = rng.integers(0, 3, size, np.uint8)
        data = text.tobytes()
        same = lambda a, b: next((k for k in range(size) if max(a, b) + k == size or data[a + k] != data[b + k]), size)
        assert repeats.longest_matches(text, size).tolist() == [max((same(a, b) for b in range(size) if b != a), default=0) for a in range(size)]
