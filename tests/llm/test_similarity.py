"""Weighted sampling and benchmark leaks against plain Python."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from lakeprep.llm import decontamination, weighted_sampling
from lakeprep.llm.flat import LOWER, SpanHashes, flat_bytes, word_spans
from tests.llm.odd_rows import ODD_TEXTS, documents, empty, pairs


def test_words_of_flat_texts():
    texts = [t or "" for t in ODD_TEXTS]
    flat, offsets = flat_bytes(pa.array(texts))
    flat = LOWER[flat]
    starts, ends, per_text = word_spans(flat, offsets)
    words = [re.findall(rb"[0-9a-z\x80-\xff]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), t.encode())) for t in texts]
    assert per_text.tolist() == [len(w) for w in words]
    assert [flat[a:b].tobytes() for a, b in zip(starts, ends)] == [w for found in words for w in found]
    hashes = SpanHashes(flat).of(starts, ends)
    assert len({*zip(hashes.tolist(), (w for found in words for w in found))}) == len({*hashes.tolist()}) == len({w for found in words for w in found})


def test_collision_rate_is_the_generalised_jaccard_similarity():
    rng = random.Random(2)
    pool = [f"w{i}" for i in range(60)]
    texts = [" ".join(rng.choices(pool[k : k + 40], k=200)) for k in (0, 0, 5, 10, 20)]
    found = weighted_sampling.signatures(pa.array(texts), samples=4000)
    counts = [Counter(t.split()) for t in texts]
    for i in range(1, len(texts)):
        exact = sum((counts[0] & counts[i]).values()) / sum((counts[0] | counts[i]).values())
        assert abs(weighted_sampling.likeness(found[:1], found[i : i + 1])[0] - exact) < 0.035


def test_equal_texts_have_equal_fingerprints_beside_any_number_of_others():
    rng = random.Random(6)
    text = " ".join(rng.choices([f"w{i}" for i in range(90)], k=300))
    alone = weighted_sampling.signatures(pa.array([text]))[0].tolist()
    for size in (2, 5, 300):
        others = [f"other {i}" for i in range(size - 1)]
        assert weighted_sampling.signatures(pa.array([*others, text]))[-1].tolist() == alone


def test_edited_texts_and_next_documents(spark):
    docs = documents(spark)
    rows = sorted(pairs(docs), key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    expected = Counter()
    for (doc_id, text), (_, following) in zip(rows, rows[1:] + rows[:1]):
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        expected[(doc_id, len(text), hashlib.sha256(edited.encode()).hexdigest())] += 1
    got = weighted_sampling.compare_with_next(docs).collect()
    assert Counter((r.doc_id, r.n_chars, r.edited_sha256) for r in got) == expected
    by_id = {r.doc_id: r for r in got}
    assert by_id[13].fingerprint == by_id[14].fingerprint and by_id[13].near_next == 1.0
    assert all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in got)
    assert weighted_sampling.compare_with_next(empty(spark)).count() == 0
    alone = weighted_sampling.compare_with_next(docs.where("doc_id = 15")).collect()
    assert len(alone) == 1 and alone[0].near_next == 1.0


def test_leaks_whole_and_edited(spark):
    """Made-up items; copies are whole, edited in every sixth word, or too short to count."""
    rng = random.Random(7)
    words = [f"w{i}" for i in range(500)]
    items = [" ".join(rng.choices(words, k=24)) for _ in range(30)]
    noise = lambda k: " ".join(rng.choices(words, k=k))
    texts = [noise(200) for _ in range(60)]
    texts[3] = f"{noise(50)}. {items[4].upper()}! {noise(9)}"
    edited = items[5].split()
    edited[2::6] = ["other"] * len(edited[2::6])
    texts[8] = f"{noise(5000)} {' '.join(edited)}"
    texts[9] = f"{noise(30)} {' '.join(items[6].split()[:7])} {noise(30)}"
    table = spark.createDataFrame([*enumerate(items), (None, None), (77, ""), (4, items[4])], "item_id long, text string")
    docs = documents(spark, texts).union(spark.createDataFrame([(3, texts[3], "x", 1)], "doc_id long, text string, bits string, n_tokens int"))
    got = decontamination.find_leaks(docs, table).collect()
    assert sorted((r.doc_id, r.item_id, r.first_word, r.last_word) for r in got) == [(3, 4, 50, 73), (8, 5, 5000, 5023)]
    assert {r.doc_id: round(r.score, 2) for r in got} == {3: 1.0, 8: 0.75}
    assert decontamination.find_leaks(empty(spark), table).count() == 0
    assert decontamination.find_leaks(docs, table.where("false")).count() == 0


def test_alignment_equals_the_cell_by_cell_one():
    rng = np.random.default_rng(4)
    for _ in range(60):
        a, b = rng.integers(0, 5, rng.integers(1, 12)), rng.integers(0, 5, rng.integers(1, 30))
        cells = np.zeros((len(a) + 1, len(b) + 1), int)
        for i in range(len(a)):
            for j in range(len(b)):
                step = decontamination.MATCH if a[i] == b[j] else decontamination.MISMATCH
                cells[i + 1, j + 1] = max(0, cells[i, j] + step, cells[i, j + 1] + decontamination.GAP, cells[i + 1, j] + decontamination.GAP)
        assert decontamination.align(a, b)[0] * decontamination.MATCH * len(a) == cells.max()


def test_short_items_and_often_edited_copies_are_found(spark):
    """Made-up items of one to thirty words; copies are whole, or have every third word changed, or many random edits."""
    rng = random.Random(12)
    words = [f"w{i}" for i in range(3000)]
    noise = lambda k: " ".join(rng.choices(words, k=k))
    items = [f"only{i} " + " ".join(rng.choices(words, k=i % 3)) for i in range(6)] + [noise(rng.randint(8, 70)) for _ in range(300)]
    texts, wanted = [], set()
    for i, item in enumerate(items):
        copy = item.split()
        if i % 3 == 1 and i > 5:
            copy[2::3] = ["other"] * len(copy[2::3])
        if i % 3 == 2 and i > 5:
            for _ in range(len(copy) // 4):
                at = rng.randrange(len(copy))
                copy[at : at + 1] = rng.choice([["new"], ["more", copy[at]], []])
        hashes = {w: n for n, w in enumerate({*copy, *item.split()})}
        score = decontamination.align(*(np.array([hashes[w] for w in t]) for t in (item.split(), copy)))[0]
        texts.append(f"{noise(40)} {' '.join(copy)} {noise(40)}")
        wanted |= {(i, i)} if score >= 0.5 else set()
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), table).collect()}
    assert found <= wanted and len(wanted) > 280
    missed = wanted - found
    assert not [i for i, _ in missed if i < 6 or i % 3 < 2] and len(missed) <= 0.02 * len(wanted)
