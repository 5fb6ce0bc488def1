"""SimHash fingerprints and groups against a comparison of all pairs."""

from __future__ import annotations

import re

import numpy as np
from xxhash import xxh64_intdigest

from lakeprep.llm import simhash
from tests.llm.odd_rows import documents, empty, pairs


def fingerprint(text: str) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    grams = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def components(bits: list[int], distance: int) -> list[int]:
    parent = list(range(len(bits)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(bits):
        for j in range(i):
            if (a ^ bits[j]).bit_count() <= distance:
                a_root, b_root = root(i), root(j)
                parent[max(a_root, b_root)] = min(a_root, b_root)
    return [root(i) for i in range(len(bits))]


def test_fingerprints_of_odd_texts(spark):
    docs = documents(spark)
    got = sorted((r.doc_id or -1, r.bits & (2**64 - 1)) for r in simhash.fingerprints(docs).collect())
    assert got == sorted((i or -1, fingerprint(t)) for i, t in pairs(docs))
    assert simhash.near_duplicate_groups(simhash.fingerprints(empty(spark))).count() == 0


def test_groups_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(simhash, "LEAF", 40)
    rng = np.random.default_rng(3)
    bits = [int(x) for x in rng.integers(0, 1 << 64, 600, np.uint64)]
    for _ in range(900):  # chains of near copies
        bits.append(bits[rng.integers(len(bits))] ^ sum({1 << int(b) for b in rng.integers(0, 64, rng.integers(0, 5))}))
    signed = np.array(bits, np.uint64).view(np.int64).tolist()
    found = simhash.near_duplicate_groups(spark.createDataFrame(list(enumerate(signed)), "doc_id long, bits long"))
    assert [r.component_id for r in found.orderBy("doc_id").collect()] == components(bits, 3)


def test_rows_without_an_id_get_a_group(spark):
    rows = [(None, 0), (None, 1), (7, 3), (None, -1)]
    found = simhash.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, bits long")).collect()
    assert sorted((r.bits, r.component_id) for r in found if r.bits >= 0) == [(0, 7), (1, 7), (3, 7)]
    assert [r.component_id for r in found if r.bits < 0] == [None]


def test_a_dense_leaf_is_split_and_keeps_its_links():
    rng = np.random.default_rng(1)
    centre = np.uint64(0x0123456789ABCDEF)
    bits = np.unique(np.array([centre ^ np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, 3).astype(np.uint64)) for _ in range(14_000)]))
    groups = simhash.link_groups(bits, 3)
    merged = set()
    for group in sorted(groups, key=len, reverse=True):
        if not merged or merged & set(group.tolist()):
            merged |= set(group.tolist())
    assert merged == set(bits.tolist())
