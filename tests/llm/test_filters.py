"""Shards, URL rules and license spans against plain Python."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter, defaultdict

from lakeprep.llm import licenses, shards, url_rules
from tests.llm.odd_rows import documents, empty, pairs


def test_shards_are_whole_and_near_equal(spark):
    texts = ["word " * (i * 7 % 90) for i in range(3000)]
    docs = documents(spark, texts)
    got = shards.assign(docs, n_shards=7, n_slots=512).collect()
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in got) == Counter(
        (i, len(t.encode()) + 1, zlib.crc32(t.encode())) for i, t in pairs(docs)
    )
    held, places = Counter(), defaultdict(list)
    for r in got:
        held[r.shard] += r["size"]
        places[r.shard].append(r.position)
    assert set(held) == set(range(7)) and max(held.values()) - min(held.values()) < 0.01 * max(held.values())
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    assert shards.assign(empty(spark), 3).count() == 0


def test_rebalancing_moves_only_what_a_new_shard_needs():
    sizes = [100 + i % 9 for i in range(400)]
    old = shards.rebalance([i % 4 for i in range(400)], sizes, 4)
    new = shards.rebalance(old, sizes, 5)
    moved = [i for i in range(400) if old[i] != new[i]]
    assert 70 <= len(moved) <= 100
    totals = Counter()
    for slot, shard in enumerate(new):
        totals[shard] += sizes[slot]
    assert max(totals.values()) - min(totals.values()) <= max(sizes)


URLS = [
    None, "", "no scheme", "http://", "http://Example.NET/en/1?x=1", "https://a.example.net/de/#f", "http://example.com/de/x", "http://xexample.com/de/x",
    "http://m.example.org/fr/2/", "http://example.org/en/", "http://net", "http://net/", "http://a.net?b=/en/", "http://a://b/c", "x://Ünï.org/fr/é",
]
RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]


def expected_rule(url):
    if url is None or "://" not in url:
        return "", "", None
    host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [h + p for _, h, p in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, max(fits, key=len, default=None)


def test_url_rules(spark):
    pages = spark.createDataFrame([*enumerate(URLS), (None, URLS[4]), (4, URLS[4])], "page_id long, url string")
    labels = spark.createDataFrame([(1, None, None)], "doc_id long, quality int, toxic int")
    got = url_rules.judge(pages, labels, RULES).collect()
    assert Counter((r.page_id, r.host, r.path, r.rule) for r in got) == Counter((p.page_id, *expected_rule(p.url)) for p in pages.collect())
    said = {h + p: v for v, h, p in RULES}
    assert all(r.verdict == said.get(r.rule, "allow") for r in got)


def test_mined_rules_block_the_token_pair_of_bad_pages(spark):
    """Made-up hosts: pills pages in English are bad, all others are fine."""
    rows = [(i, f"http://{h}.example.com/{lang}/{i}") for i, (h, lang) in enumerate([("pills", "en"), ("pills", "fr"), ("news", "en"), ("news", "fr")] * 50)]
    pages = spark.createDataFrame(rows, "page_id long, url string")
    labels = spark.createDataFrame([(i, 0 if "pills" in u and "/en/" in u else 1, 0) for i, u in rows if i % 3], "doc_id long, quality int, toxic int")
    got = {r.page_id: r for r in url_rules.judge(pages, labels, []).collect()}
    assert all((got[i].verdict == "block") == ("pills" in u and "/en/" in u) for i, u in rows)
    assert got[0].mined_tokens == "host=pills path=en" and got[0].mined_confidence == 1.0


def test_license_names_at_every_place(spark):
    docs = documents(spark)
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t))
    expected = Counter()
    for doc_id, text in pairs(docs):
        found = words(text)
        places = [(i, label) for label, phrase in licenses.PHRASES for i in range(len(found)) if found[i : i + len(phrase.split())] == phrase.split()]
        starts = [i for i, _ in places]
        expected[(doc_id, len(found), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places})))] += 1
    got = licenses.scan(docs).collect()
    assert Counter((r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in got) == expected
    assert licenses.scan(empty(spark)).count() == 0


def test_edited_notice_is_one_span(spark):
    notice = "permission is hereby granted free of charge to any person obtaining one copy of this new software and associated documentation files"
    got = licenses.scan(spark.createDataFrame([(1, f"a b c {notice} d"), (2, "permission is hereby granted")], "doc_id long, text string")).collect()
    assert {r.doc_id: r.labels for r in got} == {1: "mit-notice", 2: ""}


def test_edited_notice_with_repeated_word_pairs_is_one_span(spark):
    notice = "you may not use this file except in compliance with the license you may also obtain a copy of the license at"
    got = licenses.scan(spark.createDataFrame([(1, notice), (2, f"a b {notice} c d {notice}")], "doc_id long, text string")).collect()
    assert {r.doc_id: r.labels for r in got} == {1: "apache-2.0", 2: "apache-2.0"}


def test_repeated_words_are_no_notice(spark):
    """Made-up texts that have one word pair of a notice many times."""
    texts = ["results" + " 2-0" * 8, "4-0 " * 7, "the license " * 12, "a copy of the license at " * 5]
    got = licenses.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {(r.labels, r.score) for r in got} == {("", 0.0)}


def most_in_order(places: list[int]) -> int:
    best = []
    for i, at in enumerate(places):
        best.append(1 + max((best[k] for k in range(i) if places[k] < at), default=0))
    return max(best, default=0)


def test_notices_equal_a_search_at_every_place(spark):
    """Notices with words changed, added, left out or swapped, against a plain search along each diagonal."""
    draw = random.Random(6)
    texts = []
    for _, notice in licenses.NOTICES * 12:
        words = notice.split()
        for _ in range(draw.randint(0, 4)):
            at, change = draw.randrange(len(words)), draw.choice("cars")
            words[at : at + 1] = {"c": ["new"], "a": [words[at], draw.choice(words)], "r": [], "s": words[at : at + 1]}[change]
            if change == "s":
                words.insert(draw.randrange(len(words)), words.pop(at))
        texts.append(" ".join(["a", *words, "the license", *words[: draw.randint(0, len(words))]]))
    expected = {}
    for i, text in enumerate(texts):
        found, labels = text.split(), {label for label, phrase in licenses.PHRASES if f" {phrase} " in f" {text} "}
        for label, notice in licenses.NOTICES:
            known = notice.split()
            votes = [(p, -at) for p in range(len(found) - 1) for at in range(len(known) - 1) if found[p : p + 2] == known[at : at + 2]]
            for diagonal in {p + at for p, at in votes}:
                near = sorted(v for v in votes if abs(sum(v) - diagonal) <= licenses.NEAR)
                if most_in_order([-at for _, at in near]) / (len(known) - 1) >= 0.8:
                    labels.add(label)
        expected[i] = ",".join(sorted(labels))
    got = licenses.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.labels for r in got} == expected
