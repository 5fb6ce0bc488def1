"""The corpus pipeline on made-up documents with one of each fault."""

from __future__ import annotations

import hashlib
import random

import corpus_pipeline


def test_every_stage_takes_effect(spark, scratch_dir):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) for _ in range(3000)]
    noise = lambda k: " ".join(rng.choices(words, k=k))
    texts = [noise(120) for _ in range(400)]
    for i in range(0, 100, 4):
        texts[i] += " zorgle"  # an invented slur
    texts[101] = texts[102]
    texts[103], texts[104] = noise(80), None
    passage, item = noise(70), noise(25)
    texts[105], texts[106] = f"{noise(90)} {passage} é", f"{noise(40)} {passage} {noise(60)}"
    texts[107] = f"{noise(100)} {item}"
    rows = [(i, t, "en", "s", None if t is None else len(t), "more") for i, t in enumerate(texts)]
    rows += [rows[200], rows[200], (None, noise(50), None, None, None, None), (None, noise(50), None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, _more string")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i < 100 and i % 4 == 0)) for i in range(400)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([(5, item), (6, None)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")

    kept = spark.read.parquet(f"{scratch_dir}/documents.parquet")
    after = []
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, kept, scratch_dir)
        if name != "tokens":
            assert result.columns == docs.columns
        result.write.parquet(f"{scratch_dir}/{len(after)}")
        kept = spark.read.parquet(f"{scratch_dir}/{len(after)}")
        after.append(sorted((r.doc_id is None, r.doc_id or 0) for r in kept.collect()))
    gone = lambda a, b: {i for missing, i in a if not missing} - {i for missing, i in b if not missing}
    start = [(d is None, d or 0) for d, *_ in rows]
    assert gone(start, after[0]) == set(range(0, 100, 4))
    assert gone(after[0], after[1]) == {102}
    assert len(after[0]) - len(after[1]) == 3  # two of three equal rows too
    assert after[1] == after[2]
    assert gone(after[2], after[3]) == {107}
    assert after[3] == after[4] and sum(missing for missing, _ in after[4]) == 2
    cut = {r.doc_id: r for r in spark.read.parquet(f"{scratch_dir}/2").collect()}
    assert passage[5:-5] not in cut[105].text and cut[105].n_chars == len(cut[105].text) < 90 * 10
    assert cut[104].text is None and cut[103].text == texts[103]


def test_repeated_passages_are_cut_from_51_words_on(spark, scratch_dir):
    rng = random.Random(8)
    words = lambda k, size: " ".join("".join(rng.choices("abcdefghijklmnop", k=size)) for _ in range(k))
    short, long, tiny = words(51, 3), words(50, 9), words(51, 1)
    parts = [(f"{words(20, 5)}{i}", f"{i}{words(20, 5)}") for i in range(6)]
    texts = [f"{a} {shared} {b}" for (a, b), shared in zip(parts, (short, short, long, long, tiny, tiny))]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in enumerate(texts)], "doc_id long, text string, n_chars long")
    got = {r.doc_id: r.text for r in corpus_pipeline.cut_repeats(spark, docs, scratch_dir).collect()}
    assert got == {i: texts[i] if i in (2, 3) else f"{a} {b}" for i, (a, b) in enumerate(parts)}


def test_a_passage_stays_unless_it_repeats_as_a_whole(spark, scratch_dir):
    """46 words shared with one document and 46 others with the next are no repeated passage of over 50 words."""
    rng = random.Random(4)
    words = lambda k: ["".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(k)]
    middle = words(71)
    texts = [" ".join(w) for w in (middle, words(9) + middle[:46] + words(9), words(9) + middle[-46:] + words(9))]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in enumerate(texts)], "doc_id long, text string, n_chars long")
    assert {r.doc_id: r.text for r in corpus_pipeline.cut_repeats(spark, docs, scratch_dir).collect()} == dict(enumerate(texts))


def test_run_returns_the_last_stage(spark, data_root):
    result = corpus_pipeline.run(spark, f"{data_root}/sf0.001")
    assert result.columns == ["doc_id", "n_tokens", "ids", "decoded_sha256"] and result.count() > 0


def test_tokens_decode_to_the_text(spark, scratch_dir):
    texts = ["Two  words, é and 漢字.", "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.decoded_sha256 for r in corpus_pipeline.tokenize(spark, docs, scratch_dir).collect()}
    assert got == {i: hashlib.sha256((t or "").encode()).hexdigest() for i, t in enumerate(texts)}
