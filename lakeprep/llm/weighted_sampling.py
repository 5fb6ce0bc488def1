"""Document fingerprints by consistent weighted sampling.

A text is a set of words weighted by their number.  For each of the samples, every word draws two gamma values
and a shift that depend on the word and the sample alone; they turn its weight into a level and a rank, and the
word with the lowest rank is the sample.  Two texts take the same sample with a probability equal to their
generalised Jaccard similarity (the sum of the smaller weights over the sum of the larger ones).  A fingerprint
keeps a byte of each sample, and the likeness of two fingerprints corrects for bytes that agree by chance.

Texts without words, null ones among them, share one fingerprint.  Equal texts have equal fingerprints.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeprep import workspace
from lakeprep.llm.flat import LOWER, SpanHashes, flat_bytes, id_and_text, mix, slices, word_spans

SAMPLES = 64
DRAW_BITS = 20


@functools.cache
def _draws() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The gamma(2, 1) values r and ln(c) and the shifts that words choose from, and the rank of a word of weight 1."""
    rng = np.random.default_rng(11)
    r, c = rng.gamma(2, 1, (2, 1 << DRAW_BITS))
    shift = rng.random(1 << DRAW_BITS)
    return r, np.log(c), shift, (np.log(c) - r * (1 - shift)).astype(np.float32)


def signatures(texts: pa.Array, samples: int = SAMPLES) -> np.ndarray:
    """A row of ``samples`` bytes for each text."""
    flat, offsets = flat_bytes(texts)
    flat = LOWER[flat]
    starts, ends, per_text = word_spans(flat, offsets)
    words = SpanHashes(flat).of(starts, ends)
    owner = np.repeat(np.arange(len(texts)), per_text)
    out = np.zeros((len(texts), samples), np.uint8)
    if not len(words):
        return out
    # Whole hashes, so that a text's samples don't depend on the texts beside it.
    order = np.lexsort((words, owner))
    words, owner = words[order], owner[order]
    distinct = np.flatnonzero(np.r_[True, (words[1:] != words[:-1]) | (owner[1:] != owner[:-1])])
    weights = np.diff(np.r_[distinct, len(words)])
    words, owner = words[distinct], owner[distinct]
    first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
    r, log_c, shift, rank_of_one = _draws()
    heavy = np.flatnonzero(weights > 1)
    log_weight = np.log(weights[heavy])
    for k in range(samples):
        draw = (words * np.uint64((0x9E3779B97F4A7C15 * (2 * k + 1)) & (2**64 - 1)) >> np.uint64(64 - DRAW_BITS)).astype(np.int32)
        rank = rank_of_one[draw]
        its = draw[heavy]
        level = np.floor(log_weight / r[its] + shift[its])
        rank[heavy] = log_c[its] - r[its] * (level - shift[its] + 1)
        lowest = np.minimum.reduceat(rank, first)
        out[owner[first], k] = mix(lowest.view(np.uint32).astype(np.uint64)) >> np.uint64(56)
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The estimated similarity, from 0 to 1, of each row's two signatures."""
    return np.clip(((a == b).mean(axis=1) - 1 / 256) / (1 - 1 / 256), 0, 1)


FIELDS = {
    "doc_id": pa.int64(), "n_chars": pa.int64(), "edited_sha256": pa.string(), "fingerprint": pa.string(),
    "edited_fingerprint": pa.string(), "near_edited": pa.float64(), "near_next": pa.float64(),
}
SCHEMA = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def _compare(ids: list, texts: list[str]) -> dict[str, list | np.ndarray]:
    """The results of all texts but the last, each of which has the one after it as its next."""
    edited = [a[: len(a) - len(a) // 2] + b[: len(a) // 2] for a, b in zip(texts, texts[1:])]
    own, changed = signatures(pa.array(texts, pa.string())), signatures(pa.array(edited, pa.string()))
    return {
        "doc_id": ids[:-1],
        "n_chars": [len(t) for t in texts[:-1]],
        "edited_sha256": [hashlib.sha256(t.encode()).hexdigest() for t in edited],
        "fingerprint": [s.tobytes().hex() for s in own[:-1]],
        "edited_fingerprint": [s.tobytes().hex() for s in changed],
        "near_edited": likeness(own[:-1], changed),
        "near_next": likeness(own[:-1], own[1:]),
    }


def _stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Results of a part in the order of its rows, then a row with its first and its last document, whose next is elsewhere."""
    part, ids, texts, first = TaskContext.get().partitionId(), [], [], None
    fields = FIELDS | {"part": pa.int32(), "first_text": pa.string(), "last_text": pa.string()}
    schema = pa.schema(list(fields.items()))
    for batch in slices(batches):
        ids, texts = ids[-1:] + batch.column("doc_id").to_pylist(), texts[-1:] + batch.column("text").to_pylist()
        first = texts[0] if first is None else first
        if len(texts) > 1:
            rows = _compare(ids, texts)
            blank = [None] * (len(ids) - 1)
            yield pa.RecordBatch.from_pydict(rows | {"part": blank, "first_text": blank, "last_text": blank}, schema)
    if texts:
        edge = dict.fromkeys(FIELDS) | {"doc_id": ids[-1], "part": part, "first_text": first, "last_text": texts[-1]}
        yield pa.RecordBatch.from_pylist([edge], schema)


def _finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            yield pa.RecordBatch.from_pydict(_compare([row["doc_id"], None], [row["last_text"], row["next_text"]]), pa.schema(list(FIELDS.items())))


def compare_with_next(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of each text and of an edited one, and how near the fingerprints are.

    The edited text has its last half (``n_chars // 2`` characters) replaced by the first characters of the next
    document, by ascending id; the last document is followed by the first.  Rows without an id come first, equal ids
    are ordered by text.  Texts move once, into parts by id.  Only the two outer documents of each part are
    compared afterwards.
    """
    spark = docs.sparkSession
    path = f"{workspace.run_dir(spark, 'weighted-sampling')}/rows"
    ordered = id_and_text(docs, id_col, text_col).repartitionByRange(F.col("doc_id").asc_nulls_first())
    ordered.sortWithinPartitions(F.col("doc_id").asc_nulls_first(), "text").mapInArrow(
        _stream, f"{SCHEMA}, part int, first_text string, last_text string"
    ).write.option("compression", "zstd").parquet(path)
    rows = spark.read.parquet(path)
    edges = rows.where("part IS NOT NULL")
    by_part = Window.orderBy("part")
    order = edges.select("part").select("part", F.coalesce(F.lead("part").over(by_part), F.min("part").over(Window.partitionBy())).alias("next_part"))
    following = edges.select(F.col("part").alias("next_part"), F.col("first_text").alias("next_text"))
    last = edges.select("part", "doc_id", "last_text").join(order, "part").join(following, "next_part").select("doc_id", "last_text", "next_text")
    return rows.where("part IS NULL").select(*FIELDS).unionByName(last.mapInArrow(_finish, SCHEMA))
