"""Benchmark items in training documents: rare n-gram seeds, then Smith-Waterman alignment.

Of every four neighbouring words of the items, the first three are hashed, and so are both triples with one of the inner words left out,
so that n-grams survive where single words were changed.  One pass over the documents reports which of these each document has.
N-grams that few documents have are the seeds that say most; the commonest quarter of an item's n-grams counts half.  A copy that
scores half still has a tenth of an item's n-grams; documents with as much are aligned with it word by
word.  The alignment allows for words that were changed, added or left out, and its score is the share of the best
possible one: 1 for a whole copy.

Words are runs of ASCII letters and digits and of characters beyond ASCII, with A-Z lower-cased.  Null and empty
texts match nothing.  An item of one or two words is a seed as a whole.  Rows that are equal in id and text count as one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeprep import workspace
from lakeprep.llm.flat import BASE, LOWER, SpanHashes, flat_bytes, mix, slices, word_spans

#: Bits of an n-gram's hash by which documents are filtered before the join.  The filter has this fixed size.
FILTER_BITS = 22
MATCH, MISMATCH, GAP = 2, -1, -1
#: The places of an n-gram's words.  Items that are shorter than three words are taken whole.
PLACES = (0, 1, 2), (0, 1, 3), (0, 2, 3)
WHOLE = (0,), (0, 1)


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    flat, offsets = flat_bytes(texts)
    flat = LOWER[flat]
    starts, ends, per_text = word_spans(flat, offsets)
    return SpanHashes(flat).of(starts, ends), per_text


def _grams(batches: Iterator[pa.RecordBatch], ids: list[str], wanted: bytes | None) -> Iterator[pa.RecordBatch]:
    """The distinct n-grams of each item, or those of each document that pass the filter."""
    passes = None if wanted is None else np.unpackbits(np.frombuffer(wanted, np.uint8)).astype(bool)
    for batch in slices(batches):
        hashes, per_text = _word_hashes(batch.column("text"))
        text = np.repeat(np.arange(len(per_text)), per_text)
        found = []
        for places in PLACES + WHOLE:
            size = max(0, len(hashes) - places[-1])
            grams = np.full(size, sum(4**p for p in places), np.uint64)
            for p in places:
                grams = grams * BASE + hashes[p : p + size]
            grams, own = mix(grams), text[:size]
            keep = own == text[places[-1] :]
            if passes is not None:
                keep &= passes[grams >> np.uint64(64 - FILTER_BITS)]
            elif places in WHOLE:
                keep &= per_text[own] == len(places)
            found.append((own[keep], grams[keep]))
        own, grams = (np.concatenate([f[k] for f in found]) for k in (0, 1))
        found = np.unique(np.rec.fromarrays([own, grams], names="text,gram"))
        rows = pa.array(found["text"].astype(np.int64))
        yield pa.RecordBatch.from_arrays([*[batch.column(c).take(rows) for c in ids], pa.array(found["gram"].view(np.int64))], [*ids, "gram"])


def align(item: np.ndarray, text: np.ndarray) -> tuple[float, int, int]:
    """The Smith-Waterman score of two word sequences as a share of the best, and the first and last word of ``text`` in it."""

    def best(a: np.ndarray, b: np.ndarray) -> tuple[int, int, int]:
        steps = GAP * np.arange(len(b) + 1)
        row, top = np.zeros(len(b) + 1, np.int64), (0, 0, 0)
        for i, word in enumerate(a):
            new = np.maximum(row + GAP, 0)
            new[1:] = np.maximum(new[1:], row[:-1] + np.where(b == word, MATCH, MISMATCH))
            row = np.maximum.accumulate(new - steps) + steps
            at = int(row.argmax())
            if row[at] > top[0]:
                top = int(row[at]), i + 1, at
        return top

    if not len(item) or not len(text):
        return 0.0, 0, 0
    score, used, end = best(item, text)
    _, _, length = best(item[:used][::-1], text[:end][::-1])
    return score / (MATCH * len(item)), end - length, end - 1


def _aligned(batches: Iterator[pa.RecordBatch], min_score: float) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "text_hash", "item_id", "score", "first_word", "last_word"]
    for batch in slices(batches):
        texts, n_words = _word_hashes(batch.column("text"))
        items, n_item = _word_hashes(batch.column("item"))
        text_ends, item_ends = np.cumsum(n_words), np.cumsum(n_item)
        rows = []
        for i in range(batch.num_rows):
            score, first, last = align(items[item_ends[i] - n_item[i] : item_ends[i]], texts[text_ends[i] - n_words[i] : text_ends[i]])
            if score >= min_score:
                rows.append((i, score, first, last))
        kept = pa.array([r[0] for r in rows], pa.int64())
        yield pa.RecordBatch.from_arrays(
            [*[batch.column(c).take(kept) for c in names[:3]], pa.array([r[1] for r in rows], pa.float64()), *[pa.array([r[k] for r in rows], pa.int64()) for k in (2, 3)]],
            names,
        )


def find_leaks(
    docs: DataFrame, items: DataFrame, min_score: float = 0.5, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(doc_id, text_hash, item_id, score, first_word, last_word): each document that holds a copy of an item.

    ``items`` has item_id and text.  first_word and last_word say where the copy stands in the document.
    """
    spark = docs.sparkSession
    base = workspace.run_dir(spark, "decontamination")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{base}/{name}")
        return spark.read.parquet(f"{base}/{name}")

    def texts(df: DataFrame, own_id: str, own_text: str, name: str) -> DataFrame:
        text = F.coalesce(F.col(own_text).cast("string"), F.lit(""))
        return df.select(F.col(own_id).cast("long").alias(name), F.xxhash64(text).alias("text_hash"), text.alias("text"))

    asked = texts(items, "item_id", "text", "item_id").distinct()
    item_ids, doc_ids = ["item_id", "text_hash"], ["doc_id", "text_hash"]
    of_items = written(asked.mapInArrow(lambda b: _grams(b, item_ids, None), "item_id long, text_hash long, gram long"), "items")
    slots = of_items.select(F.shiftrightunsigned("gram", 64 - FILTER_BITS).alias("slot")).distinct().toArrow()
    bits = np.zeros(1 << FILTER_BITS, bool)
    bits[slots.column("slot").to_numpy()] = True
    wanted = np.packbits(bits).tobytes()
    read = texts(docs, id_col, text_col, "doc_id")
    hits = written(read.mapInArrow(lambda b: _grams(b, doc_ids, wanted), "doc_id long, text_hash long, gram long"), "hits")
    counts = hits.groupBy("gram").agg(F.count(F.lit(1)).alias("in_docs"))
    counted = of_items.join(counts, "gram", "left").fillna(0, "in_docs")
    limits = counted.groupBy(F.col("item_id").alias("limit_id"), F.col("text_hash").alias("item_hash")).agg(
        F.percentile_approx("in_docs", 0.75).alias("limit"), F.greatest(F.least(F.lit(3), F.count(F.lit(1))), F.floor(F.count(F.lit(1)) / 10)).alias("needed")
    )
    own_limit = (F.col("text_hash") == F.col("item_hash")) & F.col("item_id").eqNullSafe(F.col("limit_id"))
    weight = F.when(F.col("in_docs") <= F.col("limit"), 2).otherwise(1)
    seeds = written(counted.join(limits, own_limit).select("gram", "item_id", "item_hash", "needed", weight.alias("weight")), "seeds")
    shared = hits.join(seeds, "gram").groupBy(*doc_ids, "item_id", "item_hash", "needed").agg(F.sum("weight").alias("weight")).where("weight >= needed")
    found = shared.select(F.col("doc_id").alias("found_id"), F.col("text_hash").alias("found_hash"), F.col("item_id").alias("asked_id"), "item_hash")
    candidates = written(found, "candidates")
    one_each = read.join(candidates, (F.col("text_hash") == F.col("found_hash")) & F.col("doc_id").eqNullSafe(F.col("found_id")))
    asked = asked.select("item_id", F.col("text_hash").alias("asked_hash"), F.col("text").alias("item"))
    one_each = one_each.join(asked, (F.col("item_hash") == F.col("asked_hash")) & F.col("item_id").eqNullSafe(F.col("asked_id")))
    aligned = one_each.select(*doc_ids, "text", "item_id", "item").mapInArrow(
        lambda b: _aligned(b, min_score), "doc_id long, text_hash long, item_id long, score double, first_word long, last_word long"
    )
    return aligned.distinct()
