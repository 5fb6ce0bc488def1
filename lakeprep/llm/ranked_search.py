"""Ranked lexical search: the highest-scoring documents for each item, with buckets of impact vectors by length.

A document's score is the sum of its impacts for the item's terms, all in whole numbers:

    weight of a term    floor(1000 * ln((2 N + 2) / (2 df + 1)))
    m of a document     10 + (90 * n * N) div L
    impact              weight * ((1,000,000,000 * tf) div (1000 * tf + 8 * m))

with N documents that have a term, L terms in all of them, n terms and tf occurrences in the document, and df documents
that hold the term.

1. One pass counts, in each whole text, the terms that any item has, and the statistics follow from all texts.
2. Every document becomes a sparse vector of impacts.  Vectors are range-partitioned and sorted by length, longest
   first, and cut into buckets.
3. An item has to be compared with a bucket only if the length of its longest vector allows for the item's k-th best score
   so far (Cauchy-Schwarz).  Inside, the item's heaviest terms are looked up, and what is left of a vector's length
   bounds all other terms.  The documents that may still reach the score are scored exactly.

The longest vectors are searched first, so that all tasks start with a good score to beat.

Terms are runs of ASCII letters and digits and of characters beyond ASCII, with A-Z lower-cased.  Null and empty texts
have none and are never found.  Repeated documents are all kept, those without an id last among equal scores.  Equal items
count once; different texts with one item_id are items of their own (``item_hash`` tells them apart).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeprep import workspace
from lakeprep.llm.flat import LOWER, SpanHashes, flat_bytes, ranges, slices, word_spans

#: Terms of all items that one pass over the documents looks for.  More items take more passes.
TERMS_AT_ONCE = 2_000_000
BUCKET = 4_096
FOCUS = 8
NO_ID = np.iinfo(np.int64).max
FOUND = "item int, doc_id long, score long"


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each term of all texts, and how many each text has."""
    flat, offsets = flat_bytes(texts)
    flat = LOWER[flat]
    starts, ends, per_text = word_spans(flat, offsets)
    return SpanHashes(flat).of(starts, ends), per_text


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        terms, per_text = _terms(batch.column("text"))
        text = pa.array(np.repeat(np.arange(len(per_text)), per_text))
        yield pa.RecordBatch.from_arrays([batch.column("item_id").take(text), batch.column("item_hash").take(text), pa.array(terms.view(np.int64))], ["item_id", "item_hash", "term"])


def _counted(batches: Iterator[pa.RecordBatch], wanted: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Of each text: how many terms it has, which of the wanted ones (by number), and how often."""
    for batch in slices(batches):
        terms, per_text = _terms(batch.column("text"))
        number = np.minimum(np.searchsorted(wanted, terms), len(wanted) - 1)
        held = wanted[number] == terms
        text = np.repeat(np.arange(len(per_text)), per_text)[held]
        pairs, counts = np.unique(text * len(wanted) + number[held], return_counts=True)
        text, number = np.divmod(pairs, len(wanted))
        offsets = pa.array(np.searchsorted(text, np.arange(len(per_text) + 1)).astype(np.int32))
        lists = [pa.ListArray.from_arrays(offsets, pa.array(values.astype(np.int32))) for values in (number, counts)]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(per_text), *lists], ["doc_id", "n", "terms", "counts"])


def _with_impacts(batches: Iterator[pa.RecordBatch], weights: np.ndarray, documents: int, all_terms: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ends = batch.column("terms").offsets.to_numpy()
        n, tf = batch.column("n").to_numpy(), batch.column("counts").flatten().to_numpy().astype(np.int64)
        m = np.repeat(10 + 90 * n * documents // all_terms, np.diff(ends))
        impacts = weights[batch.column("terms").flatten().to_numpy()] * (1_000_000_000 * tf // (1000 * tf + 8 * m))
        squares = np.concatenate([[0.0], np.cumsum((impacts / 1e6) ** 2)])
        ends = ends - ends[0]
        lists = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(impacts))
        # Rounding in the running sum is covered by a margin, so that a length is never too short.
        lengths = 1e6 * np.sqrt(np.maximum(squares[ends[1:]] - squares[ends[:-1]], 0) + 1e-9 * squares[-1])
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(lengths), batch.column("terms"), lists], ["doc_id", "length", "terms", "impacts"])


class Bucket:
    """Impact vectors of similar length, by document and by term."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray, ends: np.ndarray, terms: np.ndarray, impacts: np.ndarray):
        self.ids, self.lengths, self.ends, self.terms, self.impacts = ids, lengths, ends, terms, impacts
        self.longest = lengths.max()
        by_term = np.argsort(terms, kind="stable")
        self.posted, self.sorted_terms = by_term, terms[by_term]
        self.rows = np.repeat(np.arange(len(ids)), np.diff(ends))

    def search(self, terms: np.ndarray, heaviest: np.ndarray, least: int, in_item: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids and exact scores of all documents that score ``least`` or more, and maybe of some others."""
        if math.sqrt(len(terms)) * self.longest < least:
            return self.ids[:0], self.impacts[:0]
        first, last = np.searchsorted(self.sorted_terms, heaviest), np.searchsorted(self.sorted_terms, heaviest, side="right")
        places = self.posted[ranges(first, last - first)]
        known = np.bincount(self.rows[places], self.impacts[places], len(self.ids))
        squares = np.bincount(self.rows[places], self.impacts[places].astype(float) ** 2, len(self.ids))
        left = np.sqrt(np.maximum(self.lengths**2 - squares, 0) + 1e-9 * self.lengths**2)
        may_reach = np.flatnonzero((known + math.sqrt(len(terms) - len(heaviest)) * left) * (1 + 1e-9) >= least)
        sizes = np.diff(self.ends)[may_reach]
        at = ranges(self.ends[may_reach], sizes)
        in_item[terms] = True
        shared = np.where(in_item[self.terms[at]], self.impacts[at], 0)
        in_item[terms] = False
        sums = np.concatenate([[0], np.cumsum(shared)])
        ends = np.concatenate([[0], np.cumsum(sizes)])
        return self.ids[may_reach], sums[ends[1:]] - sums[ends[:-1]]


class Items(NamedTuple):
    """The terms of each item by number, and each term's weight."""

    terms: list[np.ndarray]
    weights: np.ndarray


def _best(batches: Iterator[pa.RecordBatch], items: Items, least: np.ndarray, k: int) -> Iterator[pa.RecordBatch]:
    """The k best documents of these batches for each item, leaving out those that score below ``least``."""
    least, in_item = np.maximum(least, 1), np.zeros(len(items.weights), bool)
    heaviest = [t[np.argsort(-items.weights[t], kind="stable")[:FOCUS]] for t in items.terms]
    best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(items.terms)
    for batch in batches:
        for start in range(0, batch.num_rows, BUCKET):
            part = batch.slice(start, BUCKET)
            ends = part.column("terms").offsets.to_numpy()
            ids = part.column("doc_id").fill_null(NO_ID).to_numpy()
            bucket = Bucket(ids, part.column("length").to_numpy(), ends - ends[0], part.column("terms").flatten().to_numpy(), part.column("impacts").flatten().to_numpy())
            for i, terms in enumerate(items.terms):
                found, scores = bucket.search(terms, heaviest[i], least[i], in_item)
                enough = scores >= least[i]
                if enough.any():
                    found, scores = (np.concatenate(x) for x in zip(best[i], (found[enough], scores[enough])))
                    kept = np.lexsort((found, -scores))[:k]
                    best[i] = found[kept], scores[kept]
                    if len(kept) == k:
                        least[i] = max(least[i], scores[kept[-1]])
    item = np.repeat(np.arange(len(best), dtype=np.int32), [len(found) for found, _ in best])
    found, scores = (np.concatenate([b[c] for b in best]) if best else np.zeros(0, np.int64) for c in (0, 1))
    yield pa.RecordBatch.from_arrays([pa.array(item), pa.array(found, mask=found == NO_ID), pa.array(scores)], ["item", "doc_id", "score"])


def _search(docs: DataFrame, asked: pa.Table, k: int) -> DataFrame:
    """One pass over the documents for the items whose terms are in ``asked``, sorted by item."""
    spark, base = docs.sparkSession, workspace.run_dir(docs.sparkSession, "ranked-search")
    wanted, number = np.unique(asked.column("term").to_numpy().view(np.uint64), return_inverse=True)
    item = asked.column("item").to_numpy()
    docs.mapInArrow(lambda b: _counted(b, wanted), "doc_id long, n long, terms array<int>, counts array<int>").where("n > 0").write.parquet(f"{base}/counted")
    counted = spark.read.parquet(f"{base}/counted")
    whole = counted.agg(F.count(F.lit(1)).alias("documents"), F.sum("n").alias("terms")).first()
    if not whole.documents:
        return spark.createDataFrame([], FOUND)
    in_docs = counted.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    df = np.zeros(len(wanted), np.int64)
    df[in_docs.column("term").to_numpy()] = in_docs.column("count").to_numpy()
    weights = np.array([math.floor(1000 * math.log((2 * whole.documents + 2) / (2 * int(d) + 1))) for d in df])
    items = Items(np.split(number, np.flatnonzero(np.diff(item)) + 1), weights)

    held = counted.where(F.size("terms") > 0).select("doc_id", "n", "terms", "counts")
    held.mapInArrow(
        lambda b: _with_impacts(b, weights, whole.documents, whole.terms), "doc_id long, length double, terms array<int>, impacts array<long>"
    ).write.parquet(f"{base}/vectors")
    vectors = spark.read.parquet(f"{base}/vectors")
    if vectors.isEmpty():
        return spark.createDataFrame([], FOUND)
    nothing = np.ones(len(items.terms), np.int64)
    share = max(0.0, 1 - BUCKET / whole.documents)
    longest = vectors.where(F.col("length") >= vectors.agg(F.percentile_approx("length", share)).first()[0])
    ordered = longest.mapInArrow(lambda b: _best(b, items, nothing, k), FOUND).withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"))))
    reached = ordered.where(F.col("rank") == k).select("item", F.col("score").alias("least")).toArrow()
    least = nothing.copy()
    least[reached.column("item").to_numpy()] = reached.column("least").to_numpy()
    buckets = vectors.repartitionByRange(F.desc("length"), F.col("doc_id")).sortWithinPartitions(F.desc("length"))
    return buckets.mapInArrow(lambda b: _best(b, items, least, k), FOUND)


def top_documents(docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(item_id, item_hash, rank, doc_id, score): the ``k`` highest-scoring documents for each item, of those that score above 0.

    ``items`` has item_id and text.  Equal scores go by the smaller doc_id.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    asked = items.select(F.col("item_id").cast("long").alias("item_id"), F.xxhash64(text).alias("item_hash"), text.alias("text"))
    terms = asked.mapInArrow(_item_terms, "item_id long, item_hash long, term long").distinct()
    passes = max(1, -(-terms.count() // TERMS_AT_ONCE))
    own_text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    read = docs.select(F.col(id_col).cast("long").alias("doc_id"), own_text.alias("text"))
    spark = docs.sparkSession
    ranked = spark.createDataFrame([], "item_id long, item_hash long, rank int, doc_id long, score long")
    best_first = Window.partitionBy("item").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
    for number in range(passes):
        mine = terms.where(F.pmod(F.xxhash64("item_id", "item_hash"), F.lit(passes)) == number)
        numbered = mine.select(F.dense_rank().over(Window.orderBy("item_id", "item_hash")).alias("item"), "item_id", "item_hash", "term").orderBy("item").toArrow()
        if not numbered.num_rows:
            continue
        numbered = numbered.set_column(0, "item", pa.array(numbered.column("item").to_numpy() - 1))
        keys = spark.createDataFrame(numbered.select(["item", "item_id", "item_hash"]).group_by(["item", "item_id", "item_hash"]).aggregate([]))
        found = _search(read, numbered.select(["item", "term"]), k).withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
        ranked = ranked.unionByName(found.join(F.broadcast(keys), "item").select("item_id", "item_hash", "rank", "doc_id", "score"))
    return ranked
