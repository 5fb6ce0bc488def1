"""The exact best matches of many queries, by adding up scores term by term.

Vectors are taken as sparse rows of integer weights.  Each dimension is a term whose postings are the vectors that have
a weight for it.  For a block of queries, every term adds its weighted postings to a dense array of scores;
nothing is skipped.  Scores below the k-th best so far are parted off, and what is left of all blocks is merged.

Queries and candidates are dealt into blocks by hash, and each pair of a query block and a lane of candidates is one
task.  A task reads its queries first and then streams its candidates, so its memory doesn't depend on the table.

Vectors that are null or hold a null or non-finite component take no part.  Missing components count as zero.  A row is no
match for queries with its own id.  Repeated queries count once; different vectors with one id are queries of their own
(``query_hash`` tells them apart).  Repeated candidates are all kept.  Scores are longs, and wrap as Spark's longs do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeprep.llm.flat import ranges

QUERIES, CANDIDATES, LANES = 2_048, 8_192, 64
#: Candidates and queries whose scores are added up at a time; such an array stays in a core's cache.
TILE = 128, 512
FOUND = "query_id long, query_hash long, vec_id long, score long"


def finite_vectors(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))), F.lit(False))


def dense(lists: pa.ListArray, width: int | None = None) -> np.ndarray:
    """Lists of numbers as rows of ``width`` (by default, of the longest); missing entries are zero, further ones are cut."""
    lengths = pc.list_value_length(lists).to_numpy()
    values = lists.flatten().to_numpy()
    width = int(lengths.max(initial=0)) if width is None else width
    if (lengths == width).all():
        return values.reshape(len(lists), width)
    row, place = np.repeat(np.arange(len(lists)), lengths), ranges(np.zeros(len(lengths), np.int64), lengths)
    rows = np.zeros((len(lists), width), values.dtype)
    rows[row[place < width], place[place < width]] = values[place < width]
    return rows


def add_up(candidates: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """The score of each candidate for each query: every term adds its postings, times the queries' weights.

    Both have a row per term.  A term that most candidates have is added as a full row, others only where they have it.
    """
    scores = np.zeros((candidates.shape[1], queries.shape[1]), candidates.dtype)
    product = np.empty_like(scores)
    for weights, wanted in zip(candidates, queries):
        if not wanted.any():
            continue
        posted = np.flatnonzero(weights)
        if 2 * len(posted) > len(weights):
            scores += np.multiply.outer(weights, wanted, out=product)
        elif len(posted):
            scores[posted] += np.multiply.outer(weights[posted], wanted, out=product[: len(posted)])
    return scores


class BestMatches:
    """The ``k`` best candidates so far of each query in a block."""

    def __init__(self, ids: np.ndarray, hashes: np.ndarray, weights: np.ndarray, k: int):
        self.ids, self.hashes, self.weights, self.k = ids, hashes, weights, k
        self.length = np.sqrt((weights.astype(float) ** 2).sum(axis=1).max(initial=0))
        self.found = np.zeros((3, 0), np.int64)
        self.least = np.full(len(ids), np.iinfo(np.int64).min)

    def _number_type(self, weights: np.ndarray) -> type:
        """The smallest type that holds all scores: no partial sum is greater than the product of two vectors' lengths."""
        most = 1.01 * self.length * np.sqrt((weights.astype(float) ** 2).sum(axis=1).max(initial=0)) + self.length
        return next((t for t in (np.int16, np.int32) if most < np.iinfo(t).max), np.int64)

    def add(self, ids: np.ndarray, weights: np.ndarray) -> None:
        kind = self._number_type(weights)
        terms, wanted = weights.T.astype(kind), self.weights.T.astype(kind)
        lowest = np.iinfo(kind).min
        rows, width = TILE
        by_id = np.argsort(self.ids, kind="stable")
        sorted_ids = self.ids[by_id]
        own_from, own_to = np.searchsorted(sorted_ids, ids), np.searchsorted(sorted_ids, ids, side="right")
        own_row = np.repeat(np.arange(len(ids)), own_to - own_from)
        own_query = by_id[ranges(own_from, own_to - own_from)]
        for a in range(0, len(ids), rows):
            found = [self.found]
            mine = (own_row >= a) & (own_row < a + rows)
            for b in range(0, len(self.ids), width):
                scores = add_up(terms[:, a : a + rows], wanted[:, b : b + width])
                here = mine & (own_query >= b) & (own_query < b + width)
                scores[own_row[here] - a, own_query[here] - b] = lowest
                least = np.maximum(self.least[b : b + width], lowest + 1)
                if len(scores) > self.k:
                    least = np.maximum(least, np.partition(scores, -self.k, axis=0)[-self.k]) if (least == lowest + 1).any() else least
                row, query = np.nonzero(scores >= least.astype(kind))
                found.append(np.stack([query + b, ids[row + a], scores[row, query].astype(np.int64)]))
            self._keep(np.concatenate(found, axis=1))

    def _keep(self, found: np.ndarray) -> None:
        query, ids, score = found[:, np.lexsort((found[1], -found[2], found[0]))]
        first = np.searchsorted(query, np.arange(len(self.ids) + 1))
        place = np.arange(len(query)) - first[query]
        kept = place < self.k
        self.found = np.stack([query, ids, score])[:, kept]
        last = place == self.k - 1
        self.least[query[last]] = score[last]

    def rows(self) -> pa.RecordBatch:
        query, ids, score = self.found
        return pa.RecordBatch.from_arrays([*map(pa.array, (self.ids[query], self.hashes[query], ids, score))], ["query_id", "query_hash", "vec_id", "score"])


def _search(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Rows come by task, with a task's queries before its candidates."""
    task, asked, best = None, [], None
    for batch in batches:
        ids, hashes, tasks = (batch.column(c).to_numpy() for c in ("vec_id", "hash", "task"))
        is_query = batch.column("is_query").to_numpy(zero_copy_only=False)
        edges = np.flatnonzero(np.r_[True, (np.diff(tasks) != 0) | (is_query[1:] != is_query[:-1]), True]) if len(ids) else np.zeros(1, int)
        for a, b in zip(edges[:-1], edges[1:]):
            if tasks[a] != task:
                if best is not None:
                    yield best.rows()
                task, asked, best = tasks[a], [], None
            lists = batch.column("weights").slice(a, b - a)
            if is_query[a]:
                asked.append((ids[a:b], hashes[a:b], lists))
            elif asked or best is not None:
                if best is None:
                    weights = dense(pa.concat_arrays([x[2] for x in asked]))
                    best = BestMatches(np.concatenate([x[0] for x in asked]), np.concatenate([x[1] for x in asked]), weights, k)
                    asked = []
                best.add(ids[a:b], dense(lists, best.weights.shape[1]))
    if best is not None:
        yield best.rows()


def top_matches(vectors: DataFrame, is_query: Column, k: int, scale: float = 64.0, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(query_id, query_hash, rank, vec_id, score): the ``k`` candidates with the highest inner product for each query.

    Weights are ``floor(scale * component)``.  All rows are candidates, and those with ``is_query`` are queries too.
    Equal scores go by the smaller id.
    """
    weights = F.transform(F.col(vector_col), lambda x: F.floor(x.cast("double") * scale))
    rows = vectors.where(finite_vectors(F.col(vector_col)) & F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("vec_id"), weights.alias("weights"), F.coalesce(is_query, F.lit(False)).alias("is_query")
    )
    sizes = rows.agg(F.count(F.lit(1)).alias("rows"), F.count_if("is_query").alias("queries")).first()
    blocks, lanes = max(1, -(-sizes.queries // QUERIES)), min(LANES, max(1, -(-sizes.rows // CANDIDATES)))
    hashed = rows.withColumn("hash", F.xxhash64("vec_id", "weights"))
    block, lane = (F.pmod(F.col("hash"), F.lit(n)) for n in (blocks, lanes))
    queries = hashed.where("is_query").dropDuplicates(["vec_id", "weights"])
    asked = queries.withColumn("lane", F.explode(F.sequence(F.lit(0), F.lit(lanes - 1)))).withColumn("block", block)
    others = hashed.withColumn("is_query", F.lit(False)).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).withColumn("lane", lane)
    dealt = asked.unionByName(others).select("vec_id", "hash", "weights", "is_query", (F.col("block") * lanes + F.col("lane")).cast("int").alias("task"))
    placed = dealt.repartitionById(blocks * lanes, F.col("task")).sortWithinPartitions("task", F.desc("is_query"))
    found = placed.mapInArrow(lambda batches: _search(batches, k), FOUND)
    order = Window.partitionBy("query_id", "query_hash").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "query_hash", "rank", "vec_id", "score")
