"""Near-duplicate documents by SimHash fingerprints and a vantage-point tree.

A fingerprint has 64 bits; bit i is set if it is set in over half of the XXH64 hashes of a text's word
shingles.  Documents link when their fingerprints differ in few bits, and linked documents form groups.

Search.  Of two fingerprints within ``2k + 1`` bits, one half (32 bits) differs in ``k`` bits at most.  So each
half has a vantage-point tree of its own: every level measures the Hamming distance to a vantage point and
sends near fingerprints to one side and far ones to the other.  By the triangle bound a partner within ``k``
bits is on the same side, or in the ring of ``k`` distances behind the border; fingerprints of that ring go to
both sides.  So any linked pair meets in at least one leaf, and no pair is missed.  The leaves are Spark groups
and their number grows with the number of fingerprints.  A leaf that is still large is split further by
the same rule inside its task.  A leaf returns one row for each member of a group, never all pairs.

Equal fingerprints are one node, so exact copies cost nothing in the search.  A text without words has
fingerprint zero and links like any other.  Null texts count as empty; rows with a null id get a group too, whose
number is the smallest id in it that is not null, or null if there is none.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeprep import workspace
from lakeprep.llm.flat import id_and_text, slices
from lakeprep.operators.components import components

LEAF = 1_500
#: Share of the fingerprints on one side of a level, copies from the ring included, when half of 32 bits is the border.
SIDE = 0.57


def _fingerprints(batches: Iterator[pa.RecordBatch], words: int, seed: int) -> Iterator[pa.RecordBatch]:
    from xxhash import xxh64_intdigest as xxh64

    for batch in slices(batches):
        out = np.zeros(batch.num_rows, ">u8")
        for i, text in enumerate(batch.column("text").cast(pa.binary())):
            found = text.as_py().lower().split()
            if not found:
                continue
            votes, total = np.zeros(64, np.int64), max(1, len(found) - words + 1)
            for start in range(0, total, 1 << 16):
                part = found[start : start + (1 << 16) + words - 1]
                grams = map(b" ".join, zip(*[part[k:] for k in range(words)])) if len(found) >= words else [b" ".join(found)]
                hashes = np.fromiter((xxh64(g, seed) for g in grams), np.uint64).astype(">u8")
                votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int32)
            out[i] = np.packbits(votes * 2 > total).view(">u8")[0]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(out.astype(np.uint64).view(np.int64))], ["doc_id", "bits"])


def fingerprints(docs: DataFrame, words: int = 3, seed: int = 42, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, bits): the SimHash of each text's shingles of ``words`` words, as a signed 64-bit integer.

    A-Z are lower-cased and words are split at ASCII white space.  A text with fewer words is one shingle.
    """
    return id_and_text(docs, id_col, text_col).mapInArrow(lambda b: _fingerprints(b, words, seed), "doc_id long, bits long")


def _leaves(half: np.ndarray, vantage: np.ndarray, within: int) -> tuple[np.ndarray, np.ndarray]:
    """The positions of fingerprints and the leaves they go to, one bit of the leaf's number for each level."""
    at, leaf = np.arange(len(half)), np.zeros(len(half), np.int64)
    for point in vantage:
        distance = np.bitwise_count(half[at] ^ point)
        both = (distance > 15) & (distance <= 15 + within)
        at, leaf = np.r_[at, at[both]], np.r_[leaf * 2 + (distance > 15), leaf[both] * 2]
    return at, leaf


def _spread(batches: Iterator[pa.RecordBatch], levels: int, within: int) -> Iterator[pa.RecordBatch]:
    points = np.random.default_rng(0).integers(0, 1 << 32, (2, levels), np.uint32)
    for batch in batches:
        bits = batch.column("bits").to_numpy().view(np.uint64)
        for side, half in enumerate(((bits >> np.uint64(32)).astype(np.uint32), bits.astype(np.uint32))):
            at, leaf = _leaves(half, points[side], within)
            yield pa.RecordBatch.from_arrays([pa.array(leaf * 2 + side), pa.array(bits[at].view(np.int64))], ["leaf", "bits"])


def link_groups(bits: np.ndarray, distance: int, depth: int = 0) -> list[np.ndarray]:
    """Groups of two or more fingerprints that hang together by links; groups may overlap and then belong together."""
    if len(bits) > 8 * LEAF and depth < 40:
        point = bits[np.random.default_rng(depth).integers(len(bits))]
        far = np.bitwise_count(bits ^ point)
        border = int(np.median(far))
        near = bits[far <= border + distance]
        rest = bits[far > border]
        if max(len(near), len(rest)) < 0.9 * len(bits):
            return link_groups(near, distance, depth + 1) + link_groups(rest, distance, depth + 1)
    linked = np.zeros(len(bits), bool)
    step = max(1, (4 << 20) // max(1, len(bits)))
    for start in range(0, len(bits), step):
        near = np.bitwise_count(bits[start : start + step, None] ^ bits[None, :]) <= distance
        linked[start : start + step] = near.sum(axis=1) > 1
    rest, groups = bits[linked], []
    while len(rest):
        front, group = rest[:1], [rest[:1]]
        rest = rest[1:]
        while len(front) and len(rest):
            step = max(1, (4 << 20) // len(rest))
            near = (np.bitwise_count(front[:step, None] ^ rest[None, :]) <= distance).any(axis=0)
            front = np.r_[front[step:], rest[near]]
            group.append(rest[near])
            rest = rest[~near]
        groups.append(np.concatenate(group))
    return groups


def _links(table: pa.Table, distance: int) -> pa.Table:
    groups = link_groups(np.unique(table.column("bits").to_numpy().view(np.uint64)), distance)
    member = np.concatenate([np.zeros(0, np.uint64), *groups]).view(np.int64)
    via = np.concatenate([np.zeros(0, np.int64), *[np.full(len(g), g.view(np.int64).min()) for g in groups]])
    return pa.table({"bits": member, "via": via.astype(np.int64)})


def near_duplicate_groups(fingerprinted: DataFrame, distance: int = 3) -> DataFrame:
    """(doc_id, bits, component_id): the smallest doc_id that links of ``distance`` bits or fewer lead to, its own included.

    ``fingerprinted`` has doc_id and bits.
    """
    spark = fingerprinted.sparkSession
    base = workspace.run_dir(spark, "simhash")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{base}/{name}")
        return spark.read.parquet(f"{base}/{name}")

    every = written(fingerprinted.select("doc_id", "bits"), "fingerprints")
    nodes = written(every.groupBy("bits").agg(F.min("doc_id").alias("first_id")), "nodes")
    levels = max(0, math.ceil(math.log(max(1, nodes.count()) / LEAF) / -math.log(SIDE)))
    within = distance // 2
    links = (
        nodes.select("bits")
        .mapInArrow(lambda b: _spread(b, levels, within), "leaf long, bits long")
        .groupBy("leaf")
        .applyInArrow(lambda t: _links(t, distance), "bits long, via long")
    )
    grouped = components(links, "bits", "via")
    members = grouped.join(nodes, "bits")
    smallest = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = written(
        nodes.join(members.join(smallest, "component").select("bits", "component_id", F.lit(True).alias("linked")), "bits", "left").select(
            "bits", F.when(F.col("linked"), F.col("component_id")).otherwise(F.col("first_id")).alias("component_id")
        ),
        "labels",
    )
    return every.join(labels, "bits").select("doc_id", "bits", "component_id")
