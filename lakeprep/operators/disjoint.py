"""Overlapping integer ranges rebuilt as disjoint ones, where the narrowest range decides."""

from __future__ import annotations

import heapq
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeprep.operators.ordered import neighbour, running_max


def _narrowest(pieces: pd.DataFrame) -> pd.DataFrame:
    """Cut the ranges of one bucket at every border and give each piece to the narrowest range over it."""
    rows = pieces.sort_values("_from").reset_index(drop=True)
    starts, ends = rows["_from"].tolist(), rows["_to"].tolist()
    rank = list(zip(rows["_width"], rows["_lo"]))
    borders = sorted({*starts, *(end + 1 for end in ends)})
    open_ranges, nxt, out = [], 0, []
    for here, after in zip(borders, borders[1:]):
        while nxt < len(starts) and starts[nxt] == here:
            heapq.heappush(open_ranges, (*rank[nxt], nxt))
            nxt += 1
        while open_ranges and ends[open_ranges[0][2]] < here:
            heapq.heappop(open_ranges)
        if open_ranges:
            out.append((here, after - 1, open_ranges[0][2]))
    cut = pd.DataFrame(out, columns=["_from", "_to", "_row"])
    labels = rows["_label"].take(cut["_row"]).reset_index(drop=True)
    return pd.DataFrame({"_from": cut["_from"], "_to": cut["_to"], "_label": labels})


def disjoint_ranges(ranges: DataFrame, lo: str, hi: str, labels: Sequence[str], width: int = 1 << 20) -> DataFrame:
    """One row per longest run of integers with the same ``labels``.

    An integer takes the labels of the range with the fewest integers over it; then the smallest start wins,
    then the smallest labels in order, NULL last.  A range with lo > hi covers nothing.  Ranges are cut at
    multiples of ``width``, so that one wide range doesn't bring all others into one task, and runs are joined
    again across those cuts.
    """
    label = F.struct(*[F.col(c) for c in labels])
    by_label = F.struct(*[part for c in labels for part in (F.col(c).isNull(), F.col(c))])
    best = ranges.where(F.col(lo) <= F.col(hi)).groupBy(F.col(lo).alias("_lo"), F.col(hi).alias("_hi")).agg(F.min_by(label, by_label).alias("_labels"))
    first, last = F.col("_lo") - F.pmod("_lo", F.lit(width)), F.col("_hi") - F.pmod("_hi", F.lit(width))
    pieces = best.select(
        "_lo", (F.col("_hi") - F.col("_lo")).alias("_width"), "_hi", F.to_json("_labels", {"ignoreNullFields": "false"}).alias("_label"),
        F.explode(F.sequence(first, last, F.lit(width).cast("bigint"))).alias("_bucket"),
    ).select(
        "_bucket", "_lo", "_width", "_label",
        F.greatest("_lo", "_bucket").alias("_from"), F.least("_hi", F.col("_bucket") + (width - 1)).alias("_to"),
    )
    cut = pieces.groupBy("_bucket").applyInPandas(_narrowest, "_from bigint, _to bigint, _label string")
    after = neighbour(cut, [], ["_from"], ["_to", "_label"], step=-1, prefix="_before")
    goes_on = (F.col("_before_to") == F.col("_from") - 1) & (F.col("_before_label") == F.col("_label"))
    runs = running_max(after, [], ["_from"], F.when(~F.coalesce(goes_on, F.lit(False)), F.col("_from")), "_run")
    joined = runs.groupBy("_run").agg(F.max("_to").alias(hi), F.first("_label").alias("_label"))
    fields = F.from_json("_label", best.schema["_labels"].dataType)
    return joined.select(F.col("_run").alias(lo), hi, fields.alias("_labels")).select(lo, hi, *[F.col("_labels")[c].alias(c) for c in labels])
