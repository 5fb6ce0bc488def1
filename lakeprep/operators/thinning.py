"""Lines with fewer vertices that keep their course to within a tolerance.

The ends of a line stay.  Of the vertices between two kept neighbours the farthest from the straight way stays too, if it
is farther than the tolerance, and so on.  Stretches of ordinary length are thinned by one call each.  Longer ones are first
split by aggregates over all their vertices, so no line is too long for a task.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeprep import workspace

#: Stretches with up to this many vertices between their ends are thinned in one call.
WHOLE = 10_000

_STRETCH = ["line", "a", "b", "ax", "ay", "bx", "by"]


def _squared_distance(x, y, ax, ay, bx, by, largest: Callable, smallest: Callable):
    """From (x, y) to the segment between two points, squared; for columns as for arrays."""
    dx, dy = bx - ax, by - ay
    along = ((x - ax) * dx + (y - ay) * dy) / largest(dx * dx + dy * dy, 1e-300)
    along = smallest(largest(along, 0.0), 1.0)
    off_x, off_y = x - ax - along * dx, y - ay - along * dy
    return off_x * off_x + off_y * off_y


def _kept_between(x: np.ndarray, y: np.ndarray, tolerance: float) -> list[int]:
    """Places of the vertices to keep between the first and the last."""
    kept, stretches = [], [(0, len(x) - 1)]
    while stretches:
        a, b = stretches.pop()
        if b - a > 1:
            off = _squared_distance(x[a + 1 : b], y[a + 1 : b], x[a], y[a], x[b], y[b], np.maximum, np.minimum)
            farthest = int(off.argmax())
            if off[farthest] > tolerance * tolerance:
                middle = a + 1 + farthest
                kept.append(middle)
                stretches += [(a, middle), (middle, b)]
    return kept


def kept_vertices(vertices: DataFrame, tolerance: float, whole: int = WHOLE) -> DataFrame:
    """(line, place) of the vertices that a thinned line keeps.

    ``vertices`` has line, place (from 1, without gaps), and x and y on a plane, in the unit of ``tolerance``.
    """
    spark = vertices.sparkSession

    @F.pandas_udf("array<bigint>")
    def thinned(x: pd.Series, y: pd.Series, ax: pd.Series, ay: pd.Series, bx: pd.Series, by: pd.Series) -> pd.Series:
        rows = zip(x, y, ax, ay, bx, by)
        return pd.Series([_kept_between(np.r_[x0, xs, x1], np.r_[y0, ys, y1], tolerance) for xs, ys, x0, y0, x1, y1 in rows], dtype=object)

    def written(rows: DataFrame, name: str) -> DataFrame:
        path = workspace.run_dir(spark, name)
        rows.write.parquet(path)
        return spark.read.parquet(path)

    # Written first: if the input comes from a join on the line, Spark would otherwise keep each line in the task of that join.
    vertices = written(vertices, "flat-vertices")
    at = F.struct("x", "y")
    ends = written(vertices.groupBy("line").agg(F.max("place").alias("b"), F.min_by(at, "place").alias("_a"), F.max_by(at, "place").alias("_b")), "line-ends")
    kept = ends.select("line", F.explode(F.array_distinct(F.array(F.lit(1).cast("bigint"), F.col("b").cast("bigint")))).alias("place"))
    spans = ends.select("line", F.lit(1).cast("bigint").alias("a"), F.col("b").cast("bigint").alias("b"), *[F.col(f"_{end}.{axis}").alias(f"{end}{axis}") for end in "ab" for axis in "xy"])
    between = vertices.select("line", F.col("place").cast("bigint").alias("place"), "x", "y").join(spans, "line").where("place > a AND place < b")
    while True:
        between = written(between, "line-stretches")
        stretch = between.where(F.col("b") - F.col("a") <= whole + 1).groupBy(*_STRETCH).agg(F.sort_array(F.collect_list(F.struct("place", "x", "y"))).alias("v"))
        places = F.explode(thinned("v.x", "v.y", "ax", "ay", "bx", "by"))
        kept = kept.unionByName(stretch.select("line", "a", places.alias("_i")).select("line", (F.col("a") + F.col("_i")).alias("place")))
        long = between.where(F.col("b") - F.col("a") > whole + 1)
        if long.isEmpty():
            return kept
        off = _squared_distance(*[F.col(c) for c in ("x", "y", "ax", "ay", "bx", "by")], lambda c, low: F.greatest(c, F.lit(low)), lambda c, high: F.least(c, F.lit(high)))
        farthest = F.max(F.struct(off.alias("off"), (-F.col("place")).alias("early"), F.col("x").alias("mx"), F.col("y").alias("my"))).alias("m")
        split = long.groupBy("line", "a", "b").agg(farthest).where(F.col("m.off") > tolerance * tolerance)
        split = written(split.select("line", "a", "b", (-F.col("m.early")).alias("middle"), "m.mx", "m.my"), "line-splits")
        kept = kept.unionByName(split.select("line", F.col("middle").alias("place")))
        halves, first = long.join(split, ["line", "a", "b"]).where("place != middle"), F.col("place") < F.col("middle")
        begins = [F.when(first, F.col(old)).otherwise(F.col(new)).alias(old) for old, new in (("a", "middle"), ("ax", "mx"), ("ay", "my"))]
        stops = [F.when(first, F.col(new)).otherwise(F.col(old)).alias(old) for old, new in (("b", "middle"), ("bx", "mx"), ("by", "my"))]
        between = halves.select("line", "place", "x", "y", *begins, *stops)
