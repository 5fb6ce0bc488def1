"""Point-in-range joins.

Spark has no interval join: a theta join ``x BETWEEN lo AND hi`` becomes a nested
loop (or a Cartesian product when nothing is broadcast).  ``range_join`` makes it
an equi-join: each range is repeated once for every cell it touches, each point
falls in exactly one cell, and the bounds are checked as a residual condition.  A
point therefore meets only the ranges of its own cell, and no pair is produced twice.

Cells are cut to the ranges: fixed-width buckets are divided further where they hold
many ranges.  So a point meets few ranges beside those that contain it, however dense
the ranges lie, and wide ranges are not repeated more often than their bucket needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeprep.functions.ip import DEFAULT_BUCKET_WIDTH

BUCKET = "_bucket"
CELL = "_cell"
_CELL_WIDTH = "_cell_width"


def bucketed_ranges(ranges: DataFrame, lo: str, hi: str, width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """One row per (range, bucket it overlaps); inverted or NULL-bounded ranges cover nothing."""
    w = F.lit(width).cast("bigint")
    first = F.floor(F.col(lo) / w).cast("bigint")
    last = F.floor(F.col(hi) / w).cast("bigint")
    return ranges.where(F.col(lo) <= F.col(hi)).withColumn(BUCKET, F.explode(F.sequence(first, last)))


def _within(value: Column, width: int) -> Column:
    """Where ``value`` lies in the row's bucket, counted from 0; beyond a border, the border counts."""
    return F.greatest(F.lit(0), F.least(F.lit(width - 1), value - F.col(BUCKET) * width))


def cell_widths(bucketed: DataFrame, lo: str, hi: str, width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """The width of the cells of each bucket that holds a range.

    A bucket with n ranges has up to n cells.  It has fewer where ranges overlap, so that all
    its ranges together touch at most 3 n cells.
    """
    covered = F.sum(_within(F.col(hi), width) - _within(F.col(lo), width) + 1)
    widest = F.greatest(F.lit(width), covered) / F.count(F.lit(1))
    return bucketed.groupBy(BUCKET).agg(F.ceil(widest).cast("bigint").alias(_CELL_WIDTH))


def in_cells(
    points: DataFrame, ranges: DataFrame, value: str, lo: str, hi: str, width: int = DEFAULT_BUCKET_WIDTH, how: str = "inner"
) -> tuple[DataFrame, DataFrame]:
    """The points with their bucket and cell, and the ranges once for each cell that they touch.

    The cell widths, one number for each bucket with ranges, are sent to every task: at most 65,536 for IPv4 addresses.
    """
    bucketed = bucketed_ranges(ranges, lo, hi, width)
    widths = F.broadcast(cell_widths(bucketed, lo, hi, width))

    def cell(of: str) -> Column:
        return F.floor(_within(F.col(of), width) / F.col(_CELL_WIDTH)).cast("bigint")

    listed = bucketed.join(widths, BUCKET).withColumn(CELL, F.explode(F.sequence(cell(lo), cell(hi)))).drop(_CELL_WIDTH)
    w = F.lit(width).cast("bigint")
    keyed = points.withColumn(BUCKET, F.floor(F.col(value) / w).cast("bigint")).join(widths, BUCKET, how)
    return keyed.withColumn(CELL, cell(value)).drop(_CELL_WIDTH), listed


def range_join(
    points: DataFrame,
    ranges: DataFrame,
    value: str,
    lo: str,
    hi: str,
    width: int = DEFAULT_BUCKET_WIDTH,
    how: str = "inner",
) -> DataFrame:
    """Join each point to every range with ``lo <= value <= hi`` (bounds included).

    ``how`` is ``inner`` or ``left`` (points without a range keep NULL range columns).
    Spark picks the join by the sizes of both sides; when it shuffles them on the cell,
    adaptive execution splits skewed cells.
    Column names of the two inputs must not clash.
    """
    keyed, listed = in_cells(points, ranges, value, lo, hi, width, how)
    cond = (
        (keyed[BUCKET] == listed[BUCKET])
        & (keyed[CELL] == listed[CELL])
        & (keyed[value] >= listed[lo])
        & (keyed[value] <= listed[hi])
    )
    joined = keyed.join(listed, cond, how)
    for side in (keyed, listed):
        joined = joined.drop(side[BUCKET]).drop(side[CELL])
    return joined
