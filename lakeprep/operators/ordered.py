"""Per-key ordered operations that stay balanced when one key is huge.

A window partitioned by key sends every row of a key to one task, so a key that
holds a third of the data would run on one core.  These helpers range-partition
on (keys, order) instead: Spark samples the data and cuts it into ranges of equal
size, so a hot key is spread over many partitions.  Work is done per
(key, partition) slice, and the few rows that cross slice borders are carried
over with small "sentinel" rows rather than by a join with the big side.

The ranges come from a sample, so planning them twice may cut the data in two
ways.  The sliced rows are therefore written once to the shared folder, and
everything that needs slices reads them from there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeprep import workspace

PART = "_slice"
SENTINEL = "_sentinel"


def _sliced(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    ranged = df.repartitionByRange(*[F.col(k).asc_nulls_first() for k in keys], *[F.col(o).asc_nulls_first() for o in order])
    path = workspace.run_dir(df.sparkSession, "slices")
    ranged.withColumn(PART, F.spark_partition_id()).write.parquet(path)
    return df.sparkSession.read.parquet(path).withColumn(SENTINEL, F.lit(False))


def neighbour(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    step: int = 1,
    prefix: str = "next_",
) -> DataFrame:
    """Add ``prefix + v`` for each value: v of the next row (step 1) or previous row (step -1)
    within the same keys, in ``order`` ascending (NULLs first).  Rows tied in the full
    order are adjacent in an arbitrary order, so their ``values`` should agree (true
    when the values are order columns, or when tied rows are copies).
    """
    if step not in (1, -1):
        raise ValueError("step must be 1 or -1")
    keys, order, values = list(keys), list(order), list(values)
    sliced = _sliced(df, keys, order)
    order_struct = F.struct(*[F.col(o) for o in order])
    carry_cols = list(dict.fromkeys(order + values))
    carried = F.struct(*[F.col(c) for c in carry_cols])
    # First row of each slice (for step 1) or last row (for step -1).  With a single
    # order column each carried column is picked on its own, which keeps the aggregate
    # buffers fixed-width (a hash aggregate); a struct of columns needs a sort-based one.
    pick = F.min_by if step == 1 else F.max_by
    if len(order) == 1:
        picked = [pick(F.col(c), F.col(order[0])).alias(c) for c in carry_cols]
        edges = sliced.groupBy(*keys, PART).agg(*picked).select(*keys, PART, F.struct(*carry_cols).alias("_edge"))
    else:
        edges = sliced.groupBy(*keys, PART).agg(pick(carried, order_struct).alias("_edge"))
    # The slice that should receive the edge: previous (step 1) or next (step -1) slice of the key.
    by_slice = Window.partitionBy(*keys).orderBy(PART)
    target = F.lag(PART).over(by_slice) if step == 1 else F.lead(PART).over(by_slice)
    sentinels = (
        edges.withColumn("_target", target)
        .where(F.col("_target").isNotNull())
        .select(
            *[F.col(k) for k in keys],
            *[F.col("_edge").getField(c).alias(c) for c in carry_cols],
            F.col("_target").alias(PART),
            F.lit(True).alias(SENTINEL),
        )
    )
    cols = keys + carry_cols
    extra = [c for c in sliced.columns if c not in cols + [PART, SENTINEL]]
    sentinels = sentinels.select(*cols, *[F.lit(None).cast(sliced.schema[c].dataType).alias(c) for c in extra], PART, SENTINEL)
    both = sliced.unionByName(sentinels)
    # A sentinel sorts after every row of its slice for step 1, before for step -1.
    tie = F.col(SENTINEL).asc() if step == 1 else F.col(SENTINEL).desc()
    w = Window.partitionBy(*keys, PART).orderBy(*[F.col(o).asc_nulls_first() for o in order], tie)
    shift = F.lead if step == 1 else F.lag
    out = both
    for v in values:
        out = out.withColumn(prefix + v, shift(F.col(v)).over(w))
    return out.where(~F.col(SENTINEL)).drop(PART, SENTINEL)


def running_max(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column,
    out: str,
    exclusive: bool = False,
) -> DataFrame:
    """Add ``out``: the largest ``value`` over the rows at or before this one (same keys,
    in ``order`` ascending, NULLs first); with ``exclusive`` only rows strictly before.
    NULL values are ignored.  Rows tied in the full order count in an arbitrary order,
    so callers keep the order total where that matters.
    """
    keys, order = list(keys), list(order)
    sliced = _sliced(df.withColumn("_value", value), keys, order)
    # Largest value of each slice, carried into all later slices of the key.
    last = sliced.groupBy(*keys, PART).agg(F.max("_value").alias("_slice_max"))
    earlier = Window.partitionBy(*keys).orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    carry = last.withColumn("_carry", F.max("_slice_max").over(earlier)).where(F.col("_carry").isNotNull())
    base_cols = sliced.columns
    fixed = keys + ["_value", PART, SENTINEL]
    sentinels = carry.select(
        *[F.col(k) for k in keys],
        *[F.lit(None).cast(sliced.schema[c].dataType).alias(c) for c in base_cols if c not in fixed],
        F.col("_carry").alias("_value"),
        F.col(PART),
        F.lit(True).alias(SENTINEL),
    ).select(*base_cols)
    both = sliced.unionByName(sentinels)
    frame_end = -1 if exclusive else Window.currentRow
    w = (
        Window.partitionBy(*keys, PART)
        .orderBy(F.col(SENTINEL).desc(), *[F.col(o).asc_nulls_first() for o in order])
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )
    return (
        both.withColumn(out, F.max("_value").over(w))
        .where(~F.col(SENTINEL))
        .drop(PART, SENTINEL, "_value")
    )


def joined_text(df: DataFrame, keys: Sequence[str], order: str, text: str, separator: str, out: str) -> DataFrame:
    """Per key, the non-NULL ``text`` values in ascending ``order``, joined with ``separator`` (NULL if there are none).

    Each slice of a key is joined by its own task, then the few slice texts are put together, so
    no task sorts all rows of a large key.  Only the finished text is one value.
    """
    keys = list(keys)
    sep = separator.replace("'", "\\'")
    sliced = _sliced(df.select(*keys, order, F.col(text).alias("_text")), keys, [order])
    parts = sliced.groupBy(*keys, PART).agg(F.expr(f"listagg(_text, '{sep}') WITHIN GROUP (ORDER BY {order})").alias("_part"))
    return parts.groupBy(*keys).agg(F.expr(f"listagg(_part, '{sep}') WITHIN GROUP (ORDER BY {PART})").alias(out))


def numbered(df: DataFrame, keys: Sequence[str], order: Sequence[str], number: str, total: str) -> DataFrame:
    """Add ``number``, the row's place (from 1) among the rows of its keys in ``order``, and ``total``, how many these are.

    Keys are never NULL.  Each slice of a key is numbered by its own task.
    """
    keys = list(keys)
    sliced = _sliced(df, keys, order).drop(SENTINEL)
    sizes = sliced.groupBy(*keys, PART).agg(F.count(F.lit(1)).alias("_size"))
    of_key = Window.partitionBy(*keys)
    before = F.coalesce(F.sum("_size").over(of_key.orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shifts = sizes.select(*keys, PART, before.alias("_before"), F.sum("_size").over(of_key).alias(total))
    place = F.row_number().over(Window.partitionBy(*keys, PART).orderBy(*[F.col(o).asc_nulls_first() for o in order]))
    return sliced.join(shifts, [*keys, PART]).withColumn(number, place + F.col("_before")).drop(PART, "_before")
