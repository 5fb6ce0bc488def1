"""Shards of near equal size through fixed virtual slots.

Each record is hashed into one of some thousands of virtual slots, which never change.  A slot map says which
shard holds a slot.  Rebalancing edits the map: slots move from the largest shard to the smallest one until no
move narrows the gap, so records move only with their slots.  A shard that is added starts without slots and
gets them in the same way.  Every map is kept under its version, so a reader can find where a record was.

Sizes are the UTF-8 bytes of a text plus one, so that empty and null texts count too.  Equal rows share a slot.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeprep import workspace

SLOTS = 4096


def records(docs: DataFrame, n_slots: int = SLOTS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, size, text_crc32, virtual_slot) of every row."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary")
    sized = docs.select(F.col(id_col).cast("long").alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return sized.withColumn("virtual_slot", F.pmod(F.xxhash64("doc_id", "size", "text_crc32"), F.lit(n_slots)).cast("int"))


def rebalance(slot_map: Sequence[int], slot_bytes: Sequence[int], n_shards: int) -> list[int]:
    """An edited slot map: a list with the shard of each slot.

    The fullest shard gives the emptiest one the slot that comes closest to half their gap, or swaps two slots,
    as long as that narrows the gap.
    """
    edited = list(slot_map)
    held = [{s for s, shard in enumerate(edited) if shard == k and slot_bytes[s]} for k in range(n_shards)]
    total = [sum(slot_bytes[s] for s in slots) for slots in held]
    while True:
        full, empty = max(range(n_shards), key=total.__getitem__), min(range(n_shards), key=total.__getitem__)
        gap = total[full] - total[empty]
        moves = [s for s in held[full] if slot_bytes[s] < gap]
        if not moves:
            return edited
        slot = min(moves, key=lambda s: (abs(slot_bytes[s] - gap / 2), s))
        moved = slot_bytes[slot]
        held[full].remove(slot)
        held[empty].add(slot)
        total[full] -= moved
        total[empty] += moved
        edited[slot] = empty


def write_slot_map(spark: SparkSession, slot_map: Sequence[int], path: str, version: int) -> None:
    """Store a map as ``path/version=N`` with the columns virtual_slot and shard."""
    shards = F.from_json(F.lit(json.dumps(list(slot_map))), "array<int>")
    spark.range(1).select(F.posexplode(shards).alias("virtual_slot", "shard")).write.parquet(f"{path}/version={version}")


def assign(docs: DataFrame, n_shards: int, n_slots: int = SLOTS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, size, text_crc32, virtual_slot, shard, position) of every row; position counts a shard's rows from 0.

    Only one total for each slot reaches the driver.  Rows are numbered within their virtual slot, and slots within
    their shard, so no task sorts a whole shard.
    """
    spark = docs.sparkSession
    base = workspace.run_dir(spark, "shards")
    records(docs, n_slots, id_col, text_col).write.parquet(f"{base}/records")
    stored = spark.read.parquet(f"{base}/records")
    loads = stored.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))
    slot_bytes = [0] * n_slots
    for row in loads.collect():
        slot_bytes[row.virtual_slot] = row.bytes
    first = [slot % n_shards for slot in range(n_slots)]
    write_slot_map(spark, first, f"{base}/slot_map", 1)
    write_slot_map(spark, rebalance(first, slot_bytes, n_shards), f"{base}/slot_map", 2)
    current = spark.read.parquet(f"{base}/slot_map/version=2")
    earlier = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = current.join(loads, "virtual_slot").select("virtual_slot", "shard", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before"))
    in_slot = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")
    numbered = stored.withColumn("in_slot", F.row_number().over(in_slot) - 1)
    return numbered.join(F.broadcast(slots), "virtual_slot").select(
        "doc_id", "size", "text_crc32", "virtual_slot", "shard", (F.col("before") + F.col("in_slot")).alias("position")
    )
