"""Running aggregates over streams that keep a results table current.

No watermark is set: late rows still update the windows they belong to, which
is what a login count "late rows included" needs.  State grows with the number
of windows (hours), not with rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeprep.operators import tables


def hourly_event_counts(landed: DataFrame, event: str = "login") -> DataFrame:
    """Rows whose user_event is exactly ``event``, counted per UTC hour: window_start, logins."""
    rows = landed.where((F.col("user_event") == event) & F.col("datetime_iso8601").isNotNull())
    return rows.groupBy(F.window("datetime_iso8601", "1 hour").start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("logins")
    )


def upsert(spark: SparkSession, name: str, rows: DataFrame, keys: Sequence[str], root: str) -> None:
    """Replace the table rows whose key appears in ``rows`` and add the rest (idempotent)."""
    if not spark.catalog.tableExists(name):
        tables.create_or_replace(spark, rows, name, root)
        return
    kept = tables.read(spark, name).join(rows.select(*keys), list(keys), "left_anti")
    tables.create_or_replace(spark, kept.unionByName(rows), name, root)


def start_current_table(
    aggregate: DataFrame,
    name: str,
    keys: Sequence[str],
    root: str,
    checkpoint_dir: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep table ``name`` equal to the aggregate's latest totals, batch by batch (update mode)."""
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        upsert(batch.sparkSession, name, batch, keys, root)

    writer = aggregate.writeStream.outputMode("update").foreachBatch(each_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
