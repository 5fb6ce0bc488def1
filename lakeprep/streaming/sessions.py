"""Each gamer's sessions, kept current while events stream in.

A batch's new events are short sessions of one event each.  Together with the stored sessions they may touch, they are joined
wherever at most the allowed silence lies between two of them.  That way a late event lengthens, joins or starts sessions that
were delivered before, and the order of arrival doesn't matter.

What changes is written as rows to add and rows to take back, so no table is rewritten: the current sessions are those that were
added more often than taken back.  Whether a session is still open follows from the latest event of all gamers, so a
silent gamer's session closes by itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from lakeprep import workspace
from lakeprep.operators.ordered import running_max
from lakeprep.streaming import batches

EVENT = StructType([StructField("user_login", StringType()), StructField("at", TimestampNTZType()), StructField("user_event", StringType())])
SESSION = StructType(
    [StructField("user_login", StringType()), StructField("session_start", TimestampNTZType()), StructField("session_end", TimestampNTZType()), StructField("events", LongType())]
)
CHANGE = StructType([*SESSION, StructField("change", LongType())])


def _silence(minutes: int) -> Column:
    return F.make_dt_interval(mins=F.lit(minutes))


def joined_sessions(parts: DataFrame, minutes: int) -> DataFrame:
    """Sessions made of ``parts``, which are sessions themselves: those at most ``minutes`` apart become one."""
    order = ["session_start", "session_end"]
    reached = running_max(parts, ["user_login"], order, F.col("session_end"), "_reached", exclusive=True)
    starts = F.col("_reached").isNull() | (F.col("session_start") > F.col("_reached") + _silence(minutes))
    placed = running_max(reached, ["user_login"], order, F.when(starts, F.col("session_start")), "_start")
    whole = placed.groupBy("user_login", "_start").agg(F.max("session_end").alias("session_end"), F.sum("events").alias("events"))
    return whole.select("user_login", F.col("_start").alias("session_start"), "session_end", "events")


def current_sessions(spark: SparkSession, root: str) -> DataFrame:
    """The sessions as of the last finished batch: user_login, session_start, session_end, events."""
    changes = batches.read(spark, root, "changes", CHANGE)
    return changes.groupBy(*SESSION.fieldNames()).agg(F.sum("change").alias("change")).where("change > 0").drop("change")


def live_sessions(spark: SparkSession, root: str, minutes: int = 30) -> DataFrame:
    """The current sessions with ``is_open``: whether the latest event of any gamer is at most ``minutes`` after their end."""
    sessions = current_sessions(spark, root)
    latest = sessions.agg(F.max("session_end")).first()[0]
    return sessions.withColumn("is_open", F.lit(latest).cast("timestamp_ntz") <= F.col("session_end") + _silence(minutes))


def add_events(events: DataFrame, root: str, batch: str, minutes: int) -> None:
    """Bring the sessions under ``root`` up to date with a batch of events (user_login, datetime_iso8601, user_event).

    Events without a gamer or a time are left out, and equal ones count once, also across batches.
    """
    spark = events.sparkSession
    arrived = events.select("user_login", F.col("datetime_iso8601").alias("at"), "user_event").where("user_login IS NOT NULL AND at IS NOT NULL").distinct()

    def write(folder: str) -> None:
        # Only stored events and sessions from the time of the batch's own events matter; Parquet's statistics skip the others.
        arrived_dir = workspace.run_dir(spark, "arrived")
        arrived.write.parquet(arrived_dir)
        read = spark.read.schema(EVENT).parquet(arrived_dir)
        first, last = read.agg(F.min("at"), F.max("at")).first()
        near = [F.lit(t).cast("timestamp_ntz") for t in (first, last)]
        known = batches.read(spark, root, "events", EVENT).where(F.col("at").between(*near)).alias("k")
        same = (F.col("n.user_login") == F.col("k.user_login")) & (F.col("n.at") == F.col("k.at")) & F.col("n.user_event").eqNullSafe(F.col("k.user_event"))
        read.alias("n").join(known, same, "left_anti").write.parquet(f"{folder}/events")
        workspace.remove_own(spark, arrived_dir)
        new = spark.read.schema(EVENT).parquet(f"{folder}/events")

        spans = new.groupBy("user_login").agg((F.min("at") - _silence(minutes)).alias("_from"), (F.max("at") + _silence(minutes)).alias("_to"))
        stored = current_sessions(spark, root).where((F.col("session_end") >= near[0] - _silence(minutes)) & (F.col("session_start") <= near[1] + _silence(minutes)))
        touched = stored.join(spans, "user_login").where("session_end >= _from AND session_start <= _to").select(*SESSION.fieldNames())
        single = new.select("user_login", F.col("at").alias("session_start"), F.col("at").alias("session_end"), F.lit(1).cast("long").alias("events"))
        after = joined_sessions(touched.unionByName(single), minutes)
        changes = touched.withColumn("change", F.lit(-1)).unionByName(after.withColumn("change", F.lit(1)))
        changed = changes.groupBy(*SESSION.fieldNames()).agg(F.sum("change").cast("long").alias("change")).where("change != 0")
        changed.write.parquet(f"{folder}/changes")

    batches.write_once(spark, root, batch, write)


def start_sessions(stream: DataFrame, root: str, checkpoint_dir: str, minutes: int = 30, available_now: bool = True, processing_time: str = "1 minute") -> StreamingQuery:
    """Start a query that keeps the sessions under ``root`` current; read them with ``live_sessions``."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        add_events(batch, root.rstrip("/"), f"{query_id}-{batch_id}", minutes)

    writer = stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()
