"""Continuous landing of JSON log files into the typed landing table.

The file source remembers which files it has read (in the checkpoint), so each
arriving file is landed once, whatever its modification time.  One query reads
the files and writes both the landing table and the quarantine.  Each batch becomes
one folder in either place, moved there when it is complete: readers see whole
batches only, and a batch that is run again after a stop changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeprep import workspace
from lakeprep.plans.loads import LANDING_SCHEMA
from lakeprep.sources import logs

# Files are never skipped for being old: late files still land.
MAX_FILE_AGE = "36500d"

LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
TASKS_PER_CORE = 8


def limit_listing_tasks(spark: SparkSession) -> None:
    """Let file streams of the session look up a batch's files in a few tasks for each core.

    By default there is a task for each file, up to 10,000, which takes longer than reading small files.  A file stream
    looks at the session for this number at every batch, so it stays set.  A number that the caller has set is kept.
    """
    if spark.conf.get(LISTING_TASKS, None) is None:
        spark.conf.set(LISTING_TASKS, str(TASKS_PER_CORE * spark.sparkContext.defaultParallelism))


def log_file_stream(spark: SparkSession, stage_dir: str, max_files_per_batch: int | None = None) -> DataFrame:
    """Lines of JSON-lines files as they arrive under ``stage_dir`` (recursively), see ``logs.log_lines``."""
    reader = (
        spark.readStream.format("text")
        .option("lineSep", "\n")
        .option("recursiveFileLookup", True)
        .option("maxFileAge", MAX_FILE_AGE)
    )
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return logs.log_lines(reader.load(stage_dir))


def typed_landing_rows(records: DataFrame) -> DataFrame:
    """Valid records typed for landing, stamped with the batch's load time in whole seconds."""
    typed = logs.typed_records(records)
    return typed.select(
        logs.FILE,
        logs.ROW,
        F.date_trunc("second", F.current_timestamp()).alias("load_ltz"),
        "datetime_iso8601",
        "user_event",
        "user_login",
        "ip_address",
    )


def quarantine_rows(records: DataFrame) -> DataFrame:
    """Records whose text is not a JSON object, kept as written."""
    return records.where(~logs.is_object("raw_log")).select(logs.FILE, logs.ROW, "raw_log")


def start_ingest(
    spark: SparkSession,
    stage_dir: str,
    landing_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    processing_time: str = "5 minutes",
) -> StreamingQuery:
    """Start the query that lands arriving files and sets invalid records aside.

    With ``available_now`` it processes everything pending and stops; otherwise it
    polls on ``processing_time``.
    """
    limit_listing_tasks(spark)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        query_id = session.sparkContext.getLocalProperty("sql.streaming.queryId")
        lines_dir = workspace.run_dir(session, "log-lines")
        # Spark reads about 32 small files in a task, each of which would write a file of its own.
        few = batch.coalesce(TASKS_PER_CORE * session.sparkContext.defaultParallelism)
        records = logs.number_lines(few, stage_dir, lines_dir)
        for rows, out in ((typed_landing_rows(records), landing_dir), (quarantine_rows(records), quarantine_dir)):
            # Readers skip folders whose name starts with an underscore.
            unfinished = f"{out.rstrip('/')}/_{uuid.uuid4().hex}"
            rows.write.parquet(unfinished)
            workspace.publish(session, unfinished, f"{out.rstrip('/')}/{query_id}-{batch_id}")
        workspace.remove_own(session, lines_dir)

    writer = log_file_stream(spark, stage_dir).writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def run_pending(queries: list[StreamingQuery]) -> None:
    """Wait for availableNow queries to finish, raising any query failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def landed_rows(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The landing table as it is now."""
    return spark.read.schema(LANDING_SCHEMA).option("recursiveFileLookup", True).parquet(landing_dir)


def landed_stream(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The landing table read as a stream of its landed rows (all landing columns)."""
    reader = spark.readStream.schema(LANDING_SCHEMA).option("recursiveFileLookup", True).option("maxFileAge", MAX_FILE_AGE)
    return reader.parquet(landing_dir)
