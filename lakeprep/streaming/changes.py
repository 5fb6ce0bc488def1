"""Change feeds over an append-only table folder.

A consumer is a checkpointed stream over the table's files: each run delivers
the rows added since the last one.  Every batch is written to its own folder,
named by batch id and overwritten on a replay, so a retried batch never
duplicates rows.  The files each batch consumed are recorded too, which lets
``pending_rows`` show what is waiting without touching the consumer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lakeprep.streaming.ingest import MAX_FILE_AGE

FILE = "_source_file"


def change_stream(spark: SparkSession, table_dir: str, schema: StructType) -> DataFrame:
    """Rows appended to the Parquet folder ``table_dir``, with the file each came from."""
    return (
        spark.readStream.schema(schema)
        .option("maxFileAge", MAX_FILE_AGE)
        .parquet(table_dir)
        .withColumn(FILE, F.col("_metadata.file_path"))
    )


def start_consumer(
    spark: SparkSession,
    table_dir: str,
    schema: StructType,
    sink_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Deliver new rows of ``table_dir`` to ``sink_dir/rows`` and record their files in ``sink_dir/files``."""
    sink = sink_dir.rstrip("/")

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            batch.drop(FILE).write.mode("overwrite").parquet(f"{sink}/rows/batch_id={batch_id}")
            batch.select(F.col(FILE).alias("file_path")).distinct().write.mode("overwrite").parquet(
                f"{sink}/files/batch_id={batch_id}"
            )
        finally:
            batch.unpersist()

    writer = change_stream(spark, table_dir, schema).writeStream.foreachBatch(each_batch).option(
        "checkpointLocation", checkpoint_dir
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 minutes")
    return writer.start()


def delivered_rows(spark: SparkSession, sink_dir: str, schema: StructType) -> DataFrame:
    """All rows a consumer has delivered so far, in the table's columns."""
    return spark.read.schema(schema).parquet(f"{sink_dir.rstrip('/')}/rows").select(*schema.fieldNames())


def pending_rows(spark: SparkSession, table_dir: str, schema: StructType, sink_dir: str) -> DataFrame:
    """Rows of ``table_dir`` that the consumer writing to ``sink_dir`` has not consumed yet.

    A plain batch read: it neither starts the consumer nor moves its position.
    """
    rows = spark.read.schema(schema).parquet(table_dir).withColumn(FILE, F.col("_metadata.file_path"))
    files_dir = f"{sink_dir.rstrip('/')}/files"
    try:
        consumed = spark.read.parquet(files_dir).select(F.col("file_path").alias(FILE))
    except Exception as err:  # no batch has run yet: nothing consumed
        if "PATH_NOT_FOUND" not in str(err) and "UNABLE_TO_INFER_SCHEMA" not in str(err):
            raise
        return rows.drop(FILE)
    return rows.join(consumed, FILE, "left_anti").drop(FILE)
