"""Game log records: staging, validation and typed fields.

A log record arrives as the text of one JSON object, with the file it came from
and its row number in that file.  A file that is listed twice is one file, so the
stage holds each (file, row) once.  A record is valid when its text parses as a
JSON object; invalid records are set aside, never guessed at.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from lakeprep import workspace
from lakeprep.functions.times import parse_event_time
from lakeprep.sources.files import plain_path

FILE = "log_file_name"
ROW = "log_file_row_id"
KEYS = [FILE, ROW]

# JSON keys of a log record, read by exact, case-sensitive name.
FIELDS = ["datetime_iso8601", "ip_address", "user_event", "user_login", "agent"]

# A JSON value from '{' to '}' is an object (JSON allows these four blanks around it).
_OBJECT = r"\A[ \t\r\n]*\{(?s:.*)\}[ \t\r\n]*\z"
_END = "end of record"

RECORD_SCHEMA = StructType(
    [
        StructField(FILE, StringType()),
        StructField(ROW, LongType()),
        StructField("file_last_modified", TimestampType()),
        StructField("raw_log", StringType()),
    ]
)


def framed_json(raw: Column | str) -> Column:
    """The text parsed as the first of two array elements, or NULL when that is not valid JSON.

    Spark's parser stops at the end of the first value and ignores what follows.  The
    second element, a known text, shows that the first one was all there was.
    """
    raw = F.col(raw) if isinstance(raw, str) else raw
    return F.try_parse_json(F.concat(F.lit("["), raw, F.lit(f',"{_END}"]')))


def is_whole(framed: Column) -> Column:
    """True when the framed text was one JSON value with nothing after it."""
    end = F.try_variant_get(framed, "$[1]", "string") == _END
    return F.coalesce(end & F.try_variant_get(framed, "$[2]", "variant").isNull(), F.lit(False))


def is_object(raw: Column | str) -> Column:
    """True when the text is one valid JSON object (not an array, a scalar or broken text).

    Text after the object makes a record invalid, and so does a repeated key.
    """
    raw = F.col(raw) if isinstance(raw, str) else raw
    return raw.rlike(_OBJECT) & is_whole(framed_json(raw))


def field(framed: Column, key: str) -> Column:
    """A top-level key of a framed record as text exactly as written; JSON null or a missing key give NULL."""
    return F.try_variant_get(framed, f"$[0]['{key}']", "string")


def stage_records(records: DataFrame) -> DataFrame:
    """One row per (file, row): repeated listings of a file collapse to one.

    Copies of a (file, row) carry the same record, so any one is kept.  Copies
    are rare, so looking for them before the shuffle would sort every map task's
    input for little gain; instead rows shuffle on the two keys and the first row
    of each key is kept after one sort.
    """
    order = F.col("raw_log") if "raw_log" in records.columns else F.col(ROW)
    first = F.row_number().over(Window.partitionBy(*KEYS).orderBy(order))
    return records.repartition(*KEYS).withColumn("_copy", first).where(F.col("_copy") == 1).drop("_copy")


def typed_records(staged: DataFrame) -> DataFrame:
    """Valid records with their typed fields.

    Columns: log_file_name, log_file_row_id, file_last_modified, datetime_iso8601
    (TIMESTAMP_NTZ), ip_address, user_event, user_login, agent.  The JSON text is
    parsed once per row and not carried further.
    """
    modified = F.col("file_last_modified") if "file_last_modified" in staged.columns else F.lit(None).cast("timestamp")
    framed = staged.where(F.col("raw_log").rlike(_OBJECT)).select(
        F.col(FILE), F.col(ROW), modified.alias("file_last_modified"), framed_json("raw_log").alias("_framed")
    )
    v = F.col("_framed")
    fields = F.struct(
        is_whole(v).alias("_whole"),
        parse_event_time(field(v, "datetime_iso8601")).alias("datetime_iso8601"),
        field(v, "ip_address").alias("ip_address"),
        field(v, "user_event").alias("user_event"),
        field(v, "user_login").alias("user_login"),
        field(v, "agent").alias("agent"),
    )
    # Filters on plain columns would move below the parsing and repeat it for each of them.  They stay above an inlined array.
    return framed.select(FILE, ROW, "file_last_modified", F.inline(F.array(fields))).where("_whole").drop("_whole")


def parse_stage(records: DataFrame) -> DataFrame:
    """Typed valid records of the stage, each (file, row) once.

    The dedup shuffle runs first, so parsing, the costly part, runs once per
    distinct record and is spread over all shuffle partitions whatever the input's
    file layout (a single large file would otherwise be parsed by one task).
    """
    cols = [c for c in records.columns if c in (FILE, ROW, "file_last_modified", "raw_log")]
    return typed_records(stage_records(records.select(*cols)))


def parsed_logs(records: DataFrame) -> DataFrame:
    """The current feed: valid records whose ``agent`` is absent or JSON null.

    Columns: log_file_name, log_file_row_id, user_event, user_login, ip_address,
    datetime_iso8601.
    """
    return parse_stage(records).where(F.col("agent").isNull()).select(
        FILE, ROW, "user_event", "user_login", "ip_address", "datetime_iso8601"
    )


def invalid_records(records: DataFrame) -> DataFrame:
    """Stage records whose text is not a JSON object: log_file_name, log_file_row_id, raw_log."""
    return stage_records(
        records.where(~is_object("raw_log")).select(FILE, ROW, "raw_log")
    )


def log_lines(reader: DataFrame) -> DataFrame:
    """Lines of text files with where they lie: ``_path``, ``_block``, ``file_last_modified``, ``raw_log``."""
    return reader.select(
        plain_path("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("_metadata.file_modification_time").alias("file_last_modified"),
        F.col("value").alias("raw_log"),
    )


def number_lines(lines: DataFrame, root: str, stage_dir: str) -> DataFrame:
    """Stage records of ``log_lines`` under ``root``, numbered from 1 within each file.

    The lines are written once to ``stage_dir`` in the order in which they were read, so the files
    themselves are read once.  A large file is read in blocks by many tasks; the line counts of its
    earlier blocks give each block its first number.
    """
    lines.withColumn("_line", F.monotonically_increasing_id()).write.parquet(stage_dir)
    staged = lines.sparkSession.read.parquet(stage_dir)
    blocks = staged.groupBy("_path", "_block").agg(F.min("_line").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    earlier = F.sum("_lines").over(Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1))
    shifts = blocks.select("_path", "_block", (F.coalesce(earlier, F.lit(0)) + 1 - F.col("_first")).alias("_shift"))
    name = F.regexp_replace("_path", r"^.*?" + re.escape(re.sub(r"^file:/*", "/", root.rstrip("/"))) + "/", "")
    return staged.join(shifts, ["_path", "_block"]).select(
        name.alias(FILE), (F.col("_line") + F.col("_shift")).alias(ROW), "file_last_modified", "raw_log"
    )


def read_log_files(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON-lines log files under ``path`` as stage records.

    Columns match ``RECORD_SCHEMA`` with ``log_file_name`` relative to ``path``; records are numbered
    from 1 within their file, whatever its size.
    """
    reader = spark.read.option("recursiveFileLookup", True).option("lineSep", "\n").text(path)
    return number_lines(log_lines(reader), path, workspace.run_dir(spark, "log-lines"))
