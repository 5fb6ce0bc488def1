"""Delimited supplier feeds read from whole-file text.

A feed file is a (file_path, body) row: the shape ``read_text_files`` produces
from storage, and the shape of a table of landed files.  Records are the pieces
of the body between record delimiters, the piece after the last delimiter
included; fields are the pieces of a record between field delimiters.  No
quoting is applied, so cleaning stays visible and explicit.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeprep.functions.text import empty_to_null, strip_crlf, trim_spaces
from lakeprep.sources.files import plain_path


def read_text_files(spark: SparkSession, root: str) -> DataFrame:
    """One row per non-empty file under ``root``: file_path (relative, no leading '/') and body."""
    base = root.rstrip("/")
    files = spark.read.option("recursiveFileLookup", True).text(base, wholetext=True)
    rel = F.regexp_replace(plain_path("_metadata.file_path"), r"^.*?" + re.escape(re.sub(r"^file:", "", base)) + "/", "")
    return files.select(rel.alias("file_path"), F.col("value").alias("body"))


def _pattern(delimiter: str) -> str:
    return re.escape(delimiter)


def records(files: DataFrame, record_delimiter: str) -> DataFrame:
    """One row per record: file_path, record_no (from 1 within the file) and record."""
    pieces = F.split(F.col("body"), _pattern(record_delimiter), -1)
    return files.select("file_path", F.posexplode(pieces).alias("_pos", "record")).select(
        "file_path", (F.col("_pos") + 1).cast("bigint").alias("record_no"), "record"
    )


def record_count(files: DataFrame, record_delimiter: str) -> Column:
    """Number of records in each body, counting the piece after the last delimiter."""
    return F.size(F.split(F.col("body"), _pattern(record_delimiter), -1)).cast("bigint")


def fields(record: Column | str, field_delimiter: str) -> Column:
    """The record's fields as an array (absent positions read as NULL with ``field``)."""
    record = F.col(record) if isinstance(record, str) else record
    return F.split(record, _pattern(field_delimiter), -1)


def field(parts: Column, position: int) -> Column:
    """Field at 1-based ``position``; NULL when the record is shorter."""
    return F.get(parts, position - 1)


def clean_field(value: Column, trim: bool) -> Column:
    """Feed cleaning: optionally trim U+0020 spaces, empty becomes NULL, then drop CR LF pairs."""
    value = trim_spaces(value) if trim else value
    return strip_crlf(empty_to_null(value))


def lines(files: DataFrame) -> DataFrame:
    """Default text records: LF-terminated lines, numbered from 1 (file_path, line_no, line).

    A final empty piece after the last LF is not a record; a final piece without
    an LF is.  Carriage returns stay in the line.
    """
    pieces = F.split(F.col("body"), "\n", -1)
    exploded = files.select(
        "file_path", F.size(pieces).alias("_n"), F.posexplode(pieces).alias("_pos", "line")
    )
    is_trailing_empty = (F.col("_pos") == F.col("_n") - 1) & (F.col("line") == "")
    return exploded.where(~is_trailing_empty).select(
        "file_path", (F.col("_pos") + 1).cast("bigint").alias("line_no"), "line"
    )
