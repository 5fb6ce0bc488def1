"""File listings and unstructured file reads.

``list_files`` is the directory table: one row per file with its size and time.
It lists through the Hadoop FileSystem API, like Spark's own file index, because
Spark's file scans skip zero-byte files and a listing must show every file.
File contents are read by executors with the ``binaryFile`` source.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

LISTING_SCHEMA = StructType(
    [
        StructField("relative_path", StringType()),
        StructField("size", LongType()),
        StructField("last_modified", TimestampType()),
    ]
)


def plain_path(path: Column | str) -> Column:
    """A path from Spark's file metadata as the file is named: spaces and accents are percent-encoded there."""
    return F.url_decode(F.replace(F.col(path) if isinstance(path, str) else path, F.lit("+"), F.lit("%2B")))


def _relative(path: str, base: str) -> str:
    return path[len(base):] if path.startswith(base) else path


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """One row per file under ``root`` (recursively), empty files included.

    Columns: relative_path (with a leading '/'), size (bytes), last_modified.
    Only file metadata passes through the driver, as in any Spark file listing.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(root)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    base = fs.makeQualified(hpath).toString().rstrip("/")
    found = fs.listFiles(hpath, True)
    rows = []
    while found.hasNext():
        status = found.next()
        path = status.getPath().toString()
        rows.append(
            (
                _relative(path, base),
                int(status.getLen()),
                dt.datetime.fromtimestamp(status.getModificationTime() / 1000, tz=dt.timezone.utc),
            )
        )
    return spark.createDataFrame(rows, LISTING_SCHEMA)


def read_binary_files(spark: SparkSession, root: str) -> DataFrame:
    """One row per file under ``root``, empty files included: relative_path and length (bytes read).

    Contents are read by the executors; only each file's path and byte count is
    joined to the paths that Spark found, so no file body crosses a shuffle.
    """
    base = root.rstrip("/")
    prefix = re.escape(re.sub(r"^file:/*", "/", base))

    def relative(path: Column) -> Column:
        return F.regexp_replace(path, r"^.*?" + prefix, "").alias("relative_path")

    found = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(base)
    # The scan leaves out empty files, but Spark's list of its input has them.  Line breaks are percent-encoded there.
    paths = spark.sparkContext._jvm.org.apache.hadoop.util.StringUtils.join("\n", found._jdf.inputFiles())
    files = spark.createDataFrame([(path,) for path in paths.split("\n") if path], "path string").select(relative(plain_path("path")))
    content = found.select(relative(F.col("path")), F.octet_length("content").cast("bigint").alias("_read"))
    return files.join(content, "relative_path", "left").select("relative_path", F.coalesce("_read", F.lit(0)).alias("length"))


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A short digest of the files under ``paths``: their names, sizes and modification times.

    It changes when a file is added, removed or rewritten, so it tells whether a table
    derived from these inputs is current.  Spark lists the files and sums them up in
    its tasks; contents are not read.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    described = F.concat_ws("|", "path", "length", F.unix_micros("modificationTime"))
    found = files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64(described)), F.bit_xor(F.xxhash64(F.reverse(described)))).first()
    return "-".join(str(value) for value in found)
