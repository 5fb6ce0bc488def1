"""The output of a stream's batches, seen by readers only once a batch is finished.

Every try at a batch writes to a folder of its own.  The last step is an empty marker file whose name holds the batch and
the folder, which every file system and object store creates at once.  Readers follow the markers, so they never see half a
batch, and a batch that is run again after a stop is known to be done.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

MARKERS = "finished"


def _folder(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    place = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, place, place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def finished(spark: SparkSession, root: str) -> dict[str, str]:
    """The folder of each finished batch."""
    _, place, fs = _folder(spark, f"{root}/{MARKERS}")
    names = sorted(status.getPath().getName() for status in fs.listStatus(place)) if fs.exists(place) else []
    return dict(name.split("=") for name in reversed(names))


def write_once(spark: SparkSession, root: str, batch: str, write: Callable[[str], None]) -> None:
    """Let ``write`` fill a new folder with the output of ``batch``, unless that batch is finished."""
    if batch in finished(spark, root):
        return
    name = uuid.uuid4().hex
    write(f"{root}/{name}")
    jvm, place, fs = _folder(spark, f"{root}/{MARKERS}/{batch}={name}")
    fs.create(place, False).close()


def read(spark: SparkSession, root: str, table: str, schema: StructType) -> DataFrame:
    """All rows that finished batches wrote to ``table`` in their folders."""
    folders = [f"{root}/{name}/{table}" for name in finished(spark, root).values()]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)
