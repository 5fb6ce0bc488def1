"""Where jobs keep the tables and checkpoints they write.

Everything goes under the shared folder named by ``spark.checkpoint.dir``, so that
every executor of a cluster sees the same files.  The setting is read from the
session; callers (tests, notebooks) set it when their session has none.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# The folders that this process made, in any session: only these, and what lies in them, are ever removed.
_made: set[str] = set()


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, without a trailing slash."""
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder that all executors share"
        )
    return path.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared folder."""
    return made(f"{shared_dir(spark)}/lakeprep/{name}-{uuid.uuid4().hex[:12]}")


def made(path: str) -> str:
    """Remember ``path``, a new folder with a name of its own, as made by this process."""
    _made.add(path)
    return path


def table_root(spark: SparkSession) -> str:
    """Folder under which the jobs' named tables keep their versions."""
    return f"{shared_dir(spark)}/lakeprep/tables"


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder that this process made, or one inside it (never a caller's path)."""
    parts = path.split("/")
    if ".." in parts or not any("/".join(parts[:n]) in _made for n in range(1, len(parts) + 1)):
        raise ValueError(f"refusing to remove {path}: not made by this process")
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def publish(spark: SparkSession, written: str, target: str) -> None:
    """Move a folder that this run wrote to ``target``, unless ``target`` is there already."""
    jvm = spark.sparkContext._jvm
    source, final = jvm.org.apache.hadoop.fs.Path(written), jvm.org.apache.hadoop.fs.Path(target)
    fs = final.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(final) and not fs.rename(source, final):
        raise OSError(f"could not move {written} to {target}")
