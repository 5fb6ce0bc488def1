"""Table writes on plain Parquet: replace, append, merge, update, delete, snapshot.

A table is a name in the session catalog that points at a Parquet folder.  Plain
Parquet has no transactions, so every change that rewrites rows writes a complete
new folder first and then moves the name to it with ``ALTER TABLE ... SET
LOCATION``: readers see either the old or the new version, never a half-written
one, and the old folder stays intact until the switch.  Appends add files to the
current folder.  One writer per table is assumed.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeprep import workspace


# The versions that this process finished of each table, oldest first: only these are ever removed.
_written: dict[str, list[str]] = {}


def _new_folder(root: str, name: str) -> str:
    return workspace.made(f"{root.rstrip('/')}/{name}/v{time.time_ns()}-{uuid.uuid4().hex[:8]}")


def _point(spark: SparkSession, name: str, path: str, schema: StructType) -> None:
    """Move the table's name to a version that is written completely."""
    if spark.catalog.tableExists(name) and spark.table(name).schema == schema:
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.catalog.createTable(name, path=path, source="parquet", schema=schema)
    _written.setdefault(name, []).append(path)


def create_or_replace(spark: SparkSession, df: DataFrame, name: str, root: str) -> DataFrame:
    """Write ``df`` as the new content of table ``name`` and return the table."""
    path = _new_folder(root, name)
    df.write.parquet(path)
    _point(spark, name, path, df.schema)
    return read(spark, name)


def read(spark: SparkSession, name: str) -> DataFrame:
    """The table's current rows, after refreshing its cached file listing.

    Writers in other sessions (for example a streaming query's batches) add files
    that a cached listing would not show yet.
    """
    spark.catalog.refreshTable(name)
    return spark.table(name)


def set_property(spark: SparkSession, name: str, key: str, value: str) -> None:
    """Record ``key = value`` on the table (kept until the table is replaced)."""
    spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('{key}' = '{value}')")


def unset_property(spark: SparkSession, name: str, key: str) -> None:
    """Remove the table property ``key`` if the table and the property exist."""
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} UNSET TBLPROPERTIES IF EXISTS ('{key}')")


def get_property(spark: SparkSession, name: str, key: str) -> str | None:
    """The table property ``key``, or None when the table or the property is absent."""
    if not spark.catalog.tableExists(name):
        return None
    rows = spark.sql(f"SHOW TBLPROPERTIES {name}").collect()
    return next((r.value for r in rows if r.key == key), None)


def create_empty(spark: SparkSession, name: str, schema: StructType, root: str) -> DataFrame:
    """Create or replace ``name`` as an empty table of the given schema."""
    return create_or_replace(spark, spark.createDataFrame([], schema), name, root)


def create_partitioned(spark: SparkSession, name: str, schema: StructType, by: str, root: str) -> DataFrame:
    """Create ``name`` as an empty table partitioned by the column ``by``."""
    empty = spark.createDataFrame([], schema)
    path = _new_folder(root, name)
    empty.write.format("parquet").partitionBy(by).option("path", path).saveAsTable(name)
    _written.setdefault(name, []).append(path)
    return read(spark, name)


def replace_partitions(spark: SparkSession, name: str, df: DataFrame, by: str, values: Sequence, root: str) -> None:
    """Replace the partitions ``values`` of column ``by`` with the rows of ``df``.

    The rows go to a new folder first; then each partition is moved to its part of it.
    Other partitions are not touched.
    """
    path = f"{root.rstrip('/')}/{name}/p{time.time_ns()}-{uuid.uuid4().hex[:8]}"
    df.repartition(by).write.partitionBy(by).parquet(path)
    for value in values:
        spark.sql(f"ALTER TABLE {name} PARTITION ({by} = '{value}') SET LOCATION '{path}/{by}={value}'")
    spark.catalog.refreshTable(name)


def truncate(spark: SparkSession, name: str, root: str) -> DataFrame:
    """Empty the table (by pointing it at a new empty folder)."""
    return create_empty(spark, name, read(spark, name).schema, root)


def append(spark: SparkSession, df: DataFrame, name: str) -> None:
    """Add the rows of ``df`` to ``name``, matching columns by name."""
    target_cols = read(spark, name).columns
    df.select(*target_cols).write.insertInto(name)
    spark.catalog.refreshTable(name)


def merge_insert(
    spark: SparkSession,
    name: str,
    source: DataFrame,
    keys: Sequence[str],
    dedupe: bool = False,
) -> None:
    """Insert the source rows whose key matches no row of the table, then append them.

    Keys compare with plain ``=``: a NULL part never matches, so such rows are
    inserted on every run.  Source rows are not deduplicated unless ``dedupe``.
    The table is only appended to, never rewritten, and a rerun with the same
    source adds no row with a complete key.
    """
    target = read(spark, name)
    new_rows = source.join(target.select(*keys), list(keys), "left_anti")
    if dedupe:
        new_rows = new_rows.dropDuplicates(list(keys))
    append(spark, new_rows, name)


def merge_update(
    spark: SparkSession,
    name: str,
    source: DataFrame,
    on: Mapping[str, str],
    assignments: Mapping[str, Column],
    root: str,
) -> DataFrame:
    """Set ``assignments`` on every table row that has a matching source row.

    ``on`` maps table columns to source columns, compared with plain ``=``.
    Several matching source rows count as one match.  The table is rewritten into
    a new folder and then switched over.
    """
    target = read(spark, name)
    matched = (
        source.select(*[F.col(s).alias(t) for t, s in on.items()])
        .where(F.greatest(*[F.col(t).isNull() for t in on]) == F.lit(False))
        .distinct()
        .withColumn("_matched", F.lit(True))
    )
    flagged = target.join(matched, list(on), "left")
    updated = flagged.select(
        *[
            (F.when(F.col("_matched"), assignments[c]).otherwise(F.col(c)) if c in assignments else F.col(c)).alias(c)
            for c in target.columns
        ]
    )
    return create_or_replace(spark, updated, name, root)


def delete_where(spark: SparkSession, name: str, predicate: Column, root: str) -> DataFrame:
    """Remove the rows where ``predicate`` is true; rows where it is NULL stay."""
    kept = read(spark, name).where(~F.coalesce(predicate, F.lit(False)))
    return create_or_replace(spark, kept, name, root)


def snapshot(spark: SparkSession, source_name: str, backup_name: str, root: str) -> DataFrame:
    """Copy a table into an independent backup table (a distributed copy of its rows)."""
    return create_or_replace(spark, read(spark, source_name), backup_name, root)


def versions(name: str) -> list[str]:
    """Folders of the table's versions written by this process and not removed, the latest first."""
    return _written.get(name, [])[::-1]


def remove_replaced(spark: SparkSession, name: str, keep: int = 1) -> int:
    """Delete all replaced versions of ``name`` but the ``keep`` latest, and return how many were deleted.

    Readers that started on one of the kept versions can finish.  Versions that another process
    wrote stay, and so does the table's current folder.  A second call removes nothing.
    """
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first().data_type
    current = described.rstrip("/").rsplit("/", 1)[-1]
    replaced = [path for path in versions(name) if not path.endswith(f"/{current}")]
    for path in replaced[keep:]:
        workspace.remove_own(spark, path)
        _written[name].remove(path)
    return len(replaced[keep:])
