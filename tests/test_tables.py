"""Table writes: replace, append, merge, update, delete, snapshot and load history."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lakeprep import workspace
from lakeprep.operators import tables


def _rows(df, *cols):
    rows = [tuple(r[c] for c in cols) for r in df.collect()]
    return sorted(rows, key=lambda row: tuple((v is None, "" if v is None else v) for v in row))


def test_replace_switches_versions_and_keeps_old_folder(spark):
    root = workspace.table_root(spark)
    t1 = tables.create_or_replace(spark, spark.createDataFrame([(1, "a")], "k int, v string"), "t_replace", root)
    old_files = t1.inputFiles()
    tables.create_or_replace(spark, spark.createDataFrame([(2, "b"), (3, "c")], "k int, v string"), "t_replace", root)
    assert _rows(tables.read(spark, "t_replace"), "k", "v") == [(2, "b"), (3, "c")]
    assert spark.read.parquet(*old_files).count() == 1


def test_merge_insert_is_idempotent_for_full_keys(spark):
    root = workspace.table_root(spark)
    schema = "a string, b int, v string"
    tables.create_empty(spark, "t_merge", spark.createDataFrame([], schema).schema, root)
    # Made-up rows: one key repeated in the source, one key with a NULL part.
    source = spark.createDataFrame([("x", 1, "first"), ("x", 1, "copy"), ("y", 2, "y"), (None, 3, "nullkey")], schema)
    tables.merge_insert(spark, "t_merge", source, ["a", "b"])
    assert tables.read(spark, "t_merge").count() == 4
    tables.merge_insert(spark, "t_merge", source, ["a", "b"])
    got = _rows(tables.read(spark, "t_merge"), "a", "b", "v")
    assert got.count((None, 3, "nullkey")) == 2 and len(got) == 5
    tables.merge_insert(spark, "t_merge", source, ["a", "b"], dedupe=True)
    assert tables.read(spark, "t_merge").count() == 6


def test_merge_update_delete_and_snapshot(spark):
    root = workspace.table_root(spark)
    base = spark.createDataFrame([("g1", 1, "ip1"), ("g2", 2, "ip2"), (None, 3, "ip3")], "g string, t int, ip string")
    tables.create_or_replace(spark, base, "t_live", root)
    tables.snapshot(spark, "t_live", "t_backup", root)
    source = spark.createDataFrame([("g1", 1), ("g1", 1), (None, 3)], "user string, time int")
    tables.merge_update(spark, "t_live", source, {"g": "user", "t": "time"}, {"ip": F.lit("updated")}, root)
    assert _rows(tables.read(spark, "t_live"), "t", "ip") == [(1, "updated"), (2, "ip2"), (3, "ip3")]
    assert _rows(tables.read(spark, "t_backup"), "t", "ip") == [(1, "ip1"), (2, "ip2"), (3, "ip3")]
    tables.delete_where(spark, "t_live", F.col("g") == "g2", root)
    assert _rows(tables.read(spark, "t_live"), "t") == [(1,), (3,)]


def test_enhanced_table_is_rebuilt_when_inputs_change(spark, data_root):
    from lakeprep.plans import gamelogs

    small = gamelogs.enhanced_table(spark, f"{data_root}/sf0.001").count()
    assert gamelogs.enhanced_table(spark, f"{data_root}/sf0.001").count() == small
    odd = gamelogs.enhanced_table(spark, f"{data_root}/odd").count()
    assert odd != small
    assert gamelogs.enhanced_table(spark, f"{data_root}/sf0.001").count() == small


def test_replaced_versions_go_wherever_the_table_lies(spark, scratch_dir, monkeypatch):
    """A root outside the shared folder, another shared folder since, and a write that failed."""
    table = lambda n: spark.range(n)
    for n in (1, 2, 3):
        tables.create_or_replace(spark, table(n), "t_versions", f"{scratch_dir}/elsewhere")
    with pytest.raises(Exception):
        tables.create_or_replace(spark, table(4).select(F.raise_error(F.lit("made-up failure"))), "t_versions", f"{scratch_dir}/elsewhere")
    monkeypatch.setattr(workspace, "shared_dir", lambda spark: f"{scratch_dir}/another")
    assert tables.remove_replaced(spark, "t_versions", keep=1) == 1
    current, kept = tables.versions("t_versions")
    assert spark.read.parquet(kept).count() == 2 and tables.read(spark, "t_versions").count() == 3
    with pytest.raises(ValueError):
        workspace.remove_own(spark, scratch_dir)
    with pytest.raises(ValueError):
        workspace.remove_own(spark, f"{current}/../..")
