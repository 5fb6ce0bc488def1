"""Physical plans: no Cartesian products or Python in the hot paths, pruned and pushed-down scans."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

from lakeprep.plans import catalog, gamelogs, trails


def _plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_enrichment_plan_is_an_equi_join_without_python(spark, data_root):
    plan = _plan(gamelogs.enhanced_rows(spark, f"{data_root}/sf0.001"))
    for forbidden in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert forbidden not in plan
    assert "BroadcastHashJoin" in plan or "SortMergeJoin" in plan


def test_scans_read_only_needed_columns_and_push_filters(spark, data_root):
    plan = _plan(catalog.website_catalog(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [IsNotNull(price), LessThan(price,200.00)]" in plan
    product_scan = [line for line in plan.splitlines() if "ReadSchema" in line and "direct_url" in line]
    assert product_scan and all("md5" not in line for line in product_scan)


def test_ordered_operators_do_not_partition_by_key_alone(spark, data_root):
    for df in (gamelogs.session_lengths(spark, f"{data_root}/sf0.001"), trails.trail_wkt_lengths(spark, f"{data_root}/sf0.001")):
        windows = [line for line in _plan(df).splitlines() if "windowspecdefinition" in line and "_slice" not in line.split("windowspecdefinition")[1]]
        assert not windows


def test_sql_enrichment_inlines_functions_into_an_equi_join(spark, data_root):
    plan = _plan(gamelogs.logs_enhanced_sql(spark, f"{data_root}/sf0.001"))
    for forbidden in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert forbidden not in plan
    assert "BroadcastHashJoin" in plan or "SortMergeJoin" in plan


def test_dedup_and_slice_edges_avoid_sort_based_aggregates(spark, data_root):
    plan = _plan(gamelogs.enhanced_rows(spark, f"{data_root}/sf0.001"))
    assert "SortAggregate" not in plan
    plan = _plan(gamelogs.session_lengths(spark, f"{data_root}/sf0.001"))
    assert "SortAggregate" not in plan and "HashAggregate" in plan
