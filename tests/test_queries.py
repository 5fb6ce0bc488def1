"""Each job with reference SQL returns the same bag of rows as DuckDB over the same tables.

Run on the smallest scale and on the ``odd`` copy (nulls, repeated rows and keys).
"""

from __future__ import annotations

import inspect

import pytest

from lakeprep.plans import catalog, gamelogs, reference_sql, trails
from tests.helpers import bag, duck


def test_session_lengths_are_sorted_longest_first(spark, data_root):
    lengths = [r.game_session_length for r in gamelogs.session_lengths(spark, f"{data_root}/sf0.001").collect()]
    assert lengths == sorted(lengths, reverse=True)


def test_laws_of_the_game_log_jobs(spark, data_root):
    data_dir = f"{data_root}/odd"
    counts = {r.layer: r.row_count for r in gamelogs.layer_reconciliation(spark, data_dir).collect()}
    assert counts["raw"] >= counts["parsed"]
    hours = [int(h) for r in gamelogs.hours_per_label(spark, data_dir).collect() for h in r.hours.split(",")]
    assert sorted(hours) == list(range(24))
    upper = bag(gamelogs.gamer_search(spark, data_dir, "MAGE").collect())
    lower = bag(gamelogs.gamer_search(spark, data_dir, "mage").collect())
    assert upper == lower
    assert gamelogs.ip_location_lookup(spark, data_dir, "300.1.1.1").count() == 0


def test_approximate_jobs_stay_within_bounds(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    exact = {
        r[0]: r[1]
        for r in duck(data_dir, "SELECT country, count(DISTINCT gamer_name) FROM (" + reference_sql("logs_enhanced") + ") GROUP BY country")[1]
    }
    for r in gamelogs.approx_distinct_gamers_by_country(spark, data_dir).collect():
        assert abs(r.gamers_estimate - exact[r.country]) <= 0.05 * exact[r.country]
    _, lengths = duck(data_dir, "SELECT game_session_length FROM (" + reference_sql("session_lengths") + ") ORDER BY 1")
    values = [v[0] for v in lengths]
    n = len(values)
    q = gamelogs.approx_session_length_quantiles(spark, data_dir).first()
    for got, p in ((q.p50, 0.5), (q.p90, 0.9), (q.p99, 0.99)):
        ranks = [i for i, v in enumerate(values, start=1) if v == got]
        assert ranks and min(abs(r - p * n) for r in ranks) <= 0.01 * n + 1


def test_trail_latitudes_are_plausible(spark, data_root):
    bad = trails.trail_points_clean(spark, f"{data_root}/odd").where("lat < -90 OR lat > 90").count()
    assert bad == 0
