"""Churn prediction against what happened, and deletion of gamers who stay away."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from lakeprep import workspace
from lakeprep.operators import tables
from lakeprep.plans.gamelogs import enhanced_table
from lakeprep.plans.retention import churn_risk, purge_inactive


def test_churn_risk_ranks_gamers_and_reads_no_later_event(spark, data_root):
    at, until = dt.datetime(2026, 3, 23), dt.datetime(2026, 3, 30)
    events = enhanced_table(spark, f"{data_root}/sf0.1").where("gamer_name IS NOT NULL")
    risks = {r.gamer_name: r.churn_probability for r in churn_risk(events, at).collect()}
    before = {r.gamer_name: r["count"] for r in events.where(F.col("game_event_utc") < F.lit(at)).groupBy("gamer_name").count().collect()}
    came = {r.gamer_name for r in events.where(F.col("game_event_utc").between(F.lit(at), F.lit(until - dt.timedelta(microseconds=1)))).select("gamer_name").distinct().collect()}
    assert set(risks) == set(before) and all(0 <= p <= 1 for p in risks.values())
    judged = sorted((risks[g], g not in came) for g, n in before.items() if n >= 5)
    away = sum(gone for _, gone in judged)
    assert away >= 100
    # Ties count half: the mean rank of equal risks.
    ranks = {}
    for i, (p, _) in enumerate(judged, 1):
        ranks.setdefault(p, []).append(i)
    area = (sum(sum(ranks[p]) / len(ranks[p]) for p, gone in judged if gone) - away * (away + 1) / 2) / (away * (len(judged) - away))
    share = away / len(judged)
    error = sum((p - gone) ** 2 for p, gone in judged) / len(judged)
    print("area", area, "error", error, "of the share", share * (1 - share))
    assert area >= 0.65 and error < share * (1 - share)


def test_churn_risk_of_few_events(spark):
    schema, at = "gamer_name string, game_event_utc timestamp_ntz", dt.datetime(2026, 3, 23)
    assert churn_risk(spark.createDataFrame([], schema), at).count() == 0
    new = spark.createDataFrame([("a", at - dt.timedelta(days=1)), ("later", at), (None, at - dt.timedelta(days=1))], schema)
    assert [tuple(r) for r in churn_risk(new, at).collect()] == [("a", 0.5)]


def test_purge_removes_expired_gamers_everywhere_and_their_old_versions(spark):
    """Made-up gamers: one away, one seen in one layer only, one without a time, and rows without a gamer."""
    old, new, root = dt.datetime(2026, 1, 5), dt.datetime(2026, 3, 1), workspace.run_dir(spark, "purge-test")
    record = '{{"user_login":{},"datetime_iso8601":{}}}'.format
    raw = [record('"away"', '"2026-01-05 10:00:00"'), record('"away"', "null"), record('"back"', '"2026-01-05 10:00:00"'), record('"timeless"', '"soon"'), record("null", '"2026-01-05 10:00:00"')]
    names = ["purge_test_raw", "purge_test_landed", "purge_test_enhanced"]
    tables.create_or_replace(spark, spark.createDataFrame([("f", i, text) for i, text in enumerate(raw)], "log_file_name string, log_file_row_id long, raw_log string"), names[0], root)
    tables.create_or_replace(spark, spark.createDataFrame([("back", new), ("away", old), ("Away", new), (None, old)], "user_login string, datetime_iso8601 timestamp_ntz"), names[1], root)
    tables.create_or_replace(spark, spark.createDataFrame([("back", 1), ("back", 1)], "gamer_name string, n int"), names[2], root)
    assert [tuple(r) for r in purge_inactive(spark, *names, new, root).collect()] == [("raw", 2, 3, 1), ("landed", 1, 3, 1), ("enhanced", 0, 2, 0)]
    assert [tuple(r)[1:] for r in purge_inactive(spark, *names, new, root).collect()] == [(0, 3, 0), (0, 3, 0), (0, 2, 0)]
    for name in names:
        assert len(tables.versions(name)) == 1 and len(os.listdir(f"{root}/{name}")) == 1
    assert {r.user_login for r in tables.read(spark, names[1]).collect()} == {"back", "Away", None}
