"""Gamers who leave: who is about to, and the deletion of those who have been away for too long."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeprep import workspace
from lakeprep.functions.times import elapsed_micros, parse_event_time
from lakeprep.operators import tables
from lakeprep.plans.gamelogs import enhanced_table
from lakeprep.plans.loads import valid_stage_records
from lakeprep.sources import logs
from lakeprep.sources.tables import load

#: Earlier periods that the churn model learns from.
LEARNED_PERIODS = 8


def _activity_before(events: DataFrame, at: dt.datetime, days: int) -> DataFrame:
    """Per gamer with an event before ``at``: what happened in each period of ``days`` days, counted back from there (0 is the last one)."""
    age = elapsed_micros(F.col("game_event_utc"), F.lit(at).cast("timestamp_ntz"))
    aged = events.where("gamer_name IS NOT NULL").select("gamer_name", F.to_date("game_event_utc").alias("day"), age.alias("age")).where("age > 0")
    length = days * 86_400_000_000
    periods = aged.withColumn("period", F.floor((F.col("age") - 1) / length)).groupBy("gamer_name", "period", "day").agg(F.count(F.lit(1)).alias("events"), F.min("age").alias("age"))
    each = periods.groupBy("gamer_name", "period").agg(
        F.sum("events").cast("double").alias("events"), F.count(F.lit(1)).cast("double").alias("days"), (F.min("age") / length).alias("latest"), (F.max("age") / length).alias("earliest")
    )
    return each.groupBy("gamer_name").agg(F.collect_list(F.struct("period", "events", "days", "latest", "earliest")).alias("periods"))


def _seen_from(back: Column) -> dict[str, Column]:
    """What was known of a gamer ``back`` periods ago: how recent, frequent and steady the events before that moment were."""
    known = F.filter("periods", lambda p: p["period"] >= back)

    def total(field: str, periods: int | None = None) -> Column:
        chosen = known if periods is None else F.filter(known, lambda p: p["period"] < back + periods)
        return F.aggregate(chosen, F.lit(0.0), lambda sum_, p: sum_ + p[field])

    return {
        "away": F.log1p(F.array_min(F.transform(known, lambda p: p["latest"])) - back),
        "known_for": F.log1p(F.array_max(F.transform(known, lambda p: p["earliest"])) - back),
        "all_events": F.log1p(total("events")),
        "last_events": F.log1p(total("events", 1)),
        "recent_events": F.log1p(total("events", 4)),
        "last_days": total("days", 1),
        "recent_days": total("days", 4),
        "recent_periods": F.size(F.filter(known, lambda p: p["period"] < back + 4)).cast("double"),
    }


def churn_risk(events: DataFrame, at: dt.datetime, days: int = 7) -> DataFrame:
    """(gamer_name, churn_probability): how likely each gamer has no event in the ``days`` days from ``at``.

    A logistic regression learns from the periods before ``at``: what was known when each began, and who then stayed away.
    Later events are never read.  Without any earlier period to learn from, everyone gets one half.
    """
    path = workspace.run_dir(events.sparkSession, "gamer-periods")
    _activity_before(events, at, days).write.parquet(path)
    gamers = events.sparkSession.read.parquet(path)
    moments = gamers.withColumn("back", F.explode(F.sequence(F.lit(0), F.lit(LEARNED_PERIODS)))).where(F.exists("periods", lambda p: p["period"] >= F.col("back")))
    came = F.exists("periods", lambda p: p["period"] == F.col("back") - 1)
    features = _seen_from(F.col("back"))
    rows = VectorAssembler(inputCols=list(features), outputCol="features").transform(moments.select("gamer_name", "back", (~came).cast("double").alias("stayed_away"), *[c.alias(n) for n, c in features.items()]))
    known, asked = rows.where("back > 0"), rows.where("back = 0")
    if known.isEmpty():
        return asked.select("gamer_name", F.lit(0.5).alias("churn_probability"))
    model = LogisticRegression(labelCol="stayed_away", regParam=0.001).fit(known)
    return model.transform(asked).select("gamer_name", F.get(vector_to_array("probability"), 1).alias("churn_probability"))


def gamer_churn_risk(spark: SparkSession, data_dir: str, at: dt.datetime = dt.datetime(2026, 3, 23), days: int = 7) -> DataFrame:
    """Each gamer's predicted probability to stay away for the week from ``at`` (UTC), so that they can be invited in time."""
    return churn_risk(enhanced_table(spark, data_dir), at, days)


def purge_inactive(spark: SparkSession, raw: str, landed: str, enhanced: str, since: dt.datetime, root: str) -> DataFrame:
    """Delete all rows of gamers without an event since ``since`` (UTC) from the three named tables.

    A gamer's last event is looked up in the raw and the landed table; gamers without any readable time stay, and so do rows without a
    gamer.  Replaced versions of a table that this process wrote are removed from storage, so the deleted rows are gone.
    Returns for each layer: rows_removed, rows_left and gamers_removed.
    """
    record = logs.framed_json("raw_log")
    layers = {"raw": (raw, logs.field(record, "user_login")), "landed": (landed, F.col("user_login")), "enhanced": (enhanced, F.col("gamer_name"))}
    seen = tables.read(spark, raw).select(layers["raw"][1].alias("_gamer"), parse_event_time(logs.field(record, "datetime_iso8601")).alias("_at"))
    seen = seen.unionByName(tables.read(spark, landed).select(F.col("user_login").alias("_gamer"), F.col("datetime_iso8601").alias("_at")))
    last = seen.where("_gamer IS NOT NULL").groupBy("_gamer").agg(F.max("_at").alias("_last"))
    path = workspace.run_dir(spark, "expired-gamers")
    last.where(F.col("_last") < F.lit(since).cast("timestamp_ntz")).select("_gamer").write.parquet(path)
    expired = spark.read.parquet(path)
    report = []
    for layer, (name, gamer) in layers.items():
        rows = tables.read(spark, name)
        per_gamer = rows.groupBy(gamer.alias("_gamer")).agg(F.count(F.lit(1)).alias("_rows"))
        marked = per_gamer.join(expired.withColumn("_expired", F.lit(True)), "_gamer", "left")
        removed = F.coalesce(F.sum(F.when(F.col("_expired"), F.col("_rows"))), F.lit(0))
        counts = marked.agg(removed.alias("removed"), F.coalesce(F.sum("_rows"), F.lit(0)).alias("all"), F.count("_expired").alias("gamers")).first()
        if counts["removed"]:
            kept = rows.withColumn("_gamer", gamer).join(expired, "_gamer", "left_anti").select(*rows.columns)
            tables.create_or_replace(spark, kept, name, root)
        tables.remove_replaced(spark, name, keep=0)
        report.append((layer, counts["removed"], counts["all"] - counts["removed"], counts["gamers"]))
    workspace.remove_own(spark, path)
    return spark.createDataFrame(report, "layer string, rows_removed bigint, rows_left bigint, gamers_removed bigint")


def purge_inactive_gamers(spark: SparkSession, data_dir: str, since: dt.datetime = dt.datetime(2026, 3, 1)) -> DataFrame:
    """Store the raw, landed and enhanced layers, and delete the gamers who have been away since ``since`` from all of them."""
    root = workspace.table_root(spark)
    raw = valid_stage_records(load(spark, data_dir, "log_records")).select(logs.FILE, logs.ROW, "raw_log")
    stored = {"retained_raw_logs": raw, "retained_landed_events": load(spark, data_dir, "landed_events"), "retained_logs_enhanced": enhanced_table(spark, data_dir)}
    for name, rows in stored.items():
        tables.create_or_replace(spark, rows, name, root)
    return purge_inactive(spark, *stored, since, root)
