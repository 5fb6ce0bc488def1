"""Activity of gamers over time: who stays, how many are online at once, and how many are active in a period.

The jobs read the enhanced table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeprep import workspace
from lakeprep.functions.times import elapsed_micros
from lakeprep.operators import tables
from lakeprep.operators.ordered import neighbour
from lakeprep.plans.gamelogs import distinct_events, enhanced_table


def gamer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """For the gamers who started in a week: how many are active in it and in each later week.

    Weeks start on Monday, by UTC time.  Repeated events change nothing.
    """
    week = F.trunc(F.to_date("game_event_utc"), "week")
    weeks = enhanced_table(spark, data_dir).where(F.col("gamer_name").isNotNull()).select("gamer_name", week.alias("_week")).distinct()
    cohort = F.min("_week").over(Window.partitionBy("gamer_name"))
    later = (F.date_diff("_week", "cohort_week") / 7).cast("int")
    active = (
        weeks.withColumn("cohort_week", cohort)
        .groupBy("cohort_week", later.alias("weeks_later"))
        .agg(F.count(F.lit(1)).alias("active_gamers"))
    )
    # Every gamer is active in the week of the first event, so that row counts the cohort.
    started = F.first("active_gamers").over(Window.partitionBy("cohort_week").orderBy("weeks_later"))
    return active.withColumn("cohort_gamers", started)


def peak_online(sessions: DataFrame) -> DataFrame:
    """Per UTC day: the largest number of ``sessions`` (login, logout) open at one moment, and the first such moment.

    A session is open from its login up to, but not at, its logout.  Changes are summed per instant and
    per minute; the running total over minutes (a table bounded by the calendar) gives each minute its start,
    so the instants are counted minute by minute in parallel.
    """
    login = F.struct(F.col("login").alias("at"), F.lit(1).alias("change"))
    logout = F.struct(F.col("logout").alias("at"), F.lit(-1).alias("change"))
    changes = sessions.select(F.inline(F.array(login, logout)))
    # Midnights carry no change; they show who is online as a day begins.
    days = changes.agg(F.sequence(F.to_date(F.min("at")), F.to_date(F.max("at"))).alias("_days")).select(F.explode("_days").alias("_day"))
    midnights = days.select(F.col("_day").cast("timestamp_ntz").alias("at"), F.lit(0).alias("change"))
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    minute = F.floor(elapsed_micros(epoch, F.col("at")) / 60_000_000)
    instants = changes.unionByName(midnights).groupBy("at").agg(F.sum("change").alias("change")).withColumn("_minute", minute)
    before = Window.orderBy("_minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = instants.groupBy("_minute").agg(F.sum("change").alias("_net"))
    starts = minutes.select("_minute", F.coalesce(F.sum("_net").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy("_minute").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    online = instants.withColumn("_sum", F.sum("change").over(within)).join(starts, "_minute")
    counted = online.select("at", (F.col("_start") + F.col("_sum")).alias("_online"))
    best = F.max(F.struct("_online", (-elapsed_micros(epoch, F.col("at"))).alias("_early"), "at"))
    return (
        counted.groupBy(F.to_date("at").alias("utc_day"))
        .agg(best.alias("_best"))
        .where(F.col("_best._online") > 0)
        .select("utc_day", F.col("_best._online").alias("peak_gamers"), F.col("_best.at").alias("peak_at"))
    )


def peak_concurrent_gamers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most gamers online at one moment of each UTC day, and when: from each login to the logout that follows it."""
    order = ["game_event_utc", "game_event_name"]
    paired = neighbour(distinct_events(spark, data_dir), ["gamer_name"], order, order)
    sessions = paired.where((F.col("game_event_name") == "login") & (F.col("next_game_event_name") == "logout"))
    return peak_online(sessions.select(F.col("game_event_utc").alias("login"), F.col("next_game_event_utc").alias("logout")))


#: Hashes that a day's summary keeps.  Up to this many gamers a period's count is exact; beyond, its standard error is below 1 %.
SUMMARY_SIZE = 16384


def daily_summaries(hashes: DataFrame, size: int = SUMMARY_SIZE) -> DataFrame:
    """One row per ``utc_day``: the ``size`` smallest distinct values of ``gamer_hash``, and the next one as the bound.

    Smallest values of parts of a day hold those of the whole day, so summaries can be merged without the events.
    """
    place = F.row_number().over(Window.partitionBy("utc_day").orderBy("gamer_hash"))
    smallest = hashes.select("utc_day", "gamer_hash").distinct().withColumn("_place", place).where(F.col("_place") <= size + 1)
    kept = F.collect_list(F.when(F.col("_place") <= size, F.col("gamer_hash")))
    return smallest.groupBy("utc_day").agg(F.array_sort(kept).alias("hashes"), F.max(F.when(F.col("_place") > size, F.col("gamer_hash"))).alias("bound"))


def add_to_summaries(spark: SparkSession, events: DataFrame, name: str, root: str, size: int = SUMMARY_SIZE) -> None:
    """Bring table ``name`` (created when absent) up to date with new or late ``events``; only their own days are rewritten.

    Repeated events change nothing.  Events without a gamer or a time are left out.
    """
    day = F.to_date("game_event_utc").alias("utc_day")
    new = events.where("gamer_name IS NOT NULL AND game_event_utc IS NOT NULL").select(day, F.xxhash64("gamer_name").alias("gamer_hash"))
    path = workspace.run_dir(spark, "daily-gamers")
    daily_summaries(new, size).write.parquet(path)
    added = spark.read.parquet(path)
    if not spark.catalog.tableExists(name):
        tables.create_partitioned(spark, name, added.select("hashes", "bound", "utc_day").schema, "utc_day", root)
    days = [r.utc_day for r in added.select("utc_day").collect()]
    stored = tables.read(spark, name).where(F.col("utc_day").isin(days))
    known = [r.utc_day for r in stored.select("utc_day").collect()]
    tables.append(spark, added.where(~F.col("utc_day").isin(known)), name)
    if known:
        each = F.concat("hashes", F.when(F.col("bound").isNull(), F.array().cast("array<bigint>")).otherwise(F.array("bound")))
        both = stored.unionByName(added.where(F.col("utc_day").isin(known))).select("utc_day", F.explode(each).alias("gamer_hash"))
        tables.replace_partitions(spark, name, daily_summaries(both, size), "utc_day", known, root)
    workspace.remove_own(spark, path)


def active_in_periods(summaries: DataFrame, periods: Sequence[int] = (1, 7, 28)) -> DataFrame:
    """For every day from the first to the last of ``summaries``: distinct gamers of the periods of so many days that end with it.

    Below the smallest bound of a period's days, their summaries hold every gamer's hash.  Hashes are spread evenly, so the number
    below the bound, divided by the share of all hashes that lies below it, estimates the number of gamers.
    """
    days = summaries.agg(F.sequence(F.min("utc_day"), F.max("utc_day")).alias("_days")).select(F.explode("_days").alias("utc_day"))
    gamers = summaries.select("utc_day", F.explode("hashes").alias("_hash"))
    following = gamers.withColumn("_next", F.lead("utc_day").over(Window.partitionBy("_hash").orderBy("utc_day")))
    result = days
    for length in periods:
        ends = F.sequence(F.lit(0), F.lit(length - 1))
        covered = summaries.where("bound IS NOT NULL").select(F.explode(F.transform(ends, lambda i: F.date_add("utc_day", i))).alias("utc_day"), "bound")
        bounds = covered.groupBy("utc_day").agg(F.min("bound").alias("_bound"))
        # A gamer counts for the days up to the next active one, so once for each period.
        reach = F.least(F.lit(length), F.coalesce(F.date_diff("_next", "utc_day"), F.lit(length)))
        counted = following.select("_hash", F.explode(F.transform(F.sequence(F.lit(0), reach - 1), lambda i: F.date_add("utc_day", i))).alias("utc_day"))
        below = counted.join(F.broadcast(bounds), "utc_day", "left").where("_bound IS NULL OR _hash < _bound")
        share = (F.col("_bound").cast("double") + 2.0**63) / 2.0**64
        estimate = F.count(F.lit(1)) / F.coalesce(F.first(share), F.lit(1.0))
        result = result.join(below.groupBy("utc_day").agg(estimate.alias(f"gamers_{length}d")), "utc_day", "left")
    return result.na.fill(0.0)


def rolling_active_gamers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct gamers of each UTC day, and of the 7 and 28 days that end with it, from stored daily summaries."""
    name, root = "daily_gamers", workspace.table_root(spark)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    add_to_summaries(spark, enhanced_table(spark, data_dir), name, root)
    return active_in_periods(tables.read(spark, name))
