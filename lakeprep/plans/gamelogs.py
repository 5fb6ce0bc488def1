"""Game log jobs: the enhanced table and the analyses built on it.

Inputs (Parquet, under ``data_dir``): ``log_records`` (one JSON record per row with
its file and row number), ``ip_locations`` (inclusive integer address ranges with
place and time zone), ``hour_labels`` (a time-of-day label per local hour) and
``landed_events`` (typed rows landed by the continuous load).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeprep import workspace
from lakeprep.functions.ip import DEFAULT_BUCKET_WIDTH, address_blocks, ip_bucket, ipv4_to_int, parse_ip, register_sql_functions
from lakeprep.functions.times import elapsed_micros, minutes_crossed, timestamp_text, utc_to_local
from lakeprep.operators import tables
from lakeprep.operators.components import component_sizes, components
from lakeprep.operators.disjoint import disjoint_ranges
from lakeprep.operators.ordered import joined_text, neighbour, running_max
from lakeprep.operators.range_join import range_join
from lakeprep.plans.enrich import enrich
from lakeprep.sources import logs
from lakeprep.sources.files import fingerprint
from lakeprep.sources.tables import load


def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return logs.parsed_logs(load(spark, data_dir, "log_records"))


def enhanced_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enrichment of the parsed logs, as a lazy DataFrame (no table written)."""
    return enrich(
        _parsed(spark, data_dir),
        load(spark, data_dir, "ip_locations"),
        load(spark, data_dir, "hour_labels"),
    )


# --- typed views of the stage -------------------------------------------------


def parsed_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed records of the current feed: valid JSON objects without an ``agent``."""
    return _parsed(spark, data_dir)


def agent_feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of the older feed, told apart by a non-null ``agent`` (empty text included)."""
    staged = logs.parse_stage(load(spark, data_dir, "log_records"))
    return staged.where(F.col("agent").isNotNull()).select(logs.FILE, logs.ROW, "agent", "ip_address")


def log_record_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage records that are not valid JSON objects, written to a quarantine table."""
    bad = logs.invalid_records(load(spark, data_dir, "log_records"))
    return tables.create_or_replace(spark, bad, "log_record_quarantine", workspace.table_root(spark))


def gamer_search(spark: SparkSession, data_dir: str, text: str = "mage") -> DataFrame:
    """Parsed logs whose login contains ``text``, both lower-cased; NULL logins never match."""
    if not text:
        raise ValueError("search text must not be empty")
    return _parsed(spark, data_dir).where(F.lower("user_login").contains(F.lower(F.lit(text))))


# Zones shown by event_time_in_zones, as (column, IANA zone).
DISPLAY_ZONES = [
    ("at_los_angeles", "America/Los_Angeles"),
    ("at_nairobi", "Africa/Nairobi"),
    ("at_funafuti", "Pacific/Funafuti"),
    ("at_shanghai", "Asia/Shanghai"),
]


def event_time_in_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each parsed event's UTC time as wall-clock time in several fixed zones."""
    parsed = _parsed(spark, data_dir).where(F.col("datetime_iso8601").isNotNull())
    return parsed.select(
        logs.FILE,
        logs.ROW,
        F.col("datetime_iso8601").alias("at_utc"),
        *[utc_to_local("datetime_iso8601", F.lit(zone)).alias(name) for name, zone in DISPLAY_ZONES],
    )


# --- addresses and ranges -----------------------------------------------------


def ip_address_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct address text of the parsed logs, validated, with its integer and bucket."""
    addresses = _parsed(spark, data_dir).where(F.col("ip_address").isNotNull()).select("ip_address").distinct()
    parsed = addresses.withColumn("_ip", parse_ip("ip_address"))
    return parsed.select(
        "ip_address",
        F.col("_ip.host").alias("host"),
        F.col("_ip.family").alias("family"),
        F.col("_ip.ipv4").alias("ipv4"),
        ip_bucket(F.col("_ip.ipv4"), DEFAULT_BUCKET_WIDTH).alias("join_key"),
    )


LOCATION_COLUMNS = ["start_ip", "end_ip", "start_ip_int", "end_ip_int", "city", "region", "country", "timezone"]


def ip_location_lookup(spark: SparkSession, data_dir: str, address: str = "1.0.0.0") -> DataFrame:
    """The location ranges that contain one address (bounds included); none if it is invalid."""
    value = ipv4_to_int(F.lit(address))
    ranges = load(spark, data_dir, "ip_locations")
    return ranges.where((F.col("start_ip_int") <= value) & (value <= F.col("end_ip_int"))).select(*LOCATION_COLUMNS)


def log_locations_range_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every parsed log placed in every range that contains its address.

    The data needs no bucket key: the join derives its own fixed-width buckets
    (ranges repeated per bucket they touch), so it is an equi-join plus a bounds
    check instead of a nested loop over all pairs, and returns exactly the rows
    of the plain ``BETWEEN`` join.
    """
    points = (
        _parsed(spark, data_dir)
        .select(logs.FILE, logs.ROW, "ip_address", "user_login")
        .withColumn("_ipv4", ipv4_to_int("ip_address"))
        .where(F.col("_ipv4").isNotNull())
    )
    ranges = load(spark, data_dir, "ip_locations").select(
        "start_ip_int", "end_ip_int", "city", "region", "country", "timezone"
    )
    joined = range_join(points, ranges, "_ipv4", "start_ip_int", "end_ip_int")
    return joined.select(
        logs.FILE, logs.ROW, "ip_address", "user_login", "start_ip_int", "end_ip_int",
        "city", "region", "country", "timezone",
    )


def range_issues(ranges: DataFrame, lo: str = "start_ip_int", hi: str = "end_ip_int") -> DataFrame:
    """Rows of ``ranges`` that are inverted (lo > hi) or share a value with another row.

    Overlaps come from one ordered sweep, not a self-join: sorted by start, a range
    overlaps an earlier one when the largest earlier end reaches its start, and a
    later one when the next start falls within it.  Adds ``issue``.
    """
    inverted = ranges.where(F.col(lo) > F.col(hi)).withColumn("issue", F.lit("inverted"))
    valid = ranges.where(F.col(lo) <= F.col(hi))
    # Ranges that share a start overlap each other, so ties in the start may sit in any order.
    swept = running_max(valid, [], [lo], F.col(hi), "_max_end_before", exclusive=True)
    swept = neighbour(swept, [], [lo], [lo], step=1, prefix="_next_")
    overlap = swept.where(
        (F.col("_max_end_before") >= F.col(lo)) | (F.col(f"_next_{lo}") <= F.col(hi))
    ).drop("_max_end_before", f"_next_{lo}").withColumn("issue", F.lit("overlap"))
    return inverted.unionByName(overlap)


def ip_range_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location ranges with inverted bounds, and ranges that share an address with another range."""
    ranges = load(spark, data_dir, "ip_locations").select("start_ip_int", "end_ip_int", "city", "country")
    return range_issues(ranges)


# --- the enhanced table ---------------------------------------------------------


ENHANCED_TABLE = "logs_enhanced"
ENHANCED_INPUTS = ["log_records", "ip_locations", "hour_labels"]
_SOURCE_PROPERTY = "lakeprep.source_fingerprint"


def _source_fingerprint(spark: SparkSession, data_dir: str) -> str:
    return fingerprint(spark, [f"{data_dir.rstrip('/')}/{name}.parquet" for name in ENHANCED_INPUTS])


def logs_enhanced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: create or replace the ``logs_enhanced`` table and return it.

    Parsed logs are placed in every containing IP range (bucketed range join),
    their UTC time is converted to the range's time zone, and the weekday and
    time-of-day label of the local time are added.  The table records a
    fingerprint of the input files it was built from.
    """
    stamp = _source_fingerprint(spark, data_dir)
    # Drop the old fingerprint first: if the rewrite stops half-way, no reader trusts the table.
    tables.unset_property(spark, ENHANCED_TABLE, _SOURCE_PROPERTY)
    tables.create_or_replace(spark, enhanced_rows(spark, data_dir), ENHANCED_TABLE, workspace.table_root(spark))
    tables.set_property(spark, ENHANCED_TABLE, _SOURCE_PROPERTY, stamp)
    return tables.read(spark, ENHANCED_TABLE)


def enhanced_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``logs_enhanced`` table for these inputs, built only when it is missing or stale.

    Analyses of enriched events read the materialized table, as a warehouse
    would, instead of parsing and joining the raw logs again.  It is rebuilt
    whenever any input file was added, removed or rewritten since it was built.
    """
    if tables.get_property(spark, ENHANCED_TABLE, _SOURCE_PROPERTY) == _source_fingerprint(spark, data_dir):
        return tables.read(spark, ENHANCED_TABLE)
    return logs_enhanced(spark, data_dir)


def unlocated_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed logs that the enrichment drops, with the first reason that applies.

    One left range join (a log without time or valid address simply finds no
    range) and one aggregate per log give every reason in a single pass.
    """
    parsed = (
        _parsed(spark, data_dir)
        .select(logs.FILE, logs.ROW, "ip_address", "datetime_iso8601")
        .withColumn("_ipv4", F.when(F.col("datetime_iso8601").isNotNull(), ipv4_to_int("ip_address")))
    )
    ranges = load(spark, data_dir, "ip_locations").select(
        F.col("start_ip_int").alias("_lo"), F.col("end_ip_int").alias("_hi"), F.col("timezone").alias("_tz")
    )
    placed = range_join(parsed, ranges, "_ipv4", "_lo", "_hi", how="left")
    per_log = placed.groupBy(logs.FILE, logs.ROW).agg(
        F.first("ip_address").alias("ip_address"),
        F.max(F.col("datetime_iso8601").isNull()).alias("_no_time"),
        F.max(ipv4_to_int("ip_address").isNull()).alias("_bad_address"),
        F.count("_lo").alias("_ranges"),
        F.count("_tz").alias("_zoned"),
    )
    reason = (
        F.when(F.col("_no_time"), "no_time")
        .when(F.col("_bad_address"), "invalid_address")
        .when(F.col("_ranges") == 0, "no_range")
        .when(F.col("_zoned") == 0, "no_timezone")
    )
    return (
        per_log.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select(logs.FILE, logs.ROW, "ip_address", "reason")
    )


def late_event_audit(spark: SparkSession, data_dir: str, minutes: int = 60) -> DataFrame:
    """Valid records (any feed) whose event time is more than ``minutes`` before their file's time."""
    staged = logs.parse_stage(load(spark, data_dir, "log_records")).where(F.col("datetime_iso8601").isNotNull())
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    late_us = F.unix_micros("file_last_modified") - elapsed_micros(epoch, F.col("datetime_iso8601"))
    return (
        staged.withColumn("_late_us", late_us)
        .where(F.col("_late_us") > F.lit(minutes * 60_000_000))
        .select(
            logs.FILE,
            logs.ROW,
            "datetime_iso8601",
            "file_last_modified",
            F.floor(F.col("_late_us") / 60_000_000).cast("bigint").alias("lateness_minutes"),
        )
    )


def duplicate_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed events seen more than once by (login, time, event), with copy and file counts."""
    keys = ["user_login", "datetime_iso8601", "user_event"]
    landed = load(spark, data_dir, "landed_events")
    full = landed.where(F.col("user_login").isNotNull() & F.col("datetime_iso8601").isNotNull() & F.col("user_event").isNotNull())
    return (
        full.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("copies"), F.countDistinct("log_file_name").alias("files"))
        .where(F.col("copies") > 1)
    )


def hours_per_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """The local hours each time-of-day label covers, ascending, joined with ','."""
    labels = load(spark, data_dir, "hour_labels")
    return labels.groupBy("tod_name").agg(
        F.expr("listagg(cast(hour AS STRING), ',') WITHIN GROUP (ORDER BY hour)").alias("hours")
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the load layers: files, raw records, parsed records, enhanced rows."""
    records = load(spark, data_dir, "log_records")
    files = records.agg(F.countDistinct(logs.FILE).alias("row_count")).select(F.lit("files").alias("layer"), "row_count")
    staged = logs.parse_stage(records).agg(
        F.count(F.lit(1)).alias("raw"), F.count_if(F.col("agent").isNull()).alias("parsed")
    )
    raw = staged.select(F.lit("raw").alias("layer"), F.col("raw").alias("row_count"))
    parsed = staged.select(F.lit("parsed").alias("layer"), F.col("parsed").alias("row_count"))
    enhanced = enhanced_table(spark, data_dir).agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit("enhanced").alias("layer"), "row_count"
    )
    return files.unionByName(raw).unionByName(parsed).unionByName(enhanced)


# --- analyses over the enhanced rows --------------------------------------------


def events_by_daypart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched events and distinct gamers per country, weekday and time-of-day label."""
    return enhanced_table(spark, data_dir).groupBy("country", "dow_name", "tod_name").agg(
        F.count(F.lit(1)).alias("events"), F.countDistinct("gamer_name").alias("gamers")
    )


def user_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each gamer's local event times as text, ascending, joined with ' / ' (NULL gamer is a group)."""
    rows = enhanced_table(spark, data_dir).select("gamer_name", "game_event_ltz", timestamp_text("game_event_ltz").alias("_t"))
    return joined_text(rows, ["gamer_name"], "game_event_ltz", "_t", " / ", "login_and_logout")


def session_rows(enhanced: DataFrame) -> DataFrame:
    """Each enriched row paired with the gamer's next row by local time, and the minutes between.

    Every pair counts, logout-to-login gaps and moves between time zones included.
    The pairing is balanced even for a gamer with a large share of all rows.
    """
    paired = neighbour(enhanced.select("gamer_name", "game_event_ltz"), ["gamer_name"], ["game_event_ltz"], ["game_event_ltz"])
    return paired.select(
        "gamer_name",
        F.col("game_event_ltz").alias("login"),
        F.col("next_game_event_ltz").alias("logout"),
        F.coalesce(minutes_crossed("game_event_ltz", "next_game_event_ltz"), F.lit(0).cast("bigint")).alias(
            "game_session_length"
        ),
    )


def session_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes from each event to the gamer's next by local time, longest first."""
    return session_rows(enhanced_table(spark, data_dir)).orderBy(F.col("game_session_length").desc())


def distinct_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each known gamer's events once: gamer_name, game_event_utc, game_event_name."""
    return (
        enhanced_table(spark, data_dir)
        .where(F.col("gamer_name").isNotNull())
        .select("gamer_name", "game_event_utc", "game_event_name")
        .distinct()
    )


def login_logout_minutes(events: DataFrame) -> DataFrame:
    """Per gamer: logins whose next event is a logout, and the minutes they span.

    ``events`` holds distinct (gamer_name, game_event_utc, game_event_name) rows;
    each gamer's events are ordered by time, then event name.
    """
    paired = neighbour(
        events, ["gamer_name"], ["game_event_utc", "game_event_name"], ["game_event_utc", "game_event_name"]
    )
    is_session = (F.col("game_event_name") == "login") & (F.col("next_game_event_name") == "logout")
    minutes = minutes_crossed("game_event_utc", "next_game_event_utc")
    return paired.groupBy("gamer_name").agg(
        F.count(F.when(is_session, 1)).alias("sessions"),
        F.coalesce(F.sum(F.when(is_session, minutes)), F.lit(0)).cast("bigint").alias("play_minutes"),
    )


def gamer_play_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per gamer: logins directly followed by a logout, and the minutes they span."""
    return login_logout_minutes(distinct_events(spark, data_dir))


def sessions_by_gap(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Split each gamer's events into sessions wherever more than ``gap_minutes`` pass.

    ``events`` holds distinct (gamer_name, game_event_utc, game_event_name) rows.
    A session starts at a gamer's first event and at every event more than the gap
    (exact elapsed time) after the previous one; returns gamer_name, session_start,
    session_end and events.
    """
    order = ["game_event_utc", "game_event_name"]
    with_prev = neighbour(events, ["gamer_name"], order, ["game_event_utc"], step=-1, prefix="prev_")
    gap = elapsed_micros("prev_game_event_utc", "game_event_utc")
    starts = F.col("prev_game_event_utc").isNull() | (gap > F.lit(gap_minutes * 60_000_000))
    labelled = running_max(
        with_prev, ["gamer_name"], order, F.when(starts, F.col("game_event_utc")), "session_start"
    )
    return labelled.groupBy("gamer_name", "session_start").agg(
        F.max("game_event_utc").alias("session_end"), F.count(F.lit(1)).alias("events")
    )


def inactivity_sessions(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Sessions per gamer, split where more than ``gap_minutes`` pass between events."""
    return sessions_by_gap(distinct_events(spark, data_dir), gap_minutes)


def gamer_country_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive events of a gamer placed in different countries, with the minutes between.

    An event is (gamer_name, game_event_utc, game_event_name); its country is used
    only when all its enriched rows agree on one (an address in overlapping ranges
    of two countries has no single place and is skipped).  Each gamer's placed
    events are ordered by time, then event name; every pair of consecutive events
    whose countries differ is a row: gamer_name, from_utc, from_country, to_utc,
    to_country and minutes_between (minute boundaries crossed).  Short gaps between
    far-apart countries flag shared accounts or proxies.
    """
    placed = (
        enhanced_table(spark, data_dir)
        .where(F.col("gamer_name").isNotNull())
        .groupBy("gamer_name", "game_event_utc", "game_event_name")
        .agg(F.countDistinct("country").alias("_countries"), F.min("country").alias("country"))
        .where(F.col("_countries") == 1)
        .drop("_countries")
    )
    order = ["game_event_utc", "game_event_name"]
    paired = neighbour(placed, ["gamer_name"], order, ["game_event_utc", "country"])
    return paired.where(F.col("next_country") != F.col("country")).select(
        "gamer_name",
        F.col("game_event_utc").alias("from_utc"),
        F.col("country").alias("from_country"),
        F.col("next_game_event_utc").alias("to_utc"),
        F.col("next_country").alias("to_country"),
        minutes_crossed("game_event_utc", "next_game_event_utc").alias("minutes_between"),
    )


def approx_distinct_gamers_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate (1% relative error) of distinct gamers per country."""
    return enhanced_table(spark, data_dir).groupBy("country").agg(
        F.approx_count_distinct("gamer_name", rsd=0.01).cast("double").alias("gamers_estimate")
    )


def approx_session_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of session length (rank error 1/10,000)."""
    q = F.percentile_approx("game_session_length", [0.5, 0.9, 0.99], 10000)
    return (
        session_rows(enhanced_table(spark, data_dir))
        .agg(q.alias("_q"))
        .select(*[F.col("_q").getItem(i).cast("bigint").alias(n) for i, n in enumerate(["p50", "p90", "p99"])])
    )


def approx_busiest_cities(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` cities by enriched event count.

    Counting per city is a small partial-plus-final aggregate, so the counts are
    exact (well inside any error bound) and cost one pass over the events.
    """
    counts = (
        enhanced_table(spark, data_dir)
        .where(F.col("city").isNotNull())
        .groupBy("country", "city")
        .agg(F.count(F.lit(1)).alias("events_estimate"))
    )
    return counts.orderBy(F.col("events_estimate").desc(), "country", "city").limit(top)


def shared_ip_gamer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gamers linked, directly or through others, by using the same address text.

    Groups are the connected components of gamers and addresses with two or more
    gamers; each is named by its smallest login.
    """
    links = _parsed(spark, data_dir).select("user_login", "ip_address")
    labelled = component_sizes(components(links, "user_login", "ip_address", shared_only=True), "user_login")
    return labelled.where(F.col("component_size") >= 2).select(
        "user_login", F.col("component").alias("group_id"), F.col("component_size").alias("group_size")
    )


# The enrichment in Spark SQL.  Ranges are repeated for every 65,536-wide bucket they
# touch, and buckets are cut into cells by the number of their ranges (see range_join),
# so the join is an equality on bucket and cell plus the bounds check.
ENRICH_IN_SPARK_SQL = """
WITH pieces AS (
  SELECT r.*,
         explode(sequence(start_ip_int - pmod(start_ip_int, 65536), end_ip_int - pmod(end_ip_int, 65536),
                          CAST(65536 AS BIGINT))) AS bucket_key
  FROM {locations} r
  WHERE start_ip_int <= end_ip_int AND timezone IS NOT NULL
), bounded AS (
  SELECT *, greatest(start_ip_int - bucket_key, 0) AS first, least(end_ip_int - bucket_key, 65535) AS last
  FROM pieces
), widths AS (
  SELECT bucket_key, CAST(ceil(greatest(65536, sum(last - first + 1)) / count(*)) AS BIGINT) AS cell_width
  FROM bounded
  GROUP BY bucket_key
), ranges AS (
  SELECT /*+ BROADCAST(w) */ b.*, explode(sequence(first div cell_width, last div cell_width)) AS cell
  FROM bounded b JOIN widths w ON b.bucket_key = w.bucket_key
), events AS (
  SELECT /*+ BROADCAST(w) */ p.*, w.bucket_key, (ip_to_int(p.ip_address) - w.bucket_key) div w.cell_width AS cell
  FROM {parsed} p JOIN widths w ON ip_join_key(p.ip_address) = w.bucket_key
  WHERE p.datetime_iso8601 IS NOT NULL
)
SELECT p.ip_address, p.user_login AS gamer_name, p.user_event AS game_event_name,
       p.datetime_iso8601 AS game_event_utc, l.city, l.region, l.country, l.timezone AS gamer_ltz_name,
       convert_timezone('UTC', l.timezone, p.datetime_iso8601) AS game_event_ltz,
       dayname(convert_timezone('UTC', l.timezone, p.datetime_iso8601)) AS dow_name,
       h.tod_name
FROM events p
JOIN ranges l
  ON p.bucket_key = l.bucket_key AND p.cell = l.cell
 AND ip_to_int(p.ip_address) BETWEEN l.start_ip_int AND l.end_ip_int
JOIN {labels} h ON h.hour = hour(convert_timezone('UTC', l.timezone, p.datetime_iso8601))
"""


def logs_enhanced_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enrichment written in Spark SQL with the ``ip_to_int`` and ``ip_join_key`` SQL functions.

    The functions are SQL expressions that the analyzer inlines, so the plan is the
    same kind of JVM-only equi-join as ``logs_enhanced``.
    """
    register_sql_functions(spark)
    suffix = uuid.uuid4().hex[:8]
    names = {"parsed": f"parsed_logs_{suffix}", "locations": f"ip_locations_{suffix}", "labels": f"hour_labels_{suffix}"}
    _parsed(spark, data_dir).createOrReplaceTempView(names["parsed"])
    locations = load(spark, data_dir, "ip_locations")
    labels = load(spark, data_dir, "hour_labels")
    locations.createOrReplaceTempView(names["locations"])
    labels.createOrReplaceTempView(names["labels"])
    return spark.sql(ENRICH_IN_SPARK_SQL.format(**names))


def gamer_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each gamer's events, first and last local time and countries per day of the gamer's own calendar.

    An event that was sent again or lies in several ranges counts once.
    """
    rows = enhanced_table(spark, data_dir).where(F.col("gamer_name").isNotNull())
    return rows.groupBy("gamer_name", F.to_date("game_event_ltz").alias("local_day")).agg(
        F.count_distinct(F.struct("game_event_utc", "game_event_name")).alias("events"),
        F.min("game_event_ltz").alias("first_event_ltz"),
        F.max("game_event_ltz").alias("last_event_ltz"),
        F.array_join(F.array_sort(F.collect_set("country")), ", ").alias("countries"),
    )


def ip_locations_disjoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """The location table without overlaps: every covered address has one place, that of the narrowest range over it."""
    place = ["city", "region", "country", "postal_code", "timezone"]
    # Among equal ranges the place that sorts first by country, region, city, postal code and time zone stays.
    priority = ["country", "region", "city", "postal_code", "timezone"]
    disjoint = disjoint_ranges(load(spark, data_dir, "ip_locations"), "start_ip_int", "end_ip_int", priority)
    return disjoint.select("start_ip_int", "end_ip_int", *place)


def country_address_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fewest address blocks that cover each country's addresses, for firewalls and routing.

    Where ranges overlap, the narrowest one decides, as in ``ip_locations_disjoint``.  Neighbouring ranges of a country are
    joined first, whatever their city.  Integers that are no IPv4 address and places without a country are left out.
    """
    ranges = disjoint_ranges(load(spark, data_dir, "ip_locations"), "start_ip_int", "end_ip_int", ["country"])
    lo, hi = F.greatest("start_ip_int", F.lit(0)), F.least("end_ip_int", F.lit(2**32 - 1))
    inside = ranges.where("country IS NOT NULL").select("country", lo.alias("lo"), hi.alias("hi")).where("lo <= hi")
    return inside.select("country", F.explode(address_blocks(F.col("lo"), F.col("hi"))).alias("block"))
