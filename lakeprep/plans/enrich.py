"""Placing game events: IP range, local time, weekday and time-of-day label.

The same enrichment serves the batch table build, the merges and the streams, so
it is written once here, over any DataFrame of events.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeprep.functions.ip import DEFAULT_BUCKET_WIDTH, ipv4_to_int
from lakeprep.functions.times import utc_to_local
from lakeprep.operators.range_join import range_join

ENHANCED_COLUMNS = [
    "ip_address",
    "gamer_name",
    "game_event_name",
    "game_event_utc",
    "city",
    "region",
    "country",
    "gamer_ltz_name",
    "game_event_ltz",
    "dow_name",
    "tod_name",
]

MERGE_KEY = ["gamer_name", "game_event_utc", "game_event_name"]


def located_ranges(ip_locations: DataFrame) -> DataFrame:
    """Ranges usable for enrichment: with a time zone, bounds as ``_range_lo``/``_range_hi``."""
    return ip_locations.where(F.col("timezone").isNotNull()).select(
        F.col("start_ip_int").alias("_range_lo"),
        F.col("end_ip_int").alias("_range_hi"),
        "city",
        "region",
        "country",
        "timezone",
    )


def enrich(
    events: DataFrame,
    ip_locations: DataFrame,
    hour_labels: DataFrame,
    keep: Sequence[str] = (),
    keep_range: bool = False,
    width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """One row per event and containing IP range, with place, local time and labels.

    ``events`` needs ip_address, user_login, user_event and datetime_iso8601
    (TIMESTAMP_NTZ, UTC).  Events with no time, an invalid address, no range, or
    only ranges without a time zone are dropped.  ``keep`` names event columns to
    carry along; ``keep_range`` also keeps the range bounds (``_range_lo``,
    ``_range_hi``) for tie-breaking.
    """
    ev = (
        events.where(F.col("datetime_iso8601").isNotNull())
        .select(
            "ip_address",
            F.col("user_login").alias("gamer_name"),
            F.col("user_event").alias("game_event_name"),
            F.col("datetime_iso8601").alias("game_event_utc"),
            *keep,
        )
        .withColumn("_ipv4", ipv4_to_int("ip_address"))
        .where(F.col("_ipv4").isNotNull())
    )
    placed = range_join(ev, located_ranges(ip_locations), "_ipv4", "_range_lo", "_range_hi", width)
    local = placed.withColumn("game_event_ltz", utc_to_local("game_event_utc", "timezone")).withColumn(
        "_hour", F.hour("game_event_ltz")
    )
    labels = hour_labels.select(F.col("hour").alias("_hour"), "tod_name")
    labelled = local.join(labels, "_hour")
    extra = list(keep) + (["_range_lo", "_range_hi"] if keep_range else [])
    return labelled.select(
        "ip_address",
        "gamer_name",
        "game_event_name",
        "game_event_utc",
        "city",
        "region",
        "country",
        F.col("timezone").alias("gamer_ltz_name"),
        "game_event_ltz",
        F.dayname("game_event_ltz").alias("dow_name"),
        "tod_name",
        *extra,
    )
