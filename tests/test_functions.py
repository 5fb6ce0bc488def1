"""Column functions: addresses, event times, minute arithmetic, geometry and text."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakeprep.functions import ip, text, times


def test_ipv4_validation_and_integer(spark):
    # Made-up addresses, valid and broken.
    cases = {
        "1.0.0.0": 16777216,
        "255.255.255.255": 4294967295,
        "0.0.0.0": 0,
        "1.98.216.127": 1 * 16777216 + 98 * 65536 + 216 * 256 + 127,
        "256.1.1.1": None,
        "10.1.2": None,
        "7.7.7.7.7": None,
        " 1.2.3.4": None,
        "1.2.3.4 ": None,
        "": None,
        "::1": None,
        "2001:db8::7": None,
        "a.b.c.d": None,
        "1.2.3.1000": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "a string")
    got = {r.a: (r.v, r.k, r.p) for r in df.select("a", ip.ipv4_to_int("a").alias("v"), ip.ip_bucket(ip.ipv4_to_int("a")).alias("k"), ip.parse_ip("a").alias("p")).collect()}
    for text_value, want in cases.items():
        value, key, parsed = got[text_value]
        assert value == want, text_value
        if want is None:
            assert key is None and parsed.host is None and parsed.family is None
        else:
            assert key == want - want % 65536
            assert parsed.host == text_value and parsed.family == 4 and parsed.ipv4 == want


def test_sql_functions_match_columns(spark):
    ip.register_sql_functions(spark)
    row = spark.sql("SELECT ip_to_int('1.98.216.127') AS v, ip_join_key('1.98.216.127') AS k, ip_to_int('300.1.1.1') AS bad").first()
    assert row.v == 23255167 and row.k == 23199744 and row.bad is None


@pytest.mark.parametrize(
    "text_value,want",
    [
        ("2026-01-05 20:12:08.751249", dt.datetime(2026, 1, 5, 20, 12, 8, 751249)),
        ("2026-01-05T20:12:08", dt.datetime(2026, 1, 5, 20, 12, 8)),
        ("2026-01-05 20:12:08.5", dt.datetime(2026, 1, 5, 20, 12, 8, 500000)),
        ("2026-01-05 20:12:08.1234567", None),
        ("2026-02-30 10:00:00", None),
        ("2026-01-05 24:00:00", None),
        ("31/01/2026 10:00", None),
        ("soon", None),
        ("", None),
        ("2026-01-05 20:12:08+02:00", None),
        (None, None),
    ],
)
def test_event_time_parsing(spark, text_value, want):
    got = spark.createDataFrame([(text_value,)], "t string").select(times.parse_event_time("t").alias("v")).first().v
    assert got == want


def test_minute_arithmetic_ignores_session_zone(spark):
    rows = [
        ("2026-01-01 10:00:59", "2026-01-01 10:01:00", 1, 1_000_000),
        ("2026-03-08 01:59:00", "2026-03-08 03:01:00", 62, 62 * 60_000_000),
        ("2026-01-01 23:59:59.5", "2026-01-02 00:00:00", 1, 500_000),
        ("2026-01-02 00:00:00", "2026-01-01 23:00:00", -60, -3_600_000_000),
    ]
    df = spark.createDataFrame(rows, "a string, b string, m long, us long").select(
        F.col("a").cast("timestamp_ntz").alias("a"), F.col("b").cast("timestamp_ntz").alias("b"), "m", "us"
    )
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/Denver", "Asia/Kathmandu"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            for r in df.select(times.minutes_crossed("a", "b").alias("x"), times.elapsed_micros("a", "b").alias("y"), "m", "us").collect():
                assert r.x == r.m and r.y == r.us, zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_local_time_follows_daylight_saving(spark):
    df = spark.createDataFrame([("2026-03-08 08:30:00", "America/Denver"), ("2026-03-08 09:30:00", "America/Denver"), ("2026-01-05 00:00:00", "Asia/Kathmandu")], "t string, z string")
    got = [r.v for r in df.select(times.utc_to_local(F.col("t").cast("timestamp_ntz"), "z").alias("v")).collect()]
    assert got == [dt.datetime(2026, 3, 8, 1, 30), dt.datetime(2026, 3, 8, 3, 30), dt.datetime(2026, 1, 5, 5, 45)]


def test_timestamp_text_trims_fraction(spark):
    df = spark.createDataFrame([("2026-01-05 21:25:36.610",), ("2026-01-05 21:25:36",), ("2026-01-05 21:25:36.000001",)], "t string")
    got = [r.v for r in df.select(times.timestamp_text(F.col("t").cast("timestamp_ntz")).alias("v")).collect()]
    assert got == ["2026-01-05 21:25:36.61", "2026-01-05 21:25:36", "2026-01-05 21:25:36.000001"]


def test_text_cleaning(spark):
    df = spark.createDataFrame([("\r\n L ",), ("  ",), ("a\nb\r\n",)], "s string")
    got = [(r.t, r.c, r.n) for r in df.select(text.trim_spaces("s").alias("t"), text.strip_crlf("s").alias("c"), text.empty_to_null(text.trim_spaces("s")).alias("n")).collect()]
    assert got == [("\r\n L", " L ", "\r\n L"), ("", "  ", None), ("a\nb\r\n", "a\nb", "a\nb\r\n")]


def _python_ipv4(text):
    if text is None:
        return None
    parts = text.split(".")
    if len(parts) != 4 or not all(1 <= len(p) <= 3 and p.isascii() and p.isdigit() for p in parts):
        return None
    octets = [int(p) for p in parts]
    if any(o > 255 for o in octets):
        return None
    return octets[0] * 16777216 + octets[1] * 65536 + octets[2] * 256 + octets[3]


def test_ipv4_column_sql_and_python_agree(spark):
    octet = st.one_of(st.integers(0, 300).map(str), st.sampled_from(["00", "007", "0255", "", " 1", "1a", "٣"]))
    address = st.one_of(
        st.lists(octet, min_size=3, max_size=5).map(".".join),
        st.text(alphabet="0123456789.: ", max_size=16),
    )
    ip.register_sql_functions(spark)

    @settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
    @given(values=st.lists(address, min_size=1, max_size=40))
    def check(values):
        df = spark.createDataFrame([(v,) for v in values], "a string")
        df.createOrReplaceTempView("made_up_addresses")
        column = [r.v for r in df.select(ip.ipv4_to_int("a").alias("v")).collect()]
        sql = [r.v for r in spark.sql("SELECT ip_to_int(a) AS v FROM made_up_addresses").collect()]
        assert column == sql == [_python_ipv4(v) for v in values]

    check()
