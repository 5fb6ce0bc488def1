"""Stored daily summaries of gamers, address blocks and closest names on small made-up rows."""

from __future__ import annotations

import datetime as dt
import io
import ipaddress
import random
from contextlib import redirect_stdout

import pyspark.sql.functions as F

from lakeprep import workspace
from lakeprep.functions.ip import address_blocks
from lakeprep.operators import tables
from lakeprep.operators.similar_names import closest_names
from lakeprep.plans.activity import active_in_periods, add_to_summaries


def events_of(spark, rows):
    return spark.createDataFrame(rows, "gamer_name string, game_event_utc timestamp_ntz")


def test_late_events_give_the_summaries_of_a_full_build(spark):
    draw, first, root = random.Random(5), dt.datetime(2026, 1, 30, 12), workspace.run_dir(spark, "summary-test")
    rows = [(f"g{draw.randrange(3000)}", first + dt.timedelta(days=draw.choice([0, 1, 2, 9, 40]))) for _ in range(9000)]
    rows += [(None, first), ("never", None), ("", first)]
    for name, parts in (("summaries_at_once", [rows]), ("summaries_in_parts", [rows[:8000], rows[7000:8500], rows[8500:], []])):
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        for part in parts:
            add_to_summaries(spark, events_of(spark, part), name, root, size=600)
    built, updated = (tables.read(spark, name).orderBy("utc_day").collect() for name in ("summaries_at_once", "summaries_in_parts"))
    assert built == updated and all(len(r.hashes) == 600 and r.bound is not None for r in built)
    got = active_in_periods(tables.read(spark, "summaries_in_parts")).orderBy("utc_day").collect()
    assert len(got) == 41
    for r in got:
        for length in (1, 7, 28):
            days = [r.utc_day - dt.timedelta(days=i) for i in range(length)]
            exact = len({name for name, at in rows if name is not None and at is not None and at.date() in days})
            assert abs(r[f"gamers_{length}d"] - exact) <= 0.15 * exact


def test_summaries_without_events_have_no_days(spark):
    spark.sql("DROP TABLE IF EXISTS summaries_of_nothing")
    add_to_summaries(spark, events_of(spark, []), "summaries_of_nothing", workspace.run_dir(spark, "summary-test"))
    assert active_in_periods(tables.read(spark, "summaries_of_nothing")).count() == 0


def test_address_blocks_are_the_fewest(spark):
    draw, top = random.Random(8), 2**32 - 1
    ranges = [(0, top), (0, 0), (top, top), (1, 4), (1, top), (0, top - 1), (2**31 - 1, 2**31)]
    for _ in range(300):
        lo = draw.randrange(2 ** draw.randint(1, 32))
        ranges.append((lo, min(top, lo + draw.randrange(2 ** draw.randint(1, 32)))))
    got = spark.createDataFrame(ranges, "lo long, hi long").select("lo", "hi", address_blocks(F.col("lo"), F.col("hi")).alias("blocks")).collect()
    for r in got:
        assert r.blocks == [str(b) for b in ipaddress.summarize_address_range(ipaddress.IPv4Address(r.lo), ipaddress.IPv4Address(r.hi))]


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_closest_names_equal_a_comparison_of_all(spark):
    """Short, long, empty, repeated and missing names, with edits on both sides of the searched end."""
    draw = random.Random(2)

    def changed(text: str) -> str:
        for _ in range(draw.randint(0, 3)):
            at = draw.randrange(len(text) + 1)
            text = text[:at] + draw.choice(["", "x", "é", "𝒳"]) + text[at + draw.randint(0, 1) :]
        return text

    seeds = ["".join(draw.choice("abé") for _ in range(n)) for n in (0, 1, 2, 3, 8, 20, 47, 48, 49, 50, 51, 70, 400) for _ in range(3)]
    asked, held = ([changed(s) for s in seeds for _ in range(3)] for _ in range(2))
    frames = [spark.createDataFrame([(n,) for n in [*names, names[0], None]], "name string") for names in (asked, held)]
    for most in (0, 2):
        expected = set()
        for a in set(asked):
            near = {(a, h, edits(a, h)) for h in set(held) if abs(len(a) - len(h)) <= most}
            least = min((d for *_, d in near), default=most + 1)
            expected |= {pair for pair in near if pair[2] == least <= most}
        assert sorted(tuple(r) for r in closest_names(*frames, most).collect()) == sorted(expected)


def test_forms_of_names_are_not_sent_to_every_task(spark):
    names = spark.createDataFrame([("coat",), ("boat",)], "name string")
    found = closest_names(names, names.where("name = 'boat'"), 2)
    buf = io.StringIO()
    with redirect_stdout(buf):
        found.explain()
    joins = [line for line in buf.getvalue().splitlines() if "Join [_form" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)
    assert sorted(tuple(r) for r in found.collect()) == [("boat", "boat", 0), ("coat", "boat", 1)]
