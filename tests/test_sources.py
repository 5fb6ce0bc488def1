"""Readers: feed splitting, whole-file text, listings with empty files, binary reads, log files."""

from __future__ import annotations

import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from lakeprep.plans import catalog
from lakeprep.sources import feeds, files, logs


def _feed_rows(spark):
    # Made-up feed bodies with odd records: padding, CRLF, a lone LF, short and long records.
    return spark.createDataFrame(
        [
            ("feeds/sizes/s.txt", " XS;\r\nS ;\r\n;\r\n L ;\r\n"),
            ("feeds/product_line/p.txt", "C1| head one |wrist one;\r\nC2||;\r\nC3|x\ny;\r\nC4;\r\nC5|a|b|extra;\r\n"),
            ("feeds/coordination/c.txt", "C1=style one^\r\nC2 = style two^\r\nC3=^\r\n"),
            ("feeds/other/o.txt", "a,b\nc\r\n,d\nlast"),
        ],
        "file_path string, body string",
    )


def test_feed_cleaning(spark):
    df = _feed_rows(spark)
    sizes = [r.sizes_available for r in catalog.sizes_from_feed(df.where(F.col("file_path").startswith("feeds/sizes/"))).collect()]
    assert sorted(sizes) == sorted(["XS", "S", " L"])
    line = catalog.product_line_from_feed(df.where(F.col("file_path").startswith("feeds/product_line/"))).collect()
    assert [tuple(r) for r in line] == [
        ("C1", "head one", "wrist one"),
        ("C2", None, None),
        ("C3", "x\ny", None),
        ("C4", None, None),
        ("C5", "a", "b"),
        ("", None, None),
    ]
    coord = catalog.coordination_from_feed(df.where(F.col("file_path").startswith("feeds/coordination/"))).collect()
    assert [tuple(r) for r in coord] == [("C1", "style one"), ("C2 ", " style two"), ("C3", None), ("", None)]


def test_default_lines_and_counts(spark):
    df = _feed_rows(spark)
    lines = feeds.lines(df.where(F.col("file_path") == "feeds/other/o.txt")).collect()
    assert [(r.line_no, r.line) for r in lines] == [(1, "a,b"), (2, "c\r"), (3, ",d"), (4, "last")]
    counts = {r.file_path: r.n for r in df.select("file_path", feeds.record_count(df, ";").alias("n")).collect()}
    assert counts["feeds/sizes/s.txt"] == 5


def test_text_files_round_trip_and_listing(spark, scratch_dir):
    rows = _feed_rows(spark).collect()
    for r in rows:
        target = os.path.join(scratch_dir, r.file_path)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "w", encoding="utf-8", newline="") as fh:
            fh.write(r.body)
    empty = os.path.join(scratch_dir, "feeds", "other", "empty.txt")
    open(empty, "w").close()
    read = {r.file_path: r.body for r in feeds.read_text_files(spark, scratch_dir).collect()}
    assert read == {r.file_path: r.body for r in rows}
    listed = {r.relative_path: r.size for r in files.list_files(spark, scratch_dir).collect()}
    assert listed["/feeds/other/empty.txt"] == 0
    assert listed["/feeds/sizes/s.txt"] == len(" XS;\r\nS ;\r\n;\r\n L ;\r\n".encode())
    binary = {r.relative_path: r.length for r in files.read_binary_files(spark, scratch_dir).collect()}
    assert binary == listed


def test_log_files_read_with_row_numbers(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "game-logs", "2026", "01")
    os.makedirs(folder)
    # Made-up log lines, one of them truncated.
    with open(os.path.join(folder, "log_1.json"), "w") as fh:
        fh.write('{"user_login":"a","ip_address":"1.2.3.4"}\n{"user_login":"b"\n{"agent":"","user_login":"c"}\n')
    recs = logs.read_log_files(spark, scratch_dir)
    got = sorted((r.log_file_name, r.log_file_row_id) for r in recs.collect())
    assert got == [("game-logs/2026/01/log_1.json", i) for i in (1, 2, 3)]
    parsed = logs.parsed_logs(recs).collect()
    assert [(r.log_file_row_id, r.user_login) for r in parsed] == [(1, "a")]
    assert [r.log_file_row_id for r in logs.invalid_records(recs).collect()] == [2]


def test_geojson_documents_read_from_files(spark, scratch_dir):
    from lakeprep.plans import trails

    folder = os.path.join(scratch_dir, "trails")
    os.makedirs(folder)
    # Made-up GeoJSON: one pretty-printed document, one broken file.
    with open(os.path.join(folder, "a.geojson"), "w") as fh:
        fh.write('{\n "crs": {"properties": {"name": "CRS84"}},\n "features": [\n  {"properties": {"Name": "t1"},\n   "geometry": {"type": "LineString", "coordinates": [[0, 0], [1, 0, 5], [1, 1]]}}]}\n')
    with open(os.path.join(folder, "b.geojson"), "w") as fh:
        fh.write('{"features": [')
    docs = trails.parse_documents(trails.documents_from_files(spark, scratch_dir))
    rows = trails.all_features(docs).collect()
    assert len(rows) == 1 and rows[0].file_name == "trails/a.geojson" and rows[0].vertex_count == 3
    assert round(rows[0].trail_length, 2) == 222390.16
    first = trails.first_features(docs).first()
    assert first.specs == "CRS84" and first.feature_name == "t1"


def _python_product_line(body: str):
    def clean(value):
        if value is None:
            return None
        value = value.strip(" ")
        return None if value == "" else value.replace("\r\n", "")

    out = []
    for record in body.split(";"):
        parts = record.split("|")
        out.append(tuple(clean(parts[i]) if i < len(parts) else None for i in range(3)))
    return out


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(body=st.text(alphabet=" ab|;\r\n", max_size=40))
def test_product_line_cleaning_matches_plain_python(spark, body):
    df = spark.createDataFrame([("feeds/product_line/x.txt", body)], "file_path string, body string")
    got = [tuple(r) for r in catalog.product_line_from_feed(df).collect()]
    assert got == _python_product_line(body)


def test_text_after_a_value_makes_it_invalid(spark):
    """Deliberately broken records, times and addresses."""
    from pyspark.sql import functions as F

    from lakeprep.functions.ip import ipv4_to_int, register_sql_functions
    from lakeprep.functions.times import parse_event_time
    from lakeprep.sources import logs

    texts = {'{"a":1}': True, ' {"a":{"b":[1]}}\n': True, '{"a":1} junk': False, '{"a":1}}': False, '{"a":1}{"b":2}': False, '{"a":1},{"b":2}': False,
             '{"a":1,"a":2}': False, "[1]": False, "3": False, "": False, "{": False, '{"a":1': False}
    rows = spark.createDataFrame([(t,) for t in texts], "raw string")
    assert {r.raw: r.ok for r in rows.select("raw", logs.is_object("raw").alias("ok")).collect()} == texts
    register_sql_functions(spark)
    odd = spark.createDataFrame([("2026-01-05 10:00:00", "1.2.3.4"), ("2026-01-05 10:00:00\n", "1.2.3.4\n")], "t string, ip string")
    got = odd.select(parse_event_time("t").isNotNull(), ipv4_to_int("ip"), F.expr("ip_to_int(ip)")).collect()
    assert [tuple(r) for r in got] == [(True, 16909060, 16909060), (False, None, None)]


def test_lines_of_a_file_read_in_blocks_keep_their_numbers(spark, scratch_dir):
    # Made-up log lines; small blocks cut the file into many reads.
    lines = [f'{{"n":{i}}}' for i in range(5000)]
    with open(f"{scratch_dir}/big.json", "w") as fh:
        fh.write("\n".join(lines) + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = {r.log_file_row_id: r.raw_log for r in logs.read_log_files(spark, scratch_dir).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == {i + 1: line for i, line in enumerate(lines)}


def test_fingerprint_changes_with_the_files(spark, scratch_dir):
    def written(name, text):
        with open(f"{scratch_dir}/{name}", "w") as fh:
            fh.write(text)
        return files.fingerprint(spark, [scratch_dir])

    first = written("a", "one")
    assert files.fingerprint(spark, [scratch_dir]) == first
    second = written("b", "one")
    assert len({first, second, written("a", "longer")}) == 3


def test_file_names_with_spaces_and_accents_come_back_as_they_are(spark, scratch_dir):
    names = ["a b é.json", "50%+1.json", "sub dir/c%20d.json"]
    for name in names:
        os.makedirs(os.path.dirname(f"{scratch_dir}/in/{name}"), exist_ok=True)
        with open(f"{scratch_dir}/in/{name}", "w") as fh:
            fh.write("{}\n")
    read = {r.file_path for r in feeds.read_text_files(spark, f"{scratch_dir}/in").collect()}
    logged = {r.log_file_name for r in logs.read_log_files(spark, f"{scratch_dir}/in").collect()}
    listed = {r.relative_path[1:] for r in files.list_files(spark, f"{scratch_dir}/in").collect()}
    assert read == logged == listed == set(names)


def test_records_are_parsed_and_sorted_once(spark):
    """Filters on the typed fields don't repeat the parsing, and copies are dropped with one sort."""
    # Records made up for the test.
    raw = '{"datetime_iso8601":"2026-01-06 00:00:00","ip_address":"1.0.0.1","user_event":"login","user_login":"ann"}'
    rows = [("a.json", 1, raw), ("a.json", 1, raw), ("a.json", 2, '{"agent":"x","user_login":"bob"}'), ("a.json", 3, raw + " x"), ("a.json", 4, None)]
    records = spark.createDataFrame(rows, "log_file_name string, log_file_row_id bigint, raw_log string")
    found = logs.parsed_logs(records).where("datetime_iso8601 IS NOT NULL AND ip_address LIKE '1.%' AND user_login <> 'bob'")
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("parseJson") == 1
    assert plan.count("Sort [") == 1
    assert [(r.log_file_row_id, r.user_login) for r in found.collect()] == [(1, "ann")]
