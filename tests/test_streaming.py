"""Streams: restart from checkpoints, idle runs, exactly-once delivery and keyed merges."""

from __future__ import annotations

import datetime as dt
import os
import random
from lakeprep.streaming import batches, ingest, sessions


def _write_log(folder: str, name: str, lines: list[str], when: dt.datetime) -> None:
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write("".join(line + "\n" for line in lines))
    os.utime(path, (when.timestamp(), when.timestamp()))


def test_ingest_lands_each_file_once_across_restarts(spark, scratch_dir):
    stage, landing, bad, ckpt = (os.path.join(scratch_dir, p) for p in ("stage", "landing", "bad", "ckpt"))
    old = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
    # Made-up log files; the second is dated years back and must still land.
    _write_log(stage, "logs/a.json", ['{"datetime_iso8601":"2026-01-05 10:00:00","user_login":"u1","user_event":"login","ip_address":"1.0.0.1"}', '{"broken"'], old)
    ingest.run_pending([ingest.start_ingest(spark, stage, landing, bad, ckpt)])
    _write_log(stage, "logs/b.json", ['{"agent":"x","user_login":"u2"}'], old)
    ingest.run_pending([ingest.start_ingest(spark, stage, landing, bad, ckpt)])
    idle = ingest.start_ingest(spark, stage, landing, bad, ckpt)
    ingest.run_pending([idle])
    assert all(p["numInputRows"] == 0 for p in idle.recentProgress)
    # A stop after a batch was landed but before its end was recorded: the batch runs again.
    last = max(int(f) for f in os.listdir(f"{ckpt}/commits") if f.isdigit())
    for name in (f"{last}", f".{last}.crc"):
        os.remove(f"{ckpt}/commits/{name}")
    ingest.run_pending([ingest.start_ingest(spark, stage, landing, bad, ckpt)])
    landed = sorted((r.log_file_name, r.log_file_row_id, r.user_login) for r in ingest.landed_rows(spark, landing).collect())
    assert landed == [("logs/a.json", 1, "u1"), ("logs/b.json", 1, "u2")]
    assert [(r.log_file_name, r.log_file_row_id) for r in spark.read.option("recursiveFileLookup", True).parquet(bad).collect()] == [("logs/a.json", 2)]
    stamps = {r.load_ltz for r in ingest.landed_rows(spark, landing).collect()}
    assert all(s.microsecond == 0 for s in stamps)


def test_ingest_of_many_small_files_takes_few_tasks(spark, scratch_dir):
    stage, landing, bad, ckpt = (os.path.join(scratch_dir, p) for p in ("stage", "landing", "bad", "ckpt"))
    most = ingest.TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    when = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)
    # Made-up log files of one record each.
    for n in range(most + 20):
        _write_log(stage, f"logs/{n}.json", [f'{{"user_login":"u{n}"}}'], when)
    query = ingest.start_ingest(spark, stage, landing, bad, ckpt)
    ingest.run_pending([query])
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup(str(query.runId)) for s in tracker.getJobInfo(job).stageIds]
    assert 0 < max(stage.numTasks for stage in stages if stage) <= most
    assert {r.user_login for r in ingest.landed_rows(spark, landing).collect()} == {f"u{n}" for n in range(most + 20)}


def _row(f, n, t, login, event="login", ip="1.0.0.1", load=dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)):
    return (f, n, load, t, event, login, ip)


def test_sessions_stay_current_whatever_the_order_of_arrival(spark, scratch_dir):
    """Made-up events in any order, with copies, ties and a batch that runs again after a stop."""
    draw = random.Random(1)
    start = dt.datetime(2026, 1, 5)
    rows = [(draw.choice("abc"), start + dt.timedelta(minutes=draw.randint(0, 1500)), draw.choice(["login", None])) for _ in range(120)]
    rows += [(None, start, "x"), ("a", None, "x"), ("d", start, None), ("d", start + dt.timedelta(minutes=30), None), *rows[:20]]
    draw.shuffle(rows)
    root, schema = f"{scratch_dir}/sessions", "user_login string, datetime_iso8601 timestamp_ntz, user_event string"
    for batch in range(4):
        part = spark.createDataFrame(rows[batch * 36 : (batch + 1) * 36], schema)
        for _ in range(1 + batch % 2):
            sessions.add_events(part, root, f"q-{batch}", 30)
    assert len(batches.finished(spark, root)) == 4
    expected, events = [], {r for r in rows if r[0] and r[1]}
    last = max(t for _, t, _ in events)
    for gamer in "abcd":
        for time in sorted(t for g, t, _ in events if g == gamer):
            if not expected or expected[-1][0] != gamer or time - expected[-1][2] > dt.timedelta(minutes=30):
                expected.append([gamer, time, time, 0])
            expected[-1][2:] = time, expected[-1][3] + 1
    got = sorted(tuple(r) for r in sessions.live_sessions(spark, root).collect())
    assert got == [(*s, last - s[2] <= dt.timedelta(minutes=30)) for s in expected]
