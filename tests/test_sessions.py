"""Per-gamer session logic against plain-Python versions on made-up events."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

from lakeprep.plans.gamelogs import login_logout_minutes, session_rows, sessions_by_gap

BASE = dt.datetime(2026, 3, 1, 10, 0, 0)


def _made_up_events(seed: int = 1):
    # Made-up gamers: one holds half the events; gaps cluster around 30 minutes.
    rng = random.Random(seed)
    rows = set()
    for _ in range(1500):
        gamer = "hot" if rng.random() < 0.5 else rng.choice(["a", "b", "c", "Zoë"])
        t = BASE + dt.timedelta(minutes=rng.choice([0, 29, 30, 31]) * rng.randint(0, 40), seconds=rng.choice([0, 0.5, 59]))
        rows.add((gamer, t, rng.choice(["login", "logout", "Login", "logout "])))
    return sorted(rows)


def _by_gamer(rows):
    out = defaultdict(list)
    for g, t, e in rows:
        out[g].append((t, e))
    for items in out.values():
        items.sort()
    return out


def test_sessions_by_gap_match_python(spark):
    rows = _made_up_events()
    df = spark.createDataFrame(rows, "gamer_name string, game_event_utc timestamp_ntz, game_event_name string")
    got = Counter((r.gamer_name, r.session_start, r.session_end, r.events) for r in sessions_by_gap(df, 30).collect())
    want = Counter()
    for g, items in _by_gamer(rows).items():
        start, end, n = items[0][0], items[0][0], 0
        prev = None
        for t, _ in items:
            if prev is not None and (t - prev) > dt.timedelta(minutes=30):
                want[(g, start, end, n)] += 1
                start, n = t, 0
            end, n, prev = t, n + 1, t
        want[(g, start, end, n)] += 1
    assert got == want


def test_login_logout_minutes_match_python(spark):
    rows = _made_up_events(seed=2)
    df = spark.createDataFrame(rows, "gamer_name string, game_event_utc timestamp_ntz, game_event_name string")
    got = {r.gamer_name: (r.sessions, r.play_minutes) for r in login_logout_minutes(df).collect()}
    want = {}
    for g, items in _by_gamer(rows).items():
        sessions = minutes = 0
        for (t, e), (t2, e2) in zip(items, items[1:]):
            if e == "login" and e2 == "logout":
                sessions += 1
                minutes += int((t2.replace(second=0, microsecond=0) - t.replace(second=0, microsecond=0)).total_seconds() // 60)
        want[g] = (sessions, minutes)
    assert got == want


def test_session_rows_pair_every_row_including_null_gamers(spark):
    rows = [(g, t) for g, t, _ in _made_up_events(seed=3)] + [(None, BASE), (None, BASE + dt.timedelta(minutes=5))]
    df = spark.createDataFrame(rows, "gamer_name string, game_event_ltz timestamp_ntz")
    got = Counter((r.gamer_name, r.login, r.logout, r.game_session_length) for r in session_rows(df).collect())
    by = defaultdict(list)
    for g, t in rows:
        by[g].append(t)
    want = Counter()
    for g, ts in by.items():
        ts.sort()
        for t, nxt in zip(ts, ts[1:] + [None]):
            mins = 0 if nxt is None else int((nxt.replace(second=0, microsecond=0) - t.replace(second=0, microsecond=0)).total_seconds() // 60)
            want[(g, t, nxt, mins)] += 1
    assert got == want
