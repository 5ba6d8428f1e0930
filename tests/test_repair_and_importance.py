"""Events with missing users and sessions filled in, and pages ranked by the visits that lead to them."""

import datetime
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tidewater.plans.importance import page_importance
from tidewater.plans.repair import repair_events
from tidewater.schemas import EVENTS_SCHEMA
from tidewater.sources.tables import user_events

AT = datetime.datetime(2024, 3, 9, 23, 50)


def event(user, minutes, session, page="home"):
    return (user, "view", AT + datetime.timedelta(minutes=minutes), page, session, "mobile")


def test_only_unambiguous_gaps_are_filled(spark):
    rows = [event("a", 0, "s"), event("a", 100, "s"), event("a", 60, "t"), event("a", 70, "t"),
            event("b", 5, "two"), event("c", 5, "two"), event(None, 6, "two"), event(None, 120, "s"),
            event("a", 0, None), event("a", 60, None), event("a", 110, None), event("a", 110, None), event("a", 121, None),
            event("d", 1, None), event(None, 1, None), event(None, 3, "nobody")]
    got = repair_events(spark.createDataFrame(rows, EVENTS_SCHEMA)).where("repaired IS NOT NULL OR user_id IS NULL OR session_id IS NULL")
    minutes = lambda r: int((r["timestamp"] - AT).total_seconds() // 60)
    assert Counter((r["user_id"], minutes(r), r["session_id"], r["repaired"]) for r in got.collect()) == Counter([
        (None, 6, "two", None), ("a", 120, "s", "user"), ("a", 0, "s", "session"), ("a", 60, None, None),
        ("a", 110, "s", "session"), ("a", 110, "s", "session"), ("a", 121, None, None),
        ("d", 1, None, None), (None, 1, None, None), (None, 3, "nobody", None)])


def test_repair_of_crowded_users(spark):
    rng = random.Random(5)
    rows = [event(rng.choice(["a", "a", "b", None]), rng.randrange(4000), rng.choice([None, *map(str, range(60))])) for _ in range(400)]
    users = defaultdict(set)
    for u, _, _, _, s, _ in rows:
        users[s] |= {u} - {None}
    owner = lambda u, s: u if u or not s or len(users[s]) != 1 else next(iter(users[s]))
    times = defaultdict(list)
    for u, _, t, _, s, _ in rows:
        if s and owner(u, s):
            times[owner(u, s), s].append(t)
    want = Counter()
    for u, _, t, _, s, _ in rows:
        under_way = [k[1] for k, x in times.items() if k[0] == u and min(x) <= t <= max(x)] if u and not s else []
        want[owner(u, s), t, under_way[0] if len(under_way) == 1 else s] += 1
    got = repair_events(spark.createDataFrame(rows, EVENTS_SCHEMA)).collect()
    assert Counter((r["user_id"], r["timestamp"], r["session_id"]) for r in got) == want


def walk_shares(rows):
    """The shares as the solution of one system of equations."""
    paths = defaultdict(set)
    for _, _, t, page, session, _ in rows:
        if session is not None and page is not None:
            paths[session].add((t, page))
    pages = sorted({p for path in paths.values() for _, p in path})
    n, place = len(pages), {p: k for k, p in enumerate(pages)}
    moves = np.zeros((n, n))
    for path in map(sorted, paths.values()):
        for (_, a), (_, b) in zip(path, path[1:]):
            moves[place[b], place[a]] += a != b
    leaving = moves.sum(axis=0)
    steps = np.where(leaving > 0, 0.85 * moves / np.maximum(leaving, 1) + 0.15 / n, 1 / n)
    system = np.vstack([steps - np.eye(n), np.ones(n)])
    return dict(zip(pages, np.linalg.lstsq(system, np.eye(n + 1)[n], rcond=None)[0]))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_page_importance_of_given_events(spark, request, which):
    events = user_events(spark, request.getfixturevalue(which))
    got = {r["page"]: r["importance"] for r in page_importance(events).collect()}
    assert got == pytest.approx(walk_shares([tuple(r) for r in events.select(*EVENTS_SCHEMA.names).collect()]), rel=1e-8)


def test_page_importance_of_closed_groups_of_pages(spark):
    rows = [event("a", k, "s", "xy"[k % 2]) for k in range(9)] + [event("a", k, "t", "pqr"[k % 3]) for k in range(8)]
    rows += [event("a", 0, "u", "alone"), event("a", 0, "v", "start"), event("a", 1, "v", "end"), event("a", 1, None, "unseen")]
    got = {r["page"]: r["importance"] for r in page_importance(spark.createDataFrame(rows, EVENTS_SCHEMA)).collect()}
    assert got == pytest.approx(walk_shares(rows), rel=1e-8) and sum(got.values()) == pytest.approx(1)
    assert page_importance(spark.createDataFrame([], EVENTS_SCHEMA)).count() == 0
