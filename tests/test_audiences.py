"""Frequent values, shared audiences and pages visited together, against plain Python."""

import datetime
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from tidewater.operators.frequent import frequent_values
from tidewater.plans import audiences
from tidewater.plans.page_sets import frequent_page_sets
from tidewater.schemas import EVENTS_SCHEMA
from tidewater.sources.tables import user_events

DAY = datetime.date(2024, 3, 1)


@pytest.mark.parametrize("share", [0.3, 0.02, 0.005])
def test_frequent_values_among_many_rare_ones(spark, share):
    rng = random.Random(3)
    values = [rng.choice([None, "a", f"b{rng.randrange(20)}", *(f"c{rng.randrange(30000)}" for _ in range(3))]) for _ in range(40000)]
    values += [f"edge{k}" for k in range(3) for _ in range(199 + k)]
    got = frequent_values(spark.createDataFrame([(v,) for v in values], "v string").repartition(16), "v", share)
    counts = Counter(v for v in values if v is not None)
    assert {tuple(r) for r in got.collect()} == {(v, n) for v, n in counts.items() if n >= share * len(values)}


def test_frequent_values_of_no_rows(spark):
    assert frequent_values(spark.createDataFrame([], "v string"), "v", 0.1).count() == 0
    assert frequent_values(spark.createDataFrame([(None,)], "v string"), "v", 0.1).count() == 0
    with pytest.raises(ValueError):
        frequent_values(spark.createDataFrame([], "v string"), "v", 0)


def device_users(events, first=None, last=None):
    users = defaultdict(set)
    for user, device, at in events.select("user_id", "device_type", "timestamp").collect():
        if user is not None and device is not None and (first is None or first <= at.date() <= last):
            users[device.strip(" ").lower()].add(user)
    return users


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_small_audiences_are_exact(spark, request, scratch, which):
    events = user_events(spark, request.getfixturevalue(which))
    audiences.store_audiences(events, f"{scratch}/days")
    for period in ((), (DAY, DAY + datetime.timedelta(days=9))):
        users = device_users(events, *period)
        want = {(a, b, len(users[a]), len(users[b]), len(users[a] & users[b])) for a, b in combinations(audiences.DEVICE_TYPES, 2)}
        assert {tuple(r) for r in audiences.audience_overlap(spark, f"{scratch}/days", *period).collect()} == want


def test_large_audiences_are_estimated(spark, sf001, scratch):
    events = user_events(spark, sf001)
    audiences.store_audiences(events, f"{scratch}/days", bits=9)
    users = device_users(events)
    for a, b, first, second, both in audiences.audience_overlap(spark, f"{scratch}/days", bits=9).collect():
        allowed = 0.2 * max(len(users[a]), len(users[b]))
        assert abs(first - len(users[a])) <= allowed and abs(second - len(users[b])) <= allowed
        assert abs(both - len(users[a] & users[b])) <= allowed


def test_no_events_have_no_audience(spark, scratch):
    audiences.store_audiences(spark.createDataFrame([], EVENTS_SCHEMA), f"{scratch}/days")
    assert {tuple(r)[2:] for r in audiences.audience_overlap(spark, f"{scratch}/days").collect()} == {(0, 0, 0)}


@pytest.mark.parametrize("which,share", [("sf001", 0.02), ("odd", 0.02), ("odd", 0.2)])
def test_page_sets_equal_a_count_of_all_sets(spark, request, which, share):
    events = user_events(spark, request.getfixturevalue(which))
    visits = defaultdict(set)
    for session, page in events.where("session_id IS NOT NULL").select("session_id", "page").collect():
        visits[session] |= {page} - {None}
    least = share * len(visits)
    single = {p: n for p, n in Counter(p for v in visits.values() for p in v).items() if n >= least}
    want, size, level = {}, 2, True
    while level:
        # Only sets whose every part was frequent can be.
        counts = Counter(s for v in visits.values() for s in combinations(sorted(v & single.keys()), size)
                         if size == 2 or all(part in want for part in combinations(s, size - 1)))
        level = {s: n for s, n in counts.items() if n >= least}
        want.update(level)
        size += 1
    got = {tuple(r["pages"]): r for r in frequent_page_sets(events, share).collect()}
    assert {s: r["session_count"] for s, r in got.items()} == want
    for pages, row in got.items():
        chance = len(visits)
        for page in pages:
            chance *= single[page] / len(visits)
        assert row["lift"] == pytest.approx(want[pages] / chance)


def test_page_sets_of_no_sessions(spark):
    assert frequent_page_sets(spark.createDataFrame([], EVENTS_SCHEMA)).count() == 0
