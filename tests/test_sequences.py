"""The bucketed ordered scans agree with brute force, including a hot key."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from builders import ride_pair, rides_from_pairs
from farebox.operators.sequences import count_before, neighbour_times, running_sum
from farebox.plans import outliers

BASE = dt.datetime(2013, 1, 1)


def _events(seed=3, n=400):
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        key = "HOT" if rnd.random() < 0.6 else rnd.choice(["a", "b", "c"])
        t = BASE + dt.timedelta(seconds=rnd.randrange(0, 5 * 86400, 600))
        rows.append((key, t, rnd.randint(1, 5)))
    return rows


def test_running_sum_matches_brute_force(spark):
    rows = _events()
    df = spark.createDataFrame(rows, "k string, t timestamp_ntz, v int")
    got = running_sum(df, ["k"], F.to_date("t"), ["t", "v"], "v", "acc").collect()
    ordered = sorted(rows, key=lambda r: (r[0], r[1], r[2]))
    want, acc, last = [], 0, None
    for k, t, v in ordered:
        acc = acc + v if k == last else v
        last = k
        want.append((k, t, v, acc))
    assert sorted(tuple(r) for r in got) == sorted(want)


def test_neighbour_times_match_brute_force(spark):
    rows = _events(seed=5)
    df = spark.createDataFrame(rows, "k string, t timestamp_ntz, v int")
    got = {(r.k, r.t): (r.prev_time, r.next_time) for r in neighbour_times(df, ["k"], "t").collect()}
    by_key = {}
    for k, t, _ in rows:
        by_key.setdefault(k, set()).add(t)
    want = {}
    for k, ts_ in by_key.items():
        s = sorted(ts_)
        for i, t in enumerate(s):
            want[(k, t)] = (s[i - 1] if i else None, s[i + 1] if i + 1 < len(s) else None)
    assert got == want


def test_count_before_matches_brute_force(spark):
    rows = _events(seed=9)
    pts = spark.createDataFrame(rows, "k string, t timestamp_ntz, w int")
    queries = spark.createDataFrame([(k, t + dt.timedelta(minutes=m)) for k, t, _ in rows[:80] for m in (0, 5)], "k string, t timestamp_ntz")
    for inclusive in (False, True):
        got = {(r.k, r.t): r.n for r in count_before(pts, queries, ["k"], "t", "w", "n", inclusive).collect()}
        for (k, t), n in got.items():
            want = sum(w for kk, tt, w in rows if kk == k and (tt <= t if inclusive else tt < t))
            assert n == want


def test_overlaps_count_rides_started_inside_another(spark):
    specs = [
        ("A", "2013-01-01 10:00:00", 3600),  # contains the next two pickups
        ("B", "2013-01-01 10:30:00", 600),
        ("C", "2013-01-01 11:00:00", 60),  # starts exactly at A's dropoff: not inside A
        ("D", "2013-01-01 10:00:00", 60),  # same pickup as A: never overlaps A
    ]
    pairs = [ride_pair(medallion=m, hack="H", pickup=p, secs=s) for m, p, s in specs]
    got = {r.medallion: r.overlaps for r in outliers.overlapping_driver_trips(rides_from_pairs(spark, pairs)).collect()}
    assert got == {"A": 1}


def test_count_before_ignores_null_point_times(spark):
    pts = spark.createDataFrame([("k", None, 5), ("k", BASE, 1)], "k string, t timestamp_ntz, w int")
    qs = spark.createDataFrame([("k", BASE + dt.timedelta(days=2))], "k string, t timestamp_ntz")
    assert [r.n for r in count_before(pts, qs, ["k"], "t", "w", "n").collect()] == [1]


def test_licence_sharing_counts_only_other_vehicles(spark):
    specs = [
        ("V1", "2013-01-01 10:00:00", 3600),  # inside it: one ride in V2, one in V1
        ("V2", "2013-01-01 10:20:00", 600),
        ("V1", "2013-01-01 10:40:00", 600),
        ("V3", "2013-01-01 12:00:00", 60),
    ]
    pairs = [ride_pair(medallion=m, hack="SHARED", pickup=p, secs=s) for m, p, s in specs]
    got = {(r.medallion, r.pickup_datetime.hour, r.pickup_datetime.minute): r.other_vehicle_rides for r in outliers.driver_licence_sharing(rides_from_pairs(spark, pairs)).collect()}
    assert got == {("V1", 10, 0): 1}


def test_overlaps_past_midnight_match_brute_force(spark):
    rnd = random.Random(11)
    specs = []
    for _ in range(150):
        start = BASE + dt.timedelta(seconds=rnd.randrange(0, 4 * 86400, 1800))
        end = start + dt.timedelta(seconds=rnd.choice([-600, 0, 1800, 5400, 40000, 200000]))
        specs.append((rnd.choice("abc"), rnd.choice(["V1", "V2"]), start, end))
    rides = spark.createDataFrame(specs, "hack_license string, medallion string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz")
    inside = lambda a, b: a[0] == b[0] and a[2] < b[2] < a[3]
    for job, counts in (
        (outliers.overlapping_driver_trips, inside),
        (outliers.driver_licence_sharing, lambda a, b: inside(a, b) and a[1] != b[1]),
    ):
        want = [(*a, n) for a in specs if (n := sum(counts(a, b) for b in specs))]
        assert sorted(map(tuple, job(rides).collect())) == sorted(want)


@pytest.mark.parametrize("job", [outliers.overlapping_driver_trips, outliers.driver_licence_sharing])
def test_rides_without_overlap_are_not_saved(spark, monkeypatch, job):
    saved = []
    monkeypatch.setattr(outliers, "materialize", lambda df: saved.append(df.count()) or df)
    starts = [BASE + dt.timedelta(minutes=30 * i) for i in range(40)]
    rides = spark.createDataFrame(
        [("H", "V", t, t + dt.timedelta(minutes=10)) for t in starts],
        "hack_license string, medallion string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz",
    )
    assert job(rides).count() == 0
    assert sum(saved) <= 2


def test_airport_audit_compares_in_cents(spark):
    from farebox.plans.outliers import airport_flat_fare_audit

    specs = [dict(rate=2, fare_amount=52.0), dict(rate=2, fare_amount=45.5), dict(rate=1, fare_amount=10.0)]
    pairs = [ride_pair(medallion=f"M{i}", **kw) for i, kw in enumerate(specs)]
    ((vendor, _, rides, off, diff),) = [tuple(r) for r in airport_flat_fare_audit(rides_from_pairs(spark, pairs)).collect()]
    assert (vendor, rides, off, diff) == ("CMT", 2, 1, -6.5)
