"""City zones, releases, workloads, tariff levels, missing fares and saved daily summaries."""

import datetime as dt
import itertools
import math
import os
import random

import numpy as np
import pytest
from builders import fare, ride_pair, rides_from_pairs, trip, trips_df, ts
from pyspark.sql import functions as F

from farebox import jobs
from farebox.models import missing_fares
from farebox.operators.cleaning import clean_fares, clean_trips
from farebox.plans import summaries
from farebox.plans.occupancy import driver_peak_workload
from farebox.plans.tariffs import fare_level_shifts, level_periods


def test_the_hardest_day_of_a_driver_can_start_at_any_second(spark):
    draw = random.Random(5)
    start = ts("2013-01-05 00:00:00")
    rides = [(draw.choice("ABC"), draw.randrange(4 * 86400), draw.choice([60, 3000, 17999])) for _ in range(90)]
    rides += rides[:10]
    pairs = [ride_pair(medallion=f"M{n}", hack=h, pickup=start + dt.timedelta(seconds=s), secs=secs) for n, (h, s, secs) in enumerate(rides)]
    found = {r.hack_license: (r.rides, r.peak_hours) for r in driver_peak_workload(rides_from_pairs(spark, pairs)).collect()}
    for driver in "ABC":
        own = [(s, secs) for h, s, secs in rides if h == driver]
        busy = np.zeros(6 * 86400)
        for s, secs in own:
            busy[s : s + secs] = 1
        total = np.concatenate([[0], np.cumsum(busy)])
        assert found[driver] == (len(own), pytest.approx((total[86400:] - total[:-86400]).max() / 3600))


def _best_cut(values):
    """All cuts of a short series, tried one by one."""
    n = len(values)
    penalty = 4 * math.log(n) * max(np.mean(np.diff(values) ** 2) / 2, 0.01)
    cuts = (c for k in range(n) for c in itertools.combinations(range(1, n), k))
    cost = lambda c: sum(np.var(values[a:b]) * (b - a) for a, b in zip((0, *c), (*c, n))) + penalty * len(c)
    best = min(cuts, key=lambda c: (round(cost(c), 6), len(c), c))
    return list(zip((0, *best), (*best, n)))


def test_levels_are_cut_as_trying_all_cuts_would(spark):
    draw = random.Random(3)
    for n in (2, 3, 6, 9, 10):
        for _ in range(6):
            values = [float(draw.choice([10, 10.5, 30, 52])) for _ in range(n)]
            assert level_periods(values) == _best_cut(values), values
    assert level_periods([]) == [] and level_periods([7.0]) == [(0, 1)] and level_periods([7.0] * 40) == [(0, 40)]
    assert level_periods([45.0] * 20 + [52.0] * 20) == [(0, 20), (20, 40)]


def test_a_planted_shift_is_found_and_unusable_fares_are_not_read(spark):
    day = lambda n: ts("2013-01-01 08:00:00") + dt.timedelta(days=n)
    pairs = [ride_pair(medallion=f"M{n}", pickup=day(n), rate=2, fare_amount=45.0 if n < 12 else 52.0) for n in range(24)]
    pairs += [ride_pair(medallion=f"x{i}", pickup=day(3), rate=2, fare_amount=a) for i, a in enumerate([None, float("nan"), float("inf")])]
    pairs += [ride_pair(medallion="y", rate=None, fare_amount=9.0), ride_pair(medallion="z", vendor="VTS", fare_amount=9.0)]
    found = sorted(tuple(r) for r in fare_level_shifts(rides_from_pairs(spark, pairs)).collect())
    date = lambda n: day(n).date()
    assert found == [
        ("CMT", 2, date(0), date(11), 12, 45.0), ("CMT", 2, date(12), date(23), 12, 52.0), ("VTS", 1, date(4), date(4), 1, 9.0),
    ]


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_periods_answered_from_summaries_are_close_to_the_rides(spark, data_root, tmp_path, data):
    path = os.path.join(data_root, data)
    found = jobs.rolling_active_fleet(spark, path, str(tmp_path / "summaries")).collect()
    rides = jobs.load_all_rides(spark, path).select("pickup_datetime", "hack_license", "medallion", "total_amount").toPandas()
    rides["date"] = rides.pickup_datetime.dt.date
    assert sorted((r.date, r.days) for r in found) == sorted(itertools.product(set(rides.date), (7, 28)))
    for r in found:
        period = rides[(rides.date <= r.date) & (rides.date > r.date - dt.timedelta(days=r.days))]
        assert r.rides == len(period)
        for estimate, exact in ((r.drivers, period.hack_license.nunique()), (r.vehicles, period.medallion.nunique())):
            assert abs(estimate - exact) <= max(1, 0.05 * exact)
        totals = period.total_amount.fillna(math.inf)
        for p, value in ((0.5, r.p50_total), (0.9, r.p90_total)):
            value = math.inf if math.isnan(value) else value
            assert (totals < value).mean() <= p + 0.01 and (totals <= value).mean() >= p - 0.01


def test_nan_totals_are_the_largest(spark):
    pairs = [ride_pair(medallion=f"M{i}", total=t) for i, t in enumerate([5.0, 6.0, float("nan"), float("nan"), float("nan")])]
    row = summaries.rolling_activity(summaries.daily_summaries(rides_from_pairs(spark, pairs)), [1]).first()
    assert row.rides == 5 and math.isnan(row.p50_total) and math.isnan(row.p90_total)
    only = rides_from_pairs(spark, pairs).where(F.isnan("total_amount"))
    assert math.isnan(summaries.rolling_activity(summaries.daily_summaries(only), [1]).first().p50_total)


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_missing_fares_are_close_to_those_delivered_later(spark, data_root, tmp_path, data):
    path = os.path.join(data_root, data)
    jobs.estimate_missing_fares(spark, path).write.parquet(str(tmp_path / "estimates"))
    found = spark.read.parquet(str(tmp_path / "estimates"))
    trips = jobs.unmatched_trips(spark, path)
    assert found.columns == [*trips.columns, "estimated_fare", "delivered_fare"]
    assert found.select(trips.columns).exceptAll(trips).isEmpty() and found.count() == trips.count()
    assert found.where("estimated_fare IS NULL OR isnan(estimated_fare) OR abs(estimated_fare) = double('inf')").isEmpty()
    usual = jobs.load_rides(spark, path).where("NOT isnan(fare_amount)").agg(F.median("fare_amount")).first()[0]
    error = missing_fares.estimation_error(found).first()
    guess = missing_fares.estimation_error(found.withColumn("estimated_fare", F.lit(usual))).first()
    assert error.trips > 0 and (data == "odd" or error.error <= 0.3 * guess.error), (error, guess)


def test_a_fare_is_estimated_from_the_most_similar_rides(spark):
    pairs = [ride_pair(medallion=f"a{i}", miles=2.0, secs=600, fare_amount=9.0 + i) for i in range(5)]
    pairs += [ride_pair(medallion=f"b{i}", miles=15.0, secs=2400, rate=2, fare_amount=52.0) for i in range(6)]
    pairs += [ride_pair(medallion=f"c{i}", fare_amount=a) for i, a in enumerate([None, float("nan"), float("inf")])]
    rides = rides_from_pairs(spark, pairs)
    rows = [trip("near", miles=2.1, secs=610), trip("far", miles=float("nan"), secs=60, rate=2), trip("other", rate=None), trip("huge", miles=1e300, rate=2)]
    trips = clean_trips(trips_df(spark, rows))
    found = {r.medallion: r.estimated_fare for r in missing_fares.estimate_fares(rides, trips).collect()}
    assert found == {"near": 11.0, "far": 52.0, "other": 52.0, "huge": 52.0}
    assert {r.estimated_fare for r in missing_fares.estimate_fares(rides.limit(0), trips).collect()} == {0.0}
