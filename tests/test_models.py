"""Models and approximate answers meet their stated accuracy on held-out data."""

from __future__ import annotations

import bisect
import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from farebox import jobs
from farebox.functions import card_flag, distance_band, pickup_date
from farebox.models import demand_models, rides_models
from farebox.plans import approx


@pytest.fixture(scope="module")
def rides(spark, data_root):
    df = jobs.load_rides(spark, os.path.join(data_root, "sf0.01")).cache()
    yield df
    df.unpersist()


def _train(df):
    return df.where(pickup_date() <= F.lit(dt.date(2013, 1, 24)))


def test_tip_regression_beats_the_mean(rides):
    rows = rides_models.tip_amount_regression(rides).collect()
    card = rides.where(card_flag() & F.col("tip_amount").isNotNull() & F.col("fare_amount").isNotNull() & F.col("surcharge").isNotNull() & F.col("tolls_amount").isNotNull())
    mean_tip = _train(card).agg(F.avg("tip_amount")).first()[0]
    rmse = math.sqrt(sum((r.tip_amount - r.predicted_tip) ** 2 for r in rows) / len(rows))
    base = math.sqrt(sum((r.tip_amount - mean_tip) ** 2 for r in rows) / len(rows))
    assert rows and rmse <= 0.9 * base


def test_duration_regression_beats_the_median(rides):
    rows = rides_models.trip_duration_regression(rides).collect()
    med = _train(rides).agg(F.percentile("trip_time_in_secs", 0.5)).first()[0]
    mae = sum(abs(r.trip_time_in_secs - r.predicted_secs) for r in rows) / len(rows)
    base = sum(abs(r.trip_time_in_secs - med) for r in rows) / len(rows)
    assert mae <= 0.7 * base


def test_card_classifier_auc(rides):
    rows = rides_models.payment_type_classifier(rides).collect()
    pos = [r.card_probability for r in rows if r.is_card]
    neg = sorted(r.card_probability for r in rows if not r.is_card)
    auc = sum(bisect.bisect_left(neg, x) + 0.5 * (bisect.bisect_right(neg, x) - bisect.bisect_left(neg, x)) for x in pos) / (len(pos) * len(neg))
    assert all(0 <= r.card_probability <= 1 for r in rows) and auc >= 0.58


def test_trees_learn_from_one_row_for_rides_with_the_same_features(spark, monkeypatch):
    from pyspark.ml.regression import GBTRegressor

    learnt, materialize = [], rides_models.materialize
    monkeypatch.setattr(rides_models, "materialize", lambda df: learnt.append(sorted(map(tuple, df.select("label", "weight").collect()))) or materialize(df))
    rows = [(float(miles), 8.0, 2.0, "CMT", 100.0 * miles + extra) for miles in (1, 9) for extra in (0, 0, 1, 2, 60)]
    train = spark.createDataFrame(rows * 20, "miles double, f_hour double, f_dow double, vendor_id string, label double")
    fitted = rides_models._fit_trees(GBTRegressor(maxIter=1, maxDepth=1), train, ["miles"], [], typical=True)
    assert sorted({r.prediction for r in fitted.transform(train).collect()}) == [101.0, 901.0]
    rides_models._fit_trees(GBTRegressor(maxIter=1, maxDepth=1), train, ["miles"], [])
    assert learnt == [[(101.0, 100.0), (901.0, 100.0)], [(b + e, 20.0 * n) for b in (100.0, 900.0) for e, n in ((0, 2), (1, 1), (2, 1), (60, 1))]]


def test_forecast_beats_last_week(rides):
    rows = demand_models.hourly_demand_forecast(rides).collect()
    grid = demand_models.hourly_counts_filled(rides, ["CMT", "VTS"], demand_models.DEFAULT_RANGE_START, demand_models.DEFAULT_RANGE_END)
    hist = {(r.vendor_id, r.time_hr): r.rides for r in grid.collect()}
    assert len(rows) == 2 * 168
    mae = sum(abs(r.rides - r.forecast) for r in rows) / len(rows)
    naive = sum(abs(r.rides - hist[(r.vendor_id, r.time_hr - dt.timedelta(days=7))]) for r in rows) / len(rows)
    assert mae <= naive


def test_fare_percentiles_within_one_percent(rides):
    totals = {}
    for r in rides.select(distance_band().alias("b"), "total_amount").collect():
        totals.setdefault(r.b, []).append(r.total_amount)
    for r in approx.approx_fare_percentiles(rides).collect():
        xs = totals[r.dist_cat]
        assert r.rides == len(xs)
        for p, v in ((0.5, r.p50_total), (0.9, r.p90_total)):
            below = sum(1 for x in xs if x < v) / len(xs)
            upto = sum(1 for x in xs if x <= v) / len(xs)
            assert below <= p + 0.01 and upto >= p - 0.01


def test_distinct_estimates_within_five_percent(rides):
    exact = {
        r.date: (r.d, r.m)
        for r in rides.groupBy(pickup_date().alias("date")).agg(F.countDistinct("hack_license").alias("d"), F.countDistinct("medallion").alias("m")).collect()
    }
    for r in approx.approx_distinct_drivers_daily(rides).collect():
        d, m = exact[r.date]
        assert abs(r.drivers - d) <= 0.05 * d and abs(r.vehicles - m) <= 0.05 * m


def test_heavy_zero_tip_drivers(rides):
    counts = {r.hack_license: r["count"] for r in rides.where("tip_amount = 0").groupBy("hack_license").count().collect()}
    n = sum(counts.values())
    got = {r.hack_license: r.est_count for r in approx.approx_zero_tip_drivers(rides).collect()}
    assert {h for h, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert not {h for h, c in counts.items() if c < 0.005 * n} & set(got)
    assert all(abs(got[h] - counts[h]) <= 0.005 * n for h in got)


def test_every_stratum_gives_its_exact_share(rides):
    strata = ["vendor_id", "payment_type"]
    for fraction in (0.0, 0.03, 1.0):
        sizes = {tuple(r[:2]): r[2] for r in approx.stratified_ride_sample(rides, fraction).groupBy(*strata).count().collect()}
        for vendor, payment, n in rides.groupBy(*strata).count().collect():
            assert abs(sizes.get((vendor, payment), 0) - fraction * n) <= 0.5


def test_stratified_sample_sizes(rides):
    sample = approx.stratified_ride_sample(rides)
    n = {(r[0], r[1]): r[2] for r in rides.groupBy("vendor_id", "payment_type").count().collect()}
    k = {(r[0], r[1]): r[2] for r in sample.groupBy("vendor_id", "payment_type").count().collect()}
    for key, size in n.items():
        assert abs(k.get(key, 0) - 0.01 * size) <= 3 * math.sqrt(0.01 * size) + 1
    assert sample.exceptAll(rides).count() == 0
    again = approx.stratified_ride_sample(rides.repartition(3))
    assert again.exceptAll(sample).count() == 0 and sample.exceptAll(again).count() == 0


def test_zone_clusters_cover_located_pickups(spark, data_root):
    from farebox.sources.tables import read_trip_data

    zones = demand_models.pickup_zone_clusters(read_trip_data(spark, os.path.join(data_root, "sf0.01"))).collect()
    assert len(zones) == 12 and abs(sum(z.pickup_share for z in zones) - 1) < 1e-9
    assert all(-74.3 <= z.center_longitude <= -73.65 and 40.45 <= z.center_latitude <= 41.0 for z in zones)


def test_zone_clusters_count_resent_trips_once_and_report_the_rest(spark):
    from builders import trip, trips_df

    rows = [trip(medallion=f"M{i}", lon=-73.9 - i / 100) for i in range(4)]
    rows += [trip(medallion="M0", lon=-73.9, flag="Y"), trip(medallion="M1", lon=0.0)]  # sent again
    rows += [trip(medallion="M8", lon=0.0), trip(medallion="M9", lon=None)]
    zones = demand_models.pickup_zone_clusters(trips_df(spark, rows), zones=2).collect()
    assert sum(z.pickups for z in zones) == 4 and {z.pickups_outside for z in zones} == {2}
    wide = demand_models.pickup_zone_clusters(trips_df(spark, rows), zones=2, longitude=(-180, 180)).collect()
    assert sum(z.pickups for z in wide) == 5 and {z.pickups_outside for z in wide} == {1}


def test_features_are_clipped_only_on_request(spark):
    from farebox.models.features import clean_number

    df = spark.createDataFrame([(5e6,), (-3.0,), (float("nan"),), (float("inf"),), (None,)], "miles double")
    got = df.select(clean_number("miles"), clean_number("miles", {"miles": (0, 100)})).collect()
    assert [tuple(r) for r in got] == [(5e6, 100.0), (-3.0, 0.0), (0.0, 0.0), (0.0, 0.0), (0.0, 0.0)]


def test_anomaly_scores_one_per_ride(rides):
    scores = demand_models.fare_anomaly_scores(rides)
    assert scores.count() == rides.count()
    assert scores.where(F.col("anomaly_score") < 0).count() == 0


def test_planted_fare_outlier_scores_highest(spark, rides):
    from builders import ride_pair, rides_from_pairs

    # An invented ride: 1.2 miles in 6 minutes billed a $95 fare.
    planted = rides_from_pairs(
        spark,
        [ride_pair(medallion="PLANTED", hack="PLANTED", pickup="2013-01-15 12:00:00", secs=360, miles=1.2, fare_amount=95.0, total=96.0)],
    )
    scored = demand_models.fare_anomaly_scores(rides.unionByName(planted))
    top = scored.orderBy(F.col("anomaly_score").desc_nulls_last()).first()
    assert top.medallion == "PLANTED" and top.anomaly_score > 3
