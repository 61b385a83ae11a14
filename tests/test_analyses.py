"""Edge cases of the analyses on hand-made rides (invented values)."""

from __future__ import annotations

import datetime as dt
import math

from builders import ride_pair, rides_from_pairs, ts
from farebox.plans import charts, demand, outliers, revenue


def _rides(spark, *specs):
    pairs = []
    for i, kw in enumerate(specs):
        kw = dict(kw)
        kw.setdefault("medallion", f"M{i}")
        pairs.append(ride_pair(**kw))
    return rides_from_pairs(spark, pairs)


def test_weekend_hours_boundaries(spark):
    # 2013-01-04 is a Friday.
    rides = _rides(
        spark,
        {"pickup": "2013-01-04 23:59:59"},
        {"pickup": "2013-01-05 00:00:00"},
        {"pickup": "2013-01-06 23:59:00"},
        {"pickup": "2013-01-07 00:00:00"},
    )
    assert [tuple(r) for r in demand.weekend_busy_hours(rides).collect()] == [(0, 1), (23, 1)]


def test_weekend_hours_ignore_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rides = _rides(spark, {"pickup": "2013-03-10 02:30:00"}, {"pickup": "2013-03-09 02:10:00"})
        assert [tuple(r) for r in demand.weekend_busy_hours(rides).collect()] == [(2, 2)]
        hours = [r.time_hr for r in demand.hourly_moving_average(rides).collect()]
        assert ts("2013-03-10 02:00:00") in hours
    finally:
        spark.conf.unset("spark.sql.session.timeZone")


def test_longest_trips_keep_ties(spark):
    rides = _rides(spark, *({"pickup": "2013-01-07 10:00:00", "miles": m} for m in (9.0, 9.0, 8.0, 7.0, 6.0)))
    assert sorted(r.trip_distance for r in outliers.longest_trips_by_weekday(rides).collect()) == [7.0, 8.0, 9.0, 9.0]


def test_tip_exceeds_fare_is_strict_and_null_safe(spark):
    rides = _rides(spark, {"tip": 10.5, "fare_amount": 10.5}, {"tip": None}, {"tip": 11.0, "fare_amount": 10.5})
    assert [r.tip_amount for r in outliers.tip_exceeds_fare(rides).collect()] == [11.0]


def test_vendor_peak_hour_keeps_ties(spark):
    rides = _rides(
        spark,
        {"pickup": "2013-01-07 10:00:00", "total": 10.0},
        {"pickup": "2013-01-07 11:00:00", "total": 10.0},
        {"pickup": "2013-01-07 12:00:00", "total": 9.99},
    )
    assert sorted(r.hour for r in revenue.vendor_peak_hour(rides).collect()) == [10, 11]


def test_vendor_peak_hour_sums_exactly(spark):
    # 0.1 + 0.2 differs from 0.3 in binary doubles; exact cents make them tie.
    rides = _rides(
        spark,
        {"pickup": "2013-01-07 10:00:00", "total": 0.1},
        {"pickup": "2013-01-07 10:05:00", "total": 0.2},
        {"pickup": "2013-01-07 11:00:00", "total": 0.3},
    )
    assert sorted(r.hour for r in revenue.vendor_peak_hour(rides).collect()) == [10, 11]


def test_payment_groups_and_null_tips(spark):
    rides = _rides(spark, {"payment": None, "tip": 1.0}, {"payment": "crd", "tip": None}, {"payment": "CRD", "tip": 0.0})
    got = {r.payment_type: r.avg_tip for r in revenue.revenue_by_payment_type(rides).collect()}
    assert got == {None: 1.0, "crd": None, "CRD": 0.0}


def test_cost_per_mile_is_mean_of_ratios(spark):
    rides = _rides(spark, {"total": 12.0, "miles": 6.0}, {"total": 40.0, "miles": 10.0}, {"total": 99.0, "miles": 5.0})
    assert [r.avg_cost_per_mile for r in revenue.cost_per_mile(rides).collect()] == [3.0]


def test_short_expensive_thresholds(spark):
    rides = _rides(spark, {"miles": 1.0, "total": 60.0}, {"miles": 0.5, "total": 50.0}, {"miles": 0.5, "total": 50.01})
    assert [r.total_amount for r in outliers.short_expensive_trips(rides).collect()] == [50.01]


def test_daily_change_skips_missing_dates(spark):
    rides = _rides(spark, {"pickup": "2013-01-01 10:00:00", "total": 10.0}, {"pickup": "2013-01-03 10:00:00", "total": 14.0})
    got = [tuple(r) for r in revenue.daily_avg_change(rides).orderBy("date").collect()]
    assert got == [(dt.date(2013, 1, 1), 10.0, None, None), (dt.date(2013, 1, 3), 14.0, 10.0, 4.0)]


def test_tolls_groups(spark):
    rides = _rides(spark, {"tolls": 0.0, "tip": 1.0}, {"tolls": None, "tip": 3.0}, {"tolls": 0.01, "tip": 5.0})
    assert {r.has_tolls: r.avg_tip for r in revenue.tip_by_tolls(rides).collect()} == {"No": 2.0, "Yes": 5.0}


def test_fastest_trips_threshold(spark):
    rides = _rides(spark, {"secs": 900, "miles": 10.0}, {"secs": 901, "miles": 1.0})
    assert [r.trip_time_in_secs for r in outliers.fastest_trips(rides).collect()] == [901]


def test_distance_bands(spark):
    rides = _rides(spark, *({"miles": m} for m in (1.99, 2.0, 10.0, 10.01, float("nan"))))
    assert {r.dist_cat: r["count"] for r in demand.distance_band_counts(rides).collect()} == {"Short": 1, "Medium": 2, "Long": 2}


def test_priciest_band_keeps_ties(spark):
    rides = _rides(spark, {"miles": 1.0, "total": 30.0}, {"miles": 1.5, "total": 30.0}, {"miles": 1.2, "total": 29.0})
    assert outliers.priciest_by_distance_band(rides).count() == 2


def test_traffic_jam_thresholds(spark):
    rides = _rides(spark, {"secs": 5400, "miles": 1.0}, {"secs": 5401, "miles": 2.0}, {"secs": 5401, "miles": 1.99})
    assert [r.trip_distance for r in outliers.traffic_jam_trips(rides).collect()] == [1.99]


def test_card_share_skips_cash_only_dates(spark):
    rides = _rides(
        spark,
        {"pickup": "2013-01-01 10:00:00", "payment": "CSH"},
        {"pickup": "2013-01-02 10:00:00", "payment": "CRD"},
        {"pickup": "2013-01-02 11:00:00", "payment": " CRD"},
        {"pickup": "2013-01-03 10:00:00", "payment": "CRD"},
    )
    got = [tuple(r) for r in revenue.card_share_by_day(rides).orderBy("date").collect()]
    assert got == [(dt.date(2013, 1, 2), 2, 1, 50.0, 2), (dt.date(2013, 1, 3), 1, 1, 100.0, 1)]


def test_high_fee_uses_binary_doubles(spark):
    rides = _rides(spark, {"fare_amount": 5.0, "surcharge": 1.0, "tax": 0.5}, {"fare_amount": 3.0, "surcharge": 0.4, "tax": 0.5})
    assert [r.fare_amount for r in outliers.high_fee_trips(rides).collect()] == [3.0]


def test_moving_average_skips_empty_hours(spark):
    specs = [{"pickup": "2013-01-02 00:10:00"}] * 2 + [{"pickup": "2013-01-02 01:10:00"}] * 4 + [{"pickup": "2013-01-02 07:10:00"}] * 9
    specs = [dict(s, medallion=f"M{i}") for i, s in enumerate(specs)]
    got = [r.moving_avg_3h for r in demand.hourly_moving_average(_rides(spark, *specs)).orderBy("time_hr").collect()]
    assert got == [2.0, 3.0, 5.0]


def test_filled_hours_count_empty_hours_as_zero(spark):
    specs = [{"pickup": "2013-01-02 00:10:00"}] * 2 + [{"pickup": "2013-01-02 03:10:00"}] * 4
    specs = [dict(s, medallion=f"M{i}") for i, s in enumerate(specs)]
    got = [(r.rides, r.moving_avg_3h) for r in demand.hourly_demand_filled(_rides(spark, *specs)).orderBy("time_hr").collect()]
    assert got == [(2, 2.0), (0, 1.0), (0, 2 / 3), (4, 4 / 3)]


def test_bar_series_keeps_twenty_rows(spark):
    specs = [{"pickup": f"2013-01-05 {h:02d}:00:00", "medallion": f"M{h}"} for h in range(24)]
    points = charts.bar_series(demand.weekend_busy_hours(_rides(spark, *specs)), "weekend_busy_hours", "hour", "count", [("count", False), ("hour", True)])
    assert points.count() == 20
    assert sorted(int(r.x) for r in points.collect()) == list(range(20))


def test_line_series_averages_vendors(spark):
    rides = _rides(spark, {"vendor": "CMT", "pickup": "2013-01-02 10:00:00"}, {"vendor": "VTS", "pickup": "2013-01-02 10:30:00"}, {"vendor": "VTS", "pickup": "2013-01-02 10:40:00", "medallion": "Z"})
    pts = charts.line_series(demand.hourly_moving_average(rides), "hourly_moving_average", "time_hr", "moving_avg_3h").collect()
    assert [(r.x, r.y) for r in pts] == [(ts("2013-01-02 10:00:00"), 1.5)]


def test_nan_total_propagates_to_means(spark):
    rides = _rides(spark, {"total": float("nan"), "passengers": 1}, {"total": 5.0, "passengers": 1})
    assert math.isnan(revenue.avg_total_by_passengers(rides).collect()[0].avg_total)
