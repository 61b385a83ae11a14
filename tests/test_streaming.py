"""Streaming jobs over files arriving in several deliveries (invented rows)."""

from __future__ import annotations

import os
import time

import pytest

from builders import fare, fares_df, trip, trips_df
from farebox.plans.rides import build_rides
from farebox.schemas import FARE_SCHEMA, TRIP_SCHEMA
from farebox.streaming import jobs as sj
from farebox.streaming import ride_join
from farebox.streaming.sources import parquet_stream


def _deliveries(spark):
    """Three deliveries: a late duplicate trip, a fare long before its trip, a late ride in an old shift."""
    t1 = [trip(medallion="A", pickup="2013-01-02 08:00:00"), trip(medallion="B", pickup="2013-01-02 09:00:00", hack="H2")]
    f1 = [fare(medallion="A", pickup="2013-01-02 08:00:00"), fare(medallion="C", pickup="2013-01-02 20:00:00")]
    t2 = [trip(medallion="A", pickup="2013-01-02 08:00:00", flag="Y"), trip(medallion="C", pickup="2013-01-02 20:00:00")]
    f2 = [fare(medallion="B", pickup="2013-01-02 09:00:00", hack="H2"), fare(medallion="A", pickup="2013-01-02 08:00:00")]
    t3 = [trip(medallion="D", pickup="2013-01-02 14:00:00")]
    f3 = [fare(medallion="D", pickup="2013-01-02 14:00:00", total=7.0)]
    return [(trips_df(spark, t), fares_df(spark, f)) for t, f in ((t1, f1), (t2, f2), (t3, f3))]


def test_stream_jobs_equal_batch_jobs(spark, data_root):
    from farebox import jobs

    d = os.path.join(data_root, "sf0.001")

    def same(a, b):
        return a.count() == b.count() and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0

    assert same(sj.stream_clean_trips(spark, d), jobs.clean_trip_data(spark, d))
    assert same(sj.stream_rides_join(spark, d), jobs.build_rides_table(spark, d))
    assert same(sj.stream_hourly_vendor_counts(spark, d), jobs.hourly_moving_average(spark, d).select("vendor_id", "time_hr", "count"))
    assert same(
        sj.stream_payment_revenue(spark, d).select("payment_type", "total_revenue"),
        jobs.revenue_by_payment_type(spark, d).select("payment_type", "total_revenue"),
    )
    assert same(sj.stream_driver_sessions(spark, d), jobs.driver_shift_sessions(spark, d))
    # A second run resumes from the saved progress and changes nothing.
    assert same(sj.stream_rides_join(spark, d), jobs.build_rides_table(spark, d))


def test_replaced_tables_are_read_afresh(spark, scratch):
    from farebox import jobs

    d = os.path.join(scratch, f"replaced-{time.time_ns()}")

    def put(n):
        ids = [f"M{i}" for i in range(n)]
        trips_df(spark, [trip(medallion=m) for m in ids]).write.mode("overwrite").parquet(os.path.join(d, "trip_data.parquet"))
        fares_df(spark, [fare(medallion=m) for m in ids]).write.mode("overwrite").parquet(os.path.join(d, "fare_data.parquet"))

    put(3)
    assert sj.stream_clean_trips(spark, d).count() == 3 == sj.stream_rides_join(spark, d).count()
    # One more file in the same folder continues the run.
    trips_df(spark, [trip(medallion="late")]).write.mode("append").parquet(os.path.join(d, "trip_data.parquet"))
    assert sj.stream_clean_trips(spark, d).count() == 4
    put(5)
    assert sj.stream_clean_trips(spark, d).count() == 5
    assert sj.stream_rides_join(spark, d).count() == 5
    assert [r["count"] for r in sj.stream_hourly_vendor_counts(spark, d).collect()] == [5]
    assert [r.rides for r in sj.stream_payment_revenue(spark, d).collect()] == [5]
    assert [r.rides for r in sj.stream_driver_sessions(spark, d).collect()] == [5]
    assert jobs.build_rides_table(spark, d).count() == 5


def test_a_repeated_batch_completes_what_a_stop_left_out(spark, scratch, monkeypatch):
    root = os.path.join(scratch, f"stopped-{time.time_ns()}")
    writer = ride_join.RideWriter(root)
    batches = [ride_join.record_stream(t, f) for t, f in _deliveries(spark)]
    writer(batches[0], 0)

    def stop(*args):
        raise InterruptedError

    with monkeypatch.context() as stopped, pytest.raises(InterruptedError):
        stopped.setattr(ride_join, "join_rides", stop)
        writer(batches[1], 1)
    for n in (1, 1, 2):
        writer(batches[n], n)
    rides = sj.read_rides(spark, root)
    assert sorted(r.medallion for r in rides.collect()) == ["A", "B", "C", "D"]


def test_the_ride_join_keeps_records_in_a_table_and_not_in_state_stores(spark, scratch):
    root = os.path.join(scratch, f"saved-{time.time_ns()}")
    trips, fares = _deliveries(spark)[0]
    trips.write.parquet(os.path.join(root, "trips"))
    fares.write.parquet(os.path.join(root, "fares"))
    streams = [parquet_stream(spark, os.path.join(root, n), s) for n, s in (("trips", TRIP_SCHEMA), ("fares", FARE_SCHEMA))]
    assert sj.run_rides_join(spark, *streams, os.path.join(root, "join")).count() == 1
    assert not [d for d, _, _ in os.walk(os.path.join(root, "join")) if os.path.basename(d) == "state"]


def test_the_ride_join_shuffles_records_only_to_pair_them(spark, scratch, monkeypatch):
    plans, publish = {}, ride_join.publish

    def noted(df, folder, *partition_by):
        plans[os.path.basename(os.path.dirname(folder))] = df._jdf.queryExecution().executedPlan().toString()
        publish(df, folder, *partition_by)

    monkeypatch.setattr(ride_join, "publish", noted)
    writer = ride_join.RideWriter(os.path.join(scratch, f"shuffled-{time.time_ns()}"))
    for n, (trips, fares) in enumerate(_deliveries(spark)):
        writer(ride_join.record_stream(trips, fares), n)
        assert [plans[table].count("Exchange hashpartitioning") for table in ("records", "out")] == [0, 2]


@pytest.mark.parametrize("max_sent, paired", [(1 << 20, [1, 2, 2, 2]), (0, [1, 2, 3, 4])])
def test_only_rides_of_the_batch_are_paired_again(spark, scratch, monkeypatch, max_sent, paired):
    join, seen = ride_join.join_rides, []

    def counted(trips, fares, *also):
        seen.append(trips.count())
        return join(trips, fares, *also)

    monkeypatch.setattr(ride_join, "join_rides", counted)
    monkeypatch.setattr(ride_join, "MAX_SENT", max_sent)
    monkeypatch.setattr(ride_join, "MIN_TABLE", 0)
    root = os.path.join(scratch, f"paired-{time.time_ns()}")
    writer = ride_join.RideWriter(root)
    for n in range(4):  # each fare comes one batch after its trip
        writer(ride_join.record_stream(trips_df(spark, [trip(f"M{n}")]), fares_df(spark, [fare(f"M{n - 1}")])), n)
    assert seen == paired
    assert sorted(r.medallion for r in sj.read_rides(spark, root).collect()) == ["M0", "M1", "M2"]


def test_streamed_shifts_need_no_state_stores(spark, scratch):
    root = os.path.join(scratch, f"shifts-{time.time_ns()}")
    build_rides(*_deliveries(spark)[0]).write.parquet(os.path.join(root, "rides", "out"))
    assert [r.rides for r in sj.run_driver_sessions(spark, os.path.join(root, "rides"), os.path.join(root, "run")).collect()] == [1]
    assert not [d for d, _, _ in os.walk(os.path.join(root, "run")) if os.path.basename(d) == "state"]


def test_streamed_revenue_needs_no_state_stores(spark, scratch):
    root = os.path.join(scratch, f"revenue-{time.time_ns()}")
    build_rides(*_deliveries(spark)[0]).write.parquet(os.path.join(root, "rides", "out"))
    for _ in range(2):  # the second run finds nothing new
        assert [tuple(r) for r in sj.run_payment_revenue(spark, os.path.join(root, "rides"), os.path.join(root, "run")).collect()] == [("CRD", 1, 13.5)]
    assert not [d for d, _, _ in os.walk(os.path.join(root, "run")) if os.path.basename(d) == "state"]
