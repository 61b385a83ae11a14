"""Cleaning, the ride join and the quality views on hand-made rows."""

from __future__ import annotations

import math

from builders import fare, fares_df, trip, trips_df
from farebox.operators import cleaning
from farebox.plans import quality
from farebox.plans.rides import build_rides, stage_row_counts


def test_trim_column_names(spark):
    df = spark.createDataFrame([(1.0,)], "` fare_amount ` double")
    assert cleaning.trim_column_names(df).columns == ["fare_amount"]


def test_copies_differing_only_in_dropped_columns_collapse(spark):
    trips = trips_df(spark, [trip(flag="N"), trip(flag="Y"), trip(lon=-74.0), trip()])
    assert cleaning.clean_trips(trips).count() == 1


def test_trip_validity_thresholds(spark):
    rows = [trip(medallion=f"M{s}", secs=s) for s in (0, 1, 17999, 18000)] + [trip(medallion="MN", secs=None)]
    kept = sorted(r.trip_time_in_secs for r in cleaning.clean_trips(trips_df(spark, rows)).collect())
    assert kept == [1, 17999]


def test_distance_and_total_keep_only_nan_among_bad_values(spark):
    trips = trips_df(spark, [trip(medallion=f"M{i}", miles=v) for i, v in enumerate([-1.0, 0.0, None, float("nan")])])
    kept = [r.trip_distance for r in cleaning.clean_trips(trips).collect()]
    assert len(kept) == 1 and math.isnan(kept[0])
    fares = fares_df(spark, [fare(medallion=f"M{i}", total=v) for i, v in enumerate([-1.0, 0.0, None, float("nan")])])
    kept = [r.total_amount for r in cleaning.clean_fares(fares).collect()]
    assert len(kept) == 1 and math.isnan(kept[0])


def test_passengers_must_be_positive(spark):
    trips = trips_df(spark, [trip(medallion="A", passengers=0), trip(medallion="B", passengers=None), trip(medallion="C", passengers=3)])
    assert [r.medallion for r in cleaning.clean_trips(trips).collect()] == ["C"]


def test_cleaning_is_idempotent(spark, data_root):
    from farebox.sources.tables import read_trip_data

    once = cleaning.clean_trips(read_trip_data(spark, f"{data_root}/odd"))
    twice = cleaning.clean_trips(once)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_join_null_keys_and_fan_out(spark):
    trips = trips_df(spark, [trip(), trip(medallion=None, pickup="2013-01-06 10:00:00")])
    fares = fares_df(
        spark,
        [fare(total=13.5), fare(total=20.0, payment="DIS"), fare(medallion=None, pickup="2013-01-06 10:00:00")],
    )
    rides = build_rides(trips, fares)
    assert sorted(r.total_amount for r in rides.collect()) == [13.5, 20.0]


def test_join_compares_text_exactly(spark):
    trips = trips_df(spark, [trip(medallion="M1 "), trip(vendor="cmt", medallion="M2")])
    fares = fares_df(spark, [fare(medallion="M1"), fare(medallion="M2")])
    assert build_rides(trips, fares).count() == 0


def test_stage_counts_report_zero_for_empty_stage(spark):
    trips = trips_df(spark, [trip(secs=0)])
    fares = fares_df(spark, [fare()])
    counts = {r.stage: r.row_count for r in stage_row_counts(trips, fares).collect()}
    assert counts == {"clean_trips": 0, "clean_fares": 1, "rides": 0}


def test_unmatched_and_orphans_partition_the_clean_rows(spark):
    trips = trips_df(spark, [trip(), trip(medallion="M2"), trip(hack=None)])
    fares = fares_df(spark, [fare(), fare(medallion="M3"), fare(hack=None)])
    assert sorted((r.medallion, r.hack_license) for r in quality.unmatched_trips(trips, fares).collect()) == [
        ("M1", None),
        ("M2", "H1"),
    ]
    assert sorted((r.medallion, r.hack_license) for r in quality.orphan_fares(trips, fares).collect()) == [
        ("M1", None),
        ("M3", "H1"),
    ]


def test_rejected_trip_reasons_follow_rule_order(spark):
    trips = trips_df(
        spark,
        [
            trip(medallion="A", miles=0.0, secs=0),
            trip(medallion="B", secs=18000, passengers=0),
            trip(medallion="C", passengers=None),
            trip(medallion="D"),
        ],
    )
    got = {r.medallion: r.reason for r in cleaning.rejected_trips(trips).collect()}
    assert got == {"A": "distance", "B": "duration", "C": "passengers"}


def test_rejected_fares_exclude_nan(spark):
    fares = fares_df(spark, [fare(medallion="A", total=None), fare(medallion="B", total=0.0), fare(medallion="C", total=float("nan"))])
    assert sorted(r.medallion for r in cleaning.rejected_fares(fares).collect()) == ["A", "B"]


def test_duplicate_key_fares_skip_null_keys(spark):
    fares = fares_df(spark, [fare(), fare(total=20.0), fare(hack=None), fare(hack=None, total=20.0)])
    rows = quality.duplicate_key_fares(fares).collect()
    assert [(r.hack_license, r.fare_count) for r in rows] == [("H1", 2)]


def test_fare_total_mismatch_reports_cent_gaps(spark):
    fares = fares_df(
        spark,
        [
            fare(medallion="OK", fare_amount=10.5, surcharge=0.5, tax=0.5, tip=2.0, tolls=0.0, total=13.5),
            fare(medallion="OFF", fare_amount=10.5, surcharge=0.5, tax=0.5, tip=2.0, tolls=0.0, total=13.6),
            fare(medallion="NULL", tip=None, total=13.6),
        ],
    )
    rows = quality.fare_total_mismatch(fares).collect()
    assert [r.medallion for r in rows] == ["OFF"]
    assert abs(rows[0].gap - 0.1) < 1e-9 and rows[0].parts_sum == 13.5


def test_column_null_profile_counts_nan_apart_from_null(spark):
    trips = trips_df(spark, [trip(miles=float("nan")), trip(miles=None, medallion=None)])
    prof = {(r.table_name, r.column_name): (r.null_count, r.nan_count, r.row_count) for r in quality.column_null_profile({"trip_data": trips}).collect()}
    assert prof[("trip_data", "trip_distance")] == (1, 1, 2)
    assert prof[("trip_data", "medallion")] == (1, 0, 2)
    assert len(prof) == 14


def test_clean_records_picks_rules_by_columns(spark):
    trips = trips_df(spark, [trip(), trip(flag="Y"), trip(medallion="B", secs=0)])
    fares = fares_df(spark, [fare(), fare(), fare(medallion="B", total=0.0)])
    got_trips = cleaning.clean_records(trips)
    assert got_trips.count() == 1 and "store_and_fwd_flag" not in got_trips.columns
    assert cleaning.clean_records(fares).count() == 1
    assert cleaning.clean_trips(trips).exceptAll(got_trips.select(*cleaning.clean_trips(trips).columns)).count() == 0


def test_resent_and_exact_copies_are_told_apart(spark):
    rows = [trip(), trip(), trip(flag="Y"), trip(lon=-74.0), trip(medallion="B", vendor="VTS")]
    got = {(r.vendor_id, r.records, r.exact_copies, r.resent_copies) for r in quality.resent_trip_records(trips_df(spark, rows)).collect()}
    assert got == {("CMT", 4, 1, 2), ("VTS", 1, 0, 0)}


def test_clock_skew_share(spark):
    rows = [trip(secs=600), trip(medallion="B", secs=600, dropoff="2013-01-05 08:26:01"), trip(medallion="C", secs=600, dropoff="2013-01-05 08:26:00")]
    clean = cleaning.clean_trips(trips_df(spark, rows))
    ((vendor, _, trips, skewed, share),) = [tuple(r) for r in quality.vendor_clock_skew(clean).collect()]
    assert (vendor, trips, skewed) == ("CMT", 3, 1) and abs(share - 1 / 3) < 1e-12
