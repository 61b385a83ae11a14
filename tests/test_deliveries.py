"""Deliveries merged into a saved table, rides that were split, damaged lines, tariffs and occupancy."""

import datetime as dt
import os
import posixpath

import pytest
from builders import fare, fares_df, rides_from_pairs, ride_pair, trip, trips_df, ts
from pyspark.sql import functions as F

from farebox import jobs
from farebox.plans.occupancy import hourly_vehicle_occupancy
from farebox.plans.recovery import recover_split_rides
from farebox.plans.rides import build_rides
from farebox.plans.tariffs import flat_fare_by_date
from farebox.schemas import FARE_SCHEMA, TRIP_SCHEMA
from farebox.sources import rides_store
from farebox.sources.csv import damaged_csv_lines, field_count, parse_csv_lines
from farebox.sources.tables import CSV_LINES_SCHEMA, read_fare_data, read_next_fare_data, read_next_trip_data, read_trip_data


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "rides")


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


# Each delivery has a trip of its own, and one whose fare comes with the other.
FIRST = ([trip("M1"), trip("M2"), trip("M2", flag="Y"), trip("M9", pickup=None)], [fare("M1"), fare("M3")])
SECOND = ([trip("M3"), trip("M1"), trip("M4", pickup="2013-02-01 10:00:00")], [fare("M2"), fare("M2", tip=1.0), fare("M4", pickup="2013-02-01 10:00:00")])


def merged(spark, folder, delivery):
    return rides_store.merge_delivery(spark, folder, trips_df(spark, delivery[0]), fares_df(spark, delivery[1]))


def test_merged_deliveries_equal_a_rebuild_and_repeats_change_nothing(spark, folder):
    assert merged(spark, folder, FIRST) == 1
    assert merged(spark, folder, SECOND) == 2
    rebuilt = build_rides(trips_df(spark, FIRST[0] + SECOND[0]), fares_df(spark, FIRST[1] + SECOND[1]))
    assert rebuilt.count() == 5 and same(rides_store.read_saved_rides(spark, folder), rebuilt)
    assert merged(spark, folder, SECOND) is None and merged(spark, folder, FIRST) is None
    assert rides_store.versions(spark, folder) == [1, 2]
    assert rides_store.read_saved_rides(spark, folder, version=1).count() == 1
    gained = {r.date: (r.rides_before, r.rides_added, r.revenue) for r in rides_store.rides_gained(spark, folder, since=1).collect()}
    assert gained == {dt.date(2013, 1, 5): (1, 3, 54.0), dt.date(2013, 2, 1): (0, 1, 13.5)}


def test_a_merge_shuffles_each_record_once(spark, folder, monkeypatch):
    plans = []

    def noting(function):
        def noted(df, *args):
            plans.append(df._jdf.queryExecution().executedPlan().toString())
            return function(df, *args)

        return noted

    for name in ("materialize", "_write"):
        monkeypatch.setattr(rides_store, name, noting(getattr(rides_store, name)))
    merged(spark, folder, FIRST)
    # Once for trips and once for fares, to find repeats, to pair them and to write them.
    assert sum(plan.count("Exchange") for plan in plans) == 2


def test_late_partners_are_found_among_rides_and_single_records(spark, folder):
    merged(spark, folder, ([trip("M1"), trip("M2")], [fare("M1")]))
    assert merged(spark, folder, ([], [fare("M1", tip=9.0), fare("M1")])) == 2
    assert merged(spark, folder, ([trip("M1", miles=5.0), trip("M1")], [fare("M2")])) == 3
    rides = rides_store.read_saved_rides(spark, folder).collect()
    assert sorted((r.medallion, r.trip_distance, r.tip_amount) for r in rides) == [
        ("M1", 2.4, 2.0), ("M1", 2.4, 9.0), ("M1", 5.0, 2.0), ("M1", 5.0, 9.0), ("M2", 2.4, 2.0),
    ]


def test_a_merge_that_stops_halfway_leaves_the_table_as_it_was(spark, folder, monkeypatch):
    merged(spark, folder, FIRST)
    written = []

    def stops(rows, path):
        if len(written) == 2:
            raise OSError("made up for the test")
        written.append(path)
        rows.withColumn("date", F.to_date("pickup_datetime")).write.partitionBy("date").parquet(path)

    with monkeypatch.context() as m:
        m.setattr(rides_store, "_write", stops)
        with pytest.raises(OSError):
            merged(spark, folder, SECOND)
    assert rides_store.versions(spark, folder) == [1]
    assert rides_store.read_saved_rides(spark, folder).count() == 1
    assert merged(spark, folder, SECOND) == 3
    assert rides_store.read_saved_rides(spark, folder).count() == 5


def test_two_merges_at_once_are_noticed(spark, folder, monkeypatch):
    merged(spark, folder, FIRST)
    known = iter([[1, 2]])
    monkeypatch.setattr(rides_store, "versions", lambda *_: next(known))
    with pytest.raises(RuntimeError, match="meanwhile"):
        merged(spark, folder, SECOND)


def test_an_empty_delivery_makes_no_version(spark, folder):
    assert merged(spark, folder, ([], [])) is None
    assert rides_store.read_saved_rides(spark, folder).count() == 0


def test_merging_the_next_delivery_equals_a_rebuild(spark, data_root, folder):
    data = os.path.join(data_root, "odd")
    report = jobs.merge_next_delivery(spark, data, folder)
    rides = rides_store.read_saved_rides(spark, folder)
    assert same(rides, jobs.load_all_rides(spark, data))
    assert report.agg(F.sum(F.col("rides_before") + F.col("rides_added"))).first()[0] == rides.count()
    assert rides_store.merge_delivery(spark, folder, read_next_trip_data(spark, data), read_next_fare_data(spark, data)) is None
    assert rides_store.merge_delivery(spark, folder, read_trip_data(spark, data), read_fare_data(spark, data)) is None


def test_split_rides_need_exactly_one_candidate_on_each_side(spark):
    at = "2013-01-05 08:15:{:02d}".format
    trips = [
        trip("one", pickup=at(1)),  # its fare starts a second later, with other spelling
        trip("far", pickup=at(1)),  # two seconds apart
        trip("two", pickup=at(1)),  # two fares
        trip("both", pickup=at(1)), trip("both", pickup=at(3)),  # one fare between two trips
        trip("again", pickup=at(1)), trip("again", pickup=at(1), miles=9.0),  # two trips of one time
        trip("null", pickup=None), trip(None, pickup=at(1)),
    ]
    fares = [
        fare(" ONE ", vendor="cmt", pickup=at(2)), fare("far", pickup=at(3)), fare("two", pickup=at(0)), fare("two", pickup=at(2)),
        fare("both", pickup=at(2)), fare("again", pickup=at(2)), fare("null", pickup=at(1)), fare(None, pickup=at(2)),
    ]
    found = recover_split_rides(
        trips_df(spark, trips).select(*[c for c in TRIP_SCHEMA.names if c not in ("store_and_fwd_flag",) and "tude" not in c]), fares_df(spark, fares)
    ).collect()
    assert [(r.medallion, r.vendor_id, r.pickup_datetime, r.offset_secs) for r in found] == [("one", "CMT", ts(at(1)), 1.0)]


def test_occupancy_joins_overlaps_and_runs_past_midnight(spark):
    rides = rides_from_pairs(
        spark,
        [
            ride_pair(medallion="A", pickup="2013-01-31 23:30:00", secs=3600),
            ride_pair(medallion="A", hack="H2", pickup="2013-01-31 23:45:00", secs=600),  # within the first
            ride_pair(medallion="B", pickup="2013-01-31 23:00:00", secs=1800),  # ends as A begins
            ride_pair(medallion="C", pickup="2013-02-01 00:30:00", secs=1800),  # ends at the full hour
        ],
    )
    found = {r.time_hr: (r.peak_occupied, r.occupied_hours) for r in hourly_vehicle_occupancy(rides.unionAll(rides)).collect()}
    assert found == {ts("2013-01-31 23:00:00"): (1, 1.0), ts("2013-02-01 00:00:00"): (1, 1.0)}


def test_the_flat_fare_is_the_commonest_amount_and_the_larger_on_a_tie(spark):
    amounts = [52.0, 52.0, 45.0, 45.0, 60.0, float("nan"), None]
    pairs = [ride_pair(medallion=f"M{i}", rate=2, fare_amount=a) for i, a in enumerate(amounts)]
    pairs.append(ride_pair(medallion="other", rate=1, fare_amount=99.0))
    (row,) = flat_fare_by_date(rides_from_pairs(spark, pairs)).collect()
    assert (row.flat_fare, row.rides, row.rides_at_flat_fare) == (52.0, 5, 2)


@pytest.mark.parametrize(
    "line, fields",
    [("a", 1), ("a,b", 2), (",", 2), ('"a,b",c', 2), ('"a","b,c"', 2), ('a"b,c"d', 2), ('"a\\",b",c', 2), ('"a,b"c,d', 2), ('a,"b,c', 2)],
)
def test_fields_are_counted_as_the_parser_splits_them(spark, line, fields):
    lines = spark.createDataFrame([("f", 2, line)], CSV_LINES_SCHEMA)
    schema = spark.createDataFrame([], "a string, b string, c string, d string").schema
    (row,) = parse_csv_lines(lines, schema).collect()
    assert lines.select(field_count(F.col("line"))).first()[0] == fields
    assert all(value is None for value in row[fields:])


def test_damaged_lines_are_told_by_the_first_reason(spark):
    good = "a,b,CMT,2013-01-05 08:15:00,CRD,10.5,0.5,0.5,2.0,0.0,13.5"
    lines = {
        1: "any header", 2: good, 3: "", 4: good + ",x", 5: "NA,1", 6: good.replace("10.5", "NA"), 7: good.replace("10.5", ""), 8: good.replace("CMT", '"C,M"'),
        9: good.replace("10.5", "NaN"), 10: good.replace("08:15:00", "8h"), 11: good.replace("10.5", " 2") + ",",
        12: "x" * 100_000, 13: '"' + "x" * 100_000, 14: good.replace("10.5", "-10.5"),
    }  # the faults are made up for the test
    table = spark.createDataFrame([("f", n, line) for n, line in lines.items()] + [("f", 4, lines[4]), ("g", 1, "x")], CSV_LINES_SCHEMA)
    found = damaged_csv_lines(table, FARE_SCHEMA).collect()
    assert sorted((r.line_no, r.reason) for r in found) == [
        (4, "long"), (4, "long"), (5, "short"), (6, "unreadable"), (10, "unreadable"), (11, "long"), (12, "short"), (13, "short"),
    ]
    assert all(r.line == lines[r.line_no] for r in found)


def test_quarantined_and_kept_lines_make_up_the_feed(spark, data_root):
    data = os.path.join(data_root, "sf0.01")
    damaged = jobs.quarantine_csv_lines(spark, data).where("feed = 'fare'").select("file_name", "line_no")
    lines = spark.read.parquet(posixpath.join(data, "fare_csv.parquet"))
    whole = lines.join(damaged, ["file_name", "line_no"], "left_anti").where("line_no > 1 AND line <> ''")
    parsed = parse_csv_lines(whole.select("file_name", "line_no", "line"), FARE_SCHEMA)
    # Nothing is lost: as many fields have a value as are not empty in the text.
    filled = F.size(F.filter(F.split("line", ","), lambda field: field != ""))
    values = sum((F.col(c).isNotNull().cast("int") for c in FARE_SCHEMA.names), F.lit(0))
    assert whole.agg(F.sum(filled)).first()[0] == parsed.agg(F.sum(values)).first()[0]


def test_models_of_one_month_beat_simple_guesses_in_the_next(spark, data_root):
    rows = {r.model: r for r in jobs.next_month_model_check(spark, os.path.join(data_root, "sf0.01")).collect()}
    bars = {"tip_amount_regression": 0.9, "trip_duration_regression": 0.7, "payment_type_classifier": 0.84, "hourly_demand_forecast": 1.0}
    assert set(rows) == set(bars)
    assert all(rows[model].error <= bar * rows[model].baseline_error for model, bar in bars.items())
    assert rows["hourly_demand_forecast"].test_rows == 2 * 28 * 24
