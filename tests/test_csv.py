"""CSV parsing by position, the folder reader, and the result writer."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest

from farebox.schemas import FARE_SCHEMA, TRIP_SCHEMA
from farebox.sources.csv import parse_csv_lines, read_csv_folder, read_result_csv, write_result_csv
from farebox.plans.report import rides_from_csv_lines, run_report

HEADER = "medallion, hack_license, vendor_id, rate_code, store_and_fwd_flag, pickup_datetime, dropoff_datetime, passenger_count, trip_time_in_secs, trip_distance, pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude"

# Invented records, including malformed ones.
LINES = [
    ("a.csv", 1, HEADER),
    ("a.csv", 2, 'M1,H1,"CMT",1,N,2013-01-05 08:15:00,2013-01-05 08:27:00,2,720,2.4,-73.98,40.75,-73.96,40.77'),
    ("a.csv", 3, "M2,H2,VTS,NA,,2013/01/05 08:15,2013-01-05 08:27:00, 2,1.0,NaN"),
    ("a.csv", 4, ""),
    ("a.csv", 5, "M3,H3"),
    ("a.csv", 6, "M4,H4,CMT,1,N,2013-01-05 08:15:00,2013-01-05 08:27:00,2,720,2.4,1,2,3,4,5,6"),
    ("b.csv", 1, "totally,different,names"),
    ("b.csv", 2, "M5 , H5,cmt,1,Y,2013-01-06 09:00:00,,1,60,0.5,,,,"),
    ("b.csv", 3, "M5 , H5,cmt,1,Y,2013-01-06 09:00:00,,1,60,0.5,,,,"),
]


def _lines(spark):
    return spark.createDataFrame(LINES, "file_name string, line_no long, line string")


def test_parse_binds_by_position_and_nulls_bad_fields(spark):
    rows = {r.medallion: r for r in parse_csv_lines(_lines(spark), TRIP_SCHEMA).collect()}
    assert parse_csv_lines(_lines(spark), TRIP_SCHEMA).count() == 6
    assert rows["M1"].vendor_id == "CMT" and rows["M1"].pickup_datetime == dt.datetime(2013, 1, 5, 8, 15)
    m2 = rows["M2"]
    assert m2.rate_code is None and m2.pickup_datetime is None and m2.store_and_fwd_flag is None
    assert m2.passenger_count is None and m2.trip_time_in_secs is None and math.isnan(m2.trip_distance)
    assert rows["M3"].hack_license == "H3" and rows["M3"].vendor_id is None
    assert rows["M4"].dropoff_latitude == 4.0
    assert "M5 " in rows and rows["M5 "].hack_license == " H5" and rows["M5 "].vendor_id == "cmt"


def test_folder_reader_agrees_with_line_parser(spark, scratch):
    folder = os.path.join(scratch, "csv_folder")
    os.makedirs(folder, exist_ok=True)
    for name in ("a.csv", "b.csv"):
        with open(os.path.join(folder, name), "w") as fh:
            fh.write("\n".join(line for f, _, line in LINES if f == name) + "\n")
    from_files = read_csv_folder(spark, folder, TRIP_SCHEMA)
    from_lines = parse_csv_lines(_lines(spark), TRIP_SCHEMA)
    assert from_files.exceptAll(from_lines).count() == 0 and from_lines.exceptAll(from_files).count() == 0


def test_write_replaces_and_round_trips(spark, scratch):
    folder = os.path.join(scratch, "written")
    first = spark.createDataFrame([(1, "x", dt.datetime(2013, 1, 1, 0, 0, 1))], "n int, s string, t timestamp_ntz")
    second = spark.createDataFrame([(2, None, dt.datetime(2013, 1, 2, 3, 4, 5))], "n int, s string, t timestamp_ntz")
    write_result_csv(first, folder)
    with pytest.raises(Exception):
        write_result_csv(second, folder)
    write_result_csv(second, folder, replace=True)
    back = read_result_csv(spark, folder, second.schema).collect()
    assert [tuple(r) for r in back] == [(2, None, dt.datetime(2013, 1, 2, 3, 4, 5))]
    with open([os.path.join(folder, f) for f in os.listdir(folder) if f.endswith(".csv")][0]) as fh:
        assert fh.readline().strip() == "n,s,t"


def test_report_counts_match_folders(spark, data_root, scratch):
    trip_lines = spark.read.parquet(os.path.join(data_root, "sf0.001", "trip_csv.parquet"))
    fare_lines = spark.read.parquet(os.path.join(data_root, "sf0.001", "fare_csv.parquet"))
    rides = rides_from_csv_lines(trip_lines, fare_lines)
    out = os.path.join(scratch, "report")
    first = {r.result_name: r.row_count for r in run_report(spark, rides, out).collect()}
    again = {r.result_name: r.row_count for r in run_report(spark, rides, out, replace=True).collect()}
    assert len(first) == 24 and first == again
    from farebox.plans.report import ANALYSES

    for name, fn in ANALYSES.items():
        assert fn(rides).count() == first[name], name
        assert sorted(os.listdir(out)) == sorted(ANALYSES)


def test_fare_lines_parse(spark):
    lines = spark.createDataFrame(
        [("f.csv", 1, " medallion , hack_license "), ("f.csv", 2, "M1,H1,CMT,2013-01-05 08:15:00,CRD,10.5,0.5,0.5,2,0,13.5")],
        "file_name string, line_no long, line string",
    )
    (r,) = parse_csv_lines(lines, FARE_SCHEMA).collect()
    assert r.tip_amount == 2.0 and r.total_amount == 13.5 and r.payment_type == "CRD"


def test_numbers_with_spaces_or_suffixes_are_null(spark):
    lines = spark.createDataFrame(
        [
            ("g.csv", 1, "h"),
            ("g.csv", 2, "M1,H1,CMT,2013-01-05 08:15:00,CSH, 2,0.5,0.5,2.5d,0x1p3,13.5 "),
            ("g.csv", 3, 'M2,H2,CMT,2013-01-05 08:15:00,CSH,"2.5",.5,5.,1e1,-0.0,NaN'),
        ],
        "file_name string, line_no long, line string",
    )
    rows = {r.medallion: r for r in parse_csv_lines(lines, FARE_SCHEMA).collect()}
    m1 = rows["M1"]
    assert m1.fare_amount is None and m1.tip_amount is None and m1.tolls_amount is None and m1.total_amount is None
    assert m1.surcharge == 0.5
    m2 = rows["M2"]
    assert (m2.fare_amount, m2.surcharge, m2.mta_tax, m2.tip_amount) == (2.5, 0.5, 5.0, 10.0) and math.isnan(m2.total_amount)


def test_csv_folder_report(spark, scratch):
    from farebox.jobs import csv_folder_report

    root = os.path.join(scratch, "folders")
    trips_dir, fares_dir = os.path.join(root, "trips"), os.path.join(root, "fares")
    os.makedirs(trips_dir, exist_ok=True)
    os.makedirs(fares_dir, exist_ok=True)
    with open(os.path.join(trips_dir, "t.csv"), "w") as fh:
        fh.write(HEADER + "\n" + LINES[1][2] + "\n")
    with open(os.path.join(fares_dir, "f.csv"), "w") as fh:
        fh.write("m,h,v,p,t,a,b,c,d,e,f\nM1,H1,CMT,2013-01-05 08:15:00,CRD,10.5,0.5,0.5,2.0,0.0,13.5\n")
    counts = {r.result_name: r.row_count for r in csv_folder_report(spark, trips_dir, fares_dir, out_dir=os.path.join(root, "out")).collect()}
    assert counts["tip_by_tolls"] == 1 and counts["weekend_busy_hours"] == 1 and len(counts) == 24


def test_a_line_with_very_many_fields_keeps_its_first_ones(spark):
    line = "M1,H1,CMT,1,N," + ",".join(["x"] * 30_000)
    rows = spark.createDataFrame([("f.csv", 1, "header"), ("f.csv", 2, line)], "file_name string, line_no long, line string")
    assert [r.medallion for r in parse_csv_lines(rows, TRIP_SCHEMA).collect()] == ["M1"]
