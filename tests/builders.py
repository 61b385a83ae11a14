"""Small hand-made trip and fare tables for unit tests.

All ids, times and amounts here are invented for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from farebox.schemas import FARE_SCHEMA, TRIP_SCHEMA


def ts(text: str) -> dt.datetime:
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")


def trip(
    medallion="M1",
    hack="H1",
    vendor="CMT",
    pickup="2013-01-05 08:15:00",
    secs=720,
    miles=2.4,
    passengers=1,
    rate=1,
    flag="N",
    dropoff=None,
    lon=-73.98,
):
    p = ts(pickup) if isinstance(pickup, str) else pickup
    d = dropoff if dropoff is not None else (p + dt.timedelta(seconds=secs) if p is not None and secs is not None else None)
    if isinstance(d, str):
        d = ts(d)
    return (medallion, hack, vendor, rate, flag, p, d, passengers, secs, miles, lon, 40.75, -73.96, 40.77)


def fare(
    medallion="M1",
    hack="H1",
    vendor="CMT",
    pickup="2013-01-05 08:15:00",
    payment="CRD",
    fare_amount=10.5,
    surcharge=0.5,
    tax=0.5,
    tip=2.0,
    tolls=0.0,
    total=13.5,
):
    p = ts(pickup) if isinstance(pickup, str) else pickup
    return (medallion, hack, vendor, p, payment, fare_amount, surcharge, tax, tip, tolls, total)


def trips_df(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, TRIP_SCHEMA)


def fares_df(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, FARE_SCHEMA)


def ride_pair(**kw):
    """A matching (trip, fare) pair; trip keywords and fare keywords may be mixed."""
    trip_keys = {"medallion", "hack", "vendor", "pickup", "secs", "miles", "passengers", "rate", "flag", "dropoff"}
    fare_keys = {"medallion", "hack", "vendor", "pickup", "payment", "fare_amount", "surcharge", "tax", "tip", "tolls", "total"}
    return trip(**{k: v for k, v in kw.items() if k in trip_keys}), fare(**{k: v for k, v in kw.items() if k in fare_keys})


def rides_from_pairs(spark: SparkSession, pairs) -> DataFrame:
    from farebox.plans.rides import build_rides

    return build_rides(trips_df(spark, [p[0] for p in pairs]), fares_df(spark, [p[1] for p in pairs]))
