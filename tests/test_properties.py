"""Results do not depend on partitioning or session time zone; counts add up."""

from __future__ import annotations

import os

import pytest

from farebox.functions.expressions import money_mean, money_sum
from farebox.plans import demand, revenue
from farebox.plans.rides import build_rides
from farebox.sources.tables import read_fare_data, read_trip_data


@pytest.fixture(scope="module")
def tables(spark, data_root):
    d = os.path.join(data_root, "odd")
    return read_trip_data(spark, d), read_fare_data(spark, d)


def test_band_counts_add_up_to_rides(tables):
    rides = build_rides(*tables)
    assert sum(r["count"] for r in demand.distance_band_counts(rides).collect()) == rides.count()


def test_amounts_that_are_no_money_are_still_counted(spark):
    inf = float("inf")
    rows = spark.createDataFrame([("a", 1.0), ("a", inf), ("a", 3.0), ("b", 1e12), ("b", 2.0), ("c", 0.1), ("c", 0.2)], "k string, x double")
    found = rows.groupBy("k").agg(money_sum("x"), money_mean("x")).collect()
    assert {tuple(r) for r in found} == {("a", inf, inf), ("b", 1e12 + 2, (1e12 + 2) / 2), ("c", 0.3, 0.15)}
