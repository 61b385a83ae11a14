"""Amounts too large to be added as cents still count."""

import pytest
from builders import fare, fares_df

from farebox.plans import quality, revenue
from farebox.streaming.jobs import run_driver_sessions


def test_a_huge_fare_with_a_small_total_is_a_mismatch(spark):
    fares = fares_df(spark, [fare(fare_amount=1e12, total=5.0), fare("M2")])
    (row,) = quality.fare_total_mismatch(fares).collect()
    assert (row.fare_amount, row.gap) == (1e12, 5.0 - (1e12 + 3.0))
