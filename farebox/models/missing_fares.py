"""Fares of trips whose fare record has not arrived.

A metered fare follows from the tariff, the distance and the duration, so a trip's
fare is taken as the median of similar rides. Medians are not moved by the few
absurd amounts and distances in the feeds, and need no assumption on tariffs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.operators.cleaning import clean_fares
from farebox.operators.materialize import materialize
from farebox.schemas import RIDE_KEYS

#: Longer trips count as this long, which also takes in NaN distances.
MAX_MILES = 100
#: What makes rides similar, from the closest likeness to none: steps of 0.2 miles and of one minute per group.
LIKENESS = [(1, 2), (2, 4), (5, 10), (5, None), (None, None)]


def _likeness(miles: int | None, minutes: int | None) -> dict[str, Column]:
    """Group columns of one likeness: None leaves a measure out."""
    step = lambda c, size: F.floor(F.col(c) / size) if size else F.lit(0).cast("long")
    return {"_miles": step("_fifths", miles), "_mins": step("_minutes", minutes)}


def _measured(trips: DataFrame) -> DataFrame:
    miles = F.least(F.col("trip_distance"), F.lit(float(MAX_MILES)))
    return trips.withColumns(
        {"_rate": F.coalesce("rate_code", F.lit(-1)), "_fifths": F.floor(miles * 5), "_minutes": F.floor(F.col("trip_time_in_secs") / 60)}
    )


def estimate_fares(rides: DataFrame, trips: DataFrame, min_rides: int = 5) -> DataFrame:
    """Add ``estimated_fare`` to clean trips: the median fare of the most similar rides, of which there must be ``min_rides``.

    A tariff with too few rides takes the median of all. The estimate is zero only if
    no ride has a usable fare. Rides are reduced to counts per step of distance,
    minute and fare once; every likeness is computed from these.
    """
    fare = F.col("fare_amount")
    counts = materialize(
        _measured(rides.where(F.abs(fare) < float("inf"))).groupBy("_rate", "_fifths", "_minutes", "fare_amount").agg(F.count(F.lit(1)).alias("_n"))
    )
    median = F.percentile("fare_amount", 0.5, F.col("_n"))
    found, names = _measured(trips), []
    for i, sizes in enumerate(LIKENESS):
        names.append(f"_fare{i}")
        table = (
            counts.groupBy("_rate", *[c.alias(name) for name, c in _likeness(*sizes).items()])
            .agg(median.alias(names[-1]), F.sum("_n").alias("_rides"))
            .where(F.col("_rides") >= min_rides)
            .drop("_rides")
        )
        found = found.withColumns(_likeness(*sizes)).join(table, ["_rate", "_miles", "_mins"], "left").drop("_miles", "_mins")
    overall = F.broadcast(counts.agg(median.alias("_overall")))  # one row
    return found.join(overall).select(*trips.columns, F.coalesce(*names, "_overall", F.lit(0.0)).alias("estimated_fare"))


def with_delivered_fares(trips: DataFrame, later_fares: DataFrame) -> DataFrame:
    """Add ``delivered_fare``: the smallest usable fare that a later delivery has for the trip, else null."""
    usable = F.when(~F.isnan("fare_amount"), F.col("fare_amount"))
    delivered = clean_fares(later_fares).groupBy(*RIDE_KEYS).agg(F.min(usable).alias("delivered_fare"))
    return trips.join(delivered, RIDE_KEYS, "left").select(*trips.columns, "delivered_fare")


def estimation_error(estimates: DataFrame) -> DataFrame:
    """One row: how many estimates a later delivery can check, and their median absolute error."""
    return estimates.where(F.col("delivered_fare").isNotNull()).agg(
        F.count(F.lit(1)).alias("trips"), F.median(F.abs(F.col("estimated_fare") - F.col("delivered_fare"))).alias("error")
    )
