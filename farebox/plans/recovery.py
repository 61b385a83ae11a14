"""Rides that the join loses because a trip and its fare disagree slightly."""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.plans.quality import ORPHAN_FARES_SQL, UNMATCHED_TRIPS_SQL
from farebox.plans.sql import RIDE_COLUMNS_SQL
from farebox.schemas import CLEAN_TRIP_COLUMNS, FARE_COLUMNS, RIDE_COLUMNS, RIDE_KEYS

_IDS = [k for k in RIDE_KEYS if k != "pickup_datetime"]


def _second(c: str) -> Column:
    """The start of the second, built from its parts so that no time zone is involved."""
    c = F.col(c)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c), F.second(c))


def _points(records: DataFrame, columns: list[str], name: str) -> DataFrame:
    """One row for each spelling-free ids and time: how many records have them, and one of these."""
    complete = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in RIDE_KEYS])
    ids = [F.translate(F.trim(k), ascii_uppercase, ascii_lowercase).alias(f"id_{k}") for k in _IDS]
    return (
        records.where(complete)
        .groupBy(*ids, F.col("pickup_datetime").alias(f"{name}_time"))
        .agg(F.count(F.lit(1)).alias(f"{name}s"), F.first(F.struct(*columns)).alias(name))
    )


def recover_split_rides(trips: DataFrame, fares: DataFrame) -> DataFrame:
    """Pair trips without a fare with fares without a trip, where both sides have exactly one candidate.

    ``trips`` and ``fares`` are the clean records that found no partner. Candidates
    start at most one second apart and have equal ids but for spaces around them
    and the case of A-Z. Records of equal ids and time are counted first, so that
    repeated ones make a pair ambiguous without being paired; a point then meets
    only points of the same, the last and the next second. Returns rides with the
    keys as the trip has them, and ``offset_secs``: how much later the fare starts.
    """
    ids = [f"id_{k}" for k in _IDS]
    left = _points(trips, CLEAN_TRIP_COLUMNS, "trip").withColumn("second", _second("trip_time"))
    near = F.array(*[_second("fare_time") + F.expr(f"INTERVAL {i} SECOND") for i in (-1, 0, 1)])
    right = _points(fares, FARE_COLUMNS, "fare").withColumn("second", F.explode(near))
    gap = F.col("fare_time") - F.col("trip_time")
    one = F.expr("INTERVAL 1 SECOND")
    pairs = left.join(right, [*ids, "second"]).where((gap <= one) & (gap >= -one))
    rivals = lambda count, own: F.sum(count).over(Window.partitionBy(*ids, own))
    alone = pairs.withColumns({"of_trip": rivals("fares", "trip_time"), "of_fare": rivals("trips", "fare_time")}).where(
        "of_trip = 1 AND of_fare = 1"
    )
    offset = gap.cast("interval second").cast("decimal(18,6)").cast("double")
    column = lambda c: F.col(f"trip.{c}" if c in CLEAN_TRIP_COLUMNS else f"fare.{c}")
    return alone.select(*[column(c).alias(c) for c in RIDE_COLUMNS], offset.alias("offset_secs"))


_SAME_IDS_SQL = " AND ".join(
    f"translate(trim(t.{k}, ' '), '{ascii_uppercase}', '{ascii_lowercase}') = translate(trim(f.{k}, ' '), '{ascii_uppercase}', '{ascii_lowercase}')"
    for k in _IDS
)
_RIDE_OF_PAIR_SQL = ", ".join(f"{'t' if c in CLEAN_TRIP_COLUMNS else 'f'}.{c}" for c in RIDE_COLUMNS)

#: Compares all unpaired trips and fares.
RECOVER_SPLIT_RIDES_SQL = f"""
WITH trips AS (SELECT *, row_number() OVER () AS trip FROM ({UNMATCHED_TRIPS_SQL})),
fares AS (SELECT *, row_number() OVER () AS fare FROM ({ORPHAN_FARES_SQL})),
pairs AS (
  SELECT t.trip, f.fare, {_RIDE_OF_PAIR_SQL},
         CAST(date_diff('microsecond', t.pickup_datetime, f.pickup_datetime) AS DOUBLE) / 1000000 AS offset_secs
  FROM trips t JOIN fares f ON {_SAME_IDS_SQL}
   AND abs(date_diff('microsecond', t.pickup_datetime, f.pickup_datetime)) <= 1000000)
SELECT {RIDE_COLUMNS_SQL}, offset_secs FROM pairs
WHERE trip IN (SELECT trip FROM pairs GROUP BY trip HAVING COUNT(*) = 1)
  AND fare IN (SELECT fare FROM pairs GROUP BY fare HAVING COUNT(*) = 1)
"""
