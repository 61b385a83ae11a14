"""Preparation: clean both feeds and join them into the rides table.

``rides`` is the input of every analysis: one row per pair of a clean trip
and a clean fare with the same ride key, 16 columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.operators import cleaning, joins
from farebox.plans.sql import CLEAN_FARES_SQL, CLEAN_TRIPS_SQL, with_rides
from farebox.schemas import RIDE_KEYS


def build_rides(trips: DataFrame, fares: DataFrame) -> DataFrame:
    """Clean trips and fares, then inner-join them on the ride key.

    Both sides are hash-partitioned on the ride key before de-duplication, so
    the de-duplication and the join share one shuffle per side.
    """
    return joins.join_rides(
        cleaning.clean_trips(trips, partition_by_ride_key=True),
        cleaning.clean_fares(fares, partition_by_ride_key=True),
    )


def stage_row_counts(trips: DataFrame, fares: DataFrame) -> DataFrame:
    """Rows left after each preparation stage: clean trips, clean fares, rides.

    One pass: clean trips and fares are counted per ride key (on the same
    key partitioning the cleaning uses), the two counts are full-outer joined
    on the key, and the rides of a key are the product of its two counts.
    Keys with a null part never match and count only toward their own side.
    """
    trip_counts = cleaning.clean_trips(trips, partition_by_ride_key=True).groupBy(*RIDE_KEYS).agg(
        F.count(F.lit(1)).alias("_trips")
    )
    fare_counts = cleaning.clean_fares(fares, partition_by_ride_key=True).groupBy(*RIDE_KEYS).agg(
        F.count(F.lit(1)).alias("_fares")
    )
    totals = trip_counts.join(fare_counts, RIDE_KEYS, "full_outer").agg(
        F.coalesce(F.sum("_trips"), F.lit(0)).alias("clean_trips"),
        F.coalesce(F.sum("_fares"), F.lit(0)).alias("clean_fares"),
        F.coalesce(F.sum(F.col("_trips") * F.col("_fares")), F.lit(0)).alias("rides"),
    )
    return totals.select(
        F.explode(
            F.array(*[F.struct(F.lit(s).alias("stage"), F.col(s).cast("long").alias("row_count")) for s in ("clean_trips", "clean_fares", "rides")])
        ).alias("_s")
    ).select("_s.stage", "_s.row_count")


CLEAN_TRIP_DATA_SQL = CLEAN_TRIPS_SQL
CLEAN_FARE_DATA_SQL = CLEAN_FARES_SQL
BUILD_RIDES_TABLE_SQL = with_rides("SELECT * FROM rides")
STAGE_ROW_COUNTS_SQL = with_rides(
    """
SELECT 'clean_trips' AS stage, COUNT(*) AS row_count FROM clean_trips
UNION ALL SELECT 'clean_fares', COUNT(*) FROM clean_fares
UNION ALL SELECT 'rides', COUNT(*) FROM rides
"""
)
