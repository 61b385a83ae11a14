"""Cleaning of the trip and fare feeds.

Cleaning is declarative: drop the unused columns, keep one copy of each
distinct record, then apply the validity rules. Catalyst moves the validity
filters below the de-duplication and into the Parquet scan, and prunes the
dropped columns from the read, so only useful bytes are ever shuffled.

Comparisons follow Spark semantics: a null fails every rule, and NaN counts
as larger than every number, so a NaN distance or total passes ``> 0``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.schemas import CLEAN_TRIP_COLUMNS, FARE_COLUMNS, RIDE_KEYS, UNUSED_TRIP_COLUMNS

# Validity limits for trips: a meter duration strictly between 0 and 5 hours.
MAX_TRIP_SECONDS = 18000


def trim_column_names(df: DataFrame) -> DataFrame:
    """Strip whitespace around column names (headers are sometimes padded)."""
    return df.toDF(*[c.strip() for c in df.columns])


def drop_unused_columns(df: DataFrame) -> DataFrame:
    """Drop the resend flag and the four coordinates where present."""
    return df.drop(*[c for c in UNUSED_TRIP_COLUMNS if c in df.columns])


def valid_trip() -> Column:
    secs = F.col("trip_time_in_secs")
    return (
        (F.col("trip_distance") > 0)
        & (secs > 0)
        & (secs < MAX_TRIP_SECONDS)
        & (F.col("passenger_count") > 0)
    )


def valid_fare() -> Column:
    return F.col("total_amount") > 0


def trip_rejection_reason() -> Column:
    """Name of the first validity rule a trip fails, null if it passes."""
    secs = F.col("trip_time_in_secs")
    dist_ok = F.coalesce(F.col("trip_distance") > 0, F.lit(False))
    secs_ok = F.coalesce((secs > 0) & (secs < MAX_TRIP_SECONDS), F.lit(False))
    pax_ok = F.coalesce(F.col("passenger_count") > 0, F.lit(False))
    return (
        F.when(~dist_ok, "distance")
        .when(~secs_ok, "duration")
        .when(~pax_ok, "passengers")
    )


def distinct_trips(trips: DataFrame, partition_by_ride_key: bool = False) -> DataFrame:
    """Trips reduced to the nine used columns, each distinct record once.

    With ``partition_by_ride_key`` the records are hash-partitioned on the
    four ride keys before de-duplication. The de-duplication is then satisfied
    by that partitioning, and so is a later join on the ride keys, which
    saves two full shuffles when the result feeds ``join_rides``.
    """
    df = drop_unused_columns(trim_column_names(trips)).select(*CLEAN_TRIP_COLUMNS)
    if partition_by_ride_key:
        df = df.repartition(*RIDE_KEYS)
    return df.distinct()


def distinct_fares(fares: DataFrame, partition_by_ride_key: bool = False) -> DataFrame:
    df = trim_column_names(fares).select(*FARE_COLUMNS)
    if partition_by_ride_key:
        df = df.repartition(*RIDE_KEYS)
    return df.distinct()


def clean_trips(trips: DataFrame, partition_by_ride_key: bool = False) -> DataFrame:
    """Distinct, valid trips with the nine used columns in feed order."""
    return distinct_trips(trips, partition_by_ride_key).where(valid_trip())


def clean_fares(fares: DataFrame, partition_by_ride_key: bool = False) -> DataFrame:
    """Distinct fares with a positive total, the 11 columns in feed order."""
    return distinct_fares(fares, partition_by_ride_key).where(valid_fare())


def clean_records(df: DataFrame) -> DataFrame:
    """Clean either feed, choosing the rules by the columns present.

    Strips column names, drops whichever unused columns exist, keeps one copy
    of each distinct record, then applies the trip rules if the frame has
    ``trip_distance`` and the fare rule if it has ``total_amount``.
    """
    df = drop_unused_columns(trim_column_names(df)).distinct()
    if "trip_distance" in df.columns:
        df = df.where(valid_trip())
    if "total_amount" in df.columns:
        df = df.where(valid_fare())
    return df


def rejected_trips(trips: DataFrame) -> DataFrame:
    """Distinct trip records the validity rules drop, with the first failed rule."""
    return (
        distinct_trips(trips)
        .withColumn("reason", trip_rejection_reason())
        .where(F.col("reason").isNotNull())
    )


def rejected_fares(fares: DataFrame) -> DataFrame:
    """Distinct fare records whose total is missing or not positive."""
    return distinct_fares(fares).where(~F.coalesce(valid_fare(), F.lit(False)))
