"""Data quality: what cleaning removes, what does not pair up, what does not add up."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from farebox.operators import cleaning
from farebox.operators.joins import without_partner
from farebox.plans.sql import CLEAN_FARES_SQL, CLEAN_TRIPS_SQL
from farebox.functions import beyond_cents, pickup_date, seconds_between, to_cents, whole_sum
from farebox.schemas import CLEAN_TRIP_COLUMNS, FARE_COLUMNS, RIDE_KEYS, TRIP_COLUMNS


def unmatched_trips(trips: DataFrame, fares: DataFrame) -> DataFrame:
    """Clean trips with no clean fare of the same ride key (null keys never match).

    Both sides are partitioned on the ride key before de-duplication, so the
    anti join needs no further shuffle.
    """
    return without_partner(
        cleaning.clean_trips(trips, partition_by_ride_key=True), cleaning.clean_fares(fares, partition_by_ride_key=True)
    )


def orphan_fares(trips: DataFrame, fares: DataFrame) -> DataFrame:
    """Clean fares with no clean trip of the same ride key (null keys never match)."""
    return without_partner(
        cleaning.clean_fares(fares, partition_by_ride_key=True), cleaning.clean_trips(trips, partition_by_ride_key=True)
    )


def duplicate_key_fares(fares: DataFrame) -> DataFrame:
    """Complete ride keys carried by more than one distinct clean fare."""
    return (
        cleaning.clean_fares(fares, partition_by_ride_key=True)
        .where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in RIDE_KEYS]))
        .groupBy(*RIDE_KEYS)
        .agg(F.count(F.lit(1)).alias("fare_count"))
        .where(F.col("fare_count") > 1)
    )


def fare_total_mismatch(fares: DataFrame) -> DataFrame:
    """Clean fares whose total differs from the sum of its parts by a cent or more.

    Parts are summed exactly in cents; the total is reported, never changed.
    """
    parts = ["fare_amount", "surcharge", "mta_tax", "tip_amount", "tolls_amount"]
    amounts = parts + ["total_amount"]
    complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() & ~F.isnan(c) for c in amounts])
    cents = reduce(lambda a, b: a + b, [F.coalesce(to_cents(c), F.lit(0)) for c in parts])
    beyond = reduce(lambda a, b: a + b, [beyond_cents(c) for c in parts])
    return (
        cleaning.clean_fares(fares)
        .where(complete)
        .withColumn("parts_sum", whole_sum(cents, beyond))
        .withColumn("gap", F.col("total_amount") - F.col("parts_sum"))
        .where(F.round(F.col("gap") * 100) != 0)
        .select(*FARE_COLUMNS, "parts_sum", "gap")
    )


def column_null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table and column, the number of nulls and NaNs, and the table's rows.

    One aggregate pass per table computes every column's counts; the single
    result row is then unpivoted into one row per column.
    """
    profiles = []
    for table_name, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for c in df.columns:
            aggs.append(F.count_if(F.col(c).isNull()).alias(f"n_{c}"))
            if isinstance(df.schema[c].dataType, (DoubleType, FloatType)):
                aggs.append(F.count_if(F.isnan(c)).alias(f"nan_{c}"))
            else:
                aggs.append(F.lit(0).cast("long").alias(f"nan_{c}"))
        wide = df.agg(*aggs)
        stacked = F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col(f"n_{c}").alias("null_count"),
                        F.col(f"nan_{c}").alias("nan_count"),
                    )
                    for c in df.columns
                ]
            )
        )
        profiles.append(
            wide.select(F.col("_rows").alias("row_count"), stacked.alias("c")).select(
                F.lit(table_name).alias("table_name"),
                "c.column_name",
                "c.null_count",
                "c.nan_count",
                "row_count",
            )
        )
    return reduce(DataFrame.unionByName, profiles)


def resent_trip_records(trips: DataFrame) -> DataFrame:
    """Feed quality per vendor and pickup date: how many trip records arrived,
    how many were exact copies of another, and how many were resends that
    differ from another record only in the resend flag or the coordinates.

    Records are partitioned once on the nine used columns; counting whole
    records and then used-column records both run on that partitioning, and
    only the small per-record counts are shuffled again by vendor and date.
    No record is ever compared with another pairwise.
    """
    whole = trips.repartition(*CLEAN_TRIP_COLUMNS).groupBy(*TRIP_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    used = whole.groupBy(*CLEAN_TRIP_COLUMNS).agg(
        F.sum("_copies").alias("_records"), F.count(F.lit(1)).alias("_variants")
    )
    return used.groupBy("vendor_id", pickup_date().alias("date")).agg(
        F.sum("_records").alias("records"),
        F.sum(F.col("_records") - F.col("_variants")).alias("exact_copies"),
        F.sum(F.col("_variants") - 1).alias("resent_copies"),
    )


def vendor_clock_skew(clean_trips: DataFrame, tolerance_secs: int = 60) -> DataFrame:
    """Per vendor and pickup date: clean trips with both timestamps, how many
    disagree with their meter duration by more than ``tolerance_secs``, and
    that share -- a sign of a faulty meter clock."""
    timed = clean_trips.where(F.col("pickup_datetime").isNotNull() & F.col("dropoff_datetime").isNotNull())
    off = F.abs(F.col("trip_time_in_secs") - seconds_between("pickup_datetime", "dropoff_datetime")) > tolerance_secs
    return (
        timed.groupBy("vendor_id", pickup_date().alias("date"))
        .agg(F.count(F.lit(1)).alias("trips"), F.count_if(off).alias("skewed_trips"))
        .withColumn("skew_share", F.col("skewed_trips") / F.col("trips"))
    )


UNMATCHED_TRIPS_SQL = f"""
WITH clean_trips AS ({CLEAN_TRIPS_SQL}), clean_fares AS ({CLEAN_FARES_SQL})
SELECT * FROM clean_trips t WHERE NOT EXISTS (
  SELECT 1 FROM clean_fares f WHERE t.medallion = f.medallion AND t.hack_license = f.hack_license
    AND t.vendor_id = f.vendor_id AND t.pickup_datetime = f.pickup_datetime)
"""

ORPHAN_FARES_SQL = f"""
WITH clean_trips AS ({CLEAN_TRIPS_SQL}), clean_fares AS ({CLEAN_FARES_SQL})
SELECT * FROM clean_fares f WHERE NOT EXISTS (
  SELECT 1 FROM clean_trips t WHERE t.medallion = f.medallion AND t.hack_license = f.hack_license
    AND t.vendor_id = f.vendor_id AND t.pickup_datetime = f.pickup_datetime)
"""

REJECTED_TRIP_ROWS_SQL = """
SELECT *, CASE WHEN NOT COALESCE(trip_distance > 0, false) THEN 'distance'
               WHEN NOT COALESCE(trip_time_in_secs > 0 AND trip_time_in_secs < 18000, false) THEN 'duration'
               ELSE 'passengers' END AS reason
FROM (SELECT DISTINCT medallion, hack_license, vendor_id, rate_code, pickup_datetime, dropoff_datetime,
             passenger_count, trip_time_in_secs, trip_distance FROM trip_data)
WHERE NOT COALESCE(trip_distance > 0 AND trip_time_in_secs > 0 AND trip_time_in_secs < 18000
                   AND passenger_count > 0, false)
"""

REJECTED_FARE_ROWS_SQL = """
SELECT * FROM (SELECT DISTINCT * FROM fare_data) WHERE NOT COALESCE(total_amount > 0, false)
"""

DUPLICATE_KEY_FARES_SQL = f"""
WITH clean_fares AS ({CLEAN_FARES_SQL})
SELECT medallion, hack_license, vendor_id, pickup_datetime, COUNT(*) AS fare_count FROM clean_fares
WHERE medallion IS NOT NULL AND hack_license IS NOT NULL AND vendor_id IS NOT NULL AND pickup_datetime IS NOT NULL
GROUP BY 1, 2, 3, 4 HAVING COUNT(*) > 1
"""

FARE_TOTAL_MISMATCH_SQL = f"""
WITH clean_fares AS ({CLEAN_FARES_SQL})
SELECT *, total_amount - parts_sum AS gap FROM (
  SELECT *, CAST(CAST(round(fare_amount * 100) AS BIGINT) + CAST(round(surcharge * 100) AS BIGINT)
               + CAST(round(mta_tax * 100) AS BIGINT) + CAST(round(tip_amount * 100) AS BIGINT)
               + CAST(round(tolls_amount * 100) AS BIGINT) AS DOUBLE) / 100 AS parts_sum
  FROM clean_fares
  WHERE fare_amount IS NOT NULL AND NOT isnan(fare_amount) AND surcharge IS NOT NULL AND NOT isnan(surcharge)
    AND mta_tax IS NOT NULL AND NOT isnan(mta_tax) AND tip_amount IS NOT NULL AND NOT isnan(tip_amount)
    AND tolls_amount IS NOT NULL AND NOT isnan(tolls_amount)
    AND total_amount IS NOT NULL AND NOT isnan(total_amount))
WHERE round((total_amount - parts_sum) * 100) <> 0
"""

RESENT_TRIP_RECORDS_SQL = """
WITH whole AS (SELECT *, COUNT(*) AS copies FROM trip_data GROUP BY ALL),
used AS (SELECT medallion, hack_license, vendor_id, rate_code, pickup_datetime, dropoff_datetime, passenger_count,
                trip_time_in_secs, trip_distance, SUM(copies) AS records, COUNT(*) AS variants
         FROM whole GROUP BY ALL)
SELECT vendor_id, CAST(pickup_datetime AS DATE) AS "date", CAST(SUM(records) AS BIGINT) AS records,
       CAST(SUM(records - variants) AS BIGINT) AS exact_copies, CAST(SUM(variants - 1) AS BIGINT) AS resent_copies
FROM used GROUP BY 1, 2
"""

VENDOR_CLOCK_SKEW_SQL = f"""
WITH clean_trips AS ({CLEAN_TRIPS_SQL})
SELECT vendor_id, CAST(pickup_datetime AS DATE) AS "date", COUNT(*) AS trips,
       COUNT(*) FILTER (WHERE abs(trip_time_in_secs - date_diff('second', pickup_datetime, dropoff_datetime)) > 60) AS skewed_trips,
       CAST(COUNT(*) FILTER (WHERE abs(trip_time_in_secs - date_diff('second', pickup_datetime, dropoff_datetime)) > 60) AS DOUBLE)
         / COUNT(*) AS skew_share
FROM clean_trips WHERE pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL GROUP BY 1, 2
"""
