"""Streaming transformations: clean, de-duplicate, aggregate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions import beyond_cents, hour_start, to_cents, whole_sum
from farebox.operators.cleaning import valid_trip
from farebox.schemas import CLEAN_TRIP_COLUMNS
from farebox.streaming.sinks import ChangelogWriter, read_changelog


def clean_trip_stream(trips: DataFrame) -> DataFrame:
    """Valid trips, each distinct 9-column record emitted once however late it
    repeats. Filtering first keeps invalid records out of the de-duplication state."""
    return trips.select(*CLEAN_TRIP_COLUMNS).where(valid_trip()).dropDuplicates()


def hourly_vendor_counts(rides: DataFrame) -> DataFrame:
    """Running ride count per vendor and clock hour (update mode)."""
    return rides.groupBy("vendor_id", hour_start().alias("time_hr")).agg(F.count(F.lit(1)).alias("count"))


def payment_revenue(rides: DataFrame) -> DataFrame:
    """Ride count and exact revenue (cents) per payment type."""
    return rides.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("rides"),
        F.sum(to_cents("total_amount")).alias("revenue_cents"),
        F.sum(beyond_cents("total_amount")).alias("revenue_beyond"),
    )


def revenue_from_cents(df: DataFrame) -> DataFrame:
    return df.select("payment_type", "rides", whole_sum("revenue_cents", "revenue_beyond").alias("total_revenue"))


class RevenueWriter(ChangelogWriter):
    """``foreachBatch`` function adding the revenue of a batch of rides to the log in ``root``.

    A log of a few rows for each batch needs no state stores, of which every
    shuffle partition would keep one on disk.
    """

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        super().__call__(payment_revenue(batch), batch_id)


def current_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Ride count and revenue per payment type by all batches in the log of ``RevenueWriter(root)``."""
    sums = [F.sum(c).alias(c) for c in ("rides", "revenue_cents", "revenue_beyond")]
    return revenue_from_cents(read_changelog(spark, root).groupBy("payment_type").agg(*sums))
