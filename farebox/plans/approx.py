"""Approximate answers for very large inputs, and sampling.

Each uses a bounded-memory Spark sketch that merges across tasks: quantile
summaries (``percentile_approx``), HyperLogLog++ (``approx_count_distinct``)
and the frequent-items counter of ``DataFrame.stat.freqItems``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions import distance_band, pickup_date
from farebox.operators.joins import with_bounded_keys
from farebox.schemas import RIDE_COLUMNS

# Rank accuracy of the quantile sketch: rank error at most 1/ACCURACY of the rows.
PERCENTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Ranges of random numbers by which rides are counted before sampling.
DRAW_RANGES = 65_536


def approx_fare_percentiles(rides: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of the total per distance band."""
    q = F.percentile_approx("total_amount", [0.5, 0.9], PERCENTILE_ACCURACY)
    return (
        rides.groupBy(distance_band().alias("dist_cat"))
        .agg(F.count(F.lit(1)).alias("rides"), q.alias("_q"))
        .select("dist_cat", "rides", F.col("_q")[0].alias("p50_total"), F.col("_q")[1].alias("p90_total"))
    )


def approx_distinct_drivers_daily(rides: DataFrame) -> DataFrame:
    """Per pickup date: exact rides, estimated distinct drivers and vehicles."""
    return rides.groupBy(pickup_date().alias("date")).agg(
        F.count(F.lit(1)).alias("rides"),
        F.approx_count_distinct("hack_license", DISTINCT_RSD).alias("drivers"),
        F.approx_count_distinct("medallion", DISTINCT_RSD).alias("vehicles"),
    )


def approx_zero_tip_drivers(rides: DataFrame, min_share: float = 0.01, slack: float = 0.25) -> DataFrame:
    """Drivers holding at least ``min_share`` of all zero-tip rides.

    One pass of the frequent-items sketch at support ``min_share / 2`` yields
    every candidate (at most ``2 / min_share`` of them, so the candidate list
    is bounded by construction); the candidates' rides are then counted
    exactly through a broadcast semi-join. Drivers are reported from
    ``min_share * (1 - slack)`` upwards.
    """
    zero = rides.where(F.col("tip_amount") == 0).select("hack_license")
    candidates = zero.stat.freqItems(["hack_license"], support=min_share / 2).select(
        F.explode("hack_license_freqItems").alias("hack_license")
    )
    total = zero.agg(F.count(F.lit(1)).alias("_n")).withColumn("_one", F.lit(1))
    counts = (
        with_bounded_keys(zero, candidates, "hack_license")
        .groupBy("hack_license")
        .agg(F.count(F.lit(1)).alias("est_count"))
        .withColumn("_one", F.lit(1))
    )
    return (
        counts.join(F.broadcast(total), "_one")
        .where(F.col("est_count") >= F.lit(min_share * (1 - slack)) * F.col("_n"))
        .select("hack_license", "est_count")
    )


def _unit_hash(cols: list[str], seed: int):
    """A uniform number in [0, 1) from the row's values and the seed.

    Derived from the row rather than from its position, so a fixed seed picks
    the same rides however the data is partitioned or retried.
    """
    modulus = 2**61 - 1
    return F.pmod(F.xxhash64(*cols, F.lit(seed)), F.lit(modulus)) / float(modulus)


def stratified_ride_sample(rides: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A random sample with the share ``fraction`` of every (vendor, payment type) stratum, rounded to whole rides.

    Each ride draws a number from its own values, and a stratum gives those with
    the smallest. Rides are first counted by ranges of these numbers, which tells how
    many each range has to give, so that only the ranges sampled are sorted, each on
    its own; a stratum with most of the rides is spread over all tasks. ``rides``
    is read twice.
    """
    strata = ["vendor_id", "payment_type"]
    drawn = rides.withColumn("_draw", _unit_hash(RIDE_COLUMNS, seed)).withColumn("_range", F.floor(F.col("_draw") * DRAW_RANGES))
    counts = drawn.groupBy(*strata, "_range").agg(F.count(F.lit(1)).alias("_n"))
    stratum = Window.partitionBy(*strata)
    before = F.sum("_n").over(stratum.orderBy("_range").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("_n")
    takes = (
        counts.select(*[F.col(c).alias(f"_{c}") for c in strata], F.col("_range").alias("_from"), (F.round(fraction * F.sum("_n").over(stratum)) - before).alias("_take"))
        .where(F.col("_take") > 0)
    )
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in strata]
    place = F.row_number().over(Window.partitionBy(*strata, "_range").orderBy("_draw"))
    return drawn.join(takes, [*same, F.col("_range") == F.col("_from")]).withColumn("_place", place).where("_place <= _take").select(*RIDE_COLUMNS)
