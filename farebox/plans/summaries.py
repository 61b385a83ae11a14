"""One small saved summary per pickup date, from which any period can be answered.

Distinct drivers cannot be added up over dates, and neither can percentiles. A
summary therefore holds sketches that merge: HyperLogLog for drivers and
vehicles, KLL quantiles for totals. Its size does not grow with the rides of its
date, and answering a period reads summaries only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions import pickup_date

#: 2 ** 14 registers: a standard error of 0.8 % in 16 KB.
DISTINCT_LOG_SIZE = 14
#: Items kept by a quantile sketch: ranks are off by about 0.2 %.
QUANTILE_SIZE = 1600

INFINITY = float("inf")

SUMMARY_SCHEMA = "date date, rides long, drivers binary, vehicles binary, totals binary, nan_totals long"


def daily_summaries(rides: DataFrame) -> DataFrame:
    """One summary per pickup date. Sketches are built where rides are read and merged after the shuffle.

    The quantile sketch has no place for NaN, so NaN totals enter it as infinite and are counted apart.
    """
    total = F.col("total_amount")
    return rides.groupBy(pickup_date().alias("date")).agg(
        F.count(F.lit(1)).alias("rides"),
        F.hll_sketch_agg("hack_license", DISTINCT_LOG_SIZE).alias("drivers"),
        F.hll_sketch_agg("medallion", DISTINCT_LOG_SIZE).alias("vehicles"),
        F.kll_sketch_agg_double(F.when(F.isnan(total), INFINITY).otherwise(total), QUANTILE_SIZE).alias("totals"),
        F.count_if(F.isnan(total)).alias("nan_totals"),
    )


def _quantile(p: float) -> Column:
    """The total at share ``p`` of all rides, where NaN totals are the largest."""
    value = F.kll_sketch_get_quantile_double("totals", F.lit(p))
    among_nan = (value == INFINITY) & (p * F.col("rides") > F.col("rides") - F.col("nan_totals"))
    return F.when(among_nan, float("nan")).otherwise(value)


def rolling_activity(summaries: DataFrame, lengths: Sequence[int] = (7, 28)) -> DataFrame:
    """Activity in the periods of ``lengths`` calendar dates that end on each date with rides.

    Each summary is handed to the periods that contain its date. Summaries are
    bounded by the calendar, so the dates that exist can be broadcast.
    """
    periods = F.array(*[F.lit(n) for n in lengths])
    ends = F.explode(F.sequence("date", F.date_add("date", F.col("days") - 1)))
    dates = F.broadcast(summaries.select("date").distinct())
    merged = (
        summaries.withColumn("days", F.explode(periods))
        .withColumn("date", ends)
        .join(dates, "date", "left_semi")
        .groupBy("date", "days")
        .agg(
            F.sum("rides").alias("rides"),
            F.hll_sketch_estimate(F.hll_union_agg("drivers")).alias("drivers"),
            F.hll_sketch_estimate(F.hll_union_agg("vehicles")).alias("vehicles"),
            F.kll_merge_agg_double("totals", QUANTILE_SIZE).alias("totals"),
            F.sum("nan_totals").alias("nan_totals"),
        )
    )
    return merged.select(
        "date", "days", "rides", "drivers", "vehicles", _quantile(0.5).alias("p50_total"), _quantile(0.9).alias("p90_total")
    )
