"""Revenue: what rides earn, by passengers, vendor, payment, date and band."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions import (
    card_flag,
    distance_band,
    hour_of_day,
    money_mean,
    money_sum,
    pickup_date,
)
from farebox.operators.ranking import top_k_with_ties
from farebox.plans.sql import (
    DATE_SQL,
    DIST_CAT_SQL,
    HOUR_SQL,
    money_mean as sql_money_mean,
    money_sum as sql_money_sum,
    with_rides,
)


def avg_total_by_passengers(rides: DataFrame) -> DataFrame:
    """Mean total per passenger count, by ascending passenger count."""
    return (
        rides.groupBy("passenger_count")
        .agg(money_mean("total_amount").alias("avg_total"))
        .orderBy("passenger_count")
    )


def vendor_peak_hour(rides: DataFrame) -> DataFrame:
    """Per vendor, the hour (or tied hours) of day with the largest summed total."""
    hourly = rides.groupBy("vendor_id", hour_of_day().alias("hour")).agg(
        money_sum("total_amount").alias("total_revenue")
    )
    return top_k_with_ties(hourly, "total_revenue", 1, partition_by=["vendor_id"])


def revenue_by_payment_type(rides: DataFrame) -> DataFrame:
    """Summed total and mean tip per payment type as written (null is a group)."""
    return rides.groupBy("payment_type").agg(
        money_sum("total_amount").alias("total_revenue"),
        money_mean("tip_amount").alias("avg_tip"),
    )


def cost_per_mile(rides: DataFrame, min_miles: float = 5.0) -> DataFrame:
    """Per vendor, the mean of total / distance over rides longer than ``min_miles``."""
    return (
        rides.where(F.col("trip_distance") > min_miles)
        .groupBy("vendor_id")
        .agg(F.avg(F.try_divide("total_amount", "trip_distance")).alias("avg_cost_per_mile"))
    )


def daily_avg_change(rides: DataFrame) -> DataFrame:
    """Mean total per date and its change from the previous date with rides.

    The lag runs over one row per date, so the unpartitioned window is bounded
    by the calendar span, not by the data.
    """
    daily = rides.groupBy(pickup_date().alias("date")).agg(money_mean("total_amount").alias("avg_daily"))
    w = Window.orderBy("date")
    return daily.withColumn("prev_day_avg", F.lag("avg_daily").over(w)).withColumn(
        "diff", F.col("avg_daily") - F.col("prev_day_avg")
    )


def tip_by_tolls(rides: DataFrame) -> DataFrame:
    """Mean tip of rides with tolls ('Yes') against the rest ('No', null tolls included)."""
    has_tolls = F.when(F.col("tolls_amount") > 0, "Yes").otherwise("No")
    return rides.groupBy(has_tolls.alias("has_tolls")).agg(money_mean("tip_amount").alias("avg_tip"))


def daily_card_counts(rides: DataFrame) -> DataFrame:
    """Per date, all rides and card rides, for dates with at least one card ride.

    One conditional aggregate in a single pass instead of joining two counts.
    """
    return (
        rides.groupBy(pickup_date().alias("date"))
        .agg(
            F.count(F.lit(1)).alias("total_count"),
            F.count_if(card_flag()).alias("crd_count"),
        )
        .where(F.col("crd_count") > 0)
    )


def card_share_by_day(rides: DataFrame) -> DataFrame:
    """Per date, the percentage of card rides and its dense rank from the highest."""
    daily = daily_card_counts(rides).withColumn(
        "crd_percent", F.col("crd_count") / F.col("total_count") * 100
    )
    w = Window.orderBy(F.col("crd_percent").desc())
    return daily.withColumn("rank", F.dense_rank().over(w))


def vendor_daily_kpis(rides: DataFrame) -> DataFrame:
    """Per vendor and date: rides, revenue, mean distance, card rides and share."""
    return (
        rides.groupBy("vendor_id", pickup_date().alias("date"))
        .agg(
            F.count(F.lit(1)).alias("rides"),
            money_sum("total_amount").alias("revenue"),
            F.avg("trip_distance").alias("avg_distance"),
            F.count_if(card_flag()).alias("card_rides"),
        )
        .withColumn("card_share", F.col("card_rides") / F.col("rides"))
    )


def daily_revenue_7day(rides: DataFrame, days: int = 7) -> DataFrame:
    """Revenue per calendar date (every date of the span, empty ones as 0)
    with a trailing mean over this and the previous ``days - 1`` dates.

    One pass over rides: the daily table (one row per date) is gap-filled from
    each date's successor and averaged with a rows frame.
    """
    daily = rides.groupBy(pickup_date().alias("date")).agg(
        F.count(F.lit(1)).alias("rides"),
        money_sum("total_amount").alias("_revenue"),
    )
    packed = daily.select(
        "date", F.struct("rides", "_revenue").alias("_v"), F.lead("date").over(Window.orderBy("date")).alias("_next")
    )
    t = F.col("date")
    one_day = F.expr("INTERVAL 1 DAY")
    empty = F.struct(F.lit(0).cast("long").alias("rides"), F.lit(0.0).alias("_revenue"))
    gaps = F.when(
        F.col("_next") > F.date_add(t, 1), F.sequence(F.date_add(t, 1), F.date_sub(F.col("_next"), 1), one_day)
    ).otherwise(F.array().cast("array<date>"))
    filled = packed.select(
        F.explode(
            F.concat(
                F.array(F.struct(t.alias("date"), F.col("_v").alias("v"))),
                F.transform(gaps, lambda d: F.struct(d.alias("date"), empty.alias("v"))),
            )
        ).alias("_p")
    ).select(
        F.col("_p.date").alias("date"),
        F.col("_p.v.rides").alias("rides"),
        F.coalesce("_p.v._revenue", F.lit(0.0)).alias("revenue"),
    )
    return filled.withColumn("revenue_7d", F.avg("revenue").over(Window.orderBy("date").rowsBetween(-(days - 1), 0)))


def tip_rate_by_hour(rides: DataFrame) -> DataFrame:
    """For card rides with a known tip and a positive fare, per hour of day:
    rides, tipped rides and the mean tip as a percentage of the fare."""
    card = rides.where(card_flag() & F.col("tip_amount").isNotNull() & (F.col("fare_amount") > 0))
    return card.groupBy(hour_of_day().alias("hour")).agg(
        F.count(F.lit(1)).alias("card_rides"),
        F.count_if(F.col("tip_amount") > 0).alias("tipped_rides"),
        F.avg(100 * F.col("tip_amount") / F.col("fare_amount")).alias("avg_tip_pct"),
    )


def revenue_rollup(rides: DataFrame) -> DataFrame:
    """Rides and revenue for every subset of {vendor, payment type, distance band}.

    ``grouping_level`` is Spark's grouping id: 4 when the vendor is rolled up,
    plus 2 for the payment type, plus 1 for the band.
    """
    return (
        rides.withColumn("dist_cat", distance_band())
        .cube("vendor_id", "payment_type", "dist_cat")
        .agg(
            F.grouping_id().cast("int").alias("grouping_level"),
            F.count(F.lit(1)).alias("rides"),
            money_sum("total_amount").alias("revenue"),
        )
    )


def fare_percentiles_by_band(rides: DataFrame) -> DataFrame:
    """Exact nearest-rank median and 90th percentile of the total per band.

    Computed from the histogram of distinct totals per band (a partially
    aggregated shuffle whose size is the number of distinct amounts, not of
    rides) and its cumulative counts, so no band is ever sorted in one task.
    """
    hist = rides.groupBy(distance_band().alias("dist_cat"), "total_amount").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("dist_cat").orderBy("total_amount").rowsBetween(Window.unboundedPreceding, 0)
    cum = hist.withColumn("cum", F.sum("n").over(w)).withColumn(
        "band_rides", F.sum("n").over(Window.partitionBy("dist_cat"))
    )
    return cum.groupBy("dist_cat").agg(
        F.first("band_rides").alias("rides"),
        F.min_by("total_amount", F.when(F.col("cum") >= 0.5 * F.col("band_rides"), F.col("cum"))).alias("p50_total"),
        F.min_by("total_amount", F.when(F.col("cum") >= 0.9 * F.col("band_rides"), F.col("cum"))).alias("p90_total"),
    )


AVG_TOTAL_BY_PASSENGERS_SQL = with_rides(
    f"""SELECT passenger_count, {sql_money_mean("total_amount")} AS avg_total
FROM rides GROUP BY 1 ORDER BY 1"""
)

VENDOR_PEAK_HOUR_SQL = with_rides(
    f"""
SELECT vendor_id, "hour", total_revenue FROM (
  SELECT *, dense_rank() OVER (PARTITION BY vendor_id ORDER BY total_revenue DESC) AS rk FROM (
    SELECT vendor_id, {HOUR_SQL} AS "hour", {sql_money_sum("total_amount")} AS total_revenue
    FROM rides GROUP BY 1, 2)) WHERE rk = 1
"""
)

REVENUE_BY_PAYMENT_TYPE_SQL = with_rides(
    f"""SELECT payment_type, {sql_money_sum("total_amount")} AS total_revenue,
       {sql_money_mean("tip_amount")} AS avg_tip FROM rides GROUP BY 1"""
)

COST_PER_MILE_SQL = with_rides(
    """SELECT vendor_id, AVG(total_amount / trip_distance) AS avg_cost_per_mile
FROM rides WHERE trip_distance > 5 GROUP BY 1"""
)

DAILY_AVG_CHANGE_SQL = with_rides(
    f"""
SELECT "date", avg_daily, LAG(avg_daily) OVER (ORDER BY "date") AS prev_day_avg,
       avg_daily - LAG(avg_daily) OVER (ORDER BY "date") AS diff
FROM (SELECT {DATE_SQL} AS "date", {sql_money_mean("total_amount")} AS avg_daily FROM rides GROUP BY 1)
"""
)

TIP_BY_TOLLS_SQL = with_rides(
    f"""SELECT CASE WHEN tolls_amount > 0 THEN 'Yes' ELSE 'No' END AS has_tolls,
       {sql_money_mean("tip_amount")} AS avg_tip FROM rides GROUP BY 1"""
)

DAILY_CARD_COUNTS_SQL = with_rides(
    f"""
SELECT * FROM (SELECT {DATE_SQL} AS "date", COUNT(*) AS total_count,
                      COUNT(*) FILTER (WHERE payment_type = 'CRD') AS crd_count
               FROM rides GROUP BY 1) WHERE crd_count > 0
"""
)

CARD_SHARE_BY_DAY_SQL = with_rides(
    f"""
SELECT "date", total_count, crd_count, crd_percent,
       CAST(dense_rank() OVER (ORDER BY crd_percent DESC) AS INTEGER) AS "rank"
FROM (SELECT *, CAST(crd_count AS DOUBLE) / total_count * 100 AS crd_percent FROM (
        SELECT {DATE_SQL} AS "date", COUNT(*) AS total_count,
               COUNT(*) FILTER (WHERE payment_type = 'CRD') AS crd_count
        FROM rides GROUP BY 1) WHERE crd_count > 0)
"""
)

VENDOR_DAILY_KPIS_SQL = with_rides(
    f"""
SELECT vendor_id, {DATE_SQL} AS "date", COUNT(*) AS rides, {sql_money_sum("total_amount")} AS revenue,
       AVG(trip_distance) AS avg_distance,
       COUNT(*) FILTER (WHERE payment_type = 'CRD') AS card_rides,
       CAST(COUNT(*) FILTER (WHERE payment_type = 'CRD') AS DOUBLE) / COUNT(*) AS card_share
FROM rides GROUP BY 1, 2
"""
)

DAILY_REVENUE_7DAY_SQL = with_rides(
    f"""
, daily AS (SELECT {DATE_SQL} AS d, COUNT(*) AS n, {sql_money_sum("total_amount")} AS rev FROM rides GROUP BY 1)
, cal AS (SELECT CAST(UNNEST(generate_series(MIN(d), MAX(d), INTERVAL 1 DAY)) AS DATE) AS d FROM daily)
SELECT cal.d AS "date", COALESCE(n, 0) AS rides, COALESCE(rev, 0.0) AS revenue,
       AVG(COALESCE(rev, 0.0)) OVER (ORDER BY cal.d ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS revenue_7d
FROM cal LEFT JOIN daily ON cal.d = daily.d
"""
)

TIP_RATE_BY_HOUR_SQL = with_rides(
    f"""
SELECT {HOUR_SQL} AS "hour", COUNT(*) AS card_rides, COUNT(*) FILTER (WHERE tip_amount > 0) AS tipped_rides,
       AVG(100 * tip_amount / fare_amount) AS avg_tip_pct
FROM rides WHERE payment_type = 'CRD' AND tip_amount IS NOT NULL AND fare_amount > 0 GROUP BY 1
"""
)

REVENUE_ROLLUP_SQL = with_rides(
    f"""
SELECT vendor_id, payment_type, dist_cat,
       CAST(GROUPING(vendor_id) * 4 + GROUPING(payment_type) * 2 + GROUPING(dist_cat) AS INTEGER) AS grouping_level,
       COUNT(*) AS rides, {sql_money_sum("total_amount")} AS revenue
FROM (SELECT *, {DIST_CAT_SQL} AS dist_cat FROM rides)
GROUP BY CUBE (vendor_id, payment_type, dist_cat)
"""
)

FARE_PERCENTILES_BY_BAND_SQL = with_rides(
    f"""
, banded AS (SELECT {DIST_CAT_SQL} AS dist_cat, total_amount,
                    ROW_NUMBER() OVER (PARTITION BY {DIST_CAT_SQL} ORDER BY total_amount) AS pos,
                    COUNT(*) OVER (PARTITION BY {DIST_CAT_SQL}) AS n FROM rides)
SELECT dist_cat, MAX(n) AS rides,
       MIN(total_amount) FILTER (WHERE pos >= 0.5 * n) AS p50_total,
       MIN(total_amount) FILTER (WHERE pos >= 0.9 * n) AS p90_total
FROM banded GROUP BY 1
"""
)
