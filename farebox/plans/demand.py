"""Demand: when and how far people ride."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions import day_of_week, distance_band, hour_of_day, hour_start, money_mean
from farebox.plans.sql import DAY_SQL, DIST_CAT_SQL, HOUR_SQL, money_mean as sql_money_mean, with_rides

SATURDAY, SUNDAY = 7, 1


def weekend_busy_hours(rides: DataFrame) -> DataFrame:
    """Rides per hour of day on Saturdays and Sundays, busiest hour first."""
    return (
        rides.where(day_of_week().isin(SUNDAY, SATURDAY))
        .groupBy(hour_of_day().alias("hour"))
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.col("count").desc(), F.col("hour").asc())
    )


def distance_band_counts(rides: DataFrame) -> DataFrame:
    """Rides per distance band: Short (< 2 mi), Medium (2-10 mi), Long."""
    return rides.groupBy(distance_band().alias("dist_cat")).agg(F.count(F.lit(1)).alias("count"))


def hourly_moving_average(rides: DataFrame) -> DataFrame:
    """Rides per vendor and clock hour with the mean over this and the two
    previous hours that have rides (absent hours are skipped, not zero).

    The window runs over the hourly counts, at most one row per vendor and
    hour of the covered span, never over rides.
    """
    hourly = rides.groupBy("vendor_id", hour_start().alias("time_hr")).agg(F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy("vendor_id").orderBy("time_hr").rowsBetween(-2, 0)
    return hourly.withColumn("moving_avg_3h", F.avg("count").over(w))


def weekday_hour_profile(rides: DataFrame) -> DataFrame:
    """Rides, mean total and mean duration per day of week and hour of day."""
    return rides.groupBy(day_of_week().alias("day"), hour_of_day().alias("hour")).agg(
        F.count(F.lit(1)).alias("rides"),
        money_mean("total_amount").alias("avg_total"),
        F.avg("trip_time_in_secs").alias("avg_trip_secs"),
    )


def hourly_demand_filled(rides: DataFrame, window_hours: int = 3) -> DataFrame:
    """Rides per vendor for every clock hour from the first to the last pickup
    hour, empty hours as 0, with a calendar moving mean over ``window_hours``.

    Built from the hourly counts alone (one pass over rides): each present
    hour also emits the empty hours up to the vendor's next present hour (or
    the span's end), and a vendor's first hour emits the empty hours from the
    span's start. The span's bounds come from a window over the hourly counts,
    at most one row per vendor and hour of the span.
    """
    hourly = rides.groupBy("vendor_id", hour_start().alias("time_hr")).agg(F.count(F.lit(1)).alias("rides"))
    return moving_mean(
        fill_gaps(hourly, "vendor_id", "time_hr", "rides", F.expr("INTERVAL 1 HOUR")),
        "vendor_id",
        "time_hr",
        "rides",
        window_hours,
        "moving_avg_3h",
    )


def fill_gaps(df: DataFrame, key: str | None, time_col: str, value: str, step) -> DataFrame:
    """Add rows with ``value`` 0 for every missing step between the overall first
    and last ``time_col``, per ``key`` (or overall when ``key`` is None).

    ``df`` has one row per (key, time). The output has one row per key and
    step of the span, in the columns ``key, time_col, value``.
    """
    t = F.col(time_col)
    everything = Window.partitionBy()
    per_key = Window.partitionBy(key).orderBy(time_col) if key else Window.orderBy(time_col)
    bounds = (
        df.withColumn("_lo", F.min(t).over(everything))
        .withColumn("_hi", F.max(t).over(everything))
        .withColumn("_next", F.lead(t).over(per_key))
        .withColumn("_first", F.lag(t).over(per_key).isNull())
    )
    after_from, after_to = t + step, F.coalesce(F.col("_next") - step, F.col("_hi"))
    before_from, before_to = F.col("_lo"), t - step

    def steps(lo, hi, use):
        return F.when(use & (lo <= hi), F.sequence(lo, hi, step)).otherwise(F.array().cast(f"array<{df.schema[time_col].dataType.simpleString()}>"))

    filled = bounds.select(
        *([key] if key else []),
        F.explode(
            F.concat(
                F.array(F.struct(t.alias("t"), F.col(value).cast("long").alias("v"))),
                F.transform(steps(before_from, before_to, F.col("_first")), lambda x: F.struct(x.alias("t"), F.lit(0).cast("long").alias("v"))),
                F.transform(steps(after_from, after_to, F.lit(True)), lambda x: F.struct(x.alias("t"), F.lit(0).cast("long").alias("v"))),
            )
        ).alias("_p"),
    )
    return filled.select(*([key] if key else []), F.col("_p.t").alias(time_col), F.col("_p.v").alias(value))


def moving_mean(df: DataFrame, key: str | None, time_col: str, value: str, rows: int, out: str) -> DataFrame:
    """Mean of ``value`` over this row and the ``rows - 1`` before it in time order, per ``key``."""
    w = (Window.partitionBy(key) if key else Window.partitionBy()).orderBy(time_col).rowsBetween(-(rows - 1), 0)
    return df.withColumn(out, F.avg(value).over(w))


WEEKEND_BUSY_HOURS_SQL = with_rides(
    f"""
SELECT {HOUR_SQL} AS "hour", COUNT(*) AS "count" FROM rides
WHERE {DAY_SQL} IN (1, 7) GROUP BY 1 ORDER BY 2 DESC, 1
"""
)

DISTANCE_BAND_COUNTS_SQL = with_rides(
    f"""SELECT {DIST_CAT_SQL} AS dist_cat, COUNT(*) AS "count" FROM rides GROUP BY 1"""
)

HOURLY_MOVING_AVERAGE_SQL = with_rides(
    """
SELECT vendor_id, time_hr, "count",
       AVG("count") OVER (PARTITION BY vendor_id ORDER BY time_hr ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS moving_avg_3h
FROM (SELECT vendor_id, date_trunc('hour', pickup_datetime) AS time_hr, COUNT(*) AS "count"
      FROM rides GROUP BY 1, 2)
"""
)

WEEKDAY_HOUR_PROFILE_SQL = with_rides(
    f"""
SELECT {DAY_SQL} AS "day", {HOUR_SQL} AS "hour", COUNT(*) AS rides,
       {sql_money_mean("total_amount")} AS avg_total, AVG(trip_time_in_secs) AS avg_trip_secs
FROM rides GROUP BY 1, 2
"""
)

HOURLY_DEMAND_FILLED_SQL = with_rides(
    """
, hourly AS (SELECT vendor_id, date_trunc('hour', pickup_datetime) AS time_hr, COUNT(*) AS n FROM rides GROUP BY 1, 2)
, span AS (SELECT MIN(time_hr) AS lo, MAX(time_hr) AS hi FROM hourly)
, grid AS (SELECT v.vendor_id, g.time_hr
           FROM (SELECT DISTINCT vendor_id FROM hourly) v,
                (SELECT UNNEST(generate_series(lo, hi, INTERVAL 1 HOUR)) AS time_hr FROM span) g)
SELECT grid.vendor_id, grid.time_hr, COALESCE(h.n, 0) AS rides,
       AVG(COALESCE(h.n, 0)) OVER (PARTITION BY grid.vendor_id ORDER BY grid.time_hr
                                   ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS moving_avg_3h
FROM grid LEFT JOIN hourly h ON grid.vendor_id = h.vendor_id AND grid.time_hr = h.time_hr
"""
)
