"""How many vehicles carry passengers at once, and how long drivers do."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions import hour_start, seconds_between
from farebox.operators.materialize import materialize
from farebox.plans.sql import with_rides

_HOUR = "INTERVAL 1 HOUR"


def _busy_pieces(rides: DataFrame, keys: list[str]) -> DataFrame:
    """When each key carried passengers: ``start`` and ``end`` of pieces that never overlap, cut at full hours.

    Rides of a key are merged within one hour only, after equal starts are reduced
    to the longest ride, so that a key with very many rides is spread over its hours.
    """
    start = F.col("pickup_datetime")
    end = start + F.make_dt_interval(secs=F.col("trip_time_in_secs"))
    hours = F.sequence(hour_start(), hour_start(end - F.expr("INTERVAL 0.000001 SECOND")), F.expr(_HOUR))
    pieces = (
        rides.where(F.col("trip_time_in_secs") > 0)
        .select(*keys, start.alias("start"), end.alias("end"), F.explode(hours).alias("time_hr"))
        .withColumn("start", F.greatest("start", "time_hr"))
        .withColumn("end", F.least("end", F.col("time_hr") + F.expr(_HOUR)))
        .groupBy(*keys, "time_hr", "start")
        .agg(F.max("end").alias("end"))
    )
    # Of rides that overlap or touch, only the part after the earlier ones still counts.
    earlier = Window.partitionBy(*keys, "time_hr").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    return (
        pieces.withColumn("until", F.max("end").over(earlier))
        .withColumn("start", F.greatest("start", "until"))
        .where(F.col("start") < F.col("end"))
        .drop("until")
    )


def hourly_vehicle_occupancy(rides: DataFrame) -> DataFrame:
    """Per vendor and clock hour: the most vehicles occupied at one moment, and the hours they were occupied in all.

    A ride occupies its vehicle from the pickup for its metered duration, and
    several rides of a vehicle at one moment count once. A vendor's level runs
    over the seconds of one hour at which it changes, so no task works through
    the whole history of a vehicle or vendor.
    """
    apart = _busy_pieces(rides, ["vendor_id", "medallion"])
    change = lambda at, by: F.struct(F.col(at).alias("at"), F.lit(by).alias("by"))
    changes = apart.select("vendor_id", "time_hr", F.inline(F.array(change("start", 1), change("end", -1))))
    levels = changes.groupBy("vendor_id", "time_hr", "at").agg(F.sum("by").alias("by"))
    moments = Window.partitionBy("vendor_id", "time_hr").orderBy("at")
    occupied = F.sum("by").over(moments.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    lasting = (F.lead("at").over(moments) - F.col("at")).cast("interval second").cast("decimal(18,6)")
    return (
        levels.select("vendor_id", "time_hr", occupied.alias("occupied"), lasting.alias("secs"))
        .groupBy("vendor_id", "time_hr")
        .agg(
            F.max("occupied").alias("peak_occupied"),
            (F.sum(F.col("occupied") * F.col("secs")).cast("double") / 3600).alias("occupied_hours"),
        )
    )


def driver_peak_workload(rides: DataFrame) -> DataFrame:
    """Per driver: rides, and the most hours with passengers within any 24 hours.

    The busiest period can start anywhere. One that starts within a given hour
    covers the rest of that hour, the 23 hours after it and the beginning of the
    next. Its busy time is therefore the total of 24 whole hours, less what the
    first hour has before the start, plus what the 25th has before the end. It
    changes direction only where a piece of either hour starts or ends, so these
    moments are tried. Work is split by driver and hour; only hourly totals are
    read along a driver's calendar.
    """
    # Of rides that start together only the longest counts.
    points = materialize(
        rides.groupBy("hack_license", "pickup_datetime").agg(
            F.max("trip_time_in_secs").alias("trip_time_in_secs"), F.count(F.lit(1)).alias("rides")
        )
    )
    within = lambda at: (F.col(at) - F.col("time_hr")).cast("interval second").cast("decimal(18,6)").cast("double").alias(at)
    pieces = materialize(_busy_pieces(points, ["hack_license"]).select("hack_license", "time_hr", within("start"), within("end")))

    hour = (seconds_between(F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), "time_hr") / 3600).cast("long")
    next_day = Window.partitionBy("hack_license").orderBy("hour").rangeBetween(0, 23)
    totals = pieces.groupBy("hack_license", hour.alias("hour")).agg(F.sum(F.col("end") - F.col("start")).alias("secs"))
    whole = totals.select("hack_license", "hour", F.sum("secs").over(next_day).alias("secs"))

    turn = lambda hours, at, by: F.struct((hour - hours).alias("hour"), F.col(at).alias("at"), F.lit(by).alias("by"))
    turns = (
        pieces.select("hack_license", F.inline(F.array(turn(0, "start", -1), turn(0, "end", 1), turn(24, "start", 1), turn(24, "end", -1))))
        .groupBy("hack_license", "hour", "at")
        .agg(F.sum("by").alias("by"))
    )
    so_far = Window.partitionBy("hack_license", "hour").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    gained = F.col("at") * F.sum("by").over(so_far) - F.sum(F.col("at") * F.col("by")).over(so_far)
    best = turns.select("hack_license", "hour", gained.alias("gained")).groupBy("hack_license", "hour").agg(F.max("gained").alias("gained"))
    peaks = (
        whole.join(best, ["hack_license", "hour"])
        .groupBy("hack_license")
        .agg((F.max(F.col("secs") + F.greatest("gained", F.lit(0.0))) / 3600).alias("peak_hours"))
    )
    counts = points.groupBy("hack_license").agg(F.sum("rides").alias("rides"))
    return counts.join(peaks, "hack_license").select("hack_license", "rides", "peak_hours")


#: Counts every second of every ride.
HOURLY_VEHICLE_OCCUPANCY_SQL = with_rides(
    """
, seconds AS (
  SELECT DISTINCT vendor_id, medallion, unnest(range(epoch(pickup_datetime)::BIGINT, epoch(pickup_datetime)::BIGINT + trip_time_in_secs)) AS s
  FROM rides),
levels AS (SELECT vendor_id, s, COUNT(*) AS occupied FROM seconds GROUP BY ALL)
SELECT vendor_id, make_timestamp((s // 3600) * 3600000000) AS time_hr,
       MAX(occupied) AS peak_occupied, SUM(occupied) / 3600.0::DOUBLE AS occupied_hours
FROM levels GROUP BY 1, 2
"""
)

#: Counts a driver's busy seconds in the 24 hours from each of them.
DRIVER_PEAK_WORKLOAD_SQL = with_rides(
    """
, seconds AS (
  SELECT DISTINCT hack_license, unnest(range(epoch(pickup_datetime)::BIGINT, epoch(pickup_datetime)::BIGINT + trip_time_in_secs)) AS s
  FROM rides),
periods AS (
  SELECT hack_license, COUNT(*) OVER (PARTITION BY hack_license ORDER BY s RANGE BETWEEN CURRENT ROW AND 86399 FOLLOWING) AS busy FROM seconds)
SELECT r.hack_license, r.n AS rides, p.busy / 3600.0::DOUBLE AS peak_hours
FROM (SELECT hack_license, COUNT(*) AS n FROM rides GROUP BY 1) r
JOIN (SELECT hack_license, MAX(busy) AS busy FROM periods GROUP BY 1) p USING (hack_license)
"""
)
