"""Unusual rides: extremes, suspicious amounts and impossible timings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions import beyond_cents, day_of_week, distance_band, pickup_date, seconds_between, to_cents, whole_sum
from farebox.operators.materialize import materialize
from farebox.operators.ranking import rows_of_top_k
from farebox.plans.sql import CLEAN_TRIPS_SQL, DATE_SQL, DAY_SQL, DIST_CAT_SQL, RIDE_COLUMNS_SQL, with_rides
from farebox.schemas import CLEAN_TRIP_COLUMNS


def longest_trips_by_weekday(rides: DataFrame, k: int = 3) -> DataFrame:
    """Per day of week, the rides with the ``k`` largest distinct distances (ties kept)."""
    df = rides.where(F.col("total_amount") > 0).withColumn("day", day_of_week())
    return rows_of_top_k(df, "trip_distance", k, partition_by=["day"])


def duration_deviation(rides: DataFrame) -> DataFrame:
    """Each ride's duration against the mean duration of its pickup date.

    The daily means are one row per calendar date -- a size fixed by the
    calendar, not by the data -- so they are broadcast back to the rides
    instead of shuffling every ride to a per-date window.
    """
    dated = rides.withColumn("date", pickup_date())
    daily = dated.groupBy("date").agg(F.avg("trip_time_in_secs").alias("daily_avg_time"))
    return dated.join(F.broadcast(daily), "date").select(
        "medallion",
        "date",
        "trip_time_in_secs",
        "daily_avg_time",
        (F.col("trip_time_in_secs") - F.col("daily_avg_time")).alias("deviation"),
    )


def tip_exceeds_fare(rides: DataFrame) -> DataFrame:
    return rides.where(F.col("tip_amount") > F.col("fare_amount"))


def short_expensive_trips(rides: DataFrame, max_miles: float = 1.0, min_total: float = 50.0) -> DataFrame:
    return rides.where((F.col("trip_distance") < max_miles) & (F.col("total_amount") > min_total))


def fastest_trips(rides: DataFrame, min_secs: int = 900, k: int = 10) -> DataFrame:
    """Rides over ``min_secs`` with the ``k`` highest distinct average speeds (mph)."""
    df = rides.where(F.col("trip_time_in_secs") > min_secs).withColumn(
        "speed_mph", F.col("trip_distance") / (F.col("trip_time_in_secs") / 3600)
    )
    return rows_of_top_k(df, "speed_mph", k)


def priciest_by_distance_band(rides: DataFrame) -> DataFrame:
    """In each distance band, the rides with the band's largest total (ties kept)."""
    return rows_of_top_k(rides.withColumn("dist_cat", distance_band()), "total_amount", 1, partition_by=["dist_cat"])


def traffic_jam_trips(rides: DataFrame, min_secs: int = 5400, max_miles: float = 2.0) -> DataFrame:
    return rides.where((F.col("trip_time_in_secs") > min_secs) & (F.col("trip_distance") < max_miles))


def high_fee_trips(rides: DataFrame, share: float = 0.3) -> DataFrame:
    """Rides whose surcharge plus tax exceeds ``share`` of the fare (binary doubles)."""
    return rides.where((F.col("surcharge") + F.col("mta_tax")) > (F.lit(share) * F.col("fare_amount")))


def _started_during(rides: DataFrame, by: dict[str, list[str]]) -> DataFrame:
    """Per distinct ride (driver, vehicle, pickup, dropoff) that may have any: how
    many rides with the same keys started strictly between its pickup and dropoff,
    for each column and keys in ``by``, and ``_n``, the number of such equal rides.

    Instead of pairing rides (quadratic in a driver's rides), pickups and dropoffs
    form one timeline per driver, cut at midnight so that a licence with very many
    rides is spread over its dates. The count is the number of pickups before the
    dropoff minus those up to the pickup. Only the ends of rides during which the
    driver started another one, or which pass midnight, are kept and brought
    together again.
    """
    ride, day = ["hack_license", "medallion", "pickup_datetime", "dropoff_datetime"], ["hack_license", "_date"]
    end = lambda t, is_pickup: F.struct(F.col(t).alias("_t"), F.lit(is_pickup).alias("_pickup"))
    lasting = F.col("dropoff_datetime") > F.col("pickup_datetime")
    ends = F.when(lasting, F.array(end("dropoff_datetime", False), end("pickup_datetime", True))).otherwise(F.array(end("pickup_datetime", True)))
    timeline = (
        rides.select(*ride, F.inline(ends)).withColumn("_date", F.to_date("_t")).repartition(*day)
        .withColumn("_overnight", F.coalesce(lasting & (F.to_date("pickup_datetime") < F.to_date("dropoff_datetime")), F.lit(False)))
    )
    # At equal times dropoffs come first, so they count earlier pickups only; equal pickups count each other.
    until_now = lambda keys: Window.partitionBy(*keys, "_date").orderBy("_t", "_pickup")
    last_before = F.max(F.when(F.col("_pickup"), F.col("_t"))).over(until_now(["hack_license"]))
    next_pickup = F.lead("_t").over(Window.partitionBy(*day, "_pickup").orderBy("_t"))
    shared = F.when(F.col("_pickup"), next_pickup < F.col("dropoff_datetime")).otherwise(last_before > F.col("pickup_datetime"))
    counted, totals = timeline.withColumn("_shared", F.coalesce(shared, F.lit(False))), []
    for out, keys in by.items():
        counted = counted.withColumn(out, F.count_if("_pickup").over(until_now(keys)))
        # The last end of a date also tells how many pickups the date has.
        totals.append(f"_last{out}")
        counted = counted.withColumn(totals[-1], F.lead("_t").over(until_now(keys)).isNull())
    kept = F.col("_shared") | F.col("_overnight")
    for last in totals:
        kept |= F.col(last)
    counted = materialize(counted.where(kept).drop("_t"))

    overnight = counted.where("_overnight")
    for (out, keys), last in zip(by.items(), totals):
        earlier = Window.partitionBy(*keys).orderBy("_date").rowsBetween(Window.unboundedPreceding, -1)
        dates = counted.where(last).select(*keys, "_date", F.coalesce(F.sum(out).over(earlier), F.lit(0)).alias("_earlier"))
        overnight = overnight.join(dates, [*keys, "_date"]).withColumn(out, F.col(out) + F.col("_earlier")).drop("_earlier")
    columns = [*ride, "_pickup", *by]
    whole = counted.where(F.col("_shared") & ~F.col("_overnight")).select(*columns).unionByName(overnight.select(*columns))
    at = lambda is_pickup, c: F.max(F.when(F.col("_pickup") == is_pickup, F.col(c)))
    return whole.groupBy(*ride).agg(F.count_if("_pickup").alias("_n"), *((at(False, c) - at(True, c)).alias(c) for c in by))


def _one_row_per_ride(rides: DataFrame, count: str) -> DataFrame:
    """Rides whose ``count`` is positive, equal ones repeated."""
    return (
        rides.where(F.col(count) > 0)
        .withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col("_n").cast("int"))))
        .select("hack_license", "medallion", "pickup_datetime", "dropoff_datetime", count)
    )


def overlapping_driver_trips(rides: DataFrame) -> DataFrame:
    """Rides during which the same driver started another ride.

    Ride A overlaps ride B when they share a driver and
    ``A.pickup < B.pickup < A.dropoff``; ``overlaps`` is the number of such B.
    """
    return _one_row_per_ride(_started_during(rides, {"overlaps": ["hack_license"]}), "overlaps")


def driver_licence_sharing(rides: DataFrame) -> DataFrame:
    """Rides during which the same licence started a ride in another vehicle.

    One driver cannot drive two cabs at once, so such rides point at a shared
    or cloned licence. For ride A the count is the licence's pickups strictly
    inside A's pickup-to-dropoff span minus those of A's own vehicle.
    One row per ride, repeats included: licence, vehicle, pickup, dropoff and
    ``other_vehicle_rides``.
    """
    counts = _started_during(rides, {"_all": ["hack_license"], "_same": ["hack_license", "medallion"]})
    return _one_row_per_ride(counts.withColumn("other_vehicle_rides", F.col("_all") - F.col("_same")), "other_vehicle_rides")


# Flat fare of the airport tariff (rate code 2), in dollars, for the period the data covers.
AIRPORT_FLAT_FARE = 52.0
AIRPORT_RATE_CODE = 2


def airport_flat_fare_audit(rides: DataFrame, flat_fare: float = AIRPORT_FLAT_FARE, rate_code: int = AIRPORT_RATE_CODE) -> DataFrame:
    """Per vendor and pickup date: rides on the airport flat-fare tariff, how
    many were metered at a fare other than ``flat_fare`` (compared in cents),
    and the exact sum of the differences."""
    flat = rides.where(F.col("rate_code") == rate_code)
    diff_cents = to_cents("fare_amount") - F.lit(int(round(flat_fare * 100)))
    huge = F.when(~F.isnan("fare_amount"), beyond_cents("fare_amount")).otherwise(0.0)
    return flat.groupBy("vendor_id", pickup_date().alias("date")).agg(
        F.count(F.lit(1)).alias("flat_rides"),
        F.count_if((diff_cents != 0) | (huge != 0)).alias("off_tariff_rides"),
        whole_sum(F.sum(diff_cents), F.sum(F.when(huge != 0, huge - flat_fare).otherwise(0.0))).alias("fare_difference"),
    )


def duration_mismatch_trips(clean_trips: DataFrame, tolerance_secs: int = 60) -> DataFrame:
    """Clean trips whose meter duration disagrees with their timestamps by more
    than ``tolerance_secs``."""
    return (
        clean_trips.where(F.col("pickup_datetime").isNotNull() & F.col("dropoff_datetime").isNotNull())
        .withColumn("clock_secs", seconds_between("pickup_datetime", "dropoff_datetime"))
        .withColumn("diff_secs", F.col("trip_time_in_secs") - F.col("clock_secs"))
        .where(F.abs(F.col("diff_secs")) > tolerance_secs)
        .select(*CLEAN_TRIP_COLUMNS, "clock_secs", "diff_secs")
    )


def _ride_filter_sql(cond: str) -> str:
    return with_rides(f"SELECT {RIDE_COLUMNS_SQL} FROM rides WHERE {cond}")


TIP_EXCEEDS_FARE_SQL = _ride_filter_sql("tip_amount > fare_amount")
SHORT_EXPENSIVE_TRIPS_SQL = _ride_filter_sql("trip_distance < 1 AND total_amount > 50")
TRAFFIC_JAM_TRIPS_SQL = _ride_filter_sql("trip_time_in_secs > 5400 AND trip_distance < 2")
HIGH_FEE_TRIPS_SQL = _ride_filter_sql("(surcharge + mta_tax) > (CAST(0.3 AS DOUBLE) * fare_amount)")

LONGEST_TRIPS_BY_WEEKDAY_SQL = with_rides(
    f"""
SELECT {RIDE_COLUMNS_SQL}, "day" FROM (
  SELECT *, dense_rank() OVER (PARTITION BY "day" ORDER BY trip_distance DESC) AS rk
  FROM (SELECT *, {DAY_SQL} AS "day" FROM rides WHERE total_amount > 0)) WHERE rk <= 3
"""
)

DURATION_DEVIATION_SQL = with_rides(
    f"""
SELECT medallion, "date", trip_time_in_secs, daily_avg_time, trip_time_in_secs - daily_avg_time AS deviation
FROM (SELECT medallion, {DATE_SQL} AS "date", trip_time_in_secs,
             AVG(trip_time_in_secs) OVER (PARTITION BY {DATE_SQL}) AS daily_avg_time FROM rides)
"""
)

FASTEST_TRIPS_SQL = with_rides(
    f"""
SELECT {RIDE_COLUMNS_SQL}, speed_mph FROM (
  SELECT *, dense_rank() OVER (ORDER BY speed_mph DESC) AS rk
  FROM (SELECT *, trip_distance / (trip_time_in_secs / 3600) AS speed_mph FROM rides
        WHERE trip_time_in_secs > 900)) WHERE rk <= 10
"""
)

PRICIEST_BY_DISTANCE_BAND_SQL = with_rides(
    f"""
SELECT {RIDE_COLUMNS_SQL}, dist_cat FROM (
  SELECT *, dense_rank() OVER (PARTITION BY dist_cat ORDER BY total_amount DESC) AS rk
  FROM (SELECT *, {DIST_CAT_SQL} AS dist_cat FROM rides)) WHERE rk = 1
"""
)

OVERLAPPING_DRIVER_TRIPS_SQL = with_rides(
    """
SELECT a.hack_license, a.medallion, a.pickup_datetime, a.dropoff_datetime, COUNT(*) AS overlaps
FROM (SELECT *, ROW_NUMBER() OVER () AS rid FROM rides) a
JOIN rides b ON a.hack_license = b.hack_license
 AND b.pickup_datetime > a.pickup_datetime AND b.pickup_datetime < a.dropoff_datetime
GROUP BY a.rid, a.hack_license, a.medallion, a.pickup_datetime, a.dropoff_datetime
"""
)

DURATION_MISMATCH_TRIPS_SQL = f"""
WITH clean_trips AS ({CLEAN_TRIPS_SQL})
SELECT *, trip_time_in_secs - clock_secs AS diff_secs FROM (
  SELECT *, CAST(date_diff('second', pickup_datetime, dropoff_datetime) AS BIGINT) AS clock_secs
  FROM clean_trips WHERE pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL)
WHERE abs(trip_time_in_secs - clock_secs) > 60
"""

DRIVER_LICENCE_SHARING_SQL = with_rides(
    """
SELECT a.hack_license, a.medallion, a.pickup_datetime, a.dropoff_datetime, COUNT(*) AS other_vehicle_rides
FROM (SELECT *, ROW_NUMBER() OVER () AS rid FROM rides) a
JOIN rides b ON a.hack_license = b.hack_license AND a.medallion <> b.medallion
 AND b.pickup_datetime > a.pickup_datetime AND b.pickup_datetime < a.dropoff_datetime
GROUP BY a.rid, a.hack_license, a.medallion, a.pickup_datetime, a.dropoff_datetime
"""
)

AIRPORT_FLAT_FARE_AUDIT_SQL = with_rides(
    f"""
SELECT vendor_id, {DATE_SQL} AS "date", COUNT(*) AS flat_rides,
       COUNT(*) FILTER (WHERE cents <> 5200) AS off_tariff_rides,
       CAST(SUM(cents - 5200) AS DOUBLE) / 100 AS fare_difference
FROM (SELECT *, CASE WHEN isnan(fare_amount) THEN NULL ELSE CAST(round(fare_amount * 100) AS BIGINT) END AS cents
      FROM rides WHERE rate_code = 2) GROUP BY 1, 2
"""
)
