"""Demand forecast, pickup zones and fare anomaly scores."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions import day_of_week, hour_of_day, hour_start
from farebox.models.features import Limits, assembler, categorical_stages, clean_number, with_time_features
from farebox.operators.cleaning import valid_trip
from farebox.operators.materialize import materialize
from farebox.schemas import CLEAN_TRIP_COLUMNS, RIDE_KEYS

# Default forecast set-up: the hours of January 2013, forecasting from 2013-01-25.
DEFAULT_RANGE_START = dt.datetime(2013, 1, 1)
DEFAULT_RANGE_END = dt.datetime(2013, 2, 1)
DEFAULT_FORECAST_START = dt.datetime(2013, 1, 25)

# Default area of pickup positions (the city and its airports), in degrees.
CITY_LONGITUDE = (-74.30, -73.65)
CITY_LATITUDE = (40.45, 41.00)


def hourly_counts_filled(
    rides: DataFrame, vendors: list[str], start: dt.datetime, end: dt.datetime
) -> DataFrame:
    """Rides per vendor and clock hour on the full hour grid [start, end), empty hours 0."""
    counts = (
        rides.where(F.col("vendor_id").isin(*vendors))
        .groupBy("vendor_id", hour_start().alias("time_hr"))
        .agg(F.count(F.lit(1)).alias("rides"))
    )
    spark = rides.sparkSession
    grid = spark.createDataFrame([(v,) for v in vendors], "vendor_id string").select(
        "vendor_id",
        F.explode(
            F.sequence(
                F.lit(start).cast("timestamp_ntz"),
                F.lit(end - dt.timedelta(hours=1)).cast("timestamp_ntz"),
                F.expr("INTERVAL 1 HOUR"),
            )
        ).alias("time_hr"),
    )
    return grid.join(counts, ["vendor_id", "time_hr"], "left").select(
        "vendor_id", "time_hr", F.coalesce("rides", F.lit(0)).cast("long").alias("rides")
    )


def hourly_demand_forecast(
    rides: DataFrame,
    vendors: tuple[str, ...] = ("CMT", "VTS"),
    range_start: dt.datetime = DEFAULT_RANGE_START,
    range_end: dt.datetime = DEFAULT_RANGE_END,
    forecast_start: dt.datetime = DEFAULT_FORECAST_START,
) -> DataFrame:
    """Forecast rides per vendor and hour from ``forecast_start`` to the range end.

    A seasonal profile: the forecast for a vendor, day of week and hour of day
    is the median of that slot's counts over the weeks before
    ``forecast_start`` (the median ignores a one-off holiday week), scaled by
    the ratio of the last training week's volume to the profile's volume.
    Everything is a grouped aggregate over the hour grid.
    """
    filled = materialize(
        hourly_counts_filled(rides, list(vendors), range_start, range_end)
        .withColumn("_dow", day_of_week("time_hr"))
        .withColumn("_hour", hour_of_day("time_hr"))
    )
    cutoff = F.lit(forecast_start).cast("timestamp_ntz")
    train = filled.where(F.col("time_hr") < cutoff)
    profile = train.groupBy("vendor_id", "_dow", "_hour").agg(
        F.percentile("rides", 0.5).alias("_typical")
    )
    last_week = train.where(F.col("time_hr") >= F.lit(forecast_start - dt.timedelta(days=7)).cast("timestamp_ntz"))
    scale = (
        last_week.join(profile, ["vendor_id", "_dow", "_hour"])
        .groupBy("vendor_id")
        .agg(F.try_divide(F.sum("rides"), F.sum("_typical")).alias("_scale"))
    )
    test = filled.where(F.col("time_hr") >= cutoff)
    return (
        test.join(profile, ["vendor_id", "_dow", "_hour"], "left")
        .join(scale, "vendor_id", "left")
        .select(
            "vendor_id",
            "time_hr",
            "rides",
            (F.coalesce("_typical", F.lit(0.0)) * F.coalesce("_scale", F.lit(1.0))).alias("forecast"),
        )
    )


def pickup_zone_clusters(
    trips: DataFrame,
    zones: int = 12,
    seed: int = 7,
    longitude: tuple[float, float] = CITY_LONGITUDE,
    latitude: tuple[float, float] = CITY_LATITUDE,
) -> DataFrame:
    """Group pickup positions of valid trips into ``zones`` zones with k-means.

    Uses the raw trip records, which still carry coordinates. Records that differ
    only in coordinates or the resend flag are one trip, with a position in the
    area if any of them has one. Trips without a position between the limits of
    ``longitude`` and ``latitude`` (0.0, swapped or far-off values) belong to no
    zone. Returns one row per zone: its centre, number of pickups and their
    share, the mean distance and duration of trips starting there, and, the
    same in each row, how many trips belong to no zone.
    """
    lon, lat = F.col("pickup_longitude"), F.col("pickup_latitude")
    inside = F.when(lon.between(*longitude) & lat.between(*latitude), F.struct("pickup_longitude", "pickup_latitude"))
    placed = materialize(
        trips.where(valid_trip())
        .groupBy(*CLEAN_TRIP_COLUMNS)
        .agg(F.min(inside).alias("position"))
        .select("trip_distance", "trip_time_in_secs", "position.*")
    )
    located = placed.where(lon.isNotNull())
    unplaced = placed.agg(F.count_if(lon.isNull()).alias("pickups_outside"))
    vec = VectorAssembler(inputCols=["pickup_longitude", "pickup_latitude"], outputCol="features")
    km = KMeans(k=zones, seed=seed, featuresCol="features", predictionCol="zone", maxIter=30)
    model = Pipeline(stages=[vec, km]).fit(located)
    assigned = model.transform(located)
    summary = assigned.groupBy("zone").agg(
        F.avg("pickup_longitude").alias("center_longitude"),
        F.avg("pickup_latitude").alias("center_latitude"),
        F.count(F.lit(1)).alias("pickups"),
        F.avg(F.when(~F.isnan("trip_distance"), F.col("trip_distance"))).alias("avg_distance"),
        F.avg("trip_time_in_secs").alias("avg_trip_secs"),
    )
    total = summary.agg(F.sum("pickups").alias("_all")).withColumn("_one", F.lit(1))
    return (
        summary.withColumn("_one", F.lit(1))
        .join(F.broadcast(total), "_one")
        .join(F.broadcast(unplaced.withColumn("_one", F.lit(1))), "_one")
        .select(
            F.col("zone").cast("int").alias("zone"),
            "center_longitude",
            "center_latitude",
            "pickups",
            (F.col("pickups") / F.col("_all")).alias("pickup_share"),
            "avg_distance",
            "avg_trip_secs",
            "pickups_outside",
        )
    )


def fare_anomaly_scores(rides: DataFrame, limits: Limits | None = None) -> DataFrame:
    """Score each ride by how far its fare is from what its distance, duration
    and time predict.

    A Huber-loss linear model of the metered fare on distance, duration, rate
    code, vendor, hour and day of week gives an expected fare; the score is the
    absolute residual over a robust spread (1.4826 x the median absolute
    residual, per rate code). Scores above 3 are unusual; a missing fare
    scores null. ``limits`` clips the features it names; by default none is.
    """
    df = with_time_features(rides)
    df = (
        df.withColumn("f_distance", clean_number("trip_distance", limits))
        .withColumn("f_secs", clean_number("trip_time_in_secs", limits))
        .withColumn("f_rate", F.coalesce(F.col("rate_code").cast("string"), F.lit("none")))
    )
    fare_ok = F.col("fare_amount").isNotNull() & ~F.isnan("fare_amount")
    cat_stages, cats = categorical_stages(["f_rate", "vendor_id"])
    lr = LinearRegression(featuresCol="features", labelCol="label", loss="huber", maxIter=50, regParam=0.0)
    pipe = Pipeline(stages=cat_stages + [assembler(["f_distance", "f_secs", "f_hour", "f_dow"] + cats), lr])
    model = pipe.fit(df.where(fare_ok).withColumn("label", F.col("fare_amount")))
    scored = model.transform(df).withColumn(
        "residual", F.when(fare_ok, F.col("fare_amount") - F.col("prediction"))
    )
    spread = scored.groupBy("f_rate").agg(
        (F.percentile_approx(F.abs("residual"), 0.5, 10_000) * 1.4826).alias("_spread")
    )
    return scored.join(F.broadcast(spread), "f_rate", "left").select(
        *RIDE_KEYS,
        "fare_amount",
        "trip_distance",
        "trip_time_in_secs",
        F.col("prediction").alias("expected_fare"),
        F.try_divide(F.abs("residual"), F.greatest("_spread", F.lit(0.01))).alias("anomaly_score"),
    )
