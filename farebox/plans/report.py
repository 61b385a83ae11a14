"""The whole batch: raw CSV lines in, 24 CSV result folders out."""

from __future__ import annotations

import posixpath
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators.materialize import materialize
from farebox.plans import demand, fleet, outliers, revenue
from farebox.plans.rides import build_rides
from pyspark.sql.types import StringType, StructField, StructType

from farebox.schemas import FARE_SCHEMA, TRIP_SCHEMA
from farebox.sources.csv import parse_csv_lines, read_result_csv, write_result_csv

# Counting needs no column values; a one-column schema avoids inferring one.
_ANY_LINE = StructType([StructField("_first", StringType())])

# The 24 analyses of the report, in report order, with default parameters.
ANALYSES: dict[str, Callable[[DataFrame], DataFrame]] = {
    "weekend_busy_hours": demand.weekend_busy_hours,
    "avg_total_by_passengers": revenue.avg_total_by_passengers,
    "longest_trips_by_weekday": outliers.longest_trips_by_weekday,
    "duration_deviation": outliers.duration_deviation,
    "tip_exceeds_fare": outliers.tip_exceeds_fare,
    "vendor_peak_hour": revenue.vendor_peak_hour,
    "revenue_by_payment_type": revenue.revenue_by_payment_type,
    "zero_tip_drivers": fleet.zero_tip_drivers,
    "cost_per_mile": revenue.cost_per_mile,
    "driver_running_total": fleet.driver_running_total,
    "short_expensive_trips": outliers.short_expensive_trips,
    "daily_avg_change": revenue.daily_avg_change,
    "tip_by_tolls": revenue.tip_by_tolls,
    "fastest_trips": outliers.fastest_trips,
    "distance_band_counts": demand.distance_band_counts,
    "priciest_by_distance_band": outliers.priciest_by_distance_band,
    "traffic_jam_trips": outliers.traffic_jam_trips,
    "card_share_by_day": revenue.card_share_by_day,
    "busy_vehicle_averages": fleet.busy_vehicle_averages,
    "top_drivers_best_trips": fleet.top_drivers_best_trips,
    "high_fee_trips": outliers.high_fee_trips,
    "hourly_moving_average": demand.hourly_moving_average,
    "multi_vehicle_drivers": fleet.multi_vehicle_drivers,
    "rising_earnings_drivers": fleet.rising_earnings_drivers,
}


def rides_from_csv_lines(trip_lines: DataFrame, fare_lines: DataFrame) -> DataFrame:
    """Rides built from tables of raw CSV lines of both feeds."""
    return build_rides(parse_csv_lines(trip_lines, TRIP_SCHEMA), parse_csv_lines(fare_lines, FARE_SCHEMA))


def run_report(spark: SparkSession, rides: DataFrame, out_dir: str, replace: bool = False) -> DataFrame:
    """Write every analysis of ``rides`` to ``out_dir/<name>`` as headered CSV.

    Folders that already exist are an error unless ``replace`` is set, in which
    case each is replaced by this run's result.

    ``rides`` is saved once to the session's checkpoint folder, which
    cuts its lineage: the 24 writes read the saved table, and a lost executor
    costs a re-read, not a re-parse and re-join. Returns one row per analysis
    with the number of data rows now in its folder, counted from the files.
    """
    saved = materialize(rides)
    counts = []
    for name, analysis in ANALYSES.items():
        folder = posixpath.join(out_dir, name)
        write_result_csv(analysis(saved), folder, replace=replace)
        counts.append(
            read_result_csv(spark, folder, _ANY_LINE).agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("result_name"), "row_count"
            )
        )
    return reduce(DataFrame.unionByName, counts)
