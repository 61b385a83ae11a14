"""Ready-to-run jobs: each reads a folder of Parquet tables and returns a lazy DataFrame.

A job takes ``(spark, data_dir)``: ``data_dir`` holds ``trip_data.parquet``
and ``fare_data.parquet`` (and, for the CSV jobs, ``trip_csv.parquet`` and
``fare_csv.parquet``, tables of raw CSV lines). The job builds the plan; the
caller decides how to run it (``write``, ``collect``, ``count``).
"""

from __future__ import annotations

import datetime as dt
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.models import demand_models, missing_fares, next_period, rides_models
from farebox.operators import cleaning
from farebox.operators.materialize import materialize
from farebox.plans import approx, charts, demand, dispatch, fleet, occupancy, outliers, quality, recovery, release, report, revenue
from farebox.plans import rides as rides_plan
from farebox.plans import summaries, tariffs, zones
from farebox.schemas import FARE_SCHEMA, TRIP_SCHEMA
from farebox.sources import rides_store
from farebox.sources.csv import damaged_csv_lines, parse_csv_lines, read_csv_folder, read_result_csv
from farebox.sources.csv import write_result_csv as write_csv
from farebox.sources.locations import new_run_folder
from farebox.sources.tables import read_csv_lines, read_fare_data, read_next_fare_data, read_next_trip_data, read_trip_data


def load_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rides table built from the trip and fare tables of ``data_dir`` (lazy)."""
    return rides_plan.build_rides(read_trip_data(spark, data_dir), read_fare_data(spark, data_dir))


def load_all_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rides of both deliveries together (lazy)."""
    return rides_plan.build_rides(
        read_trip_data(spark, data_dir).unionByName(read_next_trip_data(spark, data_dir)),
        read_fare_data(spark, data_dir).unionByName(read_next_fare_data(spark, data_dir)),
    )


def saved_rides(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """The rides table, or only ``columns`` of it, computed once and saved to the checkpoint folder.

    For analyses that read rides more than once (a key list and the rides it
    selects, several results of one chart set, model fitting and scoring):
    without it every read would redo the cleaning and the join.
    """
    return materialize(load_rides(spark, data_dir).select(*(columns or "*")))


# Preparation ---------------------------------------------------------------

def clean_trip_data(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_trips(read_trip_data(spark, data_dir))


def clean_fare_data(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_fares(read_fare_data(spark, data_dir))


def build_rides_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_rides(spark, data_dir)


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return rides_plan.stage_row_counts(read_trip_data(spark, data_dir), read_fare_data(spark, data_dir))


def scan_trip_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_csv_lines(read_csv_lines(spark, data_dir, "trip_csv"), TRIP_SCHEMA)


def scan_fare_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_csv_lines(read_csv_lines(spark, data_dir, "fare_csv"), FARE_SCHEMA)


def quarantine_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines of both CSV feeds from which loading loses data, with the reason, to be repaired and sent again."""
    damaged = [
        damaged_csv_lines(read_csv_lines(spark, data_dir, f"{feed}_csv"), schema).select(F.lit(feed).alias("feed"), "*")
        for feed, schema in (("trip", TRIP_SCHEMA), ("fare", FARE_SCHEMA))
    ]
    return damaged[0].unionByName(damaged[1])


def merge_next_delivery(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Save the rides of the first delivery, merge the next one, and report what each pickup date gained.

    The table is kept in ``table_dir``, or in a new folder under the output root.
    Deliveries that it has already are merged without effect.
    """
    folder = table_dir or posixpath.join(new_run_folder(spark, "merge_next_delivery"), "rides")
    rides_store.merge_delivery(spark, folder, read_trip_data(spark, data_dir), read_fare_data(spark, data_dir))
    before = max(rides_store.versions(spark, folder), default=0)
    rides_store.merge_delivery(spark, folder, read_next_trip_data(spark, data_dir), read_next_fare_data(spark, data_dir))
    return rides_store.rides_gained(spark, folder, since=before)


def recover_split_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides whose trip and fare disagree by a second or in the spelling of an id."""
    return recovery.recover_split_rides(unmatched_trips(spark, data_dir), orphan_fares(spark, data_dir))


# The 24 analyses -------------------------------------------------------------

def weekend_busy_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.weekend_busy_hours(load_rides(spark, data_dir))


def avg_total_by_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.avg_total_by_passengers(load_rides(spark, data_dir))


def longest_trips_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return outliers.longest_trips_by_weekday(load_rides(spark, data_dir))


def duration_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    return outliers.duration_deviation(saved_rides(spark, data_dir, "medallion", "pickup_datetime", "trip_time_in_secs"))


def tip_exceeds_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    return outliers.tip_exceeds_fare(load_rides(spark, data_dir))


def vendor_peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.vendor_peak_hour(load_rides(spark, data_dir))


def revenue_by_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.revenue_by_payment_type(load_rides(spark, data_dir))


def zero_tip_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.zero_tip_drivers(load_rides(spark, data_dir))


def cost_per_mile(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.cost_per_mile(load_rides(spark, data_dir))


def driver_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.driver_running_total(saved_rides(spark, data_dir, "hack_license", "pickup_datetime", "total_amount"))


def short_expensive_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return outliers.short_expensive_trips(load_rides(spark, data_dir))


def daily_avg_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.daily_avg_change(load_rides(spark, data_dir))


def tip_by_tolls(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.tip_by_tolls(load_rides(spark, data_dir))


def fastest_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return outliers.fastest_trips(load_rides(spark, data_dir))


def distance_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.distance_band_counts(load_rides(spark, data_dir))


def priciest_by_distance_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return outliers.priciest_by_distance_band(load_rides(spark, data_dir))


def traffic_jam_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return outliers.traffic_jam_trips(load_rides(spark, data_dir))


def card_share_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.card_share_by_day(load_rides(spark, data_dir))


def busy_vehicle_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.busy_vehicle_averages(load_rides(spark, data_dir))


def top_drivers_best_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.top_drivers_best_trips(saved_rides(spark, data_dir))


def high_fee_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return outliers.high_fee_trips(load_rides(spark, data_dir))


def hourly_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.hourly_moving_average(load_rides(spark, data_dir))


def multi_vehicle_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.multi_vehicle_drivers(load_rides(spark, data_dir))


def rising_earnings_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.rising_earnings_drivers(load_rides(spark, data_dir))


# Join pieces ---------------------------------------------------------------

def daily_card_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.daily_card_counts(load_rides(spark, data_dir))


def top_driver_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.top_driver_rides(saved_rides(spark, data_dir))


# Data quality --------------------------------------------------------------

def unmatched_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.unmatched_trips(read_trip_data(spark, data_dir), read_fare_data(spark, data_dir))


def orphan_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.orphan_fares(read_trip_data(spark, data_dir), read_fare_data(spark, data_dir))


def rejected_trip_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.rejected_trips(read_trip_data(spark, data_dir))


def rejected_fare_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.rejected_fares(read_fare_data(spark, data_dir))


def duplicate_key_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_key_fares(read_fare_data(spark, data_dir))


def fare_total_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.fare_total_mismatch(read_fare_data(spark, data_dir))


def column_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.column_null_profile(
        {"trip_data": read_trip_data(spark, data_dir), "fare_data": read_fare_data(spark, data_dir)}
    )


def resent_trip_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.resent_trip_records(read_trip_data(spark, data_dir))


def vendor_clock_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.vendor_clock_skew(cleaning.clean_trips(read_trip_data(spark, data_dir)))


def duration_mismatch_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return outliers.duration_mismatch_trips(cleaning.clean_trips(read_trip_data(spark, data_dir)))


# Daily and hourly views ----------------------------------------------------

def driver_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.driver_daily_summary(load_rides(spark, data_dir))


def vehicle_daily_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.vehicle_daily_utilization(load_rides(spark, data_dir))


def vendor_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.vendor_daily_kpis(load_rides(spark, data_dir))


def hourly_demand_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.hourly_demand_filled(load_rides(spark, data_dir))


def daily_revenue_7day(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.daily_revenue_7day(load_rides(spark, data_dir))


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.weekday_hour_profile(load_rides(spark, data_dir))


def tip_rate_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.tip_rate_by_hour(load_rides(spark, data_dir))


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.revenue_rollup(load_rides(spark, data_dir))


def daily_top_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.daily_top_drivers(load_rides(spark, data_dir))


def fare_percentiles_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.fare_percentiles_by_band(load_rides(spark, data_dir))


def driver_tip_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.driver_tip_profile(load_rides(spark, data_dir))


# Sequences over drivers and vehicles ---------------------------------------

def driver_shift_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.driver_shift_sessions(load_rides(spark, data_dir))


def vehicle_idle_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.vehicle_idle_gaps(load_rides(spark, data_dir))


def overlapping_driver_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return outliers.overlapping_driver_trips(load_rides(spark, data_dir))


def driver_licence_sharing(spark: SparkSession, data_dir: str) -> DataFrame:
    return outliers.driver_licence_sharing(load_rides(spark, data_dir))


def airport_flat_fare_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return outliers.airport_flat_fare_audit(load_rides(spark, data_dir))


def airport_flat_fare_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The airport flat fare in force on each pickup date of both deliveries."""
    return tariffs.flat_fare_by_date(load_all_rides(spark, data_dir))


def hourly_vehicle_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    return occupancy.hourly_vehicle_occupancy(load_rides(spark, data_dir))


def rising_earnings_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.rising_earnings_streaks(load_rides(spark, data_dir))


def driver_vehicle_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.driver_vehicle_components(load_rides(spark, data_dir))


# Charts and the batch report -----------------------------------------------

def bar_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return charts.bar_chart_series(saved_rides(spark, data_dir))


def line_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return charts.line_chart_series(saved_rides(spark, data_dir, "vendor_id", "hack_license", "pickup_datetime", "payment_type", "total_amount"))


def write_result_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None, replace: bool = False) -> DataFrame:
    """Write the weekend busy hours to a CSV folder and return what the folder holds.

    Without ``out_dir`` the folder is a new run folder under the output root.
    """
    folder = out_dir or posixpath.join(new_run_folder(spark, "write_result_csv"), "weekend_busy_hours")
    result = demand.weekend_busy_hours(load_rides(spark, data_dir))
    write_csv(result, folder, replace=replace)
    return read_result_csv(spark, folder, result.schema)


def csv_folder_report(
    spark: SparkSession, trip_dir: str, fare_dir: str, out_dir: str | None = None, replace: bool = False
) -> DataFrame:
    """The whole batch from two folders of headered CSV files (trips and fares).

    Same as ``taxi_batch_report`` but reading the files directly.
    """
    folder = out_dir or new_run_folder(spark, "csv_folder_report")
    rides = rides_plan.build_rides(read_csv_folder(spark, trip_dir, TRIP_SCHEMA), read_csv_folder(spark, fare_dir, FARE_SCHEMA))
    return report.run_report(spark, rides, folder, replace=replace)


def taxi_batch_report(spark: SparkSession, data_dir: str, out_dir: str | None = None, replace: bool = False) -> DataFrame:
    """Parse the raw CSV line tables, build rides and write all 24 analyses as CSV.

    Runs the writes eagerly; returns one (result_name, row_count) row per
    analysis. Without ``out_dir`` the folders go to a new run folder under the
    output root; with ``replace`` existing analysis folders in ``out_dir`` are
    replaced.
    """
    folder = out_dir or new_run_folder(spark, "taxi_batch_report")
    rides = report.rides_from_csv_lines(read_csv_lines(spark, data_dir, "trip_csv"), read_csv_lines(spark, data_dir, "fare_csv"))
    return report.run_report(spark, rides, folder, replace=replace)


# Tariffs -------------------------------------------------------------------

def fare_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """From when to when each vendor charged each tariff at a lasting level, over both deliveries."""
    return tariffs.fare_level_shifts(load_all_rides(spark, data_dir))


# Places --------------------------------------------------------------------

def located_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean trips with pickup and dropoff positions in the city (lazy)."""
    return zones.located_trips(read_trip_data(spark, data_dir))


def zone_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and their median duration between city zones, by hour of day."""
    return zones.zone_travel_times(located_trips(spark, data_dir))


def pickup_hot_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where and in which hours pickups cluster far beyond chance."""
    return zones.pickup_hot_spots(located_trips(spark, data_dir))


def nearest_free_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each pickup, the nearest other vehicle that stood free at that moment."""
    return dispatch.nearest_free_vehicle(read_trip_data(spark, data_dir), materialize(located_trips(spark, data_dir)))


def release_anonymous_rides(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write rides for outside use, without ids and no more exact than five drivers share, and return the written table.

    ``out_dir`` must not exist yet; without it the table goes to a new run folder.
    """
    folder = out_dir or posixpath.join(new_run_folder(spark, "release_anonymous_rides"), "rides")
    released = release.release_anonymous_rides(
        zones.located_trips(read_trip_data(spark, data_dir), partition_by_ride_key=True),
        cleaning.clean_fares(read_fare_data(spark, data_dir), partition_by_ride_key=True),
    )
    released.write.parquet(folder)
    return spark.read.schema(released.schema).parquet(folder)


def driver_peak_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """The longest time each driver carried passengers within any 24 hours."""
    return occupancy.driver_peak_workload(load_rides(spark, data_dir))


# Approximate answers and sampling ------------------------------------------

def approx_fare_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_fare_percentiles(load_rides(spark, data_dir))


def approx_distinct_drivers_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_drivers_daily(load_rides(spark, data_dir))


def approx_zero_tip_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_zero_tip_drivers(saved_rides(spark, data_dir, "hack_license", "tip_amount"))


def stratified_ride_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.stratified_ride_sample(saved_rides(spark, data_dir))


def rolling_active_fleet(spark: SparkSession, data_dir: str, summary_dir: str | None = None) -> DataFrame:
    """Rides, drivers, vehicles and totals of the 7 and 28 days to each date, from one saved summary per date.

    The summaries are written to ``summary_dir``, which must not exist yet, or to a
    new run folder; ``summaries.rolling_activity`` answers other periods from them.
    """
    folder = summary_dir or posixpath.join(new_run_folder(spark, "rolling_active_fleet"), "summaries")
    summaries.daily_summaries(load_all_rides(spark, data_dir)).write.parquet(folder)
    return summaries.rolling_activity(spark.read.schema(summaries.SUMMARY_SCHEMA).parquet(folder))


# Models --------------------------------------------------------------------

def tip_amount_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    return rides_models.tip_amount_regression(saved_rides(spark, data_dir))


def trip_duration_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    return rides_models.trip_duration_regression(saved_rides(spark, data_dir))


def payment_type_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    return rides_models.payment_type_classifier(saved_rides(spark, data_dir))


def hourly_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand_models.hourly_demand_forecast(load_rides(spark, data_dir))


def pickup_zone_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand_models.pickup_zone_clusters(read_trip_data(spark, data_dir))


def fare_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand_models.fare_anomaly_scores(saved_rides(spark, data_dir))


def estimate_missing_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated fares of the trips that came without one, beside what the next delivery has for them."""
    estimated = missing_fares.estimate_fares(load_rides(spark, data_dir), unmatched_trips(spark, data_dir))
    return missing_fares.with_delivered_fares(estimated, read_next_fare_data(spark, data_dir))


def next_month_model_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the models that learnt from January 2013 predict February, against simple guesses."""
    months = dt.date(2013, 1, 1), dt.date(2013, 2, 1), dt.date(2013, 3, 1)
    return next_period.next_period_errors(load_all_rides(spark, data_dir), *months)
