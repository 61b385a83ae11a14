"""Streaming jobs over the trip and fare tables of a folder.

Each job reads the tables as streams, runs until everything that has arrived
is processed, and returns the output table. Output and checkpoints live in a
run folder under the session's checkpoint folder named after the job and its
inputs, so running a job again over the same inputs resumes from its saved
progress: it neither loses nor repeats rows. A table that was replaced counts
as another input, and the job starts afresh.
"""

from __future__ import annotations

import hashlib
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from farebox.schemas import FARE_SCHEMA, RIDE_COLUMNS, TRIP_SCHEMA
from farebox.sources.locations import checkpoint_root
from farebox.sources.tables import table_path
from farebox.streaming import pipeline
from farebox.streaming.ride_join import RideWriter, record_stream, rides_table
from farebox.streaming.sessions import ShiftWriter, current_shifts
from farebox.streaming.sinks import ChangelogWriter, latest_by_key, start_append, start_changelog
from farebox.streaming.sources import first_delivery, parquet_stream, table_stream


def run_folder(spark: SparkSession, job: str, *inputs: str) -> str:
    digest = hashlib.sha1("\n".join(inputs).encode()).hexdigest()[:16]
    return posixpath.join(checkpoint_root(spark), "stream-runs", job, digest)


def _tables_folder(spark: SparkSession, job: str, data_dir: str, *tables: str) -> str:
    """The run folder of a job for the present deliveries of its tables."""
    return run_folder(spark, job, data_dir, *(first_delivery(spark, table_path(data_dir, t)) for t in tables))


def _trips(spark: SparkSession, data_dir: str, files_per_batch: int | None) -> DataFrame:
    return table_stream(spark, data_dir, "trip_data", TRIP_SCHEMA, files_per_batch)


def _fares(spark: SparkSession, data_dir: str, files_per_batch: int | None) -> DataFrame:
    return table_stream(spark, data_dir, "fare_data", FARE_SCHEMA, files_per_batch)


def run_clean_trips(spark: SparkSession, trips: DataFrame, folder: str) -> DataFrame:
    start_append(pipeline.clean_trip_stream(trips), posixpath.join(folder, "out"), posixpath.join(folder, "checkpoint")).awaitTermination()
    return spark.read.parquet(posixpath.join(folder, "out"))


def start_rides_join(trips: DataFrame, fares: DataFrame, folder: str, available_now: bool = True) -> StreamingQuery:
    """Keep the rides table of ``folder`` complete as records of both feeds arrive."""
    return start_changelog(
        record_stream(trips, fares), RideWriter(folder), posixpath.join(folder, "progress"), "append", available_now
    )


def read_rides(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(rides_table(folder)).select(*RIDE_COLUMNS)


def run_rides_join(spark: SparkSession, trips: DataFrame, fares: DataFrame, folder: str) -> DataFrame:
    """Run the streaming ride join in ``folder``; returns the rides table."""
    start_rides_join(trips, fares, folder).awaitTermination()
    return read_rides(spark, folder)


def rides_table_stream(spark: SparkSession, rides_folder: str) -> DataFrame:
    """The rides written by ``run_rides_join`` as a stream."""
    return parquet_stream(spark, rides_table(rides_folder), spark.read.parquet(rides_table(rides_folder)).schema)


def run_hourly_vendor_counts(spark: SparkSession, rides_folder: str, folder: str) -> DataFrame:
    log = posixpath.join(folder, "changelog")
    q = start_changelog(
        pipeline.hourly_vendor_counts(rides_table_stream(spark, rides_folder)), ChangelogWriter(log), posixpath.join(folder, "checkpoint")
    )
    q.awaitTermination()
    return latest_by_key(spark, log, ["vendor_id", "time_hr"])


def run_payment_revenue(spark: SparkSession, rides_folder: str, folder: str) -> DataFrame:
    """Keep the revenue per payment type current from the streamed rides; returns the current totals."""
    log = posixpath.join(folder, "revenue")
    rides = rides_table_stream(spark, rides_folder)
    start_changelog(rides, pipeline.RevenueWriter(log), posixpath.join(folder, "progress"), "append").awaitTermination()
    return pipeline.current_revenue(spark, log)


def run_driver_sessions(spark: SparkSession, rides_folder: str, folder: str, gap_hours: float = 6) -> DataFrame:
    """Keep each driver's shifts current from the streamed rides; returns the current shifts."""
    log = posixpath.join(folder, "shifts")
    rides = rides_table_stream(spark, rides_folder)
    start_changelog(rides, ShiftWriter(log, gap_hours), posixpath.join(folder, "progress"), "append").awaitTermination()
    return current_shifts(spark, log, gap_hours)


# Jobs over a folder of tables ------------------------------------------------

def stream_clean_trips(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    folder = _tables_folder(spark, "stream_clean_trips", data_dir, "trip_data")
    return run_clean_trips(spark, _trips(spark, data_dir, files_per_batch), folder)


def _rides_folder(spark: SparkSession, data_dir: str, files_per_batch: int | None) -> str:
    folder = _tables_folder(spark, "stream_rides_join", data_dir, "trip_data", "fare_data")
    run_rides_join(spark, _trips(spark, data_dir, files_per_batch), _fares(spark, data_dir, files_per_batch), folder)
    return folder


def stream_rides_join(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    return read_rides(spark, _rides_folder(spark, data_dir, files_per_batch))


def stream_hourly_vendor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    rides = _rides_folder(spark, data_dir, None)
    return run_hourly_vendor_counts(spark, rides, _tables_folder(spark, "stream_hourly_vendor_counts", data_dir, "trip_data", "fare_data"))


def stream_payment_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    rides = _rides_folder(spark, data_dir, None)
    return run_payment_revenue(spark, rides, _tables_folder(spark, "stream_payment_revenue", data_dir, "trip_data", "fare_data"))


def stream_driver_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    rides = _rides_folder(spark, data_dir, None)
    return run_driver_sessions(spark, rides, _tables_folder(spark, "stream_driver_sessions", data_dir, "trip_data", "fare_data"))
