"""The ride join over trips and fares that keep arriving.

Both feeds are read as one stream. Every record that was seen is kept in a saved
Parquet table, which takes a small part of the disk that keyed state stores need
for whole records. A micro-batch appends its records to that table as they are,
and its new rides, those with a new trip or a new fare, to the rides table. One
shuffle by ride key finds the first batch of each record and its partners. Of
a long table only records with a ride key of this batch take part, unless the
batch is very large. However late a record repeats or its partner arrives, no ride
is lost or written twice.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from farebox.operators.cleaning import valid_fare, valid_trip
from farebox.operators.joins import join_rides
from farebox.schemas import CLEAN_TRIP_COLUMNS, FARE_COLUMNS, FARE_SCHEMA, RIDE_COLUMNS, RIDE_KEYS, TRIP_SCHEMA
from farebox.streaming.sinks import batch_folder, publish

_FARE_ONLY = [c for c in FARE_COLUMNS if c not in RIDE_KEYS]
RECORD_SCHEMA = StructType(
    [TRIP_SCHEMA[c] for c in CLEAN_TRIP_COLUMNS]
    + [FARE_SCHEMA[c] for c in _FARE_ONLY]
    + [StructField("batch_id", LongType()), StructField("feed", StringType())]
)


#: Saved bytes of a batch whose hashed ride keys are sent to all executors, at most: about a million records.
MAX_SENT = 16 << 20
#: Saved bytes of all records from which on this takes less time than pairing all of them again.
MIN_TABLE = 16 << 20


def record_stream(trips: DataFrame, fares: DataFrame) -> DataFrame:
    """The valid records of both feeds that have a whole ride key; others can never pair."""
    whole_key = F.lit(True)
    for key in RIDE_KEYS:
        whole_key &= F.col(key).isNotNull()
    trips = trips.select(*CLEAN_TRIP_COLUMNS, F.lit("trip").alias("feed")).where(valid_trip() & whole_key)
    fares = fares.select(*FARE_COLUMNS, F.lit("fare").alias("feed")).where(valid_fare() & whole_key)
    return trips.unionByName(fares, allowMissingColumns=True)


def rides_table(folder: str) -> str:
    """The Parquet table of rides that ``RideWriter(folder)`` appends to."""
    return posixpath.join(folder, "out")


def _first_seen(records: DataFrame, feed: str, columns: list[str]) -> DataFrame:
    """The distinct records of a feed, each with the first batch that had it."""
    of_feed = records.where(F.col("feed") == feed).select(*columns, "batch_id")
    return of_feed.repartition(*RIDE_KEYS).groupBy(*columns).agg(F.min("batch_id").alias(f"_{feed}_batch"))


def _size(spark: SparkSession, folder: str) -> int:
    """The bytes of all files in a folder."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).getContentSummary(path).getLength()


def _with_keys_of_batch(records: DataFrame, batch_id: int) -> DataFrame:
    """``records`` without most of those whose ride key does not occur in the batch.

    A new ride has a record of the batch, and copies of a record have the same
    key, so the others cannot change what the batch adds.
    """
    hashed = F.xxhash64(*RIDE_KEYS)
    keys = records.where(F.col("batch_id") == batch_id).select(hashed.alias("_key"))
    return records.withColumn("_key", hashed).join(F.broadcast(keys), "_key", "left_semi").drop("_key")


class RideWriter:
    """``foreachBatch`` function adding a batch of ``record_stream`` to the tables in ``folder``.

    Each table gets a batch as one folder, whole or not at all. What a batch adds
    depends only on its records and on earlier batches, so one that is run again
    after a stop completes what is missing.
    """

    def __init__(self, folder: str):
        self.folder = folder

    def _records(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(RECORD_SCHEMA).parquet(posixpath.join(self.folder, "records"))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, table = batch.sparkSession, posixpath.join(self.folder, "records")
        seen = batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
        publish(seen, batch_folder(table, batch_id), "feed")

        records = self._records(spark).where(F.col("batch_id") <= batch_id)
        if batch_id > 0 and _size(spark, table) >= MIN_TABLE and _size(spark, batch_folder(table, batch_id)) <= MAX_SENT:
            records = _with_keys_of_batch(records, batch_id)
        trips, fares = _first_seen(records, "trip", CLEAN_TRIP_COLUMNS), _first_seen(records, "fare", FARE_COLUMNS)
        rides = join_rides(trips, fares, "_trip_batch", "_fare_batch")
        new = F.greatest("_trip_batch", "_fare_batch") == batch_id
        publish(rides.where(new).select(*RIDE_COLUMNS), batch_folder(rides_table(self.folder), batch_id))
