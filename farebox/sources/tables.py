"""Reading the record tables from a folder of Parquet tables.

A folder holds one Parquet table per feed, named ``<table>.parquet``. Only the
columns a plan uses are read: Spark prunes the projection and pushes filters
into the Parquet scan.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from farebox.schemas import FARE_SCHEMA, TRIP_SCHEMA

# Layout of a table of raw CSV lines.
CSV_LINES_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("line", StringType()),
    ]
)


def table_path(data_dir: str, name: str) -> str:
    return posixpath.join(data_dir.rstrip("/"), f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str, schema: StructType | None = None) -> DataFrame:
    """A table of the folder. With a declared ``schema`` no job is needed to
    infer one from the file footers, and the columns are read by name."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_trip_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trip feed, columns in feed order."""
    return read_table(spark, data_dir, "trip_data", TRIP_SCHEMA)


def read_fare_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fare feed, columns in feed order."""
    return read_table(spark, data_dir, "fare_data", FARE_SCHEMA)


def read_next_trip_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trip feed's next delivery."""
    return read_table(spark, data_dir, "trip_data_next", TRIP_SCHEMA)


def read_next_fare_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fare feed's next delivery."""
    return read_table(spark, data_dir, "fare_data_next", FARE_SCHEMA)


def read_csv_lines(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of raw CSV lines (``file_name, line_no, line``)."""
    return read_table(spark, data_dir, name, CSV_LINES_SCHEMA)
