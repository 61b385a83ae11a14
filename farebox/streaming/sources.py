"""Streaming sources over Parquet table folders."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farebox.sources.tables import table_path


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(p).isDirectory()


def parquet_stream(
    spark: SparkSession, path: str, schema: StructType, files_per_batch: int | None = None
) -> DataFrame:
    """A stream of the rows of the Parquet files arriving under ``path``.

    ``path`` is a folder that receives files, or a single file (then read
    through its folder with a file-name filter). ``files_per_batch`` caps the
    files taken per micro-batch.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if _is_dir(spark, path):
        return reader.parquet(path)
    folder, name = posixpath.split(path.rstrip("/"))
    return reader.option("pathGlobFilter", name).parquet(folder)


def first_delivery(spark: SparkSession, path: str) -> str:
    """Names the oldest file under ``path`` by its location, time and size.

    Files that arrive later leave it as it is; replacing the file or the whole
    folder changes it.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    return str(files.agg(F.min(F.struct(F.unix_micros("modificationTime"), "path", "length"))).first()[0])


def table_stream(
    spark: SparkSession, data_dir: str, name: str, schema: StructType, files_per_batch: int | None = None
) -> DataFrame:
    return parquet_stream(spark, table_path(data_dir, name), schema, files_per_batch)
