"""A saved rides table that takes deliveries of trip and fare records as they come.

A delivery can hold records that were delivered before, and late records for
earlier dates: a trip in one delivery may pair with a fare in another. The store
therefore keeps the clean records that have no partner yet beside the rides,
which hold all others. As rides pair records of equal keys, a merge needs only
the delivered records and the saved ones of the same keys. These are shuffled
once, which both finds repeats and pairs trips with fares.

What a merge adds is written to a version folder of its own, and earlier folders
are never changed or removed. A version counts once its last part, the list of
its rides by date, is complete, so a merge that stops halfway leaves the table
as it was, and running it again adds everything. Records and rides are
partitioned by pickup date: a merge reads earlier records only of the dates that
its delivery has.

One merge runs at a time; one that finds another version at its end fails.
"""

from __future__ import annotations

import posixpath
import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions import money_sum, pickup_date
from farebox.operators.cleaning import trim_column_names, valid_fare, valid_trip
from farebox.operators.materialize import materialize
from farebox.plans.sql import money_sum as money_sum_sql
from farebox.plans.sql import over_both_deliveries, with_rides
from farebox.schemas import CLEAN_TRIP_COLUMNS, FARE_COLUMNS, FARE_SCHEMA, RIDE_COLUMNS, RIDE_KEYS, TRIP_SCHEMA

_VERSION = re.compile(r"version-(\d+)")
_FIELDS = {f.name: f.dataType.simpleString() for f in [*TRIP_SCHEMA.fields, *FARE_SCHEMA.fields]}
_COLUMNS = {"trips": CLEAN_TRIP_COLUMNS, "fares": FARE_COLUMNS, "rides": RIDE_COLUMNS}

#: Bits of the map of delivered keys (8 MB).
KEY_BITS = 1 << 26


def _folders(spark: SparkSession, folder: str) -> dict[int, bool]:
    """The numbers of all versions in ``folder``, and whether each is complete."""
    root = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files = root.getFileSystem(spark._jsc.hadoopConfiguration())
    names = [status.getPath().getName() for status in files.listStatus(root)] if files.exists(root) else []
    numbers = [int(found[1]) for found in map(_VERSION.fullmatch, names) if found]
    done = lambda n: spark._jvm.org.apache.hadoop.fs.Path(_part(folder, n, "dates") + "/_SUCCESS")
    return {n: files.exists(done(n)) for n in numbers}


def _part(folder: str, version: int, name: str) -> str:
    return posixpath.join(folder, f"version-{version:06d}", name)


def versions(spark: SparkSession, folder: str) -> list[int]:
    """The complete versions of the table in ``folder``, in order."""
    return sorted(n for n, complete in _folders(spark, folder).items() if complete)


def _read(spark: SparkSession, folder: str, name: str, upto: list[int]) -> DataFrame:
    """Records or rides of the given versions, with their ``date`` and ``version``."""
    schema = ", ".join(f"{c} {_FIELDS[c]}" for c in _COLUMNS[name])
    if not upto:
        return spark.createDataFrame([], f"{schema}, date date, version int")
    read = lambda n: spark.read.schema(f"{schema}, date date").parquet(_part(folder, n, name)).withColumn("version", F.lit(n))
    return reduce(DataFrame.unionByName, map(read, upto))


def read_saved_rides(spark: SparkSession, folder: str, version: int | None = None) -> DataFrame:
    """The rides table as of its last complete version, or of an earlier ``version``."""
    known = versions(spark, folder)
    return _read(spark, folder, "rides", [n for n in known if version is None or n <= version]).select(*RIDE_COLUMNS)


def _write(rows: DataFrame, path: str) -> None:
    """Write rows by pickup date."""
    rows.withColumn("date", pickup_date()).write.partitionBy("date").parquet(path)


def _saved_records(spark: SparkSession, folder: str, name: str, upto: list[int]) -> DataFrame:
    """The trips or fares of earlier deliveries with their ``date``; one in several rides is repeated."""
    rows = _read(spark, folder, name, upto).select(*_COLUMNS[name], "date")
    return rows.unionAll(_read(spark, folder, "rides", upto).select(*_COLUMNS[name], "date"))


def _with_keys_of(saved: DataFrame, delivered: DataFrame) -> DataFrame:
    """The ``saved`` records whose ride key occurs in ``delivered``, and few others.

    Delivered keys set bits in a map of fixed size, which all tasks get, so saved
    records are filtered where they lie.
    """
    bit = F.pmod(F.xxhash64(*RIDE_KEYS), F.lit(KEY_BITS))
    keys = delivered.groupBy(F.bitmap_bucket_number(bit).alias("_bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("_bits"))
    at = F.bitmap_bit_position(bit)
    byte = F.conv(F.hex(F.substring("_bits", (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    marked = saved.withColumn("_bucket", F.bitmap_bucket_number(bit)).join(F.broadcast(keys), "_bucket")
    return marked.where(F.getbit(byte, (at % 8).cast("int")) == 1).select(*saved.columns)


def _changes(spark: SparkSession, folder: str, known: list[int], trips: DataFrame, fares: DataFrame) -> DataFrame:
    """What a delivery adds to the versions ``known``: new rides, and new trips and fares without partner.

    ``part`` names the part of the version that a row belongs to.
    """
    delivered = {
        "trips": trim_column_names(trips).select(*CLEAN_TRIP_COLUMNS).where(valid_trip()),
        "fares": trim_column_names(fares).select(*FARE_COLUMNS).where(valid_fare()),
    }
    delivered = {name: rows.dropna(subset=RIDE_KEYS).withColumn("date", pickup_date()) for name, rows in delivered.items()}
    saved = {name: _saved_records(spark, folder, name, known) for name in delivered} if known else {}
    if saved:
        keys = delivered["trips"].select("date", *RIDE_KEYS).unionAll(delivered["fares"].select("date", *RIDE_KEYS))
        dates = keys.select("date").distinct()  # bounded by the calendar, as are those of the saved records
        saved_dates = saved["trips"].select("date").unionAll(saved["fares"].select("date")).distinct()
        late = keys.join(F.broadcast(saved_dates), "date", "left_semi")
        saved = {name: _with_keys_of(rows.join(F.broadcast(dates), "date", "left_semi"), late) for name, rows in saved.items()}

    def distinct_records(name: str) -> DataFrame:
        rows = delivered[name].withColumn("_new", F.lit(True))
        if saved:
            rows = rows.unionByName(saved[name].withColumn("_new", F.lit(False)))
        return rows.repartition(*RIDE_KEYS).groupBy(*_COLUMNS[name]).agg(F.min("_new").alias(f"_new_{name}"))

    records = distinct_records("trips").join(distinct_records("fares"), RIDE_KEYS, "full_outer")
    part = F.when(F.col("_new_fares").isNull(), "trips").when(F.col("_new_trips").isNull(), "fares").otherwise("rides")
    new = F.greatest("_new_trips", "_new_fares")  # of the one that is there, or of either
    return records.where(new).select(*RIDE_COLUMNS, part.alias("part"))


def merge_delivery(spark: SparkSession, folder: str, trips: DataFrame, fares: DataFrame) -> int | None:
    """Add a delivery of raw trip and fare records to the rides table in ``folder``.

    Afterwards the table holds exactly the rides of all deliveries together.
    Returns the new version's number, or None if the delivery had nothing new,
    which leaves the folder as it is. The first delivery makes the table.
    Records with a null in their ride key can never pair and are not kept.
    """
    present = _folders(spark, folder)
    known = sorted(n for n, complete in present.items() if complete)
    version = max(present, default=0) + 1

    changes = materialize(_changes(spark, folder, known, trips, fares))
    if changes.isEmpty():
        return None
    for name, columns in _COLUMNS.items():
        _write(changes.where(F.col("part") == name).select(*columns), _part(folder, version, name))
    if versions(spark, folder) != known:
        raise RuntimeError(f"another delivery was merged into {folder} meanwhile; merge this one again")
    counts = _read(spark, folder, "rides", [version]).groupBy("date").agg(F.count(F.lit(1)).alias("rides"))
    counts.write.parquet(_part(folder, version, "dates"))
    return version


def rides_gained(spark: SparkSession, folder: str, since: int) -> DataFrame:
    """For each pickup date of the table: its rides up to version ``since``, those added later, and the revenue of all."""
    rides = _read(spark, folder, "rides", versions(spark, folder))
    return rides.groupBy("date").agg(
        F.count_if(F.col("version") <= since).alias("rides_before"),
        F.count_if(F.col("version") > since).alias("rides_added"),
        money_sum("total_amount").alias("revenue"),
    )


#: The gains of the second of two deliveries, from a rebuild over the first and over both.
RIDES_GAINED_SQL = f"""
WITH before AS ({with_rides('SELECT CAST(pickup_datetime AS DATE) AS "date", COUNT(*) AS n FROM rides GROUP BY 1')}),
after AS ({over_both_deliveries(with_rides(f'''SELECT CAST(pickup_datetime AS DATE) AS "date", COUNT(*) AS n,
  {money_sum_sql("total_amount")} AS revenue FROM rides GROUP BY 1'''))})
SELECT a."date", COALESCE(b.n, 0) AS rides_before, a.n - COALESCE(b.n, 0) AS rides_added, a.revenue
FROM after a LEFT JOIN before b ON a."date" = b."date"
"""
