"""Record layouts of the two input feeds and of the joined rides table.

Timestamps are wall-clock times without a zone (``timestamp_ntz``): the feeds
record local meter time, and keeping it zone-free means hours and dates never
shift with the session time zone.
"""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Trip feed columns in file order, with their types.
TRIP_SCHEMA = StructType(
    [
        StructField("medallion", StringType()),
        StructField("hack_license", StringType()),
        StructField("vendor_id", StringType()),
        StructField("rate_code", IntegerType()),
        StructField("store_and_fwd_flag", StringType()),
        StructField("pickup_datetime", TimestampNTZType()),
        StructField("dropoff_datetime", TimestampNTZType()),
        StructField("passenger_count", IntegerType()),
        StructField("trip_time_in_secs", IntegerType()),
        StructField("trip_distance", DoubleType()),
        StructField("pickup_longitude", DoubleType()),
        StructField("pickup_latitude", DoubleType()),
        StructField("dropoff_longitude", DoubleType()),
        StructField("dropoff_latitude", DoubleType()),
    ]
)

# Fare feed columns in file order, with their types.
FARE_SCHEMA = StructType(
    [
        StructField("medallion", StringType()),
        StructField("hack_license", StringType()),
        StructField("vendor_id", StringType()),
        StructField("pickup_datetime", TimestampNTZType()),
        StructField("payment_type", StringType()),
        StructField("fare_amount", DoubleType()),
        StructField("surcharge", DoubleType()),
        StructField("mta_tax", DoubleType()),
        StructField("tip_amount", DoubleType()),
        StructField("tolls_amount", DoubleType()),
        StructField("total_amount", DoubleType()),
    ]
)

TRIP_COLUMNS = [f.name for f in TRIP_SCHEMA.fields]
FARE_COLUMNS = [f.name for f in FARE_SCHEMA.fields]

# Trip columns that no analysis uses: the resend flag and the four coordinates.
UNUSED_TRIP_COLUMNS = [
    "store_and_fwd_flag",
    "pickup_longitude",
    "pickup_latitude",
    "dropoff_longitude",
    "dropoff_latitude",
]

CLEAN_TRIP_COLUMNS = [c for c in TRIP_COLUMNS if c not in UNUSED_TRIP_COLUMNS]

# The four columns that name one ride in both feeds.
RIDE_KEYS = ["medallion", "hack_license", "vendor_id", "pickup_datetime"]

# Column order of the rides table: keys, trip measures, fare measures.
RIDE_COLUMNS = RIDE_KEYS + [
    "rate_code",
    "dropoff_datetime",
    "passenger_count",
    "trip_time_in_secs",
    "trip_distance",
    "payment_type",
    "fare_amount",
    "surcharge",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "total_amount",
]

MONEY_COLUMNS = ["fare_amount", "surcharge", "mta_tax", "tip_amount", "tolls_amount", "total_amount"]


def ddl(schema: StructType) -> str:
    """The schema as a DDL string, e.g. for ``from_csv``."""
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)
