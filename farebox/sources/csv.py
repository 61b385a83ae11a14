"""CSV input and output.

Two kinds of CSV input are supported, parsed by the same Spark CSV parser and
the same options, so they agree field for field:

* a folder of headered CSV files (``read_csv_folder``), read with
  ``spark.read.csv``; and
* a table of CSV *lines* -- ``file_name, line_no, line`` -- such as a landing
  table that captured raw files line by line (``parse_csv_lines``), parsed with
  ``from_csv``.

Fields bind to the declared schema by position; header names are ignored.
Empty fields become null, a field that does not parse as its column's type
becomes null while the record survives, short records are padded with nulls
and extra fields are dropped. Numbers must not carry spaces (numeric fields
are read as text and converted by pattern, stricter than Spark's own number
parsing), ``NaN`` is a double NaN and timestamps must be
``yyyy-MM-dd HH:mm:ss``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, IntegerType, LongType, StringType, StructField, StructType

from farebox.schemas import ddl

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Reader options shared by the file reader and the line parser.
CSV_READ_OPTIONS = {
    "mode": "PERMISSIVE",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "nanValue": "NaN",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "maxCharsPerColumn": "-1",
    "maxColumns": "1000000",  # extra fields are dropped, but the parser must get past them
}


# Numbers as written in the files: optional sign, digits, optional fraction and
# exponent, nothing around them. Spark's own CSV reader would also accept
# padded (" 2"), suffixed ("2.5d") and hexadecimal forms.
INTEGER_TEXT = r"^[+-]?[0-9]+$"
DECIMAL_TEXT = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"

_NUMERIC = (IntegerType, LongType, DoubleType, FloatType)


def _as_text(schema: StructType) -> StructType:
    """The schema with numeric columns read as text, to be converted strictly."""
    return StructType(
        [StructField(f.name, StringType()) if isinstance(f.dataType, _NUMERIC) else f for f in schema.fields]
    )


def _strict_number(text: Column, data_type) -> Column:
    if isinstance(data_type, (IntegerType, LongType)):
        return F.when(text.rlike(INTEGER_TEXT), text.try_cast(data_type))
    return F.when(text == F.lit("NaN"), F.lit(float("nan")).cast(data_type)).when(
        text.rlike(DECIMAL_TEXT), text.try_cast(data_type)
    )


def _typed(df: DataFrame, schema: StructType, prefix: str = "") -> DataFrame:
    cols = []
    for f in schema.fields:
        c = F.col(f"{prefix}{f.name}")
        cols.append((_strict_number(c, f.dataType) if isinstance(f.dataType, _NUMERIC) else c).alias(f.name))
    return df.select(*cols)


def read_csv_folder(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a folder of headered CSV files with a fixed, positional schema."""
    raw = spark.read.schema(_as_text(schema)).options(header="true", **CSV_READ_OPTIONS).csv(path)
    return _typed(raw, schema)


def parse_csv_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse a table of CSV lines into typed records.

    ``lines`` has ``file_name``, ``line_no`` (1-based) and ``line``. Line 1 of
    each file is its header and is skipped whatever it says; empty lines give
    no record; every other line gives one record, repeats included. Parsing
    is a per-row expression, so it runs in parallel over any partitioning of
    the lines and needs no shuffle.
    """
    parsed = F.from_csv(F.col("line"), ddl(_as_text(schema)), CSV_READ_OPTIONS)
    records = lines.where((F.col("line_no") != 1) & (F.col("line") != "")).select(parsed.alias("r"))
    return _typed(records, schema, prefix="r.")


# A quoted field from its opening quote to its closing one, or to the line's end if that is missing.
_QUOTED = r'(^|,)"(?:[^"\\]++|\\.)*+(?:"|$)'


def field_count(line: Column) -> Column:
    """The number of fields of a CSV line. Commas inside a quoted field separate nothing."""
    bare = F.regexp_replace(line, _QUOTED, "$1")
    return F.length(bare) - F.length(F.replace(bare, F.lit(","), F.lit(""))) + 1


def damaged_csv_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """The CSV lines from which ``parse_csv_lines`` loses data, unchanged, with the ``reason``.

    A line is ``short`` or ``long`` if it has fewer or more fields than the schema,
    and ``unreadable`` if a field that is not empty does not parse as its column's
    type; the first that applies is given. Headers and empty lines are no damage,
    and neither are values that parse but make no sense. Returns ``file_name,
    line_no, reason, line``, repeated lines included.
    """
    text = StructType([StructField(f.name, StringType()) for f in schema.fields])
    # Only lines with the right number of fields need a look at their values.
    whole = F.when(F.col("fields") == len(schema), F.col("line"))
    options = CSV_READ_OPTIONS | {"maxColumns": str(len(schema) + 1)}
    parsed = (
        lines.where((F.col("line_no") != 1) & (F.col("line") != ""))
        .withColumn("fields", field_count(F.col("line")))
        .withColumns({"written": F.from_csv(whole, ddl(text), options), "read": F.from_csv(whole, ddl(_as_text(schema)), options)})
    )

    def lost(field: StructField) -> Column:
        value = F.col(f"read.{field.name}")
        value = _strict_number(value, field.dataType) if isinstance(field.dataType, _NUMERIC) else value
        return F.col(f"written.{field.name}").isNotNull() & value.isNull()

    fields = F.col("fields")
    unreadable = reduce(lambda a, b: a | b, [lost(f) for f in schema.fields if not isinstance(f.dataType, StringType)], F.lit(False))
    reason = F.when(fields < len(schema), "short").when(fields > len(schema), "long").when(unreadable, "unreadable")
    return parsed.select("file_name", "line_no", reason.alias("reason"), "line").where("reason IS NOT NULL")


def write_result_csv(df: DataFrame, path: str, single_file: bool = False, replace: bool = False) -> None:
    """Write a result as headered CSV to the folder ``path``.

    An existing folder is an error unless the caller asks to ``replace`` its
    contents. Each task writes its own part file with its own header line, so
    the write stays parallel at any size. ``single_file`` funnels the result
    through one task into one file -- only for results known to be small.
    Wall-clock timestamps are written in the same ``yyyy-MM-dd HH:mm:ss``
    form the reader accepts.
    """
    if single_file:
        df = df.coalesce(1)
    (
        df.write.mode("overwrite" if replace else "errorifexists")
        .option("header", "true")
        .option("timestampNTZFormat", TIMESTAMP_FORMAT)
        .option("dateFormat", "yyyy-MM-dd")
        .csv(path)
    )


def read_result_csv(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read back a folder written by ``write_result_csv``."""
    reader = spark.read.options(header="true", **CSV_READ_OPTIONS)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)
