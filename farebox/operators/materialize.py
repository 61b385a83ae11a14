"""Saving an intermediate result that several branches of a plan read.

When one DataFrame feeds several branches (a window and an aggregate that are
joined back, or several analyses of one rides table), Spark recomputes it per
branch: each branch prunes different columns, so their shuffles are not
reused. ``materialize`` computes it once and saves it as Parquet in the
session's shared checkpoint folder. Every branch then reads only the columns
it needs from the saved files, and the lineage is cut there, so a lost
executor costs a re-read rather than a recomputation.

Callers select the columns they need first: everything passed in is written.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame

from farebox.sources.locations import new_shared_folder


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` now, save it to the shared folder and return a DataFrame over the saved copy.

    The files are removed when the session's JVM ends.
    """
    spark = df.sparkSession
    path = posixpath.join(new_shared_folder(spark), "rows")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
