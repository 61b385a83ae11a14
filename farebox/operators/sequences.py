"""Ordered scans per key that stay balanced when one key is huge.

A window partitioned by a key sends every row of that key to one task. Keys
here are drivers and vehicles, and one placeholder driver licence can carry a
large share of all records, so a plain ``Window.partitionBy(driver)`` would
funnel that share through a single task.

The helpers below cut each key's timeline into buckets (calendar dates by
default). The window runs per (key, bucket), which spreads a hot key over as
many tasks as it has buckets, and a small per-(key, bucket) summary -- one
row per key and date -- carries state across bucket boundaries. The summary
grows with the calendar span, not with the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.operators.materialize import materialize

_BUCKET = "_bucket"


def running_sum(
    df: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    order: Sequence[str | Column],
    value: str,
    out: str,
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows of the same ``keys`` up
    to and including this one in ``order``.

    ``bucket`` must be monotone in ``order`` (a row in an earlier bucket always
    comes first) and never null, e.g. the date or the minute of the ordering
    timestamp.
    Computed as a running sum within each (keys, bucket) plus the total of all
    earlier buckets of the key. The input feeds both parts, so it is saved
    once (``materialize``) rather than computed twice.
    """
    keys = list(keys)
    df = materialize(df.withColumn(_BUCKET, bucket))
    within = Window.partitionBy(*keys, _BUCKET).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = df.withColumn("_local_sum", F.sum(value).over(within))
    totals = df.groupBy(*keys, _BUCKET).agg(F.sum(value).alias("_bucket_sum"))
    before = Window.partitionBy(*keys).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys,
        _BUCKET,
        F.coalesce(F.sum("_bucket_sum").over(before), F.lit(0)).alias("_offset"),
    )
    return (
        local.join(offsets, [*keys, _BUCKET])
        .withColumn(out, F.col("_local_sum") + F.col("_offset"))
        .drop("_local_sum", "_offset", _BUCKET)
    )


def neighbour_times(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    bucket: Column | None = None,
    unique: bool = False,
) -> DataFrame:
    """Distinct (keys, time) pairs with the previous and next distinct time of
    the same key: columns ``keys..., time_col, prev_time, next_time``.

    Null times are ignored. ``bucket`` defaults to the calendar date of the
    time; it must be monotone in time. With ``unique`` the input already has
    one row per (keys, time); it is then not de-duplicated and all its other
    columns are kept.
    """
    keys = list(keys)
    t = F.col(time_col)
    points = df.where(t.isNotNull())
    if not unique:
        points = points.select(*keys, time_col).distinct()
    points = materialize(points.withColumn(_BUCKET, bucket if bucket is not None else F.to_date(t)))
    within = Window.partitionBy(*keys, _BUCKET).orderBy(time_col)
    local = points.withColumn("_prev", F.lag(t).over(within)).withColumn("_next", F.lead(t).over(within))
    edges = points.groupBy(*keys, _BUCKET).agg(F.min(t).alias("_first"), F.max(t).alias("_last"))
    across = Window.partitionBy(*keys).orderBy(_BUCKET)
    edges = edges.select(
        *keys,
        _BUCKET,
        F.lag("_last").over(across).alias("_prev_bucket"),
        F.lead("_first").over(across).alias("_next_bucket"),
    )
    carried = [c for c in points.columns if c not in (*keys, time_col, _BUCKET)]
    return local.join(edges, [*keys, _BUCKET]).select(
        *keys,
        time_col,
        *carried,
        F.coalesce("_prev", "_prev_bucket").alias("prev_time"),
        F.coalesce("_next", "_next_bucket").alias("next_time"),
    )


def count_before(
    points: DataFrame,
    queries: DataFrame,
    keys: Sequence[str],
    time_col: str,
    weight: str,
    out: str,
    inclusive: bool = False,
) -> DataFrame:
    """For each distinct (keys, time) of ``queries``, the sum of ``weight`` over
    ``points`` of the same keys whose time is earlier (or not later, with
    ``inclusive``).

    An as-of aggregate without pairing rows: points and queries are merged into
    one timeline and a bucketed running sum is read off at the query rows.
    Both inputs are reduced to distinct (keys, time) first; null times are
    ignored on both sides.
    """
    keys = list(keys)
    pts = (
        points.where(F.col(time_col).isNotNull())
        .groupBy(*keys, time_col)
        .agg(F.sum(weight).alias("_w"))
        .withColumn("_kind", F.lit(1))
    )
    qs = (
        queries.select(*keys, time_col)
        .where(F.col(time_col).isNotNull())
        .distinct()
        .withColumn("_w", F.lit(0).cast(pts.schema["_w"].dataType))
        # Queries sort before points at the same time for "earlier", after for "not later".
        .withColumn("_kind", F.lit(2 if inclusive else 0))
    )
    timeline = pts.unionByName(qs)
    summed = running_sum(
        timeline,
        keys,
        F.to_date(time_col),
        [F.col(time_col), F.col("_kind")],
        "_w",
        "_acc",
    )
    return summed.where(F.col("_kind") != 1).select(*keys, time_col, F.col("_acc").alias(out))
