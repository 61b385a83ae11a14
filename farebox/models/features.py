"""Feature columns shared by the ride models.

Features come only from what is known when a ride starts or is metered; each
model states which it may use. Nulls, NaNs and infinite values become 0 with an
indicator-free fill. Values are used as they are unless the caller gives
limits for them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.ml.feature import OneHotEncoder, QuantileDiscretizer, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions import day_of_week, hour_of_day, pickup_date

# Default split: train on pickups up to this date, test on later ones.
DEFAULT_LAST_TRAIN_DATE = dt.date(2013, 1, 24)

#: Ranges that trees tell apart in a feature of many values, each with an equal share of the rows.
RANGES = 32


#: Lowest and highest value of feature columns; values beyond are set to the limit.
Limits = Mapping[str, tuple[float, float]]


def clean_number(c: str, limits: Limits | None = None) -> Column:
    """A numeric column as double, null, NaN and infinite values as 0, clipped only if ``limits`` names it."""
    v = F.col(c).cast("double")
    v = F.when(F.abs(v) < float("inf"), v).otherwise(0.0)
    if limits and c in limits:
        lo, hi = limits[c]
        v = F.least(F.greatest(v, F.lit(float(lo))), F.lit(float(hi)))
    return v


def with_time_features(rides: DataFrame) -> DataFrame:
    return rides.withColumn("f_hour", hour_of_day().cast("double")).withColumn("f_dow", day_of_week().cast("double"))


def split_by_date(df: DataFrame, last_train_date: dt.date = DEFAULT_LAST_TRAIN_DATE) -> tuple[DataFrame, DataFrame]:
    d = pickup_date()
    return df.where(d <= F.lit(last_train_date)), df.where(d > F.lit(last_train_date))


def categorical_stages(cols: list[str]) -> tuple[list, list[str]]:
    """Index and one-hot encode string columns; unseen values get their own slot."""
    stages, outs = [], []
    for c in cols:
        idx = StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep", stringOrderType="alphabetAsc")
        enc = OneHotEncoder(inputCol=f"{c}_idx", outputCol=f"{c}_vec", handleInvalid="keep")
        stages += [idx, enc]
        outs.append(f"{c}_vec")
    return stages, outs


def assembler(inputs: list[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=inputs, outputCol="features", handleInvalid="keep")


def range_stage(cols: list[str]) -> tuple[QuantileDiscretizer, list[str]]:
    """Number the ranges of columns with many values, as trees would do."""
    outs = [f"{c}_range" for c in cols]
    return QuantileDiscretizer(numBuckets=RANGES, inputCols=cols, outputCols=outs, handleInvalid="keep"), outs
