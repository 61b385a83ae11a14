"""Supervised models over rides: tip, duration and card payment.

Each trains on rides picked up up to ``last_train_date`` and scores the
rides after it. Training and scoring are MLlib pipelines: the data stays
partitioned on the executors and only model coefficients or trees travel.
Trees read their training rows hundreds of times, but tell only a few ranges of
each feature apart. Rides with the same ranges are therefore counted first, and
the trees learn from one weighted row for each combination, of which there are
soon no more however many rides there are.
``limits`` clips the features it names; by default none is clipped, and labels
never are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions import card_flag
from farebox.models.features import (
    DEFAULT_LAST_TRAIN_DATE,
    Limits,
    assembler,
    categorical_stages,
    clean_number,
    range_stage,
    split_by_date,
    with_time_features,
)
from farebox.operators.materialize import materialize
from farebox.schemas import RIDE_KEYS


def _numeric(df: DataFrame, columns: list[str], limits: Limits | None) -> tuple[DataFrame, list[str]]:
    return df.withColumns({f"f_{c}": clean_number(c, limits) for c in columns}), [f"f_{c}" for c in columns]


def _fit_trees(model: Estimator, train: DataFrame, wide: list[str], narrow: list[str], typical: bool = False) -> PipelineModel:
    """Fit ``model`` to the ``label`` of all rows of ``train``, counted by their features.

    Features in ``wide`` have many values, those in ``narrow`` few. With
    ``typical`` rows with the same features count with their median label.
    """
    stage, ranges = range_stage(wide)
    ranged = stage.fit(train)
    features = [*ranges, *narrow, "f_hour", "f_dow"]
    # As plain numbers, ranges keep their order in the trees.
    rows = ranged.transform(train).withColumns({c: F.col(c).cast("int") for c in ranges})
    counted = rows.groupBy(*features, "vendor_id", "label").agg(F.count(F.lit(1)).alias("weight"))
    if typical:
        median = F.percentile("label", 0.5, F.col("weight")).alias("label")
        counted = counted.groupBy(*features, "vendor_id").agg(median, F.sum("weight").alias("weight"))
    cat_stages, cats = categorical_stages(["vendor_id"])
    learning = Pipeline(stages=cat_stages + [assembler(features + cats), model.setWeightCol("weight")])
    saved = materialize(counted.withColumn("weight", F.col("weight").cast("double")))
    # They fit in a file or two, which alone would keep only as many tasks busy.
    return PipelineModel([ranged, learning.fit(saved.repartition(train.sparkSession.sparkContext.defaultParallelism))])


def tip_amount_regression(
    rides: DataFrame, last_train_date: dt.date = DEFAULT_LAST_TRAIN_DATE, limits: Limits | None = None
) -> DataFrame:
    """Predict the tip of card rides from fare, extras, trip and time features.

    Least-squares linear regression on fare, surcharge, tax, tolls, distance,
    duration, passengers, rate code, vendor, hour and day of week; never the
    tip or the total. Card tips are close to a share of the fare, which a
    linear model captures with one distributed pass over the training rows
    (it scored better than boosted trees on held-out weeks). Returns one row
    per test ride with the true and predicted tip.
    """
    card = rides.where(
        card_flag()
        & F.col("tip_amount").isNotNull()
        & F.col("fare_amount").isNotNull()
        & F.col("surcharge").isNotNull()
        & F.col("tolls_amount").isNotNull()
    )
    df, nums = _numeric(
        with_time_features(card),
        [
            "fare_amount",
            "surcharge",
            "mta_tax",
            "tolls_amount",
            "trip_distance",
            "trip_time_in_secs",
            "passenger_count",
            "rate_code",
        ],
        limits,
    )
    cat_stages, cats = categorical_stages(["vendor_id"])
    model = LinearRegression(featuresCol="features", labelCol="label", solver="normal")
    pipe = Pipeline(stages=cat_stages + [assembler(nums + ["f_hour", "f_dow"] + cats), model])
    train, test = split_by_date(df.withColumn("label", clean_number("tip_amount")), last_train_date)
    fitted = pipe.fit(train)
    return fitted.transform(test).select(*RIDE_KEYS, "tip_amount", F.col("prediction").alias("predicted_tip"))


def trip_duration_regression(
    rides: DataFrame, last_train_date: dt.date = DEFAULT_LAST_TRAIN_DATE, seed: int = 7, limits: Limits | None = None
) -> DataFrame:
    """Predict a ride's metered duration from distance, passengers, rate, vendor and time.

    Gradient-boosted trees with absolute loss (the error measure is absolute),
    which learn the median duration of rides with the same features.
    """
    df, nums = _numeric(
        with_time_features(rides),
        ["trip_distance", "passenger_count", "rate_code"],
        limits,
    )
    model = GBTRegressor(
        featuresCol="features", labelCol="label", lossType="absolute", maxIter=40, maxDepth=5, stepSize=0.2, seed=seed
    )
    train, test = split_by_date(df.withColumn("label", F.col("trip_time_in_secs").cast("double")), last_train_date)
    fitted = _fit_trees(model, train, nums[:1], nums[1:], typical=True)
    return fitted.transform(test).select(
        *RIDE_KEYS, "trip_time_in_secs", F.col("prediction").alias("predicted_secs")
    )


def payment_type_classifier(
    rides: DataFrame, last_train_date: dt.date = DEFAULT_LAST_TRAIN_DATE, seed: int = 7, limits: Limits | None = None
) -> DataFrame:
    """Score the probability that a ride is paid by card from trip features only."""
    df, nums = _numeric(
        with_time_features(rides),
        ["trip_distance", "trip_time_in_secs", "passenger_count", "rate_code"],
        limits,
    )
    model = GBTClassifier(featuresCol="features", labelCol="label", maxIter=40, maxDepth=4, seed=seed)
    labelled = df.withColumn("is_card", card_flag()).withColumn("label", F.col("is_card").cast("double"))
    train, test = split_by_date(labelled, last_train_date)
    fitted = _fit_trees(model, train, nums[:2], nums[2:])
    return fitted.transform(test).select(
        *RIDE_KEYS, "is_card", vector_to_array("probability")[1].alias("card_probability")
    )
