"""How well models that learnt from one period predict the next one."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions import card_flag, pickup_date
from farebox.models import demand_models, rides_models
from farebox.operators.materialize import materialize


def _mean_error(rows: DataFrame, truth: str, prediction: str | Column, squared: bool = False) -> Column:
    error = F.col(truth) - (F.col(prediction) if isinstance(prediction, str) else prediction)
    return F.sqrt(F.avg(error * error)) if squared else F.avg(F.abs(error))


def next_period_errors(
    rides: DataFrame, start: dt.date, split: dt.date, end: dt.date, vendors: tuple[str, ...] = ("CMT", "VTS")
) -> DataFrame:
    """Train the ride models and the demand forecast on ``[start, split)`` and test them on ``[split, end)``.

    Returns a row for each ``model`` with ``test_rows``, its ``error`` and the
    ``baseline_error`` of a simple guess: the mean tip (root-mean-square error),
    the median duration (mean absolute error), one probability for all (one minus
    the area under the ROC curve) and the count four weeks earlier (mean absolute
    error). All measures are exact and worked out where the data lie. Without test
    rows the errors are null.
    """
    rides = materialize(rides.where((pickup_date() >= F.lit(start)) & (pickup_date() < F.lit(end))))
    last_train_date = split - dt.timedelta(days=1)
    train = rides.where(pickup_date() < F.lit(split))
    spark, found = rides.sparkSession, []

    def measured(model: str, rows: DataFrame, error: Column, baseline: Column) -> None:
        found.append((model, *rows.agg(F.count(F.lit(1)), error, baseline).first()))

    eligible = train.where(card_flag() & F.col("fare_amount").isNotNull() & F.col("surcharge").isNotNull() & F.col("tolls_amount").isNotNull())
    usual_tip = F.lit(eligible.agg(F.avg("tip_amount")).first()[0]).cast("double")
    tips = rides_models.tip_amount_regression(rides, last_train_date)
    measured("tip_amount_regression", tips, *[_mean_error(tips, "tip_amount", p, squared=True) for p in ("predicted_tip", usual_tip)])

    usual_secs = F.lit(train.agg(F.median("trip_time_in_secs")).first()[0]).cast("double")
    times = rides_models.trip_duration_regression(rides, last_train_date)
    measured("trip_duration_regression", times, *[_mean_error(times, "trip_time_in_secs", p) for p in ("predicted_secs", usual_secs)])

    scores = materialize(
        rides_models.payment_type_classifier(rides, last_train_date).select(F.col("is_card").cast("double").alias("label"), "card_probability")
    )
    # Without bins the curve has a point for each different score.
    area = BinaryClassificationEvaluator(rawPredictionCol="card_probability", labelCol="label", numBins=0)
    n = scores.count()
    found.append(("payment_type_classifier", n, 1 - area.evaluate(scores) if n else None, 0.5 if n else None))

    midnight = lambda day: dt.datetime.combine(day, dt.time())
    forecast = demand_models.hourly_demand_forecast(rides, vendors, midnight(start), midnight(end), midnight(split))
    counts = demand_models.hourly_counts_filled(rides, list(vendors), midnight(start), midnight(end))
    before = counts.select("vendor_id", (F.col("time_hr") + F.expr("INTERVAL 28 DAYS")).alias("time_hr"), F.col("rides").alias("before"))
    hours = forecast.join(before, ["vendor_id", "time_hr"], "left")
    measured("hourly_demand_forecast", hours, *[_mean_error(hours, "rides", p) for p in ("forecast", "before")])
    return spark.createDataFrame(found, "model string, test_rows long, error double, baseline_error double")
