"""Which amounts a tariff charged, day by day."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions import pickup_date
from farebox.plans.sql import with_all_rides

AIRPORT_RATE_CODE = 2


def flat_fare_by_date(rides: DataFrame, rate_code: int = AIRPORT_RATE_CODE) -> DataFrame:
    """The fare charged on most rides of a flat-fare tariff on each pickup date, the larger one on a tie.

    Amounts are counted before the largest count is taken, so a date's rides are
    spread over all tasks. Rides whose fare is null or NaN are left out.
    """
    amounts = (
        rides.where((F.col("rate_code") == rate_code) & F.col("fare_amount").isNotNull() & ~F.isnan("fare_amount"))
        .groupBy(pickup_date().alias("date"), "fare_amount")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    usual = F.max(F.struct("n", "fare_amount"))
    return amounts.groupBy("date").agg(
        usual["fare_amount"].alias("flat_fare"), F.sum("n").alias("rides"), usual["n"].alias("rides_at_flat_fare")
    )


def level_periods(values: Sequence[float]) -> list[tuple[int, int]]:
    """Cut a series into periods of lasting levels: the first index of each and the one after its last.

    The cut minimises the squared distances of all values from their period's mean
    plus a penalty per cut, which grows with the series' noise (half the mean
    squared step between neighbours, at least 0.01) and the logarithm of its length.
    Among equally good cuts it takes the fewest, then the earliest.
    """
    n = len(values)
    if n < 2:
        return [(0, n)] if n else []
    x = np.asarray(values, dtype=float)
    penalty = 4 * np.log(n) * max(np.mean(np.diff(x) ** 2) / 2, 0.01)
    x = x - x.mean()  # keeps the squares small and so exact
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (x, x * x))
    same = 1e-9 * (1 + squares[-1])  # costs closer than this differ by rounding only
    # The best cuts of the first j values: their cost, and where periods begin.
    cost, begins = np.zeros(n + 1), [()]
    for j in range(1, n + 1):
        i = np.arange(j)
        total = cost[:j] + squares[j] - squares[:j] - (sums[j] - sums[:j]) ** 2 / (j - i) + np.where(i > 0, penalty, 0.0)
        cost[j] = total.min()
        equal = np.flatnonzero(total <= cost[j] + same)
        begins.append(min(((*begins[k], int(k)) for k in equal), key=lambda b: (len(b), b)))
    return list(zip(begins[n], (*begins[n][1:], n)))


def _shifts_of_series(series: pd.DataFrame) -> pd.DataFrame:
    series = series.sort_values("date", ignore_index=True)
    rows = [
        (series.vendor_id[0], series.rate_code[0], series.date[a], series.date[b - 1], b - a, series.fare[a:b].mean())
        for a, b in level_periods(series.fare)
    ]
    return pd.DataFrame(rows, columns=["vendor_id", "rate_code", "from_date", "to_date", "days", "level"])


def fare_level_shifts(rides: DataFrame) -> DataFrame:
    """Periods in which a vendor charged a tariff at one lasting level, told from the median fare of each date.

    Rides are reduced to one median per vendor, tariff and date first, so a series
    that one task cuts has at most as many entries as the calendar has dates.
    Rides without a tariff or with a null, NaN or infinite fare are left out.
    """
    fare = F.col("fare_amount")
    medians = (
        rides.where(F.col("rate_code").isNotNull() & (F.abs(fare) < float("inf")))
        .groupBy("vendor_id", "rate_code", pickup_date().alias("date"))
        .agg(F.median("fare_amount").alias("fare"))
    )
    return medians.groupBy("vendor_id", "rate_code").applyInPandas(
        _shifts_of_series, "vendor_id string, rate_code int, from_date date, to_date date, days long, level double"
    )


FLAT_FARE_BY_DATE_SQL = with_all_rides(
    """
, amounts AS (
  SELECT CAST(pickup_datetime AS DATE) AS "date", fare_amount, COUNT(*) AS n FROM rides
  WHERE rate_code = 2 AND fare_amount IS NOT NULL AND NOT isnan(fare_amount) GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY "date" ORDER BY n DESC, fare_amount DESC) AS place,
                  SUM(n) OVER (PARTITION BY "date") AS total FROM amounts)
SELECT "date", fare_amount AS flat_fare, CAST(total AS BIGINT) AS rides, n AS rides_at_flat_fare FROM ranked WHERE place = 1
"""
)
