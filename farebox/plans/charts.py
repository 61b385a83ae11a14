"""Chart-ready series: results reduced to (chart, x, y) points on the cluster.

Only the points leave Spark -- never a whole result -- so a plotting tool on
one machine receives at most a few dozen rows per chart.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.plans import demand, fleet, revenue
from farebox.plans.sql import rides_body, with_rides

BAR_LIMIT = 20

# Bar charts: result name -> (analysis, x column, y column, order of the first rows or None).
# An order is a list of (column, ascending) pairs; None means "y descending, then x
# ascending". The two results with an order of their own keep it.
BAR_CHARTS: dict[str, tuple[Callable[[DataFrame], DataFrame], str, str, list[tuple[str, bool]] | None]] = {
    "weekend_busy_hours": (demand.weekend_busy_hours, "hour", "count", [("count", False), ("hour", True)]),
    "avg_total_by_passengers": (revenue.avg_total_by_passengers, "passenger_count", "avg_total", [("passenger_count", True)]),
    "vendor_peak_hour": (revenue.vendor_peak_hour, "vendor_id", "total_revenue", None),
    "revenue_by_payment_type": (revenue.revenue_by_payment_type, "payment_type", "total_revenue", None),
    "zero_tip_drivers": (fleet.zero_tip_drivers, "hack_license", "count", None),
    "cost_per_mile": (revenue.cost_per_mile, "vendor_id", "avg_cost_per_mile", None),
    "tip_by_tolls": (revenue.tip_by_tolls, "has_tolls", "avg_tip", None),
    "distance_band_counts": (demand.distance_band_counts, "dist_cat", "count", None),
    "busy_vehicle_averages": (fleet.busy_vehicle_averages, "medallion", "avg_daily_rev", None),
}

# Line charts: result name -> (analysis, time column, y column).
LINE_CHARTS: dict[str, tuple[Callable[[DataFrame], DataFrame], str, str]] = {
    "driver_running_total": (fleet.driver_running_total, "pickup_datetime", "running_total"),
    "daily_avg_change": (revenue.daily_avg_change, "date", "avg_daily"),
    "card_share_by_day": (revenue.card_share_by_day, "date", "crd_percent"),
    "hourly_moving_average": (demand.hourly_moving_average, "time_hr", "moving_avg_3h"),
}


def bar_series(
    result: DataFrame, chart: str, x: str, y: str, order: list[tuple[str, bool]] | None = None, limit: int = BAR_LIMIT
) -> DataFrame:
    """The first ``limit`` rows of a result in ``order`` (default y descending,
    then x ascending), reduced to one mean ``y`` per distinct ``x``."""
    order = order or [(y, False), (x, True)]
    head = result.orderBy(*[F.col(c).asc() if up else F.col(c).desc() for c, up in order]).limit(limit)
    return head.groupBy(x).agg(F.avg(y).alias("y")).select(
        F.lit(chart).alias("chart"), F.col(x).cast("string").alias("x"), "y"
    )


def line_series(result: DataFrame, chart: str, x: str, y: str) -> DataFrame:
    """One mean ``y`` per time point of a result; dates become their midnight."""
    return result.groupBy(F.col(x).cast("timestamp_ntz").alias("x")).agg(F.avg(y).alias("y")).select(
        F.lit(chart).alias("chart"), "x", "y"
    )


def bar_chart_series(rides: DataFrame) -> DataFrame:
    """Points of the nine bar charts."""
    parts = [bar_series(fn(rides), name, x, y, order) for name, (fn, x, y, order) in BAR_CHARTS.items()]
    return reduce(DataFrame.unionByName, parts)


def line_chart_series(rides: DataFrame) -> DataFrame:
    """Points of the four line charts, in time order within each chart."""
    parts = [line_series(fn(rides), name, x, y) for name, (fn, x, y) in LINE_CHARTS.items()]
    return reduce(DataFrame.unionByName, parts).orderBy("chart", "x")


def _bar_sql() -> str:
    sources = {
        "weekend_busy_hours": demand.WEEKEND_BUSY_HOURS_SQL,
        "avg_total_by_passengers": revenue.AVG_TOTAL_BY_PASSENGERS_SQL,
        "vendor_peak_hour": revenue.VENDOR_PEAK_HOUR_SQL,
        "revenue_by_payment_type": revenue.REVENUE_BY_PAYMENT_TYPE_SQL,
        "zero_tip_drivers": fleet.ZERO_TIP_DRIVERS_SQL,
        "cost_per_mile": revenue.COST_PER_MILE_SQL,
        "tip_by_tolls": revenue.TIP_BY_TOLLS_SQL,
        "distance_band_counts": demand.DISTANCE_BAND_COUNTS_SQL,
        "busy_vehicle_averages": fleet.BUSY_VEHICLE_AVERAGES_SQL,
    }
    ctes, parts = [], []
    for name, (_, x, y, order) in BAR_CHARTS.items():
        order = order or [(y, False), (x, True)]
        order_sql = ", ".join(f'"{c}" ' + ("ASC NULLS FIRST" if up else "DESC NULLS LAST") for c, up in order)
        ctes.append(f"{name} AS ({rides_body(sources[name])})")
        ctes.append(f"{name}_head AS (SELECT * FROM {name} ORDER BY {order_sql} LIMIT {BAR_LIMIT})")
        parts.append(f"SELECT '{name}' AS chart, CAST(\"{x}\" AS VARCHAR) AS x, AVG(\"{y}\") AS y FROM {name}_head GROUP BY \"{x}\"")
    return with_rides(", " + ",\n".join(ctes) + "\n" + "\nUNION ALL\n".join(parts))


def _line_sql() -> str:
    sources = {
        "driver_running_total": fleet.DRIVER_RUNNING_TOTAL_SQL,
        "daily_avg_change": revenue.DAILY_AVG_CHANGE_SQL,
        "card_share_by_day": revenue.CARD_SHARE_BY_DAY_SQL,
        "hourly_moving_average": demand.HOURLY_MOVING_AVERAGE_SQL,
    }
    ctes, parts = [], []
    for name, (_, x, y) in LINE_CHARTS.items():
        ctes.append(f"{name} AS ({rides_body(sources[name])})")
        parts.append(f"SELECT '{name}' AS chart, CAST(\"{x}\" AS TIMESTAMP) AS x, AVG(\"{y}\") AS y FROM {name} GROUP BY 2")
    return with_rides(", " + ",\n".join(ctes) + "\nSELECT * FROM (" + "\nUNION ALL\n".join(parts) + ") ORDER BY chart, x")


BAR_CHART_SERIES_SQL = _bar_sql()
LINE_CHART_SERIES_SQL = _line_sql()
