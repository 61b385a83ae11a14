"""Shared fragments of the SQL statements that restate the analyses (DuckDB dialect).

Each analysis in ``farebox.plans`` that can be stated in SQL carries that
statement beside its DataFrame code; the fragments here spell out the cleaning
and join once, so every statement starts from the same ``rides``.
"""

CLEAN_TRIPS_SQL = """
SELECT * FROM (
  SELECT DISTINCT medallion, hack_license, vendor_id, rate_code, pickup_datetime,
         dropoff_datetime, passenger_count, trip_time_in_secs, trip_distance
  FROM trip_data
) WHERE trip_distance > 0 AND trip_time_in_secs > 0 AND trip_time_in_secs < 18000
    AND passenger_count > 0
"""

CLEAN_FARES_SQL = """
SELECT * FROM (
  SELECT DISTINCT medallion, hack_license, vendor_id, pickup_datetime, payment_type,
         fare_amount, surcharge, mta_tax, tip_amount, tolls_amount, total_amount
  FROM fare_data
) WHERE total_amount > 0
"""

RIDES_SQL = """
SELECT t.medallion, t.hack_license, t.vendor_id, t.pickup_datetime, t.rate_code,
       t.dropoff_datetime, t.passenger_count, t.trip_time_in_secs, t.trip_distance,
       f.payment_type, f.fare_amount, f.surcharge, f.mta_tax, f.tip_amount,
       f.tolls_amount, f.total_amount
FROM clean_trips t JOIN clean_fares f
  ON t.medallion = f.medallion AND t.hack_license = f.hack_license
 AND t.vendor_id = f.vendor_id AND t.pickup_datetime = f.pickup_datetime
"""


def with_rides(body: str) -> str:
    """Prefix a query with the ``clean_trips``, ``clean_fares`` and ``rides`` CTEs."""
    return (
        f"WITH clean_trips AS ({CLEAN_TRIPS_SQL}),\n"
        f"clean_fares AS ({CLEAN_FARES_SQL}),\n"
        f"rides AS ({RIDES_SQL})\n{body}"
    )


def over_both_deliveries(sql: str) -> str:
    """A statement over ``trip_data`` and ``fare_data`` that also reads the next delivery of each."""
    for table in ("trip_data", "fare_data"):
        sql = sql.replace(f"FROM {table}\n", f"FROM (SELECT * FROM {table} UNION ALL SELECT * FROM {table}_next)\n")
    return sql


def with_all_rides(body: str) -> str:
    """``with_rides`` over both deliveries."""
    return over_both_deliveries(with_rides(body))


def rides_body(sql: str) -> str:
    """The part of a ``with_rides`` statement after the shared CTEs."""
    prefix = with_rides("")
    if not sql.startswith(prefix):
        raise ValueError("not a statement over rides")
    return sql[len(prefix):]


def money_sum(col: str) -> str:
    """Exact sum in cents of an amount column, as a double; NaN if any value is NaN."""
    return (
        f"CASE WHEN bool_or(isnan({col})) THEN 'NaN'::DOUBLE ELSE "
        f"CAST(SUM(CASE WHEN isnan({col}) THEN NULL ELSE CAST(round({col} * 100) AS BIGINT) END) AS DOUBLE) / 100 END"
    )


def money_mean(col: str) -> str:
    """Exact mean of the non-null values of an amount column."""
    return (
        f"CASE WHEN bool_or(isnan({col})) THEN 'NaN'::DOUBLE ELSE "
        f"CAST(SUM(CASE WHEN isnan({col}) THEN NULL ELSE CAST(round({col} * 100) AS BIGINT) END) AS DOUBLE)"
        f" / (100.0 * COUNT({col})) END"
    )


DIST_CAT_SQL = (
    "CASE WHEN trip_distance < 2 THEN 'Short' WHEN trip_distance <= 10 THEN 'Medium' ELSE 'Long' END"
)
DAY_SQL = "CAST(dayofweek(pickup_datetime) + 1 AS INTEGER)"
HOUR_SQL = "CAST(hour(pickup_datetime) AS INTEGER)"
DATE_SQL = "CAST(pickup_datetime AS DATE)"
RIDE_COLUMNS_SQL = (
    "medallion, hack_license, vendor_id, pickup_datetime, rate_code, dropoff_datetime, "
    "passenger_count, trip_time_in_secs, trip_distance, payment_type, fare_amount, surcharge, "
    "mta_tax, tip_amount, tolls_amount, total_amount"
)
