"""Rides made fit for release: no ids, and times and places only as exact as enough drivers share them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions import hour_start, pickup_date
from farebox.operators.materialize import materialize
from farebox.plans.sql import CLEAN_FARES_SQL
from farebox.plans.zones import LOCATED_TRIPS_SQL, POSITION_COLUMNS, zone_corner, zone_corner_sql
from farebox.schemas import RIDE_KEYS

_PLACES = ["from_lon", "from_lat", "to_lon", "to_lat"]
_MEASURES = ["passenger_count", "trip_time_in_secs", "trip_distance", "payment_type", "fare_amount", "tip_amount", "total_amount"]


def _square(corner: str) -> Column:
    """The south-west corner of the square of 0.1 degree around a zone."""
    return (F.floor(F.col(corner) / 10) * 10).cast("int")


def release_anonymous_rides(located: DataFrame, fares: DataFrame, min_drivers: int = 5) -> DataFrame:
    """Release rides at the finest level at which they share time and places with rides of enough drivers.

    Level 1 gives the clock hour and zones, level 2 the clock hour and squares of
    0.1 degree, level 3 the date and such squares. At each level, groups of the
    rides not yet released that have at least ``min_drivers`` different licences
    are released; what is left after the last level is withheld. ``located`` are
    located trips, ``fares`` clean fares.
    """
    positions = located.select(*[c for c in located.columns if c not in POSITION_COLUMNS], *(
        zone_corner(position).alias(place) for position, place in zip(POSITION_COLUMNS, _PLACES)
    ))
    rides = positions.join(fares, RIDE_KEYS).select(
        "hack_license", hour_start().alias("time"), *_PLACES, *_MEASURES
    )
    day = pickup_date("time").cast("timestamp_ntz").alias("time")
    squares = [_square(c).alias(c) for c in _PLACES]
    coarser = {2: ["hack_license", "time", *squares, *_MEASURES], 3: ["hack_license", day, *_PLACES, *_MEASURES]}
    released, left = [], rides
    for level in (1, 2, 3):
        if level > 1:
            left = left.select(*coarser[level])
        group = ["time", *_PLACES]
        together = Window.partitionBy(*group)
        numbered = left.withColumn("_driver", F.dense_rank().over(together.orderBy("hack_license")))
        left = materialize(numbered.withColumn("_shared", F.max("_driver").over(together) >= min_drivers).drop("_driver"))
        released.append(left.where("_shared").select(F.lit(level).alias("level"), *group, *_MEASURES))
        left = left.where(~F.col("_shared"))
    return released[0].unionAll(released[1]).unionAll(released[2])


def _level_sql(level: int, source: str) -> str:
    """Rides of ``source`` at a level, each with whether its group is large enough."""
    time = "date_trunc('day', moment)" if level == 3 else "moment"
    places = ", ".join(f"{c} AS {c}" if level == 1 else f"CAST(floor({c} / 10.0) * 10 AS INTEGER) AS {c}" for c in _PLACES)
    group = f"moment, {', '.join(_PLACES)}"
    return (
        f"SELECT *, COUNT(DISTINCT hack_license) OVER (PARTITION BY {group}) >= 5 AS shared FROM "
        f"(SELECT hack_license, {time} AS moment, {places}, {', '.join(_MEASURES)} FROM {source})"
    )


_RELEASED_SQL = " UNION ALL ".join(
    f"SELECT {n} AS level, CAST(moment AS TIMESTAMP) AS \"time\", {', '.join(_PLACES + _MEASURES)} FROM level{n} WHERE shared" for n in (1, 2, 3)
)
RELEASE_ANONYMOUS_RIDES_SQL = f"""
WITH located AS ({LOCATED_TRIPS_SQL}), clean_fares AS ({CLEAN_FARES_SQL}),
placed AS (
  SELECT hack_license, date_trunc('hour', pickup_datetime) AS moment,
         {", ".join(f"{zone_corner_sql(position)} AS {place}" for position, place in zip(POSITION_COLUMNS, _PLACES))},
         {", ".join(_MEASURES)}
  FROM located JOIN clean_fares USING ({", ".join(RIDE_KEYS)})),
level1 AS ({_level_sql(1, "placed")}),
level2 AS ({_level_sql(2, "(SELECT * FROM level1 WHERE NOT shared)")}),
level3 AS ({_level_sql(3, "(SELECT * FROM level2 WHERE NOT shared)")})
{_RELEASED_SQL}
"""
