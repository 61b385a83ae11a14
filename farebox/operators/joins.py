"""Joins between the two feeds and key-set filters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.schemas import RIDE_COLUMNS, RIDE_KEYS


def join_rides(clean_trips: DataFrame, clean_fares: DataFrame, *also: str) -> DataFrame:
    """Pair every clean trip with every clean fare of the same ride key.

    An inner equi-join on the four ride keys: nulls never match, and a ride
    key with two different fares gives two rides. The key is close to unique,
    so a hash-partitioned (sort-merge) join spreads evenly at any scale; no
    side is forced into a broadcast. ``also`` names columns to return besides
    those of a ride.
    """
    return clean_trips.join(clean_fares, RIDE_KEYS, "inner").select(*RIDE_COLUMNS, *also)


def without_partner(left: DataFrame, right: DataFrame) -> DataFrame:
    """Rows of ``left`` whose ride key matches no row of ``right``.

    A left anti join; a row with a null key part never matches and is kept.
    """
    return left.join(right.select(*RIDE_KEYS), RIDE_KEYS, "left_anti").select(*left.columns)


def with_bounded_keys(df: DataFrame, keys: DataFrame, on: str | list[str]) -> DataFrame:
    """Rows of ``df`` whose ``on`` values appear in ``keys``.

    Only for key sets whose size is bounded by construction, such as the
    result of ``orderBy(...).limit(n)`` with a small ``n``: that bound is what
    allows the keys to be broadcast, so the large side is filtered in place
    without a shuffle.
    """
    cols = [on] if isinstance(on, str) else list(on)
    return df.join(F.broadcast(keys.select(*cols)), cols, "left_semi").select(*df.columns)
