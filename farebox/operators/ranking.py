"""Top-k with ties.

"Top k" keeps every row whose value is among the k largest *distinct* values
(a dense rank), so ties can return more than k rows. Written as a dense rank
over a window plus a filter, Spark plans a partial ``WindowGroupLimit`` before
the shuffle: every map task keeps only its own top-k candidates per group, so
even a global top-k or a group holding a third of the data moves only a few
rows per task across the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_with_ties(
    df: DataFrame,
    value: str | Column,
    k: int,
    partition_by: Sequence[str] = (),
    rank_col: str | None = None,
) -> DataFrame:
    """Rows whose ``value`` is among the ``k`` largest distinct values per group.

    NaN ranks above every number; nulls rank last. With ``rank_col`` the dense
    rank is kept in that column, otherwise it is dropped.
    """
    v = F.col(value) if isinstance(value, str) else value
    w = Window.partitionBy(*partition_by).orderBy(v.desc()) if partition_by else Window.orderBy(v.desc())
    name = rank_col or "_dense_rank"
    ranked = df.withColumn(name, F.dense_rank().over(w)).where(F.col(name) <= k)
    return ranked if rank_col else ranked.drop(name)


def rows_of_top_k(df: DataFrame, value: str, k: int, partition_by: Sequence[str] = ()) -> DataFrame:
    """The same rows as ``top_k_with_ties``, for values that very many rows may share.

    The ``k`` largest values of each group are found among distinct values, and
    rows are then kept by a broadcast semi-join on group and value. Tied rows
    stay in the tasks that read them. ``df`` is read twice, the first time for
    the group and value columns only. The groups must be few: ``k`` values of
    each are broadcast.
    """
    keys = [*partition_by, value]
    top = top_k_with_ties(df.select(*keys).distinct(), value, k, partition_by)
    top = top.select(*(F.col(c).alias(f"_top_{c}") for c in keys))
    same = [F.col(c).eqNullSafe(F.col(f"_top_{c}")) for c in keys]
    return df.join(F.broadcast(top), same, "left_semi")
