"""Ordering, limits and top-k.

``orderBy(...).limit(k)`` plans as ``TakeOrderedAndProject``: every task keeps its own k
best rows and only those reach the final merge, so a top-k never sorts or moves the whole
table. Ties are always broken by the key columns, so results are reproducible.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows under ``order`` (which should end in a unique key)."""
    return df.orderBy(*order).limit(k)


def count_top_k(df: DataFrame, key: str, k: int, count_name: str = "n") -> DataFrame:
    """Rows per ``key``, then the ``k`` keys with the largest count, ties by key ascending."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    return top_k(counts, [F.desc(count_name), F.asc(key)], k)


def ranked(df: DataFrame, order: Sequence[Column], k: int, rank_name: str = "rank", base: int = 1) -> DataFrame:
    """The top ``k`` rows with their position under ``order``, starting at ``base``.

    The window runs over the k rows left after the limit, never over the whole table.
    """
    top = top_k(df, order, k)
    position = F.row_number().over(Window.orderBy(*order)) - 1 + base
    return top.withColumn(rank_name, position.cast("int"))


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    position: str | None = None) -> DataFrame:
    """The first ``k`` rows of every group; Spark plans a per-group limit before the window.

    ``position`` names a column for the row's place in its group, from 1.
    """
    rn = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    kept = df.withColumn(position or "_rn", rn).where(F.col(position or "_rn") <= k)
    return kept if position else kept.drop("_rn")
