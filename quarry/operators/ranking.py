"""Top-k and ranking operators with explicit tie-breaks.

``top_k`` plans as ``TakeOrderedAndProject``: every task keeps its own k best
rows and only those reach the final merge, so no task ever holds more than k
rows per input partition. ``top_k_per_group`` filters ``row_number() <= k``,
which Spark plans with a ``WindowGroupLimit`` below the shuffle, so a hot
group is cut to k rows per task before it is exchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank_col: str | None = None,
          rank_type: str = "int") -> DataFrame:
    """The first ``k`` rows in ``order``; with ``rank_col``, numbered 1..k in that order.

    ``order`` must be a total order (end it with a unique column) so that the
    cut is deterministic.
    """
    head = df.orderBy(*order).limit(k)
    if rank_col is None:
        return head
    # The window runs over at most k rows, already gathered by the limit.
    numbered = head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast(rank_type))
    return numbered.select(rank_col, *[c for c in head.columns])


def top_k_per_group(df: DataFrame, group: Sequence[str], k: int, order: Sequence[Column],
                    rank_col: str, rank_type: str = "bigint") -> DataFrame:
    """Rows numbered 1..k within each group by ``order``; ``order`` must break all ties."""
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .filter(F.col(rank_col) <= k)
            .withColumn(rank_col, F.col(rank_col).cast(rank_type)))


def dense_rank_all(df: DataFrame, order: Sequence[Column], rank_col: str,
                   rank_type: str = "bigint") -> DataFrame:
    """Dense rank over the whole of ``df`` (meant for small, already aggregated inputs)."""
    return df.withColumn(rank_col, F.dense_rank().over(Window.orderBy(*order)).cast(rank_type))


def keep_top_ties(df: DataFrame, value: str) -> DataFrame:
    """Rows whose ``value`` equals the maximum of ``value``, ties included.

    Written as a join against a one-row aggregate rather than a global window,
    so the input is never gathered into one partition.
    """
    best = df.agg(F.max(value).alias("__best"))
    return df.join(F.broadcast(best), F.col(value) == F.col("__best")).drop("__best")
