"""Top-N per group.

``row_number() <= n`` over a partitioned window is planned by Spark as a
``WindowGroupLimit``: each task keeps only the first ``n`` rows per group
before the shuffle and again after it, so the exchange carries at most
``n x tasks`` rows per group instead of every candidate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, partition: list[str], order: list[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows of each partition by ``order``; ``rank_col`` runs 1..n without gaps."""
    if n < 1:
        raise ValueError("n must be at least 1")
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= F.lit(n))


def top_n_by_count(df: DataFrame, window_cols: list[str], item: str, n: int = 3, cnt: str = "cnt",
                   rank_col: str = "rank", item_as_text: bool = True) -> DataFrame:
    """Top ``n`` items per window by count descending, ties by item ascending.

    With ``item_as_text`` the tie-break compares the item as decimal text
    (so ``"10"`` sorts before ``"9"``), the order the published rankings use.
    """
    tie = F.col(item).cast("string") if item_as_text else F.col(item)
    return top_n(df, window_cols, [F.col(cnt).desc(), tie.asc()], n, rank_col)
