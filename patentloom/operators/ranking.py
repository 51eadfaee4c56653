"""Top-N rankings, overall and per group.

The per-group operators filter a ranking window by a constant. This lets Spark apply the limit
within each task before the shuffle, so even a very large group shuffles only its candidate rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dense_rank, desc, row_number

Order = Sequence[Column | str]


def top_k(
    df: DataFrame, k: int, order_by: Order, position_col: str = "position"
) -> DataFrame:
    """Return the first ``k`` rows sorted by ``order_by``, numbered from 1. Each task keeps only its local top ``k``."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .withColumn(position_col, row_number().over(Window.orderBy(*order_by)))
    )


def top_n_per_group(
    df: DataFrame, by: Sequence[str], order_by: Order, n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group with their ``position``; tied rows beyond ``n`` are dropped."""
    position = row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= n)


def top_ranks_per_group(
    df: DataFrame, by: Sequence[str], score_col: str, n: int = 1, dense: bool = False
) -> DataFrame:
    """Return each group's rows with a ``rank`` of at most ``n`` by descending score, including ties.

    Scores 9, 9, 7 are ranked 1, 1, 3, or 1, 1, 2 if ``dense``.
    """
    rank = (dense_rank() if dense else F.rank()).over(
        Window.partitionBy(*by).orderBy(desc(score_col))
    )
    return df.withColumn("rank", rank).filter(col("rank") <= n)
