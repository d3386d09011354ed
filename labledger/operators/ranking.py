"""Dense ranking over a value with a small, known domain.

``DENSE_RANK() OVER (ORDER BY v DESC)`` without a partition runs in one task.
When ``v`` can take only a bounded number of values (a rounded grade has at
most 2,001), the distinct values are ranked instead and the ranks are joined
back with a broadcast hash join on a null-safe key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def dense_rank_bounded(df: DataFrame, value_col: str, out_col: str, max_values: int) -> DataFrame:
    """Add ``out_col``: dense rank of ``value_col`` descending, nulls first.

    ``max_values`` states the bound on distinct values that makes the
    broadcast safe; callers pass it from the value's domain.
    """
    if max_values <= 0:
        raise ValueError("max_values must be positive")
    values = df.select(F.col(value_col).alias("_v")).distinct()
    ranked = values.select("_v", F.dense_rank().over(
        Window.orderBy(F.col("_v").desc_nulls_first())).cast("bigint").alias(out_col))
    joined = df.join(F.broadcast(ranked), df[value_col].eqNullSafe(ranked["_v"]), "inner")
    return joined.drop("_v")
