"""Order-dependent computations without a global single-partition window.

A window with ORDER BY and no PARTITION BY runs in one task.  Instead the rows
are cut into contiguous ranges of the ordering column (bounds from
``percentile_approx``, fixed as literals in the plan so a recomputation after a
lost executor sees the same ranges), each range is handled by its own task, and
a small per-range summary carries what earlier ranges contribute:

* ``number_in_order``     gap-free 1..N numbering (the summary is a row count);
* ``running_max_before``  the maximum of a value over all strictly earlier rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_range"


def range_bounds(df: DataFrame, order_col: str, ranges: int | None = None) -> list:
    """Sorted distinct cut points splitting ``order_col`` into about ``ranges`` equal parts.

    By default there are as many parts as shuffle partitions.
    """
    ranges = ranges or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if ranges <= 1:
        return []
    probs = [i / ranges for i in range(1, ranges)]
    row = df.agg(F.percentile_approx(order_col, probs, 10_000).alias("q")).first()
    qs = row["q"] if row is not None else None
    return sorted({q for q in (qs or []) if q is not None})


def range_index(col: Column, bounds: list, base: int = 0) -> Column:
    """Index of the range holding ``col``: the number of bounds at or below it (a balanced tree)."""
    if not bounds:
        return F.lit(base)
    mid = len(bounds) // 2
    return F.when(col < F.lit(bounds[mid]), range_index(col, bounds[:mid], base)).otherwise(
        range_index(col, bounds[mid + 1:], base + mid + 1))


def with_ranges(df: DataFrame, order_col: str, ranges: int | None = None) -> DataFrame:
    return df.withColumn(BUCKET, range_index(F.col(order_col), range_bounds(df, order_col, ranges)))


def _earlier_ranges(summary: DataFrame, value: str, agg) -> DataFrame:
    """Per range, ``agg`` of ``value`` over all earlier ranges (at most ``ranges`` rows)."""
    w = Window.orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    return summary.select(BUCKET, agg(value).over(w).alias(f"_before_{value}"))


def number_in_order(df: DataFrame, order_col: str, out_col: str,
                    ranges: int | None = None, last: int = 0) -> DataFrame:
    """Add ``out_col`` = 1, 2, 3 ... following ``order_col`` (unique), with no gaps.

    Numbers go on from ``last``, the highest one given before.
    """
    ranged = with_ranges(df, order_col, ranges)
    counts = ranged.groupBy(BUCKET).agg(F.count(F.lit(1)).alias("_n"))
    offsets = _earlier_ranges(counts, "_n", F.sum)
    within = F.row_number().over(Window.partitionBy(BUCKET).orderBy(order_col))
    # The offsets table has one row per range, a bound fixed by construction.
    return (ranged.join(F.broadcast(offsets), BUCKET, "inner")
            .withColumn(out_col, (F.coalesce(F.col("_before__n"), F.lit(0)) + within + F.lit(last)).cast("bigint"))
            .drop(BUCKET, "_before__n"))


def running_max_before(df: DataFrame, order_col: str, value_col: str, out_col: str,
                       ranges: int | None = None) -> DataFrame:
    """Add ``out_col`` = max of ``value_col`` over rows with a smaller ``order_col``."""
    ranged = with_ranges(df, order_col, ranges)
    maxima = ranged.groupBy(BUCKET).agg(F.max(value_col).alias("_m"))
    earlier = _earlier_ranges(maxima, "_m", F.max)
    within = F.max(value_col).over(
        Window.partitionBy(BUCKET).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1))
    return (ranged.join(F.broadcast(earlier), BUCKET, "inner")
            .withColumn(out_col, F.greatest(F.col("_before__m"), within))
            .drop(BUCKET, "_before__m"))
