"""Merging rows that were sent more than once.

Only keys that occur again need a closer look, and their rows are usually few.  They are
found by the key alone, so the other rows, with all their text, are neither
shuffled nor sorted.  Identical copies are merged with a distinct whose partial
aggregation runs before the shuffle, so even a row repeated a huge number of
times collapses inside each map task and never piles up in one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labledger.operators.lookup import lookup

VERSIONS = "_versions"


def split_repeated(df: DataFrame, key: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """The rows whose key another row has too, and all others.  Nulls are equal here."""
    again = lookup(df.groupBy(*(F.col(c).alias(f"_again_{c}") for c in key)).count().where("count > 1").drop("count"))
    same = reduce(and_, (F.col(c).eqNullSafe(F.col(f"_again_{c}")) for c in key))
    return df.join(again, same, "left_semi"), df.join(again, same, "left_anti")


def merge_copies(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Distinct rows, with ``_versions`` = number of distinct rows sharing the key."""
    if set(key) == set(df.columns):  # rows with equal keys are copies
        return df.dropDuplicates().withColumn(VERSIONS, F.lit(1).cast("bigint"))
    several, single = split_repeated(df, key)
    return (single.withColumn(VERSIONS, F.lit(1).cast("bigint"))
            .unionByName(several.dropDuplicates().withColumn(VERSIONS, F.count(F.lit(1)).over(Window.partitionBy(*key)))))
