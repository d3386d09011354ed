"""Stored tables whose rows are updated by rewriting only the parts that hold them.

Rows are kept in parts, ranges of their ids.  Every write makes a folder ``version=N`` with
the parts it touched, and a reader takes each part from its highest version.  An update thus
copies the parts of the changed rows and leaves all other files as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labledger.functions.numeric import floor_div
from labledger.sources.store import write_once

PART, VERSION = "part", "version"
#: Ids in one part.
PART_IDS = 1_000_000


def _with_parts(rows: DataFrame, key: str, ids: int) -> DataFrame:
    return rows.withColumn(PART, floor_div(F.col(key), ids))


def _current(spark: SparkSession, root: str, below: int | None = None) -> DataFrame:
    """Rows of the highest version of each part, optionally among the versions under ``below``."""
    rows = spark.read.option("basePath", root).parquet(root)
    if below is not None:
        rows = rows.where(F.col(VERSION) < below)
    newest = rows.groupBy(PART).agg(F.max(VERSION).alias(VERSION))  # reads folder names only
    return rows.join(F.broadcast(newest), [PART, VERSION], "left_semi")  # one row for each part


def create_table(rows: DataFrame, root: str, key: str = "id", ids: int = PART_IDS) -> None:
    """Write ``rows`` as the first version of a table; one that is there already stays."""
    write_once(_with_parts(rows, key, ids), f"{root}/{VERSION}=0", partition_by=[PART])


def read_table(spark: SparkSession, root: str) -> DataFrame:
    """The table as its last update left it."""
    return _current(spark, root).drop(PART, VERSION)


def update_rows(changes: DataFrame, root: str, version: int, key: str = "id", ids: int = PART_IDS) -> None:
    """Give the stored rows that ``changes`` names by ``key`` its values of all its other columns.

    The update is written as ``version``, once: repeating it, after a stop for example, changes nothing
    more.  Keys that aren't stored are ignored.  ``changes`` holds each key once.
    """
    spark = changes.sparkSession
    touched = _with_parts(changes.select(key), key, ids).select(PART).distinct()
    values = [c for c in changes.columns if c != key]
    changed = changes.select(key, F.struct(*values).alias("_new"))
    rows = _current(spark, root, version).drop(VERSION).join(F.broadcast(touched), PART, "left_semi").join(changed, key, "left")
    rows = rows.withColumns({c: F.when(F.col("_new").isNotNull(), F.col(f"_new.{c}")).otherwise(F.col(c)) for c in values})
    write_once(rows.drop("_new"), f"{root}/{VERSION}={version}", partition_by=[PART])
