"""Scanning the lab tables.

Each table is one Parquet dataset ``<root>/<table>.parquet`` read under its
declared schema, so a file whose types drift fails loudly instead of being
re-inferred, and Catalyst can prune columns and push filters into the scan.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from labledger.model import RAW_SCHEMAS


def table_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def load_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Scan one raw table under its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[table]).parquet(table_path(root, table))


class RawTables(Mapping[str, DataFrame]):
    """The raw tables of one folder, each scanned on first use."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        if table not in RAW_SCHEMAS:
            raise KeyError(table)
        if table not in self._frames:
            self._frames[table] = load_table(self.spark, self.root, table)
        return self._frames[table]

    def __iter__(self) -> Iterator[str]:
        return iter(RAW_SCHEMAS)

    def __len__(self) -> int:
        return len(RAW_SCHEMAS)


def register_views(tables: Mapping[str, DataFrame]) -> None:
    """Expose DataFrames by name for ad hoc Spark SQL."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
