"""Shared pieces of the streaming jobs: sources, static inputs, idempotent batch writes.

* A table stream reads the files of ``<root>/<table>.parquet*`` under the
  table's declared schema; new files are picked up as they land.
* Static inputs (the accepted catalogue and activity tables a stream is judged
  against) are written once and read back, so each micro-batch joins against a
  plain Parquet scan instead of re-running the bulk load.
* ``foreachBatch`` outputs go to one folder per batch id, written with
  ``write_once``: a batch replayed after a restart finds its folder committed
  and writes nothing twice.
* Jobs run with ``availableNow`` triggers and a checkpoint folder, so a rerun
  resumes where the last one stopped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from labledger.model import RAW_SCHEMAS
from labledger.sources.store import exists, write_once

BATCH = "batch"


MAX_FILES_PER_TRIGGER = "labledger.stream.maxFilesPerTrigger"


def table_stream(spark: SparkSession, root: str, table: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The files of ``<root>/<table>.parquet*`` as a stream under the declared schema.

    ``max_files_per_trigger`` (or the session setting
    ``labledger.stream.maxFilesPerTrigger``) bounds each micro-batch.
    """
    reader = spark.readStream.schema(RAW_SCHEMAS[table])
    limit = max_files_per_trigger or spark.conf.get(MAX_FILES_PER_TRIGGER, None)
    if limit:
        reader = reader.option("maxFilesPerTrigger", int(limit))
    return reader.parquet(f"{root.rstrip('/')}/{table}.parquet*")


def static_tables(load_accepted: Callable[[str], DataFrame], output: str,
                  tables: tuple[str, ...]) -> dict[str, DataFrame]:
    """Accepted tables written once under ``output/static`` and read back."""
    return {t: write_once(load_accepted(t), f"{output}/static/{t}") for t in tables}


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available now, then stop; progress lives in ``checkpoint``."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def batch_path(root: str, batch_id: int) -> str:
    return f"{root}/{BATCH}={batch_id}"


def read_batches(spark: SparkSession, root: str) -> DataFrame | None:
    """All committed batch folders under ``root`` (with a ``batch`` column), or None."""
    if not exists(spark, root):
        return None
    return spark.read.option("basePath", root).parquet(root)


def latest_per_key(changes: DataFrame, key: list[str]) -> DataFrame:
    """The row of the highest batch for each key (a changelog read as a table)."""
    newest = F.max(BATCH).over(Window.partitionBy(*key))
    return changes.withColumn("_newest", newest).filter(F.col(BATCH) == F.col("_newest")).drop(
        "_newest", BATCH)


def latest_batch(changes: DataFrame) -> DataFrame:
    """Rows of the highest committed batch (a table rewritten whole at every batch)."""
    top = changes.agg(F.max(BATCH)).scalar()
    return changes.filter(F.col(BATCH) == top).drop(BATCH)
