"""Writing job outputs so that a rerun after a stop leaves the same tables.

A table is written to a folder of its own first and then renamed into place, so a
table's folder exists only when it is complete.  A rerun reuses a complete table
instead of writing its rows a second time; what a stopped write left behind is
ignored by readers.

Outputs go under a root the caller passes.  Jobs that are given no root use
the shared folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

SUCCESS_MARKER = "_SUCCESS"
#: Part of the name of every derived table's folder.  Raise it when a rule changes, so
#: that no job reads tables built by the old one.
RULES_VERSION = 4


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for job state, from ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder every executor can reach")
    return root.rstrip("/")


def output_root(spark: SparkSession, job: str, source: str, inputs: str = "") -> str:
    """Default output folder of a job run over the tables in ``source``.

    ``inputs`` is the fingerprint of the files the job reads, so that changed files
    get new outputs.  Jobs that add to what they stored before leave it out.
    """
    name = hashlib.sha256(f"{source.rstrip('/')}|{inputs}|{RULES_VERSION}".encode()).hexdigest()
    return f"{shared_root(spark)}/labledger/{job}/{name}"


def _filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _filesystem(spark, path)
    return bool(fs.exists(hpath))


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when a complete table was committed at ``path``."""
    return exists(spark, f"{path.rstrip('/')}/{SUCCESS_MARKER}")


def write_once(df: DataFrame, path: str, *, partition_by: Sequence[str] = (),
               sort_within: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to ``path`` unless a committed table is already there; return the table.

    The returned DataFrame scans the written files, which cuts the lineage of
    everything computed before it.
    """
    spark = df.sparkSession
    if not is_committed(spark, path):
        out = df
        if sort_within:
            out = out.sortWithinPartitions(*partition_by, *sort_within)
        writer = out.write.partitionBy(*partition_by) if partition_by else out.write
        folder, _, name = path.rstrip("/").rpartition("/")
        aside = f"{folder}/_writing-{uuid.uuid4()}"
        writer.parquet(f"{aside}/{name}")
        fs, target = _filesystem(spark, path)
        path_of = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        if fs.exists(target):  # left without a marker by a writer that stopped
            fs.rename(target, path_of(f"{aside}/unfinished"))
        if not fs.rename(path_of(f"{aside}/{name}"), target) and not is_committed(spark, path):
            raise OSError(f"cannot move the written table to {path}")
    return spark.read.parquet(path)


def write_split(rows: DataFrame, tables: Mapping[str, Callable[[DataFrame], DataFrame]]) -> None:
    """Write to each path what its function makes of ``rows``, computing ``rows`` once for all of them.

    Complete tables stay as they are, so a rerun after a stop writes only what is missing.
    """
    missing = {path: part for path, part in tables.items() if not is_committed(rows.sparkSession, path)}
    if missing:
        rows = rows.persist()
        for path, part in missing.items():
            write_once(part(rows), path)
        rows.unpersist()


def source_fingerprint(spark: SparkSession, paths: Sequence[str]) -> str:
    """A digest of the paths and of the names, sizes and times of all files in them.

    Derived tables are stored under this digest, so a changed input never
    reuses tables built from its earlier contents.
    """
    digest = hashlib.sha256(f"rules {RULES_VERSION}".encode())
    for path in paths:
        fs, hpath = _filesystem(spark, path)
        digest.update(f"\n{path}".encode())
        if fs.exists(hpath):
            files, found = fs.listFiles(hpath, True), []
            while files.hasNext():
                status = files.next()
                found.append(f"{status.getPath()}:{status.getLen()}:{status.getModificationTime()}")
            digest.update("\n".join(sorted(found)).encode())
    return digest.hexdigest()
