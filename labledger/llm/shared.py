"""Small helpers that several text operators share."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: One or more characters that separate words: space, tab, newline, vertical tab, form feed, return.
SPACES = r"[\x20\x09-\x0D]+"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a folder that holds ``<name>.parquet`` for each table."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _checkpoint_dir(spark: SparkSession) -> str:
    """The session's folder for checkpoints, within the shared one that ``spark.checkpoint.dir`` names.

    Only a session that names none, such as a local one, gets a temporary folder.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None) or tempfile.mkdtemp(prefix="checkpoints-"))
    return context.getCheckpointDir()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Store ``df`` in the shared checkpoint folder, so that a lost executor costs no recomputation."""
    _checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def new_table_path(spark: SparkSession) -> str:
    """A path not used yet, beside the checkpoints; what is written there goes when their folder is cleared."""
    return f"{_checkpoint_dir(spark)}/table-{uuid.uuid4()}"


def free_name(name: str, taken: list[str]) -> str:
    """``name``, after as many underscores as it takes to differ from all names in ``taken``."""
    while name.lower() in {t.lower() for t in taken}:
        name = f"_{name}"
    return name


def stored(df: DataFrame) -> DataFrame:
    """``df`` written as a table beside the checkpoints: smaller than one, and read by columns."""
    path = new_table_path(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def bind(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def words(text: Column) -> Column:
    """Array of the words of a text; null and blank texts have none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def digest(text: str) -> int:
    """A signed 64-bit digest of a string that is the same in every process."""
    return int.from_bytes(hashlib.blake2b(text.encode(), digest_size=8).digest(), "little", signed=True)


def slices(sizes: np.ndarray, limit: int):
    """Ranges of consecutive items whose sizes add up to about ``limit``; an item is never split."""
    start, total = 0, 0
    for i, size in enumerate(sizes.tolist()):
        if total and total + size > limit:
            yield start, i
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield start, len(sizes)


def text_blocks(texts, limit: int):
    """Consecutive lists of the strings of an Arrow array, each of about ``limit`` bytes; a text is never split."""
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    for start, end in slices(np.diff(ends), limit):
        yield texts.slice(start, end - start).to_pylist()


class Remembered:
    """What a worker has worked out about the distinct chunks of texts; few chunks of a new text are new.

    ``limit`` bounds the bytes of the chunks, each with a fixed share for what is known about it.
    """

    SHARE = 100

    def __init__(self, learn, limit: int):
        self.learn, self.limit, self.known, self.size = learn, limit, {}, 0

    def cover(self, split: list[list[str]]) -> dict:
        """A dictionary with every chunk of ``split``, filled by ``learn`` of those that are new.

        Above the limit, only chunks that ``split`` holds stay known.
        """
        if self.size > self.limit:
            self.known = {c: self.known[c] for c in set().union(*split) if c in self.known}
            self.size = self._size(self.known)
        fresh = set()
        for chunks in split:
            fresh.update(set(chunks).difference(self.known))
        fresh = list(fresh)
        self.known.update(zip(fresh, self.learn(fresh), strict=True))
        self.size += self._size(fresh)
        return self.known

    def _size(self, chunks) -> int:
        return sum(map(len, chunks)) + self.SHARE * len(chunks)


def sized(df: DataFrame, rows: int) -> DataFrame:
    """``df`` for the small side of a join: sent to all executors if it has at most ``rows`` rows.

    A larger one is left to a shuffled join.  ``df`` should be cheap to count.
    """
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df
