"""Writing documents as shards of nearly equal size, by sampled splitters.

Every document has a 64-bit key: the upper half comes from its text and the lower half
from its row, so equal texts lie side by side in key order.  Keys drawn in proportion to
their documents' sizes give the splitters that cut all keys into many ranges of about equal
size, at first between different texts only.  Ranges that turn out overfull are cut again,
within a text too if its copies alone fill more than a range.  The ranges are dealt to the
shards, the largest first and each to the emptiest shard, and the documents are shuffled once
by their range.
"""

from __future__ import annotations

import heapq
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labledger.llm.shared import free_name, new_table_path, stored, table

SHARDS = 16
#: Ranges for each shard at least, and bytes of a range at most.
RANGES, RANGE_BYTES = 32, 512_000_000
#: Keys drawn for each range; a range is cut again when it holds so many times its share.
DRAWS, OVERFULL = 16, 1.5
_HALF = 1 << 32


def _key(text: Column) -> Column:
    """A key from the text, and in its lower half from the row's place."""
    lower = F.xxhash64(F.monotonically_increasing_id()).bitwiseAND(F.lit(_HALF - 1))
    return F.xxhash64(text).bitwiseAND(F.lit(-_HALF)).bitwiseOR(lower)


def _of_range(splitters: np.ndarray, values: np.ndarray, key: Column) -> Column:
    """The value of the range that holds a key: ranges are numbered by the splitters that are not above their keys."""
    sent = SparkSession.active().sparkContext.broadcast((splitters, values.astype(np.int32)))

    @F.arrow_udf("int")
    def found(keys: pa.Array) -> pa.Array:
        cuts, of = sent.value
        return pa.array(of[np.searchsorted(cuts, keys.to_numpy(), "right")])

    return found(key)


def _drawn(sizes: DataFrame, step: float) -> list:
    """Rows (range, key, draws): each key is drawn once for every ``step`` bytes, and by chance for the rest."""
    chance = F.pmod(F.xxhash64("key", F.lit("draw")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return (sizes.withColumn("draws", F.floor(F.col("size") / F.lit(step) + chance)).where("draws > 0")
            .select("range", "key", "draws").collect())


def _splitters(drawn: list, mixed: dict[int, bool]) -> set[int]:
    """Keys that cut each range where another ``DRAWS`` draws are full.

    Ranges that ``mixed`` marks hold several texts and are cut between them only.  What has the draws of
    a whole range, a document or all copies of a text, gets one of its own.
    """
    out, ranges = set(), defaultdict(Counter)
    for number, key, draws in drawn:
        ranges[number][key & -_HALF if mixed[number] else key] += draws
    for number, found in ranges.items():
        total, width = 0, _HALF if mixed[number] else 1
        for start, draws in sorted(found.items()):
            if total // DRAWS < (total + draws) // DRAWS:
                out.add(start)
                if draws >= DRAWS:
                    out.add(start + width)
            total += draws
    return {k for k in out if k < 1 << 63}


def _dealt(sizes: dict[int, int], shards: int) -> dict[int, int]:
    """The shard of each range: the largest goes first, each to the shard with the fewest bytes."""
    load, out = [(0, i) for i in range(shards)], {}
    for number, size in sorted(sizes.items(), key=lambda x: (-x[1], x[0])):
        held, shard = load[0]
        heapq.heapreplace(load, (held + size, shard))
        out[number] = shard
    return out


def plan_ranges(sizes: DataFrame, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Splitters of the keys, and the shard of each range between them, for rows with the columns key and size.

    The driver gets 16 keys for each range; ranges grow in number by one for every 512 MB.
    """
    total = sizes.agg(F.sum("size")).first()[0] or 0
    share = total / (shards * max(RANGES, -(-total // (shards * RANGE_BYTES)))) or 1
    splitters = np.array([], np.int64)
    work, mixed = sizes.withColumn("range", F.lit(0)), {0: True}
    while True:
        fresh = _splitters(_drawn(work, share / DRAWS), mixed).difference(splitters.tolist())
        splitters = np.sort(np.append(splitters, np.array(list(fresh), np.int64)))
        ranged = sizes.withColumn("range", _of_range(splitters, np.arange(len(splitters) + 1), F.col("key")))
        held = ranged.groupBy("range").agg(F.sum("size"), F.min("key"), F.max("key")).collect()
        mixed = {r: first // _HALF != last // _HALF for r, size, first, last in held
                 if size > OVERFULL * share and first != last}
        if not fresh or not mixed:
            dealt = _dealt({r: size for r, size, *_ in held}, shards)
            return splitters, np.array([dealt.get(r, 0) for r in range(len(splitters) + 1)])
        work = ranged.where(F.col("range").isin(list(mixed)))


def write_shards(docs: DataFrame, path: str, *, shards: int = SHARDS, text: str = "text") -> DataFrame:
    """Write all rows of ``docs`` to ``path`` in folders ``shard=0`` and so on, and return them read back.

    The result has the columns of ``docs``, shard, and slot, which counts the rows of a shard from 0; they
    take the place of columns so named.  A row weighs the UTF-8 bytes of its text plus 1; a null text counts
    as an empty one.  Copies of a text stay in one shard unless they weigh more than a range, a 32nd of
    a shard.  Shards differ by about a range at most, but for single documents that are larger.  With few rows
    shards may be empty.  ``docs`` should read stored tables, so that a task run again finds its rows in the same order.
    """
    kept = [c for c in docs.columns if c.lower() not in ("shard", "slot")]
    content = F.coalesce(F.col(text), F.lit(""))
    sizes = stored(docs.select(_key(content).alias("key"), (F.octet_length(content) + F.lit(1)).cast("long").alias("size")))
    splitters, shard_of = plan_ranges(sizes, shards)
    key, number, place = (free_name(name, kept) for name in ("key", "range", "place"))
    in_range = Window.partitionBy("shard", number).orderBy(key)
    placed = (
        docs.select(*kept, _key(content).alias(key))
        .withColumns({number: _of_range(splitters, np.arange(len(shard_of)), F.col(key)),
                      "shard": _of_range(splitters, shard_of, F.col(key))})
        .withColumn(place, F.row_number().over(in_range)).drop(key))
    placed.write.partitionBy("shard").parquet(path)
    written = docs.sparkSession.read.schema(placed.schema).parquet(path)
    before = Window.partitionBy("shard").orderBy(number).rowsBetween(Window.unboundedPreceding, -1)
    starts = (written.groupBy("shard", number).agg(F.count("*").alias("rows"))
              .select("shard", number, F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start")))
    return (written.join(F.broadcast(starts), ["shard", number])  # one row for each range
            .select(*kept, "shard", (F.col("start") + F.col(place) - 1).alias("slot")))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document, with its weight and a checksum of its text."""
    content = F.coalesce(F.col("text"), F.lit(""))
    return (write_shards(table(spark, folder, "documents"), new_table_path(spark))
            .select("doc_id", (F.octet_length(content) + F.lit(1)).cast("long").alias("size"),
                    F.crc32(content).alias("text_crc32"), F.lit("bytes").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))
