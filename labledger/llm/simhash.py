"""Near-duplicate documents by SimHash fingerprints, found with a distributed vantage-point tree.

A fingerprint has 64 bits.  Two fingerprints that differ in at most ``distance``
bits differ in at most ``distance // BANDS`` bits of one of ``BANDS`` bands, so
each band gets a tree of its own with that smaller radius.  A node of a tree
holds a vantage point and a cut: fingerprints up to the cut away from the point
go one way, the others the other way.  Distances obey the triangle inequality,
so a search enters the far side only when the cut is within its radius.

The trees are fitted on a bounded sample of the distinct fingerprints; every
fingerprint is then indexed and searched.  Each leaf becomes a shard of the
shuffle that holds its members and the searches that cross into it, and all
bits are compared there.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labledger.llm.components import connected_components
from labledger.llm.shared import cut_lineage, table

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42
BANDS = 3
#: Fingerprints that the trees are fitted on, at most.
TREE_SAMPLE = 60_000
#: Members that one shard should hold.
SHARD_MEMBERS = 2_000

_LANES = np.uint64(0x0101010101010101)


def _bit_counts(hashes: np.ndarray) -> np.ndarray:
    """How many of the 64-bit hashes have each bit set, lowest bit first."""
    counts = np.zeros((8, 8), np.int64)
    starts = np.arange(0, len(hashes), 255)  # a byte counts to 255
    for bit in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(bit)) & _LANES, starts)
        counts[:, bit] = lanes.view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return counts.reshape(64)


def simhash(text: str | None, size: int = SHINGLE_WORDS) -> int:
    """Fingerprint of one text, signed: the majority of each bit over the hashes of its word shingles."""
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    joined, digest = b" ".join(found), xxhash.xxh64_intdigest
    ends = np.cumsum([len(w) + 1 for w in found]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(1, len(found) - size + 1)
    spans = zip(starts[:last].tolist(), ends[-last:].tolist(), strict=True)
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in spans), np.uint64, last)
    bits = 2 * _bit_counts(hashes) > last
    return int(np.packbits(bits, bitorder="little").view(np.int64)[0])


def fingerprint(text: Column, size: int = SHINGLE_WORDS) -> Column:
    """SimHash of each text as a signed 64-bit integer; null and blank texts get zero."""

    @F.arrow_udf("long")
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(t.as_py(), size) for t in texts], pa.int64())

    return hashed(text)


@dataclass
class Tree:
    """A vantage-point tree over one band of bits, as arrays indexed by node; ``near`` is -1 at a leaf."""

    mask: np.uint64
    vantage: np.ndarray
    cut: np.ndarray
    near: np.ndarray
    far: np.ndarray
    #: Parts that a leaf's members are dealt into, for leaves that no cut can split.
    parts: np.ndarray

    def reached(self, prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Arrays (index, leaf, home): each leaf that a search around each fingerprint enters."""
        index, node = np.arange(len(prints)), np.zeros(len(prints), np.int64)
        home, done = np.ones(len(prints), bool), []
        while len(index):
            leaf = self.near[node] < 0
            done.append((index[leaf], node[leaf], home[leaf]))
            index, node, home = index[~leaf], node[~leaf], home[~leaf]
            away = np.bitwise_count((prints[index] ^ self.vantage[node]) & self.mask).astype(np.int64)
            inside = away <= self.cut[node]
            near, far = away - radius <= self.cut[node], away + radius > self.cut[node]
            index, node, home = (np.concatenate(x) for x in (
                (index[near], index[far]), (self.near[node[near]], self.far[node[far]]),
                ((home & inside)[near], (home & ~inside)[far])))
        return tuple(np.concatenate(x) for x in zip(*done, strict=True))


def fit_tree(sample: np.ndarray, mask: np.uint64, members: float, weight: float) -> Tree:
    """Split the sample until a leaf stands for ``members`` fingerprints; each sampled one stands for ``weight``."""
    nodes, todo = [], [np.arange(len(sample))]
    while len(nodes) < len(todo):
        own = todo[len(nodes)]
        row = [np.uint64(0), 0, -1, -1, max(1, round(len(own) * weight / members))]
        if len(own) * weight > members:
            vantage = sample[own[0]]
            away = np.bitwise_count((sample[own] ^ vantage) & mask)
            sizes = np.cumsum(np.bincount(away))
            cut = int(np.argmin(np.abs(sizes - len(own) / 2)))
            if 0 < sizes[cut] < len(own):
                row = [vantage, cut, len(todo), len(todo) + 1, 1]
                todo += [own[away <= cut], own[away > cut]]
        nodes.append(row)
    columns = list(zip(*nodes, strict=True))
    return Tree(mask, np.array(columns[0], np.uint64), *(np.array(c, np.int64) for c in columns[1:]))


def fit_trees(sample: np.ndarray, total: int) -> list[Tree]:
    """One tree for each band of bits."""
    edges = [64 * b // BANDS for b in range(BANDS + 1)]
    masks = [np.uint64((1 << hi) - (1 << lo)) for lo, hi in zip(edges, edges[1:], strict=False)]
    return [fit_tree(sample, m, SHARD_MEMBERS, total / max(1, len(sample))) for m in masks]


def shards(trees: list[Tree], prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Arrays (index, shard, member): where each fingerprint lives and where it must be compared.

    Of two shards that hold a close pair only the later one is searched, as the
    pair is found from either side.
    """
    out, base = [], 0
    for tree in trees:
        index, leaf, home = tree.reached(prints, distance // BANDS)
        offset = base + np.concatenate(([0], np.cumsum(tree.parts)))
        own_leaf, own_part = np.empty(len(prints), np.int64), np.empty(len(prints), np.int64)
        own_leaf[index[home]] = leaf[home]
        own_part = (prints * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)).astype(np.int64) % tree.parts[own_leaf]
        own = offset[own_leaf] + own_part
        index, leaf = index[leaf >= own_leaf[index]], leaf[leaf >= own_leaf[index]]
        parts = tree.parts[leaf]
        index, first = np.repeat(index, parts), np.repeat(offset[leaf], parts)
        shard = first + np.arange(len(index)) - np.repeat(np.cumsum(parts) - parts, parts)
        keep = shard >= own[index]
        index, shard = index[keep], shard[keep]
        out.append((index, shard, shard == own[index]))
        base = int(offset[-1])
    return tuple(np.concatenate(x) for x in zip(*out, strict=True))


def _roots(parent: np.ndarray) -> np.ndarray:
    while not np.array_equal(up := parent[parent], parent):
        parent = up
    return parent


def link_shard(prints: np.ndarray, member: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Edges that join the close fingerprints of one shard, as a forest: never all pairs of a dense group."""
    order = np.concatenate((np.flatnonzero(member), np.flatnonzero(~member)))
    prints, held = prints[order], int(member.sum())
    parent = np.arange(len(prints))
    step = max(1, 2_000_000 // max(1, held))
    for start in range(0, len(prints), step):
        block = prints[start:start + step]
        close = np.bitwise_count(block[:, None] ^ prints[None, :held]) <= distance
        close[np.arange(len(block))[:max(0, held - start)], np.arange(start, min(held, start + len(block)))] = False
        while close.any():
            rows, cols = np.flatnonzero(close.any(axis=1)), np.flatnonzero(close.any(axis=0))
            pairs = np.concatenate((np.stack((rows + start, close[rows].argmax(axis=1))),
                                    np.stack((close[:, cols].argmax(axis=0) + start, cols))), axis=1)
            for a, b in pairs.T.tolist():
                while parent[a] != a:
                    a = parent[a]
                while parent[b] != b:
                    b = parent[b]
                parent[max(a, b)] = min(a, b)
            parent = _roots(parent)
            close &= parent[start:start + len(block), None] != parent[None, :held]
    linked = np.flatnonzero(parent != np.arange(len(parent)))
    return prints[linked], prints[parent[linked]]


def close_fingerprints(prints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Edges (a, b) that connect all distinct fingerprints of column ``print`` at most ``distance`` bits apart."""
    total = prints.count()
    share = min(1.0, TREE_SAMPLE / max(1, total))
    chosen = prints.where(F.pmod(F.xxhash64("print"), F.lit(1 << 30)) < int(share * (1 << 30)))
    sample = np.array([r[0] for r in chosen.collect()], np.int64).view(np.uint64)
    trees = fit_trees(sample, total)

    def deal(batches):
        for batch in batches:
            values = batch.column(0).to_numpy()
            index, shard, member = shards(trees, values.view(np.uint64), distance)
            yield pa.RecordBatch.from_arrays([pa.array(shard), pa.array(values[index]), pa.array(member)],
                                             ["shard", "print", "member"])

    def compare(group: pa.Table) -> pa.Table:
        values = group["print"].to_numpy().view(np.uint64)
        a, b = link_shard(values, group["member"].to_numpy(), distance)
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    return (prints.select("print").mapInArrow(deal, "shard long, print long, member boolean")
            .groupBy("shard").applyInArrow(compare, "a long, b long"))


def near_duplicates(docs: DataFrame, *, key: str = "doc_id", text: str = "text",
                    size: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """Rows (key, fingerprint, component_id), one for each row of ``docs``.

    Fingerprints link at ``distance`` or fewer differing bits; ``component_id``
    is the lowest key that chains of links reach, the row's own included.
    Repeated rows stay repeated.  A row with a null key takes part, and gets the
    lowest key of its component, or null if that has none.  Null and blank texts
    share the fingerprint zero.  An empty table gives an empty result.
    """
    printed = cut_lineage(docs.select(F.col(key).alias("key"), fingerprint(F.col(text), size).alias("print")))
    lowest = cut_lineage(printed.groupBy("print").agg(F.min("key").alias("first"), F.count("*").alias("copies")))
    linked = connected_components(close_fingerprints(lowest, distance), "a", "b")
    grouped = (lowest.join(linked, F.col("print") == F.col("node"), "left")
               .select("print", "first", "copies", F.coalesce("root", "print").alias("group")))
    # Rows alone in their component need no partner below.  The repartition lets the join split a hot group.
    groups = (grouped.groupBy("group").agg(F.min("first").alias("component"), F.sum("copies").alias("copies"))
              .where("copies > 1").select("group", "component").repartition("group", "component"))
    shared = (grouped.select("print", "group").join(groups, "group")
              .select(F.col("print").alias("shared_print"), "component"))
    return (printed.join(shared, F.col("print") == F.col("shared_print"), "left")
            .select(F.col("key").alias(key), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
                    F.when(F.col("shared_print").isNull(), F.col("key")).otherwise(F.col("component"))
                    .alias("component_id")))


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return near_duplicates(table(spark, folder, "documents"))
