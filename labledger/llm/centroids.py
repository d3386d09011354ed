"""Exact k-means over vectors of whole numbers that rescans only vectors whose bounds ran out.

A vector stays with its centroid as long as the gap between its distances to the second
nearest and to the nearest one exceeds what the centroids have moved since.  Each cluster
keeps its vectors in a heap of gaps, each offset by the cluster's drift when it was
entered, so one comparison with today's drift finds every vector whose gap ran out.  Only
these are popped, compared with all centroids and entered anew.

Vectors lie in blocks that hold the heaps of their own rows.  A round reads the blocks,
writes them with their new heaps and adds up what the moved vectors change in the sums of
the clusters; only these sums and the centroids pass through the driver.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from labledger.llm.shared import slices, stored, table

CLUSTERS, ROUNDS, SIZE, SCALE = 16, 3, 64, 64
#: Largest whole number of a component, so that no squared distance exceeds 64 bits.
LARGEST = 1 << 27
#: Components of the vectors in one block.
BLOCK_COMPONENTS = 1 << 20
#: Share by which bounds are widened, far above the rounding errors of doubles.
SLACK = 1e-9


def usable(vector: Column, size: int, scale: int) -> Column:
    """Whether a vector has ``size`` components that are all finite numbers and not too large."""
    limit = float(LARGEST // scale)
    return F.coalesce((F.size(vector) == size) & F.forall(vector, lambda x: F.coalesce(F.abs(x) < limit, F.lit(False))),
                      F.lit(False))


def whole(vectors: np.ndarray, scale: int) -> np.ndarray:
    """Each component times ``scale``, rounded down."""
    return np.floor(vectors.astype(np.float64) * scale).astype(np.int32)


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distance of every vector to every centroid."""
    largest = max(np.abs(x).max(initial=0) for x in (vectors, centroids))
    # Products of doubles are exact, and faster, as long as their sums stay below 2 to the power of 53.
    kind = np.float64 if 4 * vectors.shape[1] * float(largest) ** 2 < 2**53 else np.int64
    v, c = vectors.astype(kind), centroids.astype(kind)
    return ((v * v).sum(1)[:, None] - 2 * (v @ c.T) + (c * c).sum(1)).astype(np.int64)


class Heaps:
    """One heap of gaps for each cluster over the rows of a block.

    The heaps are sorted arrays, whose first entries are the smallest, one after the other.
    """

    def __init__(self, cluster: np.ndarray, gap: np.ndarray, row: np.ndarray):
        self.cluster, self.gap, self.row = cluster, gap, row

    def pop(self, drift: np.ndarray) -> np.ndarray:
        """Take out the rows whose gap, offset when they were entered, is not above the drift of their cluster."""
        starts = np.searchsorted(self.cluster, np.arange(len(drift) + 1))
        tops = [np.arange(s, s + np.searchsorted(self.gap[s:e], d, "right"))
                for s, e, d in zip(starts, starts[1:], drift * (1 + SLACK), strict=False)]
        taken = np.concatenate(tops)
        rows = self.row[taken]
        self.cluster, self.gap, self.row = (np.delete(x, taken) for x in (self.cluster, self.gap, self.row))
        return rows

    def push(self, rows: np.ndarray, squared: np.ndarray, drift: np.ndarray) -> np.ndarray:
        """Enter rows by their squared distances to all centroids; returns their clusters."""
        nearest = squared.argmin(1)  # the smaller number on ties
        if squared.shape[1] > 1:
            upper, lower = np.sqrt(np.partition(squared, 1, 1)[:, :2].astype(np.float64)).T
            gap = lower * (1 - SLACK) - upper * (1 + SLACK) + drift[nearest]
        else:
            gap = np.full(len(rows), np.inf)
        cluster, gap, row = (np.append(x, y) for x, y in (
            (self.cluster, nearest), (self.gap, gap), (self.row, rows)))
        order = np.lexsort((gap, cluster))
        self.cluster, self.gap, self.row = cluster[order], gap[order], row[order]
        return nearest


def _blocks(vectors: DataFrame, size: int, scale: int) -> DataFrame:
    """Vectors as whole numbers in blocks, each with its keys; no row is in a heap yet."""
    schema = StructType([StructField("keys", ArrayType(vectors.schema["key"].dataType)), StructField("vectors", BinaryType()),
                         *(StructField(name, BinaryType()) for name in ("cluster", "gap", "row")),
                         StructField("change", ArrayType(LongType()))])
    arrow = to_arrow_schema(schema)

    def packed(batches):
        for batch in batches:
            values = whole(batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, size), scale)
            for start, end in slices(np.full(len(values), size), BLOCK_COMPONENTS):
                keys = pa.ListArray.from_arrays(pa.array([0, end - start], pa.int32()), batch.column("key").slice(start, end - start))
                columns = [keys, [values[start:end].tobytes()], [b""], [b""], [b""], [[]]]
                yield pa.record_batch([pa.array(c, f.type) if isinstance(c, list) else c.cast(f.type)
                                       for c, f in zip(columns, arrow, strict=True)], schema=arrow)

    return vectors.mapInArrow(packed, schema)


def _opened(block: dict, size: int) -> tuple[np.ndarray, Heaps]:
    vectors = np.frombuffer(block["vectors"], np.int32).reshape(-1, size)
    return vectors, Heaps(*(np.frombuffer(block[name], kind) for name, kind in (
        ("cluster", np.int64), ("gap", np.float64), ("row", np.int64))))


def _assigned(blocks: DataFrame, centroids: np.ndarray, drift: np.ndarray) -> DataFrame:
    """The blocks with every vector in the heap of its nearest centroid.

    ``change`` has what moved vectors add to the count and the components of each cluster.
    """
    size = centroids.shape[1]

    def assigned(batches):
        for batch in batches:
            out = []
            for block in batch.select(["vectors", "cluster", "gap", "row"]).to_pylist():
                vectors, heaps = _opened(block, size)
                before = np.full(len(vectors), -1)
                before[heaps.row] = heaps.cluster
                rows = heaps.pop(drift) if len(heaps.row) else np.arange(len(vectors))
                after = heaps.push(rows, squared_distances(vectors[rows], centroids), drift)
                change = np.zeros((len(centroids), size + 1), np.int64)
                moved = after != before[rows]
                counted = np.insert(vectors[rows[moved]].astype(np.int64), 0, 1, axis=1)
                np.add.at(change, after[moved], counted)
                old = before[rows[moved]]
                np.subtract.at(change, old[old >= 0], counted[old >= 0])
                out.append([heaps.cluster.tobytes(), heaps.gap.tobytes(), heaps.row.tobytes(), change.ravel()])
            columns = [batch.column("keys"), batch.column("vectors"), *map(list, zip(*out, strict=True))]
            yield pa.record_batch([c if isinstance(c, pa.Array) else pa.array(c, f.type)
                                   for c, f in zip(columns, batch.schema, strict=True)], schema=batch.schema)

    return blocks.mapInArrow(assigned, blocks.schema)


def _distances(blocks: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Each vector's key, cluster and squared distance to its centroid."""
    size, key = centroids.shape[1], blocks.schema["keys"].dataType.elementType

    def measured(batches):
        for batch in batches:
            keys = batch.column("keys")
            for i, block in enumerate(batch.select(["vectors", "cluster", "gap", "row"]).to_pylist()):
                vectors, heaps = _opened(block, size)
                cluster = np.empty(len(vectors), np.int64)
                cluster[heaps.row] = heaps.cluster
                apart = vectors.astype(np.int64) - centroids[cluster]
                yield pa.record_batch([keys[i].values, pa.array(cluster, pa.int32()), pa.array((apart * apart).sum(1))],
                                      ["key", "cluster", "distance"])

    return blocks.mapInArrow(measured, StructType([StructField("key", key)]).add("cluster", "integer").add("distance", "long"))


def cluster_vectors(vectors: DataFrame, *, key: str = "vec_id", vector: str = "embedding", clusters: int = CLUSTERS,
                    rounds: int = ROUNDS, size: int = SIZE, scale: int = SCALE, seed: int = 1) -> DataFrame:
    """Cluster of each vector after ``rounds`` of assigning vectors and averaging, and a last assignment.

    Vectors are taken as whole numbers: each component times ``scale``, rounded down.  The first
    centroids are the vectors with the lowest SHA-256 of ``<seed>:<key>``.  Ties go to the lower
    cluster; a centroid is the rounded-down mean of its vectors and stays where it is without any.

    Returns one row for each vector with the columns key, cluster, distance (squared), cluster_inertia
    and inertia (distances added up) and centroid.  Left out are vectors that are null, have another
    number of components than ``size``, or hold one that is null, not finite or 2,097,152 or more away
    from zero (for the default scale), where squared distances would exceed 64 bits.  Repeated rows
    count as vectors of their own, and a null key as an empty one.  Fewer vectors than ``clusters`` make as many
    clusters, and none an empty result.  Other columns are ignored, whatever their names.
    """
    spark = vectors.sparkSession
    good = (vectors.select(F.col(key).alias("key"), F.col(vector).cast("array<double>").alias("vector"))
            .where(usable(F.col("vector"), size, scale)))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("key").cast("string"), F.lit(""))), 256)
    first = good.orderBy(order, "key", "vector").limit(clusters).collect()
    centroids = whole(np.array([r["vector"] for r in first]).reshape(-1, size), scale).astype(np.int64)
    if not first:
        return spark.createDataFrame([], StructType([vectors.schema[key]]).add("cluster", "integer").add("distance", "long")
                                     .add("cluster_inertia", "long").add("inertia", "long").add("centroid", ArrayType(LongType())))
    blocks, drift, sums = _blocks(good, size, scale), np.zeros(len(first)), np.zeros((len(first), size + 1), np.int64)
    for _ in range(rounds):
        blocks = stored(_assigned(blocks, centroids, drift))
        for place, change in (blocks.select(F.posexplode("change")).groupBy("pos").agg(F.sum("col")).collect()):
            sums.flat[place] += change
        count = sums[:, :1]
        moved = np.where(count > 0, sums[:, 1:] // np.maximum(count, 1), centroids)
        steps = np.sqrt(((moved - centroids).astype(np.float64) ** 2).sum(1)) * (1 + SLACK)
        # A gap shrinks by the step of the vector's own centroid and at most the longest of the others.
        others = np.array([np.delete(steps, i).max(initial=0) for i in range(len(steps))])
        centroids, drift = moved, drift + steps + others
    found = stored(_distances(_assigned(blocks, centroids, drift), centroids))
    inertia = {r["cluster"]: r["sum"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("sum")).collect()}
    facts = spark.createDataFrame([(i, inertia.get(i, 0), sum(inertia.values()), c) for i, c in enumerate(centroids.tolist())],
                                  "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return (found.join(F.broadcast(facts), "cluster")
            .select(F.col("key").alias(key), "cluster", "distance", "cluster_inertia", "inertia", "centroid"))


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every embedding, with a digest of its centroid."""
    return (cluster_vectors(table(spark, folder, "embeddings"))
            .withColumn("centroid_sha256", F.sha2(F.array_join("centroid", ","), 256)).drop("centroid"))
