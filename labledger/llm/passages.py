"""Passages that repeat across documents, exactly or nearly, by MinHash banding.

Every paragraph, a line with at least one word, is a passage as a whole.  For text
pasted into other text there are pieces besides.  A piece has SIZE words and begins
where the shingle has the lowest hash of WINDOW neighbouring ones.  That depends on
the words there alone, so two documents that share SIZE + WINDOW - 1 words in a row
always share a piece, and a shared piece is widened to the whole run of shared words.

Equal passages share a digest, which is all that pieces are matched by.  Different
paragraphs that fall into one band are compared by the exact Jaccard similarity of
their word shingles, and what is alike forms clusters.  Crowded bands are compared in
cells, so that any two of their paragraphs meet in one of them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labledger.llm.components import connected_components
from labledger.llm.shared import cut_lineage, sized, stored, table

SIZE, WINDOW, SHINGLE_WORDS, SIMILARITY = 20, 32, 5, 0.8
#: Passages of similarity 0.8 share one of 4 bands of 2 values with a chance of 0.983.
BANDS, ROWS = 4, 2
SENT_ROWS = 2_000_000
#: Members of a group above which it is dealt out to cells, and rows that one shard of cells should hold.
CELL, SHARD_ROWS = 500, 2_000
#: Words beside a piece that can belong to its run without another piece of the run covering them.
BESIDE = WINDOW - 1

_PRIME = np.uint64(0x9E3779B97F4A7C15)
_POWERS = np.cumprod(np.full(64, 0x100000001B3, np.uint64))
_FACTORS = np.random.default_rng(11).integers(1, 1 << 63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _mix(values: np.ndarray) -> np.ndarray:
    values = values * _PRIME
    return (values ^ (values >> np.uint64(32))) * _PRIME


def _sliding(ufunc: np.ufunc, values: np.ndarray, size: int) -> np.ndarray:
    """``ufunc`` (minimum or maximum) over each run of ``size`` values."""
    done = 1
    while done < size:
        step = min(done, size - done)
        values, done = ufunc(values[:-step], values[step:]), done + step
    return values


def _chosen(hashes: np.ndarray) -> np.ndarray:
    """Places with the lowest hash of some WINDOW in a row; in a run of equal ones, every SIZE-th."""
    size, places = min(WINDOW, len(hashes)), np.arange(len(hashes))
    lowest = np.pad(_sliding(np.minimum, hashes, size), size - 1)
    begins = np.append(True, hashes[1:] != hashes[:-1])
    in_run = places - np.maximum.accumulate(np.where(begins, places, 0))
    return np.flatnonzero((_sliding(np.maximum, lowest, size) == hashes) & (in_run % SIZE == 0))


def _hashed_words(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word of a text, and the number of the line it stands in."""
    data = np.frombuffer(f" {text or ''}\n".encode().lower(), np.uint8)
    gaps = np.flatnonzero((data == 32) | ((data >= 9) & (data <= 13)))
    long = np.diff(gaps) > 1
    if not long.any():
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    place = np.arange(len(data)) - np.repeat(gaps, np.diff(gaps, append=len(data)))
    letters = np.where(place > 0, (data.astype(np.uint64) + np.uint64(1)) * _POWERS[place & 63], np.uint64(0))
    begins = gaps[:-1][long] + 1
    return _mix(np.add.reduceat(letters, begins)), np.searchsorted(np.flatnonzero(data == 10), begins)


def cut(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Arrays (starts, ends, first, last, shingles): the passages of a text in words, and the range of shingles of each."""
    word, line = _hashed_words(text)
    if not len(word):
        return *(np.zeros(0, np.int64) for _ in range(4)), word
    shingles = word[:1 - SHINGLE_WORDS].copy()
    for k in range(1, SHINGLE_WORDS):
        shingles = shingles * np.uint64(31) + word[k:len(word) - SHINGLE_WORDS + 1 + k]
    shingles = _mix(shingles)
    starts = np.flatnonzero(np.append(True, line[1:] != line[:-1]))
    ends = np.append(starts[1:], len(word))
    if len(word) >= SIZE:
        pieces = _chosen(shingles[:len(word) - SIZE + 1])
        pieces = np.setdiff1d(pieces, starts[ends - starts == SIZE], assume_unique=True)
        starts, ends = np.append(starts, pieces), np.append(ends, pieces + SIZE)
    first, last = starts.copy(), ends - SHINGLE_WORDS + 1
    # A paragraph too short for a shingle has one of all its words.
    short = np.flatnonzero(ends - starts < SHINGLE_WORDS)
    sizes = (ends - starts)[short]
    whole = sizes.astype(np.uint64)
    for k in range(SHINGLE_WORDS - 1):
        whole = np.where(k < sizes, whole * np.uint64(31) + word[np.minimum(starts[short] + k, len(word) - 1)], whole)
    first[short] = len(shingles) + np.arange(len(short))
    last[short] = first[short] + 1
    return starts, ends, first, last, np.append(shingles, _mix(whole))


def _fold(ufunc: np.ufunc, values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """``ufunc`` over each range of values; ranges may overlap."""
    return ufunc.reduceat(np.append(values, values[-1:]), np.stack((starts, ends), axis=1).ravel())[::2]


def _lists(parts: list[np.ndarray], kind) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, parts)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(parts) if parts else [], kind))


def passages(text: Column) -> Column:
    """Lists (start, size, digest, bands) of the passages of each text; starts and sizes count words.

    The paragraphs come first, and only they have bands, BANDS each.
    """

    @F.arrow_udf("struct<start:array<int>,size:array<int>,digest:array<bigint>,bands:array<bigint>>")
    def found(texts: pa.Array) -> pa.Array:
        columns = [[], [], [], []]
        for text in texts:
            starts, ends, first, last, shingles = cut(text.as_py())
            # Paragraphs come first, and the last of them ends the text; only they have bands.
            whole = int(np.argmax(ends == ends.max())) + 1 if len(ends) else 0
            bands = np.zeros((whole, BANDS), np.uint64)
            digest = np.zeros(len(starts), np.uint64)
            if len(starts):
                digest = _fold(np.add, _mix(shingles), first, last)
                for k, factor in enumerate(_FACTORS):
                    low = _fold(np.minimum, shingles * factor, first[:whole], last[:whole])
                    bands[:, k // ROWS] = _mix(bands[:, k // ROWS] + low + np.uint64(k + 1))
            values = starts, ends - starts, digest.view(np.int64), bands.view(np.int64).ravel()
            for column, value in zip(columns, values, strict=True):
                column.append(value)
        kinds = (pa.int32(), pa.int32(), pa.int64(), pa.int64())
        return pa.StructArray.from_arrays([_lists(c, k) for c, k in zip(columns, kinds, strict=True)],
                                          ["start", "size", "digest", "bands"])

    return found(text)


def shingle_sets(text: Column, wanted: Column) -> Column:
    """Array of (digest, shingles) for the passages of each text whose digests are wanted."""

    @F.arrow_udf("array<struct<digest:bigint,shingles:array<bigint>>>")
    def found(texts: pa.Array, wanted: pa.Array) -> pa.Array:
        sizes, digests, sets = [0], [np.zeros(0, np.int64)], []
        for text, asked in zip(texts, wanted, strict=True):
            _, _, first, last, shingles = cut(text.as_py())
            own = _fold(np.add, _mix(shingles), first, last).view(np.int64) if len(first) else digests[0]
            own, at = np.unique(own, return_index=True)
            held = np.isin(own, asked.values.to_numpy())
            sizes.append(int(held.sum()))
            digests.append(own[held])
            sets += [np.unique(shingles[first[i]:last[i]]).view(np.int64) for i in at[held].tolist()]
        rows = pa.StructArray.from_arrays([pa.array(np.concatenate(digests)), _lists(sets, pa.int64())], ["digest", "shingles"])
        return pa.ListArray.from_arrays(np.cumsum(sizes).astype(np.int32), rows)

    return found(text, wanted)


def surroundings(text: Column, starts: Column, digests: Column) -> Column:
    """Array of (start, digest, before, after, behind) for the pieces of each text.

    ``before`` and ``after`` are hashes of the words beside a piece, nearest first, and zeros past the
    text.  ``behind`` is how many words ``after`` holds.
    """

    @F.arrow_udf("array<struct<start:int,digest:bigint,before:binary,after:binary,behind:int>>")
    def found(texts: pa.Array, starts: pa.Array, digests: pa.Array) -> pa.Array:
        out, steps = [], np.arange(BESIDE)
        for text, places, names in zip(texts, starts, digests, strict=True):
            word = np.pad((_hashed_words(text.as_py())[0] >> np.uint64(32)).astype(np.uint32) | np.uint32(1), BESIDE)
            at, names = places.values.to_numpy().astype(np.int64), names.values.to_numpy()
            inside = at + SIZE + 2 * BESIDE <= len(word)
            at, names = at[inside], names[inside]
            before, after = word[at[:, None] + BESIDE - 1 - steps], word[at[:, None] + BESIDE + SIZE + steps]
            behind = (after > 0).sum(axis=1)
            out.append([{"start": s, "digest": d, "before": b.tobytes(), "after": a.tobytes(), "behind": n}
                        for s, d, b, a, n in zip(at.tolist(), names.tolist(), before, after, behind.tolist(), strict=True)])
        return pa.array(out, pa.list_(pa.struct({"start": pa.int32(), "digest": pa.int64(), "before": pa.binary(), "after": pa.binary(),
                                                 "behind": pa.int32()})))

    return found(text, starts, digests)


def _each_passage(docs: DataFrame) -> DataFrame:
    """Rows (key, start, size, digest, bands) from (key, text)."""
    cuts = docs.select("key", passages(F.col("text")).alias("cut"))
    return (cuts.select("key", "cut.bands", F.posexplode(F.arrays_zip("cut.start", "cut.size", "cut.digest")).alias("at", "one"))
            .select("key", "one.*", F.slice("bands", F.col("at") * BANDS + 1, BANDS).alias("bands")))


def in_cells(rows: DataFrame, group: str, member: Column) -> DataFrame:
    """``rows`` with columns (cell, shard), repeated so that any two rows of one group meet in a cell.

    A crowded group is dealt into parts, and each two parts are a cell.  A shard
    holds whole cells, of one or of many groups.
    """
    counts = cut_lineage(rows.groupBy(F.col(group).alias("crowd")).count())
    shards = max(1, (counts.agg(F.sum("count")).first()[0] or 0) // SHARD_ROWS)
    crowds = cut_lineage(counts.where(F.col("count") > CELL).select("crowd", F.ceil(F.col("count") / CELL).alias("parts")))
    own = F.pmod(F.xxhash64(member), F.col("parts"))
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), lambda i: i != own)
    cells = (F.when(F.col("parts").isNull(), F.array(F.lit(0).cast("long")))
             .otherwise(F.transform(others, lambda i: F.least(i, own) * F.col("parts") + F.greatest(i, own))))
    return (rows.join(sized(crowds, SENT_ROWS), F.col(group) == F.col("crowd"), "left")
            .withColumn("cell", F.explode(cells)).drop("crowd", "parts")
            .withColumn("shard", F.pmod(F.xxhash64(group, "cell"), F.lit(shards))))


def link_alike(sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Edges that join all sets of enough Jaccard similarity, as a forest: never all pairs of a dense group."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values, place = np.unique(np.concatenate(sets), return_inverse=True)
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, len(values), 4096):
        inside = (place >= start) & (place < start + 4096)
        holds = np.zeros((len(sets), min(4096, len(values) - start)), np.float32)
        holds[owner[inside], place[inside] - start] = 1
        shared += holds @ holds.T
    sizes = shared.diagonal().astype(np.float64)
    close = shared >= SIMILARITY * (sizes[:, None] + sizes - shared)
    edges, left = [], np.ones(len(sets), bool)
    for root in np.flatnonzero(close.sum(axis=1) > 1).tolist():
        todo = [root] if left[root] else []
        left[root] = False
        while todo:
            node = todo.pop()
            fresh = np.flatnonzero(close[node] & left).tolist()
            left[fresh] = False
            edges += [(node, other) for other in fresh]
            todo += fresh
    return edges


def alike(docs: DataFrame, cuts: DataFrame, repeated: DataFrame) -> DataFrame:
    """Edges (a, b) that connect all digests of different passages that share a band and are similar enough."""
    members = cut_lineage(cuts.select("key", "digest", F.explode("bands").alias("value"))
                          .join(sized(repeated.where("banded").select("value"), SENT_ROWS), "value")
                          .groupBy("value", "digest").agg(F.min("key").alias("holder")))
    # One document that holds a passage gives its shingles.
    wanted = cut_lineage(members.groupBy("digest").agg(F.min("holder").alias("holder"))
                         .groupBy("holder").agg(F.collect_list("digest").alias("wanted")))
    sets = cut_lineage(docs.join(sized(wanted, SENT_ROWS // 10), F.col("key") == F.col("holder"))
                       .select(F.inline(shingle_sets(F.col("text"), F.col("wanted"))))
                       .groupBy(F.col("digest").alias("of")).agg(F.first("shingles").alias("shingles")))

    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("value", "ascending"), ("cell", "ascending")]).combine_chunks()
        value, cell, digest = (rows[c].to_numpy() for c in ("value", "cell", "digest"))
        lists = rows["shingles"].combine_chunks()
        sets = np.split(lists.flatten().to_numpy(), np.cumsum(lists.value_lengths().to_numpy())[:-1])
        edges = np.flatnonzero((value[1:] != value[:-1]) | (cell[1:] != cell[:-1])) + 1
        found = [(a + i, a + j) for a, b in zip([0, *edges.tolist()], [*edges.tolist(), len(value)], strict=True) if b - a > 1
                 for i, j in link_alike(sets[a:b])]
        found = np.array(found, np.int64).reshape(-1, 2)
        return pa.table({"a": digest[found[:, 0]], "b": digest[found[:, 1]]})

    dealt = in_cells(members.select("value", "digest"), "value", F.col("digest"))
    return (dealt.join(sets, F.col("digest") == F.col("of")).select("shard", "value", "cell", "digest", "shingles")
            .groupBy("shard").applyInArrow(compare, "a long, b long"))


def _beside(docs: DataFrame, pieces: DataFrame, rows: int | None = None) -> DataFrame:
    """Rows (key, start, digest, before, after, behind): each piece with the words beside it.

    If ``pieces`` has a known and small number of rows, they are sent to the texts instead of shuffling these.
    """
    places = pieces.groupBy(F.col("key").alias("place_key")).agg(F.collect_list(F.struct("start", "digest")).alias("places"))
    if rows is not None and rows <= SENT_ROWS:
        places = F.broadcast(places)
    return (docs.join(places, F.col("key") == F.col("place_key"))
            .select("key", F.inline(surroundings(F.col("text"), F.col("places.start"), F.col("places.digest")))))


def _words(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint32).reshape(-1, BESIDE)


def _shared(group: np.ndarray, key: np.ndarray, words: np.ndarray) -> np.ndarray:
    """How many of the first words of each row a row of the same group and a lower key has too; rows are in the order of keys."""
    run, same, length = group, np.ones(len(key), bool), np.zeros(len(key), np.int32)
    for word in words.T:
        run = _mix(run * np.uint64(31) + word)
        # Rows are in the order of keys, so the first of equal runs has the lowest.
        _, first, which = np.unique(run, return_index=True, return_inverse=True)
        same = same & (word > 0) & (key[first[which]] < key)
        if not same.any():
            break
        length += same
    return length


def _outermost(batches):
    """Of sorted rows (digest, side, words, low), those that stand for all that other partitions can share words with.

    Rows that begin with the same words are neighbours.  If some are in another partition, the ones here
    include the first or the last row, and the lowest of them is enough.
    """
    rows = pa.Table.from_batches(batches) if (batches := list(batches)) else None
    if rows is None or not len(rows):
        return
    words, group = _words(rows["words"]), np.stack([rows[c].to_numpy() for c in ("digest", "side")])
    by_key, chosen = np.unique(rows["low"].to_numpy(), return_inverse=True)[1].argsort(kind="stable"), set()
    for end in (0, -1):
        same = np.logical_and.accumulate(words == words[end], axis=1) & (group == group[:, [end]]).all(axis=0)[:, None]
        chosen.update(by_key[same[by_key].argmax(axis=0)[same.any(axis=0)]].tolist())
    yield from rows.take(sorted(chosen)).to_batches()


def _shared_in_crowds(pieces: DataFrame, rows: int) -> DataFrame:
    """Rows (key, start, before, after) like those of ``widened``, for passages with any number of pieces.

    Equal surroundings are looked at once.  The different ones are sorted, so that each partition needs
    only a few rows of the others, and no piece is ever copied.  A piece shares all the words beside it
    with the first document that has the same ones, so only that document's pieces are looked up.
    """
    pieces, order = stored(pieces), ("digest", "side", "words")
    sorted_rows = cut_lineage(pieces.groupBy("digest", "before", "after").agg(F.min("key").alias("low"))
                              .select("digest", "low", F.posexplode(F.array("before", "after")).alias("side", "words"))
                              .groupBy(*order).agg(F.min("low").alias("low"))
                              .repartitionByRange(1 + rows // (10 * SHARD_ROWS), *order).sortWithinPartitions(*order))
    outer = sorted_rows.mapInArrow(_outermost, sorted_rows.schema).toArrow()

    def compare(batches):
        own = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if own is None or not len(own):
            return
        digest = own["digest"].to_numpy()
        others = outer.filter(pa.array(np.isin(outer["digest"].to_numpy(), digest[[0, -1]]))).cast(own.schema)
        both = pa.concat_tables([own, others])
        _, low = np.unique(both["low"].to_numpy(), return_inverse=True)
        by_key, words = low.argsort(kind="stable"), _words(both["words"])
        group = both["digest"].to_numpy().view(np.uint64) + _mix(both["side"].to_numpy().astype(np.uint64) + np.uint64(1))
        length = np.zeros(len(both), np.int32)
        length[by_key] = _shared(group[by_key], low[by_key], words[by_key])
        yield from own.append_column("length", pa.array(length[:len(own)])).append_column(
            "full", pa.array((words[:len(own)] > 0).sum(axis=1).astype(np.int32))).to_batches()

    kind = pieces.schema["key"].dataType.simpleString()
    found = cut_lineage(sorted_rows.mapInArrow(compare, f"digest long, side int, words binary, low {kind}, length int, full int")
                        .where("length < full")
                        .select(F.xxhash64(*order).alias("name"), "low", (F.col("full") - F.col("length")).alias("own")))
    out = pieces.select("key", "start", F.least("start", F.lit(BESIDE)).alias("before"), F.col("behind").alias("after"))
    for i, side in enumerate(("before", "after")):
        same = (F.xxhash64("digest", F.lit(i), side) == F.col("name")) & (F.col("key") == F.col("low"))
        first = pieces.join(sized(found, SENT_ROWS), same).select("key", "start", F.col("own").alias(f"own_{side}"))
        out = out.unionByName(first, allowMissingColumns=True)
    return out.groupBy("key", "start").agg(*((F.max(side) - F.coalesce(F.max(f"own_{side}"), F.lit(0))).alias(side)
                                             for side in ("before", "after")))


def widened(docs: DataFrame, pieces: DataFrame) -> DataFrame:
    """Rows (wide_key, wide_start, before, after): words beside each piece that a document of lower key has there too.

    ``pieces`` has rows (key, start, digest) and, if that is known already, ``crowded``: whether other
    pieces with the digest are too many to be compared by one task.
    """
    kind = pieces.schema["key"].dataType.simpleString()
    if "crowded" not in pieces.columns:
        pieces = pieces.join(pieces.groupBy("digest").agg((F.count("*") > CELL).alias("crowded")), "digest")
    total, in_crowds = pieces.agg(F.count("*"), F.count_if("crowded")).first()
    shards = max(1, total // SHARD_ROWS)

    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("key")
        _, key = np.unique(rows["key"].to_numpy(), return_inverse=True)
        group = rows["digest"].to_numpy().view(np.uint64)
        lengths = {side: pa.array(_shared(group, key, _words(rows[side]))) for side in ("before", "after")}
        return pa.table({"key": rows["key"], "start": rows["start"], **lengths})

    found = (_beside(docs, pieces.where("not crowded")).drop("behind").withColumn("shard", F.pmod(F.xxhash64("digest"), F.lit(shards)))
             .groupBy("shard").applyInArrow(compare, f"key {kind}, start int, before int, after int"))
    if in_crowds:
        found = found.union(_shared_in_crowds(_beside(docs, pieces.where("crowded"), in_crowds), in_crowds))
    return (found.groupBy(F.col("key").alias("wide_key"), F.col("start").alias("wide_start"))
            .agg(F.max("before").alias("before"), F.max("after").alias("after")))


def repeated_passages(docs: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows (key, start, size, cluster, removed) for each passage that another document holds too.

    ``start`` and ``size`` count words.  ``cluster`` names the group of alike
    passages, and ``removed`` is false in the document with the lowest key of the
    group, where the passage stays.  A removed piece reaches as far as the words
    around it are those of a document with a lower key.  Rows with a null key and
    null texts take no part; repeated rows of one key are one document.
    """
    docs = docs.where(F.col(key).isNotNull()).select(F.col(key).alias("key"), F.col(text).alias("text"))
    cuts = stored(_each_passage(docs))
    # A digest or band counts if several documents hold it; passages of one text overlap and share bands anyway.
    values = F.transform(F.concat(F.array("digest"), F.col("bands")), lambda v, i: F.struct(v.alias("value"), (i > 0).alias("banded")))
    repeated = cut_lineage(cuts.select("key", "digest", F.inline(values)).groupBy("value", "banded").agg(
        F.min("key").alias("first"), F.max("key").alias("last"), F.min("digest").alias("low"), F.max("digest").alias("high"),
        (F.count("*") > CELL).alias("crowded"))
        .where("first != last and (low != high or not banded)").select("value", "banded", "crowded"))
    linked = connected_components(alike(docs, cuts, repeated), "a", "b")
    # A digest that is only linked stands in one document, however often, and so is never crowded.
    alone = linked.select("node").union(linked.select("root").distinct()).withColumn("crowded", F.lit(False))
    clusters = cut_lineage(
        repeated.where("not banded").select("value", "crowded").union(alone).groupBy("value").agg(F.max("crowded").alias("crowded"))
        .join(linked, F.col("value") == F.col("node"), "left")
        .select("value", "crowded", F.coalesce("root", "value").alias("cluster")))
    held = stored(cuts.select("key", "start", "size", "digest")
                  .join(sized(clusters, SENT_ROWS), F.col("digest") == F.col("value"))
                  .select("key", "start", "size", "digest", "cluster", "crowded").distinct())
    spread = (held.groupBy(F.col("cluster").alias("of")).agg(F.min("key").alias("first"), F.max("key").alias("last"))
              .where("first != last").select("of", "first").repartition("of", "first"))
    wide = widened(docs, held.where(F.col("size") == SIZE).select("key", "start", "digest", "crowded"))
    removed = F.col("key") != F.col("first")
    before, after = (F.when(removed, F.coalesce(c, F.lit(0))).otherwise(0) for c in ("before", "after"))
    return (held.join(spread, F.col("cluster") == F.col("of"))
            .join(wide, (F.col("size") == SIZE) & (F.col("key") == F.col("wide_key")) & (F.col("start") == F.col("wide_start")), "left")
            .select(F.col("key").alias(key), (F.col("start") - before).alias("start"), (F.col("size") + before + after).alias("size"),
                    "cluster", removed.alias("removed")))


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that documents share."""
    return repeated_passages(table(spark, folder, "documents"))
