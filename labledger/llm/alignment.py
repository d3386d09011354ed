"""Alignment of two tokenizers over a corpus: which ids of one stand for which ids of the other.

A text's tokens under both tokenizers are cut into groups wherever a token of each
ends at the same byte; every id of a group's one side is linked with every id of its
other.  Texts are cut first where a single space stands between two other characters, as
no token crosses such a cut, so a worker aligns each distinct chunk once.

Most groups hold one token of each side, with the same bytes.  An array made beforehand
maps each id to the id of the same bytes, so these pairs are counted in vectors as long as
the vocabulary.  Only the other pairs are shuffled: once for each pair and block of
documents, with the places of the documents that hold it.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from labledger.llm.shared import Remembered, stored, table, text_blocks
from labledger.llm.tokens import PRE_TOKEN, printable_bytes

BYTE_LEVEL, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"
MARK = "▁"
#: Bytes of chunks that a worker remembers, and of text that makes up a block.
REMEMBERED_BYTES, BLOCK_BYTES = 32_000_000, 4_000_000

#: What stands before an id: after another of its side, as the first of a group, as the first of its B side.
_MARKS = ",;|"
_CUT = re.compile(r"(?<=\S) (?=\S)")
_INTS = ArrayType(IntegerType())
_COUNTS = ("n_a", "n_b", "n_groups", "n_links")
#: Rows of three parts: documents, links (a pair of ids in a block) and same (documents of an id and its equal).
_FOUND = StructType([
    StructField("part", StringType()), StructField("block", LongType()), StructField("place", IntegerType()),
    *(StructField(name, LongType()) for name in _COUNTS), StructField("groups_sha256", StringType()),
    StructField("a", IntegerType()), StructField("b", IntegerType()), StructField("documents", LongType()),
    StructField("items", _INTS), StructField("times", _INTS)])


def _spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size, all in one array."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


class Aligner:
    """Aligns texts under a byte-level BPE tokenizer (A) and a SentencePiece model (B)."""

    def __init__(self, byte_level: str, pieces: bytes):
        spec = json.loads(byte_level)
        byte, added = {c: i for i, c in enumerate(printable_bytes())}, {t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(map(byte.__getitem__, name)): i for name, i in spec["model"]["vocab"].items() if i not in added}
        merged = [ranks[bytes(map(byte.__getitem__, "".join(m).replace(" ", "")))] for m in spec["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError("the ids of the byte-level tokenizer must follow its order of merges")
        self.a = tiktoken.Encoding("byte-level", pat_str=PRE_TOKEN, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.width_a, self.width_b = max(ranks.values()) + 1, self.b.get_piece_size()
        #: The bytes of each id of A and of B, and their lengths.
        self.bytes = [b""] * self.width_a, [self._piece_bytes(i) for i in range(self.width_b)]
        for raw, i in ranks.items():
            self.bytes[0][i] = raw
        self.lengths = [np.array([len(raw) for raw in side], np.int64) for side in self.bytes]
        by_bytes = {raw: i for i, raw in enumerate(self.bytes[1]) if raw}
        #: For each id of A the id of B with the same bytes, or -1.
        self.same = np.array([by_bytes.get(raw, -1) for raw in self.bytes[0]], np.int64)
        #: Every id as text after each of the marks between ids.
        self.names = [mark + str(i) for mark in _MARKS for i in range(max(self.width_a, self.width_b))]
        self.known = Remembered(self.learn, REMEMBERED_BYTES)

    def _piece_bytes(self, i: int) -> bytes:
        if self.b.is_control(i) or self.b.is_unknown(i):
            return b""
        piece = self.b.id_to_piece(i)
        return bytes([int(piece[1:-1], 16)]) if self.b.is_byte(i) else piece.replace(MARK, " ").encode()

    def learn(self, chunks: list[str]) -> list[tuple | None]:
        """Of each chunk after a space: groups as text, their number, tokens of A and B, links (pair, times) as bytes.

        None where the tokens don't give back the chunk's bytes.
        """
        found = [self.a.encode_ordinary(" " + c) for c in chunks], self.b.encode(chunks, num_threads=1)
        whole = [(" " + c).encode() for c in chunks]
        good = [i for i, raw in enumerate(whole) if all(
            raw == b"".join([side[t] for t in ids[i]]) for side, ids in zip(self.bytes, found, strict=True))]
        out: list[tuple | None] = [None] * len(chunks)
        if not good:
            return out
        sizes = [np.array([len(ids[i]) for i in good], np.int64) for ids in found]
        sides = [np.fromiter(chain.from_iterable([ids[i] for i in good]), np.int64, n.sum())
                 for ids, n in zip(found, sizes, strict=True)]
        ends = [np.cumsum(lengths[ids]) for lengths, ids in zip(self.lengths, sides, strict=True)]
        common = np.intersect1d(*ends)
        groups = [np.searchsorted(common, e) for e in ends]
        chunk_ends = np.cumsum([len(whole[i]) for i in good])
        per_chunk = np.diff(np.searchsorted(common, chunk_ends) + 1, prepend=0)
        texts = self._texts(sides, groups, per_chunk)
        # Each distinct id of a group's A side meets each distinct id of its B side.
        (group_a, ids_a, times_a), (group_b, ids_b, times_b) = (
            self._distinct(g, ids, width) for g, ids, width in zip(groups, sides, (self.width_a, self.width_b), strict=True))
        sizes_b = np.bincount(group_b, minlength=len(common))
        partners = sizes_b[group_a]
        at = _spread((np.cumsum(sizes_b) - sizes_b)[group_a], partners)
        links = np.stack([np.repeat(ids_a, partners) * self.width_b + ids_b[at], np.repeat(times_a, partners) * times_b[at]], 1)
        cuts = 16 * np.searchsorted(np.repeat(group_a, partners), np.append(0, np.cumsum(per_chunk)))
        raw = links.tobytes()
        facts = zip(texts, per_chunk.tolist(), *(n.tolist() for n in sizes),
                    [raw[s:e] for s, e in pairwise(cuts.tolist())], strict=True)
        for i, fact in zip(good, facts, strict=True):
            out[i] = fact
        return out

    @staticmethod
    def _distinct(groups: np.ndarray, ids: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
        found, times = np.unique(groups * width + ids, return_counts=True)
        return found // width, found % width, times

    def _texts(self, sides: list, groups: list, per_chunk: np.ndarray) -> list[str]:
        """The groups of each chunk, such as ``1,2|3;4|5``: ids of A, a bar and ids of B, in order."""
        slot = np.concatenate([groups[0] * 2, groups[1] * 2 + 1])
        order = np.argsort(slot, kind="stable")
        slot = slot[order]
        mark = np.where(np.diff(slot, prepend=-1) > 0, 1 + slot % 2, 0)
        names = np.concatenate(sides)[order] + mark * (len(self.names) // len(_MARKS))
        parts = [self.names[i] for i in names.tolist()]
        cuts = np.searchsorted(slot, 2 * np.append(0, np.cumsum(per_chunk))).tolist()
        return ["".join(parts[s:e])[1:] for s, e in pairwise(cuts)]

    def block(self, texts: list[str | None]) -> dict[str, dict]:
        """What a block of texts yields: columns of its documents, its links and its counts of equal ids."""
        split = [_CUT.split(t) if t else [] for t in texts]
        known, n = self.known.cover(split), len(texts)
        if lost := {c for c in set(chain.from_iterable(split)) if known[c] is None}:
            split = [[] if lost.intersection(chunks) else chunks for chunks in split]
        number = {c: i for i, c in enumerate(set(chain.from_iterable(split)))}
        facts = [known[c] for c in number]
        sizes = np.array([len(chunks) for chunks in split], np.int64)
        chunk = np.fromiter(map(number.__getitem__, chain.from_iterable(split)), np.int64, sizes.sum())
        owner = np.repeat(np.arange(n), sizes)
        links = np.frombuffer(b"".join([f[4] for f in facts]), np.int64).reshape(-1, 2)
        held = np.array([len(f[4]) // 16 for f in facts], np.int64)
        pairs, pair = np.unique(links[:, 0], return_inverse=True)
        # A document's repeats of a chunk are taken together, then its links of the same pair.
        seen, often = np.unique(owner * len(facts) + chunk, return_counts=True)
        owner_of, chunk_of = np.divmod(seen, max(len(facts), 1))
        spread = held[chunk_of]
        at = _spread((np.cumsum(held) - held)[chunk_of], spread)
        key, times = pair[at] * n + np.repeat(owner_of, spread), links[at, 1] * np.repeat(often, spread)
        order = np.argsort(key, kind="stable")
        starts = np.flatnonzero(np.diff(key[order], prepend=-1))
        times = np.add.reduceat(times[order], starts) if len(starts) else times
        pair, owner_of = np.divmod(key[order][starts], n)
        documents = np.bincount(pair, minlength=len(pairs))
        ids_a, ids_b = np.divmod(pairs, self.width_b)
        equal = self.same[ids_a] == ids_b
        plain, others = np.flatnonzero(equal[pair]), np.flatnonzero(~equal[pair])
        plain = plain[np.argsort(owner_of[plain], kind="stable")]
        totals = {name: np.bincount(owner, np.array([f[k] for f in facts])[chunk] if facts else None, n).astype(np.int64)
                  for name, k in (("n_groups", 1), ("n_a", 2), ("n_b", 3))}
        return {
            "documents": {**totals, "n_links": np.bincount(owner_of, times, n).astype(np.int64), "place": np.arange(n),
                          "groups": [";".join([known[c][0] for c in chunks]) for chunks in split],
                          "items": (ids_a[pair[plain]], times[plain], np.bincount(owner_of[plain], minlength=n))},
            "links": {"a": ids_a[~equal], "b": ids_b[~equal], "documents": documents[~equal],
                      "items": (owner_of[others], times[others], documents[~equal])},
            "same": {"a": ids_a[equal], "b": ids_b[equal], "documents": documents[equal]}}


def _rows(part: str, block: int, columns: dict, schema: pa.Schema) -> pa.RecordBatch:
    """Columns of one part as a batch of the common schema; columns that they lack are null."""
    columns = dict(columns)
    if "items" in columns:
        *lists, sizes = columns.pop("items")
        ends = pa.array(np.append(0, np.cumsum(sizes)), pa.int32())
        columns |= {name: pa.ListArray.from_arrays(ends, pa.array(values, pa.int32()))
                    for name, values in zip(("items", "times"), lists, strict=True)}
    rows = len(next(iter(columns.values())))
    columns |= {"part": pa.array([part] * rows, pa.string()), "block": pa.array([block] * rows, pa.int64())}
    return pa.record_batch([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(rows, f.type)
                            for f in schema], schema=schema)


#: The aligners of this worker process, by the files that made them.
_aligners: dict[tuple[str, str], Aligner] = {}


def _aligned(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """Rows of the parts documents, links and same for blocks of ``docs``, which has the columns key and text."""
    with open(byte_level, encoding="utf-8") as a, open(pieces, "rb") as b:
        files = docs.sparkSession.sparkContext.broadcast((a.read(), b.read()))
    names = os.path.abspath(byte_level), os.path.abspath(pieces)
    schema = StructType([StructField("key", docs.schema["key"].dataType), *_FOUND])
    arrow = to_arrow_schema(schema)

    def found(batches):
        if names not in _aligners:
            _aligners[names] = Aligner(*files.value)
        aligner = _aligners[names]
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            texts, start = batch.column("text"), 0
            for part in text_blocks(texts, BLOCK_BYTES):
                columns = aligner.block(part)
                digests = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in columns["documents"].pop("groups")]
                columns["documents"] |= {"groups_sha256": digests, "key": batch.column("key").slice(start, len(part))}
                yield from (_rows(name, block, value, arrow) for name, value in columns.items())
                block, start = block + 1, start + len(part)

    return docs.mapInArrow(found, schema)


def _linked(best: np.ndarray):
    """A function from a block's links with their counts to each document's best links and sum of counts."""
    def summed(rows: pa.Table) -> pa.Table:
        items, times = (rows[c].combine_chunks().flatten().to_numpy() for c in ("items", "times"))
        sizes = pc.list_value_length(rows["items"]).to_numpy()
        counts, a = rows["count"].to_numpy(), rows["a"].to_numpy()
        places, at = np.unique(items, return_inverse=True)
        sums = (np.bincount(at, times * np.repeat(x, sizes)).astype(np.int64) for x in (counts == best[a], counts))
        return pa.table([rows["block"][:1].take(pa.array(np.zeros(len(places), np.int64))), places, *sums],
                        ["block", "place", "odd_best", "odd_sum"])
    return summed


def align_tokenizers(docs: DataFrame, byte_level: str, pieces: str, *, key: str = "doc_id",
                     text: str = "text") -> tuple[DataFrame, DataFrame]:
    """How the tokens of two tokenizers correspond, by document and by pair of ids.

    ``byte_level`` is the file of a byte-level BPE tokenizer (A), which gets each text after a
    space, and ``pieces`` that of a SentencePiece model (B), which puts a space there itself.

    The first result has one row for each row of ``docs``: its key, n_a, n_b, n_groups, n_links,
    n_best (links to the id of B found in most documents with their id of A, ties included),
    count_sum (over the links, the documents that hold the same pair) and groups_sha256, a digest
    of the groups written as ``a1,a2|b1;a3|b2,b3``.  The second has the columns a, b and documents: every
    pair of ids linked anywhere, with the number of documents.

    Texts that are null or empty, or whose tokens don't give back their bytes, have zeros and an
    empty digest.  Repeated rows and null keys count as documents of their own.  Other columns of
    ``docs`` are ignored, whatever their names.
    """
    spark = docs.sparkSession
    found = stored(_aligned(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), byte_level, pieces))
    links = found.where("part = 'links'").select("block", "a", "b", "documents", "items", "times")
    pairs = stored(found.where("part != 'documents'").groupBy("a", "b").agg(F.sum("documents").alias("documents")))
    # At most one row for each id of A: the most documents that any of its pairs has, and those of its equal.
    with open(byte_level, encoding="utf-8") as file:
        width = 1 + max(json.load(file)["model"]["vocab"].values())
    best, same = np.zeros(width, np.int64), np.zeros(width, np.int64)
    for a, most in pairs.groupBy("a").agg(F.max("documents")).collect():
        best[a] = most
    for a, count in found.where("part = 'same'").groupBy("a").agg(F.sum("documents")).collect():
        same[a] = count
    vectors = spark.sparkContext.broadcast((best, same))

    @F.arrow_udf("n_best long, count_sum long")
    def plain(items: pa.Array, times: pa.Array) -> pa.Array:
        best, same = vectors.value
        ids, often = items.flatten().to_numpy(), times.flatten().to_numpy()
        ends = np.append(0, np.cumsum(pc.list_value_length(items).to_numpy()))
        sums = (np.diff(np.append(0, np.cumsum(often * x))[ends]) for x in (same[ids] == best[ids], same[ids]))
        return pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in sums], ["n_best", "count_sum"])

    counted = (links.join(pairs.withColumnRenamed("documents", "count"), ["a", "b"])
               .select("block", "a", "count", "items", "times")
               .groupBy("block").applyInArrow(lambda rows: _linked(vectors.value[0])(rows),
                                              "block long, place int, odd_best long, odd_sum long"))
    documents = (found.where("part = 'documents'").withColumn("plain", plain("items", "times")).drop("items", "times")
                 .join(counted, ["block", "place"], "left"))
    totals = [(F.col(f"plain.{name}") + F.coalesce(odd, F.lit(0))).alias(name)
              for name, odd in (("n_best", "odd_best"), ("count_sum", "odd_sum"))]
    return documents.select(F.col("key").alias(key), *_COUNTS, *totals, "groups_sha256"), pairs


def document_alignment(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Groups and links between the tokens of two tokenizers in every document."""
    files = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    documents, _ = align_tokenizers(table(spark, folder, "documents"), os.path.join(files, BYTE_LEVEL),
                                    os.path.join(files, PIECES))
    return documents
