"""SentencePiece encoding and decoding with a lattice of vocabulary pieces.

The lattice of a word has an edge for every substring that is in the piece
table.  Edges of all distinct words of a batch are found at once, one substring
length at a time, by joining substring hashes to those of the table.  The edges
are then folded: each round takes, in every word, the best-scored edge that spans
exactly two of the symbols left there and joins them.  That is how models of
type BPE segment; a path of highest total score gives other ids for them.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labledger.llm.shared import Remembered, table, text_blocks

MODEL = "piece_bpe_32k.model"
#: Stands for a space inside pieces.
MARK = "▁"
#: Bytes of words that a worker remembers, and of text that it handles at once.
REMEMBERED_BYTES, BLOCK_BYTES = 64_000_000, 4_000_000

_CUT = re.compile("(?<=[^ ]) (?=[^ ])")
_STEP = np.uint64(0x100000001B3)
_MIX = np.uint64(0x9E3779B97F4A7C15)


class Pieces:
    """The piece table of a BPE model with byte fallback."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        self.bytes = [b"" if model.is_control(i) or model.is_unknown(i)
                      else bytes([int(model.id_to_piece(i)[1:-1], 16)]) if model.is_byte(i)
                      else model.id_to_piece(i).replace(MARK, " ").encode() for i in ids]
        self.byte_ids = np.array([i for i in ids if model.is_byte(i)], np.int32)
        normal = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        order = sorted(normal, key=lambda i: -model.get_score(i))
        self.single, by_size = {}, {}
        for rank, i in enumerate(order):
            if len(piece := model.id_to_piece(i)) == 1:
                self.single[piece] = i
            else:
                # Pieces of equal score compete by position only, so they share a rank.
                tied = rank and model.get_score(order[rank - 1]) == model.get_score(i)
                last = last if tied else rank
                by_size.setdefault(len(piece), []).append((piece, last, i))
        self.by_size = {}
        for size, found in sorted(by_size.items()):
            hashes = _rolling(np.frombuffer("".join(p for p, _, _ in found).encode("utf-32-le"), np.uint32), size)[::size]
            by_hash = np.argsort(hashes)
            self.by_size[size] = (hashes[by_hash], *(np.array([f[k] for f in found], np.int64)[by_hash] for k in (1, 2)))

    def edges(self, chars: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, ...]:
        """Arrays (start, end, rank, id) of all substrings of more than one character that are pieces."""
        out, rolled, size = [], chars.astype(np.uint64), 1
        for longer, (hashes, ranks, ids) in self.by_size.items():
            while size < longer and len(rolled) > 1:
                rolled = rolled[:-1] * _STEP + chars[size:]
                size += 1
            if size < longer:
                break
            marked = np.zeros(1 << 18, bool)
            marked[hashes * _MIX >> np.uint64(46)] = True
            at = np.flatnonzero(marked[rolled * _MIX >> np.uint64(46)])
            slot = np.minimum(np.searchsorted(hashes, rolled[at]), len(hashes) - 1)
            good = (hashes[slot] == rolled[at]) & (word[at] == word[at + size - 1])
            out.append((at[good], at[good] + size, ranks[slot[good]], ids[slot[good]]))
        return tuple(np.concatenate(x) if out else np.zeros(0, np.int64) for x in zip(*out, strict=True)) or (
            np.zeros(0, np.int64),) * 4

    def segment(self, found: list[str]) -> list[bytes]:
        """The ids of each word, as the bytes of 32-bit integers."""
        chars = np.frombuffer("".join(found).encode("utf-32-le"), np.uint32)
        sizes = np.array([len(w) for w in found], np.int64)
        word = np.repeat(np.arange(len(found)), sizes)
        start, end, rank, ids = self.edges(chars, word)
        order = np.lexsort((start, word[start] if len(start) else start))
        start, end, rank, ids = start[order], end[order], rank[order], ids[order]
        begins = np.ones(len(chars) + 1, bool)
        chosen = np.full(len(chars), -1, np.int64)
        while len(start):
            symbol = np.cumsum(begins) - 1
            joins = symbol[end] - symbol[start] == 2
            owner, firsts = np.unique(word[start], return_index=True)
            best = np.minimum.reduceat(np.where(joins, rank, 1 << 40), firsts)
            lengths = np.diff(firsts, append=len(start))
            at = np.flatnonzero(joins & (rank == np.repeat(best, lengths)))
            # Of edges that share a symbol, as in a run of one letter, the first, third, fifth ... are joined.
            fresh = np.append(True, (start[at[1:]] >= end[at[:-1]])) if len(at) else np.zeros(0, bool)
            runs = np.flatnonzero(fresh)
            at = at[(np.arange(len(at)) - np.repeat(runs, np.diff(runs, append=len(at)))) % 2 == 0]
            chosen[start[at]] = ids[at]
            begins[np.flatnonzero(begins)[symbol[start[at]] + 1]] = False
            # A boundary never comes back, so edges that begin or end inside a symbol are over.
            alive = begins[start] & begins[end] & np.repeat(best < 1 << 40, lengths)
            alive[at] = False
            start, end, rank, ids = start[alive], end[alive], rank[alive], ids[alive]
        kept = np.flatnonzero(begins[:-1])
        values, last = chosen[kept], np.diff(kept, append=len(chars))
        plain = np.flatnonzero((values < 0) & (last == 1))
        letters, back = np.unique(chars[kept[plain]], return_inverse=True)
        values[plain] = np.array([self.single.get(chr(c), -2) for c in letters.tolist()], np.int64)[back]
        spread = np.ones(len(values), np.int64)
        unknown = np.flatnonzero(values == -2)
        raw = [self.byte_ids[list(chr(c).encode())] for c in chars[kept[unknown]].tolist()]
        spread[unknown] = [len(r) for r in raw]
        flat = np.repeat(values, spread).astype(np.int32)
        if raw:
            flat[np.repeat(values == -2, spread)] = np.concatenate(raw)
        edges = np.cumsum(np.bincount(word[kept], weights=spread, minlength=len(found)).astype(np.int64)).tolist()
        data = flat.tobytes()
        return [data[4 * a:4 * b] for a, b in zip([0, *edges], edges, strict=False)]


def _rolling(chars: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` characters that begin at each place."""
    rolled = chars.astype(np.uint64)
    for k in range(1, size):
        rolled = rolled[:-1] * _STEP + chars[k:]
    return rolled


class Encoder:
    """Encodes texts word by word, remembering the words it has seen."""

    def __init__(self, pieces: Pieces):
        self.known = Remembered(lambda found: pieces.segment([MARK + w.replace(" ", MARK) for w in found]), REMEMBERED_BYTES)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        texts = [(t or "").replace(MARK, " ") for t in texts]
        # Runs of spaces form pieces of their own, so a cut needs a single space.
        split = [[] if not t else _CUT.split(t) if "  " in t or t[0] == " " or t[-1] == " " else t.split(" ")
                 for t in texts]
        known = self.known.cover(split).__getitem__
        return [b"".join(map(known, found)) for found in split]


#: The encoders of this worker process, by model file.
_encoders: dict[str, Encoder] = {}


class Codec:
    """Columns of ids and texts under one model file, which is read here and travels to the executors."""

    def __init__(self, spark: SparkSession, model: str):
        self.pieces = spark.sparkContext.broadcast(Pieces(model))
        self.name = os.path.abspath(model)

    def encode(self, text: Column) -> Column:
        """Piece ids of each text, without begin or end ids; null and empty texts have none."""
        pieces, name = self.pieces, self.name

        @F.arrow_udf("array<int>")
        def encoded(texts: pa.Array) -> pa.Array:
            if name not in _encoders:
                _encoders[name] = Encoder(pieces.value)
            out = [ids for block in text_blocks(texts, BLOCK_BYTES) for ids in _encoders[name].encode(block)]
            offsets = np.cumsum([0, *(len(x) // 4 for x in out)]).astype(np.int32)
            return pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(out), np.int32))

        return encoded(text)

    def decode(self, ids: Column) -> Column:
        """The text of each array of ids; a null array gives a null text."""
        pieces = self.pieces

        @F.arrow_udf("string")
        def decoded(arrays: pa.Array) -> pa.Array:
            piece = pieces.value.bytes.__getitem__
            return pa.array([None if not a.is_valid else
                             b"".join(map(piece, a.values.to_numpy().tolist())).removeprefix(b" ").decode(errors="replace")
                             for a in arrays], pa.string())

        return decoded(ids)


def encode_texts(docs: DataFrame, model: str, *, text: str = "text") -> DataFrame:
    """``docs`` with the columns piece_ids, n_pieces and round_trip, in place of any so named.

    ``round_trip`` tells whether decoding the ids gives the text back.  The model
    writes spaces as U+2581, so a text that holds that character gets spaces back.
    """
    codec = Codec(docs.sparkSession, model)
    content = F.translate(F.coalesce(F.col(text), F.lit("")), MARK, " ")
    encoded = docs.withColumn("piece_ids", codec.encode(F.col(text)))
    return encoded.withColumns({"n_pieces": F.size("piece_ids").cast("long"),
                                "round_trip": codec.decode(F.col("piece_ids")) == content})


def document_pieces(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Piece ids of every document, with the check that they decode to its text."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL)
    return (encode_texts(table(spark, folder, "documents").select("doc_id", "text"), path)
            .select("doc_id", "piece_ids", "n_pieces", "round_trip"))
