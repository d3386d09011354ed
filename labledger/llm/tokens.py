"""Exact token counts for byte-level BPE tokenizers, by merging many pre-tokens at once.

Texts are cut where a single space stands between two other characters, as no
token crosses such a cut.  A worker counts each distinct chunk once: its
pre-tokens lie side by side in one flat array of symbols, and each round merges
the lowest-rank pair of every pre-token at the same time, until none is left.
"""

from __future__ import annotations

import json
import math
import os
import re

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labledger.llm.shared import Remembered, table, text_blocks

#: The split pattern of byte-level BPE.
PRE_TOKEN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
#: Bytes of chunks that a worker remembers, and of text that it handles at once.
REMEMBERED_BYTES, BLOCK_BYTES = 64_000_000, 8_000_000

_ODD_START = re.compile(r"[^ ]*\s |\s*$| ")


def printable_bytes() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable bytes stand for themselves; the others get code points from 256 on, in order.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


class Merges:
    """The merges of a tokenizer file as sorted arrays."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocabulary = spec["model"]["vocab"]
        pairs = [p.split(" ") if isinstance(p, str) else p for p in spec["model"]["merges"]]
        left, right, merged = (np.array([vocabulary[x] for x in part], np.int64) for part in (
            [a for a, _ in pairs], [b for _, b in pairs], [a + b for a, b in pairs]))
        self.width = max(vocabulary.values()) + 1
        keys = left * self.width + right
        order = np.argsort(keys, kind="stable")
        self.keys, self.by_key, self.merged = keys[order], order, merged
        self.bytes = np.array([vocabulary[c] for c in printable_bytes()], np.int64)
        self.byte_pairs = self.rank(np.repeat(self.bytes, 256), np.tile(self.bytes, 256))
        self.special = [t["content"] for t in spec["added_tokens"]]

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of symbols; the number of merges where there is none."""
        key = left * self.width + right
        slot = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[slot] == key, self.by_key[slot], len(self.keys))

    def surviving(self, data: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Number of symbols left of each sequence once no pair can be merged.

        ``data`` holds the bytes of all sequences, one after the other, and ``sizes`` their lengths.
        """
        none, counts = len(self.keys), sizes.copy()
        symbols, owner = self.bytes[data], np.repeat(np.arange(len(sizes)), sizes)
        ranks = np.full(len(data), none)  # of each symbol with the next one
        ranks[:-1] = self.byte_pairs[data[:-1].astype(np.int64) * 256 + data[1:]]
        ranks[:-1][owner[:-1] != owner[1:]] = none
        while len(symbols):
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            best = np.repeat(np.minimum.reduceat(ranks, starts), np.diff(starts, append=len(owner)))
            at = np.flatnonzero((ranks == best) & (ranks < none))
            # Of overlapping pairs, as in a run of one letter, the first, third, fifth ... are merged.
            runs = np.flatnonzero(np.diff(at, prepend=-2) > 1)
            at = at[(np.arange(len(at)) - np.repeat(runs, np.diff(runs, append=len(at)))) % 2 == 0]
            symbols[at] = self.merged[ranks[at]]
            counts -= np.bincount(owner[at], minlength=len(counts))
            alive = best < none
            alive[at + 1] = False
            changed = (np.cumsum(alive) - 1)[at]
            symbols, owner, ranks = symbols[alive], owner[alive], ranks[alive]
            stale = np.zeros(len(symbols), bool)
            stale[changed] = stale[np.maximum(changed - 1, 0)] = True
            changed = np.flatnonzero(stale)
            following = np.minimum(changed + 1, len(symbols) - 1)
            ranks[changed] = np.where((owner[changed] == owner[following]) & (changed < following),
                                      self.rank(symbols[changed], symbols[following]), none)
        return counts


class Counter:
    """Counts the tokens of texts, remembering the chunks between single spaces."""

    def __init__(self, merges: Merges):
        self.merges, self.pattern = merges, regex.compile(PRE_TOKEN)
        self.known = Remembered(self.learn, REMEMBERED_BYTES)
        longest_first = sorted(merges.special, key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, longest_first))) if longest_first else None

    def sizes(self, chunks: list[str]) -> np.ndarray:
        """Tokens of each of the chunks, which stand for themselves."""
        found = [self.pattern.findall(c) for c in chunks]
        return self.tokens([p for pieces in found for p in pieces], np.array([len(x) for x in found], np.int64))

    def tokens(self, pieces: list[str], owned: np.ndarray) -> np.ndarray:
        """Tokens of each group of pieces, of which ``owned`` has the sizes."""
        raw = [p.encode() for p in pieces]
        counts = self.merges.surviving(np.frombuffer(b"".join(raw), np.uint8),
                                       np.fromiter(map(len, raw), np.int64, len(raw)))
        return np.diff(np.append(0, np.cumsum(counts))[np.append(0, np.cumsum(owned))])

    def learn(self, chunks: list[str]) -> list[float]:
        """Tokens of each chunk after a space; not a number where white space at an edge would join that space."""
        plain = [bool(c) and not (c[0].isspace() or c[-1].isspace()) for c in chunks]
        good = [c for c, p in zip(chunks, plain, strict=True) if p]
        # Tokens never cross these spaces, so one pass over the joined chunks finds the pre-tokens of each.
        pieces = self.pattern.findall(" " + " ".join(good)) if good else []
        ends = np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces)))
        wanted = np.cumsum(np.fromiter(map(len, good), np.int64, len(good)) + 1)
        counts = iter(self.tokens(pieces, np.diff(np.searchsorted(ends, wanted) + 1, prepend=0)).tolist())
        return [next(counts) if p else math.nan for p in plain]

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text; a special token's string inside a text is one token."""
        parts = [self.special.split(t) if self.special else [t] for t in texts]
        flat = [p for found in parts for p in found]
        split = [p.split(" ") for p in flat]
        heads = self.sizes([chunks.pop(0) for chunks in split]).tolist()
        known = self.known.cover(split).__getitem__
        totals = [head + sum(map(known, chunks)) for head, chunks in zip(heads, split, strict=True)]
        # A first chunk that is empty or ends in white space joins what follows too.
        odd = [i for i, (t, p) in enumerate(zip(totals, flat, strict=True)) if t != t or _ODD_START.match(p)]
        for i, size in zip(odd, self.sizes([flat[i] for i in odd]).tolist(), strict=True):
            totals[i] = size
        totals = iter(totals)
        return [len(found) - 1 + sum(next(totals) for _ in found) for found in parts]


#: The counters of this worker process, by tokenizer file.
_counters: dict[str, Counter] = {}


def token_count(spark: SparkSession, text: Column, tokenizer: str) -> Column:
    """Number of tokens of each text under the tokenizer file; null counts as empty.

    The file is read once here, and its merges travel to the executors.
    """
    merges = spark.sparkContext.broadcast(Merges(tokenizer))
    name = os.path.abspath(tokenizer)

    @F.arrow_udf("long")
    def counted(texts: pa.Array) -> pa.Array:
        if name not in _counters:
            _counters[name] = Counter(merges.value)
        return pa.array([n for block in text_blocks(texts, BLOCK_BYTES)
                         for n in _counters[name].count([t or "" for t in block])], pa.int64())

    return counted(text)


def count_tokens(docs: DataFrame, tokenizer: str, *, text: str = "text", limit: int = TOKEN_LIMIT) -> DataFrame:
    """``docs`` with the columns n_bytes, n_tokens and over_limit, in place of any so named.

    A null text counts as an empty one: no bytes, no tokens.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    counted = docs.withColumns({"n_bytes": F.octet_length(content).cast("long"),
                                "n_tokens": token_count(docs.sparkSession, F.col(text), tokenizer)})
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document, and whether they exceed the limit of one training sequence."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    return (count_tokens(table(spark, folder, "documents").select("doc_id", "text"), path)
            .select("doc_id", "n_bytes", "n_tokens", "over_limit"))
