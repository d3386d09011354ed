"""Secrets in texts: strong patterns, and weak parts that only count as credentials together.

A short password, a user name or a service address alone is ordinary text.  Within
one scope of a text they form a credential.  The scan finds such parts, joins them
by the distance of their positions, and reports a weak part only with its
complement nearby.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labledger.llm.shared import table

#: Characters between two parts of one credential, at most.
SCOPE = 300
MASK = "[SECRET]"
#: Kinds of spans, in the order in which spans of one start are listed.
KINDS = ("assign", "access", "hex", "login", "pass", "endpoint", "bare")

_ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")
#: Key words count inside longer names too, with parts joined by underscores or hyphens: DB_PASSWORD, secret_access_key.
_BEGIN, _SET = r"(?<![a-z0-9])", r"""(?:[_-][a-z0-9]+){0,8}+["']?\x20*[:=]\x20*["']?"""
_LOGIN = re.compile(rf"""(?ai:{_BEGIN}(?:user(?:name|_?id)?|login|account|client_?id){_SET}[\w.@+-]{{3,}})""")
_PASS = re.compile(rf"""(?ai:{_BEGIN}(?:password|passwd|passphrase|pwd|pass|secret|token|api[_-]?key){_SET}[^\s"',;]{{4,}})""")
_ENDPOINT = re.compile(rf"""(?ai:\b[a-z][a-z0-9+.-]{{1,20}}://[^\s"'<>]{{4,}}|{_BEGIN}(?:host|endpoint|server){_SET}[\w.:-]{{4,}})""")
#: Strings without a label that may be the key to an access identifier nearby, if their characters vary enough.
_BARE = re.compile(r"(?<![A-Za-z0-9/+_=-])[A-Za-z0-9/+_-]{20,}={0,2}(?![A-Za-z0-9/+_=-])")
BARE_BITS = 3.7


def _bits(text: str) -> float:
    """Entropy of a string's characters, in bits for each."""
    shares = np.unique(list(text), return_counts=True)[1] / len(text)
    return float(-(shares * np.log2(shares)).sum())


def _near(starts: list[int], others: list[int], scope: int) -> np.ndarray:
    """For each start, whether one of the others is at most ``scope`` away."""
    others = np.sort(np.array(others, np.int64))
    starts = np.array(starts, np.int64)
    return np.searchsorted(others, starts + scope, "right") > np.searchsorted(others, starts - scope, "left")


def find_secrets(text: str | None, scope: int = SCOPE) -> list[tuple[int, int, int]]:
    """Spans (start, kind, end) of a text in order; kinds are positions in KINDS."""
    if not text:
        return []
    paired = ":" in text or "=" in text
    spans = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 12] if paired else []
    spans += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 18]
    spans += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    if paired:
        strong = {s for s, kind, _ in spans if kind == 0}
        passes = [m.span() for m in _PASS.finditer(text)]
        logins = [m.span() for m in _LOGIN.finditer(text)] if passes or spans else []
        if passes or logins:
            ends = [m.span() for m in _ENDPOINT.finditer(text)]
            keys = [a for a, _ in passes] + list(strong)
            names = [a for a, _ in logins] + [s for s, kind, _ in spans if kind == 1]
            places = [a for a, _ in ends]
            by_pass = _near([a for a, _ in passes], names + places, scope)
            by_login = _near([a for a, _ in logins], keys, scope)
            by_place = _near(places, keys, scope) & _near(places, names, scope)
            spans += [(a, 3, b) for (a, b), ok in zip(logins, by_login, strict=True) if ok]
            spans += [(a, 4, b) for (a, b), ok in zip(passes, by_pass, strict=True) if ok and a not in strong]
            spans += [(a, 5, b) for (a, b), ok in zip(ends, by_place, strict=True) if ok]
    access = [s for s, kind, _ in spans if kind == 1]
    if access:
        bare = [m.span() for m in _BARE.finditer(text) if re.search("[0-9A-Z]", m[0]) and re.search("[a-z]", m[0]) and _bits(m[0]) >= BARE_BITS]
        bare = [(a, b) for a, b in bare if not any(s < b and a < e for s, _, e in spans)] if bare else []
        spans += [(a, 6, b) for (a, b), ok in zip(bare, _near([a for a, _ in bare], access, scope), strict=True) if ok]
    return sorted(spans)


def secret_spans(text: Column, scope: int = SCOPE) -> Column:
    """Array of (kind, start, end) of each text, by start and then kind, in code points with the end left out."""
    spans = "array<struct<kind:string,start:bigint,end:bigint>>"

    @F.arrow_udf(spans)
    def scanned(texts: pa.Array) -> pa.Array:
        return pa.array([[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in find_secrets(t.as_py(), scope)]
                         for t in texts], pa.list_(pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})))

    return scanned(text)


def mask_secrets(text: Column, scope: int = SCOPE) -> Column:
    """Each text with its secrets replaced by a mask; overlapping spans get one mask, and null stays null."""

    @F.arrow_udf("string")
    def masked(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts.to_pylist():
            parts, last = [], 0
            for start, _, end in find_secrets(text, scope):
                if start >= last:
                    parts += [text[last:start], MASK]
                last = max(last, end)
            out.append("".join([*parts, text[last:]]) if parts else text)
        return pa.array(out, pa.string())

    return masked(text)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")


def scan_secrets(docs: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows (key, n_assign, n_access, n_hex, base_sha256, spans), one for each row of ``docs``.

    ``base_sha256`` is the digest of the strong spans as ``kind:start:end`` lists
    them, ``spans`` lists all.  Null and empty texts have no spans: three zeros,
    the digest of an empty string, and an empty list.
    """
    strong = F.filter("found", lambda s: s.kind.isin(*KINDS[:3]))
    kinds = F.transform("found", lambda s: s.kind)
    count = {f"n_{k}": (F.size("found") - F.size(F.array_remove(kinds, k))).cast("long") for k in KINDS[:3]}
    found = docs.select(F.col(key).alias("key"), secret_spans(F.col(text)).alias("found"))
    return found.select(F.col("key").alias(key), *(c.alias(n) for n, c in count.items()),
                        F.sha2(_listed(strong), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document."""
    return scan_secrets(table(spark, folder, "documents"))
