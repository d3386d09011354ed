"""Groups and links of two tokenizers equal those worked out from their libraries' tokens."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from labledger.llm import alignment

SCHEMA = "doc_id long, text string, block string, a string"


@pytest.fixture(scope="module")
def files():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, alignment.BYTE_LEVEL), os.path.join(folder, alignment.PIECES)


def plain_groups(text, a, b, raw):
    """Tokens in order, with a cut wherever both sides have used up the same bytes."""
    if not text:
        return []
    ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    if any(b"".join(side[i] for i in found) != (" " + text).encode() for side, found in zip(raw, ids, strict=True)):
        return []
    ends = []
    for side, found in zip(raw, ids, strict=True):
        at, places = 0, []
        for i in found:
            at += len(side[i])
            places.append(at)
        ends.append(places)
    cuts, groups = sorted(set(ends[0]) & set(ends[1])), []
    for before, cut in zip([0, *cuts], cuts, strict=False):
        groups.append([[i for i, end in zip(found, places, strict=True) if before < end <= cut]
                       for found, places in zip(ids, ends, strict=True)])
    return groups


def test_equals_library_tokens(spark, files, monkeypatch):
    monkeypatch.setattr(alignment, "BLOCK_BYTES", 500)
    pick = random.Random(5)
    texts = ["".join(pick.choice(["a", "b", " ", "  ", "\n", "\t", "é", "中", "▁", "😀", "'s", "12", "<|endoftext|>", "the ", "Haus ",
                                  "\x1c", "\xa0"]) for _ in range(pick.randint(0, 40))) for _ in range(150)]
    texts += [None, "", " ", "the cat", "the cat", "word " * 400, "x" * 3000, "中文" * 500]
    rows = [(i, t, "x", "y") for i, t in enumerate(texts)] + [(None, "the cat", "x", "y")]
    documents, pairs = alignment.align_tokenizers(spark.createDataFrame(rows, SCHEMA).repartition(3), *files)
    found = {(r.doc_id, *r[1:]) for r in documents.collect()}

    a, b = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    with open(files[0], encoding="utf-8") as one, open(files[1], "rb") as other:
        raw = alignment.Aligner(one.read(), other.read()).bytes
    groups = [plain_groups(t, a, b, raw) for _, t, *_ in rows]
    links = [Counter((x, y) for one, other in g for x in one for y in other) for g in groups]
    held = Counter(pair for found in links for pair in found)
    most = Counter()
    for (x, _), n in held.items():
        most[x] = max(most[x], n)
    wanted = set()
    for (i, *_), g, link in zip(rows, groups, links, strict=True):
        digest = ";".join("|".join(",".join(map(str, side)) for side in group) for group in g)
        wanted.add((i, sum(len(x) for x, _ in g), sum(len(y) for _, y in g), len(g), sum(link.values()),
                    sum(n for pair, n in link.items() if held[pair] == most[pair[0]]), sum(n * held[pair] for pair, n in link.items()),
                    hashlib.sha256(digest.encode()).hexdigest() if g else ""))
    assert found == wanted and documents.count() == len(rows)
    assert {(r.a, r.b): r.documents for r in pairs.collect()} == dict(held)


def test_empty_table(spark, files):
    documents, pairs = alignment.align_tokenizers(spark.createDataFrame([], SCHEMA), *files)
    assert documents.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert documents.count() == pairs.count() == 0
