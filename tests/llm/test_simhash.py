"""SimHash near-duplicates against a brute-force version."""

import random

import numpy as np
import pytest
import xxhash

from labledger.llm import simhash
from labledger.llm.components import connected_components


def brute_print(text, size=4):
    found = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        found = found.replace(c, " ")
    found = [w for w in found.split(" ") if w]
    if not found:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(found[i:i + size]), 42) for i in range(max(1, len(found) - size + 1))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(items):
    """Lowest key that links of at most 4 bits reach, for (key, fingerprint) pairs."""
    groups = [{i} for i in range(len(items))]
    for i in range(len(items)):
        for j in range(i):
            if (items[i][1] ^ items[j][1]).bit_count() <= 4 and groups[i] is not groups[j]:
                groups[i] |= groups[j]
                for k in groups[j]:
                    groups[k] = groups[i]
    return [min((items[k][0] for k in g if items[k][0] is not None), default=None) for g in groups]


@pytest.fixture(scope="module")
def rows():
    """Invented texts: copies, near copies, odd white space, nulls, repeated and missing keys."""
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 7))) for _ in range(300)]
    base = [" ".join(rng.choices(vocabulary, k=rng.choice([1, 3, 4, 5, 60, 400]))) for _ in range(120)]
    texts = base + base[:15]
    for text in base:
        found = text.split(" ")
        if len(found) > 50:
            found[rng.randrange(len(found))] = "Changed"
            texts.append("\n".join(found))
    texts += [None, "", " \t\n", "A B c\x85d \x1c e", "x " * 3000, "X\x0by"]
    keyed = list(enumerate(texts, 5))
    rng.shuffle(keyed)
    return [*keyed, keyed[0], (None, texts[0]), (None, "alone without a key " * 9)]


def test_fingerprints_and_components_equal_brute_force(spark, rows):
    docs = spark.createDataFrame([(k, t, "x") for k, t in rows], "doc_id long, text string, component_id string")
    got = simhash.near_duplicates(docs).collect()
    prints = [(k, brute_print(t)) for k, t in rows]
    wanted = [(k, f"{p:016x}", c) for (k, p), c in zip(prints, brute_components(prints), strict=True)]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, wanted))


def test_empty_table(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_trees_with_many_shards_lose_no_close_pair():
    rng = np.random.default_rng(1)
    seeds = rng.integers(0, 1 << 63, 3000, dtype=np.uint64)
    flips = np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, (4, 3000)).astype(np.uint64), axis=0)
    dense = seeds[0] ^ (np.uint64(1) << rng.integers(0, 64, 900).astype(np.uint64)) ^ np.uint64(5)
    prints = np.unique(np.concatenate((seeds, seeds ^ flips, dense)))
    trees = simhash.fit_trees(prints[::7], 400_000)
    index, shard, member = simhash.shards(trees, prints, 4)
    assert member.sum() == simhash.BANDS * len(prints) and len(np.unique(shard[member])) > 300
    edges = []
    for s in np.unique(shard):
        own = shard == s
        edges += zip(*(x.tolist() for x in simhash.link_shard(prints[index[own]], member[own], 4)), strict=True)
    parent = {p: p for p in prints.tolist()}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        parent[root(a)] = root(b)
    close = np.argwhere(np.triu(np.bitwise_count(prints[:, None] ^ prints) <= 4, 1))
    assert len(close) > 3000
    assert all(root(int(prints[i])) == root(int(prints[j])) for i, j in close)


def test_components_of_a_chain_a_star_and_odd_edges(spark):
    chain = [(i, i + 1) for i in range(100, 140)]
    star = [(7, i) for i in range(200, 260)]
    edges = [*chain, *star, (5, 5), (None, 3), (3, None), (300, 2), (2, 300)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()))
    assert got == {**{i: 100 for i in range(101, 141)}, **{i: 7 for i in range(200, 260)}, 300: 2}
