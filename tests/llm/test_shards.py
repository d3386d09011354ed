"""Shards hold every row once, in gapless slots, and differ little in bytes."""

from __future__ import annotations

from collections import defaultdict

from labledger.llm import shards

SCHEMA = "doc_id long, text string, shard string, range long"


def shards_of(spark, rows, path, **options):
    docs = spark.createDataFrame(rows, SCHEMA)
    found = shards.write_shards(docs, f"{path}/shards", **options)
    assert found.columns == ["doc_id", "text", "range", "shard", "slot"]
    out = defaultdict(list)
    for row in found.collect():
        out[row.shard].append(row)
    for held in out.values():
        assert sorted(r.slot for r in held) == list(range(len(held)))
    assert (sorted((str(r.doc_id), str(r.text), r.range) for held in out.values() for r in held)
            == sorted((str(i), str(t), n) for i, t, _, n in rows))
    return out


def weight(rows):
    return sum(len((r.text or "").encode()) + 1 for r in rows)


def test_shards_are_nearly_equal_and_keep_copies_together(spark, scratch):
    rows = [(i, f"{i // 2} " + "é" * (i * 37 % 200), "x", 5) for i in range(3000)]
    rows = [(i, rows[i - i % 2][1], "x", 5) for i in range(3000)]  # every text twice
    found = shards_of(spark, rows, scratch, shards=4)
    sizes = [weight(held) for held in found.values()]
    assert len(sizes) == 4 and max(sizes) < 1.02 * min(sizes)
    home = defaultdict(set)
    for number, held in found.items():
        for row in held:
            home[row.text].add(number)
    assert all(len(numbers) == 1 for numbers in home.values())


def test_one_text_and_one_row_with_most_copies_are_spread(spark, scratch):
    rows = [(i, "the same text", "x", 1) for i in range(1000)] + [(7, "the same row", "x", 1)] * 1000
    rows += [(i, f"text {i}", "x", 1) for i in range(500)] + [(None, None, None, None), (1, "", "x", 1), (1, "w" * 3000, "x", 1)]
    found = shards_of(spark, rows, scratch, shards=5)
    sizes = [weight(held) for held in found.values()]
    assert len(sizes) == 5 and max(sizes) < 1.05 * min(sizes)


def test_few_rows_and_none(spark, scratch):
    assert sum(map(len, shards_of(spark, [(1, "a", "x", 1), (2, "a", "x", 1)], f"{scratch}/few").values())) == 2
    assert not shards_of(spark, [], f"{scratch}/none")
