"""The text operators on small invented rows, against brute force, exact round trips and held-out labels."""

import os
import random

import numpy as np
import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from labledger.llm import licenses, lines, passages, pieces, quality, secrets, templates, tokens, urls

ODD = [None, "", " ", "\n\t", "a", "a  b", " a ", "é" * 40, "x" * 3000, "word " * 2000, "<|endoftext|> a<|endoftext|>",
       "don't 12 ½ ²x 漢字かな🙂", "▁a ▁", "\x85 b\x1cc", "tab\t end ", "\x00z"]


@pytest.fixture(scope="module")
def prose():
    """Invented sentences of random words."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdefghilmnorstu", k=rng.randint(2, 9))) for _ in range(900)]

    def text(sentences):
        return " ".join(" ".join(rng.choices(vocabulary, k=rng.randint(6, 14))).capitalize() + "." for _ in range(sentences))

    return text


def frame(spark, texts, extra="x"):
    rows = [(i, t, extra, "en", None) for i, t in enumerate(texts)] + [(None, "row without a key", extra, None, 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_tokens string, key long")


def test_token_counts_and_pieces_equal_the_libraries(spark, prose):
    folder = os.environ["TOKENIZER_DIR"]
    texts = ODD + [prose(9) for _ in range(20)]
    got = {r.doc_id: r for r in tokens.count_tokens(frame(spark, texts), f"{folder}/{tokens.TOKENIZER}").collect()}
    library = tokenizers.Tokenizer.from_file(f"{folder}/{tokens.TOKENIZER}")
    for i, text in enumerate(texts):
        assert got[i].n_tokens == len(library.encode(text or "", add_special_tokens=False).ids), repr(text)
        assert got[i].n_bytes == len((text or "").encode())
    model = f"{folder}/{pieces.MODEL}"
    got = {r.doc_id: r for r in pieces.encode_texts(frame(spark, texts), model).collect()}
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    for i, text in enumerate(texts):
        assert got[i].piece_ids == library.encode(text or ""), repr(text)
        assert got[i].round_trip


def test_quality_of_held_out_documents(spark, prose):
    rows = [(i, prose(5) if i % 3 else prose(5).replace(" ", "### "), int(i % 3 > 0)) for i in range(300)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.fit(labelled.drop("quality"), labelled.drop("text"))
    held = labelled.where(quality.fold(F.col("doc_id")) == 0).withColumn("score", quality.score(F.col("text"), model)).collect()
    assert len(held) > 30 and all((r.score >= quality.ACCEPTED) == r.quality for r in held)
    scores = frame(spark, ODD).select(quality.score(F.col("text"), model).alias("s")).collect()
    assert all(0 <= r.s <= 1 for r in scores)
    assert not quality.fit(labelled.drop("quality"), labelled.drop("text").limit(0)).any()


def test_secrets_strong_weak_and_masked(spark):
    # Every credential here is made up for the test.
    key = "AKIA" + "Q7" * 8
    texts = {f"password=hunter2hunter2 and {key}": [("assign", 0, 23), ("access", 28, 48)],
             "é token: short": [], "user=bob pwd=hunter2": [("login", 0, 8), ("pass", 9, 20)], "pwd=hunter2": [],
             "password=token: abcdefghijklmnop": [], "hash 0123456789abcdef.": [("hex", 5, 21)]}
    docs = frame(spark, [*texts, *ODD])
    got = {r.doc_id: r for r in secrets.scan_secrets(docs).collect()}
    for i, spans in enumerate(texts.values()):
        assert got[i].spans == ",".join(f"{k}:{a}:{b}" for k, a, b in spans)
    assert got[0].n_assign == got[0].n_access == 1 and got[6].spans == ""
    masked = {r.doc_id: r.m for r in docs.select("doc_id", secrets.mask_secrets(F.col("text")).alias("m")).collect()}
    assert masked[0] == "[SECRET] and [SECRET]" and masked[3] == "pwd=hunter2" and masked[6] is None


def test_credentials_of_several_parts():
    # Every credential here is made up for the test.
    access, key = "AKIA" + "Q7" * 8, "wJ4lrXUt/nFEMI+K7MDENGbPxRfiCYz0a8Qe5T1k"

    def found(text):
        return [(secrets.KINDS[kind], text[a:b]) for a, kind, b in secrets.find_secrets(text)]

    assert found(f"aws_access_key_id = {access}\naws_secret_access_key = {key}") == [("access", access), ("pass", f"secret_access_key = {key}")]
    assert found("DB_HOST=db.local DB_USER=admin DB_PASSWORD=hunter2") == [
        ("endpoint", "HOST=db.local"), ("login", "USER=admin"), ("pass", "PASSWORD=hunter2")]
    assert found("client_id=shop client_secret=s3cr3t") == [("login", "client_id=shop"), ("pass", "secret=s3cr3t")]
    assert found(f"{access} {key}") == [("access", access), ("bare", key)]
    assert found(key) == found("DB_PASSWORD=hunter2") == []


def test_counts_of_words_and_lines_equal_brute_force(spark, prose):
    texts = ["one two three four five six " * 3, "a\na\n\n \nb\na", "x# y$ <z>", *ODD, prose(4) + "\n" + prose(3)]
    for text, row in zip(texts, lines.judge_documents(frame(spark, texts)).where("doc_id is not null").orderBy("doc_id").collect(), strict=True):
        found = (text or "").encode().split()
        runs = [tuple(found[i:i + 5]) for i in range(len(found) - 4)]
        twice = {i + k for i, r in enumerate(runs) if runs.count(r) > 1 for k in range(5)} if len(found) < 1000 else {*range(len(found))}
        held = [x for x in (text or "").split("\n") if x.encode().split()]
        assert (row.n_words, row.n_repeat_words, row.n_dup_lines) == (len(found), len(twice), len(held) - len(set(held)))
        assert row.word_chars == sum(len(w.decode()) for w in found)
        assert row.base_failed == (len(found) < 10 or 100 * len(twice) > 20 * len(found))


def test_lines_that_a_host_repeats(spark, prose):
    notice = "all rights reserved by the owners of this site and their many partners"
    texts = [f"{prose(3)}\n{notice}" for _ in range(20)] + [f"tiny body\n{notice}"]
    got = lines.judge_documents(frame(spark, texts)).where("doc_id is not null").orderBy("doc_id").collect()
    assert [r.kept for r in got] == [True] * 20 + [False]


def test_leaks_verbatim_and_with_other_values(spark, prose):
    asked = "The shop of Anna sells 12 apples and 30 pears each day, so how much money does Anna make in 5 days?"
    plain = prose(4)
    docs = frame(spark, [f"{prose(3)} {asked} {prose(2)}", asked.replace("Anna", "Boris").replace("12", "99"), prose(9), f"so {plain}", *ODD])
    items = spark.createDataFrame([(1, asked), (2, plain), (3, None), (4, "too short")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in templates.find_leaks(docs, items).collect()} == {(0, 1), (1, 1), (3, 2)}
    assert templates.without_leaks(docs, items).count() == docs.count() - 3
    assert templates.find_leaks(docs, items.limit(0)).count() == templates.find_leaks(docs.limit(0), items).count() == 0


def test_leaks_do_not_depend_on_what_stands_before(spark):
    asked = ["Tom has 3 apples. Tom buys 4 more. How many apples does Tom have?", "What is the capital of France?", "Trains leave the Old Town at noon"]
    docs = frame(spark, ["Anna has 5 apples. Anna buys 9 more. How many apples does Anna have?", "Quiz\nWhat is the capital of France?",
                         "we know that trains leave the old town at noon", "What is the capital?"])
    items = spark.createDataFrame(list(enumerate(asked)), "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in templates.find_leaks(docs, items).collect()} == {(0, 0), (1, 1), (2, 2)}


def test_leaks_are_found_among_passages_of_the_same_form(spark):
    asked = "Tom has 3 red apples and Tom gives 3 of them to Ann so what does Tom have left"
    leaked = asked.replace("Tom", "Bob").replace("3", "7")
    # Made up to be of the question's form, but with names and numbers that don't agree with each other.
    other = "Ida has 1 red apples and Eva gives 2 of them to Kim so what does Lea have left"
    docs = frame(spark, [f"{leaked} . {other}", f"{other} . {leaked}", f"{other} . {other}", "we ask who  IS it again", "who is that"])
    items = spark.createDataFrame([(1, asked), (2, "Who is it"), (3, " ")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in templates.find_leaks(docs, items).collect()} == {(0, 1), (1, 1), (3, 2)}


def test_url_rules_and_models(spark):
    pages = [(f"http://h{i}.good.org/news/{i}", f"http://h{i}.shop.com/de/{i}") for i in range(60)]
    odd = [None, "", "no scheme", "http://A.Example.ORG/es/1?x", "http://example.org/en/12#a", "http://x.org", "http://q.net/news/3"]
    rows = spark.createDataFrame(list(enumerate([u for pair in pages for u in pair] + odd)), "page_id long, url string")
    got = urls.judge_urls(rows).orderBy("page_id").collect()[-7:]
    assert [(r.host, r.path, r.rule) for r in got] == [
        ("", "", None), ("", "", None), ("", "", None), ("a.example.org", "/es/1", "example.org/es/"),
        ("example.org", "/en/12", "example.org/en/1"), ("x.org", "", None), ("q.net", "/news/3", None)]
    assert [r.verdict for r in got[3:5]] == ["block", "block"] and got[6].verdict == "allow"


def test_licenses_are_inherited_from_the_nearest_folder(spark):
    rows = [("LICENSE", "Released under the MIT License."), ("src/a.py", "print(1)"), ("lib/COPYING", "Licensed under the Apache License, Version 2.0."),
            ("lib/deep/b.py", None), ("lib/c.py", "x\nLicensed under CC BY-NC 4.0.\ny " + "z " * 90), (None, "nothing")]
    files = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "file long, path string, text string")
    got = {r.file: (r.license, r.origin) for r in licenses.scan_licenses(files, key="file", path="path", text="text").collect()}
    assert got == {0: ("MIT", "own"), 1: ("MIT", "inherited"), 2: ("Apache-2.0", "own"), 3: ("Apache-2.0", "inherited"),
                   4: ("CC-BY-NC-4.0", "own"), 5: (None, None)}


def test_license_headers_titles_and_tags(spark):
    header = ("# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General Public License as published by\n"
              "# the Free Software Foundation, either version 3 of the License, or\n# (at your option) any later version.\n#\nimport os\n")
    texts = {header: "GPL-3.0", "// SPDX-License-Identifier: Apache-2.0\nint x;": "Apache-2.0", "Apache License\nmore": "Apache-2.0",
             "   GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007\n\nPreamble": "GPL-3.0", "import os": None}
    files = spark.createDataFrame([(i, None, t) for i, t in enumerate(texts)], "file long, path string, text string")
    got = {r.file: r.license for r in licenses.scan_licenses(files, key="file", path="path", text="text").collect()}
    assert got == dict(enumerate(texts.values()))


def test_licenses_of_pages_and_documents(spark, scratch):
    notice = "Released under the MIT License."
    spark.createDataFrame([(1, "http://a.org/x", f"<p>{notice}</p>")], "page_id long, url string, html string").write.parquet(f"{scratch}/pages.parquet")
    spark.createDataFrame([(1, f"some text\n{notice}"), (2, "none")], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    got = {(r.page_id, r.doc_id, r.license) for r in licenses.text_licenses(spark, scratch).collect()}
    assert got == {(1, None, "MIT"), (None, 1, "MIT"), (None, 2, None)}


def test_passages_shared_by_documents(spark, prose):
    shared, near = prose(9), prose(12)
    changed = near.split(" ")
    changed[30] = "changed"
    texts = [f"{prose(5)[:-1]} {shared} {prose(4)}", f"{prose(6)}\n{shared}", near, " ".join(changed), prose(20), *ODD]
    got = passages.repeated_passages(frame(spark, texts)).collect()
    single = [len(texts) - len(ODD) + i for i, t in enumerate(ODD) if t and t.split() == ["a"]]
    assert {r.doc_id for r in got} == {0, 1, 2, 3, *single}
    assert {r.doc_id for r in got if r.removed} == {1, 3, *single[1:]}
    assert passages.repeated_passages(frame(spark, []).limit(0)).count() == 0


def test_any_shared_run_of_words_shares_a_passage(prose):
    length = passages.SIZE + passages.WINDOW - 1
    for _ in range(200):
        run = " ".join(prose(12).split()[3:3 + length])
        pair = [f"{prose(3)[:-20]} {run} {prose(2)}", f"{prose(7)} {run}"]
        cuts = [{tuple(text.lower().split()[a:b]) for a, b in zip(*passages.cut(text)[:2], strict=True)} for text in pair]
        assert cuts[0] & cuts[1]


def test_whole_paragraphs_and_full_runs_are_removed(spark, prose):
    words = prose(30).split()
    near = words[:50]
    changed = [*near[:25], "changed", *near[26:]]
    run = words[60:130]
    texts = ["Only four words here", "Only four words here", f"{prose(3)}\n{' '.join(near)}\n{prose(3)}", f"{prose(4)}\n{' '.join(changed)}\n{prose(2)}",
             f"{prose(3)} {' '.join(run)} {prose(3)}", f"{prose(2)} {' '.join(run)} {prose(4)}"]
    gone = {i: set() for i in range(len(texts))}
    for r in passages.repeated_passages(frame(spark, texts)).where("removed").collect():
        gone[r.doc_id].update(range(r.start, r.start + r.size))
    begin = next(i for i in range(999) if texts[5].split()[i:i + 70] == run)
    places = {1: (0, 4), 3: (texts[3].split().index("changed") - 25, 50), 5: (begin, 70)}
    assert gone == {i: set(range(places[i][0], sum(places[i]))) if i in places else set() for i in gone}


def test_crowded_bands_are_compared_completely(spark):
    rng = np.random.default_rng(3)
    sets = [rng.integers(0, 1 << 60, 40) for _ in range(300)]
    sets += [np.append(s[:38], rng.integers(0, 1 << 60, 2)) for s in sets]
    assert {tuple(sorted(e)) for e in passages.link_alike(sets)} == {(i, i + 300) for i in range(300)}
    rows = spark.range(3 * passages.CELL).select(F.lit(7).cast("long").alias("value"), "id")
    cells = [set(r.ids) for r in passages.in_cells(rows, "value", F.col("id")).groupBy("cell").agg(F.collect_list("id").alias("ids")).collect()]
    met = np.zeros((3 * passages.CELL,) * 2, bool)
    for cell in cells:
        met[np.ix_(list(cell), list(cell))] = True
    assert len(cells) > 1 and met.all()


@pytest.mark.parametrize("partitions", ["1", "9"])
def test_pieces_of_a_crowded_passage_are_widened_without_copies(spark, monkeypatch, partitions):
    """A passage in more places than one cell holds, some with equal words beside it."""
    monkeypatch.setattr(passages, "in_cells", None)
    monkeypatch.setattr(passages, "CELL", 50)
    monkeypatch.setattr(passages, "SHARD_ROWS", 10 if partitions == "9" else 2000)
    rng, size = random.Random(3), passages.SIZE
    beside = [([rng.choice("abc") for _ in range(rng.choice([0, 2, 5, 40]))], [rng.choice("xy") for _ in range(rng.choice([1, 6, 35]))])
              for _ in range(300)]
    beside += beside[:60]
    docs = spark.createDataFrame([(i, " ".join([*b, *["same"] * size, *a])) for i, (b, a) in enumerate(beside)], "key long, text string")
    pieces = spark.createDataFrame([(i, len(b), 7) for i, (b, _) in enumerate(beside)], "key long, start int, digest long")

    def most(own, others):
        return max((len(os.path.commonprefix([own[:passages.BESIDE], o])) for o in others), default=0)

    got = {r.wide_key: (r.before, r.after) for r in passages.widened(docs, pieces).collect()}
    assert got == {i: (most(b[::-1], [o[::-1] for o, _ in beside[:i]]), most(a, [o for _, o in beside[:i]])) for i, (b, a) in enumerate(beside)}


def joined_rows(node):
    """The most rows that one join of an executed plan made."""
    kind = node.getClass().getSimpleName()
    if kind == "AdaptiveSparkPlanExec":
        return joined_rows(node.executedPlan())
    if kind.endswith("QueryStageExec"):
        return joined_rows(node.plan())
    own = node.metrics().apply("numOutputRows").value() if kind in ("BroadcastHashJoinExec", "SortMergeJoinExec", "ShuffledHashJoinExec") else 0
    return max([own, *(joined_rows(node.children().apply(i)) for i in range(node.children().size()))])


def test_pieces_with_equal_words_beside_them_are_not_joined_one_by_one(spark):
    text = " ".join([*"abcde", *["same"] * passages.SIZE, *"xyz"])
    docs = spark.createDataFrame([(i, text) for i in range(400)], "key long, text string")
    pieces = docs.select("key", F.lit(5).alias("start"), F.lit(7).cast("long").alias("digest"))
    wide = passages._shared_in_crowds(passages._beside(docs, pieces), 400)
    got = {r.key: (r.before, r.after) for r in wide.collect()}
    assert got == {i: (5, 3) if i else (0, 0) for i in range(400)}
    assert joined_rows(wide._jdf.queryExecution().executedPlan()) == 1
