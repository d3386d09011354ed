"""Distributed operators against plain Python versions of the same computation."""

from __future__ import annotations

import bisect
import random

from pyspark.sql import functions as F

from labledger.functions.numeric import round_ratio_half_away
from labledger.functions.times import needed_seconds
from labledger.operators.intervals import admit_first_come, overlap_islands, overlap_pairs
from labledger.operators.ordered import number_in_order, running_max_before

HOUR = 3_600_000_000


def _periods(spark, seed=7, n=400, labs=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        lab = rnd.randrange(1, labs + 1)
        start = rnd.randrange(0, 24 * 20) * HOUR // 4
        length = rnd.choice([1, 2, 3, 4, 8, 16, 200]) * HOUR // 4
        rows.append((i * 3 + 1, lab, start, start + length))
    return rows, spark.createDataFrame(rows, "id bigint, lab_id bigint, _s bigint, _e bigint")


def _overlap(a, b):
    return a[1] == b[1] and a[2] < b[3] and a[3] > b[2]


def test_numbering_is_gap_free_in_order(spark):
    ids = random.Random(3).sample(range(1, 10**7), 3000)
    df = spark.createDataFrame([(i,) for i in ids], "id bigint")
    got = sorted((r.n, r.id) for r in number_in_order(df, "id", "n", ranges=7).collect())
    assert got == list(enumerate(sorted(ids), start=1))


def test_running_max_before(spark):
    rnd = random.Random(5)
    rows = [(i, rnd.randrange(0, 1000)) for i in rnd.sample(range(1, 100000), 2000)]
    df = spark.createDataFrame(rows, "id bigint, v bigint")
    got = {r.id: r.m for r in running_max_before(df, "id", "v", "m", ranges=9).collect()}
    best = None
    for i, v in sorted(rows):
        assert got[i] == best
        best = v if best is None else max(best, v)


def test_overlap_pairs_match_all_pairs(spark):
    rows, df = _periods(spark)
    want = {(a[0], b[0]) for a in rows for b in rows if a[0] < b[0] and _overlap(a, b)}
    got = [(r.first_id, r.second_id) for r in overlap_pairs(df, bucket_minutes=60).collect()]
    assert len(got) == len(set(got)) and set(got) == want


def test_islands_match_connected_components(spark):
    rows, df = _periods(spark, seed=11)
    parent = {r[0]: r[0] for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a in rows:
        for b in rows:
            if a[0] < b[0] and _overlap(a, b):
                parent[find(b[0])] = find(a[0])
    members = {}
    for r in rows:
        members.setdefault(find(r[0]), []).append(r[0])
    want = {i: (min(m), len(m)) for m in members.values() for i in m}
    got = {r.id: (r.island_id, r.island_size) for r in overlap_islands(df, chunk_micros=6 * HOUR).collect()}
    assert got == want


def test_admission_matches_sequential_inserts(spark):
    rows, df = _periods(spark, seed=13)
    admitted = {}
    want = {}
    for i, lab, s, e in sorted(rows):
        held = admitted.setdefault(lab, [])
        clash = any(s < he and e > hs for hs, he in held)
        want[i] = "overlap" if clash else "admitted"
        if not clash:
            bisect.insort(held, (s, e))
    got = {r.id: r.outcome for r in admit_first_come(df, bucket_minutes=90).collect()}
    assert got == want


def test_needed_time_parsing(spark):
    cases = {"01:30": 5400, "1:30:15": 5415, "24:00:00": 86400, "24:00:01": None, "12:60": None,
             "205 min": None, " 01:30": None, "00:59:60": None, "03:35": 12900}
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.s for r in df.select("t", needed_seconds("t").alias("s")).collect()}
    assert got == cases


def test_half_away_rounding_of_ratios(spark):
    cases = [(5, 2, 3), (-5, 2, -3), (4, 3, 1), (-4, 3, -1), (200110, 20001, 10), (0, 7, 0)]
    df = spark.createDataFrame([c[:2] for c in cases], "n bigint, d bigint")
    got = [r.q for r in df.select(round_ratio_half_away(F.col("n"), F.col("d")).alias("q")).collect()]
    assert got == [c[2] for c in cases]


def test_merge_copies_counts_versions_and_collapses_hot_copies(spark):
    from labledger.operators.dedupe import VERSIONS, merge_copies
    rows = [(1, "a")] * 5000 + [(2, "b"), (2, "b"), (3, "c"), (3, "C"), (None, "x"), (None, "y")]
    df = spark.createDataFrame(rows, "id bigint, v string").repartition(8)
    got = sorted((r.id if r.id is not None else -1, r.v, r[VERSIONS])
                 for r in merge_copies(df, ["id"]).collect())
    assert got == [(-1, "x", 2), (-1, "y", 2), (1, "a", 1), (2, "b", 1), (3, "C", 2), (3, "c", 2)]


def test_defaults_fill_omitted_columns_only(spark):
    from decimal import Decimal
    from labledger.operators.validate import apply_defaults
    omitted = spark.createDataFrame([(1, 10, 20)], "id bigint, exercise_id bigint, report_id bigint")
    row = apply_defaults(omitted, "grades").collect()[0]
    assert (row.exercise_grade, row.report_grade, row.final_grade) == (Decimal("0.00"), Decimal("0.00"), None)
    explicit = spark.createDataFrame([(1, 10, Decimal("10"), 20, None)],
                                     "id bigint, exercise_id bigint, exercise_grade decimal(4,2), "
                                     "report_id bigint, report_grade decimal(4,2)")
    assert apply_defaults(explicit, "grades").collect()[0].report_grade is None
    status = apply_defaults(spark.createDataFrame([(1,)], "id bigint"), "reports").collect()[0].status
    assert status == "submitted"


def test_views_are_queryable_by_name(spark):
    from labledger.plans.lab import Lab, register_lab_views
    from tests.conftest import data_dir
    names = register_lab_views(Lab.stored(spark, data_dir("sf0.001")))
    assert "group_leaderboard" in names
    top = spark.sql("SELECT group_id FROM group_leaderboard WHERE rank = 1").count()
    assert top >= 1
    assert spark.sql("SELECT count(*) AS n FROM accepted_grades").first().n > 0


def test_rows_stay_in_place_while_they_are_merged_and_checked(spark):
    """Only keys are shuffled to find copies and orphans, whatever size Spark expects the other side to have."""
    from labledger.operators.dedupe import merge_copies
    from labledger.operators.validate import flag_missing_parent
    rows = spark.createDataFrame([(1, 1, "a"), (2, 9, "b"), (3, None, "c"), (3, None, "c")], "id long, parent long, text string")
    parents = spark.createDataFrame([(1,), (2,)], "id long").checkpoint()
    checked = flag_missing_parent(rows, "parent", parents, "_orphan")
    assert "Exchange hashpartitioning" not in checked._jdf.queryExecution().toString()
    assert sorted((r.id, r._orphan) for r in checked.collect()) == [(1, False), (2, True), (3, False), (3, False)]
    merged = merge_copies(rows, ["id"])
    assert "BroadcastHashJoin" in (plan := merged._jdf.queryExecution().toString()) and "LeftAnti, BuildRight" in plan
    assert sorted(r.text for r in merged.collect()) == ["a", "b", "c"]
