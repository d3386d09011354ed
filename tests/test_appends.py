"""Appending whole statements and batches equals taking them one at a time; updates leave other parts alone."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal
from pathlib import Path

import pytest

from labledger.plans import jobs, reservations
from labledger.plans.append import append_statements
from labledger.plans.lab import Lab, stored_root
from labledger.sources.parts import create_table, read_table, update_rows
from tests.seed import seed_rows, write_tables


@pytest.fixture(scope="module")
def seed(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("seed")), seed_rows())


def one_at_a_time(rows, stored):
    """Outcome of each statement of (statement, id, reference, name) rows, in order."""
    held = [{r[k] for r in stored} for k in range(3)]
    outcome = {}
    for statement in sorted({r[0] for r in rows}):
        mine = {r[1:] for r in rows if r[0] == statement}
        columns = list(zip(*mine, strict=True))
        good = all(None not in r and len(r[2]) <= 32 for r in mine) and all(
            len(set(c)) == len(c) and not held[k].intersection(c) for k, c in enumerate(columns))
        if good:
            for k, c in enumerate(columns):
                held[k].update(c)
        outcome[statement] = (len(mine), good)
    return outcome, held[0] - {r[0] for r in stored}


def test_statements_that_share_values_equal_a_loop(spark, seed, scratch):
    pick = random.Random(4)
    rows = [(s, s * 10 + k, f"R{pick.randint(0, 300)}", f"N{pick.randint(0, 900)}") for s in range(120) for k in range(pick.randint(1, 3))]
    rows += [rows[0], (7, 7000, "R-long", "n" * 33), (8, 8000, None, "N-null"), (9, 91, "R-again", "N-again"), (300, 91, "R-late", "N-late")]
    stored = [(5000, "R5", "N-old"), (5001, "R-old", "N6")]
    lab = Lab(spark, seed)
    frame = spark.createDataFrame(rows, "statement long, id long, reference string, name string").repartition(3)
    old = spark.createDataFrame(stored, "id long, reference string, name string")
    want, ids = one_at_a_time(rows, stored)
    for _ in range(2):  # the second run stores nothing more
        found = append_statements(lab, "cves", frame, scratch, old)
        assert {r.statement: (r.rows, r.stored) for r in found.collect()} == want
        assert sorted(r.id for r in spark.read.parquet(f"{scratch}/cves").collect()) == sorted(ids)
    assert {True, False} == {good for _, good in want.values()}


def test_stored_values_are_derived(spark, seed, scratch):
    lab, D = Lab(spark, seed), Decimal
    grades = spark.createDataFrame([(1, 1, 1, D(20), 1, D(10), D(3)), (1, 2, 2, D(10), 2, None, None), (2, 3, 1, D(10), 99, D(1), None),
                                    (2, 4, 1, D(10), 1, D(1), None)],
                                   "statement long, id long, exercise_id long, exercise_grade decimal(4,2), report_id long, "
                                   "report_grade decimal(4,2), final_grade decimal(4,2)")
    assert {r.statement: r.stored for r in append_statements(lab, "grades", grades, scratch).collect()} == {1: True, 2: False}
    assert {r.id: r.final_grade for r in spark.read.parquet(f"{scratch}/grades").collect()} == {1: D("16.00"), 2: None}
    asked = dt.datetime(2025, 3, 12)
    bonuses = spark.createDataFrame([(1, 1, 1, 1, D(2), asked), (2, 2, 3, 2, D(0), asked), (3, 3, 2, 3, D(0), asked), (3, 4, 99, 3, D(0), asked)],
                                    "statement long, id long, student_id long, exercise_id long, bonus_grade decimal(4,2), requested_at timestamp_ntz")
    found = append_statements(lab, "bonus_requests", bonuses, scratch)
    assert {r.statement: r.stored for r in found.collect()} == {1: True, 2: False, 3: False}
    assert [(r.id, r.bonus_grade) for r in spark.read.parquet(f"{scratch}/bonus_requests").collect()] == [(1, D("3.00"))]


def test_reservation_batches_number_on_and_never_overlap(spark, seed, scratch):
    pick, start = random.Random(9), dt.datetime(2026, 3, 2)
    instructors = Lab(spark, seed).accepted("instructors")

    def batch(first_id):
        rows = []
        for i in range(first_id, first_id + 90):
            begin = start + dt.timedelta(minutes=15 * pick.randint(0, 300))
            rows.append((i, pick.choice([1, 1, 2, None]), pick.choice([1, 2, None, 99]), begin,
                         begin + dt.timedelta(minutes=15 * pick.randint(0, 12)), begin))
        return rows
    schema = "id long, lab_id long, instructor_id long, start_time timestamp_ntz, end_time timestamp_ntz, requested_at timestamp_ntz"
    spark.createDataFrame([], "reservation_id long, id long, lab_id long, instructor_id long, start_time timestamp_ntz, "
                              "end_time timestamp_ntz").write.parquet(f"{scratch}/reservations/batch=none")
    held, last = [], 0
    for name, rows in (("a", batch(1)), ("b", batch(1000)), ("c", batch(2000))):
        want, before = {}, list(held)
        for i, lab, instructor, s, e, _ in sorted(rows):
            overlaps = lambda taken: any(lab == x and s < end and e > begin for x, begin, end in taken)
            if e <= s or instructor == 99:
                want[i] = ("invalid", None)
            elif lab and overlaps(before):
                want[i] = ("stored_overlap", None)
            elif lab and overlaps(held):
                want[i] = ("batch_overlap", None)
            else:
                last += 1
                held.append((lab, s, e))
                want[i] = ("admitted", last)
        for _ in range(2):  # the second run appends nothing more
            found = reservations.append_reservations(spark.createDataFrame(rows, schema), instructors, scratch, name)
            assert {r.id: (r.outcome, r.reservation_id) for r in found.collect()} == want
            assert spark.read.parquet(f"{scratch}/reservations").count() == last
    assert sorted(r.reservation_id for r in spark.read.parquet(f"{scratch}/reservations").collect()) == list(range(1, last + 1))


def test_updates_rewrite_only_the_parts_they_touch(spark, scratch):
    root = f"{scratch}/table"
    create_table(spark.range(100).selectExpr("id", "id * 2 as v", "'x' as w"), root, ids=10)
    changes = spark.createDataFrame([(3, -1), (4, None), (55, -2), (999, 0)], "id long, v long")
    for _ in range(2):
        update_rows(changes, root, 1, ids=10)
        assert {p.name for p in Path(f"{root}/version=1").iterdir() if p.is_dir()} == {"part=0", "part=5"}
        assert {r.id: (r.v, r.w) for r in read_table(spark, root).collect()} == {
            i: ({3: -1, 4: None, 55: -2}.get(i, 2 * i), "x") for i in range(100)}


def test_jobs_write_their_tables(spark, seed):
    D, root = Decimal, stored_root(spark, seed)
    for _ in range(2):  # a rerun adds nothing
        jobs.grade_finalization(spark, seed)
        assert {r.id: r.final_grade for r in spark.read.parquet(f"{root}/finalized_grades").collect()} == {
            1: D(13), 2: D(14), 3: D(16), 4: D(7), 5: D(12), 6: D(20)}
        jobs.bonus_award(spark, seed)
        bonuses = spark.read.parquet(f"{root}/bonus_grades")
        assert bonuses.columns == ["id", "student_id", "exercise_id", "bonus_grade"]
        assert {r.id: r.bonus_grade for r in bonuses.collect()} == {1: D(1), 3: D(1), 4: D(1)}
        assert [(r.id, r.outcome) for r in spark.read.parquet(f"{root}/bonus_refusals").collect()] == [(2, "not_early")]
        jobs.bonus_grades_numbering(spark, seed)
        assert {r.bonus_id: r.request_id for r in spark.read.parquet(f"{root}/numbered_bonuses").collect()} == {1: 1, 2: 3, 3: 4}
        jobs.bonus_update_reapply(spark, seed)
        assert {r.id: r.bonus_grade for r in read_table(spark, f"{root}/bonus_grades_reapplied").collect()} == {1: D(2), 3: D(2), 4: D(2)}
        jobs.reservation_admission(spark, seed)
        assert sorted(r.id for r in spark.read.parquet(f"{root}/lab_reservations").collect()) == [1, 2, 3]
        jobs.reservation_extension_update(spark, seed)
        ends = {r.id: r.end_time for r in read_table(spark, f"{root}/lab_reservations_extended").collect()}
        assert ends[1] == dt.datetime(2025, 3, 3, 11, 30) and len(ends) == 3
