"""Early bonuses, corrected grades, comparable grades and single students' records on small invented rows."""

from __future__ import annotations

import random
from decimal import Decimal as D

import numpy as np
import pyarrow.parquet as pq

from labledger.plans import comparison, grading, jobs, records
from labledger.sources.parts import create_table, read_table, update_rows
from tests.seed import seed_rows, write_tables

GRADES = "id long, exercise_id long, exercise_grade decimal(4,2), report_id long, report_grade decimal(4,2), final_grade decimal(4,2)"


def test_every_member_of_an_early_group_holds_a_bonus(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path / "lab"), seed_rows())
    # Exercises 1, 3, 5 and 6 were early.  Requests gave bonuses to students 1 (on 1), 2 (on 3) and 5 (on 6).
    want = {(2, 1), (1, 3), *((s, 5) for s in (5, 6, 7)), (6, 6), (7, 6)}
    for _ in range(2):
        found = jobs.automatic_bonus_award(spark, folder, str(tmp_path / "out")).collect()
        assert {(r.student_id, r.exercise_id) for r in found} == want
        assert {r.bonus_grade for r in found} == {D("1.00")}
        assert sorted(r.bonus_id for r in found) == list(range(4, 4 + len(want)))
        assert spark.read.parquet(str(tmp_path / "out")).count() == 3 + len(want)


def test_later_grades_correct_the_stored_one(spark, tmp_path):
    rows = [(1, 1, D(10), 1, D(10), D(10)), (5, 1, D(20), 1, D(20), D(20)), (3, 1, D(0), 1, D(0), D(0)),
            (2, 2, D(12), 2, D(12), D(12)), (4, 3, D(8), 3, D(8), D(8)), (6, 3, None, 3, D(8), None),
            (7, 3, D(9), None, D(9), D(9)), (8, 3, D(9), None, D(9), D(9))]
    stored, corrections = grading.graded_again(spark.createDataFrame(rows, GRADES))
    for _ in range(2):
        create_table(stored, str(tmp_path))
        update_rows(corrections, str(tmp_path), version=1)
        after = read_table(spark, str(tmp_path))
        assert {r.id: r.final_grade for r in after.collect()} == {1: D(20), 2: D(12), 4: None, 7: D(9), 8: D(9)}
    groups = spark.createDataFrame([(1,), (2,), (3,)], "id long")
    exercises = spark.createDataFrame([(1, 1), (2, 2), (3, 3)], "id long, group_id long")
    moves = grading.leaderboard_moves(groups, exercises, stored, after)
    assert sorted(map(tuple, moves.collect())) == [(1, 1, D(10), 2, D(20), 1), (2, 1, D(12), 1, D(12), 2), (3, 3, D("8.67"), 3, D(9), 3)]


def test_grades_without_corrections_stay_where_they_are(spark, tmp_path):
    rows = [(i, i, D(10), i, D(10), D(10)) for i in range(1, 9)] + [(9, 1, D(12), 1, D(12), D(12))]
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        stored, corrections = grading.graded_again(spark.createDataFrame(rows, GRADES))
        create_table(stored, str(tmp_path))
        update_rows(corrections, str(tmp_path), version=1)
        after = read_table(spark, str(tmp_path))
        plans = [df._jdf.queryExecution().executedPlan().toString() for df in (stored, after)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert plans[0].index("LeftAnti") < plans[0].index("Exchange")
    assert "SortMergeJoin" not in plans[0] + plans[1]
    assert {r.id: r.final_grade for r in after.collect()} == {i: D(12) if i == 1 else D(10) for i in range(1, 9)}


def test_comparable_grades_solve_the_least_squares(spark):
    pick = random.Random(4)
    # Two blocks of groups and scenarios that only one exercise connects, and one group with a single grade.
    pairs = [(g, g % 2 * 10 + pick.randint(1, 3)) for g in range(1, 6) for _ in range(pick.randint(3, 40))] + [(1, 2), (99, 3)]
    made = [(i, g, s, D(pick.randint(0, 2000)) / 100) for i, (g, s) in enumerate(pairs)]
    exercises = spark.createDataFrame([(i, g, s) for i, g, s, _ in made] + [(900, None, 1), (901, 50, 1)], "id long, group_id long, attack_scenario_id long")
    grades = [(i, y) for i, _, _, y in made] + [(900, D(20)), (901, None)]
    unknowns = sorted({("group", g) for _, g, _, _ in made} | {("scenario", s) for _, _, s, _ in made})
    design = np.zeros((len(made), 1 + len(unknowns)))
    for row, (_, g, s, _) in enumerate(made):
        design[row, [0, 1 + unknowns.index(("group", g)), 1 + unknowns.index(("scenario", s))]] = 1
    penalty = np.diag([0.0] + [1.0] * len(unknowns))
    exact = np.linalg.solve(design.T @ design + penalty, design.T @ np.array([float(y) for *_, y in made]))
    found = comparison.comparable_grades(exercises, spark.createDataFrame(grades, "exercise_id long, final_grade decimal(4,2)")).collect()
    assert sorted((r.kind, r.id) for r in found) == unknowns
    for r in found:
        at = unknowns.index((r.kind, r.id))
        assert r.grade_rows == design[:, 1 + at].sum()
        assert abs(r.adjusted_grade - exact[0] - exact[1 + at]) < 1e-6


def test_comparable_grades_without_spread_or_rows(spark):
    exercises = spark.createDataFrame([(1, 1, 1), (2, 2, 1)], "id long, group_id long, attack_scenario_id long")
    grades = spark.createDataFrame([(1, D(7)), (2, D(7))], "exercise_id long, final_grade decimal(4,2)")
    assert {r.adjusted_grade for r in comparison.comparable_grades(exercises, grades).collect()} == {7.0}
    assert comparison.comparable_grades(exercises, grades.limit(0)).count() == 0


def test_records_of_students(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path / "lab"), seed_rows())
    found = jobs.student_record_lookup(spark, folder, str(tmp_path / "out"), students=(5, 3, 77))
    assert sorted(map(tuple, found.collect()), key=str) == sorted([
        (3, "students", 3, None, None, "Pupil3 Reed"), (3, "reports", 2, 2, None, "Findings 2."), (3, "grades", 2, 2, D(14), None),
        (5, "students", 5, None, None, "Pupil5 Reed"), (5, "reports", 6, 6, None, "Findings 6."), (5, "grades", 6, 6, D(20), None),
        (5, "bonus_grades", 4, 6, D(1), None)], key=str)


def test_a_lookup_reads_one_of_many_files(spark, tmp_path):
    rows = spark.range(0, 40_000, 1, 8).selectExpr("id", "id * 7919 % 1000 as submitted_by", "id as exercise_id", "'x' as content")
    students = spark.range(1000).selectExpr("id", "'A' as first_name", "'B' as last_name")
    grades = rows.selectExpr("id", "exercise_id", "id as report_id", "cast(1 as decimal(4,2)) as final_grade")
    bonuses = rows.selectExpr("id", "submitted_by as student_id", "exercise_id", "cast(1 as decimal(4,2)) as bonus_grade")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        records.write_by_student(students, rows, grades, bonuses, str(tmp_path))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert records.student_records(spark, str(tmp_path), [400]).groupBy("table_name").count().count() == 4
    for table in ("reports", "grades", "bonus_grades"):
        files = list((tmp_path / table).glob("*.parquet"))
        column = pq.read_schema(files[0]).names.index(records.STUDENT)
        bounds = [pq.ParquetFile(f).metadata.row_group(0).column(column).statistics for f in files]
        assert len(files) > 2 and sum(b.min <= 400 <= b.max for b in bounds) == 1
