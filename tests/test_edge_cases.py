"""Branches the sample data never reaches: rounding, bonus limits, overlap chains, clamps, rejects."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from labledger.plans import jobs
from tests.seed import seed_rows, write_tables

D = Decimal


def _write(spark, tmp_path_factory, change) -> str:
    rows = seed_rows()
    change(rows)
    return write_tables(spark, str(tmp_path_factory.mktemp("edge")), rows)


def _t(s):
    return dt.datetime.fromisoformat(s)


def test_final_grade_rounding_and_nulls(spark, tmp_path_factory):
    def change(rows):
        rows["grades"] = [(1, 1, D("10.01"), 1, D("10.00"), D("3.00")), (2, 2, D("10"), 2, None, None),
                          (3, 3, D("17"), 3, D("20"), None)]
    folder = _write(spark, tmp_path_factory, change)
    got = {r.id: r.final_grade for r in jobs.grade_finalization(spark, folder).collect()}
    assert got == {1: D("10.01"), 2: None, 3: D("18.20")}


def test_bonus_rule_cases(spark, tmp_path_factory):
    # exercise 1 lasts 70 minutes against 90 needed (early); exercise 6 lasts exactly
    # its needed 45 minutes after the change below (not early)
    carried = [D(4), D("4.5"), D(5), D("5.5"), D(-6), D("-6.25")]

    def change(rows):
        ex = [list(e) for e in rows["exercises"]]
        ex[5][5] = _t("2025-03-10 10:45")
        rows["exercises"] = [tuple(e) for e in ex]
        reqs = [(i + 1, 1, 1, b, _t("2026-09-25 12:00")) for i, b in enumerate(carried)]
        reqs += [(7, 7, 6, D(0), _t("2026-09-25 12:00")), (8, 1, 999, D(0), _t("2026-09-25 12:00")),
                 (9, 1, 1, None, _t("2026-09-25 12:00")), (10, 999, 1, D(0), _t("2026-09-25 12:00"))]
        rows["bonus_requests"] = reqs
    folder = _write(spark, tmp_path_factory, change)
    got = {r.id: (r.outcome, r.stored_bonus) for r in jobs.bonus_award(spark, folder).collect()}
    assert got == {1: ("accepted", D("5.00")), 2: ("out_of_range", None), 3: ("max_reached", None),
                   4: ("not_early", None), 5: ("accepted", D("-5.00")), 6: ("out_of_range", None),
                   7: ("not_early", None), 8: ("not_early", None), 9: ("not_early", None),
                   10: ("unknown_student", None)}


def test_bonus_update_is_not_idempotent(spark, tmp_path_factory):
    folder = _write(spark, tmp_path_factory, lambda rows: None)
    out = jobs.bonus_update_reapply(spark, folder).collect()
    assert {(r.old_bonus, r.new_bonus, r.outcome) for r in out} == {(D("1.00"), D("2.00"), "accepted")}


def _reservations(rows, periods):
    rows["reservation_requests"] = [
        (i + 1, lab, 1, _t(a), _t(b), _t("2026-08-01 09:00")) for i, (lab, a, b) in enumerate(periods)]


def test_overlap_chain_batch_versus_one_at_a_time(spark, tmp_path_factory):
    folder = _write(spark, tmp_path_factory, lambda rows: _reservations(rows, [
        (1, "2026-09-01 08:00", "2026-09-01 10:00"), (1, "2026-09-01 09:00", "2026-09-01 12:00"),
        (1, "2026-09-01 11:00", "2026-09-01 13:00")]))
    conflicts = {r.id: r.outcome for r in jobs.reservation_conflicts(spark, folder).collect()}
    admitted = {r.id: r.outcome for r in jobs.reservation_admission(spark, folder).collect()}
    assert conflicts == {1: "clear", 2: "conflict", 3: "conflict"}
    assert admitted == {1: "admitted", 2: "overlap", 3: "admitted"}


def test_touching_and_unlabelled_periods_never_conflict(spark, tmp_path_factory):
    folder = _write(spark, tmp_path_factory, lambda rows: _reservations(rows, [
        (1, "2026-09-01 08:00", "2026-09-01 10:00"), (1, "2026-09-01 10:00", "2026-09-01 12:00"),
        (2, "2026-09-02 08:00", "2026-09-02 10:00"), (3, "2026-09-02 08:00", "2026-09-02 10:00"),
        (None, "2026-09-03 08:00", "2026-09-03 10:00"), (None, "2026-09-03 08:00", "2026-09-03 10:00"),
        (1, "2026-09-04 10:00", "2026-09-04 10:00")]))
    conflicts = {r.id: r.outcome for r in jobs.reservation_conflicts(spark, folder).collect()}
    assert conflicts == {1: "clear", 2: "clear", 3: "clear", 4: "clear", 5: "clear", 6: "clear",
                         7: "invalid"}


def test_extension_refused_when_it_reaches_the_next_reservation(spark, tmp_path_factory):
    folder = _write(spark, tmp_path_factory, lambda rows: _reservations(rows, [
        (1, "2026-09-01 08:00", "2026-09-01 10:00"), (1, "2026-09-01 10:15", "2026-09-01 11:00"),
        (1, "2026-09-01 12:00", "2026-09-01 13:00")]))
    got = {r.id: (r.outcome, r.end_time) for r in jobs.reservation_extension_update(spark, folder).collect()}
    assert got == {1: ("refused", _t("2026-09-01 10:00")), 2: ("accepted", _t("2026-09-01 11:30")),
                   3: ("accepted", _t("2026-09-01 13:30"))}


def _one_group_scenario(rows, grades, bonuses):
    """Group 1 (students 1, 2) attempts scenario 1 once per grade; other activity removed."""
    rows["exercises"] = [(i, 1, 1, 1, _t("2026-09-01 09:00"), _t("2026-09-01 10:00"))
                         for i in range(1, len(grades) + 1)]
    rows["reports"] = [(i, i, 1, "Report.", _t("2026-09-01 10:30"), "graded") for i in range(1, len(grades) + 1)]
    rows["grades"] = [(i, i, D(g), i, D(g) if g is not None else None, None) if g is not None
                      else (i, i, D(10), i, None, None) for i, g in enumerate(grades, start=1)]
    rows["bonus_requests"] = [(k, s, e, D(b), _t("2026-09-02 09:00")) for k, (s, e, b) in enumerate(bonuses, 1)]


def test_scenario_grade_weights_repeated_bonuses(spark, tmp_path_factory):
    folder = _write(spark, tmp_path_factory,
                    lambda rows: _one_group_scenario(rows, ["10", "16"], [(1, 1, 0), (1, 1, 0)]))
    got = {r.student_id: (r.scenario_grade, r.total_bonus, r.final_scenario_grade)
           for r in jobs.student_scenario_final_grades(spark, folder).collect()}
    assert got[1] == (D("12.00"), D("2.00"), D("14.00"))
    assert got[2] == (D("13.00"), D("0.00"), D("13.00"))


@pytest.mark.parametrize("grade, carried, final", [("19.5", 0, "20.00"), ("2", -5, "0.00"), (None, 0, "0.00")])
def test_scenario_grade_clamps(spark, tmp_path_factory, grade, carried, final):
    folder = _write(spark, tmp_path_factory,
                    lambda rows: _one_group_scenario(rows, [grade], [(1, 1, carried)]))
    got = {r.student_id: r.final_scenario_grade
           for r in jobs.student_scenario_final_grades(spark, folder).collect()}
    assert got[1] == D(final)


def test_leaderboard_exact_mean_and_null_first(spark, tmp_path_factory):
    def change(rows):
        rows["student_groups"] = [(i, 1) for i in range(1, 6)]
        grades = []
        gid = 0
        plan = {1: ["15.00"] * 4 + ["15.02"], 2: ["15.00"] * 4 + ["14.98"], 3: ["12.00"], 4: [None]}
        ex = []
        for group, values in plan.items():
            ex.append((group, group, 1, 1, _t("2026-09-01 09:00"), _t("2026-09-01 10:00")))
            for v in values:
                gid += 1
                grades.append((gid, group, D(v) if v else D(10), group, D(v) if v else None, None))
        # group 5 carries the exact-mean case: 10,000 grades of 10.01 and 10,001 of 10.00
        ex.append((5, 5, 1, 1, _t("2026-09-01 09:00"), _t("2026-09-01 10:00")))
        for k in range(20_001):
            gid += 1
            v = D("10.01") if k < 10_000 else D("10.00")
            grades.append((gid, 5, v, 5, v, None))
        rows["exercises"] = ex
        rows["reports"] = [(i, i, 1, "Report.", _t("2026-09-01 10:30"), "graded") for i in range(1, 6)]
        rows["grades"] = grades
        rows["bonus_requests"] = []
    folder = _write(spark, tmp_path_factory, change)
    got = {r.group_id: (r.average_grade, r.rank) for r in jobs.group_leaderboard(spark, folder).collect()}
    assert got == {4: (None, 1), 1: (D("15.00"), 2), 2: (D("15.00"), 2), 3: (D("12.00"), 4),
                   5: (D("10.00"), 5)} or got == {4: (None, 1), 1: (D("15.00"), 2), 2: (D("15.00"), 2),
                                                  3: (D("12.00"), 3), 5: (D("10.00"), 4)}
    assert got[3][1] == 3 and got[5][1] == 4


def test_namesakes_repeat_in_the_completion_report(spark, tmp_path_factory):
    def change(rows):
        rows["students"] = [(1, "Ana", "Silva", dt.date(2003, 1, 1), 1), (2, "Ana", "Silva", dt.date(2003, 2, 2), 1)]
        rows["exercises"] = [(i, 1, i, 1, _t("2026-09-01 09:00"), _t("2026-09-01 10:00")) for i in range(1, 5)]
        rows["exercises"].append((11, 1, 1, 1, _t("2026-09-02 09:00"), _t("2026-09-02 10:00")))
        rows["reports"], rows["grades"], rows["bonus_requests"] = [], [], []
    folder = _write(spark, tmp_path_factory, change)
    got = [r.student_full_name for r in jobs.students_completing_all(spark, folder).collect()]
    assert got == ["Ana Silva", "Ana Silva"]


def test_bulk_load_rejects_each_broken_rule(spark, tmp_path_factory, scratch):
    def change(rows):
        rows["grades"] = rows["grades"] + [(16, 1, D("20.01"), 1, D("10"), None)]
        rows["exercises"] = rows["exercises"] + [(16, 1, 1, 1, _t("2026-09-01 09:00"), _t("2026-09-01 09:00"))]
        sc = list(rows["attack_scenarios"])
        sc.append((11, "Advanced", "web", "Made-up scenario.", "01:00:00", 1))
        sc.append((12, "beginner", "web", "Made-up scenario.", "205 min", 1))
        rows["attack_scenarios"] = sc
        rows["instructors"] = rows["instructors"] + [(7, "N" * 33, "Long", None), (8, "Pad" + " " * 40, "Ok", None)]
        rows["student_groups"] = rows["student_groups"] + [(7, 99)]
    folder = _write(spark, tmp_path_factory, change)
    q = {(r.table_name, r.row_id, r.rule, r.column_name) for r in jobs.lab_bulk_load(spark, folder, output=scratch).collect()}
    assert q == {("grades", 16, "check", "exercise_grade"), ("exercises", 16, "check", "end_time"),
                 ("attack_scenarios", 11, "enum", "level"), ("attack_scenarios", 12, "parse", "needed_time"),
                 ("instructors", 7, "length", "first_name"), ("student_groups", 7, "foreign_key", "instructor_id")}
    accepted = spark.read.parquet(f"{scratch}/instructors")
    assert accepted.columns == ["id", "first_name", "last_name", "date_birth"]
    stored = {r.id: r.first_name for r in accepted.collect()}
    assert stored[8] == "Pad" + " " * 29 and 7 not in stored
    rejected = {r.id: r.first_name for r in spark.read.parquet(f"{scratch}/rejected/instructors").collect()}
    assert rejected == {7: "N" * 33}


def test_delete_lab_and_blocked_student(spark, tmp_path_factory):
    folder = _write(spark, tmp_path_factory, lambda rows: None)
    lab = {(r.table_name, r.row_id, r.effect, r.column_name) for r in jobs.delete_lab_cascade(spark, folder).collect()}
    assert lab == {("vms", 1, "deleted", None), ("vms", 2, "deleted", None),
                   ("lab_reservations", 1, "deleted", None), ("lab_reservations", 3, "deleted", None),
                   ("exercises", 1, "set_null", "vm_id"), ("exercises", 2, "set_null", "vm_id"),
                   ("exercises", 6, "set_null", "vm_id")}
    student = {(r.table_name, r.row_id, r.effect) for r in jobs.delete_student_blockers(spark, folder).collect()}
    # student 7 wrote the report of exercise 5, which is graded
    assert student == {("grades", 5, "blocked")}
