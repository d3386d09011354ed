"""Reports and views of the small invented lab against results worked out by hand."""

from __future__ import annotations

from decimal import Decimal

import pytest

from labledger.plans import jobs
from tests.seed import seed_rows, write_tables

D = Decimal


@pytest.fixture(scope="module")
def seed(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("seed")), seed_rows())


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_bonus_requests(spark, seed):
    got = dict(rows(jobs.bonus_award(spark, seed), "id", "outcome"))
    assert got == {1: "accepted", 2: "not_early", 3: "accepted", 4: "accepted"}


def test_final_grades(spark, seed):
    got = dict(rows(jobs.grade_finalization(spark, seed), "id", "final_grade"))
    assert got == {1: 13, 2: 14, 3: 16, 4: 7, 5: 12, 6: 20}


def test_scenario_grades_add_bonuses_up_to_twenty(spark, seed):
    got = rows(jobs.student_scenario_final_grades(spark, seed), "attack_scenario_id", "student_id", "final_scenario_grade")
    assert sorted(got) == [(1, 1, 14), (1, 2, 13), (1, 3, 14), (1, 4, 14), (2, 5, 12), (2, 6, 12), (2, 7, 12),
                           (3, 1, 16), (3, 2, 17), (3, 3, 7), (3, 4, 7), (4, 5, 20), (4, 6, 20), (4, 7, 20)]


def test_group_reports(spark, seed):
    got = sorted(rows(jobs.group_leaderboard(spark, seed), "rank", "group_id", "exercises_completed", "average_grade"))
    assert got == [(1, 3, 2, D("16.00")), (2, 1, 2, D("14.50")), (3, 2, 2, D("10.50"))]
    # the mean of all six grades is 13.67
    above = sorted(rows(jobs.above_average_groups(spark, seed), "rank", "group_id", "average_grades"))
    assert above == [(1, 3, D("16.00")), (2, 1, D("14.50"))]


def test_student_reports(spark, seed):
    top = rows(jobs.top_advanced_students(spark, seed), "attack_scenario_id", "student_id")
    assert top == [(4, 5), (4, 6), (4, 7), (3, 2), (3, 1)]
    masters = rows(jobs.hard_scenario_masters(spark, seed), "attack_scenario_id", "student_id")
    assert sorted(masters) == [(1, 1), (1, 3), (1, 4), (2, 5), (2, 6), (2, 7), (3, 2)]
    assert jobs.students_completing_all(spark, seed).count() == 0


def test_catalogue_reports(spark, seed):
    assert dict(rows(jobs.scenarios_by_type(spark, seed), "type", "total")) == {"web": 2, "network": 1, "crypto": 1}
    levels = rows(jobs.scenarios_by_level(spark, seed), "level", "total")
    assert levels[0] == ("advanced", 2) and sorted(levels[1:]) == [("beginner", 1), ("intermediate", 1)]
    assert rows(jobs.most_used_cves(spark, seed), "reference", "times_used") == [("REF-1", 3), ("REF-2", 2), ("REF-3", 1)]
    # Repeated links count once, and those of missing scenarios or machines not at all.
    machines = rows(jobs.vm_scenario_counts(spark, seed), "ip", "scenarios")
    assert machines == [("10.1.0.1", 3), ("10.1.0.2", 1), ("10.3.0.1", 1)]


def test_clean_tables_pass_every_check(spark, seed, scratch):
    assert {r.outcome for r in jobs.reservation_conflicts(spark, seed).collect()} == {"clear"}
    assert {r.outcome for r in jobs.reservation_admission(spark, seed).collect()} == {"admitted"}
    assert jobs.lab_bulk_load(spark, seed, output=scratch).count() == 0
    assert jobs.quarantine_summary(spark, seed).count() == 0
    assert jobs.check_duplicate_keys(spark, seed).count() == 0
