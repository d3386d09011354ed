"""Plan shape: no cartesian products, no Python, filters reach scans."""

from __future__ import annotations

import pytest

from labledger.plans import jobs
from tests.conftest import data_dir

REPORTS = ["student_scenario_final_grades", "group_leaderboard", "top_advanced_students",
           "hard_scenario_masters", "above_average_groups", "students_completing_all",
           "most_used_cves", "vm_scenario_counts", "bonus_award", "reservation_conflicts", "reservation_admission",
           "reservation_overlap_pairs", "late_bonus_requests", "student_transcript"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_no_cartesian_or_python(spark, name):
    text = plan_text(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for op in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
               "FlatMapGroupsInPandas"):
        assert op not in text, op


def test_level_filter_and_columns_reach_the_scan(spark):
    from labledger.plans.lab import Lab
    from labledger.plans import reports
    lab = Lab.stored(spark, data_dir("sf0.001"))
    text = plan_text(reports.top_students(lab.scenario_grades, "advanced", 5))
    assert "PushedFilters: [IsNotNull(scenario_level), EqualTo(scenario_level,advanced)]" in text
    text = plan_text(reports.scenarios_by_type(lab.accepted("attack_scenarios")))
    assert "ReadSchema: struct<type:string>" in text


def test_top_k_per_level_limits_before_the_shuffle(spark):
    text = plan_text(jobs.top_students_by_level(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_the_scenarios_of_each_student_are_not_shuffled(spark):
    from labledger.plans import views
    from labledger.plans.lab import Lab
    lab = Lab.stored(spark, data_dir("sf0.001"))
    tables = [lab.accepted(t) for t in ("students", "student_groups", "exercises", "attack_scenarios")]
    text = plan_text(views.student_scenario_final_grades(*tables, lab.grades, lab.bonuses))
    assert text.index("Join") < text.index("Exchange")


def test_the_exercises_of_each_member_are_not_shuffled(spark):
    text = plan_text(jobs.student_transcript(spark, data_dir("sf0.001")))
    assert "Exchange" not in text[:text.index("explode")]


def test_report_texts_are_only_stored_for_jobs_that_need_them(spark, tmp_path):
    from labledger.plans.lab import Lab
    from labledger.sources.store import is_committed
    from tests.seed import seed_rows, write_tables
    lab = Lab(spark, write_tables(spark, str(tmp_path / "lab"), seed_rows()), store=str(tmp_path / "store"))
    short = lab.accepted("reports", texts=False)
    assert lab.grades.count() > 0 and "content" not in short.columns
    assert not is_committed(spark, f"{lab.store}/reports")
    whole = lab.accepted("reports")
    assert whole.where("content is not null").count() == whole.count() == short.count() > 0
    assert sorted(whole.drop("content").collect()) == sorted(short.collect())
