"""Progress of groups, copied reports and grading load on small invented rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from labledger.plans import reports

DAY = dt.datetime(2025, 1, 31, 23, 30)


def frame(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def test_monthly_progress_skips_months_without_grades(spark):
    exercises = frame(spark, [(1, 1, DAY), (2, 1, DAY + dt.timedelta(days=70)), (3, 2, DAY), (4, None, DAY), (5, 1, DAY + dt.timedelta(days=20))],
                      "id long, group_id long, start_time timestamp_ntz")
    grades = frame(spark, [(1, D("10.01")), (1, D("10.02")), (2, D("9.00")), (3, D("7.00")), (4, D("1.00")), (5, None)],
                   "exercise_id long, final_grade decimal(4,2)")
    found = {(r.group_id, r.month): tuple(r[2:]) for r in reports.group_monthly_progress(exercises, grades).collect()}
    assert found == {(1, dt.date(2025, 1, 1)): (2, D("10.02"), None, D("10.02")),
                     (1, dt.date(2025, 4, 1)): (1, D("9.00"), D("-1.02"), D("9.68")),
                     (2, dt.date(2025, 1, 1)): (1, D("7.00"), None, D("7.00"))}


def test_copied_reports_ignore_case_and_unicode_space(spark):
    exercises = frame(spark, [(1, 1), (2, 2), (3, 1), (4, None)], "id long, group_id long")
    later = DAY + dt.timedelta(days=1)
    texts = [(1, 1, "Root shell  found", later), (2, 2, " root SHELL\nfound ", DAY), (3, 3, "root shell found", DAY), (4, 4, "root shell found", DAY),
             (5, 1, "only ours", DAY), (6, 3, "Only ours", DAY), (7, 1, "  ", DAY), (8, 2, "", DAY), (9, 2, "rootshell found", DAY)]
    found = reports.copied_reports(frame(spark, texts, "id long, exercise_id long, content string, submitted_at timestamp_ntz"), exercises)
    assert sorted(map(tuple, found.collect())) == [(1, 1, 2, 2), (2, 2, 2, 2), (3, 1, 2, 2)]


def test_grading_load_weighs_every_grade_row_the_same(spark):
    groups = frame(spark, [(1, 1), (2, 1), (3, None)], "id long, instructor_id long")
    exercises = frame(spark, [(1, 1), (2, 2), (3, 3), (4, None)], "id long, group_id long")
    grades = frame(spark, [(1, D(10)), (1, D(10)), (2, D(13)), (2, None), (3, D(1)), (4, D(1))], "exercise_id long, final_grade decimal(4,2)")
    found = reports.instructor_grading_load(frame(spark, [(1,), (2,)], "id long"), groups, exercises, grades)
    assert sorted(map(tuple, found.collect())) == [(1, 4, D("11.00")), (2, 0, None)]
